"""Clustering vectors around centroids, in whole numbers.

Equal-average equal-variance search: centroids are sorted by the mean of their
components.  From a vector's own mean the search runs outwards and stops where the
difference of means alone exceeds the best distance; on the way, centroids whose
deviation from their mean differs too much are passed over.  Only the others are
compared component by component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm.tables import read_table
from barline.session import ship_package

CENTROIDS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
SEED = 2
# Larger components would not leave room for squared distances in 64 bits.
LARGEST = 1 << 27


class CentroidSearch:
    """Finds the nearest of some centroids, the one with the smallest number among equally near ones."""

    def __init__(self, centroids: np.ndarray):
        total = centroids.sum(1)
        self.number = np.argsort(total, kind="stable")
        self.centroids, self.total = centroids[self.number], total[self.number]
        self.spread, self.square = self._spread(self.centroids, self.total)

    @staticmethod
    def _spread(rows: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length of each row's deviation from its mean, and of the row itself squared."""
        square = np.einsum("ij,ij->i", rows, rows).astype(float)
        return np.sqrt(np.maximum(square - total.astype(float) ** 2 / rows.shape[1], 0)), square

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid and the squared distance to it."""
        count = len(self.total)
        total = vectors.sum(1)
        spread, square = self._spread(vectors, total)
        # Bounds are floating-point numbers; what they reject must be farther away by more than their error.
        slack = 1e-7 * (square + self.square.max())
        best, found = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), count)
        up = np.searchsorted(self.total, total)
        down = up - 1
        rows = np.arange(len(vectors))
        while len(rows):
            own, low, high = total[rows], down[rows], up[rows]
            below = np.where(low >= 0, own - self.total[low], np.inf)
            above = np.where(high < count, self.total[np.minimum(high, count - 1)] - own, np.inf)
            upwards = above < below
            by_mean = np.where(upwards, above, below) ** 2 / vectors.shape[1]
            within = by_mean <= best[rows] + slack[rows]
            rows, upwards, by_mean = rows[within], upwards[within], by_mean[within]
            at = np.where(upwards, up[rows], down[rows])
            up[rows[upwards]] += 1
            down[rows[~upwards]] -= 1
            close = by_mean + (spread[rows] - self.spread[at]) ** 2 <= best[rows] + slack[rows]
            near, at = rows[close], at[close]
            apart = vectors[near] - self.centroids[at]
            distance, number = np.einsum("ij,ij->i", apart, apart), self.number[at]
            better = (distance < best[near]) | ((distance == best[near]) & (number < found[near]))
            best[near[better]], found[near[better]] = distance[better], number[better]
        return found, best


def _whole_numbers(column: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(values * scale).astype(np.int64).reshape(-1, dimensions)


def _cluster_totals(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """For each centroid: how many vectors are nearest to it, their summed distance and summed components."""
    count, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, totals = CentroidSearch(centroids), np.zeros((count, dimensions + 2), np.int64)
        for batch in batches:
            rows = _whole_numbers(batch.column(0), dimensions, scale)
            cluster, distance = search.nearest(rows)
            order = np.argsort(cluster, kind="stable")
            held, first = np.unique(cluster[order], return_index=True)
            rows = np.column_stack([np.ones(len(rows), np.int64), distance, rows])[order]
            if len(held):
                totals[held] += np.add.reduceat(rows, first)
        held = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(list(totals[held]), pa.list_(pa.int64()))],
                                         ["cluster", "totals"])

    found = np.zeros((count, dimensions + 2), object)
    for cluster, place, value in (vectors.select("embedding").mapInArrow(add_up, "cluster int, totals array<long>")
                                  .select("cluster", F.posexplode("totals").alias("place", "value"))
                                  .groupBy("cluster", "place").agg(F.sum("value")).collect()):
        found[cluster, place] = value
    return found


def cluster_vectors(vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """Cluster vectors by the k-means method on components turned into ``floor(scale * x)``.

    The first centroids are the vectors whose ids have the smallest hashes with
    ``seed``.  Every round assigns all vectors to their nearest centroid and moves
    each centroid to the rounded-down mean of its vectors; centroids without vectors
    stay.  Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all vectors) and
    ``centroid_sha256``, the hash of the final centroid's components.

    Left out are vectors that are null, of another length, or hold a component that
    is null, not finite or beyond 2**27 after scaling.  Every row counts as a vector,
    repeated ones too; rows without ``vec_id`` start no centroid.  With fewer vectors
    than ``centroids`` each one starts a centroid; without any, the result is empty.
    Other columns are not returned.

    Only sums for each centroid reach the driver, whatever the number of vectors.
    """
    ship_package(vectors.sparkSession)
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    vectors = vectors.select("vec_id", "embedding").where((F.size("embedding") == dimensions) & usable)
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = (vectors.where("vec_id is not null").select(mark.alias("mark"), "embedding")
             .orderBy("mark", "embedding").limit(centroids).collect())
    schema = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    if not start:
        return vectors.sparkSession.createDataFrame([], schema)
    at = np.floor(np.array([r.embedding for r in start], float) * scale).astype(np.int64)
    for _ in range(rounds):
        totals = _cluster_totals(vectors, at, scale)
        held = np.flatnonzero(totals[:, 0])
        at[held] = (totals[held, 2:] // totals[held, :1]).astype(np.int64)
    inertia = _cluster_totals(vectors, at, scale)[:, 1]
    hashes = np.array([hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in at.tolist()], object)
    total = int(inertia.sum())

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(at)
        for batch in batches:
            cluster, distance = search.nearest(_whole_numbers(batch.column(1), dimensions, scale))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(inertia[cluster], pa.int64()),
                 pa.array(np.full(len(cluster), total), pa.int64()), pa.array(hashes[cluster], pa.string())],
                ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return vectors.mapInArrow(assign, schema)


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all ``embeddings`` around 40 centroids."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
