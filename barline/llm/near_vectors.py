"""Near-duplicate vectors by cosine similarity.

Collision counting: vectors are projected onto many random lines, and two vectors
collide on a line if their values lie in a window around each other.  Similar
vectors collide on almost all lines; pairs with enough collisions are verified by
their cosine.  To keep windows short, the lines are sorted within cells, formed
by the signs of a few further projections and repeated with other signs until
hardly any similar pair is never in one cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm.linking import block_pairs, components, whole_groups
from barline.llm.storage import Steps
from barline.llm.tables import read_table

COSINE = 0.95
LINES = 16
# Chance that a pair exactly at the threshold is missed, for the cells and for the lines.
MISSED = 1e-5
CELL_VECTORS = 128
BLOCK = 512


def needed_collisions(lines: int = LINES, missed: float = MISSED) -> int:
    """The most collisions that similar vectors reach but for a chance of ``missed``.

    The window is two standard deviations wide on either side.
    """
    hit = math.erf(2 / math.sqrt(2))
    below = 0.0
    for count in range(lines + 1):
        below += math.comb(lines, count) * hit ** count * (1 - hit) ** (lines - count)
        if below > missed:
            return count
    return lines


def cell_plan(vectors: int, cosine: float = COSINE, missed: float = MISSED) -> tuple[int, int]:
    """Signs that form a cell, such that cells stay small, and how often to repeat with other signs."""
    signs = max(0, math.ceil(math.log2(max(vectors, 1) / CELL_VECTORS)))
    together = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, 1 if signs == 0 else math.ceil(math.log(missed) / math.log1p(-together))


def _directions(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).standard_normal((size, count))


def _units(column: pa.Array) -> np.ndarray:
    """Binary vectors of equal length as unit rows in double precision."""
    rows = np.stack([np.frombuffer(x.as_buffer(), np.float64) for x in column])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Vectors without gaps, with a length other than 0, scaled by their largest component, as bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, packed, sizes = [], [], []
            for i, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                row = value.values.to_numpy(zero_copy_only=False).astype(np.float64) if value.is_valid else np.zeros(0)
                if row.size and np.isfinite(row).all() and row.any():
                    ids.append(i)
                    packed.append((row / np.abs(row).max()).tobytes())
                    sizes.append(row.size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(packed, pa.binary()), pa.array(sizes, pa.int32())],
                ["doc_id", "vector", "size"])

    return (vectors.where("vec_id is not null").select("vec_id", vector)
            .mapInArrow(pack, "doc_id long, vector binary, size int")
            .groupBy("doc_id").agg(F.max(F.struct("vector", "size")).alias("one")).select("doc_id", "one.*"))


def _cells(usable: DataFrame, signs: int, repeats: int) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                part = batch.take(pa.array(rows))
                positive = _units(part.column(1)) @ _directions(size, signs * repeats, 1) > 0
                bits = positive.reshape(len(rows), repeats, signs) @ (1 << np.arange(signs, dtype=np.int64))
                for repeat in range(repeats):
                    code = (bits[:, repeat] * repeats + repeat) * 100_003 + size
                    yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(code, pa.int64())],
                                                     ["doc_id", "vector", "code"])

    return usable.mapInArrow(place, "doc_id long, vector binary, code long")


def _linked_by_collisions(rows: np.ndarray, cosine: float, needed: int) -> Iterator[tuple[int, int]]:
    """Enough verified links between the rows of a cell to connect all that are linked."""
    values = rows @ _directions(rows.shape[1], LINES, 2)
    window = 2 * math.sqrt(2 - 2 * cosine)
    order = np.argsort(values, axis=0, kind="stable")
    line = np.take_along_axis(values, order, 0)
    low = np.stack([np.searchsorted(v, v_own - window) for v, v_own in zip(line.T, values.T)])
    high = np.stack([np.searchsorted(v, v_own + window, "right") for v, v_own in zip(line.T, values.T)])
    root = np.arange(len(rows))
    for i in range(1, len(rows)):
        near = np.concatenate([order[a:b, k] for k, (a, b) in enumerate(zip(low[:, i], high[:, i]))])
        hits = np.flatnonzero(np.bincount(near, minlength=len(rows))[:i] >= needed)
        hits = hits[rows[hits] @ rows[i] >= cosine]
        roots, first = np.unique(root[hits], return_index=True)
        yield from ((int(hits[k]), i) for k in first)
        root[np.isin(root, roots)] = i


def _links(cells: DataFrame, cosine: float) -> DataFrame:
    needed = needed_collisions()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 1024):
            table = table.combine_chunks()
            key, ids = table.column(0).to_numpy(), table.column(1).to_numpy()
            new = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key))
            found = [(ids[a + x], ids[a + y]) for a, b in zip(new[:-1], new[1:]) if b - a > 1
                     for x, y in _linked_by_collisions(_units(table.column(2).slice(a, b - a)), cosine, needed)]
            first, second = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array(second, pa.int64())], ["a", "b"])

    return (block_pairs(cells, "code", "vector", BLOCK).select("cell", "doc_id", "vector")
            .repartition("cell").sortWithinPartitions("cell", "doc_id").mapInArrow(link, "a long, b long")
            .where("a != b").distinct())


def _link_counts(members: DataFrame, cosine: float) -> DataFrame:
    """The number of direct links of every member of a component, counted block by block."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 1024):
            table = table.combine_chunks()
            key, own, other = (table.column(c).to_numpy() for c in (0, 3, 4))
            total = np.zeros(len(key), np.int64)
            new = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key))
            for a, b in zip(new[:-1], new[1:]):
                rows = _units(table.column(2).slice(a, b - a))
                if own[a] == other[a]:
                    total[a:b] = (rows @ rows.T >= cosine).sum(1) - 1
                else:
                    left = own[a:b] < other[a:b]
                    linked = rows[left] @ rows[~left].T >= cosine
                    total[a:b][left], total[a:b][~left] = linked.sum(1), linked.sum(0)
            yield pa.RecordBatch.from_arrays([table.column(1).combine_chunks(), pa.array(total)], ["doc_id", "links"])

    return (block_pairs(members, "component", "vector", BLOCK).repartition("cell").sortWithinPartitions("cell", "doc_id")
            .mapInArrow(count, "doc_id long, links long").groupBy("doc_id").agg(F.sum("links").alias("n_links")))


def near_vector_groups(vectors: DataFrame, vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """Link all vectors whose cosine in double precision is at least ``cosine``.

    Returns per vector ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable by links, itself included)
    and ``kept`` (whether that is its own).  Vectors that are null, empty or zero,
    or hold null or non-finite components, are linked with nothing, and vectors are
    compared only with others as long.  Rows with the same ``vec_id`` count as one
    vector, the largest in binary order.  Rows without ``vec_id`` are linked with
    nothing: their ``component_id`` is null and they are kept.  Other columns are
    not returned.
    """
    steps = Steps(vectors.sparkSession, "near-vectors")
    usable = steps.write(_usable(vectors, vector), "usable")
    links = steps.write(_links(_cells(usable, *cell_plan(usable.count(), cosine)), cosine), "links")
    groups = components(links, steps, "groups")
    counts = _link_counts(usable.join(groups.withColumnRenamed("id", "doc_id"), "doc_id"), cosine)
    found = groups.join(counts, F.col("id") == F.col("doc_id")).select(F.col("id").alias("vec_id"), "component", "n_links")
    return (vectors.select("vec_id").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_vectors_report(spark: SparkSession, folder: str) -> DataFrame:
    """Link counts and groups of all ``embeddings``."""
    return near_vector_groups(read_table(spark, folder, "embeddings"))
