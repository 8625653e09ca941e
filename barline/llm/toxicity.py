"""A toxicity classifier on character n-grams with naive Bayes scaled features.

Every hashed n-gram that a text holds counts once, scaled by the logarithm of
how much likelier toxic texts hold it than others (with smoothing towards the
overall rate).  Logistic regression on these features gives the weights.  One
occurrence of a telling n-gram counts the same in a short and in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm.fingerprints import Texts, slices
from barline.llm.storage import Steps
from barline.llm.tables import read_table
from barline.session import ship_package

SIZES = (4, 5, 6)
BUCKET_BITS = 20
# Labelled rows used for training at most, and n-grams in the model at most.
MAX_LABELLED = 20_000
MODEL_NGRAMS = 4_096
THRESHOLD = 0.3
# Weight of the L2 penalty against the loss of one document.
PENALTY = 20
# Text handled at once; n-grams take many times its memory.
SLICE_BYTES = 1 << 19
# Counts are sent in this many parts.
_PARTS = 64


@dataclass
class Model:
    """Weight of each hashed n-gram (0 where it is not in the model) and the constant."""

    weights: np.ndarray
    constant: float


_LOWER = np.arange(1 << 16, dtype=np.uint32)
for _i in range(1 << 16):
    _c = chr(_i).lower()
    if len(_c) == 1:
        _LOWER[_i] = ord(_c)


def ngrams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the bucket of the n-gram at every character and where each text's begin and end.

    Characters are lower-cased; each text counts as starting with a space.
    """
    raw = [texts.raw(i).decode("utf-8", "replace") for i in range(len(texts))]
    chars = np.frombuffer((" " + " ".join(raw)).encode("utf-32-le", "replace"), np.uint32)
    small = chars < 1 << 16
    chars = np.where(small, _LOWER[np.where(small, chars, 0)], chars)
    bounds = np.cumsum([0, *(len(t) + 1 for t in raw)])
    code = chars
    for n in range(2, max(SIZES) + 1):
        if len(chars) < n:
            return
        code = code[:-1] * np.uint32(0x01000193) + chars[n - 1:]
        if n in SIZES:
            mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            yield mixed >> np.uint32(32 - BUCKET_BITS), np.maximum(bounds[1:] - n + 1, bounds[:-1])


def held(texts: Texts, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each (text, bucket) pair that occurs, once, by text; only buckets marked in ``wanted`` if given."""
    lengths = np.array([len(texts.raw(i).decode("utf-8", "replace")) + 1 for i in range(len(texts))])
    starts = np.cumsum(lengths) - lengths
    sizes = list(ngrams(texts))
    # Where each bucket was last seen: of its places in a text, only that one counts.
    seen = np.zeros(1 << BUCKET_BITS, np.int32)
    found = [np.zeros(0, np.uint32)]
    for i, start in enumerate(starts):
        own = np.concatenate([found[0], *(bucket[start:end[i]] for bucket, end in sizes)])
        if wanted is not None:
            own = own[wanted[own]]
        place = np.arange(len(own), dtype=np.int32)
        seen[own] = place
        found.append(own[seen[own] == place])
    return np.repeat(np.arange(len(texts)), [len(x) for x in found[1:]]), np.concatenate(found).astype(np.int64)


def _count(labelled: DataFrame) -> np.ndarray:
    """Clean and toxic documents that hold each bucket."""
    size = (1 << BUCKET_BITS) // _PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for texts in slices(batch.column(0), SLICE_BYTES):
                text, bucket = held(texts)
                mark = toxic[texts.first + text] > 0
                for label in (0, 1):
                    total[label] += np.bincount(bucket[mark == label], minlength=1 << BUCKET_BITS).astype(np.int32)
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(_PARTS), pa.int32()),
                 pa.array([total[:, k * size:(k + 1) * size].tobytes() for k in range(_PARTS)], pa.binary())],
                ["part", "counts"])

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int32) for x in rows["counts"])
        return pd.DataFrame({"part": [key[0]], "counts": [total.astype(np.int32).tobytes()]})

    parts = (labelled.select("text", "toxic").coalesce(16).mapInArrow(count, "part int, counts binary")
             .groupBy("part").applyInPandas(add, "part int, counts binary").collect())  # 8 MB in all
    out = np.zeros((2, 1 << BUCKET_BITS))
    for part, counts in parts:
        out[:, part * size:(part + 1) * size] = np.frombuffer(counts, np.int32).reshape(2, size)
    return out


def _fit(rows: list[np.ndarray], toxic: np.ndarray, scale: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty by accelerated gradient steps."""
    feature = np.concatenate([*rows, np.zeros(0, np.uint16)]).astype(np.uint16)
    bounds = np.cumsum([0, *map(len, rows)])
    weight, constant = np.zeros(len(scale)), float(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5)))
    mean, square = np.zeros(len(scale) + 1), np.zeros(len(scale) + 1)
    for step in range(1, rounds + 1):
        slope = np.append(PENALTY / len(rows) * weight, 0.0)
        for a in range(0, len(rows), 2000):  # in blocks of documents, which bounds the memory
            b = min(a + 2000, len(rows))
            held_here = feature[bounds[a]:bounds[b]]
            doc = np.repeat(np.arange(b - a), np.diff(bounds[a:b + 1]))
            score = np.bincount(doc, (weight * scale)[held_here], b - a) + constant
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic[a:b]) / len(rows)
            slope += np.append(np.bincount(held_here, error[doc], len(scale)) * scale, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-12)
        weight, constant = weight - move[:-1], constant - move[-1]
    return weight, float(constant)


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, model_ngrams: int = MODEL_NGRAMS) -> Model:
    """Fit the classifier on the texts whose ``doc_id`` ``labels`` marks as ``toxic`` 0 or 1.

    At most ``max_labelled`` labelled documents are used, chosen by a hash of
    ``doc_id``.  The model weighs at most ``model_ngrams`` n-grams (65,536 is the
    most), those that tell most between the two labels.  Without any labelled text
    every text scores 0.
    """
    steps = Steps(docs.sparkSession, "toxicity")
    chosen = (labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    # Bounded by max_labelled; the corpus is read once for it.
    labelled = steps.write(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    counts = _count(labelled)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0), SLICE_BYTES):
                text, bucket = held(texts, wanted)
                cut = np.searchsorted(text, np.arange(1, len(texts)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(texts.first, len(texts)),
                     pa.array([x.astype(np.int32).tobytes() for x in np.split(bucket, cut)], pa.binary())],
                    ["toxic", "buckets"])

    totals = np.array(labelled.agg(F.count_if(F.col("toxic") <= 0), F.count_if(F.col("toxic") > 0)).first(), float)
    rate = counts.sum(0) / max(totals.sum(), 1)
    clean, toxic = ((c + 4 * rate + 1e-9) / (n + 4) for c, n in zip(counts, totals))
    ratio = np.log(toxic / clean)
    # The n-grams that tell most: their ratio times how many documents show it.
    gain = np.abs(ratio) * np.abs(counts[1] - rate * totals[1])
    best = np.argsort(-gain, kind="stable")[:model_ngrams]
    best = np.sort(best[(gain[best] > 0) & (np.abs(ratio[best]) > 0.7) & (counts.sum(0)[best] > 1)])
    wanted = np.zeros(1 << BUCKET_BITS, bool)
    wanted[best] = True
    rows = labelled.select("text", "toxic").mapInArrow(select, "toxic int, buckets binary").collect()
    steps.drop("labelled")
    if not rows:
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), -np.inf)
    place = np.zeros(1 << BUCKET_BITS, np.uint16)
    place[best] = np.arange(len(best))
    weight, constant = _fit([place[np.frombuffer(b, np.int32)] for _, b in rows],
                            np.array([t > 0 for t, _ in rows], float), ratio[best])
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[best] = weight * ratio[best]
    return Model(weights, constant)


def _scores(column: pa.Array, model: Model) -> np.ndarray:
    wanted = model.weights != 0
    total = [np.zeros(0)]
    for texts in slices(column, SLICE_BYTES):
        text, bucket = held(texts, wanted)
        total.append(np.bincount(text, model.weights[bucket], len(texts)) + model.constant)
    with np.errstate(over="ignore"):  # then the score is 0
        return 1 / (1 + np.exp(-np.concatenate(total)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and toxicity ``score`` (0 to 1) of every whole text, one row per row; null counts as empty."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 MB

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(batch.column(1), shared.value))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rate, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, each judged by itself, with or without an id."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 MB
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(text), shared.value) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def in_test_fold(doc_id: str = "doc_id"):
    """Whether a row's label is set aside for testing: a quarter of all ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents`` with a model that never saw the labels of the test fold."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels").where(~in_test_fold()))
    return score(docs, model).select("doc_id", in_test_fold().alias("held_out"), "score",
                                     (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
