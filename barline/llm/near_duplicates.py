"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Bottom-k sketches: one hash function orders all shingles, and a document retains
its smallest values.  Documents with high similarity share most of them, so
inverted lists of retained values bring them together; the similarity of two
sketches is estimated on their union, and links are confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm.fingerprints import Texts, scramble, slices
from barline.llm.linking import BLOCK, components, link_within
from barline.llm.storage import Steps
from barline.llm.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
RETAINED = 32
# The estimate for a pair at the similarity sought falls further below it with a chance of about 2 in 10 million.
ESTIMATE_MARGIN = 40
# Hash values that tell most documents outside the loose groups apart before texts are moved.
SLOTS = 1 << 20


def shingle_sets(texts: Texts, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; of all its words where there are fewer than ``words``."""
    start, end, bounds = texts.words()
    codes = texts.word_codes(start, end, lower=True)
    grams = codes
    for k in range(1, words):
        grams = scramble(grams[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[k:])
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words:
            yield np.unique(grams[a:b - words + 1])
        elif b > a:
            whole = codes[a]
            for code in codes[a + 1:b]:
                whole = scramble((np.array([whole]) * np.uint64(0x9E3779B97F4A7C15) + code))[0]
            yield np.array([whole ^ np.uint64(b - a)])
        else:
            yield codes[:0]


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set size, a code of the whole set, its retained values and its list keys.

    A key joins two neighbouring retained values: rarer than one value, yet similar
    documents hold several in common.  Two sets of at most 25 shingles that are
    similar enough always share one; larger ones miss all with a chance near 1 in
    a million.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, code, kept, keys = [], [], [], []
            for texts in slices(batch.column(1)):
                for values in shingle_sets(texts, words):
                    low = values[:RETAINED]
                    size.append(len(values))
                    code.append(int(scramble(values ^ np.uint64(len(values))).sum(dtype=np.uint64).view(np.int64)))
                    kept.append(low.tobytes())
                    low = low[:25]
                    keys.append(scramble(low[:-1] * np.uint64(0x9E3779B97F4A7C15) + low[1:]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(code, pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "code", "retained", "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, code long, retained binary, keys array<long>")


def _full_sets(docs: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                sets = [s.tobytes() for s in shingle_sets(texts, words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(sets)), batch.column(2).slice(at, len(sets)), pa.array(sets, pa.binary())],
                    ["doc_id", "component", "shingles"])
                at += len(sets)

    # At most SLOTS rows, however many documents are chosen.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    slots = F.broadcast(chosen.select(slot.alias("slot")).distinct())
    return (docs.select("doc_id", "text").join(slots, slot == F.col("slot"), "left_semi").join(chosen, "doc_id")
            .mapInArrow(read, "doc_id long, component long, shingles binary"))


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT,
                          block: int = BLOCK) -> DataFrame:
    """Group documents linked by similar shingle sets.

    Words are runs of anything but space and tab to carriage return, A-Z
    lower-cased.  Two documents are linked if ``100 * intersection >= percent *
    union`` of their distinct shingles.  Returns per document ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable by links,
    itself included) and ``kept`` (whether that is its own).  Documents without
    words (null or empty texts too) are linked with nothing.  Rows with the same
    ``doc_id`` count as one document that holds all their sets.  Rows without
    ``doc_id`` are linked with nothing either: their ``component_id`` is null and
    they are kept.  Other columns of ``docs`` are not returned.

    Documents with equal sets are represented by one of them.  Sketches first form
    loose groups; then all full sets of a loose group are compared.
    """
    steps = Steps(docs.sparkSession, "near-duplicates")
    sketches = steps.write(_sketches(docs, words), "sketches")
    sets = steps.write(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("code", "n_shingles").agg(F.min("doc_id").alias("least")),
                       "sets")
    one_each = sketches.join(sets.select(F.col("least").alias("doc_id")), "doc_id", "left_semi")
    entries = one_each.select("doc_id", F.explode("keys").alias("key"))
    lists = entries.groupBy("key").count().where("count > 1").select("key")
    entries = steps.write(entries.join(lists, "key"), "entries")
    loose = steps.write(link_within(entries, "key", one_each, "retained", percent - ESTIMATE_MARGIN, 4 * block, RETAINED)
                        .distinct(), "loose")
    chosen = components(loose, steps, "loose_groups").withColumnRenamed("id", "doc_id")
    members = steps.write(_full_sets(docs, chosen, words), "members")
    links = steps.write(link_within(members.select("doc_id", "component").distinct(), "component", members, "shingles", percent, block), "links")
    groups = components(links, steps, "groups")
    steps.drop("entries", "loose", "members", "links")
    named = (sets.join(groups, F.col("least") == F.col("id"), "left")
             .select("code", "n_shingles", F.coalesce("component", "least").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "code").join(named, ["code", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` that share at least 80% of their two-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), words=2)
