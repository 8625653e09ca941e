"""Packing token sequences from the histogram of their lengths.

Shortest pack first: the histogram is worked through from the longest length
down, and each length goes to the emptiest packs that still take it.  Packs
alike are kept as one pattern with a count, so the work depends on the number
of lengths, not on the number of documents.  Documents then find their place by
their rank among all pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barline.llm.storage import Steps
from barline.llm.tables import read_table
from barline.llm.tokens import default_tokenizer, encoder

CAPACITY = 1024
END_ID = 0


def pack_histogram(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that fit into ``capacity`` together, each with its number of packs.

    ``counts`` gives the number of pieces of each length.
    """
    room: dict[int, dict[tuple[int, ...], int]] = {capacity: {(): sum(counts.values())}}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            # The emptiest pack in use; a new one only where none takes this length.
            space = max((s for s in room if length <= s < capacity and room[s]), default=capacity)
            pattern, packs = next(iter(room[space].items()))
            used = min(packs, left)
            if used == packs:
                del room[space][pattern]
                if not room[space]:
                    del room[space]
            else:
                room[space][pattern] = packs - used
            other = room.setdefault(space - length, {})
            other[(*pattern, length)] = other.get((*pattern, length), 0) + used
            left -= used
    return [(p, n) for patterns in room.values() for p, n in patterns.items() if p]


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Cut each document's ids (then ``end_id``) into pieces of ``capacity`` ids and a rest."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).ids
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                rows += [(doc, a, min(capacity, len(ids) - a), zlib.crc32(ids[a:a + capacity]), len(ids))
                         for a in range(0, len(ids), capacity)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [()] * 5)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def _ranked(cut: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, in blocks, so that a frequent length is spread over tasks."""
    blocks = int(cut.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = cut.withColumn("block", F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks)))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = (cut.groupBy("length", "block").count()
              .select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "block").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    return (cut.withColumn("place", F.row_number().over(within) - 1).join(counts, ["length", "block"])
            .withColumn("rank", F.col("before") + F.col("place")).drop("block", "before", "place"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` ids.

    A document is its ids followed by ``end_id``; a null text counts as empty.
    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    Repeated rows and rows without ``doc_id`` are packed like all others.  Other
    columns of ``docs`` are not returned.
    """
    steps = Steps(docs.sparkSession, "packing")
    cut = steps.write(pieces(docs, tokenizer, capacity, end_id), "pieces")
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # one row a length
    slots = []
    sequence = 0
    for pattern, packs in pack_histogram(counts, capacity):
        offset = 0
        for length in pattern:
            slots.append((length, packs, sequence, offset))
            offset += length
        sequence += packs
    slots = pd.DataFrame(slots, columns=["length", "packs", "sequence", "offset"],
                         dtype=np.int64).sort_values("length", kind="stable")
    lengths = slots["length"].to_numpy(np.int64)
    first = (slots.groupby("length")["packs"].cumsum() - slots["packs"]).to_numpy(np.int64)
    sequences, offsets = slots["sequence"].to_numpy(np.int64), slots["offset"].to_numpy(np.int64)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = {n: np.searchsorted(lengths, [n, n + 1]) for n in np.unique(lengths)}
        for rows in batches:
            slot = np.zeros(len(rows), np.int64)
            rank, length = rows["rank"].to_numpy(), rows["length"].to_numpy()
            for n in np.unique(length):
                a, b = group[n]
                slot[length == n] = a + np.searchsorted(first[a:b], rank[length == n], "right") - 1
            yield rows.drop(columns="rank").assign(sequence_id=sequences[slot] + rank - first[slot], offset=offsets[slot])

    return _ranked(cut).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "rank").mapInPandas(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of ``documents`` with its place in sequences of 1024 ids."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer())
