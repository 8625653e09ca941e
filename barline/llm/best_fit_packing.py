"""Packed matrices of token ids for training, filled by best fit decreasing.

Each task takes its documents in blocks of a few million ids.  Documents longer
than a sequence are split without loss; the pieces of a block are placed from
the longest down, each into the fullest sequence that still takes it.  A
segment tree over free capacities finds that sequence in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm.tables import read_table
from barline.llm.tokens import default_tokenizer, encoder
from barline.session import ship_package

CAPACITY = 1024
BLOCK_IDS = 2_000_000


class Capacities:
    """A segment tree over free space 0..capacity that holds the number of sequences with each."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, space: int, by: int) -> None:
        node = space + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, space: int, sequence: int) -> None:
        self.sequences[space].append(sequence)
        self._change(space, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least free space of at least ``length``."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the right edge of the tree
                return None
        while node < self.leaves:
            node *= 2
            if not self.count[node]:
                node += 1
        space = node - self.leaves
        self._change(space, -1)
        return space, self.sequences[space].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Place pieces, longest first, into sequences; returns the pieces of each sequence."""
    free = Capacities(capacity)
    packed: list[list[int]] = []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        space, sequence = free.take(length) or (capacity, len(packed))
        if sequence == len(packed):
            packed.append([])
        packed[sequence].append(piece)
        if space > length:
            free.add(space - length, sequence)
    return packed


def pack_matrices(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int | None = None,
                  pad_id: int = 0, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Token ids of all documents as rows of a packed matrix.

    Returns one row per sequence: ``sequence_id`` (unique, not consecutive),
    ``ids`` (``capacity`` little-endian integers, of 16 bits where the vocabulary
    allows, else 32; padded with ``pad_id``), ``n_ids`` (without padding),
    ``cu_seqlens`` (0 and the running total of segment lengths), ``doc_ids`` and
    ``starts`` (for each segment its document and the position in it at which it
    begins).  Position numbers restart at every entry of ``cu_seqlens`` but the
    last.  Documents end with ``end_id``, by default the tokenizer's end-of-text
    id.  A null or empty text is only that id.  Repeated rows and rows without
    ``doc_id`` are packed like all others.  Other columns are not returned.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        end = max(coder.special.values(), default=0) if end_id is None else end_id
        kind = np.dtype("<u2" if max(coder.size, pad_id + 1, end + 1) <= 1 << 16 else "<u4")
        number = TaskContext.get().partitionId() << 33

        def emit(block: list[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            parts = [(doc, a, ids[a:a + capacity]) for doc, ids in block for a in range(0, len(ids), capacity)]
            packed = best_fit(np.array([len(p[2]) for p in parts]), capacity)
            for at in range(0, len(packed), 256):
                some = packed[at:at + 256]
                matrix = np.full((len(some), capacity), pad_id, kind)
                totals = []
                for row, chosen in zip(matrix, some):
                    total = np.concatenate([[0], np.cumsum([len(parts[i][2]) for i in chosen])])
                    row[:total[-1]] = np.concatenate([parts[i][2] for i in chosen])
                    totals.append(total)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(number, number + len(some))), pa.array([r.tobytes() for r in matrix], pa.binary()),
                    pa.array([int(t[-1]) for t in totals], pa.int32()), pa.array(totals, pa.list_(pa.int32())),
                    pa.array([[parts[i][0] for i in c] for c in some], pa.list_(pa.int64())),
                    pa.array([[parts[i][1] for i in c] for c in some], pa.list_(pa.int64()))],
                    ["sequence_id", "ids", "n_ids", "cu_seqlens", "doc_ids", "starts"])
                number += len(some)

        block, size = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(coder.ids(text.as_py()), end).astype(kind)
                block.append((doc, ids))
                size += len(ids)
                if size >= block_ids:
                    yield from emit(block)
                    block, size = [], 0
        if block:
            yield from emit(block)

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        pack, "sequence_id long, ids binary, n_ids int, cu_seqlens array<int>, doc_ids array<long>, starts array<long>")


def with_positions(packed: DataFrame) -> DataFrame:
    """Packed sequences with ``positions``: the number of each id in its segment, restarting at 0 with every segment."""
    return packed.withColumn("positions", F.flatten(F.transform(
        F.arrays_zip(F.slice("cu_seqlens", 1, F.size("cu_seqlens") - 1).alias("a"),
                     F.slice("cu_seqlens", 2, F.size("cu_seqlens") - 1).alias("b")),
        lambda s: F.sequence(F.lit(0), s["b"] - s["a"] - 1))))


def write_matrices(packed: DataFrame, path: str) -> None:
    """Write packed sequences with their position numbers as Parquet."""
    with_positions(packed).write.option("compression", "zstd").parquet(path)


def packed_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All of ``documents`` as packed rows of 1024 ids with segment bounds and position numbers."""
    return with_positions(pack_matrices(read_table(spark, folder, "documents"), default_tokenizer()))
