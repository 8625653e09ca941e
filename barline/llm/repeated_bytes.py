"""Removal of byte strings of a given length that occur more than once in a corpus.

Suffix sorting by bucket pointers: text positions start in buckets of equal
q-grams, and a bucket is refined by the bucket identifiers found at later
offsets.  Identifiers of 2q bytes come from two of q bytes, those of 4q bytes
from two of 2q, up to the full length; buckets with one member drop out.  The
positions that start in buckets are sampled by content (`fingerprints.Runs`).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm.fingerprints import BYTE_CODES, Runs, running, scramble, slices, stretch
from barline.llm.linking import whole_groups
from barline.llm.spans import merge_spans, span_arrays, with_one_text, with_spans
from barline.llm.storage import Steps
from barline.llm.tables import read_table

LENGTH = 200
GRAM = 64
# Members of a bucket refined within one task; larger buckets are refined by a shuffle.
BUCKET_ROWS = 20_000


def refined(data: np.ndarray, length: int, gram: int = GRAM) -> np.ndarray:
    """Bucket identifiers of all ``length``-byte strings in ``data``, refined from those of q-grams."""
    names = scramble(stretch(running(BYTE_CODES[data]), slice(0, len(data) - gram + 1), slice(gram, None)))
    have = gram
    while have < length:
        step = min(have, length - have)
        names = scramble(names[:-step] * np.uint64(0x9E3779B97F4A7C15) + names[step:])
        have += step
    return names


def _runs(docs: DataFrame, length: int, gram: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in slices(batch.column(1)):
                runs = Runs(texts.byte_codes(), texts.bounds, length, gram, twice=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(runs.gram.view(np.int64)), pa.array(runs.whole.view(np.int64)),
                    pa.array(ids[texts.first + runs.text]), pa.array(runs.first), pa.array(runs.last),
                    pa.array(runs.twice)], ["gram", "whole", "doc_id", "first", "last", "twice"])

    return docs.select("doc_id", "text").mapInArrow(
        find, "gram long, whole long, doc_id long, first long, last long, twice boolean")


def _stretches(docs: DataFrame, open_runs: DataFrame, length: int) -> DataFrame:
    """The bytes covered by each run that is still undecided."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(2)
            at = np.concatenate([[0], np.cumsum(runs.value_lengths().to_numpy())])
            fields = runs.flatten().flatten()
            first, last = fields[1].to_numpy(), fields[2].to_numpy()
            doc = np.repeat(batch.column(0).to_numpy(), np.diff(at))
            pieces = []
            for i, text in enumerate(batch.column(1)):
                data = memoryview(text.as_buffer())
                pieces += [bytes(data[first[k]:last[k] + length]) for k in range(at[i], at[i + 1])]
            yield pa.RecordBatch.from_arrays(
                [fields[0], pa.array(doc), fields[1], pa.array(pieces, pa.binary()), fields[3]],
                ["gram", "doc_id", "first", "bytes", "large"])

    lists = (open_runs.groupBy("doc_id")
             .agg(F.collect_list(F.struct("gram", "first", "last", "large")).alias("runs")))
    return (docs.select("doc_id", "text").join(lists, "doc_id")
            .mapInArrow(cut, "gram long, doc_id long, first long, bytes binary, large boolean"))


def _member_names(batch: pa.RecordBatch | pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Refined identifiers of all windows in a batch of stretches, and the row of each."""
    rows, names = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    base = 0
    for texts in slices(batch.column("bytes")):
        name = refined(texts.data, length) if len(texts.data) >= length else np.zeros(0, np.uint64)
        count = np.diff(texts.bounds) - length + 1
        row = np.repeat(np.arange(len(texts)), count)
        at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + texts.bounds[row]
        rows.append(row + base)
        names.append(name[at])
        base += len(texts)
    return np.concatenate(rows), np.concatenate(names)


def _refine_small(stretches: DataFrame, length: int) -> DataFrame:
    """Spans of the windows that occur twice in one bucket, for buckets that fit in a task."""
    def decide(table: pa.Table) -> pa.RecordBatch:
        gram = table.column("gram").to_numpy().view(np.uint64)
        row, name = _member_names(table, length)
        _, back, count = np.unique(scramble(name ^ scramble(gram[row])), return_inverse=True, return_counts=True)
        hit = np.flatnonzero(count[back] > 1)
        # Neighbouring windows of one run become one span.
        new = np.append(True, (np.diff(hit) > 1) | (np.diff(row[hit]) > 0))[:len(hit)]
        end = np.append(hit[:-1][new[1:]], hit[-1:])
        start = hit[new]
        at = np.arange(len(row)) - np.searchsorted(row, row)
        first, doc = table.column("first").to_numpy(), table.column("doc_id").to_numpy()
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[row[start]]), pa.array(first[row[start]] + at[start]),
             pa.array(first[row[end]] + at[end] + length)], ["doc_id", "begin", "stop"])

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            yield decide(table)

    return (stretches.where("not large").select("gram", "doc_id", "first", "bytes")
            .repartition("gram").sortWithinPartitions("gram")
            .mapInArrow(refine, "doc_id long, begin long, stop long"))


def _refine_large(stretches: DataFrame, steps: Steps, length: int) -> DataFrame:
    """The same for buckets of any size: windows are counted by key across tasks."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)):
                row, name = _member_names(part, length)
                at = np.arange(len(row)) - np.searchsorted(row, row)
                yield pa.RecordBatch.from_arrays(
                    [part.column("gram").take(pa.array(row)), pa.array(name.view(np.int64)),
                     part.column("doc_id").take(pa.array(row)), pa.array(part.column("first").to_numpy()[row] + at)],
                    ["gram", "name", "doc_id", "begin"])

    windows = (stretches.where("large").select("gram", "doc_id", "first", "bytes")
               .mapInArrow(spread, "gram long, name long, doc_id long, begin long"))
    repeated = steps.write(windows.groupBy("gram", "name").count().where("count > 1").drop("count"), "repeated")
    return windows.join(repeated, ["gram", "name"]).select("doc_id", "begin", (F.col("begin") + length).alias("stop"))


def repeated_byte_spans(docs: DataFrame, steps: Steps, length: int = LENGTH, gram: int = GRAM,
                        bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Spans of bytes (doc_id, begin, stop) covered by ``length``-byte strings that also start elsewhere.

    Runs that occur whole more than once are settled by an aggregate; one of
    them stays in its bucket for comparison with the others.
    """
    runs = _runs(docs, length, gram)
    buckets = steps.write(
        runs.groupBy("gram").agg(F.count("*").alias("n"), F.max("twice").alias("twice"))
        .where("n > 1 or twice").select("gram"), "buckets")
    shared = steps.write(runs.join(buckets, "gram"), "shared_runs")
    members = steps.write(
        shared.groupBy("gram", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("one"),
                                            F.max("twice").alias("twice")), "members")
    sizes = steps.write(members.groupBy("gram").agg(F.count("*").alias("size")).where("size > 1"), "sizes")
    copied = (shared.join(members.where("n > 1").select("gram", "whole"), ["gram", "whole"])
              .select("doc_id", F.col("first").alias("begin"), (F.col("last") + length).alias("stop")))
    undecided = (members.join(sizes, "gram", "left").where("size > 1 or (twice and n = 1)")
                 .select("gram", "one.*", (F.coalesce("size", F.lit(1)) > bucket_rows).alias("large")))
    stretches = steps.write(_stretches(docs, undecided, length), "stretches")
    spans = steps.write(copied.unionAll(_refine_small(stretches, length))
                        .unionAll(_refine_large(stretches, steps, length)), "spans")
    steps.drop("buckets", "shared_runs", "members", "sizes", "stretches", "repeated")
    return spans


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, gram: int = GRAM,
                          bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are taken as UTF-8; matches never cross documents, may overlap and
    may lie in the same document, and are judged on the input, not on what is
    left.  Returns one row per document: ``doc_id``, ``kept`` (binary, since a
    cut may fall inside a character), ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept_sha256``.  A null text counts as empty.
    Other columns of ``docs`` are not returned.  A repeated row is a document of
    its own.  Rows without ``doc_id``, and those of an id that stands for different
    texts, are compared with nothing and stay whole.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, begin, stop = span_arrays(batch.column(2))
            rows = []
            for i, text in enumerate(batch.column(1)):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                start, end = merge_spans(begin[at[i]:at[i + 1]], stop[at[i]:at[i + 1]])
                kept = b"".join(data[a:b] for a, b in zip([0, *end], [*start, len(data)])) if len(start) else data
                rows.append((kept, len(data), len(data) - len(kept), len(start), hashlib.sha256(kept).hexdigest()))
            kept, n, removed, spans, digest = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(digest, pa.string())],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    steps = Steps(docs.sparkSession, "repeated-bytes")
    return with_spans(docs, repeated_byte_spans(with_one_text(docs, steps), steps, length, gram, bucket_rows)).mapInArrow(
        remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_bytes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its bytes, the removed bytes and runs, and a digest of the rest."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).drop("kept")
