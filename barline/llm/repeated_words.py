"""Removal of long word passages that an earlier document already holds.

Level-wise doubling: windows of half the length are compared first; only where
one repeats in another document is it extended to the full length.  Candidates
at the first level are sampled by content (`fingerprints.Runs`), so a passage
gets the same candidates in every document and none is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.llm.fingerprints import Runs, running, scramble, slices, stretch
from barline.llm.spans import merge_spans, span_arrays, with_one_text, with_spans
from barline.llm.storage import Steps
from barline.llm.tables import read_table

WINDOW_WORDS = 50


def _runs(docs: DataFrame, window: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in slices(batch.column(1)):
                start, end, bounds = texts.words()
                runs = Runs(texts.word_codes(start, end), bounds, window, window // 2)
                yield pa.RecordBatch.from_arrays([
                    pa.array(runs.gram.view(np.int64)), pa.array(runs.whole.view(np.int64)),
                    pa.array(ids[texts.first + runs.text]), pa.array(runs.first.astype(np.int32)),
                    pa.array(runs.last.astype(np.int32))], ["gram", "whole", "doc_id", "first", "last"])

    return docs.select("doc_id", "text").mapInArrow(find, "gram long, whole long, doc_id long, first int, last int")


def _windows(docs: DataFrame, open_runs: DataFrame, window: int) -> DataFrame:
    """Every full-length window of the runs that stay undecided, with its fingerprint."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs = batch.column(0).to_numpy(), batch.column(2)
            offsets = np.concatenate([[0], np.cumsum(runs.value_lengths().to_numpy())])
            gram, first, last = (x.to_numpy() for x in runs.flatten().flatten())
            for texts in slices(batch.column(1)):
                start, end, bounds = texts.words()
                sums = running(texts.word_codes(start, end))
                a, b = offsets[texts.first], offsets[texts.first + len(texts)]
                text = np.repeat(np.arange(len(texts)), np.diff(offsets[texts.first:texts.first + len(texts) + 1]))
                count = last[a:b] - first[a:b] + 1
                run = np.repeat(np.arange(b - a), count)
                at = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + first[a:b][run]
                place = bounds[text[run]] + at
                yield pa.RecordBatch.from_arrays([
                    pa.array(gram[a:b][run]), pa.array(scramble(stretch(sums, place, place + window)).view(np.int64)),
                    pa.array(ids[texts.first + text[run]]), pa.array(at.astype(np.int32))],
                    ["gram", "code", "doc_id", "at"])

    lists = open_runs.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "first", "last")).alias("runs"))
    return (docs.select("doc_id", "text").join(lists, "doc_id")
            .mapInArrow(extend, "gram long, code long, doc_id long, at int"))


def repeated_word_spans(docs: DataFrame, steps: Steps, window: int = WINDOW_WORDS) -> DataFrame:
    """Spans of words (doc_id, begin, stop) covered by windows that also start in a smaller ``doc_id``.

    A document counts once however often it repeats a window itself.  Only one
    document of those that share a whole run is extended further, so large
    groups of copies are settled by aggregates.
    """
    runs = _runs(docs, window)
    grams = steps.write(
        runs.groupBy("gram").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                 (F.min("whole") != F.max("whole")).alias("differ"))
        .where("low < high").select("gram", "differ"), "grams")
    shared = steps.write(runs.join(grams, "gram"), "shared_runs")
    holders = steps.write(
        shared.groupBy("gram", "whole").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                            F.first("differ").alias("differ")), "holders")
    held = shared.drop("differ").join(holders.where("differ or low < high"), ["gram", "whole"])
    copied = held.where("doc_id > low")
    undecided = held.where("differ and doc_id = low").select("gram", "doc_id", "first", "last")
    windows = steps.write(_windows(docs, undecided, window), "windows")
    sources = steps.write(windows.groupBy("gram", "code").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                          .where("low < high").drop("high"), "sources")
    extended = windows.join(sources, ["gram", "code"]).where("doc_id > low")
    spans = steps.write(
        copied.select("doc_id", F.col("first").alias("begin"), (F.col("last") + window).alias("stop"))
        .unionAll(extended.select("doc_id", F.col("at").alias("begin"), (F.col("at") + window).alias("stop"))), "spans")
    steps.drop("grams", "shared_runs", "holders", "windows", "sources")
    return spans


def remove_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS, *others: str) -> DataFrame:
    """Remove every word covered by a ``window``-word passage that a smaller ``doc_id`` also holds.

    Words are runs of anything but space and tab to carriage return, compared
    unchanged.  Windows are judged on the input, not on what is left.  Returns
    one row per document: ``doc_id``, ``text`` (the untouched text where
    nothing was removed, else the kept words joined by single spaces),
    ``n_words``, ``n_removed`` and ``kept_sha256`` (of the kept words joined by
    single spaces).  A null text counts as having no words and stays null.
    Of the other columns of ``docs``, those named in ``others`` follow.  Repeated
    rows count as one document.  Rows without ``doc_id``, and those of an id that
    stands for different texts, are compared with nothing and stay whole.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, begin, stop = span_arrays(batch.column(2))
            rows = []
            for i, text in enumerate(batch.column(1)):
                words = (text.as_py() or "").encode().split()
                kept = words
                if at[i] < at[i + 1]:
                    kept, done = [], 0
                    for a, b in zip(*merge_spans(begin[at[i]:at[i + 1]], stop[at[i]:at[i + 1]])):
                        kept += words[done:a]
                        done = b
                    kept += words[done:]
                joined = b" ".join(kept)
                rows.append((joined.decode() if len(kept) < len(words) else text.as_py(), len(words),
                             len(words) - len(kept), hashlib.sha256(joined).hexdigest()))
            text, n, removed, digest = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(text, pa.string()), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(digest, pa.string()), *batch.columns[3:]], schema.names)

    steps = Steps(docs.sparkSession, "repeated-words")
    schema = T.StructType(
        [T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
         T.StructField("n_removed", T.LongType()), T.StructField("kept_sha256", T.StringType()),
         *docs.select(*others).schema.fields])
    return with_spans(docs, repeated_word_spans(with_one_text(docs, steps), steps, window), *others).mapInArrow(remove, schema)


def repeated_words_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its words, how many were removed and a digest of the rest."""
    return remove_repeated_words(read_table(spark, folder, "documents")).drop("text")
