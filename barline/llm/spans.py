"""Removing marked spans from texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.llm.storage import Steps


def merge_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open spans and join those that overlap or touch."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > reach[:-1])
    return start[new], reach[np.append(np.flatnonzero(new)[1:], len(start)) - 1]


def with_one_text(docs: DataFrame, steps: Steps) -> DataFrame:
    """Id and text of the documents whose places an id can name.

    Rows without ``doc_id`` are left out, and so are all rows of an id that stands
    for different texts.  Texts are compared only where an id is repeated.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    repeated = steps.write(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    code = F.xxhash64(F.coalesce("text", F.lit("")))
    unclear = steps.write(docs.join(repeated, "doc_id").groupBy("doc_id").agg(F.min(code).alias("a"), F.max(code).alias("b"))
                          .where("a != b").select("doc_id"), "unclear_ids")
    return docs.join(unclear, "doc_id", "left_anti")


def with_spans(docs: DataFrame, spans: DataFrame, *others: str) -> DataFrame:
    """Each document's id and text with ``spans``, all its (begin, stop) pairs, or null, and ``others``."""
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "stop")).alias("spans"))
    return docs.select("doc_id", "text", *others).join(lists, "doc_id", "left").select("doc_id", "text", "spans", *others)


def span_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row offsets, begins and stops of a column of span lists; null counts as none."""
    count = np.nan_to_num(np.asarray(pa.compute.list_value_length(column).to_numpy(zero_copy_only=False), float))
    flat = column.flatten()
    at = np.concatenate([[0], np.cumsum(count)]).astype(np.int64)
    return at, flat.field(0).to_numpy(zero_copy_only=False), flat.field(1).to_numpy(zero_copy_only=False)
