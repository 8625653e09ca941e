"""Token counts of the sections of a text, from one encoding of the whole.

Encoding sections one by one gives other tokens than encoding the document, so
their counts do not add up.  Here each document is encoded once; the token's
character spans are joined to the sections' intervals, and a token that crosses
a boundary counts for one section by a stated rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.llm.tables import read_table
from barline.llm.tokens import Encoder, default_tokenizer, encoder
from barline.session import ship_package


def line_starts(data: np.ndarray) -> np.ndarray:
    """Bytes at which lines begin; a line keeps its line feed."""
    starts = np.append(0, np.flatnonzero(data == 10) + 1)
    return starts[starts < len(data)]


def with_fields(docs: DataFrame, fields: list[str], separator: str = "\n") -> DataFrame:
    """Join text columns to one ``text`` and list each of them in ``sections``.

    Returns ``doc_id``, ``text`` and ``sections``, whose items are named for the
    columns.  Null and empty fields hold no characters and get no separator.
    """
    texts = [F.coalesce(F.col(f"`{f}`"), F.lit("")) for f in fields]
    parts = [F.when(text != "", F.concat(text, F.lit(separator))).otherwise("") for text in texts]
    sections, begin = [], F.lit(0).cast("long")
    for name, text, part in zip(fields, texts, parts):
        sections.append(F.struct(F.lit(name).alias("section"), begin.alias("begin"), (begin + F.length(text)).alias("stop")))
        begin = begin + F.length(part)
    return docs.select("doc_id", F.concat(*parts).alias("text"), F.array(*sections).alias("sections"))


def with_sections(docs: DataFrame, sections: DataFrame) -> DataFrame:
    """Add to each document the list of its rows in ``sections`` (``doc_id``, ``section``, ``begin``, ``stop``).

    Returns ``doc_id``, ``text`` and ``sections``.  Documents without such rows stay,
    with a null list.  A document's list travels in one row, as its text does.
    """
    lists = (sections.where("doc_id is not null").groupBy("doc_id")
             .agg(F.sort_array(F.collect_list(F.struct("begin", "stop", "section"))).alias("sections")))
    return docs.select("doc_id", "text").join(lists, "doc_id", "left")


def _token_characters(coder: Encoder, text: str, crossing: str) -> np.ndarray:
    """The character of ``text`` that each token counts for, in ascending order."""
    if not text:
        return np.zeros(0, np.int64)
    ends = np.cumsum(coder.width[coder.ids(text)])
    byte = np.append(0, ends[:-1]) if crossing == "first" else ends - 1
    # A token may begin inside a character.
    return np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)[byte] - 1


def count_listed_sections(docs: DataFrame, tokenizer: str, crossing: str = "first") -> DataFrame:
    """Count the tokens of every section that the column ``sections`` of ``docs`` lists.

    Its items have ``section`` (of any simple type), ``begin`` and ``stop``, in
    characters of ``text`` from 0, ``stop`` excluded.  Sections may overlap, nest and
    leave gaps.  A token counts for each section that holds its ``first`` or ``last``
    character.  Returns one row per section: ``doc_id``, ``section``, ``begin``,
    ``stop``, ``n_tokens`` and ``doc_tokens``; and for each document one row without
    ``begin`` and ``stop`` that counts the tokens outside all its sections.  Sections
    that lack a bound, end before they begin or lie outside the text hold no tokens.
    Null and empty texts have no tokens, repeated rows are counted each, and a missing
    ``doc_id`` stays null.
    """
    if crossing not in ("first", "last"):
        raise ValueError("crossing must be 'first' or 'last'")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        for batch in batches:
            found = []
            for i, text in enumerate(batch.column(1)):
                at = _token_characters(coder, text.as_py() or "", crossing)
                listed = batch.column(2).slice(i, 1).flatten()
                name, begin, stop = (pa.concat_arrays([x, pa.nulls(1, x.type)]) for x in listed.flatten())
                low, high = (np.searchsorted(at, x.slice(0, len(listed)).fill_null(0).to_numpy()) for x in (begin, stop))
                high = np.where(begin.is_valid().to_numpy(False)[:-1] & stop.is_valid().to_numpy(False)[:-1],
                                np.maximum(low, high), low)
                # Sections open at each token: those that began less those that stopped.
                held = np.cumsum(np.bincount(low, minlength=len(at) + 1) - np.bincount(high, minlength=len(at) + 1))
                outside = np.count_nonzero(held[:len(at)] == 0)
                rows = len(name)
                found.append(pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0)[i].as_py()] * rows, pa.int64()), name, begin, stop,
                     pa.array(np.append(high - low, outside), pa.int64()), pa.array(np.full(rows, len(at)), pa.int64())],
                    schema.names))
            if found:
                yield from pa.Table.from_batches(found).combine_chunks().to_batches()

    item = docs.schema["sections"].dataType.elementType
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("section", item["section"].dataType),
                           *(T.StructField(c, T.LongType()) for c in ("begin", "stop", "n_tokens", "doc_tokens"))])
    listed = F.transform("sections", lambda x: F.struct(x["section"].alias("section"), x["begin"].cast("long").alias("begin"),
                                                        x["stop"].cast("long").alias("stop")))
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text", F.filter(listed, lambda x: x.isNotNull()).alias("sections")).mapInArrow(count, schema)


def count_section_tokens(docs: DataFrame, tokenizer: str, crossing: str = "first") -> DataFrame:
    """Count the tokens of every line of every document.

    A token that crosses a boundary counts for the line of its ``first`` or
    ``last`` character.  The counts of a document's lines add up to its token
    count.  Returns one row per line: ``doc_id``, ``section`` (from 0),
    ``begin`` and ``stop`` (characters), ``n_tokens`` and ``doc_tokens``.  A
    null or empty text gives one row with an empty section and no tokens.
    Repeated rows and rows without ``doc_id`` are counted like all others.
    Other columns of ``docs`` are not returned.
    """
    if crossing not in ("first", "last"):
        raise ValueError("crossing must be 'first' or 'last'")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        for batch in batches:
            parts = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                data = np.frombuffer(text.encode(), np.uint8)
                starts = line_starts(data) if len(data) else np.zeros(1, np.int64)
                ends = np.cumsum(coder.width[coder.ids(text)])
                token = np.append(0, ends[:-1]) if crossing == "first" else ends - 1
                # A token may begin inside a character; sections never do.
                tokens = np.bincount(np.searchsorted(starts, token[:len(ends)], "right") - 1, minlength=len(starts))
                chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                bounds = chars[np.append(starts, len(data))]
                parts.append((np.full(len(starts), doc), np.arange(len(starts)), bounds[:-1], bounds[1:], tokens,
                              np.full(len(starts), len(ends))))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*parts)],
                                                 ["doc_id", "section", "begin", "stop", "n_tokens", "doc_tokens"])

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, section long, begin long, stop long, n_tokens long, doc_tokens long")


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every line of ``documents``."""
    return count_section_tokens(read_table(spark, folder, "documents"), default_tokenizer())
