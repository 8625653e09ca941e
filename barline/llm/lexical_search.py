"""Ranking all documents for a set of queries by the words that they share.

Pair-bound MaxScore over an inverted index.  The index is kept in blocks of
documents, each with the postings of the queries' terms.  From it come the largest
impact of every term and, from the intersections of two terms' postings, the largest
impact that both have in one document.  A query's terms are ordered from common to
rare; as long as the bounds of the first ones, taken pair by pair, stay below the
score that the last place needs, documents that hold only those are skipped.  A pair's
joint bound is tighter than the sum of its terms' own, so more documents are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barline.llm.fingerprints import Texts, distinct, slices
from barline.llm.storage import Steps
from barline.llm.tables import read_table

BEST = 50
BLOCK_DOCUMENTS = 8192
BLOCK_POSTINGS = 1 << 20
# Blocks in which each query is searched in full first, to learn what score the last place needs.
FIRST_BLOCKS = 16
# Text of queries searched together; more take several passes over the documents.
QUERY_BYTES = 8 << 20

# Terms are runs of ASCII letters and digits and of all other characters; A-Z count as a-z.
_TERM_BYTES = np.full(256, 0x20, np.uint8)
for _first, _last, _to in (("0", "9", "0"), ("a", "z", "a"), ("A", "Z", "a")):
    _TERM_BYTES[ord(_first):ord(_last) + 1] = np.arange(ord(_last) - ord(_first) + 1) + ord(_to)
_TERM_BYTES[128:] = np.arange(128, 256)


def text_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each term, and the term count before each text."""
    plain = Texts(_TERM_BYTES[texts.data], texts.bounds, texts.first)
    start, end, bounds = plain.words()
    return plain.word_codes(start, end), bounds


def _ranges(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """All numbers of the half-open ranges, one range after the other."""
    count = stop - start
    return np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)


@dataclass
class Block:
    """Postings of the queries' terms in some documents, sorted by term and document."""

    ids: pa.Array
    size: np.ndarray
    start: np.ndarray
    doc: np.ndarray
    times: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch, row: int, terms: int) -> Block:
        ids, size, term, doc, times = (c[row] for c in batch.columns)
        term, doc, times = (np.frombuffer(x.as_buffer(), np.int32) for x in (term, doc, times))
        return cls(ids.values, size.values.to_numpy(), np.searchsorted(term, np.arange(terms + 1)), doc, times)


def _blocks(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """The index: one row for each block of documents that hold any term at all."""
    def pack(ids: list, size: list, term: list, doc: list, times: list) -> pa.RecordBatch:
        term, doc, times = map(np.concatenate, (term, doc, times))
        order = np.argsort(term, kind="stable")
        return pa.RecordBatch.from_arrays(
            [pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(pa.int64())), pa.array([np.concatenate(size)], pa.list_(pa.int64())),
             *(pa.array([x[order].astype(np.int32).tobytes()], pa.binary()) for x in (term, doc, times))],
            ["ids", "size", "term", "doc", "times"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe = np.zeros(1 << 18, bool)
        maybe[vocabulary & np.uint64((1 << 18) - 1)] = True
        parts, held, postings = [], 0, 0
        for batch in batches:
            for texts in slices(batch.column(1)):
                codes, bounds = text_terms(texts)
                size = np.diff(bounds)
                filled = size > 0
                at = np.flatnonzero(maybe[codes & np.uint64((1 << 18) - 1)])
                term = np.searchsorted(vocabulary, codes[at])
                known = vocabulary[np.minimum(term, len(vocabulary) - 1)] == codes[at] if len(vocabulary) else at < 0
                at, term = at[known], term[known]
                place = (np.cumsum(filled) - 1)[np.searchsorted(bounds, at, "right") - 1]
                pair, times = np.unique(place * max(len(vocabulary), 1) + term, return_counts=True)
                doc, term = np.divmod(pair, max(len(vocabulary), 1))
                ids = batch.column(0).slice(texts.first, len(texts)).filter(pa.array(filled))
                parts.append((ids, size[filled], term, doc + held, times))
                held, postings = held + len(ids), postings + len(pair)
                if held >= BLOCK_DOCUMENTS or postings >= BLOCK_POSTINGS:
                    yield pack(*map(list, zip(*parts)))
                    parts, held, postings = [], 0, 0
        if held:
            yield pack(*map(list, zip(*parts)))

    return docs.select("doc_id", "text").mapInArrow(index, "ids array<long>, size array<long>, term binary, doc binary, times binary")


class Queries:
    """The terms of all queries, from common to rare, with what the index tells about them."""

    def __init__(self, terms: list[np.ndarray]):
        self.vocabulary = distinct(np.concatenate([*terms, np.zeros(0, np.uint64)]))
        self.terms = [np.searchsorted(self.vocabulary, t) for t in terms]

    def weigh(self, documents: int, length: int, holders: np.ndarray) -> None:
        """Take the collection's figures and pair up neighbouring terms of each query."""
        self.documents, self.length = documents, length
        self.weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
        self.terms = [t[np.lexsort((t, self.weight[t]))] for t in self.terms]
        pairs = [np.column_stack([t[:-1:2], t[1::2]]) for t in self.terms]
        every, number = np.unique(np.concatenate([*pairs, np.zeros((0, 2), np.int64)]), axis=0, return_inverse=True)
        self.pairs = every
        self.pair_numbers = np.split(number.ravel(), np.cumsum([len(p) for p in pairs])[:-1]) if pairs else []

    def bound(self, single: np.ndarray, joint: np.ndarray) -> None:
        """Take the largest impacts of terms and of pairs; bound what each query's first terms can add up to."""
        pair = np.maximum(joint, single[self.pairs].max(1)) if len(self.pairs) else joint
        self.reach = []
        for terms, numbers in zip(self.terms, self.pair_numbers):
            whole = np.append(0, np.cumsum(pair[numbers]))
            reach = np.zeros(len(terms) + 1, np.int64)
            reach[::2] = whole[:len(reach[::2])]
            reach[1::2] = whole[:len(reach[1::2])] + single[terms[::2]]
            self.reach.append(reach)

    def impacts(self, block: Block) -> np.ndarray:
        """What each posting adds to its document's score."""
        size, back = np.unique(block.size, return_inverse=True)
        share = np.array([50 + 50 * int(n) * self.documents // self.length for n in size], np.int64)[back]
        times = block.times.astype(np.int64)
        return np.repeat(self.weight, np.diff(block.start)) * (1_000_000_000 * times // (1000 * times + 20 * share[block.doc]))


def joint_impacts(block: Block, impact: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """For each pair of terms, the largest sum of their impacts in a document that holds both; else 0."""
    most, own, last = np.zeros(len(pairs), np.int64), np.zeros(len(block.size), np.int64), -1
    for i, (a, b) in enumerate(pairs):
        if a != last:
            own[:] = 0
            own[block.doc[block.start[a]:block.start[a + 1]]] = impact[block.start[a]:block.start[a + 1]]
            last = a
        first = own[block.doc[block.start[b]:block.start[b + 1]]]
        both = first > 0
        if both.any():
            most[i] = (first + impact[block.start[b]:block.start[b + 1]])[both].max()
    return most


def search_block(block: Block, impact: np.ndarray, terms: np.ndarray, reach: np.ndarray,
                 needed: int) -> tuple[np.ndarray, np.ndarray]:
    """All documents of a block that score at least ``needed`` (and above 0) for a query, with their scores."""
    # Documents that hold none but the first terms cannot reach the score.
    skipped = int(np.searchsorted(reach, needed)) - 1 if needed > 0 else 0
    skipped = min(max(skipped, 0), len(terms))
    at = _ranges(block.start[terms[skipped:]], block.start[terms[skipped:] + 1])
    # Scores stay far below 2**53, so these sums are exact.
    score = np.bincount(block.doc[at], impact[at], len(block.size)).astype(np.int64)
    found = np.flatnonzero((score > 0) & (score + reach[skipped] >= needed))
    score = score[found]
    for i in range(skipped - 1, -1, -1):
        start, stop = block.start[terms[i]], block.start[terms[i] + 1]
        if not len(found):
            break
        if start < stop:
            place = start + np.minimum(np.searchsorted(block.doc[start:stop], found), stop - start - 1)
            score = score + np.where(block.doc[place] == found, impact[place], 0)
        open_ = score + reach[i] >= needed
        found, score = found[open_], score[open_]
    return found, score


def _statistics(blocks: DataFrame, terms: int) -> tuple[int, int, int, np.ndarray]:
    """Number of blocks, of documents and of all their terms, and how many documents hold each query term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms + 3, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block.read(batch, row, terms)
                found += np.concatenate([np.diff(block.start), [1, len(block.size), block.size.sum()]])
        key = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(found[key])], ["key", "n"])

    found = np.zeros(terms + 3, np.int64)
    for key, n in blocks.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n")).collect():
        found[key] = n
    return *map(int, found[terms:]), found[:terms]


def _bounds(blocks: DataFrame, queries: Queries, every: int, best: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Largest impact of each term and pair, and a score that each query's last place reaches."""
    terms, pairs = len(queries.vocabulary), len(queries.pairs)
    first = terms + pairs

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most, key, value = np.zeros(first, np.int64), [], []
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block.read(batch, row, terms)
                impact = queries.impacts(block)
                held = np.flatnonzero(np.diff(block.start))
                if len(held):
                    most[held] = np.maximum(most[held], np.maximum.reduceat(impact, block.start[held]))
                most[terms:] = np.maximum(most[terms:], joint_impacts(block, impact, queries.pairs))
                # Each query's turn comes in one of ``every`` blocks.
                turn = int(block.size.sum() + len(block.doc)) % every
                for q in range(turn, len(queries.terms), every):
                    _, score = search_block(block, impact, queries.terms[q], np.zeros(len(queries.terms[q]) + 1), 0)
                    score = -np.sort(-score)[:best]
                    key.append(np.full(len(score), first + q))
                    value.append(score)
        held = np.flatnonzero(most)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([held, *key])), pa.array(np.concatenate([most[held], *value]))],
                                         ["key", "value"])

    place = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("value")))
    rows = (blocks.mapInArrow(measure, "key long, value long").withColumn("place", place)
            .where(F.col("place") == F.when(F.col("key") < first, 1).otherwise(best)).collect())
    found = np.zeros(first + len(queries.terms), np.int64)
    for key, value, _ in rows:
        found[key] = value
    return np.split(found, [terms, first])


def _search(blocks: DataFrame, queries: Queries, needed: np.ndarray, best: int) -> DataFrame:
    """Each task's best documents for every query, none of them below the score ``needed``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = needed.copy()
        kept = [(pa.array([], pa.int64()), np.zeros(0, np.int64)) for _ in queries.terms]
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block.read(batch, row, len(queries.vocabulary))
                impact = queries.impacts(block)
                for q, terms in enumerate(queries.terms):
                    found, score = search_block(block, impact, terms, queries.reach[q], least[q])
                    if len(found):
                        ids = pa.concat_arrays([kept[q][0], block.ids.take(pa.array(found))])
                        score = np.concatenate([kept[q][1], score])
                        order = np.lexsort((ids.fill_null(np.iinfo(np.int64).max).to_numpy(), -score))[:best]
                        kept[q] = ids.take(pa.array(order)), score[order]
                        if len(order) == best:
                            least[q] = max(least[q], score[order[-1]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(kept)), [len(s) for _, s in kept])), pa.concat_arrays([i for i, _ in kept]),
             pa.array(np.concatenate([s for _, s in kept]))], ["query", "doc_id", "score"])

    return blocks.mapInArrow(search, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``best`` documents for the text of each item, by the terms that they share.

    A document's score sums, over the item's distinct terms, the term's rarity times
    its saturated frequency in the document, all in whole numbers.  Returns
    ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores rank by
    ``doc_id``, null last.  Documents that score 0 are not ranked.

    Null and empty texts hold no terms: such an item has no rows.  Every row of
    ``docs`` is a document of its own.  Equal items count once; different texts with
    one ``item_id`` are ranked each for itself.  Other columns are not returned.
    """
    steps = Steps(docs.sparkSession, "lexical-search")
    items = items.select("item_id", "text").where("text != ''").distinct()
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes)
    ranked = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == part).collect()
        codes = []
        for texts in slices(pa.array([r.text for r in rows], pa.string())):
            terms, bounds = text_terms(texts)
            codes += [distinct(terms[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        queries = Queries(codes)
        blocks = steps.write(_blocks(docs, queries.vocabulary), f"index_{part}")
        count, documents, length, holders = _statistics(blocks, len(queries.vocabulary))
        if not documents:
            break
        queries.weigh(documents, length, holders)
        single, joint, needed = _bounds(blocks, queries, max(1, count // FIRST_BLOCKS), best)
        queries.bound(single, joint)
        found = steps.write(_search(blocks, queries, needed, best), f"found_{part}")
        steps.drop(f"index_{part}")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
        names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], "query long, item_id long")
        ranked = ranked.unionByName(found.withColumn("rank", place).where(F.col("rank") <= best).join(names, "query")
                                    .select("item_id", "rank", "doc_id", "score"))
    return ranked


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each item of ``benchmark``."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
