"""Finding benchmark items in training texts.

The benchmark items form a BM25 inverted index, and every passage of every
training text is a query.  As in block-max WAND, upper bounds decide where scoring
can be skipped: no item reaches its threshold without one of its heaviest terms,
and a block of items is skipped if its best weights for the passage's terms do
not add up to the lowest threshold in it.  An item's threshold is the least that a
passage can score which repeats enough of its words, so the index loses no leak.
What is retrieved counts as a leak if the passage repeats enough of both the item's
question and its answer, or of the whole item where the two are not told apart.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm.fingerprints import Texts, distinct, running, scramble, slices, stretch
from barline.llm.storage import Steps
from barline.llm.tables import read_table

SHINGLE_WORDS = 5
OVERLAP = 0.8
PASSAGE_WORDS = 64
# Text of items indexed at once; a larger benchmark takes several passes over the texts.
BYTES_PER_PASS = 4 << 20
_BLOCK = 16


def item_words(questions: pa.Array, answers: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Codes of the words of each item's question and answer."""
    def codes(column: pa.Array) -> Iterator[np.ndarray]:
        for texts in slices(column):
            start, end, bounds = texts.words()
            found = texts.word_codes(start, end, lower=True)
            yield from (found[a:b] for a, b in zip(bounds[:-1], bounds[1:]))

    return list(zip(codes(questions), codes(answers)))


class ItemIndex:
    """BM25 weights of benchmark items, each scaled so that an item scores 1 against itself.

    ``terms`` are the distinct word codes of the items, ascending, and ``holders`` tells
    how many of all ``count`` items of the benchmark hold each.
    """

    def __init__(self, ids: list[int | None], parts: list[tuple[np.ndarray, np.ndarray]], terms: np.ndarray,
                 holders: np.ndarray, count: int, mean_length: float, overlap: float = OVERLAP):
        words = [np.concatenate(p) for p in parts]
        # Items with the same most frequent words lie in the same blocks.
        own_terms = [np.searchsorted(terms, distinct(w)) for w in words]
        common = [int(t[np.argmax(holders[t])]) for t in own_terms]
        order = sorted(range(len(words)), key=lambda i: (common[i], i))
        self.ids = [ids[i] for i in order]
        self.parts = [parts[i] for i in order]
        self.words = [words[i] for i in order]
        self.terms = terms
        self.longest = max([PASSAGE_WORDS, *map(len, self.words)])
        rare = np.log1p((count - holders + 0.5) / (holders + 0.5))
        term, item, weight, heavy = [], [], [], []
        self.threshold, self.needed = np.zeros(len(order)), np.zeros(len(order))
        for i, w in enumerate(self.words):
            own, n = np.unique(w, return_counts=True)
            at = np.searchsorted(terms, own)
            x = rare[at] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(w) / mean_length))
            x /= x.sum()
            # What a leak may lack weighs most if it is the words with the highest weight for each time they occur.
            dear = np.argsort(-x / n, kind="stable")
            lacking = np.diff(np.minimum(np.append(0, np.cumsum(n[dear])), (1 - overlap) * len(w) + 1e-6))
            self.threshold[i] = 1 - (x[dear] * lacking / n[dear]).sum() - 1e-9
            # The other terms together stay below half the threshold; the heaviest must add the rest.
            down = np.argsort(-x, kind="stable")
            rest = 1 - np.cumsum(x[down])
            most = int(np.argmax(rest < max(self.threshold[i] / 2, 1e-12))) + 1
            self.needed[i] = self.threshold[i] - max(rest[most - 1], 0) - 1e-9
            heavy.append(np.isin(np.arange(len(at)), down[:most]))
            term.append(at)
            item.append(np.full(len(at), i))
            weight.append(x)
        term, item, weight = (np.concatenate([*x, np.zeros(0)]) for x in (term, item, weight))
        by_term = np.argsort(term, kind="stable")
        chosen = np.concatenate([*heavy, np.zeros(0, bool)])[by_term]
        self.heavy_start = np.searchsorted(term[by_term][chosen], np.arange(len(terms) + 1))
        self.heavy_item = item[by_term][chosen].astype(np.int64)
        self.heavy_weight = weight[by_term][chosen]
        self.start = np.searchsorted(term[by_term], np.arange(len(terms) + 1))
        self.item, self.weight = item[by_term].astype(np.int64), weight[by_term]
        self.block_most = np.zeros((len(terms), -(-len(order) // _BLOCK)), np.float32)
        np.maximum.at(self.block_most, (term.astype(np.int64), item.astype(np.int64) // _BLOCK), weight.astype(np.float32))
        self.block_threshold = np.minimum.reduceat(self.threshold, np.arange(0, len(order), _BLOCK))
        # A small table that tells most words outside the index apart by their last bits.
        self.maybe = np.zeros(1 << 18, bool)
        self.maybe[terms & np.uint64((1 << 18) - 1)] = True

    def promising(self, passage: np.ndarray, term: np.ndarray) -> np.ndarray:
        """Passages in which an item's heaviest terms leave the threshold in reach."""
        own = distinct(passage * len(self.terms) + term)
        passage, term = own // len(self.terms), own % len(self.terms)
        at, row = _postings(self.heavy_start, term)
        pair, back = np.unique(passage[row] * len(self.ids) + self.heavy_item[at], return_inverse=True)
        total = np.bincount(back, self.heavy_weight[at], len(pair))
        return np.unique(pair[total >= self.needed[pair % len(self.ids)]] // len(self.ids))

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items that score at least the threshold for a passage with these (distinct) terms."""
        blocks = self.block_most[terms].sum(0) >= self.block_threshold - 1e-5
        if not blocks.any():
            return []
        at, _ = _postings(self.start, terms)
        item = self.item[at]
        open_items = blocks[item // _BLOCK]
        total = np.bincount(item[open_items], self.weight[at[open_items]], len(self.ids))
        return [(int(i), float(total[i])) for i in np.flatnonzero((total > 0) & (total >= self.threshold))]

    def overlap(self, i: int, passage: np.ndarray) -> tuple[float, float]:
        """Shares of the question's and of the answer's words that the passage repeats; 1 for a part without words."""
        return tuple(repeated_share(part, passage) if len(part) else 1.0 for part in self.parts[i])


def repeated_share(words: np.ndarray, passage: np.ndarray) -> float:
    """Share of ``words`` that lie in word sequences of the passage, or at the same distance from one.

    Sequences have five words, and half as many as there are where that is less, so
    that one changed word never hides all of them.
    """
    size = min(SHINGLE_WORDS, max(1, len(words) // 2))
    grams, place = np.unique(_grams(words, size), return_index=True)
    there = _grams(passage, size)
    at = np.minimum(np.searchsorted(grams, there), len(grams) - 1)
    hit = np.flatnonzero(grams[at] == there)
    covered = np.zeros(len(words), bool)
    for shift in np.unique(hit - place[at[hit]]):
        first, last = max(0, -shift), min(len(words), len(passage) - shift)
        covered[first:last] |= words[first:last] == passage[first + shift:last + shift]
        if covered.all():
            break
    return float(covered.mean())


def _postings(start: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all postings of ``terms``, and for each the position of its term."""
    count = start[terms + 1] - start[terms]
    row = np.repeat(np.arange(len(terms)), count)
    return np.arange(len(row)) + (start[terms] - np.cumsum(count) + count)[row], row


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    if len(words) < size:
        return words[:0]
    return scramble(stretch(running(words), slice(0, len(words) - size + 1), slice(size, None)))


def _leaks(texts: Texts, index: ItemIndex, overlap: float) -> dict[tuple[int, int], tuple[float, float, float]]:
    """(text, item) pairs of a slice that count as leaks, with score and overlaps."""
    start, end, bounds = texts.words()
    codes = texts.word_codes(start, end, lower=True)
    at = np.flatnonzero(index.maybe[codes & np.uint64((1 << 18) - 1)])
    term = np.minimum(np.searchsorted(index.terms, codes[at]), len(index.terms) - 1)
    known = index.terms[term] == codes[at]
    at, term = at[known], term[known]
    found: dict[tuple[int, int], tuple[float, float, float]] = {}
    # Passages overlap by half, so that the longest item lies whole in one of them.
    step = index.longest
    before = np.cumsum(np.append(0, -(-np.diff(bounds) // step)))
    text = np.searchsorted(bounds, at, "right") - 1
    part = (at - bounds[text]) // step
    passage, inner = before[text] + part, part > 0
    for p in index.promising(np.append(passage, passage[inner] - 1), np.append(term, term[inner])):
        t = int(np.searchsorted(before, p, "right")) - 1
        a = bounds[t] + (p - before[t]) * step
        b = min(a + 2 * step, bounds[t + 1])
        for i, score in index.search(np.unique(term[np.searchsorted(at, a):np.searchsorted(at, b)])):
            question, answer = index.overlap(i, codes[a:b])
            if min(question, answer) >= overlap - 1e-9:
                found[t, i] = max(found.get((t, i), (0.0,)), (score, question, answer))
    return found


def item_indexes(items: DataFrame, overlap: float = OVERLAP, bytes_per_pass: int = BYTES_PER_PASS) -> Iterator[Broadcast]:
    """The index of a benchmark, in parts of about ``bytes_per_pass`` bytes of text; all weigh words over all items."""
    spark = items.sparkSession
    steps = Steps(spark, "benchmark-leaks")
    named = "question" in items.columns
    items = items.select("item_id", F.coalesce("question" if named else "text", F.lit("")).alias("question"),
                         F.coalesce("answer" if named else F.lit(None), F.lit("")).alias("answer")).distinct()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = item_words(batch.column(1), batch.column(2))
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array([len(q) + len(a) for q, a in words], pa.int64()),
                pa.array([distinct(np.concatenate(p)).view(np.int64) for p in words], pa.list_(pa.int64()))],
                ["item_id", "question", "answer", "length", "terms"])

    items = steps.write(items.mapInArrow(read, "item_id long, question string, answer string, length long, terms array<long>")
                        .where("length > 0"), "items")
    count, mean_length, size = items.agg(F.count("*"), F.avg("length"), F.sum(F.octet_length("question") + F.octet_length("answer"))).first()
    passes = -(-(size or 0) // bytes_per_pass)
    part_of = F.pmod(F.xxhash64("question", "answer"), F.lit(passes))
    holders = (items.select(part_of.alias("part"), F.explode("terms").alias("term")).groupBy("term")
               .agg(F.count("*").alias("holders"), F.collect_set("part").alias("parts")))
    for part in range(passes):
        rows = items.where(part_of == part).select("item_id", "question", "answer").toArrow()
        if rows.num_rows:
            known = holders.where(F.array_contains("parts", F.lit(part).cast("long"))).select("term", "holders").toArrow()
            terms = known["term"].to_numpy().view(np.uint64)
            order = np.argsort(terms)
            parts = item_words(*(rows[c].combine_chunks() for c in ("question", "answer")))
            yield spark.sparkContext.broadcast(ItemIndex(rows["item_id"].to_pylist(), parts, terms[order],
                                                         known["holders"].to_numpy()[order], count, mean_length, overlap))
    steps.drop("items")


def find_leaks(docs: DataFrame, items: DataFrame, overlap: float = OVERLAP, bytes_per_pass: int = BYTES_PER_PASS) -> DataFrame:
    """Every document that repeats a benchmark item.

    ``items`` has ``item_id`` and either ``question`` and ``answer`` or ``text``,
    which then counts as a question without an answer.  A leak repeats at least
    the share ``overlap`` of the question's words and of the answer's within one
    passage (see ``repeated_share``), A-Z lower-cased.  Returns ``doc_id``,
    ``item_id``, ``score`` (the share of the item's own BM25 score),
    ``question_overlap`` and ``answer_overlap`` (1 for a part that the item does not
    have), one row per document and item; a null ``doc_id`` or ``item_id`` is reported
    as null, and a repeated document once for each of its rows.  Null or empty texts
    and items match nothing; other columns are not returned.

    What is found does not depend on how many passes the benchmark takes.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"

    def search(index: Broadcast) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0)
                for texts in slices(batch.column(1)):
                    leaks = _leaks(texts, index.value, overlap)
                    if leaks:
                        columns = zip(*((ids[texts.first + t].as_py(), index.value.ids[i], *x) for (t, i), x in leaks.items()))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 2 + [pa.float64()] * 3)],
                            ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return docs.select("doc_id", "text").mapInArrow(find, schema)

    found = [search(index) for index in item_indexes(items, overlap, bytes_per_pass)]
    return functools.reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_leaks(docs: DataFrame, items: DataFrame, overlap: float = OVERLAP) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark item, each judged by itself, with or without an id."""
    text = docs.columns.index("text")

    def clean(docs: DataFrame, index: Broadcast) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                good = np.ones(batch.num_rows, bool)
                for texts in slices(batch.column(text)):
                    good[[texts.first + t for t, _ in _leaks(texts, index.value, overlap)]] = False
                yield batch.filter(pa.array(good))

        return docs.mapInArrow(keep, docs.schema)

    return functools.reduce(clean, item_indexes(items, overlap), docs)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat items of ``benchmark``."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
