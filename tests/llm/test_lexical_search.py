"""Ranked search against scoring every document directly."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from barline.llm import lexical_search
from barline.llm.lexical_search import rank_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def direct(docs, items, best):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n_docs, length = len(counted), sum(n for *_, n in counted)
    holders = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, n in counted:
            m = 50 + 50 * n * n_docs // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                                * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t]), i))
        ranked = sorted(x for x in scores if x[0] < 0)[:best]
        out += [(item, place, i, -s) for place, (s, i) in enumerate(ranked, 1)]
    return sorted(out)


def made_up(count, seed=3):
    made = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["Élan", "ÉLAN", "naïve", "x1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [(i, made.choice([" ", "-", ". "]).join(made.choices(words, weights, k=made.choice([1, 5, 40, 300])))) for i in range(count)]


def test_ranks_equal_direct_scores(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 40)
    docs = made_up(900) + [(1000, None), (1001, ""), (1002, " .. "), (1003, "W1 w2"), (1004, "w1 W2")]
    items = [(i, t) for i, t in made_up(30, seed=4)] + [(50, None), (51, "..."), (52, "unheard of"), (53, "ÉLAN élan w1")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(6)
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    want = direct(docs, items, 7)
    assert sorted(map(tuple, rank_documents(frame, queries, best=7).collect())) == want
    # The same when the queries are searched in several parts.
    assert sorted(map(tuple, rank_documents(frame, queries, best=7, query_bytes=6000).collect())) == want


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (3, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "a"), (None, "c")], "item_id long, text string")
    found = sorted((tuple(r)[:3] for r in rank_documents(docs, items).collect()), key=str)
    assert found == sorted([(1, 1, 2), (1, 2, 2), (1, 3, None), (None, 1, 3)], key=str)
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert rank_documents(docs, items.selectExpr("item_id", "'..' as text")).count() == 0


def test_joint_bounds_skip_more_than_single_ones():
    queries = lexical_search.Queries([np.array([10, 20, 30], np.uint64)])
    queries.weigh(100, 1000, np.array([90, 80, 2]))
    queries.bound(np.array([5, 6, 50]), np.array([7]))
    assert queries.reach[0].tolist() == [0, 5, 7, 57]  # the terms alone would give 11 and 61
