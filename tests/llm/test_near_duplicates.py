"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import string

import numpy as np
import pytest

from barline.llm.linking import components, spanning_links
from barline.llm.near_duplicates import near_duplicate_groups
from barline.llm.storage import Steps


def reachable(ids, linked):
    """Smallest id reachable from each id by links."""
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def expected(rows, words, percent):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    sets = {}
    for d, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[d] = {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    ids = sorted(sets)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[:i]
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {d: (len(sets[d]), c, c == d) for d, c in reachable(ids, links).items()}


def corpus(seed):
    """Texts made up for the test: groups of edited copies around the threshold, and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 5)))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 6, 12, 40, 150]))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 12))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n"]).join(copy))
    texts += ["One", "one", "one two", "ONE TWO", "two one", "É", "é", "", None, " \t", texts[0].upper(), texts[4]]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize("seed,words,block", [(1, 2, 128), (2, 2, 3), (3, 5, 3)])
def test_groups_match_all_pairs(spark, seed, words, block):
    rows = corpus(seed)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
             for r in near_duplicate_groups(docs, words=words, block=block).collect()}
    assert found == expected(rows, words, 80)


def test_truncated_copies_of_long_texts(spark):
    # Of these texts' smallest shingle hashes, unusually many lie in the part that the copy lacks.
    names = [2874, 2981, 4183, 5160]
    text = lambda name, words: " ".join(f"{name}.{i}" for i in range(words))
    docs = spark.createDataFrame([row for n in names for row in ((n, text(n, 1000)), (n + 10_000, text(n, 801)))],
                                 "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert found == {i: i % 10_000 for n in names for i in (n, n + 10_000)}


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_spanning_links_connect_what_all_links_connect():
    rng = np.random.default_rng(5)
    for _ in range(50):
        sets = [np.unique(rng.integers(0, 12, rng.integers(1, 12))) for _ in range(rng.integers(2, 15))]
        every = [(i, j) for j in range(len(sets)) for i in range(j)
                 if 100 * len(np.intersect1d(sets[i], sets[j])) >= 60 * len(np.union1d(sets[i], sets[j]))]
        some = spanning_links(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 60)
        assert set(some) <= set(every)
        assert reachable(range(len(sets)), some) == reachable(range(len(sets)), every)


def test_estimates_use_the_smallest_values_of_the_union():
    rng = np.random.default_rng(9)
    for _ in range(200):
        # The upper half of the range shows whether values count as unsigned.
        pool = rng.integers(0, 1 << 64, 40, dtype=np.uint64)
        full = [np.unique(rng.choice(pool, rng.integers(1, 40))) for _ in range(rng.integers(2, 12))]
        union = lambda i, j: np.union1d(full[i], full[j])[:8]
        every = [(i, j) for j in range(len(full)) for i in range(j)
                 if 100 * np.isin(union(i, j), np.intersect1d(full[i], full[j])).sum() >= 40 * len(union(i, j))]
        low = [x[:8] for x in full]
        some = spanning_links(np.concatenate(low), np.cumsum([0, *map(len, low)]), 40, lowest=8)
        assert set(some) <= set(every)
        assert reachable(range(len(full)), some) == reachable(range(len(full)), every)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(239, 3), (5, 5)]
    found = components(spark.createDataFrame(links, "a long, b long"), Steps(spark, "chains"), "x").collect()
    ids = {x for pair in links if pair[0] != pair[1] for x in pair}
    assert {r.id: r.component for r in found} == reachable(ids, [x for x in links if x[0] != x[1]])
    assert len(found) == len(ids)
