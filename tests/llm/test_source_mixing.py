"""Mixing sources: targets against a direct computation, copies against their bounds."""

from __future__ import annotations

import random
import re
from collections import Counter

from barline.llm.source_mixing import draw_copies, mix_sources


def shared(sizes: dict, weights: dict, most: int) -> dict:
    """Share everything by weight, fill up sources that cannot take more, and share the rest again."""
    left, rest, out = dict(sizes), float(sum(sizes.values())), {}
    while left:
        level = rest / sum(weights[s] for s in left)
        full = [s for s in left if most * left[s] <= level * weights[s]]
        if not full:
            return out | {s: level * weights[s] for s in left}
        for s in full:
            out[s] = float(most * left.pop(s))
            rest -= out[s]
    return out


def test_targets_and_taken_words(spark):
    made = random.Random(5)
    docs = [(i, " \t".join(["w"] * made.choice([1, 7, 50, 50, 50, 900])) + made.choice(["", " ", "\n"]),
             made.choice(["big"] * 30 + ["Z", "é", None] * 4 + ["a"])) for i in range(4000)]
    docs += [(5000, None, "big"), (5001, "", "a"), (5002, " \x0b ", "only blanks"), (5003, "one word", "tiny")]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, source string, size int").repartition(7)
    rows = {r.doc_id: r for r in mix_sources(frame).collect()}
    assert len(rows) == len(docs)
    size = {i: len(re.findall("[^ \t-\r]+", t or "")) for i, t, _ in docs}
    sources = Counter()
    for i, _, s in docs:
        sources[s] += size[i]
    order = sorted((s for s in sources if s is not None), key=lambda s: [ord(c) for c in s]) + [None]
    want = shared(sources, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, 3)
    taken = Counter()
    for i, _, s in docs:
        r = rows[i]
        assert r["size"] == size[i] and r.source_size == sources[s] and abs(r.target - want[s]) < 1e-6 * (1 + want[s])
        assert r.taken == r.copies * r["size"] <= 3 * r["size"]
        taken[s] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1.2 * 900 for s in sources)
    again = {r.doc_id: r.taken for r in mix_sources(frame.repartition(3)).collect()}
    assert again == {i: r.taken for i, r in rows.items()}


def test_odd_rows_and_own_weights(spark):
    schema = "doc_id long, text string, source string, copies int"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(1, "a b", "x", 8), (1, "a b", "x", 8), (None, "a b", "x", 8), (2, None, None, 8), (3, "a b", "y", 8)], schema)
    weights = spark.createDataFrame([("y", 1)], "source string, weight int")
    mix = mix_sources(docs, weights)
    assert sorted((r.doc_id, r.taken) for r in mix.where("doc_id is not null").collect()) == [(1, 0), (1, 0), (2, 0), (3, 6)]
    assert [tuple(r) for r in draw_copies(docs, mix).collect()] == [(3, "a b", "y", 8)] * 3
