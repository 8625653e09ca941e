"""Removal of repeated passages against direct comparisons of every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from barline.llm.repeated_bytes import remove_repeated_bytes
from barline.llm.repeated_words import remove_repeated_words


def corpus(seed: int) -> list[tuple[int, str | None]]:
    """Texts made up for the test: shared passages, copies, edits, periodic and odd texts."""
    rng = random.Random(seed)
    vocabulary = ["ab", "cde", "éf", "ghij", "k", "lmn", "o", "pqr", "ß", "stuv"]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passages = [prose(rng.randint(8, 70)) for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            parts.append(rng.choice(passages) if rng.random() < 0.5 else prose(rng.randint(0, 40)))
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    for _ in range(12):
        words = texts[rng.randrange(20)].split(" ")
        words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    texts += [texts[3], texts[3], texts[5], "a" * 500, "ab " * 300, "x y z " * 40 + passages[0], "", " \n\t ", None,
              passages[1] + " " + passages[1], "ab" * 100]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))


def expected_words(rows, window):
    first = {}
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    for d in sorted(words):
        for i in range(len(words[d]) - window + 1):
            first.setdefault(tuple(words[d][i:i + window]), d)
    out = {}
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < d:
                gone.update(range(i, i + window))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out[d] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def expected_bytes(rows, length):
    count = defaultdict(int)
    data = {d: (t or "").encode() for d, t in rows}
    for x in data.values():
        for i in range(len(x) - length + 1):
            count[x[i:i + length]] += 1
    out = {}
    for d, x in data.items():
        gone = bytearray(len(x))
        for i in range(len(x) - length + 1):
            if count[x[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(x, gone) if not g)
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        out[d] = (len(x), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("seed,window", [(1, 50), (2, 12), (3, 7)])
def test_words_match_direct_comparison(spark, seed, window):
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", docs_marker())
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_words(docs, window).collect()}
    assert found == expected_words(rows, window)
    assert any(removed for _, removed, _ in found.values())


@pytest.mark.parametrize("seed,length,gram,bucket_rows", [(1, 200, 64, 256), (2, 90, 64, 2), (3, 64, 20, 2)])
def test_bytes_match_direct_comparison(spark, seed, length, gram, bucket_rows):
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("gram", docs_marker())
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
             for r in remove_repeated_bytes(docs, length, gram, bucket_rows).collect()}
    assert found == expected_bytes(rows, length)
    assert any(x[1] for x in found.values())


def docs_marker():
    """A further column whose name is also used inside the operators."""
    from pyspark.sql import functions as F
    return F.lit("other")


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_words(none).count() == 0
    assert remove_repeated_bytes(none).count() == 0
