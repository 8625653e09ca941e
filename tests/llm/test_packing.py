"""Packing of token ids: exact round trips and little padding."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from barline.llm.best_fit_packing import Capacities, best_fit, pack_matrices, write_matrices
from barline.llm.histogram_packing import pack_documents, pack_histogram
from barline.llm.token_counts import count_listed_sections, count_section_tokens, with_fields, with_sections
from barline.llm.tokens import default_tokenizer, encoder


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test, with odd ones among them."""
    rng = random.Random(4)
    words = ["token", "Wörter", "the", "\n", "  ", "x1", "don't", "日本", "🙂", "word\nline"]
    out = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 30, 300, 3000]))) for _ in range(60)]
    return [*out, "", None, "a<|endoftext|>b", out[0], out[0], " " * 5000, "\r\n\r\n", "\n", "é" * 700]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(3 * i, t, "other", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string, length int")


def exact_ids(text):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def test_encoder_gives_the_tokenizers_ids(texts):
    for text in texts:
        assert encoder(default_tokenizer()).ids(text).tolist() == exact_ids(text)


def test_histogram_packing_round_trip(docs, texts):
    rows = pack_documents(docs, default_tokenizer()).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == {3 * i for i in range(len(texts))}
    for i, text in enumerate(texts):
        ids = np.array([*exact_ids(text), 0], "<u4")
        at = 0
        for r in sorted(by_doc[3 * i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024


def test_histogram_patterns_place_every_length():
    rng = random.Random(1)
    counts = Counter(rng.randint(1, 1024) for _ in range(20_000))
    patterns = pack_histogram(counts)
    placed = Counter()
    for pattern, packs in patterns:
        assert sum(pattern) <= 1024
        for length in pattern:
            placed[length] += packs
    assert placed == counts
    used = sum(n for _, n in patterns)
    assert sum(k * v for k, v in counts.items()) / (1024 * used) > 0.97


def test_capacity_search_finds_the_least_sufficient_space():
    rng = random.Random(2)
    free, tree = [], Capacities(20)
    for step in range(3000):
        if rng.random() < 0.5:
            space = rng.randint(1, 20)
            free.append(space)
            tree.add(space, step)
        else:
            length = rng.randint(1, 20)
            best = min((s for s in free if s >= length), default=None)
            found = tree.take(length)
            assert (found and found[0]) == best
            if best is not None:
                free.remove(best)


def test_best_fit_keeps_every_piece():
    lengths = np.random.default_rng(3).integers(1, 1025, 5000)
    packed = best_fit(lengths, 1024)
    assert sorted(i for p in packed for i in p) == list(range(5000))
    assert max(lengths[p].sum() for p in packed) <= 1024
    assert lengths.sum() / (1024 * len(packed)) > 0.97


def test_matrices_hold_every_document(spark, docs, texts, scratch_dir):
    packed = pack_matrices(docs, default_tokenizer(), block_ids=5000)
    found = defaultdict(dict)
    rows = packed.collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u2")
        assert len(ids) == 1024 and r.cu_seqlens[-1] == r.n_ids and not ids[r.n_ids:].any()
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:]):
            found[doc][start] = ids[a:b].tolist()
    for i, text in enumerate(texts):
        joined = [x for _, part in sorted(found[3 * i].items()) for x in part]
        assert joined == [*exact_ids(text), 50256]
    write_matrices(packed, f"{scratch_dir}/packed")
    row = spark.read.parquet(f"{scratch_dir}/packed").orderBy("sequence_id").first()
    assert row.positions == [p for a, b in zip(row.cu_seqlens, row.cu_seqlens[1:]) for p in range(b - a)]


@pytest.mark.parametrize("crossing", ["first", "last"])
def test_section_counts_follow_token_offsets(docs, texts, crossing):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    found = defaultdict(list)
    for r in count_section_tokens(docs, default_tokenizer(), crossing).collect():
        found[r.doc_id].append((r.section, r.begin, r.stop, r.n_tokens, r.doc_tokens))
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        lines = [x + "\n" for x in lines[:-1]] + ([lines[-1]] if lines[-1] or len(lines) == 1 else [])
        ends = np.cumsum([0, *map(len, lines)])
        spans = tokenizer.encode(text or "", add_special_tokens=False).offsets
        place = [a if crossing == "first" else b - 1 for a, b in spans]
        expected = [(k, a, b, sum(a <= p < b for p in place), len(spans)) for k, (a, b) in enumerate(zip(ends, ends[1:]))]
        assert sorted(found[3 * i]) == expected


@pytest.mark.parametrize("crossing", ["first", "last"])
def test_any_sections_count_tokens_by_their_characters(spark, docs, texts, crossing):
    """Sections made up for the test: overlapping, nested, empty, reversed, without bounds and beyond the text."""
    rng = random.Random(6)
    rows = []
    for i, text in enumerate(texts[:-1]):
        size = len(text or "")
        rows += [(3 * i, f"s{k}", *sorted((rng.randint(0, size), rng.randint(0, size)))) for k in range(rng.choice([0, 1, 5]))]
    rows += [(0, "reversed", 9, 2), (0, "open", 3, None), (0, None, 0, 4), (0, "beyond", 2, 10 ** 9), (None, "lost", 0, 5), (1, "no text", 0, 5)]
    sections = spark.createDataFrame(rows, "doc_id long, section string, begin int, stop int")
    found = Counter((r.doc_id, r.section, r.begin, r.stop, r.n_tokens, r.doc_tokens) for r in
                    count_listed_sections(with_sections(docs, sections), default_tokenizer(), crossing).collect())
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = Counter()
    for i, text in enumerate(texts):
        spans = tokenizer.encode(text or "", add_special_tokens=False).offsets
        place = [a if crossing == "first" else b - 1 for a, b in spans]
        own = [r[1:] for r in rows if r[0] == 3 * i]
        holds = [(lambda p, a=a, b=b: None not in (a, b) and a <= p < b) for _, a, b in own]
        expected.update((3 * i, *s, sum(map(h, place)), len(spans)) for s, h in zip(own, holds))
        expected[3 * i, None, None, None, sum(not any(h(p) for h in holds) for p in place), len(spans)] += 1
    assert found == expected


def test_fields_are_sections_of_their_joined_text(spark):
    docs = spark.createDataFrame([(1, "Höhe 🙂", None, "a body"), (2, None, "", None), (None, "x", "y", "z")],
                                 "doc_id long, title string, `sub.title` string, text string")
    joined = with_fields(docs, ["title", "sub.title", "text"])
    for r in joined.collect():
        assert [r.text[s.begin:s.stop] for s in r.sections] == {1: ["Höhe 🙂", "", "a body"], 2: ["", "", ""], None: ["x", "y", "z"]}[r.doc_id]
    counts = count_listed_sections(joined, default_tokenizer()).collect()
    assert len(counts) == 12
    for doc in (1, 2, None):
        own = [r for r in counts if r.doc_id == doc]
        assert sum(r.n_tokens for r in own) == own[0].doc_tokens
        assert (own[0].doc_tokens > 0) == (doc != 2)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(none, default_tokenizer()).count() == 0
    assert pack_matrices(none, default_tokenizer()).count() == 0
    assert count_section_tokens(none, default_tokenizer()).count() == 0
    assert count_listed_sections(with_fields(none, ["text"]), default_tokenizer()).count() == 0
