"""Rows without an id, repeated rows and ids, and further columns named like the operators' own."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barline.llm.best_fit_packing import pack_matrices
from barline.llm.decontamination import find_leaks
from barline.llm.fingerprints import SLICE_BYTES
from barline.llm.histogram_packing import pack_documents
from barline.llm.near_duplicates import near_duplicate_groups
from barline.llm.near_vectors import near_vector_groups
from barline.llm.repeated_bytes import remove_repeated_bytes
from barline.llm.repeated_words import remove_repeated_words
from barline.llm.token_counts import count_section_tokens
from barline.llm.tokens import default_tokenizer, encoder
from barline.llm.toxicity import train, without_toxic

OTHERS = ["lang", "source", "n_chars", "spans", "others", "n_removed", "n_words", "key", "cell", "component", "kept", "count"]


def passage(name: str, words: int) -> str:
    return " ".join(f"{name}{i}" for i in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, passage("a", 80)), (1, passage("a", 80)),  # a repeated row
            (2, passage("b", 80)), (2, passage("c", 80)),  # one id for two texts
            (None, passage("a", 80)), (None, None), (3, None), (4, ""),
            (5, "before " + passage("a", 80)), (6, "x " + passage("b", 80))]
    return (spark.createDataFrame(rows, "doc_id long, text string")
            .withColumns({c: F.lit(7).cast("int") if c == "n_chars" else F.lit("other") for c in OTHERS}))


def by_id(df, *cols):
    return sorted((tuple(r) for r in df.select("doc_id", *cols).collect()), key=str)


def test_repeated_words(docs):
    assert by_id(remove_repeated_words(docs), "n_words", "n_removed") == sorted(
        [(1, 80, 0)] * 2 + [(2, 80, 0)] * 2 + [(3, 0, 0), (4, 0, 0), (5, 81, 80), (6, 81, 0), (None, 0, 0), (None, 80, 0)], key=str)


def test_repeated_bytes(docs):
    size = len(passage("a", 80))
    found = by_id(remove_repeated_bytes(docs), "n_bytes", "n_removed")
    assert found == sorted([(1, size, size)] * 2 + [(2, size, 0)] * 2 + [
        (3, 0, 0), (4, 0, 0), (5, size + 7, size), (6, size + 2, 0), (None, 0, 0), (None, size, 0)], key=str)


def test_near_duplicates(docs):
    assert by_id(near_duplicate_groups(docs), "component_id", "kept") == sorted(
        [(1, 1, True)] * 2 + [(2, 2, True)] * 2 + [(3, 3, True), (4, 4, True), (5, 1, False), (6, 2, False)]
        + [(None, None, True)] * 2, key=str)


def test_leaks(spark, docs):
    items = spark.createDataFrame([(1, passage("b", 40)), (None, passage("a", 30)), (None, passage("a", 30)), (2, None)],
                                  "item_id long, text string")
    assert by_id(find_leaks(docs, items), "item_id") == sorted(
        [(1, None)] * 2 + [(None, None), (5, None), (2, 1), (6, 1)], key=str)


def test_tokens_of_every_row_are_packed_and_counted(docs):
    ids = encoder(default_tokenizer()).ids
    expected = Counter()
    for r in docs.collect():
        expected[r.doc_id] += len(ids(r.text))
    ends = Counter(r.doc_id for r in docs.collect())
    pieces, segments, lines = Counter(), Counter(), Counter()
    for r in pack_documents(docs, default_tokenizer()).collect():
        pieces[r.doc_id] += r.length
    for r in pack_matrices(docs, default_tokenizer()).collect():
        for doc, a, b in zip(r.doc_ids, r.cu_seqlens, r.cu_seqlens[1:]):
            segments[doc] += b - a
    for r in count_section_tokens(docs, default_tokenizer()).collect():
        lines[r.doc_id] += r.n_tokens
    assert pieces == segments == expected + ends
    assert lines == expected


def test_texts_longer_than_a_slice(spark):
    """Texts above the size that is read at once are compared like all others."""
    rng = random.Random(8)
    long = " ".join(str(rng.randrange(10 ** 6)) for _ in range(450_000))
    assert len(long) > SLICE_BYTES
    docs = spark.createDataFrame([(1, long), (2, passage("new", 90) + " " + long), (3, passage("c", 80))], "doc_id long, text string")
    assert by_id(near_duplicate_groups(docs), "component_id") == [(1, 1), (2, 1), (3, 3)]
    assert by_id(remove_repeated_words(docs), "n_words", "n_removed") == [(1, 450_000, 0), (2, 450_090, 450_000), (3, 80, 0)]
    assert by_id(remove_repeated_bytes(docs), "n_removed") == [(1, len(long)), (2, len(long)), (3, 0)]


def test_near_vectors(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.01]), (None, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns(
        {c: F.lit(1) for c in ("doc_id", "size", "component", "vector", "n_links")})
    found = sorted((tuple(r) for r in near_vector_groups(vectors).collect()), key=str)
    assert found == sorted([(1, 1, 1, True)] * 2 + [(2, 1, 1, False), (None, 0, None, True)]
                           + [(i, 0, i, True) for i in (3, 4, 5)], key=str)


def test_pipeline_stages_keep_rows_and_columns(spark, docs, scratch_dir):
    import corpus_pipeline
    spark.createDataFrame([(None, 1), (6, None)], "doc_id long, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    spark.createDataFrame([(1, None), (2, passage("b", 60))], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    # Only one of the repeated rows stays; a leak takes its own row along, not others with its id.
    left = {"toxicity": 10, "near_duplicates": 7, "repeated_passages": 10, "benchmark_leaks": 8}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns == docs.columns
        assert kept.count() == left[name]
    assert corpus_pipeline.pack(spark, docs, scratch_dir).count() == 10


def test_toxic_rows_without_an_id_are_dropped(spark):
    # Insults are made up for the test.
    texts = [*["you are a zorgblat"] * 20, *["you are a friend"] * 60]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    model = train(docs, spark.createDataFrame([(i, int(i < 20)) for i in range(80)], "doc_id long, toxic int"))
    odd = spark.createDataFrame([(1, None, "you are a zorgblat"), (2, None, "you are a friend"), (3, 7, None), (4, 7, "a zorgblat")],
                                "score int, doc_id long, text string")
    assert sorted(r.score for r in without_toxic(odd, model).collect()) == [2, 3]
