"""Toxicity, benchmark leaks, url rules, similar vectors and the pipeline."""

from __future__ import annotations

import os
import random
import re

import numpy as np

from barline.llm.decontamination import find_leaks
from barline.llm.near_vectors import cell_plan, near_vector_groups, needed_collisions
from barline.llm.toxicity import in_test_fold, score, toxicity_scores, train
from barline.llm.url_rules import judge_urls


def test_toxicity_on_the_test_fold(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if not r.toxic]
    assert np.mean(toxic) > 0.7 and np.mean(clean) < 0.02


def test_toxicity_of_odd_texts(spark):
    # Insults are made up for the test.
    docs = spark.createDataFrame(
        [(i, t, "x") for i, t in enumerate([*["you are a zorgblat"] * 20, *["you are a friend"] * 60, None, "", "ZORGBLAT", "é"])],
        "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(80)] + [(81, None)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in score(docs, train(docs, labels)).collect()}
    assert len(found) == 84 and all(0 <= s <= 1 for s in found.values())
    assert found[82] > 0.3 > max(found[80], found[81], found[50])
    unlabelled = train(docs, labels.where("false"))
    assert {r.score for r in score(docs, unlabelled).collect()} == {0.0}
    assert score(docs.where("false"), unlabelled).count() == 0
    assert docs.where(in_test_fold()).count() < 84


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    common = [word() for _ in range(15)]
    prose = lambda n: [rng.choice(common) if rng.random() < 0.5 else word() for _ in range(n)]
    items = [(i, " ".join(prose(rng.choice([6, 20, 50, 150])))) for i in range(40)]
    docs, expected = [], set()
    for d in range(120):
        text = prose(rng.choice([0, 50, 400]))
        if d % 3 == 0:
            i = rng.randrange(40)
            at = rng.randint(0, len(text))
            text[at:at] = items[i][1].upper().split() if d % 2 else items[i][1].split()
            expected.add((d, i))
        if d % 3 == 1:  # half an item is no leak
            part = items[d % 40][1].split()
            text += part[:len(part) // 2]
        docs.append((d, rng.choice([" ", "\n"]).join(text), 0.5))
    docs += [(200, None, 0.5), (201, "", 0.5)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, score double")
    table = spark.createDataFrame([*items, (90, None), (91, ""), (90, None)], "item_id long, text string")
    for size in (1 << 20, 2000):
        found = [(r.doc_id, r.item_id) for r in find_leaks(docs, table, bytes_per_pass=size).collect()]
        assert len(found) == len(set(found)) and set(found) == expected
    assert find_leaks(docs, table.where("false")).count() == 0
    assert find_leaks(docs.where("false"), table).count() == 0


def test_items_with_junk_glued_to_an_end_or_a_changed_last_word(spark):
    # The items and the corrupted copies are made up for the test.
    words = [[f"{name}{i}" for i in range(18)] for name in ("river", "stone", "cloud", "maple")]
    items = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(words)], "item_id long, text string")
    river, stone = (" ".join(w) for w in words[:2])
    docs = spark.createDataFrame([
        (0, f"some text before {river}%%% and after"), (1, f"some text before###{stone}%%% and after"),
        (2, " ".join([*words[2][:-1], "other"])), (3, " ".join(words[3][:13]) + " and then no more of it")],
        "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(0, 0), (1, 1), (2, 2)}


def test_one_changed_word_hides_no_item(spark):
    # The changed copies are made up for the test.
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in (5, 6, 8, 11, 15, 18, 24, 40)}
    docs = [(100 * n + k, " ".join(["so", *words[:k], "other", *words[k + 1:], "on"])) for n, words in items.items() for k in range(n)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i // 100) for i, _ in docs}


def test_items_with_the_same_opening_and_short_answers(spark):
    # Questions and answers are made up for the test.
    opening = " ".join(f"given{i}" for i in range(34))
    items = [(i, f"{opening} {' '.join(f'own{i}x{k}' for k in range(6))}", None) for i in range(50)]
    items.append((60, "what is the capital city of the country of france", "Paris"))
    docs = spark.createDataFrame([(1, f"before {opening} after"), (2, "Question: What is the capital city of the country of france Answer: Paris"),
                                  (3, "what is the capital city of the country of france is asked often")], "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, question string, answer string")
    for size in (1 << 20, 3000):
        found = {(r.doc_id, r.item_id) for r in find_leaks(docs, table, bytes_per_pass=size).collect()}
        assert found == {(1, i) for i in range(50)} | {(2, 60)}


def test_question_and_answer_must_both_be_there(spark):
    items = spark.createDataFrame([(1, "which animal has the longest neck of all", "that would be the giraffe of course")],
                                  "item_id long, question string, answer string")
    docs = spark.createDataFrame([
        (1, "Which animal has the longest neck of all that would be the giraffe of course"),
        (2, "which animal has the longest neck of all is a common question among children")], "doc_id long, text string")
    assert [r.doc_id for r in find_leaks(docs, items).collect()] == [1]


def expected_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        m = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1])
        host, path = re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]
    fit = [(len(h + p), len(h), h + p, v) for v, h, p in rules
           if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fit)[2:] if fit else (None, "allow")))


def test_url_rules_match_direct_comparison(spark):
    rng = random.Random(3)
    labels, paths = ["a", "a-b", "b", "com", "net", "É", "x"], ["", "/", "/a/", "/a/b", "/é"]
    host = lambda: ".".join(rng.choice(labels) for _ in range(rng.randint(1, 4)))
    rules = list({(rng.choice(["allow", "block"]), host(), rng.choice(paths)) for _ in range(60)})
    urls = [f"http{rng.choice(['', 's'])}://{host()}{rng.choice(paths)}{rng.choice(['', '?q=://x/', '#f', 'more'])}"
            for _ in range(500)]
    urls += [None, "", "no-scheme.com/a/", "http://", "http:///a/", "HTTP://A.COM/A/", "x://a.com.", "x://.com/", "x://a\n.com/a/"]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate([*urls, urls[0]])], "page_id long, url string, rule string")
    table = spark.createDataFrame(rules, "verdict string, host string, path string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, table).collect()}
    assert found == {i: expected_verdict(u, rules) for i, u in enumerate([*urls, urls[0]])}
    assert judge_urls(pages.where("false"), table).count() == 0
    assert {r.verdict for r in judge_urls(pages, table.where("false"), default="block").collect()} == {"block"}


def test_url_rules_run_without_python(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    plan = judge_urls(pages, spark.sql("SELECT 'block' AS verdict, 'com' AS host, '/' AS path"))
    text = plan._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", text)


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((30, 24))
    rows = [c + rng.standard_normal(24) * rng.choice([0.01, 0.15, 0.25]) for c in centres for _ in range(rng.integers(1, 40))]
    rows += [rows[0], rows[0] * 3, -rows[0], rows[1] * 1e-30, np.zeros(24)]
    values = [r.tolist() for r in rows] + [None, [], [float("nan")] * 24, [None] * 24, [1.0, 2.0], [2.0, 4.0]]
    ids = rng.permutation(5000)[:len(values)].tolist()
    table = spark.createDataFrame([(i, v, 1) for i, v in zip(ids, values)], "vec_id long, embedding array<double>, size int")
    links = {i: set() for i in ids}
    usable = [(i, np.array(v, float)) for i, v in zip(ids, values) if v and None not in v and np.isfinite(v).all() and any(v)]
    for i, a in usable:
        for j, b in usable:
            if i != j and len(a) == len(b):
                a1, b1 = a / np.abs(a).max(), b / np.abs(b).max()
                if a1 @ b1 / np.linalg.norm(a1) / np.linalg.norm(b1) >= 0.95:
                    links[i].add(j)
    expected = {}
    for i in ids:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        expected[i] = (len(links[i]), min(seen), min(seen) == i)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vector_groups(table).collect()}
    assert found == expected
    assert near_vector_groups(table.where("false")).count() == 0


def test_plans_keep_the_chance_of_a_miss():
    assert 8 <= needed_collisions() < 16
    for n in (0, 100, 10_000, 10_000_000):
        signs, repeats = cell_plan(n)
        assert (1 - (1 - np.arccos(0.95) / np.pi) ** signs) ** repeats < 1.1e-5


def test_pipeline(spark):
    import corpus_pipeline
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.schema.names == docs.columns
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in kept.select("doc_id").collect()}
    assert 0.5 * docs.count() < kept.count() < docs.count()
