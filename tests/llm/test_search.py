"""Benchmark passages, licence texts and nearest vectors."""

import random

import numpy as np
from pyspark.sql import functions as F

from cellcast.llm.decontaminate import benchmark_matches, common_subsequence
from cellcast.llm.hash_forest import nearest_vectors
from cellcast.llm.licence_scan import align, licence_matches, longest_rise
from cellcast.llm.licences import MIT, TEMPLATES

DOCS = "doc_id long, text string, item string, row int"


def test_benchmark_passages_exact_and_reworded(spark):
    draw = random.Random(6)
    text = lambda n: [f"w{draw.randrange(900)}" for _ in range(n)]
    items = [text(25) for _ in range(20)]
    rows = [(i, " ".join(text(150)), "x", 1) for i in range(200)]
    rows += [(1000 + i, " ".join(text(70) + q + text(70)), "x", 1) for i, q in enumerate(items)]
    reworded = [[("new" if k % 6 == 3 else w) for k, w in enumerate(q)] for q in items]
    rows += [(2000 + i, " ".join(text(40) + q + text(10)).upper(), "x", 1) for i, q in enumerate(reworded)]
    rows += [(3000, None, "x", 1), (3001, "", "x", 1), (3002, " ".join(text(60_000)), "x", 1), rows[200]]
    benchmark = spark.createDataFrame([(i, " ".join(q)) for i, q in enumerate(items)] + [(50, None), (51, "")], "item_id long, text string")
    docs = spark.createDataFrame(rows, DOCS)
    got = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark).collect()}
    assert got == {(1000 + i, i) for i in range(20)} | {(2000 + i, i) for i in range(20)}
    assert benchmark_matches(docs, benchmark.where("item_id < 0")).count() == 0
    assert benchmark_matches(docs.where("doc_id < 0"), benchmark).count() == 0


def test_copies_of_a_large_benchmark_are_found(spark):
    draw = np.random.default_rng(3)
    text = lambda n: [f"w{k}" for k in (6000 * draw.random(n) ** 2).astype(int)]
    items = [text(n) for n in draw.integers(8, 60, 4000)]
    rows = [(i, " ".join(text(70) + items[i] + text(70)), "x", 1) for i in range(0, 4000, 10)]
    benchmark = spark.createDataFrame([(i, " ".join(q)) for i, q in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_matches(spark.createDataFrame(rows, DOCS), benchmark).collect()}
    assert {(i, i) for i in range(0, 4000, 10)} - got == set()


def subsequence(a, b):
    """Length of the longest common subsequence, cell by cell."""
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for k, y in enumerate(b):
            row.append(last[k] + 1 if x == y else max(row[k], last[k + 1]))
    return row[-1]


def test_short_texts_match_as_by_brute_force(spark):
    """Copies with words replaced, among them items of very few different words; answers allow looser matches."""
    draw = random.Random(12)
    items = [[f"w{draw.randrange(300 if i % 8 else 3)}" for _ in range(draw.randrange(12, 40))] for i in range(60)]
    answers = [draw.choice(q) if i % 2 else None for i, q in enumerate(items)]
    docs = [[w if draw.random() > rate else f"w{draw.randrange(300)}" for w in q] for q in items for rate in (0, 0.15, 0.3, 0.45, 0.6)]
    benchmark = spark.createDataFrame([(i, " ".join(q), answers[i]) for i, q in enumerate(items)], "item_id long, text string, answer string")
    rows = spark.createDataFrame([(i, " ".join(d), "x", 1) for i, d in enumerate(docs)], DOCS)
    got = {(r.doc_id, r.item_id): r.covered for r in benchmark_matches(rows, benchmark, answer_column="answer").collect()}
    want = {}
    for i, d in enumerate(docs):
        for j, q in enumerate(items):
            share = subsequence(q, d) / len(q)
            if share >= 0.75 or (answers[j] in d and share >= 0.5):
                want[i, j] = share
    assert got == want


def test_common_subsequence():
    a, b = np.array([1, 2, 3, 4, 5], np.uint64), np.array([9, 2, 1, 3, 5, 5], np.uint64)
    assert common_subsequence(a, b) == 3


def test_alignment():
    assert longest_rise([3, 1, 2, 5, 4]) in ([1, 2, 3], [1, 2, 4])
    assert align([7, 1, 2, 3, 8], [1, 2, 9, 3]) == [(1, 0), (2, 1), (3, 3)]


def test_licence_texts(spark):
    reworded = MIT.replace("free of charge, ", "").replace("\n", "  ").upper()
    rows = [(1, f"some code\n{MIT}\nmore", "x", 1), (2, reworded, "x", 1), (3, "nothing here", "x", 1), (4, None, "x", 1), (5, "", "x", 1),
            (6, "(c) all rights reserved. " * 2, "x", 1), (7, MIT[:200], "x", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    got = licence_matches(docs, TEMPLATES).collect()
    assert sorted((r.doc_id, r.licence) for r in got) == [(1, "MIT"), (2, "MIT"), (6, "all-rights-reserved"), (6, "all-rights-reserved")]
    first = next(r for r in got if r.doc_id == 1)
    assert (first.coverage, first.start_word) == (1.0, 2)
    assert licence_matches(docs.where("doc_id < 0"), TEMPLATES).count() == 0


def test_neighbouring_licence_texts_are_all_found(spark):
    size = len(MIT.replace("/", " ").split())
    rows = [(i, MIT, "x", 1) for i in range(6)] + [(6, f"{MIT} {MIT}\n{MIT}", "x", 1), (7, f"{MIT[:600]} {MIT}", "x", 1)]
    got = licence_matches(spark.createDataFrame(rows, DOCS).coalesce(1), [("MIT", MIT)]).collect()
    assert sorted((r.doc_id, r.start_word) for r in got if r.doc_id < 7) == [(i, 0) for i in range(6)] + [(6, 0), (6, size), (6, 2 * size)]
    assert all(r.coverage == 1 and r.end_word - r.start_word == size for r in got if r.doc_id < 7)
    assert max(r.coverage for r in got if r.doc_id == 7) == 1


def test_every_long_licence_text_is_told_apart(spark):
    texts = [(name, text) for name, text in TEMPLATES if len(text) > 100]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, (_, text) in enumerate(texts)], DOCS)
    got = {(r.doc_id, r.licence) for r in licence_matches(docs, texts).collect()}
    names = [name for name, _ in texts]
    assert {"BSD-3-Clause", "MPL-2.0", "Unlicense", "CC0-1.0"} <= set(names)
    assert got == {*enumerate(names), (names.index("BSD-3-Clause"), "BSD-2-Clause")}


def test_nearest_vectors(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(300, 8))
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None), (401, [0.0] * 8), (402, [None] + [1.0] * 7), (403, [float("nan")] * 8), (404, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("id", F.lit("x"))
    got = {}
    for r in nearest_vectors(table, queries=F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    assert sorted(got) == list(range(0, 300, 20))
    for q, found in got.items():
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        assert found == [(k + 1, i) for k, i in enumerate(best)]
    assert nearest_vectors(table.where("vec_id < 0"), queries=F.lit(True)).count() == 0
