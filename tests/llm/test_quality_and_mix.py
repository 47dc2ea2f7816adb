"""The quality classifier on held-out rows, and the source mix against its targets."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from cellcast.llm.mixing import capped_shares, mix_sources, route_words
from cellcast.llm.quality import isotonic, quality_scores


def test_classifier_tells_held_out_rows_apart(spark):
    draw = random.Random(4)
    rows = []
    for i in range(600):
        words = ["".join(draw.choices("abcdefgh", k=draw.randrange(3, 9))) for _ in range(40)]
        rows.append((i, " ".join(words) if i % 2 else " ".join(w.upper() + "!!" for w in words[:9] * 3), i % 2))
    docs = spark.createDataFrame([(i, t, "a", 0.5) for i, t, _ in rows] + [(600, None, "a", 0.5), (601, "", None, None), (None, "x", "a", 0.1)],
                                 "doc_id long, text string, label string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (601, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_scores(docs, labels).collect()}
    assert len(got) == 603
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i in range(602))
    held = [got[i].predicted == q for i, _, q in rows if got[i].held_out]
    assert len(held) > 100 and np.mean(held) > 0.97
    assert got[600].score == got[601].score


def test_classifier_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality_scores(docs, labels).collect()} == {0.5}
    assert quality_scores(docs.where("doc_id > 5"), labels).count() == 0


def test_isotonic_curve_rises():
    curve = isotonic(np.zeros(5), np.array([0.0, 3, 1, 4, 4]), np.array([4.0, 4, 4, 4, 5]))
    assert np.allclose(curve, [0, 0.5, 0.5, 8 / 9, 8 / 9])


def test_shares_and_routes():
    assert capped_shares([100, 100, 10], [1, 1, 2], 200, 2) == [90, 90, 20]
    # The middle pattern belongs to both sources and makes up for what the first lacks.
    assert route_words([((0,), 10), ((0, 1), 20), ((1,), 50)], [30, 40], 2) == [10, 20, 40]
    assert route_words([((0,), 10)], [50], 2) == [20]


def test_mix_meets_its_targets(spark):
    draw = random.Random(5)
    rows = [(i, "w " * draw.randrange(1, 60), draw.choice(["a", "b", None]), 7) for i in range(900)]
    rows += [(900, None, "a", 7), (901, "", "c", 7), (902, "w " * 5000, "b", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mix = lambda parts: mix_sources(docs.repartition(parts), sources=F.array("source"), weights=(3, 1, 2)).drop("row").collect()
    got = mix(3)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix(5)))
    size = {i: len((t or "").split()) for i, t, *_ in rows}
    assert {r.doc_id: r["size"] for r in got} == size
    assert all(r.taken <= 2 * r["size"] for r in got)
    source = {i: s for i, _, s, _ in rows}
    for name in ("a", "b", None):
        own = [r for r in got if source[r.doc_id] == name]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60
    assert mix_sources(docs.where("doc_id < 0"), sources=F.array("source"), weights=(1,)).count() == 0
