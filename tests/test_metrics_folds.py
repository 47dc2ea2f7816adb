"""R², model choice, and fold and split assignment."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellcast import columns as C
from cellcast.functions.hashing import row_hash
from cellcast.operators import folds
from cellcast.operators.metrics import fold_r2_scores, r2_scores, select_best


def _r2(spark, pairs):
    df = spark.createDataFrame([(1, float(y), float(p)) for y, p in pairs], "g int, y double, p double")
    return r2_scores(df, ["g"], "y", {"m": F.col("p")}).first()["r2_score"]


def test_r2_can_be_negative(spark):
    assert _r2(spark, [(1, 11), (2, 12), (3, 13)]) == pytest.approx(-149.0)


def test_r2_constant_labels(spark):
    assert _r2(spark, [(5, 5), (5, 5)]) == 1.0
    assert _r2(spark, [(5, 5), (5, 6)]) == 0.0


def test_r2_matches_definition(spark):
    pairs = [(1, 1.5), (2, 1.0), (4, 3.5), (7, 8.0)]
    ys = [y for y, _ in pairs]
    mean = sum(ys) / len(ys)
    want = 1 - sum((y - p) ** 2 for y, p in pairs) / sum((y - mean) ** 2 for y in ys)
    assert _r2(spark, pairs) == pytest.approx(want)


def test_tie_goes_to_first_declared(spark):
    sums = spark.createDataFrame(
        [(1, "t", "b", 1.0), (1, "t", "a", 1.0), (1, "t", "c", 0.5)],
        "thing_cd int, target string, model string, score_sum double")
    best = select_best(sums, ["a", "b", "c"]).first()
    assert best["model"] == "a"
    best = select_best(sums, ["a", "b", "c"], eligible=["b", "c"]).first()
    assert best["model"] == "b"


def _rows13(spark):
    # Thirteen made-up training keys in one region, one of them with NULL keys.
    data = [(1, f"202401{d:02d}", d % 24, 100 + d, 10, "Mon") for d in range(1, 13)]
    data.append((1, "20240120", None, None, None, None))
    return spark.createDataFrame(data, "thing_cd int, stdr_de string, stdr_tm int, mtr_no bigint, "
                                       "admd_cd int, day_nm string")


def test_exact_kfold_sizes(spark):
    out = folds.kfold_assign_exact_size(_rows13(spark)).collect()
    sizes = Counter(r["fold"] for r in out)
    assert sorted(sizes.values(), reverse=True) == [3, 3, 3, 2, 2]
    assert [sizes[f] for f in range(5)] == [3, 3, 3, 2, 2]


def test_exact_shuffle_split_sizes(spark):
    out = folds.shuffle_split_assign_exact_size(_rows13(spark)).collect()
    tests = Counter(r["foldNumber"] for r in out if r["data_set"] == C.TEST_SIDE)
    assert all(tests[k] == 3 for k in range(5))
    assert len(out) == 13 * 5


def test_exact_kfold_follows_hash_order(spark):
    rows = _rows13(spark)
    out = folds.kfold_assign_exact_size(rows)
    h = rows.withColumn("h", row_hash(C.SPLIT_SEED, C.ROW_KEYS)).collect()
    order = sorted(h, key=lambda r: r["h"])
    fold_of = {tuple(r[k] for k in C.ROW_KEYS): r["fold"] for r in out.collect()}
    assigned = [fold_of[tuple(r[k] for k in C.ROW_KEYS)] for r in order]
    assert assigned == sorted(assigned)


def test_kfold_is_a_partition_and_keyed(spark):
    rows = _rows13(spark).unionByName(_rows13(spark))
    out = folds.kfold_assign(rows).collect()
    assert len(out) == 26
    by_key = {}
    for r in out:
        by_key.setdefault(tuple(r[k] for k in C.ROW_KEYS), set()).add(r["fold"])
    assert all(len(v) == 1 for v in by_key.values())
    assert all(0 <= r["fold"] < 5 for r in out)


def test_hash_matches_portable_definition(spark):
    import hashlib

    df = spark.createDataFrame([(1, "20240101", None, 7, 3, "Mon")],
                               "thing_cd int, stdr_de string, stdr_tm int, mtr_no bigint, "
                               "admd_cd int, day_nm string")
    got = df.select(row_hash(2019, C.ROW_KEYS, 2).alias("h")).first()["h"]
    text = "2019:2:1:20240101::7:3:Mon"
    assert got == int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def test_fold_scores_equal_those_of_repeated_rows(spark):
    rng = random.Random(4)
    rows = [(g, [rng.random() < 0.3 for _ in range(3)], 0.1 if g == 2 else 1e6 + rng.random(), rng.random())
            for g in (1, 2) for _ in range(60)]
    df = spark.createDataFrame(rows, "g int, tests array<boolean>, y double, p double")
    by_fold = [F.col("p") * k + F.lit(0.1) * (1 - k) for k in range(3)]
    got = fold_r2_scores(df, ["g"], "tests", "y", {"one": F.col("p"), "own": by_fold}).collect()
    sided = df.select("*", F.posexplode("tests").alias("k", "test"))
    own = F.col("p") * F.col("k") + F.lit(0.1) * (1 - F.col("k"))
    want = {(r["g"], r["k"], r["test"], r["model"]): r["r2_score"] for r in r2_scores(
        sided, ["g", "k", "test"], "y", {"one": F.col("p"), "own": own}).collect()}
    assert len(got) == len(want) == 24
    for r in got:
        key = r["g"], r["foldNumber"], r["data_set"] == C.TEST_SIDE, r["model"]
        # The labels of the second group are constant: only equal predictions score.
        right = want[key] if r["g"] == 1 else float(r["model"] == "own" and r["foldNumber"] == 0)
        assert r["r2_score"] == pytest.approx(right, rel=1e-6)
