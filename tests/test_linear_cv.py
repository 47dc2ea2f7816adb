"""Linear cross-validation against a brute-force NumPy fit per region, target and fold."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcast import columns as C
from cellcast.operators.linear import fit_groups
from cellcast.plans import cross_validate as cv
from cellcast.plans import queries
from cellcast.plans.training_table import training_table
from cellcast.session import cut_lineage
from cellcast.sources.observations import observations, read_observations


def _r2(y, p):
    sst = ((y - y.mean()) ** 2).sum()
    if sst == 0:
        return 1.0 if np.all(y == p) else 0.0
    return 1 - ((y - p) ** 2).sum() / sst


def test_linear_cv_matches_numpy(spark, smallest):
    obs = observations(read_observations(spark, smallest))
    assembled = cut_lineage(cv.assemble_features(training_table(obs)))
    sided = cv.with_sides(assembled)
    scores, coefs = cv.linear_cv(sided)
    got = {(r[C.REGION], r["target"], r["foldNumber"], r["data_set"]): r["r2_score"]
           for r in scores.collect()}
    cond = {(r[C.REGION], r["target"], r["foldNumber"]): r["condition"] for r in coefs.collect()}
    rows = sided.toPandas()
    checked = 0
    for (region, target, fold), grp in rows.groupby([C.REGION, "target", "foldNumber"]):
        if cond.get((region, target, fold), np.inf) > 1e8:
            continue
        train = grp[grp.data_set == C.TRAIN_SIDE]
        x = np.vstack(train.features.to_numpy())
        design = np.column_stack([np.ones(len(x)), x])
        beta, *_ = np.linalg.lstsq(design, train.label.to_numpy(), rcond=None)
        for side, part in grp.groupby("data_set"):
            xs = np.column_stack([np.ones(len(part)), np.vstack(part.features.to_numpy())])
            want = _r2(part.label.to_numpy(), xs @ beta)
            assert got[(region, target, fold, side)] == pytest.approx(want, rel=1e-6, abs=1e-6)
            checked += 1
    assert checked > 0


@pytest.mark.parametrize("condition", [1e2, 1e5, 1e8])
def test_nearly_collinear_features_keep_their_precision(spark, condition):
    rng = np.random.default_rng(8)
    u, v = rng.normal(size=(2, 600))
    x = np.column_stack([5 + u, 5 + u + v / condition, rng.normal(size=600)])
    y = 3 + x @ np.array([1.0, 2.0, -1.0])
    df = spark.createDataFrame([(1, *map(float, row), float(z)) for row, z in zip(x, y)], "g int, a double, b double, c double, y double")
    fit = fit_groups(df.repartition(9), ["g"], [F.col(c) for c in "abc"], F.col("y")).first()
    centred = x - x.mean(axis=0)
    want = np.linalg.lstsq(centred, y - y.mean(), rcond=None)[0]
    assert fit.condition > condition / 10
    assert fit.coefficients == pytest.approx(want.tolist(), rel=1e-6)


def test_ridge_matches_its_closed_form(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(50, 2))
    y = 1 + x @ np.array([2.0, -1.0]) + rng.normal(size=50)
    df = spark.createDataFrame([(1, *map(float, row), float(z)) for row, z in zip(x, y)], "g int, a double, b double, y double")
    fit = fit_groups(df.repartition(4), ["g"], [F.col("a"), F.col("b")], F.col("y"), penalty=3.0).first()
    c = x - x.mean(axis=0)
    want = np.linalg.solve(c.T @ c + 3 * np.eye(2), c.T @ (y - y.mean()))
    assert fit.coefficients == pytest.approx(want.tolist())
    assert fit.intercept == pytest.approx(y.mean() - x.mean(axis=0) @ want)


def test_a_constant_feature_gets_no_weight(spark):
    rows = [(1, float(i), 0.1, 3.0 * i + 2) for i in range(1000)]
    df = spark.createDataFrame(rows, "g int, a double, b double, y double").repartition(7)
    fit = fit_groups(df, ["g"], [F.col("a"), F.col("b")], F.col("y")).first()
    assert fit.coefficients == pytest.approx([3.0, 0.0], abs=1e-9)
    assert fit.intercept == pytest.approx(2.0, abs=1e-6)


def test_linear_jobs_cover_every_region_and_target(spark, smallest):
    rows = queries.assemble_features(spark, smallest).select(C.REGION, "target").distinct().collect()
    groups = {(r[C.REGION], r["target"]) for r in rows}
    fits = queries.fit_linear(spark, smallest).collect()
    assert sorted((r[C.REGION], r["target"]) for r in fits) == sorted(groups)
    for job, target in ((queries.cv_linear_beta, C.BETA.name), (queries.cv_linear_alpha, C.ALPHA.name)):
        scored = {(r[C.REGION], r["foldNumber"]) for r in job(spark, smallest).where(F.col("data_set") == C.TRAIN_SIDE).collect()}
        assert scored == {(region, fold) for region, t in groups if t == target for fold in range(C.N_FOLDS)}
