"""Linear least squares against NumPy, tree families, and fold-model round trips."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcast.operators import linear
from cellcast.operators.models import LinearFoldModel


def _data(spark, n=200, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = 2.0 + x @ np.array([1.5, -0.5, 0.25]) + rng.normal(scale=0.1, size=n)
    rows = [(int(i % 2), [float(v) for v in x[i]], float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "g int, features array<double>, label double"), x, y


def test_linear_matches_lstsq(spark):
    df, x, y = _data(spark)
    feats = [F.col("features").getItem(i) for i in range(3)]
    coefs = {r["g"]: r for r in linear.fit_groups(df, ["g"], feats, F.col("label")).collect()}
    for g in (0, 1):
        xs, ys = x[g::2], y[g::2]
        design = np.column_stack([np.ones(len(xs)), xs])
        want, *_ = np.linalg.lstsq(design, ys, rcond=None)
        got = coefs[g]
        assert got["intercept"] == pytest.approx(want[0], rel=1e-6)
        assert got["coefficients"] == pytest.approx(list(want[1:]), rel=1e-6)
        assert got["n_rows"] == len(xs)


def test_linear_constant_feature_predicts_like_lstsq(spark):
    rows = [(0, [1.0, float(i)], 3.0 * i + 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "g int, features array<double>, label double")
    feats = [F.col("features").getItem(i) for i in range(2)]
    r = linear.fit_groups(df, ["g"], feats, F.col("label")).first()
    pred = [r["intercept"] + r["coefficients"][0] * 1.0 + r["coefficients"][1] * i for i in range(10)]
    assert pred == pytest.approx([3.0 * i + 1.0 for i in range(10)])


def test_linear_model_round_trip(spark, tmp_path):
    df, *_ = _data(spark, 20)
    model = LinearFoldModel(1.0, [0.5, -1.0, 2.0])
    before = [r["prediction"] for r in model.transform(df).collect()]
    model.save(spark, str(tmp_path / "lm"))
    after = [r["prediction"] for r in LinearFoldModel.load(spark, str(tmp_path / "lm")).transform(df).collect()]
    assert before == after


def brute_tree(x, y, weight, depth):
    """Fitted value of every row: the weighted mean of its leaf, every split tried one by one."""
    mean = (weight * y).sum() / weight.sum()
    best, mask = 1e-9, None
    for i in range(x.shape[1]) if depth else ():
        for cut in np.unique(x[weight > 0, i])[:-1]:
            left = x[:, i] <= cut
            gain = sum((weight[side] * y[side]).sum() ** 2 / weight[side].sum() for side in (left, ~left))
            gain -= (weight * y).sum() ** 2 / weight.sum()
            if gain > best:
                best, mask = gain, left
    out = np.full(len(y), mean)
    if mask is not None:
        out[mask] = brute_tree(x[mask], y[mask], weight[mask], depth - 1)
        out[~mask] = brute_tree(x[~mask], y[~mask], weight[~mask], depth - 1)
    return out
