"""Ordinary least squares with an intercept, per group, by a distributed QR decomposition.

A linear fit needs only the triangular factor R of its rows: features and label
after their means are taken off. Every partition reduces its rows of a group to
a factor of a few numbers; factors are stacked and reduced again in a tree until
one is left per group, which holds the whole fit. All folds of all regions are
fitted in the same jobs. Unlike cross products, factors don't square the
condition number, so nearly collinear features keep their precision.

Among several minimisers the one of least norm on scaled, centred features is
taken, and b = mean(y) - mean(x).beta.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Directions in which the scaled features vary less than this share of their widest are rounding.
CUTOFF = 1e-12
# A feature whose spread is below this share of its mean is constant but for rounding.
CONSTANT_SPREAD = 1e-10
# Factors of a group that one task stacks at most, unless more partitions than its square hold the group.
FAN_IN = 256

Frames = Iterator[pd.DataFrame]


def _factors(keys: list[str], width: int) -> Callable[[Frames], Frames]:
    """One triangular factor per group (``_r``, row after row) of all rows or factors of a partition."""
    def run(frames: Frames) -> Frames:
        held: dict[tuple, np.ndarray] = {}
        for frame in frames:
            for key, part in frame.groupby(keys, dropna=False):
                rows = np.concatenate([*part["_r"]]).reshape(-1, width)
                held[key] = np.linalg.qr(np.vstack([held.get(key, rows[:0]), rows]), mode="r")
        yield pd.DataFrame([[*key, r.ravel()] for key, r in held.items()], columns=[*keys, "_r"])
    return run


def triangular_factors(df: DataFrame, group_cols: Sequence[str], features: Sequence[Column], label: Column) -> DataFrame:
    """Per group: row count, means, and the factor of (1, centred features, centred label)."""
    keys, columns = list(group_cols), [*features, label]
    base = df.select(*keys, *[c.cast("double").alias(f"_c{i}") for i, c in enumerate(columns)])
    means = F.array(*[F.avg(f"_c{i}") for i in range(len(columns))])
    # One row per group; the groups are regions times folds and targets.
    groups = F.broadcast(base.groupBy(*keys).agg(F.count("*").alias("n_rows"), means.alias("_means")))
    centred = F.array(F.lit(1.0), *[F.col(f"_c{i}") - F.col("_means")[i] for i in range(len(columns))])
    rows = base.join(groups, keys).select(*keys, centred.alias("_r"))
    schema, reduce = rows.schema, _factors(keys, len(columns) + 1)
    some = rows.mapInPandas(reduce, schema).repartition(*keys, F.pmod(F.xxhash64("_r"), F.lit(FAN_IN)))
    return some.mapInPandas(reduce, schema).repartition(*keys).mapInPandas(reduce, schema).join(groups, keys)


def _solve(keys: list[str], penalty: float) -> Callable[[Frames], Frames]:
    def fit(means: np.ndarray, n_rows: int, factor: np.ndarray) -> tuple[float, list[float], int, float]:
        # Without its first row and column the factor knows nothing of an intercept.
        p = len(means) - 1
        x, y = np.split(factor.reshape(-1, p + 2)[1:, 1:], [p], axis=1)
        spread = np.linalg.norm(x, axis=0)
        varies = spread > CONSTANT_SPREAD * np.abs(means[:p]) * np.sqrt(n_rows)
        x = np.where(varies, x, 0.0)
        sizes = np.linalg.svd(x, compute_uv=False)
        condition = float(sizes[0] / sizes[-1]) if len(sizes) == p and sizes[-1] > 0 else float("inf")
        x, y = np.vstack([x, np.sqrt(penalty) * np.eye(p)]), np.append(y, np.zeros(p))
        scale = np.linalg.norm(x, axis=0)
        scale[scale == 0] = 1.0
        beta = np.linalg.lstsq(x / scale, y, rcond=CUTOFF)[0] / scale
        return float(means[p] - means[:p] @ beta), beta.tolist(), n_rows, condition

    def run(frames: Frames) -> Frames:
        for frame in frames:
            fits = [fit(*row) for row in zip(frame["_means"], frame["n_rows"], frame["_r"], strict=True)]
            fitted = pd.DataFrame(fits, columns=["intercept", "coefficients", "n_rows", "condition"])
            yield pd.concat([frame[keys].reset_index(drop=True), fitted], axis=1)
    return run


def fit_groups(df: DataFrame, group_cols: Sequence[str], features: Sequence[Column], label: Column,
               penalty: float = 0.0) -> DataFrame:
    """Coefficients per group: group columns, intercept, coefficients, n_rows, condition.

    A ``penalty`` adds that many times the sum of squared coefficients to the
    error (ridge regression). ``condition`` is that of the centred features.
    """
    factors = triangular_factors(df, group_cols, features, label)
    schema = T.StructType([factors.schema[c] for c in group_cols]
                          + [T.StructField("intercept", T.DoubleType()),
                             T.StructField("coefficients", T.ArrayType(T.DoubleType())),
                             T.StructField("n_rows", T.LongType()),
                             T.StructField("condition", T.DoubleType())])
    return factors.mapInPandas(_solve(list(group_cols), penalty), schema)


def predict(coefficients: Column, intercept: Column, features: Sequence[Column]) -> Column:
    """b + x . beta as a Spark expression."""
    out = intercept
    for i, f in enumerate(features):
        out = out + coefficients.getItem(i) * f.cast("double")
    return out
