"""Fold and split assignment from the seeded row hash.

Two schemes are kept, as the score and the count are validated differently:

* k-fold (count): five disjoint folds, fold = h(seed, keys) mod 5;
* shuffle split (score): five independent 80/20 splits whose test sets may
  overlap; a row is in the test set of split k when h(seed, k, keys) < 0.2 * 2**32.

Membership comes from a hash of the row's keys, so it does not depend on row
order or partitioning, and rows with equal keys always share a side. The
exact-size variants fix the fold sizes instead, by position in hash order.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast import columns as C
from cellcast.functions.hashing import HASH_RANGE, row_hash
from cellcast.operators.positions import expand_counts, hash_order_positions


def kfold_assign(rows: DataFrame, keys: Sequence[str] = tuple(C.ROW_KEYS),
                 seed: int = C.SPLIT_SEED, n_folds: int = C.N_FOLDS) -> DataFrame:
    """Every row with its fold in 0 .. n_folds - 1."""
    return rows.withColumn("fold", F.pmod(row_hash(seed, keys), F.lit(n_folds)).cast("int"))


def shuffle_split_sides(rows: DataFrame, keys: Sequence[str] = tuple(C.ROW_KEYS),
                        seed: int = C.SPLIT_SEED, n_splits: int = C.N_FOLDS,
                        test_fraction: float = C.TEST_FRACTION) -> DataFrame:
    """Every row once per split, with foldNumber and data_set."""
    out = rows.withColumn("foldNumber", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
    h = row_hash(seed, keys, F.col("foldNumber"))
    side = F.when(h < F.lit(test_fraction * HASH_RANGE), F.lit(C.TEST_SIDE)).otherwise(F.lit(C.TRAIN_SIDE))
    return out.withColumn("data_set", side)


def kfold_sides(folded: DataFrame, n_folds: int = C.N_FOLDS) -> DataFrame:
    """Every row once per fold k: the test set of k if its fold is k, else its train set."""
    out = folded.withColumn("foldNumber", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
    side = F.when(F.col("fold") == F.col("foldNumber"), F.lit(C.TEST_SIDE)).otherwise(F.lit(C.TRAIN_SIDE))
    return out.withColumn("data_set", side)


def kfold_assign_exact_size(rows: DataFrame, keys: Sequence[str] = tuple(C.ROW_KEYS),
                            seed: int = C.SPLIT_SEED, n_folds: int = C.N_FOLDS) -> DataFrame:
    """Folds per region whose sizes differ by at most one, taken in hash order."""
    keyed = rows.select(*keys).withColumn("_h", row_hash(seed, keys))
    pos = hash_order_positions(keyed, [C.REGION], "_h", [k for k in keys if k != C.REGION])
    q, r = F.floor(F.col("n") / n_folds), F.pmod(F.col("n"), F.lit(n_folds))

    def fold_start(f: int):
        return F.lit(f) * q + F.least(F.lit(f), r)

    pieces = F.array(*[
        F.struct(
            F.lit(f).alias("fold"),
            F.greatest(F.lit(0), F.least(F.col("start") + F.col("m"), fold_start(f + 1))
                       - F.greatest(F.col("start"), fold_start(f))).alias("k"),
        )
        for f in range(n_folds)
    ])
    split = pos.select(*keys, F.explode(pieces).alias("_p")).select(
        *keys, F.col("_p.fold").cast("int").alias("fold"), F.col("_p.k").alias("_k")
    ).where(F.col("_k") > 0)
    return expand_counts(split, "_k").select(*keys, "fold")


def shuffle_split_assign_exact_size(rows: DataFrame, keys: Sequence[str] = tuple(C.ROW_KEYS),
                                    seed: int = C.SPLIT_SEED, n_splits: int = C.N_FOLDS,
                                    test_fraction: float = C.TEST_FRACTION) -> DataFrame:
    """Per region and split, exactly ceil(fraction * n) rows on the test side, in hash order."""
    keyed = rows.select(*keys).withColumn(
        "foldNumber", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1)))
    ).withColumn("_h", row_hash(seed, keys, F.col("foldNumber")))
    pos = hash_order_positions(keyed, [C.REGION, "foldNumber"], "_h",
                               [k for k in keys if k != C.REGION])
    frac = Fraction(test_fraction).limit_denominator(10_000)
    # ceil(n * p / q) in integer arithmetic, so no rounding error moves a boundary.
    n_test = F.floor((F.col("n") * frac.numerator + (frac.denominator - 1)) / frac.denominator)
    test_k = F.greatest(F.lit(0), F.least(F.col("start") + F.col("m"), n_test) - F.col("start"))
    pieces = F.array(
        F.struct(F.lit(C.TEST_SIDE).alias("data_set"), test_k.alias("k")),
        F.struct(F.lit(C.TRAIN_SIDE).alias("data_set"), (F.col("m") - test_k).alias("k")),
    )
    split = pos.select(*keys, "foldNumber", F.explode(pieces).alias("_p")).select(
        *keys, F.col("foldNumber").cast("int").alias("foldNumber"),
        F.col("_p.data_set").alias("data_set"), F.col("_p.k").alias("_k"),
    ).where(F.col("_k") > 0)
    return expand_counts(split, "_k").select(*keys, "foldNumber", "data_set")
