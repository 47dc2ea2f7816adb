"""Grouped R², fold-score sums, model choice and the training log.

R² = 1 - SSres / SStot with SStot = n * var_pop(label). ``var_pop`` is
computed by Spark with a running central moment, so constant labels give
exactly 0; then R² is 1 when every prediction equals its label and 0
otherwise. Everything is one partial aggregation per group, so no side of a
fold is ever collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast import columns as C
from cellcast.functions.numeric import round_half_even


def r2_scores(
    df: DataFrame,
    group_cols: Sequence[str],
    label: str,
    predictions: Mapping[str, Column],
    model_col: str = "model",
) -> DataFrame:
    """Long table: one row per group and candidate with its unrounded ``r2_score``.

    ``predictions`` maps a candidate name to the column it predicts with; all
    candidates are scored in the same pass over ``df``.
    """
    y = F.col(label)
    aggs = [F.count(F.lit(1)).alias("_n"), F.var_pop(y).alias("_var")]
    names = list(predictions)
    for i, name in enumerate(names):
        p = predictions[name]
        aggs.append(F.sum((y - p) * (y - p)).alias(f"_ss{i}"))
        aggs.append(F.count(F.when(y != p, 1)).alias(f"_nd{i}"))
    wide = df.groupBy(*group_cols).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("m"), F.col(f"_ss{i}").alias("ss"), F.col(f"_nd{i}").alias("nd"))
        for i, name in enumerate(names)
    ])
    long = wide.select(*group_cols, "_n", "_var", F.explode(rows).alias("_c"))
    sstot = F.col("_n") * F.col("_var")
    r2 = F.when(sstot == 0, F.when(F.col("_c.nd") == 0, F.lit(1.0)).otherwise(F.lit(0.0))) \
        .otherwise(F.lit(1.0) - F.col("_c.ss") / sstot)
    return long.select(*group_cols, F.col("_c.m").alias(model_col), r2.alias("r2_score"))


def fold_r2_scores(
    df: DataFrame,
    group_cols: Sequence[str],
    tests: str,
    label: str,
    predictions: Mapping[str, Column | Sequence[Column]],
) -> DataFrame:
    """Like r2_scores() for both sides of every fold, without repeating a row for every fold.

    ``tests`` is an array that says for each fold whether the row is on its test
    side. A candidate predicts with one column, or with one per fold. Rows that
    share all their sides are added up first; the few sums are then combined per fold.
    """
    y = F.col(label)

    def errors(p: Column) -> Column:
        return F.struct(F.sum((y - p) * (y - p)).alias("ss"), F.count(F.when(y != p, 1)).alias("nd"))

    columns = {name: [p] if isinstance(p, Column) else list(p) for name, p in predictions.items()}
    alike = df.groupBy(*group_cols, tests).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(y).alias("_mean"), F.var_pop(y).alias("_var"),
        F.min(y).alias("_min"), F.max(y).alias("_max"),
        *[F.array(*map(errors, ps)).alias(f"_e{i}") for i, ps in enumerate(columns.values())])
    # At most one row per group and combination of sides.
    sided = alike.select("*", F.posexplode(tests).alias("foldNumber", "_test")).withColumn(
        "data_set", F.when(F.col("_test"), F.lit(C.TEST_SIDE)).otherwise(F.lit(C.TRAIN_SIDE)))
    side = [*group_cols, "foldNumber", "data_set"]
    off = F.col("_mean") - F.min("_mean").over(Window.partitionBy(*side))
    own = [F.get(f"_e{i}", F.lit(0) if len(ps) == 1 else F.col("foldNumber")) for i, ps in enumerate(columns.values())]
    found = F.array(*[F.struct(F.lit(name).alias("m"), e["ss"].alias("ss"), e["nd"].alias("nd"))
                      for name, e in zip(columns, own)])
    long = sided.withColumn("_off", off).select("*", F.explode(found).alias("_c"))
    sums = long.groupBy(*side, F.col("_c.m").alias("model")).agg(
        F.sum("_c.ss").alias("ss"), F.sum("_c.nd").alias("nd"), (F.min("_min") == F.max("_max")).alias("constant"),
        (F.sum(F.col("_n") * (F.col("_var") + F.col("_off") * F.col("_off")))
         - F.sum(F.col("_n") * F.col("_off")) * F.sum(F.col("_n") * F.col("_off")) / F.sum("_n")).alias("sstot"))
    r2 = F.when(F.col("constant"), F.when(F.col("nd") == 0, F.lit(1.0)).otherwise(F.lit(0.0))) \
        .otherwise(F.lit(1.0) - F.col("ss") / F.col("sstot"))
    return sums.select(*side, "model", r2.alias("r2_score"))


def sum_fold_scores(scores: DataFrame, group_cols: Sequence[str] = (C.REGION, "target", "model")) -> DataFrame:
    """Sum of the test-side R² over folds, and how many folds had a test side."""
    return (
        scores.where(F.col("data_set") == C.TEST_SIDE)
        .groupBy(*group_cols)
        .agg(F.sum("r2_score").alias("score_sum"), F.count(F.lit(1)).cast("int").alias("n_folds"))
    )


def select_best(
    sums: DataFrame,
    declared: Sequence[str],
    eligible: Sequence[str] | None = None,
    group_cols: Sequence[str] = (C.REGION, "target"),
) -> DataFrame:
    """The eligible candidate with the greatest score_sum per group; ties go to the first declared.

    ``sums`` has one row per group and candidate, a table bounded by the
    number of regions times candidates.
    """
    order = F.array_position(F.array(*[F.lit(d) for d in declared]), F.col("model"))
    ranked = sums
    if eligible is not None:
        ranked = ranked.where(F.col("model").isin(list(eligible)))
    w = Window.partitionBy(*group_cols).orderBy(F.col("score_sum").desc(), order.asc())
    return (
        ranked.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*group_cols, "model", "score_sum")
    )


def training_log(scores: DataFrame, names: DataFrame, run_date: str) -> DataFrame:
    """Scores rounded half to even to three decimals, labelled with run date and region name.

    ``names`` has one row per region code with its thing_nm.
    """
    out = scores.join(F.broadcast(names), C.REGION, "inner")
    return out.select(
        F.lit(run_date).alias("learning_date"),
        C.REGION_NAME,
        "target",
        "model",
        "data_set",
        F.col("foldNumber").cast("int").alias("foldNumber"),
        round_half_even("r2_score", 3).alias("r2_score"),
    )


def region_names(obs: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """One name per region code: the regions table's, else the observations' smallest.

    The regions table is the fixed dimension of names; codes missing from it
    fall back to a name stored with their observations.
    """
    # A region has few different names, and Spark would sort all rows for the least text.
    from_obs = obs.groupBy(C.REGION).agg(F.array_min(F.collect_set(C.REGION_NAME)).alias("_obs_name"))
    if regions is None:
        return from_obs.select(C.REGION, F.col("_obs_name").alias(C.REGION_NAME))
    named = regions.select(C.REGION, F.col(C.REGION_NAME).alias("_dim_name"))
    return from_obs.join(F.broadcast(named), C.REGION, "left").select(
        C.REGION, F.coalesce("_dim_name", "_obs_name").alias(C.REGION_NAME))
