"""Laws of the feature jobs: row counts, partitions, independence and no leakage."""

import os

from oracle import compare
from pyspark.sql import functions as F

from cellcast import columns as C
from cellcast.operators import group_stats, split
from cellcast.operators.joins import attach_by_key
from cellcast.plans.training_table import training_table
from cellcast.sources.observations import observations, read_observations


def _obs(spark, root):
    return observations(read_observations(spark, root))


def _same(a, b):
    """Equal as multisets of rows, floats to a relative 1e-9 (summation order may differ)."""
    return compare(a.toPandas(), b.toPandas()) == []


def test_group_stats_keep_the_row_count(spark, smallest):
    obs = _obs(spark, smallest)
    assert group_stats.group_stat_features(obs).count() == obs.count()


def test_sides_partition_the_rows(spark, smallest):
    obs = _obs(spark, smallest)
    sides = split.label_sides(obs)
    counts = {r["side"]: r["count"] for r in sides.groupBy("side").count().collect()}
    assert counts["history"] + counts["train"] == obs.count()


def test_salting_does_not_change_results(spark, smallest):
    obs = _obs(spark, smallest)
    plain = group_stats.group_stat_features(obs)
    salted = group_stats.group_stat_features(obs, rows_per_task=3)
    assert _same(plain, salted)


def test_salted_join_spreads_a_hot_key(spark):
    rows = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0)], "k int, v int")
    table = spark.createDataFrame([(1, 50, "a"), (2, 1, "b")], "k int, n long, tag string")
    out = attach_by_key(rows, table, ["k"], "n", rows_per_task=7)
    assert out.count() == 51
    assert {r["tag"] for r in out.where(F.col("k") == 1).collect()} == {"a"}


def test_training_table_survives_repartitioning(spark, smallest):
    obs = _obs(spark, smallest)
    a = training_table(obs)
    b = training_table(obs.repartition(7, C.LOAD_TS))
    assert _same(a, b)


def test_regions_are_independent(spark, smallest):
    obs = _obs(spark, smallest)
    codes = sorted(r[0] for r in obs.select(C.REGION).distinct().collect())
    keep = codes[: len(codes) // 2]
    alone = training_table(obs.where(F.col(C.REGION).isin(keep)))
    together = training_table(obs).where(F.col(C.REGION).isin(keep))
    assert _same(alone, together)


def test_history_scope_does_not_leak_train_labels(spark, smallest):
    obs = _obs(spark, smallest)
    sides = split.label_sides(obs)
    changed = sides.withColumn(
        C.SCORE, F.when(F.col("side") == "train", F.col(C.SCORE) + 1000).otherwise(F.col(C.SCORE))
    ).withColumn(
        C.COUNT, F.when(F.col("side") == "train", F.col(C.COUNT) * 7 + 3).otherwise(F.col(C.COUNT))
    ).select(*obs.columns)
    feats = [*C.ROW_KEYS, *C.BETA.table_features, *C.ALPHA.table_features, "beta_level", "alpha_level"]
    a = training_table(obs, stats_scope="history").select(*feats)
    b = training_table(changed, stats_scope="history").select(*feats)
    assert _same(a, b)


def test_no_python_udf_or_cartesian_in_the_flagship(spark, smallest):
    plan = training_table(_obs(spark, smallest))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scan_pushes_filters_and_prunes_columns(spark, smallest):
    from cellcast.sources.observations import read_table, scan_region

    df = scan_region(read_table(spark, smallest, "grid_observations"), "20260101", [31110, 47110])
    plan = df.select(C.REGION, C.DATE)._jdf.queryExecution().executedPlan().toString()
    assert "In(thing_cd" in plan and "GreaterThanOrEqual(stdr_de" in plan
    assert "ReadSchema: struct<thing_cd:int,stdr_de:string>" in plan


def test_odd_tables_are_readable(spark, data_root):
    assert _obs(spark, os.path.join(data_root, "odd")).count() > 0
