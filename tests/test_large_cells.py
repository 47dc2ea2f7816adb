"""Cells that fit a task and cells that do not give the same rows, and the former are shuffled once."""

import pytest
from oracle import compare

from cellcast.operators import group_stats
from cellcast.operators.metrics import region_names
from cellcast.operators.split import midpoint_date
from cellcast.plans.cross_validate import assemble_features, stand_in_scores
from cellcast.plans.queries import lookup_one_level, temporal_split
from cellcast.plans.training_table import training_table
from cellcast.sources.observations import observations, read_observations


@pytest.mark.parametrize("how", [{}, {"stats_scope": "history"}, {"sentinel": None}])
def test_training_table_of_large_cells(spark, smallest, how):
    obs = observations(read_observations(spark, smallest))
    plain, salted = training_table(obs, **how), training_table(obs, rows_per_task=5, **how)
    assert compare(plain.toPandas(), salted.toPandas()) == []


def test_rows_are_shuffled_by_cell_only(spark, smallest):
    obs = observations(read_observations(spark, smallest))
    for df, others in ((training_table(obs), 1), (group_stats.group_stat_features(obs), 0)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        # The one other shuffle adds up the means of the districts.
        assert plan.count("ENSURE_REQUIREMENTS") <= others
        assert "SortMergeJoin" not in plan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_measures_are_looked_up_row_by_row(spark, smallest):
    plan = _plan(training_table(observations(read_observations(spark, smallest))))
    # Of nine groupings, those by humidity and temperature need every row; the others start from summed-up rows.
    row_by_row = plan.split("BroadcastExchange")[0].rpartition("ObjectHashAggregate")[2]
    assert row_by_row.count("Window [") == 2


def test_least_texts_need_no_sorted_rows(spark, smallest):
    obs = observations(read_observations(spark, smallest))
    for df in (midpoint_date(obs), region_names(obs)):
        assert "SortAggregate" not in _plan(df)


def test_rows_are_scored_once_for_all_folds(spark, smallest):
    rows = assemble_features(training_table(observations(read_observations(spark, smallest))))
    first_sums = _plan(stand_in_scores(rows)).rpartition("partial_count")[2]
    assert "posexplode" not in first_sums


def test_one_level_of_cells_that_fit_a_task(spark, smallest):
    found = lookup_one_level(spark, smallest)
    assert found.count() == temporal_split(spark, smallest).where("side = 'train'").count()
    assert {r.hit for r in found.select("hit").distinct().collect()} == {True, False}
