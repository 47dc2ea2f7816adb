"""How often the flagship reads its input."""

from cellcast.plans import queries


def test_training_table_reads_the_observations_four_times(spark, smallest):
    # Two scans end in the written split dates and combos before the plan below is made.
    plan = queries.training_table(spark, smallest)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") <= 2


def test_sorting_reads_the_written_table(spark, smallest):
    plan = queries.sort_training_table(spark, smallest)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan


def test_exact_splits_read_the_written_keys(spark, smallest):
    for job in (queries.shuffle_split_assign_exact_size, queries.kfold_assign_exact_size):
        assert "FileScan" not in job(spark, smallest)._jdf.queryExecution().executedPlan().toString()
