"""Named jobs over a folder of observation tables.

Every function takes a SparkSession and the folder holding the Parquet
tables (``grid_observations``, ``regions``, ``grid_cells`` ...) and returns a
DataFrame. Jobs that write files (logs, models, stores) write under the
session's output root, ``cellcast.output.root``.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcast import columns as C
from cellcast.functions.dates import parse_date, weekday_abbrev
from cellcast.operators import backoff, folds, group_stats, split
from cellcast.operators import metrics
from cellcast.operators.metrics import region_names, select_best
from cellcast.operators.metrics import training_log as make_training_log
from cellcast.operators.boosting import boost
from cellcast.operators.models import BOOSTED, TreeSettings
from cellcast.plans import cross_validate as cv
from cellcast.plans import training_table as tt
from cellcast.session import cut_lineage, output_root
from cellcast.sinks.files import join_path, read_log_csv, write_log_csv
from cellcast.sources.observations import (
    in_run_regions,
    table_path,
    observations,
    read_observations,
    read_table,
    scan_region as scan,
    with_nan_as_null,
)

DEFAULT_RUN_DATE = "20260101"


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_observations(spark, root)


def _obs(spark: SparkSession, root: str) -> DataFrame:
    return observations(_raw(spark, root))


# Sources and checks --------------------------------------------------------

def scan_region(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE,
                region_codes: list[int] | None = None) -> DataFrame:
    """Observations of the listed regions (default: in_run) for the year before run_date."""
    codes = region_codes if region_codes is not None else in_run_regions(read_table(spark, root, "regions"))
    return scan(read_table(spark, root, "grid_observations"), run_date, codes)


def date_parse_format(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct stored date string, whether it is a valid yyyyMMdd date, and its weekday."""
    raw = _raw(spark, root)
    counts = raw.where(F.col(C.DATE).isNotNull()).groupBy(C.DATE).agg(F.count(F.lit(1)).alias("n_rows"))
    d = parse_date(C.DATE)
    return counts.select(C.DATE, d.isNotNull().alias("is_valid"), d.alias("obs_date"),
                         weekday_abbrev(d).alias("weekday"), "n_rows")


# Load days merged per store batch, at least. The store does not depend on how the
# table is cut into batches; larger ones catch up with a backlog in few merges.
STORE_DAYS_PER_BATCH = 7
# The history is for audits, not for daily use, and is brought up to date in larger steps.
HISTORY_DAYS_PER_BATCH = 92


def _store_path(spark: SparkSession, root: str, name: str) -> str:
    """A folder of its own for each input table, so that stores of different tables never mix."""
    table = hashlib.sha256(table_path(root, "grid_observations").encode()).hexdigest()[:16]
    return join_path(output_root(spark), f"{name}/table={table}")


# Group statistics and the split ---------------------------------------------

def agg_cell_slot(spark: SparkSession, root: str) -> DataFrame:
    return group_stats.agg_cell_slot(_obs(spark, root))


def agg_cell_weekday(spark: SparkSession, root: str) -> DataFrame:
    return group_stats.agg_cell_weekday(_obs(spark, root))


def agg_cell_humidity(spark: SparkSession, root: str) -> DataFrame:
    return group_stats.agg_cell_humidity(_obs(spark, root))


def agg_cell_temperature(spark: SparkSession, root: str) -> DataFrame:
    return group_stats.agg_cell_temperature(_obs(spark, root))


def agg_cell(spark: SparkSession, root: str) -> DataFrame:
    return group_stats.agg_cell(_obs(spark, root))


def ratio_to_group_max(spark: SparkSession, root: str) -> DataFrame:
    return group_stats.ratio_to_group_max(_obs(spark, root))


def group_stat_features(spark: SparkSession, root: str) -> DataFrame:
    return group_stats.group_stat_features(_obs(spark, root))


def group_stat_features_history(spark: SparkSession, root: str) -> DataFrame:
    """Statistics over each region's history rows, attached to those rows."""
    obs = _obs(spark, root)
    history = split.label_sides(obs).where(F.col("side") == split.HISTORY).select(*obs.columns)
    return group_stats.group_stat_features(history)


def midpoint_date(spark: SparkSession, root: str) -> DataFrame:
    return split.midpoint_date(_obs(spark, root))


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    return split.label_sides(_obs(spark, root))


def region_split_summary(spark: SparkSession, root: str) -> DataFrame:
    return split.region_split_summary(_obs(spark, root))


# Backoff and the training table ---------------------------------------------

def _parts(spark: SparkSession, root: str, **kw) -> tt.TrainingParts:
    return tt.build_parts(_obs(spark, root), **kw)


def level_means(spark: SparkSession, root: str) -> DataFrame:
    return _parts(spark, root).level_means


def lookup_one_level(spark: SparkSession, root: str, level: int = 1) -> DataFrame:
    parts = _parts(spark, root)
    return backoff.lookup_one_level(parts.train_rows, parts.level_means, level)


def backoff_beta(spark: SparkSession, root: str) -> DataFrame:
    return tt.beta_part(_parts(spark, root))


def backoff_alpha(spark: SparkSession, root: str) -> DataFrame:
    return tt.alpha_part(_parts(spark, root))


def backoff_level_counts(spark: SparkSession, root: str) -> DataFrame:
    return tt.level_counts(_parts(spark, root))


def unmatched_train_rows(spark: SparkSession, root: str) -> DataFrame:
    return tt.unmatched_rows(_parts(spark, root))


def district_backoff_report(spark: SparkSession, root: str) -> DataFrame:
    return tt.district_backoff_report(_parts(spark, root))


def training_table(spark: SparkSession, root: str) -> DataFrame:
    """The flagship: every region's training table, statistics over the whole period."""
    return tt.training_table(_obs(spark, root))


def training_table_history_scope(spark: SparkSession, root: str) -> DataFrame:
    return tt.training_table(_obs(spark, root), stats_scope="history")


def training_table_null_sentinel(spark: SparkSession, root: str) -> DataFrame:
    return tt.training_table(_obs(spark, root), sentinel=None)


def sort_training_table(spark: SparkSession, root: str) -> DataFrame:
    # Keys and levels are read several times, and written once for that.
    columns = [*C.ROW_KEYS, C.BETA.level_column, C.ALPHA.level_column]
    return tt.sort_positions(cut_lineage(training_table(spark, root).select(*columns))).select(*columns, "pos")


# Folds and splits ------------------------------------------------------------

def _alpha_rows(spark: SparkSession, root: str) -> DataFrame:
    return training_table(spark, root).where(F.col(C.ALPHA.level_column).isNotNull())


def kfold_assign(spark: SparkSession, root: str) -> DataFrame:
    return folds.kfold_assign(_alpha_rows(spark, root)).select(*C.ROW_KEYS, "fold")


def kfold_assign_exact_size(spark: SparkSession, root: str) -> DataFrame:
    return folds.kfold_assign_exact_size(cut_lineage(_alpha_rows(spark, root).select(*C.ROW_KEYS)))


def shuffle_split_assign(spark: SparkSession, root: str) -> DataFrame:
    sides = folds.shuffle_split_sides(training_table(spark, root))
    return sides.select(*C.ROW_KEYS, F.col("foldNumber").cast("int"), "data_set")


def shuffle_split_assign_exact_size(spark: SparkSession, root: str) -> DataFrame:
    return folds.shuffle_split_assign_exact_size(cut_lineage(training_table(spark, root).select(*C.ROW_KEYS)))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    return cv.assemble_features(training_table(spark, root))


# Scores with stand-in predictions --------------------------------------------

def _stand_in(spark: SparkSession, root: str) -> DataFrame:
    return cv.stand_in_scores(assemble_features(spark, root))


def r2_score(spark: SparkSession, root: str) -> DataFrame:
    return _stand_in(spark, root)


def sum_fold_scores(spark: SparkSession, root: str) -> DataFrame:
    return metrics.sum_fold_scores(_stand_in(spark, root))


def select_best_model(spark: SparkSession, root: str, eligible: list[str] | None = None) -> DataFrame:
    """Best stand-in candidate per region and target; ties go to the feature declared first."""
    sums = metrics.sum_fold_scores(_stand_in(spark, root))
    # Both targets in one pass: their features have different names.
    declared = [f for fs in C.FEATURE_SETS.values() for f in fs.vector_features]
    return select_best(sums, declared, eligible)


def training_log(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    obs = _obs(spark, root)
    scores = cv.stand_in_scores(cv.assemble_features(tt.training_table(obs)))
    return make_training_log(scores, region_names(obs, read_table(spark, root, "regions")), run_date)


def sort_training_log(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The training log with each row's position in its target's file order.

    Per target, rows are ordered by region name, model, side and fold, so
    'test set' precedes 'train set'; the log is bounded by 80 rows per region.
    """
    log = training_log(spark, root, run_date)
    w = Window.partitionBy("target").orderBy(C.REGION_NAME, "model", "data_set", "foldNumber")
    return log.withColumn("pos", F.row_number().over(w).cast("bigint"))


def sink_log_csv(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    out = output_root(spark)
    # Each target's file reads the log, which is computed once for both.
    write_log_csv(cut_lineage(training_log(spark, root, run_date)), out, run_date)
    return read_log_csv(spark, out, run_date)


# Models ----------------------------------------------------------------------

def fit_linear(spark: SparkSession, root: str) -> DataFrame:
    return cv.fit_linear(_assembled(spark, root, [C.BETA.name, C.ALPHA.name]))


def _cv_linear(spark: SparkSession, root: str, target: str) -> DataFrame:
    scores, _ = cv.linear_cv(cv.with_sides(_assembled(spark, root, [target])))
    return scores.where(F.col("target") == target).select(
        C.REGION, F.col("foldNumber").cast("int"), "data_set", "r2_score")


def cv_linear_beta(spark: SparkSession, root: str) -> DataFrame:
    return _cv_linear(spark, root, C.BETA.name)


def cv_linear_alpha(spark: SparkSession, root: str) -> DataFrame:
    return _cv_linear(spark, root, C.ALPHA.name)


# Fold fits of one target and family, per session and input snapshot. The
# family-score, cross-validation, contest, prediction and model-saving jobs
# share the same fits; each fold model is fitted once and reused, with the
# same result as fitting again (MLlib's default seeds are fixed).
_FIT_MEMO: dict[tuple, tuple[list, dict]] = {}
_ASSEMBLED_MEMO: dict[tuple, DataFrame] = {}


def _snapshot(spark: SparkSession, root: str) -> tuple:
    """Identity of the observation table as read now: path, size and modification time."""
    path = table_path(root, "grid_observations")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    stamp = max(st.getModificationTime() for st in fs.listStatus(hpath))
    return (spark.sparkContext.applicationId, path, summary.getLength(), stamp)


def _assembled(spark: SparkSession, root: str, targets) -> DataFrame:
    key = _snapshot(spark, root)
    if key not in _ASSEMBLED_MEMO:
        _ASSEMBLED_MEMO[key] = cut_lineage(cv.assemble_features(tt.training_table(_obs(spark, root))))
    return _ASSEMBLED_MEMO[key].where(F.col("target").isin(list(targets)))


def _fits(spark: SparkSession, root: str, targets, families) -> cv.CvResult:
    """Unrounded fold scores and fold models of the families for the targets, all regions."""
    snapshot = _snapshot(spark, root)
    wanted = [(t, f) for t in targets for f in families]
    missing = [pair for pair in wanted if (*snapshot, *pair) not in _FIT_MEMO]
    if missing:
        new_targets, new_families = (list(dict.fromkeys(part)) for part in zip(*missing))
        result = cv.cross_validate(_assembled(spark, root, new_targets), new_families)
        # One row per region, target, family, fold and side: a bounded table.
        scores = result.scores.collect()
        for target in new_targets:
            for family in new_families:
                _FIT_MEMO[(*snapshot, target, family)] = (
                    [r for r in scores if (r["target"], r["model"]) == (target, family)],
                    {k: m for k, m in result.models.items() if (k[1], k[3]) == (target, family)})
    rows, models = [], {}
    for pair in wanted:
        scores, fitted = _FIT_MEMO[(*snapshot, *pair)]
        rows += scores
        models |= fitted
    return cv.CvResult(spark.createDataFrame(rows, cv.SCORE_SCHEMA), models)


def _family_scores(spark: SparkSession, root: str, family: str) -> DataFrame:
    result = _fits(spark, root, [C.BETA.name, C.ALPHA.name], [family])
    return result.scores.select(C.REGION, "target", "foldNumber", "data_set", "r2_score")


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    return _family_scores(spark, root, "rf")


def fit_boosted_depthwise(spark: SparkSession, root: str) -> DataFrame:
    return _family_scores(spark, root, "xgb")


def fit_boosted_leaf_capped(spark: SparkSession, root: str) -> DataFrame:
    return _family_scores(spark, root, "lgbm")


def _names(spark: SparkSession, root: str) -> DataFrame:
    return region_names(_obs(spark, root), read_table(spark, root, "regions"))


def _eligible_models(spark: SparkSession, root: str) -> dict:
    """The fold models of each target's eligible families."""
    # Both eligible families are fitted on both targets, so that they share their passes.
    families = sorted({f for fams in cv.DEFAULT_ELIGIBLE.values() for f in fams})
    models = _fits(spark, root, list(cv.DEFAULT_ELIGIBLE), families).models
    return {key: model for key, model in models.items() if key[3] in cv.DEFAULT_ELIGIBLE[key[1]]}


def predict_folds(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of every fold model of the eligible family, on both sides of each fold."""
    models = _eligible_models(spark, root)
    sided = cv.with_sides(_assembled(spark, root, list(cv.DEFAULT_ELIGIBLE)))
    out = reduce(DataFrame.unionByName, [
        cv.predict(sided, {k: m for k, m in models.items() if k[1] == target}, family)
        for target, eligible in cv.DEFAULT_ELIGIBLE.items() for family in eligible])
    return out.select(*C.ROW_KEYS, "target", F.col("foldNumber").cast("int"), "data_set",
                      "label", "prediction")


def boosted_tree_splits(spark: SparkSession, root: str, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Every split of one model per region and target, grown leaf by leaf on all training rows."""
    rows = _assembled(spark, root, [C.BETA.name, C.ALPHA.name])
    models = boost(rows.select(C.REGION, "target", "features", "label", F.array(F.lit(True)).alias("train")),
                   [C.REGION, "target"], {"lgbm": BOOSTED["lgbm"]}, settings.rounds, settings.depth)
    # At most 63 splits per tree, whatever the number of rows.
    found = [(region, target, *split[:4], C.FEATURE_SETS[target].vector_features[split[4]], *split[5:])
             for (region, target, *_), model in models.items() for split in model.splits()]
    return spark.createDataFrame(found, f"{C.REGION} int, target string, tree int, split_no int, parent int, side string, "
                                        "feature string, threshold double, n_left long, n_right long, gain double")



# Using the saved models -------------------------------------------------------
