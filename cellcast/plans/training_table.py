"""The training table: later-half observations with backed-off history features.

One lazy plan covers every region (the region is part of every key):

1. split each region's observations at its midpoint date;
2. reduce the rows to combos and compute the ten group statistics, over all
   rows (``stats_scope='all'``, which lets training labels leak into the
   features, as the original job did) or over history rows only
   (``stats_scope='history'``);
3. average the enriched history per backoff level;
4. look up every distinct training tuple through the five levels, for the
   beta and the alpha feature sets in the same pass;
5. join the beta part of each training row to the alpha part of every row
   sharing its six keys (NULL equal to NULL). Repeated keys therefore grow
   n rows to n * n, a beta row without an alpha part is kept once, and an
   alpha row without a beta part is lost, exactly as the feature merge of
   the original job behaves.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast import columns as C
from cellcast.operators import backoff
from cellcast.operators.group_stats import (
    LOOKUP_STATS,
    MEASURE_STATS,
    combos,
    dealt_by_cell,
    row_stats,
    windowed_stats,
    within_cell,
)
from cellcast.operators.joins import (
    DEFAULT_ROWS_PER_TASK,
    attach_by_key,
    join_null_safe,
    null_safe_condition,
)
from cellcast.operators.split import HISTORY, TRAIN, label_sides, with_split
from cellcast.session import cut_lineage

STAT_SCOPES = ("all", "history")


@dataclass
class TrainingParts:
    """Intermediate frames of one training-table plan, for the jobs that report on them."""

    sides: DataFrame
    level_means: DataFrame
    train_rows: DataFrame
    looked_up: DataFrame
    sentinel: float | None


def build_parts(
    obs: DataFrame,
    stats_scope: str = "all",
    sentinel: float | None = backoff.SENTINEL,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    keep_means: Callable[[DataFrame], DataFrame] | None = None,
) -> TrainingParts:
    """The steps up to the lookup. ``keep_means`` may write the history means and return them as read back."""
    if stats_scope not in STAT_SCOPES:
        raise ValueError(f"stats_scope must be one of {STAT_SCOPES}")
    # Split dates are read by many later steps, and written once for all of them.
    splits, n_rows, most = survey(obs)
    sides = label_sides(obs, splits)
    is_history = F.col("side") == HISTORY
    toward = None if stats_scope == "all" else is_history
    train_rows = sides.where(F.col("side") == TRAIN).select(*C.ROW_KEYS, C.SCORE, C.COUNT)
    if most <= rows_per_task:
        tuples = tuples_by_cell(obs, splits, n_rows, toward)
        means = backoff.level_means(tuples.where(F.col("n_rows") > 0))
        if keep_means:
            means = keep_means(means)
        return TrainingParts(sides, means, train_rows, lookup_by_cell(tuples, sentinel), sentinel)
    side_combos = cut_lineage(combos(sides, extra_keys=["side"]))
    enriched = windowed_stats(side_combos, toward)
    means = backoff.level_means(enriched.where(is_history))
    if keep_means:
        means = keep_means(means)
    # The lookup tuples are a roll-up of the training combos, so the rows are not re-read.
    tuples = (side_combos.where(F.col("side") == TRAIN).groupBy(*C.LOOKUP_KEYS)
              .agg(F.sum("n_rows").alias("_n_train")))
    looked_up = backoff.lookup_train_rows(train_rows, means, sentinel=sentinel,
                                          rows_per_task=rows_per_task, tuples=tuples)
    return TrainingParts(sides, means, train_rows, looked_up, sentinel)


def survey(obs: DataFrame) -> tuple[DataFrame, int, int]:
    """Split date per region, the number of rows, and that of the cell with most rows, in one pass."""
    # Spark would sort all rows for the least text, but not for the least number.
    day = F.col(C.DATE).cast("int")
    cells = obs.groupBy(C.REGION, C.CELL).agg(
        F.min(day).alias("min_de"), F.max(day).alias("max_de"), F.count(F.lit(1)).alias("n"))
    first, last = (F.lpad(f.cast("string"), 8, "0") for f in (F.min("min_de"), F.max("max_de")))
    spans = cells.groupBy(C.REGION).agg(
        first.alias("min_de"), last.alias("max_de"), F.sum("n").alias("n"), F.max("n").alias("most"))
    splits = cut_lineage(with_split(spans))
    total, most = splits.agg(F.sum("n"), F.max("most")).first()
    return splits.drop("n", "most"), total or 0, most or 0


def tuples_by_cell(obs: DataFrame, splits: DataFrame, n_rows: int, counts_toward: Column | None) -> DataFrame:
    """The distinct lookup tuples with their history's statistics and their training rows, from one shuffle by cell.

    Only the statistics of a row's own measures are computed row by row. All
    others, and every history mean, depend on the lookup tuple alone. Sides are
    told after the shuffle, so that several steps can start from the same shuffled rows.
    """
    columns = [*C.ROW_KEYS, C.HUMIDITY, C.TEMPERATURE, C.SCORE, C.COUNT]
    is_history = F.col("side") == HISTORY
    rows = label_sides(dealt_by_cell(obs.select(*columns), n_rows), splits)
    toward = F.lit(True) if counts_toward is None else counts_toward
    score, number = (F.when(toward, F.col(c).cast("double")) for c in (C.SCORE, C.COUNT))
    own = [name for _, outputs in MEASURE_STATS for name, _, _ in outputs]
    tuples = row_stats(rows, counts_toward, MEASURE_STATS).groupBy(*C.LOOKUP_KEYS).agg(
        F.count(F.when(is_history, 1)).alias("n_rows"),
        F.sum(score).alias("_score_sum"), F.count(score).alias("_score_n"),
        F.sum(number).alias("_count_sum"), F.count(number).alias("_count_n"), F.max(number).alias("_count_max"),
        *[F.sum(F.when(is_history, F.col(f))).alias(f"_s_{f}") for f in own],
        *[F.count(F.when(is_history, F.col(f))).alias(f"_w_{f}") for f in own],
        F.collect_list(F.when(~is_history, F.struct(C.DATE, C.SCORE, C.COUNT))).alias("_train"))
    # What a tuple has gathered is already restricted to the rows that count.
    return windowed_stats(tuples, stats=LOOKUP_STATS)


def lookup_by_cell(tuples: DataFrame, sentinel: float | None) -> DataFrame:
    """Training rows with the features and level of both targets; see tuples_by_cell()."""
    districts = backoff.district_sums(tuples.where(F.col("n_rows") > 0))
    in_cells = backoff.lookup_in_cells(tuples, sentinel=sentinel).where(F.size("_train") > 0)
    found = backoff.fill_from_district(in_cells, districts, sentinel=sentinel)
    rows = found.select(*found.columns, F.explode("_train").alias("_row")).select(*found.columns, "_row.*")
    return rows.select(*C.ROW_KEYS, C.SCORE, C.COUNT, *C.ENRICHED_FEATURES, C.BETA.level_column, C.ALPHA.level_column)


def _label(col: str, sentinel: float | None, dtype: str):
    c = F.col(col)
    if sentinel is not None:
        c = F.coalesce(c, F.lit(sentinel).cast(dtype))
    return c.cast(dtype).alias(col)


def beta_part(parts: TrainingParts) -> DataFrame:
    return parts.looked_up.where(F.col(C.BETA.level_column).isNotNull()).select(
        *C.ROW_KEYS,
        _label(C.SCORE, parts.sentinel, "double"),
        *C.BETA.table_features,
        F.col(C.BETA.level_column).cast("int").alias(C.BETA.level_column),
    )


def alpha_part(parts: TrainingParts) -> DataFrame:
    return parts.looked_up.where(F.col(C.ALPHA.level_column).isNotNull()).select(
        *C.ROW_KEYS,
        _label(C.COUNT, parts.sentinel, "bigint"),
        *C.ALPHA.table_features,
        F.col(C.ALPHA.level_column).cast("int").alias(C.ALPHA.level_column),
    )


def merge_parts(parts: TrainingParts) -> DataFrame:
    """Beta part of each training row joined to the alpha label of every row sharing its keys.

    The alpha features depend only on the lookup tuple, so every partner
    shares the row's alpha features; only the partners' labels are joined,
    from the plain training rows.
    """
    merged = (parts.looked_up.where(F.col(C.BETA.level_column).isNotNull())
              .withColumn("_r", F.collect_list(F.struct(C.COUNT)).over(within_cell(*C.ROW_KEYS))))
    # Partners share their levels, so they are all among the rows with a beta part.
    partners = F.when(F.col(C.ALPHA.level_column).isNotNull(), F.col("_r"))
    merged = merged.select(*parts.looked_up.columns, F.explode_outer(partners).alias("_r")) \
        .withColumn("_r_count", F.col(f"_r.{C.COUNT}"))
    alpha_label = F.col("_r_count")
    if parts.sentinel is not None:
        alpha_label = F.when(F.col(C.ALPHA.level_column).isNotNull(),
                             F.coalesce(alpha_label, F.lit(parts.sentinel).cast("bigint")))
    return merged.select(
        *C.ROW_KEYS,
        _label(C.SCORE, parts.sentinel, "double"),
        *C.BETA.table_features,
        alpha_label.cast("bigint").alias(C.COUNT),
        *C.ALPHA.table_features,
        F.col(C.BETA.level_column).cast("int").alias(C.BETA.level_column),
        F.col(C.ALPHA.level_column).cast("int").alias(C.ALPHA.level_column),
    )


def training_table(
    obs: DataFrame,
    stats_scope: str = "all",
    sentinel: float | None = backoff.SENTINEL,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """The training table of every region in ``obs`` (valid observations)."""
    return merge_parts(build_parts(obs, stats_scope, sentinel, rows_per_task))


def level_counts(parts: TrainingParts) -> DataFrame:
    """Per region, target and level (0 = dropped), the number of training rows."""
    targets = F.array(
        F.struct(F.lit(C.BETA.name).alias("target"), F.col(C.BETA.level_column).alias("level")),
        F.struct(F.lit(C.ALPHA.name).alias("target"), F.col(C.ALPHA.level_column).alias("level")),
    )
    return (
        parts.looked_up.select(C.REGION, F.explode(targets).alias("_t"))
        .select(C.REGION, "_t.target", F.coalesce("_t.level", F.lit(0)).cast("int").alias("level"))
        .groupBy(C.REGION, "target", "level")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def district_backoff_report(parts: TrainingParts) -> DataFrame:
    """Per region, district and target: training rows, rows filled at district level, rows dropped.

    A high district share points at districts whose cells lack history.
    """
    targets = F.array(
        F.struct(F.lit(C.BETA.name).alias("target"), F.col(C.BETA.level_column).alias("level")),
        F.struct(F.lit(C.ALPHA.name).alias("target"), F.col(C.ALPHA.level_column).alias("level")),
    )
    counts = (
        parts.looked_up.select(C.REGION, C.DISTRICT, F.explode(targets).alias("_t"))
        .groupBy(C.REGION, C.DISTRICT, F.col("_t.target").alias("target"))
        .agg(F.count(F.lit(1)).alias("train_rows"),
             F.count(F.when(F.col("_t.level") == 5, 1)).alias("district_rows"),
             F.count(F.when(F.col("_t.level").isNull(), 1)).alias("dropped_rows"))
    )
    return counts.withColumn("district_share", F.col("district_rows") / F.col("train_rows"))


def unmatched_rows(parts: TrainingParts) -> DataFrame:
    """Training rows that no level matched, once per target that dropped them."""
    targets = F.array(
        F.when(F.col(C.BETA.level_column).isNull(), F.lit(C.BETA.name)),
        F.when(F.col(C.ALPHA.level_column).isNull(), F.lit(C.ALPHA.name)),
    )
    return (
        parts.looked_up.select(*C.ROW_KEYS, F.explode(targets).alias("target"))
        .where(F.col("target").isNotNull())
    )


def sort_positions(table: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Each row's rank in (date, slot, cell) order within its region, NULLs last.

    Rank = 1 + rows strictly before, so tied rows share a position. Distinct
    sort keys are counted first; offsets are a running sum over the small
    (region, date, slot) table, bounded by the calendar, and ranks inside an
    hour only order that hour's cells.
    """
    hour = [C.REGION, C.DATE, C.SLOT]
    keys = hour + [C.CELL]
    counts = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    hours = counts.groupBy(*hour).agg(F.sum("_m").alias("_hm"))
    w_h = Window.partitionBy(C.REGION).orderBy(
        F.col(C.DATE).asc_nulls_last(), F.col(C.SLOT).asc_nulls_last()
    ).rowsBetween(Window.unboundedPreceding, 0)
    hours = hours.select(*hour, (F.sum("_hm").over(w_h) - F.col("_hm")).alias("_offset"))
    w_c = Window.partitionBy(*hour).orderBy(F.col(C.CELL).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, 0)
    counts = counts.withColumn("_within", F.sum("_m").over(w_c) - F.col("_m"))
    # One row per region, date and slot: bounded by regions x days x slots.
    ranked = join_null_safe(counts, F.broadcast(hours), hour, "inner").select(
        *keys, "_m", (F.lit(1) + F.col("_offset") + F.col("_within")).cast("bigint").alias("pos")
    )
    return attach_by_key(table, ranked, keys, "_m", rows_per_task=rows_per_task)
