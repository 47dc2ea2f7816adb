"""Per-cell group statistics of score and count.

Ten statistics are taken over five keys that all start with the cell:
(cell, slot), (cell, weekday), (cell, humidity), (cell, temperature) and the
cell alone. Rather than a window per key (which puts a whole cell into one
task) or five joins of the full table, the rows are first reduced to
*combos*: one row per distinct (region, cell, slot, weekday, humidity,
temperature, district) with the count, sums and maximum of the targets.
That reduction is a partial aggregation, so copies and hot cells are
combined on the map side. The five statistic tables are aggregates of the
combos, and are joined to the combos, whose number per cell is bounded by
the value domain rather than by the row count. Only the final attachment to
individual rows touches the full table once, through a salted join.

Means skip NULLs and are NULL when no value exists; a row whose key column
is NULL gets NULL statistics, as it belongs to no group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cellcast import columns as C
from cellcast.functions.numeric import round_half_even
from cellcast.operators.joins import DEFAULT_ROWS_PER_TASK, attach_by_key
from cellcast.operators.positions import expand_counts

# Rows of whole cells that one task handles. A row takes about 1 kB there, far more than in the shuffle
# it comes from, so the number of tasks is not left to the size of that shuffle.
CELL_ROWS_PER_TASK = 300_000

# Statistics that all rows with the same lookup keys share, and those that depend on a row's own measures.
LOOKUP_STATS = [stat for stat in C.GROUP_STATS if set(stat[0]) <= set(C.LOOKUP_KEYS)]
MEASURE_STATS = [stat for stat in C.GROUP_STATS if stat not in LOOKUP_STATS]

COMBO_KEYS = [C.REGION, C.CELL, C.SLOT, C.WEEKDAY, C.HUMIDITY, C.TEMPERATURE, C.DISTRICT]

_SUMS = {
    C.SCORE: ("_score_sum", "_score_n"),
    C.COUNT: ("_count_sum", "_count_n"),
}


def combos(rows: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Rows reduced to distinct combo keys with target counts, sums and maximum."""
    keys = COMBO_KEYS + list(extra_keys or [])
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(C.SCORE).alias("_score_sum"),
        F.count(C.SCORE).alias("_score_n"),
        F.sum(C.COUNT).alias("_count_sum"),
        F.count(C.COUNT).alias("_count_n"),
        F.max(C.COUNT).alias("_count_max"),
    )


def grouping_id_of(all_cols: list[str], grouped: list[str]) -> int:
    """Spark's grouping_id for a grouping set: bit i is set when column i is not grouped."""
    gid = 0
    for c in all_cols:
        gid = (gid << 1) | (0 if c in grouped else 1)
    return gid


_STAT_KEY_COLUMNS = [C.REGION, C.CELL, C.SLOT, C.WEEKDAY, C.HUMIDITY, C.TEMPERATURE]


def _stat_expr(kind: str, source: str):
    total, n = _SUMS[source]
    if kind == "mean":
        return F.try_divide(F.col(total).cast("double"), F.col(n))
    return F.col("_count_max").cast("double")


def stat_tables(combo_df: DataFrame) -> list[tuple[list[str], DataFrame]]:
    """The five statistic tables, each keyed by region plus its group key.

    All five come from one grouping-sets aggregation of the combos, so the
    combos are read and shuffled once.
    """
    sets = [[C.REGION, *keys] for keys, _ in C.GROUP_STATS]
    agg = combo_df.groupingSets(sets, *_STAT_KEY_COLUMNS).agg(
        F.sum("_score_sum").alias("_score_sum"),
        F.sum("_score_n").alias("_score_n"),
        F.sum("_count_sum").alias("_count_sum"),
        F.sum("_count_n").alias("_count_n"),
        F.max("_count_max").alias("_count_max"),
        F.grouping_id().alias("_gid"),
    )
    tables = []
    for (keys, outputs), full in zip(C.GROUP_STATS, sets):
        cond = F.col("_gid") == F.lit(grouping_id_of(_STAT_KEY_COLUMNS, full))
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        table = agg.where(cond).select(
            *full, *[_stat_expr(kind, src).alias(name) for name, kind, src in outputs]
        )
        tables.append((full, table))
    return tables


def enrich_combos(combo_df: DataFrame, stats_from: DataFrame | None = None) -> DataFrame:
    """Attach the ten statistics to combos; statistics come from ``stats_from`` combos."""
    source = combo_df if stats_from is None else stats_from
    out = combo_df
    for keys, table in stat_tables(source):
        out = out.join(table, keys, "left")
    return out


def windowed_stats(combo_df: DataFrame, counts_toward: Column | None = None, stats=tuple(C.GROUP_STATS)) -> DataFrame:
    """Combos with the ten statistics, as window aggregates over the region and cell.

    Every statistic's key starts with (region, cell), so all five windows
    share one shuffle of the combos by region and cell; the combos of one
    cell are bounded by its slot, weekday, humidity and temperature values,
    not by its row count. ``counts_toward`` restricts which combos the
    statistics are computed from (all combos by default); every combo still
    receives them. ``stats`` may name some of C.GROUP_STATS.
    """
    use = F.lit(True) if counts_toward is None else counts_toward

    def part(c: str) -> Column:
        return F.when(use, F.col(c))

    out = []
    for keys, outputs in stats:
        w = within_cell(*keys)
        nonnull = F.lit(True)
        for k in keys:
            nonnull = nonnull & F.col(k).isNotNull()
        for name, kind, src in outputs:
            if kind == "mean":
                total, n = _SUMS[src]
                value = F.try_divide(F.sum(part(total)).over(w).cast("double"), F.sum(part(n)).over(w))
            else:
                value = F.max(part("_count_max")).over(w).cast("double")
            out.append(F.when(nonnull, value).alias(name))
    return combo_df.select(*combo_df.columns, *out)


def within_cell(*keys: str) -> WindowSpec:
    """Groups by region and ``keys``, which name the cell; it comes first, as sorting by the most distinct key is fastest."""
    return Window.partitionBy(C.CELL, C.REGION, *[k for k in keys if k not in (C.CELL, C.REGION)])


def cell_sizes(rows: DataFrame) -> tuple[int, int]:
    """The number of rows, and that of the cell with most of them."""
    total, most = rows.groupBy(C.REGION, C.CELL).count().agg(F.sum("count"), F.max("count")).first()
    return total or 0, most or 0


def dealt_by_cell(rows: DataFrame, total: int) -> DataFrame:
    """Rows partitioned by region and cell, over as many tasks as ``total`` rows need."""
    return rows.repartition(max(1, -(-total // CELL_ROWS_PER_TASK)), C.REGION, C.CELL)


def row_stats(rows: DataFrame, counts_toward: Column | None = None, stats=tuple(C.GROUP_STATS)) -> DataFrame:
    """Rows with the ten statistics of their own groups, as window aggregates.

    The rows must be partitioned by region and cell; then nothing is shuffled.
    As a task gets whole cells, this is for cells that fit one: others go
    through combos and a salted join.
    """
    for keys, outputs in sorted(stats, key=lambda stat: len(stat[0])):
        w = within_cell(*keys)
        found = {}
        for name, kind, src in outputs:
            value = F.col(src) if counts_toward is None else F.when(counts_toward, F.col(src))
            stat = (F.avg if kind == "mean" else F.max)(value).over(w).cast("double")
            found[name] = F.when(_nonnull(*keys), stat)
        rows = rows.withColumns(found)
    return rows


def with_alpha_rate(df: DataFrame) -> DataFrame:
    """alpha_rate: the count as a share of its cell's maximum, to two decimals.

    NULL when either value is NULL or the maximum is 0.
    """
    ratio = F.try_divide(F.col(C.COUNT).cast("double"), F.col("mtr_alpha_max"))
    rate = F.when(F.col("mtr_alpha_max") != 0, round_half_even(ratio, 2))
    return df.withColumn("alpha_rate", rate)


def group_stat_features(
    obs: DataFrame,
    stats_rows: DataFrame | None = None,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Every observation with its ten group statistics and alpha_rate.

    Statistics are computed over ``stats_rows`` (default: ``obs`` itself).
    """
    if stats_rows is None:
        total, most = cell_sizes(obs)
        if most <= rows_per_task:
            out = with_alpha_rate(row_stats(dealt_by_cell(obs, total)))
            return out.select(*obs.columns, *C.STAT_COLUMNS, "alpha_rate")
    row_combos = combos(obs)
    if stats_rows is None:
        enriched = windowed_stats(row_combos)
    else:
        enriched = enrich_combos(row_combos, combos(stats_rows))
    enriched = enriched.drop(
        "_score_sum", "_score_n", "_count_sum", "_count_n", "_count_max"
    )
    # Copies are collapsed to one row with a multiplicity before the join and
    # expanded after it, so a large group of identical rows never meets in one task.
    distinct_rows = obs.groupBy(*obs.columns).agg(F.count(F.lit(1)).alias("_copies"))
    out = attach_by_key(distinct_rows, enriched, COMBO_KEYS, "n_rows", rows_per_task=rows_per_task,
                        counts=row_combos)
    out = with_alpha_rate(expand_counts(out, "_copies"))
    return out.select(*obs.columns, *C.STAT_COLUMNS, "alpha_rate")


def _nonnull(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def agg_cell_slot(obs: DataFrame) -> DataFrame:
    return obs.where(_nonnull(C.CELL, C.SLOT)).groupBy(C.REGION, C.CELL, C.SLOT).agg(
        F.avg(C.SCORE).alias("ext_tm_scr"),
        F.avg(C.COUNT).alias("tm_alpha"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def agg_cell_weekday(obs: DataFrame) -> DataFrame:
    return obs.where(_nonnull(C.CELL, C.WEEKDAY)).groupBy(C.REGION, C.CELL, C.WEEKDAY).agg(
        F.avg(C.SCORE).alias("ext_day_scr"),
        F.avg(C.COUNT).alias("day_alpha"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def agg_cell_humidity(obs: DataFrame) -> DataFrame:
    return obs.where(_nonnull(C.CELL, C.HUMIDITY)).groupBy(C.REGION, C.CELL, C.HUMIDITY).agg(
        F.avg(C.SCORE).alias("ext_hd_scr"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def agg_cell_temperature(obs: DataFrame) -> DataFrame:
    return obs.where(_nonnull(C.CELL, C.TEMPERATURE)).groupBy(C.REGION, C.CELL, C.TEMPERATURE).agg(
        F.avg(C.SCORE).alias("ext_apt_scr"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def agg_cell(obs: DataFrame) -> DataFrame:
    return obs.where(_nonnull(C.CELL)).groupBy(C.REGION, C.CELL).agg(
        F.avg(C.SCORE).alias("ext_mtr_scr"),
        F.max(C.COUNT).cast("double").alias("mtr_alpha_max"),
        F.avg(C.COUNT).alias("mtr_alpha_mean"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def ratio_to_group_max(obs: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Each observation's count with its cell's largest count and their rounded ratio."""
    cell_max = obs.where(_nonnull(C.CELL)).groupBy(C.REGION, C.CELL).agg(
        F.max(C.COUNT).cast("double").alias("mtr_alpha_max"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    rows = (obs.select(C.REGION, C.CELL, C.DATE, C.SLOT, C.COUNT)
            .groupBy(C.REGION, C.CELL, C.DATE, C.SLOT, C.COUNT).agg(F.count(F.lit(1)).alias("_copies")))
    out = attach_by_key(rows, cell_max, [C.REGION, C.CELL], "n_rows", null_safe=False,
                        rows_per_task=rows_per_task)
    return with_alpha_rate(expand_counts(out, "_copies")).select(C.REGION, C.CELL, C.DATE, C.SLOT, C.COUNT,
                                       "mtr_alpha_max", "alpha_rate")
