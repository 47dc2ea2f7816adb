"""History lookups that back off through ever coarser keys.

Each training row gets its features from the finest level whose history has
a usable mean of the probe feature:

    1 (cell, slot, weekday)  2 (cell, slot)  3 (cell, weekday)  4 (cell)
    5 (district)

A level's feature is the mean over the history rows of the group of each
row's *enriched* column (so busy sub-groups weigh more, and even the cell
maximum is averaged). All features of a feature set come from the one level
that matched; with the -1 stand-in, NULL means become -1 and a mean of
exactly -1 counts as a miss.

The lookup depends only on the region, cell, slot, weekday and district of
a row. It is therefore done once per distinct such tuple (a partial
aggregation of the training rows), and the results are joined back to the
rows with the salted join, so neither copies nor hot cells land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast import columns as C
from cellcast.columns import FeatureSet
from cellcast.operators.group_stats import within_cell
from cellcast.operators.joins import DEFAULT_ROWS_PER_TASK, attach_by_key

SENTINEL = -1.0


_LEVEL_GROUP_COLUMNS = [C.REGION, C.CELL, C.SLOT, C.WEEKDAY, C.DISTRICT]


def _grouping_id(grouped: list[str]) -> int:
    gid = 0
    for c in _LEVEL_GROUP_COLUMNS:
        gid = (gid << 1) | (0 if c in grouped else 1)
    return gid


def _feature_sums(enriched: DataFrame) -> list[tuple[str, Column, Column]]:
    """Each enriched feature with its sum over the ``n_rows`` rows that a row stands for, and how many of them have it.

    Where these rows differ in a feature, ``enriched`` holds both as ``_s_`` and ``_w_`` columns.
    """
    return [(f, F.col(f"_s_{f}"), F.col(f"_w_{f}")) if f"_s_{f}" in enriched.columns
            else (f, F.col(f) * F.col("n_rows"), F.when(F.col(f).isNotNull(), F.col("n_rows")))
            for f in C.ENRICHED_FEATURES]


def level_means(enriched_history: DataFrame) -> DataFrame:
    """History means of the nine enriched features for all five levels at once.

    ``enriched_history`` holds history combos (``n_rows`` copies each) with
    the enriched feature columns. One grouping-sets aggregation computes the
    five levels, partially aggregated before the shuffle, so a busy district
    is combined on the map side. Groups need every key of their level
    non-NULL; key columns outside a level are NULL.
    """
    sets = [[C.REGION, *keys] for keys in C.BACKOFF_LEVELS.values()]
    aggs = []
    for f, total, weight in _feature_sums(enriched_history):
        aggs += [F.sum(total).alias(f"_s_{f}"), F.sum(weight).alias(f"_w_{f}")]
    aggs += [F.sum("n_rows").alias("n_rows"), F.grouping_id().alias("_gid")]
    agg = enriched_history.groupingSets(sets, *_LEVEL_GROUP_COLUMNS).agg(*aggs)
    level = F.lit(None).cast("int")
    valid = F.lit(False)
    for lv, keys in C.BACKOFF_LEVELS.items():
        is_lv = F.col("_gid") == F.lit(_grouping_id([C.REGION, *keys]))
        level = F.when(is_lv, F.lit(lv)).otherwise(level)
        cond = is_lv
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        valid = valid | cond
    return agg.where(valid).select(
        C.REGION,
        level.alias("level"),
        *C.LEVEL_KEY_COLUMNS,
        *[F.try_divide(F.col(f"_s_{f}"), F.col(f"_w_{f}")).alias(f) for f in C.ENRICHED_FEATURES],
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def _is_hit(probe: Column, sentinel: float | None) -> Column:
    if sentinel is None:
        return probe.isNotNull()
    return F.coalesce(probe, F.lit(sentinel)) != F.lit(sentinel)


def _level_probes(tuples: DataFrame) -> DataFrame:
    """Each tuple once per level, with the key columns outside that level set to NULL."""
    levels = F.explode(F.array(*[F.lit(lv) for lv in C.BACKOFF_LEVELS])).alias("level")
    exploded = tuples.select(*tuples.columns, levels)
    masked = []
    for k in C.LEVEL_KEY_COLUMNS:
        using = [lv for lv, keys in C.BACKOFF_LEVELS.items() if k in keys]
        masked.append(F.when(F.col("level").isin(using), F.col(k)).alias(f"_k_{k}"))
    return exploded.select(*tuples.columns, "level", *masked)


def resolve_tuples(
    tuples: DataFrame,
    means: DataFrame,
    feature_sets: Sequence[FeatureSet] = (C.BETA, C.ALPHA),
    sentinel: float | None = SENTINEL,
) -> DataFrame:
    """For each distinct lookup tuple, the first matching level and its features per set.

    Every tuple probes all five levels in one join; the finest hit per feature
    set is then the minimum of (level, features) over the hits. Level 5 is
    keyed by district only and is joined by broadcast: it has one row per
    region and district, a fixed dimension, and a busy district would
    otherwise gather in one task.
    """
    probes = _level_probes(tuples)
    table = means.select(
        F.col(C.REGION).alias("_m_region"), F.col("level").alias("_m_level"),
        *[F.col(k).alias(f"_m_{k}") for k in C.LEVEL_KEY_COLUMNS],
        *C.ENRICHED_FEATURES,
    )
    fine_p = probes.where(F.col("level") < 5)
    fine_t = table.where(F.col("_m_level") < 5)
    fine = fine_p.join(
        fine_t,
        (fine_p[C.REGION] == fine_t["_m_region"]) & (fine_p["level"] == fine_t["_m_level"])
        & (fine_p[f"_k_{C.CELL}"] == fine_t[f"_m_{C.CELL}"])
        & fine_p[f"_k_{C.SLOT}"].eqNullSafe(fine_t[f"_m_{C.SLOT}"])
        & fine_p[f"_k_{C.WEEKDAY}"].eqNullSafe(fine_t[f"_m_{C.WEEKDAY}"]),
        "inner",
    )
    coarse_p = probes.where(F.col("level") == 5)
    coarse_t = table.where(F.col("_m_level") == 5)
    coarse = coarse_p.join(
        F.broadcast(coarse_t),
        (coarse_p[C.REGION] == coarse_t["_m_region"])
        & (coarse_p[f"_k_{C.DISTRICT}"] == coarse_t[f"_m_{C.DISTRICT}"]),
        "inner",
    )
    cols = [*tuples.columns, "level", *C.ENRICHED_FEATURES]
    hits = fine.select(*cols).unionByName(coarse.select(*cols))
    picks = []
    for fs in feature_sets:
        chosen = F.struct(F.col("level").alias("lv"), *fs.table_features)
        picks.append(F.min(F.when(_is_hit(F.col(fs.probe), sentinel), chosen)).alias(f"_{fs.name}"))
    resolved = hits.groupBy(*tuples.columns).agg(*picks)
    out = [F.col(c) for c in tuples.columns]
    for fs in feature_sets:
        lv = F.col(f"_{fs.name}.lv")
        out.append(lv.cast("int").alias(fs.level_column))
        for f in fs.table_features:
            v = F.col(f"_{fs.name}.{f}")
            if sentinel is not None:
                v = F.when(lv.isNotNull(), F.coalesce(v, F.lit(sentinel)))
            out.append(v.alias(f))
    return resolved.select(*out)


def lookup_in_cells(
    tuples: DataFrame,
    feature_sets: Sequence[FeatureSet] = (C.BETA, C.ALPHA),
    sentinel: float | None = SENTINEL,
) -> DataFrame:
    """Lookup tuples with the features and level that the four cell levels give them.

    Each tuple stands for its ``n_rows`` history rows and their statistics, and
    whole cells must be in one partition. The history means of a level are then
    window aggregates, and nothing is shuffled. See fill_from_district() for level 5.
    """
    sums = _feature_sums(tuples)
    own = {f for f, _, _ in sums} | {f"{part}{f}" for f, _, _ in sums for part in ("_s_", "_w_")}
    rows = tuples.select(*[c for c in tuples.columns if c not in own],
                         *[c for f, total, weight in sums for c in (total.alias(f"_s_{f}"), weight.alias(f"_w_{f}"))],
                         *[F.lit(None).cast("double").alias(f) for f, _, _ in sums],
                         *[F.lit(None).cast("int").alias(fs.level_column) for fs in feature_sets])
    for level, keys in C.BACKOFF_LEVELS.items():
        if C.CELL not in keys:
            continue
        w = within_cell(*keys)
        rows = rows.withColumns({f"_m_{f}": F.try_divide(F.sum(f"_s_{f}").over(w), F.sum(f"_w_{f}").over(w))
                                 for f, _, _ in sums})
        known = reduce(and_, [F.col(k).isNotNull() for k in keys])
        found = {}
        for fs in feature_sets:
            hit = F.col(fs.level_column).isNull() & known & _is_hit(F.col(f"_m_{fs.probe}"), sentinel)
            for f in fs.table_features:
                mean = F.col(f"_m_{f}") if sentinel is None else F.coalesce(f"_m_{f}", F.lit(sentinel))
                found[f] = F.when(hit, mean).otherwise(F.col(f))
            found[fs.level_column] = F.when(hit, F.lit(level)).otherwise(F.col(fs.level_column))
        rows = rows.withColumns(found).drop(*[f"_m_{f}" for f, _, _ in sums])
    return rows.drop(*[f"{part}{f}" for f, _, _ in sums for part in ("_s_", "_w_")])


def lookup_train_rows(
    train_rows: DataFrame,
    means: DataFrame,
    feature_sets: Sequence[FeatureSet] = (C.BETA, C.ALPHA),
    sentinel: float | None = SENTINEL,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    tuples: DataFrame | None = None,
) -> DataFrame:
    """Training rows with the backed-off features and level of every feature set.

    Rows that match no level keep NULL features and a NULL level. ``tuples``
    may give the distinct lookup tuples with their row count ``_n_train``
    when they can be had more cheaply than from the rows.
    """
    if tuples is None:
        tuples = train_rows.groupBy(*C.LOOKUP_KEYS).agg(F.count(F.lit(1)).alias("_n_train"))
    resolved = resolve_tuples(tuples, means, feature_sets, sentinel)
    out = attach_by_key(train_rows, resolved, C.LOOKUP_KEYS, "_n_train",
                        rows_per_task=rows_per_task, counts=tuples)
    for fs in feature_sets:
        if fs.level_column not in out.columns:
            raise AssertionError(fs.level_column)
    return out


def district_sums(enriched_history: DataFrame, *extra_keys: str) -> DataFrame:
    """Sums and weights of the enriched features per region and district, to be added up over parts of the cells."""
    aggs = []
    for f, total, weight in _feature_sums(enriched_history):
        aggs += [F.sum(total).alias(f"_s_{f}"), F.sum(weight).alias(f"_w_{f}")]
    known = enriched_history.where(F.col(C.DISTRICT).isNotNull())
    return known.groupBy(C.REGION, C.DISTRICT, *extra_keys).agg(*aggs)


def fill_from_district(looked_up: DataFrame, sums: DataFrame,
                       feature_sets: Sequence[FeatureSet] = (C.BETA, C.ALPHA),
                       sentinel: float | None = SENTINEL) -> DataFrame:
    """Rows looked up by their cell alone, with the district level for the feature sets that no cell level matched.

    ``sums`` may hold several parts of a district (see district_sums). There is
    one mean per district, a fixed dimension, so they are broadcast.
    """
    means = sums.groupBy(C.REGION, C.DISTRICT).agg(*[
        F.try_divide(F.sum(f"_s_{f}"), F.sum(f"_w_{f}")).alias(f"_d_{f}") for f in C.ENRICHED_FEATURES])
    out = looked_up.join(F.broadcast(means), [C.REGION, C.DISTRICT], "left")
    filled = {}
    for fs in feature_sets:
        open_ = F.col(fs.level_column).isNull()
        hit = open_ & _is_hit(F.col(f"_d_{fs.probe}"), sentinel)
        for f in fs.table_features:
            mean = F.col(f"_d_{f}") if sentinel is None else F.coalesce(f"_d_{f}", F.lit(sentinel))
            filled[f] = F.when(hit, mean).otherwise(F.col(f)).alias(f)
        filled[fs.level_column] = F.when(hit, F.lit(5)).otherwise(F.col(fs.level_column)).alias(fs.level_column)
    return out.select(*[filled.get(c, F.col(c)) for c in looked_up.columns])


def lookup_one_level(train_rows: DataFrame, means: DataFrame, level: int) -> DataFrame:
    """One backoff step for the beta set: features at ``level`` (-1 when absent) and hit."""
    keys = [C.REGION, *C.BACKOFF_LEVELS[level]]
    table = means.where(F.col("level") == level).select(*keys, *C.BETA.table_features)
    out = train_rows.join(table, keys, "left")
    out = out.select(
        *C.ROW_KEYS,
        F.coalesce(F.col(C.SCORE), F.lit(SENTINEL)).alias(C.SCORE),
        *[F.coalesce(F.col(f), F.lit(SENTINEL)).alias(f) for f in C.BETA.table_features],
    )
    return out.withColumn("hit", F.col(C.BETA.probe) != F.lit(SENTINEL))
