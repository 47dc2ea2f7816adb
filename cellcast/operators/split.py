"""The temporal split of each region into history and training rows.

The split date of a region is its first date plus half the span, rounded
down to whole days; rows before it are history, rows on or after it train.
The per-region table has one row per region code, a fixed dimension, so it
is broadcast to the rows instead of shuffling them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast import columns as C
from cellcast.functions.dates import format_date, midpoint, parse_date

HISTORY = "history"
TRAIN = "train"


def midpoint_date(obs: DataFrame) -> DataFrame:
    """Per region: first, last and split date as yyyyMMdd text."""
    # Spark would sort all rows for the least text, but not for the least number.
    day = F.col(C.DATE).cast("int")
    first, last = (F.lpad(f(day).cast("string"), 8, "0") for f in (F.min, F.max))
    return with_split(obs.groupBy(C.REGION).agg(first.alias("min_de"), last.alias("max_de")))


def with_split(span: DataFrame) -> DataFrame:
    """Regions with the date halfway between ``min_de`` and ``max_de``."""
    return span.withColumn(
        "split_de", format_date(midpoint(parse_date("min_de"), parse_date("max_de")))
    )


def label_sides(obs: DataFrame, splits: DataFrame | None = None) -> DataFrame:
    """Every observation with its region's split_de and side ('history' or 'train')."""
    splits = midpoint_date(obs) if splits is None else splits
    out = obs.join(F.broadcast(splits.select(C.REGION, "split_de")), C.REGION, "inner")
    side = F.when(F.col(C.DATE) < F.col("split_de"), F.lit(HISTORY)).otherwise(F.lit(TRAIN))
    return out.withColumn("side", side).select(*obs.columns, "split_de", "side")


def region_split_summary(obs: DataFrame) -> DataFrame:
    """Per region: split date, history and train sizes, and cells that start cold."""
    sides = label_sides(obs)
    sizes = sides.groupBy(C.REGION, "split_de").agg(
        F.count(F.when(F.col("side") == HISTORY, 1)).alias("history_rows"),
        F.count(F.when(F.col("side") == TRAIN, 1)).alias("train_rows"),
    )
    cells = (
        sides.where(F.col(C.CELL).isNotNull())
        .groupBy(C.REGION, C.CELL)
        .agg(F.max((F.col("side") == HISTORY).cast("int")).alias("has_history"),
             F.max((F.col("side") == TRAIN).cast("int")).alias("has_train"))
        .where(F.col("has_train") == 1)
        .groupBy(C.REGION)
        .agg(F.count(F.lit(1)).alias("train_cells"),
             F.count(F.when(F.col("has_history") == 0, 1)).alias("cold_cells"))
    )
    return (
        sizes.join(cells, C.REGION, "left")
        .select(C.REGION, "split_de", "history_rows", "train_rows",
                F.coalesce("train_cells", F.lit(0)).cast("bigint").alias("train_cells"),
                F.coalesce("cold_cells", F.lit(0)).cast("bigint").alias("cold_cells"))
    )
