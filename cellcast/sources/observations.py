"""Reading and checking the observation table.

The table is read lazily with ``spark.read.parquet`` so that column pruning
and filter pushdown reach the scan. Nothing here collects data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcast import columns as C
from cellcast.functions.dates import is_valid_date, shift_days
from cellcast.functions.numeric import nan_to_null


OBSERVATION_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in C.OBSERVATION_TYPES.items()]
)


class SchemaError(ValueError):
    """The input lacks a column or holds it with an incompatible type."""


_COMPATIBLE: dict[type, tuple[type, ...]] = {
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType,
                   T.DecimalType),
    T.StringType: (T.StringType, T.VarcharType, T.CharType),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def check_schema(schema: T.StructType, expected: dict[str, T.DataType] | None = None) -> None:
    """Fail, naming the column, unless every expected column exists with a compatible type."""
    expected = expected or C.OBSERVATION_TYPES
    fields = {f.name: f.dataType for f in schema.fields}
    for name, want in expected.items():
        if name not in fields:
            raise SchemaError(f"input column {name!r} is missing")
        got = fields[name]
        allowed = _COMPATIBLE.get(type(want), (type(want),))
        if not isinstance(got, allowed):
            raise SchemaError(
                f"input column {name!r} has type {got.simpleString()}, "
                f"expected {want.simpleString()}"
            )


def conform(df: DataFrame) -> DataFrame:
    """The twelve observation columns in table order, cast to their canonical types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in C.OBSERVATION_TYPES.items()])


def with_nan_as_null(df: DataFrame, cols: Sequence[str] = tuple(C.DOUBLE_COLUMNS)) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in cols if c in df.columns})


def observations(raw: DataFrame) -> DataFrame:
    """The analysable observations: rows with a valid date, NaN measures as NULL.

    Repeated rows are kept; every copy counts in the statistics.
    """
    return with_nan_as_null(raw.where(is_valid_date(C.DATE)))


def read_observations(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "grid_observations")
    check_schema(raw.schema)
    return conform(raw)


def in_run_regions(regions: DataFrame) -> list[int]:
    """Codes of the regions the scheduled job runs.

    The regions table is a fixed dimension of a dozen rows; its codes become
    an IN filter that the Parquet scan can push down.
    """
    return sorted(r[0] for r in regions.where(F.col("in_run")).select(C.REGION).collect())


def scan_region(obs_raw: DataFrame, run_date: str, region_codes: Sequence[int]) -> DataFrame:
    """Observations of the listed regions in the year before ``run_date``.

    Keeps rows whose date is valid and lies from run_date - 365 days to
    run_date - 1 day; NaN humidity becomes NULL. The string range predicate
    and the region list are pushed down to the scan.
    """
    check_schema(obs_raw.schema)
    first, last = shift_days(run_date, -365), shift_days(run_date, -1)
    rows = conform(obs_raw).where(
        F.col(C.REGION).isin(list(region_codes))
        & (F.col(C.DATE) >= F.lit(first))
        & (F.col(C.DATE) <= F.lit(last))
    )
    return with_nan_as_null(rows.where(is_valid_date(C.DATE)), [C.HUMIDITY])
