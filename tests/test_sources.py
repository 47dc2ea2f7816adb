"""Schema checks and strict dates."""

import pytest
from pyspark.sql import functions as F

from cellcast.functions.dates import parse_date
from cellcast.sources.observations import SchemaError, check_schema, scan_region


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([(1, "x")], "thing_cd int, thing_nm string")
    with pytest.raises(SchemaError, match="admd_cd"):
        check_schema(df.schema)


def test_wrong_type_is_named(spark, smallest):
    raw = spark.read.parquet(f"{smallest}/grid_observations.parquet")
    bad = raw.withColumn("stdr_tm", F.col("stdr_tm").cast("string"))
    with pytest.raises(SchemaError, match="stdr_tm"):
        scan_region(bad, "20260101", [31110])


def test_strict_dates(spark):
    # Made-up date strings: valid, impossible, dashed, padded and non-digit.
    values = ["20240229", "20230229", "20251301", "2025-01-05", " 20250105", "2025010a", "00000000"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_date("s").isNotNull()).collect()]
    assert got == [True, False, False, False, False, False, False]
