"""Numeric helpers shared by the feature and scoring jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: str | Column, digits: int) -> Column:
    """rint(x * 10**digits) / 10**digits in double arithmetic.

    This is the rounding of array libraries: ties go to the even neighbour of
    the scaled value, and the scaling happens before rounding, so 23/40 gives
    0.57 at two digits. Spark's ``round`` and ``bround`` round the decimal
    value instead and disagree on such cases.
    """
    x = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def nan_to_null(c: str | Column) -> Column:
    """NaN as NULL; other values unchanged."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(x), x)
