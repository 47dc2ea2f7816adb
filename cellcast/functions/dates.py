"""Strict ``yyyyMMdd`` date handling.

Date strings come from the mart as text and are sometimes dirty (dashes,
leading spaces, impossible days). A value is a date only when it is exactly
eight ASCII digits that name a real Gregorian day; everything else is
``NULL``. Every job checks every row's date, so this uses Spark's cast, which
is many times faster than its pattern formatter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellcast.columns import WEEKDAY_NAMES

DATE_PATTERN = "yyyyMMdd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """The date a ``yyyyMMdd`` string names, or NULL when it names none."""
    s = _col(c)
    parts = [F.substring(s, start, length) for start, length in ((1, 4), (5, 2), (7, 2))]
    # There is no year 0. The length rules out a line end, which the pattern allows after the digits.
    digits = (F.length(s) == 8) & s.rlike("^[0-9]{8}$") & (parts[0] != "0000")
    return F.when(digits, F.concat_ws("-", *parts).try_cast("date"))


def is_valid_date(c: str | Column) -> Column:
    """True when the string is a valid ``yyyyMMdd`` date, false otherwise (never NULL)."""
    return F.coalesce(parse_date(c).isNotNull(), F.lit(False))


def format_date(d: str | Column) -> Column:
    """A date as ``yyyyMMdd`` text."""
    return F.date_format(_col(d), DATE_PATTERN)


def weekday_abbrev(d: str | Column) -> Column:
    """Three-letter English weekday of a date (Mon ... Sun)."""
    return F.get(F.array(*[F.lit(name) for name in WEEKDAY_NAMES]), F.weekday(_col(d)))


def midpoint(first: str | Column, last: str | Column) -> Column:
    """first + floor((last - first) / 2) days, for two dates."""
    lo, hi = _col(first), _col(last)
    return F.date_add(lo, F.floor(F.datediff(hi, lo) / 2).cast("int"))


def shift_days(yyyymmdd: str, days: int) -> str:
    """A ``yyyyMMdd`` string moved by a number of days (for run-date parameters)."""
    from datetime import datetime, timedelta

    d = datetime.strptime(yyyymmdd, "%Y%m%d") + timedelta(days=days)
    return d.strftime("%Y%m%d")
