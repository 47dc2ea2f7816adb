"""Column-level functions: strict dates, rounding, hashing and file names."""

from cellcast.functions.dates import (
    format_date,
    is_valid_date,
    midpoint,
    parse_date,
    weekday_abbrev,
)
from cellcast.functions.hashing import row_hash
from cellcast.functions.numeric import nan_to_null, round_half_even

__all__ = [
    "format_date",
    "is_valid_date",
    "midpoint",
    "nan_to_null",
    "parse_date",
    "round_half_even",
    "row_hash",
    "weekday_abbrev",
]
