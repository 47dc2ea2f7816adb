"""Sources: the observation table and its dimensions."""

from cellcast.sources.observations import (
    SchemaError,
    check_schema,
    conform,
    in_run_regions,
    observations,
    read_observations,
    read_table,
    scan_region,
    with_nan_as_null,
)

__all__ = [
    "SchemaError",
    "check_schema",
    "conform",
    "in_run_regions",
    "observations",
    "read_observations",
    "read_table",
    "scan_region",
    "with_nan_as_null",
]
