"""Joins that stay balanced when one key holds a large share of the rows.

A per-group table (one row per key, carrying how many rows of the big side
share the key) is joined back to the rows it was computed from. A plain
shuffle join sends every row of a key to one task, so a key holding a third
of the data would stall the job. Keys whose row count exceeds
``rows_per_task`` are *salted*: their rows are spread over
ceil(count / rows_per_task) salt values, and their single table row is
replicated once per salt value. Only those hot keys are broadcast, and there
are at most ``total rows / rows_per_task`` of them, so the broadcast is
bounded by construction.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = 4_000_000


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    conds = [left[a].eqNullSafe(right[b]) for a, b in pairs]
    return reduce(lambda x, y: x & y, conds)


def equal_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    conds = [left[a] == right[b] for a, b in pairs]
    return reduce(lambda x, y: x & y, conds)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on equal keys where NULL equals NULL; the output keeps the left keys."""
    prefixed = right.select(*[F.col(c).alias(f"_r_{c}" if c in keys else c) for c in right.columns])
    cond = null_safe_condition(left, prefixed, [(k, f"_r_{k}") for k in keys])
    return left.join(prefixed, cond, how).drop(*[f"_r_{k}" for k in keys])


def attach_by_key(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    count_col: str,
    *,
    null_safe: bool = True,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left join ``table`` (one row per key) onto ``rows``, salting hot keys.

    ``count_col`` in ``table`` estimates how many of ``rows`` share each key;
    it only steers the balance, never the result. The table's own columns
    other than the keys and ``count_col`` are added to every row. ``counts``
    (keys and ``count_col``) may name a cheaper frame to find hot keys in;
    it must give the same counts as ``table``.
    """
    keys = list(keys)
    payload = [c for c in table.columns if c not in keys and c != count_col]
    n_salt = F.ceil(F.col(count_col) / F.lit(rows_per_task)).cast("int")

    hot = (
        (table if counts is None else counts).where(F.col(count_col) > F.lit(rows_per_task))
        .select(*[F.col(k).alias(f"_h_{k}") for k in keys], n_salt.alias("_n_salt"))
    )
    key_pairs = [(k, f"_h_{k}") for k in keys]
    cond = (null_safe_condition if null_safe else equal_condition)(rows, hot, key_pairs)
    salted_rows = (
        rows.join(F.broadcast(hot), cond, "left")
        .drop(*[f"_h_{k}" for k in keys])
        .withColumn(
            "_salt",
            F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]),
                   F.coalesce(F.col("_n_salt"), F.lit(1))).cast("int"),
        )
        .drop("_n_salt")
    )
    salted_table = table.select(
        *[F.col(k).alias(f"_t_{k}") for k in keys],
        F.explode(F.sequence(F.lit(0), F.greatest(n_salt, F.lit(1)) - 1)).alias("_t_salt"),
        *payload,
    )
    pairs = [(k, f"_t_{k}") for k in keys]
    cond = (null_safe_condition if null_safe else equal_condition)(salted_rows, salted_table, pairs)
    cond = cond & (salted_rows["_salt"] == salted_table["_t_salt"])
    return (
        salted_rows.join(salted_table, cond, "left")
        .drop("_salt", "_t_salt", *[f"_t_{k}" for k in keys])
    )
