"""Portable seeded row hash used to assign folds and splits.

h(s) is the first eight hex digits of the lower-case MD5 of the UTF-8 text
``seed[:split]:key1:key2:...`` read as an integer in [0, 2**32). NULL keys
are written as empty text. Any engine with MD5 gives the same value, so fold
membership does not depend on row order, partitioning or the engine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2 ** 32


def key_text(keys: Sequence[str]) -> Column:
    """The row's keys as they stand in the hashed text."""
    return F.concat_ws(":", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def hash_text(seed: int, keys: Sequence[str], split: Column | int | None = None) -> Column:
    parts = [F.lit(str(seed))]
    if split is not None:
        parts.append((F.lit(split) if isinstance(split, int) else split).cast("string"))
    parts.append(key_text(keys))
    return F.concat_ws(":", *parts)


def row_hash(seed: int, keys: Sequence[str], split: Column | int | None = None) -> Column:
    """The seeded hash h of a row's key columns, a bigint in [0, 2**32)."""
    digest = F.md5(hash_text(seed, keys, split))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
