"""Intermediate tables in the shared checkpoint folder, and whole groups of sorted partitions."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast import session


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once as compressed Parquet in the shared checkpoint folder.

    Later stages read the files instead of computing the plan again, also
    after executors are lost.
    """
    path = f"{session.checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> F.Column:
    """A key that only rows with the same values share, nulls included."""
    return F.xxhash64(*[F.col(c) for c in columns])


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches that cut no group in two, with the bounds of their groups.

    Expects a partition sorted by the 64-bit column ``key``. Only the last
    group of a batch is carried over, so memory is bounded by a batch and the
    largest group.
    """
    held: list[pa.RecordBatch] = []

    def out(parts: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, np.ndarray]:
        batch = pa.concat_batches(parts)
        keys = batch.column(key).to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        return batch, np.concatenate([[0], cuts, [len(keys)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.flatnonzero(keys == keys[-1])[0])
        if last == 0 and held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield out(held)
            held = []
        elif last:
            yield out([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield out(held)


def sorted_groups(df: DataFrame, key: str) -> DataFrame:
    """Rows dealt out and sorted by ``key``, as whole_groups() expects them."""
    return df.repartition(F.col(key)).sortWithinPartitions(key)


def block_pairs(df: DataFrame, key: Sequence[str], blocks: F.Column, row: F.Column) -> DataFrame:
    """Each group's rows in one block, or in every pair of blocks if it has several.

    Any two rows of a group meet in at least one of the resulting groups, whose
    64-bit key is the added column ``meet``. ``blocks`` is the number of blocks
    of the row's group and ``row`` an expression that spreads rows over them.
    """
    mine = F.pmod(F.xxhash64(row, F.lit(17)), F.greatest(blocks, F.lit(1)).cast("long"))
    others = F.transform(
        F.sequence(F.lit(0).cast("long"), F.greatest(blocks, F.lit(2)).cast("long") - 1),
        lambda other: F.xxhash64(*[F.col(k) for k in key],
                                 F.least(F.col("_mine"), other), F.greatest(F.col("_mine"), other)))
    one = F.array(F.xxhash64(*[F.col(k) for k in key]))
    return (df.withColumn("_mine", mine)
            .withColumn("meet", F.explode(F.array_distinct(F.when(blocks > 1, F.array_except(
                others, F.array(F.xxhash64(*[F.col(k) for k in key], F.col("_mine"), F.col("_mine"))))).otherwise(one))))
            .drop("_mine"))
