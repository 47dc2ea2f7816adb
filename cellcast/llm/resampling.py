"""Importance resampling: documents that resemble a target distribution are likelier to be drawn.

Both collections are described by hashed runs of one to three words. A
bucket's gain says how much more frequent it is in the target; a document's
weight is the sum of its gains, and seeded Gumbel noise turns the highest
weights into a random draw without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.llm.feature_crc import stretch_crc32
from cellcast.llm.tables import stored
from cellcast.llm.words import hash_words, slices, text_buffer

BREAKS = np.ones(256, bool)
BREAKS[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = False
BREAKS[0x80:] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

Batches = Iterator[pa.RecordBatch]


def features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, bucket) of every run of up to ``longest`` words, and the number of words of every row."""
    words = hash_words(texts, True, BREAKS)
    length = words.end - words.start
    start = np.concatenate([[0], np.cumsum(length + 1)])[:-1]
    data, _ = text_buffer(texts)
    # The words in lower case, each followed by one space.
    joined = np.full(int(length.sum()) + len(length), ord(" "), np.uint8)
    joined[np.arange(int(length.sum())) + np.repeat(np.arange(len(length)), length)] = _LOWER[data[~BREAKS[data]]]
    rows, hashes = [], []
    for n in range(1, longest + 1):
        at = np.arange(max(0, len(start) - n + 1))
        at = at[words.row[at] == words.row[at + n - 1]]
        rows.append(words.row[at])
        hashes.append(stretch_crc32(joined, start[at], start[at + n - 1] + length[at + n - 1]) % np.uint32(buckets))
    return np.concatenate(rows), np.concatenate(hashes).astype(np.int64), np.diff(words.first)


def _count(longest: int, buckets: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(features(batch.column("text"), longest, buckets)[1], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])
    return run


def _weigh(longest: int, gains: np.ndarray) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in slices(batches, "text"):
            row, bucket, n_words = features(batch.column("text"), longest, len(gains))
            order = np.argsort(row, kind="stable")
            sums = np.concatenate([[0], np.cumsum(gains[bucket[order]])])
            last = np.cumsum(np.bincount(row, minlength=batch.num_rows))
            first = np.concatenate([[0], last])[:-1]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(n_words, pa.int64()), pa.array(last - first), pa.array(sums[last] - sums[first]),
            ], ["id", "n_words", "n_features", "weight"])
    return run


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = 3, buckets: int = 10_000) -> np.ndarray:
    """How much likelier each bucket is in ``target`` than in ``docs``: 1000 times the log ratio, rounded down.

    Both have one column, ``text``. Every bucket counts once more than found.
    """
    def counts(texts: DataFrame, name: str) -> DataFrame:
        return texts.mapInArrow(_count(longest, buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias(name))

    # One row per bucket, whatever the size of the collections.
    both = counts(docs, "s").join(F.broadcast(counts(target, "t")), "bucket", "full").na.fill(0).collect()
    s, t = (np.zeros(buckets) for _ in "st")
    for row in both:
        s[row.bucket], t[row.bucket] = row.s, row.t
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` with the rank of the ``percent`` highest scores.

    Rows are dealt out by ranges of the score, so that a rank is the number of
    rows in higher ranges and a position in its own.
    """
    order = [F.col("score").desc(), F.col("id").asc_nulls_last(), F.col("n_features")]
    dealt = stored(scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    # One row per partition.
    sizes = dict(dealt.groupBy("part").count().collect())
    draw, before, places = sum(sizes.values()) * percent // 100, 0, []
    for part in sorted(sizes):
        if before < draw:
            places.append((part, before))
        before += sizes[part]
    offsets = F.broadcast(scored.sparkSession.createDataFrame(places, "part int, before long"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    drawn = dealt.join(offsets, "part").withColumn("rank", F.when(place <= draw, place)).select(*scored.columns, "rank")
    rest = dealt.join(offsets, "part", "left_anti").select(*scored.columns, F.lit(None).cast("long").alias("rank"))
    return drawn.union(rest)


def resample(docs: DataFrame, target: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
             target_column: str = "text", longest: int = 3, buckets: int = 10_000, percent: int = 5,
             least_words: int = 20, seed: int = 42) -> DataFrame:
    """(id_column, n_words, n_features, weight, score, rank) of every document.

    ``percent`` of the documents with at least ``least_words`` words are drawn:
    those of the highest scores, ranked from 1, ties by the smaller id. The
    others' rank is null. Words are runs of digits, letters and characters
    outside ASCII; only the case of A-Z is ignored. Null and empty texts have
    no features and weight 0. The noise depends on seed and id alone (a null id
    counts as empty text), so repeated rows get equal scores and neighbouring
    ranks. An empty target or corpus is no error.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    gains = bucket_gains(texts.select("text"), target.select(F.col(target_column).alias("text")), longest, buckets)
    kind = docs.schema[id_column].dataType.simpleString()
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(texts.mapInArrow(_weigh(longest, gains), f"id {kind}, n_words long, n_features long, weight long")
                    .withColumn("score", F.col("weight") + noise))
    short = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return _ranked(scored.where(F.col("n_words") >= least_words), percent).union(short).withColumnRenamed("id", id_column)
