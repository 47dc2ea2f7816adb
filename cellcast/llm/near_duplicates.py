"""Near duplicates by a multi-index Hamming join over b-bit MinHash signatures.

A document's set of word shingles is summed up by 36 MinHash values of 16 bits.
The signature is cut into 9 chunks of 4 values. Two signatures that differ in
at most 17 values agree, by the pigeonhole principle, in at least 3 values of
some chunk; so every document is filed under each chunk with each one of its
values left out (36 keys), and all pairs within that distance meet under some
key. Most pairs that are farther apart meet as well, and are kept up to 22
values. Two sets with a Jaccard similarity of 0.8 differ in 7.2 of 36 values on
average; about one such pair in five million is missed, and fewer of more
similar ones.

No list of all pairs is ever made. Documents with equal sets become one class
first. Within a key, the classes are joined by a spanning forest of signature
links; the components of these links are then compared on their full shingle
sets, again only as far as needed to connect them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.components import connected_components
from cellcast.llm.tables import block_pairs, row_key, sorted_groups, stored, whole_groups
from cellcast.llm.words import hash_words, mix, slices

VALUES, CHUNK = 36, 4
# Signatures that differ in more values are not linked: one pair in eighty million at a similarity of 0.8.
MOST_APART = 22

# Rows and shingles that one task compares with each other at most; larger groups go in pairs of blocks.
BLOCK_ROWS = 8_192
BLOCK_SHINGLES = 1_000_000

_SEEDS = mix(np.arange(1, 2 * VALUES + 1, dtype=np.uint64))


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each text's distinct word n-grams, by row; a shorter text is one shingle."""
    words = hash_words(texts, fold=True)
    at, grams = words.ngrams(n)
    size = np.diff(words.first)
    short = np.flatnonzero((size > 0) & (size < n))
    row = np.concatenate([words.row[at], short])
    grams = np.concatenate([grams, words.whole(short)])
    order = np.lexsort((grams, row))
    row, grams = row[order], grams[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
    return row[new], grams[new]


def _sign(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, grams = shingle_sets(batch.column("text"), n)
            full, start, count = np.unique(row, return_index=True, return_counts=True)
            size = np.zeros(batch.num_rows, np.int64)
            size[full] = count
            sums = np.zeros((2, batch.num_rows), np.int64)
            values = np.zeros((batch.num_rows, VALUES), np.int16)
            if len(full):
                for k in range(2):
                    sums[k, full] = np.add.reduceat(mix(grams + _SEEDS[k]), start).view(np.int64)
                for k in range(VALUES):
                    least = np.minimum.reduceat((grams ^ _SEEDS[k]) * (_SEEDS[VALUES + k] | np.uint64(1)), start)
                    values[full, k] = (mix(least) & np.uint64(0xFFFF)).astype(np.uint16).view(np.int16)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("row"), pa.array(size), pa.array(sums[0]), pa.array(sums[1]),
                pa.array([v.tobytes() for v in values], pa.binary()),
            ], ["id", "row", "n_shingles", "set_a", "set_b", "signature"])
    return run


def spanning_links(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect 0..size-1 as all near pairs would; a connected item is not compared again."""
    links, left = [], np.arange(size)
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            x = queue.pop()
            hit = near(x, left)
            found = left[hit]
            links += [(x, int(y)) for y in found]
            queue += found.tolist()
            left = left[~hit]
    return links


def _links(batch: pa.RecordBatch, pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    ids = batch.column("id").to_numpy()
    at = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[at[:, 0]]), pa.array(ids[at[:, 1]])], ["a", "b"])


def _signature_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, bounds in whole_groups(batches, "meet"):
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.int16).reshape(-1, VALUES)
        pairs = []
        two = bounds[:-1][np.diff(bounds) == 2]
        close = (values[two] != values[two + 1]).sum(1) <= MOST_APART
        pairs += [(int(x), int(x) + 1) for x in two[close]]
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - start > 2:
                own = values[start:end]
                pairs += [(start + x, start + y) for x, y in spanning_links(
                    end - start, lambda x, left, own=own: (own[left] != own[x]).sum(1) <= MOST_APART)]
        yield _links(batch, pairs)


def _set_links(n: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in whole_groups(batches, "meet"):
            pairs = []
            for at, end in zip(bounds[:-1], bounds[1:], strict=True):
                if end - at < 2:
                    continue
                row, grams = shingle_sets(batch.column("text").slice(at, end - at), n)
                _, codes = np.unique(grams, return_inverse=True)
                start = np.searchsorted(row, np.arange(end - at + 1))
                size = np.diff(start)
                marks = np.zeros(codes.max(initial=0) + 1, np.int32)

                def near(x: int, left: np.ndarray) -> np.ndarray:
                    own = codes[start[x]:start[x + 1]]
                    marks[own] = 1
                    shared = np.add.reduceat(marks[codes], start[:-1])[left]
                    marks[own] = 0
                    return 100 * shared >= percent * (size[left] + size[x] - shared)

                pairs += [(at + x, at + y) for x, y in spanning_links(end - at, near)]
            yield _links(batch, pairs)
    return run


def near_duplicate_classes(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                           shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with the class of near duplicates that it belongs to.

    Documents are linked if the Jaccard similarity of their sets of distinct
    word shingles is at least ``percent`` hundredths; classes are the connected
    components. Words are runs of characters other than ASCII white space,
    without regard to the case of A-Z. A text of fewer than ``shingle`` words is
    one shingle. Null and empty texts have no shingles and are linked with
    nothing. Returns id_column, n_shingles, component_id (the smallest id of
    the class) and kept (whether the document is that one). Repeated rows stay
    and share a class; rows without an id form classes of their own and have a
    null component_id, and are kept.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = rows.withColumn("row", row_key("id", "text"))
    signed = stored(rows.mapInArrow(
        _sign(shingle), "id long, row long, n_shingles long, set_a long, set_b long, signature binary"))
    sets = ["n_shingles", "set_a", "set_b"]
    full = signed.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    classes = stored(full.groupBy(sets).agg(F.min(F.struct("id", "row")).alias("least"))
                     .select(*sets, F.col("least.id").alias("class"), F.col("least.row").alias("row")))
    first = full.join(classes.select("row", F.col("class").alias("id")), ["row", "id"], "left_semi") \
        .dropDuplicates(["id"]).select("id", "row", "n_shingles", "signature")

    value = lambda k: F.substring("signature", 2 * k + 1, 2)
    chunks = [range(c, c + CHUNK) for c in range(0, VALUES, CHUNK)]
    keys = F.array(*[F.xxhash64(F.lit(out), *[value(k) for k in chunk if k != out])
                     for chunk in chunks for out in chunk])
    filed = first.select("id", F.explode(keys).alias("key"))
    shared = filed.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    meeting = block_pairs(filed.join(shared, "key"), ["key"], F.ceil(F.col("rows") / BLOCK_ROWS), F.col("id"))
    near = (sorted_groups(meeting.select("id", "meet").join(first.select("id", "signature"), "id"), "meet")
            .mapInArrow(_signature_links, "a long, b long"))

    group = connected_components(near).withColumnRenamed("node", "id")
    group = group.join(first.select("id", "row", "n_shingles"), "id")
    load = group.groupBy("component").agg(F.sum("n_shingles").alias("load"))
    meeting = block_pairs(group.join(load, "component"), ["component"],
                          F.ceil(F.col("load") / BLOCK_SHINGLES), F.col("id"))
    texts = rows.join(meeting.select("id", "row", "meet").hint("shuffle_hash"), ["id", "row"]) \
        .dropDuplicates(["id", "meet"]).select("id", "text", "meet")
    linked = sorted_groups(texts, "meet").mapInArrow(_set_links(shingle, percent), "a long, b long")

    found = connected_components(linked)
    classes = classes.join(found, F.col("class") == F.col("node"), "left") \
        .select(*sets, F.coalesce("component", "class").alias("component"))
    known = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    return (signed.select("id", *sets).join(classes, sets, "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(known, F.col("component")).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
