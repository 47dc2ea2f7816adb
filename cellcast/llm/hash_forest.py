"""Nearest neighbours by inner product with a forest of sorted hash strings.

Each tree hashes every vector to a string of 32 bits, the sides of random
hyperplanes it lies on, and keeps the strings sorted. A query descends to the
strings that share its longest prefix in every tree. If they are too few, it
ascends in all trees at the same pace, a bit at a time, until it has seen
enough. How far is read off the sorted strings of a bounded sample; the search
itself covers every vector. A tree's vectors are dealt out by the shortest
prefix in use, so a query's candidates are one stretch of a sorted group.

Vectors get one more component that makes their lengths equal, so that the
nearest by angle is the nearest by inner product. Equal vectors are searched
once. A random hyperplane separates unrelated vectors half the time; the less
structure the data have, the larger the share of them that has to be seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellcast.llm.tables import stored, whole_groups
from cellcast.llm.words import mix

BITS = 32
# Vectors that show how the hash strings are spread; every vector is indexed.
SAMPLE = 32_768
# Vectors or queries of one group that a task holds at once; larger groups go in blocks.
BLOCK = 16_384


def _planes(trees: int, size: int, seed: int = 3) -> np.ndarray:
    """Normals of the hyperplanes, at right angles to each other as far as the space allows."""
    draw = np.random.default_rng(seed + size)
    planes = []
    while len(planes) < trees * BITS:
        planes.extend(np.linalg.qr(draw.normal(size=(size, size)))[0])
    return np.array(planes[:trees * BITS]).T


def _strings(vectors: np.ndarray, longest: float, trees: int) -> np.ndarray:
    """The hash string of each vector in each tree, as numbers; queries pass 0 as ``longest``."""
    size = np.linalg.norm(vectors, axis=1)
    scaled = vectors / (longest or np.maximum(size, 1e-300)[:, None])
    last = np.sqrt(np.maximum(0, 1 - (size / longest) ** 2)) if longest else np.zeros(len(vectors))
    sides = np.column_stack([scaled, last]) @ _planes(trees, vectors.shape[1] + 1) > 0
    return np.packbits(sides.reshape(-1, trees, BITS), axis=2).view(">u4")[:, :, 0].astype(np.int64)


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, matrix) of the vectors of each length in a batch."""
    vectors = batch.column("vector")
    sizes = np.diff(vectors.offsets.to_numpy())
    flat, start = vectors.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)])
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, flat[start[at][:, None] + np.arange(size)].astype(float)


def _levels(strings: np.ndarray, forest: np.ndarray, wanted: float) -> np.ndarray:
    """For each query and tree, the prefix length at which the forest's sample holds ``wanted`` hits in all.

    ``forest`` has a sorted row of sample strings per tree. -1 marks trees that
    need no look because another one is searched whole.
    """
    n, trees = strings.shape
    levels = np.full((n, trees), BITS)
    held = np.zeros((n, trees))
    open_ = np.ones(n, bool)
    for level in range(BITS, -1, -1):
        for t in range(trees):
            if not open_.any():
                return levels
            low = strings[open_, t] >> (BITS - level) << (BITS - level)
            held[open_, t] = np.searchsorted(forest[t], low + (1 << (BITS - level))) - np.searchsorted(forest[t], low)
            levels[open_, t] = level
            if level == 0:
                levels[open_] = -1
                levels[open_, 0] = 0
                return levels
            open_ &= held.sum(1) < wanted
    return levels


def _best(batch: pa.RecordBatch, start: int, end: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of the k best vectors in each query's stretch of a group, ties included."""
    own = batch.slice(start, end - start)
    level, string = own.column("level").to_numpy(), own.column("string").to_numpy()
    ids = own.column("id").to_numpy()
    vectors = own.column("vector").flatten().to_numpy().astype(float).reshape(len(own), -1)
    points, queries = np.flatnonzero(level < 0), np.flatnonzero(level >= 0)
    points = points[np.argsort(string[points], kind="stable")]
    found = [], [], []
    if len(points):
        low = string[queries] >> (BITS - level[queries]) << (BITS - level[queries])
        lo = np.searchsorted(string[points], low)
        hi = np.searchsorted(string[points], low + (1 << (BITS - level[queries])))
        table = vectors[points].T.copy()
        for at in range(0, len(queries), 128):
            scores = vectors[queries[at:at + 128]] @ table
            for i, row in enumerate(scores, at):
                stretch = row[lo[i]:hi[i]]
                if len(stretch):
                    enough = np.partition(stretch, -k)[-k] if len(stretch) > k else -np.inf
                    hit = np.flatnonzero(stretch >= enough)
                    found[0].append(np.full(len(hit), ids[queries[i]]))
                    found[1].append(ids[points[lo[i] + hit]])
                    found[2].append(stretch[hit])
    return tuple(np.concatenate(x) if x else np.zeros(0, kind) for x, kind in zip(found, (np.int64, np.int64, float), strict=True))


def _compare(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in whole_groups(batches, "meet"):
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in _best(batch, start, end, k)], ["query", "id", "score"])
    return run


def nearest_vectors(vectors: DataFrame, *, queries: F.Column, id_column: str = "vec_id", vector_column: str = "embedding",
                    k: int = 20, trees: int = 16, seen: float = 0.8, least: int = 20_000) -> DataFrame:
    """(query_id, rank, id_column, score): the ``k`` nearest vectors found for each row that ``queries`` marks.

    Nearness is the inner product in double precision, largest first, ties to
    the smaller id; a row is no neighbour of itself. Each query looks at hash
    neighbours until the stretches seen in all trees together hold ``seen``
    times the number of vectors, and ``least`` at any rate. Vectors that are
    null, all zero, or hold nulls, NaN or infinite components take no part, nor
    do rows without an id. Only vectors of equal length are compared.
    """
    kind = vectors.schema[vector_column].dataType.elementType.simpleString()
    clean = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"),
                            F.coalesce(queries, F.lit(False)).alias("asks"))
             .where(F.col("id").isNotNull() & F.col("vector").isNotNull()
                    & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
                    & F.exists("vector", lambda x: x != 0)))
    clean = clean.withColumns({"h1": F.xxhash64("vector"), "h2": F.hash("vector")})
    same = Window.partitionBy("h1", "h2").orderBy("id")
    # A neighbour list takes at most k + 1 of the ids that share a vector; the rest never leave their partition.
    first = clean.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    ids = first.groupBy("h1", "h2").agg(F.min("id").alias("id"), F.array_sort(F.collect_set("id")).alias("ids"))
    asked = clean.groupBy("h1", "h2").agg(F.max("asks").alias("asks"))
    classes = stored(first.where("n = 1").select("h1", "h2", "vector").join(ids, ["h1", "h2"]).join(asked, ["h1", "h2"]))
    total, asking, longest = classes.agg(F.count("*"), F.count_if("asks"), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))).first()
    longest = (longest or 1.0) * (1 + 1e-9)

    sample = classes.select("id", "vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()
    forests: dict[int, np.ndarray] = {}
    for batch in sample.combine_chunks().to_batches():
        for _, matrix in _by_size(batch):
            forests[matrix.shape[1]] = np.sort(_strings(matrix, longest, trees).T, axis=1)
    wanted = max(seen * total, least) * min(SAMPLE, total) / max(total, 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, matrix in _by_size(batch):
                strings = _strings(matrix, 0, trees)
                forest = forests.get(matrix.shape[1], np.zeros((trees, 0), np.int64))
                levels = _levels(strings, forest, wanted)
                row, tree = np.nonzero(levels >= 0)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(at[row])), pa.array(tree), pa.array(levels[row, tree]),
                    pa.array(strings[row, tree]), batch.column("vector").take(pa.array(at[row]))],
                    ["id", "tree", "level", "string", "vector"])

    shape = f"id long, tree long, level long, string long, vector array<{kind}>"
    asks = stored(classes.where("asks").select("id", "vector").mapInArrow(ask, shape))
    # The shortest prefix in use deals a tree's vectors out; its fullest group sets the number of blocks.
    shortest = {r.tree: r.level for r in asks.groupBy("tree").agg(F.min("level").alias("level")).collect()}
    fullest = {t: max((np.unique(f[t] >> (BITS - level), return_counts=True)[1].max() / f.shape[1]
                       for f in forests.values()), default=1) for t, level in shortest.items()}
    blocks = {t: (int(total * f // BLOCK) + 1, int(asking * f // BLOCK) + 1) for t, f in fullest.items()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors (level -1) go to one block of their group and queries to the other kind of block, in all pairs."""
        for batch in batches:
            if "tree" in batch.schema.names:
                parts = [(np.flatnonzero(batch.column("tree").to_numpy() == t), t) for t in shortest]
                strings, level = batch.column("string").to_numpy(), batch.column("level").to_numpy()
            else:
                strings, level = np.zeros((batch.num_rows, trees), np.int64), np.full(batch.num_rows, -1)
                for at, matrix in _by_size(batch):
                    strings[at] = _strings(matrix, longest, trees)
                parts = [(np.arange(batch.num_rows), t) for t in shortest]
            ids, sizes = batch.column("id").to_numpy(), np.diff(batch.column("vector").offsets.to_numpy())
            for at, t in parts:
                own = strings[at] if strings.ndim == 1 else strings[at, t]
                point = level[at] < 0
                group = mix(((own >> (BITS - shortest[t])) * (trees + 1) + t).astype(np.uint64) ^ mix(sizes[at].astype(np.uint64)))
                mine = mix(ids[at].view(np.uint64))
                for other in range(blocks[t][1] if "tree" not in batch.schema.names else blocks[t][0]):
                    a = np.where(point, mine % np.uint64(blocks[t][0]), other)
                    b = np.where(point, other, mine % np.uint64(blocks[t][1]))
                    meet = mix(group ^ mix(a.astype(np.uint64) * np.uint64(1 << 20) + b.astype(np.uint64)))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(meet.view(np.int64)), batch.column("id").take(pa.array(at)), pa.array(level[at]),
                        pa.array(own), batch.column("vector").take(pa.array(at))],
                        ["meet", "id", "level", "string", "vector"])

    dealt = f"meet long, id long, level long, string long, vector array<{kind}>"
    meeting = classes.select("id", "vector").mapInArrow(deal, dealt).union(asks.mapInArrow(deal, dealt))
    found = (meeting.repartition("meet").sortWithinPartitions("meet").mapInArrow(_compare(k + 1), "query long, id long, score double")
             .groupBy("query", "id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    near = (found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
            .join(classes.select("id", "ids"), "id")
            .select("query", F.explode("ids").alias("near"), "score")
            .groupBy("query").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "near"))).alias("near")))
    asking_rows = clean.where("asks").select(F.col("id").alias("query_id"), "h1", "h2").distinct() \
        .join(classes.select("h1", "h2", F.col("id").alias("query")), ["h1", "h2"])
    others = F.slice(F.filter("near", lambda x: x["near"] != F.col("query_id")), 1, k)
    return (asking_rows.join(near, "query").select("query_id", F.posexplode(others).alias("rank", "x"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("x.near").alias(id_column),
                    (-F.col("x.far")).alias("score")))
