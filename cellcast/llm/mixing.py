"""A training mix that takes a target number of words from each source.

Documents are summed up by their membership pattern, the set of sources they
belong to. A minimum-cost flow routes each pattern's words to the quotas of its
sources. Taking a document once is free and each further copy costs more than
the one before, so repetition is spread as evenly as the quotas allow. Within
a pattern, whole documents are then selected in a seeded random order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellcast.llm.tables import row_key, stored

WORD = r"[^\x20\x09-\x0D]+"
_BUCKETS = 65_536


def capped_shares(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """``total`` shared by weight, where no share exceeds ``most`` times its size.

    What a capped share can't take is shared again among the others.
    """
    shares, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while free:
        weight = sum(weights[i] for i in free)
        over = {i for i in free if left * weights[i] / weight > most * sizes[i]}
        for i in over or free:
            shares[i] = float(most * sizes[i]) if over else left * weights[i] / weight
        if not over:
            break
        left -= sum(shares[i] for i in over)
        free -= over
    return shares


def route_words(patterns: Sequence[tuple[Sequence[int], int]], quotas: Sequence[float], most: int) -> list[int]:
    """Words to take from each pattern, given as (its sources, its words), repeats counted.

    Fills the quotas as far as possible at the least repetition. All patterns
    pay the same for the n-th copy, so cheapest paths are found by opening one
    more copy of every pattern at a time and augmenting until nothing moves.
    """
    need = [round(q) for q in quotas]
    flow: list[dict[int, int]] = [dict.fromkeys(sources, 0) for sources, _ in patterns]
    holders: dict[int, set[int]] = {}
    for _ in range(most):
        for p, (_, words) in enumerate(patterns):
            room = words
            while room > 0:
                # Breadth-first from the pattern to a source with need, moving other patterns' words aside.
                came: dict[tuple[str, int], tuple[str, int] | None] = {("p", p): None}
                queue, end = deque(came), None
                while queue and end is None:
                    kind, x = at = queue.popleft()
                    if kind == "s" and need[x] > 0:
                        end = at
                        continue
                    steps = [("s", s) for s in flow[x]] if kind == "p" else [("p", q) for q in sorted(holders.get(x, ()))]
                    for step in steps:
                        if step not in came:
                            came[step] = at
                            queue.append(step)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                back = [(b[1], a[1]) for a, b in zip(path, path[1:], strict=False) if a[0] == "s"]
                amount = min([room, need[end[1]], *(flow[q][s] for q, s in back)])
                for a, b in zip(path, path[1:], strict=False):
                    q, s, sign = (a[1], b[1], 1) if a[0] == "p" else (b[1], a[1], -1)
                    flow[q][s] += sign * amount
                    (holders.setdefault(s, set()).add if flow[q][s] else holders[s].discard)(q)
                need[end[1]] -= amount
                room -= amount
    return [sum(f.values()) for f in flow]


def mix_sources(docs: DataFrame, *, sources: F.Column, weights: Sequence[float], share: float = 1.5, most: int = 2,
                id_column: str = "doc_id", text_column: str = "text", seed: int = 11) -> DataFrame:
    """How often a mix takes each document: copies, and taken (size times copies).

    ``sources`` is an array of the sources a document belongs to. Sources in
    code point order, null last, weigh ``weights``, repeating; together they
    aim at ``share`` times all words, and each at no more than ``most`` times
    its own. No document is taken more than ``most`` times. A source's words
    miss its target by less than one document, mostly by far less. Returns
    id_column, row (row_key of id and text), size, source_size and target of
    the first source, copies and taken, one row per document. Sizes are numbers of words;
    null texts have none. The same rows always give the same mix; repeated
    rows are treated alike.
    """
    size = F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long")
    slim = stored(docs.select(
        F.col(id_column), row_key(id_column, text_column).alias("row"), size.alias("size"),
        F.array_sort(F.array_distinct(sources)).alias("pattern"), sources.getItem(0).alias("source"))
        .withColumn("place", F.xxhash64("row", F.lit(seed))))
    patterns = [(r.pattern, r.words) for r in slim.groupBy("pattern").agg(F.sum("size").alias("words")).collect()]
    patterns.sort(key=lambda p: [(s is None, s or "") for s in p[0]])
    names = sorted({s for p, _ in patterns for s in p}, key=lambda s: (s is None, s or ""))
    index = {s: i for i, s in enumerate(names)}
    sizes = [sum(w for p, w in patterns if s in p) for s in names]
    targets = capped_shares(sizes, [weights[i % len(weights)] for i in range(len(names))],
                            share * sum(w for _, w in patterns), most)
    routed = route_words([([index[s] for s in p], w) for p, w in patterns], targets, most)

    spark = docs.sparkSession
    plan = F.broadcast(spark.createDataFrame(
        [(p, min(n // w, most) if w else 0, n % w if w and n // w < most else 0)
         for (p, w), n in zip(patterns, routed, strict=True)],
        "pattern array<string>, copies int, rest long"))
    facts = F.broadcast(spark.createDataFrame(
        list(zip(names, sizes, targets, strict=True)), "source string, source_size long, target double"))

    bucket = F.shiftrightunsigned("place", 48)
    planned = slim.join(plan, "pattern").withColumn("bucket", bucket)
    before = Window.partitionBy("pattern").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    cut = (planned.groupBy("pattern", "bucket", "rest").agg(F.sum("size").alias("words"))
           .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
           .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
           .select("pattern", F.col("bucket").alias("last"), "before"))
    marked = planned.join(F.broadcast(cut), "pattern", "left")
    upto = Window.partitionBy("pattern").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, 0)
    edge = (marked.where(F.col("bucket") == F.col("last"))
            .withColumn("extra", (F.col("before") + F.sum("size").over(upto) <= F.col("rest")).cast("int")))
    rest = marked.where(F.col("last").isNull() | (F.col("bucket") != F.col("last"))) \
        .withColumn("extra", F.coalesce((F.col("bucket") < F.col("last")).cast("int"), F.lit(0)))
    chosen = stored(rest.unionByName(edge).select(id_column, "row", "pattern", "source", "size", "copies", "extra", "rest"))

    # What is still missing is filled by the one untaken document that fits best.
    missing = chosen.groupBy("pattern", "rest").agg(F.sum(F.col("extra") * F.col("size")).alias("got")) \
        .select("pattern", (F.col("rest") - F.col("got")).alias("missing")).where("missing > 0")
    gap = F.abs(F.col("size") - F.col("missing"))
    best = (chosen.where("extra = 0").join(F.broadcast(missing), "pattern").where(gap < F.col("missing"))
            .groupBy("pattern").agg(F.min(F.struct(gap, "row")).alias("best")).select(F.col("best.row").alias("row"), F.lit(1).alias("fill")))
    return (chosen.join(F.broadcast(best), "row", "left")
            .join(facts, chosen["source"].eqNullSafe(facts["source"]))
            .select(id_column, "row", "size", "source_size", "target",
                    (F.col("copies") + F.col("extra") + F.coalesce("fill", F.lit(0))).alias("copies"))
            .withColumn("taken", F.col("size") * F.col("copies")))
