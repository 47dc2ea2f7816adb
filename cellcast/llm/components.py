"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge; the component is its smallest node.

    ``edges`` has two long columns. Alternating star contraction: every round
    first hooks each node's larger neighbours, then its smaller ones, to the
    smallest neighbour, until only stars are left. The number of rounds grows
    with the logarithm of the graph's size. The smallest neighbour comes from a
    partial aggregation, so a node with very many edges loads no single task;
    each round's edges are written to the shared folder. Loops and edges with
    a null end link nothing.
    """
    a, b = edges.columns
    now = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                 .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct())
    state = _state(now)
    while state[0]:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        hooked = (both.join(least, "u").where(F.col("v") > F.col("u"))
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = hooked.groupBy("u").agg(F.min("v").alias("m"))
        now = stored(hooked.join(least, "u").where(F.col("v") != F.col("m"))
                     .select(F.col("v").alias("u"), F.col("m").alias("v"))
                     .union(least).distinct())
        before, state = state, _state(now)
        if state == before:
            break
    return (now.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(now.select("v", "v").distinct()))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
