"""Gradient-boosted regression trees, grown for all groups and folds in the same Spark jobs.

Rows are binned once by quantiles and packed into numpy blocks of bounded size.
Rows whose features fall into the same bins always share a leaf, so a tree only
needs their number and the sum of their labels. Up to ``ROWS_PER_TASK`` train rows
of one group and fold are brought together in that form in one task, which grows
all their trees without any further Spark job.

Larger groups stay spread over the cluster and need several passes per tree.
Every pass serves all their models: every block yields one histogram of
residuals per model, the histograms are added up across the cluster, and only
the best split of each leaf returns to the session: their number depends on
models and leaves, never on rows.

Trees grow level by level to a depth, or leaf by leaf: then the leaf whose
split removes most error is always the next to be split. A pass
judges all leaves whose best split might be needed, so even a tree that grows
leaf by leaf needs few passes more than it has levels.

The blocks live in an RDD, because the passes work on whole arrays. For larger
groups it is checkpointed every few rounds, so a lost executor repeats little work.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.session import checkpoint_dir

BINS = 64
ROWS_PER_BLOCK = 100_000
# Rows of a group whose trees are grown in one task, which then takes less than 1 GB.
ROWS_PER_TASK = 10_000_000
BLOCKS_PER_TASK = 16
MODELS_PER_TASK = 30
ROUNDS_PER_CHECKPOINT = 20


@dataclass(frozen=True)
class Boosting:
    """Learning rate, L2 penalty of a leaf, least train rows per leaf, and how trees grow.

    With a depth of d, trees have at most 2**d leaves: all at depth d or less,
    or, ``leaf_by_leaf``, down to ``deepest``. Rare extreme labels make long
    chains of small leaves, and every further level costs all models a pass.
    """

    rate: float
    l2: float
    min_rows: int
    leaf_by_leaf: bool = False
    deepest: int = 20

    def value(self, n, total):
        """The mean remainder of a leaf, drawn towards 0 by the penalty."""
        return total / np.maximum(n + self.l2, 1e-12)


class Tree(NamedTuple):
    """A regression tree as arrays over its nodes.

    Node 0 is the root. The k-th split, counted from 1, made the nodes 2k - 1
    (its left child) and 2k. A leaf's feature is -1; ``value`` is what it adds to
    a prediction. ``rows`` counts a node's train rows, and ``gain`` is the error
    that its split removed.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    rows: np.ndarray
    gain: np.ndarray


def to_bins(x: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Number of edges below each value; a missing value counts as above all."""
    return np.column_stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)]).astype(np.uint8)


def descend(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The leaf of every row."""
    node, moving = np.zeros(len(bins), dtype=np.int64), np.arange(len(bins))
    while len(moving := moving[feature[node[moving]] >= 0]):
        at = node[moving]
        node[moving] = left[at] + (bins[moving, feature[at]] > cut[at])
    return node


def best_splits(counts: np.ndarray, sums: np.ndarray, how: Boosting) -> np.ndarray:
    """(gain, feature, cut, rows and sum of the left child) per leaf, from (leaf, feature, bin) histograms.

    The gain is 0 where no split is useful.
    """
    n_all, s_all = counts[:, 0].sum(axis=1), sums[:, 0].sum(axis=1)
    n_left, s_left = counts.cumsum(axis=2)[:, :, :-1], sums.cumsum(axis=2)[:, :, :-1]
    n_right, s_right = n_all[:, None, None] - n_left, s_all[:, None, None] - s_left
    gain = s_left * how.value(n_left, s_left) + s_right * how.value(n_right, s_right)
    gain[(n_left < how.min_rows) | (n_right < how.min_rows)] = -np.inf
    leaves, flat = np.arange(len(gain)), gain.reshape(len(gain), -1)
    best = flat.argmax(axis=1)
    removed = flat[leaves, best] - s_all * how.value(n_all, s_all)
    feature, cut = np.divmod(best, BINS - 1)
    return np.column_stack([np.where(removed > 1e-9, removed, 0.0), feature, cut,
                            n_left[leaves, feature, cut], s_left[leaves, feature, cut]])


class Node:
    """A node of a tree that grows: its rows, the sum of their remainders, and its best split once known."""

    def __init__(self, rows: float, total: float, depth: int, how: Boosting) -> None:
        self.rows, self.total, self.depth = rows, total, depth
        self.split: np.ndarray | None = None
        self.gain = 0.0
        self.judged = rows < 2 * how.min_rows
        self.children: tuple[Node, ...] = ()

    def judge(self, split: np.ndarray, how: Boosting) -> None:
        self.judged, self.gain, self.split = True, float(split[0]), split
        if self.gain:
            n, total = split[3:]
            self.children = tuple(Node(*part, self.depth + 1, how)
                                  for part in ((n, total), (self.rows - n, self.total - total)))


def grow(root: Node, depth: int, how: Boosting,
         on_split: Callable[[Node], None] | None = None) -> tuple[list[Node], list[Node]]:
    """The nodes to split, in order, as far as splits are known, and the leaves to judge before that is final.

    ``on_split`` may judge the children of each node as it is split; then no leaf is left to judge.
    """
    order, unknown, useful = [], [], []

    def consider(node: Node) -> None:
        if node.depth < (how.deepest if how.leaf_by_leaf else depth):
            if not node.judged:
                unknown.append(node)
            elif node.gain:
                heappush(useful, (-node.gain if how.leaf_by_leaf else node.depth, next(ties), node))

    ties = count()
    consider(root)
    while useful and len(order) < 2 ** depth - 1:
        order.append(heappop(useful)[2])
        if on_split:
            on_split(order[-1])
        for child in order[-1].children:
            consider(child)
    return order, unknown


def as_tree(root: Node, order: list[Node], how: Boosting) -> tuple[Tree, dict[int, int]]:
    """The tree of the splits in ``order``, and the number of every node by identity."""
    nodes = [root, *[child for node in order for child in node.children]]
    number = {id(node): i for i, node in enumerate(nodes)}
    feature, cut, left = np.full(len(nodes), -1), np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
    gain = np.zeros(len(nodes))
    for k, node in enumerate(order, 1):
        at = number[id(node)]
        feature[at], cut[at], left[at], gain[at] = node.split[1], node.split[2], 2 * k - 1, node.gain
    rows, totals = np.array([[node.rows, node.total] for node in nodes]).T
    return Tree(feature, cut, left, how.rate * how.value(rows, totals), rows.astype(np.int64), gain), number


def number_alike(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of each kind among ``bins``, and the number of every row's kind."""
    code = np.zeros(len(bins), np.int64)
    for i, column in enumerate(bins.T, 1):
        code = code * BINS + column
        if i % 6 == 0:  # before the codes outgrow 64 bits
            code = np.unique(code, return_inverse=True)[1]
    _, first, kind = np.unique(code, return_index=True, return_inverse=True)
    return bins[first], kind


def add_alike(bins: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different rows of ``bins``, each with the sums of its columns."""
    kinds, kind = number_alike(bins)
    return kinds, *[np.bincount(kind, column, len(kinds)) for column in columns]


class TaskRows:
    """Binned rows in the memory of one task, from which whole trees are grown.

    Two features share a code, as one histogram over both costs little more than over one.
    """

    def __init__(self, bins: np.ndarray) -> None:
        self.n, self.width = bins.shape
        columns = [*bins.T.astype(np.int16), *[np.zeros(self.n, np.int16)] * (self.width % 2)]
        self.codes = [first * BINS + second for first, second in zip(columns[::2], columns[1::2])]

    def _histogram(self, rows: np.ndarray, weight: np.ndarray, remainder: np.ndarray) -> np.ndarray:
        """Counts and sums of remainders by feature and bin."""
        out = np.empty((2, len(self.codes), 2, BINS))
        parts = (weight[rows], remainder[rows])
        for i, codes in enumerate(self.codes):
            code = codes[rows].astype(np.intp)
            for side, part in zip(out, parts):
                both = np.bincount(code, part, BINS * BINS).reshape(BINS, BINS)
                side[i] = both.sum(axis=1), both.sum(axis=0)
        return out.reshape(2, -1, BINS)[:, :self.width]

    def tree(self, rows: np.ndarray, weight: np.ndarray, remainder: np.ndarray, how: Boosting,
             depth: int) -> tuple[Tree, list[tuple[float, np.ndarray]]]:
        """A tree over ``rows``, and the value and rows of each leaf. ``remainder`` is already weighted."""
        def judge(nodes: Sequence[Node]) -> None:
            counts, sums = np.stack([held[id(node)][1] for node in nodes], axis=1)
            for node, split in zip(nodes, best_splits(counts, sums, how), strict=True):
                node.judge(split, how)

        def split(node: Node) -> None:
            mine, whole = held.pop(id(node))
            feature, cut = int(node.split[1]), node.split[2]
            code = self.codes[feature // 2][mine]
            right = (code % BINS if feature % 2 else code // BINS) > cut
            parts = [mine[~right], mine[right]]
            open_ones = [child for child in node.children if not child.judged and child.depth < deepest]
            found = [None, None]
            if open_ones:
                # The larger child's histogram is what the smaller one leaves of their parent's.
                small = int(len(parts[1]) < len(parts[0]))
                found[small] = self._histogram(parts[small], weight, remainder)
                found[1 - small] = whole - found[small]
            held.update({id(child): pair for child, pair in zip(node.children, zip(parts, found))})
            if open_ones:
                judge(open_ones)

        deepest = how.deepest if how.leaf_by_leaf else depth
        whole = self._histogram(rows, weight, remainder)
        root = Node(*whole[:, 0].sum(axis=1), 0, how)
        held = {id(root): (rows, whole)}
        if not root.judged:
            judge([root])
        order, _ = grow(root, depth, how, split)
        tree, number = as_tree(root, order, how)
        return tree, [(tree.value[number[node]], mine) for node, (mine, _) in held.items()]


def boost_in_task(bins: np.ndarray, times: np.ndarray, total: np.ndarray, how: Boosting, rounds: int,
                  depth: int) -> tuple[float, list[Tree]]:
    """Mean label and boosted trees of rows in memory: different bins, how many rows have them, and the sum of their labels."""
    rows, every, base = TaskRows(bins), np.arange(len(bins), dtype=np.int32), float(total.sum() / times.sum())
    remainder, trees = total - times * base, []
    for _ in range(rounds):
        tree, leaves = rows.tree(every, times, remainder, how, depth)
        for value, mine in leaves:
            remainder[mine] -= value * times[mine]
        trees.append(tree)
    return base, trees


def fit_in_tasks(blocks, sizes: Sequence[int], n_folds: int, rows_per_task: int, fit: Callable[..., object],
                 pack: Callable[..., tuple[np.ndarray, ...]] = lambda *rows: rows) -> list[tuple[tuple[int, int], object]]:
    """``fit`` of the train rows of every fold of the groups that fit in a task, by (group, fold).

    ``pack`` makes the arrays that ``fit`` gets from the bins, labels and extras of a block's rows.
    """
    # The largest groups come first, so that no long task starts last.
    place = {group: i for i, group in enumerate(sorted(range(len(sizes)), key=lambda group: -sizes[group]))
             if sizes[group] <= rows_per_task}
    if not place:
        return []
    first = min(place.values())

    def train_sides(block) -> Iterator[tuple]:
        group, bins, label, train, extra = block
        for fold in range(n_folds) if group in place else ():
            if (mine := train[:, fold]).any():
                yield (group, fold), pack(bins[mine], label[mine], extra[mine])

    def fitted(parts):
        return fit(*[np.concatenate(part) for part in zip(*parts)])

    return (blocks.flatMap(train_sides)
            .groupByKey(len(place) * n_folds, lambda key: (place[key[0]] - first) * n_folds + key[1])
            .mapValues(fitted).collect())


class BoostedFoldModel:
    """Fitted boosted trees that score a ``features`` array column."""

    def __init__(self, base: float, edges: Sequence[Sequence[float]], trees: Sequence[Sequence]):
        self.base = float(base)
        self.edges = [np.asarray(e, dtype=float) for e in edges]
        self.trees = [Tree(*[np.asarray(part) for part in tree]) for tree in trees]

    @cached_property
    def _reach(self) -> tuple[np.ndarray, np.ndarray]:
        """Leaves that rows of a bin can reach, as bits by (feature, bin, tree), and the values of the leaves by tree."""
        reach = np.zeros((len(self.edges), BINS, len(self.trees)), np.uint64)
        values = np.zeros((len(self.trees), 64))
        for t, tree in enumerate(self.trees):
            low, high = np.zeros((2, len(tree.feature), len(self.edges)), np.int64)
            high[0] = BINS
            # A node always stands before its children.
            for node in np.flatnonzero(tree.feature >= 0):
                feature, left = tree.feature[node], tree.left[node]
                low[left:left + 2], high[left:left + 2] = low[node], high[node]
                high[left, feature] = low[left + 1, feature] = tree.cut[node] + 1
            leaves = np.flatnonzero(tree.feature < 0)
            inside = (low[leaves, :, None] <= np.arange(BINS)) & (np.arange(BINS) < high[leaves, :, None])
            bits = np.uint64(1) << np.arange(len(leaves), dtype=np.uint64)
            reach[:, :, t] = (inside * bits[:, None, None]).sum(axis=0, dtype=np.uint64)
            values[t, :len(leaves)] = tree.value[leaves]
        return reach, values

    def predict(self, x: np.ndarray) -> np.ndarray:
        bins, out = to_bins(x, self.edges), np.full(len(x), self.base)
        if not self.trees or max(len(tree.feature) for tree in self.trees) > 127:
            for tree in self.trees:
                out += tree.value[descend(bins, tree.feature, tree.cut, tree.left)]
            return out
        # With at most 64 leaves per tree, the one that all features of a row can reach is found without descending.
        reach, values = self._reach
        trees = np.arange(len(self.trees)) * values.shape[1]
        for start in range(0, len(x), 500):
            some = bins[start:start + 500]
            leaf = reach[0][some[:, 0]]
            for feature in range(1, some.shape[1]):
                leaf &= reach[feature][some[:, feature]]
            out[start:start + 500] += values.take(np.frexp(leaf.astype(float))[1] - 1 + trees).sum(axis=1)
        return out

    def splits(self) -> list[tuple[int, int, int | None, str | None, int, float, int, int, float]]:
        """(tree, split, parent's split, side, feature, threshold, rows left, rows right, gain), the first three from 1."""
        out = []
        for number, tree in enumerate(self.trees, 1):
            for node in np.flatnonzero(tree.feature >= 0).tolist():
                feature, left = int(tree.feature[node]), int(tree.left[node])
                above = ((node + 1) // 2, "left" if node % 2 else "right") if node else (None, None)
                out.append((number, (left + 1) // 2, *above, feature, float(self.edges[feature][int(tree.cut[node])]),
                            int(tree.rows[left]), int(tree.rows[left + 1]), float(tree.gain[node])))
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        @F.pandas_udf("double")
        def score(features: pd.Series) -> pd.Series:
            return pd.Series(self.predict(np.stack(features)) if len(features) else [], dtype=float)

        return df.withColumn("prediction", score("features"))

    def save(self, spark: SparkSession, path: str) -> None:
        body = json.dumps({"base": self.base, "edges": [e.tolist() for e in self.edges],
                           "trees": [[part.tolist() for part in tree] for tree in self.trees]})
        spark.createDataFrame([(body,)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "BoostedFoldModel":
        return BoostedFoldModel(**json.loads(spark.read.text(path).first()[0]))


def score_groups(rows: DataFrame, keys: Sequence[str], models: dict[tuple, BoostedFoldModel]) -> DataFrame:
    """``rows`` with the prediction of the model of their keys; rows without a model are left out."""
    shared = rows.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("double")
    def score(key: pd.DataFrame, features: pd.Series) -> pd.Series:
        out = np.full(len(features), np.nan)
        for values, part in key.reset_index(drop=True).groupby(list(key.columns)):
            # A later filter on the prediction may run before the join below.
            if values in shared.value:
                out[part.index] = shared.value[values].predict(np.stack(features.iloc[part.index]))
        return pd.Series(out)

    known = rows.sparkSession.createDataFrame(list(models), rows.select(*keys).schema)
    return rows.join(F.broadcast(known), list(keys), "left_semi") \
        .withColumn("prediction", score(F.struct(*keys), F.col("features")))


def predict_lanes(rows: DataFrame, keys: Sequence[str], models: dict[tuple, dict], lanes: Sequence) -> Column:
    """The predictions of several models per row of ``rows``, in the order of ``lanes``; NaN where there is no model.

    ``models`` has the models of each group by lane. Rows with equal features are scored once per batch.
    """
    shared = rows.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("array<double>")
    def score(key: pd.DataFrame, features: pd.Series) -> pd.Series:
        out = np.full((len(features), len(lanes)), np.nan)
        for values, part in key.reset_index(drop=True).groupby(list(key.columns)):
            x, alike = np.unique(np.stack(features.iloc[part.index]), axis=0, return_inverse=True)
            for lane, model in shared.value.get(values, {}).items():
                out[part.index, lanes.index(lane)] = model.predict(x)[alike]
        return pd.Series(list(out))

    return score(F.struct(*keys), F.col("features"))


def blocks_of(rows: DataFrame, keys: Sequence[str], start: Callable[[pd.DataFrame], np.ndarray]):
    """(groups, their numbers of rows, edges per group, RDD of blocks) of ``rows``.

    A block holds its group, binned features, labels, train sides and what ``start`` makes of its rows.
    """
    spark = rows.sparkSession
    extra = [c for c in rows.columns if c not in (*keys, "features", "label", "train")]
    width = rows.select(F.max(F.size("features"))).first()[0] or 0
    quantiles = [i / BINS for i in range(1, BINS)]
    # One row per group, with a fixed number of quantiles per feature.
    found = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.max(F.size("features")).alias("width"), *[
        F.percentile_approx(F.get("features", i), quantiles).alias(f"q{i}") for i in range(width)]).collect()
    groups, edges, numbered, first = [], [], [], 0
    for row in found:
        n_blocks = -(-row["n"] // ROWS_PER_BLOCK)
        numbered.append((*[row[k] for k in keys], len(groups), first, n_blocks))
        groups.append(tuple(row[k] for k in keys))
        edges.append([np.unique(row[f"q{i}"] or []) for i in range(row["width"])])
        first += n_blocks
    if not groups:
        return groups, [], edges, None

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        group = int(pdf["_group"].iloc[0])
        block = (group, to_bins(np.stack(pdf["features"]), edges[group]), pdf["label"].to_numpy(float),
                 np.stack(pdf["train"]).astype(bool), start(pdf))
        return pd.DataFrame({"_block": pdf["_block"].iloc[:1], "body": [pickle.dumps(block)]})

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*keys).schema)
    places = F.broadcast(spark.createDataFrame(numbered, f"{schema}, _group int, _first long, _n long"))
    tasks = min(first, max(spark.sparkContext.defaultParallelism, first // BLOCKS_PER_TASK))
    packed = rows.join(places, list(keys)) \
        .withColumn("_block", F.col("_first") + F.floor(F.rand(7) * F.col("_n"))) \
        .select("_group", "_block", "features", "label", "train", *extra) \
        .groupBy("_block").applyInPandas(pack, "_block long, body binary")
    blocks = packed.rdd.map(lambda r: (r[0], bytes(r[1]))).partitionBy(tasks, lambda number: number)
    return groups, [row["n"] for row in found], edges, blocks.map(lambda kv: pickle.loads(kv[1]))


def boost(rows: DataFrame, keys: Sequence[str], families: dict[str, Boosting], rounds: int, depth: int,
          rows_per_task: int = ROWS_PER_TASK) -> dict[tuple, BoostedFoldModel]:
    """Models by (*keys, fold, family), each fitted on the rows whose ``train[fold]`` is true.

    ``rows`` holds the keys, ``features``, ``label`` and ``train``, an array with one boolean per
    fold. It should be materialised, as it is read three times. Folds without train rows get no model.
    Groups of more than ``rows_per_task`` rows are fitted in passes across the cluster.
    """
    n_folds = (rows.select(F.size("train")).first() or [0])[0]
    groups, sizes, edges, blocks = blocks_of(rows, keys, lambda pdf: np.zeros((len(pdf), 1)))
    if blocks is None:
        return {}

    def pack(bins, label, _):
        return add_alike(bins, np.ones(len(bins)), label)

    def fit(*parts):
        rows = add_alike(*parts)
        return {name: boost_in_task(*rows, how, rounds, depth) for name, how in families.items()}

    models = {(*groups[group], fold, name): BoostedFoldModel(base, edges[group], trees)
              for (group, fold), fitted in fit_in_tasks(blocks, sizes, n_folds, rows_per_task, fit, pack)
              for name, (base, trees) in fitted.items()}
    large = {group for group, n in enumerate(sizes) if n > rows_per_task}
    if large:
        checkpoint_dir(rows.sparkSession)
        in_passes = boost_in_passes(blocks.filter(lambda block: block[0] in large), len(large), n_folds, families, rounds, depth)
        models |= {(*groups[group], fold, name): BoostedFoldModel(base, edges[group], trees)
                   for (group, fold, name), (base, trees) in in_passes.items()}
    return models


def boost_in_passes(blocks, n_groups: int, n_folds: int, families: dict[str, Boosting], rounds: int,
                    depth: int) -> dict[tuple[int, int, str], tuple[float, list[Tree]]]:
    """Mean label and boosted trees by (group, fold, family), from rows that stay where they are."""
    sc = blocks.context
    lanes = [(fold, name) for name in families for fold in range(n_folds)]

    def label_sums(block):
        group, _, label, train, _ = block
        for lane, (fold, _) in enumerate(lanes):
            if train[:, fold].any():
                yield group * len(lanes) + lane, np.array([train[:, fold].sum(), label[train[:, fold]].sum()])

    def advance(blocks, step):
        """Blocks whose margins have gained ``step(model, bins)``."""
        def move(block):
            group, bins, label, train, margin = block
            gained = [step(group * len(lanes) + lane, bins) for lane in range(len(lanes))]
            return group, bins, label, train, margin + np.column_stack(gained)

        return blocks.map(move).persist(StorageLevel.MEMORY_AND_DISK)

    def judge(blocks, trees):
        """The best split of every leaf that ``trees`` asks about: (tree, place of each leaf in the answer) by model."""
        def histograms(block):
            group, bins, label, train, margin = block
            width = bins.shape[1]
            for lane, (fold, _) in enumerate(lanes):
                model, mine = group * len(lanes) + lane, train[:, fold]
                if model in trees and mine.any():
                    tree, place = trees[model]
                    asked = place[descend(bins[mine], *tree)]
                    mine, asked = np.flatnonzero(mine)[asked >= 0], asked[asked >= 0]
                    size = (place.max() + 1) * width * BINS
                    cell = (asked[:, None] * width * BINS + np.arange(width) * BINS + bins[mine]).ravel()
                    remainder = np.repeat(label[mine] - margin[mine, lane], width)
                    both = [np.bincount(cell, minlength=size), np.bincount(cell, remainder, size)]
                    yield model, np.stack(both).reshape(2, -1, width, BINS)

        def choose(model, both):
            return model, best_splits(*both, families[lanes[model % len(lanes)][1]])

        return dict(blocks.flatMap(histograms).reduceByKey(np.add, adders)
                    .map(lambda kv: choose(*kv)).collect())

    def next_trees(blocks, roots):
        """One more tree for every model."""
        while True:
            grown, asked, leaves = {}, {}, {}
            for m, root in roots.items():
                how = families[lanes[m % len(lanes)][1]]
                order, unknown = grow(root, depth, how)
                grown[m], number = as_tree(root, order, how)
                if unknown:
                    place = np.full(len(number), -1)
                    place[[number[id(node)] for node in unknown]] = np.arange(len(unknown))
                    asked[m], leaves[m] = (grown[m][:3], place), unknown
            if not asked:
                return grown
            for m, splits in judge(blocks, asked).items():
                for node, split in zip(leaves[m], splits, strict=True):
                    node.judge(split, families[lanes[m % len(lanes)][1]])

    adders = min(sc.defaultParallelism, -(-n_groups * len(lanes) // MODELS_PER_TASK))
    sizes = dict(blocks.flatMap(label_sums).reduceByKey(np.add, adders).collect())
    base = {m: total / n for m, (n, total) in sizes.items()}
    grown: dict[int, list[Tree]] = {m: [] for m in base}
    blocks = advance(blocks, lambda model, bins: np.full(len(bins), base.get(model, 0.0)))
    blocks.checkpoint()
    older = None
    left_over = dict.fromkeys(base, 0.0)
    for done in range(1, rounds + 1):
        newest = next_trees(blocks, {m: Node(sizes[m][0], left_over[m], 0, families[lanes[m % len(lanes)][1]])
                                     for m in base})
        if older is not None:
            older.unpersist()
        for m, tree in newest.items():
            grown[m].append(tree)
            # What the tree takes from the sum of all remainders.
            left_over[m] -= float((tree.value * tree.rows)[tree.feature < 0].sum())

        def step(model, bins, newest=newest):
            if model not in newest:
                return np.zeros(len(bins))
            return newest[model].value[descend(bins, *newest[model][:3])]

        older, blocks = blocks, advance(blocks, step)
        if done % ROUNDS_PER_CHECKPOINT == 0:
            blocks.checkpoint()
    older.unpersist()
    blocks.unpersist()
    return {(m // len(lanes), *lanes[m % len(lanes)]): (base[m], grown[m]) for m in base}
