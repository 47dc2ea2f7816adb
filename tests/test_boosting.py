"""Boosted trees against a brute-force version on small rows made up for the test."""

import numpy as np
import pytest

from cellcast.operators.boosting import BoostedFoldModel, Boosting, add_alike, boost, descend, score_groups, to_bins

SCHEMA = "g int, features array<double>, label double, train array<boolean>"


def brute_tree(x, r, depth, how):
    """Fitted value of every row: the best split of every node, tried one by one."""
    def leaf(part):
        return part.sum() / (len(part) + how.l2)

    best, mask = r.sum() * leaf(r) + 1e-9, None
    for i in range(x.shape[1]) if depth else ():
        for cut in np.unique(x[:, i])[:-1]:
            left = x[:, i] <= cut
            if min(left.sum(), (~left).sum()) >= how.min_rows:
                gain = r[left].sum() * leaf(r[left]) + r[~left].sum() * leaf(r[~left])
                if gain > best:
                    best, mask = gain, left
    if mask is None:
        return np.full(len(r), how.rate * leaf(r))
    out = np.empty(len(r))
    out[mask] = brute_tree(x[mask], r[mask], depth - 1, how)
    out[~mask] = brute_tree(x[~mask], r[~mask], depth - 1, how)
    return out


def best_split(x, r, how):
    """(gain, left rows) of the best split, tried one by one; (0, None) if none helps."""
    best, mask = 1e-9, None
    for i in range(x.shape[1]):
        for cut in np.unique(x[:, i])[:-1]:
            left = x[:, i] <= cut
            if min(left.sum(), (~left).sum()) >= how.min_rows:
                gain = len(r) * r.var() - left.sum() * r[left].var() - (~left).sum() * r[~left].var()
                if gain > best:
                    best, mask = gain, left
    return (best, mask) if mask is not None else (0, None)


def brute_leaf_by_leaf(x, r, leaves, how):
    """Fitted value of every row: always the split that removes most error, over all leaves."""
    parts = [np.arange(len(r))]
    while len(parts) < leaves:
        found = [best_split(x[part], r[part], how) for part in parts]
        at = max(range(len(parts)), key=lambda i: found[i][0])
        if not found[at][0]:
            break
        part, left = parts.pop(at), found[at][1]
        parts += [part[left], part[~left]]
    out = np.empty(len(r))
    for part in parts:
        out[part] = how.rate * r[part].mean()
    return out


def lopsided(spark):
    """Rows whose label grows ever faster along the first feature, so that all the error is at one end."""
    rng = np.random.default_rng(7)
    x = np.column_stack([np.repeat(np.arange(40), 10), rng.integers(0, 5, 400)]).astype(float)
    y = 2.0 ** (x[:, 0] - 30) + x[:, 1] / 100
    return x, y, spark.createDataFrame([(1, a.tolist(), float(b), [True]) for a, b in zip(x, y)], SCHEMA)


def test_leaf_by_leaf_equals_brute_force(spark):
    x, y, df = lopsided(spark)
    how = Boosting(0.1, 0.0, 10, leaf_by_leaf=True)
    model = boost(df, ["g"], {"f": how}, 3, 3)[(1, 0, "f")]
    want = np.full(len(y), y.mean())
    for _ in range(3):
        want = want + brute_leaf_by_leaf(x, y - want, 8, how)
    assert model.predict(x) == pytest.approx(want)
    by_level = boost(df, ["g"], {"f": Boosting(0.1, 0.0, 10)}, 3, 3)[(1, 0, "f")]
    assert np.abs(model.predict(x) - by_level.predict(x)).max() > 1
    assert ((y - model.predict(x)) ** 2).sum() < ((y - by_level.predict(x)) ** 2).sum()


@pytest.mark.parametrize("how", [Boosting(0.3, 1.0, 1), Boosting(0.1, 0.0, 20)])
def test_equals_brute_force(spark, how):
    rng = np.random.default_rng(5)
    n, rounds, depth = 240, 4, 3
    x = np.column_stack([rng.integers(0, 12, n), rng.integers(0, 9, n), np.ones(n)]).astype(float)
    y = x[:, 0] * (x[:, 1] > 4) + rng.normal(size=n)
    group = np.arange(n) % 2
    df = spark.createDataFrame([(int(g), a.tolist(), float(b), [True, False]) for g, a, b in zip(group, x, y)], SCHEMA)
    models = boost(df, ["g"], {"f": how}, rounds, depth)
    assert set(models) == {(0, 0, "f"), (1, 0, "f")}  # the second fold has no train rows
    for g in (0, 1):
        xs, ys = x[group == g], y[group == g]
        want = np.full(len(ys), ys.mean())
        for _ in range(rounds):
            want = want + brute_tree(xs, ys - want, depth, how)
        assert models[(g, 0, "f")].predict(xs) == pytest.approx(want)


def test_saved_model_predicts_alike_and_missing_values_are_scored(spark, tmp_path):
    rows = [(1, [float(i % 10), float("nan") if i % 7 == 0 else 1.0], float(i % 10 > 4), [True]) for i in range(100)]
    df = spark.createDataFrame(rows, SCHEMA)
    (key, model), = boost(df, ["g"], {"f": Boosting(0.3, 1.0, 1)}, 3, 2).items()
    model.save(spark, str(tmp_path / "model"))
    again = BoostedFoldModel.load(spark, str(tmp_path / "model"))
    before = sorted(r["prediction"] for r in model.transform(df).collect())
    assert before == sorted(r["prediction"] for r in again.transform(df).collect())
    assert before == sorted(r["prediction"] for r in score_groups(df, ["g"], {(1,): model}).collect())
    assert before[0] < 0.3 < 0.7 < before[-1]


def test_no_rows_give_no_models(spark):
    assert boost(spark.createDataFrame([], SCHEMA), ["g"], {"f": Boosting(0.3, 1.0, 1)}, 3, 2) == {}


@pytest.mark.parametrize("how", [Boosting(0.3, 1.0, 1), Boosting(0.1, 0.0, 20, leaf_by_leaf=True)])
def test_groups_too_large_for_a_task_get_the_same_trees(spark, how):
    x, y, df = lopsided(spark)
    in_task, in_passes = (boost(df, ["g"], {"f": how}, 4, 4, rows_per_task=n)[1, 0, "f"] for n in (400, 399))
    assert in_task.predict(x) == pytest.approx(in_passes.predict(x))
    for one, other in zip(in_task.trees, in_passes.trees, strict=True):
        assert one.rows.tolist() == other.rows.tolist()
        assert one.gain == pytest.approx(other.gain)


def test_more_rounds_need_no_more_jobs(spark):
    *_, df = lopsided(spark)
    jobs = []
    for rounds in (1, 12):
        spark.sparkContext.setJobGroup(f"boost-{rounds}", "")
        boost(df, ["g"], {"f": Boosting(0.1, 0.0, 10, leaf_by_leaf=True)}, rounds, 3)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boost-{rounds}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0


def test_wide_and_deep_trees_predict_alike(spark):
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(600, 3)), rng.normal(size=600)
    df = spark.createDataFrame([(1, a.tolist(), float(b), [True]) for a, b in zip(x, y)], SCHEMA)
    for depth, most in ((6, 64), (7, 128)):
        model = boost(df, ["g"], {"f": Boosting(0.5, 0.0, 1, leaf_by_leaf=True)}, 3, depth)[1, 0, "f"]
        bins = to_bins(x, model.edges)
        want = model.base + sum(tree.value[descend(bins, *tree[:3])] for tree in model.trees)
        assert max((tree.feature < 0).sum() for tree in model.trees) == most
        assert model.predict(x) == pytest.approx(want)


@pytest.mark.parametrize("width", [1, 4, 13])
def test_rows_in_the_same_bins_are_added_up(width):
    rng = np.random.default_rng(2)
    kinds = np.unique(rng.integers(0, 64, (30, width)), axis=0).astype(np.uint8)
    kind = np.concatenate([np.arange(len(kinds)), rng.integers(0, len(kinds), 5000)])
    label = rng.integers(0, 100, len(kind)).astype(float)
    bins, times, total = add_alike(kinds[kind], np.ones(len(kind)), label)
    assert len(bins) == len(kinds)
    want = {tuple(row): ((kind == i).sum(), label[kind == i].sum()) for i, row in enumerate(kinds)}
    assert {tuple(row): sums for row, *sums in zip(bins, times, total)} == {k: list(v) for k, v in want.items()}
