"""Cross-validation, model saving and the scheduled run, with small tree settings.

The registered jobs use the full settings (100 rounds, depth 6); these tests
call the same code with few rounds to check row sets, laws and round trips.
"""

import pytest
from pyspark.sql import functions as F

from cellcast import columns as C
from cellcast.operators.metrics import sum_fold_scores
from cellcast.operators.models import TreeSettings
from cellcast.plans import cross_validate as cv
from cellcast.plans import queries
from cellcast.plans.training_table import training_table
from cellcast.session import cut_lineage, output_root
from cellcast.sources.observations import observations, read_observations

SMALL = TreeSettings(rounds=2, depth=3)


@pytest.fixture(scope="module")
def one_region(spark, smallest):
    obs = observations(read_observations(spark, smallest))
    code = sorted(r[0] for r in obs.select(C.REGION).distinct().collect())[0]
    table = training_table(obs.where(F.col(C.REGION) == code))
    return code, cut_lineage(cv.assemble_features(table))


def test_every_fit_scores_both_sides(spark, one_region):
    code, assembled = one_region
    result = cv.cross_validate(assembled, settings=SMALL)
    rows = result.scores.collect()
    keys = {(r["target"], r["model"], r["foldNumber"], r["data_set"]) for r in rows}
    assert len(keys) == len(rows)
    assert {r["model"] for r in rows} == set(C.FAMILIES)
    assert all(r["r2_score"] <= 1 + 1e-12 for r in rows)
    lm, _ = cv.linear_cv(cv.with_sides(assembled))
    want = {(r["target"], r["foldNumber"], r["data_set"]): r["r2_score"] for r in lm.collect()}
    got = {(r["target"], r["foldNumber"], r["data_set"]): r["r2_score"] for r in rows if r["model"] == "lm"}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-9)


def test_a_tie_goes_to_the_eligible_family(spark):
    scores = spark.createDataFrame(
        [(region, "beta", model, 0, C.TEST_SIDE, score) for region, model, score in (
            (1, "lgbm", 0.5), (1, "mine", 0.5), (2, "lgbm", 0.5), (2, "mine", 0.6), (2, "xgb", 0.9))],
        "thing_cd int, target string, model string, foldNumber int, data_set string, r2_score double")
    got = {r[C.REGION]: (r["own_sum"], r["eligible_sum"], r["winner"]) for r in cv.contest(scores, "mine").collect()}
    assert got == {1: (0.5, 0.5, "lgbm"), 2: (0.6, 0.5, "mine")}


def test_splits_account_for_all_rows(spark, smallest):
    splits = queries.boosted_tree_splits(spark, smallest, SMALL).toPandas()
    for _, tree in splits.groupby([C.REGION, "target", "tree"]):
        by_number = tree.set_index("split_no")
        assert sorted(by_number.index) == list(range(1, len(tree) + 1))
        assert (tree[["n_left", "n_right"]] >= 20).all().all() and (tree["gain"] > 0).all()
        for number, split in by_number[by_number["parent"].notna()].iterrows():
            above = by_number.loc[int(split["parent"])]
            assert split["parent"] < number
            assert split["n_left"] + split["n_right"] == above["n_" + split["side"]]
