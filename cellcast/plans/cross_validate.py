"""Cross-validation of the four regressor families per region and target.

The score (beta) is validated on five independent 80/20 shuffle splits, the
count (alpha) on five disjoint folds, both from the seeded row hash. For
every region, target, fold and family a model is fitted on the train side
and scored with R² on both sides; the family with the highest sum of
test-side R² among the eligible ones keeps its five fold models.

Every built-in family is fitted for all regions, targets and folds at once, in
shared passes over the rows. Estimators of the caller's are fitted one by one,
several at a time; each reads the checkpointed training rows, so no fit replays
the feature plan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import Estimator, Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast import columns as C
from cellcast.operators import linear
from cellcast.functions.hashing import HASH_RANGE, key_text, row_hash
from cellcast.operators.metrics import fold_r2_scores, r2_scores, select_best, sum_fold_scores
from cellcast.operators.boosting import boost, predict_lanes, score_groups
from cellcast.operators.forest import plant
from cellcast.operators.models import (
    BOOSTED,
    EstimatorFoldModel,
    LinearFoldModel,
    TreeSettings,
    with_vector,
)

# The families the original job let compete for each target.
DEFAULT_ELIGIBLE = {C.BETA.name: ["lgbm"], C.ALPHA.name: ["xgb"]}
GROUP = [C.REGION, "target", "foldNumber"]
SCORE_SCHEMA = "thing_cd int, target string, model string, foldNumber int, data_set string, r2_score double"
# Train rows per input partition of one estimator's fit. Small folds fit from one
# partition (MLlib's per-iteration jobs then cost one task each); large folds
# keep enough partitions to spread the work.
ROWS_PER_FIT_PARTITION = 500_000


def assemble_features(table: DataFrame, targets: Sequence[str] = (C.BETA.name, C.ALPHA.name)) -> DataFrame:
    """Training rows as (six keys, target, features array, label) per qualifying target.

    Beta uses every row; alpha only rows with an alpha part. Both come from
    one pass over the table: each row yields an array of its qualifying
    (target, features, label) entries, which is exploded.
    """
    entries = []
    for name in targets:
        fs = C.FEATURE_SETS[name]
        entry = F.struct(
            F.lit(name).alias("target"),
            F.array(*[F.col(f).cast("double") for f in fs.vector_features]).alias("features"),
            F.col(fs.label).cast("double").alias("label"),
        )
        if name != C.BETA.name:
            entry = F.when(F.col(fs.level_column).isNotNull(), entry)
        entries.append(entry)
    exploded = table.select(*C.ROW_KEYS, F.explode(F.array(*entries)).alias("_e"))
    return exploded.where(F.col("_e").isNotNull()).select(
        *C.ROW_KEYS, "_e.target", "_e.features", "_e.label")


def with_tests(assembled: DataFrame) -> DataFrame:
    """Each assembled row with ``tests``: for every fold of its target, whether the row is on the test side.

    The score uses shuffle split k (test when h(seed, k, keys) < 0.2 * 2**32),
    the count disjoint folds (test when h(seed, keys) mod 5 = k).
    """
    folds = range(C.N_FOLDS)
    # The keys' text is made once per row, and hashes are compared as the hex digits they start with.
    limit = f"{math.ceil(C.TEST_FRACTION * HASH_RANGE):08x}"
    split_tests = F.array(*[F.md5(F.concat(F.lit(f"{C.SPLIT_SEED}:{k}:"), "_keys")) < limit for k in folds])
    own_fold = F.pmod(row_hash(C.SPLIT_SEED, ["_keys"]), F.lit(C.N_FOLDS)).cast("int")
    fold_tests = F.get(F.array(*[F.array(*[F.lit(k == own) for k in folds]) for own in folds]), own_fold)
    return assembled.withColumn("_keys", key_text(C.ROW_KEYS)) \
        .withColumn("tests", F.when(F.col("target") == C.BETA.name, split_tests).otherwise(fold_tests)).drop("_keys")


def with_sides(assembled: DataFrame) -> DataFrame:
    """Each assembled row once per fold, with foldNumber and data_set for its target."""
    out = with_tests(assembled).select(*assembled.columns, F.posexplode("tests").alias("foldNumber", "_test"))
    side = F.when(F.col("_test"), F.lit(C.TEST_SIDE)).otherwise(F.lit(C.TRAIN_SIDE))
    return out.withColumn("data_set", side).drop("_test")


def stand_in_scores(assembled: DataFrame) -> DataFrame:
    """R² per region, target, candidate feature, fold and side, the feature as prediction.

    All candidates of both targets are scored in one aggregation; candidate i
    is the i-th entry of the target's feature vector.
    """
    width = max(len(fs.vector_features) for fs in C.FEATURE_SETS.values())
    preds = {str(i): F.get(F.col("features"), i) for i in range(width)}
    long = fold_r2_scores(with_tests(assembled), [C.REGION, "target"], "tests", "label", preds) \
        .withColumnRenamed("model", "_i")
    name = F.lit(None).cast("string")
    for tname, fs in C.FEATURE_SETS.items():
        names = F.array(*[F.lit(f) for f in fs.vector_features])
        name = F.when(F.col("target") == tname,
                      F.try_element_at(names, F.col("_i").cast("int") + 1)).otherwise(name)
    return long.withColumn("model", name).where(F.col("model").isNotNull()).select(
        C.REGION, "target", "model", F.col("foldNumber").cast("int"), "data_set", "r2_score")


def linear_cv(sided: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scores, coefficients) of the linear family on every region, target and fold."""
    n_feat = {name: len(fs.vector_features) for name, fs in C.FEATURE_SETS.items()}
    score_parts, coef_parts = [], []
    for name, p in n_feat.items():
        rows = sided.where(F.col("target") == name)
        feats = [F.col("features").getItem(i) for i in range(p)]
        coefs = linear.fit_groups(rows.where(F.col("data_set") == C.TRAIN_SIDE), GROUP, feats,
                                  F.col("label"))
        scored = rows.join(F.broadcast(coefs.select(*GROUP, "intercept", "coefficients")), GROUP, "inner")
        pred = linear.predict(F.col("coefficients"), F.col("intercept"), feats)
        score_parts.append(r2_scores(scored, [*GROUP, "data_set"], "label", {"lm": pred}))
        coef_parts.append(coefs)
    scores = score_parts[0].unionByName(score_parts[1])
    coefs = coef_parts[0].unionByName(coef_parts[1])
    return scores, coefs


def fit_linear(assembled: DataFrame) -> DataFrame:
    """Least-squares fit per region and target on all rows, with its training R²."""
    parts = []
    for name, fs in C.FEATURE_SETS.items():
        rows = assembled.where(F.col("target") == name)
        p = len(fs.vector_features)
        feats = [F.col("features").getItem(i) for i in range(p)]
        coefs = linear.fit_groups(rows, [C.REGION, "target"], feats, F.col("label"))
        scored = rows.join(F.broadcast(coefs.select(C.REGION, "target", "intercept", "coefficients")),
                           [C.REGION, "target"], "inner")
        pred = linear.predict(F.col("coefficients"), F.col("intercept"), feats)
        r2 = r2_scores(scored, [C.REGION, "target"], "label", {"lm": pred}).drop("model")
        parts.append(coefs.join(r2, [C.REGION, "target"], "inner").select(
            C.REGION, "target", "intercept", "coefficients", "n_rows",
            F.col("r2_score").alias("r2_train")))
    return parts[0].unionByName(parts[1])


@dataclass
class CvResult:
    """Unrounded scores of every fit, and the fitted fold models per (region, target, family)."""

    scores: DataFrame
    models: dict = field(default_factory=dict)


# A family of the caller's: fits (region, target, foldNumber, features, label) rows, one model per
# region, target and fold. A model has transform(), which adds ``prediction``, and save().
OwnFamily = Callable[[DataFrame], dict[tuple[int, str, int], object]]


def _fit_groups(train: DataFrame, fit: Callable[[DataFrame], object], max_parallel_fits: int) -> dict:
    """One fit per region, target and fold, several at a time."""
    def fitted(group: tuple[int, str, int, int]) -> tuple[tuple[int, str, int], object]:
        rows = with_vector(_fold_rows(train, *group[:3]))
        return group[:3], fit(rows.coalesce(max(1, group[3] // ROWS_PER_FIT_PARTITION)))

    # One row per region, target and fold with a train side: a bounded work list.
    groups = sorted(tuple(r) for r in train.groupBy(*GROUP).count().collect())
    with ThreadPoolExecutor(max_workers=max_parallel_fits) as pool:
        return dict(pool.map(fitted, groups))


def estimator_family(estimator: Estimator, max_parallel_fits: int = 16) -> OwnFamily:
    """A family from any ``pyspark.ml`` estimator, set to read ``vec`` and ``label`` and to write ``prediction``."""
    def fit(rows: DataFrame) -> EstimatorFoldModel:
        return EstimatorFoldModel(Pipeline(stages=[estimator]).fit(rows))

    return lambda train: _fit_groups(train, fit, max_parallel_fits)


def linear_family(penalty: float = 0.0) -> OwnFamily:
    """Least squares with a penalty on the squared coefficients; all folds are fitted together."""
    def fit(train: DataFrame) -> dict[tuple[int, str, int], LinearFoldModel]:
        models = {}
        for name, fs in C.FEATURE_SETS.items():
            features = [F.col("features").getItem(i) for i in range(len(fs.vector_features))]
            fits = linear.fit_groups(train.where(F.col("target") == name), GROUP, features, F.col("label"), penalty)
            # One row per region and fold.
            models |= {tuple(r[k] for k in GROUP): LinearFoldModel(r["intercept"], r["coefficients"]) for r in fits.collect()}
        return models

    return fit


def _fold_rows(sided: DataFrame, region: int, target: str, fold: int) -> DataFrame:
    return sided.where((F.col(C.REGION) == region) & (F.col("target") == target)
                       & (F.col("foldNumber") == fold))


def _with_train_sides(assembled: DataFrame) -> DataFrame:
    """(region, target, features, label, train), with one boolean per fold in ``train``."""
    train = F.transform("tests", lambda test: ~test)
    return with_tests(assembled).select(C.REGION, "target", "features", "label", train.alias("train"))


def fit_forests(assembled: DataFrame, settings: TreeSettings) -> dict:
    forests = plant(_with_train_sides(assembled), [C.REGION, "target"], settings.rounds, settings.depth)
    return {(*key, "rf"): model for key, model in forests.items()}


def fit_boosted(assembled: DataFrame, families: Sequence[str], settings: TreeSettings) -> dict:
    return boost(_with_train_sides(assembled), [C.REGION, "target"], {f: BOOSTED[f] for f in families},
                 settings.rounds, settings.depth)


def predict(sided: DataFrame, models: dict, family: str) -> DataFrame:
    """``sided`` with the prediction of every row's own fold model of one family."""
    own = {key[:3]: model for key, model in models.items() if key[3] == family}
    if all(hasattr(model, "predict") for model in own.values()):
        return score_groups(sided, GROUP, own)
    parts = [model.transform(_fold_rows(sided, *key)) for key, model in own.items()]
    return reduce(DataFrame.unionByName, parts, sided.limit(0).withColumn("prediction", F.lit(0.0)))


def model_scores(assembled: DataFrame, models: dict, families: Sequence[str]) -> DataFrame:
    """R² of the fold models of all ``families`` on both sides, from one pass over the rows.

    ``models`` are by region, target, fold and family, each with predict().
    """
    lanes = [(fold, family) for family in families for fold in range(C.N_FOLDS)]
    by_group: dict[tuple, dict] = {}
    for (region, target, *lane), model in models.items():
        by_group.setdefault((region, target), {})[tuple(lane)] = model
    predictions = predict_lanes(assembled, [C.REGION, "target"], by_group, lanes)
    scored = with_tests(assembled).select(C.REGION, "target", "label", "tests", predictions.alias("_p"))
    own = {family: [F.get("_p", F.lit(lanes.index((fold, family)))) for fold in range(C.N_FOLDS)] for family in families}
    scores = fold_r2_scores(scored, [C.REGION, "target"], "tests", "label", own)
    # Folds without train rows have no model.
    fitted = assembled.sparkSession.createDataFrame(list(models), scores.select(*GROUP, "model").schema)
    return scores.join(F.broadcast(fitted), [*GROUP, "model"], "left_semi")


def cross_validate(
    assembled: DataFrame,
    families: Sequence[str] = tuple(C.FAMILIES),
    settings: TreeSettings = TreeSettings(),
    own: Mapping[str, OwnFamily] | None = None,
) -> CvResult:
    """Fit and score every family on every region, target and fold of ``assembled``.

    ``own`` names further families of the caller's; see estimator_family() and linear_family().

    ``assembled`` should be materialised (see :func:`cellcast.session.cut_lineage`),
    as each fit reads it.
    """
    sided = with_sides(assembled)
    score_parts: list[DataFrame] = []
    models: dict = {}
    if "lm" in families:
        fits = linear_family()(sided.where(F.col("data_set") == C.TRAIN_SIDE))
        models |= {(*key, "lm"): model for key, model in fits.items()}
    if "rf" in families:
        models |= fit_forests(assembled, settings)
    boosted = [f for f in families if f in BOOSTED]
    if boosted:
        models |= fit_boosted(assembled, boosted, settings)
    if models:
        score_parts.append(model_scores(assembled, models, families))
    for name, fit in (own or {}).items():
        fitted = fit(sided.where(F.col("data_set") == C.TRAIN_SIDE).select(*GROUP, "features", "label"))
        models |= {(*key, name): model for key, model in fitted.items()}
        score_parts.append(r2_scores(predict(sided, models, name), [*GROUP, "data_set"],
                                     "label", {name: F.col("prediction")}))
    if not score_parts:
        return CvResult(assembled.sparkSession.createDataFrame([], SCORE_SCHEMA))
    scores = reduce(DataFrame.unionByName, score_parts).select(
        C.REGION, "target", "model", F.col("foldNumber").cast("int"), "data_set", "r2_score")
    return CvResult(scores, models)


def contest(scores: DataFrame, own_family: str, eligible: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """The caller's family against the best eligible one, per region and target; a tie goes to the latter."""
    # One row per region, target and family.
    best = winners(scores, eligible).select(C.REGION, "target", F.col("model").alias("_eligible"),
                                            F.col("score_sum").alias("eligible_sum"))
    mine = sum_fold_scores(scores).where(F.col("model") == own_family)
    winner = F.when(F.col("own_sum") > F.col("eligible_sum"), F.col("own_model")).otherwise(F.col("_eligible"))
    return (mine.select(C.REGION, "target", F.col("model").alias("own_model"), F.col("score_sum").alias("own_sum"))
            .join(best, [C.REGION, "target"])
            .select(C.REGION, "target", "own_model", "own_sum", "eligible_sum", winner.alias("winner")))


def winners(scores: DataFrame, eligible: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Winning family per region and target among the eligible ones."""
    eligible = DEFAULT_ELIGIBLE if eligible is None else eligible
    sums = sum_fold_scores(scores)
    parts = []
    for target, fams in eligible.items():
        declared = list(dict.fromkeys([*C.FAMILIES, *fams]))
        parts.append(select_best(sums.where(F.col("target") == target), declared, fams))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
