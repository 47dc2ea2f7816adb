"""Regressor families and fold models.

* ``lm``   least squares with intercept, from a distributed QR decomposition
           (see :mod:`cellcast.operators.linear`);
* ``rf``   random forest: 100 trees of depth 6 on bootstrap samples, every
           feature considered at every split;
* ``xgb``  gradient-boosted trees grown level by level: 100 rounds, depth 6,
           learning rate 0.3, an L2 penalty of 1 on the leaves;
* ``lgbm`` gradient-boosted trees grown leaf by leaf, with at most 64 leaves and
           at least 20 rows per leaf: 100 rounds, learning rate 0.1.

The trees of all regions and folds are grown at once (see
:mod:`cellcast.operators.boosting` and :mod:`cellcast.operators.forest`).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.operators.boosting import BoostedFoldModel, Boosting
from cellcast.operators.linear import predict as linear_predict
from cellcast.sinks.files import join_path, path_exists

BOOSTED = {"xgb": Boosting(rate=0.3, l2=1.0, min_rows=1), 
           "lgbm": Boosting(rate=0.1, l2=0.0, min_rows=20, leaf_by_leaf=True)}


@dataclass(frozen=True)
class TreeSettings:
    rounds: int = 100
    depth: int = 6


def with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("vec", array_to_vector(F.col("features")))


class LinearFoldModel:
    """A fitted linear fold model that scores a ``features`` array column."""

    def __init__(self, intercept: float, coefficients: Sequence[float]):
        self.intercept = float(intercept)
        self.coefficients = [float(c) for c in coefficients]

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.intercept + x @ np.array(self.coefficients)

    def transform(self, df: DataFrame) -> DataFrame:
        coefs = F.array(*[F.lit(c) for c in self.coefficients])
        feats = [F.col("features").getItem(i) for i in range(len(self.coefficients))]
        return df.withColumn("prediction", linear_predict(coefs, F.lit(self.intercept), feats))

    def save(self, spark: SparkSession, path: str) -> None:
        body = json.dumps({"family": "lm", "intercept": self.intercept,
                           "coefficients": self.coefficients})
        spark.createDataFrame([(body,)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LinearFoldModel":
        body = json.loads(spark.read.text(path).first()[0])
        return LinearFoldModel(body["intercept"], body["coefficients"])


class EstimatorFoldModel:
    """A fitted model of any ``pyspark.ml`` estimator that reads ``vec`` and writes ``prediction``."""

    def __init__(self, model: PipelineModel):
        self.model = model

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(with_vector(df)).select(*df.columns, "prediction")

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().overwrite().save(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "EstimatorFoldModel":
        return EstimatorFoldModel(PipelineModel.load(path))


def load_fold_model(spark: SparkSession, path: str, family: str):
    """A saved fold model; a family that is not built in is told by its files."""
    kinds = {"lm": LinearFoldModel} | dict.fromkeys(["rf", *BOOSTED], BoostedFoldModel)
    if family not in kinds:
        kinds[family] = EstimatorFoldModel if path_exists(spark, join_path(path, "metadata")) else LinearFoldModel
    return kinds[family].load(spark, path)
