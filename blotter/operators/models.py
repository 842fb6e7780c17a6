"""Arrest classifiers: training, scoring and feature importances.

The learners are stock MLlib estimators, so training is distributed (the
driver only updates coefficients or tree splits).  Hyperparameters default
to the published ones; every learner has a fixed seed.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.features import FEATURES, LAYOUT
from blotter.session import checkpoint_root

MODEL_NAMES = ["logistic_regression", "random_forest", "gbt"]
PARTITION_ROWS = 20_000
TRAINING_UNITS = 200_000


def train_logistic(max_iter: int = 100, reg_param: float = 0.01) -> LogisticRegression:
    """L2-penalised logistic regression with intercept on standardised features."""
    return LogisticRegression(
        featuresCol=FEATURES, labelCol="label", maxIter=max_iter, regParam=reg_param
    )


def train_random_forest(
    num_trees: int = 100, max_depth: int = 5, max_bins: int = 64, seed: int = 42
) -> RandomForestClassifier:
    """Random forest with Gini impurity and bootstrap samples."""
    return RandomForestClassifier(
        featuresCol=FEATURES, labelCol="label", numTrees=num_trees, maxDepth=max_depth,
        maxBins=max_bins, seed=seed,
    )


def train_gbt(
    max_iter: int = 50, max_depth: int = 5, max_bins: int = 64, seed: int = 42
) -> GBTClassifier:
    """Gradient-boosted trees with logistic loss and step size 0.1."""
    return GBTClassifier(
        featuresCol=FEATURES, labelCol="label", maxIter=max_iter, maxDepth=max_depth,
        maxBins=max_bins, seed=seed,
    )


def learner(name: str, max_bins: int = 64, seed: int = 42):
    """The learner behind a model name; tree bins cover the largest dictionary."""
    if name == "logistic_regression":
        return train_logistic()
    if name == "random_forest":
        return train_random_forest(max_bins=max_bins, seed=seed)
    if name == "gbt":
        return train_gbt(max_bins=max_bins, seed=seed)
    raise ValueError(f"unknown model {name!r}")


@dataclass
class FittedModel:
    name: str
    model: object
    fit_seconds: float


def in_fixed_order(rows: DataFrame, key: str = "incident_id", partition_rows: int = PARTITION_ROWS) -> DataFrame:
    """``rows`` checkpointed in partitions that depend on nothing but their values.

    Tree learners draw their samples by partition, so the same rows in other
    partitions give another model.  Here the number of rows decides the number of
    partitions, and the unique ``key`` decides place and order.  So a fit can be
    repeated under any cluster and shuffle settings.
    """
    checkpoint_root(rows.sparkSession)
    parts = max(1, -(-rows.count() // partition_rows))
    return rows.repartition(parts, key).sortWithinPartitions(key).checkpoint()


def training_units(
    rows: DataFrame, columns: Sequence[str], key: str = "incident_id", most: int = TRAINING_UNITS
) -> DataFrame:
    """All ``rows`` as weighted training rows whose number stays bounded.

    Up to ``most`` rows, each is a unit of weight 1.  Of more rows, those with equal
    ``columns`` (inputs and label) are counted together and cut into equal units of at
    most ``rows / most`` rows, weighted by the rows they stand for.  So every row counts
    in full, and there are at most ``most`` units and one for each distinct combination.

    A forest draws its bootstrap samples from the units.  Shares in a sample then vary
    as in one of about ``most`` rows, while their expected values are those of all rows.
    """
    total = rows.count()
    if total <= most:
        return rows.select(key, *columns, F.lit(1.0).alias("weight"))
    # Kept, as the units are counted before they are used.
    checkpoint_root(rows.sparkSession)
    alike = rows.groupBy(*columns).agg(F.min(key).alias(key), F.count(F.lit(1)).alias("_n")).checkpoint()
    units = F.ceil(F.col("_n") * most / total).cast("int")
    return alike.select(
        key, *columns, (F.col("_n") / units).alias("weight"), F.explode(F.array_repeat(F.lit(0), units)).alias("_unit")
    ).drop("_unit")


def fit_model(
    name: str, train: DataFrame, max_bins: int = 64, seed: int = 42, weight: str | None = None
) -> FittedModel:
    """Fit one learner on assembled training rows, weighted by ``weight`` if given, and time the fit."""
    started = time.perf_counter()
    estimator = learner(name, max_bins, seed)
    if weight is not None:
        estimator = estimator.setWeightCol(weight)
    fitted = estimator.fit(train.select(FEATURES, "label", *([weight] if weight else [])))
    return FittedModel(name, fitted, time.perf_counter() - started)


def predict(model, rows: DataFrame) -> DataFrame:
    """Score assembled rows: raw_score, probability of arrest and predicted class.

    The raw score is the second component of MLlib's raw prediction (the
    margin for logistic regression and boosting, the summed tree votes for
    the forest); the class is 1.0 exactly when the probability exceeds 0.5.
    """
    scored = model.transform(rows)
    probability = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        "incident_id",
        "label",
        vector_to_array(F.col("rawPrediction")).getItem(1).alias("raw_score"),
        probability.alias("probability"),
        F.when(probability > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def feature_importances(spark: SparkSession, forest) -> DataFrame:
    """(rank, feature, importance) of a tree ensemble; ties keep layout order."""
    values = forest.featureImportances.toArray().tolist()
    names = [name for _, name in LAYOUT]
    order = sorted(range(len(names)), key=lambda i: (-values[i], i))
    rows = [(rank + 1, names[i], float(values[i])) for rank, i in enumerate(order)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")
