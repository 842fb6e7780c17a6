"""Evaluation reports over stored held-out predictions of the arrest models.

Exact repeated prediction rows are removed first (a hash aggregate with a
map-side partial step), then every report is computed per (run, model).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import flag_to_label
from blotter.operators import evaluation as ev
from blotter.plans.common import current_incidents
from blotter.sources.tables import read_model_scores, read_training_rows

GROUP = ["run_id", "model"]


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_model_scores(spark, root).distinct()


def confusion_matrix_by_model(spark: SparkSession, root: str) -> DataFrame:
    """tn, fp, fn, tp of each model's predictions per run."""
    return ev.confusion_counts(_scores(spark, root), GROUP)


def classification_metrics_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 per run and model."""
    metrics = ev.classification_metrics(ev.confusion_counts(_scores(spark, root), GROUP))
    return metrics.select(*GROUP, "accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def roc_auc_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Exact area under the ROC curve of the raw scores per run and model."""
    return ev.roc_auc(_scores(spark, root), GROUP)


def roc_curve_points(spark: SparkSession, root: str) -> DataFrame:
    """True and false positive rates at every distinct raw score per run and model."""
    return ev.roc_curve(_scores(spark, root), GROUP)


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Every held-out metric per run and model, ranked by AUC within the run."""
    return ev.leaderboard(_scores(spark, root))


def best_model_by_auc(spark: SparkSession, root: str) -> DataFrame:
    """The model with the highest AUC in each run (listing order breaks ties)."""
    board = ev.leaderboard(_scores(spark, root))
    return board.where(F.col("rank") == 1).select("run_id", "model", "auc")


def model_auc_differences(spark: SparkSession, root: str) -> DataFrame:
    """Whether one model's AUC is really above another's: both AUCs on shared incidents, with the error of their difference."""
    return ev.auc_differences(_scores(spark, root))


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Predicted arrest probability against the actual arrest rate, in ten buckets per run and model."""
    return ev.calibration(_scores(spark, root), GROUP)


def matured_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    """AUC and accuracy of past runs by the stored labels and by today's outcomes.

    An arrest may follow long after an incident was scored.  Scores stay as
    stored; incidents without a known outcome today are left out throughout.
    """
    outcomes = current_incidents(spark, root, ["arrest"]).select(
        "incident_id", flag_to_label("arrest").alias("outcome")).where(F.col("outcome").isNotNull())
    judged = _scores(spark, root).join(outcomes, "incident_id")
    counts = judged.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") != F.col("outcome")).alias("changed"))
    for label, prefix in (("label", ""), ("outcome", "current_")):
        aucs = ev.roc_auc(judged, GROUP, label=label).select(*GROUP, F.col("auc").alias(f"{prefix}auc"))
        metrics = ev.classification_metrics(ev.confusion_counts(judged, GROUP, label=label))
        accuracy = metrics.select(*GROUP, F.col("accuracy").alias(f"{prefix}accuracy"))
        counts = counts.join(aucs, GROUP).join(accuracy, GROUP)
    return counts.select(*GROUP, "rows", "changed", "auc", "current_auc", "accuracy", "current_accuracy")


def category_index_drift(spark: SparkSession, root: str) -> DataFrame:
    """Category and domestic codes that went stale between consecutive training runs."""
    return ev.code_drift(read_training_rows(spark, root).distinct(), ["primary_type", "domestic_str"])
