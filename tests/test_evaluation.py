"""Evaluation operators against published confusion matrices, edge cases and MLlib."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from blotter.operators import evaluation as ev

# (tn, fp, fn, tp) and the published accuracy and weighted F1 of three models.
PUBLISHED = [
    ("logistic_regression", (5549, 93, 2030, 133), 0.7280, 0.6376),
    ("random_forest", (5641, 1, 1438, 725), 0.8156, 0.7802),
    ("gbt", (5553, 89, 1082, 1081), 0.8500, 0.8337),
]


def _expand(spark, model, cells):
    tn, fp, fn, tp = cells
    rows = [(model, 0, 0.0)] * tn + [(model, 0, 1.0)] * fp + [(model, 1, 0.0)] * fn + [(model, 1, 1.0)] * tp
    return spark.createDataFrame(rows, "model string, label int, prediction double")


def test_published_matrices_give_published_metrics(spark):
    for model, cells, accuracy, f1 in PUBLISHED:
        metrics = ev.classification_metrics(ev.confusion_counts(_expand(spark, model, cells), ["model"])).first()
        assert (metrics.tn, metrics.fp, metrics.fn, metrics.tp) == cells
        assert round(metrics.accuracy, 4) == accuracy
        assert round(metrics.weighted_f1, 4) == f1
        assert metrics.weighted_recall == metrics.accuracy


def test_all_negative_predictions(spark):
    df = spark.createDataFrame([("m", y, 0.0) for y in (0, 0, 0, 1)], "model string, label int, prediction double")
    m = ev.classification_metrics(ev.confusion_counts(df, ["model"])).first()
    assert m.accuracy == pytest.approx(0.75)
    assert m.weighted_f1 == pytest.approx(0.642857, abs=1e-6)
    assert m.weighted_precision == pytest.approx(0.5625)
    assert m.weighted_recall == pytest.approx(0.75)


def test_auc_ties_and_single_class(spark):
    df = spark.createDataFrame(
        [("m", 0, 0.1), ("m", 0, 0.5), ("m", 1, 0.5), ("m", 1, 0.9), ("one", 1, 0.3), ("one", 1, 0.4)],
        "model string, label int, raw_score double",
    )
    got = {r.model: (r.rows, r.auc) for r in ev.roc_auc(df, ["model"]).collect()}
    assert got["m"] == (4, pytest.approx(0.875))
    assert got["one"] == (2, None)


def test_roc_curve_points(spark):
    df = spark.createDataFrame(
        [("m", 0, 0.1), ("m", 0, 0.5), ("m", 1, 0.5), ("m", 1, 0.9)],
        "model string, label int, raw_score double",
    )
    got = sorted((r.threshold, r.tpr, r.fpr) for r in ev.roc_curve(df, ["model"]).collect())
    assert got == [(0.1, 1.0, 1.0), (0.5, 1.0, 0.5), (0.9, 0.5, 0.0)]


def test_matches_mllib_evaluators(spark, sf001):
    scores = spark.read.parquet(f"{sf001}/model_scores.parquet").distinct()
    one = scores.where((F.col("run_id") == "run_20260601") & (F.col("model") == "gbt"))
    ours = ev.classification_metrics(ev.confusion_counts(one, ["model"])).first()
    auc = ev.roc_auc(one, ["model"]).first().auc
    vectors = one.select(F.col("label").cast("double").alias("label"), "prediction", "raw_score")
    multi = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    for metric, value in [("accuracy", ours.accuracy), ("f1", ours.weighted_f1),
                          ("weightedPrecision", ours.weighted_precision),
                          ("weightedRecall", ours.weighted_recall)]:
        assert multi.evaluate(vectors, {multi.metricName: metric}) == pytest.approx(value, abs=1e-12)
    binary = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="raw_score", numBins=0)
    assert binary.evaluate(vectors) == pytest.approx(auc, abs=1e-12)


def test_leaderboard_tie_keeps_listing_order(spark):
    rows = []
    for model in ("gbt", "random_forest", "logistic_regression"):
        rows += [("r", model, 0, 0.2, 0.0), ("r", model, 1, 0.8, 1.0)]
    df = spark.createDataFrame(rows, "run_id string, model string, label int, raw_score double, prediction double")
    board = {r.model: r.rank for r in ev.leaderboard(df).collect()}
    assert board == {"logistic_regression": 1, "random_forest": 2, "gbt": 3}


def test_auc_differences_compare_shared_rows(spark):
    # Made-up scores: ties, a row that only one model scored, and a run without negatives.
    scores = {
        ("r", "a"): {1: (1, 0.9), 2: (1, 0.5), 3: (0, 0.5), 4: (0, 0.1), 5: (1, 0.0)},
        ("r", "b"): {1: (1, 0.2), 2: (1, 0.8), 3: (0, 0.3), 4: (0, 0.3)},
        ("s", "a"): {1: (1, 0.9), 2: (1, 0.5)},
        ("s", "b"): {1: (1, 0.9), 2: (1, 0.5)},
    }
    rows = [(*name, i, *scored) for name, by_id in scores.items() for i, scored in by_id.items()]
    made = spark.createDataFrame(rows, "run_id string, model string, incident_id long, label int, raw_score double")
    first, second = ev.auc_differences(made).orderBy("run_id").collect()
    assert (first.model_a, first.model_b, first["rows"]) == ("a", "b", 4)
    assert first.auc_a == pytest.approx(0.875) and first.auc_b == pytest.approx(0.5)
    # Gaps of placements: 1 and -0.25 for the positives, 0.25 and 0.5 for the negatives.
    assert first.standard_error == pytest.approx(((1.25**2 / 2) / 2 + (0.25**2 / 2) / 2) ** 0.5)
    assert second["rows"] == 2 and second.auc_a is None and second.standard_error is None
