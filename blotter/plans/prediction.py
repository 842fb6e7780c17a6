"""The arrest-prediction job and its stages.

Stages: clean current incidents, take a reproducible 5% sample keyed by
incident id, split it 80/20 by another keyed draw, fit the text dictionaries
on the training rows, assemble four-feature vectors, train three classifiers
on the same rows, evaluate them on the held-out rows and pick the best by
AUC.  The best fitted pipeline is saved with the leaderboard, so batch and
streaming scoring reuse exactly that model.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import occurrence_time
from blotter.operators import evaluation as ev
from blotter.operators.features import (
    as_array,
    dictionaries,
    fit_features,
    largest_dictionary,
)
from blotter.operators.known_history import known_events
from blotter.operators.models import (
    MODEL_NAMES,
    FittedModel,
    feature_importances,
    fit_model,
    in_fixed_order,
    predict,
    training_units,
)
from blotter.operators.prepare import clean_incidents as clean_rows, drop_incomplete, prepare_incidents
from blotter.operators.sampling import proportion_estimate, sample_by_key, split_by_key
from blotter.plans.common import current_incidents
from blotter.session import scratch_path
from blotter.sources.tables import read_incidents

log = logging.getLogger(__name__)

SEED = 42
SAMPLE_FRACTION = 0.05
TRAIN_FRACTION = 0.8
DEFAULT_MAX_BINS = 64
BACKTEST_YEARS = 5
_MODEL_COLUMNS = ["primary_type", "domestic_str", "hour", "district", "label"]
_SOURCE_COLUMNS = [
    "district", "primary_type", "location_description", "year", "date_text", "arrest", "domestic",
]


@dataclass(frozen=True)
class Options:
    """What a prediction job can vary: share of incidents, split, seed and learners."""

    fraction: float = SAMPLE_FRACTION
    train_fraction: float = TRAIN_FRACTION
    seed: int = SEED
    learners: tuple[str, ...] = tuple(MODEL_NAMES)


def clean_current(spark: SparkSession, root: str) -> DataFrame:
    """Current incidents usable for modelling (see the ingest job)."""
    return clean_rows(current_incidents(spark, root, _SOURCE_COLUMNS))


def incident_sample(spark: SparkSession, root: str, options: Options = Options()) -> DataFrame:
    """Reproducible sample of the clean incidents (5% by default), keyed by incident id."""
    return sample_by_key(clean_current(spark, root), "incident_id", options.fraction, options.seed)


def _split_rows(spark: SparkSession, root: str, options: Options = Options()) -> DataFrame:
    return split_by_key(incident_sample(spark, root, options), "incident_id", options.train_fraction, options.seed)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Each sampled incident tagged 'train' (80%) or 'test', with its label."""
    return _split_rows(spark, root).select("incident_id", "split", "label")


def label_balance_by_split(spark: SparkSession, root: str) -> DataFrame:
    """rows, positives and arrest share in each split."""
    split = train_test_split(spark, root)
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
    ).withColumn("rate", F.col("positives").cast("double") / F.col("rows").cast("double"))


@dataclass
class ModelData:
    """Split rows, fitted dictionaries, assembled training units and test rows."""

    rows: DataFrame
    features: PipelineModel
    feature_seconds: float
    train: DataFrame
    test: DataFrame

    @property
    def max_bins(self) -> int:
        return max(DEFAULT_MAX_BINS, largest_dictionary(self.features))


def prepare_model_data(spark: SparkSession, root: str, options: Options = Options()) -> ModelData:
    """Split the sample, fit dictionaries on training rows, assemble vectors.

    The split rows and the ``training_units`` are checkpointed in a fixed order.
    Three learners and the evaluation read them repeatedly, and all get the same
    rows in the same partitions, whatever is lost and computed again.
    """
    rows = in_fixed_order(_split_rows(spark, root, options))
    units = in_fixed_order(training_units(rows.where(F.col("split") == "train"), _MODEL_COLUMNS))
    started = time.perf_counter()
    features = fit_features(units, "weight")
    feature_seconds = time.perf_counter() - started
    test = features.transform(rows.where(F.col("split") == "test"))
    return ModelData(rows, features, feature_seconds, features.transform(units), test)


def category_index(spark: SparkSession, root: str) -> DataFrame:
    """Dictionaries of category and domestic text, learned from training rows."""
    data = prepare_model_data(spark, root)
    train_rows = data.rows.where(F.col("split") == "train")
    return dictionaries(spark, data.features, train_rows)


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Four-feature vectors of the sampled incidents, with split and label."""
    data = prepare_model_data(spark, root)
    vectors = data.features.transform(data.rows)
    return as_array(vectors).select("incident_id", "split", "features", "label")


def _model_scores(spark: SparkSession, root: str, name: str) -> DataFrame:
    data = prepare_model_data(spark, root)
    fitted = fit_model(name, data.train, data.max_bins, weight="weight")
    return predict(fitted.model, data.test)


def logistic_arrest_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out scores of logistic regression trained on the training split."""
    return _model_scores(spark, root, "logistic_regression")


def forest_arrest_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out scores of the random forest trained on the training split."""
    return _model_scores(spark, root, "random_forest")


def gbt_arrest_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out scores of gradient-boosted trees trained on the training split."""
    return _model_scores(spark, root, "gbt")


def forest_feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """The four features ranked by the forest's impurity importance."""
    data = prepare_model_data(spark, root)
    fitted = fit_model("random_forest", data.train, data.max_bins, weight="weight")
    return feature_importances(spark, fitted.model)


def stage_counts(spark: SparkSession, root: str, data: ModelData | None = None) -> DataFrame:
    """Rows at each stage: raw, current, clean, sample, train, test, scored."""
    raw = read_incidents(spark, root).agg(
        F.count(F.lit(1)).alias("raw"), F.count_distinct("incident_id").alias("current")
    )
    clean = clean_current(spark, root)
    data = data or prepare_model_data(spark, root)
    sampled = data.rows.agg(
        F.count(F.lit(1)).alias("sample"),
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"),
    )
    scored = data.test.agg(F.count(F.lit(1)).alias("scored"))
    parts = [
        raw.selectExpr("stack(2, 'raw', raw, 'current', current) AS (stage, rows)"),
        clean.agg(F.count(F.lit(1)).alias("rows")).selectExpr("'clean' AS stage", "rows"),
        sampled.selectExpr(
            "stack(3, 'sample', sample, 'train', train, 'test', test) AS (stage, rows)"
        ),
        scored.selectExpr("'scored' AS stage", "scored AS rows"),
    ]
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    return counts


def model_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts at each stage of the arrest-model job."""
    return stage_counts(spark, root)


@dataclass
class Comparison:
    """Outcome of the model comparison job."""

    board: DataFrame
    best_name: str
    best_model: PipelineModel
    fitted: dict[str, FittedModel]
    output: str


def run_comparison_job(spark: SparkSession, root: str, output: str, options: Options = Options()) -> Comparison:
    """Train the classifiers on the same split and compare them.

    Writes ``output/stage_counts``, ``output/leaderboard`` and
    ``output/best_model`` (the fitted feature stages plus the best
    classifier), and logs the row count of every stage.
    """
    data = prepare_model_data(spark, root, options)
    counts = stage_counts(spark, root, data)
    counts.write.parquet(f"{output}/stage_counts")
    stage_rows = {r["stage"]: r["rows"] for r in spark.read.parquet(f"{output}/stage_counts").collect()}
    for stage in ("raw", "current", "clean", "sample", "train", "test", "scored"):
        log.info("stage %s: %d rows", stage, stage_rows[stage])

    fitted = {name: fit_model(name, data.train, data.max_bins, options.seed, "weight") for name in options.learners}
    predictions = None
    for name in options.learners:
        scored = predict(fitted[name].model, data.test).withColumn("model", F.lit(name))
        predictions = scored if predictions is None else predictions.unionByName(scored)
    group = ["model"]
    metrics = ev.classification_metrics(ev.confusion_counts(predictions, group))
    aucs = ev.roc_auc(predictions, group).drop("rows")
    fit_rows = spark.createDataFrame(
        [(n, data.feature_seconds + fitted[n].fit_seconds) for n in options.learners],
        "model string, fit_seconds double",
    )
    board = (
        metrics.join(aucs, group, "left")
        .join(fit_rows, group)
        .withColumns(
            {
                "train_rows": F.lit(stage_rows["train"]).cast("bigint"),
                "test_rows": F.lit(stage_rows["test"]).cast("bigint"),
                "scored_rows": F.lit(stage_rows["scored"]).cast("bigint"),
            }
        )
    )
    ranked = board.withColumn("best", F.row_number().over(_board_order()) == 1).select(
        "model", "auc", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1",
        "tn", "fp", "fn", "tp", "train_rows", "test_rows", "scored_rows", "fit_seconds", "best",
    )
    ranked.write.parquet(f"{output}/leaderboard")
    written = spark.read.parquet(f"{output}/leaderboard")
    best_name = written.where(F.col("best")).select("model").first()["model"]
    best = PipelineModel(stages=[*data.features.stages, fitted[best_name].model])
    best.write().save(f"{output}/best_model")
    log.info("best model by AUC: %s", best_name)
    board_sorted = written.orderBy(ev.model_position(F.col("model")))
    return Comparison(board_sorted, best_name, best, fitted, output)


def _board_order():
    # One row per model: a global window is trivially small.
    return Window.orderBy(
        F.col("auc").desc_nulls_last(), ev.model_position(F.col("model"))
    )


def arrest_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Leaderboard of the three arrest models on the held-out rows."""
    return run_comparison_job(spark, root, scratch_path(spark, "arrest_models")).board


def score_with_model(model: PipelineModel, name: str, clean: DataFrame) -> DataFrame:
    """Score clean rows with a fitted pipeline; unseen text values are dropped."""
    scored = predict(model, clean)
    return scored.select(
        "incident_id", F.lit(name).alias("model"), "probability", "prediction"
    )


def run_scoring_job(spark: SparkSession, root: str, model_dir: str, model_name: str, output: str) -> DataFrame:
    """Score every clean current incident with a saved pipeline and write the scores."""
    model = PipelineModel.load(model_dir)
    scores = score_with_model(model, model_name, clean_current(spark, root))
    scores.write.parquet(output)
    return spark.read.parquet(output)


def score_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all clean current incidents from the comparison's best model."""
    result = run_comparison_job(spark, root, scratch_path(spark, "arrest_models"))
    return run_scoring_job(
        spark, root, f"{result.output}/best_model", result.best_name, f"{result.output}/scores"
    )


def sampled_arrest_rate_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Arrest rate of clean incidents estimated from a random 5% sample, with its standard error."""
    sample = sample_by_key(
        clean_current(spark, root), "incident_id", SAMPLE_FRACTION, SEED, purpose="estimate"
    )
    return proportion_estimate(sample)


def run_backtest_job(
    spark: SparkSession, root: str, output: str, options: Options = Options(fraction=1.0, learners=("random_forest",)),
    years: int = BACKTEST_YEARS,
) -> DataFrame:
    """Predict each of the latest ``years`` years with a model of all years before it.

    Dictionaries and model are fitted anew for every test year, so nothing of
    that year or later leaks in.  Years go by the occurrence text.  The first of
    ``options.learners`` is used.  Writes the rows to ``output/rows``, the held-out
    scores to ``output/scores`` and one row per test year that has earlier rows to
    ``output/backtest``.

    A model learns from all earlier rows in the form of ``training_units``, so the
    time of a fit does not grow with the years' rows.
    """
    current = current_incidents(spark, root, ["district", "primary_type", "date_text", "arrest", "domestic"])
    dated = drop_incomplete(prepare_incidents(current)).withColumn("occurred_year", F.year(occurrence_time("date_text")))
    sample_by_key(dated, "incident_id", options.fraction, options.seed).select(
        "incident_id", *_MODEL_COLUMNS, "occurred_year").write.parquet(f"{output}/rows")
    rows = spark.read.parquet(f"{output}/rows")
    latest = [r[0] for r in rows.select("occurred_year").distinct().orderBy(F.desc("occurred_year")).limit(years + 1).collect()]
    tested = latest[:years] if len(latest) > years else latest[:-1]
    for year in tested:
        train = in_fixed_order(training_units(rows.where(F.col("occurred_year") < year), _MODEL_COLUMNS))
        features = fit_features(train, "weight")
        bins = max(DEFAULT_MAX_BINS, largest_dictionary(features))
        fitted = fit_model(options.learners[0], features.transform(train), bins, options.seed, "weight")
        scores = predict(fitted.model, features.transform(rows.where(F.col("occurred_year") == year)))
        scores.write.parquet(f"{output}/scores/test_year={year}")
        log.info("year %d scored by a model of the years before", year)
    per_year = rows.groupBy("occurred_year").agg(F.count(F.lit(1)).alias("test_rows"))
    before = Window.orderBy("occurred_year").rowsBetween(Window.unboundedPreceding, -1)
    board = per_year.withColumn("train_rows", F.sum("test_rows").over(before)).where(F.col("occurred_year").isin(tested))
    board = board.withColumnRenamed("occurred_year", "test_year")
    if tested:
        scored = spark.read.schema("label int, raw_score double, prediction double, test_year int").parquet(f"{output}/scores")
        confusion = ev.classification_metrics(ev.confusion_counts(scored, ["test_year"])).select("test_year", "accuracy")
        aucs = ev.roc_auc(scored, ["test_year"]).withColumnRenamed("rows", "scored_rows")
        board = board.join(aucs, "test_year", "left").join(confusion, "test_year", "left")
    else:
        board = board.selectExpr("*", "0L AS scored_rows", "CAST(NULL AS double) AS auc", "CAST(NULL AS double) AS accuracy")
    board.select(
        "test_year", "train_rows", "test_rows", F.coalesce("scored_rows", F.lit(0)).cast("bigint").alias("scored_rows"), "auc", "accuracy",
    ).write.parquet(f"{output}/backtest")
    return spark.read.parquet(f"{output}/backtest")


def arrest_model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well forests of past years predict each of the five latest years."""
    return run_backtest_job(spark, root, scratch_path(spark, "backtest"))


def block_history_features(spark: SparkSession, root: str, days: int = 365) -> DataFrame:
    """Recent incidents and arrests that were known on an incident's block when it occurred."""
    columns = ["district", "primary_type", "date_text", "arrest", "domestic", "block"]
    clean = drop_incomplete(prepare_incidents(current_incidents(spark, root, columns)))
    moments = clean.select("incident_id", "block", occurrence_time("date_text").alias("occurred_at"))
    versions = read_incidents(spark, root).withColumn("occurred_at", occurrence_time("date_text"))
    return known_events(moments, versions, days).select(
        "incident_id", F.col("known_events").alias("known_incidents"), F.col("known_flagged").alias("known_arrests"))
