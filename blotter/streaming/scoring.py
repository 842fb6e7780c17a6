"""Scoring incidents as they arrive with an already fitted arrest model.

Every arriving version is cleaned on its own values and scored when usable;
an unusable version (missing fields, or a category the model never saw) is
recorded without a score, so it hides older scores of the same incident.
Each micro-batch is written to its own folder, overwritten on replay, so a
retried batch leaves exactly one copy.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.prepare import REQUIRED_FOR_MODEL, prepare_incidents
from blotter.operators.versions import latest_versions

SCORE_COLUMNS = ["incident_id", "updated_on", "model", "probability", "prediction"]


def _known_values(model: PipelineModel):
    checks = []
    for stage in model.stages:
        if hasattr(stage, "labels"):
            checks.append(F.col(stage.getInputCol()).isin(list(stage.labels)))
    return checks


def score_versions(batch: DataFrame, model: PipelineModel, model_name: str) -> DataFrame:
    """One row per arriving version; probability and prediction NULL when unusable."""
    prepared = prepare_incidents(batch)
    usable = F.lit(True)
    for c in REQUIRED_FOR_MODEL:
        usable = usable & F.col(c).isNotNull()
    for check in _known_values(model):
        usable = usable & check
    flagged = prepared.withColumn("_usable", F.coalesce(usable, F.lit(False)))
    scored = model.transform(flagged.where(F.col("_usable")))
    probability = vector_to_array(F.col("probability")).getItem(1)
    scored = scored.select(
        "incident_id",
        "updated_on",
        F.lit(model_name).alias("model"),
        probability.alias("probability"),
        F.when(probability > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )
    unusable = flagged.where(~F.col("_usable")).select(
        "incident_id",
        "updated_on",
        F.lit(model_name).alias("model"),
        F.lit(None).cast("double").alias("probability"),
        F.lit(None).cast("double").alias("prediction"),
    )
    return scored.unionByName(unusable)


def start_scoring_stream(
    stream: DataFrame,
    model: PipelineModel,
    model_name: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Score each micro-batch and write it to ``output/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        score_versions(batch, model, model_name).write.mode("overwrite").parquet(
            f"{output}/batch_id={batch_id}"
        )

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_scores(spark: SparkSession, output: str) -> DataFrame:
    """Score of each incident's latest version; incidents whose latest version is unusable are left out."""
    versions = spark.read.parquet(output).select(*SCORE_COLUMNS)
    latest = latest_versions(versions, key="incident_id", order="updated_on")
    return latest.where(F.col("probability").isNotNull()).select(
        "incident_id", "model", "probability", "prediction"
    )
