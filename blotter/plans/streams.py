"""Streaming jobs run over the whole incident table as one available-now stream.

Each job reads the table as a stream, checkpoints its progress under the
session's checkpoint folder and returns the final state once every available
row has been processed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from blotter.operators.current_table import read_current
from blotter.plans.prediction import run_comparison_job
from blotter.session import scratch_path
from blotter.sources.schemas import INCIDENT_COLUMNS
from blotter.sources.tables import read_beats, table_path
from blotter.streaming.flags import read_flags, start_flag_stream
from blotter.streaming.revisions import (
    live_category_counts,
    live_district_rates,
    read_changes,
    start_change_stream,
)
from blotter.streaming.scoring import latest_scores, start_scoring_stream
from blotter.streaming.sources import incident_stream, run_to_end
from blotter.streaming.upsert import start_current_table_stream


def _arrivals(spark: SparkSession, root: str) -> DataFrame:
    # A glob, so the stream accepts the table whether it is one file or a
    # folder of files; new files landing in that folder join the stream.  The
    # pattern matches this one name only, not copies that lie beside it.
    return incident_stream(spark, table_path(root, "incidents").removesuffix("t") + "[t]")


def stream_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current-incidents table maintained by a streaming upsert."""
    base = scratch_path(spark, "stream_current")
    stream = _arrivals(spark, root)
    run_to_end(start_current_table_stream(stream, f"{base}/table", f"{base}/checkpoint"))
    return read_current(spark, f"{base}/table", INCIDENT_COLUMNS)


def _changes(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "stream_changes")
    stream = _arrivals(spark, root)
    run_to_end(start_change_stream(stream, f"{base}/state", f"{base}/checkpoint"))
    return read_changes(spark, f"{base}/state")


def stream_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live current incidents per category, following reclassifying revisions."""
    return live_category_counts(_changes(spark, root))


def stream_arrest_rate_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Live arrests and arrest rate per recorded district, following late arrests."""
    return live_district_rates(_changes(spark, root))


def stream_score_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Arriving incidents scored with the comparison job's best fitted model."""
    result = run_comparison_job(spark, root, scratch_path(spark, "arrest_models"))
    model = PipelineModel.load(f"{result.output}/best_model")
    base = scratch_path(spark, "stream_scores")
    stream = _arrivals(spark, root)
    run_to_end(
        start_scoring_stream(stream, model, result.best_name, f"{base}/scores", f"{base}/checkpoint")
    )
    return latest_scores(spark, f"{base}/scores")


def stream_district_beat_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Flags of arriving versions whose district disagrees with their beat."""
    base = scratch_path(spark, "stream_flags")
    run_to_end(start_flag_stream(_arrivals(spark, root), read_beats(spark, root), f"{base}/flags", f"{base}/checkpoint"))
    return read_flags(spark, f"{base}/flags")
