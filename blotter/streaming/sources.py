"""Streaming source of incident export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.schemas import INCIDENTS_SCHEMA

ANY_AGE = "36500d"


def incident_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Incident rows read as a stream of Parquet files, with the declared schema.

    Files are taken oldest first, however old they are: an export copied in
    late keeps its old date.  ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = (
        spark.readStream.schema(INCIDENTS_SCHEMA)
        .option("latestFirst", False)
        .option("maxFileAge", ANY_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Wait for an available-now stream to finish, surfacing any failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
