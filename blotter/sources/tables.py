"""Readers for the incident tables, always with a declared schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from blotter.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table; known tables get their declared schema.

    Column pruning and filter pushdown still reach the Parquet scan, since
    the schema only fixes types and does not force a projection.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def find_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Table ``name`` of the folder ``root``, or None where the folder has no such table."""
    try:
        return read_table(spark, root, name)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_incidents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "incidents")


def read_beats(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "beats")


def read_iucr_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "iucr_codes")


def read_model_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_scores")


def read_export_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_lines")


def read_training_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "training_rows")
