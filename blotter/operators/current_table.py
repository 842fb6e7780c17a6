"""A current-incidents table kept up to date by upserts.

An upsert adds the versions of a batch as new files and touches no others, so
its cost does not depend on the size of the table.  Reading keeps the newest
version of each key.  Applying a batch twice, or one of older versions only,
therefore changes nothing, and a write that was cut off leaves no visible rows.
``compact`` writes the merged rows to a new table when old versions pile up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.operators.versions import latest_versions
from blotter.sources.schemas import INCIDENTS_SCHEMA


def upsert_versions(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    key: str = "incident_id",
    order: str = "updated_on",
    new: bool = False,
) -> None:
    """Add ``updates`` to the table at ``path``; create it if missing.

    With ``new`` the table must not exist yet.
    """
    mode = "errorifexists" if new else "append"
    latest_versions(updates, key=key, order=order).write.mode(mode).parquet(path)


def read_current(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    key: str = "incident_id",
    order: str = "updated_on",
    schema: StructType = INCIDENTS_SCHEMA,
    merged: bool = False,
) -> DataFrame:
    """The newest version of every key, in the given column order.

    ``merged`` tells that the table holds a single batch.  The upsert has left one
    version of each key in it, so the rows are read as they are, without a shuffle.
    """
    versions = spark.read.schema(schema).parquet(path)
    if not merged:
        versions = latest_versions(versions, key=key, order=order, columns=columns)
    return versions.select(*columns)


def compact(spark: SparkSession, path: str, target: str) -> None:
    """Write the newest versions of the table at ``path`` to a new table ``target``."""
    read_current(spark, path, INCIDENTS_SCHEMA.names).write.parquet(target)
