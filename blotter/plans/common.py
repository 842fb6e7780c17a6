"""Shared building blocks of the jobs: current incidents with chosen columns."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.versions import latest_versions
from blotter.sources.tables import find_table, read_incidents

SQL_DIR = Path(__file__).parent / "sql"


def current_incidents(
    spark: SparkSession, root: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Latest version of every incident, carrying only ``columns``.

    Naming the columns keeps the Parquet scan and the shuffle of the version
    merge as narrow as the job needs.  A folder with a ``current_incidents``
    table has its versions merged already, so nothing is shuffled here.
    """
    merged = find_table(spark, root, "current_incidents")
    if merged is not None:
        wanted = set(columns or merged.columns) | {"incident_id", "updated_on"}
        return merged.select(*(c for c in merged.columns if c in wanted))
    return latest_versions(read_incidents(spark, root), columns=columns)


def oracle_sql(name: str) -> str:
    """Text of the SQL statement that states what job ``name`` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()
