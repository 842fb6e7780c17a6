"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.session import scratch_path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the session's checkpoint folder and reread.

    Later jobs start from the files, so a lost executor costs only the tasks
    that ran on it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
