"""Running SQL text against a DataFrame registered under a view name."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_query(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Register ``df`` as temporary view ``view`` and run ``sql`` against it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def materialize(df: DataFrame) -> DataFrame:
    """Cache a reused table and fill the cache with one count; rows are unchanged.

    Call ``unpersist()`` on the result once the consumers have run.
    """
    cached = df.persist()
    cached.count()
    return cached
