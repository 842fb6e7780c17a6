"""Series of events that follow each other closely."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def close_series(events: DataFrame, keys: Sequence[str], at: str, gap_days: int, sums: Sequence[str]) -> DataFrame:
    """Series of events with equal ``keys``, each at most ``gap_days`` after the one before.

    Returns ``keys``, ``first_at``, ``last_at``, ``n`` and the totals of ``sums``.
    ``at`` is a timestamp without zone and not NULL.

    Events in one span of ``gap_days`` always belong together, so they are first
    summed up by span, within each map task.  Only neighbouring spans can still
    join.  A task therefore sees as many rows of a busy key as there are spans in
    the covered time, however many events there are.
    """
    days = F.datediff(F.col(at), F.lit(EPOCH))
    spans = events.groupBy(*keys, F.floor(days / gap_days).alias("_span")).agg(
        F.min(at).alias("first_at"), F.max(at).alias("last_at"), F.count(F.lit(1)).alias("n"),
        *(F.sum(c).alias(c) for c in sums))
    by_time = Window.partitionBy(*keys).orderBy("_span")
    before = F.lag("last_at").over(by_time)
    begins = F.when(F.col("first_at") <= before + F.expr(f"INTERVAL '{gap_days}' DAY"), 0).otherwise(1)
    numbered = spans.withColumn("_begins", begins).withColumn("_series", F.sum("_begins").over(by_time))
    return numbered.groupBy(*keys, "_series").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n").alias("n"),
        *(F.sum(c).alias(c) for c in sums)).drop("_series")
