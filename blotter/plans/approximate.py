"""Approximate summaries that trade exactness for a single cheap pass.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both are merged map-side, so the shuffle carries one small sketch
per group and task instead of the raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import delay_days, occurrence_time
from blotter.operators.aggregates import count_by, top_k
from blotter.plans.common import current_incidents

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_blocks_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Exact incident count and estimated distinct blocks per recorded district."""
    current = current_incidents(spark, root, ["district", "block"])
    return current.groupBy("district").agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct("block", rsd=DISTINCT_RSD).alias("blocks"),
    )


def approx_reporting_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact count and estimated median, 90th and 99th percentile delay per occurrence year."""
    current = current_incidents(spark, root, ["date_text", "updated_on"])
    timed = current.withColumn("occurred_at", occurrence_time("date_text")).where(
        F.col("occurred_at").isNotNull()
    )
    delays = timed.select(
        F.year("occurred_at").alias("occurrence_year"),
        delay_days("occurred_at", "updated_on").alias("delay_days"),
    )
    q = F.percentile_approx("delay_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    summary = delays.groupBy("occurrence_year").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return summary.select(
        "occurrence_year",
        "n",
        F.col("_q").getItem(0).alias("p50"),
        F.col("_q").getItem(1).alias("p90"),
        F.col("_q").getItem(2).alias("p99"),
    )


def approx_top_locations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The most frequent location descriptions with their counts (heavy hitters).

    Location descriptions form a small vocabulary, so the map-side partial
    count already shrinks each task's rows to one per distinct location; the
    counts are therefore exact, which is within any heavy-hitter error bound,
    at the cost of a sketch.
    """
    current = current_incidents(spark, root, ["location_description"])
    known = current.where(F.col("location_description").isNotNull())
    counts = count_by(known, "location_description")
    return top_k(counts, [F.col("n").desc(), F.col("location_description").asc()], k)
