"""Validation and timeliness jobs: dates, years, revisions, lookups.

Lookup tables (offense codes, police beats) are small and fixed, so they are
broadcast after a bounded row check; the current incidents are never
shuffled for these joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import delay_days, occurrence_time
from blotter.operators.aggregates import rate_by_group
from blotter.operators.lookups import lookup_join
from blotter.operators.versions import flag_revisions, restated_counts
from blotter.plans.common import current_incidents
from blotter.sources.tables import read_beats, read_incidents, read_iucr_codes

DAYS_BEFORE_LATE = 365
PUBLISHED_AT = "2026-01-01 00:00:00"


def _timed(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    current = current_incidents(spark, root, ["date_text", *columns])
    return current.withColumn("occurred_at", occurrence_time("date_text"))


def year_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Current incidents whose stored year differs from their occurrence year."""
    timed = _timed(spark, root, ["year"])
    return timed.where(
        F.col("year").isNotNull()
        & F.col("occurred_at").isNotNull()
        & (F.year("occurred_at") != F.col("year"))
    ).select("incident_id", "date_text", "year")


def late_updates(spark: SparkSession, root: str, days: int = DAYS_BEFORE_LATE) -> DataFrame:
    """Current incidents last updated more than ``days`` days after they occurred."""
    timed = _timed(spark, root, ["updated_on"]).withColumn(
        "delay_days", delay_days("occurred_at", "updated_on")
    )
    return timed.where(F.col("delay_days") > days).select(
        "incident_id", "occurred_at", "updated_on", "delay_days"
    )


def reporting_delay_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Average and largest delay from occurrence to last update, per occurrence year."""
    timed = _timed(spark, root, ["updated_on"]).where(F.col("occurred_at").isNotNull())
    delays = timed.select(
        F.year("occurred_at").alias("occurrence_year"),
        delay_days("occurred_at", "updated_on").alias("delay_days"),
    )
    return delays.groupBy("occurrence_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("delay_days").alias("avg_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
    )


def arrest_flag_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Incidents whose arrest flag differs between first and latest version."""
    raw = read_incidents(spark, root).select("incident_id", "updated_on", "arrest")
    return flag_revisions(raw)


def restated_category_counts(spark: SparkSession, root: str, published_at: str = PUBLISHED_AT) -> DataFrame:
    """Why yearly category counts differ from those published at ``published_at``."""
    return restated_counts(read_incidents(spark, root), ["year", "primary_type"], published_at)


def district_beat_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Current incidents whose recorded district differs from their beat's district."""
    current = current_incidents(spark, root, ["beat", "district"])
    beats = read_beats(spark, root).select("beat", F.col("district").alias("beat_district"))
    joined = lookup_join(current.where(F.col("district").isNotNull()), beats, "beat")
    return joined.where(F.col("district") != F.col("beat_district")).select(
        "incident_id", "beat", "district", "beat_district"
    )


def iucr_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Current incidents whose category text differs from their offense code's category."""
    current = current_incidents(spark, root, ["iucr", "primary_type"])
    codes = read_iucr_codes(spark, root).select(
        "iucr", F.col("primary_type").alias("code_primary_type")
    )
    joined = lookup_join(current, codes, "iucr")
    return joined.where(~F.col("primary_type").eqNullSafe(F.col("code_primary_type"))).select(
        "incident_id", "iucr", "primary_type", "code_primary_type"
    )


def unknown_iucr_codes(spark: SparkSession, root: str) -> DataFrame:
    """Offense codes used by current incidents that the code lookup lacks, with counts."""
    current = current_incidents(spark, root, ["iucr"])
    codes = read_iucr_codes(spark, root).select("iucr")
    unknown = lookup_join(current, codes, "iucr", how="left_anti")
    return unknown.groupBy("iucr").agg(F.count(F.lit(1)).alias("n"))


def arrest_rate_by_index_code(spark: SparkSession, root: str) -> DataFrame:
    """n, arrests and rate for index versus non-index offenses; unknown codes are NULL."""
    current = current_incidents(spark, root, ["iucr", "arrest"])
    codes = read_iucr_codes(spark, root).select("iucr", "index_code")
    coded = lookup_join(current, codes, "iucr", how="left")
    return rate_by_group(coded, "index_code")


def incidents_by_community_area(spark: SparkSession, root: str) -> DataFrame:
    """Incidents, arrests and distinct beats per community area of the incident's beat."""
    current = current_incidents(spark, root, ["beat", "arrest"])
    beats = read_beats(spark, root).select("beat", "community_area")
    placed = lookup_join(current, beats, "beat")
    per_beat = placed.groupBy("community_area", "beat").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("arrest")).alias("arrests")
    )
    return per_beat.groupBy("community_area").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum("arrests").cast("bigint").alias("arrests"),
        F.count(F.lit(1)).alias("beats"),
    )
