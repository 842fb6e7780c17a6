"""Monthly forecasts of counts from level, share and season."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY_MONTHS = 36


def month_after(month: dt.date, months: int) -> dt.date:
    """First day of the month that is ``months`` after ``month`` (before it, if negative)."""
    years, index = divmod(month.month - 1 + months, 12)
    return dt.date(month.year + years, index + 1, 1)


def forecast_counts(
    counts: DataFrame, key: str, first_month: dt.date, months: int, history_months: int = HISTORY_MONTHS
) -> DataFrame:
    """Expected count per ``key`` in each of ``months`` months from ``first_month`` on.

    ``counts`` holds one row (``key``, ``month``, ``n``) per key and month with
    any events.  Only months before ``first_month`` enter a forecast.  It is the
    mean month of the last year over all keys, times the key's share of the last
    ``history_months`` months, times what is usual for that calendar month.  Each
    factor rests on many events, so keys with few of them get steady forecasts.
    Every key seen before ``first_month`` gets a row per month; one without
    recent events gets forecast 0.

    Returns ``key``, ``month``, ``n`` and ``last_year`` (the counts in that month
    and in the one a year earlier, 0 if none) and ``forecast``.
    """
    past = counts.where(F.col("month") < F.lit(first_month))
    recent = past.where(F.col("month") >= F.lit(month_after(first_month, -history_months)))
    last_year = F.col("month") >= F.lit(month_after(first_month, -12))
    total, covered, level = recent.agg(
        F.sum("n"), F.count_distinct("month"), F.sum(F.when(last_year, F.col("n"))) / 12).first()
    mean = (total or 0) / max(covered, 1)

    number = F.month("month").alias("_number")
    usual = recent.groupBy(number).agg((F.sum("n") / F.count_distinct("month") / F.lit(mean or 1.0)).alias("_season"))
    shares = recent.groupBy(key).agg((F.sum("n") / F.lit(total or 1)).alias("_share"))
    ahead = F.explode(F.sequence(F.lit(first_month), F.lit(month_after(first_month, months - 1)), F.expr("INTERVAL 1 MONTH")))
    rows = past.select(key).distinct().select(key, ahead.alias("month")).withColumn("_number", F.month("month"))
    before = counts.select(key, F.add_months("month", 12).alias("month"), F.col("n").alias("last_year"))
    known = rows.join(counts, [key, "month"], "left").join(before, [key, "month"], "left")
    expected = F.coalesce("_share", F.lit(0.0)) * F.coalesce("_season", F.lit(1.0)) * F.lit(float(level or 0))
    return known.join(shares, key, "left").join(usual, "_number", "left").select(
        key, "month", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("last_year", F.lit(0)).alias("last_year"),
        expected.alias("forecast"))
