"""Forecasts of incident numbers for planning patrols."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import occurrence_time
from blotter.operators.aggregates import count_by
from blotter.operators.forecast import forecast_counts, month_after
from blotter.plans.common import current_incidents
from blotter.session import scratch_path


def run_forecast_job(
    spark: SparkSession, root: str, output: str, first_month: dt.date | None = None, months: int = 12
) -> DataFrame:
    """Write the expected incidents per district and month to ``output``.

    Without ``first_month`` the latest ``months`` months of the data are forecast
    from what came before, beside what really happened.  Later months may be
    asked for too.  Incidents without a district or a readable time are left out.
    """
    month = F.trunc(F.to_date(occurrence_time("date_text")), "month")
    located = current_incidents(spark, root, ["date_text", "district"]).select("district", month.alias("month"))
    counts = count_by(located.dropna(), ["district", "month"]).persist()
    try:
        latest = counts.agg(F.max("month")).first()[0]
        first = first_month or month_after(latest or dt.date.today(), 1 - months)
        table = forecast_counts(counts, "district", first, months)
        table.write.parquet(output)
    finally:
        counts.unpersist()
    return spark.read.schema(table.schema).parquet(output)


def district_incident_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The latest twelve months per district: forecast, real number and that of the year before."""
    return run_forecast_job(spark, root, scratch_path(spark, "district_forecast"))
