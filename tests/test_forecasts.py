"""Forecasts beat last year's numbers and know nothing of the months they are for."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.operators.forecast import forecast_counts, month_after
from blotter.plans.common import oracle_sql
from blotter.plans.forecasts import district_incident_forecast, run_forecast_job
from tests.helpers import assert_same_rows, data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_real_numbers_match_sql(spark, scale):
    root = data_root(scale)
    table = district_incident_forecast(spark, root)
    assert table.where("forecast is null or forecast < 0").count() == 0
    assert_same_rows(table.drop("forecast"), root, oracle_sql("district_months"))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_year(spark, scale):
    errors = district_incident_forecast(spark, data_root(scale)).agg(
        F.sum("n").alias("n"),
        F.sum(F.pow(F.col("forecast") - F.col("n"), 2)).alias("forecast"),
        F.sum(F.pow(F.col("last_year") - F.col("n"), 2)).alias("last_year")).first()
    assert errors.n >= 500 and errors.forecast < errors.last_year


def test_months_to_come(spark, sf001, tmp_path):
    table = run_forecast_job(spark, sf001, str(tmp_path / "ahead"), dt.date(2027, 1, 1), 18)
    assert table.select("month").distinct().count() == 18
    assert table.where("n > 0").count() == 0


def test_later_counts_change_nothing(spark):
    first = dt.date(2024, 3, 1)
    rows = [(d, month_after(first, -i), d * 10 + i % 12) for d in (1, 2) for i in range(1, 30)]
    rows += [(3, month_after(first, -50), 4)]
    later = [(d, month_after(first, i), 1000) for d in (1, 2, 9) for i in range(6)]

    def forecasts(counts):
        table = forecast_counts(spark.createDataFrame(counts, "key int, month date, n long"), "key", first, 6)
        return {(r.key, r.month): r.forecast for r in table.collect()}

    known = forecasts(rows)
    assert len(known) == 18 and known == pytest.approx(forecasts(rows + later))
    assert {v for (key, _), v in known.items() if key == 3} == {0.0}


def test_no_counts_at_all(spark):
    empty = spark.createDataFrame([], "key int, month date, n long")
    assert forecast_counts(empty, "key", dt.date(2024, 1, 1), 3).count() == 0
