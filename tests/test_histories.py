"""Histories, series, previews, score reports and drift on small tables made for the test."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from blotter.operators.evaluation import calibration, code_drift
from blotter.operators.profile import preview
from blotter.operators.series import close_series
from blotter.operators.versions import version_history
from blotter.plans import analytics, ingest
from blotter.sources.schemas import INCIDENTS_SCHEMA
from tests.helpers import normalized


def test_current_rows_of_the_history_are_the_latest_versions(spark, odd):
    history = ingest.incident_history(spark, odd)
    current = history.where("is_current").drop("version", "valid_to", "is_current", "changed")
    assert normalized(map(tuple, current.collect())) == normalized(map(tuple, ingest.latest_incident_versions(spark, odd).collect()))


def test_a_new_current_table_is_merged_once(spark, tmp_path):
    day = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [(1, day[0], "a"), (1, day[1], None), (1, day[1], None), (2, None, "b"), (3, None, "c"), (3, day[2], ""), (None, day[0], "d"), (None, day[2], "e")]
    versions = spark.createDataFrame(rows, "incident_id long, updated_on timestamp_ntz, block string")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in INCIDENTS_SCHEMA if f.name not in versions.columns]
    versions.select("*", *others).write.parquet(str(tmp_path / "incidents.parquet"))
    new = ingest.latest_incident_versions(spark, str(tmp_path))
    table = str(tmp_path / "table")
    for _ in range(2):
        again = ingest.merge_current_incidents(spark, str(tmp_path), table)
    back = ingest.csv_round_trip(spark, str(tmp_path))
    for found in (new, again, back):
        assert normalized((r.incident_id, r.updated_on, r.block) for r in found.collect()) == normalized(
            [(1, day[1], None), (2, None, None), (3, day[2], ""), (None, day[2], "e")])
    assert "Exchange" not in new._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        ingest.merge_current_incidents(spark, str(tmp_path), table, new=True)


def test_history_names_changes_and_keeps_periods_whole(spark):
    day = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    rows = [(1, day[0], "a", None), (1, day[1], "a", 5), (1, day[1], "a", 5), (1, day[2], "A", None), (1, day[3], "A", None), (2, day[0], None, 1)]
    got = version_history(spark.createDataFrame(rows, "incident_id long, updated_on timestamp_ntz, text string, district int"))
    found = [(r.incident_id, r.version, r.valid_to, r.is_current, r.changed) for r in got.orderBy("incident_id", "version").collect()]
    assert found == [
        (1, 1, day[1], False, []), (1, 2, day[2], False, ["district"]), (1, 3, day[3], False, ["text", "district"]),
        (1, 4, None, True, []), (2, 1, None, True, []),
    ]


def test_series_end_at_longer_gaps_only(spark):
    start = dt.datetime(2000, 1, 30, 23, 59, 59)
    steps = [dt.timedelta(days=14), dt.timedelta(0), dt.timedelta(days=14, microseconds=1), dt.timedelta(days=13), dt.timedelta(days=40)]
    times = [start]
    for step in steps:
        times.append(times[-1] + step)
    for shift in range(0, 29, 4):
        moved = [t + dt.timedelta(days=shift) for t in times]
        rows = [("x", t, 1) for t in moved] + [("y", moved[0], 0), (None, moved[1], 2)]
        events = spark.createDataFrame(rows, "block string, at timestamp_ntz, arrests long")
        got = {(r.block, r.first_at, r.last_at, r.n, r.arrests) for r in close_series(events, ["block"], "at", 14, ["arrests"]).collect()}
        assert got == {
            ("x", moved[0], moved[2], 3, 3), ("x", moved[3], moved[4], 2, 2), ("x", moved[5], moved[5], 1, 1),
            ("y", moved[0], moved[0], 1, 0), (None, moved[1], moved[1], 1, 2),
        }


def test_bucket_edges(spark):
    values = [0.0, 0.09999999999999999, 0.1, 0.29999999999999993, 0.3, 0.6, 0.7, 0.9999, 1.0]
    rows = spark.createDataFrame([("r", p, i % 2) for i, p in enumerate(values)], "run string, probability double, label int")
    got = {r.bucket: (r.rows, r.mean_probability, r.arrest_rate) for r in calibration(rows, ["run"]).collect()}
    assert {b: n for b, (n, _, _) in got.items()} == {0: 2, 1: 1, 2: 1, 3: 1, 6: 1, 7: 1, 9: 2}
    assert got[3][1] == 0.3 and got[9][1] == pytest.approx(0.99995) and got[0][2] == 0.5


def test_drift_covers_values_absent_from_either_run(spark):
    day = [dt.datetime(2024, 1, d) for d in (1, 2)]
    rows = [("z", day[0], v) for v in "aab"] + [("a", day[1], v) for v in "bbbc"] + [("a", day[1], None)]
    got = code_drift(spark.createDataFrame(rows, "run_id string, trained_at timestamp_ntz, kind string"), ["kind"]).collect()
    assert {(r.run_id, r.previous_run_id) for r in got} == {("a", "z")}
    found = {r.value: (r.previous_n, r.n, round(r.share_change, 6), r.previous_code, r.code, r.stale) for r in got}
    assert found == {
        "a": (2, 0, round(-2 / 3, 6), 0.0, None, True), "b": (1, 3, round(3 / 5 - 1 / 3, 6), 1.0, 0.0, True), "c": (0, 1, 0.2, None, 1.0, True)}


def test_rows_come_in_order(spark, sf0001):
    years = [r.year for r in analytics.yearly_trend(spark, sf0001).collect()]
    assert years == sorted(years, key=lambda y: (y is not None, y))
    rows = spark.createDataFrame([(3, "c"), (1, "b"), (None, "x" * 3000), (1, "a")], "id int, text string").repartition(3)
    assert [tuple(r) for r in preview(rows, ["id", "text"]).collect()] == [(None, "x" * 3000), (1, "a"), (1, "b")]
