"""Scalar functions on edge cases: 12-hour clock, junk dates, daylight saving, flags."""

import datetime as dt

from pyspark.sql import functions as F

from blotter.functions import (
    delay_days,
    flag_to_label,
    flag_to_string,
    hour_of_day,
    keyed_fraction_below,
    normalize_text,
    occurrence_time,
    percent,
)


def test_occurrence_time_edges(spark):
    texts = [
        ("01/02/2020 12:05:00 AM", 0),
        ("01/02/2020 12:05:00 PM", 12),
        ("01/02/2020 11:59:59 PM", 23),
        ("03/10/2024 02:30:00 AM", 2),  # inside the spring-forward gap of US zones
        ("junk", None),
        ("1/2/2020 1:05:00 AM", None),
        ("02/30/2020 01:00:00 AM", None),
        ("01/02/2020 13:05:00 PM", None),
        (" 03/15/2022 08:00:00 PM", None),
        ("11/08/2018", None),
        ("01/02/2020 11:59:59 pm", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "d string")
    got = [r[0] for r in df.select(hour_of_day("d")).collect()]
    assert got == [h for _, h in texts]


def test_occurrence_time_keeps_wall_clock(spark):
    df = spark.createDataFrame([("03/10/2024 02:30:00 AM",)], "d string")
    assert df.select(occurrence_time("d")).first()[0] == dt.datetime(2024, 3, 10, 2, 30)


def test_delay_days_is_zone_free(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2016, 3, 13, 2, 30), dt.datetime(2016, 3, 14, 2, 30))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert df.select(delay_days("a", "b")).first()[0] == 1.0


def test_flags_and_percent(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "f boolean")
    rows = df.select(flag_to_label("f"), flag_to_string("f")).collect()
    assert [tuple(r) for r in rows] == [(1, "true"), (0, "false"), (None, None)]
    one = spark.createDataFrame([(1, 3), (0, 0)], "p long, t long")
    assert [r[0] for r in one.select(percent("p", "t")).collect()] == [33.33, None]


def test_keyed_fraction_matches_hex_threshold(spark):
    df = spark.range(2000).select(F.col("id").alias("k"))
    picked = df.where(keyed_fraction_below("k", "sample", 42, 0.05))
    expected = df.where(
        F.substring(F.md5(F.concat(F.lit("sample:42:"), F.col("k").cast("string"))), 1, 8)
        < "0ccccccc"
    )
    assert sorted(r[0] for r in picked.collect()) == sorted(r[0] for r in expected.collect())
    assert df.where(keyed_fraction_below("k", "x", 1, 1.0)).count() == 2000


def test_normalize_text(spark):
    # Made-up spellings of one place, with tabs, no-break spaces and accents.
    df = spark.createDataFrame(
        [(" café  bar\t",), ("CAFÉ BAR",), ("straße",)], "t string"
    )
    got = [r[0] for r in df.select(normalize_text("t")).collect()]
    assert got == ["CAFÉ BAR", "CAFÉ BAR", "STRASSE"]


def test_line_breaks_and_exact_halves(spark):
    from pyspark.sql import functions as F

    from blotter.functions.incidents import occurrence_time, percent
    from blotter.sources.export_lines import classify_export_lines

    times = spark.createDataFrame([("01/02/2020 01:00:00 AM\n",), ("01/02/2020 01:00:00 AM",)], "t string")
    assert [r[0] is None for r in times.select(occurrence_time("t")).collect()] == [True, False]
    assert spark.range(1).select(percent(F.lit(29), F.lit(800))).first()[0] == 3.63
    lines = spark.createDataFrame([("f", 1, "\r"), ("f", 2, "\r\r")], "file_name string, line_no long, line string")
    assert [r.status for r in classify_export_lines(lines).orderBy("line_no").collect()] == ["skipped", "bad"]
