"""Counts of known events follow what had been written at each moment."""

import datetime as dt

from blotter.operators.known_history import known_events

DAY = dt.datetime(2024, 5, 1, 12)
VERSIONS = "incident_id long, updated_on timestamp_ntz, block string, occurred_at timestamp_ntz, arrest boolean"


def after(days, seconds=0):
    return DAY + dt.timedelta(days=days, seconds=seconds)


def test_versions_count_while_they_hold(spark):
    rows = [
        (1, after(1), "A", after(0), False),
        (1, after(5), "A", after(0), True),
        (1, after(5), "A", after(0), True),
        (1, after(9), "B", after(0), True),
        (2, after(2), "A", after(3), None),
        (3, after(0), None, after(0), True),
    ]
    moments = [("A", after(0)), ("A", after(1)), ("A", after(3)), ("A", after(3, 1)), ("A", after(5)), ("A", after(9)),
               ("B", after(10)), ("B", after(10, 1)), ("A", after(13)), ("A", after(13, 1)), (None, after(4)), ("C", after(4))]
    asked = spark.createDataFrame([(i, *m) for i, m in enumerate(moments)], "n int, block string, occurred_at timestamp_ntz")
    found = known_events(asked, spark.createDataFrame(rows, VERSIONS), 10).orderBy("n").collect()
    assert [(r.known_events, r.known_flagged) for r in found] == [
        (0, 0), (1, 0), (1, 0), (2, 0), (2, 1), (1, 0), (1, 1), (0, 0), (1, 0), (0, 0), (0, 0), (0, 0)]


def test_moments_keep_their_rows_and_are_read_once(spark, tmp_path):
    versions = spark.createDataFrame(
        [(i, after(0, 60), "A", after(0), i % 3 == 0) for i in range(300)] + [(300, None, "A", after(0), True), (301, after(2), "A", None, True)], VERSIONS)
    rows = [(7, "A", after(1), "x"), (7, "A", after(1), "x"), (8, "A", after(1), None), (None, "A", after(1), "y"),
            (9, "A", None, "z"), (10, None, after(1), "z"), (11, None, None, None), (12, "", after(1), "z"), (13, "A", after(0), "z")]
    path = str(tmp_path / "moments")
    spark.createDataFrame(rows, "incident_id long, block string, occurred_at timestamp_ntz, note string").write.parquet(path)
    known = known_events(spark.read.parquet(path), versions, 10)
    counts = [(301, 101)] * 4 + [(0, 0)] * 5
    found = [(r.incident_id, r.block, r.occurred_at, r.note, r.known_events, r.known_flagged) for r in known.collect()]
    assert sorted(found, key=str) == sorted(((*r, *n) for r, n in zip(rows, counts)), key=str)
    assert known.inputFiles() == []
