"""Raw portal CSV files on their way into the current-incidents table."""

import os
import tempfile

from pyspark.sql import functions as F

from blotter.operators.versions import latest_versions
from blotter.plans import analytics, ingest
from blotter.sources.export_lines import HEADER_LINE, read_export_files
from blotter.sources.schemas import INCIDENT_COLUMNS
from blotter.sources.tables import find_table
from tests.helpers import normalized


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _line(incident_id, updated, category="THEFT", arrest="true"):
    """A made-up export line."""
    return (f'{incident_id},JA123456,01/02/2024 03:04:05 PM,001XX N OAK ST,0820,{category},"$500, AND UNDER",STREET,'
            f"{arrest},false,0111,1,1,1,06,,,2024,{updated},,,")


def _export_files(spark, root):
    """The export lines of ``root`` as raw text files, one for each file name."""
    folder = _folder()
    rows = spark.read.parquet(f"{root}/export_lines.parquet").orderBy("file_name", "line_no").collect()
    texts = {}
    for row in rows:
        texts.setdefault(row.file_name, []).append(row.line)
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(lines) + "\n")
    return folder


def test_line_numbers_in_files_read_by_many_tasks(spark, sf0001):
    folder = _export_files(spark, sf0001)
    expected = spark.read.parquet(f"{sf0001}/export_lines.parquet").select("file_name", "line_no", "line")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for block in ("7k", "64m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", block)
            found = read_export_files(spark, folder)
            assert normalized(map(tuple, found.collect())) == normalized(map(tuple, expected.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_from_csv_files_to_arrest_rates(spark, sf001):
    lines = read_export_files(spark, _export_files(spark, sf001))
    known = spark.read.parquet(f"{sf001}/incidents.parquet")
    output = _folder()
    loaded = ingest.run_portal_load(spark, lines, known, output)

    good = ingest.parse_export_lines(spark, sf001)
    ids = known.select("incident_id").union(good.select("incident_id")).distinct()
    assert loaded.count() == ids.count()
    both = latest_versions(known.select(INCIDENT_COLUMNS).union(good.select(INCIDENT_COLUMNS)))
    assert normalized(map(tuple, loaded.select(INCIDENT_COLUMNS).collect())) == normalized(map(tuple, both.collect()))

    bad = spark.read.parquet(f"{output}/parsed_lines.parquet").where("status = 'bad'")
    assert bad.count() == ingest.export_bad_lines(spark, sf001).count() > 0
    assert bad.where("reason is null").count() == 0

    rates = spark.read.parquet(f"{output}/arrest_rate_by_category.parquet")
    raw = _folder()
    both.write.parquet(f"{raw}/incidents.parquet")
    assert normalized(map(tuple, rates.collect())) == normalized(
        map(tuple, analytics.arrest_rate_by_category(spark, raw).collect()))


def test_ties_and_repeated_loads(spark):
    later, sooner = "02/01/2024 01:00:00 AM", "01/01/2024 01:00:00 AM"
    rows = [
        ("b.csv", 1, HEADER_LINE), ("b.csv", 2, _line(1, later, "BURGLARY")), ("a.csv", 9, _line(1, later, "THEFT")),
        ("a.csv", 10, _line(1, later, "ROBBERY")), ("a.csv", 1, _line(2, sooner, "ARSON")), ("a.csv", 2, "no data,at all"),
        ("a.csv", 3, _line(3, later, "ARSON", arrest="")), ("a.csv", 4, _line(3, sooner, "ARSON")),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    first = ingest.run_portal_load(spark, lines.limit(0), ingest.good_lines(ingest.classify_export_lines(
        lines.where("file_name = 'a.csv' and line_no = 1"))).drop("file_name", "line_no").withColumn("primary_type", F.lit("KNOWN")), _folder())
    assert [tuple(r) for r in first.select("incident_id", "primary_type", "file_name").collect()] == [(2, "KNOWN", None)]
    second = ingest.run_portal_load(spark, lines, first, _folder())
    expected = [(1, "THEFT", True, "a.csv", 9), (2, "KNOWN", True, None, None), (3, "ARSON", None, "a.csv", 3)]
    picked = ["incident_id", "primary_type", "arrest", "file_name", "line_no"]
    assert [tuple(r) for r in second.orderBy("incident_id").select(picked).collect()] == expected
    again = ingest.run_portal_load(spark, lines.orderBy(F.desc("line")), second, _folder())
    assert normalized(map(tuple, again.collect())) == normalized(map(tuple, second.collect()))


def test_merged_tables_are_not_shuffled_by_incident(spark, sf0001):
    output = _folder()
    assert find_table(spark, output, "current_incidents") is None
    ingest.latest_incident_versions(spark, sf0001).write.parquet(f"{output}/current_incidents.parquet")
    rates = analytics.arrest_rate_by_category(spark, output)
    assert "incident_id" not in rates._jdf.queryExecution().executedPlan().toString()
    assert normalized(map(tuple, rates.collect())) == normalized(map(tuple, analytics.arrest_rate_by_category(spark, sf0001).collect()))


def test_csv_files_have_a_bounded_size(spark):
    from blotter.sources.csv import write_csv

    path = f"{_folder()}/csv"
    write_csv(spark.range(0, 1000, 1, 1), path, file_rows=300)
    parts = [p for p in os.listdir(path) if p.startswith("part-")]
    assert len(parts) == 4
    assert max(sum(1 for _ in open(os.path.join(path, p))) for p in parts) == 301
