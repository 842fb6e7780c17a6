"""The export line parser against a plain Python parser of the same rules."""

import datetime as dt
import re

import pytest

from blotter.plans import ingest
from blotter.sources.export_lines import HEADER_LINE, bad_lines, classify_export_lines
from blotter.sources.schemas import INCIDENT_COLUMNS
from tests.helpers import data_root

INTS = {"beat", "district", "ward", "community_area", "year"}
DOUBLES = {"x_coordinate", "y_coordinate", "latitude", "longitude"}
INTEGER = re.compile(r"-?[0-9]+")
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)")


def split_fields(text):
    """Fields of one line, or None when the quoting leaves text unsplit."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            j += 1
            if j < n and text[j] != ",":
                return None
            i = j
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            fields.append(text[i:j])
            i = j
        if i >= n:
            return fields
        i += 1


def parse(line):
    text = line[:-1] if line.endswith("\r") else line
    if text == "" or text == HEADER_LINE:
        return "skipped", None
    fields = split_fields(text)
    if fields is None or len(fields) != len(INCIDENT_COLUMNS):
        return "bad", "field_count"
    values = [f if f != "" else None for f in fields]
    for name, v in zip(INCIDENT_COLUMNS, values):
        if name == "incident_id" and (v is None or not INTEGER.fullmatch(v)):
            return "bad", "bad_value"
        if v is None:
            continue
        if name in INTS and not INTEGER.fullmatch(v):
            return "bad", "bad_value"
        if name in DOUBLES and not NUMBER.fullmatch(v):
            return "bad", "bad_value"
        if name in ("arrest", "domestic") and v not in ("true", "false"):
            return "bad", "bad_value"
    updated = values[INCIDENT_COLUMNS.index("updated_on")]
    if updated is None or not DATE.fullmatch(updated):
        return "bad", "bad_value"
    try:
        dt.datetime.strptime(updated, "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return "bad", "bad_value"
    return "good", None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_classification_matches_python_parser(spark, scale):
    lines = spark.read.parquet(f"{data_root(scale)}/export_lines.parquet")
    got = {(r.file_name, r.line_no): (r.status, r.reason) for r in
           classify_export_lines(lines).select("file_name", "line_no", "status", "reason").collect()}
    expected = {(r.file_name, r.line_no): parse(r.line) for r in lines.collect()}
    assert got == expected


def test_made_up_lines(spark):
    # Invented export lines: quoted commas and quotes, a short row, a BOM header.
    good = ('1,AB000001,01/02/2020 01:00:00 AM,"001XX ""N"" ST",0486,BATTERY,SIMPLE,'
            '"STREET, ALLEY",false,true,0111,1,,,08B,1.5,2.5,2020,01/03/2020 02:00:00 PM,41.1,-87.6,"(41.1, -87.6)"')
    rows = [("f", 1, HEADER_LINE), ("f", 2, good + "\r"), ("f", 3, "1,2,3"),
            ("f", 4, "﻿" + HEADER_LINE), ("f", 5, "")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    out = classify_export_lines(lines).orderBy("line_no").collect()
    assert [r.status for r in out] == ["skipped", "good", "bad", "bad", "skipped"]
    assert [r.reason for r in out] == [None, None, "field_count", "bad_value", None]
    assert out[1].block == '001XX "N" ST' and out[1].location_description == "STREET, ALLEY"
    assert out[1].beat == 111 and out[1].ward is None and out[1].domestic is True
    assert bad_lines(classify_export_lines(lines)).count() == 2


def test_parse_job_writes_good_rows(spark, sf001):
    rows = ingest.parse_export_lines(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/export_lines.parquet")
    expected = sum(1 for r in lines.collect() if parse(r.line)[0] == "good")
    assert rows.count() == expected
    assert rows.columns == INCIDENT_COLUMNS + ["file_name", "line_no"]
