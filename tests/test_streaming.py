"""Streams over the export split into files, with a stop and restart midway."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from blotter.operators.current_table import read_current, upsert_versions
from blotter.operators.versions import latest_versions
from blotter.plans.quality import district_beat_mismatch
from blotter.sources.schemas import INCIDENT_COLUMNS
from blotter.streaming.flags import district_flags, read_flags, start_flag_stream
from blotter.streaming.revisions import live_category_counts, live_district_rates, read_changes, start_change_stream
from blotter.streaming.sources import incident_stream, run_to_end
from blotter.streaming.upsert import start_current_table_stream
from tests.helpers import normalized

PARTS = 4


def _split_files(root):
    """The incidents table cut, in table order, into PARTS files."""
    table = pq.read_table(f"{root}/incidents.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    size = -(-table.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _feed(paths, count, inbox):
    for path in paths[:count]:
        target = os.path.join(inbox, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_upsert_stream_survives_restart(spark, sf001):
    paths = _split_files(sf001)
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for count in (2, PARTS):
        _feed(paths, count, inbox)
        stream = incident_stream(spark, inbox, max_files_per_trigger=1)
        run_to_end(start_current_table_stream(stream, f"{base}/table", f"{base}/ck"))
    got = read_current(spark, f"{base}/table", INCIDENT_COLUMNS)
    expected = latest_versions(spark.read.parquet(f"{sf001}/incidents.parquet"))
    assert _rows(got) == _rows(expected)


def test_change_stream_survives_restart_and_replay(spark, sf001):
    paths = _split_files(sf001)
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for count in (1, 3, PARTS):
        _feed(paths, count, inbox)
        stream = incident_stream(spark, inbox, max_files_per_trigger=1)
        run_to_end(start_change_stream(stream, f"{base}/state", f"{base}/ck"))
    changes = read_changes(spark, f"{base}/state")
    current = latest_versions(spark.read.parquet(f"{sf001}/incidents.parquet"))
    by_type = {r.primary_type: r.n for r in live_category_counts(changes).collect()}
    expected = {r.primary_type: r["count"] for r in current.groupBy("primary_type").count().collect()}
    assert by_type == expected
    rates = {r.district: (r.n, r.arrests) for r in live_district_rates(changes).collect()}
    exp_rates = {
        r.district: (r.n, r.arrests)
        for r in current.groupBy("district").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("arrest")).alias("arrests")
        ).collect()
    }
    assert rates == exp_rates


def test_upsert_is_idempotent_and_ignores_older_versions(spark, odd):
    raw = spark.read.parquet(f"{odd}/incidents.parquet")
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/current"
    upsert_versions(spark, raw, table)
    first = _rows(read_current(spark, table, INCIDENT_COLUMNS))
    upsert_versions(spark, raw, table)
    oldest = raw.groupBy("incident_id").agg(F.min("updated_on").alias("updated_on"))
    upsert_versions(spark, raw.join(oldest, ["incident_id", "updated_on"]), table)
    assert _rows(read_current(spark, table, INCIDENT_COLUMNS)) == first
    assert first == _rows(latest_versions(raw))


def test_old_files_arrive_and_neighbours_do_not(spark, sf0001):
    """A file dated long ago still counts after a restart; a copy beside the table never does."""
    from blotter.plans import streams

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base, table = f"{root}/state", f"{root}/incidents.parquet"
    raw = spark.read.parquet(f"{sf0001}/incidents.parquet")
    raw.where("incident_id % 2 = 0").coalesce(1).write.parquet(table)
    raw.limit(5).selectExpr("-incident_id as incident_id", "* except (incident_id)").write.parquet(f"{table}_backup")
    for rest in (False, True):
        if rest:
            raw.where("incident_id % 2 = 1").coalesce(1).write.mode("append").parquet(table)
            newest = max((p for p in os.scandir(table) if p.name.startswith("part-")), key=lambda p: p.stat().st_mtime)
            os.utime(newest.path, (1_000_000_000, 1_000_000_000))
        run_to_end(start_current_table_stream(streams._arrivals(spark, root), f"{base}/table", f"{base}/ck"))
    expected = latest_versions(raw)
    got = read_current(spark, f"{base}/table", INCIDENT_COLUMNS)
    assert got.count() == expected.count() and got.where("incident_id < 0").count() == 0


def test_empty_and_cut_off_tables(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/incidents.parquet")
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/current"
    upsert_versions(spark, raw.limit(0), table)
    assert read_current(spark, table, INCIDENT_COLUMNS).count() == 0
    os.makedirs(f"{table}/_temporary/0")
    upsert_versions(spark, raw, table)
    assert read_current(spark, table, INCIDENT_COLUMNS).count() == latest_versions(raw).count()


def test_flags_come_once_in_any_order_and_after_restarts(spark, sf001):
    beats = spark.read.parquet(f"{sf001}/beats.parquet")
    raw = spark.read.parquet(f"{sf001}/incidents.parquet")
    expected = _rows(district_flags(raw.distinct(), beats))
    paths = _split_files(sf001)
    for order in (paths, paths[::-1]):
        inbox, base = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
        for count in (1, 3, PARTS):
            _feed(order, count, inbox)
            if count == PARTS:  # the first file arrives once more, under another name
                os.link(order[0], os.path.join(inbox, "copy.parquet"))
            stream = incident_stream(spark, inbox, max_files_per_trigger=1)
            run_to_end(start_flag_stream(stream, beats, f"{base}/flags", f"{base}/ck"))
        assert _rows(read_flags(spark, f"{base}/flags")) == expected
    latest = latest_versions(raw).select("incident_id", "updated_on")
    now = read_flags(spark, f"{base}/flags").join(latest, ["incident_id", "updated_on"])
    columns = ["incident_id", "beat", "district", "beat_district"]
    assert _rows(now.select(columns)) == _rows(district_beat_mismatch(spark, sf001).select(columns))
