"""Approximate summaries stay within their stated error bounds."""

import pandas as pd
import pytest

from blotter.plans import approximate as A
from blotter.plans.common import current_incidents
from blotter.functions import delay_days, occurrence_time
from tests.helpers import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_blocks(spark, scale):
    root = data_root(scale)
    got = {r.district: (r.n, r.blocks) for r in A.approx_distinct_blocks_by_district(spark, root).collect()}
    cur = current_incidents(spark, root, ["district", "block"]).toPandas()
    for district, grp in cur.groupby("district", dropna=False):
        key = None if pd.isna(district) else int(district)
        n, blocks = got[key]
        assert n == len(grp)
        assert abs(blocks - grp["block"].nunique()) <= 0.05 * grp["block"].nunique()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delay_quantiles(spark, scale):
    root = data_root(scale)
    cur = current_incidents(spark, root, ["date_text", "updated_on"])
    timed = cur.withColumn("t", occurrence_time("date_text")).where("t is not null")
    delays = timed.selectExpr("year(t) AS y", "updated_on", "t").withColumn("d", delay_days("t", "updated_on")).toPandas()
    got = {r.occurrence_year: r for r in A.approx_reporting_delay_quantiles(spark, root).collect()}
    for year, grp in delays.groupby("y"):
        values = sorted(grp["d"])
        row = got[year]
        assert row.n == len(values)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - q * len(values)) for r in ranks) <= 0.01 * len(values) + 1


def test_top_locations(spark, sf001):
    got = {r.location_description: r.n for r in A.approx_top_locations(spark, sf001).collect()}
    cur = current_incidents(spark, sf001, ["location_description"]).toPandas().dropna()
    exact = cur["location_description"].value_counts()
    total = len(cur)
    tenth = sorted(exact.values, reverse=True)[9]
    assert len(got) <= 10
    for loc, n in got.items():
        assert abs(n - exact[loc]) <= 0.005 * total
    for loc, n in exact.items():
        if n > tenth + 0.01 * total:
            assert loc in got
