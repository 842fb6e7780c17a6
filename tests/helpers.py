"""Comparison helpers: run SQL in DuckDB over the Parquet tables and compare."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["incidents", "export_lines", "iucr_codes", "beats", "model_scores", "training_rows"]


def data_root(scale: str) -> str:
    """Folder of the tables at ``scale`` under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str):
    """Column names and rows of ``sql`` run by DuckDB over the tables in ``root``."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "nan")
        return (3, f"{round(value, 6):.6f}")
    if isinstance(value, int):
        return (3, f"{float(value):.6f}")
    if isinstance(value, (list, tuple)):
        return (4, tuple(_norm(v) for v in value))
    if isinstance(value, dt.datetime):
        return (5, value.isoformat())
    if isinstance(value, dt.date):
        return (5, value.isoformat())
    return (6, str(value))


def normalized(rows) -> list:
    """Rows as comparable tuples, sorted, with doubles rounded to 6 places."""
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    """Column names and rows of a Spark DataFrame, vectors already as arrays."""
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def _same(a, b) -> bool:
    """Equal, but for sums of doubles that two engines added up in another order."""
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 2 and a[0] == b[0] == 3:
            return abs(float(a[1]) - float(b[1])) <= 1.5e-6
        return all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, root: str, sql: str) -> None:
    """The Spark result equals the SQL result as a bag of rows, same column names."""
    s_names, s_rows = spark_rows(spark_df)
    d_names, d_rows = duckdb_rows(root, sql)
    assert s_names == d_names, (s_names, d_names)
    left, right = normalized(s_rows), normalized(d_rows)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert _same(a, b), (a, b)
