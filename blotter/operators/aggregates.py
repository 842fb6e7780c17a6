"""Grouped counts, outcome rates and top-k selections.

All groupings are hash aggregates with a map-side partial step; top-k is a
sort plus limit, which Spark runs as a per-task top-k followed by a merge of
k rows per task (TakeOrderedAndProject), never a full global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import percent, safe_ratio


def _cols(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def outcome_measures(outcome: str = "arrest") -> list[Column]:
    """n (all rows), positives (outcome true) and rate (mean over non-NULL outcomes)."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(outcome)).alias("arrests"),
        F.avg(F.col(outcome).cast("int").cast("double")).alias("rate"),
    ]


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows, ``n``."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def count_by(df: DataFrame, keys, name: str = "n") -> DataFrame:
    """Rows per group; a NULL key forms a group of its own."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def rate_by_group(df: DataFrame, keys, outcome: str = "arrest") -> DataFrame:
    """Per group: n rows, arrests (outcome true) and rate (0-1, NULL outcomes left out)."""
    return df.groupBy(*_cols(keys)).agg(*outcome_measures(outcome))


def min_support(df: DataFrame, count_col: str = "n", n: int = 100) -> DataFrame:
    """Keep groups with at least ``n`` rows (inclusive)."""
    return df.where(F.col(count_col) >= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; callers add a key to break ties."""
    return df.orderBy(*order).limit(k)


def top_counts(df: DataFrame, key: str, k: int, name: str = "n") -> DataFrame:
    """The ``k`` most frequent values of ``key``, ties by key ascending (NULL first)."""
    counts = count_by(df, key, name)
    return top_k(counts, [F.col(name).desc(), F.col(key).asc_nulls_first()], k)


def overall_rate(df: DataFrame, outcome: str = "arrest") -> DataFrame:
    """positives, total (NULL outcomes included) and pct, in one pass."""
    return df.agg(
        F.count_if(F.col(outcome)).alias("positives"),
        F.count(F.lit(1)).alias("total"),
    ).select("positives", "total", percent("positives", "total").alias("pct"))


def top_k_per_group(
    counts: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rank rows within each group by ``order`` (1, 2, ... without gaps) and keep k.

    Meant for pre-aggregated input (one row per group and value), so each
    window partition holds the distinct values of one group, not its raw rows.
    Spark pushes the rank limit below the shuffle (a partial window group
    limit), so at most k rows per group and map task are exchanged.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = counts.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k)


def share_within(df: DataFrame, group: Sequence[str], count_col: str = "n", name: str = "share") -> DataFrame:
    """Each row's ``count_col`` as a fraction of its group's total.

    Totals come from a second small aggregate joined back on the group key,
    rather than a window that would gather each group into one task.
    """
    totals = df.groupBy(*group).agg(F.sum(count_col).alias("_total"))
    return df.join(totals, list(group)).withColumn(
        name, safe_ratio(count_col, "_total")
    ).drop("_total")
