"""Exact running totals over an ordered key, without one task per group.

A window over a whole group would pull every row of the group into one task.
Here the rows are range-partitioned by (group, order) with a global sort, so
each task holds one contiguous slice of the order.  Totals per slice become
offsets through a small window over the slices, and a window inside each
slice adds the local running sum.  The sorted, slice-tagged rows are
checkpointed once, so both uses see the same slicing even if a task is
recomputed after an executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SLICE = "_slice"


def preceding_sums(
    df: DataFrame, group: Sequence[str], order: str, values: Sequence[str]
) -> DataFrame:
    """Add ``<value>_before``: the sum of ``value`` over rows of the same group with a smaller ``order``.

    ``df`` must hold one row per (group, order) value, as after an
    aggregate, so "earlier rows" and "smaller order" agree.  Where rows share
    one, their sums may also hold values of each other.
    """
    group = list(group)
    sliced = (
        df.orderBy(*[F.col(c).asc_nulls_first() for c in group], F.col(order).asc_nulls_first())
        .withColumn(_SLICE, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    slice_totals = sliced.groupBy(*group, _SLICE).agg(
        *[F.sum(v).alias(f"_slice_{v}") for v in values]
    )
    earlier_slices = (
        Window.partitionBy(*group).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = slice_totals.select(
        *group,
        _SLICE,
        *[
            F.coalesce(F.sum(f"_slice_{v}").over(earlier_slices), F.lit(0)).alias(f"_offset_{v}")
            for v in values
        ],
    )
    earlier_rows = (
        Window.partitionBy(*group, _SLICE)
        .orderBy(F.col(order).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = sliced.select(
        "*",
        *[F.coalesce(F.sum(v).over(earlier_rows), F.lit(0)).alias(f"_local_{v}") for v in values],
    )
    joined = local.join(offsets, on=[*group, _SLICE], how="inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_offset_{v}") + F.col(f"_local_{v}")).alias(f"{v}_before") for v in values],
    )
