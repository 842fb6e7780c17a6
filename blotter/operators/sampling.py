"""Reproducible sampling and splitting keyed by a unique id.

``DataFrame.sample`` with a seed still depends on how rows fall into
partitions.  Hashing the key instead makes membership a pure function of the
key: the same rows are chosen under any partitioning, after any executor loss,
and on every rerun.  Different purposes give independent draws, so sampled
rows are not all routed to one split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import keyed_fraction_below


def sample_by_key(df: DataFrame, key: str, fraction: float = 0.05, seed: int = 42, purpose: str = "sample") -> DataFrame:
    """Bernoulli sample keeping about ``fraction`` of rows, chosen by hashing ``key``."""
    return df.where(keyed_fraction_below(key, purpose, seed, fraction))


def split_by_key(
    df: DataFrame,
    key: str,
    train_fraction: float = 0.8,
    seed: int = 42,
    labels: tuple[str, str] = ("train", "test"),
    name: str = "split",
) -> DataFrame:
    """Tag every row 'train' or 'test'; disjoint, exhaustive and unstratified."""
    first, second = labels
    in_first = keyed_fraction_below(key, "split", seed, train_fraction)
    return df.withColumn(name, F.when(in_first, F.lit(first)).otherwise(F.lit(second)))


def proportion_estimate(sample: DataFrame, label: str = "label") -> DataFrame:
    """sample_rows, arrests, estimate = mean label, and its binomial standard error."""
    counted = sample.agg(
        F.count(F.lit(1)).alias("sample_rows"),
        F.count_if(F.col(label) == 1).alias("arrests"),
    )
    estimate = F.try_divide(F.col("arrests").cast("double"), F.col("sample_rows").cast("double"))
    return counted.select(
        "sample_rows",
        "arrests",
        estimate.alias("estimate"),
        F.sqrt(estimate * (1.0 - estimate) / F.col("sample_rows")).alias("std_error"),
    )
