"""Operators over a versioned export: latest versions, exact copies, revisions.

The raw export holds one row per exported version of an incident.  A hot
incident (or a block of exact copies) may hold a large share of all rows, so
every operator here reduces per key with aggregates that Spark splits into a
map-side partial step and a final step: a hot key is collapsed inside each
map task before anything is shuffled, and no group is ever gathered whole
into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(
    df: DataFrame,
    key: str = "incident_id",
    order: str = "updated_on",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Values are copied unchanged; a newer version wins even when it has more
    NULLs.  Rows that tie on ``(key, order)`` must be identical copies, which
    makes the result unique.  ``columns`` limits the carried columns (the key
    and order column are always kept), so the Parquet scan reads only those.
    The output keeps the input's column order.
    """
    wanted = list(df.columns) if columns is None else list(columns)
    for required in (order, key):
        if required not in wanted:
            wanted.insert(0, required)
    carried = [c for c in df.columns if c in wanted and c != key]
    packed = F.struct(*[F.col(c) for c in carried])
    latest = df.groupBy(key).agg(F.max_by(packed, F.col(order)).alias("_latest"))
    picked = [
        F.col(key) if c == key else F.col("_latest").getField(c).alias(c)
        for c in df.columns
        if c == key or c in carried
    ]
    return latest.select(*picked)


def preferred_versions(
    df: DataFrame, ties: Sequence[str], key: str = "incident_id", order: str = "updated_on"
) -> DataFrame:
    """One row per ``key``: of those with the greatest timestamp ``order``, the first by ``ties``.

    NULL comes first among ``ties`` and text goes by code points.  This merges
    sources whose versions of one moment may differ, in one aggregate.
    """
    age = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") - F.col(order)
    first = F.min_by(F.struct(*df.columns), F.struct(age, *ties)).alias("_first")
    return df.groupBy(key).agg(first).select("_first.*")


def version_history(df: DataFrame, key: str = "incident_id", order: str = "updated_on") -> DataFrame:
    """Every distinct version with its number, its period of validity and what it changed.

    Adds ``version`` (from 1), ``valid_to`` (``order`` of the next version, NULL
    for the latest), ``is_current`` and ``changed``, the columns whose value
    differs from the version before.  Copies collapse before the shuffle by
    ``key``, so a task gets the distinct versions of a key, not its rows.
    """
    by_age = Window.partitionBy(key).orderBy(order)
    compared = [c for c in df.columns if c not in (key, order)]
    numbered = df.distinct().select(
        "*",
        F.row_number().over(by_age).alias("version"),
        F.lead(order).over(by_age).alias("valid_to"),
        F.lag(F.struct(*compared)).over(by_age).alias("_before"),
    )
    differing = [F.when(~F.col(c).eqNullSafe(F.col("_before").getField(c)), F.lit(c)) for c in compared]
    changed = F.when(F.col("version") > 1, F.array_compact(F.array(*differing))).otherwise(F.array().cast("array<string>"))
    return numbered.select(*df.columns, "version", "valid_to", F.col("valid_to").isNull().alias("is_current"), changed.alias("changed"))


def distinct_versions(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows, keeping every distinct version.

    NULL equals NULL for this purpose, and text compares exactly.  Spark
    plans this as a hash aggregate on all columns with a map-side partial
    step, so a block of copies shrinks to one row per map task before the
    shuffle.
    """
    return df.distinct()


def flag_revisions(
    df: DataFrame,
    key: str = "incident_id",
    order: str = "updated_on",
    flag: str = "arrest",
) -> DataFrame:
    """Keys whose ``flag`` differs between their first and latest version.

    Exact repeats count as one version.  The first step groups by
    ``(key, order)``, which spreads a hot key over many tasks; the second
    groups by ``key`` with a partial aggregate.  NULL is a value of its own
    (NULL versus false differs).
    """
    versions = df.groupBy(key, order).agg(F.first(flag).alias(flag))
    packed = F.struct(F.col(order), F.col(flag))
    per_key = versions.groupBy(key).agg(
        F.min(packed).alias("_first"),
        F.max(packed).alias("_last"),
        F.count(F.lit(1)).alias("versions"),
    )
    first_flag = F.col("_first").getField(flag)
    last_flag = F.col("_last").getField(flag)
    return per_key.where(
        (F.col("versions") >= 2) & ~first_flag.eqNullSafe(last_flag)
    ).select(
        F.col(key),
        first_flag.alias(f"first_{flag}"),
        last_flag.alias(f"last_{flag}"),
        F.col("_first").getField(order).alias(f"first_{order}"),
        F.col("_last").getField(order).alias(f"last_{order}"),
        F.col("versions"),
    )


def restated_counts(
    df: DataFrame, groups: Sequence[str], published_at: str, key: str = "incident_id", order: str = "updated_on"
) -> DataFrame:
    """Counts per group as published at a past time and as known now, with what moved them.

    A key counts in the group of its latest version, and counted in that of its
    latest version up to ``published_at``.  The difference is made up of keys
    ``added`` since, ``moved_in`` from other groups and ``moved_out`` to them.

    Keys that moved alike are summed up before they are dealt to groups, so the
    last shuffle holds one row for each pair of groups.
    """
    group = F.struct(*groups)
    published = F.when(F.col(order) <= F.lit(published_at).cast("timestamp_ntz"), F.col(order))
    keys = df.groupBy(key).agg(F.max_by(group, published).alias("_old"), F.max_by(group, order).alias("_new"))
    moves = keys.groupBy("_old", "_new").agg(F.count(F.lit(1)).alias("_keys"))
    old, new = F.col("_old"), F.col("_new")
    moved = old.isNotNull() & ~old.eqNullSafe(new)

    def entry(at: Column, **counted: Column) -> Column:
        return F.struct(at.alias("at"), *(F.when(c, F.col("_keys")).otherwise(0).alias(name) for name, c in counted.items()))

    no, yes = F.lit(False), F.lit(True)
    now = entry(new, published_n=no, n=yes, added=old.isNull(), moved_in=moved, moved_out=no)
    then = entry(old, published_n=old.isNotNull(), n=no, added=no, moved_in=no, moved_out=moved)
    dealt = moves.select(F.explode(F.array(now, then)).alias("_entry")).select("_entry.*").where("at is not null")
    measures = ("published_n", "n", "added", "moved_in", "moved_out")
    return dealt.groupBy("at").agg(*(F.sum(c).alias(c) for c in measures)).select("at.*", *measures)
