"""What a versioned table told, at any past moment, about recent events at a place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.ordered import preceding_sums


def known_events(
    moments: DataFrame,
    versions: DataFrame,
    days: int,
    key: str = "incident_id",
    order: str = "updated_on",
    place: str = "block",
    at: str = "occurred_at",
    flag: str = "arrest",
) -> DataFrame:
    """Add ``known_events`` and ``known_flagged`` to ``moments`` (with ``place`` and ``at``).

    They count the events at the same place in the ``days`` days before ``at``,
    and those of them with a true ``flag``, by the version of each event that was
    the newest at that moment.  Rows written later never change them.  A moment
    without a place has no known events.

    Each version counts from one moment to another: it must have been written and
    not yet replaced, and its event must lie behind, by ``days`` at most.  So it
    adds one where that period starts and takes one away where it ends, and a
    running total over places and times gives all counts.  No moment is ever
    paired with the events before it, so busy places cost no more than others.

    The moments go through that total themselves, as rows that add nothing.  So they
    are worked out once, and no join has to bring the counts back to them.
    """

    def instant(time: Column, phase: int) -> Column:
        """A time and what comes first within it: versions, then questions, then events."""
        return F.struct(time.alias("time"), F.lit(phase).alias("phase"))

    by_age = Window.partitionBy(key).orderBy(order)
    distinct = versions.select(key, order, place, at, flag).distinct()
    periods = distinct.withColumn("_replaced", F.lead(order).over(by_age)).where(
        F.col(place).isNotNull() & F.col(at).isNotNull()
    )
    last = instant(F.col(at) + F.expr(f"INTERVAL '{int(days)}' DAY"), 2)
    replaced = instant(F.col("_replaced"), 0)
    # A struct is never NULL itself, so moments without a place form a group of their own.
    where = F.struct(F.col(place).alias("place")).alias("_where")
    periods = periods.select(
        where,
        key,
        F.coalesce(F.col(flag), F.lit(False)).cast("long").alias("flagged"),
        F.greatest(instant(F.col(order), 0), instant(F.col(at), 2)).alias("start"),
        F.when(F.col("_replaced").isNull(), last).otherwise(F.least(replaced, last)).alias("end"),
    ).where("start < end")

    def change(time: Column, events: Column, flagged: Column) -> list[Column]:
        return [time.alias("_at"), events.cast("long").alias("_events"), flagged.cast("long").alias("_flagged")]

    start = F.struct(*change(F.col("start"), F.lit(1), F.col("flagged")))
    end = F.struct(*change(F.col("end"), F.lit(-1), -F.col("flagged")))
    changes = periods.select("_where", key, F.inline(F.array(start, end)))
    others = [c for c in moments.columns if c not in (place, at)]
    asked = moments.select(where, *change(instant(F.col(at), 1), F.lit(0), F.lit(0)), *others)
    # The key lets many rows of one instant go to several tasks.  Rows that share an order
    # value are all changes or all questions, so every question sees all changes before it.
    ordered = F.struct("_at.time", "_at.phase", F.col(key).alias("key"))
    rows = changes.unionByName(asked, allowMissingColumns=True).withColumn("_at", ordered).drop(key)
    known = preceding_sums(rows, ["_where"], "_at", ["_events", "_flagged"]).where("_at.phase = 1")
    moved = {place: "_where.place", at: "_at.time", key: "_at.key"}
    return known.select(
        *(F.col(moved.get(c, c)).alias(c) for c in moments.columns),
        F.col("_events_before").alias("known_events"), F.col("_flagged_before").alias("known_flagged"))
