"""Joins of facts to small lookup tables (offense codes, police beats)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast only when it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger lookup is
    returned unmarked, so the join falls back to a shuffle join, where
    adaptive execution can still split skewed keys.
    """
    rows = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if rows <= max_rows else lookup


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on column ``on`` (exact match).

    A broadcast join never shuffles the facts, so a hot key on the fact side
    (one beat or code holding a large share of rows) costs nothing extra.
    """
    return facts.join(bounded_broadcast(lookup, max_rows), on=on, how=how)
