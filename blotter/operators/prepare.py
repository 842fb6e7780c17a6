"""Row-level preparation of incidents for analysis and modelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import flag_to_label, flag_to_string, hour_of_day

# Inputs a model row cannot do without, in the order they are reported.
REQUIRED_FOR_MODEL = ["district", "primary_type", "hour", "domestic_str", "label"]

CLEAN_COLUMNS = [
    "incident_id", "primary_type", "location_description", "district", "year",
    "hour", "domestic_str", "label",
]


def prepare_incidents(
    df: DataFrame,
    date_col: str = "date_text",
    outcome_col: str = "arrest",
    flag_col: str = "domestic",
) -> DataFrame:
    """Add ``hour``, ``label`` and ``domestic_str``; keep every row and column."""
    return df.withColumns(
        {
            "hour": hour_of_day(date_col),
            "label": flag_to_label(outcome_col),
            "domestic_str": flag_to_string(flag_col),
        }
    )


def ensure_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Derive ``name`` from ``expr`` only when the table lacks that column."""
    if name in df.columns:
        return df
    return df.withColumn(name, expr)


def drop_incomplete(df: DataFrame, cols: Sequence[str] = REQUIRED_FOR_MODEL) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def clean_incidents(current: DataFrame) -> DataFrame:
    """Current incidents usable for modelling, with derived columns.

    ``current`` holds one row per incident (its latest version); older
    versions are never used to fill gaps.
    """
    return drop_incomplete(prepare_incidents(current)).select(*CLEAN_COLUMNS)


def missing_fields(prepared: DataFrame, cols: Sequence[str] = ("district", "primary_type", "hour", "domestic", "label")) -> DataFrame:
    """Rows with a NULL in any of ``cols``, naming the NULL ones in order."""
    names = [F.when(F.col(c).isNull(), F.lit(c)) for c in cols]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return prepared.where(any_null).select(
        F.col("incident_id"), F.concat_ws(",", *names).alias("missing")
    )
