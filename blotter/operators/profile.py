"""Table profiles: schema listing and NULL / blank counts per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import safe_ratio

# Empty or only white space, including no-break and other Unicode spaces.
_BLANK = r"(?U)^\s*$"


def describe_schema(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per column: position (from 1), column_name, data_type (Spark SQL name)."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString())
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def missing_value_profile(df: DataFrame) -> DataFrame:
    """NULL count, NULL share and blank count of every column, in table order.

    All counts come from one aggregate over the table (one pass, partial
    aggregation), then a JVM-side ``stack`` turns the single row into one
    row per column.  ``blanks`` is NULL for non-string columns.
    """
    measures = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        measures.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, T.StringType):
            measures.append(F.count_if(F.col(f.name).rlike(_BLANK)).alias(f"_b{i}"))
        else:
            measures.append(F.lit(None).cast("bigint").alias(f"_b{i}"))
    totals = df.agg(*measures)
    pairs = ", ".join(
        f"{i}, '{f.name}', _n{i}, _b{i}" for i, f in enumerate(df.schema.fields)
    )
    stacked = totals.selectExpr(
        "_rows", f"stack({len(df.schema.fields)}, {pairs}) AS (_pos, column_name, nulls, blanks)"
    )
    return stacked.orderBy("_pos").select(
        "column_name",
        F.col("nulls").cast("bigint").alias("nulls"),
        safe_ratio("nulls", "_rows").alias("null_share"),
        F.col("blanks").cast("bigint").alias("blanks"),
    )


def preview(df: DataFrame, order: Sequence[str], rows: int = 3) -> DataFrame:
    """The first ``rows`` rows by ``order``, whole; each task keeps only that many."""
    return df.orderBy(*order).limit(rows)
