"""Parser of the raw CSV export, one text line at a time.

Export files are dirty: repeated headers, carriage returns, short and long
lines, junk.  Each line is tokenized by a regular expression run inside the
JVM (no Python per row): a field that starts with a double quote runs to its
closing quote, with a doubled quote standing for one quote; any other field
runs to the next comma.  A line is good when it has exactly 22 fields and
every typed field holds a valid value; empty fields are NULL and nothing is
trimmed.  Bad lines are kept, with a reason, for quarantine.  Every step is
per row, so the parser runs without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import occurrence_time
from blotter.operators.lookups import bounded_broadcast
from blotter.sources.schemas import EXPORT_HEADER, INCIDENT_COLUMNS

HEADER_LINE = ",".join(EXPORT_HEADER)

# One field after its leading comma: a quoted field (possessive, so long
# fields need no backtracking stack) or a run of non-comma characters.
_FIELD = r'\G,("(?:[^"]++|"")*+(?:"|$)|[^,]*+)'
_INTEGER = r"^-?[0-9]+\z"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_INT_COLUMNS = {"beat", "district", "ward", "community_area", "year"}
_DOUBLE_COLUMNS = {"x_coordinate", "y_coordinate", "latitude", "longitude"}
_BOOL_COLUMNS = {"arrest", "domestic"}


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw export files as (file_name, line_no, line), line numbers from 1.

    A large file is read in blocks by many tasks.  Rows count up within a block,
    and the line counts of the blocks before it give the number of its first
    line.  Lines end at a newline only; a carriage return stays in the line.
    """
    rows = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    blocks = rows.groupBy("file_path", "block").agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        "file_path", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first_row") + 1).alias("shift"))
    return rows.join(bounded_broadcast(starts), ["file_path", "block"]).select(
        F.element_at(F.split("file_path", "/"), -1).alias("file_name"),
        (F.col("row") + F.col("shift")).alias("line_no"),
        "line",
    )


def _field_value(tokens: Column, i: int) -> Column:
    raw = F.try_element_at(tokens, F.lit(i + 1))
    body = F.when(
        raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2),
        raw.substr(F.lit(2), F.length(raw) - 2),
    ).when(raw.startswith('"'), raw.substr(F.lit(2), F.length(raw)))
    unquoted = F.when(raw.startswith('"'), F.replace(body, F.lit('""'), F.lit('"'))).otherwise(raw)
    return F.when(unquoted != "", unquoted)


def _typed(name: str, text: Column) -> tuple[Column, Column]:
    """Typed value of one field and whether the text is valid for its type."""
    if name == "incident_id":
        value = text.try_cast("bigint")
        ok = text.rlike(_INTEGER) & value.isNotNull()
        return value, F.coalesce(ok, F.lit(False))
    if name in _INT_COLUMNS:
        value = text.try_cast("int")
        ok = text.isNull() | (text.rlike(_INTEGER) & value.isNotNull())
        return value, ok
    if name in _DOUBLE_COLUMNS:
        value = text.try_cast("double")
        ok = text.isNull() | (text.rlike(_NUMBER) & value.isNotNull())
        return value, ok
    if name in _BOOL_COLUMNS:
        value = F.when(text == "true", True).when(text == "false", False)
        ok = text.isNull() | text.isin("true", "false")
        return value, ok
    if name == "updated_on":
        value = occurrence_time(text)
        return value, value.isNotNull()
    return text, F.lit(True)


def classify_export_lines(lines: DataFrame) -> DataFrame:
    """Every export line with a ``status`` of skipped, good or bad.

    Good lines carry the typed incident columns; bad lines carry a
    ``reason``: 'field_count' when the line does not split into exactly 22
    fields, else 'bad_value'.  Skipped lines are empty or equal to the header
    once one trailing carriage return is removed.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    staged = lines.withColumn("_text", text).withColumn(
        "_tokens", F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(_FIELD), 1)
    )
    # The matches are contiguous from the line start, so the tokens rejoined
    # by commas give back the whole line exactly when they cover all of it.
    covered = F.array_join("_tokens", ",") == F.col("_text")
    count_ok = covered & (F.size("_tokens") == len(INCIDENT_COLUMNS))
    fields = staged.select(
        "file_name",
        "line_no",
        "line",
        "_text",
        count_ok.alias("_count_ok"),
        *[_field_value(F.col("_tokens"), i).alias(f"_f{i}") for i in range(len(INCIDENT_COLUMNS))],
    )
    values, checks = [], []
    for i, name in enumerate(INCIDENT_COLUMNS):
        value, ok = _typed(name, F.col(f"_f{i}"))
        values.append(F.when(F.col("_count_ok"), value).alias(name))
        checks.append(ok)
    all_ok = F.lit(True)
    for ok in checks:
        all_ok = all_ok & ok
    # The combined check is one column, so the status, the reason and any
    # filter on them share it instead of each repeating the 22 field checks.
    typed = fields.select(
        "file_name", "line_no", "line", "_text", "_count_ok",
        F.coalesce(all_ok, F.lit(False)).alias("_all_ok"), *values,
    )
    skipped = (F.col("_text") == "") | (F.col("_text") == HEADER_LINE)
    status = (
        F.when(skipped, "skipped")
        .when(~F.col("_count_ok"), "bad")
        .when(F.col("_all_ok"), "good")
        .otherwise("bad")
    )
    reason = (
        F.when(skipped, None)
        .when(~F.col("_count_ok"), "field_count")
        .when(~F.col("_all_ok"), "bad_value")
    )
    return typed.select(
        "file_name", "line_no", "line", status.alias("status"), reason.alias("reason"),
        *INCIDENT_COLUMNS,
    )


def good_lines(classified: DataFrame) -> DataFrame:
    """Typed incident rows of the good lines, with file_name and line_no."""
    return classified.where(F.col("status") == "good").select(*INCIDENT_COLUMNS, "file_name", "line_no")


def bad_lines(classified: DataFrame) -> DataFrame:
    """Quarantine: the stored text of every bad line and why it failed."""
    return classified.where(F.col("status") == "bad").select(
        "file_name", "line_no", "line", "reason"
    )
