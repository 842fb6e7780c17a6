"""Ingest jobs: merge the versioned export, clean it, parse raw CSV, profile.

Jobs that the pipeline runs for their output table (the current-incidents
merge, the cleaned table, the parsed export) take an output folder; the
``(spark, root)`` forms write under the session's checkpoint folder and
return the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from blotter.functions import occurrence_time
from blotter.operators.current_table import read_current, upsert_versions
from blotter.operators.prepare import CLEAN_COLUMNS, clean_incidents as clean_rows
from blotter.operators.prepare import missing_fields, prepare_incidents as prepare_rows
from blotter.operators.profile import describe_schema, missing_value_profile as profile_rows, preview
from blotter.operators.versions import distinct_versions, preferred_versions, version_history
from blotter.plans.analytics import arrest_rate_by_category
from blotter.plans.common import current_incidents
from blotter.session import scratch_path
from blotter.sources.csv import read_csv, write_csv
from blotter.sources.export_lines import bad_lines, classify_export_lines, good_lines
from blotter.sources.schemas import EXPORT_LINES_SCHEMA, INCIDENT_COLUMNS, INCIDENTS_SCHEMA
from blotter.sources.tables import read_export_lines, read_incidents, table_path


def merge_current_incidents(spark: SparkSession, root: str, table: str, new: bool = False) -> DataFrame:
    """Upsert the raw export of ``root`` into the current-incidents table at ``table``.

    Rerunning on the same input, or on input with only older versions,
    leaves the table unchanged.  A ``new`` table, which must not exist yet and
    has no other writer, is not merged a second time on reading.
    """
    upsert_versions(spark, read_incidents(spark, root), table, new=new)
    return read_current(spark, table, INCIDENT_COLUMNS, merged=new)


def latest_incident_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current-incidents table: the latest version of every incident."""
    return merge_current_incidents(spark, root, scratch_path(spark, "current_incidents"), new=True)


def distinct_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The raw export without exact repeated rows; every distinct version stays."""
    return distinct_versions(read_incidents(spark, root))


def prepare_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row with hour, label and domestic_str added."""
    return prepare_rows(read_incidents(spark, root))


def run_clean_job(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Batch ingest: current incidents usable for modelling, written to ``output``."""
    columns = ["district", "primary_type", "location_description", "year", "date_text", "arrest", "domestic"]
    clean = clean_rows(current_incidents(spark, root, columns))
    clean.write.parquet(output)
    return spark.read.parquet(output).select(*CLEAN_COLUMNS)


def clean_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned current incidents, as the ingest job writes them."""
    return run_clean_job(spark, root, scratch_path(spark, "clean_incidents"))


def incomplete_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Current incidents the ingest job drops, naming the missing required fields."""
    current = current_incidents(spark, root, ["district", "primary_type", "date_text", "arrest", "domestic"])
    return missing_fields(prepare_rows(current))


def schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Position, name and type of each stored column of the incident table."""
    stored = spark.read.parquet(table_path(root, "incidents")).schema
    return describe_schema(spark, stored)


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL and blank counts for every column of the raw export."""
    return profile_rows(read_incidents(spark, root))


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Current incidents written as CSV with a header and read back with the schema."""
    folder = scratch_path(spark, "csv_round_trip")
    write_csv(latest_incident_versions(spark, root), folder)
    return read_csv(spark, folder, INCIDENTS_SCHEMA)


def run_export_parse_job(spark: SparkSession, lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Parse export lines once into ``output``, in a folder for each status; return good and bad lines."""
    classify_export_lines(lines).write.partitionBy("status").parquet(output)
    schema = StructType([*EXPORT_LINES_SCHEMA, StructField("reason", StringType()), *INCIDENTS_SCHEMA, StructField("status", StringType())])
    classified = spark.read.schema(schema).parquet(output)
    return good_lines(classified), bad_lines(classified)


def parse_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed incident rows of the good export lines, with file and line number."""
    rows, _ = run_export_parse_job(spark, read_export_lines(spark, root), scratch_path(spark, "export_parse"))
    return rows


def export_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined export lines with the reason they failed, as the parse job writes them."""
    _, quarantine = run_export_parse_job(
        spark, read_export_lines(spark, root), scratch_path(spark, "export_parse")
    )
    return quarantine


def run_portal_load(spark: SparkSession, lines: DataFrame, known: DataFrame, output: str) -> DataFrame:
    """Merge raw export lines with the rows of ``known`` into a table of current incidents.

    ``lines`` come from ``read_export_files`` or an ``export_lines`` table, and
    ``known`` is a table of versions or the result of an earlier load.  Of each
    incident the newest version stays; on a tie a row of ``known`` that came from
    no file wins, then the first line of the first file.  So loading files again,
    or in another order, changes nothing.  Every row keeps its ``file_name`` and
    ``line_no``.

    Writes ``parsed_lines.parquet`` (with the bad lines and their reasons),
    ``current_incidents.parquet`` and ``arrest_rate_by_category.parquet`` to
    ``output``.  Jobs given that folder read the merged table as it is.
    """
    good, _ = run_export_parse_job(spark, lines, table_path(output, "parsed_lines"))
    merged = preferred_versions(known.unionByName(good, allowMissingColumns=True), ties=["file_name", "line_no"])
    merged.write.parquet(table_path(output, "current_incidents"))
    arrest_rate_by_category(spark, output).write.parquet(table_path(output, "arrest_rate_by_category"))
    return spark.read.schema(merged.schema).parquet(table_path(output, "current_incidents"))


def load_portal_export(spark: SparkSession, root: str) -> DataFrame:
    """Current incidents after loading the raw export lines of ``root`` on top of its incidents."""
    loaded = run_portal_load(spark, read_export_lines(spark, root), read_incidents(spark, root), scratch_path(spark, "portal_load"))
    return loaded.select(*INCIDENT_COLUMNS)


def run_history_job(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Write every version of every incident, with its period of validity and changes, to ``output``."""
    history = version_history(read_incidents(spark, root))
    history.write.parquet(output)
    return spark.read.schema(history.schema).parquet(output)


def incident_history(spark: SparkSession, root: str) -> DataFrame:
    """History of all incidents, from which any past state can be read."""
    return run_history_job(spark, root, scratch_path(spark, "incident_history"))


def preview_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The first three prepared rows in full."""
    return preview(prepare_incidents(spark, root), ["incident_id", "updated_on"])


def unparsed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Current incidents whose occurrence text is missing or does not parse."""
    current = current_incidents(spark, root, ["date_text"])
    return current.where(occurrence_time("date_text").isNull()).select("incident_id", "date_text")
