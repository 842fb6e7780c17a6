"""Declared schemas of the incident tables.

Reading with a declared schema skips inference (an extra pass over the data
for CSV) and pins the column types that every job relies on.
"""

from pyspark.sql import types as T

INCIDENTS_DDL = (
    "incident_id bigint, case_number string, date_text string, block string, "
    "iucr string, primary_type string, description string, "
    "location_description string, arrest boolean, domestic boolean, beat int, "
    "district int, ward int, community_area int, fbi_code string, "
    "x_coordinate double, y_coordinate double, year int, "
    "updated_on timestamp_ntz, latitude double, longitude double, location string"
)
EXPORT_LINES_DDL = "file_name string, line_no bigint, line string"
IUCR_CODES_DDL = (
    "iucr string, primary_type string, description string, index_code string, "
    "fbi_code string, active boolean"
)
BEATS_DDL = (
    "beat int, district int, sector int, community_area int, ward int, "
    "centroid_x double, centroid_y double, area_sq_km double, active boolean"
)
MODEL_SCORES_DDL = (
    "run_id string, model string, incident_id bigint, label int, raw_score double, "
    "probability double, prediction double, scored_at timestamp_ntz"
)
TRAINING_ROWS_DDL = (
    "run_id string, incident_id bigint, primary_type string, domestic_str string, "
    "label int, trained_at timestamp_ntz"
)

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def schema_from_ddl(ddl: str) -> T.StructType:
    """Build a nullable StructType from a flat 'name type, ...' list."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


INCIDENTS_SCHEMA = schema_from_ddl(INCIDENTS_DDL)
EXPORT_LINES_SCHEMA = schema_from_ddl(EXPORT_LINES_DDL)
IUCR_CODES_SCHEMA = schema_from_ddl(IUCR_CODES_DDL)
BEATS_SCHEMA = schema_from_ddl(BEATS_DDL)
MODEL_SCORES_SCHEMA = schema_from_ddl(MODEL_SCORES_DDL)
TRAINING_ROWS_SCHEMA = schema_from_ddl(TRAINING_ROWS_DDL)

INCIDENT_COLUMNS = [f.name for f in INCIDENTS_SCHEMA.fields]

# Header of the raw CSV export, one name per incidents column, in order.
EXPORT_HEADER = [
    "ID", "Case Number", "Date", "Block", "IUCR", "Primary Type", "Description",
    "Location Description", "Arrest", "Domestic", "Beat", "District", "Ward",
    "Community Area", "FBI Code", "X Coordinate", "Y Coordinate", "Year",
    "Updated On", "Latitude", "Longitude", "Location",
]

SCHEMAS = {
    "incidents": INCIDENTS_SCHEMA,
    "current_incidents": INCIDENTS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "iucr_codes": IUCR_CODES_SCHEMA,
    "beats": BEATS_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "training_rows": TRAINING_ROWS_SCHEMA,
}
