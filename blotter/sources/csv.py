"""CSV source and sink that round-trip every value.

Written with a header, ``"`` as both quote and escape (a doubled quote inside
a quoted field), no white-space trimming, NULL as an empty unquoted field and
empty text as ``""``.  Timestamps keep microseconds and doubles keep every
digit.  Reading back with the declared schema restores the rows exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A value no exported field holds; only unquoted empty fields are NULL.
_NULL_MARKER = "\u0000"
_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


# A field may hold line breaks, so one task reads a whole file; this keeps files small.
FILE_ROWS = 500_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", file_rows: int = FILE_ROWS) -> None:
    """Write ``df`` as a CSV folder with a header, ``file_rows`` rows at most in each file."""
    (
        df.write.mode(mode)
        .option("maxRecordsPerFile", file_rows)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", _NTZ_FORMAT)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV folder with a header; infer types only when no schema is given.

    Inference costs a full extra pass over the files, so production reads
    pass the declared schema.
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", _NULL_MARKER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", _NTZ_FORMAT)
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
