"""Flag arriving incident versions whose district is not that of their beat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.lookups import bounded_broadcast

FLAG_SCHEMA = "incident_id bigint, updated_on timestamp_ntz, beat int, district int, beat_district int"


def district_flags(versions: DataFrame, beats: DataFrame) -> DataFrame:
    """Versions, streamed or not, whose recorded district differs from that of their beat."""
    lookup = bounded_broadcast(beats.select("beat", F.col("district").alias("beat_district")))
    return versions.join(lookup, "beat").where(F.col("district") != F.col("beat_district")).select(
        "incident_id", "updated_on", "beat", "district", "beat_district")


def start_flag_stream(
    stream: DataFrame, beats: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write each flag once to ``output``, as the rows of ``stream`` arrive.

    Copies of a version give one flag, however far apart they come.  The stream
    remembers the flags it gave, not the rows it saw, so its state stays small.
    The file sink and the checkpoint make a batch that is replayed after a stop
    count once.
    """
    flags = district_flags(stream, beats).dropDuplicates(["incident_id", "updated_on"])
    writer = flags.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


def read_flags(spark: SparkSession, output: str) -> DataFrame:
    """All flags written so far."""
    return spark.read.schema(FLAG_SCHEMA).parquet(output)
