"""Live counts that follow revisions of incidents.

Each micro-batch writes the counted fields of its versions to a folder of its
own.  Live counts read the newest version of every incident, so an incident
counts once, wherever its last revision put it.  A micro-batch replayed after a
failure overwrites its own folder, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blotter.functions import safe_ratio
from blotter.operators.versions import latest_versions
from blotter.sources.schemas import INCIDENTS_SCHEMA

TRACKED = ["primary_type", "district", "arrest"]
KEY = "incident_id"
ORDER = "updated_on"


def write_versions(batch: DataFrame, batch_id: int, output: str) -> None:
    """Write the newest versions within one micro-batch to its own folder."""
    versions = latest_versions(batch.select(KEY, ORDER, *TRACKED), key=KEY, order=ORDER)
    versions.write.mode("overwrite").parquet(f"{output}/versions/batch_id={batch_id}")


def start_change_stream(
    stream: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Track revisions of ``stream`` in the folder ``output``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_versions(batch, batch_id, output)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_changes(spark: SparkSession, output: str) -> DataFrame:
    """The newest version of every incident seen so far, each with ``sign`` 1."""
    schema = StructType([INCIDENTS_SCHEMA[c] for c in (KEY, ORDER, *TRACKED)])
    versions = spark.read.schema(schema).parquet(f"{output}/versions")
    return latest_versions(versions.select(*schema.names), key=KEY, order=ORDER).withColumn("sign", F.lit(1))


def live_category_counts(changes: DataFrame) -> DataFrame:
    """Current incidents per category from the change rows."""
    counts = changes.groupBy("primary_type").agg(F.sum("sign").cast("bigint").alias("n"))
    return counts.where(F.col("n") > 0)


def live_district_rates(changes: DataFrame) -> DataFrame:
    """n, arrests and arrest rate per recorded district from the change rows."""
    signed_label = F.col("sign") * F.col("arrest").cast("int")
    known = F.when(F.col("arrest").isNotNull(), F.col("sign")).otherwise(0)
    per_district = changes.groupBy("district").agg(
        F.sum("sign").cast("bigint").alias("n"),
        F.sum(F.when(F.col("arrest"), F.col("sign")).otherwise(0)).cast("bigint").alias("arrests"),
        F.sum(signed_label).alias("_labels"),
        F.sum(known).alias("_known"),
    )
    return per_district.where(F.col("n") > 0).select(
        "district", "n", "arrests",
        safe_ratio(F.col("_labels"), F.when(F.col("_known") > 0, F.col("_known"))).alias("rate"),
    )
