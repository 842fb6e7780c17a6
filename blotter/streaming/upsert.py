"""Streaming upsert of incident versions into the current-incidents table.

Each micro-batch adds its own files to the table, and reading merges them
(newer version wins, see ``read_current``).  The stream's checkpoint records which files have been
processed, so a restart resumes where it stopped; a micro-batch replayed
after a failure adds the same rows again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.current_table import upsert_versions


def start_current_table_stream(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start upserting ``stream`` into the table at ``table``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_versions(batch.sparkSession, batch, table)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
