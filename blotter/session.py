"""Session-level helpers: the shared scratch folder for written tables.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; on a cluster that folder is shared
storage that survives the loss of any executor.  Only a local session without
such a setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local runs when missing."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "checkpoints and written tables"
        )
    folder = tempfile.mkdtemp(prefix="blotter-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}/{uuid.uuid4().hex}"
