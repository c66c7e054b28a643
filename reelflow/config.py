"""Session settings and the shared working folder.

Jobs that cut lineage or write intermediate data use the folder named by the
cluster in ``spark.checkpoint.dir``.  Only a local session without that setting
gets a private folder of its own, so tests and laptops work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings a production session for these jobs should carry; the library only
# recommends them.  The one setting it changes itself, while it stores a table, is put back.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    # Remove checkpoint files once their DataFrames are gone (long-running streams
    # checkpoint a small table every batch).
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def _context(spark: SparkSession):
    """The SparkContext, or None for a session without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned outputs.

    Reads ``spark.checkpoint.dir`` from the session.  A local session without it
    gets a fresh private folder, registered as its checkpoint folder; a cluster
    session without it is an error, because a machine-local folder would not be
    visible to the other executors.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    context = _context(spark)
    current = context.getCheckpointDir() if context else None
    if current:
        return current.rstrip("/")
    if context is None or not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder shared by all "
            "executors (HDFS, S3, ...) before running this job"
        )
    folder = tempfile.mkdtemp(prefix="reelflow-")
    context.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    return folder


def fresh_output_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the working folder for one output."""
    return f"{work_dir(spark)}/reelflow-out/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: register the shared folder."""
    context = _context(spark)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(f"{work_dir(spark)}/reelflow-checkpoints")
