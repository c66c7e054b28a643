"""Structured Streaming versions of the log jobs, for a log that keeps growing.

New log files (text, or Parquet tables of lines) arriving in a folder are read as a
stream.  Each job keeps its progress in a checkpoint folder and can be stopped and
restarted at any point: a restart resumes after the last committed micro-batch and
neither loses nor double-counts a line.

* :func:`start_error_code_counts` - counts per error code (stateful aggregation);
* :func:`start_log_health` - the log-health summary row (stateful aggregation);
* :func:`start_genre_watch_time` - minutes per genre against a static catalog,
  parsed once when the stream starts;
* :func:`start_warehouse_export` - appends enriched plays to the partitioned Parquet
  warehouse (rows name their batch, so one that was stopped part way is taken back);
* :func:`start_binge_counts` - binge counts per user, exact even when plays arrive
  late: each batch appends its plays to a store bucketed by user and recomputes the
  users it touched from their stored plays.

The aggregating jobs write the current result to a Parquet table after every batch;
``read_table`` reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelflow import schemas
from reelflow.config import ensure_checkpoint_dir
from reelflow.operators import binge as binge_ops
from reelflow.operators import logs as log_ops
from reelflow.operators import plays as play_ops
from reelflow.operators import viewing as viewing_ops
from reelflow.plans.jobs import log_health_from_tallies
from reelflow.sources.rewrite import append_rows

# Buckets of users in the binge play store; a batch rewrites the buckets it touches.
USER_BUCKETS = 64


def read_line_stream(spark: SparkSession, path: str, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """A stream of log lines (column ``value``) from files arriving under ``path``."""
    reader = spark.readStream.schema(schemas.LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "parquet":
        return reader.parquet(path).select("value")
    return reader.text(path)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _snapshot_writer(table: str, finish=None):
    """A foreachBatch function that replaces ``table`` with the batch's full result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        result = finish(batch) if finish else batch
        result.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(table)

    return write


def start_error_code_counts(
    lines: DataFrame, table: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep ``code, error_count`` for all lines seen so far in ``table``."""
    counts = log_ops.error_code_counts(log_ops.coded_errors(lines))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(table))
    return _start(writer, checkpoint, available_now)


def start_log_health(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    needle: str = log_ops.DEFAULT_NEEDLE,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the log-health summary row of all lines seen so far in ``table``."""
    value = F.col("value")
    valid = log_ops.is_valid_line(value)
    hit = valid & log_ops.is_error_hit(value, needle)
    totals = lines.agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(valid).alias("_valid"), F.count_if(hit).alias("_hits")
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        _snapshot_writer(table, finish=log_health_from_tallies)
    )
    return _start(writer, checkpoint, available_now)


def start_genre_watch_time(
    lines: DataFrame, catalog: DataFrame, table: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep minutes watched per genre piece in ``table``, joining arriving plays to
    a static catalog (a stream-static join: only new plays are joined)."""
    plays = play_ops.parse_plays(log_ops.info_lines(lines))
    exploded = viewing_ops.explode_genres(viewing_ops.enrich_plays(plays, _static(catalog)))
    totals = viewing_ops.genre_watch_time(exploded)
    writer = totals.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(table))
    return _start(writer, checkpoint, available_now)


def start_warehouse_export(
    lines: DataFrame, catalog: DataFrame, path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Append arriving plays, joined to the static catalog and given their year, to
    the Parquet warehouse at ``path`` partitioned by year and country.

    The rows name the stream (by its checkpoint) and the micro-batch.  Only the first batch
    after a start can be a repeated one; what an earlier attempt has written of it is
    removed first.  While the stream is stopped, other jobs may change the warehouse.
    """
    plays = play_ops.parse_plays(log_ops.info_lines(lines))
    rows = viewing_ops.with_year(viewing_ops.enrich_plays(plays, _static(catalog)))
    stream = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint)
    started = []

    def append(batch: DataFrame, batch_id: int) -> None:
        append_rows(batch, path, f"{stream}/{batch_id}", repeated=not started)
        started.append(batch_id)

    return _start(rows.writeStream.foreachBatch(append), checkpoint, available_now)


def _static(table: DataFrame) -> DataFrame:
    """Materialise a static side once (in the shared checkpoint folder), so each
    micro-batch joins the stored rows instead of re-reading and re-parsing them."""
    ensure_checkpoint_dir(table.sparkSession)
    return table.checkpoint(eager=True)


def _user_bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("user_id")), F.lit(buckets)).cast("int")


def start_binge_counts(
    lines: DataFrame,
    table: str,
    store: str,
    checkpoint: str,
    buckets: int = USER_BUCKETS,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep ``user_id, binge_count`` in ``table``, exact for plays arriving late.

    A late play changes its own gap and that of the play after it, so counts are
    not additive.  Every batch (1) writes its plays to ``store``, partitioned by user
    bucket and batch id, and (2) recounts the users it touched from all their stored
    plays and writes these counts to a partition of its own in ``table``.  Earlier counts
    are never changed; a user's latest one holds.  A batch that is stopped anywhere and
    replayed replaces only what it wrote itself.
    """
    plays = play_ops.parse_plays(log_ops.info_lines(lines))

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = batch.select("*", _user_bucket(buckets).alias("bucket"), F.lit(batch_id).alias("batch"))
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "batch")
            .parquet(store)
        )
        stored = spark.read.schema(_STORE_SCHEMA).parquet(store)
        (
            _recount(stored, batch_id)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(table)
        )

    writer = plays.writeStream.foreachBatch(update)
    return _start(writer, checkpoint, available_now)


def _recount(stored: DataFrame, batch_id: int) -> DataFrame:
    """Binge counts, zero included, of the users with plays in batch ``batch_id``."""
    users = stored.where(F.col("batch") == F.lit(batch_id)).select("user_id", "bucket").distinct()
    history = stored.join(users, ["bucket", "user_id"], "left_semi").drop("bucket", "batch")
    counts = binge_ops.binge_counts(binge_ops.flag_binges(history))
    return users.join(counts, "user_id", "left").select(
        "user_id", F.coalesce("binge_count", F.lit(0)).alias("binge_count"), F.lit(batch_id).cast("bigint").alias("batch")
    )


_STORE_SCHEMA = "user_id bigint, movie_id bigint, duration_watched bigint, timestamp string, bucket int, batch bigint"


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The current result table written by one of the aggregating streams."""
    return spark.read.parquet(table)


def read_binge_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current binge counts per user written by :func:`start_binge_counts`."""
    counts = spark.read.schema("user_id bigint, binge_count bigint, batch bigint").parquet(table)
    latest = counts.groupBy("user_id").agg(F.max_by("binge_count", "batch").alias("binge_count"))
    return latest.where(F.col("binge_count") > 0)
