"""Stream reports over a data folder: the log table is consumed as a stream.

Each function streams the ``server_log`` table of ``data_dir`` through one of the
streaming jobs until everything available has been processed (an ``availableNow``
trigger), then returns the job's result read back from its output.  Output and
checkpoint folders are new folders under the session's working folder unless
``output_dir`` is given; with the same ``output_dir`` a second call resumes from
the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow import schemas
from reelflow.config import fresh_output_dir
from reelflow.plans.inputs import SERVER_LOG, raw_catalog
from reelflow.sources.outputs import read_partitioned_parquet
from reelflow.streaming import jobs
from reelflow.plans.jobs import LOG_HEALTH_SQL as _LOG_HEALTH_SQL
from reelflow.plans.logs import ERROR_CODE_COUNTS_SQL as _ERROR_CODE_COUNTS_SQL
from reelflow.plans.binge import BINGE_COUNTS_SQL as _BINGE_COUNTS_SQL
from reelflow.plans.viewing import GENRE_WATCH_TIME_SQL as _GENRE_WATCH_TIME_SQL
from reelflow.plans.warehouse import WAREHOUSE_EXPORT_SQL as _WAREHOUSE_EXPORT_SQL


def table_files(data_dir: str, name: str) -> str:
    """Glob of the files of one Parquet table in a data folder, for a stream."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.read_line_stream(spark, table_files(data_dir, SERVER_LOG))


def _run(query) -> None:
    query.awaitTermination()


def error_code_counts_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Error counts per code, maintained by a stream over the log."""
    base = output_dir or fresh_output_dir(spark, "error-counts-stream")
    _run(jobs.start_error_code_counts(_log_stream(spark, data_dir), f"{base}/table", f"{base}/checkpoint", True))
    return jobs.read_table(spark, f"{base}/table").select("code", "error_count")


def log_health_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The log-health summary row, maintained by a stream over the log."""
    base = output_dir or fresh_output_dir(spark, "log-health-stream")
    _run(jobs.start_log_health(_log_stream(spark, data_dir), f"{base}/table", f"{base}/checkpoint", available_now=True))
    return jobs.read_table(spark, f"{base}/table").select(
        "total_lines", "valid_lines", "discarded_lines", "errors_503", "pct_503"
    )


def genre_watch_time_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Minutes per genre, maintained by a stream over the log against the catalog."""
    base = output_dir or fresh_output_dir(spark, "genre-minutes-stream")
    catalog = raw_catalog(spark, data_dir)
    _run(
        jobs.start_genre_watch_time(
            _log_stream(spark, data_dir), catalog, f"{base}/table", f"{base}/checkpoint", True
        )
    )
    return jobs.read_table(spark, f"{base}/table").select("genres", "total_minutes")


def warehouse_export_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The warehouse, appended to by a stream over the log, read back."""
    base = output_dir or fresh_output_dir(spark, "warehouse-stream")
    catalog = raw_catalog(spark, data_dir)
    _run(
        jobs.start_warehouse_export(
            _log_stream(spark, data_dir), catalog, f"{base}/warehouse", f"{base}/checkpoint", True
        )
    )
    return read_partitioned_parquet(spark, f"{base}/warehouse", schemas.WAREHOUSE)


def binge_counts_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Binge counts per user, maintained by a stream over the log."""
    base = output_dir or fresh_output_dir(spark, "binge-counts-stream")
    _run(
        jobs.start_binge_counts(
            _log_stream(spark, data_dir),
            f"{base}/table",
            f"{base}/store",
            f"{base}/checkpoint",
            available_now=True,
        )
    )
    return jobs.read_binge_counts(spark, f"{base}/table")


# Once the whole table has arrived, each stream's result equals its batch report.
LOG_HEALTH_STREAM_SQL = _LOG_HEALTH_SQL
ERROR_CODE_COUNTS_STREAM_SQL = _ERROR_CODE_COUNTS_SQL
BINGE_COUNTS_STREAM_SQL = _BINGE_COUNTS_SQL
GENRE_WATCH_TIME_STREAM_SQL = _GENRE_WATCH_TIME_SQL
WAREHOUSE_EXPORT_STREAM_SQL = _WAREHOUSE_EXPORT_SQL
