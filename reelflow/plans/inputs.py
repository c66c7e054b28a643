"""Loading the three input tables from a folder and the first derived inputs.

A data folder holds one Parquet table of lines per input: ``server_log`` (the
application log), ``log_backfill`` (log lines delivered late) and ``catalog_lines``
(the catalog CSV export).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.operators.logs import info_lines
from reelflow.operators.plays import parse_plays
from reelflow.sources.catalog_csv import read_catalog_csv
from reelflow.sources.lines import read_table_lines

SERVER_LOG = "server_log"
LOG_BACKFILL = "log_backfill"
CATALOG_LINES = "catalog_lines"


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The server log, one row per line."""
    return read_table_lines(spark, data_dir, SERVER_LOG)


def backfill_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines delivered after the main log, one row per line."""
    return read_table_lines(spark, data_dir, LOG_BACKFILL)


def catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog CSV export, one row per line."""
    return read_table_lines(spark, data_dir, CATALOG_LINES)


def raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records read from the CSV lines, malformed ones dropped, uncleaned."""
    return read_catalog_csv(catalog_lines(spark, data_dir))


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed plays parsed from the INFO lines of the server log."""
    return parse_plays(info_lines(log_lines(spark, data_dir)))
