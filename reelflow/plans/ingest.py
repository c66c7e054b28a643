"""Ingest jobs: the raw log and catalog turned into stored tables for other jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.config import fresh_output_dir
from reelflow.operators import catalog as catalog_ops
from reelflow.operators.ingest import KIND_COLUMNS, lines_of_kind, own_columns, sort_lines
from reelflow.plans.catalog import STANDARD_TITLES_SQL
from reelflow.plans.inputs import catalog_lines, log_lines
from reelflow.plans.plays import PLAYS_CTE
from reelflow.sources.catalog_csv import malformed_catalog_lines, read_catalog_csv
from reelflow.sources.table_sets import open_table, replace_tables


def stored_kinds(lines: DataFrame) -> DataFrame:
    """The sorted lines, written out once.  As Parquet, each table later reads its own columns
    only, in tasks of a bounded size however large the parts of the log were."""
    spark, folder = lines.sparkSession, fresh_output_dir(lines.sparkSession, "log-kinds")
    kinds = own_columns(sort_lines(lines))
    kinds.write.parquet(folder)
    return spark.read.schema(kinds.schema).parquet(folder)


def ingest_log(lines: DataFrame, path: str) -> None:
    """Store the log as five tables, one for each kind of line, replacing those of earlier
    runs as a whole.  Lines are read and parsed once."""
    kinds = stored_kinds(lines)
    replace_tables(lines.sparkSession, path, {kind: lines_of_kind(kinds, kind) for kind in KIND_COLUMNS})


def log_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the log as tables of plays, errors, rejected plays, corrupt and other lines;
    returns the number of rows in each."""
    target = output_dir or fresh_output_dir(spark, "log-tables")
    ingest_log(log_lines(spark, data_dir), target)
    counts = [
        open_table(spark, target, kind).agg(F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("line_count"))
        for kind in KIND_COLUMNS
    ]
    return reduce(DataFrame.unionByName, counts)


def publish_catalog(lines: DataFrame, path: str) -> None:
    """Store the tables ``titles`` (one standardised row per id), ``malformed`` (rejected
    lines) and ``without_id``, replacing those of earlier runs as a whole."""
    clean = catalog_ops.clean_catalog(read_catalog_csv(lines))
    tables = {
        "titles": catalog_ops.standard_titles(catalog_ops.title_dimension(clean)),
        "malformed": malformed_catalog_lines(lines),
        "without_id": clean.where(F.col("id").isNull()),
    }
    replace_tables(lines.sparkSession, path, tables)


def catalog_publish(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store one standardised row per title for other teams, and set unusable lines aside;
    returns the stored titles."""
    target = output_dir or fresh_output_dir(spark, "catalog-tables")
    publish_catalog(catalog_lines(spark, data_dir), target)
    return open_table(spark, target, "titles")


LOG_INGEST_SQL = (
    "WITH "
    + PLAYS_CTE
    + """,
kinds AS (
  SELECT CASE
      WHEN NOT starts_with(value, '[INFO]') AND NOT starts_with(value, '[ERROR]') THEN 'corrupt'
      WHEN translate(string_split(value, ' ')[1], '[]', '') = 'ERROR' THEN 'error'
      ELSE 'info' END AS kind
  FROM server_log
),
counts AS (
  SELECT count(*) FILTER (WHERE kind = 'corrupt') AS corrupt, count(*) FILTER (WHERE kind = 'error') AS error,
         count(*) AS lines,
         (SELECT count(*) FROM plays) AS play,
         (SELECT count(*) FROM play_candidates WHERE n >= 3 AND is_play) AS play_like
  FROM kinds
)
SELECT 'play' AS kind, play AS line_count FROM counts
UNION ALL SELECT 'rejected_play', play_like - play FROM counts
UNION ALL SELECT 'error', error FROM counts
UNION ALL SELECT 'corrupt', corrupt FROM counts
UNION ALL SELECT 'other', lines - corrupt - error - play_like FROM counts"""
)

CATALOG_PUBLISH_SQL = STANDARD_TITLES_SQL
