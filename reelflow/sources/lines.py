"""Readers for line-oriented text: the server log and the catalog export.

Both inputs arrive either as plain text files or as a Parquet table with one string
column ``value`` holding one line per row.  Either way the result is a DataFrame
with the single column ``value``, one row per line, nothing dropped or changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow import schemas


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "parquet" if path.rstrip("/").endswith(".parquet") else "text"


def read_log_lines(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read log lines as a ``value`` column, one row per line.

    ``fmt`` is ``"text"`` for text files (any Hadoop path or glob) or ``"parquet"``
    for a table of lines; by default a path ending in ``.parquet`` is Parquet.
    Empty lines, repeats and very long lines are kept as they are.
    """
    if _format_of(path, fmt) == "parquet":
        return spark.read.schema(schemas.LINES).parquet(path).select("value")
    return spark.read.text(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of a line table inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the line table ``name`` from a folder of Parquet tables."""
    return read_log_lines(spark, table_path(data_dir, name), "parquet")
