"""Readers for the log and catalog text, and the text and Parquet sinks."""

from reelflow.sources.catalog_csv import (
    HEADER,
    malformed_catalog_lines,
    read_catalog_csv,
    read_catalog_file,
)
from reelflow.sources.lines import read_log_lines, read_table_lines, table_path

__all__ = [
    "HEADER",
    "malformed_catalog_lines",
    "read_catalog_csv",
    "read_catalog_file",
    "read_log_lines",
    "read_table_lines",
    "table_path",
]
