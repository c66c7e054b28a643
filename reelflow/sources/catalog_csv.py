"""Reading the title catalog from its CSV text.

The export is CSV with a header line ``id,title,genres,subscription_price,
release_date,country``.  A record is malformed, and dropped, when it has an
unmatched double quote, a field count other than six, or a non-empty id that is not
a signed 64-bit integer.  Every line is judged on all six fields, so the rows kept
do not depend on which columns a caller reads afterwards (Spark's own CSV reader in
``DROPMALFORMED`` mode only checks the columns it is asked for).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import schemas
from reelflow.functions.csvtext import csv_fields
from reelflow.functions.text import SIGNED_INTEGER
from reelflow.sources.lines import read_log_lines

HEADER = ",".join(schemas.CATALOG_COLUMNS)

_FIELDS = "_fields"


def _records(lines: DataFrame) -> DataFrame:
    """Non-header, non-empty lines with their split fields, computed once per line
    and emitted by a one-row generator, so later filters cannot copy the split."""
    value = F.col("value")
    record = F.struct(value, csv_fields(value).alias(_FIELDS))
    return lines.where((value != F.lit(HEADER)) & (value != F.lit(""))).select(F.inline(F.array(record)))


def _well_formed(fields: Column) -> Column:
    raw_id = F.get(fields, 0)
    id_ok = raw_id.isNull() | (raw_id.rlike(SIGNED_INTEGER) & raw_id.try_cast("bigint").isNotNull())
    return F.coalesce(fields.isNotNull() & (F.size(fields) == len(schemas.CATALOG_COLUMNS)) & id_ok, F.lit(False))


def read_catalog_csv(lines: DataFrame) -> DataFrame:
    """Catalog records from CSV lines, malformed ones dropped, repeats kept.

    ``id`` is a bigint; the other five fields stay text exactly as written, with
    quotes removed and empty fields null.  Header and empty lines are skipped
    wherever they appear.
    """
    fields = F.col(_FIELDS)
    record = F.struct(
        F.get(fields, 0).try_cast("bigint").alias("id"),
        *[F.get(fields, i).alias(name) for i, name in enumerate(schemas.CATALOG_COLUMNS) if i > 0],
    )
    return _records(lines).where(_well_formed(fields)).select(record.alias("r")).select("r.*")


def malformed_catalog_lines(lines: DataFrame) -> DataFrame:
    """The catalog lines that :func:`read_catalog_csv` drops, unchanged, repeats kept."""
    return _records(lines).where(~_well_formed(F.col(_FIELDS))).select("value")


def read_catalog_file(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a catalog export (CSV text files or a Parquet table of lines)."""
    return read_catalog_csv(read_log_lines(spark, path, fmt))
