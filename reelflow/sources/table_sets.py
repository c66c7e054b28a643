"""Sets of tables that readers see replaced as a whole.

A set has two slots.  A run writes all its tables to the slot that is not in use, and then
names it as the current one in a single small file.  Until then readers see the tables of
the run before, complete; a run that is stopped part way changes nothing for them and is
simply run again.  Only one job may replace a set at a time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.sources.rewrite import read_stored

SLOTS = ("a", "b")

_RUNS = T.StructType([T.StructField("run", T.LongType()), T.StructField("slot", T.StringType())])


def _current(spark: SparkSession, path: str) -> tuple[int, str]:
    """Number and slot of the last complete run; 0 and the second slot before the first."""
    runs = read_stored(spark, f"{path}/runs", _RUNS)
    last = runs.orderBy(F.desc("run")).first() if runs is not None else None
    return (last.run, last.slot) if last else (0, SLOTS[1])


def replace_tables(spark: SparkSession, path: str, tables: Mapping[str, DataFrame]) -> None:
    """Replace the set of tables at ``path``."""
    run, used = _current(spark, path)
    slot = SLOTS[used == SLOTS[0]]
    for name, table in tables.items():
        table.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/{slot}/{name}")
    spark.createDataFrame([(run + 1, slot)], _RUNS).coalesce(1).write.mode("append").parquet(f"{path}/runs")


def open_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The table ``name`` of the last complete run."""
    return spark.read.parquet(f"{path}/{_current(spark, path)[1]}/{name}")
