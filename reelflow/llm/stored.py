"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelflow.config import fresh_output_dir

REMOVE_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of what is written meanwhile as soon as it is done."""
    before = spark.conf.get(REMOVE_SHUFFLES_KEY, None)
    spark.conf.set(REMOVE_SHUFFLES_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(REMOVE_SHUFFLES_KEY)
        else:
            spark.conf.set(REMOVE_SHUFFLES_KEY, before)


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """``table``, written out once and read back.

    Later steps neither compute it again nor depend on the executors that made it, and
    Spark knows its size when it plans a join: a small table is sent to all tasks, a
    large one is shuffled.  What was shuffled to make it is not needed again and leaves
    the executors' disks at once, not when the driver happens to collect garbage.
    """
    folder = fresh_output_dir(table.sparkSession, purpose)
    with _shuffles_removed(table.sparkSession):
        table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
