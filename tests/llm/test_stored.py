import time
from pathlib import Path

from pyspark.sql import functions as F

from reelflow.llm.stored import REMOVE_SHUFFLES_KEY, stored


def _shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {f for folder in folders for f in Path(folder).rglob("shuffle_*.data")}


def test_shuffle_files_go_once_a_table_is_stored(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(REMOVE_SHUFFLES_KEY, None)
    table = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    kept = stored(table, "counts")
    until = time.time() + 20
    while _shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert spark.conf.get(REMOVE_SHUFFLES_KEY, None) == setting
    # Both can still be read.
    assert sorted(kept.collect()) == sorted(table.collect())
