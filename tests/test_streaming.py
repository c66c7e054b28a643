"""Streaming jobs: lines arrive in random chunks over two runs that share a checkpoint.

The first run sees half of the chunks and stops; the second resumes from the
checkpoint with the rest.  The final tables must equal the batch results.
"""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from reelflow.operators import binge, logs, plays, viewing
from reelflow.plans.jobs import run_log_health
from reelflow.sources.catalog_csv import read_catalog_csv
from reelflow.sources.lines import read_table_lines
from reelflow.streaming import jobs

CHUNKS = 4


@pytest.fixture(scope="module")
def log(spark, data_root):
    return read_table_lines(spark, f"{data_root}/sf0.001", "server_log").cache()


@pytest.fixture(scope="module")
def catalog(spark, data_root):
    return read_catalog_csv(read_table_lines(spark, f"{data_root}/sf0.001", "catalog_lines")).cache()


def _add_chunks(log, source, chunks):
    # Chunks cut across time, so a user's plays arrive out of order.
    for chunk in chunks:
        part = log.where(F.pmod(F.xxhash64("value"), F.lit(CHUNKS)) == chunk)
        part.write.mode("append").parquet(source)


def _two_runs(spark, log, base, start):
    source = f"{base}/source"
    _add_chunks(log, source, [0, 1])
    start(jobs.read_line_stream(spark, source, files_per_batch=1)).awaitTermination()
    _add_chunks(log, source, [2, 3])
    start(jobs.read_line_stream(spark, source, files_per_batch=1)).awaitTermination()


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_error_code_counts_stream(spark, log, scratch_dir):
    _two_runs(
        spark, log, scratch_dir,
        lambda s: jobs.start_error_code_counts(s, f"{scratch_dir}/t", f"{scratch_dir}/c", available_now=True),
    )
    expected = logs.error_code_counts(logs.coded_errors(log))
    assert _rows(jobs.read_table(spark, f"{scratch_dir}/t").select("code", "error_count")) == _rows(expected)


def test_log_health_stream(spark, log, scratch_dir):
    _two_runs(
        spark, log, scratch_dir,
        lambda s: jobs.start_log_health(s, f"{scratch_dir}/t", f"{scratch_dir}/c", available_now=True),
    )
    expected = run_log_health(log, f"{scratch_dir}/counts").first()
    assert jobs.read_table(spark, f"{scratch_dir}/t").first() == expected


def test_genre_watch_time_stream(spark, log, catalog, scratch_dir):
    _two_runs(
        spark, log, scratch_dir,
        lambda s: jobs.start_genre_watch_time(s, catalog, f"{scratch_dir}/t", f"{scratch_dir}/c", available_now=True),
    )
    expected = viewing.genre_minutes(plays.parse_plays(logs.info_lines(log)), catalog)
    assert _rows(jobs.read_table(spark, f"{scratch_dir}/t").select("genres", "total_minutes")) == _rows(expected)


def test_binge_counts_stream_with_late_plays(spark, log, scratch_dir):
    _two_runs(
        spark, log, scratch_dir,
        lambda s: jobs.start_binge_counts(
            s, f"{scratch_dir}/t", f"{scratch_dir}/store", f"{scratch_dir}/c", buckets=8, available_now=True
        ),
    )
    expected = binge.binge_counts(binge.flag_binges(plays.parse_plays(logs.info_lines(log))))
    assert _rows(jobs.read_binge_counts(spark, f"{scratch_dir}/t")) == _rows(expected)


def test_binge_counts_fall_when_a_late_play_breaks_a_chain(spark, scratch_dir):
    source = f"{scratch_dir}/source"
    # Made-up plays: a binge chain, then a late play that breaks it.
    first = ["[INFO] 2026-01-05 10:00:00|User:1|Play:Movie_1|Dur:10", "[INFO] 2026-01-05 10:15:00|User:1|Play:Movie_2|Dur:10"]
    late = ["[INFO] 2026-01-05 10:05:00|User:1|Play:Movie_3|Dur:30"]

    def start(stream):
        return jobs.start_binge_counts(
            stream, f"{scratch_dir}/t", f"{scratch_dir}/store", f"{scratch_dir}/c", buckets=4, available_now=True
        )

    spark.createDataFrame([(v,) for v in first], "value string").write.mode("append").parquet(source)
    start(jobs.read_line_stream(spark, source)).awaitTermination()
    assert _rows(jobs.read_binge_counts(spark, f"{scratch_dir}/t")) == Counter({(1, 1): 1})
    spark.createDataFrame([(v,) for v in late], "value string").write.mode("append").parquet(source)
    start(jobs.read_line_stream(spark, source)).awaitTermination()
    assert jobs.read_binge_counts(spark, f"{scratch_dir}/t").count() == 0


def test_binge_counts_survive_a_stop_inside_the_table_update(spark, log, scratch_dir):
    def start(stream):
        return jobs.start_binge_counts(
            stream, f"{scratch_dir}/t", f"{scratch_dir}/store", f"{scratch_dir}/c", buckets=8, available_now=True
        )

    _two_runs(spark, log, scratch_dir, start)
    # As if the last batch had been stopped while its counts were written: neither they
    # nor the batch's commit are there.
    last = max(int(p.name) for p in Path(f"{scratch_dir}/c/commits").iterdir() if p.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        Path(f"{scratch_dir}/c/commits/{name}").unlink()
    for part in Path(f"{scratch_dir}/t/batch={last}").iterdir():
        part.unlink()
    start(jobs.read_line_stream(spark, f"{scratch_dir}/source", files_per_batch=1)).awaitTermination()
    expected = binge.binge_counts(binge.flag_binges(plays.parse_plays(logs.info_lines(log))))
    assert _rows(jobs.read_binge_counts(spark, f"{scratch_dir}/t")) == _rows(expected)


def test_streams_read_text_files(spark, scratch_dir):
    source = f"{scratch_dir}/text"
    # Made-up log lines, written as plain text files.
    spark.createDataFrame(
        [("[ERROR] 2026-01-05 10:00:00|Code:503",), ("[ERROR] 2026-01-05 10:01:00|Code:503",), ("junk",)],
        "value string",
    ).coalesce(1).write.text(source)
    stream = jobs.read_line_stream(spark, source, fmt="text")
    jobs.start_error_code_counts(stream, f"{scratch_dir}/t", f"{scratch_dir}/c", available_now=True).awaitTermination()
    assert _rows(jobs.read_table(spark, f"{scratch_dir}/t")) == Counter({("503", 2): 1})
