"""Laws that tie the reports together, checked on the given tables."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelflow.plans import binge, catalog, inputs, logs, plays, viewing
from reelflow.sources.catalog_csv import HEADER


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(os.path.join(path, "server_log.parquet")):
        pytest.skip(f"no {request.param} tables")
    return path


def _values(df):
    return Counter(r.value for r in df.collect())


def test_valid_and_corrupt_lines_give_back_the_log(spark, folder):
    log = _values(logs.read_log_lines(spark, folder))
    assert _values(logs.valid_lines(spark, folder)) + _values(logs.corrupt_log_lines(spark, folder)) == log
    row = logs.line_accounting(spark, folder).first()
    assert row.valid_lines + row.discarded_lines == row.total_lines == sum(log.values())


def test_catalog_lines_are_kept_dropped_or_skipped(spark, folder):
    lines = _values(inputs.catalog_lines(spark, folder))
    kept = catalog.read_catalog_csv(spark, folder).count()
    dropped = catalog.malformed_catalog_lines(spark, folder).count()
    skipped = lines[HEADER] + lines[""]
    assert kept + dropped + skipped == sum(lines.values())


def test_stage_counts_agree_with_the_stages(spark, folder):
    stages = {r.stage: r.row_count for r in viewing.stage_counts(spark, folder).collect()}
    assert stages == {
        "info_lines": logs.info_lines(spark, folder).count(),
        "plays": plays.parse_plays(spark, folder).count(),
        "catalog": catalog.read_catalog_csv(spark, folder).count(),
        "joined": viewing.enrich_plays(spark, folder).count(),
    }


def test_binge_reports_agree(spark, folder):
    counts = {r.user_id: r.binge_count for r in binge.binge_counts(spark, folder).collect()}
    summary = {r.user_id: r.binge_plays for r in binge.user_watch_summary(spark, folder).collect()}
    assert counts == {u: n for u, n in summary.items() if n > 0}
    flagged = binge.flag_binges(spark, folder)
    assert flagged.count() == plays.parse_plays(spark, folder).count()
    assert flagged.where(F.col("is_binge").isNull()).count() == 0
    sessions = binge.binge_sessions(spark, folder).agg(F.sum(F.col("plays") - 1).alias("n")).first().n or 0
    assert sessions == sum(counts.values())


def test_cleaned_catalog_laws(spark, folder):
    cleaned = catalog.clean_catalog(spark, folder)
    assert cleaned.count() == cleaned.distinct().count()
    assert cleaned.where(F.col("genres").isNull()).count() == 0
    assert catalog.fill_genres(spark, folder).where(F.col("genres").isNull()).count() == 0


def test_distinct_plays_are_distinct(spark, folder):
    distinct = plays.distinct_plays(spark, folder)
    assert distinct.count() == plays.parse_plays(spark, folder).distinct().count()
