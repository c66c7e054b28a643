"""Physical plan checks: pushdown, pruning, shuffles, joins and no Python on the row path."""

import pytest

from reelflow.operators import binge as binge_ops
from reelflow.operators import viewing as viewing_ops
from reelflow.plans import binge, catalog, jobs, logs, plays, viewing
from reelflow.plans.inputs import plays as load_plays
from reelflow.plans.inputs import raw_catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def test_info_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(load_plays(spark, data_dir))
    assert "PushedFilters: [IsNotNull(value), StringStartsWith(value,[INFO])]" in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_the_play_split_is_computed_once_per_line(spark, data_dir):
    plan = load_plays(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


@pytest.mark.parametrize(
    "report",
    [logs.error_code_counts, plays.parse_plays, catalog.clean_catalog, viewing.genre_watch_time, binge.flag_binges,
     binge.binge_sessions, jobs.binge_report],
)
def test_no_python_evaluation(spark, data_dir, report):
    plan = _plan(report(spark, data_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_binge_detection_reads_the_log_once(spark, data_dir):
    # The plays and what their slices hand on share one scan and shuffle.
    flagged = binge.flag_binges(spark, data_dir)
    flagged.count()
    flagged.collect()
    final = _plan(flagged).split("Initial Plan")[0]
    assert final.count("Scan parquet") == 1
    assert "ReusedExchange" in final


def test_forced_broadcast_join(spark, data_dir):
    joined = viewing_ops.enrich_plays(load_plays(spark, data_dir), raw_catalog(spark, data_dir), broadcast=True)
    assert "BroadcastHashJoin" in _plan(joined)
    merged = viewing_ops.enrich_plays(load_plays(spark, data_dir), raw_catalog(spark, data_dir), broadcast=False)
    assert "SortMergeJoin" in _plan(merged)


def test_genre_minutes_aggregates_plays_before_the_join(spark, data_dir):
    plan = load_plays(spark, data_dir)
    df = viewing_ops.genre_minutes(plan, raw_catalog(spark, data_dir))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("Join") < text.rindex("Aggregate [movie_id")


def test_flagging_needs_no_catalog(spark, data_dir):
    plan = _plan(binge_ops.flag_binges(load_plays(spark, data_dir)))
    assert "catalog_lines" not in plan
