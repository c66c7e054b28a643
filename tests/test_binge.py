"""Binge detection: hand-checked gaps, and random data against a brute-force model."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from reelflow.operators import binge, logs, plays

from frames import lines_df
from fixtures import EDGE_LOG

PLAY_SCHEMA = "user_id long, movie_id long, duration_watched long, timestamp string"


@pytest.fixture()
def edge_plays(spark):
    return plays.parse_plays(logs.info_lines(lines_df(spark, EDGE_LOG)))


def test_gaps_and_bounds(spark, edge_plays):
    rows = {(r.user_id, r.timestamp): r for r in binge.flag_binges(edge_plays).collect()}
    gaps = {key: (r.diff_minutes, r.is_binge) for key, r in rows.items()}
    assert gaps == {
        (1, "2026-02-03 07:15:00"): (None, False),
        (1, "2026-02-03 07:46:00"): (6.0, True),
        (1, "2026-02-03 08:30:00"): (0.0, False),
        (1, "2026-02-03 09:40:00"): (20.0, False),
        (1, "2026-02-03 10:11:30"): (19.5, True),
        (2, "nope"): (None, False),
        (41, "2023-06-17 14:20:00"): (None, False),
        (41, "2023-06-17 14:55:00"): (-20.0, False),
        (41, "2023-06-17 14:57:30"): (7.5, True),
    }
    assert rows[(41, "2023-06-17 14:55:00")].prev_timestamp == "2023-06-17 14:20:00"
    assert rows[(2, "nope")].end_time_seconds is None
    counts = {r.user_id: r.binge_count for r in binge.binge_counts(binge.flag_binges(edge_plays)).collect()}
    assert counts == {1: 2, 41: 1}


def test_end_time_ignores_the_session_zone(spark, edge_plays):
    row = binge.with_end_time(edge_plays).where("user_id = 1 and movie_id = 2").first()
    start = datetime(2026, 2, 3, 7, 15, tzinfo=timezone.utc).timestamp()
    assert row.end_time_seconds == int(start) + 25 * 60


def test_end_time_in_another_zone(spark):
    df = spark.createDataFrame([(1, 1, 0, "2026-03-29 03:00:00")], PLAY_SCHEMA)
    row = binge.with_end_time(df, tz="Europe/Madrid").first()
    assert row.end_time_seconds == int(datetime(2026, 3, 29, 1, 0, tzinfo=timezone.utc).timestamp())


@pytest.mark.parametrize("text", ["2026-01-05", "2026-01-05T10:00:00", "2026-1-5 10:00:00", "2026-02-30 10:00:00", "2026-01-05 10:00:00 "])
def test_inexact_timestamps_have_no_end(spark, text):
    df = spark.createDataFrame([(1, 1, 5, text)], PLAY_SCHEMA)
    assert binge.with_end_time(df).first().end_time_seconds is None


def test_reports(spark, edge_plays):
    flagged = binge.flag_binges(edge_plays)
    overlaps = [tuple(r) for r in binge.overlapping_plays(flagged).collect()]
    assert overlaps == [(41, "2023-06-17 14:55:00", -20.0, False)]
    timeline = [r.timestamp for r in binge.user_timeline(flagged, [41]).collect()]
    assert timeline == ["2023-06-17 14:20:00", "2023-06-17 14:55:00", "2023-06-17 14:57:30"]
    top = [tuple(r) for r in binge.top_bingers(binge.binge_counts(flagged), 3).collect()]
    assert top == [(1, 2), (41, 1)]
    summary = {r.user_id: tuple(r)[1:] for r in binge.user_watch_summary(flagged).collect()}
    assert summary[1] == (5, 136, 2, 0, "2026-02-03 07:15:00", "2026-02-03 10:11:30")
    assert summary[41] == (3, 65, 1, 1, "2023-06-17 14:20:00", "2023-06-17 14:57:30")


def test_sessions(spark, edge_plays):
    sessions = sorted(tuple(r) for r in binge.binge_sessions(edge_plays).collect())
    assert sessions == [(1, "2026-02-03 07:15:00", 2, 69), (1, "2026-02-03 09:40:00", 2, 17), (41, "2023-06-17 14:55:00", 2, 10)]


def test_gap_quantiles(spark, edge_plays):
    row = binge.gap_quantiles(binge.flag_binges(edge_plays)).first()
    gaps = sorted([6.0, 0.0, 20.0, 19.5, -20.0, 7.5])
    assert row.p50 in gaps and row.p90 in gaps and row.p99 in gaps
    assert row.p50 <= row.p90 <= row.p99


def test_gap_quantiles_empty(spark):
    df = spark.createDataFrame([(1, 1, 5, "2026-01-05 10:00:00")], PLAY_SCHEMA)
    assert tuple(binge.gap_quantiles(binge.flag_binges(df)).first()) == (None, None, None)


# A brute-force model of the binge rules, row by row in Python.
def _epoch(ts):
    try:
        if len(ts) != 19 or ts[10] != " ":
            return None
        return int(datetime.strptime(ts, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc).timestamp())
    except ValueError:
        return None


def _model(rows):
    by_user = defaultdict(list)
    for r in rows:
        by_user[r[0]].append(r)
    flagged, sessions = [], []
    for user, items in by_user.items():
        items.sort(key=lambda r: (r[3].encode(), r[1], r[2]))
        prev = None
        run = None
        for r in items:
            start = _epoch(r[3])
            end = None if start is None else start + r[2] * 60
            prev_end = prev[1] if prev else None
            gap = None if start is None or prev_end is None else (start - prev_end) / 60.0
            is_binge = gap is not None and 0 < gap < 20
            flagged.append((user, r[1], r[2], r[3], prev[0][3] if prev else None, end, prev_end, gap, is_binge))
            if is_binge:
                run[1] += 1
                run[2] += r[2]
            else:
                if run and run[1] >= 2:
                    sessions.append((user, run[0], run[1], run[2]))
                run = [r[3], 1, r[2]]
            prev = (r, end)
        if run and run[1] >= 2:
            sessions.append((user, run[0], run[1], run[2]))
    return flagged, sessions


def _random_plays(seed, n=400):
    """Made-up plays with ties, repeats, odd timestamps and negative durations."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        user = rng.choice([1, 2, 3, 7])
        minute = rng.randrange(0, 600)
        ts = f"2026-01-05 {minute // 60 + 6:02d}:{minute % 60:02d}:{rng.choice([0, 0, 30]):02d}"
        if rng.random() < 0.15:
            ts = rng.choice(["", "nope", "2026-01-05 08:00", "2026-01-05", "2026-02-30 10:00:00", "2026-01-05T10:00:00"])
        row = (user, rng.choice([5, 6, 7]), rng.choice([-5, 0, 3, 10, 15, 30]), ts)
        out.append(row)
        if rng.random() < 0.1:
            out.append(row)
    return out


def _key(row):
    return tuple((v is None, v) for v in row)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_flags_and_sessions_match_the_model(spark, seed):
    rows = _random_plays(seed)
    df = spark.createDataFrame(rows, PLAY_SCHEMA).repartition(5)
    expected_flags, expected_sessions = _model(rows)
    flagged = binge.flag_binges(df)
    assert sorted(map(tuple, flagged.collect()), key=_key) == sorted(expected_flags, key=_key)
    sessions = binge.binge_sessions(df)
    assert Counter(map(tuple, sessions.collect())) == Counter(expected_sessions)


def test_gap_quantiles_ranks_on_the_tables(spark, data_root):
    from reelflow.plans import binge as reports

    folder = f"{data_root}/sf0.01"
    gaps = sorted(r.diff_minutes for r in reports.flag_binges(spark, folder).collect() if r.diff_minutes is not None)
    n = len(gaps)
    row = reports.gap_quantiles(spark, folder).first()
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        ranks = [i + 1 for i, g in enumerate(gaps) if g == value]
        assert ranks, value
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_title_binge_share(spark, edge_plays):
    rows = {r.movie_id: (r.plays, r.binge_plays, r.binge_share) for r in binge.title_binge_share(binge.flag_binges(edge_plays)).collect()}
    assert rows == {1: (3, 1, 1 / 3), 2: (2, 1, 0.5), 3: (2, 0, 0.0), 4: (1, 0, 0.0), 77: (1, 1, 1.0)}


def test_binge_session_lengths(spark, edge_plays):
    rows = [tuple(r) for r in binge.binge_session_lengths(binge.binge_sessions(edge_plays)).collect()]
    assert rows == [(2, 3, 2, 96)]


def test_binge_hours(spark, edge_plays):
    rows = {r.hour: (r.plays, r.binge_plays) for r in binge.binge_hours(binge.flag_binges(edge_plays)).collect()}
    assert rows == {7: (2, 1), 8: (1, 0), 9: (1, 0), 10: (1, 1), 14: (3, 1), None: (1, 0)}


def test_previous_plays(spark):
    # Made-up plays of two users; the first play of user 7 has no readable time.
    rows = [(7, 1, 30, ""), (7, 2, 10, "2026-01-05 10:00:00"), (7, 1, 5, "2026-01-05 10:15:00"), (8, 1, 5, "2026-01-05 10:15:00")]
    df = spark.createDataFrame(rows, PLAY_SCHEMA)
    starts = {(r.user_id, r.timestamp): r.prev_timestamp for r in binge.with_prev_start(df).collect()}
    assert starts == {
        (7, ""): None,
        (7, "2026-01-05 10:00:00"): "",
        (7, "2026-01-05 10:15:00"): "2026-01-05 10:00:00",
        (8, "2026-01-05 10:15:00"): None,
    }
    ends = binge.with_prev_end(binge.with_end_time(df))
    gaps = {(r.user_id, r.timestamp): r.diff_minutes for r in binge.with_gap_minutes(ends).collect()}
    assert gaps == {(7, ""): None, (7, "2026-01-05 10:00:00"): None, (7, "2026-01-05 10:15:00"): 5.0, (8, "2026-01-05 10:15:00"): None}
