"""Audience reports against brute force, with a shared account that holds half the plays.
All plays and errors are made up for the tests."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from reelflow.operators import churn, returning

SHARED = 1


def _text(minute, second=0):
    return str(datetime(2026, 1, 5) + timedelta(minutes=minute, seconds=second))


def _plays():
    rng = random.Random(5)
    rows = [(rng.choice([SHARED, SHARED, 2, 3, 4]), rng.randrange(5), rng.randrange(0, 90), rng.randrange(4000)) for _ in range(300)]
    return rows + rows[:20] + [(SHARED, 9, 6000, 5), (5, 9, 10, 100), (5, 9, 10, 110)]


def _frame(spark, rows):
    dirty = [(7, 1, 5, "2026-01-05"), (7, 1, -5, _text(0)), (7, 1, 0, _text(0)), (None, 1, 5, "bad")]
    return spark.createDataFrame([(u, m, d, _text(t)) for u, m, d, t in rows] + dirty, "user_id long, movie_id long, duration_watched long, timestamp string")


def _running(rows, minute):
    return sum(t <= minute < t + d for _, _, d, t in rows)


def test_next_play_after_each_error(spark):
    rng = random.Random(6)
    errors = [(rng.choice([SHARED, SHARED, 2, 3, 8]), rng.randrange(4200), rng.randrange(3)) for _ in range(200)]
    errors += errors[:10]
    messages = [(f"{_text(t, s)}|Code:500|User:{u}", "500") for u, t, s in errors] + [("bad|User:1", "1"), (f"{_text(1)}|x", "2"), (None, "3")]
    expected = Counter()
    for u, t, s in errors:
        later = [p for user, _, _, p in _plays() if user == u and 60 * p >= 60 * t + s]
        found = (_text(min(later)), round(min(later) - t - s / 60, 6)) if later else (None, None)
        expected[u, _text(t, s), "500", *found] += 1
    coded = spark.createDataFrame(messages, "message string, code string")
    got = returning.return_after_error(coded, _frame(spark, _plays())).collect()
    assert Counter((*r[:4], r[4] if r[4] is None else round(r[4], 6)) for r in got) == expected
    assert any(r.next_play is None for r in got)


def _habits(spark, weeks):
    """Made-up viewers: those with an odd number leave for good at some Wednesday."""
    rng, rows = random.Random(8), []
    for user in range(300):
        last = 7 * rng.randrange(1, weeks + 1) + 2 if user % 2 else 7 * weeks + 7
        rows += [(user, 1, 30, 1440 * day + rng.randrange(1440)) for day in range(last) if rng.random() < 0.7]
    return _frame(spark, rows)


def test_risk_that_viewers_stay_away(spark):
    plays, cutoff = _habits(spark, 6), _text(6 * 7 * 1440)
    risks = {r.user_id: r.risk for r in churn.viewer_churn(plays, cutoff).collect()}
    before, after = (
        {r.user_id for r in plays.where(f"length(timestamp) = 19 and timestamp {test}").select("user_id").distinct().collect()}
        for test in (f"< '{cutoff}' and timestamp >= '{_text(5 * 7 * 1440)}'", f">= '{cutoff}'")
    )
    assert set(risks) == before
    away = [u for u in risks if u not in after]
    pairs = [(risks[a], risks[b]) for a in away for b in risks if b in after]
    assert sum(a > b for a, b in pairs) >= 0.8 * len(pairs) > 0
    assert abs(sum(risks.values()) / len(risks) - len(away) / len(risks)) < 0.15
    known = churn.viewer_churn(plays.where(f"timestamp < '{cutoff}'"), cutoff).collect()
    assert {r.user_id: r.risk for r in known} == pytest.approx(risks, abs=1e-6)


def test_risk_without_earlier_weeks(spark):
    plays = _frame(spark, [(1, 1, 5, 0), (2, 1, 5, 9 * 1440)])
    assert [tuple(r) for r in churn.viewer_churn(plays, _text(1440)).where("user_id < 3").collect()] == [(1, 0.5)]
