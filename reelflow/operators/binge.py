"""Binge detection: pauses between a user's consecutive plays.

Each user's plays are ordered by timestamp text, then title, then duration.  A
play's end is its start plus the minutes watched; the pause before a play is its
start minus the end of the play just before it (not the latest end so far), in
minutes, negative when the plays overlap.  A play is a binge when that pause lies
strictly between ``min_gap`` and ``max_gap`` minutes.  The catalog is never
consulted, so plays of unknown titles count.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.timeparse import epoch_seconds, exact_time
from reelflow.functions.totals import checked_sum
from reelflow.operators.sequence import SLICE, previous_values, running_count, with_slices

MIN_GAP = 0
MAX_GAP = 20
KIOSK_USER = 2900000001

FLAGGED_COLUMNS = [
    "user_id",
    "movie_id",
    "duration_watched",
    "timestamp",
    "prev_timestamp",
    "end_time_seconds",
    "prev_end_time",
    "diff_minutes",
    "is_binge",
]


def _end_time(plays_start: Column, duration: Column) -> Column:
    return F.try_add(plays_start, F.try_multiply(duration, F.lit(60)))


def with_end_time(plays: DataFrame, tz: str = "UTC") -> DataFrame:
    """Adds ``end_time_seconds``: start epoch second (wall clock in ``tz``) plus
    minutes watched times 60; null when the timestamp is not an exact real time."""
    start = epoch_seconds(F.col("timestamp"), tz)
    return plays.withColumn("end_time_seconds", _end_time(start, F.col("duration_watched")))


def with_prev_start(plays: DataFrame) -> DataFrame:
    """Adds ``prev_timestamp``, the start text of the user's previous play."""
    return previous_values(with_slices(plays), {"prev_timestamp": "timestamp"}).drop(SLICE)


def with_prev_end(timed: DataFrame) -> DataFrame:
    """Adds ``prev_end_time``, the end of the play just before in the user's order."""
    return previous_values(with_slices(timed), {"prev_end_time": "end_time_seconds"}).drop(SLICE)


def gap_minutes(start: Column, prev_end: Column) -> Column:
    """(start - previous end) / 60 as a fraction; null when either is null."""
    return F.try_subtract(start, prev_end) / F.lit(60.0)


def with_gap_minutes(timed: DataFrame, tz: str = "UTC") -> DataFrame:
    """Adds ``diff_minutes`` to rows carrying ``prev_end_time``."""
    start = epoch_seconds(F.col("timestamp"), tz)
    return timed.withColumn("diff_minutes", gap_minutes(start, F.col("prev_end_time")))


def binge_flag(gap: Column, min_gap: float = MIN_GAP, max_gap: float = MAX_GAP) -> Column:
    """True exactly when ``min_gap < gap < max_gap``; never null."""
    return F.coalesce((gap > F.lit(min_gap)) & (gap < F.lit(max_gap)), F.lit(False))


def _flagged_sequence(plays: DataFrame, min_gap: float, max_gap: float, tz: str) -> DataFrame:
    start = epoch_seconds(F.col("timestamp"), tz)
    timed = plays.select(
        "user_id",
        "movie_id",
        "duration_watched",
        "timestamp",
        start.alias("_start"),
    ).withColumn("end_time_seconds", _end_time(F.col("_start"), F.col("duration_watched")))
    linked = previous_values(
        with_slices(timed),
        {
            "prev_timestamp": "timestamp",
            "prev_end_time": "end_time_seconds",
            "_prev_movie": "movie_id",
            "_prev_duration": "duration_watched",
        },
    )
    gap = gap_minutes(F.col("_start"), F.col("prev_end_time"))
    return linked.select(
        "user_id",
        "movie_id",
        "duration_watched",
        "timestamp",
        "prev_timestamp",
        "end_time_seconds",
        "prev_end_time",
        gap.alias("diff_minutes"),
        binge_flag(gap, min_gap, max_gap).alias("is_binge"),
        SLICE,
        "_prev_movie",
        "_prev_duration",
    )


def flag_binges(
    plays: DataFrame,
    min_gap: float = MIN_GAP,
    max_gap: float = MAX_GAP,
    tz: str = "UTC",
) -> DataFrame:
    """Every play with ``prev_timestamp``, ``end_time_seconds``, ``prev_end_time``,
    ``diff_minutes`` and ``is_binge``; repeats kept."""
    return _flagged_sequence(plays, min_gap, max_gap, tz).select(*FLAGGED_COLUMNS)


def user_timeline(flagged: DataFrame, user_ids: Iterable[int] = (KIOSK_USER,)) -> DataFrame:
    """All flagged plays of the chosen users, sorted by user and timestamp text."""
    return (
        flagged.where(F.col("user_id").isin(list(user_ids)))
        .select("user_id", "timestamp", "duration_watched", "diff_minutes", "is_binge")
        .orderBy("user_id", "timestamp")
    )


def overlapping_plays(flagged: DataFrame, user_ids: Iterable[int] | None = None) -> DataFrame:
    """Plays that started before the previous one ended (``diff_minutes < 0``)."""
    rows = flagged.where(F.col("diff_minutes") < 0)
    if user_ids is not None:
        rows = rows.where(F.col("user_id").isin(list(user_ids)))
    return rows.select("user_id", "timestamp", "diff_minutes", "is_binge")


def binge_counts(flagged: DataFrame) -> DataFrame:
    """``binge_count`` per user with at least one binge play."""
    return flagged.where(F.col("is_binge")).groupBy("user_id").agg(F.count(F.lit(1)).alias("binge_count"))


def top_bingers(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most binge plays; ties go to the smaller id."""
    return counts.orderBy(F.desc("binge_count"), F.asc("user_id")).limit(k)


def user_watch_summary(flagged: DataFrame) -> DataFrame:
    """Per user: plays, minutes, binge plays, overlaps, first and last start text."""
    return flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        checked_sum("duration_watched").alias("total_minutes"),
        F.count_if(F.col("is_binge")).alias("binge_plays"),
        F.count_if(F.col("diff_minutes") < 0).alias("overlaps"),
        F.min("timestamp").alias("first_play"),
        F.max("timestamp").alias("last_play"),
    )


def gap_quantiles(flagged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of ``diff_minutes``.

    Each is an input value whose rank is within ``n / accuracy`` of the exact rank;
    all null when no play has a gap.
    """
    q = F.percentile_approx(F.col("diff_minutes"), [0.5, 0.9, 0.99], accuracy)
    gaps = flagged.where(F.col("diff_minutes").isNotNull()).agg(q.alias("_q"))
    return gaps.select(*[F.get(F.col("_q"), i).alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def binge_sessions(
    plays: DataFrame,
    min_gap: float = MIN_GAP,
    max_gap: float = MAX_GAP,
    tz: str = "UTC",
) -> DataFrame:
    """Runs of a user's consecutive plays in which every play after the first is a
    binge, two plays or more: ``user_id, session_start, plays, total_minutes``.

    Every play that is not a binge starts a run, so a run is numbered by the count
    of such plays up to it.  The first play of a run has the smallest timestamp
    text of the run, because the order starts with that text.
    """
    flagged = _flagged_sequence(plays, min_gap, max_gap, tz)
    runs = running_count(
        flagged, ~F.col("is_binge"), "_run", tie_break=("prev_timestamp", "_prev_movie", "_prev_duration")
    )
    sessions = runs.groupBy("user_id", "_run").agg(
        F.min("timestamp").alias("session_start"),
        F.count(F.lit(1)).alias("plays"),
        checked_sum("duration_watched").alias("total_minutes"),
    )
    return sessions.where(F.col("plays") >= 2).select("user_id", "session_start", "plays", "total_minutes")


def title_binge_share(flagged: DataFrame) -> DataFrame:
    """Per title: ``plays``, ``binge_plays`` and ``binge_share`` (their ratio), to see
    which titles keep viewers watching one after another."""
    counts = flagged.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.col("is_binge")).alias("binge_plays")
    )
    return counts.withColumn("binge_share", F.col("binge_plays") / F.col("plays"))


def binge_session_lengths(sessions: DataFrame) -> DataFrame:
    """Per session length in plays: ``sessions``, distinct ``viewers`` and
    ``total_minutes``, to see how long binges run."""
    return sessions.groupBy("plays").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_id").alias("viewers"),
        checked_sum("total_minutes").alias("total_minutes"),
    )


def binge_hours(flagged: DataFrame) -> DataFrame:
    """Per hour of the day of the play start (null when the timestamp is not an exact
    time): ``plays``, ``binge_plays`` and ``binge_share``, to see when viewers binge."""
    ts = F.col("timestamp")
    hour = F.when(exact_time(ts).isNotNull(), F.substring(ts, 12, 2).cast("int"))
    counts = flagged.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.col("is_binge")).alias("binge_plays")
    )
    return counts.withColumn("binge_share", F.col("binge_plays") / F.col("plays"))


def binge_plays(flagged: DataFrame) -> DataFrame:
    """The flagged plays that are binges, as plays."""
    return flagged.where(F.col("is_binge")).select("user_id", "movie_id", "duration_watched", "timestamp")


def next_titles(plays: DataFrame, catalog: DataFrame, k: int = 10, tz: str = "UTC") -> DataFrame:
    """For each title the ``k`` titles that most viewers went on to in a binge: ``movie_id,
    rank, next_movie_id, viewers``; ties go to the smaller id.

    A viewer counts once per pair of titles.  Titles unknown to the catalog are not
    suggested.  Only the best ``k`` of each task's pairs are sorted together.
    """
    flagged = _flagged_sequence(plays, MIN_GAP, MAX_GAP, tz)
    moves = flagged.where(F.col("is_binge") & (F.col("_prev_movie") != F.col("movie_id")))
    pairs = moves.select(F.col("_prev_movie").alias("movie_id"), F.col("movie_id").alias("next_movie_id"), "user_id").distinct()
    counts = pairs.groupBy("movie_id", "next_movie_id").agg(F.count(F.lit(1)).alias("viewers"))
    known = counts.join(catalog.select(F.col("id").alias("next_movie_id")), "next_movie_id", "left_semi")
    order = Window.partitionBy("movie_id").orderBy(F.desc("viewers"), "next_movie_id")
    ranked = known.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("movie_id", "rank", "next_movie_id", "viewers")
