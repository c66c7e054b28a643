"""Binge reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.operators import binge as ops
from reelflow.operators import viewing as viewing_ops
from reelflow.plans.inputs import plays as load_plays
from reelflow.plans.inputs import raw_catalog
from reelflow.plans.catalog import CATALOG_CTE
from reelflow.plans.plays import PLAYS_CTE


def with_end_time(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Plays with the epoch second of their end."""
    return ops.with_end_time(load_plays(spark, data_dir), tz)


def with_prev_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with the start text of the user's previous play."""
    return ops.with_prev_start(load_plays(spark, data_dir))


def with_prev_end(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Plays with their end and the end of the user's previous play."""
    return ops.with_prev_end(ops.with_end_time(load_plays(spark, data_dir), tz))


def with_gap_minutes(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Plays with the pause in minutes since the previous play ended."""
    return ops.with_gap_minutes(with_prev_end(spark, data_dir, tz), tz)


def flag_binges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with its gap and binge flag."""
    return ops.flag_binges(load_plays(spark, data_dir))


def user_timeline(spark: SparkSession, data_dir: str, user_ids=(ops.KIOSK_USER,)) -> DataFrame:
    """All flagged plays of the chosen users in time order."""
    return ops.user_timeline(flag_binges(spark, data_dir), user_ids)


def overlapping_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays that started before the same user's previous play had ended."""
    return ops.overlapping_plays(flag_binges(spark, data_dir))


def binge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binge plays per user."""
    return ops.binge_counts(flag_binges(spark, data_dir))


def top_bingers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most binge plays."""
    return ops.top_bingers(binge_counts(spark, data_dir), k)


def binge_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive binge plays per user."""
    return ops.binge_sessions(load_plays(spark, data_dir))


def binge_session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binge sessions, viewers and minutes per session length."""
    return ops.binge_session_lengths(binge_sessions(spark, data_dir))


def binge_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, binge plays and their share per hour of the day."""
    return ops.binge_hours(flag_binges(spark, data_dir))


def user_watch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user plays, minutes, binges, overlaps, first and last start."""
    return ops.user_watch_summary(flag_binges(spark, data_dir))


def gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the pauses between plays."""
    return ops.gap_quantiles(flag_binges(spark, data_dir))


def title_binge_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: plays, binge plays and their share."""
    return ops.title_binge_share(flag_binges(spark, data_dir))


def binge_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binge plays and their minutes per genre piece of the raw catalog."""
    return viewing_ops.genre_plays_and_minutes(
        ops.binge_plays(flag_binges(spark, data_dir)), raw_catalog(spark, data_dir), "binge"
    )


def next_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each title the titles that most viewers went on to in a binge."""
    return ops.next_titles(load_plays(spark, data_dir), raw_catalog(spark, data_dir), k)


# Epoch second of exact yyyy-MM-dd HH:mm:ss text read as UTC, else null.
START_SECONDS_EXPR = """CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN CAST(epoch(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END"""

FLAGGED_CTE = (
    PLAYS_CTE
    + """,
timed AS (
  SELECT *, """
    + START_SECONDS_EXPR
    + """ AS start_s FROM plays
),
linked AS (
  SELECT user_id, movie_id, duration_watched, timestamp,
         lag(timestamp) OVER w AS prev_timestamp,
         start_s + duration_watched * 60 AS end_time_seconds,
         lag(start_s + duration_watched * 60) OVER w AS prev_end_time,
         lag(movie_id) OVER w AS prev_movie,
         lag(duration_watched) OVER w AS prev_duration,
         start_s
  FROM timed
  WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, movie_id, duration_watched)
),
flagged AS (
  SELECT user_id, movie_id, duration_watched, timestamp, prev_timestamp, end_time_seconds, prev_end_time,
         CAST((start_s - prev_end_time) / 60.0 AS DOUBLE) AS diff_minutes,
         coalesce((start_s - prev_end_time) / 60.0 > 0 AND (start_s - prev_end_time) / 60.0 < 20, false)
           AS is_binge,
         prev_movie, prev_duration
  FROM linked
)"""
)

_FLAGGED_COLUMNS = (
    "user_id, movie_id, duration_watched, timestamp, prev_timestamp, end_time_seconds, prev_end_time, "
    "diff_minutes, is_binge"
)

WITH_END_TIME_SQL = (
    "WITH "
    + PLAYS_CTE
    + " SELECT *, "
    + START_SECONDS_EXPR
    + " + duration_watched * 60 AS end_time_seconds FROM plays"
)

WITH_PREV_START_SQL = (
    "WITH "
    + FLAGGED_CTE
    + " SELECT user_id, movie_id, duration_watched, timestamp, prev_timestamp FROM flagged"
)

WITH_PREV_END_SQL = (
    "WITH "
    + FLAGGED_CTE
    + " SELECT user_id, movie_id, duration_watched, timestamp, end_time_seconds, prev_end_time FROM flagged"
)

WITH_GAP_MINUTES_SQL = (
    "WITH "
    + FLAGGED_CTE
    + " SELECT user_id, movie_id, duration_watched, timestamp, end_time_seconds, prev_end_time, diff_minutes"
    " FROM flagged"
)

FLAG_BINGES_SQL = "WITH " + FLAGGED_CTE + " SELECT " + _FLAGGED_COLUMNS + " FROM flagged"

USER_TIMELINE_SQL = (
    "WITH "
    + FLAGGED_CTE
    + """
SELECT user_id, timestamp, duration_watched, diff_minutes, is_binge
FROM flagged WHERE user_id IN (2900000001) ORDER BY user_id, timestamp"""
)

OVERLAPPING_PLAYS_SQL = (
    "WITH " + FLAGGED_CTE + " SELECT user_id, timestamp, diff_minutes, is_binge FROM flagged WHERE diff_minutes < 0"
)

BINGE_COUNTS_SQL = (
    "WITH " + FLAGGED_CTE + " SELECT user_id, count(*) AS binge_count FROM flagged WHERE is_binge GROUP BY user_id"
)

TOP_BINGERS_SQL = BINGE_COUNTS_SQL + " ORDER BY binge_count DESC, user_id LIMIT 10"

BINGE_REPORT_SQL = TOP_BINGERS_SQL

BINGE_SESSIONS_SQL = (
    "WITH "
    + FLAGGED_CTE
    + """,
runs AS (
  SELECT *, sum(CASE WHEN is_binge THEN 0 ELSE 1 END) OVER (
           PARTITION BY user_id
           ORDER BY timestamp, movie_id, duration_watched,
                    prev_timestamp NULLS FIRST, prev_movie NULLS FIRST, prev_duration NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flagged
)
SELECT user_id, min(timestamp) AS session_start, count(*) AS plays,
       CAST(sum(duration_watched) AS BIGINT) AS total_minutes
FROM runs GROUP BY user_id, run HAVING count(*) >= 2"""
)

USER_WATCH_SUMMARY_SQL = (
    "WITH "
    + FLAGGED_CTE
    + """
SELECT user_id, count(*) AS plays, CAST(sum(duration_watched) AS BIGINT) AS total_minutes,
       count(*) FILTER (WHERE is_binge) AS binge_plays, count(*) FILTER (WHERE diff_minutes < 0) AS overlaps,
       min(timestamp) AS first_play, max(timestamp) AS last_play
FROM flagged GROUP BY user_id"""
)

BINGE_GENRES_SQL = (
    "WITH "
    + FLAGGED_CTE
    + ","
    + CATALOG_CTE
    + """
SELECT genres, count(*) AS binge_plays, CAST(sum(duration_watched) AS BIGINT) AS binge_minutes
FROM (SELECT f.duration_watched, unnest(string_split(c.genres, '|')) AS genres
      FROM flagged f JOIN catalog c ON f.movie_id = c.id
      WHERE f.is_binge AND c.genres IS NOT NULL)
GROUP BY genres"""
)

TITLE_BINGE_SHARE_SQL = (
    "WITH "
    + FLAGGED_CTE
    + """
SELECT movie_id, count(*) AS plays, count(*) FILTER (WHERE is_binge) AS binge_plays,
       CAST(count(*) FILTER (WHERE is_binge) AS DOUBLE) / count(*) AS binge_share
FROM flagged GROUP BY movie_id"""
)

BINGE_SESSION_LENGTHS_SQL = (
    "WITH "
    + FLAGGED_CTE
    + """,
runs AS (
  SELECT *, sum(CASE WHEN is_binge THEN 0 ELSE 1 END) OVER (
           PARTITION BY user_id
           ORDER BY timestamp, movie_id, duration_watched,
                    prev_timestamp NULLS FIRST, prev_movie NULLS FIRST, prev_duration NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flagged
),
sessions AS (
  SELECT user_id, count(*) AS plays, sum(duration_watched) AS total_minutes
  FROM runs GROUP BY user_id, run HAVING count(*) >= 2
)
SELECT plays, count(*) AS sessions, count(DISTINCT user_id) AS viewers,
       CAST(sum(total_minutes) AS BIGINT) AS total_minutes
FROM sessions GROUP BY plays"""
)

BINGE_HOURS_SQL = (
    "WITH "
    + FLAGGED_CTE
    + """
SELECT CASE WHEN start_hour_ok THEN CAST(substr(timestamp, 12, 2) AS INTEGER) END AS hour,
       count(*) AS plays, count(*) FILTER (WHERE is_binge) AS binge_plays,
       CAST(count(*) FILTER (WHERE is_binge) AS DOUBLE) / count(*) AS binge_share
FROM (SELECT *, ("""
    + START_SECONDS_EXPR
    + """) IS NOT NULL AS start_hour_ok FROM flagged)
GROUP BY ALL"""
)

NEXT_TITLES_SQL = (
    "WITH "
    + FLAGGED_CTE
    + ","
    + CATALOG_CTE
    + """,
pairs AS (
  SELECT prev_movie AS movie_id, movie_id AS next_movie_id, count(DISTINCT user_id) AS viewers
  FROM flagged
  WHERE is_binge AND prev_movie <> movie_id AND movie_id IN (SELECT id FROM catalog WHERE id IS NOT NULL)
  GROUP BY ALL
)
SELECT movie_id, CAST(row_number() OVER w AS INTEGER) AS rank, next_movie_id, viewers
FROM pairs WINDOW w AS (PARTITION BY movie_id ORDER BY viewers DESC, next_movie_id)
QUALIFY rank <= 10"""
)
