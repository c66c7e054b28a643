"""Play reports over a data folder: parsing, rejects, repeats and plain totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.operators import logs as log_ops
from reelflow.operators import plays as ops
from reelflow.plans.inputs import log_lines
from reelflow.plans.inputs import plays as load_plays


def parse_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed plays from the INFO play lines of the log."""
    return load_plays(spark, data_dir)


def rejected_play_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """INFO lines that look like plays but fail parsing, with the reason."""
    return ops.rejected_play_lines(log_ops.info_lines(log_lines(spark, data_dir)))


def distinct_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct play once, such as lines delivered twice."""
    return ops.distinct_plays(load_plays(spark, data_dir))


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` plays by user, timestamp text, title and duration."""
    return ops.preview(load_plays(spark, data_dir), n)


def top_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` titles with the most minutes watched."""
    return ops.top_titles(load_plays(spark, data_dir), k)


def daily_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, minutes and distinct viewers per calendar day."""
    return ops.daily_watch_time(load_plays(spark, data_dir))


# Plays parsed from INFO lines: four fields after trailing pipes are removed, the
# third starting Play:Movie_, and three signed ASCII integers within 64 bits.
PLAYS_CTE = r"""
play_fields AS (
  SELECT value,
         string_split(regexp_replace(substr(value, strpos(value, ' ') + 1), '\|+$', ''), '|') AS f
  FROM server_log
  WHERE starts_with(value, '[INFO]') AND strpos(value, ' ') > 0
),
play_candidates AS (
  SELECT value, len(f) AS n, coalesce(starts_with(f[3], 'Play:Movie_'), false) AS is_play, f[1] AS timestamp,
         CASE WHEN regexp_full_match(replace(f[2], 'User:', ''), '[+-]?[0-9]+')
              THEN try_cast(replace(f[2], 'User:', '') AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(replace(f[3], 'Play:Movie_', ''), '[+-]?[0-9]+')
              THEN try_cast(replace(f[3], 'Play:Movie_', '') AS BIGINT) END AS movie_id,
         CASE WHEN regexp_full_match(replace(f[4], 'Dur:', ''), '[+-]?[0-9]+')
              THEN try_cast(replace(f[4], 'Dur:', '') AS BIGINT) END AS duration_watched
  FROM play_fields
),
plays AS (
  SELECT user_id, movie_id, duration_watched, timestamp
  FROM play_candidates
  WHERE n = 4 AND is_play AND user_id IS NOT NULL AND movie_id IS NOT NULL AND duration_watched IS NOT NULL
)"""

PARSE_PLAYS_SQL = "WITH " + PLAYS_CTE + " SELECT * FROM plays"

REJECTED_PLAY_LINES_SQL = (
    "WITH "
    + PLAYS_CTE
    + """
SELECT value, CASE WHEN n <> 4 THEN 'fields' ELSE 'number' END AS reason
FROM play_candidates
WHERE n >= 3 AND is_play
  AND NOT (n = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND duration_watched IS NOT NULL)"""
)

DISTINCT_PLAYS_SQL = "WITH " + PLAYS_CTE + " SELECT DISTINCT * FROM plays"

PREVIEW_SQL = (
    "WITH " + PLAYS_CTE + " SELECT * FROM plays ORDER BY user_id, timestamp, movie_id, duration_watched LIMIT 5"
)

TOP_TITLES_SQL = (
    "WITH "
    + PLAYS_CTE
    + """
SELECT movie_id, count(*) AS plays, CAST(sum(duration_watched) AS BIGINT) AS total_minutes
FROM plays GROUP BY movie_id ORDER BY total_minutes DESC, movie_id LIMIT 10"""
)

# Calendar day of exact yyyy-MM-dd HH:mm:ss text naming a real time, else null.
EXACT_DAY_EXPR = """CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
       THEN CAST(substr(timestamp, 1, 10) AS DATE) END"""

DAILY_WATCH_TIME_SQL = (
    "WITH "
    + PLAYS_CTE
    + """
SELECT """
    + EXACT_DAY_EXPR
    + """ AS day,
       count(*) AS plays, CAST(sum(duration_watched) AS BIGINT) AS total_minutes,
       count(DISTINCT user_id) AS viewers
FROM plays GROUP BY ALL"""
)
