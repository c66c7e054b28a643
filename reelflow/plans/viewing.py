"""Viewing reports over a data folder: the catalog join, genres, years, countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.operators import catalog as catalog_ops
from reelflow.operators import viewing as ops
from reelflow.plans.inputs import log_lines, raw_catalog
from reelflow.plans.inputs import plays as load_plays
from reelflow.plans.plays import PLAYS_CTE
from reelflow.plans.catalog import CATALOG_CTE, CLEAN_CATALOG_CTE


def enrich_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays joined to the raw catalog on ``movie_id = id``, both keys kept."""
    return ops.enrich_plays(load_plays(spark, data_dir), raw_catalog(spark, data_dir))


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined plays with one row per genre piece of their title."""
    return ops.explode_genres(enrich_plays(spark, data_dir))


def genre_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes watched per exact genre piece."""
    return ops.genre_minutes(load_plays(spark, data_dir), raw_catalog(spark, data_dir))


def top_genres(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` genres with the most minutes watched."""
    return ops.top_genres(genre_watch_time(spark, data_dir), k)


def genre_ranking_clean_catalog(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top genres by minutes with plays joined to the cleaned catalog."""
    cleaned = catalog_ops.clean_catalog(raw_catalog(spark, data_dir))
    return ops.top_genres(ops.genre_minutes(load_plays(spark, data_dir), cleaned), k)


def with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined plays with the year of their start."""
    return ops.with_year(enrich_plays(spark, data_dir))


def orphan_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays of titles missing from the catalog, per title."""
    return ops.orphan_plays(load_plays(spark, data_dir), raw_catalog(spark, data_dir))


def country_year_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, minutes and distinct viewers per play year and catalog country."""
    return ops.country_year_watch_time(load_plays(spark, data_dir), raw_catalog(spark, data_dir))


def approx_viewers_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewers per genre piece."""
    return ops.approx_viewers_by_genre(load_plays(spark, data_dir), raw_catalog(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of INFO lines, plays, catalog records and joined rows."""
    return ops.stage_counts(log_lines(spark, data_dir), raw_catalog(spark, data_dir))


ENRICHED_CTE = (
    PLAYS_CTE
    + ","
    + CATALOG_CTE
    + """,
enriched AS (
  SELECT p.user_id, p.movie_id, p.duration_watched, p.timestamp,
         c.id, c.title, c.genres, c.subscription_price, c.release_date, c.country
  FROM plays p JOIN catalog c ON p.movie_id = c.id
),
exploded AS (
  SELECT user_id, movie_id, duration_watched, timestamp, id, title,
         unnest(string_split(genres, '|')) AS genres, subscription_price, release_date, country
  FROM enriched WHERE genres IS NOT NULL
)"""
)

# Year of text starting with a real calendar date (year, year-month, or a full
# date optionally followed by a space or T and anything).
YEAR_EXPR = r"""CASE WHEN regexp_full_match(timestamp, '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?')
       AND try_strptime(regexp_extract(timestamp, '^[0-9]{4}', 0) || '-'
                        || lpad(coalesce(nullif(regexp_extract(timestamp, '^[0-9]{4}-([0-9]{1,2})', 1), ''), '1'), 2, '0')
                        || '-'
                        || lpad(coalesce(nullif(regexp_extract(timestamp, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1'),
                                2, '0'), '%Y-%m-%d') IS NOT NULL
  THEN CAST(substr(timestamp, 1, 4) AS INTEGER) END"""

ENRICH_PLAYS_SQL = "WITH " + ENRICHED_CTE + " SELECT * FROM enriched"

EXPLODE_GENRES_SQL = "WITH " + ENRICHED_CTE + " SELECT * FROM exploded"

GENRE_WATCH_TIME_SQL = (
    "WITH " + ENRICHED_CTE + " SELECT genres, CAST(sum(duration_watched) AS BIGINT) AS total_minutes "
    "FROM exploded GROUP BY genres"
)

TOP_GENRES_SQL = GENRE_WATCH_TIME_SQL + " ORDER BY total_minutes DESC, genres LIMIT 10"

GENRE_RANKING_SQL = TOP_GENRES_SQL

GENRE_RANKING_CLEAN_CATALOG_SQL = (
    "WITH "
    + PLAYS_CTE
    + ","
    + CLEAN_CATALOG_CTE
    + """
SELECT genres, CAST(sum(duration_watched) AS BIGINT) AS total_minutes
FROM (SELECT p.duration_watched, unnest(string_split(c.genres, '|')) AS genres
      FROM plays p JOIN clean_catalog c ON p.movie_id = c.id)
GROUP BY genres ORDER BY total_minutes DESC, genres LIMIT 10"""
)

WITH_YEAR_SQL = "WITH " + ENRICHED_CTE + " SELECT *, " + YEAR_EXPR + " AS year FROM enriched"

ORPHAN_PLAYS_SQL = (
    "WITH "
    + PLAYS_CTE
    + ","
    + CATALOG_CTE
    + """
SELECT movie_id, count(*) AS plays, CAST(sum(duration_watched) AS BIGINT) AS total_minutes
FROM plays
WHERE movie_id NOT IN (SELECT id FROM catalog WHERE id IS NOT NULL)
GROUP BY movie_id"""
)

COUNTRY_YEAR_WATCH_TIME_SQL = (
    "WITH "
    + ENRICHED_CTE
    + """
SELECT year, country, count(*) AS plays, CAST(sum(duration_watched) AS BIGINT) AS total_minutes,
       count(DISTINCT user_id) AS viewers
FROM (SELECT *, """
    + YEAR_EXPR
    + """ AS year FROM enriched)
GROUP BY year, country"""
)

STAGE_COUNTS_SQL = (
    "WITH "
    + PLAYS_CTE
    + ","
    + CATALOG_CTE
    + """
SELECT 'info_lines' AS stage, (SELECT count(*) FROM server_log WHERE starts_with(value, '[INFO]')) AS row_count
UNION ALL SELECT 'plays', (SELECT count(*) FROM plays)
UNION ALL SELECT 'catalog', (SELECT count(*) FROM catalog)
UNION ALL SELECT 'joined', (SELECT count(*) FROM plays p JOIN catalog c ON p.movie_id = c.id)"""
)
