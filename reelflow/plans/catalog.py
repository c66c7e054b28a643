"""Catalog-quality reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.operators import catalog as ops
from reelflow.plans.inputs import catalog_lines, raw_catalog
from reelflow.sources import catalog_csv


def read_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records with the declared six-column schema, malformed ones dropped."""
    return raw_catalog(spark, data_dir)


def malformed_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines dropped as malformed, for inspection."""
    return catalog_csv.malformed_catalog_lines(catalog_lines(spark, data_dir))


def clean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records with prices as doubles."""
    return ops.clean_price(raw_catalog(spark, data_dir))


def fill_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-cleaned catalog records with missing genres filled."""
    return ops.fill_genres(clean_price(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the price-cleaned catalog."""
    return ops.null_profile(clean_price(spark, data_dir))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct price-cleaned catalog row once."""
    return ops.distinct_rows(clean_price(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows, distinct rows and surplus copies."""
    return ops.duplicate_report(clean_price(spark, data_dir))


def price_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All catalog prices totalled as doubles and as exact decimals."""
    return ops.price_totals(raw_catalog(spark, data_dir))


def duplicate_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids held by more than one catalog row, with their distinct versions."""
    return ops.duplicate_catalog_ids(clean_price(spark, data_dir))


def unreadable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows whose price text is present but unreadable."""
    return ops.unreadable_prices(raw_catalog(spark, data_dir))


def catalog_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that differ between conflicting versions of a catalog id."""
    return ops.catalog_version_diff(ops.clean_price(raw_catalog(spark, data_dir)))


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalog: numeric prices, genres filled, exact duplicates removed."""
    return ops.clean_catalog(raw_catalog(spark, data_dir))


def title_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalog id: its most complete version."""
    return ops.title_dimension(ops.clean_catalog(raw_catalog(spark, data_dir)))



# Catalog records from CSV lines: header and empty lines skipped; a line is kept
# when its double quotes match and it has six fields (commas between quotes do not
# count) and an empty or signed 64-bit integer id.
CATALOG_CTE = r"""
catalog_records AS (
  SELECT value,
         CASE WHEN (length(value) - length(replace(value, '"', ''))) % 2 = 0
              THEN list_transform(regexp_extract_all(',' || value, ',([^,"]*(?:"[^"]*"[^,"]*)*)', 1),
                                  lambda x: nullif(CASE WHEN regexp_full_match(x, '"[^"]*"') THEN substr(x, 2, length(x) - 2)
                                                   ELSE x END, ''))
         END AS f
  FROM catalog_lines
  WHERE value <> 'id,title,genres,subscription_price,release_date,country' AND value <> ''
),
catalog_checked AS (
  SELECT value, f,
         coalesce(f IS NOT NULL AND len(f) = 6
                  AND (f[1] IS NULL OR (regexp_full_match(f[1], '[+-]?[0-9]+')
                                        AND try_cast(f[1] AS BIGINT) IS NOT NULL)), false) AS ok
  FROM catalog_records
),
catalog AS (
  SELECT try_cast(f[1] AS BIGINT) AS id, f[2] AS title, f[3] AS genres, f[4] AS subscription_price,
         f[5] AS release_date, f[6] AS country
  FROM catalog_checked WHERE ok
)"""

# Price text without $ and surrounding white space.
_PRICE_TEXT = r"regexp_replace(replace(subscription_price, '$', ''), '^\s+|\s+$', '', 'g')"
_PRICE_SHAPE = r"regexp_full_match(" + _PRICE_TEXT + r", '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')"
PRICE_DOUBLE_EXPR = "CASE WHEN " + _PRICE_SHAPE + " THEN try_cast(" + _PRICE_TEXT + " AS DOUBLE) END"
PRICE_DECIMAL_EXPR = "CASE WHEN " + _PRICE_SHAPE + " THEN try_cast(" + _PRICE_TEXT + " AS DECIMAL(12,2)) END"

CLEAN_PRICE_CTE = (
    CATALOG_CTE
    + """,
clean_price AS (
  SELECT id, title, genres, """
    + PRICE_DOUBLE_EXPR
    + """ AS subscription_price, release_date, country
  FROM catalog
)"""
)

READ_CATALOG_CSV_SQL = "WITH " + CATALOG_CTE + " SELECT * FROM catalog"

MALFORMED_CATALOG_LINES_SQL = "WITH " + CATALOG_CTE + " SELECT value FROM catalog_checked WHERE NOT ok"

CLEAN_PRICE_SQL = "WITH " + CLEAN_PRICE_CTE + " SELECT * FROM clean_price"

FILL_GENRES_SQL = (
    "WITH "
    + CLEAN_PRICE_CTE
    + """
SELECT id, title, coalesce(genres, '-Unknown-') AS genres, subscription_price, release_date, country
FROM clean_price"""
)

NULL_PROFILE_SQL = (
    "WITH "
    + CLEAN_PRICE_CTE
    + """
SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_count FROM clean_price
UNION ALL SELECT 'title', count(*) FILTER (WHERE title IS NULL) FROM clean_price
UNION ALL SELECT 'genres', count(*) FILTER (WHERE genres IS NULL) FROM clean_price
UNION ALL SELECT 'subscription_price', count(*) FILTER (WHERE subscription_price IS NULL) FROM clean_price
UNION ALL SELECT 'release_date', count(*) FILTER (WHERE release_date IS NULL) FROM clean_price
UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL) FROM clean_price"""
)

DISTINCT_ROWS_SQL = "WITH " + CLEAN_PRICE_CTE + " SELECT DISTINCT * FROM clean_price"

DUPLICATE_REPORT_SQL = (
    "WITH "
    + CLEAN_PRICE_CTE
    + """
SELECT (SELECT count(*) FROM clean_price) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_price)) AS unique_rows,
       (SELECT count(*) FROM clean_price) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_price))
         AS duplicate_rows"""
)

PRICE_TOTALS_SQL = (
    "WITH "
    + CATALOG_CTE
    + """
SELECT sum("""
    + PRICE_DOUBLE_EXPR
    + """) AS total_double,
       CAST(sum("""
    + PRICE_DECIMAL_EXPR
    + """) AS DECIMAL(22,2)) AS total_decimal,
       count("""
    + PRICE_DOUBLE_EXPR
    + """) AS priced_rows
FROM catalog"""
)

DUPLICATE_CATALOG_IDS_SQL = (
    "WITH "
    + CLEAN_PRICE_CTE
    + """
SELECT id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS version_count
FROM (SELECT id, title, genres, subscription_price, release_date, country, count(*) AS copies
      FROM clean_price GROUP BY ALL)
WHERE id IS NOT NULL
GROUP BY id HAVING sum(copies) > 1"""
)

CLEAN_CATALOG_CTE = (
    CLEAN_PRICE_CTE
    + """,
clean_catalog AS (
  SELECT DISTINCT id, title, coalesce(genres, '-Unknown-') AS genres, subscription_price, release_date, country
  FROM clean_price
)"""
)

CLEAN_CATALOG_SQL = "WITH " + CLEAN_CATALOG_CTE + " SELECT * FROM clean_catalog"

CATALOG_QUALITY_SQL = (
    "WITH "
    + CLEAN_PRICE_CTE
    + """
SELECT (SELECT count(*) FROM clean_price) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_price)) AS unique_rows,
       (SELECT count(*) FROM clean_price) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_price))
         AS duplicate_rows,
       (SELECT count(*) FILTER (WHERE id IS NULL) FROM clean_price) AS null_id,
       (SELECT count(*) FILTER (WHERE title IS NULL) FROM clean_price) AS null_title,
       (SELECT count(*) FILTER (WHERE genres IS NULL) FROM clean_price) AS null_genres,
       (SELECT count(*) FILTER (WHERE subscription_price IS NULL) FROM clean_price) AS null_price,
       (SELECT count(*) FILTER (WHERE release_date IS NULL) FROM clean_price) AS null_release_date,
       (SELECT count(*) FILTER (WHERE country IS NULL) FROM clean_price) AS null_country,
       (SELECT count(*) FILTER (WHERE coalesce(genres, '-Unknown-') IS NULL) FROM clean_price)
         AS null_genres_after_fill,
       (SELECT sum("""
    + PRICE_DOUBLE_EXPR
    + """) FROM catalog) AS total_double,
       (SELECT CAST(sum("""
    + PRICE_DECIMAL_EXPR
    + """) AS DECIMAL(22,2)) FROM catalog) AS total_decimal"""
)

UNREADABLE_PRICES_SQL = (
    "WITH "
    + CATALOG_CTE
    + """
SELECT id, title, subscription_price FROM catalog
WHERE subscription_price IS NOT NULL AND ("""
    + PRICE_DOUBLE_EXPR
    + """) IS NULL"""
)

CATALOG_VERSION_DIFF_SQL = (
    "WITH "
    + CLEAN_PRICE_CTE
    + """,
versions AS (SELECT DISTINCT * FROM clean_price WHERE id IS NOT NULL),
conflicted AS (SELECT * FROM versions WHERE id IN (SELECT id FROM versions GROUP BY id HAVING count(*) > 1)),
cells AS (
  SELECT id, 'title' AS column_name, title AS v FROM conflicted
  UNION ALL SELECT id, 'genres', genres FROM conflicted
  UNION ALL SELECT id, 'subscription_price', CAST(subscription_price AS VARCHAR) FROM conflicted
  UNION ALL SELECT id, 'release_date', release_date FROM conflicted
  UNION ALL SELECT id, 'country', country FROM conflicted
)
SELECT id, column_name, CAST(count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values
FROM cells GROUP BY id, column_name
HAVING count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) > 1"""
)

TITLE_DIMENSION_SQL = (
    "WITH "
    + CLEAN_CATALOG_CTE
    + """
SELECT * FROM clean_catalog WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY
  (title IS NULL)::INT + (genres = '-Unknown-')::INT + (subscription_price IS NULL)::INT + (release_date IS NULL)::INT
    + (country IS NULL)::INT,
  title NULLS LAST, genres NULLS LAST, subscription_price NULLS LAST, release_date NULLS LAST, country NULLS LAST) = 1"""
)

# One standardised row per title: genre lists, dates and upper-case countries.
STANDARD_TITLES_SQL = (
    "WITH titles AS ("
    + TITLE_DIMENSION_SQL
    + r"""),
read AS (
  SELECT *, trim(release_date, ' ') AS day,
         list_sort(list_distinct(list_filter(
           [translate(trim(g, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') for g in string_split(genres, '|')],
           lambda g: g <> ''))) AS names
  FROM titles
)
SELECT id, title, CASE WHEN len(names) > 0 AND genres <> '-Unknown-' THEN names ELSE ['-Unknown-'] END AS genres, subscription_price,
       CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(day AS DATE)
            WHEN regexp_full_match(day, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN try_cast(substr(day, 7, 4) || '-' || substr(day, 4, 2) || '-' || substr(day, 1, 2) AS DATE) END AS release_date,
       nullif(translate(trim(country, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS country
FROM read"""
)
