"""Catalog-quality operators: price cleaning, null and duplicate profiles, fills.

They run on the rows of the catalog reader.  Duplicates are judged on all six
columns with two nulls counting as equal, the way ``GROUP BY`` and ``DISTINCT``
compare rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow import schemas
from reelflow.functions.price import price_decimal, price_number
from reelflow.functions.text import PIPE, lower_ascii, upper_ascii

GENRE_PLACEHOLDER = "-Unknown-"

# A date written yyyy-MM-dd, and one written dd/MM/yyyy.
DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def clean_price(catalog: DataFrame, column: str = "subscription_price") -> DataFrame:
    """Replace the price text with a double; unreadable prices become null."""
    return catalog.withColumn(column, price_number(F.col(column)))


def fill_genres(catalog: DataFrame, value: str = GENRE_PLACEHOLDER) -> DataFrame:
    """Replace null ``genres`` with ``value``; other fields stay unchanged."""
    return catalog.withColumn("genres", F.coalesce(F.col("genres"), F.lit(value)))


def unreadable_prices(catalog: DataFrame, column: str = "subscription_price") -> DataFrame:
    """Rows whose price text is present but does not read as a number, for fixing
    at the source: ``id, title`` and the price text as written."""
    text = F.col(column)
    return catalog.where(text.isNotNull() & price_number(text).isNull()).select("id", "title", column)


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name, null_count`` for each column, from a single aggregate."""
    names = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in names])
    return counts.unpivot([], names, "column_name", "null_count")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, nulls comparing equal."""
    return df.dropDuplicates()


def _row_versions(df: DataFrame) -> DataFrame:
    """One row per distinct row with ``_copies``, the number of times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_report(df: DataFrame) -> DataFrame:
    """One row: ``total_rows``, ``unique_rows`` and the surplus ``duplicate_rows``."""
    counted = _row_versions(df).agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("unique_rows"),
    )
    return counted.select(
        "total_rows", "unique_rows", (F.col("total_rows") - F.col("unique_rows")).alias("duplicate_rows")
    )


def price_totals(catalog: DataFrame, column: str = "subscription_price") -> DataFrame:
    """Total of the price text read as doubles and as exact two-place decimals.

    ``total_double`` depends on summation order in its last bits; compare it after
    rounding.  ``priced_rows`` counts readable prices.  Both totals are null when no
    price is readable.
    """
    text = F.col(column)
    return catalog.agg(
        F.sum(price_number(text)).alias("total_double"),
        F.sum(price_decimal(text)).alias("total_decimal"),
        F.count(price_number(text)).alias("priced_rows"),
    )


def duplicate_catalog_ids(clean: DataFrame) -> DataFrame:
    """Ids held by more than one row: ``row_count`` and distinct ``version_count``."""
    versions = _row_versions(clean).where(F.col("id").isNotNull())
    per_id = versions.groupBy("id").agg(
        F.sum("_copies").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("version_count")
    )
    return per_id.where(F.col("row_count") > 1)


def catalog_version_diff(clean: DataFrame) -> DataFrame:
    """For ids with conflicting versions, the fields that differ between them: one
    row per (id, column) with ``distinct_values``, the number of different values
    among the versions, a missing value counting as one of them."""
    versions = distinct_rows(clean).where(F.col("id").isNotNull())
    conflicted = versions.groupBy("id").agg(F.count(F.lit(1)).alias("_versions")).where(F.col("_versions") > 1)
    fields = [c for c in clean.columns if c != "id"]
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("_value")) for c in fields])
    )
    long = versions.join(conflicted.select("id"), "id", "left_semi").select("id", cells.alias("cell")).select(
        "id", "cell.*"
    )
    counted = long.groupBy("id", "column_name").agg(
        (F.countDistinct("_value") + F.max(F.when(F.col("_value").isNull(), 1).otherwise(0))).alias("distinct_values")
    )
    return counted.where(F.col("distinct_values") > 1).select(
        "id", "column_name", F.col("distinct_values").cast("bigint").alias("distinct_values")
    )


def clean_catalog(catalog: DataFrame, genre_placeholder: str = GENRE_PLACEHOLDER) -> DataFrame:
    """Prices as numbers, missing genres filled, each distinct row once.

    Conflicting versions of an id all stay; a row with a null id stays.
    """
    return distinct_rows(fill_genres(clean_price(catalog), genre_placeholder))


def title_dimension(clean: DataFrame, genre_placeholder: str = GENRE_PLACEHOLDER) -> DataFrame:
    """One whole row per non-null id: the version with the fewest missing fields.

    Of equally complete versions the first one by its fields from left to right is kept,
    missing ones last, so the choice does not depend on the order of the rows.
    """
    fields = [c for c in clean.columns if c != "id"]
    missing = F.lit(0)
    for c in fields:
        unknown = F.col(c).isNull()
        if c == "genres":
            unknown = unknown | (F.col(c) == genre_placeholder)
        missing = missing + unknown.cast("int")
    order = [missing]
    for c in fields:
        order += [F.col(c).isNull(), F.col(c)]
    best = F.min_by(F.struct(*clean.columns), F.struct(*[o.alias(f"o{k}") for k, o in enumerate(order)])).alias("best")
    return clean.where(F.col("id").isNotNull()).groupBy("id").agg(best).select("best.*")


def standard_titles(titles: DataFrame, genre_placeholder: str = GENRE_PLACEHOLDER) -> DataFrame:
    """Titles with genres as a sorted list of lower-case names, release dates as dates and
    countries in upper case; what cannot be read becomes null, and a title without genres
    has the placeholder as its only one."""
    names = F.transform(F.split("genres", PIPE), lambda g: lower_ascii(F.trim(g)))
    named = F.array_sort(F.array_distinct(F.filter(names, lambda g: g != "")))
    text = F.trim("release_date")
    day_first = F.regexp_replace(text, DAY_FIRST, "$3-$2-$1")
    released = F.when(day_first.rlike(DATE_SHAPE), day_first.try_cast("date"))
    return titles.select(
        "id",
        "title",
        F.when((F.size(named) > 0) & (F.col("genres") != genre_placeholder), named).otherwise(F.array(F.lit(genre_placeholder))).alias("genres"),
        "subscription_price",
        released.alias("release_date"),
        F.nullif(upper_ascii(F.trim("country")), F.lit("")).alias("country"),
    )


def catalog_quality_summary(catalog: DataFrame, genre_placeholder: str = GENRE_PLACEHOLDER) -> DataFrame:
    """One summary row of the catalog-quality job, from a single shuffle.

    Rows are first grouped on all six cleaned columns (which gives the distinct
    rows); nulls, copies and price totals are then summed over those groups.
    """
    text_price = F.col("subscription_price")
    cleaned = catalog.select(
        *[c for c in schemas.CATALOG_COLUMNS if c != "subscription_price"],
        price_number(text_price).alias("subscription_price"),
        price_decimal(text_price).alias("_price_decimal"),
    )
    groups = cleaned.groupBy(*schemas.CATALOG_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.sum("subscription_price").alias("_sum_double"),
        F.sum("_price_decimal").alias("_sum_decimal"),
    )

    def nulls(column: str):
        return F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_copies"))), F.lit(0)).cast("bigint")

    filled = fill_genres(groups.withColumn("_raw_genres", F.col("genres")), genre_placeholder)
    summary = filled.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("unique_rows"),
        nulls("id").alias("null_id"),
        nulls("title").alias("null_title"),
        nulls("_raw_genres").alias("null_genres"),
        nulls("subscription_price").alias("null_price"),
        nulls("release_date").alias("null_release_date"),
        nulls("country").alias("null_country"),
        nulls("genres").alias("null_genres_after_fill"),
        F.sum("_sum_double").alias("total_double"),
        F.sum("_sum_decimal").cast("decimal(22,2)").alias("total_decimal"),
    )
    return summary.select(
        "total_rows",
        "unique_rows",
        (F.col("total_rows") - F.col("unique_rows")).alias("duplicate_rows"),
        "null_id",
        "null_title",
        "null_genres",
        "null_price",
        "null_release_date",
        "null_country",
        "null_genres_after_fill",
        "total_double",
        "total_decimal",
    )
