"""Viewing reports that join plays to the catalog: genres, years, countries.

The join is an inner equi-join on ``movie_id = id`` keeping both keys: unknown
titles vanish and a title with k catalog rows gives k rows per play.

The catalog is a dimension table, but it grows with the service, so it is not
broadcast blindly: by default Spark's planner and adaptive execution decide, which
broadcasts it only when its measured size is under the broadcast threshold and
otherwise uses a shuffle join whose skewed partitions (popular titles) adaptive
execution splits.  Reports that only need sums per title pre-aggregate the plays
per title before the join, so the join sees one row per title instead of one per
play.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.functions.text import PIPE
from reelflow.functions.timeparse import leading_year
from reelflow.functions.totals import checked_sum

# Sketch size (log2 of buckets) for distinct-viewer estimates: a relative standard
# error of about 0.8%.
VIEWER_SKETCH_LG_K = 14


def enrich_plays(plays: DataFrame, catalog: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Plays joined to catalog rows on ``movie_id = id``; both keys kept.

    ``broadcast=True`` forces a broadcast of the catalog (only for a catalog of
    known small size), ``False`` forbids it, ``None`` lets Spark decide from sizes.
    """
    if broadcast is True:
        catalog = F.broadcast(catalog)
    elif broadcast is False:
        catalog = catalog.hint("merge")
    joined = plays.join(catalog, plays["movie_id"] == catalog["id"], "inner")
    return joined.select(*[plays[c] for c in plays.columns], *[catalog[c] for c in catalog.columns])


def explode_genres(df: DataFrame) -> DataFrame:
    """One row per ``|`` piece of ``genres``, replacing it; pieces are kept exactly.

    Empty, padded, lowercase and repeated pieces each give a row; null gives none.
    """
    return df.withColumn("genres", F.explode(F.split(F.col("genres"), PIPE)))


def genre_watch_time(exploded: DataFrame) -> DataFrame:
    """``total_minutes`` per exact genre piece."""
    return exploded.groupBy("genres").agg(checked_sum("duration_watched").alias("total_minutes"))


def top_genres(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` genres with the most minutes; ties by genre text ascending."""
    return totals.orderBy(F.desc("total_minutes"), F.asc("genres")).limit(k)


def with_year(df: DataFrame) -> DataFrame:
    """Adds ``year``, the year of the play's timestamp read as a date, or null."""
    return df.withColumn("year", leading_year(F.col("timestamp")).cast("int"))


def _catalog_genres(catalog: DataFrame) -> DataFrame:
    """``id, genres`` with one row per genre piece of every catalog row."""
    return explode_genres(catalog.select("id", "genres").where(F.col("id").isNotNull()))


def _per_title(frame: DataFrame, **aggregates: Column) -> DataFrame:
    return frame.groupBy("movie_id").agg(*[c.alias(n) for n, c in aggregates.items()])


def genre_minutes_of_titles(titles: DataFrame, catalog: DataFrame, minutes: str = "_minutes") -> DataFrame:
    """``genres, total_minutes`` from per-title minute sums (``movie_id`` and
    ``minutes``): each title's sum counts once per matching catalog row and genre
    piece, which equals summing the exploded join play by play."""
    joined = titles.join(_catalog_genres(catalog), F.col("movie_id") == F.col("id"), "inner")
    return joined.groupBy("genres").agg(checked_sum(minutes).alias("total_minutes"))


def genre_minutes(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """``genres, total_minutes`` as :func:`genre_watch_time` of the exploded join,
    with plays summed per title before the join."""
    return genre_minutes_of_titles(_per_title(plays, _minutes=checked_sum("duration_watched")), catalog)


def genre_plays_and_minutes(plays: DataFrame, catalog: DataFrame, prefix: str) -> DataFrame:
    """``genres, <prefix>_plays, <prefix>_minutes`` over the exploded join."""
    titles = _per_title(plays, _plays=F.count(F.lit(1)), _minutes=checked_sum("duration_watched"))
    joined = titles.join(_catalog_genres(catalog), F.col("movie_id") == F.col("id"), "inner")
    return joined.groupBy("genres").agg(
        F.sum("_plays").cast("bigint").alias(f"{prefix}_plays"),
        checked_sum("_minutes").alias(f"{prefix}_minutes"),
    )


def approx_viewers_by_genre(plays: DataFrame, catalog: DataFrame, lg_k: int = VIEWER_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct viewers per genre piece of the exploded join.

    One HyperLogLog sketch of viewers is built per title and the sketches of a
    genre's titles are merged, so plays never meet the catalog row by row and no
    group ever holds more than one sketch per title.
    """
    sketches = _per_title(plays, _viewers=F.hll_sketch_agg("user_id", lg_k))
    joined = sketches.join(_catalog_genres(catalog), F.col("movie_id") == F.col("id"), "inner")
    merged = joined.groupBy("genres").agg(F.hll_union_agg("_viewers").alias("_sketch"))
    return merged.select("genres", F.hll_sketch_estimate("_sketch").alias("viewers"))


def orphan_plays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays of titles with no catalog row: ``movie_id, plays, total_minutes``."""
    titles = _per_title(plays, plays=F.count(F.lit(1)), total_minutes=checked_sum("duration_watched"))
    known = catalog.select("id").where(F.col("id").isNotNull())
    return titles.join(known, F.col("movie_id") == F.col("id"), "left_anti")


def country_year_watch_time(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays, minutes and distinct viewers per (play year, catalog country).

    Plays are first reduced to one row per (title, year, viewer), which keeps the
    distinct count exact while the join sees far fewer rows.
    """
    reduced = plays.groupBy("movie_id", leading_year(F.col("timestamp")).cast("int").alias("year"), "user_id").agg(
        F.count(F.lit(1)).alias("_plays"), checked_sum("duration_watched").alias("_minutes")
    )
    countries = catalog.select("id", "country").where(F.col("id").isNotNull())
    joined = reduced.join(countries, F.col("movie_id") == F.col("id"), "inner")
    return joined.groupBy("year", "country").agg(
        F.sum("_plays").cast("bigint").alias("plays"),
        checked_sum("_minutes").alias("total_minutes"),
        F.countDistinct("user_id").alias("viewers"),
    )


def title_tallies(info: DataFrame) -> DataFrame:
    """Per parsed title (null for INFO lines that are not plays): ``_lines`` and the
    plays' ``_minutes``.  One small table from which both the genre ranking and the
    stage counts follow."""
    from reelflow.operators.plays import play_title_or_null

    return play_title_or_null(info, with_minutes=True).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_lines"), checked_sum("duration_watched").alias("_minutes")
    )


def stage_counts_of_titles(tallies: DataFrame, catalog: DataFrame) -> DataFrame:
    """``stage, row_count`` from :func:`title_tallies` and the catalog records."""
    per_id = catalog.groupBy("id").agg(F.count(F.lit(1)).alias("_rows"))
    matched = tallies.join(per_id, F.col("movie_id") == F.col("id"), "full_outer")
    counted = matched.agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("info_lines"),
        F.coalesce(F.sum(F.when(F.col("movie_id").isNotNull(), F.col("_lines"))), F.lit(0))
        .cast("bigint")
        .alias("plays"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("catalog"),
        F.coalesce(F.sum(F.col("_lines") * F.col("_rows")), F.lit(0)).cast("bigint").alias("joined"),
    )
    return counted.unpivot([], ["info_lines", "plays", "catalog", "joined"], "stage", "row_count")


def stage_counts(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows at each stage of the genre ranking: ``stage, row_count``.

    ``info_lines``, ``plays``, ``catalog`` and ``joined`` (plays times matching
    catalog rows), from one pass over the log: INFO lines are counted per parsed
    title (null for lines that are not plays), catalog rows per id, and the two
    small tables are matched with a full outer join.
    """
    from reelflow.operators.logs import info_lines

    return stage_counts_of_titles(title_tallies(info_lines(lines)), catalog)
