"""Play records: parsing ``[INFO]`` play lines and plain per-play reports.

A play line reads ``[INFO] <timestamp>|User:<user>|Play:Movie_<title>|Dur:<minutes>``.
A line yields a play when the text after its first space, with trailing ``|``
removed, has exactly four ``|`` fields, the third starts ``Play:Movie_``, and the
three numbers are signed ASCII integers within 64 bits.  The timestamp stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.text import play_fields, strict_long
from reelflow.functions.timeparse import exact_day
from reelflow.functions.totals import checked_sum

INFO_PREFIX = "[INFO]"
PLAY_MARK = "Play:Movie_"
PLAY_FIELD_COUNT = 4
PLAY_ORDER = ("user_id", "timestamp", "movie_id", "duration_watched")


def play_candidates(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines (and the ``keep`` columns) with their field count, play mark,
    timestamp and the three numbers.

    The split happens once per line, and the results come out of a one-row
    generator: filters written on them later cannot be pushed below it, so they
    never copy the parse into the scan.
    """
    fields = F.col("_fields")
    staged = lines.select("value", *keep, play_fields(F.col("value")).alias("_fields"))
    parsed = F.struct(
        F.col("value"),
        *[F.col(c) for c in keep],
        F.size(fields).alias("_n"),
        F.coalesce(F.get(fields, 2).startswith(PLAY_MARK), F.lit(False)).alias("_is_play"),
        F.get(fields, 0).alias("timestamp"),
        strict_long(F.replace(F.get(fields, 1), F.lit("User:"), F.lit(""))).alias("user_id"),
        strict_long(F.replace(F.get(fields, 2), F.lit(PLAY_MARK), F.lit(""))).alias("movie_id"),
        strict_long(F.replace(F.get(fields, 3), F.lit("Dur:"), F.lit(""))).alias("duration_watched"),
    )
    return staged.select(F.inline(F.array(parsed)))


def parsed_play():
    """True for candidates that parse into a play."""
    return (
        (F.col("_n") == PLAY_FIELD_COUNT)
        & F.col("_is_play")
        & F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("duration_watched").isNotNull()
    )


def parse_plays(info: DataFrame) -> DataFrame:
    """Typed plays ``user_id, movie_id, duration_watched, timestamp`` from INFO lines.

    One row per qualifying line; repeated lines give repeated rows.
    """
    return play_candidates(info).where(parsed_play()).select("user_id", "movie_id", "duration_watched", "timestamp")


def with_play_flag(lines: DataFrame, name: str = "is_play") -> DataFrame:
    """Adds ``name``: true for lines that parse into a play, every column kept."""
    others = tuple(c for c in lines.columns if c != "value")
    flag = F.col("value").startswith(INFO_PREFIX) & parsed_play()
    return play_candidates(lines, others).select(*lines.columns, F.coalesce(flag, F.lit(False)).alias(name))


def play_title_or_null(info: DataFrame, with_minutes: bool = False) -> DataFrame:
    """One row per INFO line: its play's ``movie_id``, or null when it is not a
    play; with ``with_minutes`` also the play's ``duration_watched``."""
    columns = [F.when(parsed_play(), F.col("movie_id")).alias("movie_id")]
    if with_minutes:
        columns.append(F.when(parsed_play(), F.col("duration_watched")).alias("duration_watched"))
    return play_candidates(info).select(*columns)


def rejection_reason():
    """Why a candidate that looks like a play fails to parse, otherwise null."""
    reason = F.when(F.col("_n") != PLAY_FIELD_COUNT, F.lit("fields")).otherwise(F.lit("number"))
    return F.when((F.col("_n") >= 3) & F.col("_is_play") & ~parsed_play(), reason)


def rejected_play_lines(info: DataFrame) -> DataFrame:
    """INFO lines that look like plays but fail parsing, with a ``reason``.

    Looks like a play: at least three fields and a third one starting
    ``Play:Movie_``.  ``reason`` is ``fields`` when the field count is not four,
    otherwise ``number``.
    """
    reasoned = play_candidates(info).select("value", rejection_reason().alias("reason"))
    return reasoned.where(F.col("reason").isNotNull())


def distinct_plays(plays: DataFrame) -> DataFrame:
    """Each distinct play once; timestamps compare as exact text."""
    return plays.dropDuplicates(["user_id", "movie_id", "duration_watched", "timestamp"])


def preview(df: DataFrame, n: int = 5, order_by=PLAY_ORDER) -> DataFrame:
    """The first ``n`` rows in the ``order_by`` order (a top-n, not a full sort).

    The default order is total for plays, so the result is repeatable; with
    ``order_by=None`` any ``n`` rows are returned.
    """
    if order_by is None:
        return df.limit(n)
    return df.orderBy(*order_by).limit(n)


def top_titles(plays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles with the most minutes watched; ties go to the smaller id."""
    totals = plays.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("plays"), checked_sum("duration_watched").alias("total_minutes")
    )
    return totals.orderBy(F.desc("total_minutes"), F.asc("movie_id")).limit(k)


def daily_watch_time(plays: DataFrame) -> DataFrame:
    """Plays, minutes and distinct viewers per calendar day of the play start.

    Timestamps that are not exact ``yyyy-MM-dd HH:mm:ss`` real times form the null
    day.
    """
    return plays.groupBy(exact_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        checked_sum("duration_watched").alias("total_minutes"),
        F.countDistinct("user_id").alias("viewers"),
    )
