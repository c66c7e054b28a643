"""Whether viewers come back: their next play after an error, and week after week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.text import PIPE, strict_long
from reelflow.functions.timeparse import epoch_seconds, exact_day, exact_time
from reelflow.operators.sequence import SLICE_PREFIX

USER_LABEL = "User:"


def viewer_errors(coded: DataFrame) -> DataFrame:
    """Error records that name a viewer and an exact time: ``user_id, error_time, code``.

    The time is the first ``|`` field of the message and the viewer its first field that
    starts ``User:``.
    """
    fields = F.split("message", PIPE)
    labelled = F.get(F.filter(fields, lambda f: f.startswith(USER_LABEL)), 0)
    named = coded.select(
        strict_long(F.replace(labelled, F.lit(USER_LABEL), F.lit(""))).alias("user_id"),
        F.get(fields, 0).alias("error_time"),
        "code",
    )
    return named.where(F.col("user_id").isNotNull() & exact_time(F.col("error_time")).isNotNull())


def return_after_error(coded: DataFrame, plays: DataFrame) -> DataFrame:
    """Every viewer's error with ``next_play``, the viewer's first play at or after it, and
    ``minutes_to_play``; both are null if the viewer never came back.

    Errors and plays of a user are laid in one order and read backwards.  It is cut into
    minutes, and a table with one row per minute hands the first play of each to the minutes
    before it, so a shared account does not end up in one task.
    """
    errors = viewer_errors(coded).select("user_id", F.col("error_time").alias("time"), "code", F.lit(None).cast("string").alias("play"))
    played = plays.where(F.col("user_id").isNotNull() & exact_time(F.col("timestamp")).isNotNull())
    # Which of several plays at the same time is meant makes no difference.
    starts = played.select("user_id", F.col("timestamp").alias("time")).distinct()
    starts = starts.select("user_id", "time", F.lit(None).cast("string").alias("code"), F.col("time").alias("play"))
    # Exact times have the same order as their texts.
    events = errors.unionByName(starts).withColumn("minute", F.substring("time", 1, SLICE_PREFIX))
    backwards = Window.partitionBy("user_id", "minute").orderBy(F.desc("time"))
    # The frame takes in all events of the same time.
    here = F.min("play").over(backwards.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    later = Window.partitionBy("user_id").orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    minutes = events.groupBy("user_id", "minute").agg(F.min("play").alias("first"))
    carried = minutes.select("user_id", "minute", F.min("first").over(later).alias("later"))
    found = events.withColumn("here", here).where(F.col("play").isNull()).join(carried, ["user_id", "minute"])
    next_play = F.coalesce("here", "later")
    wait = (epoch_seconds(next_play) - epoch_seconds(F.col("time"))) / 60.0
    return found.select("user_id", F.col("time").alias("error_time"), "code", next_play.alias("next_play"), wait.alias("minutes_to_play"))


def viewer_retention(plays: DataFrame) -> DataFrame:
    """Per week in which users were first seen (``cohort_week``, its Monday) and number of
    weeks after it: ``viewers`` of the cohort with a play in that later week, and their
    ``share`` of the cohort."""
    week = F.trunc(exact_day(F.col("timestamp")), "week")
    active = plays.select("user_id", week.alias("week")).where("user_id is not null and week is not null").distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    since = active.withColumn("cohort_week", first)
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = since.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("viewers"))
    # All of a cohort are there in its first week.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("viewers"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("share", F.col("viewers") / size)
