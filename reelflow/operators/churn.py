"""Which viewers are likely to stay away next week, learned from the weeks before."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.config import ensure_checkpoint_dir
from reelflow.functions.timeparse import epoch_seconds

WEEK = 7 * 24 * 3600

# What is known of a viewer at the end of a week with plays.
HABITS = ["quiet_days", "quiet_days_squared", "plays_log2", "was_there_before"]


def viewer_weeks(plays: DataFrame, cutoff: str, tz: str = "UTC") -> DataFrame:
    """One row per user and week with plays, counted back from ``cutoff`` (week 0 ends
    there), with the user's habits at the end of that week and ``away``, whether the next
    week has no play (unknown, thus of no use, for week 0).

    Habits are rounded (quiet time to hours, plays to powers of two), so that few
    combinations exist however many viewers there are.
    """
    ago = epoch_seconds(F.lit(cutoff), tz) - epoch_seconds(F.col("timestamp"), tz)
    past = plays.select("user_id", ago.alias("ago")).where("user_id is not null and ago > 0")
    weeks = past.groupBy("user_id", F.expr(f"(ago - 1) div {WEEK}").alias("week")).agg(F.min("ago").alias("last"), F.count(F.lit(1)).alias("plays"))
    in_time = Window.partitionBy("user_id").orderBy(F.desc("week"))
    quiet = F.expr(f"(last - week * {WEEK}) div 3600") / 24
    return weeks.select(
        "user_id",
        "week",
        quiet.alias("quiet_days"),
        (quiet * quiet).alias("quiet_days_squared"),
        F.floor(F.log2("plays")).cast("double").alias("plays_log2"),
        F.coalesce(F.lag("week").over(in_time) == F.col("week") + 1, F.lit(False)).cast("double").alias("was_there_before"),
        (~F.coalesce(F.lead("week").over(in_time) == F.col("week") - 1, F.lit(False))).cast("double").alias("away"),
    )


def viewer_churn(plays: DataFrame, cutoff: str = "2026-03-16 00:00:00", tz: str = "UTC") -> DataFrame:
    """``user_id, risk``: for each user with a play in the week before ``cutoff`` the
    probability that the week from ``cutoff`` on has none.

    A logistic regression learns it from all earlier weeks, whose outcome was known at the
    cutoff; later plays are not read.  It is fitted to the number of viewers per combination
    of habits, so its cost does not grow with the log.  Without earlier weeks every risk is
    one half.
    """
    ensure_checkpoint_dir(plays.sparkSession)
    weeks = viewer_weeks(plays, cutoff, tz).checkpoint()
    known = weeks.where("week > 0").groupBy(*HABITS, "away").agg(F.count(F.lit(1)).cast("double").alias("viewers"))
    # The fit reads this small table many times, always in the same order.
    known = known.orderBy(*HABITS, "away").checkpoint()
    current = weeks.where("week = 0")
    if known.isEmpty():
        return current.select("user_id", F.lit(0.5).alias("risk"))
    habits = VectorAssembler(inputCols=HABITS, outputCol="habits")
    regression = LogisticRegression(featuresCol="habits", labelCol="away", weightCol="viewers", family="binomial", regParam=1e-4)
    model = regression.fit(habits.transform(known))
    return model.transform(habits.transform(current)).select("user_id", vector_to_array("probability")[1].alias("risk"))
