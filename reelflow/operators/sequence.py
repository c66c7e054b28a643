"""Per-user play order that stays parallel when one user holds much of the data.

Binge detection compares each play with the play just before it in the user's order
(timestamp text, then title, then duration).  A plain window per user would sort all
plays of a shared account in one task, so every user's plays are cut into slices: one
for each minute of the timestamp text.  A timestamp too short to name a minute, such as
an unreadable one, is cut by title as well.  Slices follow the user's order, so each is
sorted on its own, and its last play is handed to the first play of the user's next
slice.  The table that carries these plays has one row per slice: at most one per minute
of the log's time span for any user, however many plays there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Length of the timestamp prefix that names a slice: yyyy-MM-dd HH:mm.
SLICE_PREFIX = 16

# The order of plays within a user.
PLAY_SEQUENCE = ("timestamp", "movie_id", "duration_watched")

SLICE = "_slice"


def with_slices(plays: DataFrame) -> DataFrame:
    """Adds ``_slice``, whose order agrees with that of the user's plays.

    Plays have a user; saying so here gives both readers of the rows the same filter,
    and with it the same scan and shuffle.
    """
    ts = F.col("timestamp")
    beyond = F.length(ts) > SLICE_PREFIX
    title = F.when(beyond, F.lit(0).cast("bigint")).otherwise(F.col("movie_id"))
    # Of two texts with the same prefix, the one that goes on comes later.
    key = F.struct(F.substring(ts, 1, SLICE_PREFIX).alias("minute"), beyond.alias("beyond"), title.alias("title"))
    return plays.where(F.col("user_id").isNotNull()).withColumn(SLICE, key)


def _window(tie_break: Sequence[str] = ()) -> Window:
    return Window.partitionBy("user_id", SLICE).orderBy(*PLAY_SEQUENCE, *tie_break)


def _carried(staged: DataFrame, tail: Column, combine) -> DataFrame:
    """Per (user, slice) the value ``_before`` that earlier slices hand on.

    ``tail`` is taken from each slice's last row, and ``combine`` turns it into the
    carried value over the user's slices in order.
    """
    tails = staged.where("_slice_tail").select("user_id", SLICE, tail.alias("_tail"))
    over_slices = Window.partitionBy("user_id").orderBy(SLICE)
    return tails.select("user_id", SLICE, combine(F.col("_tail"), over_slices).alias("_before"))


def _previous(tail: Column, over: Window) -> Column:
    return F.lag(tail).over(over)


def _sum_of_earlier(tail: Column, over: Window) -> Column:
    return F.sum(tail).over(over.rowsBetween(Window.unboundedPreceding, -1))


def previous_values(rows: DataFrame, carry: Mapping[str, str]) -> DataFrame:
    """Adds to sliced rows, for each ``new name -> source column`` of ``carry``, the source
    value of the play just before in the user's order (null for the user's first play)."""
    w = _window()
    staged = rows.select(
        "*",
        *[F.lag(source).over(w).alias(name) for name, source in carry.items()],
        (F.row_number().over(w) == 1).alias("_slice_head"),
        F.lead(F.lit(1)).over(w).isNull().alias("_slice_tail"),
    )
    # The whole row is carried: both branches then read the same columns and share one shuffle.
    before = _carried(staged, F.struct(*rows.columns), _previous)
    joined = staged.join(before, ["user_id", SLICE], "left")
    return joined.select(
        *rows.columns,
        *[
            F.when(F.col("_slice_head"), F.col("_before").getField(source)).otherwise(F.col(name)).alias(name)
            for name, source in carry.items()
        ],
    )


def running_count(rows: DataFrame, mark: Column, name: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """Adds ``name`` to sliced rows: how many plays at or before each play, in the user's
    order, have ``mark`` true.

    Plays equal in the order are ranked by ``tie_break``; when ``mark`` was derived
    from a previous window, pass the previous play's order key, so that among equal
    plays the one that followed a different play comes first, as it did there.
    """
    w = _window(tie_break)
    hits = F.when(mark, F.lit(1)).otherwise(F.lit(0))
    local = F.sum(hits).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = rows.select("*", local.alias("_local"), F.lead(F.lit(1)).over(w).isNull().alias("_slice_tail"))
    before = _carried(staged, F.col("_local"), _sum_of_earlier)
    joined = staged.join(before, ["user_id", SLICE], "left")
    return joined.select(*rows.columns, (F.col("_local") + F.coalesce(F.col("_before"), F.lit(0))).alias(name))
