"""Column expressions that read the timestamp text of log lines.

Timestamps stay text in every data set; they are read on use.  Two readers exist
because two questions are asked of them: the exact instant (for pauses between
plays) and the calendar year (for the warehouse partitions).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an exact wall-clock time, yyyy-MM-dd HH:mm:ss with two-digit fields.
EXACT_TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Shape of text that starts with a calendar date: a four-digit year, optionally a
# one- or two-digit month, optionally a day, optionally a space or T and anything.
DATE_PREFIX_SHAPE = r"(?s)\A[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\z"


def exact_time(ts: Column, tz: str = "UTC") -> Column:
    """The instant of ``yyyy-MM-dd HH:mm:ss`` text read as wall-clock time in ``tz``.

    Null unless the text has exactly that shape and names a real time.  The zone is
    part of the parsed text, so the session time zone has no effect.
    """
    parsed = F.try_to_timestamp(F.concat(ts, F.lit(" " + tz)), F.lit("yyyy-MM-dd HH:mm:ss VV"))
    return F.when(ts.rlike(EXACT_TIME_SHAPE), parsed)


def epoch_seconds(ts: Column, tz: str = "UTC") -> Column:
    """Seconds since 1970-01-01 00:00:00 UTC of :func:`exact_time`, as a bigint."""
    return F.unix_seconds(exact_time(ts, tz))


def exact_day(ts: Column) -> Column:
    """Calendar date of exact ``yyyy-MM-dd HH:mm:ss`` text that names a real time."""
    return F.when(exact_time(ts).isNotNull(), F.substring(ts, 1, 10).try_cast("date"))


def leading_year(ts: Column) -> Column:
    """Year of the calendar date the text starts with, or null.

    A year alone or a year and month count; an impossible date such as
    ``2026-02-30`` does not.
    """
    return F.when(ts.rlike(DATE_PREFIX_SHAPE), F.year(ts.try_cast("date")))
