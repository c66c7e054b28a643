"""The timestamp readers against plain Python models, on generated text.

The generated timestamps are made up for the test: valid times with random
mutations (impossible dates, short fields, separators, padding, suffixes).
"""

import calendar
import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelflow.functions.timeparse import epoch_seconds, leading_year

_DATE_PREFIX = re.compile(r"([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?", re.S)
_EXACT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def model_year(text):
    m = _DATE_PREFIX.fullmatch(text)
    if not m:
        return None
    year, month, day = int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1)
    try:
        datetime.date(year, month, day)
    except ValueError:
        return None
    return year


def model_epoch(text):
    if not _EXACT.fullmatch(text):
        return None
    try:
        moment = datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return calendar.timegm(moment.timetuple())


@st.composite
def timestamps(draw):
    year = draw(st.integers(min_value=1000, max_value=9999))
    month = draw(st.integers(min_value=0, max_value=13))
    day = draw(st.integers(min_value=0, max_value=32))
    hour = draw(st.integers(min_value=0, max_value=24))
    minute = draw(st.integers(min_value=0, max_value=60))
    shape = draw(st.sampled_from(["full", "short", "date", "month", "year", "T", "pad", "suffix"]))
    if shape == "full":
        return f"{year:04d}-{month:02d}-{day:02d} {hour:02d}:{minute:02d}:{minute % 60:02d}"
    if shape == "short":
        return f"{year}-{month}-{day} {hour}:{minute:02d}:00"
    if shape == "date":
        return f"{year:04d}-{month:02d}-{day:02d}"
    if shape == "month":
        return f"{year:04d}-{month}"
    if shape == "year":
        return f"{year:04d}"
    if shape == "T":
        return f"{year:04d}-{month:02d}-{day:02d}T{hour:02d}:{minute:02d}:00"
    if shape == "pad":
        return f" {year:04d}-{month:02d}-{day:02d} {hour:02d}:00:00"
    return f"{year:04d}-{month:02d}-{day:02d} {hour:02d}:00:00x"


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(timestamps(), min_size=1, max_size=40))
def test_timestamp_readers_match_the_models(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "ts string")
    got = [
        (r.ts, r.year, r.epoch)
        for r in df.select("ts", leading_year(F.col("ts")).alias("year"), epoch_seconds(F.col("ts")).alias("epoch")).collect()
    ]
    assert got == [(t, model_year(t), model_epoch(t)) for t in texts]
