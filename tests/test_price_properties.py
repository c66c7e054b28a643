"""Price reading against a plain Python model, on generated price text.

The generated prices are made up for the test: numbers with dollar signs, white
space, signs, exponents, separators and stray text.
"""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelflow.functions.price import price_decimal, price_number

_NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_EDGE_SPACE = re.compile(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$")


def _clean(text):
    return _EDGE_SPACE.sub("", text.replace("$", ""))


def model_double(text):
    cleaned = _clean(text)
    return float(cleaned) if _NUMBER.fullmatch(cleaned) else None


def model_decimal(text):
    cleaned = _clean(text)
    if not _NUMBER.fullmatch(cleaned):
        return None
    try:
        value = Decimal(cleaned).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal("1e10") else None


@st.composite
def prices(draw):
    whole = draw(st.integers(min_value=0, max_value=10**11))
    cents = draw(st.integers(min_value=0, max_value=9999))
    text = f"{whole}.{cents:04d}" if draw(st.booleans()) else str(whole)
    if draw(st.booleans()):
        text = draw(st.sampled_from(["$", "$$", " $", "-", "+"])) + text
    if draw(st.booleans()):
        text = text + draw(st.sampled_from(["", " ", "e2", "E-3", ",00", "x", "\t"]))
    return text


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(prices(), min_size=1, max_size=40))
def test_prices_match_the_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    rows = df.select(price_number(F.col("p")).alias("d"), price_decimal(F.col("p")).alias("x")).collect()
    assert [r.d for r in rows] == [model_double(t) for t in texts]
    assert [r.x for r in rows] == [model_decimal(t) for t in texts]
