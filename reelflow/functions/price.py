"""Column expressions that read catalog price text such as ``$9.99``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, and an
# optional exponent.  Thousands separators and decimal commas do not match.
DECIMAL_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Type of exact prices: two decimal places and up to ten integer digits.
PRICE_DECIMAL = "decimal(12,2)"


def price_text(text: Column) -> Column:
    """Price text with every ``$`` removed and white space trimmed at both ends."""
    return F.regexp_replace(F.regexp_replace(text, r"\$", ""), r"\A\s+|\s+\z", "")


def price_number(text: Column) -> Column:
    """The price as a double; null for anything that is not a plain number."""
    cleaned = price_text(text)
    return F.when(cleaned.rlike(DECIMAL_NUMBER), cleaned.try_cast("double"))


def price_decimal(text: Column) -> Column:
    """The price as an exact two-place decimal, rounded half up.

    Null for unreadable text and for prices with more than ten integer digits.
    """
    cleaned = price_text(text)
    return F.when(cleaned.rlike(DECIMAL_NUMBER), cleaned.try_cast(PRICE_DECIMAL))
