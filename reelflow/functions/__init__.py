"""Column expressions for the text formats the jobs read.

All of them are compositions of built-in Spark functions: they stay in the JVM and
inside whole-stage code generation, with no Python on the per-row path.
"""

from reelflow.functions.csvtext import csv_fields
from reelflow.functions.price import price_decimal, price_number, price_text
from reelflow.functions.text import (
    first_labelled_field,
    level_of,
    message_of,
    play_fields,
    strict_long,
)
from reelflow.functions.timeparse import epoch_seconds, exact_day, exact_time, leading_year

__all__ = [
    "csv_fields",
    "epoch_seconds",
    "exact_day",
    "exact_time",
    "first_labelled_field",
    "leading_year",
    "level_of",
    "message_of",
    "play_fields",
    "price_decimal",
    "price_number",
    "price_text",
    "strict_long",
]
