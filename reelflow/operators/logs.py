"""Log-health operators: line validity, level/message records, error codes.

A line is valid when it starts with one of the level prefixes, compared character
by character.  Valid lines split at their first space into a level (brackets
removed) and a message; error records are those whose level is exactly ``ERROR``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.functions.text import PIPE, first_labelled_field, level_of, message_of
from reelflow.functions.timeparse import exact_day, exact_time

VALID_PREFIXES = ("[INFO]", "[ERROR]")
INFO_PREFIX = "[INFO]"
ERROR_LEVEL = "ERROR"
DEFAULT_NEEDLE = "503"
CODE_LABEL = "Code:"
PATH_LABEL = "Path:"
UNKNOWN_CODE = "UNKNOWN"
FRAME_LABEL = "at "

# A run of ASCII letters and digits with at least one digit.
VARIABLE_PART = "[A-Za-z]*[0-9][A-Za-z0-9]*"


def is_valid_line(line: Column, prefixes: Sequence[str] = VALID_PREFIXES) -> Column:
    """True when the line starts with one of ``prefixes`` (case-sensitive, untrimmed)."""
    test = F.lit(False)
    for prefix in prefixes:
        test = test | line.startswith(prefix)
    return F.coalesce(test, F.lit(False))


def is_error_hit(line: Column, needle: str) -> Column:
    """True for an error line whose message contains ``needle``."""
    return (level_of(line) == F.lit(ERROR_LEVEL)) & F.coalesce(message_of(line).contains(needle), F.lit(False))


def valid_lines(lines: DataFrame, prefixes: Sequence[str] = VALID_PREFIXES) -> DataFrame:
    """Lines starting with a level prefix, unchanged, repeats kept."""
    return lines.where(is_valid_line(F.col("value"), prefixes))


def corrupt_log_lines(lines: DataFrame, prefixes: Sequence[str] = VALID_PREFIXES) -> DataFrame:
    """Lines rejected by :func:`valid_lines`, unchanged, repeats kept."""
    return lines.where(~is_valid_line(F.col("value"), prefixes))


def info_lines(lines: DataFrame) -> DataFrame:
    """Lines starting with ``[INFO]``, unchanged, repeats kept."""
    return lines.where(F.col("value").startswith(INFO_PREFIX))


def split_level_message(valid: DataFrame) -> DataFrame:
    """``level`` (text before the first space, brackets removed) and ``message``."""
    value = F.col("value")
    return valid.select(level_of(value).alias("level"), message_of(value).alias("message"))


def error_records(records: DataFrame) -> DataFrame:
    """Records whose level is exactly ``ERROR``."""
    return records.where(F.col("level") == F.lit(ERROR_LEVEL))


def errors_containing(records: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Error records whose message contains ``needle`` anywhere (a substring test)."""
    return error_records(records).where(F.col("message").contains(needle))


def extract_error_code(
    errors: DataFrame, label: str = CODE_LABEL, default: str = UNKNOWN_CODE
) -> DataFrame:
    """Adds ``code``: the first ``|`` field starting with ``label``, label removed."""
    return errors.withColumn("code", first_labelled_field(F.col("message"), label, default))


def error_code_counts(coded: DataFrame) -> DataFrame:
    """``error_count`` per exact ``code`` text."""
    return coded.groupBy("code").agg(F.count(F.lit(1)).alias("error_count"))


def error_path_counts(coded: DataFrame, label: str = PATH_LABEL, default: str = UNKNOWN_CODE) -> DataFrame:
    """``error_count`` per (path, code): path is read from the first ``|`` field
    starting with ``label`` like the code is, so failing endpoints stand out."""
    path = first_labelled_field(F.col("message"), label, default)
    return coded.groupBy(path.alias("path"), "code").agg(F.count(F.lit(1)).alias("error_count"))


def daily_error_code_counts(coded: DataFrame) -> DataFrame:
    """``error_count`` per (day, code); day is read from the message's first field."""
    day = exact_day(F.substring_index(F.col("message"), "|", 1))
    return coded.groupBy(day.alias("day"), "code").agg(F.count(F.lit(1)).alias("error_count"))


def message_pattern(message: Column) -> Column:
    """The message without its variable parts: every run of ASCII letters and digits that
    holds a digit becomes ``#``, and of the stack frames (``|`` fields that start ``at ``)
    only the first stays."""
    fields = F.split(message, PIPE)
    frame = F.array_position(F.transform(fields, lambda f: f.startswith(FRAME_LABEL)), True)
    kept = F.filter(fields, lambda f, place: ~f.startswith(FRAME_LABEL) | (place + 1 == frame))
    return F.regexp_replace(F.array_join(kept, "|"), VARIABLE_PART, "#")


def error_patterns(coded: DataFrame) -> DataFrame:
    """Errors that differ only in numbers and ids, counted per (code, pattern), with the
    first and last exact time of their messages."""
    text = F.substring_index("message", "|", 1)
    time = F.when(exact_time(text).isNotNull(), text)
    # Exact times have the same order as their texts.
    return coded.groupBy("code", message_pattern(F.col("message")).alias("pattern")).agg(
        F.count(F.lit(1)).alias("error_count"), F.min(time).alias("first_time"), F.max(time).alias("last_time")
    )


def log_level_counts(records: DataFrame) -> DataFrame:
    """``line_count`` per exact level text, so odd levels such as ``ERRORx`` show."""
    return records.groupBy("level").agg(F.count(F.lit(1)).alias("line_count"))


def percent_of(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded to two places, halves away from zero.

    Computed in integer arithmetic, so a half is recognised exactly; null when
    ``whole`` is 0.
    """
    scaled = F.lit(20000) * part + whole
    return F.when(whole > 0, _int_div(scaled, F.lit(2) * whole) / F.lit(100.0))


def _int_div(a: Column, b: Column) -> Column:
    """Integer division of non-negative bigints.

    The remainder is removed first, so the decimal quotient is an exact integer
    even where a double could not hold every integer (beyond 2**53).
    """
    return ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("bigint")


def log_health_summary(
    lines: DataFrame, needle: str = DEFAULT_NEEDLE, prefixes: Sequence[str] = VALID_PREFIXES
) -> DataFrame:
    """One row: total, valid and discarded lines, errors containing ``needle`` and
    their percentage of all valid lines, from a single pass over the log."""
    value = F.col("value")
    valid = is_valid_line(value, prefixes)
    counted = lines.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(valid).alias("valid_lines"),
        F.count_if(valid & is_error_hit(value, needle)).alias("errors_503"),
    )
    return counted.select(
        "total_lines",
        "valid_lines",
        (F.col("total_lines") - F.col("valid_lines")).alias("discarded_lines"),
        "errors_503",
        percent_of(F.col("errors_503"), F.col("valid_lines")).alias("pct_503"),
    )


def hourly_error_rate(
    lines: DataFrame, needle: str = DEFAULT_NEEDLE, prefixes: Sequence[str] = VALID_PREFIXES
) -> DataFrame:
    """Per hour of the line's timestamp (``day``, ``hour``): valid lines, error
    records, errors containing ``needle`` and their share of the hour's valid lines.

    The timestamp is the message's first ``|`` field read as an exact UTC time;
    lines without one form the null hour.  Only valid lines are counted.
    """
    value = F.col("value")
    valid = lines.where(is_valid_line(value, prefixes))
    text = F.substring_index(message_of(value), "|", 1)
    hour = F.when(exact_time(text).isNotNull(), F.substring(text, 12, 2).cast("int"))
    counted = valid.groupBy(exact_day(text).alias("day"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count_if(level_of(value) == F.lit(ERROR_LEVEL)).alias("error_records"),
        F.count_if(is_error_hit(value, needle)).alias("errors_503"),
    )
    return counted.withColumn("pct_503", percent_of(F.col("errors_503"), F.col("valid_lines")))


def line_accounting(lines: DataFrame, prefixes: Sequence[str] = VALID_PREFIXES) -> DataFrame:
    """One row: ``total_lines``, ``valid_lines`` and ``discarded_lines``."""
    return log_health_summary(lines, DEFAULT_NEEDLE, prefixes).select(
        "total_lines", "valid_lines", "discarded_lines"
    )


def error_rate(lines: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """One row: ``valid_lines``, ``errors_503`` (errors containing ``needle``) and
    ``pct_503``, their share of all valid lines in percent."""
    return log_health_summary(lines, needle).select("valid_lines", "errors_503", "pct_503")


def coded_errors(lines: DataFrame, label: str = CODE_LABEL, default: str = UNKNOWN_CODE) -> DataFrame:
    """Error records of raw lines with their ``code`` attached."""
    return extract_error_code(error_records(split_level_message(valid_lines(lines))), label, default)
