"""Column expressions for the server-log line format.

A log line reads ``[LEVEL] <timestamp>|field|field|...``.  Everything here is a
built-in Spark expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex of a signed decimal integer made of ASCII digits only.  \A and \z anchor at
# the true ends of the text (a bare $ would also match before a final line break).
SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"

# Field separator of log messages, as a regex for split().
PIPE = r"\|"


def strict_long(text: Column) -> Column:
    """Signed ASCII-digit text that fits in 64 bits as a bigint, otherwise null.

    No trimming: ``' 40'``, ``'4.0'``, hex and other digit scripts give null.
    """
    return F.when(text.rlike(SIGNED_INTEGER), text.try_cast("bigint"))


def level_of(line: Column) -> Column:
    """Text before the first space with every ``[`` and ``]`` removed."""
    return F.translate(F.substring_index(line, " ", 1), "[]", "")


def message_of(line: Column) -> Column:
    """Text after the first space, unchanged; null when the line has no space."""
    cut = F.instr(line, " ")
    return F.when(cut > 0, line.substr(cut + 1, F.length(line)))


def first_labelled_field(message: Column, label: str, default: str) -> Column:
    """The first ``|`` field that starts with ``label``, with every ``label`` removed.

    Nothing is trimmed.  A message without such a field, or a null message, gives
    ``default``.
    """
    fields = F.split(message, PIPE)
    hit = F.get(F.filter(fields, lambda f: f.startswith(label)), 0)
    return F.coalesce(F.replace(hit, F.lit(label), F.lit("")), F.lit(default))


def play_fields(line: Column) -> Column:
    """The ``|`` fields of a play line's message, trailing ``|`` removed first.

    Null when the line has no space.
    """
    return F.split(F.rtrim(message_of(line), F.lit("|")), PIPE)


_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case; other letters stay."""
    return F.translate(text, _UPPER, _LOWER)


def upper_ascii(text: Column) -> Column:
    """``text`` with a-z in upper case; other letters stay."""
    return F.translate(text, _LOWER, _UPPER)
