"""Sorting raw log lines into kinds, each with columns of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow import schemas
from reelflow.functions.text import first_labelled_field, level_of, message_of
from reelflow.operators.logs import CODE_LABEL, ERROR_LEVEL, INFO_PREFIX, UNKNOWN_CODE, is_valid_line
from reelflow.operators.plays import parsed_play, play_candidates, rejection_reason

KIND_COLUMNS = {
    "play": schemas.PLAY_COLUMNS,
    "rejected_play": ["value", "reason"],
    "error": ["level", "message", "code"],
    "corrupt": ["value"],
    "other": ["value"],
}


def sort_lines(lines: DataFrame) -> DataFrame:
    """Every line once, with its ``kind`` and the columns of all kinds."""
    value = F.col("value")
    info = value.startswith(INFO_PREFIX)
    level, message = level_of(value), message_of(value)
    kind = (
        F.when(~is_valid_line(value), F.lit("corrupt"))
        .when(info & parsed_play(), F.lit("play"))
        .when(info & rejection_reason().isNotNull(), F.lit("rejected_play"))
        .when(level == F.lit(ERROR_LEVEL), F.lit("error"))
        .otherwise(F.lit("other"))
    )
    code = first_labelled_field(message, CODE_LABEL, UNKNOWN_CODE)
    return play_candidates(lines).select(
        kind.alias("kind"),
        *schemas.PLAY_COLUMNS,
        "value",
        rejection_reason().alias("reason"),
        level.alias("level"),
        message.alias("message"),
        code.alias("code"),
    )


def own_columns(sorted_lines: DataFrame) -> DataFrame:
    """The same lines, with null in all columns that their kind does not have."""
    columns = [c for c in sorted_lines.columns if c != "kind"]
    kinds = {c: [kind for kind, own in KIND_COLUMNS.items() if c in own] for c in columns}
    return sorted_lines.select("kind", *[F.when(F.col("kind").isin(kinds[c]), F.col(c)).alias(c) for c in columns])


def lines_of_kind(sorted_lines: DataFrame, kind: str) -> DataFrame:
    """The lines of one kind with the columns of that kind."""
    return sorted_lines.where(F.col("kind") == kind).select(*KIND_COLUMNS[kind])
