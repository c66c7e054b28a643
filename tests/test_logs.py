"""Log-health operators on hand-made lines.

All log lines here are made up for the tests.
"""

from collections import Counter

import pytest

from reelflow.operators import logs

from frames import lines_df
from fixtures import EDGE_LOG


@pytest.fixture()
def edge(spark):
    return lines_df(spark, EDGE_LOG)


def test_valid_and_corrupt_lines_partition_the_log(spark, edge):
    valid = [r.value for r in logs.valid_lines(edge).collect()]
    corrupt = [r.value for r in logs.corrupt_log_lines(edge).collect()]
    assert Counter(valid) + Counter(corrupt) == Counter(EDGE_LOG)
    assert sorted(corrupt) == sorted(["[WARN] 2025-11-13 18:06:00|slow", "garbage"])
    assert "[ERROR]x 2025-11-13 18:05:00|Code:503" in valid
    assert "[INFO]" in valid


def test_prefixes_are_exact(spark):
    odd = [" [INFO] x", "\t[ERROR] x", "\ufeff[INFO] x", "[info] x", "", "[ERROR]", None]
    assert logs.valid_lines(lines_df(spark, odd)).count() == 1
    assert logs.corrupt_log_lines(lines_df(spark, odd)).count() == 6


def test_line_accounting(spark, edge):
    row = logs.line_accounting(edge).first()
    assert (row.total_lines, row.valid_lines, row.discarded_lines) == (21, 19, 2)


def test_split_level_message(spark):
    df = lines_df(spark, ["[ERROR]x 2026-01-05|Code:1", "[INFO]", "[ERROR]] a b", "[INFO] a  b "])
    rows = [tuple(r) for r in logs.split_level_message(df).collect()]
    assert rows == [("ERRORx", "2026-01-05|Code:1"), ("INFO", None), ("ERROR", "a b"), ("INFO", "a  b ")]


def test_error_rate_counts_substrings_of_all_valid_lines(spark, edge):
    row = logs.error_rate(edge).first()
    assert (row.valid_lines, row.errors_503, row.pct_503) == (19, 3, 15.79)


def test_error_rate_without_valid_lines_is_null(spark):
    row = logs.error_rate(lines_df(spark, ["garbage"])).first()
    assert (row.valid_lines, row.errors_503, row.pct_503) == (0, 0, None)


@pytest.mark.parametrize(
    "errors, valid, expected",
    [
        (1, 8, 12.5),
        (1, 3, 33.33),
        (2, 3, 66.67),
        (1, 16, 6.25),
        (1, 1600, 0.06),
        (1, 80000, 0.0),
        (450_000_000_000, 1_300_000_000_000, 34.62),
        (123_456_789_012, 987_654_321_098, 12.5),
    ],
)
def test_percent_rounds_halves_away_from_zero(spark, errors, valid, expected):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(errors, valid)], "e bigint, v bigint")
    assert df.select(logs.percent_of(F.col("e"), F.col("v")).alias("p")).first().p == expected


def test_extract_error_code(spark):
    messages = [
        "t|Code:503|x",
        "t|Code: 503",
        "t|Code:",
        "t|Code:502|Code:503",
        "t|code:503",
        "t|Path:/a|Code:504",
        "t|Msg:none",
        "t|Code:5Code:03",
    ]
    df = spark.createDataFrame([("ERROR", m) for m in messages] + [("ERROR", None)], "level string, message string")
    codes = [r.code for r in logs.extract_error_code(df).collect()]
    assert codes == ["503", " 503", "", "502", "UNKNOWN", "504", "UNKNOWN", "503", "UNKNOWN"]


def test_error_code_counts_and_levels(spark, edge):
    counts = {r.code: r.error_count for r in logs.error_code_counts(logs.coded_errors(edge)).collect()}
    assert counts == {"503": 1, "500": 1, "502": 1, "UNKNOWN": 1}
    levels = {r.level: r.line_count for r in logs.log_level_counts(logs.split_level_message(logs.valid_lines(edge))).collect()}
    assert levels == {"INFO": 14, "ERROR": 4, "ERRORx": 1}


def test_daily_error_code_counts(spark):
    df = lines_df(
        spark,
        [
            "[ERROR] 2026-01-05 10:00:00|Code:503",
            "[ERROR] 2026-01-05 23:59:59|Code:503",
            "[ERROR] 2026-02-30 10:00:00|Code:503",
            "[ERROR] 2026-01-05|Code:503",
            "[ERROR]",
        ],
    )
    rows = {(str(r.day), r.code): r.error_count for r in logs.daily_error_code_counts(logs.coded_errors(df)).collect()}
    assert rows == {("2026-01-05", "503"): 2, ("None", "503"): 2, ("None", "UNKNOWN"): 1}


def test_error_path_counts(spark):
    df = lines_df(
        spark,
        [
            "[ERROR] t|Code:500|Path:/v1/play|Req:1",
            "[ERROR] t|Path:/v1/play|Code:500",
            "[ERROR] t|Code:503|Path: /v1/play",
            "[ERROR] t|Code:502",
            "[INFO] t|Path:/v1/play",
        ],
    )
    rows = {(r.path, r.code): r.error_count for r in logs.error_path_counts(logs.coded_errors(df)).collect()}
    assert rows == {("/v1/play", "500"): 2, (" /v1/play", "503"): 1, ("UNKNOWN", "502"): 1}


def test_hourly_error_rate(spark):
    df = lines_df(
        spark,
        [
            "[ERROR] 2026-01-05 10:59:59|Code:503",
            "[INFO] 2026-01-05 10:00:00|User:1|Play:Movie_1|Dur:5",
            "[ERROR] 2026-01-05 11:00:00|Code:500",
            "[ERROR] 2026-02-30 11:00:00|Code:503",
            "[WARN] 2026-01-05 10:30:00|slow",
        ],
    )
    rows = {(str(r.day), r.hour): tuple(r)[2:] for r in logs.hourly_error_rate(df).collect()}
    assert rows == {
        ("2026-01-05", 10): (2, 1, 1, 50.0),
        ("2026-01-05", 11): (1, 1, 0, 0.0),
        ("None", None): (1, 1, 1, 100.0),
    }
