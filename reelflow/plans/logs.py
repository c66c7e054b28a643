"""Log-health reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.config import fresh_output_dir
from reelflow.operators import logs as ops
from reelflow.plans.inputs import log_lines
from reelflow.sources.outputs import read_text_lines, write_code_counts as write_counts


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The server log as text, one row per line, nothing dropped or changed."""
    return log_lines(spark, data_dir)


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines starting with ``[INFO]`` or ``[ERROR]``."""
    return ops.valid_lines(log_lines(spark, data_dir))


def corrupt_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines discarded as corrupt, for inspection."""
    return ops.corrupt_log_lines(log_lines(spark, data_dir))


def info_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines starting with ``[INFO]``."""
    return ops.info_lines(log_lines(spark, data_dir))


def split_level_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid line split into ``level`` and ``message``."""
    return ops.split_level_message(ops.valid_lines(log_lines(spark, data_dir)))


def error_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose level is exactly ``ERROR``."""
    return ops.error_records(split_level_message(spark, data_dir))


def errors_containing(spark: SparkSession, data_dir: str, needle: str = ops.DEFAULT_NEEDLE) -> DataFrame:
    """Error records whose message contains ``needle``."""
    return ops.errors_containing(split_level_message(spark, data_dir), needle)


def extract_error_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error records with the code of their first ``Code:`` field, or ``UNKNOWN``."""
    return ops.coded_errors(log_lines(spark, data_dir))


def error_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error records per code."""
    return ops.error_code_counts(ops.coded_errors(log_lines(spark, data_dir)))


def error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors that differ only in numbers and ids, with their first and last time."""
    return ops.error_patterns(extract_error_code(spark, data_dir))


def error_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error records per request path and code."""
    return ops.error_path_counts(ops.coded_errors(log_lines(spark, data_dir)))


def daily_error_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error records per day and code."""
    return ops.daily_error_code_counts(ops.coded_errors(log_lines(spark, data_dir)))


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per exact level text."""
    return ops.log_level_counts(split_level_message(spark, data_dir))


def hourly_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines, error records and 503 errors per hour of the log."""
    return ops.hourly_error_rate(log_lines(spark, data_dir))


def line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, valid and discarded lines."""
    return ops.line_accounting(log_lines(spark, data_dir))


def error_rate(spark: SparkSession, data_dir: str, needle: str = ops.DEFAULT_NEEDLE) -> DataFrame:
    """Errors containing ``needle`` and their share of all valid lines."""
    return ops.error_rate(log_lines(spark, data_dir), needle)


def write_code_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the per-code counts as ``code,count`` lines and read them back.

    Without ``output_dir`` a new folder under the session's working folder is used.
    """
    target = output_dir or fresh_output_dir(spark, "error-counts")
    write_counts(error_code_counts(spark, data_dir), target)
    return read_text_lines(spark, target)


READ_LOG_LINES_SQL = "SELECT value FROM server_log"

VALID_LINES_SQL = """
SELECT value FROM server_log
WHERE starts_with(value, '[INFO]') OR starts_with(value, '[ERROR]')
"""

CORRUPT_LOG_LINES_SQL = """
SELECT value FROM server_log
WHERE NOT (starts_with(value, '[INFO]') OR starts_with(value, '[ERROR]'))
"""

INFO_LINES_SQL = "SELECT value FROM server_log WHERE starts_with(value, '[INFO]')"

# Level and message of every valid line, cut at the first space.
RECORDS_CTE = """
records AS (
  SELECT replace(replace(CASE WHEN strpos(value, ' ') > 0
                              THEN substr(value, 1, strpos(value, ' ') - 1)
                              ELSE value END, '[', ''), ']', '') AS level,
         CASE WHEN strpos(value, ' ') > 0 THEN substr(value, strpos(value, ' ') + 1) END AS message
  FROM server_log
  WHERE starts_with(value, '[INFO]') OR starts_with(value, '[ERROR]')
)"""

SPLIT_LEVEL_MESSAGE_SQL = "WITH " + RECORDS_CTE + " SELECT level, message FROM records"

ERROR_RECORDS_SQL = "WITH " + RECORDS_CTE + " SELECT level, message FROM records WHERE level = 'ERROR'"

ERRORS_CONTAINING_SQL = (
    "WITH " + RECORDS_CTE + " SELECT level, message FROM records WHERE level = 'ERROR' AND contains(message, '503')"
)

# Error records with the code of their first field that starts with Code:.
CODED_CTE = (
    RECORDS_CTE
    + """,
coded AS (
  SELECT level, message,
         coalesce(replace(list_filter(string_split(message, '|'), lambda f: starts_with(f, 'Code:'))[1], 'Code:', ''),
                  'UNKNOWN') AS code
  FROM records WHERE level = 'ERROR'
)"""
)

EXTRACT_ERROR_CODE_SQL = "WITH " + CODED_CTE + " SELECT level, message, code FROM coded"

ERROR_CODE_COUNTS_SQL = "WITH " + CODED_CTE + " SELECT code, count(*) AS error_count FROM coded GROUP BY code"

DAILY_ERROR_CODE_COUNTS_SQL = (
    "WITH "
    + CODED_CTE
    + """
SELECT CASE WHEN regexp_full_match(split_part(message, '|', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND try_strptime(split_part(message, '|', 1), '%Y-%m-%d %H:%M:%S') IS NOT NULL
            THEN CAST(substr(split_part(message, '|', 1), 1, 10) AS DATE) END AS day,
       code, count(*) AS error_count
FROM coded GROUP BY ALL"""
)

LOG_LEVEL_COUNTS_SQL = "WITH " + RECORDS_CTE + " SELECT level, count(*) AS line_count FROM records GROUP BY level"

LINE_ACCOUNTING_SQL = """
SELECT count(*) AS total_lines,
       count(*) FILTER (WHERE starts_with(value, '[INFO]') OR starts_with(value, '[ERROR]')) AS valid_lines,
       count(*) - count(*) FILTER (WHERE starts_with(value, '[INFO]') OR starts_with(value, '[ERROR]'))
         AS discarded_lines
FROM server_log
"""

# Valid lines, 503 errors and the rounded percentage, from one scan.
LOG_HEALTH_CTE = (
    RECORDS_CTE
    + """,
health AS (
  SELECT (SELECT count(*) FROM server_log) AS total_lines,
         (SELECT count(*) FROM records) AS valid_lines,
         (SELECT count(*) FROM records WHERE level = 'ERROR' AND contains(message, '503')) AS errors_503
)"""
)

ERROR_RATE_SQL = (
    "WITH "
    + LOG_HEALTH_CTE
    + """
SELECT valid_lines, errors_503,
       CASE WHEN valid_lines > 0 THEN CAST(((20000 * errors_503 + valid_lines) // (2 * valid_lines)) / 100.0 AS DOUBLE) END
         AS pct_503
FROM health"""
)

LOG_HEALTH_SQL = (
    "WITH "
    + LOG_HEALTH_CTE
    + """
SELECT total_lines, valid_lines, total_lines - valid_lines AS discarded_lines, errors_503,
       CASE WHEN valid_lines > 0 THEN CAST(((20000 * errors_503 + valid_lines) // (2 * valid_lines)) / 100.0 AS DOUBLE) END
         AS pct_503
FROM health"""
)

WRITE_CODE_COUNTS_SQL = (
    "WITH " + CODED_CTE + " SELECT code || ',' || CAST(count(*) AS VARCHAR) AS value FROM coded GROUP BY code"
)

ERROR_PATH_COUNTS_SQL = (
    "WITH "
    + CODED_CTE
    + """
SELECT coalesce(replace(list_filter(string_split(message, '|'), lambda f: starts_with(f, 'Path:'))[1], 'Path:', ''),
                'UNKNOWN') AS path,
       code, count(*) AS error_count
FROM coded GROUP BY ALL"""
)

HOURLY_ERROR_RATE_SQL = (
    "WITH "
    + RECORDS_CTE
    + """,
stamped AS (
  SELECT level, message, split_part(message, '|', 1) AS t,
         regexp_full_match(split_part(message, '|', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND try_strptime(split_part(message, '|', 1), '%Y-%m-%d %H:%M:%S') IS NOT NULL AS exact
  FROM records
),
hourly AS (
  SELECT CASE WHEN exact THEN CAST(substr(t, 1, 10) AS DATE) END AS day,
         CASE WHEN exact THEN CAST(substr(t, 12, 2) AS INTEGER) END AS hour,
         count(*) AS valid_lines,
         count(*) FILTER (WHERE level = 'ERROR') AS error_records,
         count(*) FILTER (WHERE level = 'ERROR' AND contains(message, '503')) AS errors_503
  FROM stamped GROUP BY ALL
)
SELECT day, hour, valid_lines, error_records, errors_503,
       CAST(((20000 * errors_503 + valid_lines) // (2 * valid_lines)) / 100.0 AS DOUBLE) AS pct_503
FROM hourly"""
)

ERROR_PATTERNS_SQL = (
    "WITH "
    + CODED_CTE
    + r""",
fields AS (
  SELECT code, string_split(message, '|') AS f, CASE
      WHEN regexp_full_match(split_part(message, '|', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       AND try_strptime(split_part(message, '|', 1), '%Y-%m-%d %H:%M:%S') IS NOT NULL
      THEN split_part(message, '|', 1) END AS time
  FROM coded
),
kept AS (
  SELECT code, time, regexp_replace(array_to_string(list_filter(f, lambda x, i: NOT starts_with(x, 'at ')
           OR i = list_position(list_transform(f, lambda y: starts_with(y, 'at ')), true)), '|'),
         '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern
  FROM fields
)
SELECT code, pattern, count(*) AS error_count, min(time) AS first_time, max(time) AS last_time
FROM kept GROUP BY code, pattern"""
)
