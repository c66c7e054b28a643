"""The five batch jobs, each runnable on its own and chosen by name at launch.

* ``log_health`` - line accounting, the 503 error rate, per-code counts written as
  ``code,count`` text lines;
* ``catalog_quality`` - read and validate the catalog CSV, clean prices, profile
  nulls and duplicates, fill genres, total prices;
* ``genre_ranking`` - rank genres by minutes watched, with stage row counts;
* ``binge_report`` - flag binges, rank users, list a user's timeline and overlaps;
* ``warehouse_export`` - write enriched plays as Parquet partitioned by year and
  country.

Each job function takes DataFrames of input lines and returns named result
DataFrames; :mod:`reelflow.__main__` wires them to paths for ``spark-submit``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.config import ensure_checkpoint_dir, fresh_output_dir
from reelflow.functions.text import first_labelled_field, level_of, message_of
from reelflow.operators import binge as binge_ops
from reelflow.operators import catalog as catalog_ops
from reelflow.operators import logs as log_ops
from reelflow.operators import plays as play_ops
from reelflow.operators import viewing as viewing_ops
from reelflow.plans.binge import BINGE_REPORT_SQL as _BINGE_REPORT_SQL
from reelflow.plans.catalog import CATALOG_QUALITY_SQL as _CATALOG_QUALITY_SQL
from reelflow.plans.inputs import catalog_lines, log_lines, raw_catalog
from reelflow.plans.logs import LOG_HEALTH_SQL as _LOG_HEALTH_SQL
from reelflow.plans.viewing import GENRE_RANKING_SQL as _GENRE_RANKING_SQL
from reelflow.sources.catalog_csv import read_catalog_csv
from reelflow.sources.outputs import write_code_counts


def code_tallies(lines: DataFrame, needle: str = log_ops.DEFAULT_NEEDLE) -> DataFrame:
    """One small table from one pass over the log: per error ``code`` (null for
    lines that are not error records) the number of lines, valid lines and valid
    error lines containing ``needle``."""
    value = F.col("value")
    valid = log_ops.is_valid_line(value)
    is_error = valid & (level_of(value) == F.lit(log_ops.ERROR_LEVEL))
    message = message_of(value)
    code = F.when(is_error, first_labelled_field(message, log_ops.CODE_LABEL, log_ops.UNKNOWN_CODE))
    hit = is_error & F.coalesce(message.contains(needle), F.lit(False))
    return lines.groupBy(code.alias("code")).agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(valid).alias("_valid"), F.count_if(hit).alias("_hits")
    )


def log_health_from_tallies(tallies: DataFrame) -> DataFrame:
    """The log-health summary row from :func:`code_tallies`."""
    totals = tallies.agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("total_lines"),
        F.coalesce(F.sum("_valid"), F.lit(0)).cast("bigint").alias("valid_lines"),
        F.coalesce(F.sum("_hits"), F.lit(0)).cast("bigint").alias("errors_503"),
    )
    return totals.select(
        "total_lines",
        "valid_lines",
        (F.col("total_lines") - F.col("valid_lines")).alias("discarded_lines"),
        "errors_503",
        log_ops.percent_of(F.col("errors_503"), F.col("valid_lines")).alias("pct_503"),
    )


def run_log_health(lines: DataFrame, output_dir: str, needle: str = log_ops.DEFAULT_NEEDLE) -> DataFrame:
    """Run the log-health job: write ``code,count`` lines to ``output_dir``
    (replacing its contents) and return the summary row.

    The log is read once; the per-code tallies (one row per code) are checkpointed
    to the shared folder and both outputs are derived from them.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    tallies = code_tallies(lines, needle).checkpoint(eager=True)
    counts = tallies.where(F.col("code").isNotNull()).select("code", F.col("_lines").alias("error_count"))
    write_code_counts(counts, output_dir)
    return log_health_from_tallies(tallies)


def log_health(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The log-health job over a data folder; returns the summary row."""
    target = output_dir or fresh_output_dir(spark, "error-counts")
    return run_log_health(log_lines(spark, data_dir), target)


@dataclass
class CatalogQuality:
    """Outputs of the catalog-quality job: the one-row summary and the catalog
    with numeric prices and filled genres."""

    summary: DataFrame
    filled: DataFrame


def run_catalog_quality(lines: DataFrame) -> CatalogQuality:
    """Run the catalog-quality job: the summary row and the filled catalog."""
    catalog = read_catalog_csv(lines)
    return CatalogQuality(
        summary=catalog_ops.catalog_quality_summary(catalog),
        filled=catalog_ops.fill_genres(catalog_ops.clean_price(catalog)),
    )


def catalog_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog-quality summary row over a data folder."""
    return run_catalog_quality(catalog_lines(spark, data_dir)).summary


@dataclass
class GenreRanking:
    """Outputs of the genre-ranking job: the top genres and the stage row counts."""

    ranking: DataFrame
    stages: DataFrame


def run_genre_ranking(lines: DataFrame, catalog: DataFrame, k: int = 10, reuse: bool = False) -> GenreRanking:
    """Run the genre-ranking job: the top ``k`` genres and the stage row counts.

    Both come from one table of per-title line counts and minutes; with ``reuse``
    it is checkpointed to the shared folder, so the log is read once for both.
    """
    tallies = viewing_ops.title_tallies(log_ops.info_lines(lines))
    if reuse:
        ensure_checkpoint_dir(lines.sparkSession)
        tallies = tallies.checkpoint(eager=True)
    titles = tallies.where(F.col("movie_id").isNotNull())
    return GenreRanking(
        ranking=viewing_ops.top_genres(viewing_ops.genre_minutes_of_titles(titles, catalog), k),
        stages=viewing_ops.stage_counts_of_titles(tallies, catalog),
    )


def genre_ranking(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The genre-ranking job over a data folder: returns the top 10 genres by minutes
    watched and writes the row counts of its stages to ``stage_counts`` in ``output_dir``."""
    target = output_dir or fresh_output_dir(spark, "genre-ranking")
    result = run_genre_ranking(log_lines(spark, data_dir), raw_catalog(spark, data_dir), reuse=True)
    result.stages.write.mode("overwrite").parquet(f"{target}/stage_counts")
    return result.ranking


@dataclass
class BingeReport:
    """Outputs of the binge job: the top bingers, the chosen users' flagged plays
    in time order, and the plays that overlap the previous one."""

    ranking: DataFrame
    timeline: DataFrame
    overlaps: DataFrame


def run_binge_report(
    lines: DataFrame, user_ids=(binge_ops.KIOSK_USER,), k: int = 10, reuse: bool = False
) -> BingeReport:
    """Run the binge job: top ``k`` bingers, the chosen users' timeline, overlaps.

    With ``reuse`` the flagged plays are checkpointed to the shared folder once, so
    the three outputs do not each repeat the per-user sequencing.
    """
    flagged = binge_ops.flag_binges(play_ops.parse_plays(log_ops.info_lines(lines)))
    if reuse:
        ensure_checkpoint_dir(lines.sparkSession)
        flagged = flagged.checkpoint(eager=True)
    return BingeReport(
        ranking=binge_ops.top_bingers(binge_ops.binge_counts(flagged), k),
        timeline=binge_ops.user_timeline(flagged, user_ids),
        overlaps=binge_ops.overlapping_plays(flagged),
    )


def binge_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The binge job over a data folder: returns the top 10 users by binge plays and
    writes the shared account's plays and all overlapping plays to ``timeline`` and
    ``overlaps`` in ``output_dir``."""
    target = output_dir or fresh_output_dir(spark, "binge-report")
    result = run_binge_report(log_lines(spark, data_dir), reuse=True)
    result.timeline.write.mode("overwrite").parquet(f"{target}/timeline")
    result.overlaps.write.mode("overwrite").parquet(f"{target}/overlaps")
    return result.ranking


LOG_HEALTH_SQL = _LOG_HEALTH_SQL
CATALOG_QUALITY_SQL = _CATALOG_QUALITY_SQL
GENRE_RANKING_SQL = _GENRE_RANKING_SQL
BINGE_REPORT_SQL = _BINGE_REPORT_SQL
