"""Launch one batch job by name, for ``spark-submit`` or ``python -m reelflow``.

Examples::

    spark-submit --py-files reelflow.zip reelflow/__main__.py log_health \
        --log hdfs:///logs/server --output hdfs:///out/error_counts
    python -m reelflow catalog_quality --catalog /data/catalog.csv
    python -m reelflow genre_ranking --log /data/log.txt --catalog /data/catalog.csv
    python -m reelflow binge_report --log /data/log.txt --user 2900000001
    python -m reelflow warehouse_export --log /data/log.txt --catalog /data/catalog.csv --output /wh

Inputs are text files (any Hadoop path or glob) or Parquet tables of lines (paths
ending in ``.parquet``).  Results are printed; sinks write to ``--output``.

The ``*_stream`` jobs watch the ``--log`` folder for new files and keep their
result in ``--output``, with progress in ``--checkpoint``; ``--once`` processes
what has arrived and stops, and a later run resumes where it stopped::

    python -m reelflow error_code_counts_stream --log /incoming/logs \
        --output /reports/error_counts --checkpoint /state/error_counts --once
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from reelflow.config import RECOMMENDED_CONF
from reelflow.plans import jobs
from reelflow.plans.warehouse import erase_users, export_warehouse, merge_backfill
from reelflow.operators.logs import info_lines
from reelflow.operators.plays import parse_plays
from reelflow.sources.catalog_csv import read_catalog_file
from reelflow.sources.lines import read_log_lines
from reelflow.sources.rewrite import pack_files
from reelflow.streaming import jobs as streams

BATCH_JOBS = (
    "log_health",
    "catalog_quality",
    "genre_ranking",
    "binge_report",
    "warehouse_export",
    "backfill_merge",
    "erase_users",
    "pack_warehouse",
)
STREAM_JOBS = (
    "log_health_stream",
    "error_code_counts_stream",
    "genre_watch_time_stream",
    "warehouse_export_stream",
    "binge_counts_stream",
)
JOBS = BATCH_JOBS + STREAM_JOBS


def _show(title: str, df: DataFrame, rows: int) -> None:
    print(f"--- {title} ---")
    df.show(rows, truncate=False)


def _report(args: argparse.Namespace, name: str, title: str, df: DataFrame) -> None:
    """Print a result, and with ``--output`` also store it as Parquet in a subfolder."""
    if args.output:
        target = f"{args.output.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(target)
        print(f"--- {title}: written to {target} ---")
    _show(title, df, args.rows)


def _need(args: argparse.Namespace, *names: str) -> None:
    missing = [n for n in names if not getattr(args, n)]
    if missing:
        raise SystemExit(f"{args.job} needs --{' --'.join(missing)}")


def run_stream(args: argparse.Namespace, spark: SparkSession) -> None:
    """Start the chosen streaming job over log files arriving under ``--log``."""
    _need(args, "log", "output", "checkpoint")
    fmt = "parquet" if args.log.rstrip("/").endswith(".parquet") or args.parquet else "text"
    lines = streams.read_line_stream(spark, args.log, fmt=fmt, files_per_batch=args.files_per_batch)
    once = args.once
    if args.job == "log_health_stream":
        query = streams.start_log_health(lines, args.output, args.checkpoint, args.needle, available_now=once)
    elif args.job == "error_code_counts_stream":
        query = streams.start_error_code_counts(lines, args.output, args.checkpoint, available_now=once)
    elif args.job == "genre_watch_time_stream":
        _need(args, "catalog")
        catalog = read_catalog_file(spark, args.catalog)
        query = streams.start_genre_watch_time(lines, catalog, args.output, args.checkpoint, available_now=once)
    elif args.job == "warehouse_export_stream":
        _need(args, "catalog")
        catalog = read_catalog_file(spark, args.catalog)
        query = streams.start_warehouse_export(lines, catalog, args.output, args.checkpoint, available_now=once)
    else:
        _need(args, "store")
        query = streams.start_binge_counts(lines, args.output, args.store, args.checkpoint, available_now=once)
    query.awaitTermination()
    print(f"--- {args.job} results in {args.output} ---")


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    """Run the chosen job with the parsed arguments."""
    if args.job in STREAM_JOBS:
        run_stream(args, spark)
    elif args.job == "log_health":
        _need(args, "log", "output")
        summary = jobs.run_log_health(read_log_lines(spark, args.log), args.output, args.needle)
        _show("log health", summary, 1)
    elif args.job == "catalog_quality":
        _need(args, "catalog")
        result = jobs.run_catalog_quality(read_log_lines(spark, args.catalog))
        _report(args, "summary", "catalog quality", result.summary)
        _report(args, "filled_catalog", "filled catalog", result.filled)
    elif args.job == "genre_ranking":
        _need(args, "log", "catalog")
        result = jobs.run_genre_ranking(
            read_log_lines(spark, args.log), read_catalog_file(spark, args.catalog), reuse=True
        )
        _report(args, "stage_counts", "stage row counts", result.stages)
        _report(args, "top_genres", "top genres by minutes watched", result.ranking)
    elif args.job == "binge_report":
        _need(args, "log")
        result = jobs.run_binge_report(read_log_lines(spark, args.log), args.user, reuse=True)
        _report(args, "top_bingers", "top bingers", result.ranking)
        _report(args, "timeline", "timeline", result.timeline)
        _report(args, "overlapping_plays", "overlapping plays", result.overlaps)
    elif args.job == "warehouse_export":
        _need(args, "log", "catalog", "output")
        plays = parse_plays(info_lines(read_log_lines(spark, args.log)))
        export_warehouse(plays, read_catalog_file(spark, args.catalog), args.output)
        print(f"--- warehouse written to {args.output} ---")
    elif args.job == "backfill_merge":
        _need(args, "log", "backfill", "catalog", "output")
        merge_backfill(
            read_log_lines(spark, args.log),
            read_log_lines(spark, args.backfill),
            read_catalog_file(spark, args.catalog),
            args.output,
            name=args.backfill,
        )
        print(f"--- warehouse at {args.output} merged ---")
    elif args.job == "erase_users":
        _need(args, "output", "user")
        erase_users(spark, args.output, args.user)
        print(f"--- users erased from {args.output} ---")
    elif args.job == "pack_warehouse":
        _need(args, "output")
        _show("files per partition", pack_files(spark, args.output), args.rows)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="reelflow", description="Run one log or catalog job.")
    p.add_argument("job", choices=JOBS)
    p.add_argument("--log", help="server log: text files or a Parquet table of lines")
    p.add_argument("--backfill", help="late log lines, same formats as --log")
    p.add_argument("--catalog", help="catalog CSV export: text files or a Parquet table of lines")
    p.add_argument("--output", help="output folder: the sink of a sink job, or where report jobs store results")
    p.add_argument("--needle", default="503", help="text counted in error messages (log_health)")
    p.add_argument("--user", type=int, action="append", help="user ids to list (binge_report) or to erase (erase_users)")
    p.add_argument("--rows", type=int, default=10, help="rows to print per result")
    p.add_argument("--checkpoint", help="checkpoint folder of a streaming job (kept between runs)")
    p.add_argument("--store", help="play store folder of binge_counts_stream")
    p.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    p.add_argument("--parquet", action="store_true", help="the --log folder of a stream holds Parquet line tables")
    p.add_argument("--files-per-batch", type=int, default=None, help="most new files per micro-batch")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    if args.job == "binge_report" and not args.user:
        args.user = [jobs.binge_ops.KIOSK_USER]
    builder = SparkSession.builder.appName(f"reelflow-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    run(args, spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
