"""The jobs launched by name, on text files written by the test."""

import os

from reelflow.__main__ import parser, run

from fixtures import EDGE_LOG


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


def _run(spark, capsys, *argv):
    run(parser().parse_args(list(argv)), spark)
    return capsys.readouterr().out


def test_stream_jobs_by_name(spark, scratch_dir, capsys):
    incoming = f"{scratch_dir}/incoming"
    os.makedirs(incoming)
    _write(f"{incoming}/part-1.log", EDGE_LOG[:10])
    common = ["--log", incoming, "--output", f"{scratch_dir}/counts", "--checkpoint", f"{scratch_dir}/state", "--once"]
    _run(spark, capsys, "error_code_counts_stream", *common)
    _write(f"{incoming}/part-2.log", EDGE_LOG[10:])
    _run(spark, capsys, "error_code_counts_stream", *common)
    rows = {r.code: r.error_count for r in spark.read.parquet(f"{scratch_dir}/counts").collect()}
    assert rows == {"503": 1, "500": 1, "502": 1, "UNKNOWN": 1}
