"""A set of tables is replaced as a whole, also if a run is stopped part way."""

import pytest
from pyspark.sql import DataFrameWriter

from frames import lines_df
from reelflow.operators.ingest import KIND_COLUMNS
from reelflow.plans.ingest import ingest_log, stored_kinds
from reelflow.sources.table_sets import open_table, replace_tables


def _lines(spark, path, name="corrupt"):
    return [r.value for r in open_table(spark, path, name).collect()]


@pytest.mark.parametrize("stop", range(7))
def test_readers_keep_the_tables_of_the_last_complete_run(spark, scratch_dir, monkeypatch, stop):
    ingest_log(lines_df(spark, ["old"]), scratch_dir)
    write, calls = DataFrameWriter.parquet, []

    def stopping(self, path, **options):
        calls.append(path)
        if len(calls) - 1 == stop:
            raise InterruptedError
        write(self, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    with pytest.raises(InterruptedError):
        ingest_log(lines_df(spark, ["new", "new"]), scratch_dir)
    monkeypatch.undo()
    assert _lines(spark, scratch_dir) == ["old"] and _lines(spark, scratch_dir, "other") == []
    ingest_log(lines_df(spark, ["new", "new"]), scratch_dir)
    assert _lines(spark, scratch_dir) == ["new", "new"]


def test_every_run_takes_the_place_of_the_one_before(spark, scratch_dir):
    for k in range(4):
        replace_tables(spark, scratch_dir, {"corrupt": lines_df(spark, [str(k)])})
        assert _lines(spark, scratch_dir) == [str(k)]


def test_sorted_lines_are_stored_with_the_columns_of_their_kind(spark):
    # Made-up lines, one of each kind.
    lines = ["[INFO] 2026-01-05 10:00:00|User:1|Play:Movie_2|Dur:30", "[INFO] x|User:1|Play:Movie_2|Dur:?", "[ERROR] x|Code:500", "?", "[INFO] x"]
    stored = stored_kinds(lines_df(spark, lines))
    assert stored.inputFiles()
    filled = {r.kind: {c for c, v in r.asDict().items() if v is not None and c != "kind"} for r in stored.collect()}
    assert filled == {kind: set(columns) for kind, columns in KIND_COLUMNS.items()}
