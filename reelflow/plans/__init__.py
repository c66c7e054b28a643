"""Whole reports over a folder of input tables, and the jobs launched by name.

Each report is a function of ``(spark, data_dir)`` that loads the line tables it
needs from ``data_dir`` and returns a DataFrame.  The DuckDB SQL beside a report
(the ``*_SQL`` constants) states the same result over the same tables as plain
SQL; the test suite compares the two.
"""
