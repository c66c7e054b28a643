"""Reports give the same rows with ANSI SQL mode on and off.

Every parse uses the ``try_`` forms, so dirty text gives null in both modes
instead of an error in one of them.  The input lines are made up for the tests.
"""

from collections import Counter

from reelflow.operators import binge, catalog, logs, plays, viewing
from reelflow.sources.catalog_csv import read_catalog_csv

from frames import lines_df
from fixtures import DIRTY_CATALOG, DIRTY_PLAY_LINES, EDGE_CATALOG, EDGE_LOG, ODD_VALID_PLAYS

LOG = EDGE_LOG + DIRTY_PLAY_LINES + [line for line, _ in ODD_VALID_PLAYS]
CATALOG = EDGE_CATALOG + DIRTY_CATALOG


def _reports(spark):
    lines = lines_df(spark, LOG)
    played = plays.parse_plays(logs.info_lines(lines))
    cat = read_catalog_csv(lines_df(spark, CATALOG))
    return {
        "health": logs.log_health_summary(lines),
        "codes": logs.error_code_counts(logs.coded_errors(lines)),
        "days": logs.daily_error_code_counts(logs.coded_errors(lines)),
        "plays": played,
        "flags": binge.flag_binges(played),
        "sessions": binge.binge_sessions(played),
        "clean": catalog.clean_price(cat),
        "totals": catalog.price_totals(cat),
        "years": viewing.with_year(viewing.enrich_plays(played, cat)),
        "daily": plays.daily_watch_time(played),
    }


def test_same_rows_with_and_without_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with_ansi = {name: Counter(map(tuple, df.collect())) for name, df in _reports(spark).items()}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        without = {name: Counter(map(tuple, df.collect())) for name, df in _reports(spark).items()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert with_ansi == without
