"""The catalog join and the genre, year and country reports."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelflow.functions.timeparse import leading_year
from reelflow.operators import logs, plays, viewing
from reelflow.sources.catalog_csv import read_catalog_csv

from frames import lines_df
from fixtures import EDGE_CATALOG, EDGE_LOG


@pytest.fixture()
def edge_plays(spark):
    return plays.parse_plays(logs.info_lines(lines_df(spark, EDGE_LOG)))


@pytest.fixture()
def edge_catalog(spark):
    return read_catalog_csv(lines_df(spark, EDGE_CATALOG))


def test_enrich_plays_keeps_both_keys(spark, edge_plays, edge_catalog):
    joined = viewing.enrich_plays(edge_plays, edge_catalog)
    assert joined.columns == [
        "user_id", "movie_id", "duration_watched", "timestamp",
        "id", "title", "genres", "subscription_price", "release_date", "country",
    ]
    assert joined.count() == 9
    assert Counter(r.movie_id for r in joined.collect()) == Counter({1: 3, 2: 2, 3: 2, 4: 2})
    assert joined.where(F.col("movie_id") != F.col("id")).count() == 0
    assert {r.subscription_price for r in joined.collect()} >= {"$14.99", "4.99"}


def test_enrich_plays_broadcast_choice(spark, edge_plays, edge_catalog):
    for choice in (True, False, None):
        assert viewing.enrich_plays(edge_plays, edge_catalog, broadcast=choice).count() == 9


def test_explode_genres_keeps_pieces_exactly(spark):
    df = spark.createDataFrame(
        [(1, "Action|"), (2, " Drama|drama|Drama|Drama"), (3, None), (4, "")], "id long, genres string"
    )
    pieces = sorted((r.id, r.genres) for r in viewing.explode_genres(df).collect())
    assert pieces == [
        (1, ""), (1, "Action"), (2, " Drama"), (2, "Drama"), (2, "Drama"), (2, "drama"), (4, ""),
    ]


def test_genre_minutes_equals_the_exploded_join(spark, edge_plays, edge_catalog):
    slow = viewing.genre_watch_time(viewing.explode_genres(viewing.enrich_plays(edge_plays, edge_catalog)))
    fast = viewing.genre_minutes(edge_plays, edge_catalog)
    assert sorted(map(tuple, slow.collect())) == sorted(map(tuple, fast.collect()))
    assert dict(map(tuple, fast.collect())) == {"Drama": 113, "Comedy": 100, "Action": 46}
    top = [tuple(r) for r in viewing.top_genres(fast, 2).collect()]
    assert top == [("Drama", 113), ("Comedy", 100)]


def test_top_genres_breaks_ties_by_text(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), (" a", 5)], "genres string, total_minutes long")
    assert [r.genres for r in viewing.top_genres(df, 3).collect()] == ["c", " a", "a"]


@pytest.mark.parametrize(
    "text, year",
    [
        ("2026-01-05 10:00:00", 2026),
        ("2026-01-05", 2026),
        ("2026-1-5", 2026),
        ("2026-01-05T10:00:00", 2026),
        ("2026-01", 2026),
        ("2026", 2026),
        ("2026-02-30 10:00:00", None),
        ("2026-13-01", None),
        ("nope", None),
        (" 2026-01-05", None),
        ("26-01-05", None),
        ("2026-01-05x", None),
        ("2024-02-29 00:00:00", 2024),
    ],
)
def test_leading_year(spark, text, year):
    df = spark.createDataFrame([(text,)], "timestamp string")
    assert df.select(leading_year(F.col("timestamp")).alias("y")).first().y == year


def test_year_and_country_summary(spark, edge_plays, edge_catalog):
    rows = viewing.with_year(viewing.enrich_plays(edge_plays, edge_catalog)).collect()
    counts = Counter((r.year, r.country) for r in rows)
    assert counts == Counter(
        {
            (None, "ES"): 1,
            **{(2023, country): 1 for country in ("ES", "US", None)},
            **{(2026, country): n for country, n in (("ES", 1), ("MX", 2), ("US", 1), (None, 1))},
        }
    )
    expected = defaultdict(lambda: [0, 0, set()])
    for r in rows:
        e = expected[(r.year, r.country)]
        e[0] += 1
        e[1] += r.duration_watched
        e[2].add(r.user_id)
    got = {(r.year, r.country): (r.plays, r.total_minutes, r.viewers) for r in viewing.country_year_watch_time(edge_plays, edge_catalog).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in expected.items()}


def test_orphan_plays(spark, edge_plays, edge_catalog):
    assert [tuple(r) for r in viewing.orphan_plays(edge_plays, edge_catalog).collect()] == [(77, 1, 5)]


def test_stage_counts(spark, edge_catalog):
    stages = {r.stage: r.row_count for r in viewing.stage_counts(lines_df(spark, EDGE_LOG), edge_catalog).collect()}
    assert stages == {"info_lines": 14, "plays": 9, "catalog": 6, "joined": 9}


def test_approx_viewers_within_five_percent(spark):
    # Made-up viewing: title 1 watched by 3000 users, title 2 by 40, both Drama.
    rows = [(u, 1, 10, "2026-01-05 10:00:00") for u in range(3000)]
    rows += [(u, 2, 10, "2026-01-05 10:00:00") for u in range(2990, 3030)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, duration_watched long, timestamp string")
    cat = spark.createDataFrame([(1, "Drama|Action"), (2, "Drama|Kids")], "id long, genres string")
    got = {r.genres: r.viewers for r in viewing.approx_viewers_by_genre(df, cat).collect()}
    exact = {"Drama": 3030, "Action": 3000, "Kids": 40}
    assert set(got) == set(exact)
    for genre, n in exact.items():
        assert abs(got[genre] - n) <= 0.05 * n


def test_approx_viewers_on_the_tables(spark, data_root):
    from reelflow.plans import viewing as reports

    folder = f"{data_root}/sf0.01"
    exact = {
        r.genres: r.n
        for r in reports.explode_genres(spark, folder).groupBy("genres").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    got = {r.genres: r.viewers for r in reports.approx_viewers_by_genre(spark, folder).collect()}
    assert set(got) == set(exact)
    for genre, n in exact.items():
        assert abs(got[genre] - n) <= 0.05 * n, genre


def test_overflowing_minutes_give_null_totals(spark):
    # Made-up plays whose minutes are valid 64-bit numbers but sum past the range.
    big = 9_000_000_000_000_000_000
    rows = [(1, 1, big, "2026-01-05 10:00:00"), (2, 1, big, "2026-01-05 11:00:00"), (3, 2, 5, "2026-01-05 12:00:00")]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, duration_watched long, timestamp string")
    cat = spark.createDataFrame([(1, "Drama"), (2, "Drama|Kids")], "id long, genres string")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        got = dict(map(tuple, viewing.genre_minutes(df, cat).collect()))
        titles = {r.movie_id: r.total_minutes for r in plays.top_titles(df).collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == {"Drama": None, "Kids": 5}
    assert titles == {1: None, 2: 5}
