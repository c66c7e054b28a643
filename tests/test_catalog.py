"""Catalog reading and quality operators on hand-made CSV lines (made up for the tests)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelflow.operators import catalog
from reelflow.sources.catalog_csv import malformed_catalog_lines, read_catalog_csv

from frames import lines_df
from fixtures import DIRTY_CATALOG, EDGE_CATALOG


@pytest.fixture()
def edge(spark):
    return read_catalog_csv(lines_df(spark, EDGE_CATALOG))


def test_malformed_rows_are_judged_on_all_columns(spark, edge):
    assert edge.count() == 6
    assert edge.select("id").count() == 6
    assert edge.select("title").distinct().count() == 5
    assert sorted(r.title for r in edge.collect()) == ["Alpha", "Beta", "Delta", "Delta", "Gamma, The", "NoId"]
    bad = sorted(r.value for r in malformed_catalog_lines(lines_df(spark, EDGE_CATALOG)).collect())
    assert bad == sorted(EDGE_CATALOG[6:9])


def test_fields_stay_text_as_written(spark):
    rows = read_catalog_csv(lines_df(spark, DIRTY_CATALOG)).orderBy("id").collect()
    by_id = {r.id: r for r in rows}
    assert sorted(by_id) == [13, 14, 15, 16, 17]
    assert by_id[13].subscription_price == "$$9.99"
    assert by_id[14].genres == " Drama|drama|"
    assert by_id[14].country == " es"
    assert by_id[15].subscription_price == "$1,234.00"
    malformed = {r.value for r in malformed_catalog_lines(lines_df(spark, DIRTY_CATALOG)).collect()}
    assert malformed == {DIRTY_CATALOG[2], DIRTY_CATALOG[3], DIRTY_CATALOG[10]}


def test_line_law(spark):
    lines = lines_df(spark, EDGE_CATALOG + DIRTY_CATALOG)
    kept = read_catalog_csv(lines).count()
    bad = malformed_catalog_lines(lines).count()
    skipped = sum(1 for v in EDGE_CATALOG + DIRTY_CATALOG if v in ("", EDGE_CATALOG[0]))
    assert kept + bad + skipped == len(EDGE_CATALOG + DIRTY_CATALOG)


def test_clean_price(spark):
    texts = ["$9.99", "9.99", " $9.99 ", "$$9.99", "N/A", "free", "", "1,299.00", "9,99", None, "-1.5e2", "$ 3"]
    df = spark.createDataFrame([(t,) for t in texts], "subscription_price string")
    got = [r.subscription_price for r in catalog.clean_price(df).collect()]
    assert got == [9.99, 9.99, 9.99, 9.99, None, None, None, None, None, None, -150.0, 3.0]


def test_null_profile_and_duplicates(spark, edge):
    cleaned = catalog.clean_price(edge)
    nulls = {r.column_name: r.null_count for r in catalog.null_profile(cleaned).collect()}
    assert nulls == {"id": 1, "title": 0, "genres": 1, "subscription_price": 1, "release_date": 0, "country": 1}
    report = catalog.duplicate_report(cleaned).first()
    assert (report.total_rows, report.unique_rows, report.duplicate_rows) == (6, 5, 1)
    raw = catalog.duplicate_report(edge).first()
    assert raw.duplicate_rows == 0
    assert catalog.distinct_rows(cleaned).count() == 5


def test_fill_genres_and_clean_catalog(spark, edge):
    filled = catalog.fill_genres(catalog.clean_price(edge))
    assert filled.where(F.col("genres").isNull()).count() == 0
    assert filled.where(F.col("genres") == "-Unknown-").count() == 1
    cleaned = catalog.clean_catalog(edge)
    assert cleaned.count() == 5
    assert cleaned.where(F.col("id").isNull()).count() == 1


def test_price_totals(spark, edge):
    row = catalog.price_totals(edge).first()
    assert round(row.total_double, 2) == 37.46
    assert row.total_decimal == Decimal("37.46")
    assert row.priced_rows == 5


def test_price_totals_decimal_rounding_and_bounds(spark):
    texts = ["$0.005", "$0.004", "$12345678901.00", "$1234567890.00"]
    df = spark.createDataFrame([(t,) for t in texts], "subscription_price string")
    row = catalog.price_totals(df).first()
    assert row.total_decimal == Decimal("1234567890.01")
    assert row.priced_rows == 4


def test_price_totals_empty_is_null(spark):
    df = spark.createDataFrame([("N/A",)], "subscription_price string")
    row = catalog.price_totals(df).first()
    assert (row.total_double, row.total_decimal, row.priced_rows) == (None, None, 0)


def test_duplicate_catalog_ids(spark):
    lines = EDGE_CATALOG + ["1,Alpha,Action|Drama,$14.99,2020-01-01,ES", "1,Alpha 2,Drama,$1.00,2020-01-01,ES"]
    cleaned = catalog.clean_price(read_catalog_csv(lines_df(spark, lines)))
    rows = {r.id: (r.row_count, r.version_count) for r in catalog.duplicate_catalog_ids(cleaned).collect()}
    assert rows == {1: (3, 2), 4: (2, 1)}


def test_catalog_quality_summary(spark, edge):
    row = catalog.catalog_quality_summary(edge).first().asDict()
    assert round(row.pop("total_double"), 2) == 37.46
    assert row == {
        "total_rows": 6,
        "unique_rows": 5,
        "duplicate_rows": 1,
        "null_id": 1,
        "null_title": 0,
        "null_genres": 1,
        "null_price": 1,
        "null_release_date": 0,
        "null_country": 1,
        "null_genres_after_fill": 0,
        "total_decimal": Decimal("37.46"),
    }


def test_catalog_version_diff(spark):
    lines = EDGE_CATALOG + ["1,Alpha,Action,$14.99,2020-01-01,", "1,Alpha,Action|Drama,$14.99,2020-01-01,ES"]
    cleaned = catalog.clean_price(read_catalog_csv(lines_df(spark, lines)))
    rows = sorted(tuple(r) for r in catalog.catalog_version_diff(cleaned).collect())
    assert rows == [(1, "country", 2), (1, "genres", 2)]


def test_csv_field_edges(spark):
    lines = [
        ',"Lead, empty id",Drama,$1.00,2020-01-01,ES',
        '21,Trailing,Drama,$1.00,2020-01-01,',
        '22,"A, B","C, D","$1,000.00",2020-01-01,"E, F"',
        "23,,,,,",
        "24,Spaces , Drama ,$1.00 , 2020 ,ES ",
        '25,"Tail",Drama,$1.00,2020-01-01,ES"',
    ]
    rows = {r.id: tuple(r)[1:] for r in read_catalog_csv(lines_df(spark, lines)).collect()}
    assert rows == {
        None: ("Lead, empty id", "Drama", "$1.00", "2020-01-01", "ES"),
        21: ("Trailing", "Drama", "$1.00", "2020-01-01", None),
        22: ("A, B", "C, D", "$1,000.00", "2020-01-01", "E, F"),
        23: (None, None, None, None, None),
        24: ("Spaces ", " Drama ", "$1.00 ", " 2020 ", "ES "),
    }
    assert [r.value for r in malformed_catalog_lines(lines_df(spark, lines)).collect()] == [lines[5]]


def test_any_line_can_be_judged(spark):
    # Made-up lines: far too many fields, and quotes inside a field.
    long = "1" + "," * 100_000
    quoted = '1,The "Big" One,Drama,$1.00,2020-01-01,ES'
    lines = lines_df(spark, [long, quoted])
    assert [r.value for r in malformed_catalog_lines(lines).collect()] == [long]
    assert [r.title for r in read_catalog_csv(lines).collect()] == ['The "Big" One']
