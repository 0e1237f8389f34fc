"""Hand-worked cases: each rule of staging, cleaning, the star schema and scoring on a few lines.

All invoice lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, geo, ranking, rfm, warehouse
from tillroll.plans.star import Star
from tillroll.sources.tables import RAW_LINE_COLUMNS

# InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
LINES = [
    ("100001", "10001", "red mug", "2", "1/5/2011 9:05", "2.50", "1", "France"),
    ("100001", "10001", "Red Mug", "2", "01/05/2011 09:05", "2.5", "1", "FRANCE"),
    ("100001", "10002a", "", "1", "1/5/2011 9:05", "2.545", "1", "France"),
    ("100002", "10001", "red mug", "1", "1/6/2011 10:00", "2.50", "2", "UK"),
    ("C100002", "10001", "red mug", "-1", "1/7/2011 10:00", "2.50", "2", "UK"),
    ("100003", "10001", "red mug", "0", "2/1/2011 12:00", "2.50", "2", "UK"),
    ("100003", "10003", "pad", "1", "2/1/2011 12:00", "0.001", "2", "UK"),
    ("100003", "POST", "postage", "1", "2/1/2011 12:00", "9.00", "2", "UK"),
    ("100003", "1ABCD", "odd code", "1", "2/1/2011 12:00", "4.00", "2", "UK"),
    ("100004", "10001", "red mug", "1", "2/1/2011 13:00", "2.50", "", "UK"),
    ("100005", "10004", "plate", "1", "2/2/2011 8:30", "3.00", "3", "EIRE"),
    ("100005", "10004", "plate", "2", "2/2/2011 8:30", "3.00", "3", "EIRE"),
    ("100005", "10001", "mug, red", "4", "2/2/2011 8:30", "2.50", "3", "EIRE"),
    ("100006", "10001", "red mug", "1", "2/3/2011 8:30", "2.50", "1", "Belgium"),
    ("100007", "10001", "red mug", None, "2/4/2011 8:30", "2.50", "2", "UK"),
    ("100008", "10001", "red mug", "1", "2/4/2011 9:00", "2.50", "4", None),
]
SCHEMA = ", ".join(f"{c} string" for c in RAW_LINE_COLUMNS)
LOOKUP = [("FRANCE", "Europe"), ("BELGIUM", "Europe"), ("UK", "Europe"), ("U.K.", "Europe"), ("USA", "North America")]


@pytest.fixture(scope="module")
def star(spark):
    return Star(spark.createDataFrame(LINES, SCHEMA))


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame(LOOKUP, "country_key string, Region string")


def test_layer_sizes(star):
    assert star.staged.count() == 15
    assert star.clean.count() == 7
    assert star.fact.count() == 5
    assert star.dim_customer.count() == 5
    assert star.dim_product.count() == 3
    assert star.dim_date.count() == 5


def test_staging_types_and_rounding(star):
    row = star.staged.filter(F.col("StockCode") == "10002A").first()
    assert row["Description"] == "UNKNOWN"
    assert row["UnitPrice"] == Decimal("2.55")
    assert row["InvoiceDate"] == dt.datetime(2011, 1, 5, 9, 5)
    pad = star.staged.filter(F.col("StockCode") == "10003").first()
    assert pad["UnitPrice"] == Decimal("0.00")


def test_canonical_description_replaces_variant(star):
    d = {r["InvoiceNo"]: r["Description"] for r in star.clean.filter(F.col("StockCode") == "10001").collect()}
    assert d["100005"] == "RED MUG"


def test_sales_by_month(star):
    from tillroll.operators import reports

    got = {r[0]: r[1] for r in reports.sales_by_month(star.fact, star.dim_date).collect()}
    assert got == {"2011-01": Decimal("7.55"), "2011-02": Decimal("16.50")}


def test_rfm_table(star, lookup):
    scored = rfm.scored_customers(star.fact_lines, star.dim_customer, lookup)
    got = {
        r["customer_key"]: (r["recency"], r["frequency"], r["monetary"], r["rfm_score"], r["segment"], r["Region"])
        for r in scored.collect()
    }
    assert got == {
        1: (1, 1, Decimal("2.50"), "511", "Recent Users", "Europe"),
        2: (30, 1, Decimal("7.55"), "124", "Lost", "Europe"),
        3: (3, 1, Decimal("4.00"), "242", "Needs Attention", "Europe"),
        4: (2, 1, Decimal("10.00"), "455", "Champions", None),
    }
    assert rfm.analysis_date(star.fact_lines) == dt.date(2011, 2, 4)
    segments, invalid = rfm.split_by_region(scored)
    med = rfm.median_comparison(segments).first()
    assert med["champions_median"] is None and med["overall_median"] == 4.0
    assert invalid.count() == 1


def _buckets(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, v int")
    out = fn(df, "v", "k", "b", 5, len(values))
    return [r["b"] for r in out.orderBy("k").collect()]


@pytest.mark.parametrize(
    "values,expected",
    [
        ([1, 2, 3, 4, 5, 6, 7], [1, 1, 2, 3, 4, 5, 5]),
        ([1, 2, 2, 3, 4, 5, 6, 7, 8, 9], [1, 1, 1, 2, 3, 3, 4, 4, 5, 5]),
        ([1, 1, 1, 1, 9], [1, 2, 3, 4, 5]),
        ([42], [3]),
    ],
)
def test_quantile_buckets(spark, values, expected):
    assert _buckets(spark, values, ranking.quantile_bucket_column) == expected


def test_all_score_triples(spark):
    triples = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(triples, "r_score int, f_score int, m_score int").withColumn("segment", rfm.rfm_segment())
    counts = {r["segment"]: r["count"] for r in df.groupBy("segment").count().collect()}
    assert counts == {
        "Champions": 8,
        "Loyal Customers": 19,
        "Potential Loyalist": 12,
        "Recent Users": 8,
        "Can't Lose Them": 8,
        "Needs Attention": 22,
        "About to Sleep": 10,
        "Price Sensitive": 18,
        "Hibernating": 8,
        "Lost": 12,
    }


def _staged(spark, rows):
    return cleaning.stage(spark.createDataFrame(rows, SCHEMA))


def test_cancellation_prefix_ignores_case(spark):
    rows = [
        ("c7", "10001", "a", "-1", "1/1/2011 1:00", "1.00", "5", "UK"),
        ("7", "10001", "a", "1", "1/1/2011 1:00", "1.00", "5", "UK"),
        ("8", "10001", "a", "1", "1/1/2011 1:00", "1.00", "5", "UK"),
    ]
    kept = [r["InvoiceNo"] for r in cleaning.clean(_staged(spark, rows)).collect()]
    assert kept == ["8"]


def test_stock_code_rule(spark):
    codes = ["9A000", "10001BL", "100011", None, "10001", "10001B", "1ABCD"]
    df = spark.createDataFrame([(c,) for c in codes], "StockCode string")
    kept = {r[0] for r in cleaning.drop_invalid_stock_codes(df).collect()}
    assert kept == {None, "10001", "10001B", "1ABCD"}


def test_null_keys_are_exempt_from_duplicate_rule(spark):
    df = spark.createDataFrame(
        [(None, "10001", "A", 1, None, Decimal("1.00"), 5, "UK"), (None, "10001", "A", 2, None, Decimal("1.00"), 5, "UK")],
        "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate timestamp_ntz, "
        "UnitPrice decimal(10,2), CustomerID int, Country string",
    )
    assert cleaning.drop_duplicate_keys(df).count() == 2
    assert cleaning.drop_duplicate_keys(df, keep="first").count() == 2


def test_keep_first_takes_earliest(spark):
    rows = [
        ("1", "10004", "plate", "2", "2/2/2011 8:30", "3.00", "3", "EIRE"),
        ("1", "10004", "plate", "1", "2/2/2011 8:30", "3.00", "3", "EIRE"),
    ]
    out = cleaning.clean(_staged(spark, rows), keep="first").collect()
    assert [r["Quantity"] for r in out] == [1]
    assert cleaning.clean(_staged(spark, rows)).count() == 0


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("10001", "B"), ("10001", "A")], "StockCode string, Description string")
    assert cleaning.description_modes(df).first()["description"] == "A"


def test_orphan_checks_count_removed_rows(star):
    checks = warehouse.orphan_checks(star.fact, star.dim_date, star.dim_customer, star.dim_product).first()
    assert tuple(checks) == (0, 0, 0)
    fewer = star.dim_product.filter(F.col("StockCode") != "10001")
    used = star.fact.join(star.dim_product.filter(F.col("StockCode") == "10001"), "product_key").count()
    assert warehouse.orphan_checks(star.fact, star.dim_date, star.dim_customer, fewer).first()["missing_products"] == used


def test_region_lookup_with_real_table(spark, sf001):
    from tillroll.sources import tables

    names = ["U.K.", "USA", "JAPAN", "BRAZIL", "NIGERIA", "NEW ZEALAND", "EIRE", "KOREA, SOUTH", "", None]
    customers = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "customer_key int, Country string")
    got = {r["customer_key"]: r["Region"] for r in geo.customer_regions(customers, tables.country_regions(spark, sf001)).collect()}
    assert [got[i] for i in range(len(names))] == [
        "Europe", "North America", "Asia", "South America", "Africa", "Australia", None, None, None, None,
    ]


def test_insert_new_members(spark):
    existing = spark.createDataFrame([(1, "10001", "RED MUG"), (2, "10002", "PAD")], "product_key int, StockCode string, Description string")
    incoming = spark.createDataFrame([("10001", "BLUE MUG"), ("10009", "NEW")], "StockCode string, Description string")
    out = {r["StockCode"]: (r["product_key"], r["Description"]) for r in warehouse.insert_new_members(existing, incoming, ["StockCode"], "product_key").collect()}
    assert out == {"10001": (1, "RED MUG"), "10002": (2, "PAD"), "10009": (3, "NEW")}


def test_box_plot_figures(spark):
    df = spark.createDataFrame([(i, "S", Decimal(v)) for i, v in enumerate([1, 2, 3, 4, 100])], "customer_key int, segment string, monetary decimal(22,2)")
    r = rfm.segment_distribution(df).first()
    assert (r["q1"], r["median"], r["q3"], r["whisker_low"], r["whisker_high"], r["outliers"]) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)
