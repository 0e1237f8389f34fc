"""Jobs over small landed tables that the tests write themselves."""

from __future__ import annotations

import itertools
import random
import uuid
from decimal import Decimal

import pytest

from tillroll.operators import  reports
from tillroll.plans import catalog, jobs
from tillroll.sources import csv_files, workbooks
from tillroll.sources.tables import RAW_LINE_COLUMNS

TEXT = ", ".join(f"{c} string" for c in RAW_LINE_COLUMNS)
LINES = [
    ("1", "10001", "cup", "2", "1/5/2024 9:00", "1.50", "11111", "France"),
    ("1", "10001", "cup ", "2", "1/5/2024 9:00", "1.50", "11111", "FRANCE"),
    ("1", "10002", "mug", "1", "1/5/2024 9:00", "4.00", "11111", "France"),
    ("2", "10001", "cup", "5", "2/6/2024 9:00", "1.50", "22222", "Norway"),
    ("C2", "10001", "cup", "-5", "2/7/2024 9:00", "1.50", "22222", "Norway"),
    ("3", "10002", "mug", "0", "2/8/2024 9:00", "4.00", "22222", "Norway"),
    ("4", "10002", "mug", "3", "2/9/2024 9:00", "4.00", "", "Norway"),
    ("5", "POST", "post", "1", "2/9/2024 9:00", "9.00", "22222", "Norway"),
    ("6", "10002", "mug", "1", "3/9/2024 9:00", "4.00", "22222", "Norway"),
    ("6", "10002", "mug", "2", "3/9/2024 9:00", "4.00", "22222", "Norway"),
    ("7", "10002", "mug", "2", None, "4.00", "22222", "Norway"),
]


@pytest.fixture
def landed(spark, scratch_dir) -> str:
    folder = f"{scratch_dir}/{uuid.uuid4().hex}"
    spark.createDataFrame(LINES, TEXT).write.parquet(f"{folder}/invoice_lines.parquet")
    spark.createDataFrame([("FRANCE", "Europe"), ("NORWAY", "Europe")], "country_key string, Region string").write.parquet(
        f"{folder}/country_regions.parquet"
    )
    return folder


def test_every_line_has_one_outcome(spark, landed):
    got = {r["outcome"]: (r["lines"], r["amount"]) for r in catalog.cleaning_reconciliation(spark, landed).collect()}
    assert got == {
        "repeated": (1, Decimal("3.00")),
        "cancelled": (2, Decimal("0.00")),
        "not positive": (1, Decimal("0.00")),
        "no customer": (1, Decimal("12.00")),
        "invalid code": (1, Decimal("9.00")),
        "repeated key": (2, Decimal("12.00")),
        "not in fact": (1, Decimal("8.00")),
        "sold": (2, Decimal("7.00")),
    }


def test_reports_read_stored_layers_until_lines_change(spark, landed):
    assert [tuple(r) for r in catalog.sales_by_month(spark, landed).collect()] == [("2024-01", Decimal("7.00"))]
    read = {path.split("/run=")[0].rsplit("/", 1)[1] for path in catalog.sales_by_month(spark, landed).inputFiles()}
    assert read == {"daily_product_sales", "dim_date"}
    assert catalog.analytics_refresh(spark, landed).count() == 1

    more = [("8", "10001", "cup", "4", "4/5/2024 9:00", "1.50", "33333", "France")]
    spark.createDataFrame(more, TEXT).write.mode("append").parquet(f"{landed}/invoice_lines.parquet")
    assert catalog.sales_by_month(spark, landed).count() == 2
    assert catalog.analytics_refresh(spark, landed).count() == 2
    tables = [jobs.default_store(spark, landed).latest_run(name) for name in jobs.REFRESH_TABLES]
    assert len(set(tables)) == 1


def test_rebuilding_the_warehouse_gives_equal_tables(spark, landed):
    first, second = (sorted(map(tuple, catalog.warehouse_build(spark, landed).collect())) for _ in range(2))
    assert first == second and len(first) == 2


def test_csv_export_keeps_text_as_it_is(spark, scratch_dir):
    path = f"{scratch_dir}/{uuid.uuid4().hex}.csv"
    with open(path, "w", encoding="latin-1", newline="") as out:
        out.write(",".join(RAW_LINE_COLUMNS) + "\n")
        out.write('"1","a\\b"," say ""hi"", £5\nnext line ","2",\\N,"1.5","","France"\n')
        out.write("2,b,,3,1/5/2024 9:00,1,,\\N\n")
    assert sorted(map(tuple, csv_files.read_raw_csv(spark, path).collect())) == [
        ("1", "a\\b", ' say "hi", £5\nnext line ', "2", None, "1.5", "", "France"),
        ("2", "b", "", "3", "1/5/2024 9:00", "1", "", None),
    ]


def test_unreadable_workbooks_are_named(spark):
    files = spark.createDataFrame([("a.xlsx", bytearray(b"PK\x03\x04 broke off")), ("b.xlsx", bytearray())], "file_name string, content binary")
    got = workbooks.parsed_workbooks(files).collect()
    assert {r["workbook"] for r in got} == {"a.xlsx", "b.xlsx"} and all(r["problem"] and r["sheet_row"] is None for r in got)


def test_restatement_counts_invoices_that_came_and_went(spark):
    kind = "date_key int, InvoiceNo string, total_amount decimal(12,2)"
    before = spark.createDataFrame([(20240105, "1", Decimal(5)), (20240106, "2", Decimal(3)), (20240107, None, Decimal(1))], kind)
    after = spark.createDataFrame([(20240105, "1", Decimal(5)), (20240108, "3", Decimal(4)), (20240201, "3", Decimal(2))], kind)
    got = {r[0]: tuple(r)[1:] for r in reports.sales_restatement(before, after).collect()}
    assert got == {
        "2024-01": (Decimal(9), Decimal(9), Decimal(0), 1, 1),
        "2024-02": (Decimal(0), Decimal(2), Decimal(2), 1, 0),
    }


def _random_baskets(seed: int) -> list[tuple[str, str, int]]:
    draw = random.Random(seed)
    return [
        (month, f"{month}{i}", product)
        for month, size in (("2024-01", 40), ("2024-02", 9), ("2024-03", 2))
        for i in range(size)
        for product in draw.sample(range(1, 8), draw.randint(1, 5))
    ]


def test_seasonality_shares_each_calendar_year(spark):
    rows = [(1, 20230105, 3), (1, 20230207, 1), (1, 20240101, 5), (2, 20240101, 2), (1, 20230120, 4)]
    fact = spark.createDataFrame([(p, d, Decimal(a)) for p, d, a in rows], "product_key int, date_key int, total_amount decimal(12,2)")
    products = spark.createDataFrame([(1, "10001"), (2, "10002")], "product_key int, StockCode string")
    got = sorted(tuple(r) for r in reports.product_seasonality(fact, products).collect())
    assert got == [
        (1, "10001", "2023-01", Decimal(7), Decimal(8), 0.875),
        (1, "10001", "2023-02", Decimal(1), Decimal(8), 0.125),
        (1, "10001", "2024-01", Decimal(5), Decimal(5), 1.0),
        (2, "10002", "2024-01", Decimal(2), Decimal(2), 1.0),
    ]
