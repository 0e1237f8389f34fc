"""Lines without an invoice number or product code, and baskets of very many products."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import combinations

import pytest

from tillroll.operators import reports
from tillroll.streaming import feed_stream

FACT = "customer_key int, InvoiceNo string, product_key int, date_key int, total_amount decimal(12,2)"


@pytest.fixture
def fact(spark):
    one = Decimal("1.00")
    rows = [(1, None, 1, 20240105, one), (1, None, 2, 20240105, one), (1, "7", 1, 20240106, one), (1, "7", 2, 20240106, one), (2, "8", 1, 20240210, one)]
    return spark.createDataFrame(rows, FACT)


def test_no_number_is_no_cancellation(spark):
    lines = [(None, "10001", 3), ("C1", "10001", -1), ("2", "10001", 1), (None, None, 5)]
    staged = spark.createDataFrame(lines, "InvoiceNo string, StockCode string, Quantity int")
    assert [tuple(r) for r in reports.product_return_rates(staged).collect()] == [("10001", 4, 1, 0.25)]
    sold = staged.selectExpr("*", "timestamp_ntz'2024-01-02 00:00:00' InvoiceDate", "cast(2 as decimal(10,2)) UnitPrice", "1 CustomerID")
    assert [tuple(r) for r in feed_stream.monthly_sales(sold).collect()] == [("2024-01", Decimal("18.00"), 3)]
