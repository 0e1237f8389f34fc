"""Warehouse layers and sales reports against plain SQL on another engine."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tillroll.operators import star_sql
from tillroll.plans import catalog

CASES = [
    ("stage_invoice_lines", star_sql.STAGE_INVOICE_LINES_SQL, False),
    ("clean_invoice_lines", star_sql.CLEAN_INVOICE_LINES_SQL, False),
    ("build_dim_customer", star_sql.BUILD_DIM_CUSTOMER_SQL, False),
    ("build_dim_product", star_sql.BUILD_DIM_PRODUCT_SQL, False),
    ("build_dim_date", star_sql.BUILD_DIM_DATE_SQL, False),
    ("build_fact_sales", star_sql.BUILD_FACT_SALES_SQL, False),
    ("star_orphan_checks", star_sql.STAR_ORPHAN_CHECKS_SQL, False),
    ("sales_by_product", star_sql.SALES_BY_PRODUCT_SQL, True),
    ("sales_by_customer", star_sql.SALES_BY_CUSTOMER_SQL, True),
    ("sales_by_month", star_sql.SALES_BY_MONTH_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql, ordered):
    df = getattr(catalog, name)(spark, sf001)
    assert_same_rows(df, sf001, sql, ordered=ordered)
