"""Export-file delivery log and late-line counts against plain SQL on another engine."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tillroll.plans import catalog
from tillroll.sources import feed_sql

CASES = [
    ("feed_file_deliveries", feed_sql.FEED_FILE_DELIVERIES_SQL),
    ("late_feed_lines", feed_sql.LATE_FEED_LINES_SQL),
    ("land_invoice_files", feed_sql.LAND_INVOICE_FILES_SQL),
    ("feed_quarantine", feed_sql.FEED_QUARANTINE_SQL),
    ("incremental_feed_load", feed_sql.LAND_INVOICE_FILES_SQL),
    ("streaming_feed_staging", feed_sql.STREAMING_FEED_STAGING_SQL),
    ("streaming_sales_by_month", feed_sql.STREAMING_SALES_BY_MONTH_SQL),
    ("streaming_feed_quality", feed_sql.STREAMING_FEED_QUALITY_SQL),
    ("append_dim_customer_members", feed_sql.APPEND_DIM_CUSTOMER_MEMBERS_SQL),
    ("append_dim_product_members", feed_sql.APPEND_DIM_PRODUCT_MEMBERS_SQL),
    ("incremental_fact_append", feed_sql.INCREMENTAL_FACT_APPEND_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, sql):
    assert_same_rows(getattr(catalog, name)(spark, sf01), sf01, sql)
