"""Basket listings and pair statistics against plain SQL on another engine."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tillroll.operators import basket_sql
from tillroll.plans import catalog

CASES = [
    ("invoice_baskets", basket_sql.INVOICE_BASKETS_SQL, False),
    ("top_products_by_invoices", basket_sql.TOP_PRODUCTS_BY_INVOICES_SQL, True),
    ("product_pair_affinity", basket_sql.PRODUCT_PAIR_AFFINITY_SQL, False),
    ("product_recommendations", basket_sql.PRODUCT_RECOMMENDATIONS_SQL, False),
    ("basket_rules_by_region", basket_sql.BASKET_RULES_BY_REGION_SQL, False),
    ("frequent_itemsets", basket_sql.FREQUENT_ITEMSETS_SQL, False),
    ("frequent_itemsets_all_products", basket_sql.FREQUENT_ITEMSETS_ALL_PRODUCTS_SQL, False),
    ("market_basket_rules", basket_sql.MARKET_BASKET_RULES_SQL, True),
    ("association_rules_all_products", basket_sql.ASSOCIATION_RULES_ALL_PRODUCTS_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql, ordered):
    df = getattr(catalog, name)(spark, sf001)
    assert_same_rows(df, sf001, sql, ordered=ordered)
