"""End-to-end jobs that store their layers: the warehouse build and the weekly refresh."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import basket, cleaning, quality, reports, rfm, warehouse
from tillroll.session import checkpoint_dir, materialize, materialize_lines
from tillroll.sources.store import TableStore, new_run_id

WAREHOUSE_TABLES = [
    "staging_data",
    "clean_data",
    "clean_data_verification",
    "dim_customer",
    "dim_product",
    "dim_date",
    "fact_sales",
    "daily_product_sales",
    "star_orphan_checks",
]
REFRESH_TABLES = [
    "rfm_customer_segments",
    "rfm_invalid_countries",
    "market_basket_rules",
    "top_spenders",
    "champions_median_check",
    "segment_spend_distribution",
]


def default_store(spark: SparkSession, source_folder: str) -> TableStore:
    """A store for results derived from ``source_folder``.

    It lies in the folder that the setting ``spark.tillroll.store`` names, where later
    sessions find its tables again, or else in the session's shared checkpoint folder.
    """
    digest = hashlib.sha1(source_folder.encode()).hexdigest()[:12]
    root = spark.conf.get("spark.tillroll.store", None) or checkpoint_dir(spark)
    return TableStore(spark, f"{root}/tillroll-store/{digest}")


def warehouse_build(raw: DataFrame, store: TableStore, keep: str = "none", source: str = "") -> DataFrame:
    """Raw lines through staging, cleaning, audit and the star schema; every layer stored, committed together.

    Each layer is written once and read back, so later layers read stored
    Parquet instead of recomputing the cleaning.  ``source`` is the version of the
    raw lines.  Returns the stored fact table.
    """
    run = new_run_id(source)
    staged = store.stage("staging_data", cleaning.stage(raw), run)
    clean = store.stage("clean_data", cleaning.clean(staged, keep=keep), run)
    store.stage("clean_data_verification", quality.quality_report(clean), run)
    customers = store.stage("dim_customer", warehouse.dim_customer(clean), run)
    products = store.stage("dim_product", warehouse.dim_product(clean), run)
    dates = store.stage("dim_date", warehouse.dim_date(clean), run)
    fact = store.stage("fact_sales", warehouse.fact_sales(clean, customers, products), run)
    store.stage("daily_product_sales", reports.daily_product_sales(fact), run)
    store.stage("star_orphan_checks", warehouse.orphan_checks(fact, dates, customers, products), run)
    store.commit(run, WAREHOUSE_TABLES)
    return store.read("fact_sales")


def basket_rules(fact: DataFrame, top_n: int = 100, min_support: float = 0.01) -> DataFrame:
    """The report of ``basket_rule_counts``: every rule with its interest measures, highest lift first."""
    return basket.rule_report(basket_rule_counts(fact, top_n, min_support))


def basket_rule_counts(fact: DataFrame, top_n: int = 100, min_support: float = 0.01) -> DataFrame:
    """Rules over the ``top_n`` products found on most invoices, every split, lift at least 1.

    The basket items are stored once, as they are read three times (basket count,
    product ranking, baskets).
    """
    items = materialize_lines(basket.basket_items(fact))
    n = items.select("InvoiceNo").distinct().count()
    sets = materialize(top_product_itemsets(items, n, top_n, min_support))
    return basket.rule_counts(sets, n)


def top_product_itemsets(items: DataFrame, n_baskets: int, top_n: int = 100, min_support: float = 0.01) -> DataFrame:
    """Frequent itemsets among the ``top_n`` products found on most invoices; all ``n_baskets`` count in N.

    Basket items are cut to the top products before baskets are built, so no
    basket array exceeds ``top_n`` items; baskets left empty only count in N.
    """
    top = basket.top_products(items, top_n)
    return basket.frequent_itemsets(basket.baskets_of(items, top), min_support, n_baskets=n_baskets)


def analytics_refresh(
    store: TableStore, fact: DataFrame, customers: DataFrame, lookup: DataFrame, source: str = ""
) -> DataFrame:
    """Segment customers, mine basket rules and validate the Champions over the stored star schema.

    All result tables are written into one run and committed together, so the
    segments and the invalid-countries table always come from the same run.
    Returns the stored segments.
    """
    run = new_run_id(source)
    scored = materialize(rfm.scored_customers(fact.drop("sales_key"), customers, lookup))
    with_region, without = rfm.split_by_region(scored)
    segments = store.stage("rfm_customer_segments", with_region, run)
    store.stage("rfm_invalid_countries", without, run)
    store.stage("market_basket_rules", basket_rules(fact), run)
    store.stage("top_spenders", rfm.top_spenders(segments), run)
    store.stage("champions_median_check", rfm.median_comparison(segments), run)
    store.stage("segment_spend_distribution", rfm.segment_distribution(segments), run)
    store.commit(run, REFRESH_TABLES)
    return store.read("rfm_customer_segments")


__all__ = [
    "WAREHOUSE_TABLES",
    "REFRESH_TABLES",
    "default_store",
    "warehouse_build",
    "basket_rules",
    "analytics_refresh",
]
