"""Named jobs over a folder of landed tables.

Each function takes a session and the folder holding the Parquet tables and
returns the job's result as a DataFrame.  They are the public entry points of
the library; a scheduler or notebook calls them by name.  Jobs that store
tables keep them in a versioned store inside the session's shared checkpoint
folder (see ``jobs.default_store``).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import key_to_date, year_month
from tillroll.operators import approx, basket, cleaning, demand, geo, modeling, next_purchases, quality, reports, rfm, targets, warehouse
from tillroll.plans import changes, incremental, jobs
from tillroll.plans.star import Star
from tillroll.session import checkpoint_dir, materialize, materialize_lines
from tillroll.sources import csv_files, feed, tables, workbooks
from tillroll.sources.store import TableStore, new_run_id
from tillroll.streaming import feed_stream

# ------------------------------------------------------------- warehouse layers


def stage_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, normalised, distinct invoice lines."""
    return Star.from_folder(spark, folder).staged


def clean_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The clean layer every mart reads."""
    return Star.from_folder(spark, folder).clean


def clean_invoice_lines_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Clean layer keeping the first row of each repeated (invoice, code, customer) key."""
    return Star.from_folder(spark, folder, keep="first").clean


def clean_data_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Audit counts of the clean layer."""
    s = Star.from_folder(spark, folder)
    return s.stored("clean_data_verification", lambda: quality.quality_report(s.clean))


def staging_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Audit counts of the staging layer, showing what cleaning removes."""
    return quality.quality_report(Star.from_folder(spark, folder).staged)


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return Star.from_folder(spark, folder).dim_customer


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return Star.from_folder(spark, folder).dim_product


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return Star.from_folder(spark, folder).dim_date


def build_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return Star.from_folder(spark, folder).fact


def star_orphan_checks(spark: SparkSession, folder: str) -> DataFrame:
    s = Star.from_folder(spark, folder)
    return warehouse.orphan_checks(s.fact_lines, s.dim_date, s.dim_customer, s.dim_product)


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store every warehouse layer; returns the stored fact table."""
    s = Star.from_folder(spark, folder)
    return jobs.warehouse_build(s.raw, s.store, source=s.source)


def load_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the shop system's CSV export at ``path`` into the raw table of eight text columns."""
    store = jobs.default_store(spark, path)
    store.write({"raw_data": csv_files.read_raw_csv(spark, path)})
    return store.read("raw_data")


def cleaning_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every landed line, to reconcile reported sales with the raw export."""
    s = Star.from_folder(spark, folder)
    return quality.reconciliation(s.raw, s.staged, s.clean, s.history.fact)


# ------------------------------------------------------------- audit listings


def canonical_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    s = Star.from_folder(spark, folder)
    return cleaning.description_modes(
        cleaning.drop_duplicate_keys(cleaning.before_duplicate_rule(s.staged))
    )


def cancelled_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cancelled_invoices(Star.from_folder(spark, folder).staged)


def invalid_stock_codes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_stock_codes(Star.from_folder(spark, folder).staged)


def duplicate_key_groups(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_key_groups(cleaning.before_duplicate_rule(Star.from_folder(spark, folder).staged))


def customers_in_several_countries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customers_in_several_countries(Star.from_folder(spark, folder).dim_customer)


def customer_regions(spark: SparkSession, folder: str) -> DataFrame:
    s = Star.from_folder(spark, folder)
    return geo.customer_regions(s.dim_customer, tables.country_regions(spark, folder))


# ------------------------------------------------------------- sales reports


def sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    s = Star.from_folder(spark, folder)
    return reports.sales_by_product(s.daily_sales, s.dim_product)


def sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    s = Star.from_folder(spark, folder)
    return reports.sales_by_customer(s.fact_lines, s.dim_customer)


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    s = Star.from_folder(spark, folder)
    return reports.sales_by_month(s.daily_sales, s.dim_date)


def sales_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    s = Star.from_folder(spark, folder)
    return reports.sales_by_country_month(s.fact_lines, s.dim_customer, s.dim_date)


def sales_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    s = Star.from_folder(spark, folder)
    regions = geo.customer_regions(s.dim_customer, tables.country_regions(spark, folder))
    return reports.sales_by_region_month(s.fact_lines, s.dim_date, regions)


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    s = Star.from_folder(spark, folder)
    return reports.monthly_active_customers(s.fact_lines, s.dim_customer, s.dim_date)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    s = Star.from_folder(spark, folder)
    return reports.customer_cohort_retention(s.fact_lines, s.dim_customer, s.dim_date)


def daily_sales_rolling_7d(spark: SparkSession, folder: str) -> DataFrame:
    s = Star.from_folder(spark, folder)
    return reports.daily_sales_rolling_7d(s.fact_lines, s.dim_date)


def purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.purchase_intervals(Star.from_folder(spark, folder).fact_lines)


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_return_rates(Star.from_folder(spark, folder).staged)


def product_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's sales per month as a share of its year, to plan stock."""
    s = Star.from_folder(spark, folder)
    return reports.product_seasonality(s.fact_lines, s.dim_product)


def basket_size_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices, products per invoice and invoice value per month."""
    return reports.basket_size_by_month(Star.from_folder(spark, folder).fact_lines)


def staging_defects_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Which markets' exports break which cleaning rule, on the staging layer."""
    return quality.defects_by_country(Star.from_folder(spark, folder).staged)


# ------------------------------------------------------------- customer scoring


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_metrics(Star.from_folder(spark, folder).fact_lines)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    metrics = materialize(rfm.rfm_metrics(Star.from_folder(spark, folder).fact_lines))
    return rfm.rfm_scores(metrics).select(*rfm.SCORE_COLUMNS)


def _segments(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Customers with and without a sales region, scored and stored together once per version of their inputs."""
    s = Star.from_folder(spark, folder)
    source = tables.version(spark, folder, "invoice_lines", "country_regions") + s.appends
    names = ["rfm_customer_segments", "rfm_invalid_countries"]
    if s.store.latest_run(names[0], source) is None:
        scored = materialize(rfm.scored_customers(s.fact_lines, s.dim_customer, tables.country_regions(spark, folder)))
        s.store.write(dict(zip(names, rfm.split_by_region(scored))), new_run_id(source))
    return [s.store.read(name, source) for name in names]


def rfm_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return _segments(spark, folder)[0]


def rfm_invalid_countries(spark: SparkSession, folder: str) -> DataFrame:
    return _segments(spark, folder)[1]


def segment_members(spark: SparkSession, folder: str, segment: str = "Champions") -> DataFrame:
    return rfm.segment_members(rfm_customer_segments(spark, folder), segment)


def top_spenders(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.top_spenders(rfm_customer_segments(spark, folder))


def champions_median_check(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.median_comparison(rfm_customer_segments(spark, folder))


def segment_spend_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.segment_distribution(rfm_customer_segments(spark, folder))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.segment_summary(rfm_customer_segments(spark, folder))


def dashboard_kpi_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's KPI cards for every setting of its month, region and segment filters."""
    s = Star.from_folder(spark, folder)
    mapped, unmapped = (df.select("customer_key", "Region", "segment") for df in _segments(spark, folder))
    return reports.kpi_cube(s.fact_lines, s.dim_customer, mapped.unionByName(unmapped))


def segment_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.segment_by_region(rfm_customer_segments(spark, folder))


def segment_migration(spark: SparkSession, folder: str, cut_date: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    return rfm.segment_migration(Star.from_folder(spark, folder).fact_lines, cut_date)


def rfm_monthly_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_monthly_snapshots(Star.from_folder(spark, folder).fact_lines)


def segment_migration_matrix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by their segments at each month end and at the one before."""
    return rfm.segment_migration_by_month(Star.from_folder(spark, folder).fact_lines)


def analytics_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly refresh over the star schema of the present invoice lines."""
    s = Star.from_folder(spark, folder)
    source = tables.version(spark, folder, "invoice_lines", "country_regions") + s.appends
    return jobs.analytics_refresh(s.store, s.fact, s.dim_customer, tables.country_regions(spark, folder), source)


def _weekly(spark: SparkSession, folder: str) -> Star:
    """History and weekly files as one set of raw lines, with stored layers of its own."""
    landed = feed.land(tables.invoice_files(spark, folder)).select(*tables.RAW_LINE_COLUMNS)
    return Star(
        tables.invoice_lines(spark, folder).unionByName(landed),
        store=jobs.default_store(spark, folder + "#weekly"),
        source=tables.version(spark, folder, "invoice_lines", "invoice_files"),
    )


def weekly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the export files, rebuild the warehouse over history and files, and refresh every result table."""
    s = _weekly(spark, folder)
    jobs.warehouse_build(s.raw, s.store, source=s.source)
    s.store.write({"feed_quarantine": feed_quarantine(spark, folder)}, new_run_id(s.source))
    return jobs.analytics_refresh(s.store, s.fact, s.dim_customer, tables.country_regions(spark, folder), s.source)


def monthly_sales_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How the weekly files change the sales already reported per month."""
    return reports.sales_restatement(Star.from_folder(spark, folder, appended=False).fact, _weekly(spark, folder).fact)


# ------------------------------------------------------------- baskets


def invoice_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return basket.baskets(Star.from_folder(spark, folder).fact_lines)


def top_products_by_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return basket.top_products(basket.basket_items(Star.from_folder(spark, folder).fact_lines))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    items, n = _all_items(spark, folder)
    return jobs.top_product_itemsets(items, n)


def market_basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    s = Star.from_folder(spark, folder)
    rules = s.stored("market_basket_rules", lambda: jobs.basket_rules(s.fact_lines))
    return rules.orderBy(F.desc("lift"), "antecedents", "consequents")


def next_purchase_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What customers come back for after buying a product, and how many days later."""
    s = Star.from_folder(spark, folder)
    return next_purchases.next_purchase_rules(s.fact_lines, s.dim_customer)


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each product forecast for the next four weeks, beside a check on the last four."""
    s = Star.from_folder(spark, folder)
    return demand.product_demand_forecast(s.fact_lines, s.dim_product)


def basket_rules_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Association rules mined within each invoice month, to see seasonal bundles."""
    fact = Star.from_folder(spark, folder).fact.filter(F.col("InvoiceNo").isNotNull())
    month = year_month(key_to_date("date_key")).alias("year_month_col")
    items = materialize_lines(fact.select(month, "InvoiceNo", "product_key").distinct())
    sets = materialize(basket.grouped_itemsets(items, "year_month_col"))
    rules = basket.rule_counts(sets, F.col("baskets"), keys=["year_month_col"])
    return basket.rule_report(rules, ["year_month_col"])


def customer_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five products to offer each customer next, by the basket rules."""
    fact = Star.from_folder(spark, folder).fact
    return basket.customer_recommendations(fact, jobs.basket_rule_counts(fact))


def _all_items(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    items = materialize_lines(basket.basket_items(Star.from_folder(spark, folder).fact_lines))
    return items, items.select("InvoiceNo").distinct().count()


def frequent_itemsets_all_products(spark: SparkSession, folder: str) -> DataFrame:
    items, n = _all_items(spark, folder)
    return basket.frequent_itemsets_from_items(items, 0.01, n_baskets=n)


def association_rules_all_products(spark: SparkSession, folder: str) -> DataFrame:
    items, n = _all_items(spark, folder)
    sets = materialize(basket.frequent_itemsets_from_items(items, 0.01, n_baskets=n))
    return basket.association_rules(sets, n)


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    items, n = _all_items(spark, folder)
    return basket.product_pair_affinity(items, n)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return basket.product_recommendations(product_pair_affinity(spark, folder))


def basket_rules_by_region(spark: SparkSession, folder: str) -> DataFrame:
    s = Star.from_folder(spark, folder)
    regions = geo.customer_regions(s.dim_customer, tables.country_regions(spark, folder))
    items = materialize_lines(
        s.fact_lines.join(regions.select("customer_key", "Region"), "customer_key", "left")
        .select("Region", "InvoiceNo", "product_key")
        .distinct()
    )
    return basket.regional_pairs(items, 0.01)


# ------------------------------------------------------------- weekly export files


def land_invoice_files(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records of each export file's first delivery, appended to the raw table; returns that table.

    A file already in the table is not read again.
    """
    store = jobs.default_store(spark, folder + "#landed")
    incremental.load_new_files(tables.invoice_files(spark, folder), store)
    return incremental.landed_lines(store)


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed records set aside with their position."""
    return feed.quarantine(tables.invoice_files(spark, folder))


def feed_file_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery log per export file."""
    return feed.delivery_log(tables.invoice_files(spark, folder))


def late_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per file dated well before the file landed."""
    return feed.late_lines(tables.invoice_files(spark, folder))


def _landing_days(files: DataFrame) -> list[dt.date]:
    return [r["d"] for r in files.select(F.to_date("landed_at").alias("d")).distinct().orderBy("d").collect()]


def incremental_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Restartable ingest, run once per landing day in arrival order; returns the raw table."""
    files = tables.invoice_files(spark, folder)
    store = jobs.default_store(spark, folder + "#feed")
    for until in _landing_days(files):
        incremental.load_new_files(files, store, until)
    return incremental.landed_lines(store)


def _weekly_batch(spark: SparkSession, folder: str) -> DataFrame:
    landed = materialize_lines(feed.land(tables.invoice_files(spark, folder)))
    return materialize_lines(incremental.clean_batch(landed))


def append_dim_customer_members(spark: SparkSession, folder: str) -> DataFrame:
    s = Star.from_folder(spark, folder)
    return incremental.append_customers(s.dim_customer, _weekly_batch(spark, folder))


def append_dim_product_members(spark: SparkSession, folder: str) -> DataFrame:
    s = Star.from_folder(spark, folder)
    return incremental.append_products(s.dim_product, _weekly_batch(spark, folder))


def append_dim_date_days(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension with the weekly files' new calendar days."""
    dates = Star.from_folder(spark, folder).dim_date
    return dates.unionByName(incremental.new_dates(dates, _weekly_batch(spark, folder)))


def incremental_fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the weekly files' facts, with the members and days they need, to the stored star schema; returns the appended facts."""
    s = Star.from_folder(spark, folder, appended=False)
    incremental.append_new_files(s, tables.invoice_files(spark, folder))
    return s.store.read_appended("fact_sales", s.source)


def weekly_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the weekly files to the stored star schema and report each month's sales from all of it."""
    incremental.append_new_files(Star.from_folder(spark, folder, appended=False), tables.invoice_files(spark, folder))
    s = Star.from_folder(spark, folder, appended=True)
    return reports.activity_by_month(s.fact_lines, s.dim_customer, s.dim_date)


def warehouse_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines that each landing day's files added to or removed from the warehouse."""
    s = Star.from_folder(spark, folder, appended=False)
    changes.log_new_files(s, tables.invoice_files(spark, folder))
    return changes.change_log(s)


# ------------------------------------------------------------- revenue targets


def _targets_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, f"{checkpoint_dir(spark)}/tillroll-targets/{new_run_id()}")


def load_revenue_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Append the workbooks' targets in name order into an empty target table; refused workbooks write nothing."""
    stored, _ = targets.load_revenue_targets(_targets_store(spark), tables.revenue_targets(spark, folder))
    return stored


def revenue_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales beside the stored monthly targets."""
    stored = load_revenue_targets(spark, folder)
    return targets.revenue_vs_target(sales_by_month(spark, folder), stored)


def revenue_vs_target_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per sales region beside the region's stored targets."""
    stored, _ = targets.load_revenue_targets(
        _targets_store(spark), tables.region_targets(spark, folder), targets.REGION_KEY
    )
    return targets.regional_revenue_vs_target(sales_by_region_month(spark, folder), stored)


def read_target_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed target rows of the uploaded workbooks; unreadable ones are stored with the reason."""
    parsed = materialize(workbooks.parsed_workbooks(tables.target_workbooks(spark, folder)))
    read, broken = parsed.filter("problem is null").drop("problem"), parsed.filter("problem is not null")
    store = jobs.default_store(spark, folder + "#workbooks")
    store.write({"target_rows": read, "unreadable_workbooks": broken.select("workbook", "problem")})
    return store.read("target_rows")


# ------------------------------------------------------------- streaming


def _feed_paths(spark: SparkSession, folder: str) -> feed_stream.FeedPaths:
    digest = hashlib.sha1(folder.encode()).hexdigest()[:12]
    return feed_stream.FeedPaths(
        source=f"{folder.rstrip('/')}/invoice_files.parquet*",
        base=folder,
        output=f"{checkpoint_dir(spark)}/tillroll-stream/{digest}",
    )


def streaming_feed_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines from the export files as they land, exactly once."""
    paths = _feed_paths(spark, folder)
    feed_stream.run_staging(spark, paths)
    return feed_stream.staged_lines(spark, paths)


def streaming_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Running monthly sales from the export files as they land."""
    paths = _feed_paths(spark, folder)
    feed_stream.run_staging(spark, paths)
    return feed_stream.monthly_totals(spark, paths)


def streaming_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Audit counts over the streamed staging output and the quarantine count."""
    paths = _feed_paths(spark, folder)
    feed_stream.run_staging(spark, paths)
    return feed_stream.feed_quality(spark, paths)


# ------------------------------------------------------------- approximate variants


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    s = Star.from_folder(spark, folder)
    return approx.approx_distinct_customers_by_month(s.fact_lines, s.dim_customer, s.dim_date)


def approx_segment_spend_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_segment_spend_quartiles(rfm_customer_segments(spark, folder))


def approx_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    metrics = materialize(rfm.rfm_metrics(Star.from_folder(spark, folder).fact_lines))
    return approx.approx_rfm_scores(metrics)


def approx_top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_products_by_revenue(Star.from_folder(spark, folder).fact_lines)


def approx_frequent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    items, n = _all_items(spark, folder)
    return approx.approx_frequent_pairs(items, n)


# ------------------------------------------------------------- learned models


def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.kmeans_segments(Star.from_folder(spark, folder).fact_lines)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.customer_lifetime_value(Star.from_folder(spark, folder).fact_lines)


def clv_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The spend forecast checked on the last half-year."""
    return modeling.clv_backtest(Star.from_folder(spark, folder).fact_lines)


def churn_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.churn_propensity(Star.from_folder(spark, folder).fact_lines)


def clv_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.clv_forecast(Star.from_folder(spark, folder).fact_lines)
