"""Sales reports over the star schema.

Every report aggregates the fact on its own keys first (partial aggregation
before the shuffle) and joins the much smaller aggregate to its dimension, so
the dimension join never sees line-level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions import is_cancellation, key_to_date
from tillroll.functions.dates import year_month

MONEY = "decimal(22,2)"


def daily_product_sales(fact: DataFrame) -> DataFrame:
    """Sales per product and day: the sums that sales reports by product or period read in place of the fact.

    Sums of further loads may be added as rows of their own; the reports add them up.
    """
    return fact.groupBy("product_key", "date_key").agg(F.sum("total_amount").cast(MONEY).alias("total_amount"))


def sales_by_product(fact: DataFrame, products: DataFrame) -> DataFrame:
    """StockCode, Description and total sales per product, largest first (ties by StockCode)."""
    per_key = fact.groupBy("product_key").agg(F.sum("total_amount").cast(MONEY).alias("total_sales"))
    return (
        per_key.join(products.select("product_key", "StockCode", "Description"), "product_key")
        .select("StockCode", "Description", "total_sales")
        .orderBy(F.desc("total_sales"), F.asc("StockCode"))
    )


def sales_by_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """CustomerID, Country and total sales per customer key, largest first."""
    per_key = fact.groupBy("customer_key").agg(F.sum("total_amount").cast(MONEY).alias("total_sales"))
    return (
        per_key.join(customers.select("customer_key", "CustomerID", "Country"), "customer_key")
        .select("CustomerID", "Country", "total_sales")
        .orderBy(F.desc("total_sales"), F.asc("CustomerID"), F.asc_nulls_first("Country"))
    )


def sales_by_day(fact: DataFrame) -> DataFrame:
    """Total sales per date_key."""
    return fact.groupBy("date_key").agg(F.sum("total_amount").alias("day_sales"))


def sales_by_month(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Total sales per 'yyyy-MM', oldest first."""
    daily = sales_by_day(fact)
    return (
        daily.join(dates.select("date_key", "year_month_col"), "date_key")
        .groupBy("year_month_col")
        .agg(F.sum("day_sales").cast(MONEY).alias("total_sales"))
        .orderBy("year_month_col")
    )


def activity_by_month(fact: DataFrame, customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Total sales and distinct invoices, customers (CustomerID) and products per month."""
    months = dates.select("date_key", "year_month_col")
    # One row per invoice, customer key and day carries the sums; products are counted apart.
    invoices = fact.groupBy("date_key", "InvoiceNo", "customer_key").agg(F.sum("total_amount").alias("_s"))
    per_month = (
        invoices.join(months, "date_key")
        .join(customers.select("customer_key", "CustomerID"), "customer_key")
        .groupBy("year_month_col")
        .agg(
            F.sum("_s").cast(MONEY).alias("total_sales"),
            F.count_distinct("InvoiceNo").alias("invoices"),
            F.count_distinct("CustomerID").alias("customers"),
        )
    )
    sold = fact.select("date_key", "product_key").distinct().join(months, "date_key").select("year_month_col", "product_key").distinct()
    products = sold.groupBy("year_month_col").agg(F.count(F.lit(1)).alias("products"))
    return per_month.join(products, "year_month_col")


def sales_by_country_month(fact: DataFrame, customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales, distinct invoices and distinct customer keys per (Country, month)."""
    lines = fact.select("customer_key", "date_key", "InvoiceNo", "total_amount").join(
        dates.select("date_key", "year_month_col"), "date_key"
    ).join(customers.select("customer_key", "Country"), "customer_key")
    return lines.groupBy("Country", "year_month_col").agg(
        F.sum("total_amount").cast(MONEY).alias("total_sales"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count_distinct("customer_key").alias("customers"),
    )


def sales_by_region_month(fact: DataFrame, dates: DataFrame, regions: DataFrame) -> DataFrame:
    """Sales and distinct customer keys per (Region, month); unmapped customers form the NULL region."""
    per = fact.groupBy("customer_key", "date_key").agg(F.sum("total_amount").alias("_s"))
    lines = per.join(dates.select("date_key", "year_month_col"), "date_key").join(
        regions.select("customer_key", "Region"), "customer_key", "left"
    )
    return lines.groupBy("Region", "year_month_col").agg(
        F.sum("_s").cast(MONEY).alias("total_sales"),
        F.count_distinct("customer_key").alias("customers"),
    )


def sales_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per month of either fact table: sales in both, their difference, and invoices that came and went."""
    sides = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    amount, new = F.col("total_amount"), F.col("_new")
    invoices = sides.groupBy(year_month(key_to_date("date_key")).alias("year_month_col"), "InvoiceNo").agg(
        F.sum(F.when(~new, amount)).alias("_before"),
        F.sum(F.when(new, amount)).alias("_after"),
        F.bool_and("_new").alias("_added"),
        (~F.bool_or("_new")).alias("_removed"),
    )
    known = F.col("InvoiceNo").isNotNull()
    months = invoices.groupBy("year_month_col").agg(
        F.coalesce(F.sum("_before"), F.lit(0)).cast(MONEY).alias("sales_before"),
        F.coalesce(F.sum("_after"), F.lit(0)).cast(MONEY).alias("sales_after"),
        F.count_if(known & F.col("_added")).alias("invoices_added"),
        F.count_if(known & F.col("_removed")).alias("invoices_removed"),
    )
    change = (F.col("sales_after") - F.col("sales_before")).cast(MONEY)
    return months.select(
        "year_month_col", "sales_before", "sales_after", change.alias("change"), "invoices_added", "invoices_removed"
    )


def product_seasonality(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and month with sales: their sum, that of the calendar year, and the month's share of it."""
    month = year_month(key_to_date("date_key")).alias("year_month_col")
    monthly = fact.groupBy("product_key", month).agg(F.sum("total_amount").cast(MONEY).alias("sales"))
    # At most twelve rows a window.
    year = Window.partitionBy("product_key", F.substring("year_month_col", 1, 4))
    shares = monthly.withColumn("year_sales", F.sum("sales").over(year).cast(MONEY))
    return shares.join(products.select("product_key", "StockCode"), "product_key").select(
        "product_key", "StockCode", "year_month_col", "sales", "year_sales", F.try_divide(F.col("sales").cast("double"), F.col("year_sales").cast("double")).alias("share")
    )


def customer_months(fact: DataFrame, customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct (CustomerID, month) pairs with fact rows; a customer is a CustomerID over all its keys."""
    return (
        fact.select("customer_key", "date_key")
        .distinct()
        .join(dates.select("date_key", "year_month_col"), "date_key")
        .join(customers.select("customer_key", "CustomerID"), "customer_key")
        .select("CustomerID", "year_month_col")
        .distinct()
    )


def monthly_active_customers(fact: DataFrame, customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Active, new and returning customers per month."""
    cm = customer_months(fact, customers, dates)
    first = cm.groupBy("CustomerID").agg(F.min("year_month_col").alias("_first"))
    return (
        cm.join(first, "CustomerID")
        .groupBy("year_month_col")
        .agg(
            F.count(F.lit(1)).alias("active"),
            F.count_if(F.col("year_month_col") == F.col("_first")).alias("new"),
        )
        .withColumn("returning", F.col("active") - F.col("new"))
        .select("year_month_col", "active", "new", "returning")
    )


def _month_index(label: str) -> F.Column:
    ym = F.col(label)
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int")


def customer_cohort_retention(fact: DataFrame, customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort active k months later."""
    cm = customer_months(fact, customers, dates)
    first = cm.groupBy("CustomerID").agg(F.min("year_month_col").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (
        cm.join(first, "CustomerID")
        .withColumn("months_since", (_month_index("year_month_col") - _month_index("cohort_month")).cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return activity.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def daily_sales_rolling_7d(fact: DataFrame, dates: DataFrame, days: int = 7) -> DataFrame:
    """Daily sales and the trailing ``days`` calendar days' total for every calendar-dimension day.

    Each day's total is fanned out to the ``days`` days whose window holds it
    and summed there: a fixed fan-out and an aggregate, with no window over the
    whole series.
    """
    daily = sales_by_day(fact).join(dates.select("date_key", "full_date"), "date_key")
    spread = daily.select(
        F.explode(F.sequence(F.col("full_date"), F.date_add(F.col("full_date"), days - 1))).alias("full_date"),
        "day_sales",
    )
    rolling = spread.groupBy("full_date").agg(F.sum("day_sales").alias("_roll"))
    return (
        dates.select("date_key", "full_date")
        .join(daily.select("date_key", "day_sales"), "date_key", "left")
        .join(rolling, "full_date", "left")
        .select(
            "full_date",
            F.coalesce(F.col("day_sales"), F.lit(0)).cast(MONEY).alias("day_sales"),
            F.coalesce(F.col("_roll"), F.lit(0)).cast(MONEY).alias("rolling_7d"),
        )
    )


def purchase_intervals(fact: DataFrame) -> DataFrame:
    """Distinct purchase days, first and last purchase and mean gap per customer key with two or more days."""
    days = fact.select("customer_key", key_to_date("date_key").alias("d")).distinct()
    return (
        days.groupBy("customer_key")
        .agg(
            F.count(F.lit(1)).alias("purchase_days"),
            F.min("d").alias("first_purchase"),
            F.max("d").alias("last_purchase"),
        )
        .filter(F.col("purchase_days") >= 2)
        .withColumn(
            "mean_gap_days",
            F.datediff("last_purchase", "first_purchase") / (F.col("purchase_days") - 1),
        )
    )


def product_return_rates(staged: DataFrame) -> DataFrame:
    """Units sold and cancelled per StockCode with any cancellation line, and the return rate."""
    lines = staged.filter(F.col("StockCode").isNotNull() & F.col("Quantity").isNotNull())
    cancel = F.coalesce(is_cancellation("InvoiceNo"), F.lit(False))
    q = F.col("Quantity")
    agg = lines.groupBy("StockCode").agg(
        F.coalesce(F.sum(F.when(~cancel & (q > 0), q)), F.lit(0)).cast("bigint").alias("sold_units"),
        F.coalesce(-F.sum(F.when(cancel & (q < 0), q)), F.lit(0)).cast("bigint").alias("returned_units"),
        F.count_if(cancel).alias("_cancel_lines"),
    )
    return agg.filter(F.col("_cancel_lines") > 0).select(
        "StockCode",
        "sold_units",
        "returned_units",
        F.when(F.col("sold_units") != 0, F.col("returned_units") / F.col("sold_units")).alias("return_rate"),
    )


def basket_size_by_month(fact: DataFrame) -> DataFrame:
    """Invoices, average distinct products per invoice and average invoice value per month.

    An invoice belongs to the month of its earliest line; it is reduced to one
    row (products, value) before the monthly averages.  Lines without an
    invoice number are left out.
    """
    per_invoice = fact.filter(F.col("InvoiceNo").isNotNull()).groupBy("InvoiceNo").agg(
        F.min("date_key").alias("_d"),
        F.count_distinct("product_key").alias("_products"),
        F.sum("total_amount").alias("_value"),
    )
    month = F.date_format(key_to_date("_d"), "yyyy-MM")
    return per_invoice.groupBy(month.alias("year_month_col")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.avg("_products").alias("avg_products"),
        (F.sum("_value").cast("double") / F.count(F.lit(1))).alias("avg_invoice_value"),
    )


def kpi_cube(fact: DataFrame, customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Sales, invoices, customers and invoice value for every setting of the month, region and segment filters.

    Distinct invoices and customers can't be added up, so each of the eight combinations
    of set and open filters has rows of its own; ``filters`` names the set ones.  A set
    region is NULL for customers of unmapped countries.  ``segments`` holds Region and
    segment per customer key.
    """
    cells = (
        fact.groupBy("date_key", "customer_key", "InvoiceNo")
        .agg(F.sum("total_amount").alias("_sales"))
        .join(customers.select("customer_key", "CustomerID"), "customer_key")
        .join(segments.select("customer_key", "Region", "segment"), "customer_key", "left")
        .groupBy(year_month(key_to_date("date_key")).alias("year_month_col"), "Region", "segment", "CustomerID", "InvoiceNo")
        .agg(F.sum("_sales").alias("_sales"))
    )
    names = {"year_month_col": "month", "Region": "region", "segment": "segment"}
    cube = cells.cube(*names).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, name) for c, name in names.items()]).alias("filters"),
        F.sum("_sales").cast(MONEY).alias("total_sales"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count_distinct("CustomerID").alias("customers"),
    )
    value = F.when(F.col("invoices") > 0, F.col("total_sales").cast("double") / F.col("invoices"))
    # Without sales, the combination of open filters alone would still give a row.
    return cube.filter("customers > 0").select("filters", *names, "total_sales", "invoices", "customers", value.alias("avg_invoice_value"))
