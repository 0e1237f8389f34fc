"""Star schema: customer, product and date dimensions and the sales fact.

Surrogate keys are dense ordinal ranks over the natural key, computed by the
range-partitioned rank of ``ranking.global_rank`` rather than by a
single-partition window.  Dimensions are broadcast to the sales lines unless a
count shows them to be too large.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import date_key
from tillroll.operators.ranking import global_rank
from tillroll.session import MEMBER_ROWS, broadcast_if_small, materialize, materialize_lines

DIM_CUSTOMER_COLUMNS = ["customer_key", "CustomerID", "Country"]
DIM_PRODUCT_COLUMNS = ["product_key", "StockCode", "Description"]
DIM_DATE_COLUMNS = [
    "date_key",
    "full_date",
    "year_col",
    "month_col",
    "month_name",
    "year_month_col",
    "day_col",
    "weekday_name",
]
FACT_COLUMNS = [
    "sales_key",
    "date_key",
    "customer_key",
    "product_key",
    "InvoiceNo",
    "Quantity",
    "UnitPrice",
    "total_amount",
]
SALES_KEY_ORDER = ["InvoiceNo", "product_key", "customer_key", "date_key", "Quantity", "UnitPrice"]


def surrogate_keys(
    df: DataFrame, order_by: list, name: str, start: int = 1, dtype: str = "int", freeze: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Number rows ``start``, ``start``+1, ... in ``order_by`` order (ascending, NULLs first)."""
    return global_rank(df, order_by, name=name, start=start, freeze=freeze).withColumn(name, F.col(name).cast(dtype))


def customer_members(clean: DataFrame) -> DataFrame:
    """Distinct (CustomerID, Country) pairs with a CustomerID."""
    return clean.filter(F.col("CustomerID").isNotNull()).select("CustomerID", "Country").distinct()


def product_members(clean: DataFrame) -> DataFrame:
    """One row per StockCode with its smallest Description."""
    return (
        clean.filter(F.col("StockCode").isNotNull())
        .select("StockCode", "Description")
        .distinct()  # a minimum of texts is found by sorting: sort the few distinct ones, not every line
        .groupBy("StockCode")
        .agg(F.min("Description").alias("Description"))
    )


def dim_customer(clean: DataFrame) -> DataFrame:
    """Customer dimension keyed 1..n by (CustomerID, Country), NULL country first."""
    return surrogate_keys(customer_members(clean), ["CustomerID", "Country"], "customer_key").select(
        *DIM_CUSTOMER_COLUMNS
    )


def dim_product(clean: DataFrame) -> DataFrame:
    """Product dimension keyed 1..n by StockCode in byte order."""
    return surrogate_keys(product_members(clean), ["StockCode"], "product_key").select(*DIM_PRODUCT_COLUMNS)


def calendar_rows(days: DataFrame, day: str = "full_date") -> DataFrame:
    """Calendar attributes of each distinct date in column ``day``."""
    d = F.col(day)
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("smallint").alias("year_col"),
        F.month(d).cast("tinyint").alias("month_col"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month_col"),
        F.dayofmonth(d).cast("tinyint").alias("day_col"),
        F.date_format(d, "EEEE").alias("weekday_name"),
    )


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per calendar day on which a line was invoiced; days without lines are absent."""
    days = clean.filter(F.col("InvoiceDate").isNotNull()).select(F.to_date("InvoiceDate").alias("full_date")).distinct()
    return calendar_rows(days)


def fact_eligible_lines(clean: DataFrame) -> DataFrame:
    """Positive quantity and price with a date; NULL comparisons drop here."""
    return clean.filter((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0) & F.col("InvoiceDate").isNotNull())


def line_amount(df: DataFrame) -> DataFrame:
    """``total_amount`` = Quantity x UnitPrice, exact, as decimal(12,2)."""
    return df.withColumn("total_amount", (F.col("Quantity") * F.col("UnitPrice")).cast("decimal(12,2)"))


def fact_lines(clean: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows before numbering: eligible lines with their customer, product and date keys and amount."""
    lines = fact_eligible_lines(clean)
    buyers = broadcast_if_small(customers.select(*DIM_CUSTOMER_COLUMNS), MEMBER_ROWS)
    codes = broadcast_if_small(products.select("product_key", "StockCode"), MEMBER_ROWS)
    keyed = lines.join(buyers, ["CustomerID", "Country"], "inner").join(codes, "StockCode", "inner")
    return keyed.transform(line_amount).select(
        date_key("InvoiceDate").alias("date_key"),
        "customer_key",
        "product_key",
        "InvoiceNo",
        "Quantity",
        "UnitPrice",
        "total_amount",
    )


def number_sales(lines: DataFrame, start: int = 1) -> DataFrame:
    """Add ``sales_key`` numbering rows from ``start`` by the fact's natural order."""
    numbered = surrogate_keys(lines, SALES_KEY_ORDER, "sales_key", start=start, dtype="bigint", freeze=materialize_lines)
    return numbered.select(*FACT_COLUMNS)


def fact_sales(clean: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales fact table, numbered 1..n."""
    return number_sales(fact_lines(clean, customers, products))


def _missing(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    return fact.select(key).join(dim.select(key), key, "left_anti")


def missing_dates(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows whose date_key has no calendar row."""
    return _missing(fact, dates, "date_key")


def missing_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows whose customer_key has no customer row."""
    return _missing(fact, customers, "customer_key")


def missing_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows whose product_key has no product row."""
    return _missing(fact, products, "product_key")


def orphan_checks(fact: DataFrame, dates: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row: fact rows without a date, customer or product row."""
    fd = fact.select("date_key", "customer_key", "product_key")
    checked = (
        fd.join(broadcast_if_small(dates.select("date_key", F.lit(True).alias("_d")), MEMBER_ROWS), "date_key", "left")
        .join(broadcast_if_small(customers.select("customer_key", F.lit(True).alias("_c")), MEMBER_ROWS), "customer_key", "left")
        .join(broadcast_if_small(products.select("product_key", F.lit(True).alias("_p")), MEMBER_ROWS), "product_key", "left")
    )
    return checked.agg(
        F.count_if(F.col("_d").isNull()).alias("missing_dates"),
        F.count_if(F.col("_c").isNull()).alias("missing_customers"),
        F.count_if(F.col("_p").isNull()).alias("missing_products"),
    )


def insert_new_members(
    existing: DataFrame,
    incoming: DataFrame,
    natural_key: list[str],
    key: str,
    order_by: list | None = None,
) -> DataFrame:
    """Insert-if-absent: add incoming members whose natural key is unseen (NULL matches NULL).

    New keys continue from the existing maximum + 1 in ``order_by`` order;
    existing rows are returned unchanged.  Returns the whole dimension.
    """
    order_by = order_by or natural_key
    cond = None
    for c in natural_key:
        e = incoming[c].eqNullSafe(existing[c])
        cond = e if cond is None else cond & e
    fresh = incoming.join(existing.select(*natural_key), cond, "left_anti")
    top = existing.agg(F.max(key)).first()[0] or 0
    added = surrogate_keys(fresh, order_by, key, start=int(top) + 1, dtype=existing.schema[key].dataType.simpleString())
    return existing.unionByName(added.select(*existing.columns))
