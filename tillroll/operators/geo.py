"""Sales regions of customers through the country lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import strip_outer_whitespace
from tillroll.session import broadcast_if_small

# The lookup holds one row per country name, ISO code or alias; it does not
# grow with the sales data, and the size check keeps the broadcast honest.
LOOKUP_BROADCAST_ROWS = 100_000


def attach_country(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add each customer key's Country with all outer white space removed."""
    return df.join(
        customers.select("customer_key", strip_outer_whitespace("Country").alias("Country")),
        "customer_key",
        "left",
    )


def attach_region(df: DataFrame, lookup: DataFrame, country: str = "Country") -> DataFrame:
    """Add ``Region``: the lookup's region whose key equals ``country`` exactly, else NULL."""
    table = broadcast_if_small(
        lookup.select(F.col("country_key").alias("_country_key"), "Region"), LOOKUP_BROADCAST_ROWS
    )
    return df.join(table, F.col(country) == F.col("_country_key"), "left").drop("_country_key")


def customer_regions(customers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Country and sales region of every customer key."""
    keyed = customers.select("customer_key", strip_outer_whitespace("Country").alias("Country"))
    return attach_region(keyed, lookup).select("customer_key", "Country", "Region")
