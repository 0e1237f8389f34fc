"""Demand forecasts per product, checked on the latest sales."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import key_to_date
from tillroll.session import materialize


def _median(periods: int) -> Callable[[Column], Column]:
    """Median of the latest periods, which one huge order doesn't move."""

    def forecast(units: Column) -> Column:
        latest = F.array_sort(F.slice(units, 1, periods))
        middle = F.size(latest) - 1
        return (F.get(latest, F.floor(middle / 2).cast("int")) + F.get(latest, F.ceil(middle / 2).cast("int"))) / 2.0

    return forecast


def _smoothed(weight: float) -> Callable[[Column], Column]:
    """Exponential smoothing: each later period counts ``weight`` of the new level."""

    def forecast(units: Column) -> Column:
        oldest = F.element_at(units, -1).cast("double")
        return F.aggregate(F.reverse(units), oldest, lambda level, x: level * (1 - weight) + x * weight)

    return forecast


#: Ways to forecast a period from the units of the periods before it, latest first.
METHODS = [_median(3), _median(6), _median(12), _smoothed(0.1), _smoothed(0.3), _smoothed(0.6)]


def units_by_period(sales: DataFrame, last: dt.date, days: int) -> DataFrame:
    """(StockCode, units): units sold per period of ``days`` up to ``last``, latest first.

    The array ends with the period of the product's first sale; periods without sales hold 0.
    """
    period = F.floor(F.datediff(F.lit(last), "sale_date") / days).cast("int").alias("period")
    sold = sales.filter(F.col("sale_date") <= F.lit(last)).groupBy("StockCode", period).agg(F.sum("Quantity").alias("sold"))
    sold = sold.groupBy("StockCode").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "sold"))).alias("sold"), F.max("period").alias("first")
    )
    units = F.transform(F.sequence(F.lit(0), "first"), lambda k: F.coalesce(F.try_element_at("sold", k), F.lit(0)))
    return sold.select("StockCode", units.alias("units"))


def forecast_units(history: DataFrame) -> DataFrame:
    """(StockCode, forecast): units of the next period, by the method that did best so far.

    Every method forecasts every past period from those before it; the one with the
    smallest sum of absolute errors over all products is used for the next period.
    """
    history = materialize(history)
    past = history.select("units", F.explode(F.sequence(F.lit(1), F.size("units") - 1)).alias("k")).filter("k between 1 and size(units) - 1")
    past = past.select(F.get("units", F.col("k") - 1).alias("real"), F.expr("slice(units, k + 1, size(units))").alias("before"))
    errors = past.agg(*[F.sum(F.abs(method(F.col("before")) - F.col("real"))) for method in METHODS]).first()
    best = min(range(len(METHODS)), key=lambda k: (errors[k] is None, errors[k] or 0.0))
    return history.select("StockCode", METHODS[best](F.col("units")).alias("forecast"))


def product_demand_forecast(fact: DataFrame, products: DataFrame, days: int = 28) -> DataFrame:
    """Units forecast per StockCode for the ``days`` after the last sale, and a check of the same forecast.

    ``predicted_units`` is the forecast for the last ``days`` from earlier sales only, NULL
    for products that had none, and ``actual_units`` what was sold in them.
    """
    sales = materialize(
        fact.groupBy("product_key", "date_key")
        .agg(F.sum("Quantity").alias("Quantity"))
        .join(products.select("product_key", "StockCode"), "product_key")
        .select("StockCode", key_to_date("date_key").alias("sale_date"), F.col("Quantity").cast("bigint").alias("Quantity"))
    )
    last = sales.agg(F.max("sale_date")).first()[0] or dt.date(1970, 1, 1)
    cut = last - dt.timedelta(days=days)
    recent = F.when(F.col("sale_date") > F.lit(cut), F.col("Quantity")).otherwise(0)
    actual = sales.groupBy("StockCode").agg(F.sum(recent).alias("actual_units"))
    predicted = forecast_units(units_by_period(sales, cut, days)).withColumnRenamed("forecast", "predicted_units")
    coming = forecast_units(units_by_period(sales, last, days)).withColumnRenamed("forecast", "next_units")
    return actual.join(predicted, "StockCode", "left").join(coming, "StockCode").select(
        "StockCode", "actual_units", "predicted_units", "next_units"
    )
