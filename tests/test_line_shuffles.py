"""Cleaning moves each sales line between tasks as rarely and as small as it can."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll import session
from tillroll.operators import cleaning

SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate timestamp_ntz, "
    "UnitPrice decimal(10,2), CustomerID int, Country string"
)


@pytest.fixture(scope="module")
def lines(spark):
    """40 invoices of 25 lines, one line twice; 50 lines have no invoice number."""
    row = spark.range(1000).select(
        F.when(F.col("id") >= 50, (F.col("id") % 40 + 500000).cast("string")).alias("InvoiceNo"),
        (F.col("id") % 25 + 10000).cast("string").alias("StockCode"),
        F.when(F.col("id") % 7 > 0, F.concat(F.lit("ITEM "), F.col("id") % 3)).alias("Description"),
        (F.col("id") + 1).cast("int").alias("Quantity"),
        F.lit("2023-05-01 10:00:00").cast("timestamp_ntz").alias("InvoiceDate"),
        F.lit("1.50").cast("decimal(10,2)").alias("UnitPrice"),
        (F.col("id") % 40).cast("int").alias("CustomerID"),
        F.lit("FRANCE").alias("Country"),
    )
    return spark.createDataFrame((row.unionByName(row.filter("Quantity = 900"))).collect(), SCHEMA)


def test_an_invoice_stays_together_and_lines_without_one_are_spread(spark, lines):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = cleaning.distinct_lines(lines).withColumn("at", F.spark_partition_id())
        spots = {r["InvoiceNo"]: (r["n"], r["rows"]) for r in placed.groupBy("InvoiceNo").agg(F.count_distinct("at").alias("n"), F.count("at").alias("rows")).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(rows for _, rows in spots.values()) == 1000
    assert spots.pop(None)[0] > 1
    assert {n for n, _ in spots.values()} == {1}


def test_canonical_descriptions_reach_the_lines_without_a_shuffle(lines):
    plan = cleaning.canonical_descriptions(lines)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("keep", ["none", "first"])
def test_numbered_descriptions_change_no_result(lines, keep, monkeypatch):
    numbered = sorted(map(repr, cleaning.clean(lines, keep).collect()))
    monkeypatch.setattr(cleaning, "NUMBERED_TEXTS", 2)
    assert numbered == sorted(map(repr, cleaning.clean(lines, keep).collect()))
    assert numbered


def test_many_lines_are_shared_by_more_tasks(spark, lines, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 50)
    monkeypatch.setattr(cleaning, "TASK_ROWS", 50)
    assert cleaning.distinct_lines(lines, 1001).rdd.getNumPartitions() == 21
    assert cleaning.distinct_lines(lines, 1001).count() == 1000


def test_repeated_keys_are_found_without_sorting_the_lines(lines):
    numbered = lines.withColumns({"Description": F.length("Description"), "Country": F.length("Country")})
    plan = cleaning.drop_duplicate_keys(numbered)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_over_100000_descriptions_are_still_shuffled_as_numbers(spark):
    texts = spark.range(100_001).select(F.concat(F.lit("ITEM "), "id").alias("Description"))
    seen = []
    back = cleaning.with_numbered_texts(texts, ["Description"], lambda df, rows: seen.append((df.dtypes, rows)) or df)
    assert seen == [([("Description", "int")], 100_001)]
    assert back.exceptAll(texts).isEmpty()
