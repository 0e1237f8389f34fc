"""Laws of the pipeline: partition and order independence, idempotence, shared totals, plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, rfm, reports
from tillroll.operators.ranking import global_rank
from tillroll.plans.star import Star
from tillroll.sources import tables


def _rows(df):
    return sorted((tuple((v is None, str(v)) for v in r) for r in df.collect()))


@pytest.fixture(scope="module")
def star(spark, sf001):
    return Star.from_folder(spark, sf001)


def test_cleaning_ignores_partitioning_and_order(spark, sf001, star):
    shuffled = tables.invoice_lines(spark, sf001).repartition(7).orderBy(F.rand(3))
    again = cleaning.clean(cleaning.stage(shuffled))
    assert _rows(again) == _rows(star.clean)


def test_cleaning_is_idempotent(star):
    assert _rows(cleaning.clean(star.clean)) == _rows(star.clean)


def test_reports_share_one_total(star):
    fact = star.fact_lines
    total = fact.agg(F.sum("total_amount")).first()[0]
    for df in (
        reports.sales_by_product(fact, star.dim_product),
        reports.sales_by_customer(fact, star.dim_customer),
        reports.sales_by_month(fact, star.dim_date),
    ):
        assert df.agg(F.sum("total_sales")).first()[0] == total
    metrics = rfm.rfm_metrics(fact)
    assert metrics.agg(F.sum("monetary")).first()[0] == total


def test_split_loses_no_customer(spark, sf001, star):
    scored = rfm.scored_customers(star.fact_lines, star.dim_customer, tables.country_regions(spark, sf001))
    with_region, without = rfm.split_by_region(scored)
    keys = star.fact_lines.select("customer_key").distinct().count()
    assert with_region.count() + without.count() == keys
    assert with_region.join(without, "customer_key").count() == 0


def test_sales_keys_are_dense_and_ordered(star):
    fact = star.fact.orderBy("sales_key").collect()
    assert [r["sales_key"] for r in fact] == list(range(1, len(fact) + 1))
    order = [(r["InvoiceNo"], r["product_key"], r["customer_key"], r["date_key"], r["Quantity"], r["UnitPrice"]) for r in fact]
    assert order == sorted(order)


def test_global_rank_with_a_hot_value(spark):
    # One value holds a third of the rows; ranks must still be 1..n in key order.
    rows = [(i, 7 if i % 3 == 0 else i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, v int")
    ranked = global_rank(df, ["v", "k"], name="r", num_partitions=6).orderBy("r").collect()
    assert [r["r"] for r in ranked] == list(range(1, 3001))
    assert [(r["v"], r["k"]) for r in ranked] == sorted((v, k) for k, v in rows)


def test_plans_stay_in_the_jvm(star):
    for df in (star.clean, star.fact, reports.sales_by_month(star.fact_lines, star.dim_date)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = tables.read_table(spark, sf001, "invoice_lines", ["InvoiceNo", "Quantity"]).filter(F.col("Quantity") == "1")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<InvoiceNo:string,Quantity:string>" in plan
    assert "PushedFilters: [IsNotNull(Quantity), EqualTo(Quantity,1)]" in plan
