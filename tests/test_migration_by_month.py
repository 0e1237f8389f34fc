"""Monthly segment moves add up to the monthly segment sizes on both sides."""

import datetime as dt
from collections import Counter

from tillroll.operators import rfm
from tillroll.plans import catalog


def test_moves_add_up_to_segment_sizes(spark, sf001):
    sizes = {(r[0], r[1]): r[2] for r in catalog.rfm_monthly_snapshots(spark, sf001).collect()}
    months = sorted({m for m, _ in sizes})
    before, after = Counter(), Counter()
    for month, old, new, customers in catalog.segment_migration_matrix_by_month(spark, sf001).collect():
        after[month, new] += customers
        if old is not None:
            before[months[months.index(month) - 1], old] += customers
    assert after == {k: n for k, n in sizes.items() if k[0] != months[0]}
    assert before == {k: n for k, n in sizes.items() if k[0] != months[-1]}


def test_snapshot_periods_are_found_per_day_and_not_per_line(spark):
    lines = [(1, 20240105, "I1", "2.00"), (1, 20240105, "I1", "3.00"), (1, 20240210, "I2", "4.00"), (2, 20240301, "I3", "1.00")]
    fact = spark.createDataFrame(lines, "customer_key int, date_key int, InvoiceNo string, amount string")
    fact = fact.withColumn("total_amount", fact["amount"].cast("decimal(12,2)"))
    metrics = rfm.metrics_as_of(fact, [dt.date(2024, 1, 31), dt.date(2024, 2, 29)])
    assert "lambda" not in metrics._jdf.queryExecution().optimizedPlan().toString()
    got = {(r["snap"].month, r["customer_key"]): (r["recency"], r["frequency"], float(r["monetary"])) for r in metrics.collect()}
    assert got == {(1, 1): (1, 1, 5.0), (2, 1): (1, 2, 9.0)}
