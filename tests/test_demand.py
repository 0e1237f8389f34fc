"""Product demand: learned from earlier sales only, and better than one figure for all."""

from __future__ import annotations

import datetime as dt
import statistics

from tillroll.operators import demand
from tillroll.plans import catalog

FACT = "product_key int, date_key int, Quantity int"


def sale(product: int, day: int, units: int) -> tuple[int, int, int]:
    date = dt.date(2024, 1, 1) + dt.timedelta(days=day)
    return product, int(date.strftime("%Y%m%d")), units


def test_forecast_uses_earlier_sales_only(spark):
    products = spark.createDataFrame([(k, f"code{k}") for k in range(4)], "product_key int, StockCode string")
    # Product 0 sells 10 units every 4 weeks, 1 stopped long ago, 2 is new; the last day is 280.
    before = [sale(0, day, 10) for day in range(0, 253, 28)] + [sale(1, 3, 50)]
    after = [sale(0, 280, 7), sale(2, 279, 4)]
    run = lambda rows: {r[0]: tuple(r)[1:] for r in demand.product_demand_forecast(spark.createDataFrame(rows, FACT), products).collect()}
    got = run(before + after)
    assert set(got) == {"code0", "code1", "code2"}
    assert got["code0"][:2] == (7, 10.0) and got["code1"][0] == 0 and got["code2"][:2] == (4, None)
    assert all(row[2] >= 0 for row in got.values())
    other = run(before + [sale(0, 280, 9000), sale(1, 260, 80)])
    assert [other[c][1] for c in ("code0", "code1")] == [got[c][1] for c in ("code0", "code1")]
    assert run([]) == {} and run([sale(3, 0, 5)]) == {"code3": (5, None, 5.0)}


def test_forecast_beats_the_median(spark, sf01):
    rows = [r for r in catalog.product_demand_forecast(spark, sf01).collect() if r["predicted_units"] is not None]
    actual = [r["actual_units"] for r in rows]
    middle = statistics.median(actual)
    assert sum(abs(r["predicted_units"] - r["actual_units"]) for r in rows) < sum(abs(a - middle) for a in actual)
