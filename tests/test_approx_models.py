"""Approximate queries within their stated bounds of the exact answers; learned models on held-out data."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tillroll.operators import approx, rfm
from tillroll.plans.star import Star
from tillroll.session import materialize
from tillroll.sources import tables


@pytest.fixture(scope="module")
def star(spark, sf01):
    return Star.from_folder(spark, sf01)


@pytest.fixture(scope="module")
def fact(star):
    return materialize(star.fact_lines)


def test_distinct_customers_within_five_percent(star, fact):
    est = {r[0]: r[1] for r in approx.approx_distinct_customers_by_month(fact, star.dim_customer, star.dim_date).collect()}
    exact = {
        r[0]: r[1]
        for r in fact.join(star.dim_customer, "customer_key")
        .join(star.dim_date, "date_key")
        .groupBy("year_month_col")
        .agg(F.count_distinct("CustomerID"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_quartiles_are_actual_values_within_rank_bounds(spark, sf01, star, fact):
    scored = rfm.scored_customers(fact, star.dim_customer, tables.country_regions(spark, sf01))
    segments = materialize(rfm.split_by_region(scored)[0])
    values: dict[str, list] = {}
    for r in segments.select("segment", "monetary").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx.approx_segment_spend_quartiles(segments).collect():
        v = sorted(values[r["segment"]])
        n = len(v)
        assert r["customers"] == n
        assert r["q1"] <= r["median"] <= r["q3"]
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks, "a quartile must be an actual value"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_approximate_scores_differ_by_at_most_one(fact):
    metrics = materialize(rfm.rfm_metrics(fact))
    exact = {r["customer_key"]: r for r in rfm.rfm_scores(metrics).collect()}
    for r in approx.approx_rfm_scores(metrics).collect():
        e = exact[r["customer_key"]]
        assert r["f_score"] == e["f_score"]
        assert abs(r["r_score"] - e["r_score"]) <= 1 and abs(r["m_score"] - e["m_score"]) <= 1


def test_heavy_hitters_cover_every_one_percent_product(fact):
    got = {r[0]: r[1] for r in approx.approx_top_products_by_revenue(fact).collect()}
    sums = {r[0]: float(r[1]) for r in fact.groupBy("product_key").agg(F.sum("total_amount")).collect()}
    total = sum(sums.values())
    for k, v in sums.items():
        if v >= 0.01 * total:
            assert k in got
    for k, v in got.items():
        assert sums[k] >= 0.005 * total and abs(v - sums[k]) <= 0.01 * sums[k]
