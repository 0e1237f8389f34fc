"""Basket mining against the worked example and against brute-force enumeration."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import pytest

from tillroll.operators import approx

EXAMPLE = [[1, 2, 3], [1, 2, 3], [1, 2], [1, 4], [4], [4], [5], [6]]


def _baskets(spark, sets):
    return spark.createDataFrame([(f"I{i}", sorted(s)) for i, s in enumerate(sets)], "InvoiceNo string, items array<int>")


def _items(spark, sets):
    rows = [(f"I{i}", p) for i, s in enumerate(sets) for p in sorted(set(s))]
    return spark.createDataFrame(rows, "InvoiceNo string, product_key int")


def _brute_itemsets(sets, min_support):
    n = len(sets)
    c = max(1, -(-n * Fraction(str(min_support)).numerator // Fraction(str(min_support)).denominator))
    items = sorted({i for s in sets for i in s})
    out = {}
    for k in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, k):
            cnt = sum(1 for s in sets if set(combo) <= set(s))
            if cnt >= c:
                out[combo] = cnt
                found = True
        if not found:
            break
    return out


def _brute_rules(itemsets, n):
    rules = {}
    for items, fac in itemsets.items():
        if len(items) < 2:
            continue
        for r in range(1, len(items)):
            for ante in itertools.combinations(items, r):
                cons = tuple(i for i in items if i not in ante)
                fa, fc = itemsets[ante], itemsets[cons]
                if fac * n >= fa * fc:
                    rules[(",".join(map(str, ante)), ",".join(map(str, cons)))] = (fac / n) / ((fa / n) * (fc / n))
    return rules


def test_sampled_pairs_are_exact_when_sample_covers_all(spark):
    rnd = random.Random(4)
    sets = [rnd.sample(range(1, 7), rnd.randint(1, 4)) for _ in range(50)]
    items = _items(spark, sets)
    got = {(r["product_a"], r["product_b"]): r["support_estimate"] for r in approx.approx_frequent_pairs(items, 50, 0.1).collect()}
    for (a, b), est in got.items():
        assert est == sum(1 for s in sets if a in s and b in s) / 50
        assert est >= 0.09
    for a, b in itertools.combinations(range(1, 7), 2):
        if sum(1 for s in sets if a in s and b in s) / 50 >= 0.1:
            assert (a, b) in got


def test_top_product_itemsets_cut_items_before_baskets(spark):
    from tillroll.plans import jobs

    got = {tuple(r["items"]): r["freq"] for r in jobs.top_product_itemsets(_items(spark, EXAMPLE), 8, 4, 0.25).collect()}
    assert got == {(1,): 4, (2,): 3, (3,): 2, (4,): 3, (1, 2): 3, (1, 3): 2, (2, 3): 2, (1, 2, 3): 2}
