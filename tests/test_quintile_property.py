"""Quintile binning against a plain-Python statement of the same rule, on random tied samples."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.operators.ranking import grouped_buckets, quantile_bucket_column


def python_quintiles(values: list[int], bins: int = 5) -> list[int]:
    n = len(values)
    order = sorted(range(n), key=lambda k: (values[k], k))
    rank = {k: r + 1 for r, k in enumerate(order)}
    if n == 1:
        return [(bins + 1) // 2]

    def ordinal(r):
        return max(1, -(-bins * (r - 1) // (n - 1)))

    v = sorted(values)
    edges = []
    for k in range(bins + 1):
        i, j = divmod((n - 1) * k, bins)
        edges.append(Decimal(v[i]) * (bins - j) + (Decimal(v[i + 1]) * j if j else 0))
    if len(set(edges)) < len(edges):
        return [ordinal(rank[k]) for k in range(n)]
    cuts = [v[((n - 1) * k) // bins] for k in range(1, bins)]
    return [1 + sum(1 for c in cuts if x > c) for x in values]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=12), min_size=1, max_size=40))
def test_quintiles_match_the_rule(spark, values):
    df = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, v int")
    got = [r["b"] for r in quantile_bucket_column(df, "v", "k", "b", 5, len(values)).orderBy("k").collect()]
    assert got == python_quintiles(values)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.integers(min_value=0, max_value=9), min_size=1, max_size=25), min_size=1, max_size=3))
def test_grouped_quintiles_match_per_group(spark, groups):
    rows = [(g, k, v) for g, vals in enumerate(groups) for k, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "g int, k int, v int")
    out = grouped_buckets(df, "g", "v", "k", "b", "quantile").collect()
    got = {(r["g"], r["k"]): r["b"] for r in out}
    for g, vals in enumerate(groups):
        assert [got[(g, k)] for k in range(len(vals))] == python_quintiles(vals)
