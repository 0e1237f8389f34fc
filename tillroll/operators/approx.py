"""Approximate variants for fact tables too large for exact distinct counts, ranks or pair counts.

Each keeps a stated error bound: HyperLogLog++ for distinct customers,
Greenwald-Khanna quantile sketches (``percentile_approx``) for quartiles and
quintile cuts, a two-pass heavy-hitter search for top products, and a
hash-sampled set of invoices for frequent pairs.  All sketches merge across
partitions, so no group is ever gathered into one task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.basket import item_counts, pair_counts
from tillroll.operators.ranking import ordinal_bucket_column
from tillroll.operators.rfm import rfm_code

# The heavy-hitter pass runs on the executors: ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative rank error of the quantile sketches is about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(fact: DataFrame, customers: DataFrame, dates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct CustomerIDs per month (relative standard deviation ``rsd``)."""
    lines = fact.select("customer_key", "date_key").join(
        customers.select("customer_key", "CustomerID"), "customer_key"
    ).join(dates.select("date_key", "year_month_col"), "date_key")
    return lines.groupBy("year_month_col").agg(
        F.approx_count_distinct("CustomerID", rsd).cast("double").alias("customers_estimate")
    )


def approx_segment_spend_quartiles(segments: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact size and sketch-based spend quartiles per segment; each quartile is an actual spend value."""
    q = F.percentile_approx("monetary", [0.25, 0.5, 0.75], accuracy)
    return segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), q.alias("_q")).select(
        "segment",
        "customers",
        F.col("_q")[0].cast("decimal(22,2)").alias("q1"),
        F.col("_q")[1].cast("decimal(22,2)").alias("median"),
        F.col("_q")[2].cast("decimal(22,2)").alias("q3"),
    )


def approximate_cuts(df: DataFrame, column: str, bins: int = 5, accuracy: int = QUANTILE_ACCURACY) -> list:
    """The ``bins - 1`` inner quantile cuts of a column from one mergeable sketch (a handful of values)."""
    ps = [k / bins for k in range(1, bins)]
    row = df.agg(F.percentile_approx(column, ps, accuracy).alias("c")).first()
    return list(row["c"]) if row and row["c"] is not None else []


def _bucket(column: str, cuts: list) -> F.Column:
    b = F.lit(1)
    for c in cuts:
        b = b + F.when(F.col(column) > F.lit(c), 1).otherwise(0)
    return b


def approx_rfm_scores(metrics: DataFrame, bins: int = 5) -> DataFrame:
    """Quintile scores with sketch cuts for recency and spend and the exact ordinal frequency score."""
    n = metrics.count()
    if n == 0:
        return metrics.select(
            "customer_key",
            *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")],
            F.lit(None).cast("string").alias("rfm_score"),
        )
    r_cuts = approximate_cuts(metrics, "recency", bins)
    m_cuts = approximate_cuts(metrics, "monetary", bins)
    scored = ordinal_bucket_column(metrics, "frequency", "customer_key", "f_score", bins, n)
    return scored.select(
        "customer_key",
        (F.lit(bins + 1) - _bucket("recency", r_cuts)).cast("int").alias("r_score"),
        "f_score",
        _bucket("monetary", m_cuts).cast("int").alias("m_score"),
    ).withColumn("rfm_score", rfm_code())


def _local_heavy_hitters(share: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, float] = {}
        total = 0.0
        for b in batches:
            g = b.groupby("product_key")["amount"].sum()
            total += float(g.sum())
            for k, v in g.items():
                sums[int(k)] = sums.get(int(k), 0.0) + float(v)
        keep = [k for k, v in sums.items() if total > 0 and v >= share * total]
        yield pd.DataFrame({"product_key": pd.Series(keep, dtype="int32")})

    return run


def approx_top_products_by_revenue(fact: DataFrame, min_share: float = 0.01, slack: float = 0.5) -> DataFrame:
    """Products with at least ``min_share`` of revenue, by a two-pass heavy-hitter search.

    Pass one keeps, per partition, the products holding at least
    ``slack * min_share`` of that partition's revenue: a product with a global
    share of ``min_share`` reaches that share in some partition, so none is
    missed, and each partition sends at most ``1 / (slack * min_share)``
    candidates.  Pass two sums the candidates exactly, so the revenue of
    every returned product is exact and the share filter is exact too.
    """
    lines = fact.select("product_key", F.col("total_amount").cast("double").alias("amount"))
    candidates = lines.mapInPandas(_local_heavy_hitters(slack * min_share), "product_key int").distinct()
    total = lines.agg(F.sum("amount")).first()[0] or 0.0
    # At most partitions / (slack * min_share) candidate keys: a bounded broadcast.
    exact = lines.join(F.broadcast(candidates), "product_key").groupBy("product_key").agg(
        F.sum("amount").alias("revenue_estimate")
    )
    return exact.filter(F.col("revenue_estimate") >= F.lit(min_share * total)) if total > 0 else exact.limit(0)


def approx_frequent_pairs(items: DataFrame, n_baskets: int, min_support: float = 0.01) -> DataFrame:
    """Product pairs with support of at least 0.9 x ``min_support``.

    Products that cannot be in such a pair are pruned first, which leaves few enough
    to count the pairs over all invoices at any size.
    """
    least = F.lit(0.9 * min_support * n_baskets)
    frequent = item_counts(items).filter(F.col("invoices") >= least).select("product_key")
    pairs = pair_counts(items.join(frequent, "product_key", "left_semi")).filter(F.col("together") >= least)
    return pairs.select("product_a", "product_b", (F.col("together") / F.lit(n_baskets)).alias("support_estimate"))
