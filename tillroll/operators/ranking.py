"""Global ranks and quintile binning without a single-partition window.

A ``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the full sort key and sorted within each
range, the order is frozen by a reliable checkpoint (range bounds come from a
sample and could differ between evaluations), and each row's rank is its
position inside its range plus the row count of all earlier ranges.  Only one
count per range crosses to the small offsets table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tillroll.session import materialize, shuffle_partitions

_LOW_BITS = (1 << 33) - 1


def _sort_exprs(order_by: Sequence[str | Column]) -> list[Column]:
    out = []
    for c in order_by:
        out.append(F.col(c).asc_nulls_first() if isinstance(c, str) else c)
    return out


def global_rank(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "rank",
    start: int = 1,
    num_partitions: int | None = None,
    freeze: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add ``name``: 1-based ordinal rank (``start`` for the first row) in ``order_by`` order.

    String column names sort ascending with NULLs first; pass Columns for other
    orders.  Rows tied on the whole key get consecutive ranks in arbitrary order.
    ``freeze`` stores the sorted rows; ``materialize_lines`` suits tables with a row per sales line.
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    keys = _sort_exprs(order_by)
    frozen = freeze(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    counts = frozen.groupBy(F.shiftright(F.col("_rid"), 33).alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    # One row per range partition: the broadcast is bounded by the partition count.
    ranked = frozen.join(F.broadcast(offsets), F.shiftright(F.col("_rid"), 33) == F.col("_pid"))
    rank = F.col("_off") + (F.col("_rid").bitwiseAND(F.lit(_LOW_BITS))) + F.lit(start)
    return ranked.withColumn(name, rank.cast("long")).drop("_rid", "_pid", "_off")


def ordinal_bucket(rank: str | Column, n: int, bins: int = 5) -> Column:
    """Equal-width bins over ranks 1..n: ``max(1, ceil(bins*(r-1)/(n-1)))``; a single row gets the middle bin."""
    r = F.col(rank) if isinstance(rank, str) else rank
    if n <= 1:
        return F.lit((bins + 1) // 2).cast("int")
    num = (r - 1) * bins
    ceil_div = (num + (n - 2)).cast("long") / F.lit(n - 1)
    return F.greatest(F.lit(1), F.floor(ceil_div)).cast("int")


def _order_statistics(ranked: DataFrame, value: str, rank: str, positions: set[int]) -> dict[int, object]:
    rows = ranked.filter(F.col(rank).isin([p + 1 for p in sorted(positions)])).select(rank, value).collect()
    return {int(r[0]) - 1: r[1] for r in rows}


def quantile_edges(values: dict[int, object], n: int, bins: int = 5) -> list[Decimal]:
    """Exact bin edges scaled by ``bins``: ``v[i]*(bins-j) + v[i+1]*j`` with ``i, j = divmod((n-1)k, bins)``."""
    edges = []
    for k in range(bins + 1):
        i, j = divmod((n - 1) * k, bins)
        e = Decimal(values[i]) * (bins - j)
        if j:
            e += Decimal(values[i + 1]) * j
        edges.append(e)
    return edges


def quantile_bucket_column(
    df: DataFrame,
    value: str,
    tie_break: str,
    out: str,
    bins: int = 5,
    n: int | None = None,
) -> DataFrame:
    """Add ``out``: right-closed bins at exact quantiles; equal values share a bin.

    If two edges coincide the whole column falls back to ordinal bins over the
    rank by (``value``, ``tie_break``).  Only the at most 2*(bins+1) order
    statistics that define the edges reach the driver.
    """
    if n is None:
        n = df.count()
    if n == 0:
        return df.withColumn(out, F.lit(None).cast("int"))
    ranked = global_rank(df, [value, tie_break], name="_qrank")
    if n == 1:
        return ranked.withColumn(out, ordinal_bucket("_qrank", n, bins)).drop("_qrank")
    positions = set()
    for k in range(bins + 1):
        i, j = divmod((n - 1) * k, bins)
        positions.add(i)
        if j:
            positions.add(i + 1)
    stats = _order_statistics(ranked, value, "_qrank", positions)
    edges = quantile_edges(stats, n, bins)
    if len(set(edges)) < len(edges):
        return ranked.withColumn(out, ordinal_bucket("_qrank", n, bins)).drop("_qrank")
    cuts = [stats[((n - 1) * k) // bins] for k in range(1, bins)]
    bucket = F.lit(1)
    for c in cuts:
        bucket = bucket + F.when(F.col(value) > F.lit(c), 1).otherwise(0)
    return ranked.withColumn(out, bucket.cast("int")).drop("_qrank")


def ordinal_bucket_column(
    df: DataFrame, value: str, tie_break: str, out: str, bins: int = 5, n: int | None = None
) -> DataFrame:
    """Add ``out``: equal-width bins over the ordinal rank by (``value``, ``tie_break``)."""
    if n is None:
        n = df.count()
    if n == 0:
        return df.withColumn(out, F.lit(None).cast("int"))
    ranked = global_rank(df, [value, tie_break], name="_orank")
    return ranked.withColumn(out, ordinal_bucket("_orank", n, bins)).drop("_orank")


def grouped_rank(df: DataFrame, group: str, order_by: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` (1-based rank inside each ``group`` value, ordered by ``order_by``) and ``_n`` (group size).

    One global rank over (group, order) serves every group; a group's first
    rank is subtracted, so no group is gathered into one task.
    """
    ranked = global_rank(df, [group, *order_by], name="_grank")
    firsts = ranked.groupBy(group).agg(F.min("_grank").alias("_gfirst"), F.count(F.lit(1)).alias("_n"))
    return (
        ranked.join(F.broadcast(firsts), group)
        .withColumn(name, F.col("_grank") - F.col("_gfirst") + 1)
        .drop("_grank", "_gfirst")
    )


def _ordinal_expr(rank: str, n: str, bins: int) -> Column:
    r, size = F.col(rank), F.col(n)
    by_rank = F.floor(((r - 1) * bins + size - 2).cast("long") / (size - 1))
    return F.when(size <= 1, F.lit((bins + 1) // 2)).otherwise(F.greatest(F.lit(1), by_rank)).cast("int")


def grouped_buckets(
    df: DataFrame,
    group: str,
    value: str,
    tie_break: str,
    out: str,
    kind: str = "quantile",
    bins: int = 5,
) -> DataFrame:
    """Per ``group`` value: ``kind='quantile'`` exact-quantile bins (ordinal fallback on repeated edges) or ``'ordinal'`` bins.

    The order statistics defining each group's edges (at most 2*(bins+1) per
    group) and one row of cuts per group are the only data that leave the
    executors, so the number of groups bounds them.
    """
    ranked = grouped_rank(df, group, [value, tie_break], "_qr")
    ordinal = _ordinal_expr("_qr", "_n", bins)
    if kind == "ordinal":
        return ranked.withColumn(out, ordinal).drop("_qr", "_n")
    spark = df.sparkSession
    sizes = {r[0]: int(r[1]) for r in ranked.select(group, "_n").distinct().collect()}
    gtype = df.schema[group].dataType
    vtype = df.schema[value].dataType
    wanted = []
    for g, n in sizes.items():
        for k in range(bins + 1):
            i, j = divmod((n - 1) * k, bins)
            wanted.append((g, i + 1))
            if j:
                wanted.append((g, i + 2))
    pos = spark.createDataFrame(
        sorted(set(wanted), key=lambda t: (str(t[0]), t[1])),
        StructType([StructField(group, gtype), StructField("_qr", LongType())]),
    )
    stats: dict = {}
    for r in ranked.join(F.broadcast(pos), [group, "_qr"]).select(group, "_qr", value).collect():
        stats.setdefault(r[0], {})[int(r[1]) - 1] = r[2]
    rows = []
    for g, n in sizes.items():
        if n <= 1:
            rows.append((g, True, *([None] * (bins - 1))))
            continue
        edges = quantile_edges(stats[g], n, bins)
        cuts = [stats[g][((n - 1) * k) // bins] for k in range(1, bins)]
        rows.append((g, len(set(edges)) < len(edges), *cuts))
    cut_fields = [StructField(f"_c{k}", vtype) for k in range(1, bins)]
    cuts_df = spark.createDataFrame(
        rows, StructType([StructField(group, gtype), StructField("_fallback", BooleanType()), *cut_fields])
    )
    bucket = F.lit(1)
    for k in range(1, bins):
        bucket = bucket + F.when(F.col(value) > F.col(f"_c{k}"), 1).otherwise(0)
    # One row per group: bounded by the number of groups.
    return (
        ranked.join(F.broadcast(cuts_df), group)
        .withColumn(out, F.when(F.col("_fallback"), ordinal).otherwise(bucket).cast("int"))
        .drop("_qr", "_n", "_fallback", *[f"_c{k}" for k in range(1, bins)])
    )
