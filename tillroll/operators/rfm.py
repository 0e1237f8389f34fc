"""Recency, frequency and monetary scoring and segmentation of customers.

Metrics are one aggregate per customer key, taken in two steps (per customer
and invoice, then per customer) so that a wholesale account with a large share
of all lines is spread over many tasks before its final count.  Scores are
exact quintiles from ``ranking``; segments are an ordered rule list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import key_to_date
from tillroll.operators.geo import attach_country, attach_region
from tillroll.operators.ranking import grouped_buckets, ordinal_bucket_column, quantile_bucket_column
from tillroll.operators.stats import exact_percentiles
from tillroll.session import materialize

MONEY = "decimal(22,2)"

METRIC_COLUMNS = ["customer_key", "recency", "last_purchase_date", "frequency", "monetary"]
SCORE_COLUMNS = ["customer_key", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score"]
SEGMENT_COLUMNS = [
    "customer_key",
    "Country",
    "Region",
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "segment",
    "last_purchase_date",
]
INVALID_COUNTRY_COLUMNS = [
    "customer_key",
    "recency",
    "last_purchase_date",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "segment",
    "Country",
    "Region",
]

# Segment rules in priority order: (name, r condition, f condition, m condition);
# None means any score.  The first matching rule wins, otherwise "Lost".
SEGMENT_RULES = [
    ("Champions", (">=", 4), (">=", 4), (">=", 4)),
    ("Loyal Customers", (">=", 3), (">=", 3), (">=", 3)),
    ("Potential Loyalist", (">=", 4), ("<=", 3), (">=", 3)),
    ("Recent Users", (">=", 4), ("<=", 2), ("<=", 2)),
    ("Promising", ("==", 4), ("==", 1), ("<=", 2)),
    ("Can't Lose Them", ("<=", 2), (">=", 4), (">=", 4)),
    ("Needs Attention", ("<=", 2), (">=", 3), None),
    ("About to Sleep", ("==", 3), ("<=", 2), None),
    ("Price Sensitive", (">=", 3), None, ("<=", 2)),
    ("Hibernating", ("<=", 2), ("<=", 2), ("<=", 2)),
]
FALLBACK_SEGMENT = "Lost"


def sale_dates(fact: DataFrame) -> DataFrame:
    """Fact rows with their sale date read from ``date_key``."""
    return fact.withColumn("sale_date", key_to_date("date_key"))


def analysis_date(fact: DataFrame) -> dt.date | None:
    """Latest sale date plus one day (a single scalar)."""
    row = sale_dates(materialize(fact.select("date_key").distinct())).agg(F.date_add(F.max("sale_date"), 1).alias("a")).first()
    return row["a"] if row else None


def rfm_metrics(fact: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per customer key: recency (days to the analysis date), last purchase, distinct invoices, spend."""
    if as_of is None:
        as_of = analysis_date(fact)
    dated = sale_dates(fact)
    per_invoice = dated.groupBy("customer_key", "InvoiceNo").agg(
        F.max("sale_date").alias("_last"), F.sum("total_amount").alias("_spend")
    )
    per_customer = per_invoice.groupBy("customer_key").agg(
        F.max("_last").alias("_last"),
        F.count("InvoiceNo").alias("frequency"),
        F.sum("_spend").cast(MONEY).alias("monetary"),
    )
    if as_of is None:
        return per_customer.select(
            "customer_key",
            F.lit(None).cast("int").alias("recency"),
            F.lit(None).cast("timestamp_ntz").alias("last_purchase_date"),
            "frequency",
            "monetary",
        )
    return per_customer.select(
        "customer_key",
        F.datediff(F.lit(as_of), F.col("_last")).cast("int").alias("recency"),
        F.col("_last").cast("timestamp_ntz").alias("last_purchase_date"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
    )


def rfm_code(r: str = "r_score", f: str = "f_score", m: str = "m_score") -> Column:
    """The three scores as text, e.g. '545'."""
    return F.concat(F.col(r).cast("string"), F.col(f).cast("string"), F.col(m).cast("string"))


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Quintile scores: r = 6 - quantile bin of recency, f = ordinal bin of frequency, m = quantile bin of spend."""
    n = metrics.count()
    if n == 0:
        empty = metrics.select("customer_key", "recency", "frequency", "monetary", "last_purchase_date")
        return empty.select(
            *empty.columns,
            *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")],
            F.lit(None).cast("string").alias("rfm_score"),
        )
    scored = (
        metrics.transform(quantile_bucket_column, "monetary", "customer_key", "m_score", 5, n)
        .transform(quantile_bucket_column, "recency", "customer_key", "_r_bin", 5, n)
        .transform(ordinal_bucket_column, "frequency", "customer_key", "f_score", 5, n)
        .withColumn("r_score", (F.lit(6) - F.col("_r_bin")).cast("int"))
        .drop("_r_bin")
    )
    return scored.withColumn("rfm_score", rfm_code())


def _cond(score: str, rule) -> Column:
    if rule is None:
        return F.lit(True)
    op, v = rule
    c = F.col(score)
    return {">=": c >= v, "<=": c <= v, "==": c == v}[op]


def rfm_segment(r: str = "r_score", f: str = "f_score", m: str = "m_score") -> Column:
    """First matching rule of ``SEGMENT_RULES``, otherwise 'Lost'."""
    expr = None
    for name, rr, fr, mr in SEGMENT_RULES:
        cond = _cond(r, rr) & _cond(f, fr) & _cond(m, mr)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(FALLBACK_SEGMENT))


def segmented(fact: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Scores and segment for every customer key of ``fact`` (no region filter)."""
    return rfm_scores(rfm_metrics(fact, as_of)).withColumn("segment", rfm_segment())


def scored_customers(fact: DataFrame, customers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every customer key with scores, segment, Country and Region (NULL when unmapped)."""
    seg = segmented(fact)
    return attach_region(attach_country(seg, customers), lookup).select(*SEGMENT_COLUMNS)


def split_by_region(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers with a region (segments table) and without (invalid-countries table)."""
    with_region = scored.filter(F.col("Region").isNotNull()).select(*SEGMENT_COLUMNS)
    without = scored.filter(F.col("Region").isNull()).select(*INVALID_COUNTRY_COLUMNS)
    return with_region, without


def segment_members(segments: DataFrame, segment: str = "Champions") -> DataFrame:
    """The rows of one segment, compared exactly."""
    return segments.filter(F.col("segment") == F.lit(segment))


def top_spenders(segments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest spenders, ties by customer key."""
    return (
        segments.orderBy(F.desc("monetary"), F.asc("customer_key"))
        .limit(n)
        .select("customer_key", "monetary", "frequency", "recency", "segment")
    )


def median_comparison(segments: DataFrame, segment: str = "Champions") -> DataFrame:
    """Median spend of one segment beside the overall median; no rows for an empty input."""
    overall = exact_percentiles(segments, [], "monetary", {"overall_median": 0.5})
    member = exact_percentiles(
        segments.filter(F.col("segment") == F.lit(segment)), [], "monetary", {"champions_median": 0.5}
    )
    combined = overall.select(F.lit(None).cast("double").alias("champions_median"), "overall_median").unionByName(
        member.select("champions_median", F.lit(None).cast("double").alias("overall_median"))
    )
    return combined.agg(F.max("champions_median").alias("champions_median"), F.max("overall_median").alias("overall_median")).filter(
        F.col("overall_median").isNotNull()
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Box-plot figures of spend per segment: quartiles, whiskers at 1.5 IQR, outlier count."""
    q = exact_percentiles(segments, ["segment"], "monetary", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = q.select(
        "segment",
        F.col("n").alias("customers"),
        "q1",
        "median",
        "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    m = F.col("monetary").cast("double")
    whiskers = (
        segments.select("segment", "monetary")
        .join(fences, "segment")
        .groupBy("segment", "customers", "q1", "median", "q3")
        .agg(
            F.min(F.when(m >= F.col("_lo"), m)).alias("whisker_low"),
            F.max(F.when(m <= F.col("_hi"), m)).alias("whisker_high"),
        )
    )
    counted = (
        segments.select("segment", F.col("monetary").cast("double").alias("_m"))
        .join(whiskers.select("segment", "whisker_low", "whisker_high"), "segment")
        .groupBy("segment")
        .agg(F.count_if((F.col("_m") < F.col("whisker_low")) | (F.col("_m") > F.col("whisker_high"))).alias("outliers"))
    )
    return whiskers.join(counted, "segment").select(
        "segment", "customers", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Size, share, average recency and frequency, and spend per segment."""
    total = segments.count()
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        (F.count(F.lit(1)) / F.lit(total)).alias("share"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        F.sum("monetary").cast(MONEY).alias("total_monetary"),
        (F.sum("monetary").cast("double") / F.count(F.lit(1))).alias("avg_monetary"),
    )


def segment_by_region(segments: DataFrame) -> DataFrame:
    """Customers and spend per (Region, segment)."""
    return segments.groupBy("Region", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast(MONEY).alias("total_monetary")
    )


def metrics_as_of(fact: DataFrame, ends: list[dt.date]) -> DataFrame:
    """RFM metrics of every customer at each date of ``ends`` (column ``snap``), from rows dated on or before it.

    Sales are first reduced to one row per (customer, invoice, day); each
    day falls in the period between consecutive snapshot dates; per-period
    spend, last day and newly seen invoices are accumulated over a customer's
    periods (a short window: one row per period) and carried forward to every
    later snapshot.  Each snapshot's analysis date is its latest sale date
    plus one day.  Rows dated after the last snapshot are left out.
    """
    spark = fact.sparkSession
    ends = sorted(set(ends))
    schema = "snap date, customer_key int, recency int, last_purchase_date timestamp_ntz, frequency bigint, monetary decimal(22,2)"
    if not ends:
        return spark.createDataFrame([], schema)
    bounds = F.array(*[F.lit(e) for e in ends])
    # One row per calendar day, so that dates are read and compared once a day and not once a sales line.
    # The days are stored first: Spark would otherwise test every line before it finds the distinct days.
    calendar = materialize(
        materialize(fact.select(F.col("date_key").alias("_day")).distinct())
        .withColumn("sale_date", key_to_date("_day"))
        .withColumn("_p", F.size(F.filter(bounds, lambda e: e < F.col("sale_date"))))
        .filter(F.col("_p") < len(ends))
    )
    days = (
        fact.join(F.broadcast(calendar), F.col("date_key").eqNullSafe(F.col("_day")))
        .groupBy("customer_key", "InvoiceNo", "sale_date", "_p")
        .agg(F.sum("total_amount").alias("_spend"))
    )
    seen = (
        days.groupBy("customer_key", "InvoiceNo")
        .agg(F.min("_p").alias("_p"))
        .groupBy("customer_key", "_p")
        .agg(F.count("InvoiceNo").alias("_new"))
    )
    periods = (
        days.groupBy("customer_key", "_p")
        .agg(F.sum("_spend").alias("_spend"), F.max("sale_date").alias("_last"))
        .join(seen, ["customer_key", "_p"], "left")
        .fillna({"_new": 0})
    )
    w = Window.partitionBy("customer_key").orderBy("_p")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = periods.select(
        "customer_key",
        "_p",
        F.sum("_spend").over(upto).alias("_m"),
        F.sum("_new").over(upto).alias("_f"),
        F.max("_last").over(upto).alias("_last"),
        F.lead("_p").over(w).alias("_next"),
    )
    carried = running.withColumn(
        "_q", F.explode(F.sequence(F.col("_p"), F.coalesce(F.col("_next") - 1, F.lit(len(ends) - 1))))
    )
    latest = {int(r[0]): r[1] for r in calendar.groupBy("_p").agg(F.max("sale_date")).collect()}
    rows, best = [], None
    for q, end in enumerate(ends):
        if q in latest:
            best = latest[q] if best is None else max(best, latest[q])
        if best is not None:
            rows.append((q, end, best + dt.timedelta(days=1)))
    # One row per snapshot date: bounded by the number of snapshots.
    asof = spark.createDataFrame(rows, "_q int, snap date, _a date")
    return carried.join(F.broadcast(asof), "_q").select(
        "snap",
        "customer_key",
        F.datediff(F.col("_a"), F.col("_last")).cast("int").alias("recency"),
        F.col("_last").cast("timestamp_ntz").alias("last_purchase_date"),
        F.col("_f").cast("bigint").alias("frequency"),
        F.col("_m").cast(MONEY).alias("monetary"),
    )


def segments_by_snapshot(metrics: DataFrame) -> DataFrame:
    """Scores and segment per (snap, customer_key): the quintile rules applied inside each snapshot."""
    scored = (
        metrics.transform(grouped_buckets, "snap", "monetary", "customer_key", "m_score", "quantile")
        .transform(grouped_buckets, "snap", "recency", "customer_key", "_r_bin", "quantile")
        .transform(grouped_buckets, "snap", "frequency", "customer_key", "f_score", "ordinal")
        .withColumn("r_score", (F.lit(6) - F.col("_r_bin")).cast("int"))
        .drop("_r_bin")
    )
    return scored.withColumn("rfm_score", rfm_code()).withColumn("segment", rfm_segment())


def segments_as_of(fact: DataFrame, cut: dt.date) -> DataFrame:
    """Segments of every customer from the fact rows dated on or before ``cut``, with their own analysis date."""
    return segments_by_snapshot(metrics_as_of(fact, [cut])).select("customer_key", "segment")


def segment_migration(fact: DataFrame, cut: dt.date) -> DataFrame:
    """Customer counts per (segment before the cut, segment over the full history).

    Both histories are scored in one pass as two snapshots: the cut date and
    the last sale date.
    """
    last = analysis_date(fact)
    if last is None:
        return fact.sparkSession.createDataFrame([], "segment_before string, segment_after string, customers bigint")
    end = last - dt.timedelta(days=1)
    seg = segments_by_snapshot(metrics_as_of(fact, [cut, end])).select("snap", "customer_key", "segment")
    before = seg.filter(F.col("snap") == F.lit(cut)).select("customer_key", F.col("segment").alias("segment_before"))
    after = seg.filter(F.col("snap") == F.lit(end)).select("customer_key", F.col("segment").alias("segment_after"))
    return (
        after.join(before, "customer_key", "left")
        .groupBy("segment_before", "segment_after")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def month_ends(fact: DataFrame) -> list[dt.date]:
    """Last day of every month having fact rows (one value per month)."""
    rows = sale_dates(fact.select("date_key").distinct()).select(F.last_day("sale_date").alias("m")).distinct().orderBy("m").collect()
    return [r["m"] for r in rows]


def rfm_monthly_snapshots(fact: DataFrame) -> DataFrame:
    """Segment sizes recomputed from the history up to every month end, all snapshots in one pass."""
    seg = segments_by_snapshot(metrics_as_of(fact, month_ends(fact)))
    return seg.groupBy("snap", "segment").agg(F.count(F.lit(1)).alias("customers")).select(
        F.date_format("snap", "yyyy-MM").alias("year_month_col"), "segment", "customers"
    )


def segment_migration_by_month(fact: DataFrame) -> DataFrame:
    """Customers per pair of segments at one month end and the one before it.

    A customer is in every snapshot from the first purchase on, so the segment before is
    NULL exactly for those who first bought since the earlier month end.
    """
    seg = materialize(segments_by_snapshot(metrics_as_of(fact, month_ends(fact))))
    earlier = Window.partitionBy("customer_key").orderBy("snap")
    moves = seg.withColumn("segment_before", F.lag("segment").over(earlier))
    later = moves.filter(F.col("snap") > F.lit(seg.agg(F.min("snap")).first()[0]))
    return later.groupBy(
        F.date_format("snap", "yyyy-MM").alias("year_month_col"), "segment_before", F.col("segment").alias("segment_after")
    ).agg(F.count(F.lit(1)).alias("customers"))
