"""Staging and business cleaning of invoice lines.

Staging types and normalises the landed text and collapses identical lines.
Cleaning removes cancellations and their originals, non-positive lines, guest
lines, malformed stock codes and repeated (invoice, code, customer) keys, then
gives each code its most frequent description.  Each step is a
DataFrame-to-DataFrame function; ``stage`` and ``clean`` chain them in order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import (
    is_cancellation,
    non_positive,
    parse_invoice_date,
    to_decimal,
    to_int,
    valid_stock_code,
)
from tillroll.session import MEMBER_ROWS, TASK_ROWS, broadcast_if_small, materialize, materialize_lines, shuffle_partitions

LINE_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

DUPLICATE_KEY = ["InvoiceNo", "StockCode", "CustomerID"]

# Different texts of a column up to which lines are shuffled with numbers in their place.
NUMBERED_TEXTS = 2_000_000


def with_numbered_texts(df: DataFrame, columns: list[str], work: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """``work(df, n)``, done with a number for each text of ``columns``; ``n`` is the number of lines.

    The texts are most of a line's bytes, and numbers can be aggregated without sorting.
    They are in the order of the texts.  A column with more than ``NUMBERED_TEXTS``
    different texts keeps them.
    """
    lines, numbers = 0, {}
    for c in columns:
        counted = materialize(df.groupBy(F.col(c).alias("_text")).agg(F.count(F.lit(1)).alias("_lines")))
        different, lines = counted.agg(F.count("_text"), F.coalesce(F.sum("_lines"), F.lit(0))).first()
        if different <= NUMBERED_TEXTS:
            order = F.row_number().over(Window.orderBy("_text"))
            numbers[c] = F.broadcast(materialize(counted.filter("_text is not null").select("_text", order.alias("_number"))))
    for c, texts in numbers.items():
        df = df.join(texts, F.col(c) == F.col("_text"), "left").withColumn(c, F.col("_number")).drop("_text", "_number")
    done = work(df, lines)
    for c, texts in numbers.items():
        done = done.join(texts, F.col(c) == F.col("_number"), "left").withColumn(c, F.col("_text")).drop("_text", "_number")
    return done


# ---------------------------------------------------------------- staging


def blank_customer_to_null(df: DataFrame) -> DataFrame:
    """An empty CustomerID (guest order) becomes NULL."""
    return df.withColumn("CustomerID", F.nullif(F.col("CustomerID"), F.lit("")))


def cast_numeric(df: DataFrame, on_error: str = "fail") -> DataFrame:
    """Quantity and CustomerID to int, UnitPrice to decimal(10,2) rounded half away from zero."""
    return df.withColumns(
        {
            "Quantity": to_int("Quantity", on_error),
            "CustomerID": to_int("CustomerID", on_error),
            "UnitPrice": to_decimal("UnitPrice", 10, 2, on_error),
        }
    )


def normalize_text(df: DataFrame) -> DataFrame:
    """Trim outer spaces and upper-case Description, Country and StockCode; InvoiceNo is untouched."""
    return df.withColumns({c: F.upper(F.trim(F.col(c))) for c in ("Description", "Country", "StockCode")})


def parse_dates(df: DataFrame, on_error: str = "fail") -> DataFrame:
    """InvoiceDate text to timestamp_ntz."""
    return df.withColumn("InvoiceDate", parse_invoice_date("InvoiceDate", on_error))


def fill_description(df: DataFrame, value: str = "UNKNOWN") -> DataFrame:
    """A NULL or empty Description becomes ``value``."""
    d = F.col("Description")
    return df.withColumn("Description", F.when(d.isNull() | (d == ""), F.lit(value)).otherwise(d))


def distinct_lines(df: DataFrame, rows: int = 0) -> DataFrame:
    """Keep one of each group of identical typed lines (NULLs compare equal).

    Lines are dealt out by invoice, so those of one invoice stay together and compress
    well wherever they are shuffled or stored; lines without a number are spread.
    ``rows``, if known, sets how many tasks share the lines.
    """
    lines = df.select(*LINE_COLUMNS)
    place = F.when(F.col("InvoiceNo").isNull(), F.xxhash64(*LINE_COLUMNS)).otherwise(F.xxhash64("InvoiceNo"))
    tasks = [shuffle_partitions(df.sparkSession, rows)] if rows > TASK_ROWS else []
    return lines.withColumn("_place", place).repartition(*tasks, "_place").distinct().drop("_place")


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read in fewer partitions than the cluster has cores.

    A landed table of a few large row groups would otherwise be typed by a few
    tasks.  Rows are hashed on their position in the scan, which spreads even
    massively repeated rows evenly and is reproduced exactly if a task is
    retried (round-robin would first sort every row to be reproducible).  A
    table of many files is left as it is, with no extra shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    # Scan positions are reproducible only straight off a file scan: after a
    # shuffle the row order of a retried task may differ, so leave such input.
    if "Exchange" in df._jdf.queryExecution().executedPlan().toString():
        return df
    return df.withColumn("_scan_pos", F.monotonically_increasing_id()).repartition(cores, "_scan_pos").drop("_scan_pos")


def stage(raw: DataFrame, on_error: str = "fail") -> DataFrame:
    """Staging layer: typed, normalised and distinct invoice lines."""
    typed = (
        spread(raw.select(*LINE_COLUMNS))
        .transform(blank_customer_to_null)
        .transform(cast_numeric, on_error)
        .transform(normalize_text)
        .transform(parse_dates, on_error)
        .transform(fill_description)
    )
    return distinct_lines(typed) if typed.isStreaming else with_numbered_texts(typed, ["Description"], distinct_lines)


# ---------------------------------------------------------------- cleaning


def cancelled_originals(df: DataFrame, prefix: str = "C") -> DataFrame:
    """Distinct invoice numbers that a cancellation reverses: the cancellation's number minus its first character."""
    return (
        df.filter(is_cancellation("InvoiceNo", prefix))
        .select(F.substring(F.col("InvoiceNo"), 2, 1 << 30).alias("InvoiceNo"))
        .distinct()
    )


def drop_cancelled_originals(df: DataFrame, prefix: str = "C") -> DataFrame:
    """Drop every line of an invoice X when invoice CX exists (matched on the number alone)."""
    # Not an anti-join: Spark would move that before the numbering of descriptions and shuffle the texts.
    reversed_ones = cancelled_originals(df, prefix).withColumn("_reversed", F.lit(True))
    return df.join(reversed_ones, "InvoiceNo", "left").filter("_reversed is null").drop("_reversed")


def drop_cancellations(df: DataFrame, prefix: str = "C") -> DataFrame:
    """Drop cancellation lines; a NULL invoice number is none."""
    return df.filter(~F.coalesce(is_cancellation("InvoiceNo", prefix), F.lit(False)))


def drop_cancellations_and_originals(df: DataFrame, prefix: str = "C") -> DataFrame:
    """Both cancellation rules, judged on the same input rows."""
    return drop_cancellations(drop_cancelled_originals(df, prefix), prefix)


def drop_non_positive(df: DataFrame) -> DataFrame:
    """Drop Quantity <= 0 or UnitPrice <= 0; a NULL comparison keeps the row."""
    return df.filter(~F.coalesce(non_positive(), F.lit(False)))


def drop_missing_customer(df: DataFrame) -> DataFrame:
    """Drop guest lines (NULL CustomerID)."""
    return df.filter(F.col("CustomerID").isNotNull())


def drop_invalid_stock_codes(df: DataFrame) -> DataFrame:
    """Keep well-formed product codes and NULL codes."""
    return df.filter(F.coalesce(valid_stock_code(), F.lit(True)))


def drop_duplicate_keys(df: DataFrame, keep: str = "none") -> DataFrame:
    """Remove repeated (InvoiceNo, StockCode, CustomerID) keys; rows with a NULL in the key are exempt.

    ``keep='none'`` drops every row of a repeated key.  ``keep='first'`` keeps the
    first row by InvoiceDate, Quantity, UnitPrice, Description, Country, NULLs first.
    """
    if keep not in ("none", "first"):
        raise ValueError("keep must be 'none' or 'first'")
    has_key = F.col("InvoiceNo").isNotNull() & F.col("StockCode").isNotNull() & F.col("CustomerID").isNotNull()
    others = ["InvoiceDate", "Quantity", "UnitPrice", "Description", "Country"]
    # A row with a NULL in its key gets a number of its own, which keeps it apart from all others.
    alone = F.when(~has_key, F.monotonically_increasing_id())
    groups = df.withColumn("_alone", alone).groupBy(*DUPLICATE_KEY, "_alone")
    if keep == "none":
        # Of a single row the minima are its values.
        first = groups.agg(*[F.min(c).alias(c) for c in others], F.count(F.lit(1)).alias("_rows")).filter("_rows = 1")
    else:
        # The minimum row per key by an aggregate rather than a window: partial
        # aggregation collapses a hot key early.  Struct ordering puts NULL fields first.
        first = groups.agg(F.min(F.struct(*others)).alias("_first")).select(*DUPLICATE_KEY, "_first.*")
    return first.select(*LINE_COLUMNS)


def description_modes(df: DataFrame) -> DataFrame:
    """Per non-NULL StockCode: most frequent Description (ties to the smallest), line count, variants, replaced lines."""
    counted = (
        df.filter(F.col("StockCode").isNotNull())
        .groupBy("StockCode", "Description")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col("Description").alias("d")))
    return counted.groupBy("StockCode").agg(
        best["d"].alias("description"),
        F.sum("_n").alias("lines"),
        F.count("Description").alias("variants"),
        (F.sum("_n") + best["neg"]).alias("replaced_lines"),
    )


def canonical_descriptions(df: DataFrame) -> DataFrame:
    """Give each line its StockCode's most frequent Description; a NULL code keeps its own.

    The lines are stored first, as they are read twice; the few descriptions then come to them.
    """
    lines = materialize_lines(df.select(*LINE_COLUMNS))
    modes = materialize(description_modes(lines).select("StockCode", F.col("description").alias("_canon")))
    return (
        lines.join(broadcast_if_small(modes, MEMBER_ROWS), "StockCode", "left")
        .withColumn("Description", F.coalesce(F.col("_canon"), F.col("Description")))
        .select(*LINE_COLUMNS)
    )


def before_duplicate_rule(staged: DataFrame, prefix: str = "C") -> DataFrame:
    """Cleaning steps 1 to 4: the rows that reach the duplicate-key rule."""
    return (
        staged.transform(drop_cancellations_and_originals, prefix)
        .transform(drop_non_positive)
        .transform(drop_missing_customer)
        .transform(drop_invalid_stock_codes)
    )


def clean(staged: DataFrame, keep: str = "none", prefix: str = "C") -> DataFrame:
    """Clean layer: the business rules, in order, over staged lines."""

    def ruled(lines: DataFrame, rows: int) -> DataFrame:
        if rows > TASK_ROWS:
            lines = lines.repartition(shuffle_partitions(lines.sparkSession, rows), "InvoiceNo")
        return before_duplicate_rule(lines, prefix).transform(drop_duplicate_keys, keep).transform(canonical_descriptions)

    return with_numbered_texts(staged, ["Description", "Country"], ruled)


__all__ = [
    "LINE_COLUMNS",
    "DUPLICATE_KEY",
    "blank_customer_to_null",
    "cast_numeric",
    "normalize_text",
    "parse_dates",
    "fill_description",
    "distinct_lines",
    "spread",
    "stage",
    "cancelled_originals",
    "drop_cancelled_originals",
    "drop_cancellations",
    "drop_cancellations_and_originals",
    "drop_non_positive",
    "drop_missing_customer",
    "drop_invalid_stock_codes",
    "drop_duplicate_keys",
    "description_modes",
    "canonical_descriptions",
    "before_duplicate_rule",
    "clean",
]
