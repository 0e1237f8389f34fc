"""Structured Streaming over the landing export files.

The file source picks up new Parquet files of export lines as they land.  Each
micro-batch accepts the first delivery of every file name that no earlier batch
accepted, and skips all others, so a repeated delivery changes nothing even if its
content differs.  The accepted records are typed exactly as the batch staging layer, and
lines that no batch has stored yet are appended with their monthly sums.

Every batch commits its tables and its list of accepted deliveries together, under the
batch's number.  A batch that a restarted query runs again finds that number and does
nothing, so neither files nor sums are lost or repeated.  What was accepted lies in the
table store and not in streaming state, which therefore stays empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import is_cancellation, valid_stock_code
from tillroll.operators import cleaning, quality
from tillroll.session import materialize
from tillroll.sources import feed
from tillroll.sources.store import TableStore, new_run_id

FILES_SCHEMA = "file_name string, line_no int, landed_at timestamp_ntz, record binary"
ACCEPTED, STAGED, QUARANTINE, MONTHLY = "accepted_deliveries", "staged_lines", "quarantined_records", "monthly_sales"
ACCEPTED_SCHEMA = "file_name string, landed_at timestamp_ntz"
STAGED_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate timestamp_ntz, "
    "UnitPrice decimal(10,2), CustomerID int, Country string"
)


@dataclass
class FeedPaths:
    """Where a feed stream reads and writes: source glob, its base folder, outputs and checkpoints."""

    source: str
    base: str
    output: str

    def checkpoint(self, name: str) -> str:
        return f"{self.output}/_checkpoints/{name}"


def landing_stream(spark: SparkSession, paths: FeedPaths, files_per_trigger: int | None = None) -> DataFrame:
    """The export lines as a stream; files are taken in arrival order."""
    reader = spark.readStream.schema(FILES_SCHEMA).option("basePath", paths.base)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(paths.source)


def accepted_deliveries(batch: DataFrame, accepted: DataFrame) -> DataFrame:
    """The earliest delivery in ``batch`` of each file name that is not among the ``accepted`` ones."""
    first = batch.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    return first.join(accepted.select("file_name"), "file_name", "left_anti")


def sellable(staged: DataFrame) -> DataFrame:
    """Dated, positive, customer, non-cancelled lines with a well-formed product code; a NULL code or invoice number passes."""
    return staged.filter(
        F.col("InvoiceDate").isNotNull()
        & (F.col("Quantity") > 0)
        & (F.col("UnitPrice") > 0)
        & F.col("CustomerID").isNotNull()
        & ~F.coalesce(is_cancellation("InvoiceNo"), F.lit(False))
        & F.coalesce(valid_stock_code(), F.lit(True))
    )


def monthly_sales(staged: DataFrame) -> DataFrame:
    """Sales and lines per invoice month."""
    return (
        sellable(staged)
        .groupBy(F.date_format("InvoiceDate", "yyyy-MM").alias("year_month_col"))
        .agg(
            F.sum(F.col("Quantity") * F.col("UnitPrice")).cast("decimal(22,2)").alias("total_sales"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def _store(spark: SparkSession, paths: FeedPaths) -> TableStore:
    return TableStore(spark, f"{paths.output}/tables")


def store_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Append what the first deliveries in a micro-batch bring; a batch number that is committed already is skipped."""
    mark = f"batch{batch_id}"
    if any(run.split("-")[1] == mark for run in store.committed_runs()):
        return
    accepted = materialize(accepted_deliveries(batch, store.read_all(ACCEPTED, ACCEPTED_SCHEMA)))
    parsed = materialize(feed.parsed_records(batch.join(accepted, ["file_name", "landed_at"], "left_semi")))
    staged, known = cleaning.stage(parsed.filter("valid")), store.read_all(STAGED, STAGED_SCHEMA)
    same = [staged[c].eqNullSafe(known[c]) for c in cleaning.LINE_COLUMNS]
    fresh = materialize(staged.join(known, same, "left_anti"))
    bad = parsed.filter(~F.col("valid")).select("file_name", "line_no", F.col("text").alias("record"))
    store.write({STAGED: fresh, QUARANTINE: bad, MONTHLY: monthly_sales(fresh), ACCEPTED: accepted}, new_run_id(mark))


def run_staging(spark: SparkSession, paths: FeedPaths, files_per_trigger: int | None = None) -> None:
    """Process every landed file not yet processed into the tables of staged lines, quarantine and monthly sums."""
    store = _store(spark, paths)
    query = (
        landing_stream(spark, paths, files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: store_batch(store, batch, batch_id))
        .option("checkpointLocation", paths.checkpoint("landings"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def staged_lines(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """Distinct typed lines of all accepted deliveries."""
    return _store(spark, paths).read_all(STAGED, STAGED_SCHEMA)


def quarantined_records(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    return _store(spark, paths).read_all(QUARANTINE, "file_name string, line_no int, record string")


def monthly_totals(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """Sales per month so far, from the sums that every batch added."""
    added = _store(spark, paths).read_all(MONTHLY, "year_month_col string, total_sales decimal(22,2), lines bigint")
    return added.groupBy("year_month_col").agg(
        F.sum("total_sales").cast("decimal(22,2)").alias("total_sales"), F.sum("lines").alias("lines")
    )


def feed_quality(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """The audit counts over the streamed staging output, plus the quarantined record count."""
    report = quality.quality_report(staged_lines(spark, paths))
    bad = quarantined_records(spark, paths).agg(F.count(F.lit(1)).alias("quarantined"))
    return report.unionByName(bad, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in quality.QUALITY_COLUMNS],
        F.coalesce(F.max("quarantined"), F.lit(0)).cast("bigint").alias("quarantined"),
    )
