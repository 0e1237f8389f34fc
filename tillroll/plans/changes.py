"""What newly landed export files change in the stored sales, found from the invoices they touch.

Every cleaning rule looks at lines of one invoice and its cancellation only.  So the files
of a week can change no other sales than those of the invoices that they name: the rules
run again over these, as they stood before and after each landing day, and the differences
are appended to a log.  The work follows the files, not the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions import is_cancellation
from tillroll.operators import cleaning, warehouse
from tillroll.plans.incremental import LEDGER_SCHEMA
from tillroll.plans.star import Star
from tillroll.session import MEMBER_ROWS, broadcast_if_small, materialize, materialize_lines
from tillroll.sources import feed

SALE_COLUMNS = ["InvoiceNo", "StockCode", "CustomerID", "Country", "sale_date", "Quantity", "UnitPrice"]
CHANGE_LOG, LOGGED_LINES, LOGGED_FILES, LOG_QUARANTINE = "sales_changes", "logged_lines", "logged_files", "logged_quarantine"
CHANGE_SCHEMA = (
    "landed_on date, InvoiceNo string, StockCode string, CustomerID int, Country string, sale_date date, "
    "Quantity int, UnitPrice decimal(10,2), change bigint"
)

#: The day of all lines that were there before the files in question.
BEFORE = dt.date(1900, 1, 1)
NO_NUMBER, DAY_MARK = "\x02", "\x01"


def sale_lines(clean: DataFrame) -> DataFrame:
    """Lines of the clean layer that become sales, by their natural columns, with the number ``n`` of fact rows."""
    sold = warehouse.fact_eligible_lines(clean).filter("StockCode is not null and Country is not null and CustomerID is not null")
    return sold.withColumn("sale_date", F.to_date("InvoiceDate")).groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


def _invoice() -> Column:
    """The invoice that a line belongs to, a cancellation being part of its original; a line without a number is alone."""
    number = F.col("InvoiceNo")
    alone = F.concat(F.lit(NO_NUMBER), F.md5(F.to_json(F.struct(*cleaning.LINE_COLUMNS)).cast("binary")))
    return F.when(number.isNull(), alone).when(is_cancellation("InvoiceNo"), F.substring(number, 2, 1 << 30)).otherwise(number)


def sales_changes(known: DataFrame, landed: DataFrame) -> DataFrame:
    """(landed_on, sale line, change) that staged lines ``landed`` cause beside the staged lines ``known``.

    ``landed`` has the column ``landed_on`` beside those of the staging layer.
    """
    touched = materialize(landed.select(_invoice().alias("_invoice"), "landed_on").distinct())
    invoices = materialize(touched.select("_invoice").distinct())
    # Each touched invoice has a state before the files, and one after every day that touched it.
    order = Window.partitionBy("_invoice").orderBy("landed_on")
    states = touched.unionByName(invoices.withColumn("landed_on", F.lit(BEFORE)))
    states = states.withColumn("_until", F.lead("landed_on").over(order))

    old = known.select(*cleaning.LINE_COLUMNS, F.lit(BEFORE).alias("landed_on"))
    lines = old.unionByName(landed.select(*old.columns)).withColumn("_invoice", _invoice())
    # The touched invoices go to the lines of history, so that no other line of it is moved.
    lines = lines.join(broadcast_if_small(invoices, MEMBER_ROWS), "_invoice", "left_semi")
    first = lines.groupBy("_invoice", *cleaning.LINE_COLUMNS).agg(F.min("landed_on").alias("_from"))
    present = first.join(states, "_invoice").filter("landed_on >= _from")
    # The day becomes part of the number, so the cleaning rules judge every state on its own.
    number = F.concat(F.coalesce("InvoiceNo", "_invoice"), F.lit(DAY_MARK), F.date_format("landed_on", "yyyy-MM-dd"))
    dated = present.withColumn("InvoiceNo", number).select(*cleaning.LINE_COLUMNS)
    sold = sale_lines(dated.transform(cleaning.before_duplicate_rule).transform(cleaning.drop_duplicate_keys))

    day, invoice = F.to_date(F.substring("InvoiceNo", -10, 10)), F.expr("left(InvoiceNo, length(InvoiceNo) - 11)")
    counted = sold.withColumns({"landed_on": day, "_invoice": invoice}).join(states, ["_invoice", "landed_on"])
    moves = F.array(
        F.struct(F.col("landed_on").alias("day"), F.col("n").alias("n")), F.struct(F.col("_until").alias("day"), (-F.col("n")).alias("n"))
    )
    named = F.when(~F.col("_invoice").startswith(NO_NUMBER), F.col("_invoice"))
    moved = counted.withColumn("InvoiceNo", named).select(*SALE_COLUMNS, F.explode(moves).alias("_m"))
    return _summed(moved.filter(F.col("_m.day") > F.lit(BEFORE)).select(F.col("_m.day").alias("landed_on"), *SALE_COLUMNS, F.col("_m.n").alias("change")))


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("landed_on", *SALE_COLUMNS).agg(F.sum("change").alias("change")).filter("change <> 0")


def log_new_files(history: Star, files: DataFrame) -> int:
    """Append the changes of all files that the log doesn't know yet; returns their number.

    A file belongs to the day of its first delivery; later deliveries change nothing.
    """
    store, source = history.store, history.source
    known = store.read_appended(LOGGED_FILES, source, LEDGER_SCHEMA)
    first = feed.deliveries(files).groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    pending = materialize(first.join(known.select("file_name"), "file_name", "left_anti"))
    count = pending.count()
    if count == 0:
        return 0
    parsed = materialize_lines(feed.parsed_records(files.join(pending, ["file_name", "landed_at"], "left_semi")))
    typed = (
        parsed.filter("valid")
        .select(*feed.RAW_LINE_COLUMNS, F.to_date("landed_at").alias("landed_on"))
        .transform(cleaning.blank_customer_to_null)
        .transform(cleaning.cast_numeric)
        .transform(cleaning.normalize_text)
        .transform(cleaning.parse_dates)
        .transform(cleaning.fill_description)
    )
    landed = materialize_lines(typed.groupBy(*cleaning.LINE_COLUMNS).agg(F.min("landed_on").alias("landed_on")))
    earlier = store.read_appended(LOGGED_LINES, source, landed.schema.simpleString().removeprefix("struct<").removesuffix(">"))
    staged = history.staged.select(*cleaning.LINE_COLUMNS)
    store.append(
        {
            CHANGE_LOG: sales_changes(staged.unionByName(earlier.select(*cleaning.LINE_COLUMNS)), landed),
            LOGGED_LINES: landed,
            LOG_QUARANTINE: parsed.filter(~F.col("valid")).select("file_name", "line_no", F.col("text").alias("record")),
            LOGGED_FILES: pending,
        },
        source,
    )
    return count


def change_log(history: Star) -> DataFrame:
    """Every logged change: how many fact rows a sales line gained or lost on a landing day."""
    return _summed(history.store.read_appended(CHANGE_LOG, history.source, CHANGE_SCHEMA))


def current_sales(history: Star) -> DataFrame:
    """The sales lines of history and all logged files with their number of fact rows, as a full rebuild would have them."""
    changes = history.store.read_appended(CHANGE_LOG, history.source, CHANGE_SCHEMA).select(*SALE_COLUMNS, F.col("change").alias("n"))
    both = sale_lines(history.clean).unionByName(changes)
    return both.groupBy(*SALE_COLUMNS).agg(F.sum("n").alias("n")).filter("n <> 0")
