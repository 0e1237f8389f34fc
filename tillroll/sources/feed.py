"""Weekly CSV export files as they land, one row per text line.

Records are decoded and split with Spark's own string functions: a record is
valid when it matches the CSV grammar for exactly eight fields (a field is
either a double-quoted run with doubled quotes inside, or text without commas
and quotes) and its numbers and date parse.  Everything stays in the JVM; no
Python touches a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import INVOICE_DATE_PATTERN, INVOICE_DATE_REGEX
from tillroll.sources.tables import RAW_LINE_COLUMNS

# Records are matched with a comma put in front, so that every field follows one.
# Possessive repeats keep long quoted fields from growing the matcher's stack.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
RECORD_REGEX = r"\A(?:," + _FIELD + r"){8}\z"
FIELD_REGEX = ",(" + _FIELD + ")"
NULL_MARK = "\\N"
HEADER_LINE = 1

LANDED_COLUMNS = ["file_name", "line_no", *RAW_LINE_COLUMNS]


def decoded(files: DataFrame) -> DataFrame:
    """Add ``text``: the record decoded as Latin-1 with one trailing CR removed."""
    text = F.regexp_replace(F.decode(F.col("record"), "ISO-8859-1"), r"\r\z", "")
    return files.withColumn("text", text)


def deliveries(files: DataFrame) -> DataFrame:
    """One row per (file_name, landed_at) delivery."""
    return files.select("file_name", "landed_at").distinct()


def first_deliveries(files: DataFrame) -> DataFrame:
    """Lines of the earliest delivery of each file name; repeated deliveries are skipped."""
    first = deliveries(files).groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    return files.join(first, ["file_name", "landed_at"], "left_semi")


def _unquote(field: Column) -> Column:
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return (
        F.when(field == F.lit(NULL_MARK), F.lit(None).cast("string"))
        .when(field.startswith('"'), inner)
        .otherwise(field)
    )


def _is_int(c: Column) -> Column:
    return c.rlike(r"^-?\d+$") & c.try_cast("int").isNotNull()


def parsed_records(lines: DataFrame) -> DataFrame:
    """Data records (header excluded) with ``valid`` and the eight fields as text."""
    body = decoded(lines.filter(F.col("line_no") != HEADER_LINE))
    led = F.concat(F.lit(","), F.col("text"))
    shaped = led.rlike(RECORD_REGEX)
    raw_fields = F.regexp_extract_all(led, F.lit(FIELD_REGEX), 1)
    # Unquote the whole field array once; each named field is then a cheap array lookup.
    fields = body.withColumn("_f", F.when(shaped, F.transform(raw_fields, _unquote)))
    named = fields.select("*", *[F.col("_f")[i].alias(name) for i, name in enumerate(RAW_LINE_COLUMNS)])
    q, d, p, c = (F.col(n) for n in ("Quantity", "InvoiceDate", "UnitPrice", "CustomerID"))
    ok_q = q.isNull() | _is_int(q)
    ok_p = p.isNull() | (p.rlike(r"^-?\d+(\.\d+)?$") & p.try_cast("decimal(10,2)").isNotNull())
    ok_c = c.isNull() | (c == "") | _is_int(c)
    ok_d = d.isNull() | (d.rlike(INVOICE_DATE_REGEX) & F.try_to_timestamp(d, F.lit(INVOICE_DATE_PATTERN)).isNotNull())
    valid = F.col("_f").isNotNull() & (F.size("_f") == 8) & ok_q & ok_p & ok_c & ok_d
    return named.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_f")


def land(files: DataFrame) -> DataFrame:
    """Valid records of each file's first delivery: file position and the eight fields as text."""
    return parsed_records(first_deliveries(files)).filter("valid").select(*LANDED_COLUMNS)


def quarantine(files: DataFrame) -> DataFrame:
    """Invalid records of each file's first delivery, with their position and decoded text."""
    return (
        parsed_records(first_deliveries(files))
        .filter(~F.col("valid"))
        .select("file_name", "line_no", F.col("text").alias("record"))
    )


def delivery_log(files: DataFrame) -> DataFrame:
    """Per file name: deliveries, first and last landing, data lines, identical re-deliveries, late arrival."""
    per_delivery = files.groupBy("file_name", "landed_at").agg(F.count(F.lit(1)).alias("_rows"))
    first = per_delivery.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    first_lines = files.join(
        first.select("file_name", F.col("first_landed_at").alias("landed_at")), ["file_name", "landed_at"], "left_semi"
    )
    first_copy = first_lines.select("file_name", "line_no", "record", F.lit(1).alias("_hit"))
    matched = (
        files.join(first_copy, ["file_name", "line_no", "record"], "left")
        .groupBy("file_name", "landed_at")
        .agg(F.count(F.lit(1)).alias("_rows"), F.count("_hit").alias("_matched"))
    )
    first_size = first_lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_first_rows"),
        F.count_if(F.col("line_no") != HEADER_LINE).alias("data_lines"),
    )
    same = (
        matched.join(first_size, "file_name")
        .groupBy("file_name")
        .agg(
            F.bool_and(
                (F.col("_rows") == F.col("_matched")) & (F.col("_rows") == F.col("_first_rows"))
            ).alias("identical")
        )
    )
    log = first.join(first_size.select("file_name", "data_lines"), "file_name").join(same, "file_name")
    directory = F.regexp_extract(F.col("file_name"), r"^(.*)/[^/]*$", 1)
    # Files of one directory are one shop's weeks: a short window per directory.
    later = Window.partitionBy("_dir").orderBy(F.col("file_name").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        log.withColumn("_dir", directory)
        .withColumn("_later_first", F.min("first_landed_at").over(later))
        .select(
            "file_name",
            F.col("deliveries").cast("bigint").alias("deliveries"),
            "first_landed_at",
            "last_landed_at",
            F.col("data_lines").cast("bigint").alias("data_lines"),
            "identical",
            F.coalesce(F.col("_later_first") < F.col("first_landed_at"), F.lit(False)).alias("out_of_order"),
        )
    )


def late_lines(files: DataFrame, late_after_days: int = 8) -> DataFrame:
    """Per file with valid records: lines, lines dated more than ``late_after_days`` before landing, oldest date."""
    first = first_deliveries(files)
    rows = parsed_records(first).filter("valid").select(
        "file_name",
        "landed_at",
        F.to_timestamp_ntz(F.col("InvoiceDate"), F.lit(INVOICE_DATE_PATTERN)).alias("_d"),
    )
    cutoff = F.col("landed_at") - F.expr(f"INTERVAL {int(late_after_days)} DAYS")
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_d") < cutoff).alias("late_lines"),
        F.min("_d").alias("oldest_invoice_date"),
    )
