"""Raw invoice-line CSV exports read as eight text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.session import broadcast_if_small, materialize, materialize_lines
from tillroll.sources.tables import RAW_LINE_COLUMNS

RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_LINE_COLUMNS)
NULL_MARK = "\\N"
PARSING = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST"}

#: A field in quotes, or one without any quote.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
RECORD = rf"\A{FIELD}(?:,{FIELD})*+\r?\z"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with the block of the file they start in, a number that grows inside the block, and whether their quotes are odd."""
    text = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    return (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
            text.alias("text"),
        )
        .withColumn("odd", (F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))) % 2 == 1)
    )


def _blocks(lines: DataFrame) -> DataFrame:
    """Per block: its header line, its file's line ends, and the lines where quoted text across line breaks begins and ends.

    ``turns`` alternates between a first and a last line.  Text that a block begins or
    ends with has its turn at the block's first or last line; ``before`` counts the turns
    of the file's earlier blocks.
    """
    blocks = lines.groupBy("file", "block").agg(
        F.min("line").alias("first"),
        F.max("line").alias("last"),
        F.array_sort(F.collect_list(F.when(F.col("odd"), F.col("line")))).alias("turns"),
        F.min_by(F.endswith("text", F.lit("\r")), "line").alias("crlf"),
    )
    whole = Window.partitionBy("file")
    before = F.sum(F.size("turns")).over(whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    unclosed = F.raise_error(F.concat(F.lit("a quote is never closed in "), "file")).cast("bigint")
    none = F.array().cast("array<bigint>")
    return (
        blocks.withColumns(
            {
                "before": F.when(F.sum(F.size("turns")).over(whole) % 2 == 1, unclosed).otherwise(F.coalesce(before, F.lit(0))),
                "crlf": F.max(F.col("crlf") & (F.col("block") == 0)).over(whole),
                "header": F.when(F.col("block") == 0, F.col("first")),
            }
        )
        .withColumn("turns", F.concat(F.when(F.col("before") % 2 == 1, F.array("first")).otherwise(none), "turns"))
        .withColumn("turns", F.concat("turns", F.when(F.size("turns") % 2 == 1, F.array("last")).otherwise(none)))
    )


def _spanning(blocks: DataFrame) -> DataFrame:
    """(line, record): the lines of records that span several, with the record's number in its file."""
    pair = F.posexplode(F.transform(F.sequence(F.lit(1), F.size("turns"), F.lit(2)), lambda k: F.slice("turns", k, 2)))
    return (
        blocks.filter(F.size("turns") > 0)
        .select("before", pair.alias("place", "ends"))
        .select(F.expr("before div 2 + place").alias("record"), F.explode(F.sequence(F.get("ends", F.lit(0)), F.get("ends", F.lit(1)))).alias("line"))
    )


def records(spark: SparkSession, path: str) -> DataFrame:
    """(record): the text of every CSV record below the header lines of the files at ``path``.

    A record may span lines, and a file is read by as many tasks as it has blocks.  Each
    block tells which of its lines have an odd number of quotes; their count in the blocks
    before it tells whether it begins inside a quoted field, and so which line breaks end
    a record.  Only the lines of records that span several are gathered; all others stay
    where they were read.  A quote that is never closed, or one inside an unquoted field
    that would join records, stops the load.
    """
    # Stored once: another reading could split the files at other places.
    lines = materialize_lines(_lines(spark, path))
    blocks = materialize(_blocks(lines))
    # One row per block, and as a rule few lines that continue a record.
    ends = F.broadcast(blocks.select("file", "block", "crlf", "header"))
    placed = lines.join(ends, ["file", "block"]).filter(~F.col("line").eqNullSafe(F.col("header")))
    placed = placed.join(broadcast_if_small(_spanning(blocks), 1_000_000), "line", "left")
    pieces = F.array_sort(F.collect_list(F.struct("block", "line", "text")))
    joined = (
        placed.filter("record is not null")
        .groupBy("file", "record")
        .agg(F.array_join(F.transform(pieces, lambda p: p["text"]), "\n").alias("text"), F.first("crlf").alias("crlf"))
    )
    broken = F.raise_error(F.concat(F.lit("a quote inside an unquoted field in "), "file")).cast("string")
    joined = joined.withColumn("text", F.when(F.col("text").rlike(RECORD), F.col("text")).otherwise(broken))
    every = placed.filter("record is null").select("text", "crlf").unionByName(joined.select("text", "crlf"))
    ended = F.when(F.col("crlf"), F.regexp_replace("text", r"\r\z", "")).otherwise(F.col("text"))
    return every.select(ended.alias("record")).filter("record != ''")


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Quoted Latin-1 CSV with one header row per file, every field as text.

    A doubled quote inside a quoted field is one quote, and line breaks inside it stay.
    An empty field is the empty string (a guest order's blank CustomerID must stay ''),
    and the field ``\\N`` is NULL.  Records end as the header line does, with LF or CRLF.
    """
    parsed = records(spark, path).select(F.from_csv("record", RAW_SCHEMA, PARSING).alias("line"))
    # The parser turns an empty field into NULL and leaves the marker as text:
    # restore '' first, then map the marker to NULL.
    fields = parsed.select("line.*").fillna("")
    return fields.select(*[F.when(F.col(c) != NULL_MARK, F.col(c)).alias(c) for c in RAW_LINE_COLUMNS])
