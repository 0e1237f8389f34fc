"""Runs of lines that repeat in a corpus, found by prefix doubling over line ids.

Every line gets an id.  Doubling turns the ids of blocks of n lines into those of 2n
lines, so suffixes of documents that begin with the same block have the same id: they
form one interval of the suffix array, whose common prefix is at least the block.  Of
each interval the earliest suffix stays and the blocks of the others are deleted;
overlapping blocks join to maximal runs.  A long line, and a document of one line, is a
block of its own.  Ids are hashes, so a document's blocks are named where the document
lies and only repeated ids have to meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import merged_runs
from tillroll.session import materialize

#: Lines of the shortest run that is deleted whatever its length.
LEAST_LINES = 2
#: Bytes from which a single line is a run: prose of this length is not repeated by chance
#: in a corpus of any size, while headings, list items and short answers are.
LONG_LINE = 100


def _paired(ids: Column, step: int) -> Column:
    """Ids of two blocks ``step`` lines apart, for every line that has both."""
    count = F.greatest(F.size(ids) - step, F.lit(0))
    return F.transform(F.slice(ids, 1, count), lambda x, i: F.xxhash64(x, F.get(ids, i + step)))


def block_ids(docs: DataFrame, text: str, lines: int) -> DataFrame:
    """Add ``ids``: of the block of ``lines`` lines from each line on."""
    out = docs.withColumn("ids", F.transform(F.split(text, "\n"), lambda line: F.xxhash64(line)))
    size = 1
    while size < lines:
        step = min(size, lines - size)
        out = out.withColumn("ids", _paired(F.col("ids"), step))
        size += step
    return out


def run_starts(docs: DataFrame, text: str, least_lines: int, long_line: int) -> DataFrame:
    """(doc_id, line, lines, id) of every block that is deleted if it repeats.

    Blocks of long lines only are left out, as each of their lines is a block itself.
    """
    alone = F.transform(F.split(text, "\n"), lambda line: F.when(F.octet_length(line) >= long_line, F.xxhash64(line)))
    short = lambda i: F.exists(F.slice("alone", i + 1, least_lines), lambda x: x.isNull())
    whole = F.when((F.size("alone") == 1) & (F.col(text) != ""), F.array(F.xxhash64(text, F.lit("document"))))
    blocks = block_ids(docs, text, least_lines).withColumn("alone", alone)
    blocks = blocks.withColumn("ids", F.transform("ids", lambda x, i: F.when(short(i), x)))
    blocks = blocks.withColumn("alone", F.when(F.get("alone", F.lit(0)).isNull(), F.coalesce(whole, "alone")).otherwise(F.col("alone")))
    lines = blocks.select("doc_id", F.posexplode(F.arrays_zip("alone", "ids")).alias("line", "block"))
    sizes = F.array(
        F.struct(F.lit(1).alias("lines"), F.col("block.alone").alias("id")),
        F.struct(F.lit(least_lines).alias("lines"), F.col("block.ids").alias("id")),
    )
    return lines.select("doc_id", "line", F.inline(sizes)).filter("id is not null")


def without_repeated_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    least_lines: int = LEAST_LINES,
    long_line: int = LONG_LINE,
) -> DataFrame:
    """(doc_id, n_lines, n_removed, runs, text): documents without later copies of line runs.

    A run of ``least_lines`` lines or more, or of one line of ``long_line`` bytes or more,
    is a later copy if it also starts earlier: in a document of smaller id, or earlier in
    the same one.  A document of one shorter line is a later copy of an earlier document
    of the same line.  Blocks of blank lines only are never copies.  ``runs`` holds the
    deleted line numbers from 0, the end excluded.  A null text has no lines and stays
    null.  Document ids are integers and unique.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    blank = block_ids(docs.sparkSession.createDataFrame([("\n" * (least_lines - 1),)], "text string"), "text", least_lines)
    starts = materialize(
        run_starts(rows.filter("text is not null"), "text", least_lines, long_line).join(
            F.broadcast(blank.select(F.explode("ids").alias("id"))), "id", "left_anti"
        )
    )
    first = starts.groupBy("id").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("copies"))
    later = starts.join(first.filter("copies > 1"), "id").filter(F.struct("doc_id", "line") > F.col("first"))
    block = F.struct(F.col("line").cast("bigint").alias("start"), (F.col("line") + F.col("lines")).cast("bigint").alias("end"))
    runs = later.groupBy("doc_id").agg(F.collect_list(block).alias("blocks")).select("doc_id", merged_runs(F.col("blocks")).alias("runs"))

    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    found = rows.join(runs, "doc_id", "left").withColumn("runs", F.coalesce("runs", none)).withColumn("lines", F.split("text", "\n"))
    removed = F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, run: n + run["end"] - run["start"])

    def between(i: Column) -> Column:
        begin = F.coalesce(F.get("runs", i - 1)["end"], F.lit(0).cast("bigint"))
        end = F.coalesce(F.get("runs", i)["start"], F.size("lines").cast("bigint"))
        return F.slice("lines", (begin + 1).cast("int"), (end - begin).cast("int"))

    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("runs")), between))
    return found.select(
        "doc_id",
        F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).cast("bigint").alias("n_lines"),
        removed.alias("n_removed"),
        "runs",
        F.when(F.size("runs") == 0, F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
    )
