"""Reading the landed tables of a data folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_LINE_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one Parquet table of ``folder``, whole or projected (the projection reaches the scan)."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


#: Version of what the library stores about its inputs: a change to stored tables raises it, so that they are built again.
LAYERS = 2


def version(spark: SparkSession, folder: str, *names: str) -> str:
    """Digest of ``LAYERS`` and the tables' file names, sizes and modification times; it changes when their content does.

    Only the files' metadata is read, by Spark.
    """
    files = spark.read.format("binaryFile").load([table_path(folder, n) for n in names])
    mark = F.xxhash64("path", "length", "modificationTime")
    seen = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(mark), F.sum(mark.cast("decimal(38,0)"))).first()
    return hashlib.sha1(repr((LAYERS, *seen)).encode()).hexdigest()[:12]


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed invoice lines: eight text columns."""
    return read_table(spark, folder, "invoice_lines", RAW_LINE_COLUMNS)


def invoice_files(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly export files, one row per text line."""
    return read_table(spark, folder, "invoice_files", ["file_name", "line_no", "landed_at", "record"])


def country_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Country text to sales region lookup."""
    return read_table(spark, folder, "country_regions", ["country_key", "Region"])


def target_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Target workbooks as uploaded: file name and bytes."""
    return read_table(spark, folder, "target_workbooks", ["file_name", "content"])


def region_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly targets per sales region as read from workbook sheets."""
    return read_table(spark, folder, "region_targets")


def revenue_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly targets as read from workbook sheets."""
    return read_table(spark, folder, "revenue_targets")
