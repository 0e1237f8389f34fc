"""Streaming jobs against their batch definitions, and the revenue-target loader and reader."""

from __future__ import annotations

import datetime as dt
import os
import zipfile
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import cleaning, targets
from tillroll.sources import feed, tables, workbooks
from tillroll.sources.store import TableStore
from tillroll.streaming import feed_stream


def _paths(sf001, scratch_dir, name):
    return feed_stream.FeedPaths(
        source=os.path.join(sf001, "invoice_files.parquet*"), base=sf001, output=os.path.join(scratch_dir, name)
    )


def test_streaming_monthly_sales_equal_batch(spark, sf001, scratch_dir):
    paths = _paths(sf001, scratch_dir, "stream-monthly")
    feed_stream.run_staging(spark, paths)
    got = {r["year_month_col"]: (r["total_sales"], r["lines"]) for r in feed_stream.monthly_totals(spark, paths).collect()}
    staged = cleaning.stage(feed.land(tables.invoice_files(spark, sf001)))
    want = {r["year_month_col"]: (r["total_sales"], r["lines"]) for r in feed_stream.monthly_sales(staged).collect()}
    assert got == want and got


def test_only_the_first_delivery_of_a_file_counts(spark, scratch_dir):
    """Made-up lines: a longer, changed delivery in the same batch and another in a later one change nothing."""
    folder = os.path.join(scratch_dir, "deliveries")
    paths = feed_stream.FeedPaths(source=f"{folder}/invoice_files.parquet*", base=folder, output=os.path.join(scratch_dir, "stream-deliveries"))

    def deliver(hour, numbers, name="a.csv"):
        texts = ["header", *(f"{n},10001,cup,2,3/1/2024 9:00,1.50,11111,France" for n in numbers)]
        rows = [(name, k + 1, dt.datetime(2024, 3, 1, hour), text.encode()) for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, feed_stream.FILES_SCHEMA)

    def land(*parts):
        reduce(DataFrame.unionByName, parts).coalesce(1).write.mode("append").parquet(f"{folder}/invoice_files.parquet")
        feed_stream.run_staging(spark, paths)
        totals = [tuple(r) for r in feed_stream.monthly_totals(spark, paths).collect()]
        return sorted(r.InvoiceNo for r in feed_stream.staged_lines(spark, paths).collect()), totals

    once = (["1", "2"], [("2024-03", Decimal("6.00"), 2)])
    assert land(deliver(9, "345"), deliver(8, "12")) == once
    assert land(deliver(7, "6789")) == once
    assert land(deliver(7, "23", "b.csv")) == (["1", "2", "3"], [("2024-03", Decimal("9.00"), 3)])
    store = TableStore(spark, f"{paths.output}/tables")
    runs = store.committed_runs()
    feed_stream.store_batch(store, deliver(7, "5", "c.csv"), 0)
    assert store.committed_runs() == runs


def test_target_loader_refuses_unsound_workbooks(spark, sf001, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "targets"))
    stored, report = targets.load_revenue_targets(store, tables.revenue_targets(spark, sf001))
    keys = stored.select("Year", "MonthNo")
    assert keys.count() == keys.distinct().count()
    assert stored.filter(F.col("Year").isNull() | F.col("MonthNo").isNull()).count() == 0
    assert report.refused and report.accepted


def test_second_append_of_a_month_is_refused(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "targets-twice"))
    row = spark.createDataFrame([(2011, 1, "January", Decimal("1000.00"))], targets.TARGET_SCHEMA)
    assert targets.append_revenue_targets(store, row) is None
    assert targets.append_revenue_targets(store, row) is not None
    assert store.read_all(targets.TARGET_TABLE).count() == 1


def _write_xlsx(path, rows):
    """A minimal workbook with shared strings; the values are made up for the test."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    strings = ["Year", "MonthNo", "Month", "TargetRevenue", "January", " feb "]
    cells = []
    for r, values in enumerate(rows, start=1):
        out = []
        for c, v in zip("ABCD", values):
            if v is None:
                continue
            if isinstance(v, str):
                out.append(f'<c r="{c}{r}" t="s"><v>{strings.index(v)}</v></c>')
            else:
                out.append(f'<c r="{c}{r}"><v>{v}</v></c>')
        cells.append(f'<row r="{r}">{"".join(out)}</row>')
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}"><sheets><sheet name="S" sheetId="1"/></sheets></workbook>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">{sst}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>{"".join(cells)}</sheetData></worksheet>')


def test_workbook_reader(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "books")
    os.makedirs(folder, exist_ok=True)
    _write_xlsx(
        os.path.join(folder, "plan.xlsx"),
        [["Year", "MonthNo", "Month", "TargetRevenue"], [2011, 1, "January", 1000.5], [None, None, None, None], [2011, 2, " feb ", None], [None, None, None, None]],
    )
    got = sorted(tuple(r) for r in workbooks.read_target_workbooks(spark, folder).collect())
    assert got == [
        ("plan.xlsx", 2, 2011, 1, "January", 1000.5),
        ("plan.xlsx", 3, None, None, None, None),
        ("plan.xlsx", 4, 2011, 2, " feb ", None),
    ]
