"""Export-file landing against a record-by-record Python reading, and restartable ingest."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from tillroll.operators import cleaning
from tillroll.sources import feed, tables

FIELD = r'(?:"(?:[^"]|"")*"|[^,"]*)'
RECORD = re.compile("^" + FIELD + "(?:," + FIELD + "){7}$")
PART = re.compile(r'(?:^|,)("(?:[^"]|"")*"|[^,"]*)')


def _unquote(f):
    if f == "\\N":
        return None
    if f.startswith('"'):
        return f[1:-1].replace('""', '"')
    return f


def _valid(fields):
    q, d, p, c = fields[3], fields[4], fields[5], fields[6]
    if q is not None and not re.fullmatch(r"-?\d+", q):
        return False
    if p is not None and not re.fullmatch(r"-?\d+(\.\d+)?", p):
        return False
    if c is not None and c != "" and not re.fullmatch(r"-?\d+", c):
        return False
    if d is not None:
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})", d)
        if not m:
            return False
        try:
            dt.datetime(int(m[3]), int(m[1]), int(m[2]), int(m[4]), int(m[5]))
        except ValueError:
            return False
    return True


def python_landing(path):
    """(valid rows, quarantined rows) of the earliest delivery of each file, read record by record."""
    t = pq.read_table(path).to_pandas()
    first = t.groupby("file_name")["landed_at"].min().to_dict()
    good, bad = set(), set()
    for fn, ln, landed, rec in zip(t.file_name, t.line_no, t.landed_at, t.record):
        if landed != first[fn] or ln == 1:
            continue
        s = rec.decode("latin-1")
        if s.endswith("\r"):
            s = s[:-1]
        fields = [_unquote(m.group(1)) for m in PART.finditer(s)] if RECORD.match(s) else None
        if fields is not None and len(fields) == 8 and _valid(fields):
            good.add((fn, int(ln), *fields))
        else:
            bad.add((fn, int(ln), s))
    return good, bad


@pytest.fixture(scope="module")
def files(spark, sf001):
    return tables.invoice_files(spark, sf001)


def test_landing_matches_python_reading(spark, sf001, files):
    good, bad = python_landing(os.path.join(sf001, "invoice_files.parquet"))
    assert {tuple(r) for r in feed.land(files).collect()} == good
    assert {tuple(r) for r in feed.quarantine(files).collect()} == bad
    assert bad, "the feed is expected to hold malformed records"


def test_delivery_log(files):
    log = {r["file_name"]: r for r in feed.delivery_log(files).collect()}
    assert any(r["deliveries"] == 2 for r in log.values())
    assert all(r["identical"] for r in log.values())
    assert all(r["first_landed_at"] <= r["last_landed_at"] for r in log.values())


def test_record_grammar_on_hand_made_lines(spark):
    # Made-up records: an empty first field, a control character in quotes, a very long field, and broken quotes.
    tail = b",2,3/7/2023 9:05,2.55,17850,United Kingdom"
    long = b"x" * 100_000
    rows = {
        2: b",85123A,MUG" + tail,
        3: b'536365,85123A,"A ""B"", \x85C"' + tail,
        4: b'536365,85123A,"' + long + b'"' + tail,
        5: b'536365,85123A,"MUG' + tail,
        6: b'536365,85123A,M"UG' + tail,
    }
    lines = spark.createDataFrame([("f.csv", n, r) for n, r in rows.items()], "file_name string, line_no int, record binary")
    found = {r["line_no"]: r for r in feed.parsed_records(lines).collect()}
    assert [n for n in rows if found[n]["valid"]] == [2, 3, 4]
    assert found[2]["InvoiceNo"] == "" and found[3]["Description"] == 'A "B", \x85C' and found[4]["Description"] == long.decode()


def test_cleaning_keeps_a_null_invoice_number(spark):
    rows = spark.createDataFrame([(None,), ("C1",), ("2",)], "InvoiceNo string")
    assert {r[0] for r in cleaning.drop_cancellations(rows).collect()} == {None, "2"}
