"""Monthly revenue targets from a folder of spreadsheet workbooks (.xlsx).

Spark has no spreadsheet source, so the files are listed and read as binary
rows by Spark and each workbook is parsed inside its own task by
``mapInPandas``: an .xlsx file is a zip of XML parts, and only plain cell
values of the first sheet are needed.  The first row is the header.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The parser runs on the executors: ship this module's code with the task
# instead of requiring the package to be installed on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

SHEET_SCHEMA = "workbook string, sheet_row int, Year int, MonthNo int, Month string, TargetRevenue double"
#: What a broken or foreign file raises while it is opened and read.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, OSError, LookupError, ValueError, AttributeError, NotImplementedError)
TARGET_COLUMNS = ["Year", "MonthNo", "Month", "TargetRevenue"]


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _first_sheet(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_REL_NS}}}id") if sheet is not None else None
    if rid and "xl/_rels/workbook.xml.rels" in z.namelist():
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else "xl/" + target
    return "xl/worksheets/sheet1.xml"


def sheet_rows(content: bytes) -> list[tuple[int, list]]:
    """(row number, cell values) of the first sheet; numbers as float, text as str, blanks as None."""
    z = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(z)
    root = ET.fromstring(z.read(_first_sheet(z)))
    out = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, object] = {}
        for c in row.findall("m:c", _NS):
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                t = c.find("m:is", _NS)
                value = "".join(x.text or "" for x in t.iter(f"{{{_NS['m']}}}t")) if t is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = strings[int(v.text)]
            elif kind in ("str", "e"):
                value = v.text
            elif kind == "b":
                value = float(v.text)
            else:
                value = float(v.text)
            cells[_column_index(c.get("r"))] = value
        width = max(cells) + 1 if cells else 0
        out.append((int(row.get("r")), [cells.get(i) for i in range(width)]))
    return out


def _to_int(v):
    if v is None or (isinstance(v, str) and not v.strip()):
        return None
    return int(float(v))


def _to_float(v):
    if v is None or (isinstance(v, str) and not v.strip()):
        return None
    return float(v)


def _target_rows(content: bytes) -> list[tuple]:
    """(sheet row, Year, MonthNo, Month, TargetRevenue) of each row below the header; blank rows in between too."""
    rows = dict(sheet_rows(content))
    place = {str(name).strip(): i for i, name in enumerate(rows.pop(1, [])) if name is not None}
    last = max((n for n, cells in rows.items() if any(c is not None for c in cells)), default=1)
    found = []
    for number in range(2, last + 1):
        cells = rows.get(number, [])
        year, month_no, month, target = (
            cells[place[name]] if name in place and place[name] < len(cells) else None for name in TARGET_COLUMNS
        )
        found.append((number, _to_int(year), _to_int(month_no), None if month is None else str(month), _to_float(target)))
    return found


def _parse_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for name, content in zip(batch["file_name"], batch["content"]):
            try:
                rows += [(name, *row, None) for row in _target_rows(bytes(content))]
            except UNREADABLE as problem:
                rows.append((name, None, None, None, None, None, repr(problem)))
        frame = pd.DataFrame(rows, columns=["workbook", "sheet_row", *TARGET_COLUMNS, "problem"])
        yield frame.astype({"sheet_row": "Int32", "Year": "Int32", "MonthNo": "Int32", "TargetRevenue": "Float64"})


def parsed_workbooks(files: DataFrame) -> DataFrame:
    """Typed sheet rows of every workbook in ``files`` (file_name, content).

    A workbook that can't be read gives one row that has only its name and the ``problem``.
    """
    return files.select("file_name", "content").mapInPandas(_parse_workbooks, SHEET_SCHEMA + ", problem string")


def read_target_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sheet rows of all readable .xlsx files in ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return parsed_workbooks(files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")).filter("problem is null").drop("problem")
