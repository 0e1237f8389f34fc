"""Typing of landed text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/four-digit year and hour:minute, leading zeros optional ('3/7/2023 9:05').
INVOICE_DATE_PATTERN = "M/d/yyyy H:m"

# Shape of a valid date text: the parser alone would also take a one-digit minute.
INVOICE_DATE_REGEX = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: str | Column, on_error: str = "fail") -> Column:
    """Integer text to int; malformed text raises, or gives NULL with ``on_error='null'``."""
    c = _col(c)
    return c.try_cast("int") if on_error == "null" else c.cast("int")


def to_decimal(c: str | Column, precision: int = 10, scale: int = 2, on_error: str = "fail") -> Column:
    """Decimal text rounded half away from zero to ``decimal(precision, scale)``."""
    c = _col(c)
    t = f"decimal({precision},{scale})"
    return c.try_cast(t) if on_error == "null" else c.cast(t)


def parse_invoice_date(c: str | Column = "InvoiceDate", on_error: str = "fail") -> Column:
    """Zoneless timestamp from month/day/year hour:minute; NULL stays NULL."""
    c = _col(c)
    fmt = F.lit(INVOICE_DATE_PATTERN)
    if on_error == "null":
        return F.try_to_timestamp(c, fmt).cast("timestamp_ntz")
    return F.to_timestamp_ntz(c, fmt)


def strip_outer_whitespace(c: str | Column) -> Column:
    """Remove all outer white space (tabs, CR and LF too, which ``trim`` keeps)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
