"""Row predicates of the business rules.

Cleaning drops rows where a predicate is true and keeps rows where it is NULL,
as a SQL ``DELETE`` would; the audit counts rows where it is true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_cancellation(invoice_no: str | Column = "InvoiceNo", prefix: str = "C") -> Column:
    """An invoice number whose upper-cased form starts with ``prefix``."""
    return F.upper(_col(invoice_no)).startswith(prefix.upper())


def non_positive(quantity: str | Column = "Quantity", price: str | Column = "UnitPrice") -> Column:
    """Quantity or price at or below zero; NULL when neither comparison is true."""
    return (_col(quantity) <= 0) | (_col(price) <= 0)


def valid_stock_code(stock_code: str | Column = "StockCode") -> Column:
    """Five bytes between '00000' and '99999' as text, optionally followed by one letter A-Z.

    The range test compares text, so '1ABCD' passes and '9A000' fails.
    NULL for a NULL code.
    """
    c = _col(stock_code)
    n = F.octet_length(c)
    head_in_range = F.substring(c, 1, 5).between(F.lit("00000"), F.lit("99999"))
    five = (n == 5) & c.between(F.lit("00000"), F.lit("99999"))
    six = (n == 6) & head_in_range & F.ascii(F.substring(c, 6, 1)).between(65, 90)
    return five | six


def blank_description(description: str | Column = "Description") -> Column:
    """NULL, empty or only spaces."""
    c = _col(description)
    return c.isNull() | (F.trim(c) == "")
