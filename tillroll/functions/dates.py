"""Calendar keys and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(ts: str | Column) -> Column:
    """Integer ``yyyymmdd`` of a date or timestamp."""
    c = _col(ts)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def key_to_date(key: str | Column) -> Column:
    """Date of an integer ``yyyymmdd`` key; an impossible key gives NULL."""
    k = _col(key)
    return F.try_to_timestamp(k.cast("string"), F.lit("yyyyMMdd")).cast("date")


def year_month(d: str | Column) -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(_col(d), "yyyy-MM")
