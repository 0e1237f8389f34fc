"""Column expressions shared by cleaning, auditing and reporting.

Each function returns a ``Column`` built from Spark's own functions, so every
rule runs inside whole-stage code generation and the cleaning filters and the
audit counts test exactly the same predicate.
"""

from tillroll.functions.predicates import (
    blank_description,
    is_cancellation,
    non_positive,
    valid_stock_code,
)
from tillroll.functions.parsing import (
    INVOICE_DATE_PATTERN,
    parse_invoice_date,
    strip_outer_whitespace,
    to_decimal,
    to_int,
)
from tillroll.functions.dates import date_key, key_to_date, year_month

__all__ = [
    "blank_description",
    "is_cancellation",
    "non_positive",
    "valid_stock_code",
    "INVOICE_DATE_PATTERN",
    "parse_invoice_date",
    "strip_outer_whitespace",
    "to_decimal",
    "to_int",
    "date_key",
    "key_to_date",
    "year_month",
]
