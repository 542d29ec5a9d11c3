"""Small column helpers: names, dates, money and status tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name, exactly as stored; NULL when either part is NULL.

    ``concat`` propagates NULL, unlike ``concat_ws`` which would skip it.
    """
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_of(date: str | Column) -> Column:
    """First day of the month of a date."""
    col = F.col(date) if isinstance(date, str) else date
    return F.trunc(col, "month")


def net_of(base: Column, allowances: Column, deductions: Column) -> Column:
    """base + allowances - deductions in exact decimal arithmetic; NULL if any term is NULL."""
    return base + allowances - deductions


def exact_status(col: str, *values: str) -> Column:
    """True when the text equals one of ``values`` exactly (case and spaces matter)."""
    c = F.col(col)
    if len(values) == 1:
        return c == F.lit(values[0])
    return c.isin(*values)
