"""yyyyMMdd integer dates: strict and lenient parsing, months and tenure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _try_parse(c: Column) -> Column:
    """The date of a yyyyMMdd number, or NULL when it names no calendar day.

    The year, month and day digits go to ``try_make_timestamp_ntz``, which
    checks the calendar; this is several times faster per row than formatting
    and parsing text, and keeps the expression small.  Only eight-digit values
    qualify; the cast to long first keeps a double such as 20170228.0 exact.
    """
    v = c.cast("long")
    year = (v / 10000).cast("int")
    month = ((v / 100).cast("long") % 100).cast("int")
    day = (v % 100).cast("int")
    return F.when(v.between(10000101, 99991231), F.try_make_timestamp_ntz(
        year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def parse_yyyymmdd(c: str | Column, strict: bool = True, name: str = "date") -> Column:
    """Parse a yyyyMMdd integer into a DATE.

    NULL stays NULL.  A value that is not a calendar date (20170230, 20170300,
    a seven-digit number) raises an error when ``strict`` and becomes NULL
    otherwise.  Strictness does not depend on the session's ANSI setting.
    """
    c = _as_col(c)
    parsed = _try_parse(c)
    if not strict:
        return parsed
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"invalid yyyyMMdd {name}: "), c.cast("string")))
                  .cast("date")).otherwise(parsed)


def valid_yyyymmdd(c: str | Column) -> Column:
    """True when the value is a calendar date in yyyyMMdd, NULL when NULL."""
    c = _as_col(c)
    return F.when(c.isNotNull(), _try_parse(c).isNotNull())


def month_start(date: str | Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_as_col(date), "month")


def tenure_months(date: str | Column, as_of: dt.date | str | Column) -> Column:
    """Days from ``date`` to ``as_of`` in 30-day units, rounded to 2 decimals."""
    end = as_of if isinstance(as_of, Column) else date_literal(as_of)
    return F.round(F.datediff(end, _as_col(date)) / F.lit(30.0), 2)


def date_literal(value: dt.date | str) -> Column:
    """A DATE literal from a ``datetime.date`` or an ISO string."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def to_yyyymmdd(value: dt.date | str) -> int:
    """The yyyyMMdd integer of a date, for comparisons with raw columns."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return value.year * 10000 + value.month * 100 + value.day

