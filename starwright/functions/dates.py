"""Calendar expressions: date keys, non-ISO week numbers, fiscal periods, labels."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The calendar the warehouse publishes; dates outside it resolve to the unknown day.
CALENDAR_START = _dt.date(2015, 1, 1)
CALENDAR_END = _dt.date(2036, 12, 31)
UNKNOWN_DATE = _dt.date(1900, 1, 1)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def yyyymmdd(col: str | Column) -> Column:
    """Integer yyyymmdd of the date part."""
    d = F.to_date(_c(col))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key(col: str | Column, lo: _dt.date = CALENDAR_START, hi: _dt.date = CALENDAR_END) -> Column:
    """Date key of the date part, -1 when NULL or outside the calendar; needs no join."""
    d = F.to_date(_c(col))
    return F.when(d.between(F.lit(lo), F.lit(hi)), yyyymmdd(d)).otherwise(F.lit(-1)).cast("int")


def key_to_date(key: str | Column) -> Column:
    """Date of a yyyymmdd key (NULL for -1)."""
    k = _c(key)
    return F.when(k > 0, F.make_date((k / 10000).cast("int"), (k / 100).cast("int") % 100, k % 100))


def day_of_week(col: str | Column) -> Column:
    """Monday 1 .. Sunday 7."""
    return (F.weekday(_c(col)) + 1).cast("int")


def week_of_year(col: str | Column) -> Column:
    """Week 1 holds 1 January and weeks start on Monday (not ISO)."""
    d = _c(col)
    return ((F.dayofyear(d) - 1 + F.weekday(F.trunc(d, "year"))) / 7).cast("int") + 1


def week_of_month(col: str | Column) -> Column:
    """The same rule inside the month."""
    d = _c(col)
    return ((F.dayofmonth(d) - 1 + F.weekday(F.trunc(d, "month"))) / 7).cast("int") + 1


def fiscal_shift(col: str | Column, start_month: int = 4) -> Column:
    """The date moved so that a fiscal year starting in ``start_month`` becomes a calendar year."""
    return F.add_months(_c(col), -(start_month - 1))


def year_month(col: str | Column) -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(_c(col), "yyyy-MM")


def month_start(col: str | Column) -> Column:
    return F.trunc(_c(col), "month")


def key_year_month(key: str | Column) -> Column:
    """'yyyy-MM' of a yyyymmdd key."""
    k = _c(key)
    return F.format_string("%04d-%02d", (k / 10000).cast("int"), ((k / 100).cast("int") % 100))


def month_columns(date_col: str | Column) -> list[Column]:
    """YearMonth, YearNum, MonthNum, MonthStartDate of a date."""
    d = _c(date_col)
    return [
        year_month(d).alias("YearMonth"),
        F.year(d).cast("int").alias("YearNum"),
        F.month(d).cast("int").alias("MonthNum"),
        month_start(d).alias("MonthStartDate"),
    ]


def month_columns_from_label(label: str | Column) -> list[Column]:
    """Month columns derived from a 'yyyy-MM' label."""
    lab = _c(label)
    start = F.to_date(F.concat(lab, F.lit("-01")))
    return [
        lab.alias("YearMonth"),
        F.year(start).cast("int").alias("YearNum"),
        F.month(start).cast("int").alias("MonthNum"),
        start.alias("MonthStartDate"),
    ]
