"""Row-level quality flags and money arithmetic for the facts.

Bad rows are flagged, never dropped; these expressions decide the flags.
Money stays decimal throughout: intermediate products are cast to a bounded
precision so that decimal arithmetic never loses scale.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"

# Valid business period of sales lines: from this date up to the as-of date.
PERIOD_START = _dt.date(2020, 1, 1)
PERIOD_END = _dt.date(2026, 12, 31)

# Movements with an absolute quantity above this are outliers (the limit itself is not).
QTY_OUTLIER_LIMIT = 100000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def gross_amount(qty: str | Column, price: str | Column) -> Column:
    """qty x (price or 0)."""
    return (_c(qty).cast("decimal(10,0)") * F.coalesce(_c(price), F.lit(0).cast(MONEY))).cast(MONEY)


def discount_amount(gross: str | Column, pct: str | Column) -> Column:
    """gross x (pct or 0) / 100, rounded to 4 decimals."""
    p = F.coalesce(_c(pct), F.lit(0).cast("decimal(5,2)"))
    return F.round(_c(gross) * (p * F.lit(0.01).cast("decimal(3,2)")), 4).cast(MONEY)


def amount_consistent(amount: str | Column, qty: str | Column, price: str | Column, pct: str | Column) -> Column:
    """False if amount, qty or price is NULL; else |amount - round(qty*price*(1-pct/100), 2)| <= 0.01."""
    a, q, pr = _c(amount), _c(qty), _c(price)
    p = F.coalesce(_c(pct), F.lit(0).cast("decimal(5,2)"))
    base = (q.cast("decimal(10,0)") * pr).cast("decimal(28,4)")
    expected = F.round(base * ((F.lit(100).cast("decimal(5,2)") - p) * F.lit(0.01).cast("decimal(3,2)")), 2)
    ok = F.abs(a - expected) <= F.lit(0.01).cast("decimal(3,2)")
    return F.when(a.isNull() | q.isNull() | pr.isNull(), F.lit(False)).otherwise(ok)


def period_out_of_range(d: str | Column, lo: _dt.date = PERIOD_START, hi: _dt.date = PERIOD_END) -> Column:
    """NULL date, before ``lo`` or after ``hi``."""
    c = _c(d)
    return c.isNull() | (c < F.lit(lo)) | (c > F.lit(hi))


def qty_outlier(qty: str | Column, limit: int = QTY_OUTLIER_LIMIT) -> Column:
    """|qty, NULL as 0| > limit."""
    return F.abs(F.coalesce(_c(qty), F.lit(0))) > F.lit(limit)


def logical_error(seriousness: str | Column, outcome: str | Column) -> Column:
    """A critical case reported as recovered or recovering."""
    s, o = F.trim(_c(seriousness)), F.trim(_c(outcome))
    return F.coalesce((s == F.lit("Critical")) & o.isin("Recovered", "Recovering"), F.lit(False))


def report_valid_sales(lo: _dt.date, hi: _dt.date) -> Column:
    """Report-time rule for sales lines: dated in the period, in UAH, positive quantity, not cancelled or returned.

    NULLs fail each test; trailing spaces do not matter.
    """
    return (F.col("order_date").between(F.lit(lo), F.lit(hi)) & (F.rtrim("currency") == "UAH")
            & (F.col("quantity") > 0) & ~F.rtrim("status").isin("CANCELLED", "RETURN"))


def report_valid_movements(lo: _dt.date, hi: _dt.date, limit: int = QTY_OUTLIER_LIMIT) -> Column:
    """Report-time rule for stock movements: dated in the period and |quantity| below the outlier limit."""
    return F.to_date("movement_date").between(F.lit(lo), F.lit(hi)) & (F.abs(F.col("quantity")) < limit)


def report_valid_duration(col: str = "duration_min", lo: int = 1, hi: int = 600) -> Column:
    """Report-time rule for visits: a recorded duration between ``lo`` and ``hi`` minutes."""
    return F.col(col).between(lo, hi)
