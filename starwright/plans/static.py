"""Fixed reference dimensions and the day calendar.

The static dimensions are a managed vocabulary, not derived from the source:
tiny literal relations that every fact lookup may broadcast safely.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions import dates as D
from starwright.session import local_rows

# Source systems: key, code, name.
SOURCE_SYSTEMS = [(1, "1", "PharmaERP")]

# Currencies: key, code, name.
CURRENCIES = [(1, "UAH", "грн"), (2, "USD", "usd"), (3, "EUR", "eur")]

# First level of the ATC drug classification: key, code, English name.
ATC_CLASSES = [
    (1, "A", "Alimentary tract and metabolism"),
    (2, "B", "Blood and blood forming organs"),
    (3, "C", "Cardiovascular system"),
    (4, "D", "Dermatologicals"),
    (5, "G", "Genito-urinary system and sex hormones"),
    (6, "H", "Systemic hormonal preparations"),
    (7, "J", "Antiinfectives for systemic use"),
    (8, "L", "Antineoplastic and immunomodulating agents"),
    (9, "M", "Musculo-skeletal system"),
    (10, "N", "Nervous system"),
    (11, "P", "Antiparasitic products"),
    (12, "R", "Respiratory system"),
    (13, "S", "Sensory organs"),
    (14, "V", "Various"),
]

# Canonical stock-movement types: key, code, Ukrainian name, sign applied to quantity.
MOVEMENT_TYPES = [
    (1, "IN", "Прихід", 1),
    (2, "OUT", "Видача", -1),
    (3, "TRANSFER", "Переміщення", 0),
    (4, "WRITEOFF", "Списання", -1),
]

# Order statuses: key, code, Ukrainian name, is sale, is return, is cancelled.
ORDER_STATUSES = [
    (1, "NEW", "Нове", False, False, False),
    (2, "CONFIRMED", "Підтверджене", False, False, False),
    (3, "SHIPPED", "Відвантажене", True, False, False),
    (4, "DELIVERED", "Доставлене", True, False, False),
    (5, "CANCELLED", "Скасоване", False, False, True),
    (6, "RETURN", "Повернення", False, True, False),
]

# Raw movement-type spellings accepted for each canonical code (case-sensitive).
MOVEMENT_SYNONYMS = {
    "IN": ["IN", "Прихід"],
    "OUT": ["OUT", "Видача"],
    "TRANSFER": ["TRANSFER", "Переміщення"],
    "WRITEOFF": ["WRITEOFF", "Списання"],
}

_UNKNOWN_CODE = {"source_system": "-1", "atc_class": "?"}

DOMAINS = ("source_system", "currency", "atc_class", "movement_type", "order_status")


def static_dimension(spark: SparkSession, domain: str, with_unknown: bool = True) -> DataFrame:
    """One static dimension as (Key, Id, Name, Sign, IsSale, IsReturn, IsCancelled)."""
    schema = "Key long, Id string, Name string, Sign int, IsSale boolean, IsReturn boolean, IsCancelled boolean"
    if domain == "source_system":
        rows = [(k, c, n, None, False, False, False) for k, c, n in SOURCE_SYSTEMS]
    elif domain == "currency":
        rows = [(k, c, n, None, False, False, False) for k, c, n in CURRENCIES]
    elif domain == "atc_class":
        rows = [(k, c, n, None, False, False, False) for k, c, n in ATC_CLASSES]
    elif domain == "movement_type":
        rows = [(k, c, n, s, False, False, False) for k, c, n, s in MOVEMENT_TYPES]
    elif domain == "order_status":
        rows = list(ORDER_STATUSES)
        rows = [(k, c, n, None, a, b, d) for k, c, n, a, b, d in rows]
    else:
        raise ValueError(f"unknown static domain {domain!r}")
    if with_unknown:
        code = _UNKNOWN_CODE.get(domain, "N/A")
        rows = [(-1, code, "N/A", 0 if domain == "movement_type" else None, False, False, False)] + rows
    return local_rows(spark, rows, schema)


def calendar(spark: SparkSession, start: _dt.date = D.CALENDAR_START, end: _dt.date = D.CALENDAR_END,
             fiscal_start_month: int = 4) -> DataFrame:
    """One row per day from ``start`` to ``end`` plus the unknown day (-1, 1900-01-01)."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    span = spark.range(days).select(d.alias("DateValue"))
    unknown = spark.range(1).select(F.lit(D.UNKNOWN_DATE).alias("DateValue"))
    base = unknown.unionByName(span)
    v = F.col("DateValue")
    fiscal = D.fiscal_shift(v, fiscal_start_month)
    return base.select(
        F.when(v == F.lit(D.UNKNOWN_DATE), F.lit(-1)).otherwise(D.yyyymmdd(v)).cast("int").alias("DateKey"),
        v,
        F.dayofyear(v).alias("DayOfYear"),
        F.dayofmonth(v).alias("DayOfMonth"),
        D.day_of_week(v).alias("DayOfWeek"),
        F.date_format(v, "EEEE").alias("DayName"),
        F.upper(F.date_format(v, "EEE")).alias("DayShort"),
        F.date_format(v, "MMMM").alias("MonthName"),
        F.upper(F.date_format(v, "MMM")).alias("MonthShort"),
        D.week_of_year(v).alias("WeekOfYear"),
        D.week_of_month(v).alias("WeekOfMonth"),
        F.month(v).alias("MonthNum"),
        F.quarter(v).alias("QuarterNum"),
        F.year(v).alias("YearNum"),
        F.date_format(v, "MM-yyyy").alias("MonthYear"),
        F.concat(F.upper(F.date_format(v, "MMM")), F.lit("-"), F.date_format(v, "yyyy")).alias("MonYear"),
        F.year(fiscal).alias("FiscalYear"),
        F.quarter(fiscal).alias("FiscalQuarter"),
        F.month(fiscal).alias("FiscalMonth"),
    )
