"""Row-set comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as _dt
import decimal
import os

import duckdb

SOURCE_TABLES = ("products", "customers", "doctors", "employees", "warehouses", "sales_orders", "inventory_movements",
                 "doctor_visits", "prescriptions", "adverse_events", "sales_plans", "visit_targets")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_with(source_dir: str, tables: dict) -> duckdb.DuckDBPyConnection:
    """Like :func:`duck`, with some Spark results registered as tables."""
    con = duck(source_dir)
    for name, df in tables.items():
        con.register(name, df.toArrow())
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, _dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, _dt.date):
        return ("t", _dt.datetime(v.year, v.month, v.day))
    return ("s", v)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, reference {len(b)} rows\nonly spark: {only_a}\nonly reference: {only_b}"
