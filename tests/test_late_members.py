"""Late customers, distinct reach, staged copies and time-ordered lookups against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starwright import jobs, refresh
from starwright.operators.history import as_of_join, as_of_stream
from starwright.plans.loads import repair_unresolved, silver_load
from starwright.plans.silver import DEFAULT_LOAD_TS
from starwright.session import scratch_path
from starwright.sources.erp import SOURCE_SCHEMAS, SourceTables
from starwright.sources.staged import extract_changes, publish, stage
from starwright.store import WarehouseStore


def test_late_customers_get_their_lines(spark, sf0001):
    rows = refresh.late_customer_repair(spark, sf0001).collect()
    src = SourceTables(spark, sf0001)
    before, after = ({r.customer_id.strip() for r in src[t].collect()} for t in ("customers", "customers_next"))
    first = {}
    for r in sorted(src["sales_orders"].collect(), key=lambda r: -r.row_id):
        first[r.order_line_id.strip(" ")] = r
    expected = defaultdict(lambda: [0, Decimal(0)])
    for r in first.values():
        code = (r.customer_id or "").strip(" ")
        if code in after - before:
            month = r.order_date.replace(day=1) if r.order_date else None
            expected[month, code][0] += 1
            expected[month, code][1] += r.line_amount or 0
    assert expected and {(r.MonthStart, r.CustomerId): [r.Lines, r.NetAmount] for r in rows} == expected


def test_repair_writes_only_months_with_late_lines(spark, sf0001):
    src, store = SourceTables(spark, sf0001), WarehouseStore(spark, scratch_path(spark, "late"))
    missing = "CU000000001"
    early = src.replace(customers=src["customers"].where(F.trim("customer_id") != missing),
                        sales_orders=src["sales_orders"].where(f"customer_id <> '{missing}' or order_date between '2024-02-10' and '2024-04-10'"))
    silver_load(early, store, "first", DEFAULT_LOAD_TS, only=["dim_client_account", "ref_client_account", "fct_sales"])
    silver = silver_load(src, store, "next", DEFAULT_LOAD_TS + dt.timedelta(days=1), only=refresh.CLIENT_TABLES)
    months = {r.order_date.year * 100 + r.order_date.month for r in early["sales_orders"].where(F.trim("customer_id") == missing).collect()}
    before, load = store.tables()["silver", "fct_sales"], store.begin("repair")
    old = store.read("silver", "fct_sales").where("ClientMapKey = -1").count()
    repaired = repair_unresolved(load, "fct_sales", silver, ["ClientMapKey"]).count()
    load.commit()
    after = store.tables()["silver", "fct_sales"]
    assert {m for m in after.folders if after.folders[m] != before.folders[m]} == months and 0 < len(months) < len(after.folders)
    assert (after.rows, after.watermark) == (before.rows, before.watermark)
    assert store.read("silver", "fct_sales").where("ClientMapKey = -1").count() == old - repaired < old
    again = store.begin("again")
    assert repair_unresolved(again, "fct_sales", silver).count() == 0 and again.written == {}


def test_reach_equals_distinct_counts_over_the_facts(spark, sf0001):
    gold = jobs.Warehouse(spark, sf0001).gold
    members, products = defaultdict(set), defaultdict(set)
    for place, (fact, date, key, ref, member) in enumerate(jobs.reach.MEASURES.values()):
        rows = gold.member_key(gold.silver.table(fact).where(f"{date} <> -1"), "ref_product", "ProductMapKey", "ProductKey", "p")
        for r in gold.member_key(rows, ref, key, member, "m").select("p", date, "m").distinct().collect():
            month = r[1] // 10000 * 12 + r[1] // 100 % 100 - 1
            for product in (r.p, None):
                products[product].add(month)
                members[product, month, place].add(r.m)
    expected = {}
    for product, months in products.items():
        for m in months:
            spans = {"month": (m, m), "quarter": (m // 3 * 3, m // 3 * 3 + 2), "year": (m // 12 * 12, m // 12 * 12 + 11), "trailing12": (m - 11, m)}
            for span, (a, b) in spans.items():
                end = dt.date((b + 1) // 12, (b + 1) % 12 + 1, 1) - dt.timedelta(days=1)
                expected[product, span, end] = tuple(len(set().union(*(members.get((product, x, k), ()) for x in range(a, b + 1)))) for k in range(3))
    found = jobs.distinct_reach(spark, sf0001).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected and len(found) == len(expected)


def test_a_staged_extract_is_compared_then_published(spark):
    # Made-up customers: a padded id, a new name under an older row, a null that was blank, one new and one gone.
    def extract(rows):
        filled = [(i, key, None, None, name, None, None, region, None, None, True, at, at) for i, (key, name, region, at) in enumerate(rows)]
        return spark.createDataFrame(filled, SOURCE_SCHEMAS["customers"])

    early, late = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    old = extract([("A", "Ann", "x", early), ("B", "Bob", "", early), ("C", "Cy", None, late), ("D", "Di", None, late)])
    new = extract([(" A ", "Ann", "x", late), ("B", "Rob", None, late), ("C", "Old", None, early), ("C", "Cy", None, late), ("E", "Ed", None, late)])
    found = extract_changes(old, new, "customer_id", refresh.CUSTOMER_COLUMNS)
    assert {tuple(r) for r in found.collect()} == {("B", "changed", "name,region"), ("D", "gone", None), ("E", "new", None)}

    store = WarehouseStore(spark, scratch_path(spark, "staged"))
    load = store.begin("run-1")
    load.write("bronze", "customers", old)
    load.commit()
    stage(store, "customers", new, "run-2", late)
    assert store.read("bronze", "customers").count() == 4
    unread = new.withColumn("name", F.raise_error(F.lit("the source was read again")).cast("string"))
    stage(store, "customers", unread, "run-2", late)
    publish(store, "customers")
    publish(store, "customers")
    raw = store.read("bronze", "customers")
    assert raw.count() == 5 and raw.columns[4:] == new.columns and not store.names("staging")
    assert extract_changes(raw, new, "customer_id", refresh.CUSTOMER_COLUMNS).count() == 0


@pytest.mark.parametrize("versions", [3, 2000])
def test_lookup_by_time_equals_the_range_join(spark, versions):
    starts = spark.range(versions).selectExpr("'p' as k", "timestamp_ntz'2024-01-15 00:00:00' + id * interval 7 hours as s", "id as v")
    starts = starts.union(spark.createDataFrame([("q", dt.datetime(2024, 3, 1), 77)], "k string, s timestamp_ntz, v long"))
    ends = starts.selectExpr("*", "lead(s) over (partition by k order by s) as e")
    facts = spark.range(900).selectExpr("id", "if(id % 5 = 0, 'q', if(id % 7 = 0, null, 'p')) as k", "date'2024-01-01' + cast(id % 400 as int) as at")
    facts = facts.union(spark.createDataFrame([(-1, "p", None)], "id long, k string, at date"))
    found = as_of_stream(facts, starts, "k", "at", "s", ["v"]).select("id", "v").collect()
    expected = as_of_join(facts, ends, "k", "at", "s", "e").select("id", "v").collect()
    assert {tuple(r) for r in found} == {tuple(r) for r in expected} and len(found) == len(expected)
