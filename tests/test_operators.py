"""Hand-written cases for the reusable operators: merges, golden records, flags, calendar, keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starwright.functions import dates as D
from starwright.functions import quality as Q
from starwright.operators.dedup import dedup_first, flag_latest_version, golden_record, latest_version
from starwright.operators.history import (
    SchemaMismatch, collapse_history, current_rows, scd1_merge, scd2_merge, version_counts,
)
from starwright.operators.incremental import changed_rows
from starwright.operators.keys import allocate_keys, resolve_key
from starwright.plans import silver
from starwright.plans.static import calendar
from starwright.session import local_rows
from starwright.sources.erp import SOURCE_SCHEMAS, SourceTables
from starwright.store import START_WATERMARK

T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def snap(spark, rows):
    return spark.createDataFrame(rows, "Id string, Attr int")


def test_scd2_transitions(spark):
    s1 = snap(spark, [("a", 1), ("b", 1)])
    s2 = snap(spark, [("a", 2), ("c", 1)])
    s3 = snap(spark, [("a", 2), ("b", 1), ("c", 1)])
    t = scd2_merge(None, s1, "K", T1, "test", "t").cache()
    t = scd2_merge(t, s2, "K", T2, "test", "t").cache()
    t = scd2_merge(t, s3, "K", T3, "test", "t").cache()
    rows = {(r.Id, r.StartDate): r for r in t.collect()}
    assert len(rows) == 6  # five versions plus the unknown member
    keys = {r.Id: r.K for r in t.collect() if r.K != -1}
    assert keys == {"a": 1, "b": 2, "c": 3}
    a_versions = sorted((r for r in t.collect() if r.Id == "a"), key=lambda r: r.StartDate)
    assert [v.Attr for v in a_versions] == [1, 2] and a_versions[0].EndDate == T2 and a_versions[1].EndDate is None
    b_versions = sorted((r for r in t.collect() if r.Id == "b"), key=lambda r: r.StartDate)
    assert b_versions[0].EndDate == T2 and b_versions[0].IsDeleted
    assert b_versions[1].StartDate == T3 and b_versions[1].EndDate is None and b_versions[1].K == 2
    cur = current_rows(t).where("K != -1").collect()
    assert sorted(r.Id for r in cur) == ["a", "b", "c"]


def test_scd2_merge_is_idempotent(spark):
    s1 = snap(spark, [("a", 1), ("b", None)])
    t1 = scd2_merge(None, s1, "K", T1, "test", "t").cache()
    t2 = scd2_merge(t1, s1, "K", T2, "test", "t")
    assert sorted(map(tuple, t1.collect())) == sorted(map(tuple, t2.collect()))


def test_scd2_rejects_other_columns(spark):
    t = scd2_merge(None, snap(spark, [("a", 1)]), "K", T1, "test", "t")
    other = spark.createDataFrame([("a", 1, "x")], "Id string, Attr int, Extra string")
    with pytest.raises(SchemaMismatch, match="Extra"):
        scd2_merge(t, other, "K", T2, "test", "t")


def test_scd1_transitions(spark):
    s1 = snap(spark, [("a", 1), ("b", 1)])
    s2 = snap(spark, [("a", 2), ("c", 1)])
    s3 = snap(spark, [("a", 2), ("b", 1), ("c", 1)])
    t = scd1_merge(None, s1, "K", T1, "test", "t").cache()
    t2 = scd1_merge(t, s2, "K", T2, "test", "t").cache()
    rows2 = {r.Id: r for r in t2.collect()}
    assert rows2["b"].IsDeleted and rows2["b"].ModifiedAt == T2
    t3 = scd1_merge(t2, s3, "K", T3, "test", "t").cache()
    rows = {r.Id: r for r in t3.collect()}
    assert len(rows) == 4
    assert rows["a"].Attr == 2 and rows["a"].K == 1 and rows["a"].ModifiedAt == T2
    assert not rows["b"].IsDeleted and rows["b"].ModifiedAt == T3 and rows["b"].K == 2
    assert all(r.EndDate is None for r in rows.values())
    again = scd1_merge(t2, s2, "K", T3, "test", "t")
    assert {r.Id: r.ModifiedAt for r in again.collect()}["b"] == T2  # deleted once, not again


def test_collapse_and_version_counts(spark):
    t = scd2_merge(None, snap(spark, [("a", 1), ("b", 1)]), "K", T1, "test", "t").cache()
    t = scd2_merge(t, snap(spark, [("a", 2)]), "K", T2, "test", "t").cache()
    assert sorted(r.Id for r in collapse_history(t).collect()) == ["N/A", "a"]
    counts = {r.Id: (r.VersionCnt, r.CurrentCnt) for r in version_counts(t, "K").collect()}
    assert counts == {"a": (2, 1)}


def test_golden_record(spark):
    df = spark.createDataFrame([("1", "X"), ("2", "X"), ("3", None), ("4", None)], "id string, code string")
    match = F.coalesce(F.nullif(F.trim("code"), F.lit("")), F.col("id"))
    g = {r.id: r for r in golden_record(df, "id", match).collect()}
    assert g["2"].GoldenId == "1" and g["1"].SrcDuplicateCnt == 2 and g["1"].IsGoldenRecord
    assert g["3"].GoldenId == "3" and g["4"].GoldenId == "4"
    assert len({r.GoldenId for r in g.values()}) == 3


def test_golden_doctors_are_matched_once_for_keys_and_map(spark, monkeypatch):
    # Made-up doctors: D2 is D1 entered again.
    names = {"D1": "Ivanova", "D2": "IVANOVA", "D3": "Koval"}
    rows = [(i, d, n, "Olha", None, "GP", "Clinic 1", "Kyiv", "Kyiv", "A", True, T1, T1) for i, (d, n) in enumerate(names.items())]
    matched = []
    monkeypatch.setattr(silver, "golden_record", lambda *args: matched.append(args) or golden_record(*args))
    tables = silver.Silver(SourceTables(spark, "", {"doctors": local_rows(spark, rows, SOURCE_SCHEMAS["doctors"])}))
    assert {r.Id: r.DoctorKey for r in tables.snap_ref_doctor().collect()} == {"D1": 1, "D2": 1, "D3": 2}
    assert len(matched) == 1


def test_dedup_and_latest(spark):
    df = spark.createDataFrame(
        [(10, "k", 1, T1), (11, "k", 2, T2), (12, "m", 3, T1), (13, "k", 4, T2)],
        "row_id long, key string, v int, updated_at timestamp_ntz")
    first = {r.key: (r.v, r.IsSrcDuplicate) for r in dedup_first(df, "key").collect()}
    assert first == {"k": (1, True), "m": (3, False)}
    latest = {r.key: r.v for r in latest_version(df, "key").collect()}
    assert latest == {"k": 4, "m": 3}  # equal updated_at: the highest row_id wins


def test_discount_is_exact_to_four_decimals(spark):
    df = spark.createDataFrame([("99999999999999.9999", "99.99"), ("0.0050", "1.00"), ("-12345.6789", "33.33"), ("10.0000", None)], "gross string, pct string")
    got = [r[0] for r in df.select(Q.discount_amount(F.col("gross").cast(Q.MONEY), F.col("pct").cast("decimal(5,2)"))).collect()]
    assert [str(g) for g in got] == ["99989999999999.9999", "0.0001", "-4114.8148", "0.0000"]


def test_flag_latest_version(spark):
    df = spark.createDataFrame(
        [(1, "A", 1), (2, "A", 2), (3, "A", 2), (4, "B", None), (5, "C", None), (6, "C", 1)],
        "row_id long, ae string, ver short")
    out = {(r.ae, r.ver): (r.row_id, r.IsLatestVersion) for r in flag_latest_version(df, "ae", "ver").collect()}
    assert out[("A", 2)] == (3, True) and out[("A", 1)] == (1, False)
    assert out[("B", None)] == (4, False) and out[("C", None)] == (5, False) and out[("C", 1)] == (6, True)


def test_allocate_keys_dense_in_order(spark):
    ids = spark.createDataFrame([(s,) for s in ["b", "a", "Я", "A", "c"]], "Id string")
    keys = {r.Id: r.K for r in allocate_keys(ids, "Id", "K", 10).collect()}
    assert keys == {"A": 11, "a": 12, "b": 13, "c": 14, "Я": 15}


def test_allocate_keys_over_many_ranges(spark):
    ids = spark.range(5000).select(F.format_string("id%05d", (F.col("id") * 7919) % 5000).alias("Id"), F.col("id").alias("other"))
    keys = allocate_keys(ids, "Id", "K", 3)
    assert keys.columns == ["Id", "other", "K"]
    assert [r.K for r in keys.orderBy("Id").collect()] == list(range(4, 5004))
    assert allocate_keys(ids.limit(0), "Id", "K").count() == 0


def test_resolve_key_never_drops_or_multiplies(spark):
    facts = spark.createDataFrame([("x",), (None,), ("", ), ("zz",)], "code string")
    dim = spark.createDataFrame([("x", 5), ("y", 6)], "Id string, Key long")
    out = resolve_key(facts, dim, "code", "Id", "Key", "K").collect()
    assert sorted((r.code or "", r.K) for r in out) == [("", -1), ("", -1), ("x", 5), ("zz", -1)]


def test_amount_flag(spark):
    df = spark.createDataFrame(
        [(Decimal("27.01"),), (Decimal("27.02"),), (None,)], "amount decimal(18,4)")
    df = df.withColumn("qty", F.lit(3)).withColumn("price", F.lit(Decimal("10")).cast("decimal(18,4)")) \
        .withColumn("pct", F.lit(Decimal("10")).cast("decimal(5,2)"))
    got = [r[0] for r in df.select(Q.amount_consistent("amount", "qty", "price", "pct")).collect()]
    assert got == [True, False, False]


def test_outlier_flag(spark):
    df = spark.createDataFrame([(100000,), (100001,), (-100001,), (None,)], "q int")
    assert [r[0] for r in df.select(Q.qty_outlier("q")).collect()] == [False, True, True, False]


def test_calendar_weeks_and_fiscal(spark):
    cal = {r.DateValue: r for r in calendar(spark).collect()}
    assert cal[dt.date(2021, 1, 1)].WeekOfYear == 1 and cal[dt.date(2021, 1, 4)].WeekOfYear == 2
    assert cal[dt.date(2024, 12, 30)].WeekOfYear == 53
    r = cal[dt.date(2024, 3, 31)]
    assert (r.FiscalYear, r.FiscalQuarter, r.FiscalMonth) == (2023, 4, 12)
    r = cal[dt.date(2024, 4, 1)]
    assert (r.FiscalYear, r.FiscalQuarter, r.FiscalMonth) == (2024, 1, 1)
    assert r.DayOfWeek == 1 and r.DayShort == "MON" and r.MonYear == "APR-2024" and r.MonthYear == "04-2024"
    assert cal[dt.date(1900, 1, 1)].DateKey == -1
    assert len(cal) == (dt.date(2036, 12, 31) - dt.date(2015, 1, 1)).days + 2


def test_date_key_bounds(spark):
    df = spark.createDataFrame([(dt.date(2014, 12, 31),), (dt.date(2015, 1, 1),), (None,), (dt.date(2037, 1, 1),)],
                               "d date")
    assert [r[0] for r in df.select(D.date_key("d")).collect()] == [-1, 20150101, -1, -1]


def test_star_slice_rejects_day_filters_on_monthly_tables(spark, sf0001):
    from starwright.jobs import Warehouse
    from starwright.plans.measures import star_slice

    gold = Warehouse(spark, sf0001).gold
    with pytest.raises(ValueError, match="monthly"):
        star_slice(gold, "agg_sales_monthly", ["date.DayOfMonth"], {"n": F.count(F.lit(1))})
    with pytest.raises(ValueError, match="relationship"):
        star_slice(gold, "agg_prescription_monthly", ["employee.Territory"], {"n": F.count(F.lit(1))})
    out = star_slice(gold, "agg_sales_daily", ["client.Region", "warehouse.Region"],
                     {"NetSales": F.sum("TotalNetAmount")}, where={"date.YearNum": 2025})
    assert out.columns == ["client_Region", "warehouse_Region", "NetSales"]
    total = gold.table("agg_sales_daily").where("SKDateID BETWEEN 20250101 AND 20251231") \
        .agg(F.sum("TotalNetAmount")).first()[0]
    assert out.agg(F.sum("NetSales")).first()[0] == total


def test_changed_rows_read_earlier_ones_only_to_tell_which_comes_first(spark):
    rows = spark.createDataFrame(
        [(1, "a", 10, T1), (2, " a", 20, T3), (3, "b", 30, T3), (4, "b", 40, T1), (5, "c", 50, T1), (6, None, 60, T3), (7, "d", 70, T3)],
        "row_id long, line string, amount int, updated_at timestamp_ntz",
    )
    picked = changed_rows(rows, "line", T2)
    assert {(r.row_id, r.amount) for r in picked.collect()} == {(1, None), (2, 20), (3, 30), (4, None), (7, 70)}
    first = dedup_first(picked.withColumn("line", F.trim("line")), "line").where(F.col("updated_at") > F.lit(T2))
    assert {(r.line, r.amount, r.IsSrcDuplicate) for r in first.collect()} == {("b", 30, True), ("d", 70, False)}
    assert changed_rows(rows, "line", START_WATERMARK).count() == 6
