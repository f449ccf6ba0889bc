"""Plan checks: no Python in batch plans, no cartesian products, fact lookups broadcast, one fact shuffle."""

from __future__ import annotations

from starwright import jobs
from starwright.jobs import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_fact_plan(spark, sf0001):
    w = Warehouse(spark, sf0001)
    plan = _plan(w.silver.table("fct_sales"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
    assert "SortMergeJoin" not in plan  # dimension and map lookups are broadcast
    assert plan.count("Exchange hashpartitioning") == 1  # the dedup only


def test_gold_aggregate_plans(spark, sf0001):
    gold = Warehouse(spark, sf0001).gold
    for name in ("agg_sales_daily", "agg_sales_monthly", "agg_visit_monthly", "agg_promo_effect_monthly"):
        plan = _plan(gold.table(name))
        assert "CartesianProduct" not in plan and "EvalPython" not in plan, name


def test_monthly_gold_tables_shuffle_no_month_labels(spark, sf0001):
    plan = _plan(Warehouse(spark, sf0001).gold.table("agg_sales_monthly"))
    last = next(line for line in plan.splitlines() if "Exchange hashpartitioning" in line)
    assert last.count("_groupingexpression") == 3  # one for the month, region and account type


def test_deduplicated_scans_read_only_the_columns_used(spark, sf0001):
    scan = _plan(jobs.visit_mix(spark, sf0001)).split("doctor_visits")[-1]
    assert "activity_type" in scan and "notes" not in scan
    assert "address" not in _plan(jobs.sales_by_month_brand(spark, sf0001))


def test_integrity_audit_reads_each_table_once(spark, sf0001):
    plan = _plan(jobs.referential_integrity(spark, sf0001))
    assert plan.count("FileScan") == 10 and plan.count("Exchange hashpartitioning") == 1
