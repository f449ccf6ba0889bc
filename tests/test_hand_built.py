"""Tables and reports on rows built by hand, with results worked out from what each one promises."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from starwright.plans import reports
from starwright.plans.gold import Gold
from starwright.plans.history_replay import product_version_counts
from starwright.plans.silver import Silver
from starwright.sources.erp import SOURCE_SCHEMAS, SourceTables

EARLY, LATE = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
DAY = dt.date(2024, 3, 5)


def source(spark, **tables):
    """Source tables with the given rows; columns that a row leaves out are null."""
    frames = {}
    for name, schema in SOURCE_SCHEMAS.items():
        rows = [{"row_id": i, "created_at": EARLY, "updated_at": EARLY} | row for i, row in enumerate(tables.get(name, []), 1)]
        frames[name] = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
    return SourceTables(spark, "", frames)


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


CUSTOMERS = [
    {"customer_id": "C2", "edrpou": " 111 ", "name": "Two", "region": "North", "city": "Ash", "customer_type": "Pharmacy", "is_active": True},
    {"customer_id": "C1 ", "edrpou": "111", "name": None, "region": " North", "city": "Ash", "chain_name": "Blue"},
    {"customer_id": "C1", "edrpou": "111", "name": "Old", "updated_at": dt.datetime(2023, 1, 1)},
    {"customer_id": "C3", "edrpou": "  ", "name": "Three", "address": "Road 3"},
    {"customer_id": "C4", "edrpou": None, "name": "Four"},
]
DOCTORS = [
    {"doctor_id": "D2", "last_name": "Koval", "first_name": "Ada", "lpu_name": "Clinic", "specialty": "gp", "region": "North"},
    {"doctor_id": "D1", "last_name": " KOVAL", "first_name": "ada ", "lpu_name": "clinic", "specialty": " GP", "region": "South", "segment": " A ", "target_flag": True},
    {"doctor_id": "D3", "last_name": "Koval", "first_name": "Ada", "lpu_name": "Clinik", "target_flag": True},
    {"doctor_id": "D4", "last_name": None, "first_name": None, "specialty": ""},
]


def test_customers_with_one_registration_number_are_one_account(spark):
    silver = Silver(source(spark, customers=CUSTOMERS))
    accounts = silver.published("dim_client_account")
    assert rows(accounts, "ClientAccountKey", "Id", "Name", "CustomerType", "Address", "SrcDuplicateCnt") == {
        (-1, "N/A", "N/A", "N/A", "N/A", 0), (1, "C1", "N/A", "N/A", "N/A", 2), (2, "C3", "Three", "N/A", "Road 3", 1), (3, "C4", "Four", "N/A", "N/A", 1),
    }
    assert rows(accounts, "Id", "ChainKey", "LegalEntityKey", "RegionKey", "CityKey") == {
        ("N/A", -1, -1, -1, -1), ("C1", 1, 1, 1, 1), ("C3", -1, -1, -1, -1), ("C4", -1, -1, -1, -1),
    }
    assert rows(silver.published("ref_client_account"), "MapKey", "Id", "RawEdrpou", "IsGoldenRecord", "ClientAccountKey") == {
        (-1, "N/A", "N/A", False, -1), (1, "C1", "111", True, 1), (2, "C2", " 111 ", False, 1), (3, "C3", "  ", True, 2), (4, "C4", "N/A", True, 3),
    }


def test_doctors_of_one_name_and_clinic_are_one_doctor(spark):
    silver = Silver(source(spark, doctors=DOCTORS))
    assert rows(silver.published("dim_doctor"), "DoctorKey", "Id", "LastName", "FullName", "Segment", "TargetFlag", "SrcDuplicateCnt", "SpecialtyKey", "LpuKey") == {
        (-1, "N/A", "N/A", "N/A", "N", False, 0, -1, -1), (1, "D1", " KOVAL", "KOVAL ada", "A", True, 2, 1, 1),
        (2, "D3", "Koval", "Koval Ada", "N", True, 1, -1, 2), (3, "D4", "N/A", "", "N", None, 1, -1, -1),
    }
    assert rows(silver.published("ref_doctor"), "MapKey", "Id", "IsGoldenRecord", "DoctorKey") == {
        (-1, "N/A", False, -1), (1, "D1", True, 1), (2, "D2", False, 1), (3, "D3", True, 2), (4, "D4", True, 3),
    }


def test_promotion_meets_sales_by_month_product_and_region(spark):
    src = source(
        spark, customers=CUSTOMERS, doctors=DOCTORS, products=[{"product_id": "P1"}],
        sales_orders=[
            {"order_line_id": "1", "order_date": DAY, "customer_id": "C2", "product_id": "P1", "quantity": 4, "line_amount": D("10.5"), "status": "NEW"},
            {"order_line_id": "2", "order_date": DAY, "customer_id": "C9", "product_id": "P1", "quantity": 1, "line_amount": None, "status": "NEW"},
            {"order_line_id": "3", "order_date": None, "customer_id": "C1", "product_id": "P1", "quantity": 7, "line_amount": D(7)},
        ],
        doctor_visits=[{"visit_id": str(i), "visit_date": dt.datetime(2024, 3, i), "doctor_id": d, "product_id": "P1", "samples_qty": 2} for i, d in ((1, "D1"), (2, "D2"), (3, "D4"))],
        prescriptions=[{"prescription_id": "1", "prescription_date": DAY, "doctor_id": "D1", "product_id": "P1", "prescriptions_count": 5}],
    )
    found = Gold(Silver(src)).table("agg_promo_effect_monthly")
    assert rows(found, "YearMonth", "MonthStartDate", "SKProductID", "Region", "VisitCnt", "SamplesQty", "PrescriptionsCnt", "SalesQty", "NetAmount", "NetAmountPerVisit") == {
        ("2024-03", dt.date(2024, 3, 1), 1, "North", 0, 0, 0, 4, D("10.5"), None), ("2024-03", dt.date(2024, 3, 1), 1, "South", 2, 4, 5, 0, D(0), 0.0),
        ("2024-03", dt.date(2024, 3, 1), 1, "N/A", 1, 2, 0, 1, D(0), 0.0),
    }


def test_product_region_month_rounds_once(spark):
    sale = {"order_date": DAY, "customer_id": "C1", "product_id": "P1", "quantity": 1, "currency": "UAH ", "status": "NEW"}
    src = source(
        spark, customers=[{"customer_id": "C1", "region": "R"}], doctors=[{"doctor_id": "D1", "region": "R"}], products=[{"product_id": "P1", "brand_name": "B"}],
        sales_orders=[
            sale | {"order_line_id": "1", "line_amount": D("1.0049")}, sale | {"order_line_id": "1", "line_amount": D(50)},
            sale | {"order_line_id": "2", "line_amount": D(9), "status": "RETURN"}, sale | {"order_line_id": "3", "line_amount": D(9), "currency": "USD"},
        ],
        doctor_visits=[{"visit_id": str(i), "visit_date": dt.datetime(2024, 3, 1), "doctor_id": "D1", "product_id": "P1"} for i in range(201)],
        prescriptions=[{"prescription_id": "1", "prescription_date": DAY, "doctor_id": "D2", "product_id": "P1", "prescriptions_count": 5}],
        adverse_events=[{"ae_id": "A", "case_version": v, "report_date": DAY, "region": "R", "product_id": "P1", "seriousness": s} for v, s in ((None, "Serious"), (2, "Critical"), (1, "x"))],
    )
    found = reports.product_region_month_360(src)
    month = dt.date(2024, 3, 1)
    columns = ("Month", "Region", "Brand", "OrderLines", "Units", "Revenue", "Activities", "DoctorsCovered", "RxCount", "AeCases", "AeSerious", "RevenuePerActivity", "RxPerCoveredDoctor")
    assert rows(found, *columns) == {
        (month, "R", "B", 1, 1, D("1.00"), 201, 1, 0, 1, 1, D("0.00"), D("0.00")), (month, None, "B", 0, 0, D("0.00"), 0, 0, 5, 0, 0, None, None),
    }


def test_attainment_rounds_once(spark):
    plan = {"plan_month": dt.date(2024, 3, 1), "product_id": "P1"}
    src = source(
        spark, employees=[{"employee_id": "E1", "full_name": "Old"}, {"employee_id": "E1", "full_name": "Eve", "updated_at": LATE}, {"employee_id": "E2"}],
        sales_plans=[
            plan | {"employee_id": "E1", "planned_amount": D(5)}, plan | {"employee_id": "E1", "planned_amount": D(1_000_000), "updated_at": LATE},
            plan | {"employee_id": "E2", "planned_amount": D(7)}, plan | {"employee_id": "E9", "planned_amount": D(7)},
        ],
        sales_orders=[{"order_line_id": "1", "order_date": DAY, "employee_id": "E1", "line_amount": D("15499.9999")}],
    )
    assert {tuple(r) for r in reports.plan_attainment(src).collect()} == {
        ("2024-03", "E1", "Eve", D(1_000_000), D("15499.9999"), D("1.5")), ("2024-03", "E2", None, D(7), None, None),
    }


def test_doctors_by_prescriptions_per_visit(spark):
    visit = {"visit_date": dt.datetime(2024, 3, 1), "duration_min": 10, "samples_qty": 1}
    src = source(
        spark, doctors=DOCTORS, employees=[{"employee_id": "E1", "full_name": "Eve", "territory": "T", "manager_id": "M"}, {"employee_id": "M", "full_name": "Max"}],
        doctor_visits=[
            visit | {"visit_id": "1", "doctor_id": "D1", "employee_id": "E1"}, visit | {"visit_id": "2", "doctor_id": "D1", "employee_id": "E1"},
            visit | {"visit_id": "2", "doctor_id": "D1", "employee_id": "E1"}, visit | {"visit_id": "3", "doctor_id": "D1", "employee_id": "E1", "duration_min": 601},
            visit | {"visit_id": "4", "doctor_id": "D3"}, visit | {"visit_id": "5", "doctor_id": "D2", "employee_id": "E1"},
        ],
        prescriptions=[{"prescription_id": str(i), "doctor_id": "D1", "product_id": p, "prescriptions_count": n} for i, (p, n) in enumerate([("P1", 2), ("P2", 3), ("P2", None)])],
        adverse_events=[{"ae_id": "A", "case_version": 1, "reporter_doctor_id": "D1", "seriousness": "Serious "}],
    )
    columns = ("DoctorId", "DoctorName", "RepId", "RepName", "ManagerName", "Territory", "Visits", "Minutes", "RxTotal", "ProductsPrescribed", "AeReported", "AeSerious", "RxPerVisit")
    assert [tuple(r) for r in reports.doctor_360(src).select(*columns).collect()] == [
        ("D1", " KOVAL ada ", "E1", "Eve", "Max", "T", 2, 20, 5, 2, 1, 1, D("2.50")), ("D3", "Koval Ada", None, None, None, None, 1, 10, 0, 0, 0, 0, D("0.00")),
    ]


def test_products_with_several_versions(spark):
    product = {"product_id": "P1", "brand_name": "B", "is_active": True}
    src = source(spark, products=[
        product | {"base_price_uah": D(1), "created_at": dt.datetime(2023, 1, 1), "updated_at": dt.datetime(2023, 1, 1)},
        product | {"base_price_uah": D(2), "created_at": dt.datetime(2023, 1, 1), "updated_at": dt.datetime(2024, 1, 1)},
        product | {"product_id": "P2", "created_at": dt.datetime(2023, 1, 1), "updated_at": dt.datetime(2023, 1, 1)},
    ])
    assert {tuple(r) for r in product_version_counts(src).collect()} == {("P1", 2, 1)}
