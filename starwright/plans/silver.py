"""The silver layer: cleaned, historised dimensions, key maps and facts.

Each dimension and key map is a *snapshot* (one row per natural key ``Id``,
the desired current content) merged into its historised table. Facts store
the durable key of the *map row* of the source code they arrived with; the
gold layer follows map -> golden member at query time, so merging two
customers later changes only the map, never the facts.

:class:`Silver` builds every table of the layer from one set of source
tables. Tables are built on first use and kept through ``keep`` (by default
a lazy ``persist``; a load passes a writer that saves the table and reads it
back, which also cuts the lineage).
"""

from __future__ import annotations

import datetime as _dt
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions import dates as D
from starwright.functions import quality as Q
from starwright.functions.text import NA, clean_text, join_words, map_codes, or_na, rtrimmed, trimmed
from starwright.operators.dedup import dedup_first, flag_latest_version, golden_record, latest_version, pick_row
from starwright.operators.domain import fold_case_domain, harvest_domain
from starwright.operators.history import current_rows, plan_keys, scd1_merge, scd2_merge
from starwright.operators.keys import attach_source_system, resolve_key
from starwright.plans.static import MOVEMENT_SYNONYMS, static_dimension
from starwright.session import stored
from starwright.sources.erp import SourceTables

DEFAULT_LOAD_TS = _dt.datetime(2026, 1, 1)

# Durable-key column of every historised table, in load-level order.
TABLE_KEYS: dict[str, str] = {
    "dim_region": "RegionKey",
    "dim_territory": "TerritoryKey",
    "dim_chain": "ChainKey",
    "dim_legal_entity": "LegalEntityKey",
    "dim_manufacturer": "ManufacturerKey",
    "dim_specialty": "SpecialtyKey",
    "dim_activity_type": "ActivityTypeKey",
    "dim_ae_seriousness": "SeriousnessKey",
    "dim_ae_outcome": "OutcomeKey",
    "dim_report_source": "ReportSourceKey",
    "ref_movement_type": "MapKey",
    "dim_city": "CityKey",
    "dim_product": "ProductKey",
    "dim_employee": "EmployeeKey",
    "dim_client_account": "ClientAccountKey",
    "dim_lpu": "LpuKey",
    "ref_product": "MapKey",
    "ref_employee": "MapKey",
    "dim_doctor": "DoctorKey",
    "ref_client_account": "MapKey",
    "dim_warehouse": "WarehouseKey",
    "ref_doctor": "MapKey",
    "ref_warehouse": "MapKey",
}

TYPE1_TABLES = frozenset({"dim_lpu"})

# Unknown-member values that differ from the generic 'N/A' / false / -1 / 0 / NULL.
UNKNOWN_OVERRIDES: dict[str, dict[str, object]] = {
    "dim_doctor": {"Segment": "N"},
}

FACTS = ("fct_sales", "fct_inventory_movement", "fct_visit", "fct_prescription", "fct_adverse_event")

# Load levels: a table only reads tables of lower levels (a key map reads its dimension's planned keys).
LOAD_LEVELS: dict[int, tuple[str, ...]] = {
    1: ("dim_region", "dim_territory", "dim_chain", "dim_legal_entity", "dim_manufacturer", "dim_specialty",
        "dim_activity_type", "dim_ae_seriousness", "dim_ae_outcome", "dim_report_source", "ref_movement_type"),
    2: ("dim_city", "dim_product", "dim_employee", "ref_product", "ref_employee"),
    3: ("dim_client_account", "dim_lpu", "ref_client_account"),
    4: ("dim_doctor", "dim_warehouse", "ref_doctor", "ref_warehouse"),
    5: ("fct_visit", "fct_prescription", "fct_adverse_event", "fct_sales", "fct_inventory_movement"),
}

# Key maps and the dimension whose durable keys they carry. The dimension's keys are planned once from
# its ids and shared by the dimension's merge and the map, so a map is built beside its dimension.
KEY_MAP_OF: dict[str, str] = {
    "ref_product": "dim_product",
    "ref_employee": "dim_employee",
    "ref_client_account": "dim_client_account",
    "ref_doctor": "dim_doctor",
    "ref_warehouse": "dim_warehouse",
}


# Inputs read by each table's builder: source tables, then silver tables.
SILVER_DEPENDS_ON: dict[str, tuple[str, ...]] = {
    "dim_region": ("customers", "doctors", "warehouses", "adverse_events"),
    "dim_territory": ("employees",),
    "dim_chain": ("customers",),
    "dim_legal_entity": ("customers",),
    "dim_manufacturer": ("products",),
    "dim_specialty": ("doctors",),
    "dim_activity_type": ("doctor_visits",),
    "dim_ae_seriousness": ("adverse_events",),
    "dim_ae_outcome": ("adverse_events",),
    "dim_report_source": ("adverse_events",),
    "ref_movement_type": ("inventory_movements",),
    "dim_city": ("customers", "doctors", "warehouses", "dim_region"),
    "dim_product": ("products", "dim_manufacturer"),
    "dim_employee": ("employees", "dim_territory"),
    "dim_client_account": ("customers", "dim_chain", "dim_legal_entity", "dim_region", "dim_city"),
    "dim_lpu": ("doctors", "dim_region", "dim_city"),
    "ref_product": ("products", "dim_product"),
    "ref_employee": ("employees", "dim_employee"),
    "dim_doctor": ("doctors", "dim_specialty", "dim_lpu", "dim_region", "dim_city"),
    "ref_client_account": ("customers", "dim_client_account"),
    "dim_warehouse": ("warehouses", "dim_region", "dim_city", "ref_client_account"),
    "ref_doctor": ("doctors", "dim_doctor"),
    "ref_warehouse": ("warehouses", "dim_warehouse"),
    "fct_visit": ("doctor_visits", "ref_doctor", "ref_employee", "ref_product", "dim_activity_type"),
    "fct_prescription": ("prescriptions", "ref_doctor", "ref_product", "ref_employee"),
    "fct_adverse_event": ("adverse_events", "ref_product", "ref_doctor", "dim_ae_seriousness", "dim_ae_outcome",
                          "dim_report_source", "dim_region"),
    "fct_sales": ("sales_orders", "ref_client_account", "ref_warehouse", "ref_product", "ref_employee"),
    "fct_inventory_movement": ("inventory_movements", "ref_warehouse", "ref_product", "ref_employee",
                               "ref_movement_type"),
}


def _materialise(name: str, df: DataFrame) -> DataFrame:
    """Dimensions and maps are read by many later tables: store them so later plans start from a
    table of known size (small ones are then broadcast into fact lookups). Facts stay lazy."""
    return df if name in FACTS else stored(df, f"silver-{name}")


def city_id(region: str | F.Column, city: str | F.Column) -> F.Column:
    """Natural key of a (region, city) pair: '<region or N/A>|<city>', both trimmed."""
    return F.concat(clean_text(region, NA), F.lit("|"), trimmed(city))


class Silver:
    """Builds the silver layer from source tables.

    ``previous`` holds the historised tables of an earlier load, keyed by table
    name; a table without a previous version is a first load (keys 1..n).
    ``built`` holds tables to use as they are. Facts read their rows from
    ``fact_src``, which may hold only what a load has to look at. With
    ``keep_codes`` a fact row remembers the source codes that no map knows, in
    ``UnresolvedCodes`` (by key column; null if there are none).
    """

    def __init__(
        self,
        src: SourceTables,
        load_ts: _dt.datetime = DEFAULT_LOAD_TS,
        actor: str = "silver_load",
        previous: dict[str, DataFrame] | None = None,
        keep: Callable[[str, DataFrame], DataFrame] | None = None,
        period: tuple[_dt.date, _dt.date] = (Q.PERIOD_START, Q.PERIOD_END),
        built: dict[str, DataFrame] | None = None,
        fact_src: SourceTables | None = None,
        keep_codes: bool = False,
    ):
        self.src = src
        self.fact_src = fact_src or src
        self.spark = src.spark
        self.ts = load_ts
        self.actor = actor
        self.previous = dict(previous or {})
        self.keep = keep or _materialise
        self.period = period
        self.keep_codes = keep_codes
        self._tables: dict[str, DataFrame] = dict(built or {})
        self._static: dict[str, DataFrame] = {}
        self._keys: dict[str, DataFrame] = {}
        self._key_locks: dict[str, threading.Lock] = {}
        self._golden: dict[str, DataFrame] = {}
        self._keys_lock = threading.Lock()

    # ------------------------------------------------------------------ access
    def static(self, domain: str) -> DataFrame:
        if domain not in self._static:
            self._static[domain] = static_dimension(self.spark, domain)
        return self._static[domain]

    def upstream(self, names) -> set[str]:
        """Silver tables the named tables read, directly or indirectly (the names excluded)."""
        def inputs(n: str) -> list[str]:
            deps = list(SILVER_DEPENDS_ON.get(n, ()))
            if n in KEY_MAP_OF:
                dim = KEY_MAP_OF[n]
                deps = [d for d in deps if d != dim] + list(SILVER_DEPENDS_ON[dim])
            return deps

        seen: set[str] = set()
        stack = [d for n in names for d in inputs(n)]
        while stack:
            n = stack.pop()
            if n in SILVER_DEPENDS_ON and n not in seen:
                seen.add(n)
                stack.extend(inputs(n))
        return seen

    def prepare(self, names, include_facts: bool = False) -> None:
        """Build the tables the named ones depend on (and, with ``include_facts``, the named facts too).

        Tables of one load level never read each other, so each level's tables
        are built concurrently: Spark accepts jobs from several threads, and
        small dimension jobs would otherwise leave most cores idle.
        """
        wanted = self.upstream(names) | {n for n in names
                                         if n in SILVER_DEPENDS_ON and (include_facts or n not in FACTS)}
        self._build_levels(wanted)

    def _build_levels(self, wanted: set[str]) -> None:
        for level in sorted(LOAD_LEVELS):
            todo = [n for n in LOAD_LEVELS[level] if n in wanted and n not in self._tables]
            if len(todo) > 1:
                with ThreadPoolExecutor(max_workers=min(8, len(todo))) as pool:
                    list(pool.map(self.table, todo))
            elif todo:
                self.table(todo[0])

    def table(self, name: str) -> DataFrame:
        """The full table (history included for dimensions and maps)."""
        if name not in self._tables:
            pending = self.upstream([name]) - set(self._tables)
            if pending:
                self._build_levels(pending)
            if name in FACTS:
                df = getattr(self, name)()
            else:
                df = self._merge(name)
            self._tables[name] = self.keep(name, df)
        return self._tables[name]

    def built(self) -> dict[str, DataFrame]:
        """The tables built so far."""
        return dict(self._tables)

    def current(self, name: str) -> DataFrame:
        return current_rows(self.table(name))

    def published(self, name: str) -> DataFrame:
        """Current rows in the published column order: key, Id, attributes."""
        key = TABLE_KEYS[name]
        snap_cols = [c for c in self.table(name).columns if c not in (
            "RowKey", key, "StartDate", "EndDate", "IsDeleted", "CreatedBy", "ModifiedBy", "CreatedAt",
            "ModifiedAt")]
        return self.current(name).select(key, *snap_cols)

    def lookup(self, name: str, id_col: str = "Id") -> DataFrame:
        """(Id, key) of current rows, without the unknown member.

        An absent code resolves to the unknown member's key anyway, and its id could also be a source value.
        """
        return self.current(name).where(F.col(TABLE_KEYS[name]) != -1).select(id_col, TABLE_KEYS[name])

    def snapshot(self, name: str) -> DataFrame:
        return getattr(self, f"snap_{name}")()

    def _merge(self, name: str) -> DataFrame:
        key = TABLE_KEYS[name]
        snap = self.snapshot(name)
        prev = self.previous.get(name)
        unknown = UNKNOWN_OVERRIDES.get(name)
        if name == "dim_employee":
            return self._merge_employee(prev, unknown)
        if name in KEY_MAP_OF.values():
            return scd2_merge(prev, snap, key, self.ts, self.actor, name, unknown=unknown,
                              keys=self.member_keys(name))
        merge = scd1_merge if name in TYPE1_TABLES else scd2_merge
        return merge(prev, snap, key, self.ts, self.actor, name, unknown=unknown)

    def member_ids(self, name: str) -> DataFrame:
        """Natural keys (``Id``) of a dimension's members, straight from the source tables."""
        if name == "dim_product":
            return self._latest("products", "product_id").select(F.col("product_id").alias("Id"))
        if name == "dim_employee":
            return self._latest("employees", "employee_id").select(F.col("employee_id").alias("Id"))
        if name == "dim_warehouse":
            return self._latest("warehouses", "warehouse_id").select(F.col("warehouse_id").alias("Id"))
        if name == "dim_client_account":
            return self._golden_customers().where(F.col("IsGoldenRecord")).select(F.col("customer_id").alias("Id"))
        if name == "dim_doctor":
            return self._golden_doctors().where(F.col("IsGoldenRecord")).select(F.col("doctor_id").alias("Id"))
        raise ValueError(f"{name} has no planned keys")

    def member_keys(self, name: str) -> DataFrame:
        """(Id, durable key) of a dimension's members, planned once and stored.

        Both the dimension's merge and its key map use these keys, so the map
        does not wait for the dimension to be built.
        """
        with self._lock(name):
            if name not in self._keys:
                planned = plan_keys(self.previous.get(name), self.member_ids(name), TABLE_KEYS[name])
                self._keys[name] = stored(planned, f"silver-{name}-keys")
            return self._keys[name]

    def _lock(self, name: str) -> threading.Lock:
        with self._keys_lock:
            return self._key_locks.setdefault(name, threading.Lock())

    # -------------------------------------------------------- source helpers
    def _latest(self, table: str, key: str) -> DataFrame:
        """Current row per trimmed business key (latest updated_at, ties highest row_id)."""
        df = self.src[table].withColumn(key, trimmed(key))
        return latest_version(df, key)

    def _value_domain(self, *pairs: tuple[str, str]) -> DataFrame:
        out = harvest_domain([(self.src[t], c) for t, c in pairs], "Id")
        return out.select("Id", F.col("Id").alias("Name"))

    # ------------------------------------------------------ level 1 snapshots
    def snap_dim_region(self) -> DataFrame:
        return self._value_domain(("customers", "region"), ("doctors", "region"),
                                  ("warehouses", "region"), ("adverse_events", "region"))

    def snap_dim_territory(self) -> DataFrame:
        return self._value_domain(("employees", "territory"))

    def snap_dim_chain(self) -> DataFrame:
        return self._value_domain(("customers", "chain_name"))

    def snap_dim_manufacturer(self) -> DataFrame:
        return self._value_domain(("products", "manufacturer"))

    def snap_dim_specialty(self) -> DataFrame:
        return fold_case_domain(self.src["doctors"], "specialty")

    def snap_dim_activity_type(self) -> DataFrame:
        v = self._value_domain(("doctor_visits", "activity_type"))
        return v.select("Id", "Name", (F.col("Id") == "EDetailing").alias("IsRemote"),
                        F.col("Id").isin("RoundTable", "Symposium").alias("IsGroupEvent"))

    def snap_dim_ae_seriousness(self) -> DataFrame:
        v = self._value_domain(("adverse_events", "seriousness"))
        rank = (F.when(F.col("Id") == "Non-serious", 1).when(F.col("Id") == "Serious", 2)
                .when(F.col("Id") == "Critical", 3).otherwise(0))
        return v.select("Id", "Name", rank.cast("int").alias("SeverityRank"))

    def snap_dim_ae_outcome(self) -> DataFrame:
        v = self._value_domain(("adverse_events", "outcome"))
        return v.select("Id", "Name", (F.col("Id") == "Fatal").alias("IsFatal"),
                        F.col("Id").isin("Recovered", "Recovered with sequelae").alias("IsRecovered"))

    def snap_dim_report_source(self) -> DataFrame:
        v = self._value_domain(("adverse_events", "report_source"))
        return v.select("Id", "Name", (F.col("Id") == "HCP").alias("IsHcpReported"))

    def snap_dim_legal_entity(self) -> DataFrame:
        cur = self._latest("customers", "customer_id").withColumn("__e", clean_text("edrpou"))
        cur = cur.where(F.col("__e").isNotNull())
        first = pick_row(cur.select("__e", "created_at", "customer_id", "name", "tax_id"),
                         "__e", ["created_at", "customer_id"], highest=False)
        return first.select(F.col("__e").alias("Id"), or_na("name").alias("Name"), or_na("tax_id").alias("TaxId"))

    def snap_ref_movement_type(self) -> DataFrame:
        raw = harvest_domain([(self.src["inventory_movements"], "movement_type")], "Id")
        canon = raw.withColumn("__code", map_codes("Id", MOVEMENT_SYNONYMS))
        mt = self.static("movement_type").where(F.col("Key") != -1)
        out = resolve_key(canon, mt, "__code", "Id", "Key", "MovementTypeKey")
        return out.select("Id", "MovementTypeKey")

    # ------------------------------------------------------ level 2 snapshots
    def _city_pairs(self, table: str) -> DataFrame:
        df = self.src[table]
        return df.select(clean_text("region", NA).alias("__r"), clean_text("city").alias("Name")).where(
            F.col("Name").isNotNull())

    def snap_dim_city(self) -> DataFrame:
        pairs = (self._city_pairs("customers").unionByName(self._city_pairs("doctors"))
                 .unionByName(self._city_pairs("warehouses")).distinct())
        pairs = pairs.withColumn("Id", F.concat(F.col("__r"), F.lit("|"), F.col("Name")))
        out = resolve_key(pairs, self.lookup("dim_region"), "__r", "Id", "RegionKey", "RegionKey")
        return out.select("Id", "Name", "RegionKey")

    def snap_dim_product(self) -> DataFrame:
        p = self._latest("products", "product_id")
        atc = self.static("atc_class").where(F.col("Key") != -1)
        p = resolve_key(p, self.lookup("dim_manufacturer"), clean_text("manufacturer"), "Id",
                        "ManufacturerKey", "ManufacturerKey")
        p = resolve_key(p, atc, F.substring(F.trim("atc_code"), 1, 1), "Id", "Key", "AtcClassKey")
        return p.select(
            F.col("product_id").alias("Id"),
            or_na("brand_name").alias("Name"),
            or_na("sku_code").alias("SkuCode"),
            or_na("barcode").alias("Barcode"),
            or_na("registration_number").alias("RegistrationNumber"),
            or_na("inn").alias("Inn"),
            or_na("atc_code").alias("AtcCode"),
            or_na("form").alias("Form"),
            or_na("dosage").alias("Dosage"),
            or_na("rx_otc").alias("RxOtc"),
            F.col("base_price_uah").alias("BasePriceUah"),
            F.col("is_active").alias("IsActive"),
            F.col("created_at").alias("SrcCreatedAt"),
            "ManufacturerKey",
            "AtcClassKey",
            (F.col("AtcClassKey") != -1).alias("IsAtcCodeValid"),
        )

    def snap_dim_employee(self, keys: DataFrame | None = None) -> DataFrame:
        e = self._latest("employees", "employee_id")
        e = resolve_key(e, self.lookup("dim_territory"), clean_text("territory"), "Id", "TerritoryKey",
                        "TerritoryKey")
        if keys is None:
            keys = plan_keys(self.previous.get("dim_employee"), e.select(F.col("employee_id").alias("Id")),
                             "EmployeeKey")
        current_ids = keys.join(e.select(F.col("employee_id").alias("Id")), "Id", "left_semi")
        e = resolve_key(e, current_ids, trimmed("manager_id"), "Id", "EmployeeKey", "ManagerKey")
        return e.select(
            F.col("employee_id").alias("Id"),
            or_na("full_name").alias("FullName"),
            or_na("role").alias("Role"),
            or_na("line").alias("Line"),
            F.col("hire_date").alias("HireDate"),
            F.col("is_active").alias("IsActive"),
            F.col("created_at").alias("SrcCreatedAt"),
            "TerritoryKey",
            "ManagerKey",
        )

    def _merge_employee(self, prev: DataFrame | None, unknown) -> DataFrame:
        """Keys are planned before the snapshot so a new employee's manager resolves in one merge."""
        keys = self.member_keys("dim_employee")
        snap = self.snap_dim_employee(keys)
        return scd2_merge(prev, snap, "EmployeeKey", self.ts, self.actor, "dim_employee", unknown=unknown,
                          keys=keys)

    # ------------------------------------------------------ level 3 snapshots
    def _matched(self, table: str, key: str, match: F.Column) -> DataFrame:
        """Current rows with the golden id of their cluster, stored: the keys, the dimension and its map all read them."""
        with self._lock(table):
            if table not in self._golden:
                found = golden_record(self._latest(table, key), key, match, "GoldenId", "SrcDuplicateCnt", "IsGoldenRecord")
                self._golden[table] = stored(found, f"silver-{table}-matched")
            return self._golden[table]

    def _golden_customers(self) -> DataFrame:
        return self._matched("customers", "customer_id", F.coalesce(clean_text("edrpou"), F.col("customer_id")))

    def snap_dim_client_account(self) -> DataFrame:
        g = self._golden_customers().where(F.col("IsGoldenRecord"))
        g = resolve_key(g, self.lookup("dim_chain"), clean_text("chain_name"), "Id", "ChainKey", "ChainKey")
        g = resolve_key(g, self.lookup("dim_legal_entity"), clean_text("edrpou"), "Id", "LegalEntityKey",
                        "LegalEntityKey")
        g = resolve_key(g, self.lookup("dim_region"), clean_text("region"), "Id", "RegionKey", "RegionKey")
        g = resolve_key(g, self.lookup("dim_city"), city_id("region", "city"), "Id", "CityKey", "CityKey")
        return g.select(
            F.col("customer_id").alias("Id"),
            or_na("name").alias("Name"),
            or_na("customer_type").alias("CustomerType"),
            or_na("address").alias("Address"),
            F.col("is_active").alias("IsActive"),
            F.col("SrcDuplicateCnt").cast("int"),
            F.col("created_at").alias("SrcCreatedAt"),
            "ChainKey", "LegalEntityKey", "RegionKey", "CityKey",
        )

    def snap_dim_lpu(self) -> DataFrame:
        lpu = fold_case_domain(self.src["doctors"], "lpu_name", ["region", "city"])
        lpu = lpu.withColumnRenamed("region", "Region").withColumnRenamed("city", "City")
        lpu = resolve_key(lpu, self.lookup("dim_region"), "Region", "Id", "RegionKey", "RegionKey")
        lpu = resolve_key(lpu, self.lookup("dim_city"), city_id("Region", "City"), "Id", "CityKey", "CityKey")
        return lpu.select("Id", "Name", "Region", "City", "RegionKey", "CityKey")

    def snap_ref_product(self) -> DataFrame:
        p = self._latest("products", "product_id")
        p = resolve_key(p, self.member_keys("dim_product"), "product_id", "Id", "ProductKey", "ProductKey")
        p = attach_source_system(p, self.static("source_system").withColumnRenamed("Key", "Key"))
        return p.select(F.col("product_id").alias("Id"), "SrcSystemKey", or_na("sku_code").alias("RawSku"),
                        or_na("brand_name").alias("RawBrand"), "ProductKey")

    def snap_ref_employee(self) -> DataFrame:
        e = self._latest("employees", "employee_id")
        e = resolve_key(e, self.member_keys("dim_employee"), "employee_id", "Id", "EmployeeKey", "EmployeeKey")
        e = attach_source_system(e, self.static("source_system"))
        return e.select(F.col("employee_id").alias("Id"), "SrcSystemKey", or_na("full_name").alias("RawName"),
                        "EmployeeKey")

    # ------------------------------------------------------ level 4 snapshots
    def _golden_doctors(self) -> DataFrame:
        parts = [F.coalesce(F.trim(c), F.lit("")) for c in ("last_name", "first_name", "middle_name", "lpu_name")]
        return self._matched("doctors", "doctor_id", F.upper(F.concat_ws("|", *parts)))

    def snap_dim_doctor(self) -> DataFrame:
        g = self._golden_doctors().where(F.col("IsGoldenRecord"))
        g = resolve_key(g, self.lookup("dim_specialty"), F.upper(clean_text("specialty")), "Id", "SpecialtyKey",
                        "SpecialtyKey")
        g = resolve_key(g, self.lookup("dim_lpu"), F.upper(clean_text("lpu_name")), "Id", "LpuKey", "LpuKey")
        g = resolve_key(g, self.lookup("dim_region"), clean_text("region"), "Id", "RegionKey", "RegionKey")
        g = resolve_key(g, self.lookup("dim_city"), city_id("region", "city"), "Id", "CityKey", "CityKey")
        return g.select(
            F.col("doctor_id").alias("Id"),
            or_na("last_name").alias("LastName"),
            or_na("first_name").alias("FirstName"),
            or_na("middle_name").alias("MiddleName"),
            join_words(F.trim("last_name"), F.trim("first_name"), F.trim("middle_name")).alias("FullName"),
            F.coalesce(F.trim("segment"), F.lit("N")).alias("Segment"),
            F.col("target_flag").alias("TargetFlag"),
            F.col("SrcDuplicateCnt").cast("int"),
            F.col("created_at").alias("SrcCreatedAt"),
            "SpecialtyKey", "LpuKey", "RegionKey", "CityKey",
        )

    def snap_ref_client_account(self) -> DataFrame:
        g = self._golden_customers()
        g = resolve_key(g, self.member_keys("dim_client_account"), "GoldenId", "Id", "ClientAccountKey",
                        "ClientAccountKey")
        g = attach_source_system(g, self.static("source_system"))
        return g.select(F.col("customer_id").alias("Id"), "SrcSystemKey", or_na("name").alias("RawName"),
                        or_na("edrpou").alias("RawEdrpou"), F.col("IsGoldenRecord"), "ClientAccountKey")

    # ------------------------------------------------------ level 5 snapshots
    def snap_dim_warehouse(self) -> DataFrame:
        w = self._latest("warehouses", "warehouse_id")
        w = resolve_key(w, self.lookup("dim_region"), clean_text("region"), "Id", "RegionKey", "RegionKey")
        w = resolve_key(w, self.lookup("dim_city"), city_id("region", "city"), "Id", "CityKey", "CityKey")
        owners = self.current("ref_client_account").select("Id", "ClientAccountKey")
        w = resolve_key(w, owners, trimmed("owner_customer_id"), "Id", "ClientAccountKey", "OwnerClientAccountKey")
        return w.select(
            F.col("warehouse_id").alias("Id"),
            or_na("name").alias("Name"),
            or_na("warehouse_code").alias("Code"),
            or_na("warehouse_type").alias("WarehouseType"),
            F.col("created_at").alias("SrcCreatedAt"),
            "RegionKey", "CityKey", "OwnerClientAccountKey",
        )

    def snap_ref_doctor(self) -> DataFrame:
        g = self._golden_doctors()
        g = resolve_key(g, self.member_keys("dim_doctor"), "GoldenId", "Id", "DoctorKey", "DoctorKey")
        g = attach_source_system(g, self.static("source_system"))
        return g.select(
            F.col("doctor_id").alias("Id"), "SrcSystemKey",
            join_words("last_name", "first_name", "middle_name").alias("RawName"),
            or_na("lpu_name").alias("RawLpu"), F.col("IsGoldenRecord"), "DoctorKey",
        )

    def snap_ref_warehouse(self) -> DataFrame:
        w = self._latest("warehouses", "warehouse_id")
        w = resolve_key(w, self.member_keys("dim_warehouse"), "warehouse_id", "Id", "WarehouseKey", "WarehouseKey")
        w = attach_source_system(w, self.static("source_system"))
        return w.select(F.col("warehouse_id").alias("Id"), "SrcSystemKey", or_na("name").alias("RawName"),
                        "WarehouseKey")

    # ------------------------------------------------------------------ facts
    def _map(self, df: DataFrame, ref: str, code: str | F.Column, out: str) -> DataFrame:
        c = trimmed(code) if isinstance(code, str) else code
        found = resolve_key(df, self.lookup(ref), c, "Id", "MapKey", out)
        return found.withColumn(f"__code_{out}", F.when((F.col(out) == -1) & (c != ""), c)) if self.keep_codes else found

    def _unresolved(self, df: DataFrame) -> list[F.Column]:
        """The codes that :meth:`_map` did not find, as one more column of a fact."""
        codes = [c for c in df.columns if c.startswith("__code_")]
        if not codes:
            return []
        known = F.map_filter(F.create_map(*[x for c in codes for x in (F.lit(c.removeprefix("__code_")), F.col(c))]), lambda _, code: code.isNotNull())
        # Most rows have none, and need no map.
        return [F.when(F.coalesce(*codes).isNotNull(), known).alias("UnresolvedCodes")]

    def sales_rows(self, sales: DataFrame, *also: str) -> DataFrame:
        """fct_sales rows from already deduplicated sales lines (ItemId, IsSrcDuplicate present).

        Columns of ``sales`` named in ``also`` are kept as they are.
        """
        d = D.date_key
        s = sales
        s = self._map(s, "ref_client_account", "customer_id", "ClientMapKey")
        s = self._map(s, "ref_warehouse", "warehouse_id", "WarehouseMapKey")
        s = self._map(s, "ref_product", "product_id", "ProductMapKey")
        s = self._map(s, "ref_employee", "employee_id", "EmployeeMapKey")
        status = self.static("order_status").where(F.col("Key") != -1)
        currency = self.static("currency").where(F.col("Key") != -1)
        s = resolve_key(s, F.broadcast(status), rtrimmed("status"), "Id", "Key", "OrderStatusKey")
        s = resolve_key(s, F.broadcast(currency), rtrimmed("currency"), "Id", "Key", "CurrencyKey")
        gross = Q.gross_amount("quantity", "unit_price")
        lo, hi = self.period
        return s.select(
            "ItemId",
            F.col("order_number").alias("DocumentNumber"),
            F.col("order_date").cast("timestamp_ntz").alias("Period"),
            d("order_date").alias("OrderDateKey"),
            d("delivery_date").alias("DeliveryDateKey"),
            "ClientMapKey", "WarehouseMapKey", "ProductMapKey", "EmployeeMapKey", "OrderStatusKey", "CurrencyKey",
            F.col("quantity").alias("Qty"),
            F.col("unit_price").alias("UnitPrice"),
            F.col("discount_pct").alias("DiscountPct"),
            gross.alias("GrossAmount"),
            Q.discount_amount(gross, "discount_pct").alias("DiscountAmount"),
            F.col("line_amount").alias("NetAmount"),
            F.coalesce(rtrimmed("status") == "RETURN", F.lit(False)).alias("IsReturn"),
            F.coalesce(rtrimmed("status") == "CANCELLED", F.lit(False)).alias("IsCancelled"),
            Q.amount_consistent("line_amount", "quantity", "unit_price", "discount_pct").alias("IsAmountConsistent"),
            Q.period_out_of_range("order_date", lo, hi).alias("IsPeriodOutOfRange"),
            "IsSrcDuplicate",
            F.col("updated_at").alias("SrcModifiedAt"),
            *also,
            *self._unresolved(s),
        )

    def dedup_sales(self, sales: DataFrame) -> DataFrame:
        return dedup_first(sales.withColumn("ItemId", trimmed("order_line_id")), "ItemId")

    def fct_sales(self) -> DataFrame:
        return self.sales_rows(self.dedup_sales(self.fact_src["sales_orders"]))

    def fct_inventory_movement(self) -> DataFrame:
        m = dedup_first(self.fact_src["inventory_movements"].withColumn("ItemId", trimmed("movement_id")), "ItemId")
        m = self._map(m, "ref_warehouse", "warehouse_id", "WarehouseMapKey")
        m = self._map(m, "ref_product", "product_id", "ProductMapKey")
        m = self._map(m, "ref_employee", "employee_id", "EmployeeMapKey")
        types = self.current("ref_movement_type").select("Id", "MapKey", "MovementTypeKey")
        signs = F.broadcast(self.static("movement_type").select(F.col("Key").alias("MovementTypeKey"),
                                                                F.col("Sign").alias("__sign")))
        types = types.join(signs, "MovementTypeKey", "left").select(
            F.col("Id").alias("__t"), F.col("MapKey").alias("MovementTypeMapKey"), "__sign")
        m = m.withColumn("__t", clean_text("movement_type")).join(types, "__t", "left")
        return m.select(
            "ItemId",
            F.col("reference_document").alias("DocumentNumber"),
            F.col("movement_date").alias("Period"),
            D.date_key("movement_date").alias("DateKey"),
            "WarehouseMapKey", "ProductMapKey", "EmployeeMapKey",
            F.coalesce(F.col("MovementTypeMapKey"), F.lit(-1)).cast("long").alias("MovementTypeMapKey"),
            F.col("quantity").alias("Qty"),
            (F.col("quantity") * F.coalesce(F.col("__sign"), F.lit(0))).cast("int").alias("QtySigned"),
            Q.qty_outlier("quantity").alias("IsQtyOutlier"),
            "IsSrcDuplicate",
            F.col("updated_at").alias("SrcModifiedAt"),
            *self._unresolved(m),
        )

    def fct_visit(self) -> DataFrame:
        v = dedup_first(self.fact_src["doctor_visits"].withColumn("ItemId", trimmed("visit_id")), "ItemId")
        v = self._map(v, "ref_doctor", "doctor_id", "DoctorMapKey")
        v = self._map(v, "ref_employee", "employee_id", "EmployeeMapKey")
        v = self._map(v, "ref_product", "product_id", "ProductMapKey")
        v = resolve_key(v, self.lookup("dim_activity_type"), clean_text("activity_type"), "Id", "ActivityTypeKey",
                        "ActivityTypeKey")
        return v.select(
            "ItemId",
            F.col("visit_date").alias("Period"),
            D.date_key("visit_date").alias("DateKey"),
            "DoctorMapKey", "EmployeeMapKey", "ProductMapKey", "ActivityTypeKey",
            F.col("duration_min").alias("DurationMin"),
            F.col("samples_qty").alias("SamplesQty"),
            F.lit(1).alias("VisitCnt"),
            "IsSrcDuplicate",
            F.col("updated_at").alias("SrcModifiedAt"),
            *self._unresolved(v),
        )

    def fct_prescription(self) -> DataFrame:
        p = dedup_first(self.fact_src["prescriptions"].withColumn("ItemId", trimmed("prescription_id")), "ItemId")
        p = self._map(p, "ref_doctor", "doctor_id", "DoctorMapKey")
        p = self._map(p, "ref_product", "product_id", "ProductMapKey")
        p = self._map(p, "ref_employee", "entered_by_employee_id", "EmployeeMapKey")
        return p.select(
            "ItemId",
            F.col("prescription_date").cast("timestamp_ntz").alias("Period"),
            D.date_key("prescription_date").alias("DateKey"),
            "DoctorMapKey", "ProductMapKey", "EmployeeMapKey",
            F.col("patients_count").alias("PatientsCnt"),
            F.col("prescriptions_count").alias("PrescriptionsCnt"),
            "IsSrcDuplicate",
            F.col("updated_at").alias("SrcModifiedAt"),
            *self._unresolved(p),
        )

    def adverse_event_rows(self, events: DataFrame) -> DataFrame:
        """fct_adverse_event rows of every version of the given cases."""
        a = flag_latest_version(events.withColumn("ae_id", trimmed("ae_id")), "ae_id", "case_version")
        a = self._map(a, "ref_product", "product_id", "ProductMapKey")
        a = self._map(a, "ref_doctor", "reporter_doctor_id", "DoctorMapKey")
        for dim, col, out in (("dim_ae_seriousness", "seriousness", "SeriousnessKey"),
                              ("dim_ae_outcome", "outcome", "OutcomeKey"),
                              ("dim_report_source", "report_source", "ReportSourceKey"),
                              ("dim_region", "region", "RegionKey")):
            a = resolve_key(a, self.lookup(dim), clean_text(col), "Id", TABLE_KEYS[dim], out)
        return a.select(
            F.concat(F.col("ae_id"), F.lit("-"), F.coalesce(F.col("case_version"), F.lit(0)).cast("string"))
            .alias("ItemId"),
            F.col("ae_id").alias("DocumentNumber"),
            F.col("report_date").cast("timestamp_ntz").alias("Period"),
            D.date_key("report_date").alias("ReportDateKey"),
            "ProductMapKey", "DoctorMapKey", "SeriousnessKey", "OutcomeKey", "ReportSourceKey", "RegionKey",
            F.col("case_version").alias("CaseVersion"),
            "IsLatestVersion",
            Q.logical_error("seriousness", "outcome").alias("IsLogicalError"),
            F.lit(1).alias("CaseCnt"),
            F.col("updated_at").alias("SrcModifiedAt"),
            *self._unresolved(a),
        )

    def fct_adverse_event(self) -> DataFrame:
        return self.adverse_event_rows(self.fact_src["adverse_events"])
