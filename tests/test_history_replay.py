"""History replays against brute-force Python versions of the same rules (sf0.001 extract)."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from starwright.plans import history_replay as H
from starwright.sources.erp import SourceTables

from compare import diff


def _rows(path):
    return pq.read_table(path).to_pylist()


def _latest(rows, key):
    best = {}
    for r in rows:
        k = r[key].strip(" ")
        if k not in best or (r["updated_at"], r["row_id"]) > (best[k]["updated_at"], best[k]["row_id"]):
            best[k] = r
    return best


def brute_scd2(products, times):
    versions: dict[str, list[dict]] = {}
    top = 0
    for t in times:
        snap = {k: (r["brand_name"], r["rx_otc"], r["base_price_uah"], r["manufacturer"])
                for k, r in _latest([r for r in products if r["updated_at"] < t], "product_id").items()
                if r["is_active"] is not False}
        for k in sorted(snap):
            if k not in versions:
                top += 1
                versions[k] = [dict(key=top, start=t, end=None, deleted=False, attrs=snap[k])]
                continue
            cur = versions[k][-1]
            if cur["end"] is None and cur["attrs"] != snap[k]:
                cur["end"] = t
                versions[k].append(dict(key=cur["key"], start=t, end=None, deleted=False, attrs=snap[k]))
            elif cur["end"] is not None:
                versions[k].append(dict(key=cur["key"], start=t, end=None, deleted=False, attrs=snap[k]))
        for k, vs in versions.items():
            if k not in snap and vs[-1]["end"] is None:
                vs[-1]["end"], vs[-1]["deleted"] = t, True
    out = [(-1, "N/A", dt.datetime(2000, 1, 1), None, False, "N/A", "N/A", None, "N/A")]
    for k, vs in versions.items():
        out += [(v["key"], k, v["start"], v["end"], v["deleted"], *v["attrs"]) for v in vs]
    return out


def brute_scd1(doctors, times):
    members: dict[str, dict] = {}
    top = 0
    for t in times:
        groups: dict[str, list] = {}
        for r in doctors:
            name = (r["lpu_name"] or "").strip(" ")
            if r["created_at"] < t and name:
                groups.setdefault(name.upper(), []).append(r)

        def smallest(rs, col):
            vals = [(x[col] or "").strip(" ") for x in rs]
            vals = [v for v in vals if v]
            return min(vals) if vals else None

        snap = {k: (min(r["lpu_name"].strip(" ") for r in rs), smallest(rs, "region"), smallest(rs, "city"))
                for k, rs in groups.items()}
        for k in sorted(snap):
            if k not in members:
                top += 1
                members[k] = dict(key=top, attrs=snap[k], deleted=False, created=t, modified=None)
            elif members[k]["deleted"] or members[k]["attrs"] != snap[k]:
                members[k].update(attrs=snap[k], deleted=False, modified=t)
        for k, m in members.items():
            if k not in snap and not m["deleted"]:
                m.update(deleted=True, modified=t)
    out = [(-1, "N/A", "N/A", "N/A", "N/A", False, dt.datetime(2000, 1, 1), None)]
    out += [(m["key"], k, *m["attrs"], m["deleted"], m["created"], m["modified"]) for k, m in members.items()]
    return out


def test_scd2_replay_matches_brute_force(spark, sf0001):
    products = _rows(os.path.join(sf0001, "products.parquet"))
    got = H.scd2_history_replay(SourceTables(spark, sf0001)).collect()
    assert not diff(got, brute_scd2(products, H.PRODUCT_REPLAY_TIMES))


def test_scd1_replay_matches_brute_force(spark, sf0001):
    doctors = _rows(os.path.join(sf0001, "doctors.parquet"))
    got = H.scd1_lpu_replay(SourceTables(spark, sf0001)).collect()
    assert not diff(got, brute_scd1(doctors, H.CLINIC_REPLAY_TIMES))


def test_collapse_keeps_one_current_row_per_key(spark, sf0001):
    rows = H.collapsed_product_history(SourceTables(spark, sf0001)).collect()
    keys = [r.ProductKey for r in rows]
    assert len(keys) == len(set(keys)) and all(r.EndDate is None for r in rows)
