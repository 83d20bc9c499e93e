"""Queries without a SQL statement, checked against plain pandas versions."""

import math
import re

import pandas as pd
import pyarrow.parquet as pq

from gateflow import config as C
from gateflow.plans import archive as A
from gateflow.plans import rework as W
from gateflow.plans import signoffs as S
from gateflow.plans.items import active_items
from gateflow.sources.tables import read_table

WS = re.compile(r"^\s+|\s+$")


def strip(s):
    return None if s is None else WS.sub("", s)


def sheet_time(s):
    if s is None:
        return None
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})", s, re.ASCII)
    if not m:
        return None
    d, mo, y, h, mi = (int(x) for x in m.groups())
    try:
        return pd.Timestamp(year=y, month=mo, day=d, hour=h, minute=mi)
    except ValueError:
        return None


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_incomplete_checklists(spark, odd_dir):
    n_q = {r[3]: r[5] for r in C.GATE_TABLE}
    want = {}
    for r in _table(odd_dir, "gate_checks"):
        if r["sheet"] not in n_q:
            continue
        qs = [f"q{i}" for i in range(1, n_q[r["sheet"]] + 1)]
        ans = dict(r["answers"]) if r["answers"] is not None else None
        n_false = 0 if ans is None else sum(1 for q in qs if q in ans and ans[q] is False)
        n_missing = len(qs) if ans is None else sum(1 for q in qs if q not in ans)
        if n_false or n_missing:
            want[r["row_seq"]] = (r["sheet"], r["item_id"], n_false, n_missing)
    got = {r.row_seq: (r.sheet, r.item_id, r.n_false, r.n_missing)
           for r in S.incomplete_checklists_job(spark, odd_dir).collect()}
    assert got == want and want


def test_status_checklist_mismatch(spark, odd_dir):
    active = {r.item_id: r.status for r in active_items(read_table(spark, odd_dir, "order_items")).collect()}
    expected_after = {r[3]: r[2] for r in C.GATE_TABLE}
    latest = {}
    for r in _table(odd_dir, "gate_checks"):
        if r["sheet"] not in expected_after or r["item_id"] is None:
            continue
        t = sheet_time(r["logged_at"])
        if t is None:
            continue
        k = strip(r["item_id"])
        if k not in latest or (t, r["row_seq"]) > latest[k][0]:
            latest[k] = ((t, r["row_seq"]), r["sheet"])
    want = {}
    for k, (_, sheet) in latest.items():
        if k in active and active[k] != expected_after[sheet] and active[k] != C.STATUS_REWORK:
            want[k] = (active[k], sheet, expected_after[sheet])
    got = {r.item_id: (r.status, r.last_sheet, r.expected_status)
           for r in S.status_checklist_mismatch_job(spark, odd_dir).collect()}
    assert got == want and want


def test_top_rework_reasons(spark, odd_dir):
    counts = {}
    for r in _table(odd_dir, "rework_entries"):
        if r["reason"] is None:
            continue
        key = re.sub(r"\s+", " ", strip(r["reason"])).lower()
        if key:
            counts[key] = counts.get(key, 0) + 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    want = [(k, n, i) for i, (k, n) in enumerate(ranked, start=1)]
    got = [(r.reason_key, r.n_entries, r.rank) for r in W.top_rework_reasons_job(spark, odd_dir).collect()]
    assert sorted(got, key=lambda x: x[2]) == want


def test_lateness_quantiles_within_rank_tolerance(spark, sf_mid):
    from tests_support import due_date_by_hand

    by_month = {}
    for r in _table(sf_mid, "finished_items"):
        t = sheet_time(r["finished_at"])
        due = due_date_by_hand(r["due_raw"])
        if t is None or due is None:
            continue
        month = t.date().replace(day=1)
        by_month.setdefault(month, []).append((t.date() - due).days)
    got = {r.month: r for r in A.lateness_quantiles_job(spark, sf_mid).collect()}
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        r = got[month]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_distinct_items_within_five_percent(spark, sf_mid):
    rows = _table(sf_mid, "gate_checks")
    exact, n_rows = {}, {}
    for r in rows:
        v = r["validated_by"]
        n_rows[v] = n_rows.get(v, 0) + 1
        if r["item_id"] is not None:
            exact.setdefault(v, set()).add(strip(r["item_id"]))
    got = {r.validated_by: r for r in S.approx_distinct_items_by_validator_job(spark, sf_mid).collect()}
    assert set(got) == set(n_rows)
    for v, r in got.items():
        assert r.n_rows == n_rows[v]
        e = len(exact.get(v, ()))
        assert math.isclose(r.n_items_est, e, rel_tol=0.05) or (e == 0 and r.n_items_est == 0)
