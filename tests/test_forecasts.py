"""Forecasts: pairs ranked rightly on later outcomes, and that later rows teach nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gateflow import config as C
from gateflow.plans import forecasts
from gateflow.plans.items import active_items
from gateflow.schemas import FINISHED_ITEMS, GATE_CHECKS, ITEM_INTAKE, ORDER_ITEMS, REWORK_ENTRIES
from gateflow.sources.tables import read_table
from tests_support import due_date_by_hand

AS_OF = dt.date(2024, 1, 20)


def time_by_hand(text):
    try:
        return dt.datetime.strptime(text or "", "%d/%m/%Y %H:%M").date()
    except ValueError:
        return None


def ranked_rightly(positive, negative):
    pairs = [(p > n) + (p == n) / 2 for p in positive for n in negative]
    return sum(pairs) / len(pairs)


def test_late_rows_score_higher_than_others_due_in_the_same_month(spark, sf_mid):
    rows = forecasts.late_delivery_scores_job(spark, sf_mid).collect()
    archive = {r.row_seq: r for r in read_table(spark, sf_mid, "finished_items").collect()}
    check = {r.row_seq: r.p_late for r in rows if r.population == "check"}
    assert set(check) == {k for k, r in archive.items() if (time_by_hand(r.finished_at) or AS_OF) > AS_OF}
    assert all(0 <= r.p_late <= 1 for r in rows)
    active = active_items(read_table(spark, sf_mid, "order_items")).select("row_seq", "item_id").collect()
    assert sorted(tuple(r) for r in active) == sorted((r.row_seq, r.item_id) for r in rows if r.population == "active")
    months = {}
    for seq, p in check.items():
        due = due_date_by_hand(archive[seq].due_raw)
        if due and archive[seq].performance in (C.PERF_LATE, C.PERF_ON_TIME):
            months.setdefault((due.year, due.month), {True: [], False: []})[archive[seq].performance == C.PERF_LATE].append(p)
    shares = [(len(m[True]) * len(m[False]), ranked_rightly(m[True], m[False])) for m in months.values() if m[True] and m[False]]
    assert sum(n * s for n, s in shares) / sum(n for n, _ in shares) > 0.65


def test_items_that_enter_rework_later_score_higher(spark, sf_mid):
    rows = forecasts.rework_risk_scores_job(spark, sf_mid).collect()
    later = {r.item_id.strip() for r in read_table(spark, sf_mid, "rework_entries").collect() if r.item_id and (time_by_hand(r.logged_at) or AS_OF) > AS_OF}
    assert ranked_rightly([r.risk for r in rows if r.item_id in later], [r.risk for r in rows if r.item_id not in later]) > 0.65
    in_order = sorted(rows, key=lambda r: (-r.risk, r.item_id))
    assert [r["rank"] for r in in_order] == list(range(1, len(rows) + 1))


def test_rows_after_the_day_change_no_score(spark, sf_small):
    items = active_items(read_table(spark, sf_small, "order_items"))
    archive, intake, rework, checks = (read_table(spark, sf_small, t) for t in ("finished_items", "item_intake", "rework_entries", "gate_checks"))
    later = F.lit("1/3/2024 9:00")

    def risks(*tables):
        return {r.item_id: r.risk for r in forecasts.rework_risk_scores(items, intake, *tables).collect()}

    more = risks(rework.unionByName(rework.withColumn("logged_at", later)), checks.unionByName(checks.withColumn("logged_at", later)))
    assert more == pytest.approx(risks(rework, checks), abs=1e-6)

    def late(table):
        return {r.row_seq: r.p_late for r in forecasts.late_delivery_scores(items, table, intake).collect() if r.population == "active"}

    added = archive.withColumn("finished_at", later).withColumn("performance", F.lit(C.PERF_LATE))
    assert late(archive.unionByName(added)) == pytest.approx(late(archive), abs=1e-6)


def test_first_entry_counts(spark):
    day = dt.date(2024, 1, 5)
    rows = [(1, "A-1", None, 9, 9), (2, " A-1", day, 4, 1), (3, "A-1 ", day, 5, 2), (4, None, day, 1, 1), (5, "A-2", None, None, 3)]
    found = forecasts.first_intake(spark.createDataFrame(rows, ITEM_INTAKE)).collect()
    assert sorted(tuple(r) for r in found) == [("A-1", day, 4, 1), ("A-2", None, None, 3)]


def test_without_history_all_items_are_scored_alike(spark):
    items = active_items(spark.createDataFrame([(1, "A-1", *[None] * 9), (2, "A-2", *[None] * 5, C.STATUS_REWORK, *[None] * 3)], ORDER_ITEMS).select(*ORDER_ITEMS.fieldNames()))
    archive, intake, rework, checks = (spark.createDataFrame([], s) for s in (FINISHED_ITEMS, ITEM_INTAKE, REWORK_ENTRIES, GATE_CHECKS))
    assert sorted(tuple(r) for r in forecasts.late_delivery_scores(items, archive, intake).collect()) == [("active", 1, "A-1", 0.0), ("active", 2, "A-2", 0.0)]
    assert [tuple(r) for r in forecasts.rework_risk_scores(items, intake, rework, checks).collect()] == [("A-1", 0.0, 1)]
