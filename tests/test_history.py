"""Backlog and due-date history: hand-worked rows, and SQL on the given tables."""

import datetime as dt

import pytest
from tests_support import assert_same, duck

from gateflow.plans import history as H
from gateflow.schemas import CHANGE_LOG, FINISHED_ITEMS, GATE_CHECKS, ITEM_INTAKE, REWORK_ENTRIES


def table(spark, schema, *rows):
    return spark.createDataFrame([{f: r.get(f) for f in schema.fieldNames()} for r in rows], schema)


@pytest.mark.parametrize("job,sql", [(H.gate_backlog_by_day_job, H.GATE_BACKLOG_BY_DAY_SQL), (H.due_date_slippage_job, H.DUE_DATE_SLIPPAGE_SQL)], ids=["backlog", "slippage"])
def test_matches_sql(spark, odd_dir, sf_mid, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


def test_backlog_of_three_items(spark):
    day = dt.date(2024, 1, 1)
    intake = table(spark, ITEM_INTAKE, {"item_id": "a", "entered_on": day}, {"item_id": "a", "entered_on": dt.date(2023, 12, 1)}, {"item_id": "b", "entered_on": dt.date(2024, 1, 2)})
    checks = table(
        spark,
        GATE_CHECKS,
        {"row_seq": 1, "item_id": "a", "sheet": "Checklist_G2", "logged_at": "2/1/2024 9:00"},
        {"row_seq": 2, "item_id": "a", "sheet": "Checklist_G1", "logged_at": "02/01/2024 23:59"},
        {"row_seq": 3, "item_id": "b", "sheet": "Checklist_G2", "logged_at": "ontem"},
        {"row_seq": 4, "item_id": "c", "sheet": "Checklist_Retrabalho", "logged_at": "03/01/2024 08:00"},
    )
    rework = table(spark, REWORK_ENTRIES, {"row_seq": 9, "item_id": "c", "logged_at": "03/01/2024 08:00"}, {"row_seq": 10, "item_id": "b", "logged_at": "03/01/2024 10:00"})
    archive = table(spark, FINISHED_ITEMS, {"row_seq": 1, "item_id": "a", "finished_at": "03/01/2024 08:00"}, {"row_seq": 2, "item_id": "c", "finished_at": "05/01/2024 08:00"})
    got = H.gate_backlog_by_day(H.place_events(intake, checks, rework, archive), "2024-01-01", "2024-01-04").collect()
    assert len(got) == 4 * 7
    held = {(r.day.day, r.place): r.n_items for r in got if r.n_items}
    assert held == {(1, "GATE 1 (MAT)"): 1, (2, "GATE 1 (MAT)"): 1, (2, "GATE 3"): 1, (3, "RETRABALHO"): 1, (3, "GATE 3/4"): 1, (4, "RETRABALHO"): 1, (4, "GATE 3/4"): 1}


def test_slippage_of_one_item(spark):
    dates = ["2024-01-10", "2024-01-10", "2024-01-15", "2024-01-12", "2024-02-30", "2024-01-20"]
    log = [{"row_seq": i, "ctr": "C", "product": "p", "logged_at": "1/1/2024 8:00", "change": f"LOTE: Data {d} / Gestor x. Motivo: y"} for i, d in enumerate(dates)]
    log += [{"row_seq": 50, "ctr": "D", "product": "p", "logged_at": "1/1/2024 8:00", "change": "LOTE: Data 2024-01-01 / Gestor x. Motivo: y"}]
    assert [tuple(r) for r in H.due_date_slippage(table(spark, CHANGE_LOG, *log)).collect()] == [("C", 3, 2, 10, 8)]
    assert H.due_date_slippage(table(spark, CHANGE_LOG)).collect() == []
