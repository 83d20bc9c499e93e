import datetime as dt

import pytest
from tests_support import assert_same, duck

from gateflow import config as C
from gateflow.plans import items as I
from gateflow.schemas import ORDER_ITEMS

ORACLES = [
    ("active_items", I.active_items_job, I.ACTIVE_ITEMS_SQL),
    ("contract_monitor", I.contract_monitor_job, I.CONTRACT_MONITOR_SQL),
    ("contract_items", I.contract_items_job, I.CONTRACT_ITEMS_SQL),
    ("item_deadlines", I.item_deadlines_job, I.ITEM_DEADLINES_SQL),
    ("gate_queue", I.gate_queue_job, I.GATE_QUEUE_SQL),
    ("rework_queue", I.rework_queue_job, I.REWORK_QUEUE_SQL),
    ("archive_queue", I.archive_queue_job, I.ARCHIVE_QUEUE_SQL),
    ("contract_item_counts", I.contract_item_counts_job, I.CONTRACT_ITEM_COUNTS_SQL),
    ("owner_values", I.owner_values_job, I.OWNER_VALUES_SQL),
    ("contract_values", I.contract_values_job, I.CONTRACT_VALUES_SQL),
    ("owners_all_tables", I.owners_all_tables_job, I.OWNERS_ALL_TABLES_SQL),
    ("gate_counts", I.gate_counts_job, I.GATE_COUNTS_SQL),
    ("contract_status_matrix", I.contract_status_matrix_job, I.CONTRACT_STATUS_MATRIX_SQL),
    ("owner_workload", I.owner_workload_job, I.OWNER_WORKLOAD_SQL),
    ("late_items_by_gate", I.late_items_by_gate_job, I.LATE_ITEMS_BY_GATE_SQL),
    ("site_backlog", I.site_backlog_job, I.SITE_BACKLOG_SQL),
    ("quantity_by_unit", I.quantity_by_unit_job, I.QUANTITY_BY_UNIT_SQL),
    ("contracts_at_risk", I.contracts_at_risk_job, I.CONTRACTS_AT_RISK_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


@pytest.mark.parametrize("name,job,sql", ORACLES[:4], ids=[o[0] for o in ORACLES[:4]])
def test_matches_sql_mid_scale(spark, sf_mid, name, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


def _hand_items(spark):
    rows = [
        (1, "A-1", "A", "Item 10", None, "2024-01-24"),
        (2, " A-2 ", "A", "Item 2", "Ana", "2024-01-19"),
        (3, "A-2", "A", "Item 2", "Bia", "2024-01-01"),
        (4, None, "A", "Item 3", "Bia", "2024-01-01"),
        (5, "B-1", "B", "avulso", "Bia", "2024-01-20"),
        (6, "C-1", "C", "007", "Ana", "2024-01-23"),
        (7, "D-1", "D", "12.3", "Ana", "2024-01-24"),
        (8, "E-1", "E", "-5", "Bia", "a definir"),
        (9, " F-1\t", "F", "Item 99999999999999999999", "Caio", "25/03/2024"),
    ]
    full = [(r, i, c, "Obra", lab, "P", o, C.STATUS_G1, d, 1.0, "un") for r, i, c, lab, o, d in rows]
    return spark.createDataFrame(full, ORDER_ITEMS)


def test_active_items_hand_worked(spark):
    got = {r.item_id: r for r in I.active_items(_hand_items(spark)).collect()}
    assert set(got) == {"A-1", "A-2", "B-1", "C-1", "D-1", "E-1", "F-1"}
    assert got["A-2"].row_seq == 2
    assert {k: v.sort_num for k, v in got.items()} == {
        "A-1": 10, "A-2": 2, "B-1": 9999, "C-1": 7, "D-1": 12, "E-1": 5, "F-1": 9999
    }


def test_contract_monitor_hand_worked(spark):
    items = I.active_items(_hand_items(spark))
    got = [tuple(r) for r in I.contract_monitor(items, "2024-01-20").collect()]
    d = dt.date
    assert got == [
        ("A", 2, d(2024, 1, 19), "Ana", -1, "ATRASO"),
        ("B", 1, d(2024, 1, 20), "Bia", 0, "URGENTE"),
        ("C", 1, d(2024, 1, 23), "Ana", 3, "URGENTE"),
        ("D", 1, d(2024, 1, 24), "Ana", 4, "NO PRAZO"),
        ("F", 1, d(2024, 3, 25), "Caio", 65, "NO PRAZO"),
        ("E", 1, None, "Bia", None, "SEM DATA"),
    ]


def test_monitor_filters_apply_before_grouping(spark):
    items = I.active_items(_hand_items(spark))
    got = I.contract_monitor(items, "2024-01-20", owners=["Ana"], ctrs=[]).collect()
    a = [r for r in got if r.ctr == "A"][0]
    assert a.n_items == 1 and a.owner == "Ana"


def test_item_deadlines_labels(spark):
    items = I.active_items(_hand_items(spark))
    got = {r.item_id: r.deadline_label for r in I.item_deadlines(items, "2024-01-20").collect()}
    assert got["A-2"] == "ATRASO (1d)"
    assert got["B-1"] == "URGENTE (0d)"
    assert got["D-1"] == "NO PRAZO"
    assert got["E-1"] == "SEM DATA"


def test_item_deadlines_order(spark):
    items = I.active_items(_hand_items(spark))
    ids = [r.item_id for r in I.item_deadlines(items, "2024-01-20").collect()]
    assert ids == ["A-2", "B-1", "C-1", "A-1", "D-1", "F-1", "E-1"]


def test_gate_counts_zero_when_empty(spark):
    empty = spark.createDataFrame([], ORDER_ITEMS)
    got = {r.gate_id: r.n_items for r in I.gate_counts(I.active_items(empty), C.gates_df(spark)).collect()}
    assert got == {g: 0 for g in C.GATES}


def test_amend_defaults_first_selected(spark):
    items = I.active_items(_hand_items(spark))
    sel = spark.createDataFrame([(" A-2", 2), ("A-1", 1), ("E-1", 1)], "item_id string, pos long")
    got = {r.ctr: r for r in I.amend_defaults(items, sel, "2024-01-20").collect()}
    assert got["A"].item_id == "A-1" and got["A"].owner is None
    assert got["A"].suggested_due == dt.date(2024, 1, 24)
    assert got["E"].suggested_due == dt.date(2024, 1, 20)


def test_result_survives_repartition(spark, sf_small):
    from gateflow.sources.tables import read_table

    raw = read_table(spark, sf_small, "order_items")
    a = sorted(map(tuple, I.contract_monitor(I.active_items(raw)).collect()), key=repr)
    b = sorted(map(tuple, I.contract_monitor(I.active_items(raw.repartition(7))).collect()), key=repr)
    assert a == b


def test_queue_of_all_gates_is_in_order(spark, odd_dir):
    from gateflow.plans import items

    rows = [tuple(r) for r in items.gate_queue_all_gates_job(spark, odd_dir).collect()]
    assert sorted(rows, key=repr) == sorted((tuple(r) for r in items.gate_queue_job(spark, odd_dir).collect()), key=repr)
    places = [(r[0], r[1] is None, r[1] or "", r[5]) for r in rows]
    assert places == sorted(places)
