"""Hand-worked command cases, whole-batch application, replay, writers and models."""

import datetime as dt
import json
import os

from gateflow import config as C
from gateflow.plans import audit as U
from gateflow.plans import commands as K
from gateflow.plans import models as Mo
from gateflow.plans import replay as R
from gateflow.plans import reports as Rp
from gateflow.plans.items import active_items
from gateflow.schemas import (
    CHANGE_LOG,
    FINISHED_ITEMS,
    GATE_CHECKS,
    MIRROR_ITEMS,
    ORDER_ITEMS,
    REWORK_ENTRIES,
    USER_ACTIONS,
)
from gateflow.sources.tables import read_table, read_text_csv
from tests_support import rows_of

T0 = dt.datetime(2024, 1, 20, 9, 30, 15)


def _items(spark, rows):
    full = [(i + 1, iid, "A", "Obra", "Item 1", f"P{i}", "Ana", st, due, 1.0, "un")
            for i, (iid, st, due) in enumerate(rows)]
    return spark.createDataFrame(full, ORDER_ITEMS)


def _archive(spark, rows):
    full = [(i + 1, iid, "A", "Obra", "Item 1", "Pz", "Bia", C.STATUS_DONE, "2024-01-10", 2.0, "un",
             "10/01/2024 10:00", "NO PRAZO") for i, iid in enumerate(rows)]
    return spark.createDataFrame(full, FINISHED_ITEMS)


def _cmd(cid, action, item, role, gate=None, answers=None, note="motivo", target=None, owner=None, due=None,
         ts=T0):
    return (cid, ts, action, item, "Pessoa", role, gate, answers, note, target, owner, due, None, None)


def _ticks(n, skip=None):
    return {f"q{i}": i != skip for i in range(1, n + 1)}


def _decide(spark, cmds, items, archive):
    c = spark.createDataFrame(cmds, USER_ACTIONS)
    return {r.command_id: r.verdict for r in K.validate_commands(c, items, archive, C.gates_df(spark)).collect()}


def test_gate_one_checks(spark):
    items = _items(spark, [("I-1", C.STATUS_G1, "2024-02-01"), ("I-2", C.STATUS_G1, "2024-02-01"),
                           ("I-3", C.STATUS_G1, "2024-02-01")])
    archive = _archive(spark, [])
    v = _decide(spark, [
        _cmd(1, "advance", "I-1", "PCP", C.GATE1, _ticks(9)),
        _cmd(2, "advance", "I-2", "Compras", C.GATE1, _ticks(9, skip=4)),
        _cmd(3, "advance", " I-3", "Compras", C.GATE1, _ticks(9)),
        _cmd(4, "advance", "I-3", "Gerência Geral", C.GATE1, _ticks(9), ts=T0 + dt.timedelta(minutes=1)),
        _cmd(5, "avancar", "I-3", "PCP"),
    ], items, archive)
    assert v == {1: "bad_role", 2: "bad_checklist", 3: "accepted", 4: "deferred", 5: "bad_action"}


def test_signoff_batch_moves_to_gate_two(spark, tmp_path):
    items = _items(spark, [("I-1", C.STATUS_G1, "2024-02-01")])
    archive = _archive(spark, [])
    cmds = spark.createDataFrame([_cmd(1, "advance", "I-1", "Compras", C.GATE1, _ticks(9), note=None)],
                                 USER_ACTIONS)
    empty = spark.createDataFrame([], GATE_CHECKS)
    r = K.apply_batch(cmds, items, archive, spark.createDataFrame([], MIRROR_ITEMS), C.gates_df(spark), empty,
                      spark.createDataFrame([], CHANGE_LOG), spark.createDataFrame([], REWORK_ENTRIES))
    assert [x.status for x in r.items.collect()] == [C.STATUS_G2]
    chk = r.checklist_rows.collect()
    assert [(x.sheet, x.logged_at, x.row_seq) for x in chk] == [("Checklist_G2", "20/01/2024 09:30", 1)]
    aud = r.audit_rows.collect()
    assert [(x.change, x.schedule_impact, x.cost_impact) for x in aud] == [
        (f"AVANÇO: {C.GATE1} para {C.STATUS_G2}. Obs: ", "Não", "Não")
    ]
    mirror = r.mirror_items.collect()
    assert [(m.id_item, m.status_atual) for m in mirror] == [("I-1", C.STATUS_G2)]
    assert json.loads(r.mirror_checklists.collect()[0].respostas) == _ticks(9)
    out = K.write_batch(r, str(tmp_path / "run"))
    assert os.path.isdir(out + "/_COMMITTED")


def test_reopen_restores_as_rework(spark):
    items = _items(spark, [("I-9", C.STATUS_G1, "2024-02-01")])
    archive = _archive(spark, ["R-1", "R-1 ", "R-2"])
    cmds = spark.createDataFrame([
        _cmd(1, "reopen", "R-1", "PCP", note="peça errada"),
        _cmd(2, "reopen", "R-2", "Dono do Pedido (DP)"),
        _cmd(3, "reopen", "I-9", "PCP"),
    ], USER_ACTIONS)
    decided = K.decide_commands(cmds, items, archive, C.gates_df(spark))
    assert {r.command_id: r.verdict for r in decided.collect()} == {1: "accepted", 2: "bad_role", 3: "unknown_item"}
    rows = K.reopen_rows(decided, archive).collect()
    assert [(r.item_id, r.status, r.change) for r in rows] == [
        ("R-1", C.STATUS_REWORK, "REABERTURA PÓS-CONCLUÍDO: peça errada")
    ]
    new_items, new_archive = K.apply_state(decided, items, archive)
    assert sorted(r.item_id for r in new_archive.collect()) == ["R-2"]
    restored = [r for r in new_items.collect() if r.item_id == "R-1"]
    assert len(restored) == 1 and restored[0].status == C.STATUS_REWORK and restored[0].row_seq == 2


def test_archive_stamps_performance(spark):
    items = _items(spark, [("D-1", C.STATUS_DONE, "2024-01-20"), ("D-2", C.STATUS_DONE, "2024-01-19"),
                           ("D-3", C.STATUS_DONE, "a definir")])
    cmds = spark.createDataFrame([_cmd(i, "archive", f"D-{i}", "PCP") for i in (1, 2, 3)], USER_ACTIONS)
    decided = K.decide_commands(cmds, items, _archive(spark, []), C.gates_df(spark))
    got = {r.item_id: r.performance for r in K.archive_rows(decided).collect()}
    assert got == {"D-1": "NO PRAZO", "D-2": "ATRASADO", "D-3": "S/D"}
    new_items, new_archive = K.apply_state(decided, items, _archive(spark, []))
    assert new_items.count() == 0 and new_archive.count() == 3


def test_replay_reaches_fixpoint(spark):
    items = _items(spark, [("I-1", C.STATUS_G1, "2024-02-01")])
    due = dt.date(2024, 3, 1)
    cmds = [
        _cmd(1, "flag_rework", "I-1", "PCP"),
        _cmd(2, "amend", "I-1", "PCP", owner="Caio", due=due, ts=T0 + dt.timedelta(minutes=1)),
        _cmd(3, "amend", "I-1", "PCP", owner="Duda", due=due, ts=T0 + dt.timedelta(minutes=2)),
        # Fails its status check in the first round, so it is rejected, not deferred.
        _cmd(4, "advance", "I-1", "PCP", C.GATE2, _ticks(14), ts=T0 + dt.timedelta(minutes=3)),
    ]
    final, _, applied, rounds = R.replay_to_fixpoint(
        spark.createDataFrame(cmds, USER_ACTIONS), items, _archive(spark, []), C.gates_df(spark)
    )
    assert rounds == 3
    assert [(r.status, r.owner, r.due_raw) for r in final.collect()] == [(C.STATUS_REWORK, "Duda", "2024-03-01")]
    assert sorted((r.command_id, r.round) for r in applied.collect()) == [(1, 1), (2, 2), (3, 3)]


def test_checklist_report_files(spark, odd_dir, tmp_path):
    rows = Rp.checklist_report_rows(
        read_table(spark, odd_dir, "gate_checks"),
        active_items(read_table(spark, odd_dir, "order_items")),
        C.sheets_df(spark),
    )
    out = str(tmp_path / "reports")
    Rp.write_checklist_reports(rows, out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("report_type="))
    assert folders == ["report_type=certificate", "report_type=dossier", "report_type=impediments"]
    want = rows.select(*[c for c in rows.columns if c not in ("logged_at", "report_type")], "report_type")
    assert rows_of(read_text_csv(spark, out, want.schema)) == rows_of(want)


def test_audit_file_named_by_run_time_and_skipped_when_empty(spark, odd_dir, tmp_path):
    log = read_table(spark, odd_dir, "change_log")
    path = U.write_audit_file(log, str(tmp_path), "2024-01-20T18:05:00")
    assert path.endswith("auditoria_20240120_1805")
    want = U.export_audit_rows(log, as_of="2024-01-20")
    assert rows_of(read_text_csv(spark, path, want.schema)) == rows_of(want)
    assert U.write_audit_file(log, str(tmp_path), "1990-01-01T00:00:00") is None


def test_late_delivery_model_beats_chance_on_held_out_rows(spark, sf_mid):
    auc = Mo.evaluate_late_delivery(read_table(spark, sf_mid, "finished_items"))
    assert auc > 0.6


def test_risk_scores_are_probabilities(spark, odd_dir):
    df = Mo.late_delivery_model_job(spark, odd_dir)
    stats = df.agg({"p_late": "min"}).collect()[0][0], df.agg({"p_late": "max"}).collect()[0][0]
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert df.count() == df.select("item_id").distinct().count()
    assert df.count() == active_items(read_table(spark, odd_dir, "order_items")).count()


def test_text_after_a_date_is_no_date(spark):
    from gateflow.functions.dates import parse_due_date

    # Made-up cells with a line end after the date.
    cells = spark.createDataFrame([("2024-01-25",), ("2024-01-25\n",), ("5/1/2024\n",)], "due string")
    assert [r[0] is None for r in cells.select(parse_due_date("due")).collect()] == [False, True, True]


def test_total_of_an_empty_sheet(spark):
    from gateflow.plans.items import contract_item_counts

    assert [tuple(r) for r in contract_item_counts(spark.createDataFrame([], "ctr string")).collect()] == [("all", None, 0)]
