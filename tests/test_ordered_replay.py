"""Commands replayed in order, against a plain loop over them."""

import datetime as dt
import re

import pytest

from gateflow import config as C
from gateflow.plans import ordered_replay
from gateflow.schemas import FINISHED_ITEMS, ORDER_ITEMS, USER_ACTIONS
from gateflow.sources.tables import read_table

GATES = {g: (now, then, sheet, signers, n) for g, now, then, sheet, signers, n in C.GATE_TABLE}


def stripped(text):
    return None if text is None else re.sub(r"^\s+|\s+$", "", text)


def passes(c, item, archive):
    """Whether a form would accept the command, given the active row and the archive rows of its item."""
    action, role = c["action"], c["role"]
    ticked = {q for q, yes in (c["answers"] or {}).items() if yes}
    reason = bool(stripped(c["note"]))
    if action == "reopen":
        return item is None and bool(archive) and role != C.ROLE_ORDER_OWNER and reason
    if item is None:
        return False
    status = item["status"]
    if action == "advance":
        if c["gate_id"] not in GATES:
            return False
        now, _, _, signers, n = GATES[c["gate_id"]]
        return status == now and (role == C.ROLE_MANAGEMENT or role in signers) and {f"q{i}" for i in range(1, n + 1)} <= ticked
    if action == "flag_rework":
        return status != C.STATUS_REWORK and reason
    if action == "finish_rework":
        return status == C.STATUS_REWORK and role != C.ROLE_ORDER_OWNER and set(C.REWORK_CHECKS) <= ticked and c["target_status"] in C.REWORK_TARGETS
    if action == "archive":
        return status == C.STATUS_DONE and role in (C.ROLE_MANAGEMENT, C.ROLE_PCP)
    if action == "amend":
        return role in (C.ROLE_MANAGEMENT, C.ROLE_PCP) and reason and c["new_owner"] is not None and c["new_due"] is not None
    return False


def plain_replay(commands, order_items, finished_items):
    """Final states, and the audit rows that the commands add, by a loop over the commands."""
    items, archive, times, audit = {}, {}, {}, []
    for row in sorted(order_items, key=lambda r: r["row_seq"]):
        if row["item_id"] is not None:
            items.setdefault(stripped(row["item_id"]), dict(row))
    for row in sorted(finished_items, key=lambda r: r["row_seq"]):
        if row["item_id"] is not None:
            archive.setdefault(stripped(row["item_id"]), []).append(dict(row))
    known = set(items) | set(archive)
    for c in sorted(commands, key=lambda c: (c["submitted_at"], c["command_id"])):
        key = stripped(c["item_id"])
        if not passes(c, items.get(key), archive.get(key)):
            continue
        times[key] = times.get(key, 0) + 1
        action, note = c["action"], c["note"] or ""
        if action == "reopen":
            items[key] = archive.pop(key)[0]
        row, change, impact = items[key], None, (C.YES, C.YES)
        if action == "advance":
            row["status"] = GATES[c["gate_id"]][1]
            change, impact = f"AVANÇO: {c['gate_id']} para {row['status']}. Obs: {note}", (C.NO, C.NO)
        elif action in ("flag_rework", "reopen"):
            row["status"] = C.STATUS_REWORK
            change = ("ENTRADA RETRABALHO: " if action == "flag_rework" else "REABERTURA PÓS-CONCLUÍDO: ") + note
        elif action == "finish_rework":
            row["status"] = c["target_status"]
        elif action == "amend":
            row["owner"], row["due_raw"] = c["new_owner"], c["new_due"].isoformat()
            change = f"LOTE: Data {row['due_raw']} / Gestor {row['owner']}. Motivo: {note}"
            impact = c["schedule_impact"], c["cost_impact"]
        else:
            archive.setdefault(key, []).append(items.pop(key))
        if change is not None:
            audit.append((c["submitted_at"].strftime("%d/%m/%Y %H:%M"), row["product"], c["actor"], row["owner"], change, *impact, row["ctr"]))
    states = {}
    for key in known:
        where, row = ("active", items[key]) if key in items else ("archive", archive[key][-1])
        states[key] = (where, row["status"], row["owner"], row["due_raw"], times.get(key, 0), times.get(key))
    return states, audit


def tables(spark, folder):
    return [read_table(spark, folder, t) for t in ("user_actions", "order_items", "finished_items")]


def states_of(df):
    rows = df.collect()
    assert len({r.item_id for r in rows}) == len(rows)
    return {r.item_id: (r.location, r.status, r.owner, r.due_raw, r.n_applied, r.last_round) for r in rows}


def replayed(spark, commands, order_items, finished_items):
    known = ordered_replay.known_items(order_items, finished_items)
    applied = ordered_replay.applied_commands(commands, known, C.gates_df(spark))
    return states_of(ordered_replay.final_states(ordered_replay.item_results(applied, known)))


@pytest.mark.parametrize("piece", [1000, 7])
def test_equals_a_loop_over_the_commands(spark, odd_dir, monkeypatch, piece):
    monkeypatch.setattr(ordered_replay, "PIECE", piece)
    want, _ = plain_replay(*[[r.asDict() for r in t.collect()] for t in tables(spark, odd_dir)])
    assert replayed(spark, *tables(spark, odd_dir)) == want


def test_equals_a_loop_on_more_rows(spark, sf_mid):
    want, _ = plain_replay(*[[r.asDict() for r in t.collect()] for t in tables(spark, sf_mid)])
    assert states_of(ordered_replay.command_replay_final_states_job(spark, sf_mid)) == want


def life_of_an_item():
    """Made-up commands that take an item through all gates, the archive and back, many times."""
    every = {f"q{i}": True for i in range(1, 15)} | dict.fromkeys(C.REWORK_CHECKS, True)
    turn = [("advance", g) for g in C.GATES[2:]] + [("amend", None), ("archive", None), ("flag_rework", None), ("reopen", None), ("amend", None), ("finish_rework", None)]
    start = dt.datetime(2024, 1, 1)
    out = []
    for i, (action, gate) in enumerate(turn * 40):
        row = {"command_id": i, "submitted_at": start + dt.timedelta(minutes=i // 2), "action": action, "item_id": " C-1", "actor": "x", "role": C.ROLE_MANAGEMENT}
        out.append(row | {"gate_id": gate, "answers": every, "note": "n", "target_status": C.STATUS_G3, "new_owner": f"o{i}", "new_due": dt.date(2024, 1, 1) + dt.timedelta(days=i)})
    return [r | {"schedule_impact": C.NO, "cost_impact": C.YES} for r in out]


@pytest.mark.parametrize("archived_before", [False, True])
def test_an_item_with_most_commands(spark, monkeypatch, archived_before):
    monkeypatch.setattr(ordered_replay, "PIECE", 8)
    row = {"row_seq": 1, "item_id": "C-1", "ctr": "C", "site": "s", "item_label": "1", "product": "p", "owner": "a", "status": C.STATUS_G3, "due_raw": "S/D", "quantity": 1.0, "unit": "un"}
    old = [row | {"row_seq": 4 - i, "owner": f"old{i}", "product": f"q{i}", "finished_at": None, "performance": None} for i in range(3)] if archived_before else []
    commands = life_of_an_item()
    got = replayed(spark, spark.createDataFrame(commands, USER_ACTIONS), spark.createDataFrame([row], ORDER_ITEMS), spark.createDataFrame(old, FINISHED_ITEMS))
    want, _ = plain_replay(commands, [row], old)
    assert got == want
    assert want["C-1"][4] > 200


def test_empty_tables(spark):
    none = [spark.createDataFrame([], s) for s in (USER_ACTIONS, ORDER_ITEMS, FINISHED_ITEMS)]
    assert replayed(spark, *none) == {}
