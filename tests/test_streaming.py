"""Streaming jobs: results after a stop and restart equal the batch results.

Each test splits one table of the odd-rows folder into several parquet
files, lets the stream process the first ones, stops, adds the rest and
restarts from the same checkpoint.
"""

import os
import tempfile
from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from test_ordered_replay import plain_replay, states_of
from test_ordered_replay import tables as replay_tables
from gateflow.plans.ordered_replay import final_states
from gateflow.schemas import TABLES
from gateflow.sources.tables import read_table
from gateflow.streaming import command_processing, monitor_refresh, signoff_counts
from gateflow.streaming.common import run_available


def _split(src: str, parts: int, order: str | None = None) -> list:
    t = pq.read_table(src)
    if order:
        t = t.sort_by(order)
    n = t.num_rows
    step = -(-n // parts)
    return [t.slice(i * step, step) for i in range(parts)]


def _write(dir_: str, idx: int, table) -> None:
    pq.write_table(table, os.path.join(dir_, f"part-{idx:03d}.parquet"))


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_signoff_counts_restart_and_late_rows(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="stream-src-")
    run = tempfile.mkdtemp(prefix="stream-run-")
    pieces = _split(f"{odd_dir}/gate_checks.parquet", 3)
    # Newest rows first, so the older ones arrive late.
    _write(src, 0, pieces[2])
    run_available(signoff_counts.start_signoff_counts(spark, src, run, max_files_per_trigger=1))
    _write(src, 1, pieces[0])
    _write(src, 2, pieces[1])
    run_available(signoff_counts.start_signoff_counts(spark, src, run, max_files_per_trigger=1))
    got = signoff_counts.signoff_counts_result(spark, run)
    want = signoff_counts.hourly_counts(read_table(spark, odd_dir, "gate_checks"))
    _same(got, want)


@pytest.mark.parametrize("newest_first", [False, True])
def test_commands_in_any_order_of_arrival(spark, odd_dir, newest_first):
    src, run = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-run-")
    names = ("order_items", "finished_items", "mirror_items", "change_log", "gate_checks", "rework_entries")
    given = {name: read_table(spark, odd_dir, name) for name in names}
    sheets = given["order_items"], given["finished_items"]
    pieces = _split(f"{odd_dir}/user_actions.parquet", 3, "submitted_at")[:: -1 if newest_first else 1]
    for i, piece in enumerate([*pieces, pieces[0]]):  # the last file comes twice
        _write(src, i, piece)
        run_available(command_processing.start_command_processing(spark, src, *sheets, run, max_files_per_trigger=1))
    states, audit = plain_replay(*[[r.asDict() for r in t.collect()] for t in replay_tables(spark, odd_dir)])
    assert states_of(final_states(command_processing.current_results(spark, run, *sheets))) == states

    logs = {name: given[name] for name in names[3:]}
    tables, added = command_processing.current_tables(spark, run, *sheets, given["mirror_items"], logs)
    columns = "logged_at", "product", "actor", "owner", "change", "schedule_impact", "cost_impact", "ctr"
    assert Counter(tuple(r) for r in added["change_log"].select(*columns).collect()) == Counter(audit)
    where = {k: v[0] for k, v in states.items()}
    active = {r.item_id for r in tables["order_items"].filter("item_id is not null").collect()}
    assert active == {k for k, place in where.items() if place == "active"}
    mirrored = {r.id_item: r.status_atual for r in tables["mirror_items"].collect()}
    for key, (place, status, _, _, n, _) in states.items():
        if n and (place == "active" or key in mirrored):
            assert mirrored[key] == (status if place == "active" else "ARQUIVADO")


def test_monitor_refresh_matches_sql(spark, odd_dir):
    from tests_support import assert_same, duck

    got = monitor_refresh.stream_monitor_refresh_job(spark, odd_dir)
    assert_same(got, duck(odd_dir), monitor_refresh.STREAM_MONITOR_REFRESH_SQL)


@pytest.mark.parametrize(
    "job, table",
    [
        (signoff_counts.stream_signoff_counts_job, "gate_checks"),
        (monitor_refresh.stream_monitor_refresh_job, "export_rows"),
        (command_processing.stream_command_processing_job, "user_actions"),
    ],
)
def test_tables_kept_as_folders_of_files(spark, odd_dir, scratch, job, table):
    for name in TABLES:
        if name != table:
            os.symlink(f"{odd_dir}/{name}.parquet", f"{scratch}/{name}.parquet")
    os.mkdir(f"{scratch}/{table}.parquet")
    for i, piece in enumerate(_split(f"{odd_dir}/{table}.parquet", 2)):
        _write(f"{scratch}/{table}.parquet", i, piece)
    want = job(spark, odd_dir)
    assert not want.isEmpty()
    _same(job(spark, scratch), want)
