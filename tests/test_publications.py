"""Published versions: whole or not seen at all, and equal to commands applied one at a time."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from test_ordered_replay import plain_replay, states_of, tables

from gateflow import config as C
from gateflow.plans import ordered_replay
from gateflow.plans import publications as P
from gateflow.schemas import TABLES
from gateflow.sources import published
from gateflow.sources.published import latest_version, publish, publish_given, read_published
from gateflow.sources.tables import read_table

AUDIT = ("logged_at", "product", "actor", "owner", "change", "schedule_impact", "cost_impact", "ctr")


@pytest.fixture(scope="module")
def plain(spark, odd_dir):
    return plain_replay(*[[r.asDict() for r in t.collect()] for t in tables(spark, odd_dir)])


def test_months_give_the_result_of_a_loop(spark, odd_dir, scratch, plain):
    states, audit = plain
    given = {name: read_table(spark, odd_dir, name) for name in (*P.STATE, *P.LOGS)}
    publish_given(spark, scratch, odd_dir, list(given))
    P.publish_by_month(spark, scratch, read_table(spark, odd_dir, "user_actions"))
    now = {name: read_published(spark, scratch, name) for name in given}
    for name in P.LOGS:  # given rows stay as they are
        assert given[name].select("row_seq", "logged_at").exceptAll(now[name].select("row_seq", "logged_at")).isEmpty()
        assert now[name].count() == now[name].select("row_seq").distinct().count()
    top = given["change_log"].selectExpr("max(row_seq)").first()[0]
    added = now["change_log"].filter(f"row_seq > {top}").collect()
    assert Counter(tuple(r[c] for c in AUDIT) for r in added) == Counter(audit)
    known = ordered_replay.known_items(now["order_items"], now["finished_items"])
    none = ordered_replay.applied_commands(read_table(spark, odd_dir, "user_actions").limit(0), known, C.gates_df(spark))
    left = states_of(ordered_replay.final_states(ordered_replay.item_results(none, known)))
    assert {k: v[:4] for k, v in left.items()} == {k: v[:4] for k, v in states.items()}


def test_a_run_that_stops_halfway_is_not_seen(spark, odd_dir, scratch, monkeypatch):
    publish_given(spark, scratch, odd_dir, [*P.STATE, *P.LOGS])
    before = latest_version(spark, scratch)
    commands = read_table(spark, odd_dir, "user_actions")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(published, "_commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            P.publish_commands(spark, scratch, commands)
    assert latest_version(spark, scratch) == before
    assert read_published(spark, scratch, "order_items").exceptAll(read_table(spark, odd_dir, "order_items")).isEmpty()
    assert P.publish_commands(spark, scratch, commands) == before[0] + 1


def test_a_batch_writes_only_the_buckets_of_its_items(spark, odd_dir, scratch):
    publish_given(spark, scratch, odd_dir, [*P.STATE, *P.LOGS])
    commands = read_table(spark, odd_dir, "user_actions")
    P.publish_commands(spark, scratch, commands.limit(0), n_buckets=8)
    _, before = latest_version(spark, scratch)
    rows = {name: read_published(spark, scratch, name).collect() for name in P.STATE}
    assert Counter(rows["order_items"]) == Counter(read_table(spark, odd_dir, "order_items").select("*").collect())
    assert {published.n_buckets_of(before[name]) for name in P.STATE} == {8}

    done = next(r for r in rows["order_items"] if r.status == C.STATUS_DONE and r.item_id)
    one = commands.filter("action = 'archive'").limit(1)
    one = one.withColumns({"item_id": F.lit(f" {done.item_id} "), "role": F.lit(C.ROLE_MANAGEMENT)})
    P.publish_commands(spark, scratch, one)
    _, after = latest_version(spark, scratch)
    bucket = one.select(published.bucket_of("item_id", 8)).first()[0]
    for name in P.STATE:
        assert {f.rsplit("=", 1)[1] for f in set(before[name]) ^ set(after[name])} == {str(bucket)}
    archive = read_published(spark, scratch, "finished_items").collect()
    new = [r for r in archive if r.row_seq > max(r.row_seq for r in rows["finished_items"])]
    assert [r.item_id for r in new] == [done.item_id.strip()]


def test_a_batch_works_on_the_rows_of_its_items_only(spark, odd_dir, scratch, monkeypatch):
    items = spark.createDataFrame([(i, f" A-{i // 2} ", *[None] * 9) for i in range(1, 40)], TABLES["order_items"])
    publish_given(spark, scratch, f"{scratch}/nowhere", [*P.STATE, *P.LOGS])
    publish(spark, scratch, {"order_items": items})
    command = read_table(spark, odd_dir, "user_actions").filter("action = 'flag_rework'").limit(1).withColumns({"item_id": F.lit("A-3"), "role": F.lit(C.ROLE_MANAGEMENT)})
    sizes, whole = [], P.known_items

    def known_items(order_items, finished_items):
        sizes.append(order_items.count())
        return whole(order_items, finished_items)

    monkeypatch.setattr(P, "known_items", known_items)
    for _ in range(2):  # from a table without buckets, then from one with them
        P.publish_commands(spark, scratch, command, n_buckets=1)
        # Of the named item one row is left; all others keep theirs.
        assert sorted(r.row_seq for r in read_published(spark, scratch, "order_items").collect()) == [i for i in range(1, 40) if i != 7]
    assert sizes == [2, 1]


def test_emptied_tables_and_rows_without_an_id_in_buckets(spark, scratch):
    items = spark.createDataFrame([(1, None, *[None] * 9), (2, "A-1", *[None] * 9), (3, " A-1 ", *[None] * 9)], TABLES["order_items"])
    publish(spark, scratch, changed={"order_items": items}, n_buckets=4, buckets=range(4))
    one = items.select(published.bucket_of("item_id", 4).alias("b"), "row_seq").filter("row_seq = 2").first().b
    assert {r.row_seq for r in published.read_buckets(spark, scratch, "order_items", 4, [one]).collect()} >= {2, 3}
    publish(spark, scratch, changed={"order_items": items.limit(0)}, n_buckets=4, buckets=range(4))
    assert read_published(spark, scratch, "order_items").isEmpty()
    publish(spark, scratch, {"order_items": items})
    assert read_published(spark, scratch, "order_items").count() == 3


def test_import_repair_and_status_share_the_writer(spark, odd_dir, scratch):
    publish_given(spark, scratch, odd_dir, [*P.STATE, "mirror_items"])
    P.publish_repair(spark, scratch)
    items = read_published(spark, scratch, "order_items")
    assert items.filter("item_id is not null").count() == items.select("item_id").filter("item_id is not null").distinct().count()
    ids = items.select("item_id").filter("item_id is not null").orderBy("row_seq").limit(3)
    P.publish_status(spark, scratch, ids, C.STATUS_DONE)
    assert read_published(spark, scratch, "order_items").join(ids, "item_id").select("status").distinct().collect() == [(C.STATUS_DONE,)]
    before = read_published(spark, scratch, "order_items").count()
    exports = read_table(spark, odd_dir, "export_rows")
    P.publish_import(spark, scratch, exports)
    after = read_published(spark, scratch, "order_items").count()
    P.publish_import(spark, scratch, exports)
    assert before < after == read_published(spark, scratch, "order_items").count()
    assert latest_version(spark, scratch)[0] == 5


def test_missing_tables_and_second_writers(spark, scratch):
    assert latest_version(spark, scratch) == (0, {})
    publish_given(spark, scratch, f"{scratch}/nowhere", ["finished_items"])
    assert read_published(spark, scratch, "finished_items").count() == 0
    version, folders = latest_version(spark, scratch)
    publish(spark, scratch)
    with pytest.raises(Exception, match="ALREADY_EXISTS|already exists"):
        published._commit(spark, scratch, version + 1, folders)
