import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from gateflow.functions.dates import parse_due_date, parse_sheet_time
from gateflow.functions.text import has_keyword, item_number, strip_text
from gateflow.functions.workflow import delivery_performance
from gateflow.operators.positions import append_after, number_within, with_positions
from gateflow.operators.relational import filter_facets, upsert_by_key
from gateflow.plans.archive import on_time_rate
from gateflow.schemas import FINISHED_ITEMS


def test_number_within_matches_row_number_with_a_hot_key(spark):
    rnd = random.Random(3)
    rows = [("hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 40)}", rnd.randint(0, 50), i) for i in range(3000)]
    rows += [(None, 1, 9001), (None, 1, 9002)]
    df = spark.createDataFrame(rows, "k string, t int, id long").repartition(5)
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("id", F.row_number().over(w).cast("long").alias("seq"))
    # Default threshold (the hot key takes the spread path), every key hot, and no key hot.
    for hot_rows in (None, 0, 10**9):
        got = number_within(df, "k", ["t", "id"], hot_rows=hot_rows).select("id", "seq")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_positions_are_dense_and_ordered(spark):
    df = spark.createDataFrame([(i * 7 % 101, f"r{i}") for i in range(101)], "k long, v string").repartition(6)
    got = [(r.k, r.row_seq) for r in with_positions(df, ["k"]).orderBy("row_seq").collect()]
    assert [p for _, p in got] == list(range(1, 102))
    assert [k for k, _ in got] == sorted(k for k, _ in got)
    old = spark.createDataFrame([(40,)], "row_seq long")
    new = append_after(old, df, ["k"]).agg(F.min("row_seq"), F.max("row_seq")).collect()[0]
    assert tuple(new) == (41, 141)


def test_empty_facet_list_means_no_filter(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "ctr string")
    assert filter_facets(df, ctr=[]).count() == 3
    assert filter_facets(df, ctr=None).count() == 3
    assert filter_facets(df, ctr=["a"]).count() == 1
    assert filter_facets(df, ctr="a").count() == 1


def test_upsert_overwrites_with_nulls_and_never_deletes(spark):
    target = spark.createDataFrame([("1", "x", "keep"), ("2", "y", "keep")], "id string, a string, b string")
    source = spark.createDataFrame([("2", None), ("3", "z")], "id string, a string")
    got = {r.id: (r.a, r.b) for r in upsert_by_key(target, source, "id").collect()}
    assert got == {"1": ("x", "keep"), "2": (None, "keep"), "3": ("z", None)}


def test_text_and_date_expressions(spark):
    # Made-up ids and texts with tabs, no-break spaces and mixed date styles.
    df = spark.createDataFrame(
        [(" \tA-1 ", "Item 12.3", "2024-03-05", "5/1/2024 9:07", "Faltam 2"),
         ("B", None, "05/03/2024", "31/02/2024 10:00", "puxador de ferro"),
         ("C", "avulso", "25/03/2024", "ontem", "separado"),
         ("D", "99999999999999999999", "2024-01-25 00:00:00", "2024-01-05 10:00", "ok"),
         ("E", "x7", "2024-02-30", "", None),
         ("F", "0", "a definir", "12/01/2024 23:59", "BLOQUEADO")],
        "id string, label string, due string, ts string, note string",
    )
    got = df.select(
        strip_text("id").alias("id"), item_number("label").alias("n"), parse_due_date("due").alias("d"),
        parse_sheet_time("ts").alias("t"), has_keyword("note").alias("k"),
    ).collect()
    assert [r.id for r in got] == ["A-1", "B", "C", "D", "E", "F"]
    assert [r.n for r in got] == [12, 9999, 9999, 9999, 7, 0]
    d = dt.date
    assert [r.d for r in got] == [d(2024, 3, 5), d(2024, 5, 3), d(2024, 3, 25), d(2024, 1, 25), None, None]
    assert [r.t for r in got] == [dt.datetime(2024, 1, 5, 9, 7), None, None, None, None,
                                  dt.datetime(2024, 1, 12, 23, 59)]
    assert [r.k for r in got] == [True, True, True, False, False, True]


def test_delivery_performance_and_rate(spark):
    df = spark.createDataFrame(
        [(d, dt.date(2024, 1, 20)) for d in (dt.date(2024, 1, 20), dt.date(2024, 1, 19), None)],
        "due date, fin date",
    )
    assert [r.p for r in df.select(delivery_performance("due", "fin").alias("p")).collect()] == [
        "NO PRAZO", "ATRASADO", "S/D"
    ]
    base = (1, "I", "A", "S", "L", "P", "O", "CONCLUÍDO ✅", "2024-01-01", 1.0, "un", "20/01/2024 10:00")
    arch = spark.createDataFrame(
        [base + (p,) for p in ("NO PRAZO", "NO PRAZO", "ATRASADO", "S/D")], FINISHED_ITEMS
    )
    r = on_time_rate(arch).collect()[0]
    assert (r.total, r.on_time, r.late, r.rate) == (4, 2, 1, 50.0)
    empty = on_time_rate(spark.createDataFrame([], FINISHED_ITEMS)).collect()[0]
    assert (empty.total, empty.rate) == (0, 0.0)


def test_answers_round_trip_between_map_and_columns(spark):
    from gateflow.functions.workflow import answers_from_columns, answers_to_columns

    qs = ["q1", "q2", "q3"]
    df = spark.createDataFrame([({"q1": True, "q2": False},), ({},), (None,)], "answers map<string,boolean>")
    wide = df.select(*answers_to_columns("answers", qs))
    assert [tuple(r) for r in wide.collect()] == [(True, False, None), (None, None, None), (None, None, None)]
    back = [r.m for r in wide.select(answers_from_columns(qs).alias("m")).collect()]
    assert back == [{"q1": True, "q2": False}, {}, {}]


def test_command_line_runs_a_job(spark, sf_small, tmp_path):
    from gateflow.__main__ import available_jobs, main

    jobs = available_jobs()
    assert {"contract_monitor", "validate_commands", "stream_monitor_refresh"} <= set(jobs)
    out = str(tmp_path / "monitor")
    assert main(["contract_monitor", "--tables", sf_small, "--out", out, "--param", "as_of=2024-02-01"]) == 0
    got = spark.read.parquet(out)
    assert got.count() > 0 and "deadline_class" in got.columns
