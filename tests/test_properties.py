"""Property checks: parsing against a plain-Python version, and state changes
that must conserve or leave rows alone."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gateflow import config as C
from gateflow.functions.dates import parse_due_date, parse_sheet_time
from gateflow.plans import commands as K
from gateflow.sources.tables import read_table
from tests_support import due_date_by_hand


def sheet_time_by_hand(s):
    if s is None:
        return None
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})", s, re.ASCII)
    if not m:
        return None
    d, mo, y, h, mi = (int(x) for x in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi)
    except ValueError:
        return None


def _n(lo, hi):
    return st.integers(lo, hi).map(str)


def _pad(lo, hi):
    return st.integers(lo, hi).flatmap(lambda v: st.sampled_from([str(v), f"{v:02d}"]))


_year = st.integers(1999, 2030).map(str)
_dates = st.one_of(
    st.builds(lambda y, m, d, t: f"{y}-{m}-{d}{t}", _year, _pad(0, 13).filter(lambda s: len(s) == 2),
              _pad(0, 32).filter(lambda s: len(s) == 2),
              st.sampled_from(["", " 00:00:00", "T10:30", " 9:5", " x"])),
    st.builds(lambda a, b, y: f"{a}/{b}/{y}", _pad(0, 32), _pad(0, 32), _year),
    st.sampled_from(["", "a definir", "S/D", "2024-02-30", "31/13/2024", " 2024-01-05", None]),
    st.text(alphabet="0123456789/- :T", max_size=12),
)
_times = st.one_of(
    st.builds(lambda d, m, y, h, mi: f"{d}/{m}/{y} {h}:{mi}", _pad(0, 32), _pad(0, 13), _year, _pad(0, 25),
              _pad(0, 61)),
    st.sampled_from(["ontem", "", "31/02/2024 10:00", "2024-01-05 10:00", "05/01/2024", None]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(_dates, min_size=1, max_size=60))
def test_due_date_parse_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(parse_due_date("s").alias("d")).collect()]
    assert got == [due_date_by_hand(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(_times, min_size=1, max_size=60))
def test_sheet_time_parse_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.t for r in df.select(parse_sheet_time("s").alias("t")).collect()]
    assert got == [sheet_time_by_hand(v) for v in values]


def test_archiving_conserves_rows(spark, odd_dir):
    items = read_table(spark, odd_dir, "order_items")
    archive = read_table(spark, odd_dir, "finished_items")
    cmds = read_table(spark, odd_dir, "user_actions").filter(F.col("action") == "archive")
    decided = K.decide_commands(cmds, items, archive, C.gates_df(spark))
    n = decided.filter("verdict = 'accepted'").count()
    assert n > 0
    new_items, new_archive = K.apply_state(decided, items, archive)
    assert new_items.count() == K.sheet_state(items).count() - n
    assert new_archive.count() == archive.count() + n


def test_rejected_commands_change_nothing(spark, odd_dir):
    items = read_table(spark, odd_dir, "order_items")
    archive = read_table(spark, odd_dir, "finished_items")
    cmds = read_table(spark, odd_dir, "user_actions")
    verdicts = K.validate_commands(cmds, items, archive, C.gates_df(spark))
    rejected = verdicts.filter(~F.col("verdict").isin("accepted", "deferred")).select("command_id")
    only_rejected = cmds.join(rejected, "command_id", "left_semi")
    decided = K.decide_commands(only_rejected, items, archive, C.gates_df(spark))
    assert decided.filter("verdict in ('accepted', 'deferred')").count() == 0
    new_items, new_archive = K.apply_state(decided, items, archive)
    before = K.sheet_state(items)
    assert new_items.exceptAll(before).count() == 0 and before.exceptAll(new_items).count() == 0
    assert new_archive.exceptAll(archive).count() == 0 and archive.exceptAll(new_archive).count() == 0
