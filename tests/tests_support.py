"""Comparison with SQL, and plain-Python versions of the parsing rules."""

import datetime as dt
import math
import os
import re

TABLE_NAMES = (
    "order_items",
    "finished_items",
    "change_log",
    "gate_checks",
    "rework_entries",
    "export_rows",
    "user_actions",
    "mirror_items",
    "mirror_audit",
    "item_intake",
)


def _valid(y, m, d):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def due_date_by_hand(s):
    if s is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[ T]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?)?", s, re.ASCII)
    if m:
        return _valid(int(m[1]), int(m[2]), int(m[3]))
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", s, re.ASCII)
    if m:
        a, b, y = int(m[1]), int(m[2]), int(m[3])
        return _valid(y, a, b) or _valid(y, b, a)
    return None


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str):
    got = rows_of(df)
    want = sql_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        sg, sw = set(got), set(want)
        raise AssertionError(f"only spark {list(sg - sw)[:3]}; only sql {list(sw - sg)[:3]}")
