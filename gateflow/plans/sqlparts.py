"""SQL fragments used by the reference queries kept beside each job.

Each job module holds, as a top-level constant, a plain SQL statement that
states what the job returns; tests run it in DuckDB over the same tables and
compare.  The fragments here spell the shared parsing rules once, in
DuckDB's dialect (RE2 regular expressions).
"""

from __future__ import annotations

from gateflow import config as C

# Unicode White_Space for RE2: ASCII \s, separators \pZ, VT and NEL.
_WS = r"[\s\pZ\x{0B}\x{85}]"


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def item_number(col: str) -> str:
    return f"coalesce(try_cast(nullif(regexp_extract({col}, '([0-9]+)', 1), '') as bigint), 9999)"


def due_date(col: str) -> str:
    iso = r"^(\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?)?$"
    sl = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    a = f"lpad(regexp_extract({col}, '{sl}', 1), 2, '0')"
    b = f"lpad(regexp_extract({col}, '{sl}', 2), 2, '0')"
    y = f"regexp_extract({col}, '{sl}', 3)"
    return (
        f"coalesce("
        f"case when regexp_matches({col}, '{iso}') then try_cast(regexp_extract({col}, '{iso}', 1) as date) end, "
        f"case when regexp_matches({col}, '{sl}') then try_cast({y} || '-' || {a} || '-' || {b} as date) end, "
        f"case when regexp_matches({col}, '{sl}') then try_cast({y} || '-' || {b} || '-' || {a} as date) end)"
    )


def sheet_time(col: str) -> str:
    p = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$"

    def g(i: int) -> str:
        return f"lpad(regexp_extract({col}, '{p}', {i}), 2, '0')"

    return (
        f"case when regexp_matches({col}, '{p}') then try_cast("
        f"regexp_extract({col}, '{p}', 3) || '-' || {g(2)} || '-' || {g(1)} || ' ' || {g(4)} || ':' || {g(5)}"
        f" as timestamp) end"
    )


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def in_list(values) -> str:
    return "(" + ", ".join(quote(v) for v in values) + ")"


# Active items: one row per stripped non-null id, the first by row_seq.
ACTIVE_ITEMS = f"""
SELECT row_seq, item_id, ctr, site, item_label, product, owner, status, due_raw, quantity, unit, sort_num
FROM (
  SELECT o.* REPLACE ({strip('o.item_id')} AS item_id),
         {item_number('o.item_label')} AS sort_num,
         row_number() OVER (PARTITION BY {strip('o.item_id')} ORDER BY o.row_seq) AS rn
  FROM order_items o
  WHERE o.item_id IS NOT NULL
) WHERE rn = 1
"""

GATE_VALUES = ", ".join(
    f"({quote(g)}, {quote(w)}, {quote(n)}, {quote(s)})" for g, w, n, s, _, _ in C.GATE_TABLE
)
# gate_id, waiting_status, next_status, sheet
GATES = f"SELECT * FROM (VALUES {GATE_VALUES}) AS g(gate_id, waiting_status, next_status, sheet)"

SHEET_VALUES = ", ".join(
    f"({quote(s)}, {quote(s[len(C.SHEET_PREFIX):])}, {quote(g)})" for s, g in C.SHEET_GATE.items()
)
SHEETS = f"SELECT * FROM (VALUES {SHEET_VALUES}) AS s(sheet, gate_label, gate_id)"
