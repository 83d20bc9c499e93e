"""Declared schemas of the stored tables.

Tables are read with these schemas instead of inferring one per file, so a
column that is absent from an older file reads as null and every job sees
the same types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_ANSWERS = T.MapType(T.StringType(), T.BooleanType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ITEM_FIELDS = (
    ("row_seq", _L),
    ("item_id", _S),
    ("ctr", _S),
    ("site", _S),
    ("item_label", _S),
    ("product", _S),
    ("owner", _S),
    ("status", _S),
    ("due_raw", _S),
    ("quantity", _D),
    ("unit", _S),
)
ITEM_COLUMNS = [n for n, _ in ITEM_FIELDS]

ORDER_ITEMS = _struct(*ITEM_FIELDS)
FINISHED_ITEMS = _struct(*ITEM_FIELDS, ("finished_at", _S), ("performance", _S))
CHANGE_LOG = _struct(
    ("row_seq", _L),
    ("logged_at", _S),
    ("product", _S),
    ("actor", _S),
    ("owner", _S),
    ("change", _S),
    ("schedule_impact", _S),
    ("cost_impact", _S),
    ("ctr", _S),
)
GATE_CHECKS = _struct(
    ("row_seq", _L),
    ("sheet", _S),
    ("logged_at", _S),
    ("item_id", _S),
    ("validated_by", _S),
    ("note", _S),
    ("answers", _ANSWERS),
)
REWORK_ENTRIES = _struct(
    ("row_seq", _L),
    ("logged_at", _S),
    ("item_id", _S),
    ("product", _S),
    ("owner", _S),
    ("ctr", _S),
    ("reason", _S),
)
EXPORT_TEXT_FIELDS = (
    "cost_centre",
    "schedule_id",
    "site",
    "item",
    "product",
    "manager",
    "due_text",
    "qty_text",
    "unit_text",
)
# Headers of the production system's export files.
EXPORT_HEADERS = {
    "cost_centre": "Centro de custo",
    "schedule_id": "Id Programação",
    "site": "Obra",
    "item": "Item",
    "product": "Produto",
    "manager": "Gestor",
    "due_text": "Data Entrega",
    "qty_text": "Quantidade",
    "unit_text": "Unidade",
}
EXPORT_ROWS = _struct(("file_name", _S), ("line_no", _L), *[(n, _S) for n in EXPORT_TEXT_FIELDS])
USER_ACTIONS = _struct(
    ("command_id", _L),
    ("submitted_at", T.TimestampNTZType()),
    ("action", _S),
    ("item_id", _S),
    ("actor", _S),
    ("role", _S),
    ("gate_id", _S),
    ("answers", _ANSWERS),
    ("note", _S),
    ("target_status", _S),
    ("new_owner", _S),
    ("new_due", T.DateType()),
    ("schedule_impact", _S),
    ("cost_impact", _S),
)
MIRROR_ITEMS = _struct(
    ("id_item", _S),
    ("status_atual", _S),
    ("ctr", _S),
    ("obra", _S),
    ("item_projeto", _S),
    ("pedido", _S),
    ("dono", _S),
    ("data_entrega", T.DateType()),
    ("quantidade", _D),
    ("unidade", _S),
)
MIRROR_AUDIT_TEXT = (
    "data",
    "pedido",
    "usuario",
    "o_que_mudou",
    "impacto_no_prazo",
    "impacto_financeiro",
    "ctr",
    "dono",
)
MIRROR_AUDIT = _struct(("mirror_id", _L), *[(n, _S) for n in MIRROR_AUDIT_TEXT])

ITEM_INTAKE = _struct(("intake_id", _L), ("item_id", _S), ("entered_on", T.DateType()), ("n_parts", _L), ("drawing_version", _L))

TABLES: dict[str, T.StructType] = {
    "order_items": ORDER_ITEMS,
    "finished_items": FINISHED_ITEMS,
    "change_log": CHANGE_LOG,
    "gate_checks": GATE_CHECKS,
    "rework_entries": REWORK_ENTRIES,
    "export_rows": EXPORT_ROWS,
    "user_actions": USER_ACTIONS,
    "mirror_items": MIRROR_ITEMS,
    "mirror_audit": MIRROR_AUDIT,
    "item_intake": ITEM_INTAKE,
}
