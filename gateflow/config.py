"""Workflow configuration: statuses, gates, roles and keywords.

Data literals stay in Portuguese, exactly as the sheets hold them.  The
tables are tiny and fixed in size (four gates, eight roles), so they are
safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Item statuses, in workflow order.  The rework status starts with U+26A0 U+FE0F.
STATUS_G1 = "Aguardando Materiais (G1)"
STATUS_G2 = "Aguardando Aceite Técnico (G2)"
STATUS_G3 = "Aguardando Produção (G3)"
STATUS_G4 = "Aguardando Entrega (G4)"
STATUS_DONE = "CONCLUÍDO ✅"
STATUS_REWORK = "⚠️ Em Retrabalho"
# Status used only in the relational mirror for archived items.
STATUS_ARCHIVED = "ARQUIVADO"

STATUSES = (STATUS_G1, STATUS_G2, STATUS_G3, STATUS_G4, STATUS_DONE, STATUS_REWORK)

# Gate identifiers.
GATE1 = "GATE 1 (MAT)"
GATE2 = "GATE 2 (TEC)"
GATE3 = "GATE 3"
GATE4 = "GATE 4"
GATE_REWORK = "RETRABALHO"
GATES = (GATE1, GATE2, GATE3, GATE4)

# Roles.
ROLE_MANAGEMENT = "Gerência Geral"
ROLE_PCP = "PCP"
ROLE_FINANCE = "Financeiro"
ROLE_PURCHASING = "Compras"
ROLE_ORDER_OWNER = "Dono do Pedido (DP)"
ROLE_PRODUCTION = "Produção"
ROLE_LOGISTICS = "Logística"
ROLE_VIEWER = "Consulta"

# Per gate: waiting status, next status, checklist sheet, signers besides
# management, and the number of checklist questions (q1..qN).  Gate 1 writes
# to Checklist_G2 and gate 2 to Checklist_G1: the sheet names are crossed in
# the stored data and reports keep them as stored.
GATE_TABLE = (
    (GATE1, STATUS_G1, STATUS_G2, "Checklist_G2", (ROLE_FINANCE, ROLE_PURCHASING), 9),
    (GATE2, STATUS_G2, STATUS_G3, "Checklist_G1", (ROLE_ORDER_OWNER, ROLE_PCP), 14),
    (GATE3, STATUS_G3, STATUS_G4, "Checklist_G3", (ROLE_PCP, ROLE_PRODUCTION), 10),
    (GATE4, STATUS_G4, STATUS_DONE, "Checklist_G4", (ROLE_ORDER_OWNER, ROLE_LOGISTICS), 9),
)

REWORK_SHEET = "Checklist_Retrabalho"
SHEET_PREFIX = "Checklist_"
# Sheet name -> true gate id, rework sheet included.
SHEET_GATE = {row[3]: row[0] for row in GATE_TABLE}
SHEET_GATE[REWORK_SHEET] = GATE_REWORK

# The three checks that close a rework.
REWORK_CHECKS = ("Dano_Identificado", "Material_Solicitado", "Prioridade_PCP")
# Statuses a finished rework may return to.
REWORK_TARGETS = (STATUS_G3, STATUS_G4)

# Words that mark a sign-off note as an impediment; matched as
# case-insensitive substrings, inside words too.
BLOCKER_KEYWORDS = ("BLOQUEADO", "PARADO", "ERRO", "FALTA", "PROBLEMA")

# Delivery performance labels.
PERF_ON_TIME = "NO PRAZO"
PERF_LATE = "ATRASADO"
PERF_NO_DATE = "S/D"

# Deadline classes.
CLASS_LATE = "ATRASO"
CLASS_URGENT = "URGENTE"
CLASS_ON_TIME = "NO PRAZO"
CLASS_NO_DATE = "SEM DATA"
URGENT_DAYS = 3

# Actions a command may carry.
ACTIONS = ("advance", "flag_rework", "finish_rework", "archive", "reopen", "amend")

# Audit impact flags.
YES = "Sim"
NO = "Não"

DEFAULT_AS_OF = "2024-01-20"


def gate_questions(n: int) -> list[str]:
    """Question keys of a gate checklist: q1..qN."""
    return [f"q{i}" for i in range(1, n + 1)]


GATES_SCHEMA = T.StructType(
    [
        T.StructField("gate_id", T.StringType(), False),
        T.StructField("waiting_status", T.StringType(), False),
        T.StructField("next_status", T.StringType(), False),
        T.StructField("sheet", T.StringType(), False),
        T.StructField("signers", T.ArrayType(T.StringType()), False),
        T.StructField("questions", T.ArrayType(T.StringType()), False),
    ]
)


def gates_df(spark: SparkSession) -> DataFrame:
    """The four gates as a four-row DataFrame (broadcast by size)."""
    rows = [
        (g, w, n, s, list(signers), gate_questions(q))
        for g, w, n, s, signers, q in GATE_TABLE
    ]
    return spark.createDataFrame(rows, GATES_SCHEMA)


def sheets_df(spark: SparkSession) -> DataFrame:
    """The five checklist sheets with label and true gate id."""
    rows = [
        (sheet, sheet[len(SHEET_PREFIX):], gate) for sheet, gate in SHEET_GATE.items()
    ]
    return spark.createDataFrame(rows, "sheet string, gate_label string, gate_id string")
