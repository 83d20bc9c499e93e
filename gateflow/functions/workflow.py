"""Workflow expressions: deadlines, traffic lights, delivery performance,
checklist completeness and audit texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gateflow import config as C


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_left(due: Column | str, as_of: str | Column) -> Column:
    """Signed calendar days from ``as_of`` to the due date, as a long."""
    as_of_c = F.lit(as_of).cast("date") if isinstance(as_of, str) else as_of
    return F.datediff(_col(due), as_of_c).cast("long")


def deadline_class(days: Column | str) -> Column:
    """null SEM DATA, below 0 ATRASO, 0..3 URGENTE, above 3 NO PRAZO."""
    d = _col(days)
    return (
        F.when(d.isNull(), C.CLASS_NO_DATE)
        .when(d < 0, C.CLASS_LATE)
        .when(d <= C.URGENT_DAYS, C.CLASS_URGENT)
        .otherwise(C.CLASS_ON_TIME)
    )


def deadline_label(days: Column | str) -> Column:
    """Class with the day count for late and urgent items: 'ATRASO (2d)'."""
    d = _col(days)
    return (
        F.when(d.isNull(), C.CLASS_NO_DATE)
        .when(d < 0, F.format_string(C.CLASS_LATE + " (%dd)", F.abs(d)))
        .when(d <= C.URGENT_DAYS, F.format_string(C.CLASS_URGENT + " (%dd)", d))
        .otherwise(C.CLASS_ON_TIME)
    )


def traffic_light(days: Column | str) -> Column:
    """Green above three days, grey without a date, else red."""
    d = _col(days)
    return F.when(d > C.URGENT_DAYS, "#28a745").when(d.isNull(), "grey").otherwise("#FF0000")


def delivery_performance(due: Column | str, finish_day: Column | str) -> Column:
    """NO PRAZO when finished on or before the due date, ATRASADO after, S/D without a date."""
    due_c, day_c = _col(due), F.to_date(_col(finish_day))
    return (
        F.when(due_c.isNull() | day_c.isNull(), C.PERF_NO_DATE)
        .when(day_c <= due_c, C.PERF_ON_TIME)
        .otherwise(C.PERF_LATE)
    )


def all_ticked(answers: Column | str, questions: Column | Sequence[str]) -> Column:
    """True only if every question is present in the answers map and true."""
    qs = questions if isinstance(questions, Column) else F.array(*[F.lit(q) for q in questions])
    ans = _col(answers)
    return F.coalesce(
        F.forall(qs, lambda q: F.coalesce(F.try_element_at(ans, q), F.lit(False))),
        F.lit(False),
    )


def signoff_change(gate_id: Column | str, next_status: Column | str, note: Column | str) -> Column:
    """Audit text of a gate sign-off."""
    return F.format_string(
        "AVANÇO: %s para %s. Obs: %s", _col(gate_id), _col(next_status), F.coalesce(_col(note), F.lit(""))
    )


def rework_change(note: Column | str) -> Column:
    """Audit text of an item sent to rework."""
    return F.concat(F.lit("ENTRADA RETRABALHO: "), F.coalesce(_col(note), F.lit("")))


def reopen_change(note: Column | str) -> Column:
    """Audit text of an archived item brought back."""
    return F.concat(F.lit("REABERTURA PÓS-CONCLUÍDO: "), F.coalesce(_col(note), F.lit("")))


def amend_change(new_due: Column | str, new_owner: Column | str, note: Column | str) -> Column:
    """Audit text of a batch amendment of owner and due date."""
    return F.format_string(
        "LOTE: Data %s / Gestor %s. Motivo: %s",
        F.date_format(_col(new_due), "yyyy-MM-dd"),
        _col(new_owner),
        F.coalesce(_col(note), F.lit("")),
    )


def answers_to_columns(answers: Column | str, questions: Sequence[str]) -> list[Column]:
    """One boolean column per question, as sheets lay checklists out; null when unanswered."""
    ans = _col(answers)
    return [F.try_element_at(ans, F.lit(q)).alias(q) for q in questions]


def answers_from_columns(questions: Sequence[str]) -> Column:
    """The question -> answer map from one column per question; unanswered questions are left out."""
    m = F.map_from_arrays(F.array(*[F.lit(q) for q in questions]), F.array(*[F.col(q) for q in questions]))
    return F.map_filter(m, lambda k, v: v.isNotNull())
