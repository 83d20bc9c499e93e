"""Command processing: validate submitted actions and apply them in bulk.

A command is one form submission for one item: advance through a gate,
flag or finish rework, archive, reopen, or amend owner and due date.  A
batch is validated against the current state as a whole; per item the first
passing command (by submission time, then id) is accepted and later passing
ones are deferred to a following batch.  Accepted commands are then applied
together, producing the new item and archive snapshots, the log rows to
append and the mirror changes.

Everything is joins on the item id against the active and archived state
plus broadcast joins to the four-row gate table; nothing is collected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow import config as C
from gateflow.functions.dates import parse_due_date, sheet_time_text, to_minute
from gateflow.functions.text import is_blank, strip_text
from gateflow.functions.workflow import (
    all_ticked,
    amend_change,
    delivery_performance,
    reopen_change,
    rework_change,
    signoff_change,
)
from gateflow.operators.positions import append_after
from gateflow.plans.items import active_items
from gateflow.plans.mirror import checklist_mirror_rows, mirror_projection, set_archived_flag
from gateflow.operators.relational import upsert_by_key
from gateflow.schemas import ITEM_COLUMNS
from gateflow.sources.tables import read_table

ITEM_STATE_COLUMNS = [c for c in ITEM_COLUMNS if c not in ("row_seq", "item_id")]


def _cur(c: str) -> str:
    return "cur_" + c


def command_context(
    commands: DataFrame, order_items: DataFrame, finished_items: DataFrame, gates: DataFrame
) -> DataFrame:
    """Commands joined to the state they act on.

    Adds ``is_active`` and the active row's columns (``cur_*``),
    ``is_archived``, and the gate's configuration.  The state sides hold one
    row per id, so the joins never multiply commands.
    """
    c = commands.withColumn("item_id", strip_text("item_id"))
    act = active_items(order_items).select(
        "item_id",
        F.col("row_seq").alias("cur_row_seq"),
        *[F.col(x).alias(_cur(x)) for x in ITEM_STATE_COLUMNS],
        F.lit(True).alias("is_active"),
    )
    arc = (
        finished_items.filter(F.col("item_id").isNotNull())
        .select(strip_text("item_id").alias("item_id"))
        .distinct()
        .withColumn("is_archived", F.lit(True))
    )
    g = gates.select("gate_id", "waiting_status", "next_status", F.col("sheet").alias("gate_sheet"), "signers",
                     "questions")
    return (
        c.join(act, "item_id", "left")
        .join(arc, "item_id", "left")
        .join(F.broadcast(g), "gate_id", "left")
        .withColumn("is_active", F.coalesce("is_active", F.lit(False)))
        .withColumn("is_archived", F.coalesce("is_archived", F.lit(False)))
    )


def first_failed_check() -> Column:
    """The first check a command fails, or null when it passes them all."""
    a, role, st = F.col("action"), F.col("role"), F.col("cur_status")

    def ok(e: Column) -> Column:
        return F.coalesce(e, F.lit(False))

    def is_(name: str) -> Column:
        return a == name

    role_ok = (
        F.when(is_("advance"), ok((role == C.ROLE_MANAGEMENT) | F.array_contains(F.col("signers"), role)))
        .when(is_("finish_rework") | is_("reopen"), ok(role != C.ROLE_ORDER_OWNER))
        .when(is_("archive") | is_("amend"), ok(role.isin(C.ROLE_MANAGEMENT, C.ROLE_PCP)))
        .otherwise(F.lit(True))
    )
    item_ok = F.when(is_("reopen"), F.col("is_archived") & ~F.col("is_active")).otherwise(F.col("is_active"))
    status_ok = (
        F.when(is_("advance"), ok(st == F.col("waiting_status")))
        .when(is_("flag_rework"), ~st.eqNullSafe(F.lit(C.STATUS_REWORK)))
        .when(is_("finish_rework"), ok(st == C.STATUS_REWORK))
        .when(is_("archive"), ok(st == C.STATUS_DONE))
        .otherwise(F.lit(True))
    )
    checklist_ok = (
        F.when(is_("advance"), all_ticked("answers", F.col("questions")))
        .when(is_("finish_rework"), all_ticked("answers", list(C.REWORK_CHECKS)))
        .otherwise(F.lit(True))
    )
    reason_ok = F.when(is_("flag_rework") | is_("reopen") | is_("amend"), ~is_blank("note")).otherwise(F.lit(True))
    target_ok = F.when(is_("finish_rework"), ok(F.col("target_status").isin(*C.REWORK_TARGETS))).otherwise(
        F.lit(True)
    )
    value_ok = F.when(is_("amend"), F.col("new_owner").isNotNull() & F.col("new_due").isNotNull()).otherwise(
        F.lit(True)
    )
    return (
        F.when(~ok(a.isin(*C.ACTIONS)), "bad_action")
        .when(~role_ok, "bad_role")
        .when(~item_ok, "unknown_item")
        .when(~status_ok, "bad_status")
        .when(~checklist_ok, "bad_checklist")
        .when(~reason_ok, "no_reason")
        .when(~target_ok, "bad_target")
        .when(~value_ok, "no_value")
    )


def decide_commands(
    commands: DataFrame, order_items: DataFrame, finished_items: DataFrame, gates: DataFrame
) -> DataFrame:
    """Context rows with a ``verdict``: a failed check, 'accepted' or 'deferred'.

    Per item, the first passing command by (submitted_at, command_id) is
    accepted.  The winner per item is found with a partial aggregate and
    matched back on the unique command id, so an item with a great many
    commands never lands whole in one task.
    """
    ctx = command_context(commands, order_items, finished_items, gates).withColumn("_fail", first_failed_check())
    winners = (
        ctx.filter(F.col("_fail").isNull())
        .groupBy("item_id")
        .agg(F.min(F.struct("submitted_at", "command_id")).alias("_w"))
        .select(F.col("_w.command_id").alias("command_id"), F.lit(True).alias("_first"))
    )
    j = ctx.join(winners, "command_id", "left")
    verdict = F.coalesce(
        F.col("_fail"), F.when(F.col("_first"), F.lit("accepted")).otherwise(F.lit("deferred"))
    )
    return j.withColumn("verdict", verdict).drop("_fail", "_first")


def validate_commands(
    commands: DataFrame, order_items: DataFrame, finished_items: DataFrame, gates: DataFrame
) -> DataFrame:
    """Verdict per command: accepted, deferred, or the first check it fails."""
    return decide_commands(commands, order_items, finished_items, gates).select(
        "command_id", "item_id", "action", "verdict"
    )


def _inputs(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "user_actions"),
        read_table(spark, folder, "order_items"),
        read_table(spark, folder, "finished_items", optional=True),
        C.gates_df(spark),
    )


def validate_commands_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_commands(*_inputs(spark, folder))


def write_command_verdicts(verdicts: DataFrame, out_dir: str) -> None:
    """Write accepted, deferred and rejected commands to separate folders."""
    kind = F.when(F.col("verdict").isin("accepted", "deferred"), F.col("verdict")).otherwise(F.lit("rejected"))
    verdicts.withColumn("outcome", kind).write.mode("errorifexists").partitionBy("outcome").parquet(out_dir)


# --------------------------------------------------------------------------
# Per-action outputs


def accepted(decided: DataFrame, action: str) -> DataFrame:
    return decided.filter((F.col("verdict") == "accepted") & (F.col("action") == action))


def _logged_at() -> Column:
    return to_minute("submitted_at").alias("logged_at")


def signoff_rows(decided: DataFrame) -> DataFrame:
    """Accepted gate sign-offs: next status, target sheet and audit text."""
    a = accepted(decided, "advance")
    return a.select(
        "command_id",
        "item_id",
        "gate_id",
        F.col("next_status").alias("new_status"),
        F.col("gate_sheet").alias("sheet"),
        _logged_at(),
        F.col("cur_product").alias("product"),
        F.col("cur_owner").alias("owner"),
        F.col("cur_ctr").alias("ctr"),
        signoff_change("gate_id", "next_status", "note").alias("change"),
    )


def flag_rework_rows(decided: DataFrame) -> DataFrame:
    """Accepted rework flags: new status, reason and audit text."""
    a = accepted(decided, "flag_rework")
    return a.select(
        "command_id",
        "item_id",
        F.lit(C.STATUS_REWORK).alias("new_status"),
        F.col("cur_product").alias("product"),
        F.col("cur_owner").alias("owner"),
        F.col("cur_ctr").alias("ctr"),
        F.col("note").alias("reason"),
        rework_change("note").alias("change"),
        _logged_at(),
    )


def finish_rework_rows(decided: DataFrame) -> DataFrame:
    """Accepted rework closures: the target status and the rework checklist row."""
    a = accepted(decided, "finish_rework")
    return a.select(
        "command_id",
        "item_id",
        F.col("target_status").alias("new_status"),
        F.lit(C.REWORK_SHEET).alias("sheet"),
        F.col("actor").alias("validated_by"),
        "note",
        _logged_at(),
    )


def archive_rows(decided: DataFrame) -> DataFrame:
    """Accepted archivings: the item's row stamped with finish time and performance."""
    a = accepted(decided, "archive")
    finished = to_minute("submitted_at")
    return a.select(
        "command_id",
        "item_id",
        F.col("cur_ctr").alias("ctr"),
        F.col("cur_product").alias("product"),
        F.col("cur_owner").alias("owner"),
        F.col("cur_status").alias("status"),
        F.col("cur_due_raw").alias("due_raw"),
        finished.alias("finished_at"),
        delivery_performance(parse_due_date("cur_due_raw"), finished).alias("performance"),
    )


def first_archive_rows(finished_items: DataFrame) -> DataFrame:
    """Per stripped archive id, its first row (smallest row_seq)."""
    cols = [c for c in finished_items.columns if c not in ("item_id", "row_seq")]
    return (
        finished_items.filter(F.col("item_id").isNotNull())
        .groupBy(strip_text("item_id").alias("item_id"))
        .agg(F.min_by(F.struct("row_seq", *cols), "row_seq").alias("_r"))
        .select("item_id", "_r.*")
    )


def reopen_rows(decided: DataFrame, finished_items: DataFrame) -> DataFrame:
    """Accepted reopenings: the restored item row and the audit text."""
    a = accepted(decided, "reopen")
    first = first_archive_rows(finished_items).select(
        "item_id", *[F.col(c).alias("arc_" + c) for c in ITEM_STATE_COLUMNS]
    )
    j = a.join(first, "item_id")
    return j.select(
        "command_id",
        "item_id",
        F.col("arc_ctr").alias("ctr"),
        F.col("arc_product").alias("product"),
        F.col("arc_owner").alias("owner"),
        F.col("arc_due_raw").alias("due_raw"),
        F.lit(C.STATUS_REWORK).alias("status"),
        reopen_change("note").alias("change"),
        _logged_at(),
    )


def amend_rows(decided: DataFrame) -> DataFrame:
    """Accepted amendments: new owner and due date, and the audit row's fields."""
    a = accepted(decided, "amend")
    return a.select(
        "command_id",
        "item_id",
        F.col("new_owner").alias("owner"),
        F.date_format("new_due", "yyyy-MM-dd").alias("due_raw"),
        F.col("cur_ctr").alias("ctr"),
        F.col("cur_product").alias("product"),
        amend_change("new_due", "new_owner", "note").alias("change"),
        "schedule_impact",
        "cost_impact",
        _logged_at(),
    )


def _decided(spark: SparkSession, folder: str) -> DataFrame:
    return decide_commands(*_inputs(spark, folder))


def gate_signoff_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return signoff_rows(_decided(spark, folder))


def flag_rework_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return flag_rework_rows(_decided(spark, folder))


def finish_rework_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return finish_rework_rows(_decided(spark, folder))


def archive_completed_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return archive_rows(_decided(spark, folder))


def reopen_archived_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return reopen_rows(_decided(spark, folder), read_table(spark, folder, "finished_items", optional=True))


def amend_items_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return amend_rows(_decided(spark, folder))


# --------------------------------------------------------------------------
# Whole-batch application


@dataclass
class BatchResult:
    """Everything one batch changes.  Snapshots replace tables; logs are appended."""

    items: DataFrame  # new active items sheet
    archive: DataFrame  # new archive sheet
    checklist_rows: DataFrame  # rows to append to gate_checks
    audit_rows: DataFrame  # rows to append to change_log
    rework_rows: DataFrame  # rows to append to rework_entries
    mirror_items: DataFrame  # new item mirror
    mirror_checklists: DataFrame  # rows to insert into the checklist mirror
    verdicts: DataFrame  # command_id, item_id, action, verdict


def sheet_state(order_items: DataFrame) -> DataFrame:
    """The items sheet as writes leave it: ids stripped, first row per id, null-id rows kept."""
    from gateflow.operators.relational import keep_first

    stripped = order_items.withColumn("item_id", strip_text("item_id"))
    with_id = keep_first(stripped.filter(F.col("item_id").isNotNull()), "item_id", ["row_seq"])
    return with_id.unionByName(stripped.filter(F.col("item_id").isNull()))


def apply_state(decided: DataFrame, order_items: DataFrame, finished_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New items sheet and archive after the accepted commands of ``decided``.

    Each item takes at most one accepted command, so all updates are a
    single left join of the sheet to the accepted commands by id.
    """
    acc = decided.filter(F.col("verdict") == "accepted")

    # Item sheet: status/owner/due updates, removals (archive), restorations (reopen).
    upd = acc.select(
        "item_id",
        "action",
        F.when(F.col("action") == "advance", F.col("next_status"))
        .when(F.col("action") == "flag_rework", F.lit(C.STATUS_REWORK))
        .when(F.col("action") == "finish_rework", F.col("target_status"))
        .alias("_new_status"),
        "new_owner",
        F.date_format("new_due", "yyyy-MM-dd").alias("_new_due"),
    )
    sheet = sheet_state(order_items).join(upd, "item_id", "left")
    is_amend = F.col("action") == "amend"
    changed = {
        "status": F.coalesce(F.col("_new_status"), F.col("status")),
        "owner": F.when(is_amend, F.col("new_owner")).otherwise(F.col("owner")),
        "due_raw": F.when(is_amend, F.col("_new_due")).otherwise(F.col("due_raw")),
    }
    kept = sheet.filter(~F.col("action").eqNullSafe(F.lit("archive"))).select(
        "row_seq", "item_id", *[changed.get(c, F.col(c)).alias(c) for c in ITEM_STATE_COLUMNS]
    )
    restored_src = first_archive_rows(finished_items)
    reopened = acc.filter(F.col("action") == "reopen").select("item_id", "command_id")
    restored = reopened.join(restored_src, "item_id").withColumn("status", F.lit(C.STATUS_REWORK))
    restored = append_after(kept, restored.select("command_id", "item_id", *ITEM_STATE_COLUMNS), ["command_id"])
    new_items = kept.unionByName(restored.select("row_seq", "item_id", *ITEM_STATE_COLUMNS))

    # Archive: drop every row of reopened ids, append newly archived rows.
    arch = archive_rows(decided)
    arc_new = arch.select(
        "command_id",
        "item_id",
        *[c for c in ("ctr", "product", "owner", "status", "due_raw")],
        sheet_time_text(F.col("finished_at")).alias("finished_at"),
        "performance",
    ).join(acc.filter(F.col("action") == "archive").select(
        "command_id", *[F.col(_cur(c)).alias(c) for c in ("site", "item_label", "quantity", "unit")]
    ), "command_id")
    stripped_arc = finished_items.withColumn("_k", strip_text("item_id"))
    arc_kept = stripped_arc.join(reopened.select(F.col("item_id").alias("_k")), "_k", "left_anti").drop("_k")
    arc_new = append_after(finished_items, arc_new, ["command_id"])
    new_archive = arc_kept.unionByName(arc_new.drop("command_id"), allowMissingColumns=True).select(
        *finished_items.columns
    )

    return new_items, new_archive


def apply_batch(
    commands: DataFrame,
    order_items: DataFrame,
    finished_items: DataFrame,
    mirror_items: DataFrame,
    gates: DataFrame,
    gate_checks: DataFrame,
    change_log: DataFrame,
    rework_entries: DataFrame,
) -> BatchResult:
    """Validate a batch and apply all six actions together.

    The validated commands feed every output, so they are checkpointed once
    (to the session's checkpoint folder); a batch of commands is small next
    to the tables it changes.
    """
    from gateflow.session import checkpoint_dir

    checkpoint_dir(commands.sparkSession)
    decided = decide_commands(commands, order_items, finished_items, gates).checkpoint(eager=True)
    acc = decided.filter(F.col("verdict") == "accepted")
    new_items, new_archive = apply_state(decided, order_items, finished_items)

    # Checklist rows: gate sign-offs and rework closures.
    sign = signoff_rows(decided).join(acc.select("command_id", "actor", "note", "answers"), "command_id")
    fin = finish_rework_rows(decided)
    checks_new = sign.select(
        "command_id", "sheet", sheet_time_text(F.col("logged_at")).alias("logged_at"), "item_id",
        F.col("actor").alias("validated_by"), "note", "answers",
    ).unionByName(
        fin.select(
            "command_id", "sheet", sheet_time_text(F.col("logged_at")).alias("logged_at"), "item_id",
            "validated_by", "note", F.lit(None).cast("map<string,boolean>").alias("answers"),
        )
    )
    checks_new = append_after(gate_checks, checks_new, ["command_id"]).drop("command_id")

    # Audit rows: sign-offs (Não, Não), rework flags and reopenings (Sim, Sim), amendments (as chosen).
    acts = acc.select("command_id", "actor")
    audit_parts = [
        sign.select("command_id", "logged_at", "product", "owner", "change", "ctr",
                    F.lit(C.NO).alias("schedule_impact"), F.lit(C.NO).alias("cost_impact")),
        flag_rework_rows(decided).select("command_id", "logged_at", "product", "owner", "change", "ctr",
                                        F.lit(C.YES).alias("schedule_impact"), F.lit(C.YES).alias("cost_impact")),
        reopen_rows(decided, finished_items).select("command_id", "logged_at", "product", "owner", "change", "ctr",
                                                   F.lit(C.YES).alias("schedule_impact"),
                                                   F.lit(C.YES).alias("cost_impact")),
        amend_rows(decided).select("command_id", "logged_at", "product", "owner", "change", "ctr",
                                  "schedule_impact", "cost_impact"),
    ]
    audit = audit_parts[0]
    for p in audit_parts[1:]:
        audit = audit.unionByName(p)
    audit = audit.join(acts, "command_id").withColumn("logged_at", sheet_time_text(F.col("logged_at")))
    audit = append_after(change_log, audit, ["command_id"]).select(
        "row_seq", "logged_at", "product", "actor", "owner", "change", "schedule_impact", "cost_impact", "ctr"
    )

    # Rework history rows for rework flags only.
    rw = flag_rework_rows(decided).select(
        "command_id", sheet_time_text(F.col("logged_at")).alias("logged_at"), "item_id", "product", "owner", "ctr",
        "reason",
    )
    rw = append_after(rework_entries, rw, ["command_id"]).drop("command_id")

    # Mirror: upsert changed or restored items; mark archived ones that the mirror already has.
    changed_ids = acc.filter(F.col("action") != "archive").select("item_id")
    changed = new_items.join(changed_ids, "item_id", "left_semi")
    mirror = upsert_by_key(mirror_items, mirror_projection(changed), "id_item")
    mirror = set_archived_flag(mirror, acc.filter(F.col("action") == "archive").select("item_id"))
    mirror_checks = checklist_mirror_rows(checks_new)

    return BatchResult(
        items=new_items,
        archive=new_archive,
        checklist_rows=checks_new,
        audit_rows=audit,
        rework_rows=rw,
        mirror_items=mirror,
        mirror_checklists=mirror_checks,
        verdicts=decided.select("command_id", "item_id", "action", "verdict"),
    )


def apply_batch_from_folder(spark: SparkSession, folder: str, commands: DataFrame | None = None) -> BatchResult:
    cmds = commands if commands is not None else read_table(spark, folder, "user_actions")
    return apply_batch(
        cmds,
        read_table(spark, folder, "order_items"),
        read_table(spark, folder, "finished_items", optional=True),
        read_table(spark, folder, "mirror_items"),
        C.gates_df(spark),
        read_table(spark, folder, "gate_checks"),
        read_table(spark, folder, "change_log"),
        read_table(spark, folder, "rework_entries"),
    )


def batch_summary(result: BatchResult) -> DataFrame:
    """Row counts of every output of a batch, one row per output."""
    parts = {
        "items": result.items,
        "archive": result.archive,
        "checklist_rows": result.checklist_rows,
        "audit_rows": result.audit_rows,
        "rework_rows": result.rework_rows,
        "mirror_items": result.mirror_items,
        "mirror_checklists": result.mirror_checklists,
    }
    out = None
    for name, df in parts.items():
        c = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("output"), "n_rows")
        out = c if out is None else out.unionByName(c)
    verdicts = result.verdicts.groupBy(F.concat(F.lit("verdict:"), "verdict").alias("output")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return out.unionByName(verdicts)


def apply_command_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every submitted command as one batch; report the size of each output."""
    return batch_summary(apply_batch_from_folder(spark, folder))


VERDICTS = ("accepted", "deferred", "bad_action", "bad_role", "unknown_item", "bad_status", "bad_checklist", "no_reason", "bad_target", "no_value")


def batch_outputs(result: BatchResult) -> DataFrame:
    """Rows that each output of a batch holds or adds, and commands per verdict, zeros included."""
    counted = {
        "items": result.items.select("item_id").filter("item_id is not null").distinct(),
        "archive": result.archive,
        "mirror_items": result.mirror_items,
        "audit_log": result.audit_rows,
        "mirror_audit": result.audit_rows,
        "checklists": result.checklist_rows,
        "mirror_checklists": result.mirror_checklists,
        "rework_log": result.rework_rows,
    }
    rows = [df.select(F.lit(name).alias("output"), F.lit(1).alias("n")) for name, df in counted.items()]
    rows.append(result.verdicts.select(F.col("verdict").alias("output"), F.lit(1).alias("n")))
    every = result.verdicts.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, (*counted, *VERDICTS)))).alias("output"), F.lit(0).alias("n"))
    return reduce(DataFrame.unionByName, rows, every).groupBy("output").agg(F.sum("n").alias("n_rows"))


def apply_command_batch_outputs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every submitted command as one batch, write its outputs together, and report their rows."""
    from gateflow.streaming.common import new_run_dir

    result = apply_batch_from_folder(spark, folder)
    write_batch(result, new_run_dir(spark, "command-batch"))
    return batch_outputs(result)


def write_batch(result: BatchResult, run_dir: str) -> str:
    """Write a batch's outputs under one new run folder, then mark it complete.

    Snapshots (items, archive, item mirror) and appended log rows land in
    the same folder; readers take only runs that carry the ``_COMMITTED``
    marker, so the archive move and the active-row removal appear together
    or not at all.
    """
    run = run_dir.rstrip("/")
    result.items.write.mode("errorifexists").parquet(f"{run}/order_items.parquet")
    result.archive.write.mode("errorifexists").parquet(f"{run}/finished_items.parquet")
    result.mirror_items.write.mode("errorifexists").parquet(f"{run}/mirror_items.parquet")
    result.checklist_rows.write.mode("errorifexists").parquet(f"{run}/append/gate_checks.parquet")
    result.audit_rows.write.mode("errorifexists").parquet(f"{run}/append/change_log.parquet")
    result.rework_rows.write.mode("errorifexists").parquet(f"{run}/append/rework_entries.parquet")
    result.mirror_checklists.write.mode("errorifexists").parquet(f"{run}/append/mirror_checklists.parquet")
    result.verdicts.write.mode("errorifexists").parquet(f"{run}/verdicts.parquet")
    spark = result.items.sparkSession
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("errorifexists").text(f"{run}/_COMMITTED")
    return run


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the verdicts and the per-action outputs.


def _gate_rows_sql() -> str:
    from gateflow.plans import sqlparts as Q

    rows = ", ".join(
        f"({Q.quote(g)}, {Q.quote(w)}, {Q.quote(n)}, {Q.quote(s)}, [{', '.join(Q.quote(x) for x in signers)}], {q})"
        for g, w, n, s, signers, q in C.GATE_TABLE
    )
    return f"SELECT * FROM (VALUES {rows}) AS g(gate_id, waiting_status, next_status, sheet, signers, n_q)"


def _decided_sql() -> str:
    from gateflow.plans import sqlparts as Q

    acts = Q.in_list(C.ACTIONS)
    rw = Q.quote(C.STATUS_REWORK)
    checks = ", ".join(Q.quote(k) for k in C.REWORK_CHECKS)
    fail = f"""CASE
      WHEN c.action IS NULL OR c.action NOT IN {acts} THEN 'bad_action'
      WHEN c.action = 'advance' AND NOT (c.role = {Q.quote(C.ROLE_MANAGEMENT)}
           OR coalesce(list_contains(g.signers, c.role), false)) THEN 'bad_role'
      WHEN c.action IN ('finish_rework', 'reopen') AND c.role = {Q.quote(C.ROLE_ORDER_OWNER)} THEN 'bad_role'
      WHEN c.action IN ('archive', 'amend') AND c.role NOT IN ({Q.quote(C.ROLE_MANAGEMENT)}, 'PCP') THEN 'bad_role'
      WHEN c.action = 'reopen' AND NOT (r.item_id IS NOT NULL AND a.item_id IS NULL) THEN 'unknown_item'
      WHEN c.action <> 'reopen' AND a.item_id IS NULL THEN 'unknown_item'
      WHEN c.action = 'advance' AND NOT coalesce(a.status = g.waiting_status, false) THEN 'bad_status'
      WHEN c.action = 'flag_rework' AND a.status = {rw} THEN 'bad_status'
      WHEN c.action = 'finish_rework' AND NOT coalesce(a.status = {rw}, false) THEN 'bad_status'
      WHEN c.action = 'archive' AND NOT coalesce(a.status = {Q.quote(C.STATUS_DONE)}, false) THEN 'bad_status'
      WHEN c.action = 'advance' AND NOT coalesce(list_bool_and(list_transform(range(1, g.n_q + 1),
           lambda i: coalesce(c.answers['q' || i], false))), false) THEN 'bad_checklist'
      WHEN c.action = 'finish_rework' AND NOT coalesce(list_bool_and(list_transform([{checks}],
           lambda k: coalesce(c.answers[k], false))), false) THEN 'bad_checklist'
      WHEN c.action IN ('flag_rework', 'reopen', 'amend') AND coalesce({Q.strip('c.note')}, '') = ''
           THEN 'no_reason'
      WHEN c.action = 'finish_rework' AND coalesce(c.target_status NOT IN {Q.in_list(C.REWORK_TARGETS)}, true)
           THEN 'bad_target'
      WHEN c.action = 'amend' AND (c.new_owner IS NULL OR c.new_due IS NULL) THEN 'no_value'
    END"""
    return f"""
WITH a AS ({Q.ACTIVE_ITEMS}),
r AS (SELECT DISTINCT {Q.strip('item_id')} AS item_id FROM finished_items WHERE item_id IS NOT NULL),
g AS ({_gate_rows_sql()}),
c AS (SELECT * REPLACE ({Q.strip('item_id')} AS item_id) FROM user_actions),
x AS (SELECT c.*, g.next_status, g.sheet AS gate_sheet, a.ctr AS cur_ctr, a.product AS cur_product,
        a.owner AS cur_owner, a.status AS cur_status, a.due_raw AS cur_due_raw, {fail} AS fail
      FROM c LEFT JOIN a ON c.item_id = a.item_id LEFT JOIN r ON c.item_id = r.item_id
      LEFT JOIN g ON c.gate_id = g.gate_id),
w AS (SELECT *, row_number() OVER (PARTITION BY item_id, fail IS NULL ORDER BY submitted_at, command_id) AS rn
      FROM x),
j AS (SELECT *, coalesce(fail, CASE WHEN rn = 1 THEN 'accepted' ELSE 'deferred' END) AS verdict FROM w)
"""


VALIDATE_COMMANDS_SQL = _decided_sql() + "SELECT command_id, item_id, action, verdict FROM j"

GATE_SIGNOFF_BATCH_SQL = _decided_sql() + """
SELECT command_id, item_id, gate_id, next_status AS new_status, gate_sheet AS sheet,
  date_trunc('minute', submitted_at) AS logged_at, cur_product AS product, cur_owner AS owner, cur_ctr AS ctr,
  'AVANÇO: ' || gate_id || ' para ' || next_status || '. Obs: ' || coalesce(note, '') AS change
FROM j WHERE verdict = 'accepted' AND action = 'advance'
"""

FLAG_REWORK_BATCH_SQL = _decided_sql() + f"""
SELECT command_id, item_id, '{C.STATUS_REWORK}' AS new_status, cur_product AS product, cur_owner AS owner,
  cur_ctr AS ctr, note AS reason, 'ENTRADA RETRABALHO: ' || coalesce(note, '') AS change,
  date_trunc('minute', submitted_at) AS logged_at
FROM j WHERE verdict = 'accepted' AND action = 'flag_rework'
"""

FINISH_REWORK_BATCH_SQL = _decided_sql() + f"""
SELECT command_id, item_id, target_status AS new_status, '{C.REWORK_SHEET}' AS sheet, actor AS validated_by, note,
  date_trunc('minute', submitted_at) AS logged_at
FROM j WHERE verdict = 'accepted' AND action = 'finish_rework'
"""


def _archive_sql() -> str:
    from gateflow.plans import sqlparts as Q

    due = Q.due_date("cur_due_raw")
    return _decided_sql() + f"""
SELECT command_id, item_id, cur_ctr AS ctr, cur_product AS product, cur_owner AS owner, cur_status AS status,
  cur_due_raw AS due_raw, date_trunc('minute', submitted_at) AS finished_at,
  CASE WHEN {due} IS NULL THEN 'S/D' WHEN CAST(submitted_at AS DATE) <= {due} THEN 'NO PRAZO' ELSE 'ATRASADO' END
    AS performance
FROM j WHERE verdict = 'accepted' AND action = 'archive'
"""


ARCHIVE_COMPLETED_BATCH_SQL = _archive_sql()


def _reopen_sql() -> str:
    from gateflow.plans import sqlparts as Q

    return _decided_sql() + f""",
f AS (SELECT * REPLACE ({Q.strip('item_id')} AS item_id),
        row_number() OVER (PARTITION BY {Q.strip('item_id')} ORDER BY row_seq) AS frn
      FROM finished_items WHERE item_id IS NOT NULL)
SELECT j.command_id, j.item_id, f.ctr, f.product, f.owner, f.due_raw, '{C.STATUS_REWORK}' AS status,
  'REABERTURA PÓS-CONCLUÍDO: ' || coalesce(j.note, '') AS change, date_trunc('minute', j.submitted_at) AS logged_at
FROM j JOIN f ON j.item_id = f.item_id AND f.frn = 1
WHERE j.verdict = 'accepted' AND j.action = 'reopen'
"""


REOPEN_ARCHIVED_BATCH_SQL = _reopen_sql()

AMEND_ITEMS_BATCH_SQL = _decided_sql() + """
SELECT command_id, item_id, new_owner AS owner, strftime(new_due, '%Y-%m-%d') AS due_raw, cur_ctr AS ctr,
  cur_product AS product,
  'LOTE: Data ' || strftime(new_due, '%Y-%m-%d') || ' / Gestor ' || new_owner || '. Motivo: ' || coalesce(note, '')
    AS change,
  schedule_impact, cost_impact, date_trunc('minute', submitted_at) AS logged_at
FROM j WHERE verdict = 'accepted' AND action = 'amend'
"""


def _batch_summary_sql() -> str:
    from gateflow.plans import sqlparts as Q

    return _decided_sql() + f""",
acc AS (SELECT * FROM j WHERE verdict = 'accepted'),
n_sheet AS (SELECT (SELECT count(DISTINCT {Q.strip('item_id')}) FROM order_items WHERE item_id IS NOT NULL)
                 + (SELECT count(*) FROM order_items WHERE item_id IS NULL) AS n),
reopened AS (SELECT DISTINCT item_id FROM acc WHERE action = 'reopen'),
mirror_ids AS (SELECT DISTINCT id_item FROM mirror_items),
counts AS (
  SELECT 'items' AS output, (SELECT n FROM n_sheet) - count(*) FILTER (WHERE action = 'archive')
           + count(*) FILTER (WHERE action = 'reopen') AS n_rows FROM acc
  UNION ALL SELECT 'archive', (SELECT count(*) FROM finished_items
           WHERE item_id IS NULL OR {Q.strip('item_id')} NOT IN (SELECT item_id FROM reopened))
           + (SELECT count(*) FROM acc WHERE action = 'archive')
  UNION ALL SELECT 'checklist_rows', count(*) FILTER (WHERE action IN ('advance', 'finish_rework')) FROM acc
  UNION ALL SELECT 'audit_rows', count(*) FILTER (WHERE action IN ('advance', 'flag_rework', 'reopen', 'amend'))
           FROM acc
  UNION ALL SELECT 'rework_rows', count(*) FILTER (WHERE action = 'flag_rework') FROM acc
  UNION ALL SELECT 'mirror_items', (SELECT count(*) FROM mirror_items)
           + count(DISTINCT item_id) FILTER (WHERE action <> 'archive' AND item_id NOT IN (SELECT id_item FROM mirror_ids))
           FROM acc
  UNION ALL SELECT 'mirror_checklists', count(*) FILTER (WHERE action IN ('advance', 'finish_rework')) FROM acc
  UNION ALL SELECT 'verdict:' || verdict, count(*) FROM j GROUP BY verdict)
SELECT output, n_rows FROM counts
"""


# Row counts of every output of one batch over all submitted commands.
APPLY_COMMAND_BATCH_SQL = _batch_summary_sql()
