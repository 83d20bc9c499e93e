"""Replay of submitted commands one at a time, for all items at once.

Each item's commands go by submission time, then command id.  A command that
passes its checks on what the earlier ones left is applied; one that fails is
dropped for good.

Whether a command passes depends on little: whether the item is active or
archived, and its status.  A letter stands for each such state, and a command
is a string that holds the next state for each state.  ``translate`` then runs a
command, and it also joins two commands to one.  So an item's commands need not
meet in one task: rows in order are cut into pieces, each piece is joined to one
step, these steps are replayed the same way, and that gives the state in which
each piece starts.  No rounds over the tables are needed.

Owners, due dates and products follow from the applied commands: an amendment
sets owner and due date until the next one, and reopening an item restores its
first archive row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gateflow import config as C
from gateflow.functions.dates import parse_due_date, sheet_time_text, to_minute
from gateflow.functions.text import strip_text
from gateflow.functions.workflow import amend_change, delivery_performance, reopen_change, rework_change, signoff_change
from gateflow.operators.positions import append_after
from gateflow.plans.commands import ITEM_STATE_COLUMNS, first_failed_check
from gateflow.plans.items import active_items
from gateflow.schemas import ITEM_COLUMNS
from gateflow.session import checkpoint_dir
from gateflow.sources.tables import read_table

PIECE = 1000  # commands that are replayed as one array

# Active in each status, active in any other status, archived.  Capitals: the
# archive holds rows of the item that no command has put there or removed.
STATUS_LETTERS = dict(zip("abcdef", C.STATUSES, strict=True))
OTHER, ARCHIVED = "g", "h"
STATES = "abcdefghABCDEFGH"


def _moves(changes: dict[str, str]) -> str:
    return "".join(changes.get(s, changes.get(s.lower(), s.lower()).upper() if s.isupper() else s) for s in STATES)


def _step() -> Column:
    """The states in which a command passes, and the next state for each state."""
    letter = {status: s for s, status in STATUS_LETTERS.items()}
    done, rework = letter[C.STATUS_DONE], letter[C.STATUS_REWORK]
    active = "".join(letter.values()) + OTHER
    action = F.col("action")
    kinds = [((action == "advance") & (F.col("gate_id") == gate), {letter[now]: letter[then]}) for gate, now, then, *_ in C.GATE_TABLE]
    kinds += [((action == "finish_rework") & (F.col("target_status") == t), {rework: letter[t]}) for t in C.REWORK_TARGETS]
    kinds += [
        (action == "flag_rework", {s: rework for s in active if s != rework}),
        (action == "archive", {done: ARCHIVED}),
        (action == "reopen", {ARCHIVED: rework, ARCHIVED.upper(): rework}),
        (action == "amend", {s: s for s in active}),
    ]
    found = [(when, F.struct(F.lit("".join(c) + "".join(c).upper()).alias("passes"), F.lit(_moves(c)).alias("next"))) for when, c in kinds]
    return reduce(lambda made, kind: made.when(*kind), found[1:], F.when(*found[0]))


def _run(step: Column, state: Column) -> Column:
    """The state after a step; of two steps, the one that does both."""
    return F.call_function("translate", state, F.lit(STATES), step)


def states_before(steps: DataFrame, start: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """``steps`` with ``before``, the state in which each one finds its item, and ``piece``.

    ``steps`` has ``item_id``, ``next`` and any columns that can be sorted,
    ``start`` an ``item_id`` and ``state`` for each of its items.  An item's
    pieces are numbered in order and hold up to ``PIECE`` steps.  Each level of
    pieces is dealt to a tenth of the ``partitions``, as it has far fewer rows.
    """
    spark = steps.sparkSession
    checkpoint_dir(spark)
    if partitions is None:
        dealt = steps.repartitionByRange("item_id", *order)
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    else:
        dealt = steps.repartitionByRange(partitions, "item_id", *order) if partitions > 1 else steps.coalesce(1)
    placed = dealt.sortWithinPartitions("item_id", *order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    piece = F.floor(F.col("_place") / PIECE).alias("_piece")
    pieces = placed.groupBy("item_id", piece).agg(F.sort_array(F.collect_list(F.struct("_place", *steps.columns))).alias("_steps"))
    pieces = pieces.join(start.select("item_id", F.col("state").alias("_entry")), "item_id")

    cut = placed.groupBy("item_id").agg(F.min(piece).alias("_first"), F.max(piece).alias("_last")).filter("_first < _last")
    if not cut.isEmpty():
        joined = F.aggregate("_steps", F.lit(STATES), lambda done, s: _run(s["next"], done))
        whole = pieces.join(cut, "item_id", "left_semi").select("item_id", "_piece", joined.alias("next"))
        entries = states_before(whole, start, ["_piece"], partitions // 10).select("item_id", "_piece", "before")
        pieces = pieces.join(entries, ["item_id", "_piece"], "left").withColumn("_entry", F.coalesce("before", "_entry")).drop("before")

    begin = F.struct(F.col("_entry").alias("state"), F.lit("").alias("seen"))
    seen = F.aggregate(
        "_steps", begin, lambda a, s: F.struct(_run(s["next"], a["state"]).alias("state"), F.concat(a["seen"], a["state"]).alias("seen")), lambda a: a["seen"]
    )
    rows = pieces.select(F.col("_piece").alias("piece"), seen.alias("_seen"), F.posexplode("_steps").alias("_at", "_step"))
    return rows.select(*[F.col("_step")[c].alias(c) for c in steps.columns], F.col("_seen").substr(F.col("_at") + 1, F.lit(1)).alias("before"), "piece")


def known_items(order_items: DataFrame, finished_items: DataFrame) -> DataFrame:
    """Each known id's ``state`` and rows: the active one, and the first and last in the archive."""
    row = F.struct("row_seq", *ITEM_STATE_COLUMNS)
    active = active_items(order_items).select("item_id", row.alias("active"))
    archive = finished_items.filter("item_id is not null").groupBy(strip_text("item_id").alias("item_id"))
    archive = archive.agg(F.min_by(row, "row_seq").alias("first_archived"), F.max_by(row, "row_seq").alias("last_archived"))
    status = F.create_map(*[F.lit(x) for s, text in STATUS_LETTERS.items() for x in (text, s)])
    letter = F.when(F.col("active").isNull(), ARCHIVED).otherwise(F.coalesce(F.try_element_at(status, F.coalesce("active.status", F.lit(""))), F.lit(OTHER)))
    both = active.join(archive, "item_id", "full_outer")
    return both.withColumn("state", F.when(F.col("first_archived").isNotNull(), F.upper(letter)).otherwise(letter))


def applied_commands(commands: DataFrame, known: DataFrame, gates: DataFrame) -> DataFrame:
    """The commands that take effect, with the ``before`` state of their item and its ``after`` state.

    Checks that don't depend on the item come first: they are run as if the
    item were in the state that the command needs.
    """
    gate = gates.select("gate_id", "waiting_status", "next_status", "sheet", "signers", "questions")
    rows = commands.withColumn("item_id", strip_text("item_id")).join(F.broadcast(gate), "gate_id", "left")
    action = F.col("action")
    needed = F.when(action == "advance", F.col("waiting_status")).when(action == "finish_rework", C.STATUS_REWORK).when(action == "archive", C.STATUS_DONE)
    rows = rows.withColumns({"cur_status": needed, "is_active": action != "reopen", "is_archived": action == "reopen"})
    rows = rows.filter(first_failed_check().isNull()).withColumn("_do", _step())
    answers = F.map_entries("answers").alias("answers")  # maps can't be sorted
    rows = rows.select(*[answers if c == "answers" else c for c in commands.columns], "next_status", "sheet", "_do.passes", "_do.next")
    found = states_before(rows, known.select("item_id", "state"), ["submitted_at", "command_id"]).filter("contains(passes, before)")
    return found.withColumns({"answers": F.map_from_entries("answers"), "after": _run(F.col("next"), F.col("before"))}).drop("passes", "next")


def item_results(applied: DataFrame, known: DataFrame) -> DataFrame:
    """Where each known item ends: the columns of its row, ``state``, counts, and what its archive has to change.

    ``restored`` marks items that a reopening brought back from the given
    archive, ``n_reopened`` those whose archive rows go, and ``archived_at``
    when a row was added to the archive that is still there.
    """
    place = F.struct("submitted_at", "command_id")
    amend, reopen = F.col("action") == "amend", F.col("action") == "reopen"
    restore = reopen & (F.col("before") == ARCHIVED.upper())
    what = applied.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_applied"),
        F.max_by("after", place).alias("_after"),
        F.max(F.when(amend, place)).alias("_amended"),
        F.max_by(F.struct(F.col("new_owner").alias("owner"), F.date_format("new_due", "yyyy-MM-dd").alias("due_raw")), F.when(amend, place)).alias("_values"),
        F.max(F.when(restore, place)).alias("_restored"),
        F.max(F.when(reopen, place)).alias("reopened"),
        F.max_by("submitted_at", F.when(F.col("action") == "archive", place)).alias("_archived_at"),
    )
    rows = known.join(what, "item_id", "left").withColumn("restored", F.col("_restored").isNotNull())
    state = F.coalesce("_after", "state")
    own = F.coalesce(F.when(F.col("restored"), F.col("first_archived")).otherwise(F.col("active")), "last_archived")
    status = F.create_map(*[F.lit(x) for s, text in STATUS_LETTERS.items() for x in (s, text)])
    changed = F.coalesce(F.col("_amended") > F.col("_restored"), F.col("_amended").isNotNull())
    applied_any = F.col("n_applied").isNotNull()
    columns = {c: own[c] for c in ITEM_STATE_COLUMNS}
    columns["status"] = F.when(applied_any & (F.lower(state) == ARCHIVED), C.STATUS_DONE).otherwise(
        F.coalesce(F.when(applied_any, F.try_element_at(status, F.lower(state))), own["status"])
    )
    for name in ("owner", "due_raw"):
        columns[name] = F.when(changed, F.col("_values")[name]).otherwise(own[name])
    return rows.select(
        "item_id",
        own["row_seq"].alias("row_seq"),
        *[value.alias(name) for name, value in columns.items()],
        state.alias("state"),
        F.coalesce("n_applied", F.lit(0)).alias("n_applied"),
        "restored",
        "reopened",
        F.when(applied_any & (F.lower(state) == ARCHIVED), F.col("_archived_at")).alias("archived_at"),
    )


def log_rows(applied: DataFrame, known: DataFrame) -> DataFrame:
    """Each applied command with the item's ``product``, ``owner`` and ``ctr`` once it is applied, and its audit text.

    An owner holds until the next amendment or restored row.  The last such
    change is looked up within a piece of an item's commands, then among the
    pieces before it.
    """
    rows = applied.join(known.select("item_id", F.col("state").alias("start"), "active", "first_archived"), "item_id")
    action = F.col("action")
    restored = (F.upper("start") == F.col("start")) & (F.lower("after") == F.col("after"))
    own = F.when(restored, F.col("first_archived")).otherwise(F.col("active"))
    change = F.when(action == "amend", F.struct(F.col("new_owner").alias("owner")))
    change = change.when((action == "reopen") & (F.col("before") == ARCHIVED.upper()), F.struct(F.col("first_archived.owner").alias("owner")))
    rows = rows.withColumn("_change", change)
    latest = F.max_by("_change", F.when(F.col("_change").isNotNull(), F.struct("submitted_at", "command_id")))
    earlier = Window.partitionBy("item_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("item_id", "piece").agg(latest.alias("_latest"))
    pieces = pieces.select("item_id", "piece", F.last("_latest", True).over(earlier).alias("_earlier")).filter("_earlier is not null")
    so_far = Window.partitionBy("item_id", "piece").orderBy("submitted_at", "command_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_now", F.last("_change", True).over(so_far)).join(pieces, ["item_id", "piece"], "left")
    text = (
        F.when(action == "advance", signoff_change("gate_id", "next_status", "note"))
        .when(action == "flag_rework", rework_change("note"))
        .when(action == "reopen", reopen_change("note"))
        .when(action == "amend", amend_change("new_due", "new_owner", "note"))
    )
    impact = F.when(action == "advance", C.NO).when(action.isin("flag_rework", "reopen"), C.YES)
    return rows.select(
        *[c for c in applied.columns if c not in ("schedule_impact", "cost_impact")],
        sheet_time_text(to_minute("submitted_at")).alias("logged_at"),
        own["product"].alias("product"),
        F.coalesce("_now", "_earlier", F.struct(own["owner"].alias("owner")))["owner"].alias("owner"),
        own["ctr"].alias("ctr"),
        text.alias("change"),
        *[F.coalesce(impact, F.col(c)).alias(c) for c in ("schedule_impact", "cost_impact")],
    )


def appended_rows(logged: DataFrame) -> dict[str, DataFrame]:
    """Rows that applied commands add to the audit, checklist and rework logs, still without positions."""
    place, action = ["submitted_at", "command_id"], F.col("action")
    sheet = F.when(action == "advance", F.col("sheet")).otherwise(C.REWORK_SHEET).alias("sheet")
    answers = F.when(action == "advance", F.col("answers")).alias("answers")
    audit = ["logged_at", "product", "actor", "owner", "change", "schedule_impact", "cost_impact", "ctr"]
    checks = logged.filter(action.isin("advance", "finish_rework"))
    rework = ["logged_at", "item_id", "product", "owner", "ctr", F.col("note").alias("reason")]
    return {
        "change_log": logged.filter("change is not null").select(*place, *audit),
        "gate_checks": checks.select(*place, sheet, "logged_at", "item_id", F.col("actor").alias("validated_by"), "note", answers),
        "rework_entries": logged.filter(action == "flag_rework").select(*place, *rework),
    }


def sheets_after(
    results: DataFrame, order_items: DataFrame, finished_items: DataFrame, whole: dict[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """The new items sheet and archive.

    Rows without an id stay.  Restored items follow the other rows of the
    sheet, and newly archived ones the given rows of the archive.  Where only
    parts of the two tables are given, ``whole`` has all of them.
    """
    whole = whole or {"order_items": order_items, "finished_items": finished_items}
    active = results.filter(F.lower("state") != ARCHIVED)
    kept = active.filter("reopened is null").select(*ITEM_COLUMNS).unionByName(order_items.filter("item_id is null").select(*ITEM_COLUMNS))
    back = append_after(whole["order_items"], active.filter("reopened is not null").select("reopened", "item_id", *ITEM_STATE_COLUMNS), ["reopened"])
    day = F.col("archived_at")
    new = results.filter(day.isNotNull()).withColumns(
        {"finished_at": sheet_time_text(to_minute("archived_at")), "performance": delivery_performance(parse_due_date("due_raw"), day)}
    )
    new = append_after(whole["finished_items"], new.select("archived_at", "item_id", *ITEM_STATE_COLUMNS, "finished_at", "performance"), ["archived_at", "item_id"])
    gone = results.filter("reopened is not null").select(F.col("item_id").alias("_gone"))
    old = finished_items.join(gone, strip_text(finished_items["item_id"]) == F.col("_gone"), "left_anti")
    return {"order_items": kept.unionByName(back.select(*ITEM_COLUMNS)), "finished_items": old.unionByName(new.select(*finished_items.columns))}


def final_states(results: DataFrame) -> DataFrame:
    """One row per known item: where it ends, its status, owner and due date, and how many commands it took."""
    archived = F.lower("state") == ARCHIVED
    return results.select(
        "item_id",
        F.when(archived, "archive").otherwise("active").alias("location"),
        "status",
        "owner",
        "due_raw",
        "n_applied",
        F.when(F.col("n_applied") > 0, F.col("n_applied")).alias("last_round"),
    )


def command_replay_final_states_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every submitted command in order and report every known item."""
    known = known_items(read_table(spark, folder, "order_items"), read_table(spark, folder, "finished_items", optional=True))
    return final_states(item_results(applied_commands(read_table(spark, folder, "user_actions"), known, C.gates_df(spark)), known))
