"""Changes to the shop's tables, published as versions.

Commands, imports, repairs and bulk changes of status all go through
``sources.published``: each reads the newest version and publishes the next, and
a run that stops halfway leaves the tables as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow import config as C
from gateflow.functions.dates import month_start
from gateflow.functions.text import strip_text
from gateflow.operators.positions import append_after
from gateflow.plans import ingest
from gateflow.plans.ordered_replay import applied_commands, appended_rows, item_results, known_items, log_rows, sheets_after
from gateflow.session import checkpoint_dir
from gateflow.sources.published import bucket_of, latest_version, n_buckets_of, publish, publish_given, read_buckets, read_published
from gateflow.sources.tables import read_table
from gateflow.streaming.common import new_run_dir

STATE = ["order_items", "finished_items"]
LOGS = ["change_log", "gate_checks", "rework_entries"]
BROADCAST_ITEMS = 3_000_000  # a batch that names more items than this is joined by a shuffle


def _named_or_not(rows: DataFrame, named: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of the ``named`` items, and all others.

    Items are told apart by a hash of their ids, which is small enough to
    broadcast.  Where two ids share one, the first part has some rows more.
    """
    same = F.xxhash64(strip_text(rows["item_id"])) == named["_item"]
    return rows.join(named, same, "left_semi"), rows.join(named, same, "left_anti")


def publish_commands(spark: SparkSession, root: str, commands: DataFrame, n_buckets: int = 64) -> int:
    """Applies commands in order to the newest version; items, archive and logs change together.

    Items and archive are kept in buckets by item id, and only those of the
    items that the commands name are read and written.  Rows of other items in
    them stay as they are.  ``n_buckets`` counts for tables that have none yet;
    take more for larger tables or smaller batches.
    """
    checkpoint_dir(spark)
    n_buckets = n_buckets_of(latest_version(spark, root)[1]["order_items"]) or n_buckets
    buckets = [r[0] for r in commands.select(bucket_of("item_id", n_buckets)).distinct().collect()]
    named = commands.select(F.xxhash64(strip_text("item_id")).alias("_item")).distinct().checkpoint()
    named = F.broadcast(named) if named.count() <= BROADCAST_ITEMS else named
    parts = {name: _named_or_not(read_buckets(spark, root, name, n_buckets, buckets), named) for name in STATE}
    sheets = {name: rows for name, (rows, _) in parts.items()}
    known = known_items(**sheets).checkpoint()
    applied = applied_commands(commands, known, C.gates_df(spark)).checkpoint()
    results = item_results(applied, known).checkpoint()
    logs = appended_rows(log_rows(applied, known).checkpoint())
    logs = {name: append_after(read_published(spark, root, name), rows, ["submitted_at", "command_id"]) for name, rows in logs.items()}
    changed = sheets_after(results, **sheets, whole={name: read_published(spark, root, name) for name in STATE})
    unchanged = {name: rows for name, (_, rows) in parts.items()}
    return publish(spark, root, appended=logs, changed=changed, unchanged=unchanged, n_buckets=n_buckets, buckets=buckets)


def publish_import(spark: SparkSession, root: str, export_rows: DataFrame) -> int:
    """Adds the items of production-system exports that aren't active yet."""
    items, archive, mirror = (read_published(spark, root, name) for name in (*STATE, "mirror_items"))
    imported = ingest.import_exports(export_rows, items, archive, mirror)
    return publish(spark, root, {"order_items": imported.items, "mirror_items": imported.mirror_items})


def publish_repair(spark: SparkSession, root: str) -> int:
    """Keeps one row of each item id in the items sheet."""
    return publish(spark, root, {"order_items": ingest.repair_item_duplicates(read_published(spark, root, "order_items"))})


def publish_status(spark: SparkSession, root: str, ids: DataFrame, status: str) -> int:
    """Sets one status on the given items."""
    return publish(spark, root, {"order_items": ingest.set_status_bulk(read_published(spark, root, "order_items"), ids, status)})


def publish_by_month(spark: SparkSession, root: str, commands: DataFrame) -> None:
    """Publishes each calendar month's commands as a version of its own, oldest first."""
    month = month_start("submitted_at")
    for (first,) in commands.select(month.alias("month")).distinct().orderBy("month").collect():
        publish_commands(spark, root, commands.filter(month == F.lit(first)))


def publish_command_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes all submitted commands month by month; returns the audit rows that they added."""
    root = new_run_dir(spark, "published")
    publish_given(spark, root, folder, [*STATE, *LOGS])
    publish_by_month(spark, root, read_table(spark, folder, "user_actions"))
    given = read_table(spark, folder, "change_log").agg(F.coalesce(F.max("row_seq"), F.lit(0)).alias("n")).scalar()
    return read_published(spark, root, "change_log").filter(F.col("row_seq") > given).drop("row_seq")
