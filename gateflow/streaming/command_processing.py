"""Apply submitted commands continuously, in the order of submission, whenever they arrive.

Arriving commands are kept in a log.  A batch replays, from the given tables,
all commands of the items that it names and of no others, so a command that
arrives after later ones still takes its place, and one that had to wait for an
earlier one of its item is settled then.  The batch writes how these items end
and what their commands add to the logs, to folders named by its number: a
batch that is run again after a failure replaces them, and a newer one's rows
for an item replace all older ones.  A command that is sent twice counts once.

``current_tables`` puts the tables together from the given ones and the newest
rows of each item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gateflow import config as C
from gateflow.functions.text import strip_text
from gateflow.operators.positions import append_after
from gateflow.operators.relational import upsert_by_key
from gateflow.plans.mirror import mirror_projection, set_archived_flag
from gateflow.plans.ordered_replay import ARCHIVED, applied_commands, appended_rows, final_states, item_results, known_items, log_rows, sheets_after
from gateflow.schemas import USER_ACTIONS
from gateflow.session import checkpoint_dir
from gateflow.sources.published import publish
from gateflow.sources.tables import read_table
from gateflow.streaming.common import batch_path, file_stream, new_run_dir, read_batches, run_available, table_files


def _of_items(table: DataFrame, ids: DataFrame) -> DataFrame:
    return table.join(ids, strip_text(table["item_id"]) == ids["_id"], "left_semi")


def start_command_processing(
    spark: SparkSession,
    source_dir: str,
    order_items: DataFrame,
    finished_items: DataFrame,
    run_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start or go on with the stream; the given tables must stay as they are for all of a run."""
    commands = file_stream(spark, source_dir, USER_ACTIONS, glob, max_files_per_trigger)
    gates = C.gates_df(spark)
    checkpoint_dir(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        log = f"{run_dir}/commands"
        batch.select(*USER_ACTIONS.fieldNames()).write.mode("overwrite").parquet(batch_path(log, batch_id))
        new = spark.read.schema(USER_ACTIONS).parquet(batch_path(log, batch_id))
        ids = new.filter("item_id is not null").select(strip_text("item_id").alias("_id")).distinct().checkpoint()
        so_far = read_batches(spark, log, USER_ACTIONS).filter(F.col("batch_id") <= batch_id).drop("batch_id")
        known = known_items(_of_items(order_items, ids), _of_items(finished_items, ids)).checkpoint()
        applied = applied_commands(_of_items(so_far, ids).dropDuplicates(["command_id"]), known, gates).checkpoint()
        item_results(applied, known).write.mode("overwrite").parquet(batch_path(f"{run_dir}/items", batch_id))
        log_rows(applied, known).write.mode("overwrite").parquet(batch_path(f"{run_dir}/applied", batch_id))

    w = commands.writeStream.foreachBatch(process).option("checkpointLocation", f"{run_dir}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_results(spark: SparkSession, run_dir: str, order_items: DataFrame, finished_items: DataFrame) -> DataFrame:
    """How every known item ends: the newest row of items that commands named, the given state of others."""
    none = spark.createDataFrame([], USER_ACTIONS)
    known = known_items(order_items, finished_items)
    given = item_results(applied_commands(none, known, C.gates_df(spark)), known)
    written = read_batches(spark, f"{run_dir}/items", StructType(given.schema.fields))
    if written is None:
        return given
    row = F.struct(*given.columns)
    newest = written.groupBy("item_id").agg(F.max_by(row, "batch_id").alias("row")).select("row.*")
    return given.join(newest, "item_id", "left_anti").unionByName(newest)


def current_tables(
    spark: SparkSession, run_dir: str, order_items: DataFrame, finished_items: DataFrame, mirror_items: DataFrame, logs: dict[str, DataFrame]
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Items, archive and item mirror as they are now, and the rows added to each of ``logs``."""
    results = current_results(spark, run_dir, order_items, finished_items).checkpoint()
    tables = sheets_after(results, order_items, finished_items)
    touched = results.filter("n_applied > 0")
    archived = F.lower("state") == ARCHIVED
    mirror = upsert_by_key(mirror_items, mirror_projection(touched.filter(~archived)), "id_item")
    tables["mirror_items"] = set_archived_flag(mirror, touched.filter(archived).select("item_id"))

    applied = read_batches(spark, f"{run_dir}/applied")
    if applied is None:
        return tables, {name: log.limit(0) for name, log in logs.items()}
    newest = read_batches(spark, f"{run_dir}/items").groupBy("item_id").agg(F.max("batch_id").alias("batch_id"))
    rows = appended_rows(applied.join(newest, ["item_id", "batch_id"]).drop("batch_id"))
    return tables, {name: append_after(log, rows[name], ["submitted_at", "command_id"]) for name, log in logs.items()}


def stream_command_processing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Processes all submitted commands, publishes the tables that they leave, and reports every known item."""
    run = new_run_dir(spark, "command-processing")
    sheets = read_table(spark, folder, "order_items"), read_table(spark, folder, "finished_items", optional=True)
    run_available(start_command_processing(spark, table_files(folder, "user_actions"), *sheets, run))
    logs = {name: read_table(spark, folder, name, optional=True) for name in ("change_log", "gate_checks", "rework_entries")}
    tables, added = current_tables(spark, run, *sheets, read_table(spark, folder, "mirror_items"), logs)
    publish(spark, f"{run}/published", tables, added)
    return final_states(current_results(spark, run, *sheets))
