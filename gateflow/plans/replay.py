"""Replay of submitted commands to a fixpoint.

A batch accepts at most one command per item; the item's other passing
commands are deferred.  Replaying re-submits the deferred ones against the
new state, round after round, until a round accepts nothing.  Every round
removes at least one command from the pending set, so the loop ends after
at most as many rounds as the busiest item has commands.

Each round's state is checkpointed to the session's checkpoint folder, so
lineage stays one round deep and a lost executor recomputes at most one
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow import config as C
from gateflow.plans.commands import apply_state, decide_commands, sheet_state
from gateflow.plans.mirror import latest_archive_rows
from gateflow.session import checkpoint_dir
from gateflow.sources.tables import read_table


def replay_to_fixpoint(
    commands: DataFrame, order_items: DataFrame, finished_items: DataFrame, gates: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Apply commands in rounds until none is accepted.

    Returns the final items sheet, the final archive, the applied commands
    (``command_id, item_id, action, round``) and the number of rounds that
    accepted something.
    """
    spark = commands.sparkSession
    checkpoint_dir(spark)
    items = sheet_state(order_items).checkpoint(eager=True)
    archive = finished_items.checkpoint(eager=True)
    pending = commands.checkpoint(eager=True)
    applied = None
    rounds = 0
    while True:
        decided = decide_commands(pending, items, archive, gates).checkpoint(eager=True)
        accepted = decided.filter(F.col("verdict") == "accepted")
        if accepted.isEmpty():
            break
        rounds += 1
        new_items, new_archive = apply_state(decided, items, archive)
        items = new_items.checkpoint(eager=True)
        archive = new_archive.checkpoint(eager=True)
        done = accepted.select("command_id", "item_id", "action", F.lit(rounds).alias("round"))
        applied = done if applied is None else applied.unionByName(done)
        applied = applied.checkpoint(eager=True)
        deferred = decided.filter(F.col("verdict") == "deferred").select("command_id")
        pending = commands.join(deferred, "command_id", "left_semi").checkpoint(eager=True)
    if applied is None:
        applied = spark.createDataFrame([], "command_id long, item_id string, action string, round int")
    return items, archive, applied, rounds


def final_item_states(items: DataFrame, archive: DataFrame, applied: DataFrame) -> DataFrame:
    """One row per known id: where it ends up, its status, owner and due date,
    and how many replayed commands touched it."""
    active = items.filter(F.col("item_id").isNotNull()).select(
        "item_id", F.lit("active").alias("location"), "status", "owner", "due_raw"
    )
    archived = (
        latest_archive_rows(archive)
        .join(active.select("item_id"), "item_id", "left_anti")
        .select("item_id", F.lit("archived").alias("location"), "status", "owner", "due_raw")
    )
    touched = applied.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_applied"), F.max("round").cast("long").alias("last_round")
    )
    return (
        active.unionByName(archived)
        .join(touched, "item_id", "left")
        .withColumn("n_applied", F.coalesce("n_applied", F.lit(0)).cast("long"))
    )


def command_replay_fixpoint_job(spark: SparkSession, folder: str) -> DataFrame:
    items, archive, applied, _ = replay_to_fixpoint(
        read_table(spark, folder, "user_actions"),
        read_table(spark, folder, "order_items"),
        read_table(spark, folder, "finished_items", optional=True),
        C.gates_df(spark),
    )
    return final_item_states(items, archive, applied)
