"""Keep the contract monitor current as export files arrive, in any order.

An export line adds an item if it is the first of its id (by file name, then
line number) and the id isn't active.  A file may arrive after later ones, so
each batch keeps, for the ids that it names, the first line so far.  Contracts
that got a new or an earlier line are summed up again from these lines; the
others keep their row.  What the given items add to a contract is computed once.

All of a batch's tables lie in folders named by its number, made from those of
earlier batches: one that is run again writes the same, and a file that arrives
again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow import config as C
from gateflow.functions.dates import parse_due_date
from gateflow.functions.workflow import days_left, deadline_class
from gateflow.plans.ingest import first_lines
from gateflow.plans.items import active_items
from gateflow.schemas import EXPORT_ROWS
from gateflow.session import checkpoint_dir
from gateflow.sources.tables import parse_exports, read_table
from gateflow.streaming.common import batch_path, file_stream, latest_batch, new_run_dir, read_batches, run_available, table_files

_PLACE = ["file_name", "line_no"]


def contract_state(items: DataFrame, due_date: str | None, order: list[str]) -> DataFrame:
    """Per non-null contract: item count, earliest due date, and the first item's owner that isn't null, as a struct."""
    due = parse_due_date("due_raw") if due_date is None else F.col(due_date)
    owned = F.when(F.col("owner").isNotNull(), F.struct(*order))
    grouped = items.filter("ctr is not null").groupBy("ctr")
    return grouped.agg(F.count(F.lit(1)).alias("n_items"), F.min(due).alias("due_date"), F.min_by("owner", owned).alias("owner"))


def combined(given: DataFrame, added: DataFrame) -> DataFrame:
    """Contract states of the given and the added items together; given items come first."""
    a, b = given.alias("a"), added.alias("b")
    return a.join(b, F.col("a.ctr") == F.col("b.ctr"), "full_outer").select(
        F.coalesce("a.ctr", "b.ctr").alias("ctr"),
        (F.coalesce("a.n_items", F.lit(0)) + F.coalesce("b.n_items", F.lit(0))).alias("n_items"),
        F.least("a.due_date", "b.due_date").alias("due_date"),
        F.coalesce("a.owner", "b.owner").alias("owner"),
    )


def _with_first_lines(lines: DataFrame) -> DataFrame:
    """Of several first lines of an id, from different batches, the first."""
    row = F.struct(*_PLACE, *[c for c in lines.columns if c not in (*_PLACE, "item_id")])
    return lines.groupBy("item_id").agg(F.min(row).alias("row")).select("item_id", "row.*")


def start_monitor_refresh(
    spark: SparkSession,
    source_dir: str,
    base_items: DataFrame,
    run_dir: str,
    as_of: str = C.DEFAULT_AS_OF,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    fmt: str = "parquet",
):
    """Start the stream over export files (parquet rows, or CSV with ``fmt='csv'``)."""
    if fmt == "csv":
        options = {"pathGlobFilter": glob, "maxFilesPerTrigger": max_files_per_trigger}
        files = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
        lines = parse_exports(files.options(**{k: v for k, v in options.items() if v}).load(source_dir))
    else:
        lines = file_stream(spark, source_dir, EXPORT_ROWS, glob, max_files_per_trigger)
    checkpoint_dir(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        def path(name: str, number: int = batch_id) -> str:
            return batch_path(f"{run_dir}/{name}", number)

        active = active_items(base_items)
        if batch_id == 0:
            contract_state(active, None, ["row_seq"]).write.mode("overwrite").parquet(f"{run_dir}/given")
        new = first_lines(batch).join(active.select("item_id"), "item_id", "left_anti").checkpoint()
        new.write.mode("overwrite").parquet(path("lines"))
        lines = read_batches(spark, f"{run_dir}/lines", new.schema).filter(F.col("batch_id") <= batch_id).drop("batch_id")

        # An earlier line of an id may name another contract than the one before it did.
        contracts = lines.join(new.select("item_id"), "item_id", "left_semi").select("ctr").distinct().checkpoint()
        ids = lines.join(contracts, "ctr", "left_semi").select("item_id").distinct()
        first = _with_first_lines(lines.join(ids, "item_id", "left_semi")).join(contracts, "ctr", "left_semi")
        added = contract_state(first, "due_date", _PLACE)
        if batch_id > 0:
            before = spark.read.schema(added.schema).parquet(path("added", batch_id - 1))
            added = added.unionByName(before.join(contracts, "ctr", "left_anti"))
        added.write.mode("overwrite").parquet(path("added"))

        state = combined(spark.read.parquet(f"{run_dir}/given"), spark.read.schema(added.schema).parquet(path("added")))
        days = days_left("due_date", as_of)
        monitor = state.select("*", days.alias("days_left"), deadline_class(days).alias("deadline_class"))
        monitor.write.mode("overwrite").parquet(path("monitor"))

    w = lines.writeStream.foreachBatch(process).option("checkpointLocation", f"{run_dir}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 minutes")
    return w.start()


def monitor_result(spark: SparkSession, run_dir: str) -> DataFrame:
    """The monitor as written by the last processed batch."""
    m = latest_batch(spark, f"{run_dir}/monitor")
    return m.select("ctr", "n_items", "due_date", "owner", "days_left", "deadline_class").orderBy(
        F.asc_nulls_last("due_date"), "ctr"
    )


def stream_monitor_refresh_job(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    run = new_run_dir(spark, "monitor-refresh")
    items = read_table(spark, folder, "order_items")
    run_available(start_monitor_refresh(spark, table_files(folder, "export_rows"), items, run, as_of))
    return monitor_result(spark, run)


def _final_monitor_sql() -> str:
    from gateflow.plans import sqlparts as Q
    from gateflow.plans.ingest import IMPORT_EXPORT_FILES_SQL

    as_of = C.DEFAULT_AS_OF
    return f"""
WITH imp AS ({IMPORT_EXPORT_FILES_SQL}),
added AS (SELECT (SELECT coalesce(max(row_seq), 0) FROM order_items)
                   + row_number() OVER (ORDER BY file_name, line_no) AS row_seq,
                 item_id, ctr, owner, strftime(due_date, '%Y-%m-%d') AS due_raw FROM imp),
u AS (SELECT row_seq, item_id, ctr, owner, due_raw FROM ({Q.ACTIVE_ITEMS}) UNION ALL SELECT * FROM added),
g AS (SELECT ctr, count(*) AS n_items, min({Q.due_date('due_raw')}) AS due_date,
        arg_min(owner, row_seq) FILTER (WHERE owner IS NOT NULL) AS owner
      FROM u WHERE ctr IS NOT NULL GROUP BY ctr)
SELECT ctr, n_items, due_date, owner, CAST(due_date - DATE '{as_of}' AS BIGINT) AS days_left,
  CASE WHEN due_date IS NULL THEN 'SEM DATA' WHEN due_date - DATE '{as_of}' < 0 THEN 'ATRASO'
       WHEN due_date - DATE '{as_of}' <= 3 THEN 'URGENTE' ELSE 'NO PRAZO' END AS deadline_class
FROM g ORDER BY due_date NULLS LAST, ctr
"""


# The monitor once every export file is imported: what the stream converges to.
STREAM_MONITOR_REFRESH_SQL = _final_monitor_sql()
