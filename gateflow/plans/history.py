"""What the logs say about the past: where items stood each day, and how due dates moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gateflow import config as C
from gateflow.functions.dates import parse_sheet_time
from gateflow.functions.text import strip_text
from gateflow.operators.positions import with_previous
from gateflow.plans import sqlparts as Q
from gateflow.sources.tables import read_table

FIRST_DAY, LAST_DAY = "2023-09-01", "2024-03-31"

# Where a sign-off on each sheet takes an item.  A closed rework goes back to
# gate 3 or 4; the log doesn't say which.
_AFTER_SHEET = {sheet: after for (_, _, _, sheet, _, _), after in zip(C.GATE_TABLE, (*C.GATES[1:], C.STATUS_DONE), strict=True)} | {C.REWORK_SHEET: "GATE 3/4"}
PLACES = (C.GATE1, *_AFTER_SHEET.values(), C.GATE_REWORK)


def place_events(intake: DataFrame, checks: DataFrame, rework: DataFrame, archive: DataFrame) -> DataFrame:
    """Every logged move of an item: ``item_id``, its ``step`` in time, and the place (null: out of all places)."""
    after = F.create_map(*[F.lit(x) for pair in _AFTER_SHEET.items() for x in pair])
    entered = intake.groupBy("item_id").agg(F.min("entered_on").cast("timestamp_ntz").alias("at"))
    time = parse_sheet_time
    parts = [
        entered.select("item_id", "at", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("row_seq"), F.lit(C.GATE1).alias("place")),
        rework.select("item_id", time("logged_at").alias("at"), F.lit(1).alias("kind"), "row_seq", F.lit(C.GATE_REWORK).alias("place")),
        checks.filter(F.col("sheet").isin(*_AFTER_SHEET)).select("item_id", time("logged_at").alias("at"), F.lit(2).alias("kind"), "row_seq", after[F.col("sheet")].alias("place")),
        archive.select("item_id", time("finished_at").alias("at"), F.lit(3).alias("kind"), "row_seq", F.lit(None).cast("string").alias("place")),
    ]
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part)
    return events.filter("item_id is not null and at is not null").select("item_id", F.struct("at", "kind", "row_seq").alias("step"), "place")


def gate_backlog_by_day(events: DataFrame, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Items in each place at the end of each day.

    Only an item's last event of a day counts, so no group is longer than the
    history has days.  Each adds one to its place and takes one from the place
    before; running sums of these changes give the counts.
    """
    day = F.greatest(F.to_date("step.at"), F.lit(start).cast("date"))
    last = events.withColumn("day", day).filter(F.col("day") <= F.lit(end).cast("date")).groupBy("item_id", "day").agg(F.max(F.struct("step", "place"))["place"].alias("place"))
    before = F.lag("place").over(Window.partitionBy("item_id").orderBy("day"))
    moves = last.withColumn("moves", F.array(F.struct("place", F.lit(1).alias("change")), F.struct(before.alias("place"), F.lit(-1).alias("change"))))
    changes = moves.select("day", F.explode("moves").alias("move")).filter("move.place is not null")
    changes = changes.groupBy("day", F.col("move.place").alias("place")).agg(F.sum("move.change").alias("change"))
    spark = events.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))
    every = days.select("day", F.explode(F.array(*map(F.lit, PLACES))).alias("place"))
    so_far = Window.partitionBy("place").orderBy("day")
    return every.join(changes, ["day", "place"], "left").select("day", "place", F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("n_items"))


def gate_backlog_by_day_job(spark: SparkSession, folder: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    tables = [read_table(spark, folder, name, optional=True) for name in ("item_intake", "gate_checks", "rework_entries", "finished_items")]
    tables = [t.withColumn("item_id", strip_text("item_id")) for t in tables]
    return gate_backlog_by_day(place_events(*tables), start, end)


GATE_BACKLOG_BY_DAY_SQL = f"""
WITH e AS (
  SELECT {Q.strip('item_id')} AS item_id, CAST(min(entered_on) AS TIMESTAMP) AS logged, 0 AS kind, 0 AS row_seq, '{C.GATE1}' AS place
  FROM item_intake GROUP BY 1
  UNION ALL SELECT {Q.strip('item_id')}, {Q.sheet_time('logged_at')}, 1, row_seq, '{C.GATE_REWORK}' FROM rework_entries
  UNION ALL SELECT {Q.strip('item_id')}, {Q.sheet_time('logged_at')}, 2, row_seq,
    CASE sheet {' '.join(f"WHEN '{s}' THEN '{p}'" for s, p in _AFTER_SHEET.items())} END
  FROM gate_checks WHERE sheet IN ({', '.join(f"'{s}'" for s in _AFTER_SHEET)})
  UNION ALL SELECT {Q.strip('item_id')}, {Q.sheet_time('finished_at')}, 3, row_seq, NULL FROM finished_items),
k AS (SELECT *, lead(logged) OVER (PARTITION BY item_id ORDER BY logged, kind, row_seq) AS until FROM e
      WHERE item_id IS NOT NULL AND logged IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY)) AS DATE) AS day),
p AS (SELECT unnest([{', '.join(f"'{p}'" for p in PLACES)}]) AS place),
n AS (SELECT d.day, k.place, count(*) AS n_items FROM d JOIN k
      ON k.logged < d.day + INTERVAL 1 DAY AND (k.until IS NULL OR k.until >= d.day + INTERVAL 1 DAY) GROUP BY 1, 2)
SELECT d.day, p.place, coalesce(n.n_items, 0) AS n_items FROM d CROSS JOIN p LEFT JOIN n ON n.day = d.day AND n.place = p.place
"""


_AMENDED = r"^LOTE: Data (\d{4}-\d{2}-\d{2})"


def due_date_slippage(change_log: DataFrame) -> DataFrame:
    """Per contract: moves of due dates by repeated batch amendments.

    The log names no item, so rows with one contract and product count as one
    item's.  A contract without a move has no row.
    """
    amended = change_log.select(
        "ctr", "product", parse_sheet_time("logged_at").alias("at"), "row_seq", F.nullif(F.regexp_extract("change", _AMENDED, 1), F.lit("")).try_cast("date").alias("due")
    )
    rows = with_previous(amended.dropna(), ["ctr", "product"], ["at", "row_seq"], "due", "due_before")
    days = F.datediff("due", "due_before").cast("long")
    moves = rows.withColumn("days", days).filter("days != 0")
    return moves.groupBy("ctr").agg(
        F.count(F.lit(1)).alias("n_moves"),
        F.count_if(F.col("days") > 0).alias("n_postponed"),
        F.sum("days").alias("net_days"),
        F.greatest(F.max("days"), F.lit(0)).alias("max_postponed_days"),
    )


def due_date_slippage_job(spark: SparkSession, folder: str) -> DataFrame:
    return due_date_slippage(read_table(spark, folder, "change_log"))


DUE_DATE_SLIPPAGE_SQL = rf"""
WITH a AS (SELECT ctr, product, row_seq, {Q.sheet_time('logged_at')} AS logged,
             try_cast(nullif(regexp_extract(change, '{_AMENDED}', 1), '') AS DATE) AS due FROM change_log),
m AS (SELECT ctr, due - lag(due) OVER (PARTITION BY ctr, product ORDER BY logged, row_seq) AS days FROM a
      WHERE ctr IS NOT NULL AND product IS NOT NULL AND logged IS NOT NULL AND due IS NOT NULL)
SELECT ctr, count(*) AS n_moves, count(*) FILTER (WHERE days > 0) AS n_postponed,
  CAST(sum(days) AS BIGINT) AS net_days, CAST(greatest(max(days), 0) AS BIGINT) AS max_postponed_days
FROM m WHERE days <> 0 GROUP BY ctr
"""
