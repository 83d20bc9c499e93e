"""Data-quality checks on the hand-edited sheets: unreadable due dates,
defect counts and repeated item ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow import config as C
from gateflow.functions.dates import parse_due_date
from gateflow.functions.text import is_blank, strip_text
from gateflow.plans import sqlparts as Q
from gateflow.plans.items import active_items
from gateflow.sources.tables import read_table


def due_date_audit(items: DataFrame) -> DataFrame:
    """Per distinct due-date text of active items: parsed date, verdict, item count."""
    g = items.groupBy("due_raw").agg(F.count(F.lit(1)).alias("n_items"))
    due = parse_due_date("due_raw")
    status = F.when(due.isNotNull(), "ok").when(is_blank("due_raw"), "missing").otherwise("unreadable")
    return g.select("due_raw", due.alias("due_date"), status.alias("status"), "n_items")


def due_date_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return due_date_audit(active_items(read_table(spark, folder, "order_items")))


DUE_DATE_AUDIT_SQL = f"""
SELECT due_raw, {Q.due_date('due_raw')} AS due_date,
  CASE WHEN {Q.due_date('due_raw')} IS NOT NULL THEN 'ok'
       WHEN due_raw IS NULL OR {Q.strip('due_raw')} = '' THEN 'missing' ELSE 'unreadable' END AS status,
  count(*) AS n_items
FROM ({Q.ACTIVE_ITEMS}) GROUP BY due_raw
"""

QUALITY_CHECKS = ("null_id", "padded_id", "repeat_id", "unknown_status", "bad_due", "no_owner", "no_quantity")


def item_quality_report(order_items: DataFrame) -> DataFrame:
    """Count each kind of defect over every row of the active items sheet.

    One pass of partial aggregates; repeated ids are counted as rows with an
    id minus distinct stripped ids, which equals the rows whose id already
    occurred at a smaller position.
    """
    i = F.col("item_id")
    s = F.col("status")
    due = parse_due_date("due_raw")
    one = order_items.agg(
        F.count_if(i.isNull()).alias("null_id"),
        F.count_if(i != strip_text(i)).alias("padded_id"),
        (F.count(i) - F.count_distinct(strip_text(i))).alias("repeat_id"),
        F.count_if(s.isNull() | ~s.isin(list(C.STATUSES))).alias("unknown_status"),
        F.count_if(~is_blank("due_raw") & due.isNull()).alias("bad_due"),
        F.count_if(is_blank("owner")).alias("no_owner"),
        F.count_if(F.col("quantity").isNull()).alias("no_quantity"),
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in QUALITY_CHECKS)
    return one.selectExpr(f"stack({len(QUALITY_CHECKS)}, {pairs}) AS (check, n_rows)").select(
        "check", F.col("n_rows").cast("long")
    )


def item_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_quality_report(read_table(spark, folder, "order_items"))


ITEM_QUALITY_REPORT_SQL = f"""
WITH o AS (SELECT *, {Q.strip('item_id')} AS k FROM order_items),
a AS (SELECT
  count(*) FILTER (WHERE item_id IS NULL) AS null_id,
  count(*) FILTER (WHERE item_id <> k) AS padded_id,
  count(item_id) - count(DISTINCT k) AS repeat_id,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN {Q.in_list(C.STATUSES)}) AS unknown_status,
  count(*) FILTER (WHERE due_raw IS NOT NULL AND {Q.strip('due_raw')} <> '' AND {Q.due_date('due_raw')} IS NULL)
    AS bad_due,
  count(*) FILTER (WHERE owner IS NULL OR {Q.strip('owner')} = '') AS no_owner,
  count(*) FILTER (WHERE quantity IS NULL) AS no_quantity FROM o)
SELECT 'null_id' AS "check", null_id AS n_rows FROM a UNION ALL SELECT 'padded_id', padded_id FROM a
UNION ALL SELECT 'repeat_id', repeat_id FROM a UNION ALL SELECT 'unknown_status', unknown_status FROM a
UNION ALL SELECT 'bad_due', bad_due FROM a UNION ALL SELECT 'no_owner', no_owner FROM a
UNION ALL SELECT 'no_quantity', no_quantity FROM a
"""

_COMPARED = ("ctr", "product", "owner", "status", "due_raw", "quantity")


def duplicate_item_ids(order_items: DataFrame) -> DataFrame:
    """Ids on more than one row, and whether the copies disagree."""
    g = (
        order_items.filter(F.col("item_id").isNotNull())
        .groupBy(strip_text("item_id").alias("item_id"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("row_seq").alias("first_row_seq"),
            F.count_distinct(F.struct(*_COMPARED)).alias("_variants"),
        )
    )
    return g.filter(F.col("n_rows") >= 2).select(
        "item_id", "n_rows", "first_row_seq", (F.col("_variants") > 1).alias("conflicting")
    )


def duplicate_item_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_item_ids(read_table(spark, folder, "order_items"))


DUPLICATE_ITEM_IDS_SQL = f"""
SELECT {Q.strip('item_id')} AS item_id, count(*) AS n_rows, min(row_seq) AS first_row_seq,
  count(DISTINCT ({", ".join(_COMPARED)})) > 1 AS conflicting
FROM order_items WHERE item_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""
