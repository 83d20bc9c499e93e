"""Archive views: archived items, delivery performance and on-time rates.

The archive keeps every archiving event, so an id archived, reopened and
archived again has several rows; the counts here are of rows unless a job
says it counts distinct ids.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow import config as C
from gateflow.functions.dates import month_start, parse_due_date, parse_sheet_time
from gateflow.functions.text import strip_text
from gateflow.operators.relational import filter_facets
from gateflow.plans import sqlparts as Q
from gateflow.plans.items import active_items
from gateflow.sources.tables import read_table

Names = Iterable[str] | None


def _archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "finished_items", optional=True)


def _rate(on_time: Column, total: Column) -> Column:
    """on_time / total * 100, unrounded; 0 when total is 0."""
    return F.coalesce(F.try_divide(on_time.cast("double"), total) * 100.0, F.lit(0.0))


def _perf_aggs() -> list[Column]:
    p = F.col("performance")
    return [
        F.count(F.lit(1)).alias("total"),
        F.count_if(p == C.PERF_ON_TIME).alias("on_time"),
        F.count_if(p == C.PERF_LATE).alias("late"),
    ]


def archived_items(archive: DataFrame, owners: Names = None, ctrs: Names = None) -> DataFrame:
    """Archived rows by owner and contract filters, finish time parsed."""
    return filter_facets(archive, owner=owners, ctr=ctrs).select(
        "row_seq",
        "ctr",
        "product",
        "owner",
        "due_raw",
        parse_sheet_time("finished_at").alias("finished_at"),
        "performance",
    )


def archived_items_job(spark: SparkSession, folder: str) -> DataFrame:
    return archived_items(_archive(spark, folder))


ARCHIVED_ITEMS_SQL = f"""
SELECT row_seq, ctr, product, owner, due_raw, {Q.sheet_time('finished_at')} AS finished_at, performance
FROM finished_items
"""


def performance_counts(archive: DataFrame, owners: Names = None) -> DataFrame:
    """Archive rows per non-null performance label, largest first."""
    return (
        filter_facets(archive, owner=owners)
        .filter(F.col("performance").isNotNull())
        .groupBy("performance")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.desc("n_rows"), "performance")
    )


def performance_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return performance_counts(_archive(spark, folder))


PERFORMANCE_COUNTS_SQL = """
SELECT performance, count(*) AS n_rows FROM finished_items WHERE performance IS NOT NULL
GROUP BY performance ORDER BY n_rows DESC, performance
"""


def on_time_rate(archive: DataFrame, owners: Names = None) -> DataFrame:
    """One row: total, on time, late and the on-time percentage of all rows."""
    g = filter_facets(archive, owner=owners).agg(*_perf_aggs())
    return g.select("total", "on_time", "late", _rate(F.col("on_time"), F.col("total")).alias("rate"))


def on_time_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return on_time_rate(_archive(spark, folder))


ON_TIME_RATE_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE performance = '{C.PERF_ON_TIME}') AS on_time,
  count(*) FILTER (WHERE performance = '{C.PERF_LATE}') AS late,
  coalesce(count(*) FILTER (WHERE performance = '{C.PERF_ON_TIME}') * 100.0::DOUBLE / nullif(count(*), 0), 0.0) AS rate
FROM finished_items
"""


def on_time_by_owner(archive: DataFrame) -> DataFrame:
    """Delivery performance per owner (null owner its own row)."""
    g = archive.groupBy("owner").agg(*_perf_aggs())
    return g.select("owner", "total", "on_time", "late", _rate(F.col("on_time"), F.col("total")).alias("rate"))


def on_time_by_owner_job(spark: SparkSession, folder: str) -> DataFrame:
    return on_time_by_owner(_archive(spark, folder))


ON_TIME_BY_OWNER_SQL = f"""
SELECT owner, count(*) AS total, count(*) FILTER (WHERE performance = '{C.PERF_ON_TIME}') AS on_time,
  count(*) FILTER (WHERE performance = '{C.PERF_LATE}') AS late,
  count(*) FILTER (WHERE performance = '{C.PERF_ON_TIME}') * 100.0::DOUBLE / count(*) AS rate
FROM finished_items GROUP BY owner
"""


def archive_by_contract(archive: DataFrame) -> DataFrame:
    """Per contract: archived rows by performance and the on-time rate."""
    g = (
        archive.filter(F.col("ctr").isNotNull())
        .groupBy("ctr")
        .agg(*_perf_aggs(), F.count_if(F.col("performance") == C.PERF_NO_DATE).alias("no_date"))
    )
    return g.select(
        "ctr", "total", "on_time", "late", "no_date", _rate(F.col("on_time"), F.col("total")).alias("rate")
    )


def archive_by_contract_job(spark: SparkSession, folder: str) -> DataFrame:
    return archive_by_contract(_archive(spark, folder))


ARCHIVE_BY_CONTRACT_SQL = f"""
SELECT ctr, count(*) AS total, count(*) FILTER (WHERE performance = '{C.PERF_ON_TIME}') AS on_time,
  count(*) FILTER (WHERE performance = '{C.PERF_LATE}') AS late,
  count(*) FILTER (WHERE performance = '{C.PERF_NO_DATE}') AS no_date,
  count(*) FILTER (WHERE performance = '{C.PERF_ON_TIME}') * 100.0::DOUBLE / count(*) AS rate
FROM finished_items WHERE ctr IS NOT NULL GROUP BY ctr
"""


def on_time_by_month(archive: DataFrame) -> DataFrame:
    """Monthly delivery performance by finish month."""
    g = (
        archive.withColumn("_t", parse_sheet_time("finished_at"))
        .filter(F.col("_t").isNotNull())
        .groupBy(month_start("_t").alias("month"))
        .agg(*_perf_aggs())
    )
    return g.select("month", "total", "on_time", "late", _rate(F.col("on_time"), F.col("total")).alias("rate"))


def on_time_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return on_time_by_month(_archive(spark, folder))


ON_TIME_BY_MONTH_SQL = f"""
WITH a AS (SELECT *, {Q.sheet_time('finished_at')} AS t FROM finished_items)
SELECT CAST(date_trunc('month', t) AS DATE) AS month, count(*) AS total,
  count(*) FILTER (WHERE performance = '{C.PERF_ON_TIME}') AS on_time,
  count(*) FILTER (WHERE performance = '{C.PERF_LATE}') AS late,
  count(*) FILTER (WHERE performance = '{C.PERF_ON_TIME}') * 100.0::DOUBLE / count(*) AS rate
FROM a WHERE t IS NOT NULL GROUP BY 1
"""


def lateness_quantiles(archive: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days late, per finish month.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    partitions, so a month holding most of the rows costs no more memory
    than any other.  Relative rank error is 1 / ``accuracy``.
    """
    t = parse_sheet_time("finished_at")
    d = parse_due_date("due_raw")
    rows = archive.select(t.alias("t"), d.alias("due")).filter(F.col("t").isNotNull() & F.col("due").isNotNull())
    days = F.datediff(F.to_date("t"), F.col("due"))
    return (
        rows.groupBy(month_start("t").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(days, 0.5, accuracy).cast("long").alias("p50"),
            F.percentile_approx(days, 0.9, accuracy).cast("long").alias("p90"),
        )
    )


def lateness_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return lateness_quantiles(_archive(spark, folder))


def archive_duplicates(archive: DataFrame, order_items: DataFrame) -> DataFrame:
    """Archived ids with several archive rows, or also present among active ids."""
    a = (
        archive.filter(F.col("item_id").isNotNull())
        .groupBy(strip_text("item_id").alias("item_id"))
        .agg(F.count(F.lit(1)).alias("n_archive_rows"), F.max("row_seq").alias("last_row_seq"))
    )
    active_ids = (
        order_items.filter(F.col("item_id").isNotNull())
        .select(strip_text("item_id").alias("item_id"))
        .distinct()
        .withColumn("also_active", F.lit(True))
    )
    j = a.join(active_ids, "item_id", "left").withColumn("also_active", F.coalesce("also_active", F.lit(False)))
    return j.filter((F.col("n_archive_rows") > 1) | F.col("also_active")).select(
        "item_id", "n_archive_rows", "last_row_seq", "also_active"
    )


def archive_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return archive_duplicates(_archive(spark, folder), read_table(spark, folder, "order_items"))


ARCHIVE_DUPLICATES_SQL = f"""
WITH a AS (SELECT {Q.strip('item_id')} AS item_id, count(*) AS n_archive_rows, max(row_seq) AS last_row_seq
           FROM finished_items WHERE item_id IS NOT NULL GROUP BY 1),
o AS (SELECT DISTINCT {Q.strip('item_id')} AS item_id FROM order_items WHERE item_id IS NOT NULL)
SELECT a.item_id, n_archive_rows, last_row_seq, o.item_id IS NOT NULL AS also_active
FROM a LEFT JOIN o ON a.item_id = o.item_id
WHERE n_archive_rows > 1 OR o.item_id IS NOT NULL
"""


def archived_ids(archive: DataFrame) -> DataFrame:
    """Distinct stripped archive ids with the columns of their latest row."""
    cols = [c for c in archive.columns if c not in ("item_id", "row_seq")]
    return (
        archive.filter(F.col("item_id").isNotNull())
        .groupBy(strip_text("item_id").alias("item_id"))
        .agg(F.max_by(F.struct("row_seq", *cols), "row_seq").alias("_r"))
        .select("item_id", "_r.*")
    )


def contract_completion(items: DataFrame, archive: DataFrame) -> DataFrame:
    """Per contract: active and archived item counts and the archived share."""
    act = items.filter(F.col("ctr").isNotNull()).groupBy("ctr").agg(F.count(F.lit(1)).alias("n_active"))
    arc = (
        archived_ids(archive)
        .filter(F.col("ctr").isNotNull())
        .groupBy("ctr")
        .agg(F.count(F.lit(1)).alias("n_archived"))
    )
    j = act.join(arc, "ctr", "full_outer").select(
        "ctr",
        F.coalesce("n_active", F.lit(0)).cast("long").alias("n_active"),
        F.coalesce("n_archived", F.lit(0)).cast("long").alias("n_archived"),
    )
    return j.withColumn(
        "share_archived", F.col("n_archived").cast("double") / (F.col("n_active") + F.col("n_archived"))
    )


def contract_completion_job(spark: SparkSession, folder: str) -> DataFrame:
    return contract_completion(active_items(read_table(spark, folder, "order_items")), _archive(spark, folder))


CONTRACT_COMPLETION_SQL = f"""
WITH act AS (SELECT ctr, count(*) AS n_active FROM ({Q.ACTIVE_ITEMS}) WHERE ctr IS NOT NULL GROUP BY ctr),
ids AS (SELECT {Q.strip('item_id')} AS item_id, arg_max(ctr, row_seq) AS ctr
        FROM finished_items WHERE item_id IS NOT NULL GROUP BY 1),
arc AS (SELECT ctr, count(*) AS n_archived FROM ids WHERE ctr IS NOT NULL GROUP BY ctr)
SELECT coalesce(act.ctr, arc.ctr) AS ctr, coalesce(n_active, 0) AS n_active, coalesce(n_archived, 0) AS n_archived,
  coalesce(n_archived, 0) * 1.0::DOUBLE / (coalesce(n_active, 0) + coalesce(n_archived, 0)) AS share_archived
FROM act FULL OUTER JOIN arc ON act.ctr = arc.ctr
"""
