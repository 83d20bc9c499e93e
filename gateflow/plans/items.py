"""Active items and the views built on them: contract monitor, item lists,
queues and per-contract, per-owner and per-site summaries.

Every job here starts from :func:`active_items`, the cleaned sheet with one
row per item id.  Grouping jobs aggregate partially before the shuffle, so a
contract holding a large share of all items costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow import config as C
from gateflow.functions.dates import parse_due_date
from gateflow.functions.text import item_number, strip_text
from gateflow.functions.workflow import days_left, deadline_class, deadline_label, traffic_light
from gateflow.operators.relational import filter_facets, keep_first
from gateflow.plans import sqlparts as Q
from gateflow.sources.tables import read_table

Names = Iterable[str] | None


# --------------------------------------------------------------------------
# Active items


def active_items(order_items: DataFrame) -> DataFrame:
    """Clean the active items sheet into one row per item id.

    Rows without an id are dropped, ids are stripped of outer Unicode white
    space (an id that is all spaces becomes ''), and per id the row with the
    smallest ``row_seq`` (sheet position) is kept.  ``sort_num`` is the first
    number in the item label, for natural ordering.
    """
    cleaned = order_items.filter(F.col("item_id").isNotNull()).withColumn("item_id", strip_text("item_id"))
    first = keep_first(cleaned, "item_id", ["row_seq"])
    return first.withColumn("sort_num", item_number("item_label"))


def active_items_job(spark: SparkSession, folder: str) -> DataFrame:
    return active_items(read_table(spark, folder, "order_items"))


ACTIVE_ITEMS_SQL = Q.ACTIVE_ITEMS


def _with_due(items: DataFrame) -> DataFrame:
    return items.withColumn("due_date", parse_due_date("due_raw"))


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return active_items(read_table(spark, folder, "order_items"))


# --------------------------------------------------------------------------
# Contract monitor (flagship)


def contract_monitor(
    items: DataFrame, as_of: str = C.DEFAULT_AS_OF, owners: Names = None, ctrs: Names = None
) -> DataFrame:
    """Per contract: item count, earliest due date, owner, days left, class.

    Filters apply to items before grouping.  The owner is the first non-null
    owner in sheet order.  Completed items still count.  Rows come most
    pressing first: earliest due date, undated last.
    """
    f = filter_facets(items, owner=owners, ctr=ctrs).filter(F.col("ctr").isNotNull())
    agg = _with_due(f).groupBy("ctr").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.min("due_date").alias("due_date"),
        F.min_by("owner", F.when(F.col("owner").isNotNull(), F.col("row_seq"))).alias("owner"),
    )
    d = days_left("due_date", as_of)
    return agg.select(
        "ctr", "n_items", "due_date", "owner", d.alias("days_left"), deadline_class(d).alias("deadline_class")
    ).orderBy(F.asc_nulls_last("due_date"), "ctr")


def contract_monitor_job(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return contract_monitor(_items(spark, folder), as_of)


CONTRACT_MONITOR_SQL = f"""
WITH a AS ({Q.ACTIVE_ITEMS}),
g AS (
  SELECT ctr, count(*) AS n_items, min({Q.due_date('due_raw')}) AS due_date,
         arg_min(owner, row_seq) FILTER (WHERE owner IS NOT NULL) AS owner
  FROM a WHERE ctr IS NOT NULL GROUP BY ctr)
SELECT ctr, n_items, due_date, owner, CAST(due_date - DATE '{C.DEFAULT_AS_OF}' AS BIGINT) AS days_left,
  CASE WHEN due_date IS NULL THEN 'SEM DATA' WHEN due_date - DATE '{C.DEFAULT_AS_OF}' < 0 THEN 'ATRASO'
       WHEN due_date - DATE '{C.DEFAULT_AS_OF}' <= 3 THEN 'URGENTE' ELSE 'NO PRAZO' END AS deadline_class
FROM g ORDER BY due_date NULLS LAST, ctr
"""


# --------------------------------------------------------------------------
# Item lists


def contract_items(
    items: DataFrame, as_of: str = C.DEFAULT_AS_OF, owners: Names = None, ctrs: Names = None
) -> DataFrame:
    """Each contract's items in natural order, with due date and traffic light."""
    f = _with_due(filter_facets(items, owner=owners, ctr=ctrs).filter(F.col("ctr").isNotNull()))
    d = days_left("due_date", as_of)
    return f.select(
        "ctr",
        "item_id",
        "product",
        "status",
        "due_date",
        F.coalesce(F.date_format("due_date", "dd/MM"), F.lit("S/D")).alias("due_label"),
        d.alias("days_left"),
        traffic_light(d).alias("light"),
        "sort_num",
        "row_seq",
    ).orderBy("ctr", "sort_num", "row_seq").drop("row_seq")


def contract_items_job(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return contract_items(_items(spark, folder), as_of)


CONTRACT_ITEMS_SQL = f"""
WITH a AS (SELECT *, {Q.due_date('due_raw')} AS due_date FROM ({Q.ACTIVE_ITEMS}) WHERE ctr IS NOT NULL)
SELECT ctr, item_id, product, status, due_date, coalesce(strftime(due_date, '%d/%m'), 'S/D') AS due_label,
  CAST(due_date - DATE '{C.DEFAULT_AS_OF}' AS BIGINT) AS days_left,
  CASE WHEN due_date - DATE '{C.DEFAULT_AS_OF}' > 3 THEN '#28a745' WHEN due_date IS NULL THEN 'grey'
       ELSE '#FF0000' END AS light, sort_num
FROM a ORDER BY ctr, sort_num, row_seq
"""


def item_deadlines(
    items: DataFrame, as_of: str = C.DEFAULT_AS_OF, owners: Names = None, ctrs: Names = None
) -> DataFrame:
    """Every active item with its deadline class and day count."""
    f = _with_due(filter_facets(items, owner=owners, ctr=ctrs))
    d = days_left("due_date", as_of)
    return f.select(
        "item_id",
        "ctr",
        "product",
        "owner",
        "status",
        "due_date",
        d.alias("days_left"),
        deadline_class(d).alias("deadline_class"),
        deadline_label(d).alias("deadline_label"),
        "sort_num",
        "row_seq",
    ).orderBy(F.asc_nulls_last("due_date"), "sort_num", "row_seq").drop("sort_num", "row_seq")


def item_deadlines_job(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return item_deadlines(_items(spark, folder), as_of)


ITEM_DEADLINES_SQL = f"""
WITH a AS (SELECT *, {Q.due_date('due_raw')} AS due_date FROM ({Q.ACTIVE_ITEMS})),
b AS (SELECT *, CAST(due_date - DATE '{C.DEFAULT_AS_OF}' AS BIGINT) AS d FROM a)
SELECT item_id, ctr, product, owner, status, due_date, d AS days_left,
  CASE WHEN d IS NULL THEN 'SEM DATA' WHEN d < 0 THEN 'ATRASO' WHEN d <= 3 THEN 'URGENTE' ELSE 'NO PRAZO' END
    AS deadline_class,
  CASE WHEN d IS NULL THEN 'SEM DATA' WHEN d < 0 THEN 'ATRASO (' || abs(d) || 'd)'
       WHEN d <= 3 THEN 'URGENTE (' || d || 'd)' ELSE 'NO PRAZO' END AS deadline_label
FROM b ORDER BY due_date NULLS LAST, sort_num, row_seq
"""


def gate_queue(items: DataFrame, gates: DataFrame, gate_id: str | None = None, ctrs: Names = None) -> DataFrame:
    """Items waiting at a gate (all four gates when ``gate_id`` is None), in natural order.

    ``gates`` is the four-row gate table, broadcast to the items.
    """
    g = gates.select("gate_id", F.col("waiting_status").alias("status"))
    if gate_id is not None:
        g = g.filter(F.col("gate_id") == gate_id)
    f = filter_facets(items, ctr=ctrs).join(F.broadcast(g), "status")
    return f.select("gate_id", "ctr", "item_id", "product", "owner", "sort_num", "row_seq").orderBy(
        "ctr", "sort_num", "row_seq"
    ).drop("row_seq")


def gate_queue_job(spark: SparkSession, folder: str, gate_id: str | None = None) -> DataFrame:
    return gate_queue(_items(spark, folder), C.gates_df(spark), gate_id)


def gate_queue_all_gates_job(spark: SparkSession, folder: str, ctrs: Names = None) -> DataFrame:
    """Items waiting at all four gates, gate by gate; items without a contract come last."""
    waiting = C.gates_df(spark).select("gate_id", F.col("waiting_status").alias("status"))
    rows = filter_facets(_items(spark, folder), ctr=ctrs).join(F.broadcast(waiting), "status")
    ordered = rows.orderBy("gate_id", F.asc_nulls_last("ctr"), "sort_num", "row_seq")
    return ordered.select("gate_id", "ctr", "item_id", "product", "owner", "sort_num")


GATE_QUEUE_SQL = f"""
WITH a AS ({Q.ACTIVE_ITEMS})
SELECT g.gate_id, a.ctr, a.item_id, a.product, a.owner, a.sort_num
FROM a JOIN ({Q.GATES}) g ON a.status = g.waiting_status
ORDER BY a.ctr, a.sort_num, a.row_seq
"""


def rework_queue(items: DataFrame, ctrs: Names = None) -> DataFrame:
    """Active items now in rework."""
    return filter_facets(items, ctr=ctrs).filter(F.col("status") == C.STATUS_REWORK).select(
        "item_id", "ctr", "product", "owner"
    )


def rework_queue_job(spark: SparkSession, folder: str) -> DataFrame:
    return rework_queue(_items(spark, folder))


REWORK_QUEUE_SQL = f"""
SELECT item_id, ctr, product, owner FROM ({Q.ACTIVE_ITEMS}) WHERE status = {Q.quote(C.STATUS_REWORK)}
"""


def archive_queue(items: DataFrame, ctrs: Names = None) -> DataFrame:
    """Completed items not yet archived."""
    return filter_facets(items, ctr=ctrs).filter(F.col("status") == C.STATUS_DONE).select(
        "item_id", "ctr", "product", "owner", "due_raw"
    )


def archive_queue_job(spark: SparkSession, folder: str) -> DataFrame:
    return archive_queue(_items(spark, folder))


ARCHIVE_QUEUE_SQL = f"""
SELECT item_id, ctr, product, owner, due_raw FROM ({Q.ACTIVE_ITEMS}) WHERE status = {Q.quote(C.STATUS_DONE)}
"""


def amend_defaults(items: DataFrame, selection: DataFrame, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Per contract, the owner and due date of the first selected item.

    ``selection`` holds ``(item_id, pos)`` in selection order; ids match after
    stripping.  An item without a readable due date suggests ``as_of``.
    """
    sel = selection.select(strip_text("item_id").alias("item_id"), "pos")
    joined = items.filter(F.col("ctr").isNotNull()).join(sel, "item_id")
    first = joined.groupBy("ctr").agg(
        F.min_by(F.struct("item_id", "owner", "due_raw"), F.struct("pos", "item_id")).alias("f")
    )
    due = parse_due_date("f.due_raw")
    return first.select(
        "ctr",
        F.col("f.item_id").alias("item_id"),
        F.col("f.owner").alias("owner"),
        F.coalesce(due, F.lit(as_of).cast("date")).alias("suggested_due"),
    )


# --------------------------------------------------------------------------
# Value lists and counts


def contract_item_counts(items: DataFrame) -> DataFrame:
    """Items per contract (null contract its own row) plus one total row."""
    n = F.count(F.lit(1)).alias("n_items")
    each = items.groupBy("ctr").agg(n).select(F.lit("contract").alias("scope"), "ctr", "n_items")
    total = items.agg(n).select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("ctr"), "n_items")
    return each.unionByName(total)


def contract_item_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return contract_item_counts(_items(spark, folder))


CONTRACT_ITEM_COUNTS_SQL = f"""
WITH a AS ({Q.ACTIVE_ITEMS})
SELECT 'contract' AS scope, ctr, count(*) AS n_items FROM a GROUP BY ctr
UNION ALL SELECT 'all', NULL, count(*) FROM a
"""


def owner_values(items: DataFrame) -> DataFrame:
    """Sorted distinct non-null owners of active items."""
    return items.select("owner").dropna().distinct().orderBy("owner")


def owner_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return owner_values(_items(spark, folder))


OWNER_VALUES_SQL = f"""
SELECT DISTINCT owner FROM ({Q.ACTIVE_ITEMS}) WHERE owner IS NOT NULL ORDER BY owner
"""


def contract_values(items: DataFrame, status: str | None = None) -> DataFrame:
    """Sorted distinct contracts, optionally only those with an item in ``status``."""
    f = items if status is None else items.filter(F.col("status") == status)
    return f.select("ctr").dropna().distinct().orderBy("ctr")


def contract_values_job(spark: SparkSession, folder: str, status: str | None = None) -> DataFrame:
    return contract_values(_items(spark, folder), status)


CONTRACT_VALUES_SQL = f"""
SELECT DISTINCT ctr FROM ({Q.ACTIVE_ITEMS}) WHERE ctr IS NOT NULL ORDER BY ctr
"""


def owners_all_tables(items: DataFrame, finished_items: DataFrame) -> DataFrame:
    """Sorted distinct owners across active items and every archive row."""
    return (
        items.select("owner")
        .union(finished_items.select("owner"))
        .dropna()
        .distinct()
        .orderBy("owner")
    )


def owners_all_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    return owners_all_tables(_items(spark, folder), read_table(spark, folder, "finished_items", optional=True))


OWNERS_ALL_TABLES_SQL = f"""
SELECT owner FROM (SELECT owner FROM ({Q.ACTIVE_ITEMS}) UNION SELECT owner FROM finished_items)
WHERE owner IS NOT NULL ORDER BY owner
"""


def gate_counts(items: DataFrame, gates: DataFrame, owners: Names = None) -> DataFrame:
    """Items waiting at each of the four gates; zero when none."""
    counts = (
        filter_facets(items, owner=owners)
        .filter(F.col("status").isin([g[1] for g in C.GATE_TABLE]))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    g = gates.select("gate_id", F.col("waiting_status").alias("status"))
    return g.join(counts, "status", "left").select(
        "gate_id", "status", F.coalesce("n", F.lit(0)).cast("long").alias("n_items")
    )


def gate_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return gate_counts(_items(spark, folder), C.gates_df(spark))


GATE_COUNTS_SQL = f"""
WITH a AS ({Q.ACTIVE_ITEMS})
SELECT g.gate_id, g.waiting_status AS status,
  (SELECT count(*) FROM a WHERE a.status = g.waiting_status) AS n_items
FROM ({Q.GATES}) g
"""


# --------------------------------------------------------------------------
# Summaries


def contract_status_matrix(items: DataFrame) -> DataFrame:
    """Per contract, active items in each status as one wide row."""
    named = {
        "g1": C.STATUS_G1,
        "g2": C.STATUS_G2,
        "g3": C.STATUS_G3,
        "g4": C.STATUS_G4,
        "done": C.STATUS_DONE,
        "rework": C.STATUS_REWORK,
    }
    s = F.col("status")
    aggs = [F.count_if(s == v).alias(k) for k, v in named.items()]
    aggs.append(F.count_if(s.isNull() | ~s.isin(list(named.values()))).alias("other"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    return items.filter(F.col("ctr").isNotNull()).groupBy("ctr").agg(*aggs)


def contract_status_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return contract_status_matrix(_items(spark, folder))


CONTRACT_STATUS_MATRIX_SQL = f"""
WITH a AS ({Q.ACTIVE_ITEMS})
SELECT ctr,
  count(*) FILTER (WHERE status = {Q.quote(C.STATUS_G1)}) AS g1,
  count(*) FILTER (WHERE status = {Q.quote(C.STATUS_G2)}) AS g2,
  count(*) FILTER (WHERE status = {Q.quote(C.STATUS_G3)}) AS g3,
  count(*) FILTER (WHERE status = {Q.quote(C.STATUS_G4)}) AS g4,
  count(*) FILTER (WHERE status = {Q.quote(C.STATUS_DONE)}) AS done,
  count(*) FILTER (WHERE status = {Q.quote(C.STATUS_REWORK)}) AS rework,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN {Q.in_list(C.STATUSES)}) AS other,
  count(*) AS total
FROM a WHERE ctr IS NOT NULL GROUP BY ctr
"""


def _is_open() -> F.Column:
    return ~F.col("status").eqNullSafe(F.lit(C.STATUS_DONE))


def owner_workload(items: DataFrame, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Per owner: open, late, urgent and rework items, and contracts touched."""
    f = _with_due(items)
    cls = deadline_class(days_left("due_date", as_of))
    open_ = _is_open()
    return f.groupBy("owner").agg(
        F.count_if(open_).alias("open_items"),
        F.count_if(open_ & (cls == C.CLASS_LATE)).alias("late"),
        F.count_if(open_ & (cls == C.CLASS_URGENT)).alias("urgent"),
        F.count_if(F.col("status") == C.STATUS_REWORK).alias("rework"),
        F.count_distinct("ctr").alias("contracts"),
    )


def owner_workload_job(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return owner_workload(_items(spark, folder), as_of)


OWNER_WORKLOAD_SQL = f"""
WITH a AS (SELECT *, {Q.due_date('due_raw')} - DATE '{C.DEFAULT_AS_OF}' AS d,
                 status IS DISTINCT FROM {Q.quote(C.STATUS_DONE)} AS op FROM ({Q.ACTIVE_ITEMS}))
SELECT owner, count(*) FILTER (WHERE op) AS open_items,
  count(*) FILTER (WHERE op AND d < 0) AS late,
  count(*) FILTER (WHERE op AND d BETWEEN 0 AND 3) AS urgent,
  count(*) FILTER (WHERE status = {Q.quote(C.STATUS_REWORK)}) AS rework,
  count(DISTINCT ctr) AS contracts
FROM a GROUP BY owner
"""


def late_items_by_gate(items: DataFrame, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Per status holding late items: how many, total days late, oldest due date."""
    as_of_c = F.lit(as_of).cast("date")
    late = _with_due(items).filter(F.col("due_date") < as_of_c)
    return late.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_late"),
        F.sum(F.datediff(as_of_c, "due_date")).cast("long").alias("days_late_sum"),
        F.min("due_date").alias("oldest_due"),
    )


def late_items_by_gate_job(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return late_items_by_gate(_items(spark, folder), as_of)


LATE_ITEMS_BY_GATE_SQL = f"""
WITH a AS (SELECT status, {Q.due_date('due_raw')} AS due_date FROM ({Q.ACTIVE_ITEMS}))
SELECT status, count(*) AS n_late, CAST(sum(DATE '{C.DEFAULT_AS_OF}' - due_date) AS BIGINT) AS days_late_sum,
  min(due_date) AS oldest_due
FROM a WHERE due_date < DATE '{C.DEFAULT_AS_OF}' GROUP BY status
"""


def site_backlog(items: DataFrame) -> DataFrame:
    """Per site with open items: open count, contracts, earliest due date."""
    return (
        _with_due(items)
        .filter(_is_open())
        .groupBy("site")
        .agg(
            F.count(F.lit(1)).alias("n_open"),
            F.count_distinct("ctr").alias("n_contracts"),
            F.min("due_date").alias("earliest_due"),
        )
    )


def site_backlog_job(spark: SparkSession, folder: str) -> DataFrame:
    return site_backlog(_items(spark, folder))


SITE_BACKLOG_SQL = f"""
SELECT site, count(*) AS n_open, count(DISTINCT ctr) AS n_contracts, min({Q.due_date('due_raw')}) AS earliest_due
FROM ({Q.ACTIVE_ITEMS}) WHERE status IS DISTINCT FROM {Q.quote(C.STATUS_DONE)} GROUP BY site
"""


def quantity_by_unit(items: DataFrame) -> DataFrame:
    """Total quantity per contract and normalised unit."""
    unit = F.lower(strip_text("unit"))
    return (
        items.withColumn("unit", unit)
        .groupBy("ctr", "unit")
        .agg(F.count(F.lit(1)).alias("n_items"), F.sum("quantity").alias("total_quantity"))
    )


def quantity_by_unit_job(spark: SparkSession, folder: str) -> DataFrame:
    return quantity_by_unit(_items(spark, folder))


QUANTITY_BY_UNIT_SQL = f"""
SELECT ctr, lower({Q.strip('unit')}) AS unit, count(*) AS n_items, sum(quantity) AS total_quantity
FROM ({Q.ACTIVE_ITEMS}) GROUP BY 1, 2
"""


def contracts_at_risk(items: DataFrame, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Contracts with an item in rework and an item due within three days or late."""
    limit = F.date_add(F.lit(as_of).cast("date"), C.URGENT_DAYS)
    g = (
        _with_due(items)
        .filter(F.col("ctr").isNotNull())
        .groupBy("ctr")
        .agg(
            F.count_if(F.col("status") == C.STATUS_REWORK).alias("n_rework"),
            F.count_if(F.col("due_date") <= limit).alias("n_due_soon"),
            F.min("due_date").alias("earliest_due"),
        )
    )
    return g.filter((F.col("n_rework") > 0) & (F.col("n_due_soon") > 0))


def contracts_at_risk_job(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return contracts_at_risk(_items(spark, folder), as_of)


CONTRACTS_AT_RISK_SQL = f"""
WITH a AS (SELECT ctr, status, {Q.due_date('due_raw')} AS due_date FROM ({Q.ACTIVE_ITEMS}) WHERE ctr IS NOT NULL),
g AS (SELECT ctr, count(*) FILTER (WHERE status = {Q.quote(C.STATUS_REWORK)}) AS n_rework,
        count(*) FILTER (WHERE due_date <= DATE '{C.DEFAULT_AS_OF}' + 3) AS n_due_soon,
        min(due_date) AS earliest_due FROM a GROUP BY ctr)
SELECT * FROM g WHERE n_rework > 0 AND n_due_soon > 0
"""
