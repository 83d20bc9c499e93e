"""Rework history: entries in a period, per owner and month, repeats,
turnaround to the closing sign-off, and the most frequent reasons."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gateflow import config as C
from gateflow.functions.dates import hours_between, in_day_range, month_start, parse_sheet_time
from gateflow.functions.text import collapse_spaces, strip_text
from gateflow.operators.positions import number_within
from gateflow.operators.relational import filter_facets
from gateflow.plans import sqlparts as Q
from gateflow.sources.tables import read_table

Names = Iterable[str] | None


def _rework(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rework_entries")


def default_period(as_of: str, days: int) -> tuple[str, str]:
    import datetime as dt

    end = dt.date.fromisoformat(as_of)
    return (end - dt.timedelta(days=days)).isoformat(), end.isoformat()


def rework_in_period(
    rework: DataFrame,
    as_of: str = C.DEFAULT_AS_OF,
    start: str | None = None,
    end: str | None = None,
    owners: Names = None,
) -> DataFrame:
    """Rework entries whose day lies in [start, end]; each entry counts.

    The period defaults to the 30 days up to ``as_of``.  Rows whose time
    cannot be read drop out.
    """
    d_start, d_end = default_period(as_of, 30)
    t = parse_sheet_time("logged_at")
    r = filter_facets(rework, owner=owners).withColumn("logged_at", t)
    r = r.filter(in_day_range("logged_at", start or d_start, end or d_end))
    return r.select("row_seq", "logged_at", "item_id", "ctr", "owner", "reason")


def rework_in_period_job(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return rework_in_period(_rework(spark, folder), as_of)


REWORK_IN_PERIOD_SQL = f"""
WITH r AS (SELECT row_seq, {Q.sheet_time('logged_at')} AS logged_at, item_id, ctr, owner, reason FROM rework_entries)
SELECT * FROM r WHERE CAST(logged_at AS DATE) BETWEEN DATE '{C.DEFAULT_AS_OF}' - 30 AND DATE '{C.DEFAULT_AS_OF}'
"""


def rework_by_owner_month(rework: DataFrame) -> DataFrame:
    """Rework entries and distinct items per owner and month."""
    r = rework.withColumn("t", parse_sheet_time("logged_at")).filter(F.col("t").isNotNull())
    return r.groupBy("owner", month_start("t").alias("month")).agg(
        F.count(F.lit(1)).alias("n_entries"), F.count_distinct(strip_text("item_id")).alias("n_items")
    )


def rework_by_owner_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return rework_by_owner_month(_rework(spark, folder))


REWORK_BY_OWNER_MONTH_SQL = f"""
WITH r AS (SELECT *, {Q.sheet_time('logged_at')} AS t FROM rework_entries)
SELECT owner, CAST(date_trunc('month', t) AS DATE) AS month, count(*) AS n_entries,
  count(DISTINCT {Q.strip('item_id')}) AS n_items
FROM r WHERE t IS NOT NULL GROUP BY 1, 2
"""


def repeat_rework_items(rework: DataFrame) -> DataFrame:
    """Items sent to rework more than once, with first and last entry times."""
    r = rework.filter(F.col("item_id").isNotNull()).withColumn("t", parse_sheet_time("logged_at"))
    g = r.groupBy(strip_text("item_id").alias("item_id")).agg(
        F.max_by("ctr", "row_seq").alias("ctr"),
        F.count(F.lit(1)).alias("n_entries"),
        F.min("t").alias("first_at"),
        F.max("t").alias("last_at"),
    )
    return g.filter(F.col("n_entries") >= 2)


def repeat_rework_items_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_rework_items(_rework(spark, folder))


REPEAT_REWORK_ITEMS_SQL = f"""
WITH r AS (SELECT *, {Q.sheet_time('logged_at')} AS t, {Q.strip('item_id')} AS k FROM rework_entries
           WHERE item_id IS NOT NULL)
SELECT k AS item_id, arg_max(ctr, row_seq) AS ctr, count(*) AS n_entries, min(t) AS first_at, max(t) AS last_at
FROM r GROUP BY k HAVING count(*) >= 2
"""


def rework_turnaround(rework: DataFrame, checks: DataFrame) -> DataFrame:
    """For each rework entry, the item's next rework sign-off at or after it.

    Entries and rework sign-offs of an item are put in one time order, with
    entries first at equal times.  An entry at position p that is the e-th
    entry has p - e sign-offs before it, so its closing sign-off is the
    (p - e + 1)-th sign-off of the item: one join on (item, position), a
    unique key, with no pairing of entries and sign-offs and no single task
    holding a busy item.
    """
    entries = (
        rework.filter(F.col("item_id").isNotNull())
        .select(
            "row_seq",
            strip_text("item_id").alias("item_id"),
            parse_sheet_time("logged_at").alias("t"),
        )
        .filter(F.col("t").isNotNull())
    )
    signoffs = (
        checks.filter((F.col("sheet") == C.REWORK_SHEET) & F.col("item_id").isNotNull())
        .select(
            "row_seq",
            strip_text("item_id").alias("item_id"),
            parse_sheet_time("logged_at").alias("t"),
        )
        .filter(F.col("t").isNotNull())
    )
    both = entries.withColumn("kind", F.lit(0)).unionByName(signoffs.withColumn("kind", F.lit(1)))
    p = number_within(both, "item_id", ["t", "kind", "row_seq"], "p").filter(F.col("kind") == 0)
    e = number_within(entries, "item_id", ["t", "row_seq"], "e").select("row_seq", "e")
    k = number_within(signoffs, "item_id", ["t", "row_seq"], "k").select(
        "item_id", "k", F.col("t").alias("finished_at")
    )
    ranked = p.join(e, "row_seq").withColumn("k", F.col("p") - F.col("e") + 1)
    return ranked.join(k, ["item_id", "k"], "left").select(
        "row_seq",
        "item_id",
        F.col("t").alias("entered_at"),
        "finished_at",
        hours_between("finished_at", "t").alias("hours"),
    )


def rework_turnaround_job(spark: SparkSession, folder: str) -> DataFrame:
    return rework_turnaround(_rework(spark, folder), read_table(spark, folder, "gate_checks"))


REWORK_TURNAROUND_SQL = f"""
WITH e AS (SELECT row_seq, {Q.strip('item_id')} AS item_id, {Q.sheet_time('logged_at')} AS t FROM rework_entries
           WHERE item_id IS NOT NULL),
s AS (SELECT {Q.strip('item_id')} AS item_id, {Q.sheet_time('logged_at')} AS t FROM gate_checks
      WHERE sheet = '{C.REWORK_SHEET}' AND item_id IS NOT NULL),
m AS (SELECT e.row_seq, e.item_id, e.t AS entered_at,
        (SELECT min(s.t) FROM s WHERE s.item_id = e.item_id AND s.t >= e.t) AS finished_at
      FROM e WHERE e.t IS NOT NULL)
SELECT row_seq, item_id, entered_at, finished_at,
  (epoch(finished_at) - epoch(entered_at)) / 3600.0 AS hours FROM m
"""


def top_rework_reasons(rework: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent rework reasons after normalising text.

    Counting is a partial aggregate; only the ``n`` best keys reach the final
    single-partition ranking.
    """
    key = collapse_spaces("reason")
    g = (
        rework.select(key.alias("reason_key"))
        .filter(F.col("reason_key").isNotNull() & (F.col("reason_key") != ""))
        .groupBy("reason_key")
        .agg(F.count(F.lit(1)).alias("n_entries"))
    )
    top = g.orderBy(F.desc("n_entries"), "reason_key").limit(n)
    w = Window.orderBy(F.desc("n_entries"), "reason_key")
    return top.withColumn("rank", F.row_number().over(w).cast("long"))


def top_rework_reasons_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_rework_reasons(_rework(spark, folder))


TOP_REWORK_REASONS_SQL = f"""
WITH k AS (SELECT lower(regexp_replace({Q.strip('reason')}, '[\\s\\pZ\\x{{0B}}\\x{{85}}]+', ' ', 'g')) AS reason_key
           FROM rework_entries),
c AS (SELECT reason_key, count(*) AS n_entries FROM k WHERE reason_key IS NOT NULL AND reason_key <> ''
      GROUP BY reason_key)
SELECT reason_key, n_entries, row_number() OVER (ORDER BY n_entries DESC, reason_key) AS rank
FROM c ORDER BY rank LIMIT 20
"""
