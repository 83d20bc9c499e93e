"""Audit log: search, daily counts by kind of change, amendment counts, the
timestamped CSV export, and two checks of the hand-kept log itself (rows that
repeat the row above, rows written late)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow import config as C
from gateflow.functions.dates import in_day_range, parse_sheet_time
from gateflow.operators.relational import filter_facets
from gateflow.plans import sqlparts as Q
from gateflow.plans.rework import default_period
from gateflow.sources.tables import CSV_TEXT, read_table, read_text_csv

Names = Iterable[str] | None

AUDIT_COLUMNS = [
    "row_seq", "logged_at", "product", "actor", "owner", "change", "schedule_impact", "cost_impact", "ctr"
]

# Prefixes of the audit templates and the kind each one marks.
CHANGE_KINDS = (
    ("AVANÇO:", "advance"),
    ("ENTRADA RETRABALHO:", "rework"),
    ("REABERTURA PÓS-CONCLUÍDO:", "reopen"),
    ("LOTE:", "amend"),
)


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_log")


def audit_matches(
    log: DataFrame,
    as_of: str = C.DEFAULT_AS_OF,
    start: str | None = None,
    end: str | None = None,
    ctrs: Names = None,
    owners: Names = None,
    schedule_impact: Names = None,
    cost_impact: Names = None,
) -> DataFrame:
    """Audit rows in the period and facets, with the parsed time as ``t``.

    The facet filters are plain equality on stored columns, so they reach the
    parquet scan; the period defaults to the 7 days up to ``as_of``.
    """
    d_start, d_end = default_period(as_of, 7)
    f = filter_facets(
        log, ctr=ctrs, owner=owners, schedule_impact=schedule_impact, cost_impact=cost_impact
    ).withColumn("t", parse_sheet_time("logged_at"))
    return f.filter(in_day_range("t", start or d_start, end or d_end))


def audit_search(log: DataFrame, **params) -> DataFrame:
    """Audit rows by period and facets, newest first."""
    m = audit_matches(log, **params).withColumn("logged_at", F.col("t"))
    return m.select(*AUDIT_COLUMNS).orderBy(F.desc("logged_at"), "row_seq")


def audit_search_job(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return audit_search(_log(spark, folder), as_of=as_of)


AUDIT_SEARCH_SQL = f"""
WITH l AS (SELECT * REPLACE ({Q.sheet_time('logged_at')} AS logged_at) FROM change_log)
SELECT row_seq, logged_at, product, actor, owner, change, schedule_impact, cost_impact, ctr FROM l
WHERE CAST(logged_at AS DATE) BETWEEN DATE '{C.DEFAULT_AS_OF}' - 7 AND DATE '{C.DEFAULT_AS_OF}'
ORDER BY logged_at DESC, row_seq
"""


def change_kind(change: str = "change"):
    c = F.col(change)
    expr = None
    for prefix, kind in CHANGE_KINDS:
        cond = c.startswith(prefix)
        expr = F.when(cond, kind) if expr is None else expr.when(cond, kind)
    return F.coalesce(expr, F.lit("other"))


def audit_daily_counts(log: DataFrame) -> DataFrame:
    """Audit rows per day and kind of change, with schedule-impact counts."""
    r = log.withColumn("t", parse_sheet_time("logged_at")).filter(F.col("t").isNotNull())
    return r.groupBy(F.to_date("t").alias("day"), change_kind().alias("kind")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("schedule_impact") == C.YES).alias("n_schedule_impact"),
    )


def audit_daily_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit_daily_counts(_log(spark, folder))


_KIND_SQL = " ".join(f"WHEN starts_with(change, {Q.quote(p)}) THEN '{k}'" for p, k in CHANGE_KINDS)
AUDIT_DAILY_COUNTS_SQL = f"""
WITH r AS (SELECT *, {Q.sheet_time('logged_at')} AS t FROM change_log)
SELECT CAST(t AS DATE) AS day, CASE {_KIND_SQL} ELSE 'other' END AS kind, count(*) AS n_rows,
  count(*) FILTER (WHERE schedule_impact = 'Sim') AS n_schedule_impact
FROM r WHERE t IS NOT NULL GROUP BY 1, 2
"""

_AMEND = r"^LOTE: Data (\d{4}-\d{2}-\d{2})"


def amendment_counts(log: DataFrame) -> DataFrame:
    """Per contract: batch amendments logged, latest time and last due date set."""
    a = log.filter(F.col("change").rlike(_AMEND) & F.col("ctr").isNotNull()).select(
        "ctr",
        "row_seq",
        "cost_impact",
        parse_sheet_time("logged_at").alias("t"),
        F.regexp_extract("change", _AMEND, 1).try_cast("date").alias("due"),
    )
    return a.groupBy("ctr").agg(
        F.count(F.lit(1)).alias("n_amendments"),
        F.max("t").alias("latest_at"),
        F.max_by("due", F.struct("t", "row_seq")).alias("last_due"),
        F.count_if(F.col("cost_impact") == C.YES).alias("n_cost_impact"),
    )


def amendment_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return amendment_counts(_log(spark, folder))


AMENDMENT_COUNTS_SQL = f"""
WITH a AS (SELECT ctr, row_seq, cost_impact, {Q.sheet_time('logged_at')} AS t,
             try_cast(regexp_extract(change, '{_AMEND}', 1) AS DATE) AS due
           FROM change_log WHERE regexp_matches(change, '{_AMEND}') AND ctr IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ctr ORDER BY t DESC NULLS LAST, row_seq DESC) AS rn FROM a)
SELECT ctr, count(*) AS n_amendments, max(t) AS latest_at, max(due) FILTER (WHERE rn = 1) AS last_due,
  count(*) FILTER (WHERE cost_impact = 'Sim') AS n_cost_impact
FROM r GROUP BY ctr
"""


def export_audit_rows(log: DataFrame, **params) -> DataFrame:
    """Rows of the audit export: stored columns, time as given, newest first."""
    m = audit_matches(log, **params)
    return m.orderBy(F.desc("t"), "row_seq").select(*AUDIT_COLUMNS)


def export_audit_file_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the whole log to a new folder and returns the file's rows."""
    from gateflow.streaming.common import new_run_dir

    log = _log(spark, folder)
    path = write_audit_file(log, new_run_dir(spark, "audit-export"), f"{C.DEFAULT_AS_OF}T00:00:00")
    rows = export_audit_rows(log)
    return read_text_csv(spark, path, rows.schema) if path else rows


def audit_file_name(run_at: str) -> str:
    """``auditoria_yyyyMMdd_HHmm`` for a run time given as ISO text."""
    import datetime as dt

    return "auditoria_" + dt.datetime.fromisoformat(run_at).strftime("%Y%m%d_%H%M")


def write_audit_file(log: DataFrame, out_dir: str, run_at: str, **params) -> str | None:
    """Write the filtered audit search as header CSV under a run-time name.

    Returns the written path, or None (and writes nothing) when no row
    matches.  The output is range-partitioned on time so the parts, read in
    name order, are newest first and are written in parallel.
    """
    m = audit_matches(log, as_of=run_at[:10], **params)
    if m.isEmpty():
        return None
    path = f"{out_dir.rstrip('/')}/{audit_file_name(run_at)}"
    ordered = m.repartitionByRange(F.desc("t"), "row_seq").sortWithinPartitions(F.desc("t"), "row_seq")
    ordered.select(*AUDIT_COLUMNS).write.mode("errorifexists").options(**CSV_TEXT).csv(path)
    return path


# --------------------------------------------------------------------------
# Audit log quality


def audit_repeated_rows(log: DataFrame) -> DataFrame:
    """Audit rows whose whole content repeats the row directly above them.

    "Above" is sheet order (``row_seq``).  Each row is matched to its
    predecessor with a join on position, a unique key.  When positions have
    no gaps (checked with one small aggregate over the position column)
    ``row_seq`` is the position; otherwise dense positions are computed.
    """
    from functools import reduce

    from gateflow.operators.positions import with_positions

    content = [c for c in log.columns if c != "row_seq"]
    span = log.agg(F.count(F.lit(1)).alias("n"), F.min("row_seq").alias("lo"), F.max("row_seq").alias("hi")).first()
    if span.n == 0 or span.hi - span.lo + 1 == span.n:
        pos = log.withColumn("_pos", F.col("row_seq"))
    else:
        pos = with_positions(log, ["row_seq"], "_pos")
    prev = pos.select(
        (F.col("_pos") + 1).alias("_pos"),
        F.col("row_seq").alias("previous_row_seq"),
        *[F.col(c).alias("_p_" + c) for c in content],
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col("_p_" + c)) for c in content])
    return pos.join(prev, "_pos").filter(same).select(
        "row_seq", "previous_row_seq", "logged_at", "actor", "ctr", "change"
    )


def audit_repeated_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit_repeated_rows(_log(spark, folder))


_LOG_CONTENT = ("logged_at", "product", "actor", "owner", "change", "schedule_impact", "cost_impact", "ctr")
AUDIT_REPEATED_ROWS_SQL = f"""
WITH l AS (SELECT *, row_number() OVER (ORDER BY row_seq) AS pos FROM change_log)
SELECT a.row_seq, b.row_seq AS previous_row_seq, a.logged_at, a.actor, a.ctr, a.change
FROM l a JOIN l b ON a.pos = b.pos + 1
WHERE {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _LOG_CONTENT)}
"""


def audit_out_of_order(log: DataFrame) -> DataFrame:
    """Audit rows stamped earlier than some row above them (entries written late).

    ``latest_before`` is the latest readable time among all rows above;
    ``hours_behind`` how far the row's own time lags it.
    """
    from gateflow.functions.dates import hours_between
    from gateflow.operators.positions import running_max_before

    timed = log.select("row_seq", "actor", "ctr", parse_sheet_time("logged_at").alias("t"))
    m = running_max_before(timed, "row_seq", "t", "latest_before")
    late = m.filter(F.col("t") < F.col("latest_before"))
    return late.select(
        "row_seq",
        F.col("t").alias("logged_at"),
        "latest_before",
        hours_between("latest_before", "t").alias("hours_behind"),
        "actor",
        "ctr",
    )


def audit_out_of_order_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit_out_of_order(_log(spark, folder))


AUDIT_OUT_OF_ORDER_SQL = f"""
WITH l AS (SELECT row_seq, actor, ctr, {Q.sheet_time('logged_at')} AS t FROM change_log),
m AS (SELECT *, max(t) OVER (ORDER BY row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
      FROM l)
SELECT row_seq, t AS logged_at, latest_before, (epoch(latest_before) - epoch(t)) / 3600.0 AS hours_behind, actor, ctr
FROM m WHERE t < latest_before
"""


EXPORT_AUDIT_FILE_SQL = f"""
WITH l AS (SELECT *, {Q.sheet_time('logged_at')} AS t FROM change_log)
SELECT row_seq, logged_at, product, actor, owner, change, schedule_impact, cost_impact, ctr FROM l
WHERE CAST(t AS DATE) BETWEEN DATE '{C.DEFAULT_AS_OF}' - 7 AND DATE '{C.DEFAULT_AS_OF}'
ORDER BY t DESC, row_seq
"""
