"""Sign-off analytics over the stacked checklist sheets.

Per-item questions (latest sign-off, cycle times) are answered with
aggregates where possible (``max_by`` combines partially before the
shuffle); ordered per-item walks use windows partitioned by item id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow import config as C
from gateflow.functions.dates import hours_between, month_start, parse_sheet_time
from gateflow.functions.text import strip_text
from gateflow.operators.positions import number_within
from gateflow.plans import sqlparts as Q
from gateflow.plans.items import active_items
from gateflow.sources.tables import read_table

GATE_SHEETS = [row[3] for row in C.GATE_TABLE]


def _checks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gate_checks")


def _sheet_map(values: dict[str, object], col: str = "sheet") -> Column:
    """CASE expression mapping a sheet name to a value."""
    expr = None
    for sheet, v in values.items():
        lit = v if isinstance(v, Column) else F.lit(v)
        expr = F.when(F.col(col) == sheet, lit) if expr is None else expr.when(F.col(col) == sheet, lit)
    return expr


def timed_signoffs(checks: DataFrame, gate_sheets_only: bool = False) -> DataFrame:
    """Sign-offs with a stripped non-null id and a parsed, non-null time."""
    s = checks
    if gate_sheets_only:
        s = s.filter(F.col("sheet").isin(GATE_SHEETS))
    return (
        s.filter(F.col("item_id").isNotNull())
        .withColumn("item_id", strip_text("item_id"))
        .withColumn("t", parse_sheet_time("logged_at"))
        .filter(F.col("t").isNotNull())
    )


# --------------------------------------------------------------------------


def gate_cycle_times(checks: DataFrame) -> DataFrame:
    """Hours between consecutive gate sign-offs of an item, per gate and month."""
    s = timed_signoffs(checks, gate_sheets_only=True).select(
        "item_id", "t", "row_seq", _sheet_map({r[3]: r[0] for r in C.GATE_TABLE}).alias("gate_id")
    )
    # Position of each sign-off within its item; the previous one is found
    # by joining on (item, position - 1), a unique key, so a busy item is
    # spread over many tasks.
    n = number_within(s, "item_id", ["t", "row_seq"], "k")
    prev = n.select("item_id", (F.col("k") + 1).alias("k"), F.col("t").alias("prev"))
    steps = n.join(prev, ["item_id", "k"])
    h = hours_between("t", "prev")
    return steps.groupBy("gate_id", month_start("t").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(h).alias("mean_hours"), F.max(h).alias("max_hours")
    )


def gate_cycle_times_job(spark: SparkSession, folder: str) -> DataFrame:
    return gate_cycle_times(_checks(spark, folder))


GATE_CYCLE_TIMES_SQL = f"""
WITH s AS (SELECT {Q.strip('c.item_id')} AS item_id, {Q.sheet_time('c.logged_at')} AS t, c.row_seq, g.gate_id
           FROM gate_checks c JOIN ({Q.GATES}) g ON c.sheet = g.sheet WHERE c.item_id IS NOT NULL),
p AS (SELECT *, lag(t) OVER (PARTITION BY item_id ORDER BY t, row_seq) AS prev FROM s WHERE t IS NOT NULL)
SELECT gate_id, CAST(date_trunc('month', t) AS DATE) AS month, count(*) AS n,
  avg(epoch(t) - epoch(prev)) / 3600.0 AS mean_hours, max(epoch(t) - epoch(prev)) / 3600.0 AS max_hours
FROM p WHERE prev IS NOT NULL GROUP BY 1, 2
"""


def item_last_signoff(checks: DataFrame) -> DataFrame:
    """Latest sign-off of every item (ties to the larger row_seq) and its count."""
    s = timed_signoffs(checks)
    g = s.groupBy("item_id").agg(
        F.max_by(F.struct("t", "sheet", "validated_by", "note", "row_seq"), F.struct("t", "row_seq")).alias("l"),
        F.count(F.lit(1)).alias("n_signoffs"),
    )
    return g.select(
        "item_id",
        F.col("l.t").alias("last_at"),
        F.col("l.sheet").alias("sheet"),
        F.col("l.validated_by").alias("validated_by"),
        F.col("l.note").alias("note"),
        "n_signoffs",
        F.col("l.row_seq").alias("row_seq"),
    )


def item_last_signoff_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_last_signoff(_checks(spark, folder))


ITEM_LAST_SIGNOFF_SQL = f"""
WITH s AS (SELECT {Q.strip('item_id')} AS item_id, {Q.sheet_time('logged_at')} AS t, *
           EXCLUDE (item_id) FROM gate_checks WHERE item_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY t DESC, row_seq DESC) AS rn,
             count(*) OVER (PARTITION BY item_id) AS n FROM s WHERE t IS NOT NULL)
SELECT item_id, t AS last_at, sheet, validated_by, note, n AS n_signoffs, row_seq FROM r WHERE rn = 1
"""


def validator_activity(checks: DataFrame) -> DataFrame:
    """Sign-offs per validator and sheet, distinct items and active days."""
    return checks.groupBy("validated_by", "sheet").agg(
        F.count(F.lit(1)).alias("n_signoffs"),
        F.count_distinct(strip_text("item_id")).alias("n_items"),
        F.count_distinct(F.to_date(parse_sheet_time("logged_at"))).alias("n_days"),
    )


def validator_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return validator_activity(_checks(spark, folder))


VALIDATOR_ACTIVITY_SQL = f"""
SELECT validated_by, sheet, count(*) AS n_signoffs, count(DISTINCT {Q.strip('item_id')}) AS n_items,
  count(DISTINCT CAST({Q.sheet_time('logged_at')} AS DATE)) AS n_days
FROM gate_checks GROUP BY 1, 2
"""


def approx_distinct_items_by_validator(checks: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct items per validator (HyperLogLog++), exact row counts.

    The sketch is fixed-size per group (2^16 registers at the default
    ``rsd``) and merges across partitions, so a validator with most of the
    rows needs no more memory than any other.  At ``rsd`` 0.01 single
    estimates of a few dozen items were seen 6% off; 0.005 keeps them
    within about 2%.
    """
    return checks.groupBy("validated_by").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(strip_text("item_id"), rsd).cast("double").alias("n_items_est"),
    )


def approx_distinct_items_by_validator_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_items_by_validator(_checks(spark, folder))


def checklist_answer_rates(checks: DataFrame) -> DataFrame:
    """Per sheet and question: answers recorded, ticked, and the ticked share."""
    e = checks.filter(F.col("answers").isNotNull()).select("sheet", F.explode("answers").alias("question", "v"))
    g = e.groupBy("sheet", "question").agg(
        F.count(F.lit(1)).alias("n_answers"), F.count_if(F.col("v")).alias("n_true")
    )
    return g.withColumn("share_true", F.col("n_true").cast("double") / F.col("n_answers"))


def checklist_answer_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    return checklist_answer_rates(_checks(spark, folder))


CHECKLIST_ANSWER_RATES_SQL = """
WITH e AS (SELECT sheet, unnest(map_keys(answers)) AS question, unnest(map_values(answers)) AS v
           FROM gate_checks WHERE answers IS NOT NULL)
SELECT sheet, question, count(*) AS n_answers, count(*) FILTER (WHERE v) AS n_true,
  (count(*) FILTER (WHERE v))::DOUBLE / count(*) AS share_true
FROM e GROUP BY 1, 2
"""


def questions_of_sheet() -> Column:
    return _sheet_map({r[3]: F.array(*[F.lit(q) for q in C.gate_questions(r[5])]) for r in C.GATE_TABLE})


def incomplete_checklists(checks: DataFrame) -> DataFrame:
    """Gate sign-offs whose answers are missing, or lack or leave unticked a question."""
    qs = questions_of_sheet()
    ans = F.col("answers")
    s = checks.filter(F.col("sheet").isin(GATE_SHEETS)).withColumn("_qs", qs)
    n_false = F.size(F.filter("_qs", lambda q: F.try_element_at(ans, q) == F.lit(False)))
    n_missing = F.when(ans.isNull(), F.size("_qs")).otherwise(
        F.size(F.filter("_qs", lambda q: ~F.map_contains_key(ans, q)))
    )
    out = s.select(
        "row_seq",
        "sheet",
        "item_id",
        F.coalesce(n_false, F.lit(0)).cast("long").alias("n_false"),
        n_missing.cast("long").alias("n_missing"),
    )
    return out.filter((F.col("n_false") > 0) | (F.col("n_missing") > 0))


def incomplete_checklists_job(spark: SparkSession, folder: str) -> DataFrame:
    return incomplete_checklists(_checks(spark, folder))


def orphan_checklists(checks: DataFrame, order_items: DataFrame, archive: DataFrame) -> DataFrame:
    """Sign-offs whose item is neither active nor archived (or has no id)."""
    s = checks.select("row_seq", "sheet", strip_text("item_id").alias("item_id"))

    def ids(df: DataFrame) -> DataFrame:
        return df.filter(F.col("item_id").isNotNull()).select(strip_text("item_id").alias("item_id")).distinct()

    known = ids(order_items).union(ids(archive)).distinct()
    with_id = s.filter(F.col("item_id").isNotNull()).join(known, "item_id", "left_anti")
    return s.filter(F.col("item_id").isNull()).unionByName(with_id)


def orphan_checklists_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_checklists(
        _checks(spark, folder),
        read_table(spark, folder, "order_items"),
        read_table(spark, folder, "finished_items", optional=True),
    )


ORPHAN_CHECKLISTS_SQL = f"""
WITH k AS (SELECT {Q.strip('item_id')} AS item_id FROM order_items WHERE item_id IS NOT NULL
           UNION SELECT {Q.strip('item_id')} FROM finished_items WHERE item_id IS NOT NULL)
SELECT row_seq, sheet, {Q.strip('item_id')} AS item_id FROM gate_checks
WHERE item_id IS NULL OR {Q.strip('item_id')} NOT IN (SELECT item_id FROM k)
"""


def _latest_signoff(checks: DataFrame, gate_sheets_only: bool, as_of: str | None = None) -> DataFrame:
    s = timed_signoffs(checks, gate_sheets_only)
    if as_of is not None:
        s = s.filter(F.to_date("t") <= F.lit(as_of).cast("date"))
    return s.groupBy("item_id").agg(
        F.max_by(F.struct("t", "sheet"), F.struct("t", "row_seq")).alias("l")
    ).select("item_id", F.col("l.t").alias("last_t"), F.col("l.sheet").alias("last_sheet"))


def status_checklist_mismatch(items: DataFrame, checks: DataFrame) -> DataFrame:
    """Active items whose status disagrees with their latest gate sign-off."""
    last = _latest_signoff(checks, gate_sheets_only=True)
    expected = _sheet_map({r[3]: r[2] for r in C.GATE_TABLE}, "last_sheet")
    j = items.join(last, "item_id").withColumn("expected_status", expected)
    bad = ~F.col("status").eqNullSafe(F.col("expected_status")) & ~F.col("status").eqNullSafe(
        F.lit(C.STATUS_REWORK)
    )
    return j.filter(bad).select("item_id", "status", "last_sheet", "expected_status")


def status_checklist_mismatch_job(spark: SparkSession, folder: str) -> DataFrame:
    return status_checklist_mismatch(active_items(read_table(spark, folder, "order_items")), _checks(spark, folder))


def stale_items(items: DataFrame, checks: DataFrame, as_of: str = C.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Open active items with no sign-off in the last ``days`` days before ``as_of``."""
    last = _latest_signoff(checks, gate_sheets_only=False, as_of=as_of)
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    open_items = items.filter(~F.col("status").eqNullSafe(F.lit(C.STATUS_DONE)))
    j = open_items.join(last, "item_id", "left")
    return j.filter(F.col("last_t").isNull() | (F.col("last_t") < cutoff.cast("timestamp_ntz"))).select(
        "item_id", "ctr", "status", F.col("last_t").alias("last_signoff")
    )


def stale_items_job(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return stale_items(active_items(read_table(spark, folder, "order_items")), _checks(spark, folder), as_of, days)


STALE_ITEMS_SQL = f"""
WITH a AS ({Q.ACTIVE_ITEMS}),
s AS (SELECT {Q.strip('item_id')} AS item_id, max({Q.sheet_time('logged_at')}) AS last_t FROM gate_checks
      WHERE item_id IS NOT NULL AND CAST({Q.sheet_time('logged_at')} AS DATE) <= DATE '{C.DEFAULT_AS_OF}'
      GROUP BY 1)
SELECT a.item_id, a.ctr, a.status, s.last_t AS last_signoff FROM a LEFT JOIN s ON a.item_id = s.item_id
WHERE a.status IS DISTINCT FROM {Q.quote(C.STATUS_DONE)}
  AND (s.last_t IS NULL OR s.last_t < CAST(DATE '{C.DEFAULT_AS_OF}' - 30 AS TIMESTAMP))
"""


def item_history(checks: DataFrame, rework: DataFrame, archive: DataFrame) -> DataFrame:
    """One time-ordered event list per item: sign-offs, rework entries, archivings.

    Events with an unreadable time are kept and sort last.  The sort key
    (time, kind, source row) is total within an item, and the numbering is
    spread over tasks even for an item with a large share of all events.
    """

    def events(df: DataFrame, kind, time_col: str) -> DataFrame:
        return df.filter(F.col("item_id").isNotNull()).select(
            strip_text("item_id").alias("item_id"),
            parse_sheet_time(time_col).alias("at"),
            (kind if isinstance(kind, Column) else F.lit(kind)).alias("kind"),
            F.col("row_seq").alias("source_row_seq"),
        )

    ev = (
        events(checks, F.col("sheet"), "logged_at")
        .unionByName(events(rework, "rework", "logged_at"))
        .unionByName(events(archive, "archived", "finished_at"))
    )
    numbered = number_within(ev, "item_id", [F.asc_nulls_last("at"), F.asc("kind"), F.asc("source_row_seq")])
    return numbered.select("item_id", "seq", "at", "kind", "source_row_seq")


def item_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_history(
        _checks(spark, folder),
        read_table(spark, folder, "rework_entries"),
        read_table(spark, folder, "finished_items", optional=True),
    )


ITEM_HISTORY_SQL = f"""
WITH ev AS (
  SELECT {Q.strip('item_id')} AS item_id, {Q.sheet_time('logged_at')} AS "at", sheet AS kind, row_seq AS source_row_seq
  FROM gate_checks WHERE item_id IS NOT NULL
  UNION ALL
  SELECT {Q.strip('item_id')}, {Q.sheet_time('logged_at')}, 'rework', row_seq FROM rework_entries
  WHERE item_id IS NOT NULL
  UNION ALL
  SELECT {Q.strip('item_id')}, {Q.sheet_time('finished_at')}, 'archived', row_seq FROM finished_items
  WHERE item_id IS NOT NULL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY "at" NULLS LAST, kind, source_row_seq) AS seq,
  "at", kind, source_row_seq FROM ev
"""


def gate_wait_times(items: DataFrame, checks: DataFrame, gates: DataFrame, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Where work stalls: per gate, items waiting there and days since their last sign-off.

    For every active item waiting at a gate, the days from its latest
    sign-off (any sheet, up to ``as_of``) to ``as_of``; items never signed
    off are counted apart.  All four gates appear, with zeros when empty.
    """
    last = _latest_signoff(checks, gate_sheets_only=False, as_of=as_of)
    g = gates.select("gate_id", F.col("waiting_status").alias("status"))
    waiting = items.join(F.broadcast(g), "status").join(last, "item_id", "left")
    days = F.datediff(F.lit(as_of).cast("date"), F.to_date("last_t"))
    per_gate = waiting.groupBy("gate_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col("last_t").isNull()).alias("n_never_signed"),
        F.avg(days).alias("mean_days"),
        F.max(days).cast("long").alias("max_days"),
    )
    return g.join(per_gate, "gate_id", "left").select(
        "gate_id",
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("n_never_signed", F.lit(0)).cast("long").alias("n_never_signed"),
        "mean_days",
        "max_days",
    )


def gate_wait_times_job(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return gate_wait_times(
        active_items(read_table(spark, folder, "order_items")), _checks(spark, folder), C.gates_df(spark), as_of
    )


GATE_WAIT_TIMES_SQL = f"""
WITH a AS ({Q.ACTIVE_ITEMS}),
s AS (SELECT {Q.strip('item_id')} AS item_id, max({Q.sheet_time('logged_at')}) AS last_t FROM gate_checks
      WHERE item_id IS NOT NULL AND CAST({Q.sheet_time('logged_at')} AS DATE) <= DATE '{C.DEFAULT_AS_OF}'
      GROUP BY 1),
w AS (SELECT g.gate_id, s.last_t, DATE '{C.DEFAULT_AS_OF}' - CAST(s.last_t AS DATE) AS d
      FROM a JOIN ({Q.GATES}) g ON a.status = g.waiting_status LEFT JOIN s ON a.item_id = s.item_id)
SELECT g.gate_id, count(w.gate_id) AS n_items, count(w.gate_id) FILTER (WHERE w.last_t IS NULL) AS n_never_signed,
  avg(w.d) AS mean_days, max(w.d)::BIGINT AS max_days
FROM ({Q.GATES}) g LEFT JOIN w ON g.gate_id = w.gate_id GROUP BY g.gate_id
"""


_GATE_QUESTION_COUNTS = ", ".join(f"({Q.quote(r[3])}, {r[5]})" for r in C.GATE_TABLE)

INCOMPLETE_CHECKLISTS_SQL = f"""
WITH q AS (SELECT * FROM (VALUES {_GATE_QUESTION_COUNTS}) AS t(sheet, n)),
c AS (SELECT g.row_seq, g.sheet, g.item_id, g.answers, q.n FROM gate_checks g JOIN q ON g.sheet = q.sheet),
x AS (SELECT row_seq, sheet, item_id,
        CASE WHEN answers IS NULL THEN 0
             ELSE len(list_filter(range(1, n + 1), lambda i: answers['q' || i] = false)) END::BIGINT AS n_false,
        CASE WHEN answers IS NULL THEN n
             ELSE len(list_filter(range(1, n + 1), lambda i: NOT map_contains(answers, 'q' || i))) END::BIGINT
          AS n_missing
      FROM c)
SELECT * FROM x WHERE n_false > 0 OR n_missing > 0
"""

STATUS_CHECKLIST_MISMATCH_SQL = f"""
WITH a AS ({Q.ACTIVE_ITEMS}),
s AS (SELECT {Q.strip('c.item_id')} AS item_id, {Q.sheet_time('c.logged_at')} AS t, c.row_seq, c.sheet, g.next_status
      FROM gate_checks c JOIN ({Q.GATES}) g ON c.sheet = g.sheet WHERE c.item_id IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY t DESC, row_seq DESC) AS rn
      FROM s WHERE t IS NOT NULL)
SELECT a.item_id, a.status, l.sheet AS last_sheet, l.next_status AS expected_status
FROM a JOIN l ON a.item_id = l.item_id AND l.rn = 1
WHERE a.status IS DISTINCT FROM l.next_status AND a.status IS DISTINCT FROM {Q.quote(C.STATUS_REWORK)}
"""
