"""Checklist reports: stacked sign-offs, technical dossier, impediments,
quality certificate, keyword counts, and their CSV export.

Sheet labels are kept as stored (``Checklist_G1`` holds gate 2 sign-offs and
``Checklist_G2`` gate 1), and the true gate id is added beside them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow import config as C
from gateflow.functions.dates import parse_sheet_time
from gateflow.functions.text import contains_keyword, has_keyword, strip_text
from gateflow.operators.relational import filter_facets
from gateflow.plans import sqlparts as Q
from gateflow.plans.items import active_items
from gateflow.sources.tables import CSV_TEXT, read_table, read_text_csv

Names = Iterable[str] | None

DOSSIER_COLUMNS = [
    "row_seq", "ctr", "item_id", "logged_at", "gate_label", "gate_id", "product", "validated_by", "note"
]


def all_signoffs(checks: DataFrame, sheets: DataFrame, also: Iterable[Column] = ()) -> DataFrame:
    """One row per checklist row with sheet label, true gate, stripped id and parsed time.

    ``sheets`` is the five-row sheet table, broadcast.  ``also`` are further columns of ``checks``.
    """
    j = checks.join(F.broadcast(sheets), "sheet", "left")
    return j.select(
        "row_seq",
        F.coalesce("gate_label", F.regexp_replace("sheet", "^" + C.SHEET_PREFIX, "")).alias("gate_label"),
        "gate_id",
        strip_text("item_id").alias("item_id"),
        parse_sheet_time("logged_at").alias("logged_at"),
        "validated_by",
        "note",
        "answers",
        *also,
    )


def all_signoffs_job(spark: SparkSession, folder: str) -> DataFrame:
    return all_signoffs(read_table(spark, folder, "gate_checks"), C.sheets_df(spark))


ALL_SIGNOFFS_SQL = f"""
SELECT c.row_seq, coalesce(s.gate_label, regexp_replace(c.sheet, '^Checklist_', '')) AS gate_label, s.gate_id,
  {Q.strip('c.item_id')} AS item_id, {Q.sheet_time('c.logged_at')} AS logged_at, c.validated_by, c.note,
  c.answers
FROM gate_checks c LEFT JOIN ({Q.SHEETS}) s ON c.sheet = s.sheet
"""


def dossier_rows(checks: DataFrame, items: DataFrame, sheets: DataFrame, ctrs: Names = None) -> DataFrame:
    """Sign-offs of active items with contract and product, in no particular order.

    ``logged_text`` is the time as the sheet holds it.

    The join to active items is on the item id, so the shuffle is by id and
    a contract holding many items spreads across tasks.
    """
    s = all_signoffs(checks, sheets, [F.col("logged_at").alias("logged_text")]).filter(F.col("item_id").isNotNull())
    it = filter_facets(items, ctr=ctrs).select("item_id", "ctr", "product")
    return s.join(it, "item_id").select(*DOSSIER_COLUMNS, "logged_text")


def report_dossier(checks: DataFrame, items: DataFrame, sheets: DataFrame, ctrs: Names = None) -> DataFrame:
    """Every sign-off note of active items, newest first; archived items left out."""
    return dossier_rows(checks, items, sheets, ctrs).drop("logged_text").orderBy(F.desc_nulls_last("logged_at"), "row_seq")


def _dossier_inputs(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "gate_checks"),
        active_items(read_table(spark, folder, "order_items")),
        C.sheets_df(spark),
    )


def report_dossier_job(spark: SparkSession, folder: str) -> DataFrame:
    return report_dossier(*_dossier_inputs(spark, folder))


REPORT_DOSSIER_SQL = f"""
WITH a AS ({Q.ACTIVE_ITEMS}), s AS ({ALL_SIGNOFFS_SQL})
SELECT s.row_seq, a.ctr, s.item_id, s.logged_at, s.gate_label, s.gate_id, a.product, s.validated_by, s.note
FROM s JOIN a ON s.item_id = a.item_id
ORDER BY s.logged_at DESC NULLS LAST, s.row_seq
"""


def report_impediments(
    checks: DataFrame, items: DataFrame, sheets: DataFrame, ctrs: Names = None,
    keywords: Iterable[str] = C.BLOCKER_KEYWORDS,
) -> DataFrame:
    """Dossier rows whose note names a blocker keyword (substring, any case)."""
    return report_dossier(checks, items, sheets, ctrs).filter(has_keyword("note", keywords))


def report_impediments_job(spark: SparkSession, folder: str) -> DataFrame:
    return report_impediments(*_dossier_inputs(spark, folder))


_KW = "|".join(C.BLOCKER_KEYWORDS)
REPORT_IMPEDIMENTS_SQL = f"""
SELECT * FROM ({REPORT_DOSSIER_SQL}) WHERE regexp_matches(note, '(?i)({_KW})')
"""


def report_certificate(checks: DataFrame, items: DataFrame, sheets: DataFrame, ctrs: Names = None) -> DataFrame:
    """Dossier rows of the production and delivery sheets (labels G3, G4)."""
    return report_dossier(checks, items, sheets, ctrs).filter(F.col("gate_label").isin("G3", "G4"))


def report_certificate_job(spark: SparkSession, folder: str) -> DataFrame:
    return report_certificate(*_dossier_inputs(spark, folder))


REPORT_CERTIFICATE_SQL = f"""
SELECT * FROM ({REPORT_DOSSIER_SQL}) WHERE gate_label IN ('G3', 'G4')
"""


def keyword_hits_by_contract(
    checks: DataFrame, items: DataFrame, keywords: Iterable[str] = C.BLOCKER_KEYWORDS
) -> DataFrame:
    """Per contract and keyword, how many sign-off notes mention it.

    The keyword list is a handful of words, exploded per note with a
    broadcast-free ``explode`` of a literal array; the count is a partial
    aggregate, so hot contracts combine map-side.
    """
    s = checks.filter(F.col("item_id").isNotNull() & F.col("note").isNotNull()).select(
        strip_text("item_id").alias("item_id"), "note"
    )
    j = s.join(items.select("item_id", "ctr"), "item_id")
    kw = F.explode(F.array(*[F.lit(k) for k in keywords])).alias("keyword")
    hits = j.select("ctr", "note", kw).filter(contains_keyword("note", "keyword"))
    return hits.groupBy("ctr", "keyword").agg(F.count(F.lit(1)).alias("n_notes"))


def keyword_hits_by_contract_job(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_hits_by_contract(
        read_table(spark, folder, "gate_checks"), active_items(read_table(spark, folder, "order_items"))
    )


KEYWORD_HITS_BY_CONTRACT_SQL = f"""
WITH a AS ({Q.ACTIVE_ITEMS}),
s AS (SELECT {Q.strip('item_id')} AS item_id, note FROM gate_checks WHERE item_id IS NOT NULL AND note IS NOT NULL),
k AS (SELECT unnest([{", ".join(Q.quote(k) for k in C.BLOCKER_KEYWORDS)}]) AS keyword)
SELECT a.ctr, k.keyword, count(*) AS n_notes
FROM s JOIN a ON s.item_id = a.item_id, k
WHERE contains(upper(s.note), k.keyword)
GROUP BY 1, 2
"""


def checklist_report_rows(checks: DataFrame, items: DataFrame, sheets: DataFrame) -> DataFrame:
    """Dossier, impediment and certificate rows of every contract, tagged by report type."""
    d = dossier_rows(checks, items, sheets)
    imp = has_keyword("note")
    cert = F.col("gate_label").isin("G3", "G4")
    tagged = d.withColumn(
        "_types",
        F.array_compact(
            F.array(
                F.lit("dossier"),
                F.when(imp, F.lit("impediments")),
                F.when(cert, F.lit("certificate")),
            )
        ),
    )
    return tagged.select(
        F.explode("_types").alias("report_type"),
        F.col("ctr").alias("CTR"),
        F.col("logged_text").alias("Data"),
        F.col("gate_label").alias("Gate"),
        F.col("product").alias("Pedido"),
        F.col("validated_by").alias("Validado_Por"),
        F.col("note").alias("Obs"),
        "row_seq",
        "logged_at",
    )


def export_checklist_reports_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the report files to a new folder and returns their rows."""
    from gateflow.streaming.common import new_run_dir

    rows = checklist_report_rows(*_dossier_inputs(spark, folder))
    out = f"{new_run_dir(spark, 'checklist-reports')}/reports"
    write_checklist_reports(rows, out)
    returned = rows.drop("logged_at")
    filed = returned.select(*[c for c in returned.columns if c != "report_type"], "report_type").schema
    return read_text_csv(spark, out, filed).select(*returned.columns)


def write_checklist_reports(rows: DataFrame, out_dir: str) -> None:
    """Write header CSV files, one folder per report type.

    Rows are range-partitioned on the full output order (report type,
    contract, newest first, row) and sorted within each file, so the files
    of a report, read in name order, are ordered by contract, and a contract
    with a large share of all sign-offs is split over several files.
    """
    order = ["report_type", "CTR", F.desc_nulls_last("logged_at"), F.asc("row_seq")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    (
        ordered.drop("logged_at")
        .write.mode("errorifexists")
        .partitionBy("report_type")
        .options(**CSV_TEXT)
        .csv(out_dir)
    )


EXPORT_CHECKLIST_REPORTS_SQL = f"""
WITH d AS ({REPORT_DOSSIER_SQL.replace("ORDER BY s.logged_at DESC NULLS LAST, s.row_seq", "")}),
t AS (SELECT 'dossier' AS report_type, * FROM d
      UNION ALL SELECT 'impediments', * FROM d WHERE regexp_matches(note, '(?i)({_KW})')
      UNION ALL SELECT 'certificate', * FROM d WHERE gate_label IN ('G3', 'G4'))
SELECT report_type, ctr AS "CTR", 
  (SELECT c.logged_at FROM gate_checks c WHERE c.row_seq = t.row_seq) AS "Data", gate_label AS "Gate",
  product AS "Pedido", validated_by AS "Validado_Por", note AS "Obs", row_seq
FROM t
"""
