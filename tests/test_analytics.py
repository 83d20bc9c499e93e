import pytest
from tests_support import assert_same, duck

from gateflow.plans import archive as A
from gateflow.plans import audit as U
from gateflow.plans import kpis as K
from gateflow.plans import quality as Y
from gateflow.plans import reports as R
from gateflow.plans import rework as W
from gateflow.plans import signoffs as S

ORACLES = [
    ("archived_items", A.archived_items_job, A.ARCHIVED_ITEMS_SQL),
    ("performance_counts", A.performance_counts_job, A.PERFORMANCE_COUNTS_SQL),
    ("on_time_rate", A.on_time_rate_job, A.ON_TIME_RATE_SQL),
    ("on_time_by_owner", A.on_time_by_owner_job, A.ON_TIME_BY_OWNER_SQL),
    ("archive_by_contract", A.archive_by_contract_job, A.ARCHIVE_BY_CONTRACT_SQL),
    ("on_time_by_month", A.on_time_by_month_job, A.ON_TIME_BY_MONTH_SQL),
    ("archive_duplicates", A.archive_duplicates_job, A.ARCHIVE_DUPLICATES_SQL),
    ("contract_completion", A.contract_completion_job, A.CONTRACT_COMPLETION_SQL),
    ("all_signoffs", R.all_signoffs_job, R.ALL_SIGNOFFS_SQL),
    ("report_dossier", R.report_dossier_job, R.REPORT_DOSSIER_SQL),
    ("report_impediments", R.report_impediments_job, R.REPORT_IMPEDIMENTS_SQL),
    ("report_certificate", R.report_certificate_job, R.REPORT_CERTIFICATE_SQL),
    ("keyword_hits_by_contract", R.keyword_hits_by_contract_job, R.KEYWORD_HITS_BY_CONTRACT_SQL),
    ("gate_cycle_times", S.gate_cycle_times_job, S.GATE_CYCLE_TIMES_SQL),
    ("item_last_signoff", S.item_last_signoff_job, S.ITEM_LAST_SIGNOFF_SQL),
    ("validator_activity", S.validator_activity_job, S.VALIDATOR_ACTIVITY_SQL),
    ("checklist_answer_rates", S.checklist_answer_rates_job, S.CHECKLIST_ANSWER_RATES_SQL),
    ("orphan_checklists", S.orphan_checklists_job, S.ORPHAN_CHECKLISTS_SQL),
    ("stale_items", S.stale_items_job, S.STALE_ITEMS_SQL),
    ("rework_in_period", W.rework_in_period_job, W.REWORK_IN_PERIOD_SQL),
    ("rework_by_owner_month", W.rework_by_owner_month_job, W.REWORK_BY_OWNER_MONTH_SQL),
    ("repeat_rework_items", W.repeat_rework_items_job, W.REPEAT_REWORK_ITEMS_SQL),
    ("rework_turnaround", W.rework_turnaround_job, W.REWORK_TURNAROUND_SQL),
    ("audit_search", U.audit_search_job, U.AUDIT_SEARCH_SQL),
    ("audit_daily_counts", U.audit_daily_counts_job, U.AUDIT_DAILY_COUNTS_SQL),
    ("amendment_counts", U.amendment_counts_job, U.AMENDMENT_COUNTS_SQL),
    ("due_date_audit", Y.due_date_audit_job, Y.DUE_DATE_AUDIT_SQL),
    ("item_quality_report", Y.item_quality_report_job, Y.ITEM_QUALITY_REPORT_SQL),
    ("duplicate_item_ids", Y.duplicate_item_ids_job, Y.DUPLICATE_ITEM_IDS_SQL),
    ("kpi_summary", K.kpi_summary_job, K.KPI_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_sql_mid_scale(spark, sf_mid, name, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


ADDED = [
    ("audit_repeated_rows", U.audit_repeated_rows_job, U.AUDIT_REPEATED_ROWS_SQL),
    ("audit_out_of_order", U.audit_out_of_order_job, U.AUDIT_OUT_OF_ORDER_SQL),
]


@pytest.mark.parametrize("name,job,sql", ADDED, ids=[o[0] for o in ADDED])
def test_added_audit_checks_match_sql(spark, odd_dir, sf_mid, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


def test_repeated_rows_same_with_gaps_in_positions(spark, odd_dir):
    from gateflow.sources.tables import read_table

    log = read_table(spark, odd_dir, "change_log")
    dense = U.audit_repeated_rows(log)
    gappy = U.audit_repeated_rows(log.withColumn("row_seq", log.row_seq * 3))
    a = sorted((r.row_seq, r.previous_row_seq) for r in dense.collect())
    b = sorted((r.row_seq // 3, r.previous_row_seq // 3) for r in gappy.collect())
    assert a and a == b


def test_gate_wait_times_matches_sql(spark, odd_dir, sf_mid):
    assert_same(S.gate_wait_times_job(spark, odd_dir), duck(odd_dir), S.GATE_WAIT_TIMES_SQL)
    assert_same(S.gate_wait_times_job(spark, sf_mid), duck(sf_mid), S.GATE_WAIT_TIMES_SQL)


MORE = [
    ("incomplete_checklists", S.incomplete_checklists_job, S.INCOMPLETE_CHECKLISTS_SQL),
    ("status_checklist_mismatch", S.status_checklist_mismatch_job, S.STATUS_CHECKLIST_MISMATCH_SQL),
    ("top_rework_reasons", W.top_rework_reasons_job, W.TOP_REWORK_REASONS_SQL),
    ("export_audit_file", U.export_audit_file_rows, U.EXPORT_AUDIT_FILE_SQL),
    ("export_checklist_reports", R.export_checklist_reports_rows, R.EXPORT_CHECKLIST_REPORTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", MORE, ids=[o[0] for o in MORE])
def test_more_jobs_match_sql(spark, odd_dir, sf_mid, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


def test_rework_risk_is_ranked(spark, sf_small):
    from gateflow.plans.models import rework_risk_model_job

    rows = rework_risk_model_job(spark, sf_small).collect()
    ranked = sorted(rows, key=lambda r: (-r.p_rework, r.item_id))
    assert rows and [r["rank"] for r in ranked] == list(range(1, len(rows) + 1))
