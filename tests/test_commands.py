import pytest
from tests_support import assert_same, duck

from gateflow.plans import commands as K

ORACLES = [
    ("validate_commands", K.validate_commands_job, K.VALIDATE_COMMANDS_SQL),
    ("gate_signoff_batch", K.gate_signoff_batch_job, K.GATE_SIGNOFF_BATCH_SQL),
    ("flag_rework_batch", K.flag_rework_batch_job, K.FLAG_REWORK_BATCH_SQL),
    ("finish_rework_batch", K.finish_rework_batch_job, K.FINISH_REWORK_BATCH_SQL),
    ("archive_completed_batch", K.archive_completed_batch_job, K.ARCHIVE_COMPLETED_BATCH_SQL),
    ("reopen_archived_batch", K.reopen_archived_batch_job, K.REOPEN_ARCHIVED_BATCH_SQL),
    ("amend_items_batch", K.amend_items_batch_job, K.AMEND_ITEMS_BATCH_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_sql(spark, odd_dir, sf_mid, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


def test_verdicts_written_apart(spark, odd_dir, tmp_path):
    import os

    v = K.validate_commands_job(spark, odd_dir)
    out = str(tmp_path / "verdicts")
    K.write_command_verdicts(v, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("outcome=")) == [
        "outcome=accepted", "outcome=deferred", "outcome=rejected"
    ]
    assert spark.read.parquet(out).count() == v.count()


def test_apply_command_batch_matches_sql(spark, odd_dir, sf_mid):
    assert_same(K.apply_command_batch_job(spark, odd_dir), duck(odd_dir), K.APPLY_COMMAND_BATCH_SQL)
    assert_same(K.apply_command_batch_job(spark, sf_mid), duck(sf_mid), K.APPLY_COMMAND_BATCH_SQL)


def test_outputs_of_a_batch_are_reported_whole(spark, odd_dir):
    got = {r.output: r.n_rows for r in K.apply_command_batch_outputs_job(spark, odd_dir).collect()}
    summary = {r.output.removeprefix("verdict:"): r.n_rows for r in K.apply_command_batch_job(spark, odd_dir).collect()}
    assert len(got) == 18
    assert sum(got[v] for v in K.VERDICTS) == spark.read.parquet(f"{odd_dir}/user_actions.parquet").count()
    assert {v: got[v] for v in K.VERDICTS} == {v: summary.get(v, 0) for v in K.VERDICTS}
    names = {"archive": "archive", "mirror_items": "mirror_items", "audit_log": "audit_rows", "checklists": "checklist_rows", "rework_log": "rework_rows"}
    assert {o: got[o] for o in names} == {o: summary[n] for o, n in names.items()}
    assert got["mirror_audit"] == got["audit_log"] and 0 < got["items"] <= summary["items"]
