"""The change jobs' joins, whose tables grow with the ledger."""

from tillbook.operators.ledger import post_checkouts
from tillbook.plans import auditlog
from tillbook.streaming import jobs


def test_the_audit_job_sends_no_table_through_the_driver(spark, tmp_path, monkeypatch, capsys):
    def events(spark, *_):
        joined = spark.range(9).join(spark.range(3), "id")
        joined.explain()
        return joined

    monkeypatch.setattr(auditlog, "change_audit_events", events)
    assert auditlog.append_audit_events(spark, str(tmp_path), f"{tmp_path}/out").count() == 3
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
