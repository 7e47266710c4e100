"""The findings table holds exactly the hits of the eight detections, each once with a stable id."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators import findings as FN
from marquee.plans import audit_jobs
from marquee.sources.tables import TableSet


def test_findings_equal_detection_hits(spark, sf001):
    t = TableSet(spark, sf001)
    as_of = "2025-12-31 12:00:00"
    findings = FN.run_detections(t["login_history"], t["query_log"], t["access_history"], t["grant_history"], as_of).cache()
    per = {r["detection_name"]: r["n"] for r in findings.groupBy("detection_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    expected = {
        "brute_force": audit_jobs.brute_force(spark, sf001).count(),
        "impossible_travel": audit_jobs.impossible_travel(spark, sf001).count(),
        "privilege_escalation": audit_jobs.privilege_escalation(spark, sf001, as_of).dropDuplicates(
            ["created_on", "grantee_name", "name", "privilege"]).count(),
        "transfer_spike": audit_jobs.transfer_spike(spark, sf001).count(),
        "unusual_unload": audit_jobs.unusual_unload(spark, sf001, as_of).count(),
        "catalog_recon": audit_jobs.catalog_recon(spark, sf001).count(),
        "unexpected_role": audit_jobs.unexpected_role(spark, sf001).count(),
        "sensitive_access": audit_jobs.sensitive_access(spark, sf001).count(),
    }
    assert {k: v for k, v in expected.items() if v} == per
    assert findings.select("finding_id").distinct().count() == findings.count()
    again = FN.run_detections(t["login_history"], t["query_log"], t["access_history"], t["grant_history"], as_of)
    assert findings.select("finding_id").subtract(again.select("finding_id")).count() == 0
