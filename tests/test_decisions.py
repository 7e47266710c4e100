"""Known answers for entitlements, repeated finding runs, definitions and run comparison."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.operators import catalog, evaluation, findings, grants
from marquee.session import scratch_path


def test_entitlements_hold_under_any_join_plan(spark):
    requests = spark.createDataFrame(
        [("ann", "COMPLETE", "scalar", "small"), ("ann", "COMPLETE", "scalar", "large"), ("bob", "COMPLETE", "scalar", None), ("cy", "COMPLETE", "scalar", None)],
        "user_name string, function_name string, function_kind string, model_name string",
    )
    held = spark.createDataFrame([("ann", "AI"), ("ann", "R"), ("bob", "AI")], "user_name string, role string")
    rights = spark.createDataFrame([("R", "USE FUNCTION", "COMPLETE"), ("R", "USE MODEL", "small")], "role string, privilege string, object_name string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    try:
        out = grants.entitlement_check(requests, held, rights, "AI", "BROAD", "USE ALL").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {(r.user_name, r.model_name, r.allowed, r.reason) for r in out} == {
        ("ann", "small", True, None), ("ann", "large", False, "model not granted"),
        ("bob", None, False, "missing function privilege"), ("cy", None, False, "missing database role"),
    }


def test_a_repeated_run_adds_only_what_is_new(spark, tmp_path):
    def found(*ids):
        rows = [("d", str(i), i, "LOW", "ann", dt.datetime(2025, 1, 1), "") for i in ids]
        return spark.createDataFrame(rows, "detection_name string, source_key string, finding_id long, severity string, user_name string, detected_at timestamp, details string")

    table = str(tmp_path / "findings")
    assert findings.append_findings(found(1, 2), table, "r1").count() == 2
    assert sorted(r.finding_id for r in findings.append_findings(found(1, 2, 3), table, "r1").collect()) == [1, 2, 3]


def test_a_question_that_a_configuration_skipped_counts_as_regressed(spark):
    scores = spark.createDataFrame(
        [("base", 1, True, False), ("base", 2, True, False), ("a", 1, True, False), ("b", 2, True, False)],
        "config string, question_id int, correct boolean, error boolean",
    )
    changes, _ = evaluation.compare_runs(scores, "base")
    assert {(r.config, r.question_id, r.change) for r in changes.collect()} == {
        ("a", 1, "unchanged"), ("a", 2, "regressed"), ("b", 1, "regressed"), ("b", 2, "unchanged"),
    }


def test_time_ranges_are_no_part_of_a_definition(spark):
    rows = [
        "SUM(x) WHERE created_at>='2025-01-01'", "sum(x) where created_at >= '2025-02-01'", "SUM(x)",
        "SUM(x) WHERE region = 'A' AND created_at>='2025-02-01'", "SUM(x) WHERE region='B'",
    ]
    out = spark.createDataFrame([(r,) for r in rows], "d string").select(catalog.normalize_definition("d").alias("n")).collect()
    assert [r.n for r in out] == ["sum(x)"] * 3 + ["sum(x)whereregion='a'", "sum(x)whereregion='b'"]


def test_findings_with_null_keys_stay_apart(spark):
    hits = spark.createDataFrame([("a", None, "c"), ("a", "c", None), ("a", None, "c")], "x string, y string, z string")
    found = findings.as_findings(hits, "made_up", "LOW", ["x", "y", "z"], "x", F.lit("2025-01-01").cast("timestamp_ntz"), F.lit(""))
    assert {r.source_key for r in found.collect()} == {"a||c", "a|c|"}
    assert len({r.finding_id for r in found.collect()}) == 2


def test_equal_ids_of_different_findings_are_both_stored(spark):
    rows = [("d", key, 7, "LOW", "u", None, "") for key in ("k1", "k2")]  # a made-up collision of ids
    schema = "detection_name string, source_key string, finding_id long, severity string, user_name string, detected_at timestamp_ntz, details string"
    table = scratch_path(spark, "test-findings")
    findings.append_findings(spark.createDataFrame(rows[:1], schema), table, "1")
    assert findings.append_findings(spark.createDataFrame(rows, schema), table, "2").count() == 2


def test_definitions_conflict_by_value_but_not_by_date(spark):
    rows = [
        ("A", "T.X", "sum(x) WHERE status = 'PAID' AND day >= '2025-01-01'"), ("B", "T.X", "SUM( x ) where status='PAID' and day >= '2025-02-01'"),
        ("A", "T.Y", "sum(y) WHERE status='PAID'"), ("B", "T.Y", "sum(y) WHERE status='OPEN'"),
        ("A", "T.Z", "sum(z)"), ("A", "T.Z", "avg(z)"),
    ]
    out = catalog.definition_conflicts(spark.createDataFrame(rows, "team string, metric_name string, definition string")).collect()
    assert [(r.metric_name, r.definitions, r.teams) for r in out] == [("T.Y", 2, 2)]


def test_coverage_leaves_out_tables_read_by_name(spark):
    objects = "array<struct<object_name string, columns array<string>>>"
    rows = [
        ("q1", [("D.S.SALES_V", []), ("D.S.PLAIN", [])], [("D.S.SALES", []), ("D.S.PLAIN", [])]),
        ("q2", [("D.S.OTHER", [])], [("D.S.OTHER", [])]),
    ]
    access = spark.createDataFrame(rows, f"query_id string, direct_objects_accessed {objects}, base_objects_accessed {objects}")
    out = catalog.semantic_coverage(access).collect()
    assert [(r.database, r.tables, r.covered_tables) for r in out] == [("D", 3, 1)]
