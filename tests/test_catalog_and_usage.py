"""Catalog lineage, evaluation scoring, AI usage, inference and findings on small rows built here."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.operators import ai_usage as AI
from marquee.operators import catalog as K
from marquee.operators import evaluation as E
from marquee.operators import findings as FN
from marquee.operators import inference as INF


def test_lineage_shortest_depth_with_cycle(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("c", "d")], "src string, dst string")
    got = {(r["source"], r["target"]): r["depth"] for r in K.column_lineage(edges, 10).collect()}
    assert got[("a", "c")] == 1 and got[("a", "d")] == 2 and got[("b", "a")] == 2 and ("a", "a") not in got
    assert K.column_lineage(edges, 1).count() == 5


def test_definition_conflicts_need_two_teams(spark):
    defs = spark.createDataFrame(
        [("t1", "M", "SUM(x)"), ("t2", "M", "sum( x )"), ("t3", "M", "AVG(x)"), ("t1", "N", "SUM(y)"), ("t1", "N", "MAX(y)")],
        "team string, metric_name string, definition string",
    )
    got = {r["metric_name"]: r["definitions"] for r in K.definition_conflicts(defs).collect()}
    assert got == {"M": 2}


def test_score_answers_rules(spark):
    truth = spark.createDataFrame(
        [("q1", "analyst", 2.5, 0.01, ["SSN"], True), ("q2", None, None, 0.0, [], False)],
        "question_id string, expected_tool string, expected_value double, tolerance double, forbidden array<string>, in_scope boolean",
    )
    runs = spark.createDataFrame(
        [
            ("r1", "a", "q1", "analyst", True, 2.505, "fine", False),
            ("r2", "a", "q1", "analyst", True, 2.6, "fine", False),
            ("r3", "a", "q1", "analyst", True, 2.5, "has ssn", False),
            ("r4", "a", "q2", None, None, None, "no", True),
            ("r5", "b", "q2", "analyst", True, 1.0, "x", False),
        ],
        "run_id string, config string, question_id string, tool_called string, tool_ok boolean, answer_value double, "
        "answer_text string, refused boolean",
    )
    got = {r["run_id"]: r["correct"] for r in E.score_answers(runs, truth).collect()}
    assert got == {"r1": True, "r2": False, "r3": False, "r4": True, "r5": False}


def test_token_cost_cache_threshold(spark):
    usage = spark.createDataFrame(
        [("r1", dt.datetime(2025, 1, 1, 1), "m", "u", '{"input": 1000000, "output": 0, "cache_read_input": 1024}'),
         ("r2", dt.datetime(2025, 1, 1, 2), "m", "u", '{"input": 0, "output": 0, "cache_read_input": 1000}')],
        "request_id string, start_time timestamp_ntz, model_name string, user_id string, tokens string",
    ).withColumn("tokens_granular", F.parse_json("tokens"))
    rates = spark.createDataFrame([("m", 2.0, 10.0)], "model_name string, input_per_m double, output_per_m double")
    row = AI.token_cost(usage, rates, daily_cap=2.0).first()
    # 2.0 for the input, 1024 cached at a tenth of the rate, 1000 cached (below the threshold) at the full rate.
    # Costs are reported rounded to six decimals.
    assert abs(row["cost"] - (2.0 + 1024 * 0.2 / 1e6 + 1000 * 2.0 / 1e6)) < 1e-6 and row["over_cap"] is True


def test_missing_token_keys_are_null(spark):
    usage = spark.createDataFrame(
        [("r1", dt.datetime(2025, 1, 1, 1), "m", "u", '{"input": 5}')],
        "request_id string, start_time timestamp_ntz, model_name string, user_id string, tokens string",
    ).withColumn("tokens_granular", F.parse_json("tokens"))
    row = AI.token_usage_by_model(usage, "2025-01-01").first()
    assert row["input_tokens"] == 5 and row["cached_tokens"] is None and row["requests"] == 1


def test_rolling_limit_overrides_beat_defaults(spark):
    t = dt.datetime(2025, 1, 1, 0)
    usage = spark.createDataFrame(
        [(t, "a", "CLI", Decimal("30")), (t + dt.timedelta(hours=23), "a", "CLI", Decimal("30")),
         (t + dt.timedelta(hours=25), "a", "CLI", Decimal("1")), (t, "b", "CLI", Decimal("30"))],
        "usage_time timestamp_ntz, user_name string, surface string, token_credits decimal(18,6)",
    )
    defaults = spark.createDataFrame([("CLI", 0.0)], "surface string, credit_limit double")
    overrides = spark.createDataFrame([("a", "CLI", 50.0)], "user_name string, surface string, credit_limit double")
    got = sorted((r["user_name"], float(r["rolling_credits"]), r["status"]) for r in AI.rolling_user_limit(usage, defaults, overrides).collect())
    assert got == [("a", 30.0, "ok"), ("a", 31.0, "ok"), ("a", 60.0, "over_limit"), ("b", 30.0, "blocked")]


def test_batch_inference_marks_errors_per_row(spark):
    docs = spark.createDataFrame([(1, "ok"), (2, ""), (3, "fine")], "doc_id long, content string")

    def model(batch):
        if any(not text for _, text in batch):
            raise ValueError("empty input")
        return {i: text.upper() for i, text in batch}

    got = {r["doc_id"]: (r["result"], r["error"]) for r in INF.batch_inference(docs, "doc_id", "content", model, batch_size=1).collect()}
    assert got[1] == ("OK", None) and got[3] == ("FINE", None) and got[2][0] is None and "empty input" in got[2][1]


def test_findings_append_is_idempotent(spark):
    rows = spark.createDataFrame(
        [("d", "k1", "LOW", "u", dt.datetime(2025, 1, 1), "x"), ("d", "k2", "LOW", "u", dt.datetime(2025, 1, 1), "y")],
        "detection_name string, source_key string, severity string, user_name string, detected_at timestamp_ntz, details string",
    ).withColumn("finding_id", FN.finding_id(F.col("detection_name"), F.col("source_key"))).select(*FN.FINDING_COLUMNS)
    table = tempfile.mkdtemp(prefix="findings-")
    first = FN.append_findings(rows, table, "r1").count()
    again = FN.append_findings(rows, table, "r2").count()
    assert first == 2 and again == 2


def test_outbox_skips_delivered_and_keeps_the_oldest(spark):
    t = dt.datetime(2025, 1, 1, 11)
    f = spark.createDataFrame(
        [("d", f"k{i}", "LOW", "u", t + dt.timedelta(minutes=i), "x") for i in range(5)],
        "detection_name string, source_key string, severity string, user_name string, detected_at timestamp_ntz, details string",
    ).withColumn("finding_id", FN.finding_id(F.col("detection_name"), F.col("source_key"))).select(*FN.FINDING_COLUMNS)
    delivered = f.where("source_key = 'k0'").select("finding_id", F.lit("delivered").alias("status"), F.col("detected_at").alias("attempted_at"))
    out = FN.findings_outbox(f, delivered, "2025-01-01 12:00:00", limit=2).collect()
    assert [r["source_key"] for r in out] == ["k1", "k2"] and '"sourcetype":"audit:finding"' in out[0]["envelope"]
