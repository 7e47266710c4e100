"""File areas and delivery: exact export round trips, no overwrites, at-least-once delivery with a ledger."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from marquee.operators import findings as FN
from marquee.operators import governance as V
from marquee.sources import files

SCHEMA = StructType([
    StructField("event_id", LongType()), StructField("event_timestamp", TimestampNTZType()), StructField("user_name", StringType()),
])


def test_export_round_trip_and_refusal_to_overwrite(spark):
    rows = [(1, dt.datetime(2025, 12, 31, 9, 0), "é user"), (1, dt.datetime(2025, 12, 31, 9, 0), "é user"), (2, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    root = tempfile.mkdtemp(prefix="export-")
    path = files.export_json(df, root, "login_history", "run-1")
    back = files.scan_files(spark, path, "json", SCHEMA, with_file=True)
    assert sorted(map(tuple, back.drop("source_file").collect()), key=repr) == sorted(rows, key=repr)
    assert back.where(F.col("source_file").endswith(".json.gz")).count() == 3
    with pytest.raises(Exception):
        files.export_json(df, root, "login_history", "run-1")


def test_write_once_reuses_a_complete_folder(spark):
    root = tempfile.mkdtemp(prefix="once-")
    df = spark.createDataFrame([(1,)], "x int")
    first = files.write_once(df, root, "batch-1")
    second = files.write_once(spark.createDataFrame([(2,)], "x int"), root, "batch-1")
    assert first == second and spark.read.parquet(second).collect()[0]["x"] == 1


def test_publish_share_applies_policies_and_never_overwrites(spark):
    docs = spark.createDataFrame([(1, "EMEA", "secret"), (2, "AMER", "secret")], "doc_id long, data_region string, content string")
    path = tempfile.mkdtemp(prefix="share-") + "/snapshot"
    out = V.publish_share(docs, "EMEA_ANALYST", ["content"], path)
    assert out.columns == ["doc_id", "data_region"] and [r["doc_id"] for r in out.collect()] == [1]
    with pytest.raises(Exception):
        V.publish_share(docs, "EMEA_ANALYST", ["content"], path)


def _findings(spark, n):
    return spark.createDataFrame(
        [("d", f"k{i}", "LOW", "u", dt.datetime(2025, 1, 1, 11, i), "x") for i in range(n)],
        "detection_name string, source_key string, severity string, user_name string, detected_at timestamp_ntz, details string",
    ).withColumn("finding_id", FN.finding_id(F.col("detection_name"), F.col("source_key"))).select(*FN.FINDING_COLUMNS)


def test_delivery_marks_only_successes_and_retries_failures(spark):
    findings = _findings(spark, 10)
    ledger = tempfile.mkdtemp(prefix="ledger-")
    # A made-up receiver that refuses findings with an odd id.
    def refuse_odd(envelope: str) -> bool:
        import json

        return json.loads(envelope)["event"]["finding_id"] % 2 == 0

    first_box = FN.findings_outbox(findings, FN.read_ledger(spark, ledger), "2025-01-01 12:00:00")
    counts = FN.record_deliveries(FN.deliver(first_box, refuse_odd, "2025-01-01 12:00:00"), ledger, "a").first()
    assert counts["pushed"] + counts["failed"] == 10
    second_box = FN.findings_outbox(findings, FN.read_ledger(spark, ledger), "2025-01-01 12:00:00")
    assert second_box.count() == counts["failed"]


def test_delivery_exceptions_count_as_failures(spark):
    def broken(envelope: str) -> bool:
        raise ConnectionError("receiver down")

    box = FN.findings_outbox(_findings(spark, 3), FN.read_ledger(spark, tempfile.mkdtemp()), "2025-01-01 12:00:00")
    ledger = tempfile.mkdtemp(prefix="ledger-")
    counts = FN.record_deliveries(FN.deliver(box, broken, "2025-01-01 12:00:00"), ledger, "a").first()
    assert (counts["pushed"], counts["failed"]) == (0, 3)
