"""Streams over landed files equal their batch twins, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from marquee.operators import usage as U
from marquee.sources.tables import SCHEMAS
from marquee.streaming import jobs as J


def _land(df, folder, i):
    df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/arrival-{i:03d}")


def test_dedup_ingest_survives_restart_and_late_repeats(spark):
    schema = SCHEMAS["login_history"]
    t = dt.datetime(2025, 10, 1, 12)
    def mk(i, when):
        return (i, when, "U", "1.1.1.1", "X", "1", None, "YES", None, None, "PASSWORD", None)

    first = spark.createDataFrame([mk(1, t), mk(2, t), mk(2, t)], schema)
    second = spark.createDataFrame([mk(3, t + dt.timedelta(days=2)), mk(1, t), mk(4, t - dt.timedelta(days=100))], schema)
    root = tempfile.mkdtemp(prefix="stream-")
    src, sink, ckpt = f"{root}/src", f"{root}/sink", f"{root}/ckpt"
    _land(first, src, 0)
    J.ingest_deduplicated(spark, src, schema, "event_id", "event_timestamp", sink, ckpt)
    _land(second, src, 1)
    J.ingest_deduplicated(spark, src, schema, "event_id", "event_timestamp", sink, ckpt)
    ids = sorted(r["event_id"] for r in spark.read.parquet(sink).collect())
    assert ids == [1, 2, 3, 4]


def test_quota_stream_matches_batch_report(spark):
    schema = SCHEMAS["warehouse_metering"]
    hours = [(dt.datetime(2025, 5, 1) + dt.timedelta(hours=h), "ETL_X" if h % 2 else "BI_Y", Decimal("40"), Decimal("40"), Decimal("0"))
             for h in range(120)]
    root = tempfile.mkdtemp(prefix="stream-")
    src, sink, ckpt = f"{root}/src", f"{root}/sink", f"{root}/ckpt"
    for i in (2, 0, 1):  # not in order of time
        part = hours[i * 40:(i + 1) * 40] + hours[i * 40:i * 40 + 2]
        _land(spark.createDataFrame(part, schema), src, i)
        J.quota_alerts(spark, src, schema, sink, ckpt)
    streamed = sorted(map(tuple, J.read_quota_alerts(spark, sink).collect()))
    batch = sorted(map(tuple, U.quota_triggers(spark.createDataFrame(hours, schema)).collect()))
    assert streamed == batch and len(batch) > 0


def test_failure_windows_count_late_events_in_any_session_zone(spark):
    schema = SCHEMAS["login_history"]
    t = dt.datetime(2025, 10, 1, 12, 1)
    rows = [(i, t + dt.timedelta(minutes=i), "U", "1.1.1.1", "X", "1", None, "NO", "E", "m", "PASSWORD", None) for i in range(5)]
    # Months late, and with the failures of its window it reaches the threshold.
    late = [(9 + i, t - dt.timedelta(days=90, minutes=i), "V", "1.1.1.1", "X", "1", None, "NO", "E", "m", "PASSWORD", None) for i in (-1, 0, 1)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        root = tempfile.mkdtemp(prefix="stream-")
        src, sink, ckpt = f"{root}/src", f"{root}/sink", f"{root}/ckpt"
        _land(spark.createDataFrame(rows[:3], schema), src, 0)
        J.failure_windows(spark, src, schema, sink, ckpt)
        _land(spark.createDataFrame(rows[2:] + late, schema), src, 1)
        J.failure_windows(spark, src, schema, sink, ckpt)
        got = sorted((r["window_start"], r["failures"]) for r in J.read_failure_windows(spark, sink).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(dt.datetime(2025, 7, 3, 12, 0), 3), (dt.datetime(2025, 10, 1, 12, 0), 5)]
