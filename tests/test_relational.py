"""Relational building blocks on small rows built here."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.operators import documents as D
from marquee.operators import quality as Q
from marquee.operators import relational as R
from marquee.sources import files


def test_date_spine_counts_days(spark):
    days = [r["day"] for r in R.date_spine(spark, "2024-02-27", 4).orderBy("day").collect()]
    assert days == [dt.date(2024, 2, 27), dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    assert R.calendar(spark, "2025-01-01", "2025-07-01").count() == 182


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-10_000, max_value=10_000), min_size=1, max_size=60, unique=True))
def test_dense_ids_are_gap_free_in_order(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    rows = R.dense_ids(df, "v", buckets=4).collect()
    assert sorted((r["id"], r["v"]) for r in rows) == list(enumerate(sorted(values), start=1))


def test_first_per_key_and_union_dedup(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2)], "k string, v int")
    assert sorted(map(tuple, R.first_per_key(df, ["k"], [F.col("v")]).collect())) == [("a", 1), ("b", 2)]
    other = spark.createDataFrame([("a", 1), ("c", 5)], "k string, v int")
    assert R.union_dedup([df, other], ["k", "v"]).count() == 4


def test_flatten_json_lateral(spark):
    df = spark.createDataFrame([(1, '[{"type": "HTTP", "host": "a"}, {"type": "TCP", "host": "b"}]'), (2, "not json")],
                               "id int, payload string")
    element = StructType([StructField("type", StringType()), StructField("host", StringType())])
    got = sorted(map(tuple, R.flatten_json(df, "payload", element, ["id"]).collect()))
    assert got == [(1, "HTTP", "a"), (1, "TCP", "b")]


def test_expiry_status_edges(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 9),), (dt.date(2025, 1, 17),), (dt.date(2025, 1, 18),)], "expires date")
    got = [r["state"] for r in R.expiry_status(df, "expires", "2025-01-10").orderBy("expires").collect()]
    assert got == ["EXPIRED", "EXPIRING SOON", "ACTIVE"]


def test_latest_events_and_update_where(spark):
    log = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, h), f"e{h}", "open" if h % 2 else "closed") for h in range(6)],
        "ts timestamp_ntz, id string, status string",
    )
    got = [r["id"] for r in R.latest_events(log, "ts", F.col("status") == "open", "2025-01-01 00:00:00", 2, "id").collect()]
    assert got == ["e5", "e3"]
    updated = files.update_where(log, F.col("id") == "e1", {"status": F.lit("closed"), "owner": F.lit("x")})
    assert updated.where("status = 'open'").count() == 2 and updated.where("owner = 'x'").count() == 1


def test_reassemble_text_orders_lines(spark):
    lines = spark.createDataFrame([(1, 2, "second  "), (1, 1, "first"), (1, 3, "   "), (2, 1, "only")],
                                  "doc long, n int, line string")
    got = {r["doc"]: r["text"] for r in D.reassemble_text(lines, "doc", "n", "line").collect()}
    assert got == {1: "first\nsecond", 2: "only"}


def test_clean_text_keeps_leading_space_and_empty_docs(spark):
    docs = spark.createDataFrame([(1, "  a  \n\n b\t\n"), (2, "\n \n")], "doc_id long, content string")
    got = {r["doc_id"]: (r["text"], r["line_count"]) for r in D.clean_document_text(docs, "doc_id", "content").collect()}
    assert got == {1: ("  a\n b", 2), 2: ("", 0)}


def test_table_counts_single_row(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([], "x int")
    row = Q.table_counts({"a": a, "b": b}).collect()
    assert len(row) == 1 and (row[0]["a"], row[0]["b"]) == (2, 0)


def test_scan_log_range_is_half_open(spark):
    log = spark.createDataFrame([(dt.datetime(2025, 1, 1, h),) for h in range(4)], "ts timestamp_ntz")
    got = [r["ts"].hour for r in R.scan_log_range(log, "ts", "2025-01-01 01:00:00", "2025-01-01 03:00:00").orderBy("ts").collect()]
    assert got == [1, 2]
