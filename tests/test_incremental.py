"""Incremental jobs: chained pulls return each row once, replays change nothing, refresh equals rebuild."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.operators import maintenance as M
from marquee.operators import search as S
from marquee.operators.search_segments import add_segment
from marquee.session import scratch_path
from marquee.sources import incremental as I
from marquee.sources.monthly import MonthlyTable
from marquee.sources.tables import SCHEMAS


def _queries(spark, rows):
    full = [
        (qid, "select 1", "SELECT", None, None, "U", "R", "W", None, "SUCCESS", None, ts, ts, 1, 0, 1, 0, 0, 0, 0, Decimal("0"))
        for qid, ts in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["query_log"])


def test_time_cursor_pages_do_not_skip_ties(spark):
    t = dt.datetime(2025, 12, 1, 1)
    rows = [(f"q{i:02d}", t if i < 5 else t + dt.timedelta(seconds=i)) for i in range(12)]
    log = _queries(spark, rows + rows[:3])
    state = tempfile.mkdtemp(prefix="pull-")
    seen = []
    for _ in range(6):
        batch, cursor = I.time_cursor_pull(spark, log, state, "start_time", "query_id", ("2025-12-01 00:00:00", ""), 3)
        seen += [r["query_id"] for r in batch.collect()]
    assert sorted(seen) == sorted(q for q, _ in rows) and len(seen) == len(set(seen))


def test_login_pull_resumes_from_stored_checkpoint(spark):
    rows = [(i, dt.datetime(2025, 10, 1), "U", "1.1.1.1", "X", "1", None, "YES", None, None, "PASSWORD", None) for i in range(1, 6)]
    logins = spark.createDataFrame(rows, SCHEMAS["login_history"])
    state = tempfile.mkdtemp(prefix="pull-")
    first, cp = I.login_pull(spark, logins.where("event_id <= 3"), state)
    assert cp == 3 and first.count() == 3
    second, cp2 = I.login_pull(spark, logins, state)
    assert cp2 == 5 and sorted(r["event_id"] for r in second.collect()) == [4, 5]
    empty, cp3 = I.login_pull(spark, logins, state)
    assert cp3 == 5 and empty.count() == 0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=30), min_size=1, max_size=40))
def test_merge_replay_is_idempotent(spark, keys):
    rows = [(k, 1, 1, 1, dt.date(2025, 1, 1), k, 0, 0, Decimal("1.00"), Decimal("1.00"), Decimal("1.00")) for k in keys]
    df = spark.createDataFrame(rows, SCHEMAS["daily_performance"])
    table = MonthlyTable(spark, scratch_path(spark, "test-replay"), "perf_date")
    table.merge(0, df, ["perf_id"])
    once = sorted(map(tuple, table.read().collect()))
    table.merge(1, df, ["perf_id"])
    assert sorted(map(tuple, table.read().collect())) == once and len(once) == len(set(keys))


def test_rollup_refresh_equals_rebuild(spark):
    t = dt.datetime(2025, 12, 1, 10)
    old = _queries(spark, [("a", t), ("b", t + dt.timedelta(days=1)), ("d", t - dt.timedelta(days=40)), ("e", t + dt.timedelta(days=3))])
    late = _queries(spark, [("c", t), ("b", t + dt.timedelta(days=1))])
    everything = old.unionByName(late)
    rollup = MonthlyTable(spark, scratch_path(spark, "test-rollup"), "day")
    M.refresh_rollup(rollup, 0, old, old)
    before = rollup.folders()
    M.refresh_rollup(rollup, 1, everything, late)
    after, refreshed = rollup.folders(), rollup.read()
    assert [month for month in before if before[month] == after[month]] == ["2025-10"]
    rebuilt = M.daily_rollup(everything)
    assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, rebuilt.collect()))


def test_index_refresh_equals_rebuild(spark):
    docs = spark.createDataFrame(
        [(1, "budget pacing budget", "EMEA"), (2, "Café résumé", "AMER"), (3, "pacing plan", "APJ")],
        "doc_id long, content string, data_region string",
    )
    root = scratch_path(spark, "test-index")
    add_segment(root, 0, docs, "doc_id", "content", ["data_region"])
    upserts = spark.createDataFrame([(2, "café plan", "EMEA"), (4, "new budget", "AMER")], docs.schema)
    deletes = spark.createDataFrame([(3,)], "doc_id long")
    refreshed = add_segment(root, 1, upserts, "doc_id", "content", ["data_region"], deletes=deletes).tables()
    final = docs.where("doc_id = 1").unionByName(upserts)
    rebuilt = S.build_search_index(final, "doc_id", "content", ["data_region"])
    cols = ["doc_id", "term", "tf", "dl", "df", "data_region"]
    assert sorted(map(tuple, S.index_postings(refreshed, ["data_region"]).select(*cols).collect())) == sorted(
        map(tuple, S.index_postings(rebuilt, ["data_region"]).select(*cols).collect())
    )


def test_secure_search_never_returns_unauthorized_documents(spark):
    docs = spark.createDataFrame(
        [(1, "budget pacing", ["acct-001", "acct-002"]), (2, "budget pacing", ["acct-042"]), (3, "budget", None), (4, "budget", [])],
        "doc_id long, content string, authorized_ids array<string>",
    )
    index = S.build_search_index(docs, "doc_id", "content", ["authorized_ids"])
    # Made-up account mapping; the upper-case id matches nobody (ids are case-sensitive).
    accounts = spark.createDataFrame([("alice", "acct-001"), ("bob", "ACCT-001")], "user_name string, account_id string")
    requests = spark.createDataFrame([("alice", "budget"), ("bob", "budget"), ("carol", "budget")], "caller string, query string")
    got = {(r["caller"], r["status"], r["doc_id"]) for r in S.secure_search(index, requests, accounts, 10).collect()}
    assert got == {("alice", "ok", 1), ("carol", "no_account", None)}


def test_filter_on_undeclared_attribute_is_refused(spark):
    import pytest

    with pytest.raises(ValueError):
        S.filter_expression({"@eq": {"secret": "x"}}, ("doc_type",))
    docs = spark.createDataFrame([(1, "x")], "doc_id long, content string")
    with pytest.raises(ValueError):
        S.build_search_index(docs, "doc_id", "content", ["missing"])


def test_boundary_scores_ignore_other_regions(spark):
    base = [(1, "budget pacing plan", "EMEA"), (2, "pacing notes", "EMEA"), (3, "budget", "AMER")]
    more = base + [(4, "budget budget pacing", "AMER"), (5, "pacing", "AMER")]
    requests = spark.createDataFrame([("EMEA_ANALYST", "budget pacing"), ("INTERN", "budget pacing")], "role string, query string")
    routes = {"EMEA_ANALYST": "EMEA", "AMER_ANALYST": "AMER"}

    def run(rows):
        docs = spark.createDataFrame(rows, "doc_id long, content string, data_region string")
        index = S.build_search_index(docs, "doc_id", "content", ["data_region"], boundary="data_region")
        return sorted(map(tuple, S.boundary_search(index, requests, routes, 5).collect()), key=repr)

    first, second = run(base), run(more)
    assert first == second
    assert ("INTERN", "budget pacing", "refused", None, None, None) in first
    assert {r[4] for r in first if r[2] == "ok"} == {1, 2}


def test_merges_write_only_the_months_they_touch(spark):
    table = MonthlyTable(spark, scratch_path(spark, "test-monthly"), "day")
    schema = "id int, day date, n int"
    jan, feb, mar = (dt.date(2025, m, 5) for m in (1, 2, 3))
    table.merge(0, spark.createDataFrame([(1, jan, 1), (2, feb, 1), (3, mar, 1), (4, None, 1)], schema), ["id"])
    first = table.folders()
    change = spark.createDataFrame([(2, mar, 2), (5, mar, 2), (5, mar, 2)], schema)  # id 2 moves to another month
    for number in (1, 2):
        table.merge(number, change, ["id"])
        assert sorted(map(tuple, table.read().collect())) == [(1, jan, 1), (2, mar, 2), (3, mar, 1), (4, None, 1), (5, mar, 2)]
    last = table.folders()
    assert sorted(last) == ["2025-01", "2025-03", "undated"] and {m for m in last if last[m] == first[m]} == {"2025-01", "undated"}
    table.merge(2, spark.createDataFrame([(9, jan, 9)], schema), ["id"])  # a version that exists stays
    assert table.folders() == last
    assert MonthlyTable(spark, table.root, "day").folders() == last  # as a later run reads it
