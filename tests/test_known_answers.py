"""Known answers on small rows built here, including edge cases (zero denominators, ties, window edges)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.functions.policies import mask_email_text
from marquee.operators import audit as A
from marquee.operators import campaigns as C
from marquee.operators import grants as G
from marquee.operators import metrics as M
from marquee.operators import quality as Q
from marquee.operators import text_match as T
from marquee.operators import usage as U
from marquee.sources.tables import SCHEMAS

D = Decimal


def facts(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["daily_performance"])


def test_zero_clicks_give_null_cpc_and_cvr_but_zero_ctr(spark):
    f = facts(spark, [(1, 10, 4, 100, dt.date(2025, 3, 1), 1000, 0, 0, D("30.00"), D("45.00"), D("10.00"))])
    camps = spark.createDataFrame([(10, 100, 4, "c", "Retargeting", D("100.00"), dt.date(2025, 1, 1), dt.date(2025, 12, 31), "Active")],
                                  SCHEMAS["ad_campaign"])
    clients = spark.createDataFrame([(100, "A", "Retail", "SMB", None)], SCHEMAS["advertiser"])
    chans = spark.createDataFrame([(4, "Connected TV", "Video")], SCHEMAS["media_channel"])
    row = M.efficiency_metrics(f, camps, clients, chans).first()
    assert row["roas"] == D("1.50") and row["ctr"] == D("0.000") and row["cpm"] == D("30.00")
    assert row["cpc"] is None and row["cvr"] is None and row["utilization"] == D("300.0")


def test_repeated_fact_rows_count_once(spark):
    r = (1, 10, 1, 100, dt.date(2025, 3, 1), 100, 10, 1, D("10.00"), D("25.00"), D("5.00"))
    chans = spark.createDataFrame([(1, "Paid Search", "Digital")], SCHEMAS["media_channel"])
    row = C.roas_by_channel(facts(spark, [r, r]), chans, "2025-12-20").first()
    assert row["total_spend"] == D("10.00") and row["roas"] == D("2.50")


def test_rows_after_as_of_and_other_years_are_ignored(spark):
    chans = spark.createDataFrame([(1, "Paid Search", "Digital")], SCHEMAS["media_channel"])
    rows = [
        (1, 10, 1, 100, dt.date(2025, 12, 21), 1, 1, 1, D("99.00"), D("1.00"), D("1.00")),
        (2, 10, 1, 100, dt.date(2024, 12, 31), 1, 1, 1, D("99.00"), D("1.00"), D("1.00")),
        (3, 10, 1, 100, dt.date(2025, 12, 20), 1, 1, 1, D("2.00"), D("1.00"), D("1.00")),
    ]
    row = C.roas_by_channel(facts(spark, rows), chans, "2025-12-20").first()
    assert row["total_spend"] == D("2.00") and row["roas"] == D("0.50")


def test_flight_expansion_allocates_budget_over_n_days(spark):
    camps = spark.createDataFrame(
        [
            (1, 1, 1, "a", "Retargeting", D("600.00"), dt.date(2025, 1, 1), dt.date(2025, 1, 7), "Active"),
            (2, 1, 1, "b", "Retargeting", D("50.00"), dt.date(2025, 1, 3), dt.date(2025, 1, 3), "Active"),
            (3, 1, 1, "c", "Retargeting", D("50.00"), dt.date(2025, 1, 5), dt.date(2025, 1, 4), "Active"),
        ],
        SCHEMAS["ad_campaign"],
    )
    rows = C.expand_flights(camps, "2025-01-01", "2025-01-31").collect()
    first = [r for r in rows if r["campaign_id"] == 1]
    assert len(first) == 7 and {r["allocation"] for r in first} == {D("100.00")}
    assert [r["allocation"] for r in rows if r["campaign_id"] == 2] == [D("50.00")]
    assert not [r for r in rows if r["campaign_id"] == 3]


def test_month_over_month_one_sided_services(spark):
    m = spark.createDataFrame(
        [(dt.date(2025, 12, 5), "A", D("10"), D("0"), D("0"), D("10")), (dt.date(2025, 11, 5), "B", D("10"), D("0"), D("0"), D("10"))],
        SCHEMAS["service_metering"],
    )
    got = {r["service_type"]: r for r in U.month_over_month(m, "2025-12-20").collect()}
    assert got["A"]["delta"] == D("10") and got["A"]["pct_change"] is None
    assert got["B"]["delta"] == D("-10") and got["B"]["pct_change"] == D("-100.0")


def test_budget_forecast_projection(spark):
    rows = [(dt.date(2025, 11, d), "S", D("60"), D("0"), D("0"), D("60")) for d in range(1, 11)]
    m = spark.createDataFrame(rows, SCHEMAS["service_metering"])
    row = U.budget_forecast(m, 1000, "2025-11-10", 110).first()
    assert row["projected"] == D("1800.00") and row["alert"] is True and row["days_in_month"] == 30


def test_quota_fires_at_each_trigger(spark):
    hours = [(dt.datetime(2025, 5, 1, h), "WH", D("125"), D("125"), D("0")) for h in range(5)]
    wh = spark.createDataFrame(hours + hours[:1], SCHEMAS["warehouse_metering"])
    got = U.quota_triggers(wh, monitors=[("m", 500, None)]).collect()
    assert [(r["trigger_pct"], r["running_credits"]) for r in got] == [
        (75, D("375.000000")), (100, D("500.000000")), (115, D("625.000000"))
    ]


def test_shared_quota_covers_both_warehouses(spark):
    wh = spark.createDataFrame(
        [(dt.datetime(2025, 5, 1, 1), "ETL_A", D("400"), D("400"), D("0")), (dt.datetime(2025, 5, 1, 2), "ETL_B", D("200"), D("200"), D("0"))],
        SCHEMAS["warehouse_metering"],
    )
    got = U.quota_triggers(wh, monitors=[("etl", 500, "ETL_")]).collect()
    assert {r["trigger_pct"] for r in got} == {75, 100, 115}


def test_brute_force_window_edges(spark):
    base = dt.datetime(2025, 10, 1, 9, 55)
    times = [base, base + dt.timedelta(minutes=5), base + dt.timedelta(minutes=10), base + dt.timedelta(minutes=10, seconds=1)]
    rows = [(i, t, "U1", "1.2.3.4", "X", "1", None, "NO", "E", "m", "PASSWORD", None) for i, t in enumerate(times)]
    rows.append((9, base + dt.timedelta(minutes=10), "u1", "1.2.3.4", "X", "1", None, "NO", "E", "m", "PASSWORD", None))
    logins = spark.createDataFrame(rows + rows[:1], SCHEMAS["login_history"])
    got = {r["event_id"]: r["failures_in_window"] for r in A.brute_force(logins, 3).collect()}
    # The window crosses the hour boundary at 10:00; the lower-case name is a different user.
    assert got == {2: 3, 3: 3}


def test_impossible_travel_across_days(spark):
    rows = [
        (1, dt.datetime(2025, 10, 1, 23, 50), "U", "10.0.0.1", "X", "1", None, "YES", None, None, "PASSWORD", None),
        (2, dt.datetime(2025, 10, 2, 0, 10), "U", "10.200.200.1", "X", "1", None, "YES", None, None, "PASSWORD", None),
        (3, dt.datetime(2025, 10, 2, 0, 10), "U", "not-an-ip", "X", "1", None, "YES", None, None, "PASSWORD", None),
    ]
    got = A.impossible_travel(spark.createDataFrame(rows, SCHEMAS["login_history"])).collect()
    assert [(r["event_id"], r["prev_event_id"]) for r in got] == [(2, 1)]
    assert got[0]["kmh"] > 900


def test_mask_email():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([("alice@example.com",), (None,)], "c string")
    assert [r[0] for r in df.select(mask_email_text(F.col("c"))).collect()] == ["***@example.com", None]


def test_role_closure_with_cycle_and_public(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [
        (t, "USAGE", "ROLE", "B", "ROLE", "A", False, "X", None),
        (t, "USAGE", "ROLE", "A", "ROLE", "B", False, "X", None),
        (t, "USAGE", "ROLE", "A", "USER", "alice", False, "X", None),
        (t, "SELECT", "TABLE", "T1", "ROLE", "B", False, "X", None),
        (t, "SELECT", "TABLE", "T2", "ROLE", "PUBLIC", False, "X", None),
        (t, "SELECT", "TABLE", "T3", "ROLE", "A", False, "X", dt.datetime(2025, 2, 1)),
    ]
    g = spark.createDataFrame(rows, SCHEMAS["grant_history"])
    got = {(r["user_name"], r["name"]) for r in G.effective_grants(g, "2025-03-01 00:00:00").collect()}
    assert got == {("alice", "T1"), ("alice", "T2")}


def test_unexpected_role_respects_time(spark):
    t0 = dt.datetime(2025, 1, 1)
    grants = spark.createDataFrame(
        [
            (t0, "USAGE", "ROLE", "R", "USER", "u", False, "X", dt.datetime(2025, 6, 1)),
            (t0, "USAGE", "ROLE", "S", "ROLE", "R", False, "X", None),
        ],
        SCHEMAS["grant_history"],
    )
    q = [
        ("q1", "x", "SELECT", None, None, "u", "S", None, None, "SUCCESS", None, dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 1),
         1, 0, 1, 0, 0, 0, 0, D("0")),
        ("q2", "x", "SELECT", None, None, "u", "S", None, None, "SUCCESS", None, dt.datetime(2025, 7, 1), dt.datetime(2025, 7, 1),
         1, 0, 1, 0, 0, 0, 0, D("0")),
        ("q3", "x", "SELECT", None, None, "u", "PUBLIC", None, None, "SUCCESS", None, dt.datetime(2025, 7, 1), dt.datetime(2025, 7, 1),
         1, 0, 1, 0, 0, 0, 0, D("0")),
    ]
    queries = spark.createDataFrame(q, SCHEMAS["query_log"])
    assert [r["query_id"] for r in G.unexpected_role(queries, grants).collect()] == ["q2"]


def test_contract_check_counts_every_rule(spark):
    clients = spark.createDataFrame([(1, "A", "Retail", "SMB", None), (1, "B", "Retail", "smb ", None)], SCHEMAS["advertiser"])
    camps = spark.createDataFrame([], SCHEMAS["ad_campaign"])
    f = facts(spark, [(1, 99, 1, 1, dt.date(2025, 1, 1), 1, 1, 1, D("1"), D("1"), D("1"))])
    chans = spark.createDataFrame([(1, "Paid Search", "Digital")], SCHEMAS["media_channel"])
    got = {(r["table_name"], r["rule"]): r["violations"] for r in Q.campaign_contract_check(clients, camps, f, chans).collect()}
    assert got[("advertiser", "duplicate_key")] == 1 and got[("advertiser", "enum_tier")] == 1
    assert got[("daily_performance", "orphan_campaign")] == 1 and got[("media_channel", "enum_channel_type")] == 0


def test_resolve_values_ties_go_to_smaller_value(spark):
    values = spark.createDataFrame([("Abcd",), ("Abce",), ("Zzzzzz",)], "value string")
    phrases = spark.createDataFrame([("abc",), ("zzzzz",), ("qqqqqqqq",)], "phrase string")
    got = {r["phrase"]: (r["best"], r["distance"]) for r in T.resolve_values(phrases, values, "phrase", "value").collect()}
    assert got["abc"] == ("Abcd", 1) and got["zzzzz"] == ("Zzzzzz", 1)
    assert got["qqqqqqqq"] == ("Abcd", 8)


@pytest.mark.parametrize("pattern_user", ["user=ALICE_1"])
def test_correlate_logs_window(spark, pattern_user):
    log = spark.createDataFrame([(1, dt.datetime(2025, 1, 1, 10, 30), f"x {pattern_user} y"), (2, dt.datetime(2025, 1, 1, 10, 30), "none")],
                                "line_id long, logged_at timestamp_ntz, line string")
    q = [
        ("a", "x", "SELECT", None, None, "ALICE_1", "R", "W", None, "SUCCESS", None, dt.datetime(2025, 1, 1, 9, 45),
         dt.datetime(2025, 1, 1, 9, 46), 1, 0, 1, 0, 0, 0, 0, D("0")),
        ("b", "x", "SELECT", None, None, "ALICE_1", "R", "W", None, "SUCCESS", None, dt.datetime(2025, 1, 1, 9, 20),
         dt.datetime(2025, 1, 1, 9, 21), 1, 0, 1, 0, 0, 0, 0, D("0")),
    ]
    got = A.correlate_logs(log, spark.createDataFrame(q, SCHEMAS["query_log"]), r"user=([A-Z0-9_]+)").collect()
    assert sorted((r["line_id"], r["query_id"]) for r in got) == [(1, "a"), (2, None)]


def test_level_of_detail_with_null_fixed_key(spark):
    df = spark.createDataFrame([("a", 1, D("30")), ("a", 2, D("10")), (None, 3, D("5")), (None, 4, D("5"))],
                               "client string, campaign int, spend decimal(12,2)")
    got = {r["campaign"]: (r["fixed_spend"], r["share_pct"]) for r in C.level_of_detail(df, "spend", ["client", "campaign"], ["client"], "spend").collect()}
    assert got == {1: (D("40.00"), D("75.00")), 2: (D("40.00"), D("25.00")), 3: (D("10.00"), D("50.00")), 4: (D("10.00"), D("50.00"))}


@pytest.mark.parametrize("grain,cur,prev", [("month", 5, 7), ("quarter", 5 + 7 + 11, 13), ("year", 5 + 7 + 11 + 13, 17)])
def test_period_comparison_grains(spark, grain, cur, prev):
    chans = spark.createDataFrame([(1, "Paid Search", "Digital")], SCHEMAS["media_channel"])
    days = {dt.date(2025, 12, 3): 5, dt.date(2025, 11, 3): 7, dt.date(2025, 10, 3): 11, dt.date(2025, 8, 3): 13, dt.date(2024, 12, 3): 17}
    rows = [(i, 1, 1, 1, d, 1, 1, 1, D(v), D(v), D("1")) for i, (d, v) in enumerate(days.items())]
    row = C.period_comparison(facts(spark, rows), chans, "2025-12-20", grain).first()
    assert (row["cur_spend"], row["prev_spend"]) == (D(cur), D(prev))
