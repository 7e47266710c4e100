"""Physical plans: filters reach the scan, only needed columns are read, no cartesian products or Python."""

from __future__ import annotations

import inspect

import pytest

from marquee.operators.search import index_postings
from marquee.operators.search_segments import StoredIndex
from marquee.plans import audit_jobs, campaign_reports, catalog_jobs, governance_jobs, search_jobs, usage_reports

PURE_MODULES = [campaign_reports, usage_reports, audit_jobs, catalog_jobs, search_jobs, governance_jobs]
JOBS = [
    (m.__name__.rsplit(".", 1)[1], name, fn)
    for m in PURE_MODULES
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if fn.__module__ == m.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
]
# Jobs whose plans depend on iterative closures run them while planning; they are covered elsewhere.
SKIP = {"effective_grants", "revocation_impact", "unexpected_role", "column_lineage", "build_search_index", "publish_share"}


def plan_of(df) -> str:
    if isinstance(df, StoredIndex):  # a saved index is read as its postings
        df = index_postings(df.tables())
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name,fn", [j for j in JOBS if j[1] not in SKIP], ids=[f"{j[0]}.{j[1]}" for j in JOBS if j[1] not in SKIP])
def test_no_cartesian_product_or_row_python(spark, sf0001, module, name, fn):
    plan = plan_of(fn(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_flagship_pushes_date_filter_and_prunes_columns(spark, sf0001):
    plan = plan_of(campaign_reports.roas_by_channel(spark, sf0001))
    scan = next(line for line in plan.splitlines() if "daily_performance" in line and "FileScan" in line)
    assert "PushedFilters: [IsNotNull(perf_date), GreaterThanOrEqual(perf_date,2025-01-01)" in scan
    read = scan.split("ReadSchema: ")[1]
    assert "impressions" not in read and "spend" in read and "perf_id" in read
    assert "BroadcastHashJoin" in plan


def test_metric_query_aggregates_before_joining_dimensions(spark, sf0001):
    plan = plan_of(campaign_reports.metric_query(spark, sf0001))
    first_join = plan.find("Join")
    last_partial = plan.rfind("HashAggregate")
    assert first_join != -1 and last_partial > first_join


def test_time_filters_reach_the_log_scan(spark, sf0001):
    plan = plan_of(usage_reports.top_users(spark, sf0001))
    scan = next(line for line in plan.splitlines() if "query_log" in line and "FileScan" in line)
    assert "GreaterThanOrEqual(start_time" in scan and "EqualTo(execution_status,SUCCESS)" in scan


def test_clean_facts_skip_the_copy_removal_shuffle(spark, sf0001):
    from marquee.operators import campaigns as C
    from marquee.sources.tables import TableSet

    t = TableSet(spark, sf0001)
    clean = t["daily_performance"].dropDuplicates(["perf_id"]).cache()
    default = C.roas_by_channel(clean, t["media_channel"], "2025-12-20")
    fast = C.roas_by_channel(clean, t["media_channel"], "2025-12-20", unique_facts=True)
    assert sorted(map(tuple, default.collect())) == sorted(map(tuple, fast.collect()))
    plan = plan_of(C.roas_by_channel(t["daily_performance"], t["media_channel"], "2025-12-20", unique_facts=True))
    assert "hashpartitioning(perf_id" not in plan
