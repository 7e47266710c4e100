"""Every job with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import glob
import importlib
import os

import pytest

from compare import LAST_PLACE, diff, duckdb_over

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "marquee", "plans", "sql")
PLAN_MODULES = [
    "campaign_reports", "usage_reports", "audit_jobs", "governance_jobs", "search_jobs", "pipeline_jobs", "catalog_jobs", "ai_jobs", "scalar_families",
]
NAMES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


def job(name: str):
    for module in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"marquee.plans.{module}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_over(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, con, name):
    sql = open(os.path.join(SQL_DIR, f"{name}.sql")).read()
    result = job(name)(spark, sf001)
    # Ratios are rounded half-up from exact decimals; DuckDB divides decimals as
    # doubles, so a value on a rounding boundary may differ in its last place.
    assert diff(result, con, sql, tol=LAST_PLACE) is None
    assert len(con.sql(sql).fetchall()) == result.count()
