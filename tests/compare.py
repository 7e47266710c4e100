"""Comparing a Spark result with rows from another engine, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "media_channel", "advertiser", "ad_campaign", "daily_performance", "campaign_doc", "account_map",
    "service_metering", "warehouse_metering", "query_log", "login_history", "access_history", "grant_history",
    "ai_usage", "ai_grant", "eval_question", "orders", "customer", "nation", "region", "lineitem",
]


LAST_PLACE = None


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, repr(x) if not isinstance(x, (int, float)) else "", x if isinstance(x, (int, float)) else 0) for x in r))


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= max(tol, 1e-9 * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _last_places(column: list) -> float:
    """One unit in the last decimal place that any value of a column of numbers uses; zero for whole numbers."""
    places = max((max(0, -decimal.Decimal(repr(v)).as_tuple().exponent) for v in column if isinstance(v, float) and math.isfinite(v)), default=0)
    return 1.000001 * 10.0**-places if 0 < places and any(v % 1 for v in column if isinstance(v, float)) else 0.0


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, tol: float | None = 0.0) -> str | None:
    """None when the Spark frame and the SQL result hold the same rows (within ``tol``), else a message.

    With ``LAST_PLACE``, numbers may differ by one unit in the last decimal place that their column uses.
    """
    got_cols = spark_df.columns
    rel = con.sql(sql)
    want_cols = list(rel.columns)
    if got_cols != want_cols:
        return f"columns differ: {got_cols} vs {want_cols}"
    got = rows_of([tuple(r) for r in spark_df.collect()])
    want = rows_of(rel.fetchall())
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    if not got:
        return None
    # Sort both by the same key after rounding floats so near-equal values line up.
    def k(r):
        return tuple((x is None, round(x, 4) if isinstance(x, float) else (x if isinstance(x, int) else 0), "" if isinstance(x, (int, float)) or x is None else repr(x)) for x in r)
    got, want = sorted(got, key=k), sorted(want, key=k)
    tols = [_last_places(column) if tol is LAST_PLACE else tol for column in zip(*want)]
    bad = [(g, w) for g, w in zip(got, want) if not all(map(_close, g, w, tols))]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[0][0]} vs {bad[0][1]}"
    return None
