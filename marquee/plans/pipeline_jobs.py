"""Scheduled pipeline jobs: pulls, exports, validated loads, rollups and findings.

Jobs that keep state (cursors, exports, findings, loaded tables) take a
``state`` folder; when none is given they use a new folder under the shared
checkpoint root, so a run never touches another run's output.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.functions.timeutil import as_datetime, ts_lit
from marquee.operators import findings as FN
from marquee.operators import maintenance as M
from marquee.session import scratch_path
from marquee.sources import files
from marquee.sources import incremental as I
from marquee.sources.tables import SCHEMAS, TableSet, read_table

AS_OF = "2025-12-31 12:00:00"
LOGIN_COLUMNS = [
    "event_id", "event_timestamp", "user_name", "client_ip", "reported_client_type", "is_success", "error_code",
    "error_message", "first_authentication_factor", "second_authentication_factor", "client_version",
]
QUERY_PULL_COLUMNS = [
    "query_id", "query_text", "database_name", "schema_name", "query_type", "user_name", "role_name", "warehouse_name",
    "execution_status", "error_message", "start_time", "end_time", "total_elapsed_time", "bytes_scanned",
    "rows_produced", "partitions_scanned", "partitions_total",
]
ACCESS_COLUMNS = [
    "query_id", "query_start_time", "user_name", "direct_objects_accessed", "base_objects_accessed", "objects_modified",
]
EXPORT_LOGIN_COLUMNS = [
    "event_id", "event_timestamp", "user_name", "client_ip", "reported_client_type", "is_success", "error_code",
    "error_message", "first_authentication_factor", "second_authentication_factor",
]


def login_pull(spark: SparkSession, folder: str, checkpoint: int = 0, state: str | None = None) -> DataFrame:
    logins = TableSet(spark, folder)["login_history"]
    batch, _ = I.login_pull(spark, logins, state or scratch_path(spark, "login-pull"), checkpoint, LOGIN_COLUMNS)
    return batch.orderBy("event_id")


def query_pull(spark: SparkSession, folder: str, cursor=("2025-12-01 00:00:00", ""), limit: int = 10_000,
               state: str | None = None) -> DataFrame:
    log = TableSet(spark, folder)["query_log"]
    batch, _ = I.time_cursor_pull(
        spark, log, state or scratch_path(spark, "query-pull"), "start_time", "query_id", cursor, limit, QUERY_PULL_COLUMNS
    )
    return batch.orderBy("start_time", "query_id")


def access_pull(spark: SparkSession, folder: str, cursor=("2025-12-01 00:00:00", ""), limit: int = 5_000,
                state: str | None = None) -> DataFrame:
    log = TableSet(spark, folder)["access_history"]
    batch, _ = I.time_cursor_pull(
        spark, log, state or scratch_path(spark, "access-pull"), "query_start_time", "query_id", cursor, limit,
        ACCESS_COLUMNS,
    )
    return batch.orderBy("query_start_time", "query_id")


# Each log's export window runs on its own time column.
EXPORT_TIME_COLUMN = {"login_history": "event_timestamp", "query_log": "end_time", "access_history": "query_start_time"}


def lookback_window(log: DataFrame, ts_col: str, as_of, lookback: dt.timedelta, margin: dt.timedelta) -> DataFrame:
    """Rows with ``as_of - lookback <= ts < as_of - margin`` (overlapping runs catch late rows)."""
    end = as_datetime(as_of)
    return log.where(
        (F.col(ts_col) >= F.lit((end - lookback).isoformat(sep=" ")).cast("timestamp_ntz"))
        & (F.col(ts_col) < F.lit((end - margin).isoformat(sep=" ")).cast("timestamp_ntz"))
    )


def export_log(spark: SparkSession, folder: str, log_name: str, root: str, as_of=AS_OF,
               lookback=dt.timedelta(hours=3), margin=dt.timedelta(minutes=5), columns=None) -> DataFrame:
    """Export one log's lookback window as gzip JSON lines to ``root/<log>/<run>``; returns the exported rows."""
    log = TableSet(spark, folder)[log_name]
    rows = lookback_window(log, EXPORT_TIME_COLUMN[log_name], as_of, lookback, margin)
    if columns:
        rows = rows.select(*columns)
    run_id = as_datetime(as_of).strftime("run-%Y%m%dT%H%M%S")
    files.export_json(rows, root, log_name, run_id)
    return rows


def audit_log_export(spark: SparkSession, folder: str, as_of=AS_OF, root: str | None = None) -> DataFrame:
    return export_log(spark, folder, "login_history", root or scratch_path(spark, "exports"), as_of,
                      columns=EXPORT_LOGIN_COLUMNS)


# Key and event time of each audit log.
LOG_EVENTS = {
    "login_history": ("event_id", "event_timestamp"),
    "query_log": ("query_id", "start_time"),
    "access_history": ("query_id", "query_start_time"),
}


def backfill_exports(log: DataFrame, ts: str, root: str, name: str, first_run, last_run,
                     lookback=dt.timedelta(hours=3), margin=dt.timedelta(minutes=5)) -> str:
    """Export one log for every full hour from ``first_run`` to ``last_run``, each run to its own new folder.

    A run at hour r exports ``r - lookback <= ts < r - margin``.  One scan serves all runs:
    a row is written to each run whose window it falls in.
    """
    first, last = as_datetime(first_run), as_datetime(last_run)
    rows = log.where((F.col(ts) >= ts_lit(first - lookback)) & (F.col(ts) < ts_lit(last - margin)))
    hour = F.expr("INTERVAL 1 HOUR")
    start = F.greatest(F.date_trunc("hour", F.col(ts) + F.lit(margin)).cast("timestamp_ntz") + hour, ts_lit(first))
    end = F.least(F.date_trunc("hour", F.col(ts) + F.lit(lookback)).cast("timestamp_ntz"), ts_lit(last))
    runs = rows.withColumn("_first", start).withColumn("_last", end).where("_first <= _last")
    runs = runs.withColumn("run", F.explode(F.sequence("_first", "_last", hour))).drop("_first", "_last")
    return files.export_json_runs(runs.withColumn("run", F.date_format("run", "yyyyMMdd'T'HHmmss")), root, name, "run")


def audit_export_readback(spark: SparkSession, folder: str, first_run="2025-12-30 12:00:00", last_run=AS_OF,
                          root: str | None = None) -> DataFrame:
    """Export the audit logs in overlapping hourly windows, then read the files and keep each event once."""
    t, target = TableSet(spark, folder), root or scratch_path(spark, "exports")
    events = []
    for name, (key, ts) in LOG_EVENTS.items():
        path = backfill_exports(t[name], ts, target, name, first_run, last_run)
        found = files.scan_files(spark, path, "json", StructType([*SCHEMAS[name].fields, StructField("run", StringType())]))
        events.append(found.groupBy(F.lit(name).alias("log"), F.col(key).cast("string").alias("event_key")).agg(
            F.min(ts).alias("event_time"), F.min("user_name").alias("user_name"), F.count_distinct("run").cast("int").alias("runs")
        ))
    return reduce(DataFrame.unionByName, events)


def dedup_exports(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event across overlapping login exports (copies are identical)."""
    return TableSet(spark, folder)["login_history"].dropDuplicates(["event_id"])


def campaign_star_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the star with declared schemas, quarantine bad facts and write clean tables.

    Output goes to a new version folder; its ``_COMMITTED`` marker is written
    last, so a reader taking the newest committed version never sees a
    partial load, and rerunning on the same input writes the same tables.
    """
    target = out or scratch_path(spark, "campaign-star")
    t = {n: read_table(spark, folder, n, declared=True) for n in ("media_channel", "advertiser", "ad_campaign", "daily_performance")}
    good, bad = M.validate_facts(t["daily_performance"], t["ad_campaign"], t["advertiser"], t["media_channel"])
    version = f"{target}/v-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"
    good.write.mode("errorifexists").parquet(f"{version}/daily_performance")
    bad.write.mode("errorifexists").parquet(f"{version}/quarantine")
    for name in ("media_channel", "advertiser", "ad_campaign"):
        t[name].write.mode("errorifexists").parquet(f"{version}/{name}")
    spark.createDataFrame([(version,)], "value string").coalesce(1).write.mode("errorifexists").text(f"{version}/_COMMITTED")
    return spark.read.schema(SCHEMAS["daily_performance"]).parquet(f"{version}/daily_performance")


def latest_committed(spark: SparkSession, root: str) -> str | None:
    """The newest load version under ``root`` whose commit marker exists."""
    versions = [n for n in files.list_children(spark, root) if n.startswith("v-")]
    for name in reversed(versions):
        if files.complete(spark, f"{root}/{name}/_COMMITTED"):
            return f"{root}/{name}"
    return None


def query_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return M.daily_rollup(TableSet(spark, folder)["query_log"])


def _detections(spark: SparkSession, folder: str, as_of) -> DataFrame:
    t = TableSet(spark, folder)
    return FN.run_detections(t["login_history"], t["query_log"], t["access_history"], t["grant_history"], as_of)


def security_findings(spark: SparkSession, folder: str, as_of=AS_OF, table: str | None = None) -> DataFrame:
    """Run every detection and append new findings to the findings table; returns the table."""
    target = table or scratch_path(spark, "findings")
    run_id = as_datetime(as_of).strftime("%Y%m%dT%H%M%S")
    return FN.append_findings(_detections(spark, folder, as_of), target, run_id)


def findings_outbox(spark: SparkSession, folder: str, as_of=AS_OF, ledger: str | None = None) -> DataFrame:
    findings = _detections(spark, folder, as_of)
    deliveries = FN.read_ledger(spark, ledger) if ledger else spark.createDataFrame([], FN.LEDGER_SCHEMA)
    return FN.findings_outbox(findings, deliveries, as_of)
