"""Cost and usage attribution over metering and query logs.

Report windows are computed on the driver from ``as_of`` and applied as
constant filters, so they reach the Parquet scan.  Every aggregate here is a
map-side-combined ``groupBy``; the few windows run over already-aggregated,
size-bounded rows (hours of one month, days of one user, services).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, DoubleType, IntegerType, LongType

from marquee.functions.numeric import exact, ratio, round_to
from marquee.functions.timeutil import (
    add_months,
    as_date,
    as_datetime,
    date_lit,
    days_in_month,
    epoch_micros,
    from_epoch_micros,
    month_start,
    previous_month_range,
    ts_lit,
)

CREDIT_SUM = DecimalType(28, 6)
WAREHOUSE_SERVICES = ["WAREHOUSE_METERING", "WAREHOUSE_METERING_READER"]


def _days_back(metering: DataFrame, as_of, days: int) -> DataFrame:
    d = as_date(as_of)
    return metering.where(
        (F.col("usage_date") >= date_lit(d - dt.timedelta(days=days))) & (F.col("usage_date") <= date_lit(d))
    )


def service_breakdown(metering: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Credits used and billed per service over ``days`` days, with each service's share of billed."""
    g = (
        _days_back(metering, as_of, days)
        .groupBy("service_type")
        .agg(F.sum("credits_used").alias("used"), F.sum("credits_billed").alias("billed"))
    )
    total = F.sum("billed").over(Window.partitionBy())  # over one row per service: bounded
    return g.select(
        "service_type",
        F.col("used").cast(CREDIT_SUM).alias("total_credits_used"),
        F.col("billed").cast(CREDIT_SUM).alias("total_credits_billed"),
        ratio(F.col("billed"), total, 1, times=100).alias("pct_of_total"),
    ).orderBy(F.col("total_credits_billed").desc(), "service_type")


def daily_trend(metering: DataFrame, as_of, days: int = 30, service: str | None = None) -> DataFrame:
    """Daily metering rows of the last ``days`` days (optionally one service), newest first."""
    rows = _days_back(metering, as_of, days)
    if service is not None:
        rows = rows.where(F.col("service_type") == service)
        return rows.select("usage_date", "credits_used", "credits_billed").orderBy(F.col("usage_date").desc())
    return rows.select("usage_date", "service_type", "credits_used", "credits_billed").orderBy(
        F.col("usage_date").desc(), F.col("credits_billed").desc(), "service_type"
    )


def month_over_month(metering: DataFrame, as_of) -> DataFrame:
    """Month-to-date billed credits per service against the whole previous month.

    One scan over both periods with conditional sums (equivalent to the full
    outer join of two aggregates, without the join); a missing side is 0.
    """
    d = as_date(as_of)
    prev_start, _ = previous_month_range(d)
    cur = F.col("usage_date") >= date_lit(month_start(d))
    rows = metering.where((F.col("usage_date") >= date_lit(prev_start)) & (F.col("usage_date") <= date_lit(d)))
    g = rows.groupBy("service_type").agg(
        F.coalesce(F.sum(F.when(cur, F.col("credits_billed"))), F.lit(0)).alias("this"),
        F.coalesce(F.sum(F.when(~cur, F.col("credits_billed"))), F.lit(0)).alias("last"),
    )
    delta = F.col("this") - F.col("last")
    return g.select(
        "service_type",
        F.col("this").cast(CREDIT_SUM).alias("credits_this_month"),
        F.col("last").cast(CREDIT_SUM).alias("credits_last_month"),
        delta.cast(DecimalType(29, 6)).alias("delta"),
        ratio(delta, F.col("last"), 1, times=100).alias("pct_change"),
    ).orderBy(F.col("credits_this_month").desc(), "service_type")


def monthly_service_trend(metering: DataFrame, service: str, as_of, months: int = 12) -> DataFrame:
    """Monthly credits of one service since ``as_of`` minus ``months`` months (first month partial)."""
    d = as_date(as_of)
    rows = metering.where(
        (F.col("service_type") == service)
        & (F.col("usage_date") >= date_lit(add_months(d, -months)))
        & (F.col("usage_date") <= date_lit(d))
    )
    g = rows.groupBy(F.trunc("usage_date", "month").alias("month")).agg(
        F.sum("credits_used").cast(CREDIT_SUM).alias("credits_used"),
        F.sum("credits_billed").cast(CREDIT_SUM).alias("credits_billed"),
    )
    return g.orderBy(F.col("month").desc())


def serverless_breakdown(metering: DataFrame, as_of) -> DataFrame:
    """Month-to-date credits of every service other than the warehouse metering types."""
    d = as_date(as_of)
    rows = metering.where(
        (F.col("usage_date") >= date_lit(month_start(d)))
        & (F.col("usage_date") <= date_lit(d))
        & ~F.col("service_type").isin(WAREHOUSE_SERVICES)
    )
    g = rows.groupBy("service_type").agg(
        F.sum("credits_used").cast(CREDIT_SUM).alias("credits_used"),
        F.sum("credits_billed").cast(CREDIT_SUM).alias("credits_billed"),
    )
    return g.orderBy(F.col("credits_billed").desc(), "service_type")


def cloud_services_adjustment(metering: DataFrame, as_of) -> DataFrame:
    """Warehouse days of the last month with a cloud-services adjustment, and the net billed amount."""
    d = as_date(as_of)
    rows = metering.where(
        (F.col("service_type") == "WAREHOUSE_METERING")
        & (F.col("usage_date") >= date_lit(add_months(d, -1)))
        & (F.col("usage_date") <= date_lit(d))
        & (F.col("credits_adjustment_cloud_services") < 0)
    )
    return rows.select(
        "usage_date",
        "credits_used_cloud_services",
        "credits_adjustment_cloud_services",
        (F.col("credits_used_cloud_services") + F.col("credits_adjustment_cloud_services"))
        .cast(DecimalType(19, 6))
        .alias("billed_cloud_services"),
    ).orderBy(F.col("billed_cloud_services").desc(), "usage_date")


def surface_spend(metering: DataFrame, prefix: str, as_of, days: int = 30) -> DataFrame:
    """Credits over ``days`` days for service types starting with ``prefix`` (literal, not a pattern)."""
    rows = _days_back(metering, as_of, days).where(F.col("service_type").startswith(prefix))
    return (
        rows.groupBy("service_type")
        .agg(F.sum("credits_used").cast(CREDIT_SUM).alias("total_credits"))
        .orderBy(F.col("total_credits").desc(), "service_type")
    )


def budget_forecast(metering: DataFrame, monthly_limit: float, as_of, threshold_pct: float = 110) -> DataFrame:
    """Projected month-end spend (spend so far / days elapsed * days in month) against a limit."""
    d = as_date(as_of)
    first = month_start(d)
    rows = metering.where((F.col("usage_date") >= date_lit(first)) & (F.col("usage_date") <= date_lit(d)))
    spent = F.coalesce(F.sum("credits_billed"), F.lit(0)).cast(CREDIT_SUM)
    g = rows.agg(spent.alias("spend_to_date"))
    projected = F.round(F.col("spend_to_date") * F.lit(days_in_month(d)) / F.lit(d.day), 2).cast(DecimalType(28, 2))
    limit = F.lit(str(monthly_limit)).cast(DecimalType(18, 2))
    return g.select(
        date_lit(first).alias("month"),
        "spend_to_date",
        F.lit(d.day).cast(IntegerType()).alias("days_elapsed"),
        F.lit(days_in_month(d)).cast(IntegerType()).alias("days_in_month"),
        projected.alias("projected"),
    ).select(
        "*",
        ratio(F.col("projected"), limit, 1, times=100).alias("projected_pct"),
        (F.col("projected") > limit * F.lit(threshold_pct) / F.lit(100)).cast(BooleanType()).alias("alert"),
    )


def dedup_warehouse_hours(wh: DataFrame) -> DataFrame:
    """Warehouse metering with repeated identical rows counted once."""
    return wh.dropDuplicates(["start_time", "warehouse_name"])


def warehouse_breakdown(wh: DataFrame, as_of, k: int = 25) -> DataFrame:
    """Month-to-date compute, cloud and total credits and active days per warehouse, largest first."""
    end = as_datetime(as_of)
    first = month_start(end.date())
    rows = dedup_warehouse_hours(
        wh.where((F.col("start_time") >= ts_lit(first)) & (F.col("start_time") < ts_lit(end)))
    )
    g = rows.groupBy("warehouse_name").agg(
        F.sum("credits_used_compute").cast(CREDIT_SUM).alias("compute_credits"),
        F.sum("credits_used_cloud_services").cast(CREDIT_SUM).alias("cloud_services_credits"),
        F.sum("credits_used").cast(CREDIT_SUM).alias("total_credits"),
        F.count_distinct(F.to_date("start_time")).cast(LongType()).alias("active_days"),
    )
    return g.orderBy(F.col("total_credits").desc(), "warehouse_name").limit(k)


def warehouse_daily_trend(wh: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Compute and total credits per day and warehouse over ``days`` days before ``as_of``."""
    end = as_datetime(as_of)
    rows = dedup_warehouse_hours(
        wh.where((F.col("start_time") >= ts_lit(end - dt.timedelta(days=days))) & (F.col("start_time") < ts_lit(end)))
    )
    g = rows.groupBy(F.to_date("start_time").alias("usage_date"), "warehouse_name").agg(
        F.sum("credits_used_compute").cast(CREDIT_SUM).alias("compute_credits"),
        F.sum("credits_used").cast(CREDIT_SUM).alias("total_credits"),
    )
    return g.orderBy(F.col("usage_date").desc(), F.col("total_credits").desc(), "warehouse_name")


def dedup_queries(queries: DataFrame) -> DataFrame:
    """One row per ``query_id`` (copies are identical)."""
    return queries.dropDuplicates(["query_id"])


def top_users(queries: DataFrame, as_of, k: int = 30) -> DataFrame:
    """Users and warehouses with the most cloud-service credits this month (successful queries)."""
    end = as_datetime(as_of)
    rows = dedup_queries(
        queries.where(
            (F.col("start_time") >= ts_lit(month_start(end.date())))
            & (F.col("start_time") < ts_lit(end))
            & (F.col("execution_status") == "SUCCESS")
            & F.col("warehouse_name").isNotNull()
        ).select("query_id", "user_name", "warehouse_name", "total_elapsed_time", "credits_used_cloud_services")
    )
    g = rows.groupBy("user_name", "warehouse_name").agg(
        F.count(F.lit(1)).cast(LongType()).alias("query_count"),
        F.sum("total_elapsed_time").alias("elapsed"),
        F.sum("credits_used_cloud_services").cast(CREDIT_SUM).alias("cloud_credits"),
        F.avg(F.col("total_elapsed_time") / F.lit(1000.0)).alias("avg_elapsed_sec"),
    )
    elapsed = exact("elapsed")
    return (
        g.select(
            "user_name",
            "warehouse_name",
            "query_count",
            round_to(elapsed / F.lit(1000), 0, 28).alias("total_elapsed_sec"),
            round_to(elapsed / F.lit(3_600_000), 2, 28).alias("total_hours"),
            "cloud_credits",
            F.col("avg_elapsed_sec").cast(DoubleType()),
        )
        .orderBy(F.col("cloud_credits").desc(), "user_name", "warehouse_name")
        .limit(k)
    )


def _ms_to_s(col: str):
    return F.round(exact(col) / F.lit(1000), 0).cast(LongType())


def long_running_queries(queries: DataFrame, as_of, k: int = 25, threshold_ms: int = 600_000, days: int = 7) -> DataFrame:
    """Successful queries of the last ``days`` days above ``threshold_ms``, longest first."""
    end = as_datetime(as_of)
    start = dt.datetime.combine(end.date() - dt.timedelta(days=days), dt.time())
    rows = dedup_queries(
        queries.where(
            (F.col("start_time") >= ts_lit(start))
            & (F.col("start_time") < ts_lit(end))
            & (F.col("total_elapsed_time") > threshold_ms)
            & (F.col("execution_status") == "SUCCESS")
        )
    )
    return (
        rows.select(
            "query_id",
            "user_name",
            "warehouse_name",
            "warehouse_size",
            "query_type",
            _ms_to_s("total_elapsed_time").alias("elapsed_seconds"),
            _ms_to_s("compilation_time").alias("compile_seconds"),
            _ms_to_s("execution_time").alias("execute_seconds"),
            "partitions_scanned",
            "partitions_total",
            F.substring("query_text", 1, 200).alias("query_preview"),
            "total_elapsed_time",
        )
        .orderBy(F.col("total_elapsed_time").desc(), "query_id")
        .limit(k)
        .drop("total_elapsed_time")
    )


FIVE_MINUTES_US = 300_000_000


def queued_load_intervals(queries: DataFrame) -> DataFrame:
    """Stand-in load table: queued milliseconds per warehouse and 5-minute interval, as load.

    queued = elapsed - compilation - execution (floored at 0); load is the
    interval's queued time divided by its length.
    """
    q = dedup_queries(queries.where(F.col("warehouse_name").isNotNull()))
    queued = F.greatest(
        F.col("total_elapsed_time") - F.col("compilation_time") - F.col("execution_time"), F.lit(0)
    )
    interval = from_epoch_micros(F.floor(epoch_micros(F.col("start_time")) / FIVE_MINUTES_US) * FIVE_MINUTES_US)
    return (
        q.select("warehouse_name", interval.alias("interval_start"), queued.alias("queued_ms"))
        .groupBy("warehouse_name", "interval_start")
        .agg((F.sum("queued_ms") / F.lit(300_000.0)).alias("queued_load"))
    )


def queue_load_by_hour(queries: DataFrame, as_of, k: int = 24, days: int = 7) -> DataFrame:
    """Mean and peak queued load per warehouse and hour over ``days`` days; per warehouse the worst k hours."""
    end = as_datetime(as_of)
    start = end - dt.timedelta(days=days)
    margin = dt.timedelta(minutes=5)
    scoped = queries.where((F.col("start_time") >= ts_lit(start - margin)) & (F.col("start_time") < ts_lit(end + margin)))
    load = queued_load_intervals(scoped).where(
        (F.col("interval_start") >= ts_lit(start)) & (F.col("interval_start") < ts_lit(end))
    )
    hourly = load.groupBy("warehouse_name", F.date_trunc("hour", "interval_start").alias("hour")).agg(
        F.avg("queued_load").alias("avg_queued_load"), F.max("queued_load").alias("peak_queued_load")
    )
    w = Window.partitionBy("warehouse_name").orderBy(F.col("avg_queued_load").desc(), "hour")
    return (
        hourly.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= k)
        .drop("rn")
        .select("warehouse_name", F.col("hour").cast("timestamp_ntz").alias("hour"), "avg_queued_load", "peak_queued_load")
        .orderBy("warehouse_name", F.col("avg_queued_load").desc(), "hour")
    )


# Resource monitors: name, quota in credits, and the warehouse-name prefix it covers
# (None covers every warehouse).  Triggers are (percent of quota, action).
DEFAULT_MONITORS = [("account", 3000, None), ("etl", 400, "ETL_")]
DEFAULT_TRIGGERS = [(75, "NOTIFY"), (100, "SUSPEND"), (115, "SUSPEND_IMMEDIATE")]


def monitor_hours(wh: DataFrame, monitors=DEFAULT_MONITORS, reset: str = "month") -> DataFrame:
    """Credits per (monitor, period, hour) of the warehouses each monitor covers.

    Each metering row is routed to its monitors with an exploded array (the
    monitor list is a fixed parameter), then summed per hour.
    """
    routes = []
    for name, quota, prefix in monitors:
        cover = F.lit(True) if prefix is None else F.col("warehouse_name").startswith(prefix)
        routes.append(F.when(cover, F.struct(F.lit(name).alias("monitor"), F.lit(quota).cast(DecimalType(18, 2)).alias("quota"))))
    routed = dedup_warehouse_hours(wh).select(
        F.explode(F.filter(F.array(*routes), lambda r: r.isNotNull())).alias("m"), "start_time", "credits_used"
    )
    period = F.trunc("start_time", reset) if reset in ("month", "week") else F.to_date("start_time")
    return routed.groupBy(
        F.col("m.monitor").alias("monitor"),
        F.col("m.quota").alias("quota"),
        period.alias("period_start"),
        F.date_trunc("hour", "start_time").cast("timestamp_ntz").alias("hour"),
    ).agg(F.sum("credits_used").alias("credits"))


def quota_triggers(wh: DataFrame, monitors=DEFAULT_MONITORS, triggers=DEFAULT_TRIGGERS, reset: str = "month") -> DataFrame:
    """First hour at which each monitor's cumulative credits reach each trigger, per reset period.

    The running total is a window over one monitor-period (at most one row per
    hour of the period), so partitions stay bounded however large the log is.
    """
    hours = monitor_hours(wh, monitors, reset)
    w = Window.partitionBy("monitor", "period_start").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    running = hours.withColumn("running", F.sum("credits").over(w))
    trig = F.explode(F.array(*[F.struct(F.lit(p).alias("pct"), F.lit(a).alias("action")) for p, a in triggers]))
    crossed = (
        running.select("*", trig.alias("t"))
        .where(F.col("running") >= F.col("quota") * F.col("t.pct") / F.lit(100))
        .groupBy("monitor", "period_start", F.col("t.pct").alias("trigger_pct"), F.col("t.action").alias("action"))
        .agg(F.min_by(F.struct("hour", "running"), "hour").alias("first"))
    )
    return crossed.select(
        "monitor",
        F.col("period_start").cast("date"),
        F.col("trigger_pct").cast(IntegerType()),
        "action",
        F.col("first.hour").alias("crossing_time"),
        F.col("first.running").cast(CREDIT_SUM).alias("running_credits"),
    ).orderBy("monitor", "period_start", "trigger_pct")


HOUR_US = 3_600_000_000


def query_hour_overlap(queries: DataFrame) -> DataFrame:
    """Each query's overlap (microseconds) with every warehouse hour its run touches.

    A query running [start, end) is exploded to the hours it spans with
    ``sequence`` (no range join); the overlap with hour h is
    ``min(end, h + 1h) - max(start, h)``.
    """
    q = dedup_queries(queries.where(F.col("warehouse_name").isNotNull() & (F.col("end_time") > F.col("start_time"))))
    s = epoch_micros(F.col("start_time"))
    e = epoch_micros(F.col("end_time"))
    first_h = F.floor(s / HOUR_US) * HOUR_US
    last_h = F.floor((e - F.lit(1)) / HOUR_US) * HOUR_US
    spans = q.select(
        "query_id", "user_name", "warehouse_name", s.alias("s"), e.alias("e"),
        F.explode(F.sequence(first_h, last_h, F.lit(HOUR_US))).alias("h"),
    )
    overlap = F.least(F.col("e"), F.col("h") + HOUR_US) - F.greatest(F.col("s"), F.col("h"))
    return spans.select(
        "query_id", "user_name", "warehouse_name", from_epoch_micros(F.col("h")).alias("hour"), overlap.alias("overlap_us")
    ).where(F.col("overlap_us") > 0)


IDLE_USER = "(idle)"


def hourly_credit_shares(wh: DataFrame, queries: DataFrame, grain: str = "user_name") -> DataFrame:
    """Each metered warehouse hour's credits split by execution-time overlap at ``grain``.

    Hours without an overlapping query go to the ``(idle)`` user (query id null).
    """
    meter = dedup_warehouse_hours(wh).select(
        "warehouse_name", F.col("start_time").alias("hour"), F.col("credits_used").cast(DoubleType()).alias("hour_credits")
    )
    use = query_hour_overlap(queries).groupBy("warehouse_name", "hour", grain).agg(F.sum("overlap_us").alias("ov"))
    totals = use.groupBy("warehouse_name", "hour").agg(F.sum("ov").alias("hour_ov"))
    shares = use.join(totals, ["warehouse_name", "hour"])
    joined = meter.join(shares, ["warehouse_name", "hour"], "left")
    fallback = F.lit(IDLE_USER) if grain == "user_name" else F.lit(None).cast("string")
    return joined.select(
        "warehouse_name",
        "hour",
        F.coalesce(F.col(grain), fallback).alias(grain),
        F.when(F.col("hour_ov").isNull(), F.col("hour_credits"))
        .otherwise(F.col("hour_credits") * F.col("ov").cast(DoubleType()) / F.col("hour_ov").cast(DoubleType()))
        .alias("credits"),
    )


def user_cost_attribution(wh: DataFrame, queries: DataFrame) -> DataFrame:
    """Warehouse credits per user and month, split by each hour's execution-time overlap."""
    shares = hourly_credit_shares(wh, queries, "user_name")
    return shares.groupBy("warehouse_name", F.trunc("hour", "month").alias("month"), "user_name").agg(
        F.sum("credits").alias("credits")
    )


def top_queries_by_cost(wh: DataFrame, queries: DataFrame, warehouse: str, as_of, k: int = 20, days: int = 7) -> DataFrame:
    """Credits per query over ``days`` days for one warehouse, top ``k``.

    Long queries have one attribution row per hour they ran, so the hourly
    rows are summed per query before ranking.
    """
    end = as_datetime(as_of)
    start = end - dt.timedelta(days=days)
    wh_scoped = wh.where(
        (F.col("warehouse_name") == warehouse) & (F.col("start_time") >= ts_lit(start)) & (F.col("start_time") < ts_lit(end))
    )
    q_scoped = queries.where(
        (F.col("warehouse_name") == warehouse) & (F.col("end_time") > ts_lit(start)) & (F.col("start_time") < ts_lit(end))
    )
    shares = hourly_credit_shares(wh_scoped, q_scoped, "query_id").where(F.col("query_id").isNotNull())
    per_query = shares.groupBy("query_id", "warehouse_name").agg(
        F.sum("credits").alias("credits"), F.count(F.lit(1)).cast(LongType()).alias("hours")
    )
    return per_query.orderBy(F.col("credits").desc(), "query_id").limit(k)


def spend_drivers(wh: DataFrame, queries: DataFrame, month) -> DataFrame:
    """Why each warehouse's credits changed from the month before: more queries, or costlier ones.

    Where both months have queries, ``volume_effect`` (the change in queries at the old cost of
    one) and ``cost_effect`` (all queries at the change in cost) add up to the change in credits.
    """
    first = month_start(as_date(month))
    before, end = add_months(first, -1), add_months(first, 1)

    def by_month(rows: DataFrame, what) -> DataFrame:
        rows = rows.where((F.col("start_time") >= ts_lit(before)) & (F.col("start_time") < ts_lit(end)) & F.col("warehouse_name").isNotNull())
        return rows, [what(F.col("start_time") < ts_lit(first)), what(F.col("start_time") >= ts_lit(first))]

    hours, sums = by_month(dedup_warehouse_hours(wh), lambda month: F.sum(F.when(month, F.col("credits_used"))))
    credits = hours.groupBy("warehouse_name").agg(sums[0].alias("credits_before"), sums[1].alias("credits_after"))
    runs, counts = by_month(queries.select("query_id", "warehouse_name", "start_time").dropDuplicates(["query_id"]), F.count_if)
    queries = runs.groupBy("warehouse_name").agg(counts[0].alias("queries_before"), counts[1].alias("queries_after"))
    both = credits.join(queries, "warehouse_name", "full")
    known = both.select(
        "warehouse_name", *[F.coalesce(c, F.lit(0)).cast(CREDIT_SUM).alias(c) for c in ("credits_before", "credits_after")],
        *[F.coalesce(c, F.lit(0)).cast(LongType()).alias(c) for c in ("queries_before", "queries_after")],
    )
    comparable = (F.col("queries_before") > 0) & (F.col("queries_after") > 0)
    cost_before, cost_after = (F.col(f"credits_{t}").cast(DoubleType()) / F.nullif(F.col(f"queries_{t}"), F.lit(0)) for t in ("before", "after"))
    return known.select(
        "*", F.when(comparable, (F.col("queries_after") - F.col("queries_before")) * cost_before).alias("volume_effect"),
        F.when(comparable, F.col("queries_after") * (cost_after - cost_before)).alias("cost_effect"),
    )
