"""Campaign star: the flat KPI view and the campaign reports.

The star is one daily fact (``daily_performance``) and three dimensions
(campaigns, advertisers, channels).  Facts may be delivered twice, so every
report first keeps one row per ``perf_id``.  Reports that return grouped rows
aggregate the facts at the join-key grain *before* joining the dimensions: the
dimension joins then touch one row per campaign instead of one per day, and
the only fact-sized shuffle left is the copy removal.  The channel table has a
fixed, promised size (a handful of rows), so it is the one dimension that is
broadcast explicitly; the others grow with the data and are left to adaptive
execution, which broadcasts them only when their measured size is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from marquee.functions.numeric import exact, ratio, round_to
from marquee.functions.timeutil import (
    as_date,
    date_lit,
    period_start,
    previous_period_start,
    quarter_start,
    year_start,
)

SPEND = DecimalType(22, 2)
REVENUE_SUM = DecimalType(24, 2)
CONNECTED_TV = "Connected TV"


def dedup_facts(facts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``perf_id``.  Copies are identical rows, so any copy is the copy."""
    if columns is not None:
        facts = facts.select(*dict.fromkeys(["perf_id", *columns]))
    return facts.dropDuplicates(["perf_id"])


def facts_between(
    facts: DataFrame, first: dt.date | None, last: dt.date | None, columns: list[str], unique: bool = False
) -> DataFrame:
    """Deduplicated facts with ``first <= perf_date <= last`` (either bound may be open).

    The date filter runs before the copy removal (copies share their date), so
    it is pushed into the Parquet scan.  ``unique=True`` is for facts already
    cleaned (one row per ``perf_id``, as ``campaign_star_load`` writes them):
    the copy-removal shuffle is then skipped.
    """
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("perf_date") >= date_lit(first))
    if last is not None:
        cond = cond & (F.col("perf_date") <= date_lit(last))
    cols = list(dict.fromkeys(["perf_date", *columns]))
    rows = facts.where(cond).select("perf_id", *cols)
    return rows if unique else dedup_facts(rows, None)


def channel_names(channels: DataFrame) -> DataFrame:
    """The channel dimension, broadcast: its size is fixed, not data-dependent."""
    return F.broadcast(channels.select("channel_id", "channel_name", "channel_type"))


def _sums(*measures: str) -> list:
    return [F.sum(m).alias(m) for m in measures]


def kpi_flatten(facts: DataFrame, campaigns: DataFrame, clients: DataFrame, channels: DataFrame) -> DataFrame:
    """Flat daily KPI rows: each fact joined to its campaign, advertiser and channel.

    Advertiser and channel join on the *fact's* keys (not the campaign's); facts
    missing any side are dropped (inner joins).
    """
    f = dedup_facts(facts)
    camp = campaigns.select("campaign_id", "campaign_name", "objective", "budget", "start_date", "end_date")
    cli = clients.select("client_id", "client_name", "vertical", "tier")
    out = f.join(camp, "campaign_id").join(cli, "client_id").join(channel_names(channels), "channel_id")
    return out.select(
        "perf_id",
        "campaign_id",
        "client_id",
        "channel_id",
        "perf_date",
        "impressions",
        "clicks",
        "conversions",
        "spend",
        "revenue",
        "daily_budget_allocation",
        "campaign_name",
        "objective",
        "budget",
        "start_date",
        "end_date",
        "client_name",
        "vertical",
        "tier",
        "channel_name",
        "channel_type",
        F.trunc("perf_date", "month").alias("perf_month"),
        F.trunc("perf_date", "quarter").alias("perf_quarter"),
        F.year("perf_date").cast(IntegerType()).alias("perf_year"),
    )


def campaign_status(campaigns: DataFrame, as_of) -> DataFrame:
    """Status recomputed as of a date: Active while ``end_date >= as_of`` (start ignored)."""
    status = F.when(F.col("end_date") >= date_lit(as_of), F.lit("Active")).otherwise(F.lit("Completed"))
    return campaigns.select(
        "campaign_id",
        "end_date",
        F.col("status").alias("stored_status"),
        status.alias("status_as_of"),
    ).withColumn("changed", F.col("stored_status") != F.col("status_as_of"))


def expand_flights(campaigns: DataFrame, first_day, last_day) -> DataFrame:
    """One row per campaign and flight day, clipped to ``[first_day, last_day]``.

    A range join written as ``explode(sequence(lo, hi))`` over the clipped range,
    so no nested-loop join against a calendar is needed; empty ranges are
    dropped before exploding.  The daily allocation is
    ``round_half_up(budget / greatest(end - start, 1), 2)``: a flight of n+1 days
    is allocated budget/n per day.
    """
    lo = F.greatest(F.col("start_date"), date_lit(first_day))
    hi = F.least(F.col("end_date"), date_lit(last_day))
    days = F.greatest(F.datediff("end_date", "start_date"), F.lit(1))
    alloc = F.round(F.col("budget") / days.cast(DecimalType(10, 0)), 2).cast(DecimalType(12, 2))
    return (
        campaigns.where(
            (F.col("end_date") >= F.col("start_date"))
            & (F.col("end_date") >= date_lit(first_day))
            & (F.col("start_date") <= date_lit(last_day))
        )
        .select("campaign_id", lo.alias("lo"), hi.alias("hi"), alloc.alias("allocation"))
        .where(F.col("lo") <= F.col("hi"))
        .select("campaign_id", F.explode(F.sequence("lo", "hi")).alias("flight_date"), "allocation")
    )


def _spend_report(grouped: DataFrame, key: list[str], *extra) -> DataFrame:
    return grouped.select(
        *key,
        F.col("spend").cast(SPEND).alias("total_spend"),
        F.col("revenue").cast(REVENUE_SUM).alias("total_revenue"),
        ratio(F.col("revenue"), F.col("spend"), 2).alias("roas"),
        *extra,
    )


def roas_by_channel(facts: DataFrame, channels: DataFrame, as_of, *, unique_facts: bool = False) -> DataFrame:
    """Year-to-date return on ad spend per channel, highest first (nulls last)."""
    d = as_date(as_of)
    f = facts_between(facts, year_start(d), d, ["channel_id", "spend", "revenue"], unique_facts)
    grouped = f.join(channel_names(channels), "channel_id").groupBy("channel_name").agg(*_sums("spend", "revenue"))
    return _spend_report(grouped, ["channel_name"]).orderBy(F.col("roas").desc_nulls_last(), "channel_name")


def ctr_by_channel(facts: DataFrame, channels: DataFrame, as_of, *, unique_facts: bool = False) -> DataFrame:
    """Year-to-date click-through rate per channel, excluding Connected TV."""
    d = as_date(as_of)
    f = facts_between(facts, year_start(d), d, ["channel_id", "impressions", "clicks"], unique_facts)
    ch = channel_names(channels).where(F.col("channel_name") != CONNECTED_TV)
    g = f.join(ch, "channel_id").groupBy("channel_name").agg(*_sums("impressions", "clicks"))
    return g.select(
        "channel_name",
        F.col("impressions").cast(LongType()).alias("total_impressions"),
        F.col("clicks").cast(LongType()).alias("total_clicks"),
        ratio(exact("clicks"), exact("impressions"), 3, times=100).alias("ctr"),
    ).orderBy(F.col("ctr").desc_nulls_last(), "channel_name")


def recent_channel_spend(
    facts: DataFrame, channels: DataFrame, as_of, days: int = 30, *, unique_facts: bool = False
) -> DataFrame:
    """Spend and revenue (whole units) and ROAS per channel over the last ``days`` days."""
    d = as_date(as_of)
    f = facts_between(facts, d - dt.timedelta(days=days), d, ["channel_id", "spend", "revenue"], unique_facts)
    g = f.join(channel_names(channels), "channel_id").groupBy("channel_name").agg(*_sums("spend", "revenue"))
    return g.select(
        "channel_name",
        round_to(F.col("spend"), 0, 22).alias("total_spend"),
        round_to(F.col("revenue"), 0, 24).alias("total_revenue"),
        ratio(F.col("revenue"), F.col("spend"), 2).alias("roas"),
    ).orderBy(F.col("total_spend").desc(), "channel_name")


def _campaign_grain(facts: DataFrame, first, last, measures: list[str], unique: bool = False) -> DataFrame:
    """Deduplicated facts summed per (campaign, client, channel) before any dimension join."""
    f = facts_between(facts, first, last, ["campaign_id", "client_id", "channel_id", *measures], unique)
    return f.groupBy("campaign_id", "client_id", "channel_id").agg(*_sums(*measures))


def _star_names(grain: DataFrame, campaigns: DataFrame, clients: DataFrame, channels: DataFrame, campaign_cols) -> DataFrame:
    camp = campaigns.select("campaign_id", *campaign_cols)
    cli = clients.select("client_id", "client_name")
    return grain.join(camp, "campaign_id").join(cli, "client_id").join(channel_names(channels), "channel_id")


def over_budget_campaigns(
    facts: DataFrame, campaigns: DataFrame, clients: DataFrame, channels: DataFrame, as_of, k: int = 20,
    *, unique_facts: bool = False,
) -> DataFrame:
    """Active campaigns whose lifetime spend exceeds their budget, by budget utilization."""
    d = as_date(as_of)
    active = campaigns.where(F.col("end_date") >= date_lit(d))
    grain = _campaign_grain(facts, None, d, ["spend"], unique_facts)
    star = _star_names(grain, active, clients, channels, ["campaign_name", "budget"])
    key = ["campaign_name", "client_name", "channel_name", "budget"]
    g = star.groupBy(*key).agg(F.sum("spend").alias("spend")).where(F.col("spend") > F.col("budget"))
    return (
        g.select(
            *key,
            F.col("spend").cast(SPEND).alias("total_spend"),
            ratio(F.col("spend"), F.col("budget"), 1, times=100).alias("budget_utilization_pct"),
        )
        .orderBy(F.col("budget_utilization_pct").desc(), "campaign_name", "client_name", "channel_name", "budget")
        .limit(k)
    )


def bottom_campaigns_cvr(
    facts: DataFrame,
    campaigns: DataFrame,
    clients: DataFrame,
    channels: DataFrame,
    as_of,
    k: int = 5,
    min_clicks: int = 1000,
    *,
    unique_facts: bool = False,
) -> DataFrame:
    """Lowest year-to-date conversion rates among non-TV campaigns with enough clicks."""
    d = as_date(as_of)
    grain = _campaign_grain(facts, year_start(d), d, ["clicks", "conversions"], unique_facts)
    star = _star_names(grain, campaigns, clients, channels, ["campaign_name"]).where(
        F.col("channel_name") != CONNECTED_TV
    )
    key = ["campaign_name", "client_name", "channel_name"]
    g = star.groupBy(*key).agg(*_sums("clicks", "conversions")).where(F.col("clicks") > min_clicks)
    return (
        g.select(
            *key,
            F.col("clicks").cast(LongType()).alias("total_clicks"),
            F.col("conversions").cast(LongType()).alias("total_conversions"),
            ratio(exact("conversions"), exact("clicks"), 2, times=100).alias("cvr"),
        )
        .orderBy(F.col("cvr").asc_nulls_last(), *key)
        .limit(k)
    )


def channel_quarterly_trend(facts: DataFrame, channels: DataFrame, channel: str, *, unique_facts: bool = False) -> DataFrame:
    """Spend (whole units), impressions and CPM per quarter for one channel, all time."""
    f = facts_between(facts, None, None, ["channel_id", "spend", "impressions"], unique_facts)
    ch = channel_names(channels).where(F.col("channel_name") == channel)
    g = (
        f.join(ch, "channel_id")
        .groupBy(F.trunc("perf_date", "quarter").alias("perf_quarter"))
        .agg(*_sums("spend", "impressions"))
    )
    return g.select(
        "perf_quarter",
        round_to(F.col("spend"), 0, 22).alias("total_spend"),
        F.col("impressions").cast(LongType()).alias("total_impressions"),
        ratio(F.col("spend"), exact("impressions"), 2, times=1000).alias("cpm"),
    ).orderBy("perf_quarter")


def roas_by_client(facts: DataFrame, clients: DataFrame, as_of, k: int = 10, *, unique_facts: bool = False) -> DataFrame:
    """Top advertisers by quarter-to-date ROAS, with vertical, spend and revenue."""
    d = as_date(as_of)
    f = facts_between(facts, quarter_start(d), d, ["client_id", "spend", "revenue"], unique_facts)
    per_client = f.groupBy("client_id").agg(*_sums("spend", "revenue"))
    g = (
        per_client.join(clients.select("client_id", "client_name", "vertical"), "client_id")
        .groupBy("client_name", "vertical")
        .agg(*_sums("spend", "revenue"))
    )
    return (
        _spend_report(g, ["client_name", "vertical"])
        .orderBy(F.col("roas").desc_nulls_last(), "client_name", "vertical")
        .limit(k)
    )


def spend_by_objective(facts: DataFrame, campaigns: DataFrame, as_of, *, unique_facts: bool = False) -> DataFrame:
    """Year-to-date spend, revenue, ROAS and distinct campaigns per objective."""
    d = as_date(as_of)
    f = facts_between(facts, year_start(d), d, ["campaign_id", "spend", "revenue"], unique_facts)
    per_campaign = f.groupBy("campaign_id").agg(*_sums("spend", "revenue"))
    g = (
        per_campaign.join(campaigns.select("campaign_id", "objective"), "campaign_id")
        .groupBy("objective")
        .agg(*_sums("spend", "revenue"), F.count_distinct("campaign_id").alias("campaign_count"))
    )
    return (
        _spend_report(g, ["objective"], F.col("campaign_count").cast(LongType()).alias("campaign_count"))
        .orderBy(F.col("total_spend").desc(), "objective")
    )


def period_comparison(
    facts: DataFrame, channels: DataFrame, as_of, grain: str = "month", *, unique_facts: bool = False
) -> DataFrame:
    """Period to date (month, quarter or year) against the whole previous period, per channel, in one scan.

    Both periods are read with one filter and split by conditional aggregation,
    so the fact table is scanned and deduplicated once.
    """
    d = as_date(as_of)
    cur_start = period_start(d, grain)
    prev_start = previous_period_start(d, grain)
    f = facts_between(facts, prev_start, d, ["channel_id", "spend", "revenue"], unique_facts)
    is_cur = F.col("perf_date") >= date_lit(cur_start)

    def part(measure: str, cond):
        return F.coalesce(F.sum(F.when(cond, F.col(measure))), F.lit(0))

    g = (
        f.join(channel_names(channels), "channel_id")
        .groupBy("channel_name")
        .agg(
            part("spend", is_cur).alias("cs"),
            part("spend", ~is_cur).alias("ps"),
            part("revenue", is_cur).alias("cr"),
            part("revenue", ~is_cur).alias("pr"),
        )
    )
    change = F.col("cs") - F.col("ps")
    return g.select(
        "channel_name",
        F.col("cs").cast(SPEND).alias("cur_spend"),
        F.col("ps").cast(SPEND).alias("prev_spend"),
        F.col("cr").cast(REVENUE_SUM).alias("cur_revenue"),
        F.col("pr").cast(REVENUE_SUM).alias("prev_revenue"),
        change.cast(DecimalType(23, 2)).alias("spend_change"),
        ratio(change, F.col("ps"), 1, times=100).alias("spend_pct_change"),
        ratio(F.col("cr"), F.col("cs"), 2).alias("cur_roas"),
        ratio(F.col("pr"), F.col("ps"), 2).alias("prev_roas"),
    ).orderBy("channel_name")


def level_of_detail(df: DataFrame, measure: str, dims: list[str], fixed_dims: list[str], name: str = "value") -> DataFrame:
    """A measure at the query's grain beside the same measure at a fixed, coarser grain, and its share.

    The fixed-grain total is a separate aggregate joined back (null-safe) on
    the fixed dimensions -- not a window over rows -- so a hot fixed key is a
    skewed join that adaptive execution splits, never one oversized task.
    """
    grain = df.groupBy(*dims).agg(F.sum(measure).alias(name))
    fixed = grain.groupBy(*fixed_dims).agg(F.sum(name).alias(f"fixed_{name}")).select(
        *[F.col(c).alias(f"_f_{c}") for c in fixed_dims], f"fixed_{name}"
    )
    joined = grain.join(fixed, _all_null_safe(grain, fixed_dims))
    return joined.drop(*[f"_f_{c}" for c in fixed_dims]).withColumn(
        "share_pct", ratio(F.col(name), F.col(f"fixed_{name}"), 2, times=100)
    )


def _all_null_safe(grain: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        part = grain[c].eqNullSafe(F.col(f"_f_{c}"))
        cond = part if cond is None else cond & part
    return cond


def lod_metric(facts: DataFrame, campaigns: DataFrame, clients: DataFrame, *, unique_facts: bool = False) -> DataFrame:
    """Each campaign's spend beside its advertiser's total (a fixed level of detail)."""
    f = facts_between(facts, None, None, ["campaign_id", "client_id", "spend"], unique_facts)
    known = (
        f.join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
        .join(clients.select("client_id"), "client_id", "left_semi")
    )
    lod = level_of_detail(known, "spend", ["client_id", "campaign_id"], ["client_id"], "spend")
    return lod.select(
        "client_id",
        "campaign_id",
        F.col("spend").cast(SPEND).alias("campaign_spend"),
        F.col("fixed_spend").cast(SPEND).alias("client_spend"),
        "share_pct",
    )


def aggregation_policy(kpi: DataFrame, dims: list[str], entity: str, k: int, measure: str = "spend") -> DataFrame:
    """Grouped totals, suppressing groups backed by fewer than ``k`` distinct entities."""
    return (
        kpi.groupBy(*dims)
        .agg(F.count_distinct(entity).cast(LongType()).alias("clients"), F.sum(measure).cast(SPEND).alias("total_spend"))
        .where(F.col("clients") >= k)
    )


def spend_by_vertical_channel(
    facts: DataFrame, campaigns: DataFrame, clients: DataFrame, channels: DataFrame, k: int = 5
) -> DataFrame:
    """Spend per vertical and channel with a minimum-advertiser aggregation policy.

    Facts are summed per (campaign, client, channel) first; the policy counts
    distinct advertisers per published group and drops groups below ``k``.
    """
    grain = _campaign_grain(facts, None, None, ["spend"])
    star = (
        grain.join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
        .join(clients.select("client_id", "vertical"), "client_id")
        .join(channel_names(channels), "channel_id")
    )
    return aggregation_policy(star, ["vertical", "channel_name"], "client_id", k)


def flight_forecast(facts: DataFrame, campaigns: DataFrame, as_of) -> DataFrame:
    """Spend of each running campaign projected to the end of its flight at the pace so far.

    Days without a row count as days without spend.  ``pacing`` is the projection's
    share of the budget, null without a budget.
    """
    day = date_lit(as_of)
    running = campaigns.where((F.col("start_date") <= day) & (F.col("end_date") >= day)).select(
        "campaign_id", "budget", "start_date",
        (F.datediff(day, "start_date") + 1).alias("days_run"),
        (F.datediff("end_date", "start_date") + 1).alias("flight_days"),
    )
    daily = dedup_facts(facts.where(F.col("perf_date") <= day), ["campaign_id", "perf_date", "spend"]).groupBy(
        "campaign_id", "perf_date"
    ).agg(F.sum("spend").alias("spend"))
    spent = daily.join(running.select("campaign_id", "start_date"), "campaign_id").where(
        F.col("perf_date") >= F.col("start_date")
    ).groupBy("campaign_id").agg(F.sum("spend").cast(SPEND).alias("spent"))
    known = running.join(spent, "campaign_id", "left").withColumn("spent", F.coalesce("spent", F.lit(0).cast(SPEND)))
    projected = F.col("spent") * F.col("flight_days") / F.col("days_run")
    return known.select(
        "campaign_id", "budget", "days_run", "flight_days",
        F.col("spent").cast("decimal(28,2)").alias("spent"),
        F.round(projected, 2).cast("decimal(28,2)").alias("projected"),
        F.try_divide(projected.cast("double"), F.col("budget").cast("double")).alias("pacing"),
    )
