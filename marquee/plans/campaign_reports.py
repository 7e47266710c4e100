"""Campaign report jobs: each reads the campaign tables of a folder and runs one report.

Defaults are the reporting parameters a team schedules; callers pass their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import campaigns as C
from marquee.operators import documents as D
from marquee.operators import metrics as M
from marquee.operators import quality as Q
from marquee.operators import relational as R
from marquee.sources.tables import TableSet

AS_OF = "2025-12-20"


def _star(spark: SparkSession, folder: str):
    t = TableSet(spark, folder)
    return t["daily_performance"], t["ad_campaign"], t["advertiser"], t["media_channel"]


def roas_by_channel(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = TableSet(spark, folder)
    return C.roas_by_channel(t["daily_performance"], t["media_channel"], as_of)


def ctr_by_channel(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = TableSet(spark, folder)
    return C.ctr_by_channel(t["daily_performance"], t["media_channel"], as_of)


def recent_channel_spend(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    t = TableSet(spark, folder)
    return C.recent_channel_spend(t["daily_performance"], t["media_channel"], as_of, days)


def over_budget_campaigns(spark: SparkSession, folder: str, as_of=AS_OF, k: int = 20) -> DataFrame:
    return C.over_budget_campaigns(*_star(spark, folder), as_of, k)


def bottom_campaigns_cvr(spark: SparkSession, folder: str, as_of=AS_OF, k: int = 5, min_clicks: int = 1000) -> DataFrame:
    return C.bottom_campaigns_cvr(*_star(spark, folder), as_of, k, min_clicks)


def channel_quarterly_trend(spark: SparkSession, folder: str, channel: str = "Social Media") -> DataFrame:
    t = TableSet(spark, folder)
    return C.channel_quarterly_trend(t["daily_performance"], t["media_channel"], channel)


def roas_by_client(spark: SparkSession, folder: str, as_of=AS_OF, k: int = 10) -> DataFrame:
    t = TableSet(spark, folder)
    return C.roas_by_client(t["daily_performance"], t["advertiser"], as_of, k)


def spend_by_objective(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = TableSet(spark, folder)
    return C.spend_by_objective(t["daily_performance"], t["ad_campaign"], as_of)


def period_comparison(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = TableSet(spark, folder)
    return C.period_comparison(t["daily_performance"], t["media_channel"], as_of)


def lod_metric(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return C.lod_metric(t["daily_performance"], t["ad_campaign"], t["advertiser"])


def kpi_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return C.kpi_flatten(*_star(spark, folder))


def campaign_status(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return C.campaign_status(TableSet(spark, folder)["ad_campaign"], as_of)


def expand_flights(spark: SparkSession, folder: str, first_day="2025-11-01", last_day="2025-11-30") -> DataFrame:
    return C.expand_flights(TableSet(spark, folder)["ad_campaign"], first_day, last_day)


def metric_query(
    spark: SparkSession,
    folder: str,
    dimensions=("vertical", "perf_quarter"),
    metrics=tuple(M.BASE_METRICS + M.EFFICIENCY_METRICS),
) -> DataFrame:
    return M.campaign_metrics(*_star(spark, folder), list(dimensions), list(metrics))


def efficiency_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.efficiency_metrics(*_star(spark, folder))


def aggregation_policy(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return C.spend_by_vertical_channel(*_star(spark, folder), k)


def enrich_documents(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    out = D.enrich_documents(t["campaign_doc"], t["advertiser"], t["ad_campaign"], t["media_channel"])
    return out.drop("authorized_ids")


def doc_text_clean(spark: SparkSession, folder: str) -> DataFrame:
    return D.clean_document_text(TableSet(spark, folder)["campaign_doc"], "doc_id", "content")


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return Q.table_counts(
        {
            "channels": t["media_channel"],
            "clients": t["advertiser"],
            "campaigns": t["ad_campaign"],
            "facts": t["daily_performance"],
            "documents": t["campaign_doc"],
        }
    )


def contract_check(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return Q.campaign_contract_check(t["advertiser"], t["ad_campaign"], t["daily_performance"], t["media_channel"])


def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and order count per sales region from the orders model.

    Orders reach their region through customer -> nation -> region; nation and
    region are fixed-size reference tables and are broadcast.
    """
    t = TableSet(spark, folder)
    geo = F.broadcast(
        t["nation"].join(t["region"], t["nation"]["n_regionkey"] == t["region"]["r_regionkey"]).select(
            "n_nationkey", F.col("r_name").alias("region")
        )
    )
    orders = (
        t["orders"]
        .select(
            F.col("o_orderkey").alias("order_id"),
            F.col("o_custkey").alias("c_custkey"),
            F.to_date("o_orderdate").alias("order_date"),
            F.col("o_totalprice").cast("decimal(12,2)").alias("amount"),
        )
        .join(t["customer"].select("c_custkey", F.col("c_nationkey").alias("n_nationkey")), "c_custkey")
        .join(geo, "n_nationkey")
    )
    return M.revenue_by_region(orders)


def flight_forecast(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = TableSet(spark, folder)
    return C.flight_forecast(t["daily_performance"], t["ad_campaign"], as_of)


def expiry_status(spark: SparkSession, folder: str, as_of="2025-12-31", warn_days: int = 7) -> DataFrame:
    """Days left of every campaign, with a warning for those about to end."""
    campaigns = TableSet(spark, folder)["ad_campaign"].select("campaign_id", "end_date")
    return R.expiry_status(campaigns, "end_date", as_of, warn_days)
