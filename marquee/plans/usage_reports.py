"""Cost and usage report jobs over the metering tables and the query log of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import usage as U
from marquee.sources.tables import TableSet

AS_OF_DAY = "2025-12-20"
AS_OF_HOUR = "2025-12-20 00:00:00"
AS_OF_TIME = "2025-12-31 12:00:00"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return TableSet(spark, folder)[name]


def service_breakdown(spark: SparkSession, folder: str, as_of=AS_OF_DAY) -> DataFrame:
    return U.service_breakdown(_t(spark, folder, "service_metering"), as_of)


def daily_trend(spark: SparkSession, folder: str, as_of=AS_OF_DAY, days: int = 30) -> DataFrame:
    return U.daily_trend(_t(spark, folder, "service_metering"), as_of, days)


def ai_daily_trend(spark: SparkSession, folder: str, as_of=AS_OF_DAY, days: int = 90, service="AI_SERVICES") -> DataFrame:
    return U.daily_trend(_t(spark, folder, "service_metering"), as_of, days, service)


def month_over_month(spark: SparkSession, folder: str, as_of=AS_OF_DAY) -> DataFrame:
    return U.month_over_month(_t(spark, folder, "service_metering"), as_of)


def monthly_service_trend(spark: SparkSession, folder: str, as_of=AS_OF_DAY, service="AI_SERVICES") -> DataFrame:
    return U.monthly_service_trend(_t(spark, folder, "service_metering"), service, as_of)


def serverless_breakdown(spark: SparkSession, folder: str, as_of=AS_OF_DAY) -> DataFrame:
    return U.serverless_breakdown(_t(spark, folder, "service_metering"), as_of)


def cloud_services_adjustment(spark: SparkSession, folder: str, as_of=AS_OF_DAY) -> DataFrame:
    return U.cloud_services_adjustment(_t(spark, folder, "service_metering"), as_of)


def surface_spend(spark: SparkSession, folder: str, as_of=AS_OF_DAY, prefix="CODE_ASSIST") -> DataFrame:
    return U.surface_spend(_t(spark, folder, "service_metering"), prefix, as_of)


def budget_forecast(spark: SparkSession, folder: str, as_of=AS_OF_DAY, monthly_limit=12000, threshold=110) -> DataFrame:
    return U.budget_forecast(_t(spark, folder, "service_metering"), monthly_limit, as_of, threshold)


def warehouse_breakdown(spark: SparkSession, folder: str, as_of=AS_OF_HOUR, k: int = 25) -> DataFrame:
    return U.warehouse_breakdown(_t(spark, folder, "warehouse_metering"), as_of, k)


def warehouse_daily_trend(spark: SparkSession, folder: str, as_of=AS_OF_HOUR) -> DataFrame:
    return U.warehouse_daily_trend(_t(spark, folder, "warehouse_metering"), as_of)


def top_users(spark: SparkSession, folder: str, as_of=AS_OF_TIME, k: int = 30) -> DataFrame:
    return U.top_users(_t(spark, folder, "query_log"), as_of, k)


def long_running_queries(spark: SparkSession, folder: str, as_of=AS_OF_TIME, k: int = 25) -> DataFrame:
    return U.long_running_queries(_t(spark, folder, "query_log"), as_of, k)


def queue_load_by_hour(spark: SparkSession, folder: str, as_of=AS_OF_TIME, k: int = 24) -> DataFrame:
    return U.queue_load_by_hour(_t(spark, folder, "query_log"), as_of, k)


def quota_triggers(spark: SparkSession, folder: str) -> DataFrame:
    return U.quota_triggers(_t(spark, folder, "warehouse_metering"))


def user_cost_attribution(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return U.user_cost_attribution(t["warehouse_metering"], t["query_log"])


def top_queries_by_cost(spark: SparkSession, folder: str, warehouse="BI_WH_0001", as_of=AS_OF_TIME, k: int = 20) -> DataFrame:
    t = TableSet(spark, folder)
    return U.top_queries_by_cost(t["warehouse_metering"], t["query_log"], warehouse, as_of, k)


def spend_drivers(spark: SparkSession, folder: str, month="2025-12-01") -> DataFrame:
    return U.spend_drivers(_t(spark, folder, "warehouse_metering"), _t(spark, folder, "query_log"), month)
