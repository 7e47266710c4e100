"""Conformance jobs for the scalar function families the reports rely on.

Each job applies one family (dates, math, strings, conditionals, JSON and
arrays) to every row of a table, with the Spark built-ins that replace the
warehouse functions -- so their behaviour at edges (month ends, negative
rounding, nulls, malformed JSON) is pinned by reference SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from marquee.functions.timeutil import epoch_seconds
from marquee.sources.tables import TableSet


def scalar_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date arithmetic, truncation and epoch conversion over each query's start and end."""
    q = TableSet(spark, folder)["query_log"].dropDuplicates(["query_id"])
    return q.select(
        "query_id",
        F.to_date("start_time").alias("start_day"),
        F.date_trunc("hour", "start_time").cast("timestamp_ntz").alias("start_hour"),
        F.trunc("start_time", "month").alias("start_month"),
        F.trunc("start_time", "quarter").alias("start_quarter"),
        F.year("start_time").cast(IntegerType()).alias("start_year"),
        F.timestamp_add("MINUTE", F.lit(15), "start_time").alias("plus_15_minutes"),
        F.add_months(F.to_date("start_time"), 1).alias("plus_1_month"),
        F.datediff(F.to_date("end_time"), F.to_date("start_time")).alias("run_days"),
        epoch_seconds(F.col("start_time")).cast(LongType()).alias("epoch_seconds"),
    )


def scalar_math(spark: SparkSession, folder: str) -> DataFrame:
    """Rounding (also to -3 places), ceiling, floor, modulo, greatest and decimal casts on facts."""
    f = TableSet(spark, folder)["daily_performance"].dropDuplicates(["perf_id"])
    return f.select(
        "perf_id",
        F.round("spend", -3).cast(DecimalType(14, 0)).alias("spend_thousands"),
        F.ceil("revenue").cast(LongType()).alias("revenue_ceil"),
        F.floor("revenue").cast(LongType()).alias("revenue_floor"),
        (F.col("impressions") % 7).alias("impressions_mod_7"),
        F.greatest("spend", "revenue").cast(DecimalType(14, 2)).alias("larger_amount"),
        F.round((F.col("revenue") - F.col("spend")) / 3, 2).cast(DecimalType(16, 2)).alias("margin_third"),
    )


def scalar_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenation, padding, prefixes, trimming, regex replace and capture, base64 on advertisers."""
    a = TableSet(spark, folder)["advertiser"]
    return a.select(
        "client_id",
        F.concat_ws(" / ", F.trim("client_name"), "vertical").alias("label"),
        F.lpad(F.col("client_id").cast("string"), 8, "0").alias("padded_id"),
        F.left(F.trim("client_name"), F.lit(5)).alias("name_prefix"),
        F.rtrim("tier").alias("tier_rtrimmed"),
        F.regexp_replace("comment", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+", "<email>").alias("comment_redacted"),
        F.regexp_extract("comment", r"@([A-Za-z0-9.-]+)", 1).alias("first_mail_domain"),
        F.base64(F.encode(F.trim("client_name"), "UTF-8")).alias("name_base64"),
    )


def scalar_conditionals(spark: SparkSession, folder: str) -> DataFrame:
    """Searched and simple CASE, COALESCE and NULLIF over campaigns."""
    c = TableSet(spark, folder)["ad_campaign"]
    searched = (
        F.when(F.col("budget") >= 50000, F.lit("large")).when(F.col("budget") >= 10000, F.lit("medium")).otherwise(F.lit("small"))
    )
    simple = (
        F.when(F.col("objective") == "Brand Awareness", F.lit("BA"))
        .when(F.col("objective") == "Lead Generation", F.lit("LG"))
        .when(F.col("objective") == "Direct Response", F.lit("DR"))
        .when(F.col("objective") == "Retargeting", F.lit("RT"))
    )
    return c.select(
        "campaign_id",
        searched.alias("budget_band"),
        F.coalesce(simple, F.lit("??")).alias("objective_code"),
        F.nullif(F.col("status"), F.lit("Active")).alias("inactive_status"),
        F.coalesce(F.nullif(F.col("channel_id"), F.lit(4)), F.lit(0)).alias("channel_unless_tv"),
    )


def scalar_json_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Object construction and parsing, path access with casts, tolerant parsing, array size and membership."""
    d = TableSet(spark, folder)["campaign_doc"]
    obj = F.to_json(F.struct("doc_id", "doc_type", "data_region"))
    parsed = F.parse_json(obj)
    broken = F.concat(F.lit("{"), F.col("doc_type"))
    return d.select(
        "doc_id",
        F.variant_get(parsed, "$.doc_type", "string").alias("doc_type_from_json"),
        F.variant_get(parsed, "$.doc_id", "bigint").alias("doc_id_from_json"),
        F.try_parse_json(broken).isNull().alias("malformed_is_null"),
        F.array_size("authorized_ids").alias("access_list_size"),
        F.array_contains("authorized_ids", F.lit("acct-000001")).alias("has_acct_000001"),
    )
