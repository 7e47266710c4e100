"""AI and assistant usage: inference requests, token pricing, credit usage and rolling limits.

Inference requests carry their token counts as a semi-structured breakdown
(a VARIANT with ``input``, ``output`` and ``cache_read_input``); missing keys
read as NULL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType

from marquee.functions.timeutil import as_date, as_datetime, ts_lit
from marquee.operators.audit import HOUR_US, trailing_window

TOKEN_KEYS = {"input_tokens": "$.input", "output_tokens": "$.output", "cached_tokens": "$.cache_read_input"}


def token(col: str, path: str) -> Column:
    return F.try_variant_get(F.col(col), path, "bigint")


def with_tokens(api_usage: DataFrame, col: str = "tokens_granular") -> DataFrame:
    return api_usage.select("*", *[token(col, path).alias(name) for name, path in TOKEN_KEYS.items()])


def recent_inference(api_usage: DataFrame, as_of, k: int = 10, window: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """The latest ``k`` requests of the last ``window`` with their token counts."""
    end = as_datetime(as_of)
    rows = api_usage.where((F.col("start_time") >= ts_lit(end - window)) & (F.col("start_time") <= ts_lit(end)))
    return (
        with_tokens(rows)
        .select("request_id", "start_time", "model_name", "user_id", *TOKEN_KEYS)
        .orderBy(F.col("start_time").desc(), "request_id")
        .limit(k)
    )


def token_usage_by_model(api_usage: DataFrame, day) -> DataFrame:
    """One day's requests and summed input, output and cached tokens per model (NULL when no row has the key)."""
    d = as_date(day)
    rows = api_usage.where((F.col("start_time") >= ts_lit(d)) & (F.col("start_time") < ts_lit(d + dt.timedelta(days=1))))
    return (
        with_tokens(rows)
        .groupBy("model_name")
        .agg(F.count(F.lit(1)).cast(LongType()).alias("requests"), *[F.sum(c).alias(c) for c in TOKEN_KEYS])
        .orderBy(F.col("requests").desc(), "model_name")
    )


CACHE_DISCOUNT = Decimal("0.1")
CACHE_MIN_TOKENS = 1024


def request_costs(api_usage: DataFrame, rates: DataFrame) -> DataFrame:
    """Exact cost of each request in millionths (``cost_millionths``); null where the model has no rate.

    Cached tokens cost a tenth of the input rate once a request reads at least
    1,024 of them, and the full input rate below that.  ``rates`` has one row per model.
    """
    prices = rates.select("model_name", *[F.col(c).cast(DecimalType(12, 6)).alias(c) for c in ("input_per_m", "output_per_m")])
    t = with_tokens(api_usage).join(prices, "model_name", "left")
    cached = F.coalesce(F.col("cached_tokens"), F.lit(0))
    cache_rate = F.when(cached >= CACHE_MIN_TOKENS, F.col("input_per_m") * CACHE_DISCOUNT).otherwise(F.col("input_per_m"))
    cost = (
        F.coalesce(F.col("input_tokens"), F.lit(0)) * F.col("input_per_m")
        + F.coalesce(F.col("output_tokens"), F.lit(0)) * F.col("output_per_m")
        + cached * cache_rate
    )
    return t.withColumn("cost_millionths", cost.cast(DecimalType(28, 7)))


def token_cost(api_usage: DataFrame, rates: DataFrame, daily_cap: float) -> DataFrame:
    """Cost per user and day from per-million-token rates, flagging days over ``daily_cap``."""
    per_day = request_costs(api_usage, rates).groupBy("user_id", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("requests"),
        F.round(F.sum("cost_millionths").cast(DoubleType()) / 1e6, 6).alias("cost"),
        F.count_if(F.col("input_per_m").isNull()).cast(LongType()).alias("unpriced_requests"),
    )
    return per_day.withColumn("over_cap", F.col("cost") > F.lit(daily_cap))


def user_credit_usage(usage: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Assistant token credits and requests per user over ``days`` days up to ``as_of``."""
    end = as_datetime(as_of)
    rows = usage.where((F.col("usage_time") > ts_lit(end - dt.timedelta(days=days))) & (F.col("usage_time") <= ts_lit(end)))
    return rows.groupBy("user_name").agg(
        F.sum("token_credits").cast(DecimalType(28, 6)).alias("credits"),
        F.count(F.lit(1)).cast(LongType()).alias("requests"),
    ).orderBy(F.col("credits").desc(), "user_name")


UNLIMITED = -1
BLOCKED = 0


def rolling_user_limit(usage: DataFrame, defaults: DataFrame, overrides: DataFrame, hours: int = 24) -> DataFrame:
    """Rolling ``hours`` credits per user and surface at each request, against the effective limit.

    The limit is the user's override for the surface if any, else the surface
    default; -1 means unlimited and 0 blocked.  Defaults and overrides are
    small parameter tables joined on their keys.
    """
    window_us = hours * HOUR_US
    rolled = trailing_window(
        usage.select("user_name", "surface", "usage_time", "token_credits"),
        ["user_name", "surface"],
        "usage_time",
        window_us,
        {"rolling_credits": F.sum("token_credits")},
        bucket_us=max(window_us, 24 * HOUR_US),
    )
    limits = rolled.join(defaults.select("surface", F.col("credit_limit").alias("default_limit")), "surface", "left").join(
        overrides.select("user_name", "surface", F.col("credit_limit").alias("user_limit")), ["user_name", "surface"], "left"
    )
    limit = F.coalesce("user_limit", "default_limit")
    status = (
        F.when(limit.isNull() | (limit == UNLIMITED), F.lit("unlimited"))
        .when(limit == BLOCKED, F.lit("blocked"))
        .when(F.col("rolling_credits") > limit, F.lit("over_limit"))
        .otherwise(F.lit("ok"))
    )
    return limits.select(
        "user_name", "surface", "usage_time", "token_credits",
        F.col("rolling_credits").cast(DecimalType(28, 6)).alias("rolling_credits"),
        limit.alias("credit_limit"), status.alias("status"),
    )


def monthly_chargeback(warehouse_costs: DataFrame, assistant: DataFrame, api_usage: DataFrame, rates: DataFrame) -> DataFrame:
    """Warehouse, assistant and model credits that each user caused in each month; 0 where a source has none.

    The three are billed in different units and stay apart.  ``warehouse_costs`` has
    (month, user_name, credits); its idle hours keep their own row.
    """
    def month(ts: str) -> Column:
        return F.trunc(ts, "month").alias("month")

    parts = [
        warehouse_costs.groupBy("month", "user_name").agg(F.sum("credits").alias("warehouse_credits")),
        assistant.groupBy(month("usage_time"), "user_name").agg(
            F.sum("token_credits").cast(DoubleType()).alias("assistant_credits")),
        request_costs(api_usage, rates).groupBy(month("start_time"), F.col("user_id").alias("user_name")).agg(
            (F.sum("cost_millionths").cast(DoubleType()) / 1e6).alias("model_credits")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    credits = ["warehouse_credits", "assistant_credits", "model_credits"]
    return stacked.groupBy("month", "user_name").agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in credits])
