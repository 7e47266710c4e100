"""Data-quality checks: declared keys, not-null columns, enumerations and row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marquee.sources.tables import SCHEMAS

# Allowed values of the enumerated campaign columns (exact, case-sensitive).
TIERS = ["Enterprise", "Mid-Market", "SMB"]
OBJECTIVES = ["Brand Awareness", "Lead Generation", "Direct Response", "Retargeting"]
CHANNEL_TYPES = ["Digital", "Video", "Audio"]


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row holding the row count of each named table (repeats included).

    Each count is a one-row aggregate; they are stacked with a union and folded
    into columns by one global aggregate (no cross join).
    """
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n") for name, df in tables.items()]
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.agg(
        *[F.coalesce(F.sum(F.when(F.col("name") == name, F.col("n"))), F.lit(0)).cast(LongType()).alias(name) for name in tables]
    )


def contract_check(
    df: DataFrame,
    table_name: str,
    key: str,
    not_null: list[str],
    enums: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Violation counts per rule for one table, computed in a single aggregate pass.

    Rules: ``duplicate_key`` (rows minus distinct key values), ``null_<col>`` for
    each declared not-null column and ``enum_<col>`` for values outside the
    allowed list.  Rules with no violations are returned with 0.
    """
    enums = enums or {}
    aggs = [(F.count(F.lit(1)) - F.count_distinct(key)).alias("duplicate_key")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in not_null]
    aggs += [F.count_if(~F.col(c).isin(values)).alias(f"enum_{c}") for c, values in enums.items()]
    wide = df.agg(*aggs)
    rules = [a for a in wide.columns]
    long = wide.unpivot([], rules, "rule", "violations")
    return long.select(F.lit(table_name).alias("table_name"), "rule", F.col("violations").cast(LongType()))


def orphan_count(child: DataFrame, parent: DataFrame, key: str, table_name: str, rule: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` is missing from ``parent`` (an anti join), as one rule row."""
    missing = child.select(key).join(parent.select(key).distinct(), key, "left_anti")
    return missing.agg(F.count(F.lit(1)).cast(LongType()).alias("violations")).select(
        F.lit(table_name).alias("table_name"), F.lit(rule).alias("rule"), "violations"
    )


def _declared_not_null(name: str) -> list[str]:
    return [f.name for f in SCHEMAS[name].fields if not f.nullable]


def campaign_contract_check(clients: DataFrame, campaigns: DataFrame, facts: DataFrame, channels: DataFrame) -> DataFrame:
    """Declared-contract violations of the four campaign tables, one row per (table, rule)."""
    checks = [
        contract_check(clients, "advertiser", "client_id", _declared_not_null("advertiser"), {"tier": TIERS}),
        contract_check(campaigns, "ad_campaign", "campaign_id", _declared_not_null("ad_campaign"), {"objective": OBJECTIVES}),
        contract_check(facts, "daily_performance", "perf_id", _declared_not_null("daily_performance")),
        contract_check(channels, "media_channel", "channel_id", _declared_not_null("media_channel"), {"channel_type": CHANNEL_TYPES}),
        orphan_count(facts, campaigns, "campaign_id", "daily_performance", "orphan_campaign"),
    ]
    return reduce(DataFrame.unionByName, checks)
