"""Keeping tables correct as data arrives: validated loads, key merges and rollup refreshes.

Parquet has no in-place update, so every change writes a new snapshot and a
reader never sees a half-written table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from marquee.sources.monthly import MonthlyTable
from marquee.sources.tables import SCHEMAS

FACT_COLUMNS = [f.name for f in SCHEMAS["daily_performance"].fields]


def validate_facts(facts: DataFrame, campaigns: DataFrame, clients: DataFrame, channels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split facts into good rows (one per perf_id) and quarantined rows with a reason.

    Rules, first failing one wins: a declared column is null; one perf_id
    carries differing rows (all its rows are bad); the campaign, advertiser or
    channel is missing; the date lies outside the campaign's flight.  Exact
    repeated rows count once.  Nothing is dropped silently: every distinct
    input row is either good or quarantined.
    """
    # One shuffle on perf_id serves the copy removal, the per-key variant count
    # and the join back: hash partitioning on perf_id satisfies all three.
    rows = facts.select(*FACT_COLUMNS).repartition("perf_id").distinct()
    variants = rows.groupBy("perf_id").agg(F.count(F.lit(1)).alias("_variants"))
    camp = campaigns.select("campaign_id", F.col("start_date").alias("_start"), F.col("end_date").alias("_end"), F.lit(True).alias("_has_campaign"))
    cli = clients.select("client_id", F.lit(True).alias("_has_client")).distinct()
    chan = F.broadcast(channels.select("channel_id", F.lit(True).alias("_has_channel")).distinct())
    checked = (
        rows.join(variants, "perf_id", "left")
        .join(camp, "campaign_id", "left")
        .join(cli, "client_id", "left")
        .join(chan, "channel_id", "left")
    )
    null_reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in FACT_COLUMNS])
    reason = F.coalesce(
        null_reason,
        F.when(F.col("_variants") > 1, F.lit("conflicting_copies")),
        F.when(F.col("_has_campaign").isNull(), F.lit("orphan_campaign")),
        F.when(F.col("_has_client").isNull(), F.lit("orphan_client")),
        F.when(F.col("_has_channel").isNull(), F.lit("orphan_channel")),
        F.when((F.col("perf_date") < F.col("_start")) | (F.col("perf_date") > F.col("_end")), F.lit("outside_flight")),
    )
    tagged = checked.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).select(*FACT_COLUMNS)
    bad = tagged.where(F.col("reason").isNotNull()).select(*FACT_COLUMNS, "reason")
    return good, bad


def daily_rollup(queries: DataFrame) -> DataFrame:
    """Usage per (day, user, warehouse) from one row per query; a null warehouse is its own group."""
    q = queries.dropDuplicates(["query_id"])
    return q.groupBy(F.to_date("start_time").alias("day"), "user_name", "warehouse_name").agg(
        F.count(F.lit(1)).cast(LongType()).alias("queries"),
        F.count_if(F.col("execution_status") != "SUCCESS").cast(LongType()).alias("failed"),
        F.sum("total_elapsed_time").cast(LongType()).alias("elapsed_ms"),
        F.sum("bytes_scanned").cast(LongType()).alias("bytes_scanned"),
        F.sum("credits_used_cloud_services").cast(DecimalType(28, 6)).alias("cloud_credits"),
    )


def refresh_rollup(rollup: MonthlyTable, number: int, all_queries: DataFrame, arrived: DataFrame) -> None:
    """Bring a stored rollup up to date with newly ``arrived`` rows of the log, as version ``number``.

    Only the days that these rows touch are aggregated again, and only their months are written.
    """
    if rollup.has(number):
        return
    days = [row[0] for row in arrived.select(F.to_date("start_time")).distinct().collect()]
    fresh = daily_rollup(all_queries.where(F.to_date("start_time").isin(days)))
    months = sorted({f"{day:%Y-%m}" for day in days if day})
    stored = rollup.read(months)
    rollup.replace(number, months, fresh if stored is None else stored.where(~F.col("day").isin(days)).unionByName(fresh))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)

