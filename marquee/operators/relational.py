"""General relational building blocks: spines, time-bounded scans, ids, first rows, unions and JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from marquee.functions.timeutil import as_date, date_lit, ts_lit


def date_spine(spark: SparkSession, start, days: int) -> DataFrame:
    """One row per consecutive date from ``start`` (``days`` rows), generated on the executors."""
    return spark.range(days).select(F.date_add(date_lit(start), F.col("id").cast("int")).alias("day"))


def scan_log_range(log: DataFrame, ts: str, start, end) -> DataFrame:
    """Rows with ``start <= ts < end``: a time-bounded read whose bounds reach the scan."""
    return log.where((F.col(ts) >= ts_lit(start)) & (F.col(ts) < ts_lit(end)))


def first_per_key(df: DataFrame, keys: list[str], order_by: list[Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows per key in the given order (the ``row_number() <= n`` pattern)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def union_dedup(frames: list[DataFrame], key: list[str]) -> DataFrame:
    """UNION ALL of several frames, then one row per key (the replacement for an OR join)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.dropDuplicates(key)


def dense_ids(df: DataFrame, order_by: str, buckets: int = 64) -> DataFrame:
    """Gap-free ids from 1 in the total order of ``order_by`` (unique), without a global window.

    Rows are range-partitioned on the order column into ordered buckets; ids
    are the row number inside the bucket plus the count of all rows in earlier
    buckets (a small table, one row per bucket).
    """
    ranged = df.repartitionByRange(buckets, order_by).withColumn("_bucket", F.spark_partition_id())
    counts = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_bucket", "_offset")
    w = Window.partitionBy("_bucket").orderBy(order_by)
    numbered = ranged.withColumn("_local", F.row_number().over(w))
    return numbered.join(F.broadcast(offsets), "_bucket").select(
        (F.col("_offset") + F.col("_local")).cast(LongType()).alias("id"), *df.columns
    )


def flatten_json(df: DataFrame, col: str, element: StructType, keep: list[str] | None = None) -> DataFrame:
    """One typed row per element of a JSON array held as text (a lateral flatten)."""
    parsed = F.from_json(F.col(col), ArrayType(element))
    rows = df.select(*(keep or []), F.explode(parsed).alias("_e"))
    return rows.select(*(keep or []), "_e.*")


def expiry_status(df: DataFrame, expires: str, as_of, warn_days: int = 7) -> DataFrame:
    """Adds ``days_remaining`` until ``expires`` and a ``state``: expired below 0, expiring soon up to ``warn_days``, else active."""
    left = F.datediff(F.col(expires), date_lit(as_of))
    state = F.when(left < 0, "EXPIRED").when(left <= warn_days, "EXPIRING SOON").otherwise("ACTIVE")
    return df.withColumn("days_remaining", left).withColumn("state", state)


def latest_events(log: DataFrame, ts: str, where: Column, since, k: int, tie: str) -> DataFrame:
    """The ``k`` newest rows matching ``where`` since ``since`` (ties broken by ``tie``)."""
    return log.where((F.col(ts) >= ts_lit(since)) & where).orderBy(F.col(ts).desc(), tie).limit(k)


def days_between(first, last) -> int:
    return (as_date(last) - as_date(first)).days + 1


def calendar(spark: SparkSession, first, last) -> DataFrame:
    """Every date from ``first`` to ``last`` inclusive."""
    return date_spine(spark, first, days_between(first, last))

