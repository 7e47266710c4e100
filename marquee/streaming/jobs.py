"""Structured Streaming jobs over landed log files.

Every job reads a folder of landed Parquet files as a file stream and applies each
micro-batch to stored tables.  Rows are stored once per key, in a table partitioned by
day, week or month, so a batch is only compared with the periods that it touches.  However late a row
arrives, it counts: results are computed anew, from stored rows, for the windows or
periods that a batch touches, and appended as a later version.

Every step can be repeated: a batch that is replayed after a failure adds only what is
not stored yet.  ``run_available`` processes everything landed so far and returns;
calling it again after more files land resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators import usage as U
from marquee.sources import files

PERIOD = "log_period"
VERSION = "batch_id"
WINDOW_KEY = ["user_name", "window_start"]
TRIGGER_KEY = ["monitor", "period_start", "trigger_pct"]


def read_landed(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over every Parquet file landed under ``source`` (sub-folders included)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_available(query_builder, checkpoint: str) -> None:
    """Start a stream with ``trigger(availableNow=True)`` and wait until it has drained its input."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _apply(spark: SparkSession, source: str, schema: StructType, checkpoint: str, step: Callable[[DataFrame, int], None]) -> None:
    run_available(read_landed(spark, source, schema).writeStream.foreachBatch(step), checkpoint)


def _period(ts: Column, by: str) -> Column:
    """The first day of the day, week or month of a time."""
    day = F.to_date(ts)
    return day if by == "day" else F.trunc(day, by)


def _periods(dates: DataFrame) -> list:
    """The distinct values of a column of periods: one for each calendar day at most."""
    return [row[0] for row in dates.distinct().collect() if row[0] is not None]


def _stored(spark: SparkSession, table: str, schema: StructType, periods: list) -> DataFrame:
    """Stored rows of some periods, and those without a time."""
    if not files.exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).where(F.col(PERIOD).isin(periods) | F.col(PERIOD).isNull())


def store_new_rows(batch: DataFrame, table: str, keys: list[str], ts_col: str, by: str = "day") -> StructType:
    """Append the rows whose key is not stored yet, one for each key, and return the table's schema.

    Repeats of a key must carry the same time.  Null keys are equal to each other.  ``by``
    (day, week or month) is the period that the table is partitioned by: the more rows, the shorter.
    """
    spark = batch.sparkSession
    rows = batch.withColumn(PERIOD, _period(F.col(ts_col), by))
    known = _stored(spark, table, rows.schema, _periods(rows.select(PERIOD)))
    known = known.select(*[F.col(k).alias(f"known_{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in keys])
    new = rows.dropDuplicates(keys).join(known, same, "left_anti")
    new.hint("rebalance", F.col(PERIOD)).write.mode("append").partitionBy(PERIOD).parquet(table)
    return rows.schema


def _write_version(rows: DataFrame, table: str, batch_id: int) -> None:
    rows.withColumn(VERSION, F.lit(batch_id).cast("long")).write.mode("append").parquet(table)


def latest_rows(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """One row for each key: the version that the last batch wrote."""
    versions = spark.read.parquet(table)
    columns = [c for c in versions.columns if c != VERSION]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*columns), VERSION).alias("latest"))
    return latest.select(*[F.col("latest")[c].alias(c) for c in columns])


def ingest_deduplicated(spark: SparkSession, source: str, schema: StructType, key: str, ts_col: str, sink: str,
                        checkpoint: str, columns: list[str] | None = None) -> None:
    """Ingest each landed file once into an append-only Parquet table with one row per key.

    The table is partitioned by the day of ``ts_col`` (``log_period``), which must be among ``columns``.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        store_new_rows(batch.select(*(columns or batch.columns)), sink, [key], ts_col)

    _apply(spark, source, schema, checkpoint, step)


def failure_windows(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                    size: str = "10 minutes", n: int = 3) -> None:
    """Failed logins per name in tumbling windows with at least ``n``; ``read_failure_windows`` reads them from ``sink``."""
    events, window = f"{sink}/events", F.window("event_timestamp", size).alias("w")

    def step(batch: DataFrame, batch_id: int) -> None:
        failures = batch.where("is_success = 'NO' AND event_timestamp IS NOT NULL").select("event_id", "event_timestamp", "user_name")
        stored_schema = store_new_rows(failures, events, ["event_id"], "event_timestamp", by="week")
        touched = failures.select(window).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).distinct()
        weeks = _periods(touched.select(F.explode(F.array(*[_period(F.col(edge), "week") for edge in ("window_start", "window_end")]))))
        stored = _stored(spark, events, stored_schema, weeks).select("user_name", window)
        counts = (
            stored.select("user_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
            .join(touched, ["window_start", "window_end"], "left_semi")
            .groupBy("user_name", "window_start", "window_end").agg(F.count("*").alias("failures"))
        )
        _write_version(counts.where(F.col("failures") >= n), f"{sink}/windows", batch_id)

    _apply(spark, source, schema, checkpoint, step)


def read_failure_windows(spark: SparkSession, sink: str) -> DataFrame:
    """user_name, window_start, window_end and failures of every window found so far."""
    return latest_rows(spark, f"{sink}/windows", WINDOW_KEY)


def quota_alerts(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                 monitors=U.DEFAULT_MONITORS, triggers=U.DEFAULT_TRIGGERS) -> None:
    """Quota triggers reached per monitor and month; ``read_quota_alerts`` reads them from ``sink``.

    Metering of an earlier hour, however late, corrects the crossing times of its month.
    """
    metering = f"{sink}/metering"

    def step(batch: DataFrame, batch_id: int) -> None:
        hours = batch.select("start_time", "warehouse_name", "credits_used")
        stored_schema = store_new_rows(hours, metering, ["start_time", "warehouse_name"], "start_time", by="month")
        stored = _stored(spark, metering, stored_schema, _periods(hours.select(_period(F.col("start_time"), "month"))))
        _write_version(U.quota_triggers(stored, monitors, triggers), f"{sink}/triggers", batch_id)

    _apply(spark, source, schema, checkpoint, step)


def read_quota_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The triggers reached so far, as ``usage.quota_triggers`` gives them for all metering."""
    return latest_rows(spark, f"{sink}/triggers", TRIGGER_KEY)
