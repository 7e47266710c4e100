"""Declared table schemas and the reader for a folder of Parquet tables.

A folder holds one Parquet dataset per table, named ``<table>.parquet`` (a
single file or a directory of part files).  Reading with the declared schema
skips footer-based schema inference and fails fast on a drifted file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
REVENUE = DecimalType(14, 2)
CREDITS = DecimalType(18, 6)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


OBJECT_LIST = ArrayType(
    StructType([StructField("object_name", StringType()), StructField("columns", ArrayType(StringType()))])
)

# Declared schemas of the tables the jobs read.  The third element says whether
# the column may be null; not-null columns are checked by contract_check and the
# campaign star loader, since Parquet files do not enforce them.
SCHEMAS: dict[str, StructType] = {
    "media_channel": _schema(
        ("channel_id", LongType(), False), ("channel_name", StringType(), False), ("channel_type", StringType(), False)
    ),
    "advertiser": _schema(
        ("client_id", LongType(), False),
        ("client_name", StringType(), False),
        ("vertical", StringType(), False),
        ("tier", StringType(), False),
        ("comment", StringType(), True),
    ),
    "ad_campaign": _schema(
        ("campaign_id", LongType(), False),
        ("client_id", LongType(), False),
        ("channel_id", LongType(), False),
        ("campaign_name", StringType(), False),
        ("objective", StringType(), False),
        ("budget", MONEY, False),
        ("start_date", DateType(), False),
        ("end_date", DateType(), False),
        ("status", StringType(), False),
    ),
    "daily_performance": _schema(
        ("perf_id", LongType(), False),
        ("campaign_id", LongType(), False),
        ("channel_id", LongType(), False),
        ("client_id", LongType(), False),
        ("perf_date", DateType(), False),
        ("impressions", LongType(), False),
        ("clicks", LongType(), False),
        ("conversions", LongType(), False),
        ("spend", MONEY, False),
        ("revenue", REVENUE, False),
        ("daily_budget_allocation", MONEY, False),
    ),
    "campaign_doc": _schema(
        ("doc_id", LongType(), False),
        ("client_id", LongType(), False),
        ("campaign_id", LongType(), True),
        ("doc_type", StringType(), False),
        ("title", StringType(), False),
        ("content", StringType(), False),
        ("created_date", DateType(), False),
        ("authorized_ids", ArrayType(StringType()), True),
        ("data_region", StringType(), False),
    ),
    "account_map": _schema(("user_name", StringType(), False), ("account_id", StringType(), False)),
    "service_metering": _schema(
        ("usage_date", DateType(), False),
        ("service_type", StringType(), False),
        ("credits_used", CREDITS, False),
        ("credits_used_cloud_services", CREDITS, False),
        ("credits_adjustment_cloud_services", CREDITS, False),
        ("credits_billed", CREDITS, False),
    ),
    "warehouse_metering": _schema(
        ("start_time", TimestampNTZType(), False),
        ("warehouse_name", StringType(), False),
        ("credits_used", CREDITS, False),
        ("credits_used_compute", CREDITS, False),
        ("credits_used_cloud_services", CREDITS, False),
    ),
    "query_log": _schema(
        ("query_id", StringType(), False),
        ("query_text", StringType(), False),
        ("query_type", StringType(), False),
        ("database_name", StringType(), True),
        ("schema_name", StringType(), True),
        ("user_name", StringType(), False),
        ("role_name", StringType(), False),
        ("warehouse_name", StringType(), True),
        ("warehouse_size", StringType(), True),
        ("execution_status", StringType(), False),
        ("error_message", StringType(), True),
        ("start_time", TimestampNTZType(), False),
        ("end_time", TimestampNTZType(), False),
        ("total_elapsed_time", LongType(), False),
        ("compilation_time", LongType(), False),
        ("execution_time", LongType(), False),
        ("bytes_scanned", LongType(), False),
        ("rows_produced", LongType(), True),
        ("partitions_scanned", LongType(), False),
        ("partitions_total", LongType(), False),
        ("credits_used_cloud_services", CREDITS, False),
    ),
    "login_history": _schema(
        ("event_id", LongType(), False),
        ("event_timestamp", TimestampNTZType(), False),
        ("user_name", StringType(), False),
        ("client_ip", StringType(), False),
        ("reported_client_type", StringType(), False),
        ("client_version", StringType(), False),
        ("client_application_id", StringType(), True),
        ("is_success", StringType(), False),
        ("error_code", StringType(), True),
        ("error_message", StringType(), True),
        ("first_authentication_factor", StringType(), False),
        ("second_authentication_factor", StringType(), True),
    ),
    "access_history": _schema(
        ("query_id", StringType(), False),
        ("query_start_time", TimestampNTZType(), False),
        ("user_name", StringType(), False),
        ("direct_objects_accessed", OBJECT_LIST, False),
        ("base_objects_accessed", OBJECT_LIST, False),
        ("objects_modified", OBJECT_LIST, True),
    ),
    "grant_history": _schema(
        ("created_on", TimestampNTZType(), False),
        ("privilege", StringType(), False),
        ("granted_on", StringType(), False),
        ("name", StringType(), False),
        ("granted_to", StringType(), False),
        ("grantee_name", StringType(), False),
        ("grant_option", BooleanType(), False),
        ("granted_by", StringType(), False),
        ("deleted_on", TimestampNTZType(), True),
    ),
}

# Key columns per table: rows equal in these columns are copies of one record.
COPY_KEYS: dict[str, list[str]] = {
    "daily_performance": ["perf_id"],
    "query_log": ["query_id"],
    "login_history": ["event_id"],
    "access_history": ["query_id"],
    "warehouse_metering": ["start_time", "warehouse_name"],
    "service_metering": ["service_type", "usage_date"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, declared: bool = False) -> DataFrame:
    """Read one table of ``folder``; ``declared`` applies the declared schema."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class TableSet:
    """Lazily opened tables of one folder, each read at most once per job.

    Tables with a declared schema are read with it, so no file footers are
    read on the driver to infer one; other tables use the Parquet schema.
    """

    def __init__(self, spark: SparkSession, folder: str, declared: bool = True):
        self.spark = spark
        self.folder = folder
        self.declared = declared
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name, declared=self.declared)
        return self._frames[name]
