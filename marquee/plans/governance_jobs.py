"""Governance jobs: regional row policy, masking and publishing of campaign data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import governance as V
from marquee.session import scratch_path
from marquee.sources.files import write_snapshot
from marquee.sources.tables import TableSet

PRINCIPALS = ["GLOBAL_ANALYST", "AMER_ANALYST", "EMEA_ANALYST", "APJ_ANALYST", "INTERN"]


def row_policy(spark: SparkSession, folder: str, principals=tuple(PRINCIPALS)) -> DataFrame:
    docs = TableSet(spark, folder)["campaign_doc"]
    return V.row_policy(docs, list(principals), ["doc_id", "client_id", "data_region"])


def mask_columns(spark: SparkSession, folder: str, principals=("ACCOUNTADMIN", "ANALYST")) -> DataFrame:
    t = TableSet(spark, folder)
    return V.masked_campaigns(t["ad_campaign"], t["advertiser"], list(principals))


def publish_share(spark: SparkSession, folder: str, principal: str = "EMEA_ANALYST", path: str | None = None) -> DataFrame:
    """Publish document metadata for one consumer as a new snapshot (a fresh folder per run by default)."""
    docs = TableSet(spark, folder)["campaign_doc"]
    target = path or scratch_path(spark, "share-documents")
    return V.publish_share(docs, principal, ["content", "authorized_ids"], target)


def access_list_cleanup(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the documents without accounts that no user is mapped to; returns each list and how many ids it lost."""
    t = TableSet(spark, folder)
    docs, target = t["campaign_doc"], path or scratch_path(spark, "documents")
    write_snapshot(V.drop_unmapped_accounts(docs, t["account_map"]), target)
    updated = spark.read.schema(docs.schema).parquet(target).select("doc_id", "authorized_ids")
    before = docs.select("doc_id", F.coalesce(F.array_size("authorized_ids"), F.lit(0)).alias("_ids"))
    left = F.coalesce(F.array_size("authorized_ids"), F.lit(0))
    return updated.join(before, "doc_id").select("doc_id", "authorized_ids", (F.col("_ids") - left).alias("removed"))
