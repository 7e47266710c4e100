"""Document search jobs over the enriched campaign documents of a folder."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numeric import ratio
from marquee.operators import campaigns as C
from marquee.operators import documents as D
from marquee.operators import search as S
from marquee.operators import text_match as T
from marquee.operators.search_segments import StoredIndex, add_segment, open_index
from marquee.session import checkpoint_root, scratch_path
from marquee.sources import files
from marquee.sources.tables import TableSet

ATTRIBUTES = ["client_id", "client_name", "campaign_name", "channel_name", "doc_type", "data_region", "authorized_ids"]
REQUESTS = [
    (1, "budget pacing"),
    (2, "Zielgruppe Reichweite"),
    (3, "viewability attribution lift"),
    (4, "café résumé"),
    (5, "zzqx"),
]
REGION_FILTER = {
    "@and": [
        {"@eq": {"doc_type": "Campaign Brief"}},
        {"@or": [{"@eq": {"data_region": "EMEA"}}, {"@eq": {"data_region": "APJ"}}]},
    ]
}
REGION_ROUTES = {"AMER_ANALYST": "AMER", "EMEA_ANALYST": "EMEA", "APJ_ANALYST": "APJ"}


def documents(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return D.enrich_documents(t["campaign_doc"], t["advertiser"], t["ad_campaign"], t["media_channel"])


def saved_index(spark: SparkSession, folder: str, boundary: str | None = None) -> StoredIndex:
    """The saved index of a folder's documents: written when a search first needs it, and anew once its tables change."""
    tables = [files.state(spark, f"{folder}/{name}.parquet") for name in ("campaign_doc", "advertiser", "ad_campaign", "media_channel")]
    name = hashlib.sha256(repr((folder, boundary, tables)).encode()).hexdigest()[:16]
    root = f"{checkpoint_root(spark)}/search-index-{name}"
    return open_index(spark, root, ATTRIBUTES, boundary) or add_segment(
        root, 0, documents(spark, folder), "doc_id", "content", ATTRIBUTES, boundary
    )


def _requests(spark: SparkSession, rows=REQUESTS) -> DataFrame:
    return spark.createDataFrame(rows, "request_id int, query string")


def build_search_index(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Build the index, write its tables under a new folder, and return the postings."""
    root = path or scratch_path(spark, "search-index")
    return S.index_postings(add_segment(root, 0, documents(spark, folder), "doc_id", "content", ATTRIBUTES).tables())


def search(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return S.search(saved_index(spark, folder), _requests(spark), k)


def filtered_search(spark: SparkSession, folder: str, k: int = 10, spec=None) -> DataFrame:
    index = saved_index(spark, folder)
    where = S.filter_expression(spec or REGION_FILTER, index.attributes)
    return S.search(index, _requests(spark), k, where=where)


def secure_search(spark: SparkSession, folder: str, query: str = "budget pacing", k: int = 10,
                  extra_callers=("NO_SUCH_USER",)) -> DataFrame:
    t = TableSet(spark, folder)
    accounts = t["account_map"]
    callers = accounts.select(F.col("user_name").alias("caller")).unionByName(
        spark.createDataFrame([(c,) for c in extra_callers], "caller string")
    ).distinct()
    requests = callers.withColumn("query", F.lit(query))
    return S.secure_search(saved_index(spark, folder), requests, accounts, k)


def boundary_search(spark: SparkSession, folder: str, k: int = 5,
                    roles=("AMER_ANALYST", "EMEA_ANALYST", "APJ_ANALYST", "INTERN"),
                    queries=("budget pacing", "Werbung Angebot")) -> DataFrame:
    index = saved_index(spark, folder, boundary="data_region")
    requests = spark.createDataFrame([(r, q) for r in roles for q in queries], "role string, query string")
    return S.boundary_search(index, requests, REGION_ROUTES, k).select(
        "role", "query", "status", "rank", "doc_id", "score"
    )


def metrics_with_context(spark: SparkSession, folder: str, as_of="2025-12-20", query: str = "budget pacing",
                         k: int = 3) -> DataFrame:
    """Each advertiser's year-to-date spend and ROAS beside its best documents for a topic."""
    t = TableSet(spark, folder)
    d = dt.date.fromisoformat(as_of)
    facts = C.facts_between(t["daily_performance"], dt.date(d.year, 1, 1), d, ["client_id", "spend", "revenue"])
    kpis = facts.groupBy("client_id").agg(F.sum("spend").alias("spend"), F.sum("revenue").alias("revenue"))
    kpis = kpis.select(
        "client_id",
        F.col("spend").cast("decimal(22,2)").alias("total_spend"),
        ratio(F.col("revenue"), F.col("spend"), 2).alias("roas"),
    )
    index = saved_index(spark, folder)
    scores = index.scores(spark.createDataFrame([(query,)], "query string"), ["query"])
    per_client = scores.join(index.docs.select("doc_id", "client_id"), "doc_id")
    best = S.top_k(per_client, ["client_id"], k).select("client_id", "rank", "doc_id", "score")
    return kpis.join(best, "client_id", "left").select("client_id", "total_spend", "roas", "rank", "doc_id", "score")


def resolve_values(spark: SparkSession, folder: str) -> DataFrame:
    """Loose advertiser-name phrases resolved to the closest stored name."""
    names = TableSet(spark, folder)["advertiser"].select(F.trim(F.col("client_name")).alias("value")).distinct()
    phrases = (
        names.where(F.length("value") > 3)
        .select(F.expr("substring(lower(value), 1, char_length(lower(value)) - 1)").alias("phrase"))
        .distinct()
    )
    return T.resolve_values(phrases, names, "phrase", "value")
