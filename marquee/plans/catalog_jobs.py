"""Catalog and evaluation jobs over the access history, the query log and the question tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog as K
from marquee.operators import evaluation as E
from marquee.operators import metrics as M
from marquee.sources.tables import TableSet

AS_OF = "2025-12-31 12:00:00"
ASSET_REQUESTS = [(1, "campaign spend"), (2, "contacts email"), (3, "audience segments"), (4, "web events")]


def asset_popularity(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    return K.asset_popularity(TableSet(spark, folder)["access_history"], as_of, days)


def column_lineage(spark: SparkSession, folder: str, max_depth: int = 10) -> DataFrame:
    return K.column_lineage(K.lineage_edges(TableSet(spark, folder)["access_history"]), max_depth)


def semantic_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return K.semantic_coverage(TableSet(spark, folder)["access_history"])


def rank_assets(spark: SparkSession, folder: str, as_of=AS_OF, k: int = 5, requests=tuple(ASSET_REQUESTS)) -> DataFrame:
    access = TableSet(spark, folder)["access_history"]
    popularity = K.asset_popularity(access, as_of, 30, with_views=True)
    req = spark.createDataFrame(list(requests), "request_id int, query string")
    return K.rank_assets(popularity, K.view_bases(access), req, as_of, k).select(
        "request_id", "rank", "object_name", "score", "relevance", "authority", "popularity", "freshness"
    )


def definition_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return K.definition_conflicts(K.metric_definitions(TableSet(spark, folder)["query_log"]))


def _user_questions(t: TableSet) -> DataFrame:
    return t["conversations"].where(F.col("role") == "user")


def suggest_verified(spark: SparkSession, folder: str, min_count: int = 2) -> DataFrame:
    """Candidates for the verified set.

    Questions users asked at least ``min_count`` times that no verified
    question (benchmark item) covers, and metrics and filters that queries use
    at least ``min_count`` times but the campaign model does not declare.
    """
    t = TableSet(spark, folder)
    questions = E.suggest_verified(_user_questions(t), t["benchmark"], "text", "text", min_count).select(
        F.lit("question").alias("kind"), F.col("question").alias("name"), F.col("asks").alias("uses"), "example"
    )
    declared = spark.createDataFrame([(n.upper(),) for n in M.declared_names(M.CAMPAIGN_MODEL)], "name string")
    used = K.query_terms_in_use(t["query_log"]).where(F.col("uses") >= min_count).join(declared, "name", "left_anti")
    return questions.unionByName(used.select("kind", "name", "uses", "example")).orderBy("kind", F.col("uses").desc(), "name")


def verified_question_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each user question matched to the closest verified question (benchmark item)."""
    t = TableSet(spark, folder)
    return E.verified_question_match(_user_questions(t), t["benchmark"], ["conv_id", "turn"], "item_id")
