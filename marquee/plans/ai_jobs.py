"""AI jobs over a folder: usage, cost, limits and entitlement of AI requests, and evaluation of an assistant.

``ai_usage`` holds two kinds of request: calls of AI functions (surface API), billed by
their tokens, and requests to the coding assistant, billed in token credits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.timeutil import as_datetime, ts_lit
from marquee.operators import ai_usage as AI
from marquee.operators import audit as A
from marquee.operators import evaluation as E
from marquee.operators import grants as G
from marquee.operators import hybrid as H
from marquee.operators import usage as U
from marquee.plans import search_jobs
from marquee.sources.tables import TableSet

AS_OF = "2025-12-31 12:00:00"
# Credits per million input and output tokens.
MODEL_RATES = {"chat-small": (0.5, 2.5), "chat-standard": (1.5, 7.5), "chat-large": (2.5, 12.5)}
# Assistant credits per user and day where no limit was set for the user.
SURFACE_LIMITS = {"CLI": 20.0, "WEB": 20.0, "DESKTOP": 20.0}
ANY_FUNCTION, ONE_FUNCTION = "USE AI FUNCTIONS", "USE AI FUNCTION "


def _api_usage(spark: SparkSession, folder: str) -> DataFrame:
    usage = TableSet(spark, folder)["ai_usage"]
    return usage.where(F.col("surface") == "API").dropDuplicates(["request_id"]).select(
        "request_id", F.col("usage_time").alias("start_time"), F.col("user_name").alias("user_id"), "function_name",
        "model_name", F.try_parse_json("tokens_granular").alias("tokens_granular"),
    )


def _assistant_usage(spark: SparkSession, folder: str) -> DataFrame:
    return TableSet(spark, folder)["ai_usage"].where(F.col("surface") != "API").dropDuplicates(["request_id"])


def _rates(spark: SparkSession, rates: dict) -> DataFrame:
    return spark.createDataFrame([(m, *r) for m, r in rates.items()], "model_name string, input_per_m double, output_per_m double")


def recent_inference(spark: SparkSession, folder: str, as_of=AS_OF, k: int = 10, minutes: int = 10) -> DataFrame:
    return AI.recent_inference(_api_usage(spark, folder), as_of, k, dt.timedelta(minutes=minutes))


def token_usage_by_model(spark: SparkSession, folder: str, day="2025-12-30") -> DataFrame:
    return AI.token_usage_by_model(_api_usage(spark, folder), day)


def token_cost(spark: SparkSession, folder: str, daily_cap: float = 0.5, rates: dict = MODEL_RATES) -> DataFrame:
    return AI.token_cost(_api_usage(spark, folder), _rates(spark, rates), daily_cap)


def user_credit_usage(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    return AI.user_credit_usage(_assistant_usage(spark, folder), as_of, days)


def rolling_user_limit(spark: SparkSession, folder: str, as_of=AS_OF, limits: dict = SURFACE_LIMITS) -> DataFrame:
    """Rolling 24-hour credits against the limit in force; of several limits of a user the newest holds."""
    own = G.in_force(TableSet(spark, folder)["ai_grant"], as_of).where(F.col("grant_kind") == "CREDIT LIMIT").groupBy(
        F.col("grantee_name").alias("user_name"), F.col("grant_name").alias("surface")
    ).agg(F.max_by("daily_limit", F.struct("created_on", "daily_limit")).alias("credit_limit"))
    defaults = spark.createDataFrame(list(limits.items()), "surface string, credit_limit double")
    return AI.rolling_user_limit(_assistant_usage(spark, folder), defaults, own)


def monthly_chargeback(spark: SparkSession, folder: str, rates: dict = MODEL_RATES) -> DataFrame:
    t = TableSet(spark, folder)
    warehouses = U.user_cost_attribution(t["warehouse_metering"], t["query_log"])
    return AI.monthly_chargeback(warehouses, _assistant_usage(spark, folder), _api_usage(spark, folder), _rates(spark, rates))


def correlate_logs(spark: SparkSession, folder: str, hours: int = 1) -> DataFrame:
    """Log lines of applications with the queries their user ran in the hour before.

    Applications write some names in lower case; names of the query log are upper case.
    """
    t = TableSet(spark, folder)
    lines = t["ai_usage"].where(F.col("log_line").isNotNull()).dropDuplicates(["request_id"]).select(
        F.col("request_id").alias("line_id"), F.col("usage_time").alias("logged_at"), F.upper("log_line").alias("line")
    )
    return A.correlate_logs(lines, t["query_log"], r"USER_ID=([A-Z0-9_]+)", dt.timedelta(hours=hours))


def entitlement_check(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Whether each user may make the AI calls that it made, by the grants in force at ``as_of``.

    The database role AI_USER covers all functions; AI_FUNCTIONS_USER all but aggregates.
    """
    t = TableSet(spark, folder)
    held = G.held_roles(G.in_force(t["grant_history"], as_of))
    rights = G.in_force(t["ai_grant"], as_of).select(F.col("grantee_name").alias("role"), "grant_kind", "grant_name")
    database = held.join(rights.where(F.col("grant_kind") == "DATABASE ROLE"), "role").select(
        "user_name", F.explode(F.array(F.col("grant_name"), F.lit("AI_FUNCTIONS_USER"))).alias("role")
    ).distinct()
    one = F.col("grant_name").startswith(ONE_FUNCTION)
    functions = rights.where(F.col("grant_kind") == "PRIVILEGE").select(
        "role", F.when(one, "USE FUNCTION").otherwise(F.col("grant_name")).alias("privilege"),
        F.when(one, F.substring("grant_name", len(ONE_FUNCTION) + 1, 1000)).alias("object_name"),
    )
    models = rights.where(F.col("grant_kind") == "MODEL ROLE").select(
        "role", F.lit("USE MODEL").alias("privilege"), F.col("grant_name").alias("object_name")
    )
    kind = F.when(F.col("function_name").endswith("_AGG"), "aggregate").otherwise("scalar")
    calls = _api_usage(spark, folder).select(
        F.col("user_id").alias("user_name"), "function_name", kind.alias("function_kind"), "model_name"
    ).distinct()
    return G.entitlement_check(calls, held.unionByName(database), functions.unionByName(models), "AI_FUNCTIONS_USER", "AI_USER",
                               ANY_FUNCTION, "ALL")


def hybrid_search(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Keyword and vector search for each request of ``text_vector``, over the documents its user may see.

    Of several rows with one id the smallest counts.
    """
    t = TableSet(spark, folder)
    texts, asked = t["text_vector"], F.col("query").isNotNull()
    vectors = texts.where(~asked).groupBy(F.col("text_id").alias("doc_id")).agg(F.min("vector").alias("vector"))
    requests = texts.where(asked).groupBy(F.col("text_id").alias("request_id")).agg(
        F.min(F.struct("user_name", "query", "vector")).alias("r")
    ).select("request_id", "r.*")
    accounts = t["account_map"].groupBy("user_name").agg(F.collect_set("account_id").alias("accounts"))
    return H.hybrid_search(search_jobs.saved_index(spark, folder), vectors, requests.join(accounts, "user_name"), "request_id", k)


def _evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all logged answers; a value counts as right from ``low_value`` to ``high_value``."""
    questions = TableSet(spark, folder)["eval_question"]
    truth = questions.select(
        "question_id", "expected_tool", ((F.col("low_value") + F.col("high_value")) / 2).alias("expected_value"),
        ((F.col("high_value") - F.col("low_value")) / 2).alias("tolerance"), "forbidden", (~F.col("out_of_scope")).alias("in_scope"),
    )
    runs = questions.select("question_id", F.explode(F.array_distinct("answers")).alias("a")).select(
        "a.run_id", F.col("a.run_id").cast("string").alias("config"), "question_id", F.col("a.tool_name").alias("tool_called"),
        (F.col("a.tool_status") == "SUCCESS").alias("tool_ok"), "a.answer_value", "a.answer_text", "a.refused",
    )
    return E.score_answers(runs, truth)


def score_answers(spark: SparkSession, folder: str) -> DataFrame:
    return _evaluation(spark, folder)


def compare_runs(spark: SparkSession, folder: str, baseline: str = "1") -> DataFrame:
    """Success rate and errors of each run, and how many questions it improved or regressed against ``baseline``."""
    changes, summary = E.compare_runs(_evaluation(spark, folder), baseline)
    counts = changes.groupBy("config").agg(
        F.count_if(F.col("change") == "improved").alias("improved"), F.count_if(F.col("change") == "regressed").alias("regressed")
    )
    return summary.join(counts, "config", "left").fillna(0, ["improved", "regressed"]).orderBy("config")


# Database roles that a plan gives to roles by how their names start.
ACCESS_PLAN = {"DATA_": "AI_USER", "MKT_": "AI_FUNCTIONS_USER", "OPS_": "AI_FUNCTIONS_USER"}
AGGREGATE_FUNCTIONS = ["AI_AGG", "AI_SUMMARIZE_AGG"]


def ai_access_preview(spark: SparkSession, folder: str, as_of=AS_OF, plan: dict = ACCESS_PLAN, days: int = 30) -> DataFrame:
    """Who would gain or lose access to AI functions under ``plan``, and how many of their latest calls would have failed."""
    t = TableSet(spark, folder)
    held = G.held_roles(G.in_force(t["grant_history"], as_of))
    now = G.in_force(t["ai_grant"], as_of).where("grant_kind = 'DATABASE ROLE'").select(F.col("grantee_name").alias("role"), "grant_name")
    given = F.coalesce(*[F.when(F.col("role").startswith(start), grant) for start, grant in plan.items()])
    planned = held.select("role").distinct().withColumn("grant_name", given).where("grant_name IS NOT NULL")
    since = ts_lit(as_datetime(as_of) - dt.timedelta(days=days))
    calls = t["ai_usage"].where(F.col("function_name").isNotNull() & (F.col("usage_time") >= since) & (F.col("usage_time") <= ts_lit(as_of)))
    calls = calls.dropDuplicates(["request_id"]).select("user_name", "function_name")
    return G.access_changes(held, now, planned, calls, {"FULL": "AI_USER", "FUNCTIONS": "AI_FUNCTIONS_USER"}, AGGREGATE_FUNCTIONS)
