"""Catalog signals from the access history: popularity, lineage, coverage, ranking and definitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from marquee.functions.timeutil import as_datetime, ts_lit
from marquee.session import scratch_path

VIEW_SUFFIX = "_V"


def asset_popularity(access: DataFrame, as_of, days: int = 30, with_views: bool = False) -> DataFrame:
    """Queries, distinct users and last access per base object over ``days`` days up to ``as_of``.

    ``with_views`` adds the views that queries read directly.
    """
    end = as_datetime(as_of)
    a = access.where(
        (F.col("query_start_time") >= ts_lit(end - dt.timedelta(days=days))) & (F.col("query_start_time") <= ts_lit(end))
    ).dropDuplicates(["query_id"])
    read = F.col("base_objects_accessed")
    if with_views:
        views = F.filter("direct_objects_accessed", lambda o: o["object_name"].endswith(VIEW_SUFFIX))
        read = F.concat(F.coalesce(read, F.array()), F.coalesce(views, F.array()))
    objs = a.select(
        "query_id",
        "user_name",
        "query_start_time",
        F.explode(F.array_distinct(F.transform(read, lambda o: o["object_name"]))).alias("object_name"),
    )
    return objs.groupBy("object_name").agg(
        F.count(F.lit(1)).cast(LongType()).alias("queries"),
        F.count_distinct("user_name").cast(LongType()).alias("users"),
        F.max("query_start_time").alias("last_access"),
    )


def lineage_edges(access: DataFrame) -> DataFrame:
    """Column-level write edges: base object.column -> modified object.column for shared column names.

    Within one query, every base element is paired with every modified element
    of that same row (both lists are short), and their common column names
    become edges.
    """
    a = access.dropDuplicates(["query_id"]).where(F.size("objects_modified") > 0)
    pairs = a.select(F.explode("base_objects_accessed").alias("b"), "objects_modified").select(
        "b", F.explode("objects_modified").alias("m")
    )
    cols = pairs.select(
        F.col("b.object_name").alias("src_obj"),
        F.col("m.object_name").alias("dst_obj"),
        F.explode(F.array_intersect(F.col("b.columns"), F.col("m.columns"))).alias("col"),
    )
    edges = cols.select(
        F.concat_ws(".", "src_obj", "col").alias("src"), F.concat_ws(".", "dst_obj", "col").alias("dst")
    ).distinct()
    return edges.where(F.col("src") != F.col("dst"))


def column_lineage(edges: DataFrame, max_depth: int = 10) -> DataFrame:
    """Every (source, target) reachable by 1..max_depth edges with its shortest depth; cycles end the search.

    Each round joins the known paths with each other, which doubles the depth they reach: ten
    edges take four rounds.  A round that finds no longer path is the last.  The edges are
    read once, and rounds are written to the shared folder.
    """
    spark, root = edges.sparkSession, scratch_path(edges.sparkSession, "lineage")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    first = edges.select(F.col("src").alias("source"), F.col("dst").alias("target"), F.lit(1).alias("depth"))
    known, reach = saved(first.where("source != target").distinct(), "depth1"), 1
    while reach < max_depth:
        onward = known.select(F.col("source").alias("target"), F.col("target").alias("end"), F.col("depth").alias("more"))
        longer = known.join(onward, "target").where("source != end").select("source", F.col("end").alias("target"), (F.col("depth") + F.col("more")).alias("depth"))
        found = known.unionByName(longer.where(F.col("depth") <= max_depth)).groupBy("source", "target").agg(F.min("depth").alias("depth"))
        known, reach = saved(found, f"depth{2 * reach}"), 2 * reach
        if known.where(F.col("depth") > reach // 2).isEmpty():
            break
    return known.select("source", "target", F.col("depth").cast(IntegerType()))


def view_bases(access: DataFrame) -> DataFrame:
    """Which base tables each view resolves to, from queries that read a view directly.

    Tables that such a query also reads by their own name are not the view's.
    """
    a = access.dropDuplicates(["query_id"])
    views = a.select(
        F.explode(F.filter(F.transform("direct_objects_accessed", lambda o: o["object_name"]), lambda n: n.endswith(VIEW_SUFFIX))).alias("view"),
        F.array_except(*[F.transform(c, lambda o: o["object_name"]) for c in ("base_objects_accessed", "direct_objects_accessed")]).alias("tables"),
    )
    return views.select("view", F.explode("tables").alias("table")).distinct()


def semantic_coverage(access: DataFrame) -> DataFrame:
    """Share of tables (per database) that some modelled view resolves to."""
    a = access.dropDuplicates(["query_id"])
    tables = a.select(F.explode(F.transform("base_objects_accessed", lambda o: o["object_name"])).alias("table")).distinct()
    tables = tables.where(~F.col("table").endswith(VIEW_SUFFIX))
    covered = view_bases(access).select("table").distinct().withColumn("covered", F.lit(True))
    joined = tables.join(covered, "table", "left").withColumn("database", F.split("table", r"\.")[0])
    return joined.groupBy("database").agg(
        F.count(F.lit(1)).cast(LongType()).alias("tables"),
        F.count_if(F.col("covered").isNotNull()).cast(LongType()).alias("covered_tables"),
    ).withColumn("coverage_pct", F.round(F.col("covered_tables") * 100.0 / F.col("tables"), 1)).orderBy("database")


# Default weights of the ranking signals (they sum to 1).
RANK_WEIGHTS = {"relevance": 0.4, "authority": 0.3, "popularity": 0.2, "freshness": 0.1}
AUTHORITY = {"semantic_view": 1.0, "view": 0.6, "table": 0.3}


def rank_assets(popularity: DataFrame, modelled: DataFrame, requests: DataFrame, as_of, k: int = 5,
                weights: dict[str, float] = RANK_WEIGHTS) -> DataFrame:
    """Rank assets per request by a weighted sum of normalized relevance, authority, popularity, freshness.

    Relevance is the share of request terms found among the asset name's
    parts; authority favours modelled (semantic) views, then views, then
    tables; popularity is queries relative to the most-queried candidate of
    the request; freshness decays with days since last access.
    """
    end = as_datetime(as_of)
    assets = popularity.join(modelled.select(F.col("view").alias("object_name"), F.lit(True).alias("modelled")).distinct(),
                             "object_name", "left")
    assets = assets.withColumn("parts", F.split(F.lower("object_name"), r"[._]"))
    kind = (
        F.when(F.col("modelled"), F.lit(AUTHORITY["semantic_view"]))
        .when(F.col("object_name").endswith(VIEW_SUFFIX), F.lit(AUTHORITY["view"]))
        .otherwise(F.lit(AUTHORITY["table"]))
    )
    terms = requests.select("request_id", F.array_distinct(F.split(F.lower("query"), r"[^\p{L}\p{N}]+")).alias("terms"))
    terms = terms.withColumn("terms", F.filter("terms", lambda t: t != ""))
    term_rows = terms.select("request_id", F.size("terms").alias("n_terms"), F.explode("terms").alias("term"))
    part_rows = assets.select("object_name", F.explode(F.array_distinct("parts")).alias("term"))
    matches = term_rows.join(part_rows, "term").groupBy("request_id", "n_terms", "object_name").agg(
        F.count(F.lit(1)).alias("hits")
    )
    cand = matches.join(assets, "object_name").withColumn("relevance", F.col("hits") / F.col("n_terms"))
    days_since = F.timestamp_diff("SECOND", F.col("last_access"), ts_lit(end)) / 86400.0
    w = Window.partitionBy("request_id")
    scored = cand.select(
        "request_id",
        "object_name",
        "relevance",
        kind.alias("authority"),
        (F.col("queries") / F.max("queries").over(w)).cast(DoubleType()).alias("popularity"),
        (1.0 / (1.0 + F.greatest(days_since, F.lit(0.0)))).alias("freshness"),
    )
    total = sum(F.lit(wt) * F.col(name) for name, wt in weights.items())
    ranked = scored.withColumn("score", F.round(total, 6))
    order = Window.partitionBy("request_id").orderBy(F.col("score").desc(), "object_name")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast(IntegerType())
    )


AGGREGATE_PATTERN = r"(?i)\b(sum|avg|count|min|max)\s*\(\s*(distinct\s+)?([A-Za-z_][A-Za-z0-9_]*)\s*\)"
FROM_PATTERN = r"(?i)\bfrom\s+([A-Za-z0-9_.]+)"
WHERE_PATTERN = r"(?i)\bwhere\b(.*?)(\bgroup\s+by\b|\border\s+by\b|\blimit\b|;|$)"
# A comparison with a date, with the AND that follows it.
TIME_RANGE_PATTERN = r"[a-z_][a-z0-9_.]*\s*(?:>=|<=|<>|=|<|>|between)\s*(?:date\s*|timestamp\s*)?'\d{4}-\d\d-\d\d[^']*'(?:\s*and\s*'\d{4}-\d\d-\d\d[^']*')?(?:\s*and\b)?"
FILTER_COLUMN_PATTERN = r"(?i)\b([A-Za-z_][A-Za-z0-9_]*)\s*(=|>=|<=|<>|!=|<|>|\blike\b|\bin\b|\bbetween\b)"


def metric_definitions(queries: DataFrame) -> DataFrame:
    """Metric definitions found in query text, one row per (team, metric, definition).

    The team is the role that ran the query; the metric is the aggregated
    column of the table read (``table.column``); the definition is the
    aggregate expression together with the query's filter, as written.
    """
    q = queries.dropDuplicates(["query_id"]).select(
        F.col("role_name").alias("team"),
        F.regexp_extract("query_text", FROM_PATTERN, 1).alias("source"),
        F.trim(F.regexp_extract("query_text", WHERE_PATTERN, 1)).alias("filter"),
        F.explode(F.regexp_extract_all("query_text", F.lit(AGGREGATE_PATTERN), 0)).alias("aggregate"),
    )
    column = F.upper(F.regexp_extract("aggregate", AGGREGATE_PATTERN, 3))
    definition = F.when(F.col("filter") == "", F.col("aggregate")).otherwise(
        F.concat_ws(" WHERE ", F.col("aggregate"), F.col("filter"))
    )
    return q.select(
        "team", F.concat_ws(".", F.upper("source"), column).alias("metric_name"), definition.alias("definition")
    ).distinct()


def normalize_definition(col) -> F.Column:
    """What a definition computes: lower case, without white space and comparisons with dates, which change by the day."""
    without_times = F.regexp_replace(F.lower(col), TIME_RANGE_PATTERN, " ")
    joined = F.regexp_replace(F.regexp_replace(without_times, r"\bwhere\s+(?:and\b|$)|(?:\s+and)+\s*$", " where "), r"\s*\bwhere\s*$", "")
    return F.regexp_replace(joined, r"\s+", "")


def definition_conflicts(definitions: DataFrame) -> DataFrame:
    """Metric names defined differently (after case and space normalization) by more than one team."""
    d = definitions.withColumn("normalized", normalize_definition(F.col("definition")))
    per_def = d.groupBy("metric_name", "normalized").agg(F.array_sort(F.collect_set("team")).alias("def_teams"))
    g = per_def.groupBy("metric_name").agg(
        F.count(F.lit(1)).cast(LongType()).alias("definitions"),
        F.size(F.array_distinct(F.flatten(F.collect_list("def_teams")))).cast(LongType()).alias("teams"),
        F.array_sort(F.collect_list("normalized")).alias("variants"),
    )
    return g.where((F.col("definitions") > 1) & (F.col("teams") > 1)).orderBy(F.col("definitions").desc(), "metric_name")


def query_terms_in_use(queries: DataFrame) -> DataFrame:
    """Metrics (aggregated columns) and filters (filtered columns) used by queries, with use counts."""
    q = queries.dropDuplicates(["query_id"])
    metrics = q.select(
        "query_id", "query_text",
        F.explode(F.array_distinct(F.transform(F.regexp_extract_all("query_text", F.lit(AGGREGATE_PATTERN), 3), lambda c: F.upper(c)))).alias("name"),
    ).withColumn("kind", F.lit("metric"))
    where = F.regexp_extract("query_text", WHERE_PATTERN, 1)
    filters = q.select(
        "query_id", "query_text",
        F.explode(F.array_distinct(F.transform(F.regexp_extract_all(where, F.lit(FILTER_COLUMN_PATTERN), 1), lambda c: F.upper(c)))).alias("name"),
    ).withColumn("kind", F.lit("filter"))
    both = metrics.unionByName(filters)
    return both.groupBy("kind", "name").agg(
        F.count(F.lit(1)).cast(LongType()).alias("uses"), F.min("query_text").alias("example")
    )
