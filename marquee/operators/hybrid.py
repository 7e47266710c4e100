"""Keyword and vector search fused by reciprocal rank, exact over both full rankings.

A document's fused score is the sum of ``1 / (rank_offset + rank)`` over the keyword and the
vector ranking of the documents that a request may see.  Neither ranking is sorted beyond its
first ``rank_offset + 2 * k`` documents: one that leads neither scores less than ``2 / (2 *
rank_offset + 2 * k)``, which the first ``k`` of either ranking reach.  Of the leaders, only those
that may still be among the best ``k`` get their exact rank in the other ranking, by counting
the documents before them.  Requests and documents meet on account ids before anything is
scored, so the work grows with the documents that requests may see, not with all that share a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from marquee.operators import search as S
from marquee.operators.search import SCORE_DECIMALS, top_k
from marquee.session import scratch_path


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, v: total + v)


def _with_length(table: DataFrame, name: str) -> DataFrame:
    """The column ``vector`` as doubles under ``name``, with its length: null unless that is positive and finite."""
    v = table.withColumn(name, F.col("vector").cast("array<double>")).drop("vector")
    length = F.sqrt(_dot(F.col(name), F.col(name)))
    return v.withColumn(f"{name}_length", F.when((length > 0) & (length < float("inf")), length))


def allowed_scores(index, doc_vectors: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Keyword (BM25) and vector (cosine) score of each request and each document that shares one of its accounts.

    Documents take the weights of their words along to the requests of their accounts, so no
    pair is made that the request may not see.  ``keyword`` is null where no word is shared;
    ``vector`` where either vector is null, zero or not finite, or their lengths differ.
    """
    tables = index.tables()
    asked = _with_length(requests.select(key, "vector", "accounts", F.array_distinct(S.tokens(F.col("query"))).alias("terms")), "rv")
    wanted = asked.select(F.explode("terms").alias("term")).distinct()
    weights = tables.scored_postings().join(wanted, "term", "left_semi").withColumn("weight", S.bm25_weight(tables))
    words = weights.groupBy("doc_id").agg(F.collect_list(F.struct("term", "weight")).alias("words"))
    docs = tables.docs.select("doc_id", "authorized_ids").join(words, "doc_id", "left")
    docs = docs.join(_with_length(doc_vectors.select("doc_id", "vector"), "dv"), "doc_id", "left")
    pairs = docs.withColumn("account", F.explode(F.array_distinct("authorized_ids"))).join(
        asked.withColumn("account", F.explode(F.array_distinct("accounts"))), "account"
    )
    # Of several shared accounts only the first gives a pair.
    once = F.col("account") == F.array_min(F.array_intersect("authorized_ids", "accounts"))
    shared = F.filter("words", lambda word: F.array_contains("terms", word["term"]))
    keyword = F.when(F.size(shared) > 0, F.aggregate(shared, F.lit(0.0), lambda total, word: total + word["weight"]))
    cosine = F.when(F.size("dv") == F.size("rv"), _dot(F.col("dv"), F.col("rv")) / (F.col("dv_length") * F.col("rv_length")))
    return pairs.where(once).select(key, "doc_id", keyword.alias("keyword"), cosine.alias("vector"))


def _ranks(scores: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Ranks of the ``wanted`` (``key``, doc_id) in the full ranking of ``scores``: one more than the documents before them."""
    place = F.struct((-F.col("score")).alias("score"), "doc_id")
    placed = scores.select(key, "doc_id", place.alias("place"))
    cuts = placed.join(wanted, [key, "doc_id"]).groupBy(key).agg(F.sort_array(F.collect_list("place")).alias("cuts"))
    slot = F.size(F.filter("cuts", lambda cut: cut <= F.col("place")))
    counts = placed.join(cuts, key).where(F.col("place") < F.element_at("cuts", -1)).groupBy(key, slot.alias("slot")).agg(
        F.count("*").alias("docs")
    )
    before = F.coalesce(F.sum("docs").over(Window.partitionBy(key).orderBy("slot")), F.lit(0))
    listed = cuts.select(key, F.posexplode("cuts").alias("slot", "place"))
    return listed.join(counts, [key, "slot"], "left").select(key, "place.doc_id", (before + 1).alias("rank"))


def fuse(keyword: DataFrame, vector: DataFrame, key: str, k: int, rank_offset: int = 60) -> DataFrame:
    """The best ``k`` documents of each request by reciprocal ranks in both rankings, ties to the smaller doc_id.

    Both frames hold ``key``, doc_id and score, each pair once; within a ranking equal scores
    (to six decimals) go by doc_id.
    """
    depth = rank_offset + 2 * k
    names = ("keyword", "vector")
    rankings = [r.withColumn("score", F.round("score", SCORE_DECIMALS)) for r in (keyword, vector)]
    leaders = [top_k(r, [key], depth).select(key, "doc_id", F.col("rank").alias(name)) for name, r in zip(names, rankings)]
    found = leaders[0].join(leaders[1], [key, "doc_id"], "full")

    def part(rank: Column) -> Column:
        return F.lit(1.0) / (rank + rank_offset)

    least = sum((F.coalesce(part(F.col(n)), F.lit(0.0)) for n in names), F.lit(0.0))
    most = sum((F.coalesce(part(F.col(n)), part(F.lit(depth + 1))) for n in names), F.lit(0.0))
    by_least = Window.partitionBy(key).orderBy(F.desc("least"))
    whole = by_least.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = found.withColumn("least", least).withColumn("bar", F.coalesce(F.nth_value("least", k).over(whole), F.lit(0.0)))
    # At most 2 * depth rows for each request; saved, as both counts and the result read them.
    path = scratch_path(found.sparkSession, "hybrid-leaders")
    found.where(most >= F.col("bar")).select(key, "doc_id", *names).write.parquet(path)
    found = saved = found.sparkSession.read.parquet(path)
    for name, ranking in zip(names, rankings):
        exact = _ranks(ranking, saved.where(F.col(name).isNull()).select(key, "doc_id"), key).withColumnRenamed("rank", "exact")
        found = found.join(exact, [key, "doc_id"], "left").withColumn(name, F.coalesce(name, "exact")).drop("exact")
    order = Window.partitionBy(key).orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("score", least).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(key, F.col("rank").cast(IntegerType()), "doc_id", F.round("score", SCORE_DECIMALS).cast(DoubleType()).alias("score"))


def hybrid_search(index, doc_vectors: DataFrame, requests: DataFrame, key: str, k: int, rank_offset: int = 60) -> DataFrame:
    """Keyword and vector retrieval of the documents that each request may see.

    ``requests`` has ``key``, ``query`` (text), ``vector`` and ``accounts``; a document may be seen
    if its ``authorized_ids`` share an account.  Null or empty lists allow nothing.
    """
    # One row for each document that a request may see; saved, as both rankings read them several times.
    path = scratch_path(requests.sparkSession, "hybrid-scores")
    allowed_scores(index, doc_vectors, requests, key).write.parquet(path)
    scores = requests.sparkSession.read.parquet(path)
    keyword, vector = (scores.select(key, "doc_id", F.col(name).alias("score")).where("score IS NOT NULL") for name in ("keyword", "vector"))
    return fuse(keyword, vector, key, k, rank_offset)
