"""Keyword search as batch joins: an inverted index in DataFrames and BM25 ranking.

The index is three tables -- ``docs`` (one row per document with its filter
attributes and length), ``postings`` (doc, term, tf, dl) and ``term_stats``
(term, df) -- plus a tiny ``corpus`` table (document count and mean length per
boundary).  Search takes a *table* of requests: request terms join the
postings on term, per-document contributions are summed, and a per-request
``row_number <= k`` keeps the best k (Spark pushes that limit below the
shuffle, so only k candidates per request and partition travel).

Document frequencies are an aggregate joined back on the term, so a very
common term is a hot join key that adaptive skew handling splits, instead of
a window partition that one task must hold.

Scoring is BM25 (k1 = 1.2, b = 0.75) with idf = ln(1 + (N - df + 0.5)/(df + 0.5)).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
K1 = 1.2
B = 0.75
SCORE_DECIMALS = 6
ALL = "__all__"


def tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters or digits, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


@dataclass(frozen=True)
class SearchIndex:
    docs: DataFrame
    postings: DataFrame
    term_stats: DataFrame
    corpus: DataFrame
    attributes: tuple[str, ...]
    boundary: str | None = None

    def tables(self) -> SearchIndex:
        """The index as plain tables, which it is already."""
        return self

    def scores(self, requests: DataFrame, key: list[str], query_col: str = "query", boundary_col: str | None = None) -> DataFrame:
        return bm25_scores(self, requests, key, query_col, boundary_col)

    def search(self, requests: DataFrame, k: int, key: list[str], query_col: str = "query", where: Column | None = None,
               boundary_col: str | None = None) -> DataFrame:
        """The best ``k`` documents of each request: ``key``, rank, doc_id and score."""
        scores = self.scores(requests, key, query_col, boundary_col)
        if where is not None:
            scores = scores.join(self.docs.where(where).select("doc_id"), "doc_id", "left_semi")
        return top_k(scores, key, k).select(*key, "rank", "doc_id", "score")

    def scored_postings(self) -> DataFrame:
        """Postings with the document frequency of their term (and boundary)."""
        keys = ["_b", "term"]
        return self.postings.join(self.term_stats, keys).select("doc_id", "term", "tf", "dl", "df", "_b")


def _postings(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    toks = docs.select(F.col(id_col).alias("doc_id"), "_b", tokens(F.col(text_col)).alias("toks"))
    exploded = toks.select("doc_id", "_b", F.size("toks").alias("dl"), F.explode("toks").alias("term"))
    return exploded.groupBy("doc_id", "_b", "term", "dl").agg(F.count(F.lit(1)).cast(IntegerType()).alias("tf")).select(
        "doc_id", "term", F.col("tf"), F.col("dl").cast(IntegerType()), "_b"
    )


def term_statistics(postings: DataFrame) -> DataFrame:
    return postings.groupBy("_b", "term").agg(F.count(F.lit(1)).cast(LongType()).alias("df"))


def corpus_statistics(docs: DataFrame) -> DataFrame:
    return docs.groupBy("_b").agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl"))


def check_attributes(docs: DataFrame, attributes: list[str], boundary: str | None = None) -> None:
    missing = [a for a in [*attributes, *([boundary] if boundary else [])] if a not in docs.columns]
    if missing:
        raise ValueError(f"attributes not in the source: {missing}")


def build_search_index(
    docs: DataFrame, id_col: str, text_col: str, attributes: list[str], boundary: str | None = None
) -> SearchIndex:
    """Index one text column; filter attributes must exist in the source (else ValueError).

    With ``boundary`` set, each boundary value is a separate index: term and
    corpus statistics are computed per boundary, so documents of one boundary
    never affect scores in another.
    """
    check_attributes(docs, attributes, boundary)
    tagged = docs.withColumn("_b", F.col(boundary) if boundary else F.lit(ALL))
    postings = _postings(tagged, id_col, text_col)
    doc_table = tagged.select(
        F.col(id_col).alias("doc_id"),
        *[c for c in dict.fromkeys(attributes) if c != id_col],
        "_b",
        F.coalesce(F.size(tokens(F.col(text_col))), F.lit(0)).cast(IntegerType()).alias("dl"),
    )
    return SearchIndex(
        docs=doc_table,
        postings=postings,
        term_stats=term_statistics(postings),
        corpus=corpus_statistics(doc_table),
        attributes=tuple(attributes),
        boundary=boundary,
    )


def index_postings(index: SearchIndex, extra: list[str] | None = None) -> DataFrame:
    """The postings table with tf, dl and df (and optional document attributes)."""
    out = index.scored_postings()
    if extra:
        out = out.join(index.docs.select("doc_id", *extra), "doc_id")
    return out.select("doc_id", "term", "tf", "dl", "df", *(extra or []))


def request_terms(requests: DataFrame, key: list[str], query_col: str, boundary_col: str | None = None) -> DataFrame:
    b = F.col(boundary_col) if boundary_col else F.lit(ALL)
    return requests.select(*key, b.alias("_b"), F.explode(F.array_distinct(tokens(F.col(query_col)))).alias("term"))


def corpus_constants(index: SearchIndex) -> tuple[Column, Column]:
    """Document count and mean length per boundary as literal expressions.

    The corpus table has one row per boundary (a handful), so it is read on
    the driver and inlined, instead of joining every candidate to it.
    """
    stats = index.corpus.collect()
    if not stats:
        return F.lit(0.0), F.lit(1.0)
    if len(stats) == 1:
        return F.lit(float(stats[0]["n_docs"])), F.lit(float(stats[0]["avgdl"]))
    keys = [F.lit(r["_b"]) for r in stats]
    n_map = F.create_map(*[x for r, k in zip(stats, keys) for x in (k, F.lit(float(r["n_docs"])))])
    dl_map = F.create_map(*[x for r, k in zip(stats, keys) for x in (k, F.lit(float(r["avgdl"])))])
    return n_map[F.col("_b")], dl_map[F.col("_b")]


def bm25_weight(index: SearchIndex) -> Column:
    """What a posting (with the document frequency of its term) adds to the score of its document."""
    n, avgdl = corpus_constants(index)
    df, tf = F.col("df"), F.col("tf").cast(DoubleType())
    idf = F.log(1 + (n - df + 0.5) / (df + 0.5))
    return idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * F.col("dl") / avgdl))


def bm25_scores(index: SearchIndex, requests: DataFrame, key: list[str], query_col: str = "query",
                boundary_col: str | None = None) -> DataFrame:
    """BM25 score of every (request, document) sharing at least one term; score > 0 only."""
    qt = request_terms(requests, key, query_col, boundary_col)
    cand = qt.join(index.postings, ["_b", "term"]).join(index.term_stats, ["_b", "term"])
    scores = cand.groupBy(*key, "doc_id").agg(F.sum(bm25_weight(index)).alias("score"))
    return scores.where(F.col("score") > 0)


def top_k(scores: DataFrame, key: list[str], k: int) -> DataFrame:
    """Best ``k`` documents per request by score (rounded to 6 dp) descending, then doc_id."""
    rounded = scores.withColumn("score", F.round("score", SCORE_DECIMALS))
    w = Window.partitionBy(*key).orderBy(F.col("score").desc(), "doc_id")
    ranked = rounded.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.withColumn("rank", F.col("rank").cast(IntegerType()))


def search(index: SearchIndex, requests: DataFrame, k: int, key: str = "request_id", query_col: str = "query",
           where: Column | None = None) -> DataFrame:
    """The ``k`` most relevant documents per request; ``where`` filters documents before ranking."""
    return index.search(requests, k, [key], query_col, where)


def filter_expression(spec: dict, attributes: tuple[str, ...], array_attributes: tuple[str, ...] = ()) -> Column:
    """Compile a nested filter (``@eq``, ``@contains``, ``@and``, ``@or``, ``@not``) over declared attributes."""
    if len(spec) != 1:
        raise ValueError(f"a filter node has exactly one operator: {spec}")
    (op, arg), = spec.items()
    if op in ("@and", "@or"):
        parts = [filter_expression(s, attributes, array_attributes) for s in arg]
        out = parts[0]
        for p in parts[1:]:
            out = (out & p) if op == "@and" else (out | p)
        return out
    if op == "@not":
        return ~filter_expression(arg, attributes, array_attributes)
    if op in ("@eq", "@contains"):
        (attr, value), = arg.items()
        if attr not in attributes:
            raise ValueError(f"filter on undeclared attribute {attr!r}")
        if op == "@eq":
            return F.coalesce(F.col(attr) == F.lit(value), F.lit(False))
        return F.coalesce(F.array_contains(F.col(attr), F.lit(value)), F.lit(False))
    raise ValueError(f"unknown filter operator {op!r}")


def secure_search(index: SearchIndex, requests: DataFrame, accounts: DataFrame, k: int, caller: str = "caller",
                  acl: str = "authorized_ids") -> DataFrame:
    """Search on behalf of callers, forcing documents whose access list shares one of the caller's accounts.

    Each distinct query is scored once and keeps its best ``k`` documents for every account;
    a caller gets the best of their accounts' lists.  The work grows with the scored
    documents' access lists, never with callers times documents.  Null or empty access lists
    allow nobody; callers with no account get one ``no_account`` row.
    """
    acc = accounts.select(F.col("user_name").alias(caller), "account_id").distinct()
    doc_acl = index.docs.select("doc_id", F.explode(acl).alias("account_id")).distinct()
    scores = index.scores(requests.select("query").distinct(), ["query"])
    for_account = top_k(scores.join(doc_acl, "doc_id"), ["query", "account_id"], k).drop("rank")
    allowed = requests.select(caller, "query").join(acc, caller).join(for_account, ["query", "account_id"]).select(
        caller, "doc_id", "score"
    ).dropDuplicates([caller, "doc_id"])
    hits = top_k(allowed, [caller], k).select(caller, F.lit("ok").alias("status"), "rank", "doc_id", "score")
    has_account = requests.join(acc.select(caller).distinct(), caller, "left_semi")
    refused = requests.join(has_account.select(caller), caller, "left_anti").select(
        caller,
        F.lit("no_account").alias("status"),
        F.lit(None).cast(IntegerType()).alias("rank"),
        F.lit(None).cast(LongType()).alias("doc_id"),
        F.lit(None).cast(DoubleType()).alias("score"),
    )
    return hits.unionByName(refused)


def boundary_search(index: SearchIndex, requests: DataFrame, routes: dict[str, str], k: int, role: str = "role",
                    query_col: str = "query") -> DataFrame:
    """Each role is routed to one boundary's index; unrouted roles are refused (one row per request)."""
    route_df = requests.sparkSession.createDataFrame(list(routes.items()), f"{role} string, _route string")
    routed = requests.join(F.broadcast(route_df), role, "left")
    ok = routed.where(F.col("_route").isNotNull())
    hits = index.search(ok, k, [role, query_col], query_col, boundary_col="_route").select(
        role, query_col, F.lit("ok").alias("status"), "rank", "doc_id", "score"
    )
    refused = routed.where(F.col("_route").isNull()).select(
        role,
        query_col,
        F.lit("refused").alias("status"),
        F.lit(None).cast(IntegerType()).alias("rank"),
        F.lit(None).cast(LongType()).alias("doc_id"),
        F.lit(None).cast(DoubleType()).alias("score"),
    )
    return hits.unionByName(refused)
