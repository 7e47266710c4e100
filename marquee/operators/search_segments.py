"""A saved search index made of immutable segments.

Each batch of documents becomes one segment, which is written once and never changed:

* ``docs``: the documents with their filter attributes, boundary and terms in text order;
* ``blocks``: for each term, its documents in blocks of similar weight, each with the
  highest term frequency and the shortest length in it, foldered by a hash of the term;
* ``marks``: ids of the documents that the batch changed or deleted.  They hide every
  version of these documents in earlier segments;
* ``terms`` and ``corpus``: by how much the batch changed document frequencies, document
  counts and lengths.

A version of the index lists its segments.  Writing a batch therefore costs as much as the
batch, and ``merge_segments`` folds many segments into one whenever that suits.

A search reads the blocks of its own terms only.  The highest score that any posting of a
block can reach follows from its two bounds, so blocks whose documents cannot get among the
best ``k``, whatever the other terms add, are passed over.  The result is the same as with all.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import search as S
from marquee.session import scratch_path
from marquee.sources import files

TERMS_IN_FOLDER = 20_000_000  # about so many postings lie in one folder of blocks
MARGIN = 1e-5  # scores are compared after rounding
STATISTICS = {"terms": "_b string, term string, df long", "corpus": "_b string, docs long, length long"}


def _contribution(tf: Column, dl: Column) -> Column:
    """What a term adds to a document's score; ``idf`` and ``avgdl`` come with the request's terms."""
    tf = tf.cast("double")
    return F.col("idf") * tf * (S.K1 + 1) / (tf + S.K1 * (1 - S.B + S.B * dl / F.col("avgdl")))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


@dataclass(frozen=True)
class StoredIndex:
    """One version of a saved index; ``segments`` are (path, number of block folders), oldest first."""

    spark: SparkSession
    segments: tuple[tuple[str, int], ...]
    attributes: tuple[str, ...]
    boundary: str | None = None

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(STATISTICS[table]).parquet(*[f"{path}/{table}" for path, _ in self.segments])

    def _live(self, rows: DataFrame, number: int) -> DataFrame:
        """Rows of a segment without the documents that later ones replace."""
        later = [self.spark.read.parquet(f"{path}/marks") for path, _ in self.segments[number + 1 :]]
        return rows.join(_union(later).distinct(), "doc_id", "left_anti") if later else rows

    @property
    def docs(self) -> DataFrame:
        return _union([self._live(self.spark.read.parquet(f"{path}/docs"), i) for i, (path, _) in enumerate(self.segments)])

    def _corpus(self) -> DataFrame:
        """Documents and their mean length: one row for each boundary."""
        totals = self._read("corpus").groupBy("_b").agg(F.sum("docs").alias("n_docs"), F.sum("length").alias("length"))
        return totals.where("n_docs > 0").select("_b", "n_docs", (F.col("length") / F.col("n_docs")).alias("avgdl"))

    def tables(self) -> S.SearchIndex:
        """The index as plain tables of documents, postings and statistics."""
        flat = [
            self._live(self.spark.read.parquet(f"{path}/blocks").select("_b", "term", F.explode("postings").alias("p")).select("_b", "term", "p.*"), i)
            for i, (path, _) in enumerate(self.segments)
        ]
        return S.SearchIndex(
            self.docs.drop("words"), _union(flat).select("doc_id", "term", "tf", "dl", "_b"),
            self._read("terms").groupBy("_b", "term").agg(F.sum("df").alias("df")).where("df > 0"),
            self._corpus(), self.attributes, self.boundary,
        )

    def _weighted_terms(self, requests: DataFrame, key: list[str], query_col: str, boundary_col: str | None) -> DataFrame:
        """Each request's terms with their weights: written, so that the planner knows that they are few."""
        corpus = self._corpus()
        terms = S.request_terms(requests, key, query_col, boundary_col).join(self._read("terms"), ["_b", "term"])
        terms = terms.groupBy(*key, "_b", "term").agg(F.sum("df").alias("df")).join(F.broadcast(corpus), "_b")
        idf = F.log(1 + (F.col("n_docs") - F.col("df") + 0.5) / (F.col("df") + 0.5))
        return self._saved(terms.where("df > 0").select(*key, "_b", "term", idf.alias("idf"), "avgdl"), "request-terms")

    def _saved(self, rows: DataFrame, purpose: str) -> DataFrame:
        path = scratch_path(self.spark, purpose)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _blocks(self, terms: DataFrame) -> DataFrame:
        """The blocks of the requested terms, with the highest score a posting in each can add."""
        parts = []
        for i, (path, folders) in enumerate(self.segments):
            # The comparison lets Spark read the terms' folders alone.
            wanted = terms.where("idf > 0").withColumn("folder", _folder(folders))
            blocks = self.spark.read.parquet(f"{path}/blocks").join(wanted, ["folder", "_b", "term"])
            parts.append(blocks.withColumn("segment", F.lit(i)))
        return _union(parts).withColumn("bound", _contribution(F.col("most_tf"), F.col("least_dl")))

    def _postings(self, blocks: DataFrame, key: list[str]) -> DataFrame:
        """Scores that the blocks' postings add: one row for each request, term and live document."""
        flat = blocks.select(*key, "segment", "idf", "avgdl", F.explode("postings").alias("p")).select("*", "p.*")
        flat = flat.select(*key, "segment", "doc_id", _contribution(F.col("tf"), F.col("dl")).alias("score"))
        if len(self.segments) == 1:
            return flat
        return _union([self._live(flat.where(F.col("segment") == i), i) for i in range(len(self.segments))])

    def scores(self, requests: DataFrame, key: list[str], query_col: str = "query", boundary_col: str | None = None) -> DataFrame:
        """BM25 score of every (request, document) that share a term."""
        blocks = self._blocks(self._weighted_terms(requests, key, query_col, boundary_col))
        return self._postings(blocks, key).groupBy(*key, "doc_id").agg(F.sum("score").alias("score"))

    def needed_blocks(self, terms: DataFrame, key: list[str], k: int, allowed: DataFrame | None = None) -> DataFrame:
        """The blocks that may hold one of the best ``k`` documents of a request.

        The ``k`` most promising blocks of a request give a score that its last hit reaches at
        least.  A block counts if its bound and the best that the request's other terms can add
        come up to it.
        """
        blocks = self._blocks(terms)
        rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("bound"), "term"))
        first = self._postings(blocks.withColumn("rank", rank).where(F.col("rank") <= k), key)
        if allowed is not None:
            first = first.join(allowed, "doc_id", "left_semi")
        first = first.groupBy(*key, "doc_id").agg(F.sum("score").alias("score"))
        rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score")))
        reached = first.withColumn("rank", rank).where(F.col("rank") == k).select(*key, F.col("score").alias("reached"))
        tops = blocks.groupBy(*key, "term").agg(F.max("bound").alias("top"))
        others = F.sum("top").over(Window.partitionBy(*key)) - F.col("top")
        limits = tops.withColumn("others", others).join(reached, key, "left")
        least = F.coalesce(F.col("reached"), F.lit(0.0)) - F.col("others") - MARGIN
        limits = self._saved(limits.select(*key, "term", least.alias("least")), "search-limits")
        return blocks.join(limits, [*key, "term"]).where("bound >= least")

    def search(self, requests: DataFrame, k: int, key: list[str], query_col: str = "query", where: Column | None = None,
               boundary_col: str | None = None) -> DataFrame:
        """The best ``k`` documents of each request: ``key``, rank, doc_id and score."""
        allowed = None if where is None else self.docs.where(where).select("doc_id")
        blocks = self.needed_blocks(self._weighted_terms(requests, key, query_col, boundary_col), key, k, allowed)
        scores = self._postings(blocks, key).groupBy(*key, "doc_id").agg(F.sum("score").alias("score"))
        if allowed is not None:
            scores = scores.join(allowed, "doc_id", "left_semi")
        return S.top_k(scores, key, k).select(*key, "rank", "doc_id", "score")


def _folder(folders: int) -> Column:
    return F.pmod(F.xxhash64("term"), F.lit(folders)).cast("int")


def _log_class(value: Column, steps: int) -> Column:
    return F.floor(F.log2(F.greatest(value, F.lit(1))) * steps)


def _write_segment(docs: DataFrame, path: str, marks: DataFrame, replaced: DataFrame | None, terms_in_folder: int) -> tuple[str, int]:
    """Write ``docs`` (doc_id, attributes, _b, words, dl); ``replaced`` are the live documents that ``marks`` hide."""
    spark = docs.sparkSession
    docs.write.parquet(f"{path}/docs")
    marks.write.parquet(f"{path}/marks")
    docs = spark.read.schema(docs.schema).parquet(f"{path}/docs")
    folders = 1 + (docs.agg(F.sum("dl")).first()[0] or 0) // terms_in_folder
    postings = docs.select("doc_id", "_b", "dl", F.explode("words").alias("term")).groupBy("doc_id", "_b", "dl", "term").agg(F.count("*").cast("int").alias("tf"))
    # Parting a block by task keeps those of common terms small.
    postings = postings.withColumn("task", F.spark_partition_id())
    blocks = postings.groupBy("_b", "term", _log_class(F.col("tf"), 2), _log_class(F.col("dl"), 1), "task").agg(
        F.max("tf").alias("most_tf"), F.min("dl").alias("least_dl"), F.collect_list(F.struct("doc_id", "tf", "dl")).alias("postings")
    )
    blocks = blocks.select("_b", "term", "most_tf", "least_dl", "postings", _folder(folders).alias("folder"))
    blocks.repartition("folder", "_b", "term").sortWithinPartitions("folder", "_b", "term").write.partitionBy("folder").parquet(f"{path}/blocks")
    changes = docs.select("_b", "dl", "words", F.lit(1).alias("sign"))
    if replaced is not None:
        changes = changes.unionByName(replaced.select("_b", "dl", "words", F.lit(-1).alias("sign")))
    terms = changes.select("_b", "sign", F.explode(F.array_distinct("words")).alias("term")).groupBy("_b", "term").agg(F.sum("sign").alias("df"))
    terms.where("df != 0").write.parquet(f"{path}/terms")
    changes.groupBy("_b").agg(F.sum("sign").alias("docs"), F.sum(F.col("sign") * F.col("dl")).alias("length")).write.parquet(f"{path}/corpus")
    return path, folders


def _commit(spark: SparkSession, root: str, version: str, segments: list[tuple[str, int]]) -> None:
    rows = [(i, path, folders) for i, (path, folders) in enumerate(segments)]
    files.write_once(spark.createDataFrame(rows, "number int, path string, folders int").coalesce(1), f"{root}/versions", version)


def _version(number: int) -> str:
    return f"v-{number:012d}"


def _newest(spark: SparkSession, root: str) -> str | None:
    versions = f"{root}/versions"
    return max((name for name in files.list_children(spark, versions) if files.complete(spark, f"{versions}/{name}")), default=None)


def open_index(spark: SparkSession, root: str, attributes: list[str], boundary: str | None = None) -> StoredIndex | None:
    """The newest version of the index under ``root``, if there is one."""
    newest = _newest(spark, root)
    if newest is None:
        return None
    listed = sorted(spark.read.parquet(f"{root}/versions/{newest}").collect())
    return StoredIndex(spark, tuple((path, folders) for _, path, folders in listed), tuple(attributes), boundary)


def add_segment(root: str, number: int, docs: DataFrame, id_col: str, text_col: str, attributes: list[str], boundary: str | None = None,
                deletes: DataFrame | None = None, terms_in_folder: int = TERMS_IN_FOLDER) -> StoredIndex:
    """Write a batch of new and changed documents, and of ids to delete, as version ``number`` of the index.

    Only the batch is tokenized and written.  A version that exists stays as it is, so a batch
    may be repeated.  Batches come one after another, with rising numbers; each holds a
    document once.  Attributes that the documents lack are refused.
    """
    spark = docs.sparkSession
    if files.complete_child(spark, f"{root}/versions", _version(number)):
        return open_index(spark, root, attributes, boundary)
    S.check_attributes(docs, attributes, boundary)
    words = docs.select(
        F.col(id_col).alias("doc_id"), *[c for c in dict.fromkeys(attributes) if c != id_col],
        (F.col(boundary).cast("string") if boundary else F.lit(S.ALL)).alias("_b"), F.coalesce(S.tokens(F.col(text_col)), F.array()).alias("words"),
    ).withColumn("dl", F.size("words"))
    marks = docs.select(F.col(id_col).alias("doc_id"))
    if deletes is not None:
        marks = marks.unionByName(deletes.select(F.col(id_col).alias("doc_id"))).distinct()
    before = open_index(spark, root, attributes, boundary)
    replaced = before.docs.join(marks, "doc_id", "left_semi") if before else None
    segment = _write_segment(words, _new_segment(root), marks, replaced, terms_in_folder)
    _commit(spark, root, _version(number), [*(before.segments if before else ()), segment])
    return open_index(spark, root, attributes, boundary)


def _new_segment(root: str) -> str:
    """A new folder under ``root``: an interrupted attempt is left in place and ignored."""
    return f"{root}/segments/{uuid.uuid4().hex}"


def merge_segments(root: str, index: StoredIndex, terms_in_folder: int = TERMS_IN_FOLDER) -> StoredIndex:
    """Fold the segments of the newest version into one; texts are not tokenized again, and older versions stay readable."""
    newest, none = _newest(index.spark, root), index.docs.select("doc_id").limit(0)
    merged = _write_segment(index.docs, _new_segment(root), none, None, terms_in_folder)
    # A full stop sorts after the hyphen of the version that was merged, and before the next number.
    _commit(index.spark, root, f"{newest[: len(_version(0))]}.merged", [merged])
    return open_index(index.spark, root, list(index.attributes), index.boundary)
