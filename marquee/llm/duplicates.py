"""Exact duplicates by two-pass Bloom filtering.

The first pass over the digests finds, with a filter of bounded size, which of them
may be repeated.  In the second pass only those rows are shuffled and grouped; all
others pass straight through.  Texts are equal when they are identical after
removing every space, tab, line feed, vertical tab, form feed and carriage return.

Defined cases, for both functions: a null text counts as empty, and all empty texts
are equal; of equal texts the one with the most characters stays, then the smallest
``doc_id`` (a null one last); an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm import bloom
from marquee.llm.storage import Workspace

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text without white space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


def find_repeats(docs: DataFrame) -> DataFrame:
    """Which document stays for each document: doc_id, keep_id, group_size, kept, text_sha256.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Rows repeated with
    the same id and text count in ``group_size`` and come back once.
    """
    space = Workspace(docs.sparkSession, "repeats")
    digests = space.save(
        docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("chars"), text_digest(F.col("text")).alias("text_sha256")),
        "digests",
    )
    maybe = _maybe_repeated(digests)
    repeated = space.save(digests.where(maybe).groupBy("text_sha256", "doc_id", "chars").agg(F.count("*").alias("rows")), "repeated")
    groups = repeated.groupBy("text_sha256").agg(F.sum("rows").alias("group_size"), F.min(_preference(F.col("chars"))).alias("best"))
    # Written first, so that the join below can split a large group over tasks.
    groups = space.save(groups, "groups")
    grouped = repeated.join(groups, "text_sha256").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), "text_sha256",
    )
    single = digests.where(~maybe).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    return single.unionByName(grouped)


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; exactly one row of each group of equal texts."""
    columns = docs.columns
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id"), F.char_length(F.coalesce("text", F.lit(""))).alias("chars"), text_digest(F.col("text")).alias("text_sha256"))
    maybe = _maybe_repeated(rows)
    best = (
        rows.where(maybe).groupBy("text_sha256")
        .agg(F.min_by("row", _preference(F.col("chars"))).alias("row"))
    )
    return rows.where(~maybe).select("row").unionByName(best.select("row")).select(*[F.col("row")[c].alias(c) for c in columns])


def _preference(chars: Column) -> Column:
    """Sorts first the row that stays."""
    return F.struct((-chars).alias("chars"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("doc_id"))


def _maybe_repeated(digests: DataFrame) -> Column:
    key = F.xxhash64("text_sha256")
    return bloom.repeated(digests.select(key.alias("key")))(key)
