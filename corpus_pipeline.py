"""From raw documents to training batches, one written table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import duplicates, language, mixing, near_duplicates, packing
from marquee.llm.jobs import held_out
from marquee.llm.storage import Workspace
from marquee.llm.text import word_count


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without any language (null, or without a letter) and name the language where it is missing.

    Without labelled texts to learn from, missing languages stay null.
    """
    model = language.fit_filter(docs.where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predict = language.predictor(docs, model)
    guessed = docs.select(F.struct("*").alias("row"), predict(F.col("text"))["lang"].alias("guess")).where(F.col("guess") != language.UNKNOWN)
    named = {"lang": F.coalesce("row.lang", "guess")}
    return guessed.select(*[named.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_exact_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return duplicates.drop_repeats(docs)


def drop_near_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for: not at all, once or twice.

    The mix is drawn on ids and lengths.  Sources whose documents are all taken equally often
    stay where they are; only the texts of the others are shuffled, once, to meet their draw.
    Rows repeated in full are taken equally often.
    """
    key = F.xxhash64("doc_id", "source", "text").alias("key")
    sized = docs.select("doc_id", "source", key, word_count(F.coalesce("text", F.lit(""))).alias("words"))
    mixed = mixing.mix_sources(sized, "words")
    # One row for each source, which the driver holds in the mix as well: small enough to broadcast.
    spread = mixed.groupBy("source").agg(F.min("copies").alias("copies"), F.max("copies").alias("most"))
    whole = spread.where("copies = most").select("source", "copies").collect()
    even = F.broadcast(spark.createDataFrame(whole, "name string, copies int"))
    same = F.col("source").eqNullSafe(F.col("name"))
    rows = docs.select(F.struct("*").alias("row"), "source", key)
    alike = rows.join(even, same).select("row", "copies")
    draws = mixed.join(even, same, "left_anti").groupBy("key").agg(F.max("copies").alias("copies"))
    drawn = rows.join(even, same, "left_anti").join(draws, "key").select("row", "copies")
    taken = alike.unionByName(drawn).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Batches of similar lengths over all documents."""
    return packing.pack(docs.select("doc_id", word_count(F.coalesce("text", F.lit(""))).alias("words")), "words")


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_exact_repeats),
    ("near duplicates", drop_near_repeats),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs, space = spark.read.parquet(f"{folder}/documents.parquet"), Workspace(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = space.save(stage(spark, docs, folder), f"stage{i}")
        space.drop(f"stage{i - 1}")
    return docs
