"""Jobs over the tables of a folder: one for each operator, with production settings.

Each takes a session and a folder that holds one Parquet table per name, works on the
whole table and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import duplicates, language, mixing, near_duplicates, packing, periodic, phrases, pieces, privacy, shards, token_files, vectors, warc
from marquee.llm.storage import Workspace
from marquee.llm.text import word_count

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in eight shards of near-equal bytes, with a checksum of the text that arrived."""
    placed = shards.shard_by_bytes(_documents(spark, folder), shards=8)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def held_out() -> F.Column:
    """A quarter of the documents, by a checksum of the id, that language models are never fitted on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, folder)
    predict = language.predictor(docs, language.fit_filter(docs.where(~held_out())))
    guessed = docs.select("doc_id", held_out().alias("held_out"), predict(F.col("text")).alias("guess"))
    return guessed.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates.find_near_duplicates(_documents(spark, folder), words=3, percent=85)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words to take from each document so that every source meets its target."""
    sized = _documents(spark, folder).select("doc_id", "source", word_count(F.coalesce("text", F.lit(""))).alias("size"))
    mixed = mixing.mix_sources(sized, "size")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all spans."""
    clean = privacy.sanitise(_documents(spark, folder))

    def places(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return clean.select(
        "doc_id", *map(count, privacy.PATTERNS), F.sha2(places(F.col("found")).cast("binary"), 256).alias("base_sha256"),
        places(F.concat("found", "terms")).alias("spans"),
    )


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vectors.nearest(rows, rows.where("vec_id % 50 = 0"), k=5)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to seekable archives, as read back from them."""
    space = Workspace(spark, "archives")
    index = space.save(warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), f"{space.path}/bundles"), "index")
    return warc.read_archives(index)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written to token-id files, as read back from them.

    The tokenizer comes from the folder that TOKENIZER_DIR names.
    """
    space = Workspace(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_files.read_token_index(token_files.write_token_files(_documents(spark, folder), f"{space.path}/files", tokenizer, END_ID))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 closest phrases of each language, of those that occur at least 100 times."""
    return phrases.find_phrases(_documents(spark, folder), least=100, most=2000)


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text they decode to, as digests.

    The model comes from the folder that TOKENIZER_DIR names.
    """
    encoded = _documents(spark, folder).select("doc_id", pieces.round_trip(spark, pieces.model_path())(F.col("text")).alias("both")).select("doc_id", "both.*")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every document (doc_id, text): how many, the longest one, and digests of all and of the collapsed text.

    Of equally long runs the first counts, then that with the smaller period.
    """
    found = docs.select("doc_id", periodic.run_finder()(F.col("text")).alias("found")).select("doc_id", "found.*")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    best = found.withColumn("best", F.array_max(order))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def find_exact_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Which of several equal texts stays, for every document."""
    return duplicates.find_repeats(_documents(spark, folder))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in batches of similar lengths, counted in words."""
    return packing.pack(_documents(spark, folder).select("doc_id", word_count(F.coalesce("text", F.lit(""))).alias("words")), "words")
