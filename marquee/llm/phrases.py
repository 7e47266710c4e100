"""Phrases whose words occur together more often than their parts would by chance.

Counting takes two passes over the texts.  The first counts pairs of neighbouring words
by hash, and a Bloom filter remembers those that are frequent enough.  The second follows
each word only as long as its pairs pass the filter, so a phrase that cannot be frequent is
never built, and counts what it finds; a phrase occurs as often as the phrases that begin
with it.  More pairs pass a full filter, which costs time and leaves the counts exact.

The counts are then kept as two sorted streams.  In prefix order every phrase follows the
phrases it begins with, so their counts are the latest ones of each length; in suffix order
(words reversed) the same holds for the phrases it ends with.  Merging both streams gives
each phrase the counts of all its left and right parts, and shows whether a longer phrase
occurs just as often, without a look-up of any part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.bloom import member_filter
from marquee.llm.storage import Workspace
from marquee.llm.text import SPACE, hash_ranges, mix, segments, text_bytes, text_starts, word_edges

LONGEST = 5
SEGMENT_BYTES = 1 << 21
ROWS_AT_ONCE = 1 << 22
UNKNOWN = "und"

# Phrases do not reach across these marks, nor across the end of a line.
ENDS = np.zeros(256, bool)
ENDS[[*b".,;:!?\n\v\f\r"]] = True
GAPS = SPACE | ENDS
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


class _Segment:
    """The words of a piece of a batch: their places, hashes and languages, and which neighbours share a phrase."""

    def __init__(self, raw: np.ndarray, first: np.ndarray):
        self.raw = raw
        self.begin, self.end = word_edges(raw, first, GAPS)
        self.hashes = hash_ranges(raw, self.begin, self.end)
        breaks = np.cumsum(ENDS[raw] | first[:-1])[self.begin]
        self.joined = breaks[1:] == breaks[:-1]
        self.language = np.zeros(len(self.begin), np.int64)
        self.names: list[str] = []

    def salted(self) -> np.ndarray:
        """A hash of each word's language."""
        salts = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in self.names]
        return np.array(salts, np.uint64)[self.language]

    def hash_phrases(self, at: np.ndarray, length: int) -> np.ndarray:
        total = self.salted()[at] if self.names else np.zeros(0, np.uint64)
        for i in range(length):
            total = total + self.hashes[at + i] * _FACTORS[i % len(_FACTORS)] * np.uint64(2 * (i // len(_FACTORS)) + 1)
        return mix(total).view(np.int64)

    def words(self) -> pa.Array:
        """All words in lower case."""
        sizes = self.end - self.begin
        edges = np.zeros(len(self.raw) + 1, np.int8)
        edges[self.begin] += 1
        edges[self.end] -= 1
        letters = LOWER[self.raw[np.cumsum(edges[:-1], dtype=np.int8) > 0]]
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(letters))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[_Segment]:
    """Segments of batches of language and text; none cuts a phrase."""
    for batch in batches:
        languages = pc.dictionary_encode(batch.column(0))
        codes, names = languages.indices.to_numpy(zero_copy_only=False), languages.dictionary.to_pylist()
        data, offsets = text_bytes(batch.column(1))
        for a, b in segments(data, ENDS, SEGMENT_BYTES):
            part = _Segment(data[a:b], text_starts(offsets, a, b))
            part.language, part.names = codes[np.searchsorted(offsets, part.begin + a, side="right") - 1], names
            yield part


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, rows = [np.zeros(0, np.int64)], 0

    def counted() -> pa.RecordBatch:
        return pa.record_batch(list(map(pa.array, np.unique(np.concatenate(waiting), return_counts=True))), ["pair", "times"])

    for part in _segments(batches):
        waiting.append(part.hash_phrases(np.flatnonzero(part.joined), 2))
        rows += len(waiting[-1])
        if rows >= ROWS_AT_ONCE:
            yield counted()
            waiting, rows = waiting[:1], 0
    yield counted()


def _count_phrases(frequent, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _segments(batches):
            words, at = part.words(), np.arange(len(part.begin))
            goes_on = np.zeros(len(at) + 1, bool)
            pairs = np.flatnonzero(part.joined)
            goes_on[pairs[frequent.value.has(part.hash_phrases(pairs, 2))]] = True
            # The empty phrase stands for all words of a language.
            used, times = np.unique(part.language, return_counts=True)
            yield _counts(part, used, pa.array([[]] * len(used), pa.list_(pa.string())), times)
            for length in range(1, longest + 1):
                _, first, times = np.unique(part.hash_phrases(at, length), return_index=True, return_counts=True)
                places = at[first]
                flat = words.take(pa.array((places[:, None] + np.arange(length)).ravel()))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, length), pa.int32()), flat)
                yield _counts(part, part.language[places], lists, times)
                at = at[goes_on[at + length - 1]]

    return run


def _counts(part: _Segment, language: np.ndarray, words: pa.Array, times: np.ndarray) -> pa.RecordBatch:
    names = pa.array(part.names, pa.string()).take(pa.array(language))
    return pa.record_batch([names, words, pa.array(times, pa.int64())], ["lang", "words", "times"])


def count_phrases(docs: DataFrame, space: Workspace, least: int, longest: int = LONGEST) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs: lang, words and times, from ``least`` times on.

    A phrase without words gives all words of its language.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    enough = F.sum("times") >= least
    pairs = texts.mapInArrow(_count_pairs, "pair long, times long").groupBy("pair").agg(enough.alias("frequent")).where("frequent")
    frequent = docs.sparkSession.sparkContext.broadcast(member_filter(space.save(pairs.select("pair"), "pairs")))
    counted = texts.mapInArrow(_count_phrases(frequent, longest), "lang string, words array<string>, times long")
    counts = counted.groupBy("lang", "words").agg(F.sum("times").alias("times"))
    return space.save(counts.where((F.col("times") >= least) | (F.size("words") == 0)), "counts")


def _in_order(counts: DataFrame, words: Column, space: Workspace, name: str, longest: int) -> DataFrame:
    """Counts as a stream sorted by ``words``, with the counts of the shorter phrases that each begins with.

    ``begins`` holds those counts by length, from the phrase without words on, and ``covered``
    says whether a phrase with one more word follows that occurs just as often; if so, it is
    the next in order.  The stream lies in ranges, which can be read side by side: each opens
    with copies of the phrases that its first one begins with.
    """
    order = counts.select("lang", words.alias("words"), "times").repartitionByRange("lang", "words")
    ranges = space.save(order.withColumn("range", F.spark_partition_id()), name)
    first = ranges.groupBy("range").agg(F.min(F.struct("lang", "words")).alias("first")).select("range", "first.*").where("size(words) > 0")
    shorter = first.select("range", "lang", F.explode(F.expr("transform(sequence(0, size(words) - 1), n -> slice(words, 1, n))")).alias("words"))
    opening = shorter.join(ranges.drop("range"), ["lang", "words"])
    along = Window.partitionBy("range").orderBy("lang", "words")
    begins = [F.last(F.when(F.size("words") == n, F.col("times")), ignorenulls=True).over(along) for n in range(longest)]
    following = F.lead(F.struct("lang", F.size("words").alias("size"), "times")).over(along)
    covered = following == F.struct("lang", (F.size("words") + 1).alias("size"), "times")
    return ranges.unionByName(opening).select(
        "lang", "words", "times", F.slice(F.array(*begins), 1, F.size("words")).alias("begins"), F.coalesce(covered, F.lit(False)).alias("covered")
    )


def find_phrases(docs: DataFrame, least: int = 100, most: int = 2000, longest: int = LONGEST) -> DataFrame:
    """The ``most`` closest phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``docs`` needs ``lang`` and ``text``; other columns are ignored.  Phrases have 2 to
    ``longest`` words, in lower case (A-Z), and occur ``a`` times, at least ``least``.  Cutting a
    phrase in two gives parts that occur ``l`` and ``r`` times; with ``n`` words in all, its score
    is 1000 * a * n / (l * r), rounded down, at the cut where that is least (the first of
    equals).  A phrase that lies within a longer one which occurs as often is left out.
    Ties go to the more frequent phrase, then by text.

    Defined cases: a null language is 'und', a null text is empty, repeated rows count each
    time, and a table without frequent phrases gives no rows.
    """
    space = Workspace(docs.sparkSession, "phrases")
    counts = count_phrases(docs, space, least, longest)
    left = _in_order(counts, F.col("words"), space, "by-start", longest).withColumnRenamed("begins", "lefts")
    right = _in_order(counts, F.reverse("words"), space, "by-end", longest).withColumn("words", F.reverse("words")).withColumnRenamed("begins", "rights")
    merged = left.unionByName(right, allowMissingColumns=True).where("size(words) > 1").groupBy("lang", "words")
    phrases = merged.agg(F.max("times").alias("a"), F.max("lefts").alias("lefts"), F.max("rights").alias("rights"), F.max("covered").alias("covered"))
    cuts = F.expr("""transform(sequence(1, size(words) - 1), k -> struct(
        (1000 * cast(a as decimal(19, 0)) * cast(lefts[0] as decimal(19, 0))) div (cast(lefts[k] as decimal(19, 0)) * rights[size(words) - k]) as score,
        k, lefts[k] as l, rights[size(words) - k] as r))""")
    scored = phrases.where("NOT covered").select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", F.array_min(cuts).alias("cut"), F.col("lefts")[0].alias("n")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")).cast("long")
    return scored.withColumn("rank", rank).where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
