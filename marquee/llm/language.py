"""Language identification with a bit-sliced Bloom filter of letter n-grams.

Every slot of the filter holds one bit for each language, so a single look-up returns
all languages that use an n-gram.  A text is given the language whose bits are set for
the largest share of its n-grams, after taking off what the filter lets through by
chance and relative to the share that is usual for the language.

Fitting uses a bounded sample of labelled texts; predicting reads whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.text import segments, text_bytes

GRAM = 4
FIT_TEXTS = 1000  # texts of each language that the filter is fitted on, on average
GRAMS_PER_LANGUAGE = 2048
SLOTS = 1 << 17
PROBES = 2
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 for anything but letters."""
    return np.fromiter((ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)), np.uint32, 0x110000)


def grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each segment of a batch: hashes of its n-grams, the text each is from, and the texts that have letters.

    An n-gram is GRAM neighbouring characters of a text, inner ones letters, in lower case;
    any run of other characters counts as one gap.
    """
    for a, b in segments(data):
        raw = data[a:b]
        first, last = np.searchsorted(offsets, [a, b], side="right") - 1
        last = min(last, len(offsets) - 2)
        starts = np.cumsum(np.concatenate([[0], (raw & 0xC0) != 0x80]))[np.clip(offsets[first : last + 1] - a, 0, None)]
        letters = _letters()[np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
        text = np.zeros(len(letters), np.int32)
        np.add.at(text, starts[(starts > 0) & (starts < len(letters))], 1)
        text = np.cumsum(text) + first + np.count_nonzero(starts[1:] == 0)
        solid = letters > 0
        keep = np.ones(len(letters), bool)
        keep[1:] = solid[1:] | solid[:-1] | (text[1:] != text[:-1])
        letters, text = letters[keep], text[keep]
        n = max(0, len(letters) - GRAM + 1)
        hashes, whole = np.zeros(n, np.uint64), text[:n] == text[GRAM - 1 :][:n]
        for i in range(GRAM):
            part = letters[i : i + n]
            hashes = hashes * np.uint64(0x100000001B3) + part
            if 0 < i < GRAM - 1:
                whole &= part > 0
        yield hashes[whole], text[:n][whole], np.unique(text[letters > 0])


def _slots(hashes: np.ndarray) -> Iterator[np.ndarray]:
    for i in range(PROBES):
        yield (hashes * np.uint64(0x9E3779B97F4A7C15 + 0x3C6EF372FE94F82A * i & 2**64 - 1)) >> np.uint64(64 - SLOTS.bit_length() + 1)


@dataclass(frozen=True)
class LanguageFilter:
    """``masks`` has one row of 64-bit slots for every 64 languages."""

    languages: list[str]
    masks: np.ndarray
    usual: np.ndarray  # share of a language's own n-grams that are in the filter

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each text: n-grams, n-grams in each language, and whether it has a letter."""
        texts = len(offsets) - 1
        total, hits, lettered = np.zeros(texts, np.int64), np.zeros((len(self.languages), texts), np.int64), np.zeros(texts, bool)
        for hashes, text, with_letters in grams(data, offsets):
            lettered[with_letters] = True
            if not len(hashes):
                continue
            edges = np.searchsorted(text, np.arange(text[0], text[-1] + 2))
            own = slice(text[0], text[-1] + 1)
            total[own] += np.diff(edges)
            slots = list(_slots(hashes))
            for word, masks in enumerate(self.masks):
                found = np.bitwise_and.reduce([masks[s] for s in slots])
                for i in range(64 * word, min(64 * word + 64, len(self.languages))):
                    seen = np.cumsum((found >> np.uint64(i % 64)).astype(np.uint8) & 1, dtype=np.int64)
                    hits[i, own] += np.diff(np.concatenate([[0], seen])[edges])
        return total, hits, lettered

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
        total, hits, lettered = self.counts(data, offsets)
        if not self.languages:
            return [UNKNOWN] * len(total), np.zeros(len(total))
        filled = np.array([np.mean(self.masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(self.languages))])
        chance = (filled**PROBES)[:, None]
        share = (hits - total * chance) / (1 - chance) / np.maximum(total, 1) / self.usual[:, None]
        best = share.argmax(axis=0)
        score = np.where(lettered, np.clip(share.max(axis=0), 0, 1), 0.0)
        return [self.languages[i] if has else UNKNOWN for i, has in zip(best.tolist(), lettered.tolist(), strict=True)], score


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = np.array(batch.column(0).to_pylist(), object)
        for hashes, text, _ in grams(*text_bytes(batch.column(1))):
            for name in set(names[np.unique(text)]):
                seen, times = np.unique(hashes[names[text] == name], return_counts=True)
                yield pa.record_batch([pa.array([name] * len(seen)), pa.array(seen.view(np.int64)), pa.array(times)], ["language", "gram", "times"])


def fit_filter(labelled: DataFrame, texts_per_language: int = FIT_TEXTS) -> LanguageFilter:
    """Fit on ``doc_id``, ``text`` and ``lang``; rows without text or language are left out.

    About ``texts_per_language`` texts of each language are read, chosen by a hash of their id.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = dict(rows.groupBy("lang").count().collect())
    rates = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))]) if sizes else F.create_map()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(draw < rates[F.col("lang")]) if sizes else rows
    counted = sample.select("lang", "text").mapInArrow(_count_grams, "language string, gram long, times long").groupBy("language", "gram").agg(F.sum("times").alias("times"))
    language = Window.partitionBy("language")
    common = (
        counted.withColumn("rank", F.row_number().over(language.orderBy(F.desc("times"), "gram")))
        .withColumn("share", F.col("times") / F.sum("times").over(language)).where(F.col("rank") <= GRAMS_PER_LANGUAGE)
        .select("language", "gram", "share").toPandas()
    )
    languages = sorted(set(common["language"]))
    masks, usual = np.zeros((len(languages) // 64 + 1, SLOTS), np.uint64), np.ones(len(languages))
    for i, name in enumerate(languages):
        own = common[common["language"] == name]
        usual[i] = own["share"].sum()
        for slots in _slots(own["gram"].to_numpy(np.int64).view(np.uint64)):
            masks[i // 64][slots] |= np.uint64(1 << i % 64)
    return LanguageFilter(languages, masks, usual)


def predictor(docs: DataFrame, model: LanguageFilter) -> Callable[[Column], Column]:
    """A column function from a text to ``struct<lang string, score double>``.

    A null text, or one without a letter, is ``und`` with score 0, as is every text if the
    model has no language.  The score is the share of the text's n-grams found in its
    language, relative to that usual for the language, at most 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(*text_bytes(texts))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return lambda text: predict(F.coalesce(text, F.lit("")))
