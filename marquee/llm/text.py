"""Word and shingle arithmetic on Arrow batches of texts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.  Everything here works on the raw UTF-8 bytes of a whole batch
at once, in segments of bounded size, so one very long text costs no more memory
per byte than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

SEGMENT_BYTES = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)
_POLYNOMIAL = 0xD6E8FEB86659FD93
_EXACT_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES = _EXACT_VALUES.copy()
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash as a-z


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column without nulls, and where each text begins (one more entry than texts)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def segments(data: np.ndarray, gaps: np.ndarray = SPACE, size: int = SEGMENT_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of about ``size`` bytes that end before one of the bytes that ``gaps`` marks; by default, between words."""
    start = 0
    while start < len(data):
        stop = min(start + size, len(data))
        while stop < len(data):
            found = np.flatnonzero(gaps[data[stop : stop + 4096]])
            if len(found):
                stop += int(found[0])
                break
            stop = min(stop + 4096, len(data))
        yield start, stop
        start = stop


def text_groups(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts that have ``size`` bytes at most, or are one longer text."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield start, stop
        start = stop


def word_edges(data: np.ndarray, first: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words; ``first`` marks bytes that open a text (one more entry than bytes)."""
    solid = ~gaps[data]
    before = np.empty(len(data), bool)
    before[0], before[1:] = True, ~solid[:-1]
    after = np.empty(len(data), bool)
    after[-1], after[:-1] = True, ~solid[1:]
    return np.flatnonzero(solid & (before | first[:-1])), np.flatnonzero(solid & (after | first[1:])) + 1


def text_starts(offsets: np.ndarray, start: int, stop: int) -> np.ndarray:
    first = np.zeros(stop - start + 1, bool)
    inside = offsets[np.searchsorted(offsets, start) : np.searchsorted(offsets, stop, side="right")]
    first[inside - start] = True
    return first


def count_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words of each text."""
    before = np.zeros(len(offsets), np.int64)  # words before each text
    for a, b in segments(data):
        before += np.searchsorted(word_edges(data[a:b], text_starts(offsets, a, b))[0], offsets - a)
    return np.diff(before)


@arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Words of each text; give it a column without nulls."""
    return pa.array(count_words(*text_bytes(texts)))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = values ^ (values >> np.uint64(32))
    values = values * _ODD
    values ^= values >> np.uint64(29)
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class _Powers:
    """Powers of the hash's base and of its inverse modulo 2**64, grown as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (
                np.multiply.accumulate(np.array([1] + [base] * (n - 1), np.uint64))
                for base in (_POLYNOMIAL, pow(_POLYNOMIAL, -1, 2**64))
            )
        return self.up, self.down


_POWERS = _Powers()


def hash_ranges(raw: np.ndarray, begin: np.ndarray, end: np.ndarray, exact: bool = False) -> np.ndarray:
    """A 64-bit hash of each range of bytes, with A-Z lower-cased unless ``exact``."""
    up, down = _POWERS.upto(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_EXACT_VALUES if exact else _BYTE_VALUES)[raw] * up[: len(raw)], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word with A-Z lower-cased, and the first word of each text (one more entry than texts)."""
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in segments(data):
        begin, end = word_edges(data[a:b], text_starts(offsets, a, b))
        hashes.append(hash_ranges(data[a:b], begin, end))
        starts.append(begin + a)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    hashes, first = word_hashes(data, offsets)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        runs += hashes[i : i + len(runs)] * np.uint64(2 * 0x51D7348E1F4B + 2 * i * i * 0x632BE59BD9B4E019 % 2**63 + 1)
    runs = mix(runs)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= words:
            yield np.unique(runs[a : b - words + 1])
        elif b > a:
            scale = np.arange(1, 2 * (b - a), 2, dtype=np.uint64) * _ODD
            yield mix(np.array([(hashes[a:b] * scale).sum() + np.uint64(b - a)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
