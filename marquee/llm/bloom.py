"""Bloom filters built by Spark tasks and tested inside them.

Each task fills its own filter and sends only the blocks it touched; blocks are
merged one group per block.  The size follows the number of keys up to
``MAX_FILTER_BYTES``; beyond it more keys pass by chance, and nothing is missed.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_BYTES = 64 << 20
BITS_PER_KEY = 16
PROBES = 2
BLOCK_BYTES = 1 << 14
_BLOCKS = "block long, once binary, again binary"


def filter_bits(keys: int) -> int:
    """Bits of a filter for so many keys: a power of two between one block and the limit."""
    return min(MAX_FILTER_BYTES * 8, max(BLOCK_BYTES * 8, 1 << (max(1, keys) * BITS_PER_KEY - 1).bit_length()))


def _positions(keys: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Bit positions of 64-bit hashes, one array for each probe."""
    keys = keys.view(np.uint64)
    for i in range(PROBES):
        yield ((keys * np.uint64(0x9E3779B97F4A7C15 + 2 * i * 0x632BE59BD9B4E019 & 2**64 - 1)) >> np.uint64(20)) & np.uint64(bits - 1)


def _has(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _set(table: np.ndarray, at: np.ndarray) -> None:
    """Set the bits at sorted distinct positions."""
    if len(at):
        byte, bit = at >> np.uint64(3), np.left_shift(1, (at & np.uint64(7)).astype(np.uint8)).astype(np.uint8)
        first = np.flatnonzero(np.concatenate([[True], byte[1:] != byte[:-1]]))
        table[byte[first]] |= np.bitwise_or.reduceat(bit, first)


def _fill(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for at in _positions(keys, bits):
                at, times = np.unique(at, return_counts=True)
                _set(again, at[(times > 1) | _has(once, at)])
                _set(once, at)
        touched = np.flatnonzero(once.reshape(-1, BLOCK_BYTES).any(axis=1))
        packed = [[zlib.compress(t[i * BLOCK_BYTES : (i + 1) * BLOCK_BYTES].tobytes(), 1) for i in touched] for t in (once, again)]
        yield pa.record_batch([pa.array(touched, pa.int64()), pa.array(packed[0], pa.binary()), pa.array(packed[1], pa.binary())], ["block", "once", "again"])

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    once, again, block = np.zeros(BLOCK_BYTES, np.uint8), np.zeros(BLOCK_BYTES, np.uint8), 0
    for batch in batches:
        for row in batch.to_pylist():
            block = row["block"]
            a, b = (np.frombuffer(zlib.decompress(row[k]), np.uint8) for k in ("once", "again"))
            again |= b | (once & a)
            once |= a
    yield pa.record_batch([pa.array([block], pa.int64()), pa.array([once.tobytes()]), pa.array([again.tobytes()])], ["block", "once", "again"])


def _build(keys: DataFrame, bits: int, column: str) -> np.ndarray:
    blocks = keys.mapInArrow(_fill(bits), _BLOCKS).groupBy("block").applyInArrow(_merge, _BLOCKS)
    table = np.zeros(bits // 8, np.uint8)
    for block, data in blocks.select("block", column).collect():
        table[block * BLOCK_BYTES : (block + 1) * BLOCK_BYTES] = np.frombuffer(data, np.uint8)
    return table


@dataclass(frozen=True)
class MemberFilter:
    """Tells which 64-bit hashes may be among the keys it was built from."""

    table: np.ndarray
    bits: int

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for at in _positions(hashes, self.bits):
            found &= _has(self.table, at)
        return found


def _tester(keys: DataFrame, table: np.ndarray, bits: int) -> Callable[[Column], Column]:
    shared = keys.sparkSession.sparkContext.broadcast(MemberFilter(table, bits))

    @F.arrow_udf("boolean")
    def passes(values: pa.Array) -> pa.Array:
        return pa.array(shared.value.has(values.to_numpy(zero_copy_only=False)))

    return passes


def repeated(keys: DataFrame) -> Callable[[Column], Column]:
    """A test for hashes that may occur in more than one row of ``keys`` (one column, 64-bit hashes without nulls).

    A bit is taken as repeated when two rows set it, so every repeated hash passes.
    """
    bits = filter_bits(keys.count())
    return _tester(keys, _build(keys, bits, "again"), bits)


def member_filter(keys: DataFrame) -> MemberFilter:
    """The filter behind ``member``, for use inside a task's own code."""
    bits = filter_bits(keys.count())
    return MemberFilter(_build(keys, bits, "once"), bits)


def member(keys: DataFrame) -> Callable[[Column], Column]:
    """A test for hashes that may be among ``keys`` (one column, 64-bit hashes without nulls)."""
    built = member_filter(keys)
    return _tester(keys, built.table, built.bits)
