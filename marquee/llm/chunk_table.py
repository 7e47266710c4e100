"""A table of distinct chunks of text and their ids, so that each is encoded once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

MOST_CHUNKS = 3_000_000
SLOT_BITS = 21


class ChunkTable:
    """Ids of the chunks met so far, found by a 64-bit hash.

    Most are found in a slot that their hash's first bits name; chunks that share a slot take
    turns in it, and those out of turn are found in the sorted table.

    ``encode`` gives the ids of each of a list of chunks as the bytes of 32-bit numbers.  A
    full table starts anew, which bounds its memory; ids stay the same.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # known chunks, by hash
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)  # their ids, row by row
        self.slot_hashes, self.slot_rows = np.zeros(1 << SLOT_BITS, np.uint64), np.full(1 << SLOT_BITS, -1, np.int32)

    def look_up(self, hashes: np.ndarray, raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunks in ``raw`` at the given places, in order, and how many each has."""
        if len(self.hashes) > MOST_CHUNKS:
            self._clear()
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        rows = self.slot_rows[slots]
        missing = np.flatnonzero((self.slot_hashes[slots] != hashes) | (rows < 0))
        if len(missing):
            distinct, at, chunk = np.unique(hashes[missing], return_index=True, return_inverse=True)
            found, at = self._rows(distinct, raw, begin[missing[at]], end[missing[at]]), slots[missing[at]]
            rows[missing] = found[chunk]
            self.slot_hashes[at], self.slot_rows[at] = distinct, found
        size = self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(size)
        return self.ids[np.repeat(self.starts[rows] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)], size

    def _rows(self, hashes: np.ndarray, raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Rows of distinct chunks, encoding those not yet known."""
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(self.hashes[np.minimum(at, len(self.hashes) - 1)] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if len(new):
            text = raw.tobytes()
            found = self.encode([text[i:j].decode() for i, j in zip(begin[new].tolist(), end[new].tolist(), strict=True)])
            rows = len(self.starts) - 1 + np.arange(len(new))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(f) // 4 for f in found])])
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])
            self.rows, self.hashes = np.insert(self.rows, at[new], rows), np.insert(self.hashes, at[new], hashes[new])
            at = np.searchsorted(self.hashes, hashes)
        return self.rows[at]
