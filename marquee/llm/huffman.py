"""Canonical length-limited Huffman codes over arrays of ids.

A stream is cut into blocks that decode independently.  A block keeps the bit offset of
every CHECKPOINT-th id; decoding goes through all stretches between checkpoints side by
side, one table look-up for each id.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 16
CHECKPOINT = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code (0 where it has none), of least total size with none above ``max_bits``.

    Package-merge: at every length the cheapest pairs of the level below compete with the single ids.
    """
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        out[used] = 1
        return out
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids do not fit codes of {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.int64)
    levels, items = [np.ones(len(single), bool)], single
    for _ in range(max_bits - 1):
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, pairs])
        order = np.argsort(both, kind="stable")
        items = both[order]
        levels.append(order < len(single))
    take = 2 * len(single) - 2
    for is_single in reversed(levels):
        singles = int(is_single[:take].sum())
        out[used[:singles]] += 1
        take = 2 * (take - singles)
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    codes, code, last = np.zeros(len(lengths), np.uint64), 0, 0
    order = np.lexsort((np.arange(len(lengths)), lengths))
    for i in order[lengths[order] > 0].tolist():
        code <<= int(lengths[i]) - last
        codes[i], last = code, int(lengths[i])
        code += 1
    return codes


class Codec:
    """Encoder and decoder for one table of code lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint8)
        self.codes = canonical_codes(lengths)
        self.bits = int(max(1, lengths.max(initial=1)))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        table = np.repeat(order, 1 << (self.bits - lengths[order].astype(np.int64)))
        self.table = np.concatenate([table, np.zeros((1 << self.bits) - len(table), np.int64)])

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The block's bytes, and the bit offset of every CHECKPOINT-th id."""
        if not len(ids):
            return b"", np.zeros(0, np.uint32)
        size, code = self.lengths[ids].astype(np.int64), self.codes[ids]
        ends = np.cumsum(size)
        starts = ends - size
        word, room = starts >> 6, 64 - (starts & 63) - size  # bits left in the word after the code
        inside = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64))
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        words = np.zeros(int(ends[-1] + 63 >> 6), np.uint64)
        words[word[first]] = np.add.reduceat(inside, first)
        over = np.flatnonzero(room < 0)
        words[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
        return words.astype(">u8").tobytes(), starts[::CHECKPOINT].astype(np.uint32)

    def decode(self, block: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a block."""
        out = np.zeros((len(checkpoints), CHECKPOINT), np.uint32)
        data = np.concatenate([np.frombuffer(block, np.uint8), np.zeros(8, np.uint8)]).astype(np.uint32)
        # The 32 bits that begin at each byte hold any code of up to 25 bits.
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at, lengths, down = checkpoints.astype(np.int64), self.lengths.astype(np.int64), 32 - self.bits
        last = len(window) - 1
        for i in range(min(CHECKPOINT, count)):
            found = self.table[(window[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> np.uint32(down)]
            out[:, i] = found
            at += lengths[found]
        return out.reshape(-1)[:count]
