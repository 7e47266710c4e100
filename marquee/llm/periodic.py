"""Periodic runs of words: stretches in which the same words come round again and again.

A run is a stretch of neighbouring words that repeats with a smallest period, holds at
least two periods and ``shortest`` words, and cannot be extended by a word on either side
without breaking its period.

Every word of a run occurs at least twice in it.  So a word that occurs once in its text
belongs to no run and splits the text; a word that occurs once in the segment it is in now
splits that, and so on until nothing splits any more.  What survives is scanned lag by lag.
Within a run of period q, words q apart are equal over at least ``max(q, shortest - q)``
places; the scan therefore looks at one place in so many for each lag, and measures how
far the equality reaches only where it holds for half that length.  Work grows with
n log n, whatever the texts hold.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.llm.text import hash_ranges, segments, text_bytes, text_groups, text_starts, word_edges

SHORTEST = 12
TEXT_BYTES = 4 << 20  # texts that are searched together
PLACES_AT_ONCE = 1 << 20
MANY_PERIODS = 8  # a run with more is remembered, and multiples of its period are passed over within it
RUNS = "struct<runs array<struct<start long, length long, period long>>, collapsed string>"


def _split(words: np.ndarray, text: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that survive the splitting, and the segment of each; ``words`` are numbered from 0."""
    place, segment, kinds = np.arange(len(words)), text, int(words.max(initial=0)) + 1
    while len(place):
        _, kind, times = np.unique(segment * kinds + words[place], return_inverse=True, return_counts=True)
        stays = times[kind] > 1
        whole, place, segment = bool(stays.all()), place[stays], segment[stays]
        edge = np.ones(len(place), bool)
        edge[1:] = (np.diff(place) > 1) | (np.diff(segment) != 0)
        segment = np.cumsum(edge) - 1
        long_enough = np.bincount(segment, minlength=1)[segment] >= shortest
        if whole and long_enough.all():
            break
        place, segment = place[long_enough], segment[long_enough]
    return place, segment


def _blocks(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Level j numbers the blocks of 2**j words that begin at each place: equal blocks, equal numbers."""
    levels = [words]
    while 2 << (len(levels) - 1) <= longest:
        last, half = levels[-1], 1 << (len(levels) - 1)
        pairs = last[:-half] * (int(last.max()) + 1) + last[half:]
        levels.append(np.unique(pairs, return_inverse=True)[1])
    return levels


def _reach(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """For how many words the texts from places a and b on (step 1), or before them (step -1), are equal; a < b."""
    far = np.zeros(len(a), np.int64)
    for j in range(len(levels) - 1, -1, -1):
        block, size = levels[j], 1 << j
        x, y = (a + far, b + far) if step > 0 else (a - far - size, b - far - size)
        inside = (x >= 0) & (y < len(block))
        same = block[np.where(inside, x, 0)] == block[np.where(inside, y, 0)]
        far += np.where(inside & same, size, 0)
    return far


def _scan(words: np.ndarray, longest: int, shortest: int) -> np.ndarray:
    """Rows of start, end and period; the segments in ``words`` are parted by words that occur once."""
    levels, found = _blocks(words, longest), [np.zeros((0, 3), np.int64)]
    lags = np.arange(1, longest // 2 + 1)
    steps = np.maximum(lags, shortest - lags)
    places = (len(words) - lags - 1) // steps + 1
    before = np.concatenate([[0], np.cumsum(places)])
    period, until = np.ones(len(words), np.int64), np.zeros(len(words), np.int64)  # of long runs found so far
    for first in range(0, int(before[-1]), PLACES_AT_ONCE):
        at = np.arange(first, min(first + PLACES_AT_ONCE, int(before[-1])))
        i = np.searchsorted(before, at, side="right") - 1
        lag, step = lags[i], steps[i]
        place = (at - before[i]) * step
        new = (place + lag >= until[place]) | (lag % period[place] != 0)
        place, lag, step = place[new], lag[new], step[new]
        half = np.frexp((step + 1) // 2)[1] - 1  # the largest block within half the equality
        likely = np.zeros(len(place), bool)
        for j in np.unique(half).tolist():
            own, block, size = np.flatnonzero(half == j), levels[j], 1 << j
            for x in (place[own], place[own] - size):
                inside = (x >= 0) & (x + lag[own] < len(block))
                likely[own[inside]] |= block[x[inside]] == block[(x + lag[own])[inside]]
        place, lag, step = place[likely], lag[likely], step[likely]
        back, ahead = _reach(levels, place, place + lag, -1), _reach(levels, place, place + lag, 1)
        long_enough = back + ahead >= step
        rows = np.stack([place - back, place + ahead + lag, lag], axis=1)[long_enough]
        found.append(_smallest_periods(rows))
        for start, end, lag in found[-1][found[-1][:, 1] - found[-1][:, 0] >= MANY_PERIODS * found[-1][:, 2]].tolist():
            period[start:end], until[start:end] = lag, end
    return _smallest_periods(np.concatenate(found))


def _smallest_periods(rows: np.ndarray) -> np.ndarray:
    """One row for each stretch: multiples of its period give the same stretch again."""
    rows = rows[np.lexsort(rows.T[::-1])]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    return rows[new]


def word_runs(words: np.ndarray, text: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Start, end and period of every run, by start and period.

    ``words`` numbers the words of several texts, equal words alike, and ``text`` says which
    text each belongs to, in ascending order; runs lie within one text.
    """
    place, segment = _split(words, text, shortest)
    found, sizes = [np.zeros((0, 3), np.int64)], np.bincount(segment)
    group = np.frexp(sizes)[1]
    for size in np.unique(group).tolist():
        own = np.flatnonzero(group[segment] == size)
        if not len(own):
            continue
        # One word of its own between segments keeps equality from crossing them.
        gap = np.concatenate([[0], np.cumsum(np.diff(segment[own]) != 0)])
        at = np.arange(len(own)) + gap
        joined = int(words.max()) + 1 + np.arange(at[-1] + 1)
        joined[at] = words[place[own]]
        rows = _scan(np.unique(joined, return_inverse=True)[1], int(sizes[group == size].max()), shortest)
        original = np.zeros(len(joined), np.int64)
        original[at] = place[own]
        found.append(np.stack([original[rows[:, 0]], original[rows[:, 1] - 1] + 1, rows[:, 2]], axis=1))
    rows = np.concatenate(found)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _search(data: np.ndarray, offsets: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs with starts within their text, the first run of each text, and the collapsed texts' bytes and offsets."""
    hashes, begins, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in segments(data):
        begin, end = word_edges(data[a:b], text_starts(offsets, a, b))
        hashes.append(hash_ranges(data[a:b], begin, end, exact=True))
        begins.append(begin + a)
        ends.append(end + a)
    begin, end = np.concatenate(begins), np.concatenate(ends)
    first = np.searchsorted(begin, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    rows = word_runs(np.unique(np.concatenate(hashes), return_inverse=True)[1], text, shortest)
    repeats = np.zeros(len(begin) + 1, np.int64)
    np.add.at(repeats, rows[:, 0] + rows[:, 2], 1)
    np.add.at(repeats, rows[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(repeats[:-1]) == 0)
    # Each kept word goes with the byte after it, as a space, unless it is the last of its text.
    more = np.zeros(len(kept), bool)
    more[:-1] = text[kept[1:]] == text[kept[:-1]]
    edges = np.zeros(len(data) + 2, np.int8)
    edges[begin[kept]] += 1
    edges[end[kept] + more] -= 1
    taken, spaced = np.cumsum(edges[: len(data)], dtype=np.int8) > 0, data.copy()
    spaced[end[kept[more]]] = 0x20
    sizes = np.concatenate([[0], np.cumsum(taken)])
    runs = np.stack([rows[:, 0] - first[text[rows[:, 0]]], rows[:, 1] - rows[:, 0], rows[:, 2]], axis=1)
    return runs, np.searchsorted(rows[:, 0], first), spaced[taken], sizes[offsets]


def run_finder(shortest: int = SHORTEST) -> Callable[[Column], Column]:
    """A column function from a text to its ``runs`` and the text ``collapsed`` to one period of each.

    ``runs`` has ``start`` (a word's number in the text, from 0), ``length`` and ``period`` in
    words, by start and period.  ``collapsed`` leaves out every word that some run holds after
    its first period, and joins the others by single spaces.  Words are told apart by case;
    they lie between spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns.
    A null text counts as empty, and a text without words has no runs and collapses to ''.
    """

    @F.arrow_udf(RUNS)
    def find(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        parts = []
        for a, b in text_groups(offsets, TEXT_BYTES):
            runs, first, collapsed, at = _search(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], shortest)
            fields = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
            shorter = pa.StringArray.from_buffers(b - a, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(collapsed))
            parts.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(first, pa.int32()), fields), shorter], ["runs", "collapsed"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))

    return lambda text: find(F.coalesce(text, F.lit("")))
