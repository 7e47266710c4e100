"""Shards of near-equal bytes by histogram sort.

The key space is searched for shard boundaries: each round counts the exact bytes
and rows below evenly spaced probes inside the ranges that still hold an undecided
boundary, and a boundary is settled once the bytes below it are within tolerance.
Only then are the rows exchanged, once, to the ranges found.

The key is a hash of the text followed by a hash of the id.  Equal texts are
neighbours and share a shard wherever the tolerance allows; a group of copies larger
than a shard is divided by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import Workspace

KEY_BITS = 63
PROBE_BITS = 10
TOLERANCE = 0.002  # of a shard's bytes
RANGES_PER_SHARD = 16  # each shard is sorted in so many independent ranges


def text_key(text: Column, doc_id: Column) -> Column:
    """A non-negative 63-bit key: 31 bits for the text, 32 for the id."""
    return F.shiftleft(F.xxhash64(text).bitwiseAND(0x7FFFFFFF), 32).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(0xFFFFFFFF))


def splitters(keys: DataFrame, total: int, targets: list[float], tolerances: list[float]) -> list[int]:
    """Keys below which the summed ``size`` is within tolerance of each target.

    ``keys`` has ``key`` and ``size``.  Where one key weighs more than the tolerance, its nearer edge is taken.
    """
    found: dict[int, int] = {}
    cells = {0: (0, list(range(len(targets))))}  # first key of an open range: bytes below it, targets inside
    shift = KEY_BITS
    while cells:
        width, shift = shift, max(0, shift - PROBE_BITS)
        rows = keys if width == KEY_BITS else keys.where(F.shiftright("key", width).isin([lo >> width for lo in cells]))
        counted = dict(rows.groupBy(F.shiftright("key", shift).alias("cell")).agg(F.sum("size")).collect())
        probes = sorted(counted)
        deeper: dict[int, tuple[int, list[int]]] = {}
        for lo, (below, inside) in cells.items():
            own = [c for c in probes if c >> (width - shift) == lo >> width]
            edges = np.concatenate([[below], below + np.cumsum([counted[c] for c in own])]) if own else np.array([below])
            for t in inside:
                i = int(np.argmin(np.abs(edges - targets[t])))
                if abs(edges[i] - targets[t]) <= tolerances[t] or shift == 0 or not own:
                    found[t] = (own[i] if i < len(own) else own[-1] + 1 if own else lo >> shift) << shift
                else:
                    j = min(int(np.searchsorted(edges, targets[t], side="right")) - 1, len(own) - 1)
                    deeper.setdefault(own[j] << shift, (int(edges[j]), []))[1].append(t)
        cells = deeper
    return [found[t] for t in range(len(targets))]


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to shards - 1) and ``slot`` (0, 1, 2, ... within the shard).

    Size is the text's UTF-8 bytes plus 1; a null text has none and counts as equal to an
    empty one.  Rows keep all their columns, repeated rows and null ids included; existing
    columns named like the new ones are replaced.  An empty table stays empty.
    """
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("size", "shard", "slot")]
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), text_key(text, F.col("doc_id")).alias("key"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"))
    space = Workspace(docs.sparkSession, "shards")
    keys = space.save(rows.select("key", "size"), "keys")
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    ranges = shards * RANGES_PER_SHARD
    bounds = np.array(
        splitters(
            keys, total, [total * i / ranges for i in range(1, ranges)],
            [total / shards * (0.25 / RANGES_PER_SHARD if i % RANGES_PER_SHARD else TOLERANCE) for i in range(1, ranges)],
        ),
        np.int64,
    )
    bounds = np.maximum.accumulate(bounds)

    @F.arrow_udf("int")
    def range_of(key: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, key.to_numpy(), side="right").astype(np.int32))

    counts = dict(keys.groupBy(range_of("key").alias("range")).count().collect())
    space.drop("keys")
    before = [sum(counts.get(j, 0) for j in range(i - i % RANGES_PER_SHARD, i)) for i in range(ranges)]
    order = Window.partitionBy("range").orderBy("key", F.col("row")["doc_id"])
    return (
        rows.withColumn("range", range_of("key"))
        .withColumn("place", F.row_number().over(order))
        .select(
            *kept, "size", F.floor(F.col("range") / RANGES_PER_SHARD).cast("int").alias("shard"),
            (F.element_at(F.array(*[F.lit(b).cast("long") for b in before]), F.col("range") + 1) + F.col("place") - 1).alias("slot"),
        )
    )
