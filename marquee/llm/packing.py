"""Packing into batches of similar lengths.

The global histogram of lengths decides the buckets: dynamic programming finds the
boundaries that minimise the padding over all rows.  Batches then fill a budget of
padded tokens inside each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import Workspace

MAX_LENGTH = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536
ROWS_PER_BLOCK = 50_000  # rows of a bucket that one task puts into batches


def bucket_bounds(histogram: dict[int, int], buckets: int) -> list[int]:
    """Up to ``buckets`` upper lengths, the last the longest, with the least total padding.

    ``histogram`` counts rows by length.  Ties go to the shorter boundary.
    """
    lengths = np.array(sorted(k for k, n in histogram.items() if n), np.int64)
    if not len(lengths):
        return []
    rows = np.concatenate([[0], np.cumsum([histogram[k] for k in lengths.tolist()])])
    # Cost of padding lengths i..j-1 to the longest, less their own (constant) total.
    best, choices = rows[1:] * lengths, []
    for _ in range(min(buckets, len(lengths)) - 1):
        choice = np.zeros(len(lengths), np.int64)
        better = best.copy()
        for j in range(1, len(lengths)):
            cost = best[:j] + (rows[j + 1] - rows[1 : j + 1]) * lengths[j]
            i = int(np.argmin(cost))
            if cost[i] < better[j]:
                better[j], choice[j] = cost[i], i + 1
        best = better
        choices.append(choice)
    bounds, j = [int(lengths[-1])], len(lengths) - 1
    for choice in reversed(choices):
        if choice[j]:
            j = int(choice[j]) - 1
            bounds.append(int(lengths[j]))
    return bounds[::-1]


def pack(docs: DataFrame, length: str, max_length: int = MAX_LENGTH, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Batches of whole documents, given ``doc_id`` and their length in tokens.

    Returns one row for each piece: doc_id, piece (a document longer than ``max_length``
    has several), start and tokens (its range in the document), bucket_length (what it is
    padded to), batch (a number unique within the bucket) and place in the batch.  A
    document without tokens, or of null length, has one row with piece 0, no tokens and no
    batch.  Repeated rows are packed as often as they occur.
    """
    tokens = F.greatest(F.coalesce(F.col(length), F.lit(0)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", tokens.alias("length"))
    pieces = sized.select(
        "doc_id", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.greatest(F.col("length") - 1, F.lit(0)) / max_length))).alias("piece")
    ).select(
        "doc_id", F.col("piece").cast("int").alias("piece"), (F.col("piece") * max_length).alias("start"),
        F.least(F.col("length") - F.col("piece") * max_length, F.lit(max_length)).cast("int").alias("tokens"),
    )
    pieces = Workspace(docs.sparkSession, "packing").save(pieces, "pieces")
    histogram = dict(pieces.where("tokens > 0").groupBy("tokens").count().collect())  # max_length rows at most
    plan, low = [], 0
    for bound in bucket_bounds(histogram, buckets):
        rows = sum(histogram.get(k, 0) for k in range(low + 1, bound + 1))
        plan += [(k, bound, max(1, batch_tokens // bound), -(-rows // ROWS_PER_BLOCK)) for k in range(low + 1, bound + 1)]
        low = bound
    table = docs.sparkSession.createDataFrame(plan, "tokens int, bucket_length int, capacity int, blocks int")
    spread = F.xxhash64("doc_id", "piece")
    order = Window.partitionBy("bucket_length", "block").orderBy("spread", "doc_id", "piece")
    number = F.row_number().over(order) - 1
    packed = (
        pieces.where("tokens > 0").join(F.broadcast(table), "tokens")
        .withColumn("spread", spread).withColumn("block", F.pmod("spread", "blocks"))
        .withColumn("number", number)
        .select(
            "doc_id", "piece", "start", "tokens", "bucket_length",
            (F.shiftleft(F.col("block").cast("long"), 32) + F.floor(F.col("number") / F.col("capacity"))).alias("batch"),
            (F.col("number") % F.col("capacity")).cast("int").alias("place"),
        )
    )
    empty = pieces.where("tokens = 0").select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("bucket_length", "int"), ("batch", "long"), ("place", "int"))])
    return packed.unionByName(empty)
