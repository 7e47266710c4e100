"""Near-duplicate documents: MinHash bands with sequential Bayesian verification.

1. Each text becomes the set of its word shingles, and the set a signature of MinHash
   values.  Documents with equal sets form one class and go on as one.
2. Classes whose signatures agree on a whole band are candidates.  A bucket of n classes
   first gives n - 1 pairs, each member with one leader drawn at random for that bucket.
3. The signatures of a pair are compared a batch at a time.  After each batch the pair is
   dropped if, given the matches so far, its similarity reaches the threshold with less
   than the chosen probability.  Survivors are confirmed on their full shingle sets.
4. Members of a bucket that are still in different groups are compared with each other in
   blocks, by the same test and on their full sets, so that no candidate pair between groups
   is left out.  A block gives one link for each two groups it joins, never all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import bloom
from marquee.llm.components import connected_components
from marquee.llm.storage import Workspace
from marquee.llm.text import mix, shingles, text_bytes

BAND_ROWS = 5
BAND_MISS = 1e-5  # chance that a pair at the threshold shares no band
PRUNE_MISS = 1e-4  # chance below which a pair is given up
BATCH = 32
BLOCK_CLASSES = 400
TEXTS_AT_ONCE = 250


def bands_for(threshold: float) -> int:
    """Bands of BAND_ROWS values so that a pair at the threshold is missed with a chance below BAND_MISS."""
    return ceil(log(BAND_MISS) / log(1 - threshold**BAND_ROWS))


def signature_length(threshold: float) -> int:
    return ceil(bands_for(threshold) * BAND_ROWS / BATCH) * BATCH


def minhash(values: np.ndarray, edges: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """One 16-bit MinHash for each bin of the hash range; an empty bin takes that of the first filled bin in its own random order."""
    at = np.searchsorted(values, edges)
    full = at[:-1] < at[1:]
    if not full.all():
        empty = np.flatnonzero(~full)
        order = donors[empty]
        at[empty] = at[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
    return mix(values[at[:-1]]).astype(np.uint16)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of at most TEXTS_AT_ONCE rows, which bounds the arrays made from them."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def _signatures(words: int, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([i * 2**64 // length for i in range(length)] + [2**64 - 1], np.uint64)
        donors = np.random.default_rng(length).permuted(np.tile(np.arange(length), (length, 1)), axis=1)
        for part in _slices(batches):
            sizes, contents, signatures = [], [], []
            for values in shingles(*text_bytes(part.column(1)), words):
                sizes.append(len(values))
                contents.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                signatures.append(minhash(values, edges, donors).tobytes() if len(values) else None)
            yield pa.record_batch(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "content", "signature"],
            )

    return run


def _shingle_sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            sets = [s.view(np.int64) for s in shingles(*text_bytes(part.column(1)), words)]
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(sets))], ["id", "shingles"])

    return run


def least_matches(threshold: float, length: int) -> list[int]:
    """For each number of values compared, the matches with which a pair may still reach the threshold.

    With m of n values equal and a uniform prior, the similarity is at least t with
    probability sum over i <= m of C(n + 1, i) t^i (1 - t)^(n + 1 - i).
    """
    out = [0]
    for n in range(1, length + 1):
        chance, m = (1 - threshold) ** (n + 1), 0
        while chance < PRUNE_MISS:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def survivors(left: np.ndarray, right: np.ndarray, least: list[int]) -> np.ndarray:
    """Rows whose signatures pass every batch; ``left`` may be one signature for all."""
    alive = np.arange(len(right))
    matches = np.zeros(len(right), np.int64)
    left = np.broadcast_to(left, right.shape)
    for start in range(0, right.shape[1], BATCH):
        part = slice(start, start + BATCH)
        matches = matches + (left[alive, part] == right[alive, part]).sum(axis=1)
        keep = matches >= least[min(start + BATCH, right.shape[1])]
        alive, matches = alive[keep], matches[keep]
    return alive


def _matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    return text_bytes(column)[0].view(np.uint16).reshape(-1, length)


def _link_groups(least: list[int], length: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links that join the different groups of one block, at most one for each group joined."""

    def run(rows: pa.Table) -> pa.Table:
        node, signatures = rows["node"].to_numpy(), _matrix(rows["signature"], length)
        group = np.unique(rows["group"].to_numpy(), return_inverse=True)[1]
        sets = rows["shingles"].combine_chunks()
        edges = sets.offsets.to_numpy() - sets.offsets[0].as_py()
        sizes = np.diff(edges)
        # For every shingle of the block, the rows that have it.
        shingle = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
        holders = np.repeat(np.arange(len(node)), sizes)[np.argsort(shingle, kind="stable")]
        starts = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
        links = []
        # Of two rows in different groups, one is outside the largest.
        for i in np.flatnonzero(group != np.bincount(group).argmax()).tolist():
            others = np.flatnonzero(group != group[i])
            others = others[survivors(signatures[i], signatures[others], least)]
            if not len(others):
                continue
            own = shingle[edges[i] : edges[i + 1]]
            many = starts[own + 1] - starts[own]
            at = np.repeat(starts[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
            shared = np.bincount(holders[at], minlength=len(node))[others]
            for j in others[shared * 100 >= (sizes[i] + sizes[others] - shared) * percent].tolist():
                if group[j] != group[i]:
                    links.append((node[i], node[j]))
                    group[group == group[j]] = group[i]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(np.maximum(a, b)), "b": pa.array(np.minimum(a, b))})

    return run


def find_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Needs ``doc_id`` and ``text``.  Returns one row for each row: doc_id, n_shingles (size of
    its set), component_id (the smallest doc_id reachable over links) and kept (whether that
    is its own).  A shingle is a run of ``words`` words with A-Z lower-cased; a text with
    fewer words is one shingle, and a null text or one without words has none and no links.
    Rows that share a doc_id are one document, linked by any of their texts.  A row without
    a doc_id has no links, a null component_id, and is kept.
    """
    threshold, space = percent / 100, Workspace(docs.sparkSession, "near-duplicates")
    bands, length = bands_for(threshold), signature_length(threshold)
    least = least_matches(threshold, length)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = space.save(texts.mapInArrow(_signatures(words, length), "doc_id long, n_shingles long, content binary, signature binary"), "signed")
    classes = space.save(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("content")
        .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")),
        "classes",
    )
    keys = [F.xxhash64(F.lit(i), F.substring("signature", 2 * BAND_ROWS * i + 1, 2 * BAND_ROWS)) for i in range(bands)]
    entries = classes.select("node", F.explode(F.array(*keys)).alias("key"))
    leaders = entries.groupBy("key").agg(F.count("*").alias("members"), F.min(F.col("node").bitwiseXOR(F.col("key"))).alias("first")).where("members > 1")
    buckets = space.save(
        entries.join(leaders, "key").select("key", "node", "members", F.col("first").bitwiseXOR(F.col("key")).alias("leader")), "buckets"
    )

    @F.arrow_udf("boolean")
    def may_link(left: pa.Array, right: pa.Array) -> pa.Array:
        found = np.zeros(len(left), bool)
        found[survivors(_matrix(left, length), _matrix(right, length), least)] = True
        return pa.array(found)

    def signature_of(side: str) -> DataFrame:
        return classes.select(F.col("node").alias(side), F.col("signature").alias(f"{side}_signature"))

    stars = buckets.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    stars = stars.join(signature_of("a"), "a").join(signature_of("b"), "b").where(may_link("a_signature", "b_signature")).select("a", "b")
    links = _confirmed(texts, space.save(stars, "stars"), words, percent, space)

    # What one leader for each bucket left in different groups.
    groups = connected_components(links, space, "groups")
    others = buckets.where("members > 2 AND node <> leader").join(groups, F.col("node") == F.col("id"), "left")
    others = space.save(others.select("key", "node", F.coalesce("component", "node").alias("group")), "others")
    mixed = others.groupBy("key").agg(F.count("*").alias("left"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    blocks = F.ceil(F.col("left") / BLOCK_CLASSES).cast("int")
    crossed = (
        others.join(mixed.select("key", "left"), "key").withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).where((F.col("own") != F.col("other")) | (blocks == 1))
        .select("key", "node", "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    crossed = space.save(crossed, "crossed")
    sets = _shingles_of(texts, crossed.select(F.col("node").alias("id")).distinct(), words, space, "group-sets")
    joined = (
        crossed.join(classes.select("node", "signature"), "node").join(sets.withColumnRenamed("id", "node"), "node")
        .groupBy("key", "low", "high").applyInArrow(_link_groups(least, length, percent), "a long, b long")
    )
    links = links.unionByName(space.save(joined.distinct(), "second-links"))

    components = connected_components(links, space, "components")
    members = classes.select("content", "node").join(components, F.col("node") == F.col("id"), "left").select("content", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    out = (
        signed.select("doc_id", "n_shingles", "content").join(members, "content", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
    space.drop("buckets", "stars", "others", "crossed", "group-sets")
    return out


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without those that ``find_near_duplicates`` does not keep.

    Only rows that may be among the dropped ones are shuffled.
    """
    space = Workspace(docs.sparkSession, "near-duplicates-dropped")
    dropped = space.save(find_near_duplicates(docs, words, percent).where("NOT kept").select("doc_id").distinct(), "dropped")
    suspect = bloom.member(dropped.select(F.xxhash64("doc_id").alias("id")))(F.xxhash64("doc_id"))
    return docs.where(~suspect).unionByName(docs.where(suspect).join(dropped, "doc_id", "left_anti").select(*docs.columns))


def _shingles_of(texts: DataFrame, ids: DataFrame, words: int, space: Workspace, name: str) -> DataFrame:
    """The shingle sets of the documents in ``ids``, and of a few others that pass its filter by chance."""
    wanted = bloom.member(ids.select(F.xxhash64("id").alias("id")))(F.xxhash64("doc_id"))
    return space.save(texts.where("doc_id IS NOT NULL").where(wanted).mapInArrow(_shingle_sets(words), "id long, shingles array<long>"), name)


def _confirmed(texts: DataFrame, pairs: DataFrame, words: int, percent: int, space: Workspace) -> DataFrame:
    """The pairs whose full shingle sets are similar enough.  Only texts in a pair are shuffled."""
    ids = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    sets = _shingles_of(texts, ids, words, space, "pair-sets")
    joined = (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
        .withColumn("shared", F.size(F.array_intersect("left", "right")))
    )
    similar = F.col("shared") * 100 >= (F.size("left") + F.size("right") - F.col("shared")) * percent
    links = space.save(joined.where(similar).select("a", "b").distinct(), "first-links")
    space.drop("pair-sets")
    return links
