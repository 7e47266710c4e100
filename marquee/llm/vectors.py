"""Approximate nearest neighbours by cosine, with an adaptive scan of dimensions.

Vectors are assigned to lists around centroids fitted on a bounded sample.  A query reads
its nearest lists, as many as the sample shows to be needed, and more if these hold too few
rows.  Inside a list, rotated unit vectors are scanned a block of columns at
a time: after each block a candidate is abandoned if its distance, estimated from the
columns seen, is beyond the best found so far by more than the estimate's error.  What is
left is scored exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import Workspace

SAMPLE_PER_LIST = 64
MOST_LISTS = 4096
RECALL = 0.97  # share of true neighbours whose lists a query should read
TUNING_QUERIES = 256
ROWS_AT_ONCE = 4096  # rows of a list, and queries to it, that meet in one task at a time
QUERIES_AT_ONCE = 512  # queries whose lists are put in order at a time
COLUMNS = 16
CONFIDENCE = 2.1  # errors of the estimate that a candidate may be beyond the best


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation, which spreads distances evenly over the columns."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Different unit centroids of a sample of unit vectors, each the nearest to some of it."""
    different = np.unique(sample, axis=0)
    centroids = different[np.random.default_rng(lists).choice(len(different), min(lists, len(different)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centroids.T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        own, first = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(sample[order], first)
        filled = np.sqrt((sums**2).sum(axis=1)) > 1e-12
        centroids[own[filled]] = _unit(sums[filled])
    return centroids[np.unique((sample @ centroids.T).argmax(axis=1))]


def lists_to_read(sample: np.ndarray, centroids: np.ndarray, k: int) -> int:
    """How many of its nearest lists a query must read to meet RECALL, measured inside the sample.

    The whole table is denser than the sample, so its neighbours are nearer and found at least as often.
    """
    # From all over the sample, as neighbouring rows of a table are often alike.
    drawn = np.random.default_rng(len(sample)).permutation(len(sample))[:TUNING_QUERIES]
    asked = sample[drawn]
    near = asked @ sample.T
    near[np.arange(len(asked)), drawn] = -np.inf
    best = np.argsort(-near, axis=1)[:, : min(k, len(sample) - 1)]
    if not best.size:
        return len(centroids)
    place = np.argsort(np.argsort(-(asked @ centroids.T), axis=1), axis=1)
    lists = (sample @ centroids.T).argmax(axis=1)
    return int(np.quantile(np.take_along_axis(place, lists[best], axis=1), RECALL, method="higher")) + 1


def scan(vectors: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
    """Rows of rotated unit vectors that may be among the ``k`` nearest to ``query``: ``k`` at least, if there are as many."""
    size = vectors.shape[1]
    first = ((vectors[: 8 * k] - query) ** 2).sum(axis=1)
    best = np.argpartition(first, k - 1)[:k] if len(first) > k else np.arange(len(first))
    limit = first[best].max() if len(first) > k else np.inf
    alive, partial = np.arange(len(vectors)), np.zeros(len(vectors))
    for start in range(0, size, COLUMNS):
        stop = min(start + COLUMNS, size)
        partial += ((vectors[alive, start:stop] - query[start:stop]) ** 2).sum(axis=1)
        slack = (1 + CONFIDENCE / np.sqrt(stop)) ** 2 if stop < size else 1 + 1e-9
        near = partial * (size / stop) <= limit * slack + 1e-12
        alive, partial = alive[near], partial[near]
    return np.union1d(alive, best)


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each row with ``query``; equal rows give equal results."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors**2).sum(axis=1)) * np.sqrt((query**2).sum()))


def _assign(centroids) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the nearest list to each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                near = (_unit(_rows(part.column(1))) @ centroids.value.T).argmax(axis=1)
                yield part.append_column("list", pa.array(near.astype(np.int32)))

    return run


def lists_for(queries: np.ndarray, centroids: np.ndarray, sizes: np.ndarray, read: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The lists of each unit query, nearest first, and how many of them to read.

    These are ``read`` lists that are not empty, and more until they hold ``least`` rows or none is left.
    """
    order = np.argsort(np.where(sizes > 0, -(queries @ centroids.T), np.inf), axis=1, kind="stable")
    needed = (np.cumsum(sizes[order], axis=1) < least).sum(axis=1) + 1
    return order, np.minimum(np.maximum(needed, read), np.count_nonzero(sizes))


def _ask(centroids, sizes: np.ndarray, read: int, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the lists to read to each query, one row for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES_AT_ONCE):
                part = batch.slice(start, QUERIES_AT_ONCE)
                order, count = lists_for(_unit(_rows(part.column(1))), centroids.value, sizes, read, least)
                repeated = part.take(pa.array(np.repeat(np.arange(part.num_rows), count)))
                yield repeated.append_column("list", pa.array(order[np.arange(order.shape[1]) < count[:, None]].astype(np.int32)))

    return run


def _search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if rows.num_rows and queries.num_rows:
            ids, vectors = rows["vec_id"].to_numpy(), _rows(rows["embedding"])
            turn = rotation(vectors.shape[1])
            turned = _unit(vectors) @ turn
            asked = _rows(queries["embedding"])
            for query_id, query, rotated in zip(queries["vec_id"].to_pylist(), asked, _unit(asked) @ turn, strict=True):
                # One more than asked for, as the query itself may be among them.
                near = scan(turned, rotated, k + 1)
                near = near[ids[near] != query_id]
                score = cosines(vectors[near], query)
                best = np.lexsort((ids[near], -score))[:k]
                out += zip([query_id] * len(best), ids[near][best].tolist(), score[best].tolist(), strict=True)
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors to each query: query_id, rank, vec_id and score (the cosine).

    Both tables have ``vec_id``, each once, and ``embedding``.  A query's own id is no candidate of it.
    Every query gets ``k`` rows if the table has as many candidates.
    Ties go to the smaller id.  Rows without an id, vectors that are null, zero, not finite, or
    of another length than most take no part.  Every row is indexed; only the centroids come
    from a sample, of SAMPLE_PER_LIST vectors for each list on average.
    """
    spark = vectors.sparkSession
    space = Workspace(spark, "vectors")

    def checked(table: DataFrame) -> DataFrame:
        return table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))

    sizes = checked(vectors).groupBy(F.size("embedding").alias("dimensions")).count().orderBy(F.desc("count"), "dimensions").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], empty)
    of_size = F.size("embedding") == sizes["dimensions"]
    lists = max(1, min(MOST_LISTS, int(sizes["count"] ** 0.5)))
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) / 1_000_000
    sampled = checked(vectors).where(of_size & (draw <= lists * SAMPLE_PER_LIST / sizes["count"])).select("embedding").toArrow()
    if not sampled.num_rows:
        sampled = checked(vectors).where(of_size).select("embedding").limit(1).toArrow()
    sample = _unit(_rows(sampled["embedding"]))
    fitted = fit_centroids(sample, lists)
    centroids = spark.sparkContext.broadcast(fitted)
    schema = "vec_id long, embedding array<double>, list int"
    read = lists_to_read(sample, fitted, k)
    indexed = space.save(checked(vectors).where(of_size).mapInArrow(_assign(centroids), schema), "indexed")
    # At most MOST_LISTS rows.
    held = np.zeros(len(fitted), np.int64)
    for row in indexed.groupBy("list").agg(F.count("*").alias("rows")).collect():
        held[row["list"]] = row["rows"]
    # One more than asked for, as the query itself may be among them.
    asked = space.save(checked(queries).where(of_size).mapInArrow(_ask(centroids, held, read, k + 1), schema), "asked")

    def blocks(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("list").agg(F.ceil(F.count("*") / ROWS_AT_ONCE).cast("int").alias(name))

    # At most MOST_LISTS rows.
    parts = F.broadcast(blocks(indexed, "row_blocks").join(blocks(asked, "query_blocks"), "list"))

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row once for every block of the other table's rows in its list."""
        return (
            table.join(parts, "list").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select("list", "row_blocks", "query_blocks", "vec_id", "embedding")
        )

    group = ["list", "row_blocks", "query_blocks"]
    found = (
        dealt(indexed, "row_blocks", "query_blocks").groupBy(*group)
        .cogroup(dealt(asked, "query_blocks", "row_blocks").groupBy(*group))
        .applyInArrow(_search(k), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
