"""Incremental pulls from late-arriving logs with persisted cursors.

A pull reads the rows after a cursor, writes them as one batch folder, and
only then records the next cursor.  Batch and cursor folders are named by
their sequence number; a rerun after a stop finds the last complete cursor,
and a batch that was written before the stop (but whose cursor was not) is
reused rather than written twice.  Chained pulls therefore return every row
exactly once, whatever the batch sizes.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.timeutil import ts_lit
from marquee.sources import files


def rising_id_extract(log: DataFrame, id_col: str, checkpoint: int) -> DataFrame:
    """Rows with ``id > checkpoint`` (one per id), ascending."""
    return log.where(F.col(id_col) > F.lit(checkpoint)).dropDuplicates([id_col]).orderBy(id_col)


def after_cursor(ts_col: str, id_col: str, cursor: tuple) -> Column:
    """``(ts, id) > cursor`` in lexicographic order; the id compares as a binary string."""
    ts, ident = cursor
    t = ts_lit(ts)
    return (F.col(ts_col) > t) | ((F.col(ts_col) == t) & (F.col(id_col) > F.lit(ident)))


def rising_time_extract(log: DataFrame, ts_col: str, id_col: str, cursor: tuple, limit: int) -> DataFrame:
    """The ``limit`` oldest rows after a (timestamp, id) cursor, one per id.

    The plain ``ts >= cursor_ts`` bound is added so the scan can skip files and
    row groups; the tie-aware predicate then drops rows at or before the cursor.
    """
    rows = log.where((F.col(ts_col) >= ts_lit(cursor[0])) & after_cursor(ts_col, id_col, cursor))
    return rows.dropDuplicates([id_col]).orderBy(ts_col, id_col).limit(limit)


@dataclass
class CursorStore:
    """Cursors kept as numbered one-row JSON folders under ``path``."""

    spark: SparkSession
    path: str

    def latest(self) -> tuple[int, object] | None:
        done = [n for n in files.list_children(self.spark, self.path) if n.startswith("cursor-")]
        for name in reversed(done):
            folder = f"{self.path}/{name}"
            if files.complete(self.spark, folder):
                row = self.spark.read.text(folder).first()
                return int(name.split("-")[1]), json.loads(row[0])["cursor"]
        return None

    def save(self, seq: int, cursor) -> None:
        payload = json.dumps({"cursor": cursor}, default=str)
        self.spark.createDataFrame([(payload,)], "value string").coalesce(1).write.mode("errorifexists").text(
            f"{self.path}/cursor-{seq:010d}"
        )


def _json_cursor(value):
    if isinstance(value, (list, tuple)):
        return [_json_cursor(v) for v in value]
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    return value


def pull(
    spark: SparkSession,
    state: str,
    default_cursor,
    select_batch,
    next_cursor,
) -> tuple[DataFrame, object]:
    """Run one pull: batch after the stored (or default) cursor, write it, then persist the next cursor.

    ``select_batch(cursor)`` returns the batch DataFrame and
    ``next_cursor(batch, cursor)`` computes the cursor after it from the
    written batch.  Returns the written batch (read back) and the new cursor.
    """
    store = CursorStore(spark, f"{state}/cursors")
    last = store.latest()
    seq, cursor = (last[0] + 1, last[1]) if last else (1, default_cursor)
    batch_path = files.write_once(select_batch(cursor), f"{state}/batches", f"batch-{seq:010d}")
    written = spark.read.parquet(batch_path)
    new_cursor = _json_cursor(next_cursor(written, cursor))
    store.save(seq, new_cursor)
    return written, new_cursor


def login_pull(spark: SparkSession, logins: DataFrame, state: str, checkpoint: int = 0, columns=None):
    """Pull login events after the rising event-id checkpoint."""
    cols = columns or logins.columns

    def batch(cursor):
        return rising_id_extract(logins, "event_id", int(cursor)).select(*cols)

    def nxt(written, cursor):
        top = written.agg(F.max("event_id")).first()[0]
        return int(top) if top is not None else int(cursor)

    return pull(spark, state, checkpoint, batch, nxt)


def time_cursor_pull(spark: SparkSession, log: DataFrame, state: str, ts_col: str, id_col: str, cursor, limit: int,
                     columns=None):
    """Pull the oldest rows after a (timestamp, id) cursor, at most ``limit`` per batch."""
    cols = columns or log.columns

    def batch(cur):
        return rising_time_extract(log, ts_col, id_col, tuple(cur), limit).select(*cols)

    def nxt(written, cur):
        last = written.orderBy(F.col(ts_col).desc(), F.col(id_col).desc()).select(ts_col, id_col).first()
        return [last[0], last[1]] if last is not None else list(cur)

    return pull(spark, state, list(cursor), batch, nxt)
