"""Keeping the search index fresh from a stream of document versions.

Each micro-batch becomes one segment of the index, written with ``foreachBatch``: its
documents replace any earlier version of the same id, and only they are tokenized and
written.  The index version carries the batch's number and is committed last; replaying a
batch whose version exists does nothing, so a restart from the checkpoint is safe.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators.search_segments import StoredIndex, add_segment, open_index
from marquee.streaming.jobs import read_landed, run_available

ARRIVAL = "_arrival"


def newest_versions(batch: DataFrame, id_col: str) -> DataFrame:
    """Of several rows with one id, the one that arrived last, by the column ``_arrival``."""
    columns = [c for c in batch.columns if c != ARRIVAL]
    newest = batch.groupBy(id_col).agg(F.max_by(F.struct(*columns), ARRIVAL).alias("_row"))
    return newest.select(*[F.col("_row")[c].alias(c) for c in columns])


def committed_index(spark: SparkSession, root: str, attributes: list[str]) -> StoredIndex:
    index = open_index(spark, root, attributes)
    if index is None:
        raise LookupError(f"no committed index under {root}")
    return index


def refresh_from_stream(spark: SparkSession, source: str, schema: StructType, root: str, checkpoint: str,
                        enrich: Callable[[DataFrame], DataFrame], id_col: str, text_col: str,
                        attributes: list[str]) -> None:
    """Apply every landed document file to the index, one committed version per micro-batch."""
    file = F.col("_metadata")
    arrival = F.struct(file["file_modification_time"], file["file_name"], file["row_index"])
    stream = read_landed(spark, source, schema).withColumn(ARRIVAL, arrival)

    def each(batch: DataFrame, batch_id: int) -> None:
        add_segment(root, batch_id, enrich(newest_versions(batch, id_col)), id_col, text_col, attributes)

    run_available(stream.writeStream.foreachBatch(each), checkpoint)
