"""File areas: exports, snapshots and small state files on any Hadoop-compatible store.

Folders are listed through the session's Hadoop file system, so the same
code works on local disk, HDFS or an object store.  Writers never overwrite:
each export or snapshot goes to a new folder, and an existing folder makes the
write fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def complete(spark: SparkSession, path: str) -> bool:
    """A folder written by Spark that finished (it holds the ``_SUCCESS`` marker)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def state(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of change of a file, or of each file in a folder: what tells one state of a table from another."""
    fs, hpath = _fs(spark, path)
    return sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(hpath))


# JSON text keeps times to the microsecond, so that they read back as stored.
JSON_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def export_json(df: DataFrame, root: str, log_name: str, run_id: str) -> str:
    """Unload rows as gzip-compressed JSON lines under ``root/log_name/run_id``.

    The folder is new for every run; an existing folder fails the run
    (``errorifexists``) instead of overwriting an earlier export.
    """
    path = f"{root.rstrip('/')}/{log_name}/{run_id}"
    df.write.mode("errorifexists").options(**JSON_TIMES, compression="gzip").json(path)
    return path


def export_json_runs(df: DataFrame, root: str, log_name: str, run: str) -> str:
    """Unload the rows of many runs in one pass: a folder ``root/log_name/<run>=...`` for each value of column ``run``."""
    path = f"{root.rstrip('/')}/{log_name}"
    df.write.mode("errorifexists").partitionBy(run).options(**JSON_TIMES, compression="gzip").json(path)
    return path


def scan_files(spark: SparkSession, path: str, fmt: str, schema: StructType | None = None, with_file: bool = False) -> DataFrame:
    """Read staged JSON, CSV or text files, optionally tagging each row with its source file."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if fmt == "json":
        reader = reader.options(**JSON_TIMES)
    df = reader.format(fmt).load(path)
    if with_file:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new, immutable snapshot folder (never over an existing one)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def scan_jdbc(spark: SparkSession, url: str, table: str, cursor_col: str, lower, upper, partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Pull a remote table in parallel ranges of a rising cursor column (pushed to the source)."""
    return spark.read.jdbc(
        url, table, column=cursor_col, lowerBound=lower, upperBound=upper, numPartitions=partitions,
        properties=properties or {},
    )


def complete_child(spark: SparkSession, root: str, prefix: str) -> str | None:
    """The first complete folder under ``root`` whose name starts with ``prefix``, if any."""
    for name in list_children(spark, root):
        if name.startswith(prefix) and complete(spark, f"{root}/{name}"):
            return f"{root}/{name}"
    return None


def write_once(df: DataFrame, root: str, prefix: str, fmt: str = "parquet") -> str:
    """Write ``df`` under ``root`` once per ``prefix``: reuse a complete earlier write, else write a new folder.

    An attempt interrupted before it completed is left in place and ignored;
    the new attempt goes to a fresh folder, so nothing is overwritten.
    """
    import uuid

    done = complete_child(df.sparkSession, root, prefix)
    if done:
        return done
    path = f"{root}/{prefix}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def write_text(spark: SparkSession, root: str, name: str, text: str) -> None:
    """Write a small file from the driver.  It gets its name once it is whole, so readers never see a part of it."""
    fs, target = _fs(spark, f"{root}/{name}")
    unfinished = _fs(spark, f"{root}/_{name}")[1]  # Spark reads no files whose names start like this
    stream = fs.create(unfinished)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(unfinished, target):
        raise OSError(f"cannot write {root}/{name}")


def load_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Create a table from a query or literal rows (``errorifexists``), or add to it (``append``)."""
    if mode not in ("errorifexists", "append"):
        raise ValueError("tables are created or appended to; replacing one is a new snapshot path")
    df.write.mode(mode).parquet(path)


def update_where(df: DataFrame, cond, assignments: dict) -> DataFrame:
    """Rewrite or add columns on rows matching ``cond``; other rows keep their values.

    Parquet has no in-place update, so the caller writes the result as a new
    snapshot (``write_snapshot``) instead of over the table being read.
    """
    out = df
    for col, value in assignments.items():
        old = F.col(col) if col in df.columns else F.lit(None)
        out = out.withColumn(col, F.when(cond, value).otherwise(old))
    return out
