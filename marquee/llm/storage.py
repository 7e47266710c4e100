"""Intermediate tables and files in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.session import scratch_path


class Workspace:
    """A new folder for the intermediate tables of one run.

    Tables are written rather than cached: they outlive a lost executor, cut the
    lineage and give the planner exact sizes.  ``drop`` removes tables that this
    workspace wrote; what a returned DataFrame still reads stays in place.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.path = scratch_path(spark, purpose)
        self._written: set[str] = set()

    def save(self, df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
        """Write ``df``, in Spark's usual compression unless another is named, and return the written table."""
        df.write.parquet(f"{self.path}/{name}", compression=compression)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self._written:
                self._written.discard(name)
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
