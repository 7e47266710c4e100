"""Tables kept in immutable month folders, with a manifest for each version.

A version lists one folder for every month.  A change writes new folders for the months it
touches and a new manifest that keeps the others, so its cost follows the change, not the
table.  Earlier versions stay readable.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.sources import files

MONTH = "_month"
UNDATED = "undated"
MANIFEST = "month string, path string"


class MonthlyTable:
    """The table under ``root``, split by the month of ``date_col``; rows without a date have a folder of their own."""

    def __init__(self, spark: SparkSession, root: str, date_col: str):
        self.spark, self.root, self.date_col = spark, root, date_col
        self.schema: StructType | None = None  # known after a write; else read from the files
        self.known: tuple[str | None, dict[str, str]] = None, {}  # the version read last; versions never change

    def month(self):
        return F.coalesce(F.date_format(self.date_col, "yyyy-MM"), F.lit(UNDATED))

    def folders(self) -> dict[str, str]:
        """The folder of each month in the newest version."""
        versions = self._versions()
        if versions and versions[-1] != self.known[0]:
            rows = self.spark.read.schema(MANIFEST).json(f"{self.root}/versions/{versions[-1]}").collect()
            self.known = versions[-1], dict(rows)
        return dict(self.known[1])

    def _versions(self) -> list[str]:
        return [name for name in files.list_children(self.spark, f"{self.root}/versions") if name.startswith("v-")]

    def read(self, months: list[str] | None = None) -> DataFrame | None:
        """The rows of the newest version, or of some months of it; None if there are none."""
        paths = [path for month, path in sorted(self.folders().items()) if months is None or month in months]
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(*paths) if paths else None

    def has(self, number: int) -> bool:
        return any(name.startswith(_version(number)) for name in self._versions())

    def replace(self, number: int, months: list[str], rows: DataFrame) -> None:
        """Write version ``number``, in which ``rows`` are all there is of ``months``."""
        data, self.schema = f"{self.root}/data/{uuid.uuid4().hex}", rows.schema
        rows.withColumn(MONTH, self.month()).hint("rebalance", F.col(MONTH)).write.partitionBy(MONTH).parquet(data)
        new = {name.partition("=")[2]: f"{data}/{name}" for name in files.list_children(self.spark, data) if name.startswith(f"{MONTH}=")}
        listed = {month: path for month, path in self.folders().items() if month not in months} | new
        manifest = "".join(json.dumps({"month": month, "path": path}) + "\n" for month, path in sorted(listed.items()))
        files.write_text(self.spark, f"{self.root}/versions", f"{_version(number)}-{uuid.uuid4().hex[:8]}", manifest)

    def merge(self, number: int, batch: DataFrame, key: list[str]) -> None:
        """Insert the rows of ``batch``, or let them replace those with the same key, as version ``number``.

        A version that exists stays as it is, and merging the same rows again changes nothing.
        """
        if self.has(number):
            return
        # Written first: the batch is read once, and the rest works on its rows alone.
        path = f"{self.root}/arrived/{uuid.uuid4().hex}"
        batch.dropDuplicates(key).write.parquet(path)
        arriving, self.schema = self.spark.read.schema(batch.schema).parquet(path), batch.schema
        current = self.read()
        touched = arriving.select(self.month().alias(MONTH))
        if current is not None:
            # A known key may have been stored under another month.
            touched = touched.unionByName(current.join(arriving.select(*key), key, "left_semi").select(self.month().alias(MONTH)))
        months = [row[0] for row in touched.distinct().collect()]
        stored = self.read(months)
        kept = arriving if stored is None else stored.join(arriving.select(*key), key, "left_anti").unionByName(arriving)
        self.replace(number, months, kept)


def _version(number: int) -> str:
    return f"v-{number:012d}"
