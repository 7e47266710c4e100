"""People behind ids: groups of ids that an identity graph links, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import scratch_path


def linked_ids(links: DataFrame, a: str = "a_id", b: str = "b_id") -> DataFrame:
    """``id`` and ``person`` of every linked id; a person is named by their smallest id.

    In each round every id, and the id that names its person so far, takes the smallest name
    among its neighbours, and then the name that this one has itself by now.  Paths thus
    shorten by half or more, and rounds grow with the logarithm of the longest one.  Rounds are
    written, so that a lost executor costs no earlier round.
    """
    spark, root = links.sparkSession, scratch_path(links.sparkSession, "people")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    pairs = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.col(a).alias("id"), F.col(b).alias("other"))
    pairs = saved(pairs.unionByName(pairs.select(F.col("other").alias("id"), F.col("id").alias("other"))).distinct(), "links")
    names, round_no = saved(pairs.groupBy("id").agg(F.least("id", F.min("other")).alias("person")), "round0"), 0
    while True:
        near = pairs.join(names.select(F.col("id").alias("other"), F.col("person").alias("near")), "other").join(names, "id")
        smaller = near.where("near < person").select(F.explode(F.array("id", "person")).alias("id"), "near")
        if smaller.isEmpty():
            return names
        smaller = smaller.groupBy("id").agg(F.min("near").alias("near"))
        hooked = names.join(smaller, "id", "left").select("id", F.least("person", "near").alias("person"))
        round_no += 1
        hooked = saved(hooked, f"hooked{round_no}")
        onward = hooked.select(F.col("id").alias("person"), F.col("person").alias("onward"))
        names = saved(hooked.join(onward, "person").select("id", F.col("onward").alias("person")), f"round{round_no}")
