"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import Workspace


def connected_components(links: DataFrame, space: Workspace, name: str) -> DataFrame:
    """``id`` and ``component`` (the smallest id it reaches) of every id in ``links`` (columns a and b).

    Each round points every id's larger neighbours, then its smaller ones, to the smallest id
    it knows; it ends when all links form stars.  Rounds grow with the logarithm of a
    component's diameter.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before, rounds = space.save(links, f"{name}0"), None, 0
    while True:
        state = links.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")), F.lit(0))).first()
        if state == before or state[0] == 0:
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a > b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
        rounds += 1
        links = space.save(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), f"{name}{rounds}")
        space.drop(f"{name}{rounds - 1}")
        before = state
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots.select("id", F.col("id").alias("component")))
