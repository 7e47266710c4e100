"""Matching loose text to stored values: exact nearest neighbours under edit distance.

Candidates come from deletion neighbourhoods: two strings within edit
distance r share a string obtained by deleting at most r characters from
each.  Joining phrases and values on those variants finds *every* value
within distance r without comparing all pairs.  Farther values are found by the
letter groups they share with the phrase.  The search radius grows; a phrase is
settled as soon as its best distance is no larger than the radius searched (no
unseen value can be closer), so each answer is the exact nearest value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from marquee.session import scratch_path


def deletion_variants(text: Column, radius: int) -> Column:
    """All distinct strings obtained from ``text`` by deleting at most ``radius`` characters."""
    current = F.array(text)
    seen = current
    for _ in range(radius):
        current = F.array_distinct(
            F.flatten(
                F.transform(
                    current,
                    lambda s: F.transform(
                        F.sequence(F.lit(1), F.greatest(F.char_length(s), F.lit(1))),
                        lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.lit(1 << 30))),
                    ),
                )
            )
        )
        seen = F.array_distinct(F.concat(seen, current))
    return seen


def _candidates(phrases: DataFrame, values: DataFrame, radius: int) -> DataFrame:
    pv = phrases.select("phrase", F.explode(deletion_variants(F.col("phrase"), radius)).alias("v"))
    vv = values.select("value", "lowered", F.explode(deletion_variants(F.col("lowered"), radius)).alias("v"))
    pairs = pv.join(vv, "v").select("phrase", "value", "lowered").distinct()
    return pairs.select("phrase", "value", F.levenshtein("phrase", "lowered").alias("distance"))


def letter_groups(text: Column) -> Column:
    """The pairs of neighbouring characters of a text with its ends marked, each with the number of its occurrence.

    A text of n characters has n + 1, and one edit changes two of them at most.
    """
    marked = F.concat(F.lit("\x02"), text, F.lit("\x03"))
    pairs = F.transform(F.sequence(F.lit(1), F.char_length(text) + 1), lambda i: F.substring(marked, i, F.lit(2)))
    return F.transform(pairs, lambda pair, i: F.concat(pair, F.size(F.filter(F.slice(pairs, F.lit(1), i + 1), lambda p: p == pair)).cast("string")))


def _far_candidates(phrases: DataFrame, values: DataFrame, radius: int) -> DataFrame:
    """Pairs that contain every value within ``radius`` edits of a phrase.

    Such a value lacks at most 2 * radius of the phrase's letter groups, so it has one of any
    2 * radius + 1 of them: the rarest are looked up.  Phrases with fewer groups than that are
    paired with the values of about their length.
    """
    groups = values.select("value", "lowered", F.explode(letter_groups(F.col("lowered"))).alias("g"))
    rarity = groups.groupBy("g").agg(F.count("*").alias("values"))
    own = phrases.where(F.char_length("phrase") >= 2 * radius).select("phrase", F.explode(letter_groups(F.col("phrase"))).alias("g"))
    own = own.join(rarity, "g", "left").fillna(0, ["values"])
    rank = F.row_number().over(Window.partitionBy("phrase").orderBy("values", "g"))
    rarest = own.withColumn("rank", rank).where(F.col("rank") <= 2 * radius + 1).select("phrase", "g")
    near = rarest.join(groups, "g").where(F.abs(F.char_length("phrase") - F.char_length("lowered")) <= radius)
    short = phrases.where(F.char_length("phrase") < 2 * radius)
    lengths = F.explode(F.sequence(F.char_length("phrase") - radius, F.char_length("phrase") + radius)).alias("length")
    alike = short.select("phrase", lengths).join(values.withColumn("length", F.char_length("lowered")), "length")
    pairs = near.select("phrase", "value", "lowered").distinct().unionByName(alike.select("phrase", "value", "lowered"))
    return pairs.select("phrase", "value", F.levenshtein("phrase", "lowered").alias("distance"))


def _written(rows: DataFrame) -> DataFrame:
    """Rows kept in the shared folder, so that later rounds do not search for them again."""
    path = scratch_path(rows.sparkSession, "value-matches")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def resolve_values(phrases: DataFrame, values: DataFrame, phrase_col: str, value_col: str, near: int = 2) -> DataFrame:
    """For each phrase, the value with the smallest edit distance to it (case-folded); ties to the smaller value.

    Every phrase gets one row with its closest value, however far that is; ``best`` and
    ``distance`` are null only for a null phrase or when there are no values.  Up to ``near``
    edits are searched one by one, and from there on twice as many each time.
    """
    p = phrases.select(F.col(phrase_col).alias("phrase")).distinct()
    v = values.select(F.col(value_col).alias("value")).where("value IS NOT NULL").distinct().withColumn("lowered", F.lower("value"))
    resolved, pending, radius, farthest = None, p.where("phrase IS NOT NULL"), 1, None
    while farthest is None or radius < 2 * farthest:
        cand = _candidates(pending, v, radius) if radius <= near else _far_candidates(pending, v, radius)
        w = Window.partitionBy("phrase").orderBy("distance", "value")
        best = cand.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn", "lowered")
        settled = best.where(F.col("distance") <= radius)
        if radius > near:
            settled = _written(settled)
        resolved = settled if resolved is None else resolved.unionByName(settled)
        pending = pending.join(settled.select("phrase"), "phrase", "left_anti")
        if pending.isEmpty():
            break
        if farthest is None and radius >= near:
            # No distance is greater than the longer of both texts.
            pending = _written(pending)
            lengths = pending.select(F.char_length("phrase").alias("n")).unionByName(v.select(F.char_length("lowered").alias("n")))
            farthest = max(lengths.agg(F.max("n")).first()[0], 1)
        radius = radius + 1 if radius < near else 2 * radius
    settled = resolved.select(F.col("phrase").alias("found"), F.col("value").alias("best"), F.col("distance").cast(IntegerType()))
    return p.join(settled, F.col("phrase") == F.col("found"), "left").select("phrase", "best", "distance")
