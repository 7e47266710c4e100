"""People behind ids, and audiences that count each person once."""

from __future__ import annotations

import random

from marquee.operators import governance
from marquee.operators.people import linked_ids


def test_linked_ids_are_connected_components(spark):
    draw = random.Random(3)
    links = [(f"a{draw.randrange(80)}", f"b{draw.randrange(80)}") for _ in range(70)] + [(f"p{i:03}", f"p{i + 1:03}") for i in range(60)]
    links += [links[0], ("x", "x"), (None, "b1"), ("b1", None)]
    group = {i: i for pair in links if None not in pair for i in pair}
    for a, b in [pair for pair in links if None not in pair]:
        low, high = sorted((group[a], group[b]))
        group = {i: low if g == high else g for i, g in group.items()}
    found = linked_ids(spark.createDataFrame(links, "a_id string, b_id string"))
    assert sorted(map(tuple, found.collect())) == sorted(group.items())
    assert linked_ids(spark.createDataFrame([], "a_id string, b_id string")).count() == 0


def test_audience_counts_people_not_ids(spark):
    # Made-up ids: a1 and a2 are one person; a3 meets b3 only through the third party's c3; a4 and b9 have no links.
    identity = spark.createDataFrame([("a1", "b1"), ("a2", "b1"), ("a3", "c3"), ("b3", "c3")], "a_id string, b_id string")
    exposures = spark.createDataFrame([(1, a) for a in ("a1", "a2", "a3", "a4")] + [(2, "a4")], "campaign_id long, a_id string")
    conversions = spark.createDataFrame([("b1",), ("b3",), ("b9",)], "b_id string")
    out = governance.audience_overlap(exposures, conversions, identity, 1).collect()
    assert [tuple(r) for r in out] == [(1, 3, 2, 66.67)]
