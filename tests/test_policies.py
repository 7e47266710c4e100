"""Policies: the anchored e-mail mask equals the plain greedy rule on any text; default-deny row filter."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.policies import EMAIL_MASK, EMAIL_MASK_PATTERN, region_of, regional_row_filter


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet="ab@ .\n\r é", max_size=40), min_size=1, max_size=30))
def test_anchored_mask_equals_greedy_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        F.regexp_replace("t", ".+@", EMAIL_MASK).alias("plain"), F.regexp_replace("t", EMAIL_MASK_PATTERN, EMAIL_MASK).alias("anchored")
    ).collect()
    assert all(r.plain == r.anchored for r in rows)


def test_row_filter_default_deny(spark):
    df = spark.createDataFrame([("AMER",), ("EMEA",), (None,)], "data_region string")
    count = {p: df.where(regional_row_filter(p)).count() for p in ["GLOBAL_ANALYST", "AMER_ANALYST", "INTERN", "_ANALYST"]}
    assert count == {"GLOBAL_ANALYST": 3, "AMER_ANALYST": 1, "INTERN": 0, "_ANALYST": 0}
    assert region_of("EMEA_ANALYST") == "EMEA" and region_of("GLOBAL_ANALYST") is None
