"""The saved index: equal to a rebuild after any changes, and searches that pass blocks over without missing a hit."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marquee.operators import search as S
from marquee.operators.search_segments import add_segment, merge_segments, open_index
from marquee.session import scratch_path
from marquee.streaming.search_refresh import newest_versions

SCHEMA = "doc_id long, content string, region string"
COLUMNS = ["doc_id", "term", "tf", "dl", "df", "region"]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _documents(seed, ids):
    """Made-up texts in which a few words are very common."""
    draw = random.Random(seed)
    words = [f"w{int(draw.paretovariate(0.6)) % 400}" for _ in range(5000)]
    return [(i, " ".join(draw.choices(words, k=draw.randint(0, 60))), draw.choice(["A", "B", None])) for i in ids] + [(10_000 + seed, None, "A")]


@pytest.fixture(scope="module")
def changed(spark):
    """An index after three batches, and the documents it must hold."""
    root, documents = scratch_path(spark, "test-index"), {}
    for number, ids in enumerate([range(400), range(350, 500), range(0, 60, 3)]):
        rows, gone = _documents(number, ids), [i for i in range(number * 100, number * 100 + 20) if i not in ids]
        deletes = spark.createDataFrame([(i,) for i in gone], "doc_id long")
        index = add_segment(root, number, spark.createDataFrame(rows, SCHEMA), "doc_id", "content", ["region"], deletes=deletes, terms_in_folder=700)
        documents = {i: r for i, r in documents.items() if i not in gone} | {r[0]: r for r in rows}
    return root, index, spark.createDataFrame(list(documents.values()), SCHEMA)


def test_segments_equal_a_rebuild(spark, changed):
    root, index, documents = changed
    rebuilt = _rows(S.index_postings(S.build_search_index(documents, "doc_id", "content", ["region"]), ["region"]).select(*COLUMNS))
    assert len(index.segments) == 3 and _rows(S.index_postings(index.tables(), ["region"]).select(*COLUMNS)) == rebuilt
    again = add_segment(root, 2, documents.limit(0), "doc_id", "content", ["region"])
    assert again.segments == index.segments  # a repeated batch changes nothing
    merged = merge_segments(root, index, terms_in_folder=700)
    assert len(merged.segments) == 1 and open_index(spark, root, ["region"]).segments == merged.segments
    assert _rows(S.index_postings(merged.tables(), ["region"]).select(*COLUMNS)) == rebuilt
    assert _rows(S.index_postings(index.tables(), ["region"]).select(*COLUMNS)) == rebuilt


def test_search_finds_the_best_with_fewer_blocks(spark, changed):
    _, index, documents = changed
    plain = S.build_search_index(documents, "doc_id", "content", ["region"])
    requests = spark.createDataFrame([(1, "w1"), (2, "w1 w2 w7"), (3, "w1 w333"), (4, "none such"), (5, None), (6, "w5 W5 w9 w40")], "id int, query string")
    for k in (1, 5, 1000):
        for where in (None, F.col("region") == "B"):
            assert _rows(index.search(requests, k, ["id"], where=where)) == _rows(plain.search(requests, k, ["id"], where=where))
    terms = index._weighted_terms(requests, ["id"], "query", None)
    blocks, needed = (dict(b.groupBy("id").count().collect()) for b in (index._blocks(terms), index.needed_blocks(terms, ["id"], 1)))
    assert needed[1] <= blocks[1] / 4 and sum(needed.values()) < sum(blocks.values())


def test_search_shuffles_no_postings(spark, changed):
    _, index, _ = changed
    requests = spark.createDataFrame([(1, "w1 w2")], "id int, query string")
    blocks = index._blocks(index._weighted_terms(requests, ["id"], "query", None))
    plan = blocks._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert "dynamicpruning" in plan


def test_the_newest_of_several_versions_stays(spark):
    batch = spark.createDataFrame([(1, "old", 1), (1, "new", 3), (1, "middle", 2), (2, None, 1)], "id int, content string, _arrival int")
    assert _rows(newest_versions(batch, "id")) == [(1, "new"), (2, None)]
