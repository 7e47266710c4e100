"""Hybrid search equals the fusion of both full rankings, under the access filter."""

from __future__ import annotations

import random

import pytest

from marquee.operators import hybrid
from marquee.operators.search import build_search_index
from plan_metrics import largest_metric


def ranking(scores: dict) -> dict:
    order = sorted(scores, key=lambda doc: (-scores[doc], doc))
    return {doc: place for place, doc in enumerate(order, 1)}


def fused(keyword: dict, vector: dict, k: int, offset: int) -> list[tuple]:
    ranks = [ranking(keyword), ranking(vector)]
    total = {doc: sum(1.0 / (r[doc] + offset) for r in ranks if doc in r) for doc in {*keyword, *vector}}
    return sorted(total.items(), key=lambda item: (-item[1], item[0]))[:k]


@pytest.mark.parametrize("k, offset", [(1, 0), (3, 2), (5, 60)])
def test_fusion_equals_both_full_rankings(spark, k, offset):
    rng = random.Random(k)
    keyword, vector = {}, {}
    for request, size in enumerate([0, 1, 4, 300, 400]):
        # Few distinct scores make ties; request 4 ranks its documents in opposite orders.
        keyword[request] = {d: float(rng.randrange(40)) for d in range(size) if rng.random() < 0.7}
        vector[request] = {d: rng.randrange(-50, 50) / 50 for d in range(size)}
        if request == 4:
            keyword[request] = {d: float(size - d) for d in range(size)}
            vector[request] = {d: d / size for d in range(size)}

    def frame(scores):
        return spark.createDataFrame([(r, d, s) for r in scores for d, s in scores[r].items()], "request_id int, doc_id long, score double")

    out = {}
    for row in hybrid.fuse(frame(keyword), frame(vector), "request_id", k, offset).collect():
        out.setdefault(row.request_id, []).append((row["rank"], row.doc_id, row.score))
    for request in keyword:
        want = fused(keyword[request], vector[request], k, offset)
        assert sorted(out.get(request, [])) == [(i, d, pytest.approx(s, abs=1e-6)) for i, (d, s) in enumerate(want, 1)]


def test_a_request_sees_documents_of_its_accounts_only(spark):
    rows = [(i, "budget", ["a", "b", "b", None] if i >= 197 else ["c"], [1.0, i / 1000]) for i in range(200)]
    rows += [(200, "budget", None, [1.0, 0.0]), (201, "budget", [], [1.0, 0.0]), (202, None, ["a"], [0.0, 0.0]), (203, "pacing", ["a"], None)]
    docs = spark.createDataFrame(rows, "doc_id long, content string, authorized_ids array<string>, vector array<float>")
    index = build_search_index(docs.drop("vector"), "doc_id", "content", ["authorized_ids"])
    requests = spark.createDataFrame(
        [(1, "budget", [1.0, 0.0], ["a", "b"]), (2, "budget", [1.0, 0.0], []), (3, "pacing", None, ["a"])],
        "request_id int, query string, vector array<float>, accounts array<string>",
    )
    out = hybrid.hybrid_search(index, docs.select("doc_id", "vector"), requests, "request_id", 5).collect()
    assert sorted((r.request_id, r["rank"], r.doc_id) for r in out) == [(1, 1, 197), (1, 2, 198), (1, 3, 199), (3, 1, 203)]


def test_only_pairs_that_a_request_may_see_are_made(spark):
    accounts, each = 60, 5
    rows = [(i, "budget budget pacing" if i % 2 else "lift", [f"a{i % accounts}"], [1.0, i / 100]) for i in range(accounts * each)]
    docs = spark.createDataFrame(rows, "doc_id long, content string, authorized_ids array<string>, vector array<float>")
    index = build_search_index(docs.drop("vector"), "doc_id", "content", ["authorized_ids"])
    requests = spark.createDataFrame(
        [(a, "budget", [0.0, 1.0], [f"a{a}"]) for a in range(accounts)], "request_id long, query string, vector array<float>, accounts array<string>"
    )
    scores = hybrid.allowed_scores(index, docs.select("doc_id", "vector"), requests, "request_id")
    got = {(r.request_id, r.doc_id): r.keyword for r in scores.collect()}
    assert set(got) == {(i % accounts, i) for i in range(accounts * each)}
    assert largest_metric(scores._jdf.queryExecution().executedPlan(), "numOutputRows") <= 3 * len(rows)
    whole = {(r.request_id, r.doc_id): r.score for r in index.scores(requests, ["request_id"]).collect()}
    assert {pair: score for pair, score in got.items() if score is not None} == {pair: pytest.approx(whole[pair]) for pair in got if pair in whole}
