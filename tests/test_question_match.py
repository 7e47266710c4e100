"""The closest verified question equals the best of all pairs, from far fewer pairs."""

from __future__ import annotations

import random

from marquee.operators import evaluation
from marquee.operators import search as S
from plan_metrics import largest_metric


def test_closest_question_equals_scoring_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]

    def question():
        return " ".join(["what", "is", "the", *(words[int(300 * rng.random() ** 3)] for _ in range(rng.randrange(6))), "by", "month"])

    verified = spark.createDataFrame([(i, question()) for i in range(400)] + [(400, None), (401, ""), (402, "What is the")], "v long, text string")
    rows = [(i, question()) for i in range(150)] + [(150, None), (151, "?!"), (152, "zzz"), (153, "the month"), (153, "the month")]
    asked = spark.createDataFrame(rows, "q long, text string")
    index = S.build_search_index(verified, "v", "text", [])
    pairs = S.bm25_scores(index, asked.distinct(), ["q"], "text")
    best = {r.q: (r.doc_id, r.score) for r in S.top_k(pairs, ["q"], 1).collect()}
    got = evaluation.verified_question_match(asked, verified, ["q"], "v").collect()
    assert sorted(r.q for r in got) == sorted(q for q, _ in rows)
    assert {r.q: (r.matched_v, r.score) for r in got} == {q: best.get(q, (None, None)) for q, _ in rows}
    matcher = evaluation.QuestionMatcher.over(verified, "v", "text")
    assert matcher.candidates(asked.withColumnRenamed("text", "query")).count() < pairs.count() / 3


def test_long_questions_are_not_carried_to_their_candidates(spark):
    verified = spark.createDataFrame([(i, f"spend of channel c{i} by month") for i in range(50)], "v long, text string")
    padding = "?! " * 40_000
    asked = spark.createDataFrame([(i, f"spend by month {padding} {i}") for i in range(40)], "q long, text string")
    best = evaluation.QuestionMatcher.over(verified, "v", "text").closest(asked.withColumnRenamed("text", "query"))
    assert len(best.collect()) == 40
    assert largest_metric(best._jdf.queryExecution().executedPlan(), "dataSize") < 40 * len(padding)
