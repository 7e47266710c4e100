"""Closest values at any edit distance, against all pairs."""

from __future__ import annotations

import random

from marquee.operators.text_match import resolve_values


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_phrase_gets_its_closest_value(spark):
    draw = random.Random(8)
    names = ["".join(draw.choices("abcdéf g", k=draw.randint(1, 14))) for _ in range(60)] + ["Quite A Long Name Of A Company", "ß", "aaaaaaaa"]
    phrases = ["".join(draw.choices("abcdéfxyz ", k=draw.randint(0, 25))) for _ in range(70)] + [n.lower()[:-3] for n in names[:20]] + ["漢字" * 20, "aaaa"]
    out = resolve_values(
        spark.createDataFrame([(p,) for p in [*phrases, None]], "phrase string"), spark.createDataFrame([(n,) for n in [*names, None]], "value string"), "phrase", "value"
    )
    found = {r.phrase: (r.best, r.distance) for r in out.collect()}
    assert found.pop(None) == (None, None) and set(found) == set(phrases)
    for phrase, (best, distance) in found.items():
        expected = min((_edits(phrase, n.lower()), n.encode()) for n in names)
        assert (distance, best.encode()) == expected, phrase


def test_no_values(spark):
    out = resolve_values(spark.createDataFrame([("a",)], "phrase string"), spark.createDataFrame([], "value string"), "phrase", "value")
    assert [tuple(r) for r in out.collect()] == [("a", None, None)]
