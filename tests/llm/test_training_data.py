"""Training-data operators against brute force, exact round trips and held-out accuracy, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import duplicates, huffman, jobs, language, mixing, near_duplicates, packing, periodic, phrases, pieces, privacy, shards, token_files, vectors, warc
from marquee.llm.storage import Workspace
from marquee.llm.text import word_count

SCHEMA = "doc_id long, text string, lang string, source string, shard string, size string, kept string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near and exact copies, nulls, blanks, a very long text, and repeated rows."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 90))) for _ in range(60)]
    for text in texts[:20]:
        words = text.split()
        words[draw.randrange(len(words))] = "Changed"
        texts += [" ".join(words), text.replace(" ", "\n\t")]
    texts += [None, "", " \n", "one", "ONE", " ".join(draw.choices(vocabulary, k=60_000)), "é 漢字 😀 x"]
    out = [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else f"s{i % 4}", "clash", "clash", "clash") for i, t in enumerate(texts)]
    return out + [out[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_repeats(docs, rows, none):
    groups: dict[str, list] = {}
    for r in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", r[1] or ""), []).append(r)
    expected = set()
    for key, group in groups.items():
        best = min(group, key=lambda r: (-len(r[1] or ""), r[0]))[0]
        expected |= {(r[0], best, len(group), r[0] == best, hashlib.sha256(key.encode()).hexdigest()) for r in group}
    assert {tuple(r) for r in duplicates.find_repeats(docs).collect()} == expected
    stays = duplicates.drop_repeats(docs)
    assert stays.columns == docs.columns
    assert sorted(r.doc_id for r in stays.collect()) == sorted(e[0] for e in expected if e[3])
    assert duplicates.find_repeats(none).count() == duplicates.drop_repeats(none).count() == 0


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates(docs, rows, none, words, percent):
    def shingles(text):
        found = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    out = near_duplicates.find_near_duplicates(docs, words, percent).collect()
    assert len(out) == len(rows)
    assert {tuple(r) for r in out} == {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_duplicates.find_near_duplicates(none).count() == 0


def test_groups_of_one_bucket_are_joined_on_full_sets():
    import pyarrow as pa

    sets = [list(range(100)), list(range(1, 101)), list(range(60, 160)), list(range(61, 161))]
    table = pa.table({
        "node": [4, 3, 2, 1], "group": [4, 3, 2, 1], "signature": [np.zeros(128, np.uint16).tobytes()] * 4, "shingles": pa.array(sets, pa.list_(pa.int64())),
    })
    out = near_duplicates._link_groups(near_duplicates.least_matches(0.85, 128), 128, 85)(table)
    assert sorted(zip(*out.to_pydict().values(), strict=True)) == [(2, 1), (4, 3)]


def test_shards_are_even_and_gapless(docs, rows, none):
    out = shards.shard_by_bytes(docs.where("doc_id <> 105"), shards=4).collect()
    sizes = {r[0]: len((r[1] or "").encode()) + 1 for r in rows}
    assert len(out) == len(rows) - 1 and all(r["size"] == sizes[r.doc_id] for r in out)
    own = [[r for r in out if r["shard"] == s] for s in range(4)]
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in own)
    totals = [sum(r["size"] for r in s) for s in own]
    assert max(totals) - min(totals) <= 2 * max(r["size"] for r in out)
    assert shards.shard_by_bytes(none).count() == 0


def test_mixing_meets_targets(spark, none):
    draw = random.Random(3)
    sizes = [(i, None if i % 5 == 4 else f"s{i % 5}", draw.randint(0, 900)) for i in range(1500)]
    docs = spark.createDataFrame([*sizes, (9000, "s0", None)], "doc_id long, source string, n long")
    out, again = (sorted(mixing.mix_sources(docs, "n").select("doc_id", "source", "n", "target", "copies").collect(), key=lambda r: r.doc_id) for _ in range(2))
    assert out == again and len(out) == 1501 and {r.copies for r in out} <= {0, 1, 2}
    for source in {r.source for r in out}:
        own = [r for r in out if r.source == source]
        assert sum(r.copies * (r.n or 0) for r in own) == pytest.approx(own[0].target, rel=0.005)
    assert mixing.source_targets({"a": 10, "b": 100, None: 100}) == {"a": 20.0, "b": pytest.approx(590 / 3), None: pytest.approx(295 / 3)}
    assert mixing.mix_sources(none.withColumn("n", F.lit(1)), "n").count() == 0


def test_packing_is_whole_and_bounds_are_optimal(docs, none):
    counts = {1: 5, 3: 9, 4: 1, 9: 2, 10: 7, 30: 1}
    bounds = packing.bucket_bounds(counts, 3)
    padded = {b: sum(n * min(x for x in b if x >= k) for k, n in counts.items()) for b in ((*c, 30) for c in combinations(sorted(counts)[:-1], 2))}
    assert padded[tuple(bounds)] == min(padded.values())
    sized = docs.withColumn("n", word_count(F.coalesce("text", F.lit(""))))
    out = packing.pack(sized, "n", max_length=100, buckets=4, batch_tokens=400).collect()
    assert sum(r.tokens for r in out) == sized.agg(F.sum("n")).first()[0] and {r.doc_id for r in out} == {r.doc_id for r in docs.collect()}
    places = [(r.bucket_length, r.batch, r.place) for r in out if r.tokens]
    assert len(set(places)) == len(places) and all((p + 1) * b <= 400 for b, _, p in places)
    assert packing.pack(none.withColumn("n", F.lit(1)), "n").count() == 0


def test_language_of_held_out_texts(spark, none):
    draw = random.Random(1)
    spoken = {"x": "abcde", "y": "cdefg"}
    texts = [(i, " ".join("".join(draw.choices(spoken["xy"[i % 2]], k=6)) for _ in range(40)), "xy"[i % 2]) for i in range(300)]
    texts += [(900, None, "x"), (901, "12 !", "y"), (902, "", None), (903, "abcde " * 300_000, "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language.fit_filter(docs.where("doc_id < 200"))
    out = {r.doc_id: r for r in docs.select("doc_id", "lang", language.predictor(docs, model)(F.col("text")).alias("p")).collect()}
    assert np.mean([out[i].lang == out[i].p.lang for i in range(200, 300)]) > 0.95
    assert [out[i].p.lang for i in (900, 901, 902, 903)] == ["und", "und", "und", "x"]
    assert language.fit_filter(none).predict(np.frombuffer(b"abc", np.uint8), np.array([0, 3]))[0] == ["und"]


def test_pipeline_keeps_texts_without_labels(spark):
    texts = [(1, "some words", None), (2, "漢字", None), (3, None, None), (4, "12 !", None), (5, "", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.identify_language(spark, docs, "").collect())) == texts[:2]


def test_personal_data_places(docs, spark, none):
    # Made-up addresses and numbers.
    text = "é a@b.co_x@d.com, 1.2.3.4.5.6.7.8, 300.1.1.1, 4111 1111 1111 1111, +1 (555) 010-9999, " + "7" * 30
    rows = [(1, text), (2, None), (3, "plain"), (4, "9 " * 20_000)] + [(10 + i, f"{i} " + w + " call zorblax at jo@ex.org now") for i, w in enumerate("abcdef")]
    rows += [(100 + i, f"other words {i}") for i in range(40)]
    out = {r.doc_id: r for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in out[1].found] == [
        ("email", "a@b.co"), ("email", "_x@d.com"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    assert out[2].found == out[3].found == out[4].found == [] and out[3].sanitised == "plain"
    assert "zorblax" in {s.value for s in out[10].terms} and out[10].sanitised.count("[email]") == 1
    assert privacy.sanitise(none).count() == 0


def test_disclosure_counts_documents(spark):
    # Made-up addresses.
    long = " ".join(f"{'abcdefgh'[i % 8] * 4} garden jo@ex.org" for i in range(50))
    rows = [(0, long)] + [(i, f"garden number {i}" if i < 40 else f"plain {i}") for i in range(1, 1000)]
    out = {r.doc_id: r for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "garden" in out[0].sanitised and out[5].sanitised == "garden number 5"
    everywhere = [(i, f"{w} garden jo@ex.org") for i, w in enumerate(("one", "two", "six", "ten"))]
    assert {r.sanitised for r in privacy.sanitise(spark.createDataFrame(everywhere, "doc_id long, text string")).collect()} == {f"{w} garden [email]" for w in ("one", "two", "six", "ten")}


def test_terms_far_from_a_value_disclose_it(spark):
    # Made-up letters and address.
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(60)]
    rows = [(i, f"Dear Zorblax, {' '.join(draw.choices(words, k=60))} write to jo@ex.org") for i in range(5)]
    rows += [(i, " ".join(draw.choices(words, k=60))) for i in range(5, 200)]
    copied = " ".join(["quixel", *draw.choices(words, k=60), "al@ex.org"])
    rows += [(i, copied) for i in range(200, 205)]
    out = {r.doc_id: r for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Zorblax" not in out[i].sanitised for i in range(5)) and out[200].sanitised == copied.replace("al@ex.org", "[email]")


def test_vectors_recall_and_odd_rows(spark):
    draw = np.random.default_rng(0)
    table = draw.standard_normal((800, 16)).round(3)
    table[300:330] = table[0]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0]), (None, [1.0] * 16)]
    rows = spark.createDataFrame([*enumerate(table.tolist()), *odd], "vec_id long, embedding array<double>")
    out = vectors.nearest(rows, rows.where("vec_id % 50 = 0")).collect()
    found = {q: [r.vec_id for r in sorted(out, key=lambda r: r["rank"]) if r.query_id == q] for q in range(0, 800, 50)}
    hits = 0
    for q, ids in found.items():
        score = vectors.cosines(table, table[q])
        score[q] = -2
        hits += len(set(np.lexsort((np.arange(800), -score))[:5].tolist()) & set(ids))
    assert hits >= 0.9 * 5 * len(found) and found[0] == [300, 301, 302, 303, 304]
    assert vectors.nearest(rows.limit(0), rows).count() == 0


def test_vectors_apart_from_dense_groups_get_all_neighbours(spark):
    draw = np.random.default_rng(4)
    # Nine tight groups, a third of all rows alike, and single vectors far from both.
    groups = np.repeat(np.eye(16)[:9], 40, axis=0) + draw.standard_normal((360, 16)) * 0.001
    table = np.concatenate([groups, np.tile(np.eye(16)[10], (200, 1)), -np.eye(16)[11:15]])
    rows = spark.createDataFrame([*enumerate(table.tolist())], "vec_id long, embedding array<double>")
    out = Counter(r.query_id for r in vectors.nearest(rows, rows.where("vec_id % 20 = 0 OR vec_id >= 560")).collect())
    assert out == dict.fromkeys([*range(0, 560, 20), 560, 561, 562, 563], 5)
    centroids = vectors.fit_centroids(vectors._unit(table), 24)
    assert len(np.unique(centroids, axis=0)) == len(centroids)


def test_lists_to_read_suit_a_table_in_order_of_groups():
    draw = np.random.default_rng(6)
    dense = np.eye(16)[0] + draw.standard_normal((300, 16)) * 0.001
    sample = vectors._unit(np.concatenate([dense, draw.standard_normal((1500, 16))]))
    centroids = vectors._unit(np.concatenate([np.eye(16)[:1], draw.standard_normal((40, 16))]))
    read = vectors.lists_to_read(sample, centroids, 5)
    near = sample[300:] @ sample.T
    near[np.arange(1500), np.arange(300, 1800)] = -2
    best = np.argsort(-near, axis=1)[:, :5]
    place = np.argsort(np.argsort(-(sample[300:] @ centroids.T), axis=1), axis=1)
    lists = (sample @ centroids.T).argmax(axis=1)
    assert np.mean(np.take_along_axis(place, lists[best], axis=1) < read) > 0.93


def test_archives_round_trip(spark):
    long = "<p>" + "x" * 200
    pages = [(5, "http://a/\r\nb", long), (2, "u", long), (7, None, long), (1, "u", "short"), (3, "u", "short"), (4, "u", None), (None, "u", "z" * 3_000_000)]
    space = Workspace(spark, "test-archives")
    index = space.save(warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{space.path}/bundles"), "index")
    out = {r.page_id: r for r in warc.read_archives(index).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (out[page_id].payload_bytes, out[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {i: r.refers_to for i, r in out.items() if r.record_type == "revisit"} == {5: 2, 7: 2}


def test_huffman_round_trip():
    draw = np.random.default_rng(2)
    for ids in (np.zeros(0, np.uint32), np.full(700, 9, np.uint32), (draw.pareto(0.4, 50_000) % 40_000).astype(np.uint32)):
        counts = np.bincount(ids, minlength=10)
        codec = huffman.Codec(huffman.code_lengths(counts))
        assert codec.lengths.max() <= huffman.MAX_BITS and sum(2.0 ** -int(n) for n in codec.lengths if n) <= 1
        data, checkpoints = codec.encode(ids)
        assert np.array_equal(codec.decode(data, checkpoints, len(ids)), ids)


def test_token_files_hold_the_tokenizers_ids(spark, docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    extra = ["it's, A.B. x., 1,5 ... end.", "H̱ é", "a<|endoftext|>b", "Σας ΣΑΣ"]
    texts = {r[0]: r[1] for r in rows} | {1000 + i: t for i, t in enumerate(extra)}
    space = Workspace(spark, "test-token-files")
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    files = token_files.write_token_files(table, f"{space.path}/files", path, 2)
    found = [x for f in sorted(files.collect()) for x in token_files.read_token_file(f.path)]
    assert [i for i, _ in found] == sorted(texts)
    for doc_id, ids in found:
        assert ids.tolist() == [*plain.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
    start, expected = 0, []
    for doc_id in sorted(texts):
        ids = [*plain.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_index(files).collect())) == expected
    empty = token_files.write_token_files(table.limit(0), f"{space.path}/none", path, 2)
    assert token_files.read_token_index(empty).count() == 0


def test_pipeline_mix_takes_whole_documents(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, f"words of text {i}" if i % 9 else None, "en", [None, "a", "b", "c"][i % 4], 9) for i in range(400)]
    docs = spark.createDataFrame(rows, schema)
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = Counter(tuple(r) for r in mixed.collect())
    assert set(taken) <= set(rows) and max(taken.values()) <= 2
    by_source = Counter()
    for row, n in taken.items():
        by_source[row[3]] += n * (4 if row[1] else 0)
    wanted = {r["source"]: r["target"] for r in mixing.mix_sources(docs.withColumn("w", word_count(F.coalesce("text", F.lit("")))), "w").collect()}
    assert all(abs(by_source[s] - t) <= 8 for s, t in wanted.items())
    assert corpus_pipeline.mix(spark, docs.limit(0), "").count() == 0


def _word_runs(words, shortest):
    """Every run by comparing all words at all distances: (start, length, period)."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop > start and stop - start + period >= max(shortest, 2 * period):
                found.setdefault((start, stop + period), period)
            start = max(stop, start + 1)
    return sorted((a, b - a, period) for (a, b), period in found.items())


def test_periodic_runs(spark, docs, rows, none):
    draw = random.Random(9)
    texts = [r[1] for r in rows if r[1] is None or len(r[1]) < 5000]
    for _ in range(150):
        words = []
        for _ in range(draw.randint(1, 6)):
            part = [draw.choice("abcdefghijklmnop"[: draw.choice([1, 2, 3, 16])]) for _ in range(draw.randint(1, 12))]
            words += part * draw.randint(1, 5) + part[: draw.randint(0, len(part))] + draw.choices(["X", "é", "x", f"n{len(words)}"], k=draw.randint(0, 2))
        texts.append(draw.choice([" ", "\n\t "]).join(words))
    texts += ["Ab ab " * 3 + "Ab", "same " * 200_000]
    table = spark.createDataFrame(list(enumerate(texts)), "runs long, text string")
    out = table.select(F.col("runs").alias("id"), periodic.run_finder()(F.col("text")).alias("found")).collect()
    assert len(out) == len(texts)
    for row in out:
        words = WORDS.findall(texts[row.id] or "")
        runs = [(0, len(words), 1)] if len(words) == 200_000 else _word_runs(words, 12)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.found.runs] == runs
        assert row.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert jobs.summarise_runs(none).count() == 0
    by_id = {r.doc_id: r for r in jobs.summarise_runs(docs).collect()}
    assert set(by_id) == {r[0] for r in rows} and all((r.n_runs == 0) == (r.start is None) for r in by_id.values())


def test_sentence_pieces(spark, docs, rows, none):
    model = pieces.SentencePieceProcessor(model_file=pieces.model_path())
    draw = random.Random(2)
    marks = [" ", "  ", "\n", "\t", "a", "the", "ing", "é", "漢", "😀", "▁", "\x00", "\x01", ".", "<s>", "<0x41>", "\u00a0", "\u0301", "�"]
    texts = ["".join(draw.choices(marks, k=draw.randint(0, 12))) for _ in range(3000)] + [r[1] for r in rows] + ["x" * 50_000]
    table = spark.createDataFrame(list(enumerate(texts)), "ids long, text string").repartition(3)
    encode, decode = pieces.encoder(spark, pieces.model_path()), pieces.decoder(spark, pieces.model_path())
    both = table.select("ids", pieces.round_trip(spark, pieces.model_path())(F.col("text")).alias("both"))
    assert all(r.both.ids == model.encode(texts[r.ids] or "") and r.both.decoded == model.decode(r.both.ids) for r in both.collect())
    encoded = table.select(F.col("ids").alias("id"), encode(F.col("text")).alias("pieces"))
    for row in encoded.select("id", "pieces", decode(F.col("pieces")).alias("text")).collect():
        expected = model.encode(texts[row.id] or "")
        assert row.pieces == expected and row.text == model.decode(expected)
    odd_ids = spark.createDataFrame([(None,), ([],), ([1, 2, 0, 300, 235],)], "ids array<int>")
    assert [r[0] for r in odd_ids.select(decode(F.col("ids"))).collect()] == ["", "", model.decode([1, 2, 0, 300, 235])]
    assert none.select(encode(F.col("text"))).count() == 0


def test_models_that_join_words_are_used_on_whole_texts():
    codec = pieces.PieceCodec(Path(pieces.model_path()).read_bytes())
    texts = pa.array(["a  b c", "", " ", "tab\t"])
    by_chunk = codec.encode(texts)
    assert codec.by_chunk and not codec._parts_at_spaces(["▁a", "a▁b"])
    codec.by_chunk = codec.by_piece = False
    assert all((a == b).all() for a, b in zip(by_chunk, codec.encode(texts), strict=True))
    assert codec.decode(*by_chunk).to_pylist() == texts.to_pylist()


def _close_phrases(rows, least, most):
    """Close phrases by counting every phrase of up to five words."""
    counts, out = {}, []
    for lang, text in rows:
        for part in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", part)
            own = counts.setdefault(lang or "und", Counter())
            own[()] += len(words)
            own.update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= own[p[i:j]]}
        scored = []
        for p in often.keys() - covered:
            score, cut = min((1000 * own[p] * own[()] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -own[p], " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, own[()], -score))
    return sorted(out)


def test_close_phrases(spark, docs, rows, none):
    draw = random.Random(4)
    vocabulary = ["a", "A", "b", "é", "c\x01", "c", "dd", "x|y"]
    extra = [(draw.choice(["en", "fr", None]), "".join(draw.choice(vocabulary) + draw.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(draw.randint(0, 60)))) for _ in range(200)]
    extra += [("en", "one fixed saying here")] * 30 + [("en", "word " * 30_000)]
    table = docs.select("lang", "text", F.lit(1).alias("times"), F.lit("").alias("words")).unionByName(
        spark.createDataFrame([(*r, 1, "") for r in extra], "lang string, text string, times int, words string")
    )
    texts = [(r[2], r[1]) for r in rows] + extra
    for least, most in ((3, 1000), (20, 15)):
        assert sorted(map(tuple, phrases.find_phrases(table, least, most).collect())) == _close_phrases(texts, least, most)
    assert phrases.find_phrases(none).count() == 0


CLASHING = ["name", "copies", "key", "any", "pattern", "matches", "lang_guess", "guess", "row", "_email", "words"]


def test_operators_keep_columns_of_any_name(spark):
    # Made-up addresses; the word zorblax always stands with one of them.
    texts = [f"{i} some plain words of a text {w} call zorblax at jo@ex.org now" for i, w in enumerate("abcdef")]
    texts += [f"other plain words number {i} of the collection" for i in range(40)]
    table = spark.createDataFrame([(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    for column in CLASHING:
        table = table.withColumn(column, F.concat(F.lit(column), F.col("doc_id").cast("string")))

    def kept(out):
        rows = out.collect()
        assert set(table.columns) <= set(out.columns) and rows
        assert all(row[c] == f"{c}{row.doc_id}" for row in rows for c in CLASHING)

    kept(privacy.sanitise(table))
    kept(duplicates.drop_repeats(table))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept(stage(spark, table, ""))


def test_places_of_very_many_values(spark):
    # Made-up addresses.
    parts = [f"é{'x' * (i % 5)} 10.0.{i % 250}.{i % 97}" for i in range(30_000)]
    text = " ".join(parts)
    found = privacy.find_values(spark.createDataFrame([(text,), ("1.2.3.4",), (None,)], "text string")).select("found").collect()
    expected = [(m.start(), m.end()) for m in re.finditer(r"10\.[0-9.]+", text)]
    assert [(s.start, s.end) for s in found[0].found if s.kind == "ip"] == expected
    assert [(s.start, s.end) for s in found[1].found] == [(0, 7)] and found[2].found == []
