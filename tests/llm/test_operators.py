"""Every corpus operator against a brute-force version or a law, on small made-up rows with nulls, copies and odd texts."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from campuspulse.llm import bwt, byte_bpe, contamination, fixity, language, near_copies, neighbours, personal_data, quality
from campuspulse.llm import repeated_bytes, repeated_words
from campuspulse.llm.components import connected_components
from campuspulse.llm.exchange import edges

random.seed(5)
WORDS = [f"{a}{b}" for a in ("sol", "mar", "ten", "vi") for b in ("a", "on", "eth", "u", "ir")]
PASSAGE = " ".join(random.choice(WORDS) for _ in range(60))


def _prose(n: int) -> str:
    return " ".join(random.choice(WORDS) + random.choice(("", "", ",", ".")) for _ in range(n))


TEXTS = [None, "", " \n\t", "a", "ß漢字🙂 \0 x", _prose(30), PASSAGE, _prose(20) + " " + PASSAGE, PASSAGE + "\n" + _prose(9)]
TEXTS += ["ab" * 80, "la la " * 60, _prose(4000), TEXTS[5], TEXTS[5]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, part string")


def test_tokens_match_the_public_tokenizer_and_decode_exactly(spark, docs):
    import tiktoken

    vocabulary = byte_bpe.read_vocabulary(os.environ["TOKENIZER_DIR"])
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(vocabulary))}
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.token_ids == public.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert not byte_bpe.encode(docs.limit(0), vocabulary).count()


@pytest.mark.parametrize("part_bytes", [400, 1 << 22])
def test_earlier_strings_match_brute_force(docs, part_bytes):
    raw = [(t or "").encode() for t in TEXTS]
    first = {}
    for i, text in enumerate(raw):
        for k in range(len(text) - 49):
            first.setdefault(text[k : k + 50], i)
    rows = {r.doc_id: r for r in repeated_bytes.without_earlier_strings(docs, 50, part_bytes).collect()}
    for i, text in enumerate(raw):
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        assert bytes(rows[i].kept) == bytes(b for b, g in zip(text, gone) if not g)
        assert (rows[i].n_removed, rows[i].n_spans) == (sum(gone), len([g for g in bytes(gone).split(b"\0") if g]))


def test_windows_of_a_part_are_told_apart_by_their_bytes(monkeypatch):
    hashes = repeated_bytes.window_hashes

    def alike(block, sizes):
        grams, whole = hashes(block, sizes)
        return grams, np.zeros_like(whole)

    monkeypatch.setattr(repeated_bytes, "window_hashes", alike)
    part = repeated_bytes.Part(pa.table({"doc_id": range(len(TEXTS)), "text": TEXTS}), 50)
    pieces = repeated_bytes._pieces(part, lambda anchors: np.full(len(anchors), repeated_bytes.MIXED))
    texts = [part.raw[at : at + 50] for at in pieces.first]
    assert len(set(zip(texts, pieces.string, strict=True))) == len(set(texts)) == len(pieces.anchor)
    first = {}
    for text, doc_id in zip(texts, part.ids[pieces.doc], strict=True):
        first[text] = min(doc_id, first.get(text, doc_id))
    assert [first[text] for text in texts] == pieces.smallest[pieces.string].tolist()


def test_questions_about_strings_do_not_depend_on_the_order_of_rows(monkeypatch):
    monkeypatch.setattr(repeated_bytes, "TRANSFORM_BYTES", 1000)
    rows = pa.table({"doc_id": range(len(TEXTS)), "text": TEXTS})
    mixed = lambda anchors: np.full(len(anchors), repeated_bytes.MIXED)
    asked = [repeated_bytes._ask_strings(data, mixed, 50) for data in (rows, rows.take(list(range(len(TEXTS)))[::-1]))]
    assert all(np.array_equal(a, b) for a, b in zip(asked[0][1], asked[1][1], strict=True))


@pytest.mark.parametrize("part_bytes", [400, 1 << 22])
def test_repeated_passages_match_brute_force(docs, part_bytes):
    words = [(t or "").encode().split() for t in TEXTS]
    times = Counter(tuple(w[k : k + 35]) for w in words for k in range(len(w) - 34))
    rows = {r.doc_id: r for r in repeated_words.without_repeated_passages(docs, 35, part_bytes).collect()}
    for i, own in enumerate(words):
        gone = [0] * len(own)
        for k in range(len(own) - 34):
            if times[tuple(own[k : k + 35])] > 1:
                gone[k : k + 35] = [1] * 35
        assert rows[i].kept.encode() == b" ".join(w for w, g in zip(own, gone) if not g)


def test_close_fingerprints_match_all_pairs(spark):
    values = [0, -1, 5, 1 << 63 - 1] + [random.getrandbits(63) for _ in range(30)]
    for value in values[:20]:
        for bits in range(1, 7):
            values.append(value ^ sum(1 << b for b in random.sample(range(63), bits)))
    values = list(dict.fromkeys(values))
    found = near_copies.close_pairs(spark.createDataFrame([(v,) for v in values * 2], "fingerprint long"), 4)
    near = {frozenset((a, b)) for a in values for b in values if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert {frozenset((r.a, r.b)) for r in found.collect()} == near


def test_near_copies_form_groups(docs):
    groups = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs).collect()}
    assert groups[0] == groups[1] == groups[2] == 0
    assert groups[12] == groups[13] == groups[5] == 5
    assert groups[11] == 11


def test_components_of_a_long_path(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (100, 101)]
    rows = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == dict.fromkeys(range(41), 0) | {100: 100, 101: 100}


def test_contained_items(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE.upper()), (2, None), (3, ""), (4, _prose(40)), (1, PASSAGE)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.contained_items(docs, items).collect()}
    assert found == {(6, 1), (7, 1), (8, 1)}
    assert not contamination.contained_items(docs.limit(0), items).count()


def test_short_items_are_found_inside_long_documents(spark):
    texts = ["one two three four five six seven", "Two, three!", "three two", "seven", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    short = ["two three", "SEVEN", "three four five six", "four six", "", None, "one two three four five"]
    items = spark.createDataFrame(list(enumerate(short)), "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.share) for r in contamination.contained_items(docs, items).collect()}
    assert found == {(0, 0, 1.0), (0, 1, 1.0), (0, 2, 1.0), (0, 6, 1.0), (1, 0, 1.0), (3, 1, 1.0)}


def test_personal_data(spark):
    # Addresses and numbers are made up for the test.
    text = "Mail a.b@example.com or 4111 1111 1111 1111, +1 (286) 555-0136, 192.0.2.7; call (286) 555-0199 too. 999.1.1.1"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    model = personal_data.trained_field()
    spans = {r.doc_id: r.spans for r in personal_data.personal_data(rows, model).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in spans[1] if s.by_pattern] == [
        ("email", "a.b@example.com"), ("ip", "192.0.2.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (286) 555-0136")
    ]
    assert [s.kind for s in spans[1] if not s.by_pattern] == ["phone"]
    assert spans[2] == spans[3] == []
    clean = {r.doc_id: r.text for r in personal_data.redact(rows, model).collect()}
    assert "555" not in clean[1] and clean[2] is None and clean[3] == ""


def test_language_and_quality_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    langs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    guessed = language.language_predictions(spark, root).filter("held_out").join(langs, "doc_id")
    assert guessed.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, "123 !"), (3, "x")], "doc_id long, text string")
    assert {r.lang_pred for r in language.predict(odd, ([], np.zeros((language.BUCKETS, 0)))).collect()} == {"und"}
    rated = [("good plain words of prose", 2)] * 30 + [("you idiot", 0)] * 30 + [("BUY!! NOW!!", 1)] * 30
    train = spark.createDataFrame([(i, t, g) for i, (t, g) in enumerate(rated)], "doc_id long, text string, grade int")
    model = quality.learn(train.select("doc_id", "text"), train.select("doc_id", "grade"))
    scores = quality.rate(train, model).groupBy("grade").agg(F.avg("expected_grade").alias("mean")).collect()
    assert [r.grade for r in sorted(scores, key=lambda r: r["mean"])] == [0, 1, 2]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(400, 8)).astype(np.float32)
    points[50:60] = points[0]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 8), (902, [1.0, None] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.filter("vec_id % 50 = 0")).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0] == [50, 51, 52, 53, 54]
    unit = neighbours.unit(points.astype(np.float64))
    hits = 0
    for q in range(100, 400, 50):
        order = [int(i) for i in np.argsort(-(unit @ unit[q]), kind="stable") if i != q][:5]
        hits += len(set(order) & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 30


def test_vectors_apart_from_dense_groups_have_all_their_neighbours(spark):
    rng = np.random.default_rng(11)
    topics = np.repeat(rng.normal(size=(8, 16)), 300, axis=0)
    lone = rng.normal(size=(200, 16))
    points = np.concatenate([topics + 0.05 * rng.normal(size=topics.shape), lone]).astype(np.float32)
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.filter(f"vec_id >= {len(topics)}")).collect()
    assert Counter(r.query_id for r in found) == dict.fromkeys(range(len(topics), len(points)), 5)
    unit = neighbours.unit(points.astype(np.float64))
    near = {q: [int(i) for i in np.argsort(-(unit @ unit[q]), kind="stable") if i != q][:5] for q in range(len(topics), len(points))}
    assert sum(r.vec_id in near[r.query_id] for r in found) >= 0.9 * len(found)
    few = neighbours.nearest(table.filter("vec_id % 800 = 0"), table.filter("vec_id = 0")).collect()
    assert sorted(r.vec_id for r in few) == [800, 1600, 2400]


def test_vectors_of_other_lengths_count_as_if_they_ended_in_zeros(spark):
    rows = [(0, [1.0, 0.0, 0.0]), (1, [2.0]), (2, [1.0, 1.0]), (3, [0.0, 0.0, 1.0]), (4, []), (5, [1.0, 0.1, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.filter("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 5, 2, 3]


def test_fixity_audit_finds_exactly_the_damage(spark):
    # The damage is made up for the test.
    ours = [("a", i * 100, f"u{i}", f"text {i}") for i in range(60)] + [("b", 0, "u", None)]
    theirs = [r for r in ours if r[1] != 700] + [("b", 50, "new", "x")]
    theirs = [(*r[:3], "broken") if r[1] == 3100 else r for r in theirs]
    schema = "file string, offset long, uri string, payload string"
    found = fixity.audit(spark.createDataFrame(ours, schema), spark.createDataFrame(theirs, schema), 500, 2)
    assert {tuple(r) for r in found.collect()} == {("a", 700, "missing"), ("a", 3100, "changed"), ("b", 50, "extra")}


def test_anchors_are_dealt_evenly_to_buckets():
    words = [f"{WORDS[i % 20]}{i * i % 7919}" for i in range(60_000)]
    part = repeated_bytes.Part(pa.table({"doc_id": [1], "text": [" ".join(words)]}), 50)
    for keys in (np.sort(part.runs().anchor), repeated_words.Words([" ".join(words)], 35).anchors()[0]):
        sizes = np.diff(edges(keys, 16))
        assert sizes.min() > 0.5 * sizes.mean() and sizes.max() < 1.5 * sizes.mean()


def test_language_scores_match_a_plain_sum():
    langs = ["a", "b", "c"]
    matrix = np.log(np.random.default_rng(1).dirichlet(np.ones(language.BUCKETS), 3).T + 1e-9)
    grams = [language.trigrams(text) for text in TEXTS]
    found = language.scores(grams, matrix)
    for own, row in zip(grams, found, strict=True):
        assert np.allclose(row, [sum(matrix[gram, k] for gram in own) for k in range(len(langs))])


def test_fingerprints_match_a_plain_count():
    import xxhash

    for text in TEXTS:
        words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()]
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert near_copies.simhash(text, 4) & (1 << 64) - 1 == bits


def test_links_do_not_depend_on_the_number_of_segments(spark):
    values = [random.getrandbits(63) for _ in range(20)]
    values += [value ^ sum(1 << b for b in random.sample(range(63), 1 + i % 6)) for i, value in enumerate(values)]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = [{frozenset(r) for r in near_copies.close_pairs(prints, 4, n).collect()} for n in (2, 3, 5)]
    assert found[0] == found[1] == found[2] and len(found[0]) >= 13
    assert near_copies.cheapest_segments(10**5, 4) >= 3 and near_copies.cheapest_segments(10**9, 4) == 2


@pytest.mark.parametrize("place_bits", [21, 4])
def test_classes_of_equal_substrings(monkeypatch, place_bits):
    monkeypatch.setattr(bwt, "PLACE_BITS", place_bits)
    for text in [b"ab" * 40, b"a" * 70, PASSAGE.encode() * 3, bytes(random.choices(b"abc", k=500)), b"x"]:
        for length in (8, 11, 50):
            classes = bwt.equal_substrings(np.frombuffer(text, np.uint8), length)
            strings = [(text * 60)[i : i + length] for i in range(len(text))]
            pairs = set(zip(strings, classes.tolist(), strict=True))
            assert len(pairs) == len(set(strings)) == len(set(classes.tolist()))
