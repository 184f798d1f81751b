"""Personal data: patterns against their plain form, what the random field adds on unseen lines, and very long texts.

All addresses, numbers and secrets are made up for the test.
"""

import random
import re

import numpy as np
import pytest

from campuspulse.llm import personal_data

UNSEEN = """
You may phone {phone|286-555-0131} or visit the school.
Ask for it under {phone|(286) 555-0187} before noon
the new number is {phone|286 555 0162}.
Text me: {phone|415.555.0119}
Write to {email|lena.k [at] example.org} for details
mail {email|library(at)example.edu} if it is late
old token = "{secret|7d1f00aa34c2be9180ff62d7c35b9e4411aa02cd}" was in the log
the password is {secret|purple9monkey7dishwasher}
api_key = {secret|e3b0c44298fc1c149afb}
SECRET: {secret|77AA12BC90DE34FF5678AB}
Bearer {secret|z9Y8x7W6v5U4t3S2r1Q0pp}
commit 9c1185a5c5e9fc54612808977ee8f548b2258d31 broke the report
On 2015-03-12 at 08:30 there were 1200 answers from 34 classes.
Order 20150312 holds 17 boxes of 250 sheets.
sha256 5feceb66ffc86f38d952786c6d696c79c2dbc239dd4e91b46729d73a27fb57e9 of the dump
coordinates 34.0211 118.2871 elevation 93
the picture img20150312x0830b.png is blurred
"""


class OneStretch(personal_data.Field):
    """A random field that refuses more text at once than two stretches of a batch."""

    def read(self, texts):
        assert sum(map(len, texts)) <= 2 * personal_data.BATCH_BYTES
        return super().read(texts)


@pytest.fixture(scope="module")
def model():
    return personal_data.trained_field()


def test_recall_and_precision_on_unseen_lines(model):
    lines = personal_data.read_examples(UNSEEN.splitlines())
    texts = [text for text, _ in lines]
    found = personal_data.added_spans(texts, [[] for _ in texts], model)
    wanted = {(i, *span) for i, (_, spans) in enumerate(lines) for span in spans}
    got = {(i, *span) for i, spans in enumerate(found) for span in spans}
    assert len(wanted & got) >= 0.8 * len(wanted)
    assert len(wanted & got) >= 0.9 * len(got)


def test_patterns_match_their_plain_form():
    def plain(text: str) -> list:
        out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            out += [("ip", *m.span())] * all(int(part) <= 255 for part in m[0].split("."))
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            double = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            out += [("card", *m.span())] * (16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in double) % 10 == 0)
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            out += [("phone", *m.span())] * (8 <= len(re.sub("[^0-9]", "", m[0])) <= 15)
        return out

    draw = random.Random(6)
    pieces = ["a", "B.", "@", "x@y.z", ".", "..", "1", "25", "255", "256", "0001", " ", "-", "+", "+1", "(", ")", "é", "\n", "4111111111111111"]
    for _ in range(20000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 14)))
        assert personal_data.pattern_spans(text) == plain(text), text


def test_every_part_of_a_text_is_read(model):
    texts = ["Call (286)   555   0131 now", "and so on " * 2000 + "Call (286)   555   0131 now" + " and so on" * 2000]
    found = personal_data.added_spans(texts, [[], []], model)
    assert found == [[("phone", 5, 23)], [("phone", 20005, 20023)]]


def test_scores_match_their_features(model):
    draw = random.Random(4)
    pieces = ["token", "the", "the", "The", " ", " ", "=", "_", "é", "İ", "½", "\n", '"', "Ab9", "12", "<", ">", "@", "K9", "²", "\U0001f600"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 20))) for _ in range(500)]
    tokens = model.read(texts)
    scores = model.emissions(tokens, np.arange(len(tokens.starts)))
    for i, text in enumerate(texts):
        own = slice(tokens.bounds[i], tokens.bounds[i + 1])
        spans = [m.span() for m in personal_data.TOKEN.finditer(text)]
        assert [*zip(tokens.starts[own], tokens.ends[own], strict=True)] == spans
        for score, context in zip(scores[own], personal_data._contexts(text, spans), strict=True):
            features = [model.names[name] for name in personal_data._names(context) if name in model.names]
            assert np.allclose(score, model.weights[features].sum(axis=0)), text


def test_long_texts_are_read_whole(model):
    line = "call 286-555-0131 or 286-555-0187 now; "
    one = personal_data.added_spans([line], [[]], model)[0]
    assert len(one) == 2
    text = line * 3000
    found = personal_data.added_spans([text, line], [[], []], model)
    assert found[1] == one and len(found[0]) == 6000
    digits = "7" * 1_000_000
    numbers = " ".join(str(n * 7919 % 100_000) for n in range(200_000))
    strict = [personal_data.pattern_spans(text) for text in (digits, numbers)]
    assert strict[0] == [] and len(personal_data.added_spans([digits, numbers], strict, model)) == 2


def test_other_columns_and_odd_rows(spark, model):
    rows = [(1, "token = \"7d1f00aa34c2be9180ff62d7c35b9e44\"", "a"), (1, None, "b"), (None, "", "c"), (2, " \n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = personal_data.personal_data(docs, model).collect()
    assert sorted((str(r.doc_id), len(r.spans)) for r in found) == [("1", 0), ("1", 1), ("2", 0), ("None", 0)]
    clean = {(r.text, r.spans) for r in personal_data.redact(docs, model).collect()}
    assert clean == {('token = "<secret>"', "a"), (None, "b"), ("", "c"), (" \n", None)}
    assert not personal_data.personal_data(docs.limit(0), model).count()


def test_batches_are_read_in_bounded_stretches(spark, model):
    line = "call 286-555-0131 now " + "and so on " * 200
    docs = spark.range(3000, numPartitions=1).selectExpr("id AS doc_id", f"IF(id % 7 = 3, NULL, concat(id, ' {line}')) AS text")
    careful = OneStretch(model.names, model.weights, model.moves, model.shapes, model.words)
    clean = dict(personal_data.redact(docs, careful).collect())
    changed = line.replace("286-555-0131", "<phone>")
    assert clean == {i: None if i % 7 == 3 else f"{i} {changed}" for i in range(3000)}
    assert personal_data.personal_data(docs, careful).filter("size(spans) = 1").count() == sum(i % 7 != 3 for i in range(3000))
