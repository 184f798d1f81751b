"""Stages of the corpus pipeline on documents with odd ids and columns, and the pipeline as a whole."""

import random

import pytest

import corpus_pipeline

DRAW = random.Random(8)
PROSE = [" ".join(f"w{DRAW.randrange(500)}" for _ in range(60)) for _ in range(126)]
ALONE, NAMED, COPIED, FIRST, SECOND, ITEM, *GOOD = PROSE


def test_documents_without_or_with_repeated_ids(spark, tmp_path):
    texts = [(None, ALONE), (5, NAMED), (None, NAMED), (None, COPIED), (None, COPIED), (7, FIRST), (7, SECOND), (7, SECOND)]
    docs = spark.createDataFrame([*texts, (None, ITEM)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    expected = [(None, ALONE), (5, NAMED), (None, COPIED), (7, FIRST), (7, SECOND)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*expected, (None, ITEM)], key=str)
    items = spark.createDataFrame([(1, ITEM), (2, NAMED), (3, FIRST)], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_test_items(spark, kept, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted([(None, ALONE), (None, COPIED), (7, SECOND)], key=str)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of small tables; the documents have columns named like those that the stages use."""
    root = str(tmp_path_factory.mktemp("corpus"))
    # Made-up texts: plain prose, shouted adverts and insults, with personal data in one.
    rated = [("BUY!! NOW!! " * (5 + i), 0, 0) for i in range(40)] + [("you idiot clown " * (5 + i), 1, 0) for i in range(40)]
    rated += [(text, 0, 1) for text in GOOD]
    others = [(FIRST + " 192.0.2.7", None, None), (FIRST + " 192.0.2.7", None, None), (ITEM, None, None), (None, None, None)]
    rows = [(i, text, toxic, quality) for i, (text, toxic, quality) in enumerate(rated + others)]
    docs = spark.createDataFrame([(i, text, 7, f"k{i}", i, "r", 1.5, "x") for i, text, *_ in rows],
                                 "doc_id long, text string, number int, key string, row int, _rated string, place double, `a.b` string")
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(i, toxic, quality) for i, _, toxic, quality in rows if toxic is not None]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_keep_the_callers_columns(spark, tables):
    docs = given = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.schema.simpleString() == given.schema.simpleString(), name
        assert not stage(spark, given.limit(0), tables).count(), name
    kept = {r.doc_id: r for r in docs.collect()}
    before = {r.doc_id: r for r in given.collect()}
    assert kept[200].text == FIRST + " <ip>" and 201 not in kept and 202 not in kept
    for i, row in kept.items():
        assert tuple(row)[2:] == tuple(before[i])[2:]


def test_whole_pipeline(spark, tables):
    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert {*range(80, 201)} <= set(tokens) <= {*range(80, 201), 203}
    assert all(len(r.token_ids) == r.n_tokens for r in tokens.values())
