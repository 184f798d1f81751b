"""Prepare a text corpus in five stages: quality, near copies, test items, personal data, tokens.

``STAGES`` lists (name, function). Each function takes the session, the documents that the stage before kept and the
folder of all tables, and returns documents with the same columns, whatever their names; the last returns their tokens.
Empty tables and null texts pass through every stage as its operator defines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm import byte_bpe, contamination, near_copies, personal_data, quality
from campuspulse.llm.storage import materialise, table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely of the top grade than not."""
    labels = table(spark, root, "labels")
    ratings = labels.select("doc_id", quality.grade(F.col("toxic"), F.col("quality")).alias("grade"))
    # Ratings are of the documents in the tables; those of documents not given here have no text and are not used.
    rated = quality.rate(docs.select("text", F.struct("*").alias("row")), quality.learn(docs, ratings))
    return rated.filter("top_probability >= 0.5").select("row.*")


def numbered(docs: DataFrame) -> DataFrame:
    """(number, text, row): every row of ``docs`` with a number that no other row has.

    The number is the id. Rows without an id of their own get numbers above all ids, in order of id and text.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    shared = materialise(rows.groupBy("doc_id").count().filter("doc_id IS NOT NULL AND count > 1").select("doc_id"), "repeated-ids")
    above = (docs.agg(F.max("doc_id")).first()[0] or 0) + 1
    others = rows.filter("doc_id IS NULL").unionByName(rows.join(shared, "doc_id", "left_semi").select(rows.columns))
    in_order = others.orderBy(F.asc_nulls_last("doc_id"), F.asc_nulls_last("text"), "row")
    # Written once, as a second sort could number the rows in another way.
    odd = materialise(in_order.select((F.monotonically_increasing_id() + above).alias("number"), "text", "row"), "numbered-documents")
    own = rows.filter("doc_id IS NOT NULL").join(shared, "doc_id", "left_anti")
    return own.select(F.col("doc_id").alias("number"), "text", "row").unionByName(odd)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id; those without an id of their own come last."""
    rows = numbered(docs)
    groups = near_copies.near_copy_groups(rows.select(F.col("number").alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("number"))
    return rows.join(first, "number", "left_semi").select("row.*")


def drop_test_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item. Those without an id of their own are told apart by their texts."""
    unnamed = F.when(F.col("doc_id").isNull(), F.sha2("text", 256))
    key = F.struct("doc_id", F.xxhash64("text").alias("hash"), unnamed.alias("digest"))
    found = contamination.contained_items(docs.select(key.alias("doc_id"), "text"), table(spark, root, "benchmark"))
    matched = found.select(F.col("doc_id").alias("key")).distinct()
    return docs.select(key.alias("key"), F.struct("*").alias("row")).join(matched, "key", "left_anti").select("row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    clean = personal_data.redact(docs, personal_data.trained_field())
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, their number, and digests of the ids and of the bytes they decode to."""
    vocabulary = byte_bpe.read_vocabulary(os.environ["TOKENIZER_DIR"])
    return byte_bpe.digests(byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary), "token_ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark decontamination", drop_test_items),
    ("personal data", hide_personal_data),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written before the next begins."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
