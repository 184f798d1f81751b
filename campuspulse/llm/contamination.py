"""Test items inside documents: containment search by size-partitioned MinHash sketches, then exact containment.

A document contains an item if it holds at least ``least_share`` of the item's distinct word shingles. At most a fifth
of an item's shingles may then be missing, so of any larger choice of them at least one is in the document. Items are
partitioned by size; within a partition each is sketched by its smallest shingle hashes, as many as the partition's
largest item may miss plus one. Whatever the length of a document, no item that it contains is therefore overlooked.

Words are runs of letters and digits in lower case. An item with fewer words than a shingle is one shingle of its own
length, found wherever a document has these words in a row. Null texts and texts without words contain nothing and are
found nowhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuspulse.llm.storage import materialise, table


def word_list() -> Column:
    return F.array_remove(F.split(F.lower(F.col("text").cast("string")), r"[^\p{L}\p{N}]+"), "")


def shingles(rows: DataFrame, id_col: str, words: int) -> DataFrame:
    """(``id_col``, shingle long): a hash for every ``words`` consecutive words, repeats included."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - words, F.lit(0)))
    placed = rows.select(id_col, word_list().alias("words")).filter("size(words) > 0").select(
        id_col, "words", F.explode(starts).alias("at")
    )
    return placed.select(id_col, F.xxhash64(*[F.get("words", F.col("at") + k) for k in range(words)]).alias("shingle"))


def item_shingles(items: DataFrame, words: int) -> DataFrame:
    """(item_id, shingle, size): each item's distinct shingles and their number. Of repeated ids, all texts count."""
    distinct = shingles(items.filter("item_id IS NOT NULL"), "item_id", words).distinct()
    return distinct.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("item_id")))


def shingle_lengths(items: DataFrame, words: int) -> list[int]:
    """The lengths of the items' shingles: ``words``, and the number of words of each item that has fewer."""
    length = F.least(F.size(word_list()), F.lit(words)).alias("length")
    shorter = items.filter("text IS NOT NULL").select(length).filter(f"length > 0 AND length < {words}").distinct()
    return [words, *sorted(row.length for row in shorter.collect())]


def sketches(wanted: DataFrame, least_share: float) -> DataFrame:
    """(item_id, shingle): the smallest hashes of each item, as many as its size partition needs."""
    largest = F.pow(F.lit(2), F.ceil(F.log2("size")))
    needed = F.floor(largest * F.lit(1 - least_share) + F.lit(1e-9)) + 1
    place = F.row_number().over(Window.partitionBy("item_id").orderBy("shingle"))
    return wanted.withColumn("place", place).filter(F.col("place") <= needed).select("item_id", "shingle")


def contained_items(docs: DataFrame, items: DataFrame, words: int = 5, least_share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, shared long, size long, share double) for every item that a document contains."""
    wanted = materialise(item_shingles(items, words), "item-shingles")
    sketch = materialise(sketches(wanted, least_share), "item-sketches")
    texts = docs.select("doc_id", "text")
    lengths = shingle_lengths(items, words)
    cut = lambda rows: reduce(DataFrame.union, [shingles(rows, "doc_id", length) for length in lengths])
    found = cut(texts).join(sketch, "shingle").select("doc_id", "item_id").distinct()
    found = materialise(found, "contamination-candidates")
    held = cut(texts.join(found.select("doc_id").distinct(), "doc_id", "left_semi"))
    matched = held.join(wanted, "shingle").select("doc_id", "item_id", "shingle", "size").distinct()
    counted = matched.groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("shared"), F.first("size").alias("size"))
    share = F.col("shared") / F.col("size")
    checked = counted.join(found, ["doc_id", "item_id"], "left_semi")
    return checked.withColumn("share", share).filter(F.col("share") >= least_share)


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its five-word shingles that the document holds."""
    return contained_items(table(spark, root, "documents"), table(spark, root, "benchmark"))
