"""Language identification: multinomial naive Bayes over hashed character trigrams.

Texts are lower-cased and every run of characters other than letters counts as one space. Trigram counts per language
are added up over all labelled rows; the matrix of log-probabilities (languages x hash buckets) is shared with every
task, which scores documents batch by batch as a sparse matrix of trigram counts. Texts of any length are read whole. A text that is null or has no letter is ``und`` with
score 0, as is every text when nothing was learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.batches import by_bytes
from campuspulse.llm.storage import table

BUCKETS = 1 << 14
UNKNOWN = "und"
# Texts whose trigrams are counted or scored together, about; a longer text stands alone.
BATCH_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> np.ndarray:
    """Hash buckets of the text's letter trigrams, words padded by a space; empty if there is no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.int64)
    padded = np.concatenate(([0], np.where(letter, codes, 0), [0])).astype(np.uint64)
    keep = padded != 0
    keep[1:] |= padded[:-1] != 0
    keep[0] = True
    c = padded[keep]
    mixed = (c[:-2] * np.uint64(1_000_003) + c[1:-1]) * np.uint64(1_000_003) + c[2:]
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(50)).astype(np.int64)


def count_trigrams(labelled: DataFrame) -> DataFrame:
    """(lang, bucket, n) over all rows of ``labelled`` (lang, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in chain.from_iterable(by_bytes(batch, 1, BATCH_BYTES) for batch in batches):
            found: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found.setdefault(lang, []).append(trigrams(text))
            for lang, grams in found.items():
                totals[lang] = totals.get(lang, 0) + np.bincount(np.concatenate(grams), minlength=BUCKETS)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())],
                ["lang", "bucket", "n"],
            )

    rows = labelled.select("lang", F.col("text").cast("string")).filter("lang IS NOT NULL AND text IS NOT NULL")
    counted = rows.mapInArrow(run, "lang string, bucket int, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names in order and the matrix of log-probabilities, one row per hash bucket."""
    counts = count_trigrams(labelled).toPandas()
    langs = sorted(counts["lang"].unique())
    matrix = np.ones((BUCKETS, len(langs)))
    column = counts["lang"].map({lang: i for i, lang in enumerate(langs)}).to_numpy(dtype=np.int64)
    matrix[counts["bucket"].to_numpy(dtype=np.int64), column] += counts["n"].to_numpy()
    return langs, np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def scores(grams: list[np.ndarray], matrix: np.ndarray) -> np.ndarray:
    """Log-probability of each text under each language: a sparse matrix of trigram counts times ``matrix``."""
    text = np.repeat(np.arange(len(grams)), [len(own) for own in grams])
    cells, times = np.unique(text * BUCKETS + np.concatenate(grams), return_counts=True)
    text, bucket = np.divmod(cells, BUCKETS)
    columns = [np.bincount(text, weights=times * column[bucket], minlength=len(grams)) for column in matrix.T]
    return np.stack(columns, axis=1)


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score): the likeliest language and its posterior probability under equal priors."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, matrix = shared.value
        for batch in chain.from_iterable(by_bytes(batch, 1, BATCH_BYTES) for batch in batches):
            grams = [trigrams(text) for text in batch.column(1).to_pylist()]
            known = np.array([bool(langs) and len(own) > 0 for own in grams])
            best, score = np.zeros(len(grams), np.int64), np.zeros(len(grams))
            if known.any():
                logs = scores(grams, matrix)
                best = logs.argmax(axis=1)
                score = np.where(known, 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1), 0)
            names = [langs[k] if use else UNKNOWN for k, use in zip(best, known, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A fixed quarter of all ids, kept from learning so that accuracy can be measured on it."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 4 == 2


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Learn from the labelled documents outside the held-out quarter and predict the language of every document."""
    docs = table(spark, root, "documents")
    predicted = predict(docs, learn(docs.filter(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
