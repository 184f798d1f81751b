"""Text quality by ordinal regression on graded ratings.

A cumulative-link model: one weight per hashed text feature is shared by all grades, and ordered thresholds part the
grades, P(grade <= k) = sigmoid(threshold_k - score). Each document gets its expected grade and the probability of
reaching the top grade, by which it is selected.

The model is fitted on at most ``sample_rows`` rated documents, those with the smallest hash of their id, in one task.
Null, empty and white-space texts have no features but their length and are scored like any other. Without any rated
document the thresholds alone decide and everything is kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import eq
from struct import pack
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.storage import table

BUCKETS = 1 << 18
# Most rated documents that the model is fitted on.
SAMPLE_ROWS = 6_000
# A feature is used if it occurs in so many of them.
LEAST_DOCUMENTS = 4
CACHE_ENTRIES = 300_000
# Signs that are cut from a word's ends.
SIGNS = "\"'()[]{}<>.,;:!?|*#$%&-_=+/\\"
WORD_FEATURES = 4


def _bucket(name: str) -> int:
    return crc32(name.encode("utf-8", "surrogatepass")) % BUCKETS


@dataclass
class Features:
    """Hashed features of texts; the hashes of words already met are remembered as long as this object lives."""

    known: dict[str, bytes] = field(default_factory=dict)
    shared: dict[tuple[str, str], int] = field(default_factory=dict)

    def _common(self, kind: str, value: str) -> int:
        """Bucket of a feature that many words share."""
        if (kind, value) not in self.shared:
            self.shared[kind, value] = _bucket(f"{kind} {value}")
        return self.shared[kind, value]

    def _word(self, word: str) -> bytes:
        """The word in lower case, its beginning, its trailing signs and whether it is all capitals."""
        core = word.strip(SIGNS)
        tail = "" if core and word[-1] == core[-1] else word[len(word.rstrip(SIGNS)) :]
        capitals = len(core) > 1 and core.isupper()
        core = core.lower()
        facts = {"start": core[:4], "tail": tail, "capitals": str(capitals)}
        return pack("<4i", _bucket(core), *(self._common(kind, value) for kind, value in facts.items()))

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers in order and their values, the square root of each feature's share of the words."""
        words = (text or "").split()
        counts = Counter(words)
        new = [word for word in counts if word not in self.known]
        if len(self.known) + len(new) > CACHE_ENTRIES:
            self.known.clear()
            self.shared.clear()
            new = list(counts)
        for word in new:
            self.known[word] = self._word(word)
        number = np.frombuffer(b"".join(map(self.known.__getitem__, counts)), np.int32)
        times = np.repeat(np.fromiter(counts.values(), np.float64, len(counts)), WORD_FEATURES)
        repeats = sum(map(eq, words, words[1:])) * 10 // max(1, len(words))
        whole = [f"length {len(words).bit_length()}", f"repeats {repeats}"]
        number = np.concatenate([np.array([_bucket(name) for name in whole], np.int32), number])
        times = np.concatenate([np.full(len(whole), float(max(1, len(words)))), times])
        numbers, place = np.unique(number, return_inverse=True)
        return numbers, np.sqrt(np.bincount(place, weights=times) / max(1, len(words))).astype(np.float32)


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score and threshold k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, steps: int = 150, penalty: float = 1e-5) -> OrdinalModel:
    """Maximum likelihood with a quadratic penalty on the weights, by Adam over all rows at once."""
    top = int(grades.max(initial=1))
    lengths = np.array([len(numbers) for numbers, _ in rows])
    column = np.concatenate([numbers for numbers, _ in rows])
    value = np.concatenate([values for _, values in rows]).astype(np.float64)
    row = np.repeat(np.arange(len(rows)), lengths)
    common = np.bincount(column, minlength=BUCKETS)[column] >= LEAST_DOCUMENTS
    used, column = np.unique(column[common], return_inverse=True)
    value, row = value[common], row[common]
    size = len(used)
    # Thresholds are a first value and positive steps, so that they stay in order.
    point = np.concatenate([np.zeros(size), [-1.0], np.zeros(top - 1)])
    mean, square = np.zeros_like(point), np.zeros_like(point)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    for step in range(1, steps + 1):
        gaps = np.exp(point[size + 1 :])
        thresholds = np.cumsum(np.concatenate([point[size : size + 1], gaps]))
        score = np.bincount(row, weights=value * point[column], minlength=len(rows))
        cdf = np.hstack([np.zeros((len(rows), 1)), sigmoid(thresholds[None, :] - score[:, None]), np.ones((len(rows), 1))])
        slope = cdf * (1 - cdf)
        pick = np.arange(len(rows))
        chance = np.maximum(cdf[pick, grades + 1] - cdf[pick, grades], 1e-12)
        upper, lower = slope[pick, grades + 1] / chance, slope[pick, grades] / chance
        by_score = (upper - lower) / len(rows)
        by_threshold = np.array([(lower[grades == k + 1].sum() - upper[grades == k].sum()) / len(rows) for k in range(top)])
        gradient = np.concatenate(
            [
                np.bincount(column, weights=value * by_score[row], minlength=size) + penalty * point[:size],
                [by_threshold.sum()],
                [by_threshold[k:].sum() * gaps[k - 1] for k in range(1, top)],
            ]
        )
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        point -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = point[:size]
    return OrdinalModel(weights, np.cumsum(np.concatenate([point[size : size + 1], np.exp(point[size + 1 :])])))


def learn(docs: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on documents rated in ``ratings`` (doc_id, grade from 0 up); of repeated ids, one rating counts."""
    rated = ratings.filter("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    sample = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id").select("text", "grade")

    def run(data: pa.Table) -> pa.Table:
        features = Features()
        model = fit([features.of(text) for text in data.column("text").to_pylist()], data.column("grade").to_numpy().astype(np.int64))
        return pa.table({"weights": [model.weights.tobytes()], "thresholds": [model.thresholds.tobytes()]})

    fitted = rows.groupBy().applyInArrow(run, "weights binary, thresholds binary").collect()
    if not fitted:
        return OrdinalModel(np.zeros(BUCKETS, np.float32), np.array([-50.0]))
    return OrdinalModel(np.frombuffer(bytes(fitted[0].weights), np.float32), np.frombuffer(bytes(fitted[0].thresholds), np.float64))


def rate(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """All columns of ``docs`` with ``expected_grade`` and ``top_probability``, the chance of the highest grade.

    Columns of ``docs`` with these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, top_probability double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        features, model = Features(), shared.value
        for texts in batches:
            scores = np.array([float(values @ model.weights[numbers]) for numbers, values in map(features.of, texts)])
            tails = model.tails(scores)
            yield pd.DataFrame({"expected_grade": tails.sum(axis=1), "top_probability": tails[:, -1]})

    row = docs.select(F.struct("*").alias("row"), score(F.col("text").cast("string")).alias("rated"))
    others = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("expected_grade", "top_probability")]
    return row.select(*others, "rated.*")


def grade(toxic: Column, quality: Column) -> Column:
    """Ratings of the labelled documents: 0 abusive, 1 poor, 2 good."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).when(quality == 1, 2)


def quality_scores(spark: SparkSession, root: str, least_probability: float = 0.5) -> DataFrame:
    """Expected grade and chance of the top grade of every document, and whether it is kept."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    ratings = table(spark, root, "labels").select("doc_id", grade(F.col("toxic"), F.col("quality")).alias("grade"))
    rated = rate(docs, learn(docs, ratings))
    return rated.select("doc_id", "expected_grade", "top_probability", (F.col("top_probability") >= least_probability).alias("kept"))
