"""Questions between parts of a corpus: every part asks about hashed keys, and buckets of keys answer.

Documents are dealt into parts of bounded size by their id, keys into buckets by their highest bits. A part sends each
of its distinct keys once, so a key that a third of all documents hold costs one entry per part. Questions and replies
are packed arrays in order of the keys; a part that hears a reply works out its own keys again to read it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUESTION = "bucket int, part int, body binary"
REPLY = "part int, bucket int, round int, body binary"
# Keys are dealt to buckets by so many of their highest bits.
BUCKET_BITS = 24


def in_parts(docs: DataFrame, parts: int) -> DataFrame:
    """(part, doc_id, text), dealt out by part once; all later steps share that shuffle."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")
    return docs.select(part.alias("part"), "doc_id", F.col("text").cast("string").alias("text"))


def edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's keys begin in the sorted ``keys``, and their end."""
    bucket = (keys >> np.uint64(64 - BUCKET_BITS)) * np.uint64(buckets) >> np.uint64(BUCKET_BITS)
    return np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))


def questions(part: int, keys: np.ndarray, body: list[np.ndarray], buckets: int) -> pa.Table:
    """One row per bucket that any of the sorted ``keys`` belongs to; the columns of ``body`` have one entry per key.

    Columns stay apart, as repeated values then compress well.
    """
    at = edges(keys, buckets)
    used = np.flatnonzero(np.diff(at))
    return pa.table(
        {
            "bucket": pa.array(used, pa.int32()),
            "part": pa.array(np.full(len(used), part), pa.int32()),
            "body": pa.array([b"".join(c[at[b] : at[b + 1]].tobytes() for c in body) for b in used], pa.binary()),
        }
    )


def heard(replies: pa.Table, stage: int, keys: np.ndarray, buckets: int) -> np.ndarray:
    """The replies of one round as an array of small numbers, one per sorted key."""
    at = edges(keys, buckets)
    out = np.zeros(len(keys), np.uint8)
    for bucket, number, body in zip(*(replies.column(c).to_pylist() for c in ("bucket", "round", "body")), strict=True):
        if number == stage:
            out[at[bucket] : at[bucket + 1]] = np.frombuffer(body, np.uint8)
    return out


def answered(asked: DataFrame, stage: int, answer: Callable[[list[bytes]], list[np.ndarray]]) -> DataFrame:
    """Replies of every bucket: ``answer`` gets the bodies from all parts and returns a number per entry for each."""

    def run(table: pa.Table) -> pa.Table:
        bodies = answer(table.column("body").to_pylist())
        return pa.table(
            {
                "part": table.column("part"),
                "bucket": table.column("bucket"),
                "round": pa.array([stage] * len(bodies), pa.int32()),
                "body": pa.array([body.astype(np.uint8).tobytes() for body in bodies], pa.binary()),
            }
        )

    return asked.groupBy("bucket").applyInArrow(run, REPLY)


def two_rounds(
    docs: DataFrame,
    parts: int,
    first: Callable[[pa.Table], tuple[np.ndarray, list[np.ndarray]]],
    first_answer: Callable[[list[bytes]], list[np.ndarray]],
    second: Callable[[pa.Table, Callable], tuple[np.ndarray, list[np.ndarray]]],
    second_answer: Callable[[list[bytes]], list[np.ndarray]],
    finish: Callable[[pa.Table, Callable, Callable], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ask twice, then finish each part.

    ``first`` and ``second`` return sorted keys and what to ask about each; ``second`` and ``finish`` get functions that
    give the reply to the first and second round's sorted keys.
    """
    buckets = parts
    dealt = in_parts(docs, parts)

    def ask(table: pa.Table) -> pa.Table:
        return questions(table.column("part")[0].as_py(), *first(table), buckets)

    def ask_again(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"bucket": pa.array([], pa.int32()), "part": pa.array([], pa.int32()), "body": pa.array([], pa.binary())})
        listen = lambda keys: heard(replies, 1, keys, buckets)
        return questions(table.column("part")[0].as_py(), *second(table, listen), buckets)

    def end(table: pa.Table, replies: pa.Table) -> pa.Table:
        return finish(table, lambda keys: heard(replies, 1, keys, buckets), lambda keys: heard(replies, 2, keys, buckets))

    replies = answered(dealt.groupBy("part").applyInArrow(ask, QUESTION), 1, first_answer)
    asked = dealt.groupBy("part").cogroup(replies.groupBy("part")).applyInArrow(ask_again, QUESTION)
    both = replies.union(answered(asked, 2, second_answer))
    return dealt.groupBy("part").cogroup(both.groupBy("part")).applyInArrow(end, schema)
