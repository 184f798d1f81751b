"""Passages of words that occur again, found with a count-min prefilter and an exact second count.

Every window of consecutive words is represented by its anchor, the group of words in it with the smallest hash, so that
equal windows have equal anchors and an anchor occurs at least as often as any of its windows. Each part of the corpus
makes a sparse count-min sketch of its anchors; the merged sketches overestimate how often a window occurs, never less.
Only windows estimated to be repeated are then counted exactly, by 127-bit hashes. A word is removed if a repeated
window covers it; every occurrence counts, the first included.

Null and empty texts have no words. Texts shorter than a window keep all of theirs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.exchange import two_rounds
from campuspulse.llm.storage import parts_for, table
from campuspulse.llm.windows import covered, scattered, smallest, window_hashes

PART_BYTES = 8 << 20
# Words in an anchor, at most; windows that are shorter have shorter anchors.
ANCHOR_WORDS = 8
# Counters in each of the sketch's two rows, for one bucket of anchors.
ROW_BITS = 20


class Words:
    """The words of a part's documents in one row, with the windows that lie within a document."""

    def __init__(self, texts: list[str | None], window: int):
        import xxhash

        self.words = [(text or "").encode().split() for text in texts]
        self.window = window
        lengths = np.array([len(words) for words in self.words], np.int64)
        self.ends = np.cumsum(lengths)
        flat = [np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) for words in self.words]
        self.hashes = np.concatenate([np.empty(0, np.uint64), *flat])
        left = np.repeat(self.ends, lengths) - np.arange(len(self.hashes))
        self.starts = np.flatnonzero(left >= window)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct anchor hashes, how often each occurs, and for every window the number of its anchor."""
        size = min(ANCHOR_WORDS, self.window)
        (grams,) = window_hashes(self.hashes, (size,))
        place = smallest(grams, self.window - size + 1)[self.starts]
        used, of_window = np.unique(place, return_inverse=True)
        keys, of_place, times = np.unique(scattered(grams[used]), return_inverse=True, return_counts=True)
        return keys, times, of_place[of_window]

    def exact(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct 128-bit window hashes (high, low), their counts, and the number of each window's hash."""
        (high,), (low,) = (window_hashes(self.hashes, (self.window,), seed) for seed in (1, 2))
        high, low = high[starts], low[starts] | np.uint64(1)
        order = np.lexsort((low, high))
        high, low = high[order], low[order]
        new = np.ones(len(order), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        number = np.empty(len(order), np.int64)
        number[order] = np.cumsum(new) - 1
        return high[new], low[new], np.bincount(number, minlength=int(new.sum())), number


def _sketch(data: pa.Table, window: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The part's sketch in sparse form: for each anchor its counter in either row, and whether it occurs again here."""
    keys, times, _ = Words(data.column("text").to_pylist(), window).anchors()
    counters = keys & np.uint64((1 << 2 * ROW_BITS) - 1)
    return keys, [counters << np.uint64(1) | (times > 1).astype(np.uint64)]


def _merge(bodies: list[bytes]) -> list[np.ndarray]:
    """Add up the sketches of all parts and tell each part which of its anchors are estimated to be repeated."""
    entries = [np.frombuffer(body, np.uint64) for body in bodies]
    every = np.concatenate(entries)
    times = 1 + (every & np.uint64(1)).astype(np.float64)
    mask = np.uint64((1 << ROW_BITS) - 1)
    cells = lambda entry, row: (entry >> np.uint64(1 + row * ROW_BITS) & mask).astype(np.int64)
    rows = [np.bincount(cells(every, row), weights=times, minlength=1 << ROW_BITS) for row in (0, 1)]
    return [np.minimum(*(rows[row][cells(entry, row)] for row in (0, 1))) >= 2 for entry in entries]


def _suspects(words: Words, estimate: Callable) -> np.ndarray:
    keys, _, of_window = words.anchors()
    return words.starts[estimate(keys)[of_window] > 0]


def _windows(data: pa.Table, estimate: Callable, window: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Exact hashes of the windows estimated to be repeated; the lowest bit is 0 if one occurs again in this part."""
    words = Words(data.column("text").to_pylist(), window)
    high, low, times, _ = words.exact(_suspects(words, estimate))
    return high, [high, low ^ (times > 1).astype(np.uint64)]


def _count(bodies: list[bytes]) -> list[np.ndarray]:
    """Which windows occur at least twice in all parts together."""
    entries = [np.frombuffer(body, np.uint64).reshape(2, -1) for body in bodies]
    high, low = np.concatenate(entries, axis=1)
    order = np.lexsort((low | np.uint64(1), high))
    high, low = high[order], low[order]
    same = (high[1:] == high[:-1]) & ((low[1:] | np.uint64(1)) == (low[:-1] | np.uint64(1)))
    again = low & np.uint64(1) == 0
    again[1:] |= same
    again[:-1] |= same
    out = np.empty(len(order), bool)
    out[order] = again
    return np.split(out, np.cumsum([entry.shape[1] for entry in entries])[:-1])


def _finish(data: pa.Table, estimate: Callable, exact: Callable, window: int) -> pa.Table:
    words = Words(data.column("text").to_pylist(), window)
    starts = _suspects(words, estimate)
    high, _, times, number = words.exact(starts)
    gone = covered(starts[((exact(high) > 0) | (times > 1))[number]], window, len(words.hashes))
    parts = np.split(gone, words.ends[:-1])
    kept = [b" ".join(compress(own, ~drop) if drop.any() else own) for own, drop in zip(words.words, parts, strict=True)]
    return pa.table(
        {
            "doc_id": data.column("doc_id"),
            "n_words": pa.array([len(own) for own in words.words], pa.int64()),
            "n_removed": pa.array([int(drop.sum()) for drop in parts], pa.int64()),
            "kept": pa.array(kept, pa.binary()).cast(pa.string()),
        }
    )


def without_repeated_passages(docs: DataFrame, window: int = 35, part_bytes: int = PART_BYTES) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): the words of each document that no repeated window covers, space-joined."""
    return two_rounds(
        docs,
        parts_for(docs, "text", part_bytes),
        partial(_sketch, window=window),
        _merge,
        partial(_windows, window=window),
        _count,
        partial(_finish, window=window),
        "doc_id long, n_words long, n_removed long, kept string",
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words and removed words of every document for windows of 35 words, and the digest of what is kept."""
    kept = without_repeated_passages(table(spark, root, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
