"""Byte strings that already occur in an earlier document, removed wherever they are repeated.

Each window of ``length`` bytes belongs to its anchor, the short string in it with the smallest hash; neighbouring
windows with one anchor form a run. Parts of the corpus first compare runs: a run whose anchor occurs nowhere else is
new, and one that is the same wherever its anchor occurs is decided as a whole. Only runs that differ from others with
their anchor, at the edges of copied passages, are examined window by window: a Burrows-Wheeler transform of their text,
expanded up to the wanted length, gives the classes of equal windows. One window of each class then stands for it: for
every run and class the smallest doc_id of all parts is found by 128 bits of hashes, 64 of the anchor and 64 of the string.

Windows are judged on the input, and a window that starts in a smaller doc_id loses all of its bytes. Null and empty
texts have no bytes. Of rows with one doc_id none is earlier than the other; rows without one come last. Two runs are taken for equal in the first
comparison if 31 bits of their hashes agree besides their anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.bwt import equal_substrings
from campuspulse.llm.exchange import two_rounds
from campuspulse.llm.storage import parts_for, table
from campuspulse.llm.windows import covered, joined, scattered, smallest, window_hashes

PART_BYTES = 4 << 20
# Texts are hashed in blocks of about so many bytes, which fit into the processor's cache.
BLOCK_BYTES = 1 << 18
# Bytes in an anchor, at most two fifths of a window.
ANCHOR_BYTES = 20
# Bytes that go into one Burrows-Wheeler transform, about.
TRANSFORM_BYTES = 1 << 20
NEW, SAME, MIXED = 0, 1, 2
U = np.uint64
# Places in a part and numbers of its texts; a part is a few megabytes, or one text of less than 2 GB.
I = np.int32


@dataclass
class Runs:
    """Runs of windows that share an anchor: hashes of anchor and run, first and last window, number of the text."""

    anchor: np.ndarray
    shape: np.ndarray
    first: np.ndarray
    last: np.ndarray
    doc: np.ndarray

    def only(self, keep: np.ndarray) -> Runs:
        return Runs(self.anchor[keep], self.shape[keep], self.first[keep], self.last[keep], self.doc[keep])


def _together(found: list[Runs]) -> Runs:
    return Runs(*(np.concatenate([getattr(run, name) for run in found]) for name in Runs.__annotations__))


class Part:
    """The texts of a part behind one another; windows and runs are named by their place among all bytes.

    Rows are sorted, as they may come in another order each time and every round must cut the same transforms.
    """

    def __init__(self, data: pa.Table, length: int):
        data = data.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_id = data.column("doc_id")
        self.ids = data.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
        texts = [(text or "").encode() for text in data.column("text").to_pylist()]
        self.length = length
        self.sizes = np.array([len(text) for text in texts], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.raw = b"".join(texts)
        self.bytes = np.frombuffer(self.raw, np.uint8)

    def _blocks(self) -> Iterator[tuple[int, int]]:
        """Stretches of whole texts, about ``BLOCK_BYTES`` each, as numbers of the first text and the one after."""
        first, size = 0, 0
        for k, own in enumerate(self.sizes, 1):
            size += own
            if size >= BLOCK_BYTES or k == len(self.sizes):
                yield first, k
                first, size = k, 0

    def runs(self) -> Runs:
        found = [Runs(*(np.empty(0, kind) for kind in (U, U, I, I, I)))]
        self.windows = np.zeros(len(self.bytes), U)
        size = min(ANCHOR_BYTES, max(1, self.length * 2 // 5))
        for a, b in self._blocks():
            start, end = int(self.ends[a] - self.sizes[a]), int(self.ends[b - 1])
            block = (self.bytes[start:end].astype(U) + U(1)) * U(0x9FB21C651E98DF25)
            grams, whole = window_hashes(block, (size, self.length))
            left = np.repeat(self.ends[a:b] - start, self.sizes[a:b])[: len(whole)] - np.arange(len(whole))
            windows = np.flatnonzero(left >= self.length)
            if not len(windows):
                continue
            self.windows[start : start + len(whole)] = whole
            place = smallest(grams, self.length - size + 1)[windows]
            new = np.ones(len(windows), bool)
            new[1:] = (place[1:] != place[:-1]) | (windows[1:] != windows[:-1] + 1)
            at = np.flatnonzero(new)
            first, last, place = windows[at], windows[np.append(at[1:], len(windows)) - 1], place[at]
            reach = ((last - first) << 20 | (place - first)).astype(U)
            shape = joined(joined(whole[first], whole[last], 3), reach, 3)
            doc = np.searchsorted(self.ends, start + first, side="right")
            found.append(Runs(scattered(grams[place]), shape, *(x.astype(I) for x in (first + start, last + start, doc))))
        return _together(found)

    def windows_of(self, runs: Runs) -> Iterator[Strings]:
        """Every window of ``runs`` by itself, the equal ones of each transform as one string."""
        slices = np.cumsum(runs.last.astype(np.int64) - runs.first + self.length) // TRANSFORM_BYTES
        for k in range(int(slices[-1]) + 1 if len(slices) else 0):
            some = runs.only(slices == k)
            if not len(some.first):
                continue
            sizes = some.last - some.first + 1
            own = np.repeat(some.first - np.cumsum(sizes) + sizes, sizes).astype(I) + np.arange(sizes.sum(), dtype=I)
            low = int(own[0])
            inside = covered(own - low, self.length, int(own[-1]) + self.length - low)
            text = self.bytes[low : low + len(inside)][inside]
            classes = equal_substrings(text, self.length)[(np.cumsum(inside, dtype=I) - 1)[own - low]]
            used = np.zeros(classes.max() + 1, bool)
            used[classes] = True
            string = (np.cumsum(used, dtype=I) - 1)[classes]
            # Any window of a class stands for it.
            one = np.empty(np.count_nonzero(used), I)
            one[string] = np.arange(len(string), dtype=I)
            anchor = some.anchor[np.searchsorted(np.cumsum(sizes), one, side="right")]
            yield Strings(own, own, np.repeat(some.doc, sizes), string, anchor, self.windows[own[one]])


@dataclass
class Strings:
    """Stretches of windows, from the first to the last one of each, and the distinct strings that they are."""

    first: np.ndarray
    last: np.ndarray
    doc: np.ndarray
    string: np.ndarray
    anchor: np.ndarray
    shape: np.ndarray


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts ``keys`` and where each group of equal keys begins in it."""
    order = np.argsort(keys, kind="stable")
    return order, np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))


def _anchors(runs: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct anchors; for each 32 bits of it, 31 of its runs' shape (0 if they differ) and if texts share it."""
    if not len(runs.anchor):
        return runs.anchor, runs.anchor
    order, at = _grouped(runs.anchor)
    shape, doc = (runs.shape >> U(33))[order], runs.doc[order]
    low, high = np.minimum.reduceat(shape, at), np.maximum.reduceat(shape, at)
    shared = np.minimum.reduceat(doc, at) != np.maximum.reduceat(doc, at)
    keys = runs.anchor[order[at]]
    return keys, keys << U(32) | np.where(low == high, np.maximum(low, U(1)), U(0)) << U(1) | shared.astype(U)


def _compare(bodies: list[bytes]) -> list[np.ndarray]:
    """For each anchor whether it is new, the same everywhere, or has different runs."""
    entries = [np.frombuffer(body, U) for body in bodies]
    every = np.concatenate(entries)
    order, at = _grouped(every >> U(32))
    sizes = np.diff(np.append(at, len(every)))
    shape, shared = (every >> U(1) & U(0x7FFFFFFF))[order], (every & U(1))[order]
    low, high = np.minimum.reduceat(shape, at), np.maximum.reduceat(shape, at)
    again = (sizes > 1) | (np.maximum.reduceat(shared, at) > 0)
    verdict = np.where(again, np.where((low == high) & (low > 0), SAME, MIXED), NEW)
    out = np.empty(len(every), np.uint8)
    out[order] = np.repeat(verdict, sizes)
    return np.split(out, np.cumsum([len(entry) for entry in entries])[:-1])


@dataclass
class Pieces:
    """Runs and single windows to be decided, with the distinct strings (anchor, shape, smallest doc_id) they are."""

    first: np.ndarray
    last: np.ndarray
    doc: np.ndarray
    string: np.ndarray
    anchor: np.ndarray
    shape: np.ndarray
    smallest: np.ndarray


def _pieces(part: Part, compared: Callable) -> Pieces:
    runs = part.runs()
    keys = _anchors(runs)[0]
    verdict = compared(keys)[np.searchsorted(keys, runs.anchor)] if len(keys) else np.empty(0, np.uint8)
    same, mixed = runs.only(verdict == SAME), runs.only(verdict == MIXED)
    del runs, keys, verdict
    order, string, at = _strings(same.anchor, same.shape)
    found = [Strings(same.first, same.last, same.doc, string, same.anchor[order[at]], same.shape[order[at]])]
    found += part.windows_of(mixed)
    del same, mixed
    part.windows = None
    before = 0
    for strings in found:
        strings.string += I(before)
        before += len(strings.anchor)
    first, last, doc, string, anchor, shape = (
        np.concatenate([strings.__dict__.pop(name) for strings in found]) for name in Strings.__annotations__
    )
    smallest = np.full(len(anchor), np.iinfo(np.int64).max)
    np.minimum.at(smallest, string, part.ids[doc])
    by_anchor = np.lexsort((shape, anchor)).astype(I)
    place = np.empty(len(anchor), I)
    place[by_anchor] = np.arange(len(anchor), dtype=I)
    return Pieces(first, last, doc, place[string], anchor[by_anchor], shape[by_anchor], smallest[by_anchor])


def _strings(anchor: np.ndarray, shape: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by anchor and shape, the number of each entry's string, and where each string begins in the order."""
    order = np.lexsort((shape, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (anchor[order[1:]] != anchor[order[:-1]]) | (shape[order[1:]] != shape[order[:-1]])
    string = np.empty(len(order), I)
    string[order] = np.cumsum(new, dtype=I) - 1
    return order, string, np.flatnonzero(new)


def _ask_anchors(data: pa.Table, length: int) -> tuple[np.ndarray, list[np.ndarray]]:
    keys, entries = _anchors(Part(data, length).runs())
    return keys, [entries]


def _ask_strings(data: pa.Table, compared: Callable, length: int) -> tuple[np.ndarray, list[np.ndarray]]:
    pieces = _pieces(Part(data, length), compared)
    return pieces.anchor, [pieces.anchor, pieces.shape, pieces.smallest.astype(np.int64)]


def _earlier(bodies: list[bytes]) -> list[np.ndarray]:
    """For each string whether another part has it in a smaller doc_id."""
    entries = [np.frombuffer(body, U).reshape(3, -1) for body in bodies]
    anchor, shape, doc_id = np.concatenate(entries, axis=1)
    doc_id = doc_id.view(np.int64)
    order, string, at = _strings(anchor, shape)
    later = doc_id > np.minimum.reduceat(doc_id[order], at)[string]
    return np.split(later, np.cumsum([entry.shape[1] for entry in entries])[:-1])


def _finish(data: pa.Table, compared: Callable, earlier: Callable, length: int) -> pa.Table:
    part = Part(data, length)
    pieces = _pieces(part, compared)
    gone = (part.ids[pieces.doc] > pieces.smallest[pieces.string]) | (earlier(pieces.anchor)[pieces.string] > 0)
    first, end = pieces.first[gone], pieces.last[gone] + length
    del pieces, gone
    change = np.bincount(first, minlength=len(part.bytes) + 1)
    change -= np.bincount(end, minlength=len(part.bytes) + 1)
    removed = np.cumsum(change[:-1]) > 0
    del change
    starts = part.ends - part.sizes
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    filled = starts[part.sizes > 0]
    begins[filled] = removed[filled]
    up_to = lambda mask: np.concatenate([[0], np.cumsum(mask)])
    so_far, spans = up_to(removed), up_to(begins)
    kept, edge = part.bytes[~removed].tobytes(), np.arange(len(so_far)) - so_far
    return pa.table(
        {
            "doc_id": part.doc_id,
            "n_bytes": pa.array(part.sizes),
            "n_removed": pa.array(so_far[part.ends] - so_far[starts]),
            "n_spans": pa.array(spans[part.ends] - spans[starts]),
            "kept": pa.array([kept[edge[a] : edge[b]] for a, b in zip(starts, part.ends, strict=True)], pa.binary()),
        }
    )


def without_earlier_strings(docs: DataFrame, length: int = 50, part_bytes: int = PART_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept binary): each text without what an earlier document has.

    ``n_spans`` is the number of stretches removed. ``length`` is the shortest string that counts, 8 at least.
    """
    return two_rounds(
        docs,
        parts_for(docs, "text", part_bytes),
        partial(_ask_anchors, length=length),
        _compare,
        partial(_ask_strings, length=length),
        _earlier,
        partial(_finish, length=length),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary",
    )


def earlier_strings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes, removed bytes and removed stretches of every document for strings of 50 bytes, and the rest's digest."""
    kept = without_earlier_strings(table(spark, root, "documents"), length=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
