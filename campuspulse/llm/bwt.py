"""Classes of equal substrings from a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


# Bytes that fit into one sort key.
KEY = 8
# Two ranks and a place of so many bits fit into a sort key.
PLACE_BITS = 21


def _numbered(order: np.ndarray, new: np.ndarray) -> np.ndarray:
    """The rank of each place, given the places in order and where a higher rank begins."""
    rank = np.empty(len(order), np.int32)
    rank[order] = np.cumsum(new, dtype=np.int32)
    return rank


def _changes(ordered: np.ndarray) -> np.ndarray:
    return np.concatenate([[False], ordered[1:] != ordered[:-1]])


def _sorted_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in order of ``high`` and then ``low``, equal ones as they stand, and where the pair changes."""
    if len(high) > 1 << PLACE_BITS:
        order = np.lexsort((low, high))
        return order.astype(np.int32), _changes(high[order]) | _changes(low[order])
    # Sorting numbers that hold the place themselves is much faster than sorting places.
    bits = np.uint64(PLACE_BITS)
    key = high.astype(np.uint64)
    key <<= bits
    key |= low.astype(np.uint64)
    key <<= bits
    key |= np.arange(len(high), dtype=np.uint64)
    key.sort()
    order = (key & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int32)
    key >>= bits
    return order, _changes(key)


def _suffixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of all rotations of ``text`` by their first eight bytes, and their order by ``length`` bytes or more.

    Rotations that agree so far stand in order of their places. The bytes looked at double in each step.
    """
    key = np.zeros(len(text), np.uint64)
    for k in range(KEY):
        key <<= np.uint64(8)
        key |= np.roll(text, -k)
    order = np.argsort(key)
    rank = short = _numbered(order, _changes(key[order]))
    del key
    size = KEY
    while True:
        order, new = _sorted_pairs(rank, np.roll(rank, -size))
        size *= 2
        if size >= length:
            return short, order
        rank = _numbered(order, new)


def equal_substrings(text: np.ndarray, length: int) -> np.ndarray:
    """For every position of the byte array a class number, shared by all with the same next ``length`` bytes.

    Positions near the end read on from the beginning. The transform's intervals are extended backwards breadth first:
    extending all intervals of strings of one length by one byte gives the places where the common prefix of
    neighbouring suffixes has exactly that length, so common prefixes come out in increasing order. Those of less than
    eight bytes are read off the sort keys. The search stops at ``length``, eight at least; places not reached by then lie
    between suffixes that share at least so many bytes. Places are numbers of 32 bits, so ``text`` has less than 2 GB.
    """
    n = len(text)
    if not n:
        return np.empty(0, np.int32)
    short, order = _suffixes(text, length)
    last = text[order - 1]
    # Backward step: the k-th occurrence of a byte in the transform is the k-th suffix that begins with it.
    by_byte = np.argsort(last, kind="stable").astype(np.int32)
    step = np.empty(n, np.int32)
    step[by_byte] = np.arange(n, dtype=np.int32)
    same = last[by_byte[1:]] == last[by_byte[:-1]]
    before, after = np.full(n, -1, np.int32), np.full(n, n, np.int32)
    before[by_byte[1:][same]] = by_byte[:-1][same]
    after[by_byte[:-1][same]] = by_byte[1:][same]
    border = np.zeros(n + 1, bool)
    border[0] = border[n] = True
    border[1:n] = short[order[1:]] != short[order[:-1]]
    del short, last, by_byte, same
    places = np.flatnonzero(border)
    left, right = places[:-1], places[1:]
    for _ in range(KEY, length):
        sizes = right - left
        inside = np.repeat(left - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        begins = step[inside[before[inside] < np.repeat(left, sizes)]]
        ends = step[inside[after[inside] >= np.repeat(right, sizes)]] + 1
        begins.sort()
        ends.sort()
        new = ~border[ends]
        border[ends[new]] = True
        left, right = begins[new], ends[new]
        if not len(left):
            break
    classes = np.empty(n, np.int32)
    classes[order] = np.cumsum(border[:n], dtype=np.int32) - 1
    return classes
