"""Hashes and smallest elements of sliding windows, for whole arrays at once."""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)


def joined(a: np.ndarray, b: np.ndarray, seed: int) -> np.ndarray:
    """Hash of two neighbouring parts from the hashes of the parts."""
    out = a * np.uint64(0xD6E8FEB86659FD93 + 2 * seed)
    out += b
    out ^= out >> np.uint64(32)
    out *= MIX
    return out


def window_hashes(values: np.ndarray, widths: tuple[int, ...], seed: int = 0) -> list[np.ndarray]:
    """For each width the hash of every window of so many values, by where it starts."""
    found = [(np.empty(0, np.uint64), 0) for _ in widths]
    power, size = values, 1
    while True:
        for k, width in enumerate(widths):
            if width & size:
                done, reach = found[k]
                if not reach:
                    found[k] = power, size
                else:
                    n = max(0, len(power) - reach)
                    found[k] = joined(done[:n], power[reach : reach + n], seed), reach + size
        if 2 * size > max(widths):
            return [hashes for hashes, _ in found]
        power = joined(power[:-size], power[size:], seed) if len(power) > size else power[:0]
        size *= 2


def smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` hashes the place of its smallest, the leftmost if several share the high bits."""
    low = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:]) if len(low) > size else low[:0]
        size *= 2
    rest = width - size
    if rest:
        low = np.minimum(low[:-rest], low[rest:]) if len(low) > rest else low[:0]
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def scattered(hashes: np.ndarray) -> np.ndarray:
    """The hashes one to one as others over the whole range; hashes chosen for being the smallest crowd at its beginning."""
    return hashes * MIX


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of ``width`` that begins at one of ``starts``."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(starts + width, minlength=size + 1)
    return np.cumsum(change[:-1]) > 0
