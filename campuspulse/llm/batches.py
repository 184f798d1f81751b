"""Arrow batches cut to a bounded amount of text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_bytes(batch: pa.RecordBatch, column: int, step: int) -> Iterator[pa.RecordBatch]:
    """The batch in stretches of rows whose texts in ``column`` add up to about ``step`` bytes; a longer text stands alone."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    before = np.cumsum(sizes) - sizes
    new = np.diff(before // step) > 0
    new |= (sizes[1:] > step) | (sizes[:-1] > step)
    for start, end in pairwise([0, *(np.flatnonzero(new) + 1), len(batch)]):
        if end > start:
            yield batch.slice(start, end - start)
