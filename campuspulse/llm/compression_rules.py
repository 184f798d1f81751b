"""Text quality by rules: plain counts, and how far zstandard compresses a text.

Prose of one length compresses to a narrow band of sizes. Text that shrinks much more repeats itself; text that shrinks
much less is not language, such as keys or encoded files. A document is compressed as a whole and, as a long one may hide
a bad stretch among good ones, again in chunks of fixed size. ``BANDS`` gives the limits by length, for documents and
chunks alike. A document is kept if it passes the plain counts, lies within the band of its length, and holds at most
``BAD_SHARE`` of its bytes in chunks outside theirs.

Words are parted by ASCII white space. Null texts count like empty ones: no words, no ratio, not kept. Equal rows get equal
results, and other columns than ``doc_id`` and ``text`` are not looked at. A text of any length is measured whole; texts
are taken about ``STEP`` bytes at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.batches import by_bytes
from campuspulse.llm.storage import table
from campuspulse.llm.windows import covered

STEP = 4 << 20
SYMBOLS = b"#*$%&|<>"
# Words in a window that counts as repeated when it occurs again.
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
LEVEL = 3
CHUNK_BYTES = 4096
BAD_SHARE = 0.2
# Bytes from which a band holds, and the least and most that text of this length may be compressed (bytes before / after).
BANDS = ((0, 0.0, 2.5), (128, 1.0, 2.75), (512, 1.3, 3.25), (2048, 1.4, 4.0), (16384, 1.4, 5.0), (131072, 1.4, 6.0))

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, in_band boolean, bad_chunk_share double"
)


def in_band(size: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Whether texts of ``size`` bytes may be compressed by ``ratio``."""
    starts, least, most = np.array(BANDS).T
    band = np.searchsorted(starts, size, side="right") - 1
    return (ratio >= least[band]) & (ratio <= most[band])


def _repeated(words: np.ndarray, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which words lie in a window that occurs twice or more in the same text.

    ``words`` are numbers of words, ``text`` the text each belongs to. Windows are numbered by doubling their width.
    """
    code, size = words.astype(np.int64), 1
    while 2 * size < WINDOW:
        code = np.unique(code[:-size] * (len(words) + 1) + code[size:], return_inverse=True)[1]
        size *= 2
    starts = np.flatnonzero(np.arange(len(words)) + WINDOW <= ends[text])
    both = code[starts] * (len(words) + 1) + code[starts + WINDOW - size]
    order = np.lexsort((both, text[starts]))
    both, where = both[order], text[starts][order]
    same = (both[1:] == both[:-1]) & (where[1:] == where[:-1])
    again = np.zeros(len(starts), bool)
    again[1:] |= same
    again[:-1] |= same
    return covered(starts[order[again]], WINDOW, len(words))


def _word_counts(texts: pa.Array) -> list[np.ndarray]:
    """Words, their characters, and words in repeated windows of each text."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    words, text = words.filter(pa.array(real)).dictionary_encode(), text[real]
    number = words.indices.to_numpy()
    length = pc.utf8_length(words.dictionary).to_numpy()[number] if len(number) else number
    count = np.bincount(text, minlength=len(texts))
    again = _repeated(number, text, np.cumsum(count)) if len(number) >= WINDOW else np.zeros(len(number), bool)
    sums = [np.bincount(text, weights=w, minlength=len(texts)).astype(np.int64) for w in (length, again)]
    return [count, *sums]


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _bad_chunk_share(text: bytes, compress: Callable[[bytes], bytes]) -> float:
    """Share of the text's bytes in chunks outside their band; a text of one chunk is judged as a whole only."""
    if len(text) <= CHUNK_BYTES:
        return 0.0
    chunks = [text[at : at + CHUNK_BYTES] for at in range(0, len(text), CHUNK_BYTES)]
    sizes = np.array([len(chunk) for chunk in chunks])
    good = in_band(sizes, sizes / np.array([len(compress(chunk)) for chunk in chunks]))
    return float(sizes[~good].sum() / len(text))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zstandard

    compress = zstandard.ZstdCompressor(level=LEVEL).compress
    for batch in batches:
        for rows in by_bytes(batch, 1, STEP):
            texts = rows.column(1).fill_null("")
            raw = [text.encode() for text in texts.to_pylist()]
            symbols = [len(text) - len(text.translate(None, SYMBOLS)) for text in raw]
            size = np.array([len(text) for text in raw])
            ratio = size / np.array([len(compress(text)) for text in raw])
            words, letters, again = _word_counts(texts)
            counts = [words, letters, symbols, list(map(_repeated_lines, raw)), again]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    *(pa.array(count, pa.int64()) for count in counts),
                    pa.array(ratio, pa.float64(), mask=size == 0),
                    pa.array(in_band(size, ratio) & (size > 0)),
                    pa.array([_bad_chunk_share(text, compress) for text in raw], pa.float64()),
                ],
                [part.split()[0] for part in SCHEMA.split(", ")],
            )


def measures(docs: DataFrame) -> DataFrame:
    """The counts and compression figures of every row of ``docs`` (doc_id, text)."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_measure, SCHEMA)


def judged(measured: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed``, the verdict of the plain counts, and ``kept``."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    compressed_well = F.col("in_band") & (F.col("bad_chunk_share") <= BAD_SHARE)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & compressed_well)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts, compression figures and verdict of every document."""
    return judged(measures(table(spark, root, "documents")))
