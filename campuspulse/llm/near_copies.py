"""Near copies by SimHash: 64-bit fingerprints of word shingles, linked at a few differing bits.

Links are found by multi-index hashing. A fingerprint is cut into segments; two fingerprints within the distance agree
in some segment up to a small number of bits, so every fingerprint looks up the small Hamming ball around each of its
segments in the table of all fingerprints, and matches are kept after comparing all 64 bits. Copies with one
fingerprint take part once, so their number never multiplies.

Null and empty texts, and texts of white space, have no words and the fingerprint zero, which links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.batches import by_bytes
from campuspulse.llm.components import connected_components
from campuspulse.llm.storage import materialise, table

# Shingle hashes whose bits are counted at a time.
COUNT_STEP = 1 << 16
# Texts that a task holds as words, about; a longer text is taken whole.
BATCH_BYTES = 4 << 20


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit integer: a bit is set if it is set in over half of the shingles' hashes."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(shingles))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), COUNT_STEP):
        part = hashes[start : start + COUNT_STEP].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint long) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(by_bytes(batch, 1, BATCH_BYTES) for batch in batches):
            prints = [simhash(text, shingle_words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"]
            )

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint long")


def segment_balls(max_bits: int, segments: int) -> list[tuple[int, int, list[int]]]:
    """(shift, width, masks) per segment: the bit changes to look up so that no pair within ``max_bits`` is missed.

    With max_bits = segments * a + b, a pair differs by at most ``a`` bits in one of the first b + 1 segments or by at
    most a - 1 bits in one of the others.
    """
    radius, extra = divmod(max_bits, segments)
    balls, shift = [], 0
    for k in range(segments):
        width = 64 // segments + (k < 64 % segments)
        reach = radius if k <= extra else radius - 1
        masks = [sum(1 << i for i in bits) for n in range(reach + 1) for bits in combinations(range(width), n)]
        if masks:
            balls.append((shift, width, masks))
        shift += width
    return balls


def cheapest_segments(count: int, max_bits: int) -> int:
    """Into how many segments to cut ``count`` fingerprints for the fewest lookups and matches together.

    Fewer and longer segments take more lookups but have fewer matches by chance, whose number grows with the square of
    the count. The links found are the same.
    """
    work = lambda segments: sum(len(masks) * (1 + count / 2**width) for _, width, masks in segment_balls(max_bits, segments))
    return min(range(2, 9), key=work)


def _lookups(segment: int, value: Column, masks: list[int]) -> Column:
    """Array of (segment, value, same): the values within the ball of ``masks`` around ``value``.

    Of two values that differ by a mask, only the one with a zero in the mask's lowest bit looks up the other.
    """
    mine = F.filter(F.lit(masks).cast("array<long>"), lambda m: value.bitwiseAND(m).bitwiseAND(-m) == 0)
    return F.transform(
        mine,
        lambda m: F.struct(F.lit(segment).alias("segment"), value.bitwiseXOR(m).alias("value"), (m == 0).alias("same")),
    )


def close_pairs(prints: DataFrame, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """Pairs (a, b) of different values of the long column ``fingerprint`` that differ in at most ``max_bits`` bits."""
    known = prints.select("fingerprint").distinct()
    keys, probes = [], []
    for k, (shift, width, masks) in enumerate(segment_balls(max_bits, segments)):
        value = F.shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << width) - 1)
        keys.append(F.struct(F.lit(k).alias("segment"), value.alias("value")))
        probes.append(_lookups(k, value, masks))
    held = known.select(F.col("fingerprint").alias("a"), F.inline(F.array(*keys)))
    asked = known.select(F.col("fingerprint").alias("b"), F.inline(F.concat(*probes)))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    once = ~F.col("same") | (F.col("a") < F.col("b"))
    same_segment = (F.col("h.segment") == F.col("p.segment")) & (F.col("h.value") == F.col("p.value"))
    return held.alias("h").join(asked.alias("p"), same_segment & near & once).select("a", "b")


def near_copy_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, segments: int | None = None
) -> DataFrame:
    """(doc_id, fingerprint long, component_id) per row: the smallest doc_id reachable over links, itself included.

    Fingerprints are cut into ``segments``, or as many as suit their number.
    """
    marked = materialise(fingerprints(docs, shingle_words), "fingerprints")
    if segments is None:
        segments = cheapest_segments(marked.agg(F.approx_count_distinct("fingerprint")).first()[0], max_bits)
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    members = connected_components(close_pairs(marked, max_bits, segments))
    named = first.join(members, first.fingerprint == members.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(named.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint, in hexadecimal, and near-copy group of every document: four-word shingles, up to four bits apart."""
    groups = near_copy_groups(table(spark, root, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
