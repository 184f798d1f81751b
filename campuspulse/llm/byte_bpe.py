"""Byte-level BPE through a sentencepiece model that is written directly from a rank vocabulary.

Every vocabulary entry becomes one piece: its bytes are mapped to printable characters, one character per byte, and its
score is the negative rank, so that the merge with the lowest rank is done first. The model normalises nothing. Texts
are cut into pre-tokens by the split pattern, each pre-token is encoded separately, and ids are decoded by looking up
each piece's bytes.

Null and empty texts have no tokens. Ids outside the vocabulary fail the job.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.storage import table

# Split pattern of the vocabulary: contractions, then runs of letters, digits or other signs with one leading space,
# then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Text bytes, or ids, that a task works on at a time; a longer text is taken whole.
STEP = 1 << 20


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where it is printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes(out + bytes([n]))


def _field(number: int, value: bytes | int) -> bytes:
    """One protocol-buffer field: an integer, or bytes with their length."""
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """The serialised BPE model whose piece ids are the positions in ``tokens``; one unknown piece follows them."""
    chars = byte_characters()

    def piece(text: str, score: float, kind: int) -> bytes:
        return _field(1, _field(1, text.encode()) + b"\x15" + struct.pack("<f", score) + _field(3, kind))

    pieces = [piece("".join(chars[b] for b in token), -float(rank), 1) for rank, token in enumerate(tokens)]
    unknown = piece("<unk>", 0.0, 2)
    # Trainer section: model type BPE, id of the unknown piece, no begin, end or padding piece.
    absent = (1 << 64) - 1
    trainer = _field(3, 2) + _field(40, len(tokens)) + b"".join(_field(n, absent) for n in (41, 42, 43))
    # Normaliser section: identity, no added, removed or replaced spaces.
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, normaliser)


def read_ranks(content: bytes) -> list[bytes]:
    """Tokens in rank order from the lines ``<base64 token> <rank>``."""
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, content.splitlines()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("the vocabulary's ranks are not 0, 1, 2, ...")
    return [token for _, token in ranked]


class ByteBpe:
    """Encoder and decoder of one vocabulary, built once per Python worker.

    No pre-token reaches across a single space between two words, so texts are first cut there and each distinct word of
    a batch is encoded once. A text with a space beside other white space is cut by the split pattern alone.
    """

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = pa.array(tokens, pa.binary())
        self.pattern = pattern
        self.chars = np.array([ord(c) for c in byte_characters()], "<u4")

    @cached_property
    def split(self) -> Callable[[str], list[str]]:
        import regex

        return regex.compile(self.pattern).findall

    @cached_property
    def model(self):
        """Made at the first use, as workers that only decode need none."""
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.tokens.to_pylist()))

    def _mapped(self, pieces: list[str]) -> list[str]:
        """Each piece with its bytes as characters; no text holds the byte 255, which parts them meanwhile."""
        joined = np.frombuffer(b"\xff".join(map(str.encode, pieces)), np.uint8)
        return self.chars[joined].tobytes().decode("utf-32-le").split(chr(self.chars[255])) if pieces else []

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        """Ids of each text, every pre-token encoded separately."""
        cut = [[text] if text[1:].isalpha() and text[0] == " " else self.split(text) for text in texts]
        found = self.model.encode(self._mapped(list(chain.from_iterable(cut))), num_threads=1)
        ends = np.cumsum([0, *map(len, found)])[np.cumsum([0, *map(len, cut)])]
        ids = np.fromiter(chain.from_iterable(found), np.int32, ends[-1])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text of a batch; none for nulls."""
        if not len(texts):
            return pa.array([], pa.list_(pa.int32()))
        split = pc.split_pattern(texts.fill_null(""), " ")
        starts = split.offsets.to_numpy()
        words = split.flatten().dictionary_encode()
        firsts = split.flatten().take(pa.array(starts[:-1])).dictionary_encode()
        known = words.dictionary.to_pylist()
        number = words.indices.to_numpy().copy()
        # White space at a word's end stands beside a space, and so does an empty word.
        loose = np.array([not word or word[0].isspace() or word[-1].isspace() for word in known])[number]
        loose[starts[:-1]] &= np.diff(starts) > 1
        loose[starts[:-1]] &= pc.not_equal(firsts, "").to_numpy(zero_copy_only=False)
        whole = np.flatnonzero(np.add.reduceat(loose, starts[:-1], dtype=np.int64))
        number[starts[:-1]] = len(known) + firsts.indices.to_numpy()
        # A text that is cut by the pattern alone counts as one word.
        keep = np.ones(len(number), bool)
        for k, row in enumerate(whole):
            keep[starts[row] + 1 : starts[row + 1]] = False
            number[starts[row]] = len(known) + len(firsts.dictionary) + k
        units = [f" {word}" for word in known] + firsts.dictionary.to_pylist() + texts.take(pa.array(whole)).to_pylist()
        ids = self._encode_each(units).take(pa.array(number[keep]))
        ends = np.concatenate([[0], np.cumsum(keep)])[starts]
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(ends)), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for; none for nulls."""
        ends = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_numpy()])
        _, offsets, data = self.tokens.take(ids.flatten()).buffers()
        offsets = np.frombuffer(offsets, np.int32)[ends] if ends[-1] else np.zeros(len(ends), np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), data])


_CODECS: dict[int, ByteBpe] = {}


def _codec(content: bytes, pattern: str) -> ByteBpe:
    key = hash((content, pattern))
    if key not in _CODECS:
        _CODECS[key] = ByteBpe(read_ranks(content), pattern)
    return _CODECS[key]


def read_vocabulary(folder: str, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The vocabulary file's content, read by the driver only."""
    return (Path(folder) / name).read_bytes()


def _slices(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """The batch in stretches of rows whose ``sizes`` add up to about ``STEP``."""
    step = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // STEP
    edges = [0, *(np.flatnonzero(np.diff(step)) + 1), len(batch)]
    for start, end in pairwise(edges):
        yield batch.slice(start, end - start)


def encode(docs: DataFrame, vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of each document: (doc_id, token_ids array<int>), one row per input row."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value, pattern)
        for batch in batches:
            for rows in _slices(batch, pc.binary_length(batch.column(1))):
                yield pa.RecordBatch.from_arrays([rows.column(0), codec.encode(rows.column(1))], ["doc_id", "token_ids"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` (doc_id, token_ids) with the bytes that the ids stand for, as ``decoded``; null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value, SPLIT_PATTERN)
        for batch in batches:
            for rows in _slices(batch, pc.list_value_length(batch.column(1))):
                columns = [rows.column(0), rows.column(1), codec.decode(rows.column(1))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "decoded"])

    schema = "doc_id long, token_ids array<int>, decoded binary"
    return encoded.select("doc_id", "token_ids").mapInArrow(run, schema)


def digests(decoded: DataFrame, *more: str) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its ids, written in decimal, and of its decoded bytes.

    Columns of ``decoded`` named in ``more`` follow unchanged.
    """
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *more,
    )


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the 50k byte vocabulary, decode the ids again and return digests of both.

    ``tokenizer_dir`` defaults to the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = read_vocabulary(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return digests(decode(encode(table(spark, root, "documents"), vocabulary), vocabulary))
