"""Text files and zip archives from rows: files are written piece by piece as the rows arrive, whatever their size."""

from __future__ import annotations

import pickle
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

_ZIP_TIME = (1980, 1, 1, 0, 0, 0)
LISTING = "archive string, member string, size long"
# Text that a task gathers into one piece, about.
PIECE_BYTES = 4 << 20
PIECE = "file string, part int, number int, content binary"
# Members listed at a time.
LISTED = 10_000


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, of which few megabytes at a time are Python values."""
    for batch in batches:
        step = max(1, len(batch) * PIECE_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), step):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, step).columns), strict=True)


def _entry(name: str) -> zipfile.ZipInfo:
    """A zip entry with a fixed time, so that equal content gives equal bytes."""
    info = zipfile.ZipInfo(name, date_time=_ZIP_TIME)
    info.compress_type = zipfile.ZIP_DEFLATED
    info.external_attr = 0o644 << 16
    return info


class _Entries:
    """The members of a zip, whose directory is written at its end; kept on disk, as there may be millions."""

    KEPT = ("CRC", "compress_size", "file_size", "header_offset", "flag_bits", "create_version", "extract_version")

    def __init__(self):
        self.file, self.count = tempfile.TemporaryFile(), 0

    def append(self, info: zipfile.ZipInfo) -> None:
        pickle.dump((info.filename, *(getattr(info, name) for name in self.KEPT)), self.file)
        self.count += 1

    def __len__(self) -> int:
        return self.count

    def __iter__(self) -> Iterator[zipfile.ZipInfo]:
        self.file.seek(0)
        for _ in range(self.count):
            name, *values = pickle.load(self.file)
            info = _entry(name)
            for kept, value in zip(self.KEPT, values, strict=True):
                setattr(info, kept, value)
            yield info


class _Unnamed(dict):
    """Stays empty: members come in order, each name once, so none has to be looked up."""

    def __setitem__(self, name: str, info: zipfile.ZipInfo) -> None:
        pass


class _Archive(zipfile.ZipFile):
    """A new zip that takes the same memory for any number of members."""

    def __init__(self, stream):
        super().__init__(stream, "w")
        self.filelist, self.NameToInfo = _Entries(), _Unnamed()


def _add(packed: zipfile.ZipFile, member: str, pieces: Iterator[tuple]) -> None:
    """Add one member from its (archive, member, file, content) pieces; a first piece without content adds none."""
    first = next(pieces)
    inner = first[2] is not None
    if first[3] is None and not inner:
        return
    with packed.open(_entry(member), "w", force_zip64=True) as out:
        if inner:
            with _Archive(out) as nested:
                for _, _, name, content in chain([first], pieces):
                    if content is not None:
                        nested.writestr(_entry(name), content)
        else:
            for piece in chain([first], pieces):
                out.write(piece[3])


def _packer(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(folder)
        filesystem.create_dir(base, recursive=True)
        rows = _rows(batches)
        for archive, members in groupby(rows, key=itemgetter(0)):
            with filesystem.open_output_stream(f"{base}/{archive}") as stream, _Archive(stream) as packed:
                for member, pieces in groupby(members, key=itemgetter(1)):
                    _add(packed, member, pieces)
            for some in batched(packed.filelist, LISTED):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([archive] * len(some), pa.string()),
                        pa.array([info.filename for info in some], pa.string()),
                        pa.array([info.file_size for info in some], pa.int64()),
                    ],
                    ["archive", "member", "size"],
                )

    return write


def pack(pieces: DataFrame, folder: str) -> DataFrame:
    """Write one zip per ``archive`` into ``folder`` and return (archive, member, size) of what it holds.

    ``pieces`` has archive, member, file, place and content. The pieces of a member are joined in order of ``place``;
    if they name a ``file``, the member is itself a zip with one entry per piece. Null content adds nothing, but an
    archive or inner zip is written even if it stays empty. Rows are sorted by Spark, which spills, and streamed into
    the file, so an archive may be larger than memory.
    """
    ordered = pieces.repartition("archive").sortWithinPartitions("archive", "member", "file", "place")
    return ordered.select("archive", "member", "file", "content").mapInArrow(_packer(folder), LISTING)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each file, which come in order, into numbered pieces; null lines add nothing."""
    part = TaskContext.get().partitionId()
    rows = _rows(batches)
    for number, (file, lines) in enumerate(_pieces(rows)):
        columns = [pa.array([file]), pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([lines], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["file", "part", "number", "content"])


def _pieces(rows: Iterator[tuple[str, str | None]]) -> Iterator[tuple[str, bytes]]:
    for file, lines in groupby(rows, key=itemgetter(0)):
        held, size = [], 0
        for _, line in lines:
            if line is not None:
                held.append(f"{line}\n".encode())
                size += len(held[-1])
            if size >= PIECE_BYTES:
                yield file, b"".join(held)
                held, size = [], 0
        yield file, b"".join(held)


def _writer(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(folder)
        filesystem.create_dir(base, recursive=True)
        rows = _rows(batches)
        for file, pieces in groupby(rows, key=itemgetter(0)):
            with filesystem.open_output_stream(f"{base}/{file}") as out:
                size = sum(out.write(content) for _, content in pieces)
            yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([size], pa.int64())], ["file", "size"])

    return write


def write_texts(lines: DataFrame, folder: str, *order: str) -> DataFrame:
    """Write one text file per ``file`` into ``folder``, its ``line`` values by ``order``, and return (file, size).

    A null line adds nothing, but its file is written even if it stays empty. All lines are sorted in ranges, so many tasks
    work on a large file; one task then only joins the finished pieces. Equal rows give equal bytes.
    """
    sorted_lines = lines.repartitionByRange("file", *order).sortWithinPartitions("file", *order).select("file", "line")
    pieces = sorted_lines.mapInArrow(_gather, PIECE)
    ordered = pieces.repartition("file").sortWithinPartitions("file", "part", "number").select("file", "content")
    return ordered.mapInArrow(_writer(folder), "file string, size long")
