"""Executor-side ZIP decompression, which Spark does not support natively.

This module and `records` import nothing else from the package, so they can be pickled by value.
"""

import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs

from firmlake.sources.records import RecordBlock, read_blocks

CHUNK_BYTES = 1 << 20

# Exceptions the standard library raises for a corrupt or invalid ZIP file.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A storage I/O failure: retry the task instead of marking the archive as corrupt."""


class StoredFile(io.RawIOBase):
    """A seekable file on shared storage that distinguishes I/O errors from archive corruption."""

    def __init__(self, uri: str):
        # Spark's paths are not URL-encoded, so only scheme and host may be parsed as a URI.
        base_uri, path = re.fullmatch(r"(?s)(\w+:(?://[^/]*)?)(/.*)", uri).groups()
        arrow_fs, root = self._call(
            fs.FileSystem.from_uri, re.sub(r"^s3[an]:", "s3:", base_uri) + "/"
        )
        self._file = self._call(arrow_fs.open_input_file, root.rstrip("/") + path)
        self._size, self._position = self._file.size(), 0

    @staticmethod
    def _call(operation, *args):
        try:
            return operation(*args)
        except (OSError, pa.ArrowException) as error:
            raise StorageError(str(error)) from error

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("seek before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer) -> int:
        if self._position >= self._size:
            return 0
        data = self._call(self._file.read_at, len(buffer), self._position)
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def open_file(source: dict, stack: ExitStack) -> BinaryIO:
    """Open a source's inline `content` if set, else the file at `uri` or its `inner_path` member."""
    if source["content"] is not None:
        return io.BytesIO(source["content"])
    stream = stack.enter_context(
        io.BufferedReader(StoredFile(source["uri"]), CHUNK_BYTES)
    )
    if source["inner_path"] is None:
        return stream
    return stack.enter_context(zipfile.ZipFile(stream).open(source["inner_path"]))


def open_text(source: dict, stack: ExitStack, zipped: bool) -> BinaryIO:
    """Open a source's CSV bytes: the first archive member if `zipped`, else the file itself."""
    stream = open_file(source, stack)
    if not zipped:
        return stream
    archive = zipfile.ZipFile(stream)
    if not archive.infolist():
        raise zipfile.BadZipFile("the archive has no member")
    return stack.enter_context(archive.open(archive.infolist()[0]))


def list_members(
    batches: Iterator[pa.RecordBatch], pattern: str
) -> Iterator[pa.RecordBatch]:
    """Expand each bundle into one row per member whose name matches `pattern`."""
    for batch in batches:
        for bundle in _rows([batch]):
            for member in _iter_bundle_members(bundle, pattern):
                yield pa.RecordBatch.from_pylist([member], batch.schema)


def verify(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, count_records: bool
) -> Iterator[pa.RecordBatch]:
    """Fully decompress each archive to validate its checksum, and yield the results."""
    results = []
    for source in _rows(batches):
        result = {name: source.get(name) for name in schema.names}
        if source["error"] is None:
            try:
                result.update(_measure(source, count_records))
            except DAMAGE as error:
                result["error"] = _format_error(error)
        results.append(result)
    yield pa.RecordBatch.from_pylist(results, schema)


def cut_blocks(
    batches: Iterator[pa.RecordBatch], zipped: bool, max_records: int | None
) -> Iterator[tuple[dict, RecordBlock]]:
    """Stream each source as record blocks, each tagged with its source file and record offset."""
    for source in _rows(batches):
        with ExitStack() as stack:
            metadata, offset = {
                name: source[name] for name in ("file_path", "inner_path")
            }, 0
            for block in read_blocks(open_text(source, stack, zipped)):
                yield {**metadata, "records_before": offset}, block
                offset += len(block)
                if max_records is not None and offset >= max_records:
                    break


def serialize_blocks(
    blocks: Iterable[tuple[dict, RecordBlock]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for metadata, block in blocks:
        yield pa.RecordBatch.from_pylist([{**metadata, "text": block.text}], schema)


def receive_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, RecordBlock]]:
    return ((row, RecordBlock(row["text"])) for row in _rows(batches))


def split_fields(
    blocks: Iterable[tuple[dict, RecordBlock]], positions: Mapping[str, int]
) -> Iterator[pa.RecordBatch]:
    """Yield the source file, record number and requested fields of every record."""
    for metadata, block in blocks:
        columns = {
            name: pa.repeat(pa.scalar(metadata[name], pa.string()), len(block))
            for name in ("file_path", "inner_path")
        }
        columns["record_no"] = metadata["records_before"] + 1 + np.arange(len(block))
        yield pa.record_batch(
            columns | {name: block.field(pos) for name, pos in positions.items()}
        )


def _measure(source: dict, count_records: bool) -> dict:
    with ExitStack() as stack:
        stream = open_text(source, stack, zipped=True)
        if count_records:
            return {"records": sum(map(len, read_blocks(stream)))}
        return {
            "text_bytes": sum(map(len, iter(lambda: stream.read(CHUNK_BYTES), b"")))
        }


def _iter_bundle_members(bundle: dict, pattern: str) -> Iterator[dict]:
    with ExitStack() as stack:
        try:
            archive = zipfile.ZipFile(open_file(bundle, stack))
        except DAMAGE as error:
            yield {**bundle, "content": None, "error": _format_error(error)}
            return
        for name in filter(
            re.compile(pattern).search, dict.fromkeys(archive.namelist())
        ):
            member = {**bundle, "inner_path": name, "content": None}
            try:
                if bundle["content"] is not None:
                    member["content"] = archive.read(name)
            except DAMAGE as error:
                member["error"] = _format_error(error)
            yield member


def _rows(batches) -> Iterator[dict]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"
