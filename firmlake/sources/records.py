"""Vectorized parsing of registry CSV in record-aligned blocks.

Spark's CSV reader cannot consume a decompressed stream or split a file with multiline fields.
This parser locates all delimiters in a block at once and extracts only the selected fields.
The module imports nothing else from the package, so it can be pickled by value for executors.
"""

import math
from collections.abc import Iterator
from functools import cached_property
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
# A record this long indicates an unterminated quote.
MAX_RECORD_BYTES = 64 << 20
QUOTE, SEPARATOR, LINE_FEED, RETURN = b'";\n\r'


class RecordBlock:
    """Non-empty, newline-terminated Latin-1 records. `text` omits any trailing partial record."""

    def __init__(self, text: bytes):
        self._data = np.frombuffer(text, np.uint8)
        self._is_delimiter = _find_unquoted_delimiters(self._data)
        self._breaks = np.flatnonzero(self._is_delimiter & (self._data == LINE_FEED))
        starts = np.append(0, self._breaks + 1)
        self.text = text[: starts[-1]]
        ends = self._breaks - (self._data[self._breaks - 1] == RETURN)
        self._filled = np.flatnonzero(ends > starts[:-1])
        self._ends = ends[self._filled]

    def __len__(self) -> int:
        return len(self._filled)

    @cached_property
    def _fields(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The start offset of every field, and each record's first and last field indices."""
        starts = np.append(0, np.flatnonzero(self._is_delimiter) + 1)
        first_idx = np.append(0, np.searchsorted(starts, self._breaks + 1))
        return starts, first_idx[self._filled], first_idx[self._filled + 1] - 1

    def field(self, position: int) -> pa.Array:
        """Return each record's field at the zero-based `position`, or null if empty or missing."""
        starts, first_idx, last_idx = self._fields
        field_idx = np.minimum(first_idx + position, last_idx)
        start = starts[field_idx]
        end = np.minimum(starts[field_idx + 1] - 1, self._ends)
        quoted = (
            (end - start > 1)
            & (self._data[start] == QUOTE)
            & (self._data[end - 1] == QUOTE)
        )
        start, end = start + quoted, end - quoted
        offsets = np.column_stack([start, end]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        values_with_gaps = pa.Array.from_buffers(pa.binary(), offsets.size - 1, buffers)
        null_mask = (start == end) | (first_idx + position > last_idx)
        return _decode_values(
            values_with_gaps.take(
                pa.array(np.arange(0, offsets.size, 2), mask=null_mask)
            )
        )


def read_blocks(stream: BinaryIO, size: float = math.inf) -> Iterator[RecordBlock]:
    """Yield blocks from the next `size` bytes of Latin-1 CSV, closing any open quote at the end."""
    buffer = b""
    while chunk := stream.read(min(max(BLOCK_BYTES, len(buffer)), size)):
        buffer, size = buffer + chunk, size - len(chunk)
        if block := RecordBlock(buffer):
            yield block
        if len(buffer := buffer[len(block.text) :]) > MAX_RECORD_BYTES:
            raise ValueError(f"a record is longer than {MAX_RECORD_BYTES} bytes")
    if buffer:
        block = RecordBlock(buffer + b"\n")
        if block := (block if block.text else RecordBlock(buffer + b'"\n')):
            yield block


def _decode_values(values: pa.Array) -> pa.Array:
    """Decode Latin-1 values to strings and unescape doubled quotes."""
    validity, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1)
    data = data.to_pybytes()
    non_ascii_positions = np.flatnonzero(np.frombuffer(data, np.uint8) > 0x7F)
    offsets = offsets + np.searchsorted(non_ascii_positions, offsets).astype(np.int32)
    buffers = [
        validity,
        pa.py_buffer(offsets),
        pa.py_buffer(data.decode("latin-1").encode()),
    ]
    strings = pa.Array.from_buffers(pa.string(), len(values), buffers)
    return pc.replace_substring(strings, '""', '"') if b'""' in data else strings


def _find_unquoted_delimiters(data: np.ndarray) -> np.ndarray:
    """Return a mask of the separators and line feeds outside quoted fields."""
    is_delimiter = (data == SEPARATOR) | (data == LINE_FEED)
    is_quote = data == QUOTE
    in_quotes = _running_parity(is_quote)
    # Quote parity is sufficient unless it implies an opening quote in the middle of a field.
    if (is_quote[1:] & in_quotes[1:] & ~(is_delimiter | is_quote)[:-1]).any():
        in_quotes = _running_parity(_drop_literal_quotes(is_quote, is_delimiter))
    return is_delimiter & ~in_quotes


def _drop_literal_quotes(is_quote: np.ndarray, is_delimiter: np.ndarray) -> np.ndarray:
    """Return a mask of the quotes that open or close a field, excluding literal quotes.

    An even-length run of quotes preserves the quote state. An odd-length run after a delimiter
    toggles it. Elsewhere, it closes the field or is literal; either way the state ends up unquoted.
    """
    run_bounds = np.flatnonzero(np.diff(is_quote, prepend=False, append=False))
    odd_run_starts = run_bounds[::2][
        ((run_bounds[1::2] - run_bounds[::2]) & 1).astype(bool)
    ]
    is_toggle = is_delimiter[odd_run_starts - 1] | (odd_run_starts == 0)
    run_numbers = np.arange(1, len(odd_run_starts) + 1, dtype=np.int32)
    in_quotes = (run_numbers - np.maximum.accumulate(run_numbers * ~is_toggle)) & 1 == 1
    state_changes = np.zeros(len(is_quote), bool)
    state_changes[odd_run_starts] = np.diff(in_quotes, prepend=False)
    return state_changes


def _running_parity(flags: np.ndarray) -> np.ndarray:
    """Compute the prefix XOR (running parity) of `flags`, 64 bits at a time."""
    packed = np.packbits(flags, bitorder="little")
    words = np.append(packed, np.zeros(-len(packed) % 8, np.uint8)).view("<i8")
    for shift in (1, 2, 4, 8, 16, 32):
        words ^= words << shift
    words[1:] ^= np.bitwise_xor.accumulate(words >> 63)[:-1]
    return np.unpackbits(
        words.view(np.uint8), count=len(flags), bitorder="little"
    ).view(bool)
