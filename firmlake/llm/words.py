"""Vectorized word splitting and hashing for Arrow text batches, with no per-word Python loop."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
    row_bytes: int = 16,
) -> Iterator[pa.RecordBatch]:
    """Slice batches by row into about `max_bytes` of text, adding `row_bytes` overhead per row."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + np.int64(
            row_bytes
        )
        target_bytes = sizes.sum() / -(-sizes.sum() // max_bytes)
        splits = np.flatnonzero(np.diff(offsets(sizes)[:-1] // target_bytes)) + 1
        for start, end in pairwise([0, *splits, len(batch)]):
            yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their `len(texts) + 1` byte offsets."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def byte_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of `data` between consecutive `bounds`."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


class WordBatch:
    """The flattened words of a text batch, split on ASCII whitespace. Null text has no words.

    Text `i` contains words `bounds[i]` to `bounds[i + 1]` (exclusive), and word `j` is
    `data[starts[j]:ends[j]]`.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        data, self.byte_bounds = utf8_bytes(texts)
        if lower:
            data = data | ((data >= ord("A")) & (data <= ord("Z"))).view(
                np.uint8
            ) * np.uint8(32)
        self.data = data
        self._solid = ~is_whitespace(data)
        is_mid_word = np.zeros(len(data) + 1, bool)
        is_mid_word[1:-1] = self._solid[1:] & self._solid[:-1]
        is_mid_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self._solid & ~is_mid_word[:-1])
        self.ends = np.flatnonzero(self._solid & ~is_mid_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        words = byte_strings(self.data[self._solid], offsets(self.ends - self.starts))
        return words.dictionary_encode()

    @property
    def codes(self) -> np.ndarray:
        """The zero-based dictionary index of each word; only identical words share one."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def vocabulary(self) -> np.ndarray:
        """The 64-bit hash of each unique word, indexed by code. Hashes match across batches."""
        unique_words = self._encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.vocabulary[self.codes]


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to offsets: a cumulative sum with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return one hash for each sliding window of `ngram_size` consecutive hashes."""
    ngram_hashes = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for shift in range(ngram_size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[shift : shift + len(ngram_hashes)]
    return mix64(ngram_hashes)
