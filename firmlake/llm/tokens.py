"""Tokenize text with a byte-level BPE vocabulary loaded from a ranks file.

`ranks_file` is a .tiktoken file on the driver, and defaults to the 50k vocabulary in the
TOKENIZER_DIR directory. An end-of-text token is appended to every text, so null or empty text
yields only that token. Runs of over 10,000 characters with no word break are encoded in pieces.
"""

import base64
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from firmlake.llm.words import (
    byte_strings,
    is_whitespace,
    offsets,
    slice_text_batches,
    utf8_bytes,
)

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that these vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
REMEMBERED_CHUNKS, REMEMBERED_CHARS = 400_000, 100
# Split longer unbroken runs to avoid quadratic time and deep recursion in the encoder.
MAX_RUN_CHARS = 10_000


def count_tokens(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Return `doc_id` and `n_tokens` for each row."""
    return _map_texts(docs, ranks_file, _Tokenizer.count, "n_tokens BIGINT")


def encode_documents(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Return `doc_id` and `tokens` for each row. The end-of-text token is the first unused id."""
    return _map_texts(docs, ranks_file, _Tokenizer.encode, "tokens ARRAY<INT>")


def _map_texts(
    docs: DataFrame, ranks_file: str | None, method: Callable, column_ddl: str
) -> DataFrame:
    with open(
        ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE),
        "rb",
    ) as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(column_ddl)])

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _Tokenizer(broadcast_ranks.value)
        for batch in slice_text_batches(batches, max_bytes=4 << 20):
            yield pa.record_batch(
                [batch["doc_id"], method(tokenizer, batch["text"])], schema.names
            )

    return docs.select("doc_id", "text").mapInArrow(tokenize_batches, schema)


class _Tokenizer:
    """BPE tokenizer that deduplicates chunks (a word plus leading whitespace) before encoding.

    No token spans a visible character and the whitespace after it, so encoding chunks separately
    is equivalent to encoding the whole text.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._end, self._sizes = len(ranks), {}
        self._encode = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def count(self, texts: pa.Array) -> np.ndarray:
        unique_chunks, chunk_ids, bounds = _split_into_chunks(texts)
        token_counts = [
            self._sizes.get(chunk) or self._measure(chunk) for chunk in unique_chunks
        ]
        return np.diff(offsets(np.array(token_counts, np.int64)[chunk_ids])[bounds]) + 1

    def encode(self, texts: pa.Array) -> pa.Array:
        unique_chunks, chunk_ids, bounds = _split_into_chunks(texts)
        encoded = pa.array(map(self._tokens, unique_chunks), pa.list_(pa.int32())).take(
            chunk_ids
        )
        bounds = encoded.offsets.to_numpy()[bounds]
        tokens = np.insert(encoded.values.to_numpy(), bounds[1:], self._end)
        return pa.ListArray.from_arrays(
            bounds + np.arange(len(bounds), dtype=np.int32), tokens
        )

    def _tokens(self, chunk: str) -> list[int]:
        if len(chunk) <= MAX_RUN_CHARS:
            return self._encode(chunk)
        starts = range(0, len(chunk), MAX_RUN_CHARS)
        return [
            token
            for i in starts
            for token in self._encode(chunk[i : i + MAX_RUN_CHARS])
        ]

    def _measure(self, chunk: str) -> int:
        n_tokens = len(self._tokens(chunk))
        if len(self._sizes) < REMEMBERED_CHUNKS and len(chunk) <= REMEMBERED_CHARS:
            self._sizes[chunk] = n_tokens
        return n_tokens


def _split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique chunks, each chunk's index into them, and the chunk offsets of `texts`."""
    data, bounds = utf8_bytes(texts)
    splits = np.zeros(len(data) + 1, bool)
    splits[1:-1] = is_whitespace(data[1:]) & (data[:-1] > ord(" ")) & (data[:-1] < 0x7F)
    splits[bounds] = True
    splits = np.flatnonzero(splits)
    chunks = byte_strings(data, splits).view(pa.large_string()).dictionary_encode()
    unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
    return unique_chunks, chunks.indices.to_numpy(), np.searchsorted(splits, bounds)
