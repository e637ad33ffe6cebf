"""Score documents with an n-gram language model trained on the corpus in the same job.

The model is unpruned and can outgrow a single machine, so it is never collected or broadcast:

1. Documents are encoded as blocks of token IDs.
2. Each block emits its distinct n-grams with their local training counts and receives their
   corpus-wide counts; see `key_totals`.
3. Each block builds only the automaton states and arcs reachable from its documents, then
   traverses them to compute the scores.

Words are identified by 64-bit hashes, and higher-order n-grams by 56-bit hashes.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id

from firmlake.llm.automaton import (
    END,
    BackoffAutomaton,
    NGrams,
    Smoothing,
    extract_ngrams,
)
from firmlake.llm.key_totals import (
    REQUEST_SCHEMA,
    Route,
    compute_key_totals,
    repartition_and_group,
    pack,
    unpack,
)
from firmlake.llm.words import WordBatch, offsets, slice_text_batches
from firmlake.sizing import get_shuffle_partitions
from firmlake.workspace import discard, stage

# Words never contain whitespace, so the hash of a newline is a safe end-of-text sentinel.
END_HASH = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))
SCORES_SCHEMA = (
    "doc_id BIGINT, trained BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, "
    "unigram_score DOUBLE, score DOUBLE"
)


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 5 << 20,
    shard_tokens: int = 1_500_000,
    max_fan: int = 4096,
) -> DataFrame:
    """Train a model on the rows matching `train_filter` and use it to score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    Returns one row per input row: `doc_id`, `trained`, `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens`, the log10 probability of the text under an add-one unigram model
    (`unigram_score`) and under the n-gram model (`score`), and the n-gram model's `perplexity`.

    Null text is treated as empty, so it has one token. A null `train_filter` is treated as false.
    Duplicate rows are counted and scored once per occurrence. With no training rows, every score
    is 0. `block_bytes` and `shard_tokens` limit memory per task, and `max_fan` limits the number of
    requests a block sends. None of these three settings affects the result.
    """
    if order < 1:
        raise ValueError("the order of a model is at least 1")
    texts = docs.select(
        col("doc_id").cast("long"),
        "text",
        coalesce(train_filter, lit(False)).alias("trained"),
    )
    encoded = texts.mapInArrow(
        partial(_encode_blocks, block_bytes=block_bytes),
        "doc_ids ARRAY<BIGINT>, trained ARRAY<BOOLEAN>, tokens BINARY, vocabulary BINARY, "
        "n_tokens BIGINT, n_trained BIGINT",
    )
    blocks = stage(
        encoded.withColumn("block", monotonically_increasing_id()),
        tokens=coalesce(F.sum("n_tokens"), lit(0)),
        trained=coalesce(F.sum("n_trained"), lit(0)),
    )

    num_shards = -(-blocks.metrics["tokens"] // shard_tokens)
    route = Route.to(
        max(num_shards, min(get_shuffle_partitions(docs.sparkSession), max_fan)),
        max_fan,
    )
    # Process one n-gram order at a time so that only its intermediate data is on disk.
    request_fns = (
        partial(_request_counts, level=level, route=route) for level in range(order)
    )
    responses = [
        compute_key_totals(blocks.frame.mapInArrow(fn, REQUEST_SCHEMA), route)
        for fn in request_fns
    ]
    train_tokens = blocks.metrics["trained"]
    vocab_size = responses[0].metrics["kinds"]

    def score_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _score_block(block, totals, order, smoothing, train_tokens, vocab_size)

    level_totals = (
        response.frame.selectExpr(
            "sender AS block", f"{level} AS level", "shard", "totals"
        )
        for level, response in enumerate(responses)
    )
    totals_by_block = repartition_and_group(
        reduce(DataFrame.union, level_totals), blocks.rows, "block"
    )
    cogrouped = repartition_and_group(blocks.frame, blocks.rows, "block").cogroup(
        totals_by_block
    )
    scores = stage(cogrouped.applyInArrow(score_block, SCORES_SCHEMA))
    discard(blocks, *responses)
    return scores.frame.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, max_bytes=block_bytes):
        words = WordBatch(batch["text"], lower=True)
        list_offsets = pa.array([0, len(batch)], pa.int32())
        tokens = np.insert(words.codes + 1, words.bounds[1:], END)
        is_train_doc = batch["trained"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(list_offsets, batch["doc_id"]),
                "trained": pa.ListArray.from_arrays(list_offsets, batch["trained"]),
                "tokens": [pack(tokens)],
                "vocabulary": [pack(np.append(END_HASH, words.vocabulary))],
                "n_tokens": [len(tokens)],
                "n_trained": [int((words.counts + 1)[is_train_doc].sum())],
            }
        )


def _decode_block(
    block: pa.Table | pa.RecordBatch, order: int
) -> tuple[np.ndarray, list[NGrams]]:
    """Decode a single-row `block` into its tokens and n-grams."""
    tokens = unpack(block["tokens"][0]).astype(np.int32)
    is_train_doc = block["trained"][0].values.to_numpy(zero_copy_only=False)
    is_train_token = np.repeat(is_train_doc, np.diff(_text_bounds(tokens)))
    levels = extract_ngrams(
        tokens, is_train_token, unpack(block["vocabulary"][0]), order
    )
    for level in levels[1:]:
        level.key &= ~np.uint64(0xFF)
    return tokens, levels


def _text_bounds(tokens: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(tokens == END) + 1)


def _request_counts(
    batches: Iterable[pa.RecordBatch], level: int, route: Route
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        ngrams = _decode_block(block, level + 1)[1][level]
        key_order = np.argsort(ngrams.key)
        yield route.requests(
            block["block"][0].as_py(), ngrams.key[key_order], ngrams.trained[key_order]
        )


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    order: int,
    smoothing: Smoothing,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    tokens, levels = _decode_block(block, order)
    responses = responses.sort_by([("level", "ascending"), ("shard", "ascending")])
    totals = np.concatenate([unpack(packed) for packed in responses["totals"]]).view(
        np.int64
    )
    counts = np.split(totals, offsets([len(level.key) for level in levels])[1:-1])
    for level, level_counts in zip(levels, counts):
        level_counts[np.argsort(level.key)] = level_counts.copy()
    unigram_probs = (counts[0] + 1) / (train_tokens + vocab_size + 1)
    log_probs = BackoffAutomaton(levels, counts, unigram_probs, smoothing).traverse(
        tokens
    )
    bounds = _text_bounds(tokens)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "trained": block["trained"][0].values,
            "n_tokens": np.diff(bounds),
            "n_known": np.add.reduceat(
                (counts[0] > 0)[tokens], bounds[:-1], dtype=np.int64
            ),
            "train_tokens": np.full(len(bounds) - 1, train_tokens),
            "unigram_score": np.add.reduceat(
                np.log10(unigram_probs)[tokens], bounds[:-1]
            ),
            "score": np.add.reduceat(log_probs, bounds[:-1]),
        }
    )
