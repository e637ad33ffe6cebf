import base64
import os
import random
from collections import Counter, defaultdict
from itertools import islice
from pathlib import Path

import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from firmlake.llm import queries
from firmlake.llm.packing import (
    SEQUENCE_COSTS,
    pack_best_fit,
    pack_documents,
    training_sequences,
)
from firmlake.llm.tokens import DEFAULT_RANKS_FILE, SPLIT_PATTERN, count_tokens
from tests.llm.corpus import frame, prose, sample_documents, with_conflicting_columns
from tests.support import assert_same_rows

LENGTHS_SCHEMA = "doc_id BIGINT, n_tokens BIGINT"


def get_encoder():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def count_document_tokens(rows):
    encode = get_encoder().encode_ordinary
    return [(doc_id, len(encode(text or "")) + 1) for doc_id, text in rows]


def validate_packing_and_get_fill_rate(
    placements, lengths, costs=SEQUENCE_COSTS
) -> float:
    """Return the fill rate, asserting each token is packed once at the cheapest sequence length."""
    max_length = max(costs)
    assert Counter(
        (row.doc_id, row.doc_offset, row.n_tokens) for row in placements
    ) == Counter(
        (doc_id, start, min(max_length, n_tokens - start))
        for doc_id, n_tokens in lengths
        for start in range(0, n_tokens or 0, max_length)
    )
    used_tokens, capacities = defaultdict(int), {}
    for row in sorted(placements, key=lambda row: row.sequence_offset):
        assert row.sequence_offset == used_tokens[row.sequence_id]
        assert row.sequence_length == capacities.setdefault(
            row.sequence_id, row.sequence_length
        )
        used_tokens[row.sequence_id] += row.n_tokens
    for sequence_id, used in used_tokens.items():
        assert capacities[sequence_id] == min(
            (size for size in costs if size >= used), key=costs.get
        )
    return sum(used_tokens.values()) / sum(capacities.values())


def test_best_fit_with_multiple_sequence_lengths():
    costs = {4: 6, 10: 11, 16: 20}
    # 13 needs the max length; 8 and 5 open bins with the lowest cost per token; 2 uses best fit.
    assert pack_best_fit([13, 8, 5, 2], costs) == (
        [0, 1, 2, 1],
        [0, 0, 0, 8],
        [16, 10, 10],
    )
    # Length 10 is cheapest per token, but each bin holds only one chunk, so it shrinks to 6.
    assert pack_best_fit([6, 6], {6: 8, 10: 10}) == ([0, 1], [0, 0], [6, 6])


@given(st.lists(st.integers(1, 20), max_size=60))
def test_single_sequence_length_matches_standard_best_fit(chunk_sizes):
    chunk_sizes, free_space, expected = sorted(chunk_sizes, reverse=True), [], []
    for size in chunk_sizes:
        candidates = [
            (free, bin_idx) for bin_idx, free in enumerate(free_space) if free >= size
        ]
        expected.append(min(candidates)[1] if candidates else len(free_space))
        free_space += [20] * (not candidates)
        free_space[expected[-1]] -= size
    assert pack_best_fit(chunk_sizes, {20: 1})[0] == expected


def test_packs_edge_cases_across_pools_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(doc_id, int(rng.lognormvariate(6, 1))) for doc_id in range(2000)]
    rows += [(None, 5), (-1, None), (-2, 0), (-3, -4), (-4, 8192), (-5, 100_000)]
    rows += [(7, 300)] * 1000
    lengths_df = with_conflicting_columns(
        frame(spark, rows, LENGTHS_SCHEMA), "pool", "count", "doc_offset"
    )
    placements = pack_documents(lengths_df, pool_pieces=300).collect()
    assert validate_packing_and_get_fill_rate(placements, rows) > 0.97
    assert max(Counter(row.sequence_id >> 32 for row in placements).values()) < 400
    assert_same_rows(
        pack_documents(lengths_df.repartition(5), pool_pieces=300), placements
    )


def test_token_counts_match_full_text_encoding(spark):
    rng = random.Random(0)
    fragments = [*" \n\t\r\xa0\u2003é😀'.1", "  ", "'s", "'ll", "word", "<|x|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1000)]
    rows = [*enumerate([None, "", prose(1, 100_000), *texts]), (None, "a b"), (1, "")]
    counts_df = count_tokens(with_conflicting_columns(frame(spark, rows), "n_tokens"))
    assert_same_rows(counts_df, count_document_tokens(rows))


def test_documents_are_recoverable_from_sequences(spark):
    rows = [(seed, prose(seed, 7 * seed) + " é\n") for seed in range(40)]
    rows += [
        (None, "no id"),
        (50, None),
        (51, ""),
        (52, "twice"),
        (52, "twice"),
        (52, "same id"),
    ]
    chunks = []
    for row in training_sequences(
        frame(spark, rows), costs={64: 70, 256: 260}
    ).collect():
        tokens = iter(row.tokens)
        chunks += [
            (*chunk[:2], list(islice(tokens, chunk.n_tokens))) for chunk in row.pieces
        ]
        assert len(row.tokens) <= row.sequence_length and not list(tokens)
    encode = get_encoder().encode_ordinary
    encoded_docs = [(doc_id, [*encode(text or ""), 50_256]) for doc_id, text in rows]
    expected = [
        (i, offset, ids[offset : offset + 256])
        for i, ids in encoded_docs
        for offset in range(0, len(ids), 256)
    ]
    assert_same_rows(chunks, expected)


def test_counts_tokens_in_very_long_word(spark):
    [row] = count_tokens(frame(spark, [(1, "a" * 2_000_000)])).collect()
    assert row.n_tokens == 500_001


def test_empty_table(spark):
    assert pack_documents(count_tokens(frame(spark, []))).collect() == []


def test_report_on_sample_data(spark, sample_dir):
    placements = queries.packed_sequences(spark, sample_dir).collect()
    assert (
        validate_packing_and_get_fill_rate(
            placements, count_document_tokens(sample_documents(sample_dir))
        )
        > 0.99
    )
