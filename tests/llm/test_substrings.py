import heapq

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmlake.llm import queries, substrings
from firmlake.llm.fm_index import FMIndex
from firmlake.llm.substrings import remove_repeated_passages
from firmlake.llm.wavelet import WaveletTree, huffman_code_lengths
from firmlake.llm.words import offsets
from tests.llm.corpus import (
    LAST,
    frame,
    prose,
    sample_documents,
    sha256,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def brute_force(rows, window):
    """Yield the expected (doc ID, word count, removed word count, remaining text) for each row."""
    min_rank_by_ngram = {}
    tokenized_docs = [
        (LAST if doc_id is None else doc_id, split_words(text)) for doc_id, text in rows
    ]
    for rank, words in tokenized_docs:
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            min_rank_by_ngram[ngram] = min(min_rank_by_ngram.get(ngram, LAST), rank)
    for (doc_id, _), (rank, words) in zip(rows, tokenized_docs):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if min_rank_by_ngram[" ".join(words[start : start + window])] < rank:
                removed_positions.update(range(start, start + window))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


def assert_matches_brute_force(docs_df, rows, window, **options):
    result = remove_repeated_passages(docs_df, window, **options).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text)))
        for r in result
    ]
    assert_same_rows(actual, brute_force(rows, window))
    for row in result:
        assert row.n_removed == len(
            {i for s in row.spans for i in range(s.start, s.end)}
        )


@given(st.lists(st.integers(0, 9), min_size=1, max_size=200), st.integers(0, 9))
def test_wavelet_tree_ranks(symbols, symbol):
    tree = WaveletTree(np.array(symbols), 10)
    positions = np.arange(len(symbols) + 1)
    ranks = tree.sorted_rank(np.full(len(positions), symbol), positions)
    n_smaller = sum(other < symbol for other in symbols)
    assert list(ranks) == [n_smaller + symbols[:end].count(symbol) for end in positions]


@given(st.lists(st.integers(0, 1000), min_size=1, max_size=60))
def test_code_lengths_match_heap_based_huffman_cost(counts):
    counts = sorted(counts)
    heap, expected_bits = list(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        expected_bits += merged
    lengths = huffman_code_lengths(np.array(counts))
    assert lengths @ counts == expected_bits and (0.5**lengths).sum() == 1


def test_wavelet_tree_size_is_close_to_entropy():
    counts = 50_000 // np.arange(20_000, 0, -1)
    symbols = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(counts)), counts)
    )
    entropy = -counts @ np.log2(counts / counts.sum())
    assert entropy <= WaveletTree(symbols, len(counts)).n_bits < 1.01 * entropy


def documents_strategy(alphabet_size: int, min_size: int):
    words = st.lists(st.integers(0, alphabet_size - 1), min_size=min_size, max_size=25)
    return st.lists(st.tuples(st.integers(-2, 4), words), min_size=1, max_size=6)


@settings(max_examples=300, deadline=None)
@given(documents_strategy(3, 1), documents_strategy(4, 0), st.integers(1, 8))
def test_matching_statistics_match_naive_search(indexed_docs, query_docs, max_length):
    def to_arrays(docs):
        codes = np.array([code for _, text in docs for code in text], np.int32)
        return (
            codes,
            offsets([len(text) for _, text in docs]),
            np.array([doc_id for doc_id, _ in docs]),
        )

    lengths, sources = FMIndex(
        *to_arrays(indexed_docs), max_length
    ).matching_statistics(*to_arrays(query_docs))
    expected = []
    for query_id, text in query_docs:
        for start in range(len(text)):
            matches = [
                (length, -source_id)
                for length in range(1, min(max_length, len(text) - start) + 1)
                for source_id, passage in indexed_docs
                if source_id < query_id
                and bytes(text[start : start + length]) in bytes(passage)
            ]
            expected.append(max(matches, default=(0, 0)))
    assert list(zip(lengths, -sources)) == expected


@pytest.mark.parametrize("window", [1, 7])
def test_repetitive_texts_in_many_small_shards(spark, as_if_large, monkeypatch, window):
    monkeypatch.setattr(substrings, "SHARD_WORDS", 100)
    rows = [
        (seed, prose(seed, seed % 70, vocabulary=3 + seed % 9)) for seed in range(150)
    ]
    assert_matches_brute_force(
        frame(spark, rows), rows, window, max_passages_per_anchor=20
    )


def test_edge_case_rows_and_high_frequency_passage(spark):
    passage = prose("passage", 70)
    line = prose("line", 30)
    long_text = prose("long", 120_000)
    rows = [
        (i, f"{prose(i, 40)} {(passage, line, '')[i % 3]} {prose(-i, i % 30)}")
        for i in range(90)
    ]
    rows += [
        (100, None),
        (101, ""),
        (102, " \t\r\n"),
        (103, "é ü " * 400),
        (104, "é ü " * 49),
        (105, "é ü\x0b" * 50),
        (106, long_text),
        (107, f"new {long_text[1000:300_000]}"),
        (108, passage.upper()),
        *[(109, prose("twice", 60))] * 2,
        (109, prose("twice", 80)),
        (110, prose("twice", 90)),
        (None, prose("twice", 99)),
        (-5, " ".join(passage.split()[:50])),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, rows), "key", "doc", "spans", "n_words"
    )
    assert_matches_brute_force(docs_df, rows, 50, max_passages_per_anchor=8)


def test_preserves_whitespace_and_reports_source_document(spark):
    rows = [(1, "a b c"), (2, "x\n\na b\tc y  z\n"), (3, None), (4, "a b c")]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(frame(spark, rows), 3).collect()
    }
    assert [result[doc_id].text for doc_id in (1, 2, 3, 4)] == [
        "a b c",
        "x\n\ny  z\n",
        None,
        "",
    ]
    assert [tuple(span) for span in result[2].spans] == [(1, 4, 1)]


def test_empty_table(spark):
    assert remove_repeated_passages(frame(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = [
        (*row[:3], sha256(row[3]))
        for row in brute_force(sample_documents(sample_dir), 50)
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)
