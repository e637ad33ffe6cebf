import math
import re

import pytest

from firmlake.llm import queries
from firmlake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    frame,
    lower_ascii,
    prose,
    sample_documents,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
COLUMNS = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"


def split_normalized_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def brute_force(rows, items, window=10, is_similar=None):
    """Match each benchmark window at every position, by equality or by `is_similar` if given."""
    window_to_ids = {}
    for item_id, words in [
        (item_id, split_normalized_words(text)) for item_id, text in items
    ]:
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            window_to_ids.setdefault(words[start : start + window], set()).add(item_id)
    sizes = set(map(len, window_to_ids))
    for doc_id, text in rows:
        words, matched_positions, matched_ids = (
            split_normalized_words(text),
            set(),
            set(),
        )
        for size, start in (
            (n, start) for n in sizes for start in range(len(words) - n + 1)
        ):
            doc_window = words[start : start + size]
            for item_window in (
                [w for w in window_to_ids if is_similar(w, doc_window)]
                if is_similar
                else [doc_window]
            ):
                if item_window in window_to_ids:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= window_to_ids[item_window] - {None}
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids)
        ), bool(matched_positions)


def test_handles_edge_cases_short_items_and_skewed_matches(spark, as_if_large):
    item = prose("item", 30)
    items = [
        (2, item),
        (2, item),
        (10, item[:100]),
        (3, "Zebra"),
        (4, "É, b-52!"),
        (5, None),
    ]
    items += [
        (6, "?!"),
        (None, prose("no id", 12)),
        (7, "la " * 15),
        (8, prose("seven", 7)),
    ]
    rows = [
        (i, f"{prose(i, i % 13)} {item * (i % 3 == 0)} {prose(-i, i % 7)}")
        for i in range(90)
    ]
    texts = [None, "", "zebra", "zebras", "É B 52", "é b 52", "la " * 9, "la " * 30_000]
    texts += [" ".join(item.split()[3:12]), ", ".join(item.upper().split()[3:13])]
    texts += [prose("no id", 40), prose("seven", 7), f"{prose('long', 100_000)} {item}"]
    rows += [*enumerate(texts, 100), (None, item), (102, "zebra"), (102, "no stripes")]
    docs_df = with_conflicting_columns(
        frame(spark, rows), "doc", "found", "n_hit", "token"
    )
    expected = list(brute_force(rows, items))
    benchmark_df = frame(spark, items, ITEMS_SCHEMA)
    assert_same_rows(
        find_contamination(docs_df, benchmark_df).select(*COLUMNS), expected
    )
    clean_rows = [
        (*row, *["extra"] * 5)
        for row, overlap in zip(rows, expected)
        if not overlap[-1]
    ]
    assert_same_rows(drop_contaminated(docs_df, benchmark_df), clean_rows)


@pytest.mark.parametrize("shingle, containment", [(1, 0.8), (2, 0.6), (8, 1.0)])
def test_prefix_filter_has_no_false_negatives(spark, shingle, containment):
    def is_similar(item_window, doc_window):
        size = min(shingle, len(item_window))
        matches = [
            item_window[i : i + size] == doc_window[i : i + size]
            for i in range(len(item_window) - size + 1)
        ]
        return len(item_window) == len(doc_window) and sum(matches) >= math.ceil(
            containment * len(matches) - 1e-9
        )

    items = [(seed, prose(seed, 5 + seed, vocabulary=4)) for seed in range(6)]
    rows = [(seed, prose(-seed, seed, vocabulary=4 + seed % 3)) for seed in range(80)]
    benchmark_df = frame(spark, items, ITEMS_SCHEMA)
    contamination_df = find_contamination(
        frame(spark, rows), benchmark_df, 6, shingle, containment
    )
    assert_same_rows(
        contamination_df.select(*COLUMNS), brute_force(rows, items, 6, is_similar)
    )


def test_empty_tables(spark):
    contamination_df = find_contamination(
        frame(spark, [(1, "a b")]), frame(spark, [], ITEMS_SCHEMA)
    )
    assert_same_rows(contamination_df.select(*COLUMNS), [(1, 2, 0, [], False)])
    assert (
        find_contamination(
            frame(spark, []), frame(spark, [(1, "a b")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_report_on_sample_data(spark, sample_dir):
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ]
    expected = [
        (*counts, len(ids), sha256(",".join(ids)), is_contaminated)
        for *counts, ids, is_contaminated in brute_force(
            sample_documents(sample_dir), items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)
