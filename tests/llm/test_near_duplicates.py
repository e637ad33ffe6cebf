import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from firmlake.llm import near_duplicates, queries
from firmlake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from firmlake.llm.probminhash import (
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
)
from tests.llm.corpus import (
    frame,
    lower_ascii,
    prose,
    sample_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def bag(text):
    words = split_words(lower_ascii(text))
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def reference_probability_jaccard(x, y):
    weight_pair_counts = Counter(
        (x[shingle], y[shingle]) for shingle in x.keys() | y.keys()
    )
    return sum(
        count / sum(n * max(a / xi, b / yi) for (a, b), n in weight_pair_counts.items())
        for (xi, yi), count in weight_pair_counts.items()
        if xi and yi
    )


def brute_force(rows):
    """Compute near-duplicate groups by comparing every pair of rows that share a shingle."""
    bags = [bag(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_idx, shingles in enumerate(bags):
        for shingle in shingles:
            inverted_index[shingle].append(row_idx)
    groups = [{row_idx} for row_idx in range(len(rows))]
    for a, b in {
        p
        for postings in set(map(tuple, inverted_index.values()))
        for p in combinations(postings, 2)
    }:
        if (
            groups[a] is not groups[b]
            and reference_probability_jaccard(bags[a], bags[b]) >= 0.8 - 1e-9
        ):
            merged = groups[a] | groups[b]
            for row_idx in merged:
                groups[row_idx] = merged
    for (doc_id, _), group in zip(rows, groups):
        ids = [rows[row_idx][0] for row_idx in group if rows[row_idx][0] is not None]
        yield doc_id, min(ids, default=None), len(group)


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("seed", range(6))
def test_exact_and_estimated_similarity_on_weighted_shingles(seed):
    texts = [
        prose(seed, 30 + 80 * seed, 2),
        prose(seed, 40, 2) + " " + prose(-seed - 1, 90, 3),
    ]
    bags = build_shingle_bags(pa.array(texts), 5)
    expected = reference_probability_jaccard(*map(bag, texts))
    assert probability_jaccard(*bags) == pytest.approx(expected)
    left, right = compute_signatures(bags, 8192)
    assert (left == right).mean() == pytest.approx(expected, abs=0.025)


def test_signature_is_independent_of_batch():
    bags = build_shingle_bags(
        pa.array(["", "one word", prose(1, 30), prose(2, 5000)]), 5
    )
    batch_signatures = compute_signatures(bags, 160)
    for signature, shingle_bag in zip(batch_signatures, bags):
        assert list(signature) == list(compute_signatures([shingle_bag], 160)[0])
        assert set(signature) <= set(shingle_bag[0])


def test_handles_transitive_matches_borderline_duplicates_and_boilerplate(spark):
    original = prose("original", 150)
    boilerplate = prose("notice", 100)
    chain_text = prose("chain", 900)
    texts = [apply_random_edits(original, seed, 1 + seed % 5) for seed in range(80)]
    texts += [f"{boilerplate} {prose(seed, 8 + seed % 50)}" for seed in range(120)]
    texts += [
        " ".join(chain_text.split()[start : start + 200]) for start in range(0, 700, 18)
    ]
    texts += [
        prose("edge", 44),
        prose("edge", 54),
        prose("over", 44),
        prose("over", 55),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert_same_rows(find_near_duplicate_groups(frame(spark, rows)), brute_force(rows))


def test_comparison_count_is_linear_in_group_size(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)

    def jaccard_spy(left, right):
        comparison_count.add(1)
        return probability_jaccard(left, right)

    monkeypatch.setattr(near_duplicates, "probability_jaccard", jaccard_spy)
    original = prose("original", 300)
    boilerplate = prose("notice", 100)
    rows = [(i, apply_random_edits(original, i, 1)) for i in range(600)]
    rows += [(i, f"{boilerplate} {prose(i, 40)}") for i in range(600, 1200)]
    sizes = Counter(
        row.class_size
        for row in find_near_duplicate_groups(frame(spark, rows)).collect()
    )
    assert sizes == {600: 600, 1: 600}
    assert 600 <= comparison_count.value < 10 * len(rows)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "two words"),
    (5, "TWO\twords"),
    (6, "two other words"),
    *[(7, prose("twice", 60))] * 2,
    (7, prose("same id", 60)),
    (None, prose("twice", 61)),
    (None, prose("no id", 60)),
    (8, prose("long", 100_000)),
    (9, prose("long", 95_000)),
]


def test_handles_edge_cases(spark):
    docs_df = with_conflicting_columns(
        frame(spark, EDGE_CASE_ROWS), "digest", "class_id", "node"
    )
    assert_same_rows(find_near_duplicate_groups(docs_df), brute_force(EDGE_CASE_ROWS))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(frame(spark, EDGE_CASE_ROWS), "digest", "doc")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [EDGE_CASE_ROWS[row_idx] for row_idx in (0, 3, 5, 6, 8, 10, 11)]
    assert_same_rows(
        deduplicated_df, [(*row, "extra", "extra", "extra") for row in expected]
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(frame(spark, [])).collect() == []


def test_report_on_sample_data(spark, sample_dir):
    expected = brute_force(sample_documents(sample_dir))
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
