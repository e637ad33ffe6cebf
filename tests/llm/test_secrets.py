"""Tests for secret detection and redaction. All keys, tokens and passwords are synthetic."""

import random
import re
import statistics
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from firmlake.llm import queries, randomness
from firmlake.llm.secrets import calibrate_thresholds, find_secrets, redact_secrets
from tests.llm.corpus import (
    assert_native_plan,
    frame,
    prose,
    sample_documents,
    sha256,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
TERMS = """get set user account service request handler factory manager connection default buffer
    stream reader index table version config update message result value builder context""".split()


def key(seed, length, alphabet=BASE62):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def brute_force(doc_id, text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(rank for _, rank, _ in spans)
    return (
        doc_id,
        counts[0],
        counts[1],
        counts[2],
        sha256(",".join(span[2] for span in spans)),
    )


def test_detects_known_patterns_in_edge_cases_and_sample_data(
    spark, tmp_path, sample_dir
):
    texts = [
        None,
        "",
        "0123456789abcde 0123456789abcdef",
        "😀é PassWord : 'made-up-value' and api_key=short APIKEY=0123456789abcdef00",
        "token=secret: made-up-value, secret=token=made-up",
        "toKen=made-up-value",
        f"AKIA{'X' * 13} AKIA{'X' * 14} AKIAAKIA{'1' * 16}",
        "ü deadbeefdeadbeef " * 5000,
        f"{prose(1, 100_000)} {key(1, 100_000)}",
    ]
    rows = [
        *enumerate(texts),
        (None, texts[3]),
        (2, texts[2]),
        *sample_documents(sample_dir),
    ]
    data_dir = write_tables(
        tmp_path, documents=with_conflicting_columns(frame(spark, rows), "secrets")
    )
    report_rows = queries.secret_spans(spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in report_rows], [brute_force(*row) for row in rows]
    )
    for row in report_rows:
        pattern_spans = [
            span for span in row.spans.split(",") if not span.startswith("random")
        ]
        assert sha256(",".join(pattern_spans)) == row.base_sha256


def test_detects_random_keys_among_words_paths_and_identifiers(spark):
    alphabets = [
        BASE62,
        BASE62 + "+/",
        BASE62 + "-_",
        BASE62[:16],
        BASE62[2:8] + BASE62[10:36],
    ]
    keys = [
        key(seed, (24, 32, 40, 64)[seed % 4], alphabets[seed % 5])
        for seed in range(200)
    ]
    rng, non_secrets = random.Random(0), ["0" * 40, "AB" * 20, BASE62, BASE62[:16] * 3]
    for seed in range(500):
        terms = rng.sample(TERMS, rng.randint(4, 7))
        non_secrets += ["".join(terms), "/".join(terms), "_".join(terms).upper()]
        non_secrets += [
            "".join(map(str.title, terms)) + str(seed),
            prose(seed, 4).replace(" ", ""),
        ]
    rows = [
        (doc_id, f"see {token} here") for doc_id, token in enumerate(keys + non_secrets)
    ]
    scanned_df = find_secrets(frame(spark, rows))
    flagged = {
        row.text[span.start : span.end]
        for row in scanned_df.collect()
        for span in row.secrets
        if span.kind == "random"
    }
    assert len(flagged & {*keys}) >= 0.9 * len(keys)
    assert len(flagged - {*keys}) <= 0.05 * len(flagged)
    assert not flagged & {*non_secrets[:4]}
    assert_native_plan(scanned_df, shuffles=False)


def test_randomness_statistics_follow_null_distributions(spark):
    tokens_df = frame(spark, [(seed, key(seed, 80)) for seed in range(1000)])
    token, values = col("text"), col("values")
    scores_df = tokens_df.withColumn(
        "values", randomness.standardize_characters(token, lit(BASE62))
    ).select(
        randomness.chi_squared(token, lit(list(BASE62)), lit(62)),
        randomness.runs_score(values),
        randomness.serial_correlation_score(values),
    )
    chi_squared_scores, *z_score_columns = zip(*scores_df.collect())
    assert statistics.mean(chi_squared_scores) == pytest.approx(61, abs=1.5)
    for column in z_score_columns:
        moments = statistics.mean(column), statistics.stdev(column)
        assert moments == pytest.approx((0, 1), abs=0.12)


def test_non_random_tokens_tighten_threshold_only_for_their_class(spark):
    rows = [(0, key(3, 24, string.ascii_lowercase)), (1, key(3, 24))]
    word_rows = [
        (seed, prose(seed, 6).replace(" ", "")[:24]) for seed in range(2, 1000)
    ]
    assert calibrate_thresholds(frame(spark, rows), 0.2).keys() == {
        "lower letters 4",
        "base62 4",
    }
    assert calibrate_thresholds(frame(spark, rows + word_rows), 0.2).keys() == {
        "base62 4"
    }


def test_redaction_merges_spans_and_preserves_other_content(spark):
    raw_text = (
        f"é token = {key(1, 40, '0123456789abcdef')} 😀 {key(2, 48)}\nAKIA{'X' * 16}"
    )
    rows = [
        (1, raw_text, 0),
        (2, "nothing here", 99),
        (3, None, None),
        (4, "", 0),
        (5, "f" * 16, 16),
    ]
    docs_df = frame(spark, rows, "doc_id BIGINT, text STRING, n_chars BIGINT")
    redacted_text = "é [SECRET] 😀 [SECRET]\n[SECRET]"
    expected = [(1, redacted_text, len(redacted_text)), *rows[1:4], (5, "[SECRET]", 8)]
    redacted_df = redact_secrets(with_conflicting_columns(docs_df, "new_text"))
    assert_same_rows(redacted_df, [(*row, "extra", "extra") for row in expected])


def test_empty_table(spark):
    assert find_secrets(frame(spark, [])).collect() == []
