import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence, sort_array

from firmlake.llm import queries
from firmlake.llm.quality import (
    QualityRule,
    assess_quality,
    filter_by_quality,
    order_rules,
)
from tests.llm.corpus import (
    assert_native_plan,
    frame,
    prose,
    sample_documents,
    with_conflicting_columns,
    split_words,
    write_tables,
)
from tests.support import assert_same_rows, read_rows

GOOD_TEXT = prose("good", 200)
# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": prose("short", 49),
    "repeated_phrases": f"{prose('loop', 20)} " * 5,
    "symbols": GOOD_TEXT.replace(" ", "# "),
    "shouting": GOOD_TEXT.upper(),
    "few_letters": " ".join(str(7919 * number) for number in range(1, 100)),
    "duplicate_lines": "".join(
        f"{word}\n" for word in split_words(prose("lines", 200, 60))
    ),
    "word_length": GOOD_TEXT.replace("n ", "nnnnnnnnnnnn "),
}


def brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_each_rule_rejects_its_low_quality_text(spark):
    rows = list(
        enumerate([GOOD_TEXT, prose("enough", 50), *LOW_QUALITY_TEXTS.values()])
    )
    assessed_df = assess_quality(
        with_conflicting_columns(frame(spark, rows), "verdict", "kept")
    )
    assert [
        (r.failed_rule, r.kept, r.verdict)
        for r in assessed_df.orderBy("doc_id").collect()
    ] == [(rule, rule is None, "extra") for rule in (None, None, *LOW_QUALITY_TEXTS)]
    assert_native_plan(assessed_df, shuffles=False)


def test_quality_signals_handle_edge_cases(spark, tmp_path):
    texts = [
        None,
        "",
        " \n\n",
        "a",
        "a a",
        "a a a a",
        "a b c\na b c\na b c \n\x0b\n\x0b",
    ]
    texts += ["é😀\xa0x", "<a> & $1 | 5% *#", prose(1, 150_000, 40), "x " * 100_000]
    rows = [*enumerate(texts), (None, GOOD_TEXT), (3, "a")]
    data_dir = write_tables(
        tmp_path, documents=with_conflicting_columns(frame(spark, rows), "n_words")
    )
    assessed_df = queries.quality_verdicts(spark, data_dir)
    assert_same_rows(assessed_df.drop("kept"), [brute_force(*row) for row in rows])


def test_orders_rules_by_cost_and_selectivity(spark):
    def expensive_predicate(signal):
        expensive_expr = F.size(
            sort_array(sequence(signal("n_words") + 20_000, lit(0)))
        )
        return (expensive_expr > 0) & (signal("n_words") < 40)

    rules = [
        QualityRule("slow", expensive_predicate),
        QualityRule("never", lambda signal: signal("n_words") < 0),
        QualityRule("quick", lambda signal: signal("n_words") < 30),
    ]
    docs_df = frame(spark, [(size, prose(size, size)) for size in range(60)])
    assert [rule.name for rule in order_rules(docs_df, rules)] == [
        "quick",
        "slow",
        "never",
    ]


def test_rules_short_circuit_on_first_rejection(spark):
    rules = [
        QualityRule("empty", lambda signal: signal("n_words") == 0),
        QualityRule(
            "fails_on_empty",
            lambda signal: signal("word_chars") / signal("n_words") > 20,
        ),
    ]
    docs_df = frame(spark, [(1, ""), (2, GOOD_TEXT)])
    assert_same_rows(filter_by_quality(docs_df, rules, sample_rows=0), [(2, GOOD_TEXT)])


def test_empty_table(spark):
    assert assess_quality(frame(spark, [])).collect() == []


def test_report_on_sample_data_matches_labels(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    expected = [brute_force(*row) for row in sample_documents(sample_dir)]
    assert_same_rows([row[:-1] for row in results_by_id.values()], expected)
    assert not any(row.kept and row.base_failed for row in results_by_id.values())
    label_matches = [
        results_by_id[label["doc_id"]].kept == bool(label["quality"])
        for label in read_rows(sample_dir, "labels")
        if not results_by_id[label["doc_id"]].base_failed
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)
