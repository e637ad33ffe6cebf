"""Document quality rules, run as a short-circuit cascade ordered by rejections per unit of time.

Each rule is profiled on a bounded sample. The cascade is then evaluated as a single per-row
expression that needs no shuffle and stops at the first failed rule. Rule order affects only the
runtime and which of several failed rules is reported, never whether a document is kept.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    reflect,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from firmlake.llm.expressions import index_range, let, null_to_empty, split_words, total
from firmlake.llm.rows import hash_sample, unique_column_name

log = logging.getLogger(__name__)

SAMPLE_ROWS = 500

# Looks up a quality signal by name for the current document.
Signal = Callable[[str], Column]


def _count_duplicate_lines(text: Column, words: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_words_in_repeated_trigrams(text: Column, words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Sorting by 64-bit hash makes duplicate trigrams adjacent, in O(n log n) for any text.
    """

    def hash_trigram(start: Column) -> Column:
        trigram_hash = xxhash64(words[start], words[start + 1], words[start + 2])
        return struct(trigram_hash.alias("hash"), start.alias("at"))

    def find_duplicate_starts(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return trigram.hash.isin(
                get(trigrams, i - 1).hash, get(trigrams, i + 1).hash
            )

        return sort_array(F.filter(trigrams, is_duplicate).at)

    def count_covered(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return total(gaps, lambda gap: least(gap, lit(3)))

    return let(
        let(
            sort_array(transform(index_range(size(words) - 2), hash_trigram)),
            find_duplicate_starts,
        ),
        count_covered,
    )


def _make_pattern_counter(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, words: regexp_count(text, lit(pattern))


# Maps each signal name to a function of the document's text and words.
SIGNALS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(array_join(words, "")),
    "n_symbols": _make_pattern_counter("[#*$%&|<>]"),
    "n_capitals": _make_pattern_counter(r"\p{Lu}"),
    "n_non_letters": _make_pattern_counter(r"[^\p{L}\s\p{M}]"),
    "n_lines": _make_pattern_counter(r"\S[^\n]*"),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_words_in_repeated_trigrams,
}


@dataclass(frozen=True)
class QualityRule:
    name: str
    rejects: Callable[[Signal], Column]


def _has_mostly_duplicate_lines(signal: Signal) -> Column:
    return let(
        signal("n_dup_lines"), lambda dups: (dups > 0) & (2 * dups > signal("n_lines"))
    )


def _has_abnormal_word_length(signal: Signal) -> Column:
    n_words = signal("n_words")
    return let(
        signal("word_chars"),
        lambda chars: (chars < 3 * n_words) | (chars > 12 * n_words),
    )


BASE_RULES = (
    QualityRule("too_short", lambda signal: signal("n_words") < 50),
    QualityRule(
        "repeated_phrases",
        lambda signal: 2 * signal("n_repeat_words") > signal("n_words"),
    ),
)
# These rules apply to any language that separates words with spaces.
RULES = (
    *BASE_RULES,
    QualityRule("symbols", lambda signal: 10 * signal("n_symbols") > signal("n_words")),
    QualityRule(
        "shouting", lambda signal: 2 * signal("n_capitals") > signal("word_chars")
    ),
    QualityRule(
        "few_letters", lambda signal: 2 * signal("n_non_letters") > signal("word_chars")
    ),
    QualityRule("duplicate_lines", _has_mostly_duplicate_lines),
    QualityRule("word_length", _has_abnormal_word_length),
)


def assess_quality(
    docs_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add `kept`, the first `failed_rule` of the cascade, and the `SIGNALS` named in `report`.

    Reported signals are computed for every row; the others only when a rule needs them.
    Null or empty text has no words, so it fails as too short. Rows are evaluated independently.
    """
    cascade = order_rules(docs_df, rules, report, sample_rows)

    def build_verdict(signal: Signal) -> Column:
        signal_cols = (signal(name).alias(name) for name in report)
        return struct(
            *signal_cols, _first_failed_rule(cascade, signal).alias("failed_rule")
        )

    verdict_col = unique_column_name(docs_df, "verdict")
    new_cols = {field: col(verdict_col)[field] for field in (*report, "failed_rule")}
    assessed_df = docs_df.withColumn(verdict_col, _with_signals(report, build_verdict))
    return assessed_df.withColumns(
        {**new_cols, "kept": new_cols["failed_rule"].isNull()}
    ).drop(verdict_col)


def filter_by_quality(
    docs_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that `assess_quality` would keep, with their columns unchanged."""
    cascade = order_rules(docs_df, rules, (), sample_rows)
    return docs_df.filter(
        _with_signals((), lambda signal: _first_failed_rule(cascade, signal)).isNull()
    )


def order_rules(
    docs_df: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[QualityRule]:
    """Order rules by rejections per second, measured on at most `sample_rows` documents.

    The ordering is greedy: documents rejected by an earlier rule don't count toward later ones.
    """

    def profile_rules(signal: Signal) -> Column:
        clock = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
        timed_results = [
            struct(
                clock.alias("began"),
                rule.rejects(signal).alias("hit"),
                clock.alias("ended"),
            )
            for rule in rules
        ]
        return array(*timed_results)

    if not rules:
        return []
    sample_df = hash_sample(
        docs_df.select("doc_id", "text"), col("doc_id"), sample_rows
    )
    profiles = [
        row[0]
        for row in sample_df.select(_with_signals(report, profile_rules)).collect()
    ]
    pending_costs = {
        i: 1 + sum(p[i].ended - p[i].began for p in profiles) for i in range(len(rules))
    }
    cascade = []
    while pending_costs:
        efficiency = {
            i: sum(bool(p[i].hit) for p in profiles) / cost
            for i, cost in pending_costs.items()
        }
        best_index = max(
            pending_costs, key=lambda i: (efficiency[i], -pending_costs[i])
        )
        profiles = [p for p in profiles if not p[best_index].hit]
        cascade.append(rules[best_index])
        del pending_costs[best_index]
    log.info("quality rules run in the order %s", [rule.name for rule in cascade])
    return cascade


def _first_failed_rule(cascade: Sequence[QualityRule], signal: Signal) -> Column:
    failures = [when(rule.rejects(signal), rule.name) for rule in cascade]
    return coalesce(*failures, lit(None).cast("string"))


def _with_signals(report: Sequence[str], body: Callable[[Signal], Column]) -> Column:
    """Evaluate `body`, splitting the text and computing each signal in `report` only once."""

    def with_words(words: Column) -> Column:
        def compute_signal(name: str) -> Column:
            return SIGNALS[name](null_to_empty("text"), words).cast("long")

        if not report:
            return body(compute_signal)
        return let(
            struct(*(compute_signal(name).alias(name) for name in report)),
            lambda cached: body(
                lambda name: cached[name] if name in report else compute_signal(name)
            ),
        )

    return let(split_words("text"), with_words)
