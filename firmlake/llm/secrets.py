"""Detect and redact credentials using known patterns and statistical randomness tests.

The first pass scores every long token in the corpus with the tests in `randomness` and collects
only a histogram of the scores. The Benjamini-Hochberg procedure then derives one threshold per
stratum (encoding and length class), so a large number of long words neither causes false positives
nor masks keys in another stratum. The second pass is a per-row expression and needs no shuffle.
"""

import operator
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    get,
    greatest,
    inline,
    length,
    lit,
    map_from_arrays,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from firmlake.llm.expressions import let, null_to_empty, prefix_scan
from firmlake.llm.randomness import score_token
from firmlake.llm.rows import replace_text

FALSE_DISCOVERY_RATE = 0.05
# Histogram bins have width 1 / SCORE_STEPS and cover scores from LOWEST_SCORE to 0.
SCORE_STEPS, LOWEST_SCORE = 20, -9


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule that accepts leftmost matches whose `group` is at least `min_length` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def accepts(self, match: Column) -> Column:
        return (
            length(regexp_extract(match, self.pattern, self.group)) >= self.min_length
        )


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
RANDOM = "random"
LONG_TOKEN = "[A-Za-z0-9+/_-]{20,}"


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add a `secrets` array of (`kind`, `start`, `end`) spans.

    Offsets are zero-based code points and `end` is exclusive. `kind` is a `SECRET_PATTERNS` kind
    or `random`. Spans of different kinds may overlap, and are sorted by start, then by kind in
    declaration order. Null or empty text has no spans. Duplicate rows get identical spans, and
    each one counts towards threshold calibration.
    """
    return docs.withColumn(
        "secrets", _spans(calibrate_thresholds(docs, false_discovery_rate), length)
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[SECRET]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace the spans detected by `find_secrets` with `placeholder`, keeping every row.

    Overlapping or adjacent spans share one placeholder. Text without secrets, including null, is
    unchanged. `n_chars` is updated if present.
    """

    def redact(spans: Column) -> Column:
        # Byte offsets allow random access; character offsets need a scan from the start each time.
        data = col("text").cast("binary").alias("data")
        inputs = struct(data, prefix_scan(spans.end, greatest).alias("reach"))
        redacted = let(
            inputs, lambda x: _replace_spans(x.data, spans.start, x.reach, placeholder)
        )
        return when(size(spans) > 0, redacted).otherwise(col("text"))

    thresholds = calibrate_thresholds(docs, false_discovery_rate)
    return replace_text(docs, let(_spans(thresholds, octet_length), redact))


def calibrate_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, float]:
    """Return the highest score classified as random for each stratum that has a discovery."""
    tokens = docs.select(
        explode(regexp_extract_all("text", lit(LONG_TOKEN), 0)).alias("t")
    )
    score_bin = ceil(greatest("score", lit(LOWEST_SCORE)) * SCORE_STEPS)
    histogram = (
        tokens.select(inline(array(score_token(col("t")))))
        .groupBy("stratum", when(col("score") < 0, score_bin).alias("step"))
        .count()
    )
    counts_by_stratum = defaultdict(dict)
    for stratum, score_bin, count in histogram.collect():
        counts_by_stratum[stratum][score_bin] = count
    thresholds = {}
    for stratum, counts in counts_by_stratum.items():
        n_tests, rank = sum(counts.values()), 0
        for score_bin in sorted(counts.keys() - {None}):
            rank += counts[score_bin]
            if (
                NormalDist().cdf(score_bin / SCORE_STEPS)
                <= false_discovery_rate * rank / n_tests
            ):
                thresholds[stratum] = score_bin / SCORE_STEPS
    return thresholds


def _spans(
    thresholds: Mapping[str, float], length_fn: Callable[[Column], Column]
) -> Column:
    """Return the secret spans in `text`, with offsets in the units of `length_fn`."""
    strata = lit(list(thresholds))
    scores = lit(list(thresholds.values()))
    lookup = map_from_arrays(strata.cast("array<string>"), scores.cast("array<double>"))

    def is_random(token: Column) -> Column:
        return let(
            score_token(token), lambda x: x.score <= try_element_at(lookup, x.stratum)
        )

    detectors = {rule.kind: (rule.pattern, rule.accepts) for rule in SECRET_PATTERNS}
    detectors[RANDOM] = LONG_TOKEN, is_random
    spans = [
        _find_match_spans(*detector, rank, length_fn)
        for rank, detector in enumerate(detectors.values())
    ]
    kinds = lit(list(detectors))
    return transform(
        sort_array(concat(*spans)),
        lambda span: struct(
            kinds[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def _find_match_spans(
    pattern: str,
    predicate: Callable[[Column], Column],
    rank: int,
    length_fn: Callable[[Column], Column],
) -> Column:
    """Locate matches that satisfy `predicate`, using a cumulative sum of gap and match lengths."""
    text = null_to_empty("text")

    def to_span(match: Column, end: Column) -> Column:
        start = (end - length_fn(match)).alias("start")
        return when(
            predicate(match), struct(start, lit(rank).alias("rank"), end.alias("end"))
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
        )
        spans = zip_with(matches, prefix_scan(lengths, operator.add), to_span)
        accepted = F.filter(spans, lambda span: span.isNotNull())
        return when(size(matches) > 0, accepted).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _replace_spans(
    data: Column, starts: Column, max_ends: Column, placeholder: str
) -> Column:
    """Decode `data`, replacing each group of overlapping or adjacent spans with `placeholder`."""

    def render_segment(start: Column, i: Column) -> Column:
        prev_end = coalesce(get(max_ends, i - 1), lit(0))
        gap = substring(data, prev_end + 1, start - prev_end).cast("string")
        return when((i == 0) | (start > prev_end), concat(gap, lit(placeholder)))

    suffix = substring(data, element_at(max_ends, -1) + 1, length(data)).cast("string")
    return concat(array_join(transform(starts, render_segment), ""), suffix)
