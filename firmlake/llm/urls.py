"""Classify URLs with allow and block rules, falling back to gradient-boosted trees.

The trees are trained with MLlib on a bounded sample of labelled URLs, then compiled to a single SQL
expression over lexical features. Inference is therefore a projection, with no shuffle or UDF.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    from_json,
    get,
    greatest,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    size,
    sort_array,
    substring_index,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from firmlake.llm.expressions import let, lower_ascii, null_to_empty, total
from firmlake.llm.rows import hash_sample, unique_column_name
from firmlake.workspace import stage

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Pseudo-count for smoothing each suffix's block rate towards 0.5.
SUFFIX_PRIOR = 10


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on `host` or any subdomain whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Per-suffix (total, blocked) training counts, and trees as SQL templates over `{features}`."""

    suffixes: Mapping[str, tuple[int, int]]
    trees: Sequence[str] = ()

    def features(self) -> Column:
        """Build the lexical feature array from the `url`, `host` and `path` columns."""
        url = null_to_empty("url")
        host = col("host")
        path = col("path")
        query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
        features = [
            length(url),
            length(host),
            length(query),
            regexp_count(host, lit(r"\.")),
            regexp_count(host, lit("-")),
            regexp_count(path, lit("[^/]+")),
            regexp_count(query, lit("[^&]+")),
            *(
                feature_fn(part)
                for feature_fn in (_digit_ratio, _entropy)
                for part in (url, host)
            ),
        ]
        suffix_counts = from_json(
            lit(json.dumps(self.suffixes)), "MAP<STRING, ARRAY<BIGINT>>"
        )
        for suffix in _suffixes():
            counts = coalesce(try_element_at(suffix_counts, suffix), lit([0, 0]))
            block_rate = (counts[1] + SUFFIX_PRIOR / 2) / (counts[0] + SUFFIX_PRIOR)
            features += [log1p(counts[0]), block_rate]
        return array(*(feature.cast("double") for feature in features))

    def block_probability(self, features_col: str) -> Column:
        """Predict the block probability from `features_col`, a column built by `features()`."""
        margin = " + ".join(["0D", *self.trees]).format(features=features_col)
        return expr(f"1 / (1 + exp(-2 * ({margin})))")


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add `host`, `path`, and the longest matching `rule` with its `verdict` (null if no match).

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
    The path runs from there to `?` or `#`. Both are empty if the URL is null or has no `://`.
    Block rules take precedence among rules of equal length.
    """
    host, path = col("host"), col("path")
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.name, rule.verdict]),
        )
        for rule in ranked
    ]
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    return _with_host_and_path(pages).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def train_url_model(
    labelled: DataFrame,
    max_rows: int = 20_000,
    trees: int = 15,
    max_depth: int = 3,
    max_suffixes: int = 256,
) -> UrlModel:
    """Train gradient-boosted trees on at most `max_rows` distinct (`url`, `verdict`) rows.

    Rows without a verdict are ignored; if no rows remain, the model blocks nothing. Counts are
    kept for the `max_suffixes` most frequent host and file suffixes in the sample.
    """
    training = labelled.filter(col("verdict").isin(ALLOW, BLOCK))
    training = training.select(
        "url", (col("verdict") == BLOCK).cast("int").alias("label")
    )
    sample = stage(_with_host_and_path(hash_sample(training, col("url"), max_rows)))
    suffix_counts = (
        sample.frame.select(explode(array(*_suffixes())).alias("suffix"), "label")
        .groupBy("suffix")
        .agg(count("*").alias("urls"), F.sum("label"))
        .orderBy(desc("urls"), "suffix")
        .take(max_suffixes)
    )
    model = UrlModel(
        {suffix: (n_urls, n_blocked) for suffix, n_urls, n_blocked in suffix_counts}
    )
    if sample.rows:
        vectors = sample.frame.select(
            array_to_vector(model.features()).alias("features"), "label"
        )
        classifier = GBTClassifier(
            maxIter=trees,
            maxDepth=max_depth,
            stepSize=0.3,
            checkpointInterval=-1,
            seed=0,
        )
        examples = stage(vectors)
        gbt_model = classifier.fit(examples.frame)
        examples.discard()
        model = UrlModel(
            model.suffixes,
            [
                _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), weight)
                for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
            ],
        )
    sample.discard()
    return model


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add the `apply_url_rules` columns and the model's `block_probability` to every row.

    If no rule matches, `verdict` is block when the probability exceeds `threshold`, else allow.
    A null URL is treated as empty, and rows are classified independently.
    """
    features_col = unique_column_name(pages, "features")
    predicted = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return (
        apply_url_rules(pages, rules)
        .withColumn(features_col, model.features())
        .withColumn("block_probability", model.block_probability(features_col))
        .withColumn("verdict", coalesce("verdict", predicted))
        .drop(features_col)
    )


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(null_to_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": lower_ascii(host), "path": path})


def _suffixes() -> list[Column]:
    """Return lookup keys for the host's top-level domain and the path's file extension."""
    extension = regexp_extract("path", r"\.(\w{1,8})\z", 1)
    tld = substring_index("host", ".", -1)
    return [concat(lit("host "), tld), concat(lit("file "), extension)]


def _digit_ratio(text: Column) -> Column:
    return regexp_count(text, lit("[0-9]")) / greatest(length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character from run lengths of the sorted characters."""

    def from_sorted_chars(chars: Column) -> Column:
        def cdf_at_run_end(char: Column, i: Column) -> Column:
            return when(~char.eqNullSafe(get(chars, i + 1)), (i + 1) / size(chars))

        def from_cdf(cdf: Column) -> Column:
            probabilities = transform(cdf, lambda x, i: x - zeroifnull(get(cdf, i - 1)))
            return total(probabilities, lambda p: -p * log2(p))

        return let(
            F.filter(transform(chars, cdf_at_run_end), lambda x: x.isNotNull()),
            from_cdf,
        )

    return let(sort_array(F.split(text, "")), from_sorted_chars)


def _tree_to_sql(lines: Iterator[str], weight: float) -> str:
    """Convert the next subtree in MLlib's `toDebugString` output to nested SQL `if` expressions."""
    line = next(lines).strip()
    if not (split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
        return f"({weight * float(line.removeprefix('Predict:'))!r}D)"
    left = _tree_to_sql(lines, weight)
    _ = next(lines)
    right = _tree_to_sql(lines, weight)
    return f"if({{features}}[{split[1]}] <= {split[2]}D, {left}, {right})"
