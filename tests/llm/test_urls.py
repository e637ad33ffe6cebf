"""Tests for URL rules and classification. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector

from firmlake.llm import queries
from firmlake.llm.queries import URL_RULES
from firmlake.llm.urls import UrlModel, apply_url_rules, classify_urls, train_url_model
from tests.llm.corpus import (
    assert_native_plan,
    frame,
    prose,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows

LABELLED_SCHEMA = "url STRING, verdict STRING"
RULE_CASES = [
    ("http://a.net/x?q=/y", "a.net", "/x", "net/", "block"),
    (
        "https://WWW.Example.NET/en/1#top",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    (
        "x://example.com/de/?u=http://b.org/fr/",
        "example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    ("://É.org/fr/a\nb", "É.org", "/fr/a\nb", "org/fr/", "allow"),
    ("http://internet/", "internet", "/", None, None),
    ("http://a.net", "a.net", "", None, None),
    ("http://a.net:80/", "a.net:80", "/", None, None),
    ("http://a.com/" + "x" * 100_000, "a.com", "/" + "x" * 100_000, None, None),
    ("a.net/x", "", "", None, None),
    ("", "", "", None, None),
    *[(None, "", "", None, None)] * 2,
]


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for i in range(count):
        domain, page = prose(rng.random(), 2).split()
        if i % 2:
            tld = rng.choice(["org", "com", "com", "edu"])
            yield f"https://www.{domain}.{tld}/{page}/{rng.choice(['', '?page=2'])}", "allow"
        else:
            yield rng.choice(
                [
                    f"https://www.{domain}.{rng.choice(['top', 'xyz'])}/{page}/",
                    f"http://{rng.getrandbits(40):x}.com/{page}/",
                    f"https://www.{domain}.com/{page}/?a=1&b={i}&c=3",
                ]
            ), "block"


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = frame(spark, [row[:1] for row in RULE_CASES], "url STRING")
    pages_df = with_conflicting_columns(pages_df, "host", "verdict", "features")
    columns = "url", "host", "path", "rule", "verdict"
    assert_same_rows(apply_url_rules(pages_df, URL_RULES).select(*columns), RULE_CASES)
    untrained_df = classify_urls(pages_df, URL_RULES, UrlModel({})).select(
        *columns, "features"
    )
    assert_same_rows(
        untrained_df, [(*row[:4], row[4] or "allow", "extra") for row in RULE_CASES]
    )


def test_features(spark):
    def entropy(text):
        return -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )

    url, host = "http://a-1.b.top/x//y.php?k=1&j=2#f", "a-1.b.top"
    pages_df = apply_url_rules(
        frame(spark, [(url,), (None,), RULE_CASES[9][:1]], "url STRING"), ()
    )
    url_row, null_row, _ = pages_df.select(
        UrlModel({"host top": (10, 10)}).features()
    ).collect()
    counts = [35, 9, 7, 2, 1, 2, 2]
    ratios = [3 / 35, 1 / 9, entropy(url), entropy(host)]
    assert url_row[0] == pytest.approx([*counts, *ratios, math.log(11), 0.75, 0, 0.5])
    assert null_row[0] == [0] * 12 + [0.5, 0, 0.5]


def test_holdout_accuracy_and_parity_with_fitted_gbt(spark, monkeypatch):
    gbt_models, original_fit = [], GBTClassifier.fit
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *args: gbt_models.append(original_fit(*args)) or gbt_models[0],
    )
    model = train_url_model(
        frame(spark, generate_labelled_urls(0, 3000), LABELLED_SCHEMA), max_rows=1000
    )
    holdout_df = frame(
        spark, generate_labelled_urls(1, 500), "url STRING, truth STRING"
    )
    classified_df = classify_urls(holdout_df, (), model)
    assert_native_plan(classified_df, shuffles=False)
    rows = gbt_models[0].transform(
        classified_df.withColumn("features", array_to_vector(model.features()))
    )
    rows = rows.collect()
    assert sum(row.verdict == row.truth for row in rows) > 0.97 * len(rows)
    assert [r.block_probability for r in rows] == pytest.approx(
        [r.probability[1] for r in rows]
    )


def test_single_class_training_data(spark):
    rows = [
        ("http://a.top/", "block"),
        ("http://a.top/", "block"),
        (None, "block"),
        ("x", None),
    ]
    model = train_url_model(frame(spark, rows, LABELLED_SCHEMA), trees=2)
    classified_df = classify_urls(frame(spark, rows, LABELLED_SCHEMA), (), model)
    assert [row.verdict for row in classified_df.collect()] == ["block"] * 4


def test_empty_table(spark, tmp_path):
    folder = write_tables(
        tmp_path, pages=frame(spark, [], "page_id BIGINT, url STRING")
    )
    assert queries.url_verdicts(spark, folder).collect() == []
