"""Tests for main text extraction. All pages are synthetic."""

import html
import itertools
import random
import re

import numpy as np
import pytest

from firmlake.llm import queries
from firmlake.llm.dom import Page
from firmlake.llm.main_text import extract_main_text, train_page_model
from firmlake.llm.page_features import FEATURES
from firmlake.llm.tree_model import FRAME, Forest, TreeModel, edge_marginals
from tests.llm.corpus import frame, prose, with_conflicting_columns, write_tables
from tests.llm.sites import SITE_TEMPLATES, make_site_page
from tests.support import assert_same_rows, read_rows

LABELLED_SCHEMA = "html STRING, main_text STRING"
LAYOUTS = [
    """<header><h1>{a}</h1><nav>{links}</nav></header><main><article>{first}<aside><p>{b}</aside>
    {rest}<footer>{a}</footer></article><section id=comments>{articles}</section></main>""",
    """<div class="page has-sidebar"><div id=top class=mainMenu>{links}</div><div class=post-body>
    {first}<div class="ad-slot">{a}</div>{rest}</div><div class=sidebar><p>{b}</div>
    <div class=comment-list>{divs}</div></div><div class=cookie-notice><p>{b}</p></div>""",
    """<div class=x1>{links}</div><div class=x2><div class=x3>{first}{rest}</div><div class=x4>
    <h3>{a}</h3><ul>{items}</ul></div><div class=x5>{divs}</div></div><div>&copy; {a}</div>""",
    """<table><tr><td colspan=2>{links}<tr><td><ul>{items}</ul><td>{first}{rest}
    <tr><td>{a}</table>""",
    """<form id=site><div>{links}</div><div><article>{first}{rest}<ul>{items}</ul><form><p>{a}
    <button>{a}</button></form></article><div><p>{b}</div></div></form>""",
    """<div>{links}</div>{first}{rest}<div>Copyright {a}</div><div hidden>{b}</div>""",
    """<nav>{links}</nav><div><div class=part>{first}</div><div class=advert>{b}</div>
    <div class=part>{rest}</div></div><footer>{b}</footer>""",
    """<h1>{a}</h1><div class=k1>{links}</div><div class=k2>{first}{rest}</div>
    <div class=k3><p>{b}<p>{b}</div><div class=k4>{a}</div>""",
    """<form><div><div class=k1>{links}</div><div class=k2>{bare}</div><div class=k3>{b}</div>
    <label>{a}</label></div></form>""",
]


def made_up_page(seed):
    rng = random.Random(seed)

    def make_texts(count, min_words, max_words):
        return [
            prose(rng.random(), rng.randint(min_words, max_words)) for _ in range(count)
        ]

    [title], paragraphs = make_texts(1, 3, 8), make_texts(rng.randint(3, 9), 25, 90)
    comments = make_texts(3, 9, 40)
    links = [f'<a href="/{label}">{label}</a>' for label in make_texts(5, 1, 2)]
    markup = LAYOUTS[seed % len(LAYOUTS)].format(
        first=f"<h1>{title}</h1><p>{paragraphs[0]}</p><p>{paragraphs[1]}</p>",
        rest="".join(f"<p>{text}</p>" for text in paragraphs[2:]),
        bare="".join(f"<div>{text}</div>" for text in (title, *paragraphs)),
        links=" | ".join(links),
        items="".join(f"<li>{link}" for link in links),
        articles="".join(f"<article><p>{text}</p></article>" for text in comments * 9),
        divs="".join(f"<div><p>{text}</p></div>" for text in comments),
        a=make_texts(1, 3, 8)[0],
        b=make_texts(1, 15, 40)[0],
    )
    return markup, "\n".join([title, *paragraphs])


def exact_match_rate(spark, model, seeds):
    pages_df = frame(spark, map(made_up_page, seeds), LABELLED_SCHEMA)
    return np.mean(
        [
            row.text == row.main_text
            for row in extract_main_text(pages_df, model).collect()
        ]
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;</p>x<P>e<br>f<br> <br/>g",
            ["a bc d", "x", "e f", "g"],
        ),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F600; &am 1 < 2", ["<p> &amp; é😀 &am 1 < 2"]),
        ('<title>t</title><script>"</p><p>x"</SCRIPT >a<!-- <p>b --><style>c', ["a"]),
        ("<p title='a>b' it's=\"<p>\">c</div></p><svg/>d<a href", ["c", "d"]),
        (
            "<p>a<span hidden>b<span>c</span>d</span> e<i hidden>f<p>g</i>",
            ["a ef", "g"],
        ),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
)
def test_parses_text_blocks(markup, blocks):
    assert [text for text in Page(markup).text if text] == blocks


def test_message_passing_matches_brute_force_marginals():
    parents = [-1, 0, 1, 1, 0, 4]
    depths = [0, 1, 2, 2, 1, 2]
    forest = Forest([[-1], parents], [[0], depths], [np.zeros((7, len(FEATURES)))])
    potentials = np.random.default_rng(0).normal(size=(7, 3, 3))
    expected = np.zeros((6, 3, 3))
    for states in itertools.product(range(3), repeat=6):
        edges = range(6), [(*states, FRAME)[parent] for parent in parents], states
        expected[edges] += np.exp(potentials[1:][edges].sum())
    assert edge_marginals(forest, potentials)[1:] == pytest.approx(
        expected / expected[0].sum()
    )


def test_training_from_random_weights_learns_layouts(spark, monkeypatch):
    untrained_model = TreeModel(
        np.random.default_rng(0).normal(0, 0.1, TreeModel.prior().weights.shape)
    )
    monkeypatch.setattr(TreeModel, "prior", lambda: untrained_model)
    labelled_df = frame(
        spark,
        [*map(made_up_page, range(70)), (None, "a"), ("<p>a", None)],
        LABELLED_SCHEMA,
    )
    model = train_page_model(labelled_df, stiffness=0.05, steps=200)
    assert exact_match_rate(spark, untrained_model, range(100, 240)) < 0.1
    assert exact_match_rate(spark, model, range(100, 240)) > 0.9


def test_handles_edge_cases(spark):
    long_text = prose("long", 200_000)
    rows = [
        (None, ""),
        ("", ""),
        ("<nav><p>only a menu</nav>", ""),
        *[("plain  text", "plain text")] * 2,
        ("<div>" * 5000 + "deep", "deep"),
        (f"<article><p>{long_text}", long_text),
        ("<article>" + "<p>a<div class=ad>b</div>" * 3000, "\n".join("a" * 3000)),
        ("<" * 50_000 + '<a b="' * 50_000, "<" * 50_000),
    ]
    pages_df = with_conflicting_columns(frame(spark, rows, LABELLED_SCHEMA), "text")
    assert_same_rows(
        extract_main_text(pages_df, TreeModel.prior()).select("html", "text"), rows
    )


def test_report_on_sample_data_and_unlabelled_layouts(spark, tmp_path, sample_dir):
    def extract_article_text(markup):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(text).split()) for text in blocks))
        )

    cases = [
        (row["html"], extract_article_text(row["html"]))
        for row in read_rows(sample_dir, "pages")
    ]
    cases += map(made_up_page, range(210))
    cases += [
        make_site_page(site, seed) for site in SITE_TEMPLATES for seed in range(10)
    ]
    rows = [(page_id, None, markup) for page_id, (markup, _) in enumerate(cases)]
    pages_df = frame(spark, rows, "page_id BIGINT, url STRING, html STRING")
    assert_same_rows(
        queries.page_main_texts(spark, write_tables(tmp_path, pages=pages_df)),
        [(page_id, None, text, len(text)) for page_id, (_, text) in enumerate(cases)],
    )


def test_empty_table(spark, tmp_path):
    pages_df = frame(spark, [], "page_id BIGINT, url STRING, html STRING")
    assert (
        queries.page_main_texts(spark, write_tables(tmp_path, pages=pages_df)).collect()
        == []
    )
