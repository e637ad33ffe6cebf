"""Extract the main text of web pages with a tree-structured model trained on labelled pages.

Each task parses its pages into DOM trees and runs batched inference, with no shuffle. For training,
tasks convert a bounded sample into labelled trees, and only their numeric arrays are collected to
the driver.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length

from firmlake.llm.dom import Page
from firmlake.llm.page_features import PageOutline
from firmlake.llm.rows import hash_sample
from firmlake.llm.tree_model import Forest, TreeModel
from firmlake.llm.words import slice_text_batches

SAMPLE_PAGES, SAMPLE_PAGE_BYTES = 200, 200_000


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add a `text` column with the blocks of the full `html` whose content probability exceeds 0.5.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines in document order. Null, empty and boilerplate-only pages yield
    an empty string. Unclosed and unmatched tags are tolerated, and rows are parsed independently.
    """

    def extract_texts(html_array: pa.Array) -> Iterator[str]:
        for batch in slice_text_batches(
            [pa.record_batch({"html": html_array})], "html", 1 << 20
        ):
            trees = [Page(html) for html in batch["html"].to_pylist()]
            forest = Forest(
                *zip(*((t.parent, t.depth, PageOutline(t).features()) for t in trees))
            )
            is_content = (model.content_marginals(forest) > 0.5).tolist()
            for tree, (start, end) in zip(trees, pairwise(forest.bounds)):
                yield "\n".join(
                    t for t, keep in zip(tree.text, is_content[start:end]) if t and keep
                )

    @arrow_udf("string")
    def main_text_udf(html_array: pa.Array) -> pa.Array:
        return pa.array(extract_texts(html_array), pa.string())

    return pages.withColumn("text", main_text_udf("html"))


def sample_pages(
    pages: DataFrame, max_pages: int = SAMPLE_PAGES, max_bytes: int = SAMPLE_PAGE_BYTES
) -> DataFrame:
    """Sample up to `max_pages` distinct training rows, dropping any with `html` over `max_bytes`."""
    return hash_sample(pages, col("html"), max_pages).filter(
        octet_length("html") <= max_bytes
    )


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Add a `main_text` label derived from semantic HTML, or null if no article text is marked up.

    These weak labels replace manual annotation. Each is the text inside <article> or <main>,
    excluding blocks that are marked as boilerplate, belong to another article or are mostly links.
    """

    def extract_article_text(html: str | None) -> str | None:
        page = Page(html)
        outline = PageOutline(page)
        outside_other_articles = (not in_other for in_other in outline.in_other_article)
        blocks = zip(
            page.text,
            outline.prose,
            outline.in_article,
            outline.in_core,
            outside_other_articles,
        )
        content = [
            text
            for text, prose_len, *flags in blocks
            if 2 * prose_len > len(text) and all(flags)
        ]
        return "\n".join(content) or None

    @arrow_udf("string")
    def article_text_udf(html_array: pa.Array) -> pa.Array:
        return pa.array(map(extract_article_text, html_array.to_pylist()), pa.string())

    return pages.withColumn("main_text", article_text_udf("html"))


def train_page_model(
    labelled_pages: DataFrame,
    max_pages: int = SAMPLE_PAGES,
    max_bytes: int = SAMPLE_PAGE_BYTES,
    stiffness: float = 50.0,
    steps: int = 40,
) -> TreeModel:
    """Fit the model on `html` and `main_text` (one block per line), sampled with `sample_pages`.

    Rows with a null in either column are dropped; if none remain, the prior model is returned.
    `stiffness` is the regularization strength: a lower value lets fewer pages move the weights
    further from the prior.
    """

    def featurize_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.drop_null().to_pylist()):
            page, content_blocks = Page(row["html"]), set(row["main_text"].split("\n"))
            labels = [int(text in content_blocks) if text else -1 for text in page.text]
            values = (
                page.parent,
                page.depth,
                PageOutline(page).features().ravel(),
                labels,
            )
            yield pa.record_batch(
                [[v] for v in values], ["parent", "depth", "features", "labels"]
            )

    sample = sample_pages(
        labelled_pages.select("html", "main_text"), max_pages, max_bytes
    )
    schema = "parent ARRAY<LONG>, depth ARRAY<LONG>, features ARRAY<FLOAT>, labels ARRAY<LONG>"
    table = sample.mapInArrow(featurize_pages, schema).toArrow()
    if not len(table):
        return TreeModel.prior()
    *tree_arrays, labels = (list(column.to_numpy()) for column in table.columns)
    return TreeModel.prior().fit(
        Forest(*tree_arrays), np.concatenate(labels), stiffness, steps
    )
