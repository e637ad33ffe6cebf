"""DOM node features for the tree model, based on markup, link density and text distribution."""

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np

from firmlake.llm.dom import HEADING_TAGS, TEXT_TAG, Page, is_hidden

# Tags, ARIA roles and class/id keywords that usually indicate article content or boilerplate.
ARTICLE_TAGS = frozenset("article main articlebody".split())
ARTICLE_NAMES = frozenset("article body content entry main post story text".split())
BOILERPLATE_TAGS = frozenset(
    """aside button dialog footer form header label menu nav search
    alert alertdialog banner complementary contentinfo menubar navigation""".split()
)
BOILERPLATE_NAMES = frozenset(
    """ad adbox ads adsbygoogle adslot advert adverts advertisement advertising alert aside banner
    breadcrumb breadcrumbs comment comments commentlist consent cookie cookies copyright discussion
    foot footer gdpr header legal login logo masthead menu modal nav navbar navigation newsletter
    notice overlay pager pagination popup promo recommended related replies reply respond responses
    share sharing side sidebar signup skip social sponsor sponsored subscribe toolbar topbar widget
    anzeige kommentar kommentare werbung
    commentaire commentaires publicite
    anuncio comentario comentarios publicidad""".split()
)
# Class names such as 'has-sidebar' or 'comments-open' describe a page, not the element.
DESCRIPTIVE_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|no|with|without|tag|category)[-_]\S*|comments[-_](?:open|closed)\b)"
)
TITLE_BLOCK_PATTERN = re.compile(
    r"\b(?:article|entry|post|story)[-_]*header", re.IGNORECASE
)
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
NOTICE_PATTERN = re.compile(
    r"©|\b(?:advertisement|cookies?|copyright|rights reserved|sponsored|subscribe)\b"
)
# Paragraph-level elements are part of the body text, so they cannot be its container.
PARAGRAPH_TAGS = HEADING_TAGS | {
    TEXT_TAG,
    *"blockquote dd dl dt figcaption figure li ol p pre ul".split(),
}
# Elements that may wrap an entire page, regardless of their class or id.
WRAPPER_TAGS = frozenset("article div form main section table td".split())
CONTAINER_TAGS = frozenset(("div", "section"))
# Prose length thresholds: a link box is under CAPTION_CHARS, a lead paragraph at least LEAD_CHARS.
CAPTION_CHARS, LEAD_CHARS = 150, 80

FEATURES = (
    "clutter_mark",
    "article_mark",
    "other_article",
    "core",
    "above_core",
    "like_core",
    "opening",
    "core_prose",
    "prose_share",
    "mostly_links",
    "stray_link",
    "row_of_links",
    "box_of_links",
    "notice",
)


class PageOutline:
    """Per-node article and boilerplate flags, plus `core`, the most likely main content element."""

    def __init__(self, page: Page):
        self.page = page
        self.article, self.named, boilerplate = zip(
            *map(_classify_element, page.tag, page.attributes)
        )
        self.chars = self._totals([len(text) for text in page.text])
        self.link_chars = self._totals(page.link_chars)
        self.clutter = self._without_title_block(self._without_wrappers(boilerplate))
        self.in_clutter, self.in_article = self._within(self.clutter), self._within(
            self.article
        )
        self.prose = [
            0 if in_boilerplate else len(text) - link_chars
            for text, link_chars, in_boilerplate in zip(
                page.text, page.link_chars, self.in_clutter
            )
        ]
        self.core = self._find_core()
        self.in_core = self._within(
            [node == self.core for node in range(len(page.tag))]
        )
        self.holds_core = self._totals(
            [node == self.core for node in range(len(page.tag))]
        )
        self.other_article = self._other_articles()
        self.in_other_article = self._within(self.other_article)

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per node and columns in `FEATURES` order."""
        page, core, rows = self.page, self.core, []
        in_core = self.in_core
        contains_core = self.holds_core
        intro_nodes = self._opening()
        n_links = self._totals(page.links)
        prose_chars = self._totals(self.prose)
        for node, (parent, tag, text) in enumerate(
            zip(page.parent, page.tag, page.text)
        ):
            is_core_sibling = (
                parent == page.parent[core]
                and node != core
                and not self.in_clutter[node]
            )
            mostly_links = (
                2 * self.link_chars[node] > self.chars[node] and not contains_core[node]
            )
            in_heading = tag in HEADING_TAGS or page.tag[parent] in HEADING_TAGS
            is_body_text = in_core[node] and (
                self.in_article[node] or page.tag[parent] in PARAGRAPH_TAGS
            )
            is_core_prose = (
                in_core[node]
                and self.prose[node] > 0
                and not self.in_other_article[node]
            )
            link_heavy = (
                4 * self.link_chars[node] > self.chars[node]
                and prose_chars[node] < CAPTION_CHARS
            )
            rows.append(
                (
                    self.clutter[node],
                    self.article[node]
                    and not self.in_clutter[node]
                    and not contains_core[node],
                    self.other_article[node],
                    node == core,
                    contains_core[node] and node != core,
                    is_core_sibling and self._resembles_core(node),
                    node in intro_nodes,
                    is_core_prose and not mostly_links,
                    self.prose[node] / max(prose_chars[0], 1),
                    mostly_links and not in_heading,
                    mostly_links
                    and not in_heading
                    and tag == TEXT_TAG
                    and not self.in_article[node],
                    mostly_links and n_links[node] >= 3,
                    link_heavy
                    and n_links[node] >= 3
                    and tag in CONTAINER_TAGS
                    and not contains_core[node],
                    0 < len(text) < 300
                    and not is_body_text
                    and bool(NOTICE_PATTERN.search(text.lower())),
                )
            )
        return np.array(rows, np.float32)

    def _without_wrappers(self, boilerplate: Sequence[bool]) -> list[bool]:
        """Clear the boilerplate flag on page wrappers.

        A wrapper contains nearly all of the page's text, or most of it plus the headline. In the
        headline case, text inside other boilerplate elements is excluded from the comparison.
        """
        page = self.page
        landmarks = self._totals([tag in ("h1", "main") for tag in page.tag])
        has_landmark = landmarks[0] or any(self.article)
        if not landmarks[0]:
            # Several articles in one element are replies or teasers.
            landmarks = [count == 1 for count in self._totals(self.article)]
        content_chars = [len(text) for text in page.text]
        for node in range(len(content_chars) - 1, 0, -1):
            content_chars[page.parent[node]] += (
                0 if boilerplate[node] else content_chars[node]
            )

        def wraps_page(node: int) -> bool:
            if not landmarks[node]:
                return not has_landmark and self.chars[node] > 0.9 * self.chars[0]
            return (
                2 * self.chars[node] > self.chars[0]
                or content_chars[node] > 9 * content_chars[0]
            )

        return [
            flag and not (tag in WRAPPER_TAGS and wraps_page(node))
            for node, (flag, tag) in enumerate(zip(boilerplate, page.tag))
        ]

    def _without_title_block(self, boilerplate: Sequence[bool]) -> Sequence[bool]:
        """Move the boilerplate flag from an article's header to its children without headings."""
        page = self.page
        in_article_tag = self._within([tag in ARTICLE_TAGS for tag in self.page.tag])

        def is_header(node: int) -> bool:
            class_match = TITLE_BLOCK_PATTERN.search(
                page.attributes[node].get("class", "")
            )
            return bool(class_match) or (
                page.tag[node] == "header" and in_article_tag[node]
            )

        headers = [
            node for node, flag in enumerate(boilerplate) if flag and is_header(node)
        ]
        if not headers:
            return boilerplate
        n_headings = self._totals([tag in HEADING_TAGS for tag in page.tag])
        n_h1 = self._totals([tag == "h1" for tag in page.tag])
        headers = {
            node
            for node in headers
            if n_headings[node] and n_h1[node] == n_h1[page.parent[node]]
        }
        return [
            (flag and node not in headers)
            or (parent in headers and not n_headings[node])
            for node, (flag, parent) in enumerate(zip(boilerplate, page.parent))
        ]

    def _find_core(self) -> int:
        """Return the container with the highest prose score, or its enclosing article element."""
        page = self.page
        wrappers = self._wrappings()
        titled_nodes = set()
        containers = list(range(len(page.tag)))
        direct_chars = Counter()
        nested_chars = Counter()
        for node, (parent, tag) in enumerate(zip(page.parent, page.tag)):
            if (node in wrappers or tag in PARAGRAPH_TAGS) and not self.article[node]:
                container = containers[node] = containers[parent]
                direct_chars[container] += self.prose[node]
                if container:
                    nested_chars[containers[page.parent[container]]] += self.prose[node]
                if tag == "h1" and not self.in_clutter[node]:
                    titled_nodes.add(container)

        def score_container(node: int) -> float:
            title_weight = (
                6
                if node in titled_nodes
                else 2 if page.parent[node] in titled_nodes else 1
            )
            prose_score = (
                direct_chars[node] * title_weight
                + nested_chars[node] * min(title_weight, 2) / 3
            )
            return prose_score * (1 + 30 * self.in_article[node] + 2 * self.named[node])

        core = max(dict.fromkeys(containers), key=score_container)
        while self.in_article[core] and not self.article[core]:
            core = page.parent[core]
        return core

    def _wrappings(self) -> set[int]:
        """Find single-block wrappers that act as paragraphs: bare divs or repeated siblings."""
        page, wrappers = self.page, set()
        n_blocks = self._totals([bool(text) for text in page.text])
        styles = list(
            zip(
                page.parent, page.tag, (attrs.get("class") for attrs in page.attributes)
            )
        )
        candidates = [
            n
            for n in range(1, len(n_blocks))
            if n_blocks[n] == 1 and page.tag[n] != TEXT_TAG
        ]
        style_counts = Counter(styles[node] for node in candidates)
        for node in candidates:
            is_bare_div = (
                page.tag[node] == "div"
                and not page.attributes[node]
                and page.text[node + 1]
            )
            if (
                is_bare_div
                or style_counts[styles[node]] > 1
                or page.parent[node] in wrappers
            ):
                wrappers.add(node)
        return wrappers

    def _other_articles(self) -> list[bool]:
        """If the core is an <article>, flag nested or unrelated articles (replies and teasers)."""
        page, core = self.page, self.core
        return [
            tag == page.tag[core] == "article"
            and parent != page.parent[core]
            and not contains_core
            for tag, parent, contains_core in zip(
                page.tag, page.parent, self.holds_core
            )
        ]

    def _opening(self) -> set[int]:
        """Return the headline and lead paragraphs preceding a core that has no <h1> of its own."""
        page, core = self.page, self.core
        if not core or any(
            in_core and tag == "h1" for in_core, tag in zip(self.in_core, page.tag)
        ):
            return set()
        preceding = range(page.parent[core] + 1, core)
        titles = [
            node
            for node in preceding
            if page.tag[node] == "h1" and not self.in_clutter[node]
        ]
        if not titles:
            return set()
        intro_nodes = range(titles[-1], core)
        first_text = next(
            (node for node in range(core, len(page.tag)) if page.text[node]), core
        )
        starts_with_heading = page.tag[page.parent[first_text]] in HEADING_TAGS
        if starts_with_heading or sum(page.links[node] for node in intro_nodes) >= 3:
            return (
                {titles[-1]} if page.parent[titles[-1]] == page.parent[core] else set()
            )
        leads = (
            page.parent[node] for node in intro_nodes if self.prose[node] >= LEAD_CHARS
        )
        return {titles[-1], *(node for node in leads if not self.holds_core[node])}

    def _resembles_core(self, node: int) -> bool:
        tag = self.page.tag
        attributes = self.page.attributes
        css_class = attributes[node].get("class")
        matches_core = (tag[node], css_class) == (
            tag[self.core],
            attributes[self.core].get("class"),
        )
        return matches_core and bool(css_class or tag[node] == "section")

    def _totals(self, values: Sequence[float]) -> list:
        """Sum `values` over each node's subtree, including the node itself."""
        totals, parent = list(values), self.page.parent
        for node in range(len(totals) - 1, 0, -1):
            totals[parent[node]] += totals[node]
        return totals

    def _within(self, flags: Sequence[bool]) -> list[bool]:
        """Return whether each node or any of its ancestors is flagged."""
        inherited = [flags[0]]
        for flag, parent in zip(flags[1:], self.page.parent[1:]):
            inherited.append(flag or inherited[parent])
        return inherited


def _classify_element(tag: str, attributes: dict[str, str]) -> tuple[bool, bool, bool]:
    """Return three flags: has an article tag or role, has an article-like name, is boilerplate."""
    if not attributes and "-" not in tag:
        return tag in ARTICLE_TAGS, False, tag in BOILERPLATE_TAGS
    roles = {
        tag,
        attributes.get("role", "").lower(),
        attributes.get("itemprop", "").lower(),
    }
    # Heading ids and long ids are slugs generated from titles, so they don't describe the element.
    element_id = attributes.get("id", "")
    if (
        tag == TEXT_TAG
        or tag in HEADING_TAGS
        or len(NAME_WORD_PATTERN.findall(element_id)) > 4
    ):
        element_id = ""
    custom_tag = tag if "-" in tag else ""
    name_text = DESCRIPTIVE_NAME_PATTERN.sub(
        "", f"{attributes.get('class', '')} {element_id} {custom_tag}"
    )
    names = {word.lower() for word in NAME_WORD_PATTERN.findall(name_text)}
    if tag in HEADING_TAGS:
        names.discard("header")
    if is_hidden(attributes) or roles & BOILERPLATE_TAGS or names & BOILERPLATE_NAMES:
        return False, False, True
    return bool(roles & ARTICLE_TAGS), bool(names & ARTICLE_NAMES), False
