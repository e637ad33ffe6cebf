"""Synthetic HTML pages for common site layouts, paired with their expected main text.

In a template, `{h}`, `{p}` and `{s}` are a heading, a paragraph and a short line of main content.
`{a}` and `{b}` are short and long boilerplate text, and `{menu}` is a list of links.
"""

import random
import re

from tests.llm.corpus import prose

SITE_TEMPLATES = {
    "blog": """<body class="single has-sidebar"><a class=skip-link href=#c>{a}</a><header
    class=site-header><p class=site-title>{a}</p><nav>{menu}</nav></header><main><article
    class="post category-news"><header class=entry-header><h1 class=entry-title>{h}</h1></header>
    <div class=entry-content><p>{p}<h2>{h}</h2><p>{p}<blockquote><p>{p}</blockquote></div><footer
    class=entry-footer>{a}</footer></article><div id=comments><h2>{a}</h2><ol><li><article><p>{b}
    </article><li><article><p>{b}</article></ol></div></main><aside><p>{b}</aside>""",
    "news": """<div id=masthead>{menu}</div><div class=container><div class=story><h1>{h}</h1><div
    class=story-body><p>{p}<div class=advert><p>{a}</div><p>{p}<p>{p}</div></div><div class=rail>
    <h3>{a}</h3>{menu}</div></div><div class=site-info>&copy; {a}</div>""",
    "teasers": """<main><article><h1>{h}</h1><p>{p}<p>{p}</article><section class=more><h2>{a}</h2>
    <article><h3><a href=/1>{a}</a></h3><p>{a}</article><article><h3><a href=/2>{a}</a></h3><p>{a}
    </article></section></main>""",
    "manual": """<div class=topbar>{menu}</div><div class=wrap><div role=navigation>{menu}</div><div
    role=main><section><h1>{h}</h1><p>{p}<section><h2>{h}</h2><p>{p}<pre>{s}</pre><ul><li>{s}<li>{s}
    </ul></section><section><h2>{h}</h2><dl><dt>{s}<dd>{p}</dl></section></section></div></div>""",
    "chapters": """<div class=t>{menu}</div><div class=m><h1>{h}</h1><div class=u><h2>{h}</h2><p>{p}
    <p>{p}</div><div class=u><h2>{h}</h2><p>{p}</div><div class=u><h2>{h}</h2><p>{p}<p>{p}</div>
    </div><div class=f>{menu}</div>""",
    "figures": """<div>{menu}</div><div id=content><h1>{h}</h1><p>{p}<table><tr><th>{s}<th>{s}<tr>
    <td>{s}<td>{s}</table><p>{p}<ol><li>{s}<li>{s}</ol></div><div id=footer>{a}</div>""",
    "named_like_clutter": """<nav>{menu}</nav><div class="content-sidebar-wrap"><article class="post
    comments-open"><h2>{h}</h2><p>{p}</article><div class=sidebar><p>{b}<p>{b}</div></div><div
    class=comments><p>{b}<p>{b}<p>{b}<p>{b}<p>{b}<p>{b}<p>{b}<p>{b}</div>""",
    "headings_with_anchors": """<nav>{menu}</nav><article><h1 id=social-media-share>{h}</h1><p>{p}
    <h2 id=legal-background>{h}</h2><p>{p}<h2 class=section-header>{h}</h2><p>{p}</article>""",
    "inline_clutter": """<header>{menu}</header><article><h1>{h}</h1><p>{p}<span hidden>{a}</span>
    </p><ins class=adsbygoogle>{a}</ins><p>{p}</p><span class=ad-label>{a}</span><p>{p}<span
    style="display:none">{a} <span>{a}</span> {a}</span></p><object
    data=x>{a}</object></article>""",
    "replies_inside": """<nav>{menu}</nav><article><h1>{h}</h1><p>{p}<p>{p}<section><article><p>{b}
    <footer>{a}</footer></article><article><p>{b}<footer>{a}</footer></article>
    </section></article>""",
    "short_note": """<header><h1>{a}</h1>{menu}</header><div class=cookie-bar>{b}</div><div
    class=post><h2>{h}</h2><p>{s}</div><div
    class=comments><p>{b}<p>{b}<p>{b}<p>{b}<p>{b}<p>{b}<p>{b}
    <p>{b}<p>{b}<p>{b}</div><footer>{b}</footer>""",
    "line_breaks": """<table><tr><td>{menu}<td><font size=5><b>{h}</b></font><br><br>{p}<br><br>{p}
    <br><br>{p}<td><a href=/x>{a}</a></table><center>Copyright {a}</center>""",
    "unnamed_replies": """<div class=c1>{menu}</div><div class=c2><div class=c3><h1>{h}</h1><p>{p}
    <p>{p}<p>{p}</div><div class=c4><h3>{a}</h3><div class=c5><b>{a}</b><p>{b}</div><div class=c5>
    <b>{a}</b><p>{b}</div><div class=c5><b>{a}</b><p>{b}</div></div></div>""",
    "other_language": """<div id=kopf>{menu}</div><div id=inhalt><h1>{h}</h1><p>{p}<div
    class=werbung>{a}</div><p>{p}<div class=publicidad>{a}</div><p>{p}<div id=commentaires><p>{b}<p>
    {b}</div></div>""",
    "main_with_columns": """<header>{menu}</header><main><div
    class=col-8><h1>{h}</h1><p>{p}<p>{p}<p> {p}</div><div
    class=col-4><h4>{a}</h4><p>{a}</p>{menu}</div></main>""",
    "lead_and_body": """<nav>{menu}</nav><div class=x><h1>{h}</h1><p class=lead>{p}</p><div class=y>
    <p>{p}<p>{p}<p>{p}<p>{p}<p>{p}<p>{p}<p>{p}<p>{p}</div></div><footer>{a}</footer>""",
    "title_apart": """<nav>{menu}</nav><div class=page><div class=title><h1>{h}</h1></div><div
    class=entry-content><p>{p}<p>{p}<p>{p}</div></div><footer>{a}</footer>""",
    "magazine": """<div class=ticker>{menu}</div><div id=wrapper><div class=article-header><h1>{h}
    </h1></div><div class=article-body><p>{p}<figure><img src=a></figure><p>{p}<div
    class=newsletter> <p>{a}<form><input><button>{a}</button></form></div><p>{p}</div></div><div
    id=bottom>{menu}""",
    "encyclopedia": """<div id=content role=main><h1>{h}</h1><div id=text><p>{p}<div id=toc
    role=navigation><h2>{a}</h2>{menu}</div><h2><span id=Social_life>{h}</span></h2><p>{p}<h2><span
    id=Legal_status>{h}</span></h2><p>{p}</div></div><div id=panel>{menu}{menu}</div>""",
    "recipe": """<header>{menu}</header><main><h1>{h}</h1><p>{p}<div class=things><h2>{h}</h2><ul>
    <li>{s}<li>{s}<li>{s}</ul></div><div class=steps><ol><li>{p}<li>{p}</ol></div><div
    class=user-comments><p>{b}<p>{b}</div></main>""",
    "components": """<site-nav>{menu}</site-nav><page-body><h1>{h}</h1><text-block>{p}</text-block>
    <ad-slot>{a}</ad-slot><text-block>{p}</text-block><text-block>{p}</text-block></page-body>
    <cookie-banner>{b}</cookie-banner><comment-list><p>{b}<p>{b}</comment-list>""",
    "wrapped_paragraphs": """<nav>{menu}</nav><div id=app><h1>{h}</h1><div class=row><div
    class=cell> <p>{p}</div></div><div class=row><div class=cell><p>{p}</div></div><div
    class=row><div class=cell><p>{p}</div></div></div><footer>{b}</footer>""",
    "sidebar_first": """<div id=header><h1>{a}</h1></div><div
    id=sidebar><p>{b}<p>{b}<p>{b}{menu}</div> <div id=main><h2>{h}</h2><p>{p}<p>{p}</div><div
    id=footer><p>{b}</div>""",
    "sections_with_anchors": """<nav>{menu}</nav><main><section
    id=overview><h1>{h}</h1><p>{p}</section> <section
    id=how-to-share-a-folder><h2>{h}</h2><p>{p}</section><section id=comments><h2>{a}</h2>
    <p>{b}</section></main>""",
    "upper_case": """<BODY><DIV CLASS=MENU>{menu}</DIV><DIV CLASS=CONTENT><H1>{h}</H1><P>{p}<P>{p}
    <FORM>{a}<SELECT><OPTION>{a}</SELECT></FORM></DIV><DIV CLASS=FOOTER>{a}</DIV>""",
    "deep_article": """<div role=dialog><p>{b}</div><div><div><article><div
    class=inner><header><h1>{h}
    </h1></header><div><p>{p}<aside><p>{b}</aside><p>{p}</div></div></article></div></div>""",
    "header_in_main": """<nav>{menu}</nav><main><header><h1>{h}</h1></header><p>{p}<p>{p}</main>
    <footer>{a}</footer>""",
    "plain": """<h1>{h}</h1><p>{p}<h2>{h}</h2><p>{p}<hr><p><a href=/>{a}</a>""",
}
WORD_COUNT_RANGES = {
    "h": (3, 8),
    "p": (25, 90),
    "s": (2, 9),
    "a": (3, 8),
    "b": (15, 40),
}


def make_site_page(site: str, seed: int) -> tuple[str, str]:
    """Render a site template and return its HTML and expected main text."""
    rng = random.Random(f"{site} {seed}")
    content_blocks = []

    def render_placeholder(match: re.Match) -> str:
        if match[1] == "menu":
            labels = [prose(rng.random(), 2) for _ in range(rng.randint(4, 9))]
            return (
                "<ul>"
                + "".join(f'<li><a href="/">{label}</a>' for label in labels)
                + "</ul>"
            )
        text = prose(rng.random(), rng.randint(*WORD_COUNT_RANGES[match[1]]))
        if match[1] in "hps":
            content_blocks.append(text)
        return text

    return re.sub(r"\{(\w+)\}", render_placeholder, SITE_TEMPLATES[site]), "\n".join(
        content_blocks
    )
