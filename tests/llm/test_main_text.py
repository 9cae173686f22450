"""Test main text extraction on synthetic pages with different markup styles."""

import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.main_text import LineBlocks, extract_main_text, main_text
from tests.llm.plain import extract_all_text
from tests.llm.support import table
from tests.support.rows import values

FIRST_PARAGRAPH = "The first paragraph tells the story at such length that no reader could take it for a menu or a notice."
SECOND_PARAGRAPH = "The second paragraph goes on with it, and adds enough detail to make a proper article of the whole."
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST_PARAGRAPH}</p><p>Short.</p><h2>More</h2><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE_TEXT = f"Title\n{FIRST_PARAGRAPH}\nShort.\nMore\n{SECOND_PARAGRAPH}\nEnd."
LINKS_HTML = "".join(f'<li><a href="/{n}">Another page {n}</a></li>' for n in range(6))
ASIDE_TEXT = "Some words that stand beside the article, and are long enough to pass for a sentence of it."
COMMENT_HTML = f"<div><div>A reader</div><p>{ASIDE_TEXT}</p></div>"


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1></header><nav><ul>{LINKS_HTML}</ul></nav><article>{ARTICLE_HTML}</article><footer>{ASIDE_TEXT}</footer>",
        f"<p>{ASIDE_TEXT}</p><main>{ARTICLE_HTML}<aside>{ASIDE_TEXT}</aside><form><p>{ASIDE_TEXT}</p></form></main><p>{ASIDE_TEXT}</p>",
        f'<div id="siteHeader">Site</div><p class="cookie-notice">{ASIDE_TEXT}{ARTICLE_HTML}<div id=comments>{COMMENT_HTML * 9}</div>',
        f"<div><ul>{LINKS_HTML}</ul></div><div>{ASIDE_TEXT}</div><div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 9}</div><div>{ASIDE_TEXT}</div>",
        f"<div>{ASIDE_TEXT}</div><div>{ARTICLE_HTML}</div><div>{ASIDE_TEXT}</div>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<td><p>{ASIDE_TEXT}<p>{ASIDE_TEXT}</table>",
        f'<form><div class="page-with-sidebar sidebar-left"><div>{ARTICLE_HTML}</div><div class="sidebar">{ASIDE_TEXT}</div></div>',
        f"<article><h3>Teaser</h3><p>{ASIDE_TEXT}</p></article><article>{ARTICLE_HTML}</article><article>{ASIDE_TEXT}</article>",
        f"<div>{ARTICLE_HTML}</div><article><h3>Teaser</h3><p>{ASIDE_TEXT}</p></article>",
        f'<article>{ARTICLE_HTML}<ul>{LINKS_HTML}</ul><section class="comments"><article>{ASIDE_TEXT * 9}</article></section></article>',
        f"<article>{ARTICLE_HTML}<section><h3>Replies</h3><article>{ASIDE_TEXT}</article><article>{ASIDE_TEXT}</article></section>",
        f'<article><header><h1><a href="/">Title</a></h1></header><div><p>{FIRST_PARAGRAPH}<p>Short.</div><div class="ad">{ASIDE_TEXT}'
        f'</div><div><h2 id="related-work">More</h2><div>{SECOND_PARAGRAPH}</div></div><p hidden>{ASIDE_TEXT}</p>End.</article>',
        f'<title>Site</title><script>var a = "<p>{ASIDE_TEXT}";</script><style>p {{}}</style><!-- <p>{ASIDE_TEXT} -->{ARTICLE_HTML}',
        f"<div><h1>Title</h1><div><p>{FIRST_PARAGRAPH}<p>Short.</div><div><h2>More</h2><p>{SECOND_PARAGRAPH}<p>End.</div></div>{COMMENT_HTML}",
        f"<div>{ASIDE_TEXT}</div>{ARTICLE_HTML}<div>{ASIDE_TEXT}</div>",
        f"<div><h1>Title</h1></div><div class=x><p>{FIRST_PARAGRAPH}<p>Short.</div><div><a href=/buy>Buy this now</a></div>"
        f"<div class=x><h2>More</h2><p>{SECOND_PARAGRAPH}<p>End.</div><div class=y>{COMMENT_HTML * 3}</div>",
        f"<div>{ARTICLE_HTML}</div><div>{f'<div><p>{ASIDE_TEXT}</p></div>' * 9}</div>",
        f'<main><div class="sidebar-wrap"><article class="sponsored">{ARTICLE_HTML}</article><aside>{ASIDE_TEXT}</aside></div>',
        f'<div>{ARTICLE_HTML}</div><div id="comments"><article>{ASIDE_TEXT * 9}</article></div>',
        f"<ul>{LINKS_HTML}</ul><hr>{ARTICLE_HTML}<hr><p>Copyright 2020 Example Ltd.</p>",
        f"<p><a href=/>Home</a> | <a href=/in>Login</a></p>{ARTICLE_HTML}<p><a href=/p>Privacy</a> · <a href=/t>Terms</a>",
        f'<article>{ARTICLE_HTML}<div class="article-comments">{COMMENT_HTML}</div></article><div class="blog-footer"><p>{ASIDE_TEXT}',
        f"<div><header><h1>Site</h1></header>{ARTICLE_HTML}</div>",
    ],
    ids=[
        *(
            "semantic",
            "main",
            "class names",
            "bare divs",
            "lone lines",
            "table",
            "wrappers",
            "teasers",
        ),
        *(
            "only teasers are articles",
            "inside",
            "nested articles",
            "parts",
            "raw text",
            "sections",
        ),
        *(
            "flat",
            "interrupted",
            "outweighed",
            "misleading names",
            "only comments are articles",
        ),
        *("rules", "short menus", "compound names", "header in a wrapper"),
    ],
)
def test_extracts_article_without_boilerplate(html):
    assert main_text(html) == ARTICLE_TEXT


TWO_PARAGRAPHS_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
@pytest.mark.parametrize(
    "article",
    [
        f'{ARTICLE_HTML}<section id="social-history">{TWO_PARAGRAPHS_HTML}</section><section id="related-work"><h2>Work</h2>{TWO_PARAGRAPHS_HTML}</section>',
        f'{ARTICLE_HTML}<section id="cookies"><h2>Cookies</h2>{TWO_PARAGRAPHS_HTML}</section>',
        f'{ARTICLE_HTML}<p>It closed at <span class="share-price">42</span> today</p>',
        f"<div class=lead><h1>Title</h1>{TWO_PARAGRAPHS_HTML}</div><div class=body>{TWO_PARAGRAPHS_HTML}</div><div class=conclusion><p>{FIRST_PARAGRAPH}</div>",
        f"<div>{ARTICLE_HTML}</div><div>{TWO_PARAGRAPHS_HTML}</div>",
        f'{ARTICLE_HTML}<p><a href="/1">The first source</a></p><p><a href="/2">The second source</a></p>',
        f"{ARTICLE_HTML}<h2>To be continued</h2>",
        f'{ARTICLE_HTML}<ul><li>Salt<li><a href="/p">Pepper</a><li>Oil</ul><table><tr><td>1<td>2</table>{TWO_PARAGRAPHS_HTML}',
        f"<div class=row><div class=col>{ARTICLE_HTML}</div></div><div class=row><div class=col>{TWO_PARAGRAPHS_HTML}</div></div>",
        "<h1>Title</h1>"
        + "".join(
            f"<div><div><p>{text}</p></div></div>"
            for text in (FIRST_PARAGRAPH, SECOND_PARAGRAPH, "End.")
        ),
        "<h1>Title</h1>"
        + f"<section><header><h2>Part</h2></header><div>{TWO_PARAGRAPHS_HTML}</div><div>{TWO_PARAGRAPHS_HTML}</div></section>"
        * 3,
        f"<header><h1>Title</h1></header>{TWO_PARAGRAPHS_HTML}",
        f"{ARTICLE_HTML}<blockquote><p>{FIRST_PARAGRAPH}</p><footer>The mayor</footer></blockquote>{TWO_PARAGRAPHS_HTML}",
        f"{ARTICLE_HTML}<p><a href=/1>Anna Berg</a>, <a href=/2>Carl Dunn</a> and <a href=/3>Eva Fisk</a>.</p>",
        f"{ARTICLE_HTML}<p><a href=/1>The <b>only</b> source</a></p>",
        f"{ARTICLE_HTML}<hr><p>A note.</p>",
    ],
    ids=[
        *(
            "named sections",
            "ambiguous name",
            "named span",
            "three parts",
            "two parts",
            "links",
            "heading",
            "lists",
        ),
        *(
            "grid",
            "boxed paragraphs",
            "chapters",
            "header",
            "quotation",
            "linked names",
            "styled link",
            "rule",
        ),
    ],
)
def test_preserves_all_article_content(article, wrapper):
    html = f"<nav><ul>{LINKS_HTML}</ul></nav><{wrapper}>{article}</{wrapper}><footer>{ASIDE_TEXT}</footer>"
    assert main_text(html) == extract_all_text(article)


@pytest.mark.parametrize("depth", [1, 2, 7])
def test_extraction_is_independent_of_nesting_depth(depth):
    parts = (
        f"<ul>{LINKS_HTML}</ul>",
        ARTICLE_HTML,
        TWO_PARAGRAPHS_HTML,
        COMMENT_HTML * 9,
        ASIDE_TEXT,
    )
    assert main_text(
        "".join("<div>" * depth + part + "</div>" * depth for part in parts)
    ) == extract_all_text(ARTICLE_HTML + TWO_PARAGRAPHS_HTML)


def reference_line_blocks(lines):
    """Return the run of lines with the most text, among runs whose five-line windows exceed 32 characters.

    Assumes the page has a text density spike high enough to start a content block.
    """
    runs = [[]]
    for i, line in enumerate(lines):
        if len("".join(lines[max(i - 2, 0) : i + 3])) > 32:
            runs[-1].append(line)
        else:
            runs.append([])
    return "\n".join(filter(None, max(runs, key=lambda run: len("".join(run)))))


def test_flat_pages_are_extracted_by_text_density_only(rng):
    def random_lines(min_count, min_length, max_length):
        return [
            "x" * rng.randint(min_length, max_length)
            for _ in range(rng.randint(min_count, 3 * min_count))
        ]

    for _ in range(200):
        page = [
            *random_lines(6, 0, 6),
            *random_lines(5, 20, 200),
            *random_lines(6, 0, 6),
        ]
        assert main_text("<br>".join(page)) == reference_line_blocks(page)


def test_short_lines_reach_density_threshold_only_in_multiline_window():
    verses = [f"A verse of the poem, number {n}" for n in range(8)]
    page = "<br>".join(
        ["Home", "Login", "", "", FIRST_PARAGRAPH, *verses, "", "", "Copyright 2020"]
    )
    assert main_text(page) == "\n".join([FIRST_PARAGRAPH, *verses])
    assert main_text(page, LineBlocks(window_lines=1)) == FIRST_PARAGRAPH
    assert main_text(page, LineBlocks(window_lines=50)) == extract_all_text(page)


def test_extracts_sample_articles_with_and_without_semantic_markup(data_root):
    for html in pq.read_table(data_root / "sf0.1" / "pages.parquet")[
        "html"
    ].to_pylist():
        generic_html = re.sub(
            r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", html
        )
        assert (
            main_text(html)
            == main_text(generic_html)
            == extract_all_text(re.search("(?s)<article>(.*)</article>", html)[1])
        )


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p> a \n\t b&nbsp;c </p><p> </p><p>d<br>e", "a b c\nd\ne"),
        (
            "<p>&lt;b&gt; &amp;amp; &copy; &#233; &#x1F600; &unknown; 1 < 2",
            "<b> &amp; © é 😀 &unknown; 1 < 2",
        ),
        (
            '<P TITLE="a > b">un<B>bro</B>ken <a href="/x">link</a>, <i>too</p>',
            "unbroken link, too",
        ),
        (
            f'<div class="ad">{ASIDE_TEXT}</div><article><h1>Hi.</h1><p><b>Hi.<br></article><footer>{ASIDE_TEXT}',
            "Hi.\nHi.",
        ),
        (
            "<article><ul><li>one<li>two</ul><blockquote>three</blockquote><pre>x\n y</pre>",
            "one\ntwo\nthree\nx y",
        ),
        ("plain text", "plain text"),
        (f"<nav>{ASIDE_TEXT}</nav>", ""),
        ("</div></p>stray<p>cut <a href='", "stray\ncut"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=[
        "space",
        "references",
        "inline",
        "short",
        "lists",
        "no markup",
        "no article",
        "broken",
        "huge reference",
    ],
)
def test_normalizes_text_blocks(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<b>",
        "<a href=",
        '<p a="',
        "<!--",
        "<",
        "<script>",
        "</i><li>",
        "<p a a",
    ],
)
def test_pathological_markup_takes_linear_time(unit):
    assert (
        main_text(f"<article>{ARTICLE_HTML}</article>" + unit * 30_000) == ARTICLE_TEXT
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ / ' \" = & <!-- div p a li td article main h1 script form x".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line in main_text("".join(fragments)).splitlines()
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, ARTICLE_HTML),
        (2, ARTICLE_HTML),
        (3, f"<p>{FIRST_PARAGRAPH}</p>" * 25_000),
    ]
    extracted = extract_main_text(
        table(spark, "page_id long, html string", rows, text="clash")
    )
    expected = [
        (None, ""),
        (1, ""),
        (2, ARTICLE_TEXT),
        (2, ARTICLE_TEXT),
        (3, "\n".join([FIRST_PARAGRAPH] * 25_000)),
    ]
    assert values(extracted, "page_id", "text") == expected
    assert extract_main_text(table(spark, "html string", [])).collect() == []
