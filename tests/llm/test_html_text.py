"""Tests for article extraction from synthetic page layouts, with and without semantic markup."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matweave.llm import queries
from matweave.llm.density import Measure, composite_density
from matweave.llm.html_text import extract_main_text, extract_article_text
from matweave.llm.tables import SCHEMAS
from matweave.session import create_local_df
from tests.llm.corpus import (
    sort_rows,
    generate_prose,
    sample,
    with_conflicting_columns,
    words,
)
from tests.support import dataset, collect_rows

BLOCKS = [
    "A title",
    generate_prose(1, 60),
    "Short.",
    generate_prose(2, 40),
    generate_prose(3, 50),
]
TITLE, *PARAGRAPHS = "<h1>A title</h1>", *(f"<p>{block}</p>" for block in BLOCKS[1:])
BODY = "".join(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_prose(n, 3)}</a>' for n in range(8))
    + "</ul>"
)
BOILERPLATE = f"<p>{generate_prose(4, 150)}</p>" * 3
COMMENT_THREAD = "".join(
    f"<div><b>Kim</b> <time>3 May</time><p>{generate_prose(n, 70)}</p></div>"
    for n in range(10, 16)
)
SUBTITLE = "<h2>A title</h2>"
OPENING = PARAGRAPHS[0]
REST = "".join(PARAGRAPHS[1:])
TEASER = f'<article><h1>Another, much longer title</h1><p>{generate_prose(8, 15)}</p><a href="/x">More</a></article>'
HTML_FRAGMENTS = [
    *"<>/&#;=\"' ![-x1",
    "<a href=",
    "<p>",
    "</p>",
    "<td>",
    "<article>",
    "<h1>",
    "<nav>",
]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header>{TITLE}</header>
        {BODY}<footer>Filed under</footer></article><aside>{BOILERPLATE}</aside></main><footer>(c)</footer>""",
    "named divisions": f"""<div id="cookieNotice">{BOILERPLATE}</div><div class="page has-sidebar"><div class="post">
        {TITLE}<div class="entry">{BODY}</div></div><div class="sidebar">{BOILERPLATE}</div></div>""",
    "longer comments": f"""<article>{TITLE}{BODY}<section id="comments"><article>{BOILERPLATE}</article></section>
        </article>""",
    "unnamed divisions": f"""<div>{LINKS}</div><div><div>{TITLE}{BODY}</div><div><h3>More</h3>{LINKS}</div></div>
        <div>We use cookies.</div>""",
    "unnamed comments": f"""<div class="a"><div class="b">{TITLE}{BODY}</div><div class="c"><h3>Replies</h3>
        {f'<div class="d"><a href="/u">Kim</a><p>{generate_prose(5, 70)}</p><a href="/r">Reply</a></div>' * 9}</div></div>""",
    "longer unnamed comments": f"<div><div>{TITLE}{BODY}</div><div>{BOILERPLATE}</div></div>",
    "title apart": f"""<div class="layout sidebar-left"><div><div class="post-header">{TITLE}</div>
        <div>{BODY}</div></div><div>{LINKS}</div></div>""",
    "body beside the article": f"<div>{LINKS}</div><article>{TITLE}{OPENING}</article><div>{REST}</div>",
    "only the title in the article": f"<main><article>{TITLE}</article><div>{BODY}</div></main><div>{LINKS}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<tr><td colspan=2>All rights reserved</table>",
    "split by an advert": f"""<div>{TITLE}<div class="part">{"".join(PARAGRAPHS[:2])}</div><div class="x">Buy now</div>
        <div class="part">{"".join(PARAGRAPHS[2:])}</div></div><div>{LINKS}</div>""",
    "furniture inside": f"""<article>{TITLE}{PARAGRAPHS[0]}<div class="ad-slot">Buy</div><script>a("</p>")</script>
        {"".join(PARAGRAPHS[1:])}<form><p>Sign up<input></form><p hidden>x</p><div>{LINKS}</div>
        <div><a href="/shop">Buy now</a></div></article>""",
    "comments below a heading": f"<div>{TITLE}{BODY}<h3>3 Comments</h3>{BOILERPLATE}</div>",
    "comments in a box": f"<article>{TITLE}{BODY}<section><h2>Kommentare</h2><div>{BOILERPLATE}</div></section></article>",
    "signed comments": f"<article>{TITLE}{BODY}<div>{COMMENT_THREAD}</div></article>",
    "comments as articles": f"<article>{TITLE}{BODY}{COMMENT_THREAD.replace('div', 'article')}</article>",
    "comments in microdata": f'<article>{TITLE}{BODY}<div itemprop="comment">{BOILERPLATE}</div></article>',
    "labelled advert": f"<article>{TITLE}{OPENING}<div><i>Advertisement</i><p>Buy soap</p></div>{REST}</article>",
    "further links": f"<article>{TITLE}{BODY}<h3>Related articles</h3>{LINKS}</article>",
    "title of the site": f"<div><h1>Site</h1><p>All the news</p></div><div>{LINKS}</div><div>{SUBTITLE}{BODY}</div>",
    "no main title": f"<div>{LINKS}</div><div><div>{SUBTITLE}{BODY}</div><div>{COMMENT_THREAD}</div></div><p>All ours</p>",
    "teasers with titles": f"<div>{TITLE}{BODY}</div><div>{TEASER * 4}</div>",
    "wrapper named for its columns": f'<div class="content-sidebar-wrap"><div>{SUBTITLE}{BODY}</div></div>',
    "misleading classes": f'<div class="ad-free">{TITLE}<div class="article-body share-ready">{BODY}</div></div>',
    "section named for its topic": f'<article>{TITLE}{OPENING}<section id="social-history">{REST}</section></article>',
    "header in a division": f"<header>{LINKS}</header><div><header>{TITLE}</header>{BODY}</div>",
    "all in a form": f"<form><div class='menu'>{LINKS}</div><div>{TITLE}{BODY}</div></form>",
    "no end tags": f"<title>Tab</title><DIV>{TITLE}{BODY.replace('</p>', '').replace('<p>', '<P><b>')}",
}


def test_composite_density_matches_formula():
    actual = composite_density(
        Measure(chars=100, tags=4, link_chars=20, links=2), Measure(1000, 50, 300, 20)
    )
    assert actual == pytest.approx(
        25 * math.log(5 * 2, math.log(100 / 80 * 20 + 0.3 * 100 + math.e))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_article_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}").split(
            "\n\n"
        )
        == BLOCKS
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a&amp;b &#233;&#x1F600; &lt;p&gt;\n\t c<br>d <i>e</i>f &amp;amp;</p>",
            "a&b é😀 <p> c d ef &amp;",
        ),
        (
            "<div>one<p>two</p>three<ul><li>four<li>five</ul></div>",
            "one\n\ntwo\n\nthree\n\nfour\n\nfive",
        ),
        ('<article><p><a href="/">only a link</a></p></article>', "only a link"),
        ("no markup at AT&T", "no markup at AT&T"),
        ("<p>cut off <a hr", "cut off"),
        ("<p>a<![if x]>b<!-- c --></p><!-- never closed <p>d", "ab"),
        (f"<nav>{LINKS}</nav>", ""),
        (
            "<div>We use cookies.</div><div><h1>News</h1><p>It rained today.</div><div>All rights ours</div>",
            "News\n\nIt rained today.",
        ),
    ],
)
def test_extracts_normalized_text_blocks(page, text):
    assert extract_article_text(page) == text


@pytest.mark.parametrize(
    "part",
    [
        "<h2>Comments</h2><p>A hash sign starts one.</p>",
        "<h2>2. Comments</h2><p>A hash sign starts one.</p>",
        "<h2>Related work</h2><ul><li>Others tried it.</li></ul>",
        "<section><h2>Advertisement</h2><p>It pays for most papers.</p></section>",
        "<div><time>1990</time><p>Founded.</p></div><div><time>1995</time><p>Sold.</p></div>",
        "<div><b>Q</b><p>Why?</p></div><div><b>A</b><p>Because.</p></div>",
    ],
)
def test_keeps_article_text_that_resembles_boilerplate(part):
    texts = [text for text in re.split(r"<[^>]*>", part) if text]
    assert (
        extract_article_text(f"<article>{TITLE}{BODY}{part}</article>").split("\n\n")
        == BLOCKS + texts
    )


@pytest.mark.parametrize(
    ("n_lead_words", "n_paragraphs"), [(20, 2), (20, 40), (100, 40)]
)
def test_includes_dense_body_outside_article_element(n_lead_words, n_paragraphs):
    lead = generate_prose(1, n_lead_words)
    body = [generate_prose(seed, 60) for seed in range(20, 20 + n_paragraphs)]
    page = f"<div>{LINKS}</div><article>{TITLE}<p>{lead}</article><div><p>{'<p>'.join(body)}</div><div>Ours</div>"
    assert extract_article_text(page).split("\n\n") == ["A title", lead, *body]


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_article_text("<div><span>" * 20_000 + "deep") == "deep"
    assert extract_article_text("<p>word" * 50_000).count("word") == 50_000
    assert (
        extract_article_text("<h2>Comments</h2><p>word" * 10_000).count("word")
        == 10_000
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    assert all(
        block == block.strip() and "\n" not in block
        for block in extract_article_text("".join(fragments)).split("\n\n")
    )


def test_extracts_articles_from_sample_pages(spark):
    def extract_expected_text(page: str) -> str:
        blocks = re.split(
            r"</?(?:h1|p)>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        block_tokens = (
            words(html.unescape(block.replace("<br>", " ").replace("<b>", "")))
            for block in blocks
        )
        return "\n\n".join(" ".join(tokens) for tokens in block_tokens if tokens)

    expected = [
        (page_id, url, extract_expected_text(page), len(extract_expected_text(page)))
        for page_id, url, page in collect_rows(sample(spark, "pages"))
    ]
    assert sorted(
        collect_rows(queries.html_main_text(spark, dataset("sf0.01")))
    ) == sorted(expected)


def test_handles_edge_case_rows(spark):
    rows = [(None, None, None), (1, "u", ""), (2, None, "<p>é😀"), (2, None, "<p>é😀")]
    result = extract_main_text(
        with_conflicting_columns(create_local_df(spark, rows, SCHEMAS["pages"]))
    )
    expected = [(None, "", 0), (1, "", 0), (2, "é😀", 2), (2, "é😀", 2)]
    assert sort_rows(
        collect_rows(result.select("page_id", "text", "n_chars"))
    ) == sort_rows(expected)
