"""Tests for article text extraction. All HTML pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.frames import create_small_dataframe
from cohortloom.llm import queries
from cohortloom.llm.main_text import extract_main_text, extract_article_text
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_clashing_columns

FIRST_PARAGRAPH = "The river rose overnight, flooded the lower town, and left the old bridge standing alone."
SECOND_PARAGRAPH = "By noon, volunteers had filled sandbags, moved the archive, and opened the school as a shelter."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENT_HTML = "<p>I was there, honestly, and it was far worse, wetter, colder, and louder than this says, believe me.</p>"
LINKS_HTML = (
    "<ul>"
    + "<li><a href='/x'>Another story that you might like to read next</a>" * 6
    + "</ul>"
)

LAYOUTS = {
    "semantic": f"<header>Daily</header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside>{COMMENT_HTML}</aside><footer>c</footer>",
    "unnamed": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>Imprint</div>",
    "long_comments": f"<div class=post>{ARTICLE_HTML}</div><div id=userComments>{f'<article>{COMMENT_HTML}</article>' * 9}</div>",
    "inner_furniture": f"<article><p>{FIRST_PARAGRAPH}<div class='ad-slot'>Buy, now</div>{LINKS_HTML}"
    f"<form>Mail</form><p>{SECOND_PARAGRAPH}</article>",
    "sections": f"<article><section><div><p>{FIRST_PARAGRAPH}</div></section><section><p>{SECOND_PARAGRAPH}</section></article>{COMMENT_HTML}",
    "siblings": f"<div><div><p>{FIRST_PARAGRAPH}</p></div><div>{LINKS_HTML}</div><div><p>{SECOND_PARAGRAPH}</p></div></div>",
    "unnamed_notice": f"<div>We use cookies, like everyone, to count visits.</div><div>{ARTICLE_HTML}</div><div>(c) Us</div>",
    "named_parts": f"<div class=story-part><p>{FIRST_PARAGRAPH}</div><div>Read on</div><div class=story-part><p>{SECOND_PARAGRAPH}</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</table>",
    "hidden": f"<div role=dialog>{COMMENT_HTML}</div><div style='display: none'>{COMMENT_HTML * 3}</div><main>{ARTICLE_HTML}</main>",
    "in_a_form": f"<form><div class='sidebar-layout'><main>{ARTICLE_HTML}</main><div class=sidebar>Hi</div></div></form>",
    "modifiers": f"<body class=menu-open><div class='has-sidebar tag-ads'>{ARTICLE_HTML}</div><p class=cookie-notice>Agree",
    "no_body": f"<head><title>T</title><script>'</p><p>no'</script><style>p{{}}</style>{ARTICLE_HTML}<!-- <p>old -->",
    "deep": "<div>" * 5000 + ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate(layout):
    assert (
        extract_article_text(LAYOUTS[layout]) == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_preserves_article_content_in_order():
    page = f"""<article><header><h1>Flood</h1><p>By A. Writer</p></header><p><b>So.<br><p>{FIRST_PARAGRAPH}</p><h2>Aid</h3>
        <ul><li>Sand<li>Boats</ul><table><tr><td><a href=/d>Depth</a><td>2 m</table><p><a href=/m>Map</a></p>
        <pre><code>x <span class="comment"># dry</span></code></pre><blockquote>No.</blockquote></article>"""
    assert (
        extract_article_text(page)
        == f"Flood So. {FIRST_PARAGRAPH} Aid Sand Boats Depth 2 m Map x # dry No."
    )


def test_preserves_title_and_short_trailing_section():
    assert (
        extract_article_text(
            f"<main><div class=entry-header><h1>Flood</h1>May 5</div>{ARTICLE_HTML}"
        )
        == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )
    assert (
        extract_article_text(
            f"<div class=part>{ARTICLE_HTML}</div><div class=part>The end.</div>"
        )
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH} The end."
    )


def test_decodes_entities_once_and_does_not_split_words_at_inline_tags():
    page = "<p> un<b>bro</b>ken \n\t caf&eacute; &#x1F600; &amp;lt; 1 < 2 </p>"
    assert extract_article_text(page) == "unbroken café 😀 &lt; 1 < 2"


HTML_FRAGMENTS = [
    *(
        "<p>",
        "</p>",
        "<div class>",
        "</div>",
        "<a href>",
        "<li>",
        "<td>",
        "<tr>",
        "<article>",
        "<header>",
        "<h1>",
    ),
    *(
        "<head>",
        "<![x",
        "<!--",
        "<?",
        "</",
        "&#xD800;",
        "&#" + "9" * 5000,
        "a, b",
        *"<>& \x00",
    ),
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    text = extract_article_text("".join(fragments))
    assert text == text.strip() and "  " not in text and text.encode() is not None


def test_handles_edge_case_pages_and_empty_input(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{LINKS_HTML}</nav>"),
        (None, "u", ARTICLE_HTML),
        (None, "u", ARTICLE_HTML),
    ]
    pages = create_small_dataframe(
        spark,
        [*rows, (4, "u", ARTICLE_HTML * 10_000)],
        "page_id long, url string, html string",
    )
    article_text = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    expected_texts = [
        "",
        "",
        "",
        article_text,
        article_text,
        " ".join([article_text] * 10_000),
    ]
    result_df = extract_main_text(
        with_clashing_columns(pages).selectExpr("*", "'old' AS text")
    )
    assert_same_rows(
        result_df.collect(),
        [(*page[:2], text) for page, text in zip(pages.collect(), expected_texts)],
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_page_text_query_returns_full_article_text(spark, medium_dir):
    html_by_page_id = dict(
        spark.read.parquet(f"{medium_dir}/pages.parquet")
        .select("page_id", "html")
        .collect()
    )
    rows = queries.page_text(spark, medium_dir).collect()
    assert len(rows) == len(html_by_page_id)
    for row in rows:
        article = re.search(
            "<article>(.*)</article>", html_by_page_id[row.page_id], re.DOTALL
        )[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert row.n_chars == len(row.text)
