"""Tests for main-text extraction. The HTML pages are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tradeloom.llm import queries
from tradeloom.llm.html_text import extract_main_text, main_text

FIRST_PARAGRAPH = "The mill stood by the river, and it ground corn for three villages. Nobody knows who built it, or when."
SECOND_PARAGRAPH = "In spring the water rose, the wheel turned faster, and the miller slept badly. He left in the end."
ARTICLE_HTML = f"<h1>The mill</h1><p>{FIRST_PARAGRAPH}</p><h2>Floods</h2><p>{SECOND_PARAGRAPH}</p><ul><li>oats<li>rye</ul><p>The end</p>"
ARTICLE_TEXT = f"The mill {FIRST_PARAGRAPH} Floods {SECOND_PARAGRAPH} oats rye The end"
MENU_HTML = '<ul><li><a href="/">Home</a></li><li><a href="/news">All the news, today.</a></li></ul>'
COMMENT_TEXT = "I read this twice, and I still think that the miller was right to go. Good for him, I say."
FRAGMENTS = [
    *'<>/&"= x.',
    "<a href>",
    *"<p> </p> <div> </div> <td> <h1> <b> </b> </a> <!--".split(),
]
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{COMMENT_TEXT * 9}</aside>",
    "classes": f'<div id="content">{ARTICLE_HTML}<div class="ad-slot">{COMMENT_TEXT}</div></div>'
    f'<div id="comments">{COMMENT_TEXT * 9}</div>',
    "bare": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div><p>{COMMENT_TEXT}</p></div></div><div>All rights reserved.</div>",
    "meaningless classes": f'<div class="x1">{ARTICLE_HTML}</div><div class="x2">'
    + f'<div class="x3"><b>Ann</b><p>{COMMENT_TEXT}</p></div>' * 12,
    "table": f"<table><tr><td>{MENU_HTML}<p>{COMMENT_TEXT}<td>{ARTICLE_HTML}<tr><td>All rights reserved.</table>",
    "form around all": f'<form><div class="has-sidebar">{ARTICLE_HTML}</div><footer>{COMMENT_TEXT}</footer></form>',
    "named wrapper": f'<div class="content-sidebar-wrap"><main>{ARTICLE_HTML}</main><div class="sidebar">{COMMENT_TEXT}</div></div>',
    "inside the article": f"<article>{ARTICLE_HTML}<div>{MENU_HTML}</div><form>Join us.<button>Go</button></form>"
    f'<p hidden>Gone.</p><section class="comments"><article><p>{COMMENT_TEXT * 9}</article></section></article>',
    "article header": f"<article>{ARTICLE_HTML.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header>')}</article>",
    "headline apart": f"<div><h1>The mill</h1></div><div>{MENU_HTML}</div><div>{ARTICLE_HTML.partition('</h1>')[2]}</div>",
    "wrapped paragraphs": f"<div>{ARTICLE_HTML.replace('<p>', '<div><p>').replace('</p>', '</p></div>')}</div>"
    "<div>Imprint</div>",
    "teasers": f'<div class="a">{ARTICLE_HTML}</div><div class="b"><article><p>Read on</p></article></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<head><title>A <b> title</title><style>p{}</style><script>let end = "</p>";</script></head>'
    assert (
        main_text(
            f"<!DOCTYPE html><html>{head}<body><!-- <p>note</p> -->{LAYOUTS[layout]}"
        )
        == ARTICLE_TEXT
    )


def test_title_distinguishes_headline_from_site_name():
    article_html = ARTICLE_HTML.replace("h1", "h2")
    markup = f"<title>The mill | S</title><div><h1>S</h1></div><div class=a><p>{COMMENT_TEXT}</div><div class=b>{article_html}</div>"
    assert main_text(markup) == ARTICLE_TEXT


@pytest.mark.parametrize("tag", ["article", "main"])
@pytest.mark.parametrize("paragraphs", [2, 200])
def test_keeps_lead_and_body_when_body_is_outside_semantic_element(tag, paragraphs):
    body = f"<p>{SECOND_PARAGRAPH}</p>" * paragraphs
    markup = f"<{tag}><h1>The mill</h1><p>{FIRST_PARAGRAPH}</p></{tag}><div>{body}</div><div>All rights reserved.</div>"
    assert main_text(markup) == " ".join(
        ["The mill", FIRST_PARAGRAPH, *[SECOND_PARAGRAPH] * paragraphs]
    )


@pytest.mark.parametrize(
    "tail",
    [
        "All rights reserved.",
        f'<div class="x3"><b>Ann</b><p>{COMMENT_TEXT}</p></div>' * 12,
    ],
)
def test_removes_unmarked_trailing_boilerplate_and_comments(tail):
    assert (
        main_text(f'<article>{ARTICLE_HTML}<div class="x2">{tail}</div></article>')
        == ARTICLE_TEXT
    )


def test_keeps_low_scoring_article_sections():
    markup = f'<article><div class="a">History</div><div class="b">{ARTICLE_HTML}</div><section>Sources</section></article>'
    assert main_text(markup) == f"History {ARTICLE_TEXT} Sources"


def test_excludes_unmarked_comments_when_headline_is_missing():
    assert main_text(LAYOUTS["meaningless classes"].replace("h1", "h3")) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>A&amp;B &lt;p&gt; &#233;&#xE9;&eacute;&nbsp; x\n\ty &amp;lt;",
            "A&B <p> ééé x y &lt;",
        ),
        (
            '<P title="a>b">un<B>break</B>able<BR>next <a href=x>link</a>.</P>',
            "unbreakable next link.",
        ),
        ("<p><b>bold<br><p>plain</b> on</p></div></p>", "bold plain on"),
        ("<div>one<br><br>two</div>", "one two"),
        ("1 < 2 and <3", "1 < 2 and <3"),
        ("<p>cut off <a hre", "cut off"),
        ("<p>text<script>never closed", "text"),
        (f"<nav>{MENU_HTML}</nav><div>{MENU_HTML}</div><footer>Imprint.</footer>", ""),
        ("&#" + "9" * 5000, "\ufffd"),
    ],
)
def test_handles_edge_case_markup(markup, text):
    assert main_text(markup) == text


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extract_main_text_handles_edge_case_rows(spark):
    markups = [
        None,
        "",
        "<p>x",
        "<p>x",
        "<div>" * 20_000 + "deep.",
        f"<p>{FIRST_PARAGRAPH}" * 20_000,
    ]
    pages_df = spark.createDataFrame(
        list(enumerate(markups)), "page_id int, html string"
    ).withColumn("text", lit(1))
    texts = [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]
    assert texts == ["", "", "x", "x", "deep.", " ".join([FIRST_PARAGRAPH] * 20_000)]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark, data_root):
    expected = {}
    for page in pq.read_table(data_root / "sf0.01/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected[page["page_id"]] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    assert {
        row.page_id: row.text
        for row in queries.page_texts(spark, str(data_root / "sf0.01")).collect()
    } == expected
