"""Tests for main text extraction. All pages in this file are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import html
import re

import pytest

from tests.llm.samples import as_multiset, read_table_rows
from txnrisk.llm import queries
from txnrisk.llm.main_text import extract_article_blocks, with_main_text
from txnrisk.session import create_local_df

ONE, TWO, NOISE = (
    f"{word}, and then, at some length, more of the same {word} until a paragraph is full."
    for word in ("First", "Second", "Noise")
)
ARTICLE_HTML = f"<p>{ONE}</p><p>{TWO}</p>"
LINKS_HTML = "".join(f'<p><a href="/{i}">{NOISE}</a></p>' for i in range(9))


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div>",
        f"<div><div><p>Teaser</p></div></div><div><div>{ARTICLE_HTML}</div></div>",
        f"<div><div><p>{ONE}</p></div><div>{LINKS_HTML}</div><div><p>{TWO}</p></div></div>",
        f'<header><h1>Site</h1></header><div id="content">{ARTICLE_HTML}</div><div id="comments">{f"<p>{NOISE}" * 30}</div>',
        f'<article><p>{ONE}<div class="ad-slot">{NOISE}</div><p>{TWO}<form><p>{NOISE}</form><ul>{LINKS_HTML}</ul></article>',
        f'<body class="sidebar"><div class="has-sidebar">{ARTICLE_HTML}<aside>{NOISE}</aside></div><footer>{NOISE}',
        f'<form><main>{ARTICLE_HTML}</main><div class="cookieNotice">{NOISE}</div></form>',
        f'<title>{NOISE}</title><script>x="</p>"</script><!-- {NOISE} -->{ARTICLE_HTML}<p style="display: none">{NOISE}',
        f"<div><div><div><div><p>{ONE}</div></div></div><div><div><div><p>{TWO}</div></div></div></div>",
        f"<article>{ARTICLE_HTML}<article><p>{NOISE}</article></article>",
        f"<div>{ARTICLE_HTML}</div><section><h2>12 Comments</h2>{f'<div><p>{NOISE}</div>' * 12}</section>",
        f'<div id="topnav">{NOISE}</div><div class="commentary">{ARTICLE_HTML}</div><ol class="commentlist"><li>{NOISE * 9}',
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}</table>",
        f"<article><section><p><b>{ONE}<br></section></div><section><div>{TWO}</div></section></article><p>{NOISE}",
    ],
)
def test_extracts_article_and_drops_boilerplate(page):
    assert extract_article_blocks(page) == [ONE, TWO]


def test_preserves_block_order_link_text_and_special_characters():
    page = '<article><h1> A &amp;\n B </h1><p>x<b>y</b> <a href="/">z</a><br>&lt;p&gt; &#233;</p>loose<ul><li>1<li>2'
    assert extract_article_blocks(page) == ["A & B", "xy z <p> é", "loose", "1", "2"]


def test_comments_heading_inside_article_is_not_boilerplate():
    assert extract_article_blocks(f"<div><p>{ONE}<h2>Comments</h2><p>{TWO}</div>") == [
        ONE,
        "Comments",
        TWO,
    ]


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_article_blocks("<div>" * 20_000 + ARTICLE_HTML) == [ONE, TWO]
    assert (
        extract_article_blocks("<article>" + f"<p><b>{ONE}<br>" * 20_000)
        == [ONE] * 20_000
    )


@pytest.mark.parametrize(
    "unfinished", ["<a ", "<!--", '<a b="', "<a b= ", "</", "<?", "<![", "<script>"]
)
def test_unterminated_markup_is_skipped_in_linear_time(unfinished):
    assert extract_article_blocks(ARTICLE_HTML + unfinished * 300_000) == [ONE, TWO]


def test_markup_boundaries_match_browser_parsing():
    page = """<P title="a > b" data-x='<p>'>1 < 2<!--> and<!-- <p> --> so<svg/> <A HREF=/x/>on</A>, and
        <SCRIPT>if (a<b) "</scripts>"</SCRIPT ><span CLASS = ad>buy</span> on &lt;!-- again"""
    assert extract_article_blocks(page) == ["1 < 2 and so on, and on <!-- again"]


def test_with_main_text_preserves_edge_case_rows(spark):
    schema = "page_id long, html string, text string"
    pages = [
        (1, None),
        (2, ""),
        (None, "plain"),
        (3, f"<nav>{NOISE}</nav>"),
        (4, ARTICLE_HTML),
        (4, ARTICLE_HTML),
        (5, "<![x <a>"),
    ]
    result_df = with_main_text(
        create_local_df(spark, [(*page, "own") for page in pages], schema)
    )
    expected = ["", "", "plain", "", f"{ONE}\n{TWO}", f"{ONE}\n{TWO}", ""]
    assert as_multiset(result_df) == as_multiset(
        (*page, text) for page, text in zip(pages, expected, strict=True)
    )
    assert with_main_text(create_local_df(spark, [], schema)).collect() == []


def test_report_matches_article_element_text(spark, data_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    rows = read_table_rows(data_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in rows
    ]
    assert as_multiset(queries.page_texts(spark, data_dir)) == as_multiset(expected)
