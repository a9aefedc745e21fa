"""Tests for HTML text extraction. Pages here are synthetic, and many are deliberately malformed."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import queries
from shelfrank.llm.html_layout import render_text
from shelfrank.llm.html_text import extract_text
from shelfrank.llm.html_tree import parse
from shelfrank.sources.tables import create_literal_table
from tests.llm.support import read_rows
from tests.support import data_folder, collect_sorted_rows

PAGES = {
    "paragraphs": ("<h1>T</h1><p>a\n  b<p>c", "T\n\na b\n\nc"),
    "blocks": ("<p>c<div>d</div><div>e</div>f<hr>g", "c\n\nd\ne\nf\n\ng"),
    "inline": ("a<b>b </b> <i> c</i><BR>d<br><br>e</br>f", "ab c\nd\n\ne\nf"),
    "entities": (
        "&lt;p&gt; &amp;amp; &#233;&nbsp;&copy 1 < 2 &x;",
        "<p> &amp; é © 1 < 2 &x;",
    ),
    "head": (
        "<head><title>t</title><script>'</p>'</script><style>p{}</style>shown",
        "shown",
    ),
    "comments": ("<!doctype html>a<!-- <p>b -->c<!-->d<!-- never closed <p>e", "acd"),
    "quotes": ("<a title='a > b' href=it's>x</a><p class=\"cut off", "x"),
    "preformatted": ("x<pre>\n a\n\n  <b>b</b>\n</pre>y", "x\n\n a\n\n  b\n\ny"),
    "hidden": (
        "a<p hidden>b<p>c</p><i style='DISPLAY : none !important'>d</i>",
        "a\n\nc",
    ),
    "not hidden": ("<p class=hidden title='x hidden' aria-hidden=true>a", "a"),
    "visibility": (
        "<p style='visibility:hidden'>a<b style='visibility:visible'>b</b>c",
        "b",
    ),
    "templates": (
        "<template><p>a<td></template>b<noscript>c</noscript><dialog>d</dialog>",
        "b",
    ),
    "details": (
        "<details><summary>a</summary>b</details><details open>c</details>",
        "a\nc",
    ),
    "graphics": ("<svg><title/><defs><text>a</text></defs><path/></svg>b", "b"),
    "misnested": (
        "<a hidden><div>a</a></div>b<b><p>c</b>d</p></span></div>e",
        "b\n\ncd\n\ne",
    ),
    "lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d<li hidden>x<li value=3>e</ol><li></li><li>f</ul>g",
        "* a\n  9. b\n     c\n  10. d\n  3. e\n* f\n\ng",
    ),
    "countdown": ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    "terms": ("<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>", "a\n  b\nc\n\n  d"),
    "table": (
        "<table><caption>T<tr><th>name<th>n<tr><td>中文中<td>1<tr><td><td>2</table>",
        "T\nname    n\n中文中  1\n        2",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>y</table>",
        "a  wide cell  z\n   b  c       y",
    ),
    "row groups": (
        "<table><tfoot><td>f<tbody><td>b<tr hidden><td>x<thead><td>h",
        "h\nb\nf",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
        "a  b   c  f\n   dd  e",
    ),
    "outside cells": (
        "<table><tr><td>a</td>b<p>c<tr><td>d</table><td>e",
        "b\n\nc\n\na\nd\n\ne",
    ),
}
TAGS = "a b br caption dd div h1 h2 li ol option p pre svg table tbody td th tr ul body".split()


@pytest.mark.parametrize("name", PAGES)
def test_renders_expected_text(name):
    html, expected = PAGES[name]
    assert render_text(parse(html)) == expected


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")])
    )
)
def test_arbitrary_tag_sequences_never_drop_or_duplicate_text(tags):
    text = render_text(parse("".join(f"{tag}w{i}." for i, tag in enumerate(tags))))
    assert sorted(map(int, re.findall(r"w(\d+)\.", text))) == list(range(len(tags)))


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<i><p></i>"]
)
def test_handles_deeply_nested_tags(opening):
    assert render_text(parse(opening * 20_000 + "deep &#" + "9" * 5000)).endswith(
        "deep \ufffd"
    )


def test_preserves_all_visible_characters_in_sample_pages(spark):
    folder = data_folder("sf0.01")
    text_by_page_id = dict(
        queries.extract_pages(spark, folder).select("page_id", "text").collect()
    )
    for page in read_rows(folder, "pages"):
        body = page["html"].partition("</head>")[2].replace("<li>", "*")
        visible_text = unescape(re.sub("<[^>]*>", "", body))
        assert "".join(text_by_page_id.pop(page["page_id"]).split()) == "".join(
            visible_text.split()
        )
    assert not text_by_page_id


def test_handles_null_empty_long_and_duplicate_pages_with_conflicting_columns(spark):
    rows = [(None, None), (1, ""), (2, "<p>a"), (2, "<p>a"), (3, "<p>word " * 400_000)]
    pages = create_literal_table(spark, rows, "computed int, html string").selectExpr(
        "*", "0 AS text"
    )
    assert collect_sorted_rows(extract_text(pages).drop("html")) == [
        *[(None, ""), (1, ""), (2, "a"), (2, "a")],
        (3, "\n\n".join(["word"] * 400_000)),
    ]
    assert collect_sorted_rows(extract_text(pages.limit(0))) == []


def test_table_after_misplaced_paragraph_closes_open_table():
    assert render_text(parse("<table>one<p>two<table>three")).split() == [
        "one",
        "two",
        "three",
    ]
