"""All HTML pages in this module, including their reader comments, are synthetic test data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casario.llm.main_text import extract_main_text, extract_article
from tests.llm.support import (
    assert_preserves_columns,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_tuples

A, B, C, NOISE = (generate_text(seed, 40).replace(". ", ", ") for seed in range(4))
BODY = f"<p>{A}</p><p>Yes.</p><p>{B}</p>"
LINKS = "".join(f'<li><a href="/{n}">{generate_text(n, 8)}</a>' for n in range(9))
POST = f"<div><p>{NOISE}</p><p>{NOISE}</p></div>"
THREAD = POST * 8
COMMENTS_WITH_BYLINES = (
    f'<div class="c"><b>reader</b> 2 May<p>{NOISE}</p><a href="#">Reply</a></div>' * 30
)

LAYOUTS = {
    "meaningless names": f'<div class="a"><div class="b"><p>{NOISE}</p></div><div class="x">'
    f'<h1>Title</h1><div class="y">{BODY}</div><div class="z">{COMMENTS_WITH_BYLINES}</div></div></div>',
    "comments within": f"<div><h1>Title</h1>{BODY}{COMMENTS_WITH_BYLINES}</div>",
    "more text beside": f"<div><div><h1>Title</h1>{BODY}</div><div>{POST * 5}</div></div>",
    "a wrapper named content": f'<div id="content"><div><h1>Title</h1>{BODY}</div>'
    f'<div class="q"><p>{NOISE}</p></div><div class="commentbox">{NOISE}</div></div>',
    "semantic tags": f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>"
    f"<h1>Title</h1>{BODY}</article><aside><p>{NOISE}</p></aside></main><footer>{NOISE}</footer>",
    "named divisions": f'<div id="topMenu">{NOISE}</div><div class="cookie-notice">{NOISE}</div>'
    f'<div class="post"><h1>Title</h1>{BODY}</div><div id="comments">{THREAD}</div>',
    "nameless divisions": f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1>{BODY}</div>"
    "<div>Made by us, for you.</div>",
    "layout table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{BODY}<td>Buy now</table>",
    "split by an advert": f'<div><h1>Title</h1><div class="a"><p>{A}</p><p>Yes.</p></div>'
    f'<div class="ad">{NOISE}</div><div class="a"><p>{B}</p></div></div><div>Imprint</div>',
    "furniture inside": f"<article><header><h1>Title</h1><p>By someone</p></header><p>{A}</p>"
    f'<form><p>{NOISE}</p></form><p>Yes.<span class="share">Share</span></p><ul>{LINKS}</ul>'
    f'<p hidden>{NOISE}</p><p>{B}</p><section class="comments">{THREAD}</section></article>',
    "comments that are articles": f'<div><h1>Title</h1>{BODY}</div><ol class="comment-list">'
    f"<li><article>{THREAD}</article></ol>",
    "nameless comments": f"<article><h1>Title</h1>{BODY}</article><section>{THREAD}</section>",
    "all in a form": f'<form><div class="sidebar-1"><div><h1>Title</h1>{BODY}</div></div></form>',
    "no end tags": f"<article><h1>Title</h1><p><b>{A}<br><p>Yes.<p>{B}</article><footer>{NOISE}",
    "line breaks only": f"<ul>{LINKS}</ul><div><h1>Title</h1>{A}<br> <br>Yes.<br/><br/>{B}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<head><title>Tab</title><style>p{}</style><script>x="</p><p>no"</script></head>'
    page = f"<!DOCTYPE html><html>{head}<body><!-- <p>no</p> -->{LAYOUTS[layout]}</body></html>"
    assert extract_article(page) == f"Title\n{A}\nYes.\n{B}"


def test_preserves_lists_quotes_tables_and_links_in_article():
    page = (
        f"<div><p>{A}</p><h2>Part</h2><ul><li>one<li>two</ul><blockquote><p>{C}</p></blockquote>"
        '<table><tr><td>1<td>2</table><p><a href="/x">A whole line of link</a></p></div>'
    )
    assert (
        extract_article(page) == f"{A}\nPart\none\ntwo\n{C}\n1\n2\nA whole line of link"
    )


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = (
        "<p>\n a &amp;amp; b&#33; &lt;i&gt; un<i>broken</i>,\t caf&eacute;<br>end </p>"
    )
    assert extract_article(page) == "a &amp; b! <i> unbroken, café end"


@pytest.mark.parametrize(
    "page",
    ["", "<html>", f"<nav>{NOISE}</nav><footer>{NOISE}</footer>", f"<ul>{LINKS}</ul>"],
)
def test_returns_empty_string_when_page_has_no_article(page):
    assert extract_article(page) == ""


def test_parses_deeply_nested_and_long_pages_without_truncation():
    assert extract_article("<div>" * 50_000 + A) == A
    assert extract_article("<p><b>word</i>" * 50_000) == "\n".join(["word"] * 50_000)


TAGS = "a article b br div form h1 li main nav p script svg table td title".split()
MARKUP = [
    template.format(tag)
    for tag in TAGS
    for template in ("<{}>", "</{}>", "<{} hidden>", "<{}/>")
]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*MARKUP, "<![x", "<!--", "&#x110000;", "<", ">", "text, "])
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    text = extract_article("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_edge_case_rows(spark):
    pages_df = make_corpus_df(
        spark,
        [(i, "old", text and f"<p>{text}") for i, text in make_edge_case_rows()],
        "html",
    )
    extracted_df = extract_main_text(pages_df)
    expected = [
        (i, " ".join((text or "").split())) for i, text in make_edge_case_rows()
    ]
    assert_same_rows(collect_tuples(extracted_df, "doc_id", "text"), expected)
    assert_preserves_columns(extracted_df)
