"""Tests for main-text extraction. All pages, ads and reader comments are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm.main_text import extract_content_blocks, extract_main_texts
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import prose, table

BLOCKS = [
    "Title",
    prose(1),
    "Short.",
    "Part two",
    "first",
    "second",
    prose(2, 90),
    "1",
    "2",
]
BLOCKS += ["x = 1", prose(3)]
ARTICLE = """<h1>{}</h1><p>{}<p>{}<h2>{}</h2><ul><li>{}<li>{}</ul><p><b>{}</b></p>
    <table><tr><td>{}<td>{}</table><div><pre>{}</pre></div><p>{}</p>""".format(*BLOCKS)
MENU = (
    "<ul>" + "".join(f"<li><a href=/{n}/>{prose(n, 2)}</a>" for n in range(9)) + "</ul>"
)
NOTICE = f"<p>{prose(4, 30)}</p>"
SMALL_PRINT = f"&copy; {prose(5, 15)}"
TEASERS = "".join(
    f"<div><a href=/>{prose(n, 4)}</a><p>{prose(n, 25)}</p></div>" for n in range(5)
)
COMMENTS = "".join(
    f"<div><div>Reader {n}</div><p>{prose(n, 50)}</p></div>" for n in range(10, 22)
)

LAYOUTS = {
    "by tag": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}
        <form><label>{NOTICE}</label></form></article><aside>{TEASERS}</aside>
        <section id=comments>{COMMENTS}</section></main><footer>{SMALL_PRINT}</footer>""",
    "by class": f"""<div class="cookieNotice">{NOTICE}</div><div class="page has-sidebar">
        <div class=text>{ARTICLE}<div class="ad slot">{NOTICE}</div><p hidden>Hidden.</div>
        <div class=sidebar>{TEASERS}</div><div class=comment-list>{COMMENTS}</div></div>""",
    "by ratios alone": f"""<div class=a>{MENU}</div><div class=b>{NOTICE}</div><div class=c>
        <div class=d>{ARTICLE}<div class=e>{prose(6, 8)}</div>{MENU}</div>
        <div class=f>{TEASERS}</div><div class=g>{COMMENTS}</div></div><p>{SMALL_PRINT}""",
    "in a table": f"""<table><tr><td>{MENU}<td>{ARTICLE}<td>{prose(6, 20)}</table>
        <center>{SMALL_PRINT}</center>""",
    "in a form": f"<form><div>{MENU}</div><div class=sidebar-left>{ARTICLE}</div></form>",
    "bare": ARTICLE,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><head><title>Tab</title><style>p {}</style></head>"
    assert extract_content_blocks(f"{head}<body>{LAYOUTS[layout]}</body>") == BLOCKS


def test_extracts_article_by_ratios_without_heading_or_semantic_markup():
    paragraphs = [
        prose(n, word_count) for n, word_count in enumerate([70, 3, 90, 50, 60])
    ]
    body = "".join(f"<div><p>{paragraph}</p></div>" for paragraph in paragraphs)
    page = f"<div>{MENU}</div><div>{body}</div><div>{NOTICE}</div><div>{TEASERS}</div>"
    assert extract_content_blocks(page) == paragraphs


@pytest.mark.parametrize(
    ("heading", "entry", "is_comment"),
    [
        ("3 Comments", "<ol><li><b>Reader</b><p>{}</ol>", True),
        ("Kommentare (3)", "<p>{}", True),
        ("Talk", "<article><b>Reader</b><p>{}</article>", True),
        ("Talk", "<div><div><a href=/u>Reader</a></div><p>{}</div>", True),
        ("Talk", "<div>Reader, <time>today</time><p>{}</div>", True),
        ("Comments on the method", "<p>{}", False),
        ("Steps", "<div><div>Next step</div><p>{}</div>", False),
        ("Tools", "<div><h3><a href=/t>Tool</a></h3><p>{}</div>", False),
    ],
)
def test_distinguishes_unlabeled_comments_from_sections_by_structure(
    heading, entry, is_comment
):
    texts = [prose(n, 90) for n in range(2, 5)]
    section = (
        f"<section><h2>{heading}</h2>{''.join(map(entry.format, texts))}</section>"
    )
    actual = extract_content_blocks(
        f"<article><h1>Title</h1><p>{prose(1)}{section}</article>"
    )
    assert actual[:2] == ["Title", prose(1)]
    assert actual[2:] == [] if is_comment else set(texts) <= set(actual)


def test_keeps_short_lead_paragraph_in_separate_container():
    lead, body = prose(1, 12), prose(2, 900)
    page = f"<article><h1>Title</h1><div class=a><p>{lead}</div><div class=b><p>{body}</div>"
    assert extract_content_blocks(page) == ["Title", lead, body]


@pytest.mark.parametrize(("body_words", "ending_words"), [(5_000, 500), (50_000, 60)])
def test_keeps_article_section_with_much_longer_sibling(body_words, ending_words):
    body = prose(1, body_words)
    ending = prose(2, ending_words)
    page = f"""<article><h1>Title</h1><section class=body><p>{body}</p></section>
        <section class=conclusion><h2>End</h2><p>{ending}</p><ul><li>last</ul>{MENU}</section>
        <div class=e>{prose(6, 8)}</div></article><div class=f><p>{prose(3, 500)}</p></div>"""
    assert extract_content_blocks(page) == ["Title", body, "End", ending, "last"]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a&amp;b &lt;p&gt; &eacute;&#233;&#xE9; &amp;amp; &no;",
            ["a&b <p> ééé &amp; &no;"],
        ),
        ("<P> a\n\t b&nbsp;c<br>d<BR/> <br>e", ["a b c d", "e"]),
        ("<p>in<i>li</i>ne <a href='x>y'>link</a> 1 < 2", ["inline link 1 < 2"]),
        (
            "<p>a<script>x = '</p><!--'</script>b<!-- <p>c -->d<svg><text>e</text></svg>",
            ["abd"],
        ),
        ("<p><b>a<p>b</b></p></p></div><h2>c</h3>d<a href=", ["a", "b", "c", "d"]),
        ("<p>kept<script>never closed<p>lost", ["kept"]),
        ("<pre><span class=comment># code</span></pre>", ["# code"]),
        (
            f"<div class=ad>{NOTICE}</div><article><header><h1>A</h1></header><p>B.",
            ["A", "B."],
        ),
        (f"<nav>{MENU}</nav><article></article><footer>{NOTICE}</footer>", []),
        (MENU, []),
        (f"&#{'9' * 5000};", ["\ufffd"]),
    ],
    ids=lambda value: value[:30] if isinstance(value, str) else "",
)
def test_handles_markup_edge_cases(html, blocks):
    assert extract_content_blocks(html) == blocks


@pytest.mark.parametrize(
    "unit", ["<div>a", "<b>a", "</x>", "<a b='", "<", "<!--", "<td><h1>&"]
)
def test_parses_pathological_html_in_linear_time(unit):
    start_time = time.process_time()
    extract_content_blocks(unit * 30_000)
    assert time.process_time() - start_time < 10


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <h1> <br> <nav> <article> <a href=x> </a> text . <".split()


@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", "\n"]), max_size=40))
@settings(max_examples=500, deadline=None, database=None)
def test_arbitrary_html_yields_nonempty_whitespace_normalized_blocks(fragments):
    assert all(
        text and text == " ".join(text.split())
        for text in extract_content_blocks("".join(fragments))
    )


def test_returns_text_for_every_input_row(spark):
    long_paragraphs = [prose(n, 500) for n in range(400)]
    pages = [(1, None, None), (None, "u", ""), *[(2, "u", "\ufeff<p>é😀<p>b")] * 2]
    pages.append((3, "u", "<p>".join(["", *long_paragraphs])))
    texts = ["", "", "é😀\n\nb", "é😀\n\nb", "\n\n".join(long_paragraphs)]
    expected = [(*page[:2], text, len(text)) for page, text in zip(pages, texts)]
    assert_rows_equal(extract_main_texts(table(spark, "pages", pages)), expected)
    assert collect_sorted_rows(extract_main_texts(table(spark, "pages", []))) == []
