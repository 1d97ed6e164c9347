"""Tests for main-text extraction from HTML. All pages here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stancetide.llm import queries
from stancetide.llm.html_extraction import extract_main_text, extract_page_text
from tests.comparing import collect_sorted_rows

TITLE = "Harbour reopens"
ARTICLE_PARAGRAPHS = [
    "The harbour reopened on Monday, after three weeks of repairs. Boats queued, then sailed.",
    "Yes.",
    "Fishers, who had lost a month, welcomed the news. Some, however, want a higher sea wall.",
]
PARAGRAPHS_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS)
BODY_HTML = f"<h1>{TITLE}</h1>{PARAGRAPHS_HTML}"
LINKS_HTML = (
    "<ul>"
    + "<li><a href='/x'>Another story, well worth reading.</a></li>" * 9
    + "</ul>"
)
COMMENT_TEXT = (
    "Well, I never. This is long, wordy, and full of commas, stops, and opinions. " * 3
)
COOKIE_NOTICE = "We use cookies."

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1></header><nav>{LINKS_HTML}</nav><main><article>
        <header><h1>{TITLE}</h1><p class=byline>By A. Writer</header>{PARAGRAPHS_HTML}
        <footer>Filed under boats.</footer></article><section id=comments>
        {f"<article><p>{COMMENT_TEXT}</article>" * 9}</section></main><aside>{COMMENT_TEXT}</aside>""",
    "classes": f"""<div class="page has-sidebar"><div id=cookieNotice>{COMMENT_TEXT}</div>
        <div class=content>{BODY_HTML}<div class="ad-slot">{COMMENT_TEXT}</div>{LINKS_HTML}
        <form><label>Join us, today.</label><button>Go</button></form></div>
        <div class=side_bar><p>{COMMENT_TEXT}</div></div>""",
    "no names at all": f"""<div><div>{LINKS_HTML}</div><div>{BODY_HTML}</div>
        <div><p>About us</p><p>{COOKIE_NOTICE}</p></div></div><div>{COOKIE_NOTICE}</div>""",
    "meaningless names": f"""<div class=x1>{LINKS_HTML}</div><div class=qa>{BODY_HTML}</div>
        <div class=zz>{f"<div class=k><div>Reader</div><p>{COMMENT_TEXT}</div>" * 12}</div>""",
    "nameless comments": f"""<div><div>{BODY_HTML}</div>
        <div>{f"<div><p>Reader</p><p>{COMMENT_TEXT}</p></div>" * 12}</div></div>""",
    "no headline tag": f"""<div class=a>{LINKS_HTML}</div><div class=b><h2>{TITLE}</h2>{PARAGRAPHS_HTML}</div>
        <div class=c><h2>Weather</h2><p>Rain, mostly</p></div>""",
    "headline apart": f"""<div><div class=t><h1>{TITLE}</h1></div><div class=b>{PARAGRAPHS_HTML}</div>
        <div class=c><h2>Weather</h2><p>Rain, mostly</p></div></div>""",
    "site name as headline": f"""<div class=t><h1><a href=/>The Daily</a></h1>{LINKS_HTML}</div>
        <div class=b><h2>{TITLE}</h2>{PARAGRAPHS_HTML}</div><div>{COOKIE_NOTICE}</div>""",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{BODY_HTML}<tr><td>{COOKIE_NOTICE}</table>",
    "line breaks": f"<div>{LINKS_HTML}</div><div>{'<br><br>'.join([TITLE, *ARTICLE_PARAGRAPHS])}</div>",
    "flat": f"{LINKS_HTML}{BODY_HTML}<div>{COOKIE_NOTICE}</div>",
    "form around all": f"<form><div class=menu>{LINKS_HTML}</div><div>{BODY_HTML}</div></form>",
    "unclosed menu": f"<nav>{LINKS_HTML}<a name=top><article>{BODY_HTML}</article><footer>{COMMENT_TEXT * 3}",
    "nested articles": f"<article>{BODY_HTML}<div><article>{COMMENT_TEXT * 3}</article></div></article>",
    "story in parts": f"""<div class=post><h1>{TITLE}</h1><div class=lead>{ARTICLE_PARAGRAPHS[0]}</div>
        <div class=k><p>{ARTICLE_PARAGRAPHS[1]}</div><div class=j><p>{ARTICLE_PARAGRAPHS[2]}</div></div><p>{COOKIE_NOTICE}""",
    "unclosed": f"""<head><title>Site</title><script>let a = "<p>x, y.</p>"</script><body>
        <article><h1>{TITLE}</h1><p><b>{"<p>".join(ARTICLE_PARAGRAPHS)}<p hidden>{COMMENT_TEXT}</p>
        <!-- {COMMENT_TEXT} --><a href="/cut""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == [
        TITLE,
        *ARTICLE_PARAGRAPHS,
    ]


def test_smoothing_keeps_short_article_blocks():
    short_blocks = "<h2>Costs</h2><ul><li>Wall<li>Pier</ul><table><tr><td>12<td>7</table><pre>a  b</pre>"
    page = f"<div>{PARAGRAPHS_HTML}{short_blocks}</div><div><h2>Elsewhere</h2><ul><li>Tea<li>Cake</ul></div>"
    assert extract_page_text(page).split("\n") == [
        *ARTICLE_PARAGRAPHS,
        "Costs",
        "Wall",
        "Pier",
        "12",
        "7",
        "a b",
    ]


def test_decodes_entities_and_normalizes_whitespace():
    page = "<p> Fish &amp;\n\t<i>ch</i>ips&nbsp;&#8211; &lt;b&gt; <a>caf&eacute;</a> &amp;amp;"
    assert extract_page_text(page) == "Fish & chips – <b> café &amp;"


FRAGMENTS = """<p> </p> <div> </div> <a> </a> <h1> <li> <nav> <article> <main> <form> <svg> <script>
    </body> <br/> <![x <!-- &#x110000; &#0 < text, . <span""".split()


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        line == line.strip()
        for line in extract_page_text("".join(fragments)).split("\n")
    )


def test_query_extracts_articles_from_sample_pages(spark, corpus_dir, corpus_sql):
    expected = []
    for page_id, url, page in collect_sorted_rows(corpus_sql("SELECT * FROM pages")):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, corpus_dir)) == expected


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS_HTML}</nav><footer>{COMMENT_TEXT}</footer>", ""),
        ("just 😀 text", "just 😀 text"),
        (
            "<div class=a>One tie.</div><div class=b>Two tie.</div>",
            "One tie.\nTwo tie.",
        ),
        ("<div>" * 20_000 + "Deep.", "Deep."),
        ("<p>Again." * 20_000, "\n".join(["Again."] * 20_000)),
        (f"Huge &#{'9' * 5000}; number", "Huge � number"),
    ] * 2
    rows = [(None, page, "mine", expected) for page, expected in cases]
    pages_df = spark.createDataFrame(
        rows, "page_id long, html string, text string, expected string"
    )
    actual_rows = extract_main_text(pages_df).collect()
    assert [(row.text, row.n_chars) for row in actual_rows] == [
        (text, len(text)) for _, text in cases
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
