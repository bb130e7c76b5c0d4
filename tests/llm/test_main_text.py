"""Tests for main text extraction, using synthetic HTML pages."""

from __future__ import annotations

import html
import math
import re
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import generate_text, count_by_columns
from trovemark.llm.html_tree import count, parse
from trovemark.llm.main_text import (
    extract_article_text,
    composite_density,
    extract_main_text,
)
from trovemark.llm.queries import page_articles

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
THIRD = generate_text(3, 4)
BODY = f"<h1>Title</h1><p>{FIRST}<p>{SECOND}</p><p>{THIRD}</p>"
LINKS = "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(10, 18))
COMMENTS = "".join(
    f"<div><a href=/u>user</a><p>{generate_text(n, 90)}</p></div>"
    for n in range(20, 25)
)
SHORT_TEXT = generate_text(30, 12)
UNTITLED = f"<div><p>Title<p>{FIRST}<p>{SECOND}<p>{THIRD}</div>"


def make_comment_thread(template: str) -> str:
    return "".join(template.format(generate_text(n, 90)) for n in range(20, 28))


LAYOUTS = {
    "semantic": f"""<head><title>Site</title><style>p{{}}</style><script>s="</p>"</script></head>
        <header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{BODY}
        <footer>{SHORT_TEXT}</footer></article><aside><p>{SHORT_TEXT}</aside></main>""",
    "named": f"""<div class="page has-sidebar"><div id="cookieNotice"><p>{SHORT_TEXT}</div>
        <div class="post">{BODY}</div><div id="comments">{COMMENTS}</div></div>""",
    "unnamed": f"""<div class="q1"><ul>{LINKS}</ul></div><div class="q2">{SHORT_TEXT}</div>
        <div class="q3">{BODY}</div><div class="q4"><p>{SHORT_TEXT} <a href=/t>terms</a></div>""",
    "unnamed_comments": f"""<div class="q1"><ul>{LINKS}</ul></div><div class="q2">{BODY}</div>
        <div class="q3"><h3>5 answers</h3>{COMMENTS}</div>""",
    "wordy_notice": f"""<div class="q1"><p>{generate_text(31, 150)}</p></div><ul>{LINKS}</ul>
        <div class="q2">{BODY}<div>Try it <a href=/buy>now</a></div></div>""",
    "site_headline": f"""<div><h1>Site</h1><p>Motto</p></div><div><h2>Title</h2><p>{FIRST}
        <p>{SECOND}<p>{THIRD}</div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>{SHORT_TEXT}</table>",
    "interrupted": f"""<div><h1>Title</h1><div class="part"><p>{FIRST}</p></div>
        <div class="ad-slot">{SHORT_TEXT}</div><div class="part"><p>{SECOND}<p>{THIRD}</div></div>""",
    "inner_noise": f"""<div><h1>Title</h1><p>{FIRST}</p><ul>{LINKS}</ul><p hidden>{SHORT_TEXT}</p>
        <p>{SECOND}<!-- note --></p><form><p>{SHORT_TEXT}</p></form><p>{THIRD}</p></div>""",
    "wrapping_form": f"<form><ul>{LINKS}</ul><div>{BODY}</div></form>",
    "own_header": f"<article><header><h1>Title</h1></header><p>{FIRST} {SECOND} {THIRD}</article>",
    "line_breaks": f"<ul>{LINKS}</ul><div>Title<br>{FIRST}<br><br>{SECOND}<br/>{THIRD}</div>",
    "boxes_as_paragraphs": f"""<article><h1>Title</h1><div>{FIRST}</div><div>{SECOND}</div>
        <div>{THIRD}</div></article>""",
    "second_level_title": f"""<div><h1><a href=/>Site</a></h1></div><div><h2>Title</h2>
        <div><p>{FIRST}<p>{SECOND}<p>{THIRD}</div></div>""",
    "listed_comments": f"{UNTITLED}<ol>{make_comment_thread('<li><b>user</b><p>{}')}</ol>",
    "comments_with_reply_links": f"{UNTITLED}<div>{make_comment_thread('<div><p>{}</p><a>Reply</a></div>')}",
    "comments_after_names": f"{UNTITLED}<div>{make_comment_thread('<div><p><a>user</a> {}</div>')}",
    "unnamed_advert": f"""<div><h1>Title</h1><p>{FIRST}</p><div>{generate_text(32, 20)} <a>Buy</a></div>
        <p>{SECOND}<p>{THIRD}</div><ul>{LINKS}</ul>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_article_text(LAYOUTS[layout]) == f"Title {FIRST} {SECOND} {THIRD}"


def test_sections_with_short_first_paragraph_are_not_treated_as_comments():
    section = f"<section><div><p>{THIRD}</div><div><p>{FIRST}</div></section>"
    page = f"<article><h1>Title</h1><div>{section * 2}</div></article>"
    assert extract_article_text(page) == f"Title {THIRD} {FIRST} {THIRD} {FIRST}"


def test_preserves_term_list_in_article():
    terms = f"<li><b>Term</b> {SECOND}" * 3
    page = f"<div><h1>Title</h1><ul>{terms}</ul></div><div><p>{SHORT_TEXT}</div><ul>{LINKS}</ul>"
    assert extract_article_text(page) == "Title" + f" Term {SECOND}" * 3


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x6F22; &amp;amp;</p>", "a&b <i> é漢 &amp;"),
        (
            "<p> un<b>bro</b>ken \n\t <a href=x>link</a></p><p>next</p>",
            "unbroken link next",
        ),
        ("no markup at all", "no markup at all"),
        ("<div><p>cut off <a href=", "cut off"),
        ("</div></p><p>1 < 2", "1 < 2"),
        (f"<nav>{SHORT_TEXT}</nav><ul>{LINKS}</ul>", ""),
        ("<![odd]><p>a &#" + "9" * 5000 + ";<!-- open", "a \ufffd"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=[
        "references",
        "inline",
        "plain",
        "cut",
        "stray",
        "furniture",
        "broken",
        "deep",
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_article_text(page) == text


@pytest.mark.parametrize(
    ("opening", "nested", "later"),
    [
        ("<ul><li><ul>", "<span>", "<li>word</li>"),
        ("<b><div>", "<span>word ", "</b>"),
        ("<a><div>", "<font>word <a>link</a>", ""),
        ("", "<div><h2><a>teaser</a></h2>", "</div>"),
    ],
)
def test_deep_nesting_cpu_time_is_comparable_to_flat_page(opening, nested, later):
    def time_extraction(page: str) -> float:
        start_time = time.thread_time()
        extract_article_text(f"<p>{FIRST}</p>{page}")
        return time.thread_time() - start_time

    flat_page = "<div><h2><a>teaser</a></h2></div>" * 20_000
    assert time_extraction(
        opening + nested * 20_000 + later * 20_000
    ) < 5 * time_extraction(flat_page)


def test_composite_density_matches_formula():
    nodes = parse(
        "<div><p>" + "x" * 90 + "</p><a>" + "y" * 10 + "</a></div><a>" + "z" * 100
    )
    count(nodes)
    base = math.log(100 / 90 * 10 + 110 / 200 * 100 + math.e)
    assert composite_density(nodes[1], nodes[0]) == pytest.approx(
        50 * math.log(10 * 2, base)
    )


def test_edge_case_rows_and_empty_table(spark):
    long_text = generate_text(5, 600_000)
    rows = [
        (1, "u", None),
        (None, None, ""),
        (2, "v", "<p>é"),
        (2, "v", "<p>é"),
        (3, "w", long_text),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    actual_df = extract_main_text(
        pages_df.withColumns({"text": F.lit(1), "n_chars": F.lit("x")})
    )
    assert count_by_columns(actual_df, "page_id", "url", "text", "n_chars") == {
        (1, "u", "", 0): 1,
        (None, None, "", 0): 1,
        (2, "v", "é", 1): 2,
        (3, "w", long_text, len(long_text)): 1,
    }
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_sample_output_matches_article_elements(spark, sample):
    actual = dict(page_articles(spark, sample).select("page_id", "text").collect())
    for page in pq.read_table(f"{sample}/pages.parquet").to_pylist():
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        assert (
            actual[page["page_id"]].split()
            == html.unescape(re.sub("<.*?>", " ", inner_html)).split()
        )
