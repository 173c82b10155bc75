"""Tests for HTML parsing, score tree decoding and main text extraction. The hand-written pages are fictional."""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from itertools import product

import pytest

from tests.llm.corpus import generate_text, collect_row_counts, with_conflicting_columns
from tierlake.llm.dom import Dom
from tierlake.llm.html_extraction import (
    decode,
    default_extractor,
    extract_main_text,
    predict_main_texts,
)
from tierlake.llm.queries import page_texts
from tierlake.llm.tables import read_table
from tierlake.sources.small_lists import create_local_df

ARTICLE_LINES = [
    "The harbour reopens",
    "After three weeks of repairs, the first ferries left the harbour on Monday, carrying cars, post and bread.",
    "It rained.",
    "The harbour master said that the new pier will last for fifty years, and thanked the town for its patience.",
]
TITLE = f"<h1>{ARTICLE_LINES[0]}</h1>"
BODY = "".join(f"<p>{line}</p>" for line in ARTICLE_LINES[1:])
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/c">Contact us</a></li></ul>'
READER_COMMENT = "<p>I took that ferry every day for twenty years, and I must say that the old pier was nicer to look at.</p>"

PAGES = {
    "semantic": f"""<header><h1>Daily Tide</h1><nav>{MENU}</nav></header><main><article>{TITLE}{BODY}</article>
        <section id="comments"><h2>Comments</h2>{f"<article>{READER_COMMENT}</article>" * 9}</section></main>
        <aside>{READER_COMMENT}</aside><footer>Printed by the sea.</footer>""",
    "named": f"""<body class="has-sidebar"><div class="cookie-banner">We use cookies. <button>OK</button></div>
        <div id="topNav">{MENU}</div><div id="wrap"><div class="post-body">{TITLE}{BODY}</div>
        <div class="sidebar">{READER_COMMENT}</div></div><div class="comments"><div class="content">{READER_COMMENT}</div></div>""",
    "clutter inside": f"""<article><header>{TITLE}</header><div class="ad-slot">Buy a boat today.</div>{BODY}
        <form><label>Your address</label><input></form><p style="display: none">Unseen words.</p>
        <aside>{MENU}</aside><div class="comment">{READER_COMMENT}</div></article>""",
    "unnamed": f"<div>{MENU}</div><div><div>{TITLE}{BODY}</div><div>{MENU}</div></div><div>Printed by the sea.</div>",
    "unnamed comments": f"""<div class="a1">{MENU}</div><div class="a2">{TITLE}{BODY}</div>
        <div class="a3">{f"<div><a href='/u'>Sam</a>{READER_COMMENT}</div>" * 4}</div><div>Printed by the sea.</div>""",
    "table": f"<table><tr><td>{MENU}<td>{TITLE}{BODY}<tr><td>Printed by the sea.</table>",
    "within a form": f"<form><div class=menu>{MENU}</div><div id=content>{TITLE}{BODY}</div></form>",
    "bare": TITLE + BODY,
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    assert predict_main_texts(default_extractor(), [PAGES[layout]]) == [
        "\n".join(ARTICLE_LINES)
    ]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<P title='a>b'>one \n t<b>w</b>o<p>3 < 4 &amp;&nbsp;&#x41;&lt;i&gt;",
            ["one two", "3 < 4 & A<i>"],
        ),
        (
            'a<script>"</p>"</SCRIPT><!-- <p> -->b<svg/>c<br>d</div>e<style>never closed',
            ["abc", "de"],
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul><!-- never closed <p>e",
            ["a", "b", "c", "d"],
        ),
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert [text for text in Dom([markup]).texts if text] == blocks


def test_decode_finds_highest_scoring_valid_selection():
    rng = random.Random(1)
    for _ in range(50):
        parents, scores = [rng.randrange(node or 1) for node in range(9)], [
            rng.gauss(0, 1) for _ in range(9)
        ]
        masks = [[True, *rest] for rest in product([False, True], repeat=8)]
        valid_masks = [
            mask
            for mask in masks
            if all(mask[parent] >= keep for parent, keep in zip(parents, mask))
        ]
        assert decode(parents, scores) == max(
            valid_masks, key=lambda mask: sum(s for s, k in zip(scores, mask) if k)
        )


def test_handles_edge_case_pages(spark):
    paragraphs = [" ".join(generate_text(seed, 40).split()) for seed in range(4000)]
    cases = [
        (None, ""),
        ("", ""),
        ("Just a few plain words.",) * 2,
        (f"<nav>{MENU}</nav>", ""),
        ("<a " * 50_000, ""),
    ]
    cases += [("<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs))]
    cases += [
        ("<div>" * 5000 + f"<article>{TITLE}{BODY}", "\n".join(ARTICLE_LINES))
    ] * 2
    rows = [(markup, "old") for markup, _ in cases]
    pages = with_conflicting_columns(
        create_local_df(spark, rows, "html string, text string")
    )
    assert collect_row_counts(extract_main_text(pages), "text", "n_chars") == Counter(
        (text, len(text)) for _, text in cases
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, medium_data):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", markup, re.S)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = Counter(
        (row.page_id, extract_article(row.html))
        for row in read_table(spark, medium_data, "pages").collect()
    )
    assert (
        collect_row_counts(page_texts(spark, medium_data), "page_id", "text")
        == expected
    )
