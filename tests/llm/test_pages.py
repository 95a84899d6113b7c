"""Tests for main-text extraction: HTML parsing, tree decoding and accuracy on held-out pages."""

import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelmart.llm.pages.dom import parse_pages
from reelmart.llm.pages.extraction import (
    decode_tree,
    extract_main_text,
    train_extractor,
)
from reelmart.llm.pages.features import compute_node_features
from reelmart.llm.pages.layouts import generate_synthetic_pages
from reelmart.llm.recipe import read_corpus_table
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows

# These pages, including the reader comments, are fictional test data.
TITLE = "Harbour bridge reopens after repairs"
FIRST_PARAGRAPH = "The harbour bridge carried traffic again on Monday, eleven months after engineers found cracks in two piers."
SECOND_PARAGRAPH = "Buses return to their usual routes next week. The council expects the final bill to stay within its budget."
THIRD_PARAGRAPH = "Cyclists get a lane of their own, and the footpath on the seaward side is now twice as wide as it was before."
READER_COMMENT = (
    "I have crossed that bridge every day for thirty years, and nobody ever asked the people who live here. "
    * 2
)
READER_COMMENT_HTML = (
    f"<div><div><a href=/u>reader</a> today</div><p>{READER_COMMENT}</p></div>"
)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/sport>Sport</a></ul>"
LAYOUTS = {
    "bare": ARTICLE_HTML,
    "semantic": f"""<header><h1>The Courier</h1><p>News since 1901</p></header><nav>{NAV_LINKS_HTML}</nav>
        <div class="cookie-notice"><p>We use cookies to improve this site and to measure how it is used.</p></div>
        <main><article>{ARTICLE_HTML}</article>
        <section id=comments><h2>2 comments</h2><div><p>{READER_COMMENT}</p></div><div><p>{READER_COMMENT}</p></div></section></main>
        <aside><h3>About us</h3><p>{READER_COMMENT}</p></aside><footer><p>All rights reserved.</p></footer>""",
    "clutter inside": f"""<nav>{NAV_LINKS_HTML}</nav><article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot">Fresh fish delivered to your door every morning, now at half price.</div><p>{SECOND_PARAGRAPH}</p>
        <aside><p>Read our guide to the city's seven bridges and their long history.</p></aside><p>{THIRD_PARAGRAPH}</p>
        <form><p>Get the news by mail.</p><input><button>Go</button></form><footer>Filed under transport</footer>
        <div class="comments"><p>{READER_COMMENT}</p><p>Well said.</p></div></article>""",
    "named boxes": f"""<div class="page has-sidebar"><div id=masthead>The Courier</div><div id=mainNav>{NAV_LINKS_HTML}</div>
        <div id=content><div class=post><h1>{TITLE}</h1><div class="entry-content"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>{THIRD_PARAGRAPH}</div>
        </div><div class=commentList><div class=comment><b>reader</b><p>{READER_COMMENT}</p></div></div></div>
        <div class=sidebar><p>{READER_COMMENT}</p></div><div id=footer>All rights reserved.</div></div>""",
    "nameless boxes": f"""<div class=a1>{NAV_LINKS_HTML}</div><div class=b2><div class=c3>{ARTICLE_HTML}</div>
        <div class=d4><h3>Readers say</h3>{READER_COMMENT_HTML * 3}</div>
        </div><div class=e5>All rights reserved. <a href=/terms>Terms</a></div>""",
    "line breaks": f"""<div id=topnav><a href=/>Home</a> | <a href=/news>News</a></div>
        <div class=cookiebar>{READER_COMMENT}</div><div><h2>{TITLE}</h2>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br> <br>{THIRD_PARAGRAPH}</div>
        <div id=sitefooter>All rights reserved.</div>""",
    "one form": f"""<form id=all><div class=menu>{NAV_LINKS_HTML}<input></div><div class="layout with-sidebar">
        <div role=main>{ARTICLE_HTML}</div><div role=complementary><p>{READER_COMMENT}</p></div></div></form>""",
    "two parts": f"""<nav>{NAV_LINKS_HTML}</nav><main><h1>{TITLE}</h1><div class=story-body><p>{FIRST_PARAGRAPH}</div>
        <div class=sponsored><p>{READER_COMMENT}</div><div class=story-body><p>{SECOND_PARAGRAPH}<p>{THIRD_PARAGRAPH}</div>
        <div class=related><h2>Read on</h2>{NAV_LINKS_HTML}</div></main>""",
    "long discussion": f"""<div class=top>{NAV_LINKS_HTML}</div><div id=x>{ARTICLE_HTML}</div>
        <div id=responses>{f"<article><header>reader</header><p>{READER_COMMENT}<p>{READER_COMMENT}</article>" * 40}</div>""",
    "misleading classes": f"""<site-header>{NAV_LINKS_HTML}</site-header><article class="post tag-social category-ads">
        <h1 class=page-header>{TITLE}</h1><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div><div>{THIRD_PARAGRAPH}</div></article>
        <site-footer>{READER_COMMENT}</site-footer>""",
    "nameless clutter": f"""<div>{NAV_LINKS_HTML}</div><div>{READER_COMMENT}</div><article>{ARTICLE_HTML}</article>
        <div><p>{READER_COMMENT}<p>{READER_COMMENT}<p>{READER_COMMENT}</div><div>All rights reserved.</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td><a href=/>Advertise with us</a></table><div>{NAV_LINKS_HTML}</div>",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_synthetic_pages(spark))


def _extract_texts(spark, model, rows):
    pages_df = documents(spark, rows, "page_id string, html string").selectExpr(
        "*", "'old' AS text"
    )
    return collect_sorted_rows(extract_main_text(pages_df, model), "page_id", "text")


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp; b&#33; &eacute;\n\t<b>c</b>d<br>e <p>f", ["a & b! é cd e", "f"]),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c -->a",
            ["a"],
        ),
        (
            "<div>a<p>b</p>c<hr>d</div><ul><li>e<li>f</ul>",
            ["a", "b", "c", "d", "e", "f"],
        ),
        (
            "<p>a<span hidden><span>x</span>y</span>b</p><div style='display: none'><p>z</div>",
            ["ab"],
        ),
        ("a<br/>b<br> <br>c<p><my-name>d</my-name> e", ["a b", "c", "d e"]),
        ("<p>a <i title='x>b<p>c <i id=\"y>d", ["a b", "c d"]),
        ("<b><p>a</b>b</p></div></p><p> </p>", ["ab"]),
    ],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert list(filter(None, parse_pages([page]).texts)) == blocks


@pytest.mark.parametrize("opening", ["<a ", "<!--", '<a x="', "</"])
def test_drops_unterminated_markup(opening):
    page = f"a &#{'9' * 5_000}; &#{'0' * 5_000}98; R&D"
    forest = parse_pages([page, page + opening * 100_000])
    assert list(filter(None, forest.texts)) == ["a \N{REPLACEMENT CHARACTER} b R&D"] * 2


_HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> <h1> </h2> <svg> </svg> <x-y> <![ <!-- < &# &#1; &nbsp; x".split()


@given(
    st.lists(
        st.lists(st.sampled_from(_HTML_FRAGMENTS)).map("".join), min_size=1, max_size=3
    )
)
def test_arbitrary_markup_parses_to_tree_with_text_in_leaves(pages):
    forest = parse_pages(pages)
    is_leaf = (forest.end == np.arange(len(forest.end)) + 1) & (forest.depth > 0)
    assert len(forest.pages()) == len(pages)
    assert is_leaf.tolist() == list(map(bool, forest.texts))
    assert np.isfinite(compute_node_features(forest)).all()


def test_decoder_finds_highest_scoring_consistent_labeling():
    forest = parse_pages(
        ["<div><p>a</p><div><p>b</p><p>c</p></div></div><ul><li>d<li>e</ul>"]
    )
    nodes = range(len(forest.parent))
    children = [
        [child for child in nodes[1:] if forest.parent[child] == node] for node in nodes
    ]
    valid_labelings = [
        labels
        for labels in itertools.product((False, True), repeat=len(nodes))
        if all(
            forest.texts[node]
            or labels[node] == any(labels[child] for child in children[node])
            for node in nodes
        )
    ]
    for log_odds in np.random.default_rng(0).normal(size=(200, len(nodes))):
        assert tuple(decode_tree(forest, log_odds)) == max(
            valid_labelings, key=log_odds.dot
        )


def test_extracts_article_from_handwritten_layouts(spark, model):
    expected_text = "\n\n".join(
        [TITLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH]
    )
    assert dict(_extract_texts(spark, model, list(LAYOUTS.items()))) == dict.fromkeys(
        LAYOUTS, expected_text
    )


def test_high_precision_and_recall_on_held_out_layouts(spark, model):
    pairs = collect_sorted_rows(
        extract_main_text(generate_synthetic_pages(spark, 400, seed=99), model),
        "text",
        "main_text",
    )
    actual, expected = (
        {block for pair in pairs for block in pair[i].split("\n\n")} for i in (0, 1)
    )
    assert len(actual & expected) / max(len(actual), len(expected)) > 0.98


def test_extracts_exact_article_text_from_sample_pages(spark, model, sample_data):
    for page, text in collect_sorted_rows(
        extract_main_text(read_corpus_table(spark, sample_data, "pages"), model),
        "html",
        "text",
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        )
        assert text == "\n\n".join(filter(None, blocks))


def test_handles_edge_case_rows(spark, model):
    paragraphs = [f"{FIRST_PARAGRAPH} {i}" for i in range(6_000)]
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1><p>{'<p>'.join(paragraphs)}</article>"
    rows = [
        (None, None),
        ("a", ""),
        ("b", f"<p>{FIRST_PARAGRAPH}"),
        ("b", f"<p>{FIRST_PARAGRAPH}"),
        ("c", long_page),
    ]
    rows += [("d", "<div>" * 5_000 + FIRST_PARAGRAPH), ("e", "<script>x</script>")]
    rows += [("f", f"<nav>{NAV_LINKS_HTML}</nav><footer>x</footer>")]
    expected = [
        "",
        "",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        "\n\n".join([TITLE, *paragraphs]),
        FIRST_PARAGRAPH,
        "",
        "",
    ]
    assert [text for _, text in _extract_texts(spark, model, rows)] == expected
    assert _extract_texts(spark, model, []) == []
