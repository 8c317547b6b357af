"""Test HTML extraction against the standard library parser, and the block labeller on unseen pages."""

import re
from html.parser import HTMLParser

import numpy as np
import pytest

from idloom.functions.frames import create_local_df
from idloom.llm import block_labeller, jobs
from idloom.llm.html_blocks import extract_leaf_blocks
from idloom.llm.html_extraction import (
    extract_block_features,
    extract_main_text,
    fit_block_labeller,
    predict_main_texts,
)
from idloom.llm.page_examples import generate_synthetic_pages
from tests.llm.support import assert_gradients, collect_by_id, read_sample_column

# Synthetic news page.
NEWS_HTML = """<html><head><title>Site</title></head><body class="has-sidebar">
<div id="cookie-notice">We use cookies. <button>Fine</button></div>
<header><h1>The Daily Example</h1><nav><a href="/">Home</a> <a href="/x">News</a></nav></header>
<main><article><header><h1>Rivers &amp; lakes</h1></header>
<p>The river ro<b>se</b> by two
   metres,<br>said <a href="/y?a>b">the keeper</a>.<p>It fell&nbsp;again.</p>
<div class="ad-slot">Buy boats now.</div><ul><li>North<li>South</ul>
<form><label>Your address</label><input name="q"></form><p hidden>Unseen.</p><p>The end.</p></article>
<section id="comments"><h3>Comments</h3><article><p>What a long and thoughtful story this is.</p></article></section>
</main><aside><p>Most read this week.</p></aside><footer>All rights reserved.</footer>"""


class ArticleReader(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.inside, self.parts = False, []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.inside |= tag == "article"
        self.parts.append("" if tag in ("a", "b") else " ")

    def handle_endtag(self, tag):
        self.inside &= tag != "article"
        self.parts.append("" if tag in ("a", "b") else " ")

    def handle_data(self, data):
        self.parts.append(data * self.inside)


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_block_labeller(create_local_df(spark, [], "html string"))


@pytest.mark.parametrize(
    "html, texts",
    [
        ("a < b <3 &lt;p&gt; &amp;amp; &#x1F600; &copy", ["a < b <3 <p> &amp; 😀 ©"]),
        ("<p>a<!-- <p>x -->b<SCRIPT>if (a<b) '</p>'</SCRIPT >c<style>p{}", ["abc"]),
        (
            "<div>a<p>b<div>c</div>d</span></p></div>e<a href='",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<svg/>a<noscript><p>b</p></noscript><i style='display: none'>c</i>d<!-- e",
            ["a", "d"],
        ),
        (f"&#{'9' * 5000};", [chr(0xFFFD)]),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
    ],
    ids=["references", "raw text", "stray tags", "hidden", "endless number", "deep"],
)
def test_extract_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_sample_pages_match_stdlib_parser(spark, sample_dir):
    pages = read_sample_column(sample_dir, "pages", "html")
    expected = {
        page_id: " ".join("".join(ArticleReader(html).parts).split())
        for page_id, html in pages.items()
    }
    rows = collect_by_id(jobs.page_texts(spark, sample_dir), "page_id")
    assert {page_id: (row.text, row.n_chars) for page_id, row in rows.items()} == {
        page_id: (t, len(t)) for page_id, t in expected.items()
    }


def test_handles_unseen_layout_and_edge_case_pages(spark, labeller):
    htmls = [
        NEWS_HTML,
        None,
        "",
        "<p>",
        "<nav>Home</nav>",
        f"<article>{'<p>Again.' * 20_000}<p>😀</article>",
    ]
    pages_df = create_local_df(
        spark, list(enumerate(htmls)), "page_id long, html string"
    )
    rows = collect_by_id(extract_main_text(pages_df, labeller), "page_id")
    expected_text = "Rivers & lakes The river rose by two metres, said the keeper. It fell again. North South The end."
    assert rows[0].text == expected_text
    assert [rows[page_id].n_chars for page_id in range(1, 6)] == [0, 0, 0, 0, 140_001]


@pytest.mark.parametrize(
    "layout",
    [
        '<nav><a>Home</a></nav><article class="post tag-social category-search">{}</article><footer>Ours.</footer>',
        '<article>{}<div class="advert no-print"><p>Buy our boats before the winter comes.</p></div></article>',
        '<form id="page"><nav><a>Home</a></nav><div id="content">{}</div><footer>Ours.</footer></form>',
        '<div class="page with-sidebar"><article>{}</article><div class="sidebar"><p>Most read.</p></div></div>',
    ],
    ids=["topic classes", "negated class", "page in a form", "wrapper"],
)
def test_extracts_main_text_despite_misleading_markup(labeller, layout):
    html = layout.format(
        "<h1>Floods</h1><p>The river rose by two metres.</p><p>It fell again on the next day.</p>"
    )
    assert predict_main_texts(labeller, [html]) == [
        "Floods The river rose by two metres. It fell again on the next day."
    ]


def test_form_only_page_has_no_main_text(labeller):
    assert predict_main_texts(
        labeller, ["<main><form><p>Please sign in to go on.</p></form></main>"]
    ) == [""]


def test_detects_article_from_context_without_semantic_markup(labeller):
    htmls = generate_synthetic_pages(200, seed=5)
    tag_pattern = r'(?<=[</])(article|main|aside|dialog|footer|form|header|menu|nav|div)( class="[^"]*")?(?=>)'
    original_features, _ = extract_block_features(
        [extract_leaf_blocks(html) for html in htmls]
    )
    features, offsets = extract_block_features(
        [extract_leaf_blocks(re.sub(tag_pattern, "div", html)) for html in htmls]
    )
    assert not features[:, :2].any()
    assert (
        (block_labeller.predict_logits(labeller, features, offsets) > 0)
        == (original_features[:, 0] > 0)
    ).mean() > 0.93


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12, 5))
    offsets = np.array([0, 3, 3, 10, 12])
    labels = rng.random(12) < 0.5
    assert_gradients(
        block_labeller.init_weights(rng, 5),
        lambda weights: block_labeller.predict_logits(weights, features, offsets),
        lambda weights: block_labeller.compute_gradients(
            weights, features, offsets, labels
        ),
        labels,
    )
