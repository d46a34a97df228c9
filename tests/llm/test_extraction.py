"""Tests for main text extraction. All pages here, including the malformed ones, are synthetic."""

import re
from collections import Counter
from html import unescape
from itertools import product

import numpy as np
import pytest

from milepost.llm.crf import ChainCRF, marginals
from milepost.llm.extraction import (
    extract_main_text,
    label_pages,
    main_text,
    train_extractor,
)
from milepost.llm.html_blocks import parse_page
from milepost.llm.tables import PAGES
from tests.llm.corpora import with_conflicting_columns

ARTICLE = [
    "Bridge reopens after repairs",
    "The old bridge over the river opened again on Monday, after eleven months in which its deck was replaced.",
    "What comes next",
    "Short one.",
    "Buses will return to their former route next week, and the ferry that stood in for them will be sold.",
]
TITLE = f"<h1>{ARTICLE[0]}</h1>"
BODY = "<p>{1}</p><h2>{2}</h2><p>{3}<p>{4}</p>".format(*ARTICLE).replace(
    "the ferry", '<a href="/f">the ferry</a>'
)
NAV_LINKS = '<ul><li><a href="/">Home</a><li><a href="/n">Local news</a><li><a href="/s">Sport</a></ul>'
READER_COMMENT = "<p>I have crossed there every day for twenty years, and I can only say that it was about time for this.</p>"
LAYOUTS = {
    "semantic": f"<header><h1>The Courier</h1><nav>{NAV_LINKS}</nav></header><main><article><header>{TITLE}</header>{BODY}"
    f'<footer>Filed under traffic</footer></article><section id="comments"><h3>Comments</h3>'
    f"<article>{READER_COMMENT * 3}</article></section></main><aside>{READER_COMMENT}</aside><footer>{READER_COMMENT}</footer>",
    "classes": f'<div class="cookieBanner">{READER_COMMENT}</div><div id="top-menu">{NAV_LINKS}</div><div class="post">{TITLE}'
    f'<div class="ad-slot">Buy a new bicycle today.</div><div class="post-body">{BODY}</div></div>'
    f'<div class="comment-list"><div class="comment-body">{READER_COMMENT * 4}</div></div><div id="footer">{READER_COMMENT}</div>',
    "wrapper that names a sidebar": f'<div class="layout has-sidebar"><article>{TITLE}{BODY}</article>'
    f'<div class="sidebar">{READER_COMMENT}</div></div>',
    "form around everything": f'<form id="page"><div class="menu">{NAV_LINKS}</div>'
    f'<div id="content">{TITLE}{BODY}</div></form>',
    "no hints": f"<div>{NAV_LINKS}</div><div><div>{TITLE}{BODY}</div><div>{NAV_LINKS}</div></div>"
    "<div><p>© The Courier</p></div>",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{TITLE}{BODY}</table><form><p>Your address</p><button>Send</button></form>",
    "bare": TITLE + BODY,
    "wrapped paragraphs": f"{NAV_LINKS}<div>{TITLE}{''.join(f'<div><p>{text}</div>' for text in ARTICLE[1:])}</div>{NAV_LINKS}",
    "header of the post": f'<nav>{NAV_LINKS}</nav><div class="post"><div class="post-header">{TITLE}</div>{BODY}</div>',
}


@pytest.fixture(scope="module")
def model(spark, small_tables) -> ChainCRF:
    return train_extractor(label_pages(PAGES.read(spark, small_tables)))


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a <b>b</b>c\n  d<p>&lt;e&gt;&nbsp;&#233;&amp;amp;",
            ["a bc d", "<e> é&amp;"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        ("a<br>b<br> <br>c<hr>d</div></b>e", ["a b", "c", "d", "e"]),
        (
            '<p hidden>a<p style="display: none">b</p><select><option>c</select><svg/>d<script>e',
            ["d"],
        ),
        ("<div><b>" * 20_000 + "deep" + "</i>" * 20_000, ["deep"]),
    ],
    ids=["references", "not text", "breaks", "hidden", "deep"],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(20):
        scores = rng.normal(size=6)
        transitions = rng.normal(size=(2, 2))
        label_seqs = np.array(list(product((0, 1), repeat=6)))
        seq_scores = label_seqs @ scores + transitions[
            label_seqs[:, :-1], label_seqs[:, 1:]
        ].sum(axis=1)
        crf = ChainCRF(dict(zip("abcdef", scores.tolist())), transitions.tolist())
        assert crf.decode(list("abcdef")) == label_seqs[seq_scores.argmax()].tolist()
        node_marginals, transition_counts = marginals(
            scores, transitions, [np.array([i]) for i in range(1, 6)]
        )
        assert node_marginals == pytest.approx(
            np.average(label_seqs, 0, np.exp(seq_scores))
        )
        positive_pair_counts = (label_seqs[:, 1:] & label_seqs[:, :-1]).sum(axis=1)
        assert transition_counts[1, 1] == pytest.approx(
            np.average(positive_pair_counts, 0, np.exp(seq_scores))
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_model_generalizes_to_unseen_layouts(model, layout):
    assert (
        main_text(f"<html><body>{LAYOUTS[layout]}</body></html>", model).split("\n\n")
        == ARTICLE
    )


def test_extracts_articles_from_held_out_pages(spark, medium_tables, model):
    def extract_article_text(html: str) -> str:
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None, (" ".join(unescape(fragment).split()) for fragment in fragments)
            )
        )

    pages_df = PAGES.read(spark, medium_tables)
    expected = [
        (page_id, url, extract_article_text(html))
        for page_id, url, html in pages_df.collect()
    ]
    assert sorted(extract_main_text(pages_df, model).collect()) == sorted(expected)


def test_handles_edge_case_pages(spark, model):
    page = LAYOUTS["semantic"]
    long_page = f"<article>{f'<p>{ARTICLE[1]}' * 5000}"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<"),
        (3, "u", page),
        (3, "u", page),
        (4, "u", long_page),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES.schema))
    actual = Counter(
        (row.page_id, row.text)
        for row in extract_main_text(pages_df, model).filter("page_id > 0").collect()
    )
    assert actual == {
        (1, ""): 1,
        (2, ""): 1,
        (3, "\n\n".join(ARTICLE)): 2,
        (4, "\n\n".join([ARTICLE[1]] * 5000)): 1,
    }


def test_model_learns_from_manual_labels(spark):
    template = "<div>site {0}</div><pre>code {0}</pre><p>talk {0}</p>"
    rows = [(template.format(i), f"code {i}") for i in range(10)] + [
        (None, "x"),
        ("<p>x", None),
    ]
    model = train_extractor(
        spark.createDataFrame(rows, "html string, main_text string")
    )
    assert main_text(template.format(77), model) == "code 77"


def test_empty_input(spark):
    pages_df = spark.createDataFrame([], PAGES.schema)
    untrained_model = train_extractor(label_pages(pages_df))
    assert extract_main_text(pages_df, untrained_model).collect() == []
    assert main_text(BODY, untrained_model) == ""
