"""Tests for main text extraction from HTML. All pages are synthetic."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from blotter.llm import extraction, queries
from blotter.llm.dom import parse
from blotter.llm.layouts import generate_annotated_page
from blotter.llm.node_classifier import NodeClassifier
from blotter.llm.node_features import DomForest
from tests.llm.corpus import documents, sort_rows, prose

SCHEMA = "page_id long, url string, html string"
FIRST, SECOND, THIRD, NOISE = (f"{prose(seed, 45)}." for seed in range(4))
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{index}">Link {index}</a>' for index in range(6))
    + "</ul>"
)
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}<p>{SECOND}<h2>More</h2><p>{THIRD}</p>"
HANDWRITTEN_PAGES = [
    f"""<header><h1><a href="/">Site</a></h1><nav>{LINKS_HTML}</nav></header><div id="cookieBar"><p>{NOISE}</div>
    <main><article>{ARTICLE_HTML}<section id="comments"><h3>3 comments</h3><article><p>{NOISE} {NOISE}</article></section>
    </article></main><aside><p>{NOISE}</p></aside><footer><p>{NOISE}</footer>""",
    f"""<div class="page has-sidebar"><div class="top-menu">{LINKS_HTML}</div><div class="post-body">{ARTICLE_HTML}
    <div class="ad-slot">{NOISE}</div></div><div class="sidebar"><p>{NOISE}</div>
    <form><p>Sign up for our news.<input><button>Go</button></form></div><div id="footer">All rights reserved.</div>""",
    f"<div><div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div></div><div>© 2020 Example</div></div>",
    f'<table><tr><td class="nav">{LINKS_HTML}<td>{ARTICLE_HTML}</table><p class="copyright">© 2020 Example',
    ARTICLE_HTML,
]


def blocks(html):
    return [node.text for node in parse(html) if node.text]


@pytest.fixture(scope="module")
def pages(spark, small_tables):
    return queries.read_corpus_table(spark, small_tables, "pages")


@pytest.fixture(scope="module")
def model(pages):
    return extraction.fit_extractor(extraction.generate_training_pages(pages))


def test_parser_decodes_entities_and_tolerates_malformed_html():
    html = """<title>No</title><script>a = "</p>no";</script><style>no{}</style><![odd]><!-- no --></div>
    <p> A&amp;B&#x21;\n <b>bo<i>ld<br>text<p hidden>No</p>loose<br> <br>parts<ul><li>one<li>two</b> too</ul><p>open"""
    assert blocks(html) == [
        "A&B! bold text",
        "loose",
        "parts",
        "one",
        "two too",
        "open",
    ]


def test_decode_finds_optimal_consistent_labeling():
    forest = DomForest(
        [parse("<div><p>a<p>b</div><ul><li>c</ul>"), parse(""), parse("d")]
    )
    labelings = np.array(list(product([False, True], repeat=len(forest.nodes))))
    consistent = labelings[(labelings <= labelings[:, forest.parent]).all(axis=1)]
    for log_odds in np.random.default_rng(0).normal(size=(50, len(forest.nodes))):
        assert np.array_equal(
            forest.decode(log_odds), consistent[(consistent @ log_odds).argmax()]
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4000, 8), np.float32)
    labels = (features[:, 0] > 0.25) ^ (features[:, 1] > 0.75)
    classifier = NodeClassifier.fit(features[:3000], labels[:3000])
    assert np.mean((classifier.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.96


def test_accuracy_on_held_out_layouts(model):
    forest = DomForest(
        [
            parse(generate_annotated_page(prose(seed, 300).split(), f"held out {seed}"))
            for seed in range(150)
        ]
    )
    predictions = forest.decode(model.log_odds(forest.features()))
    assert np.mean((predictions == forest.labels())[forest.is_text]) > 0.98


@pytest.mark.parametrize(
    "html",
    HANDWRITTEN_PAGES,
    ids=["semantic", "classes", "bare", "table", "story_only"],
)
def test_extracts_article_from_handwritten_layouts(model, html):
    assert extraction.predict_main_texts([html], model) == [
        "\n".join(blocks(ARTICLE_HTML))
    ]


def test_extracts_exact_article_text_from_sample_pages(pages, model):
    def get_article_text(html):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<[^>]*>", "", part)).split())
                    for part in parts
                ),
            )
        )

    expected = [
        (page_id, url, get_article_text(html)) for page_id, url, html in pages.collect()
    ]
    assert sort_rows(extraction.extract_main_text(pages, model).collect()) == sort_rows(
        expected
    )


def test_handles_null_empty_long_and_deeply_nested_pages(spark, model):
    long_page = f"<nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}{f'<p>{FIRST}' * 5000}</article>"
    deep_page = f"{'<div>' * 3000}<article>{ARTICLE_HTML}"
    text_by_html = {
        None: "",
        "": "",
        long_page: "\n".join(blocks(long_page)[6:]),
        deep_page: "\n".join(blocks(ARTICLE_HTML)),
    }
    edge_case_df = documents(
        spark, [(None, None, html) for html in text_by_html] * 2, SCHEMA
    ).selectExpr("*", "1 AS text")
    actual = extraction.extract_main_text(edge_case_df, model).collect()
    assert sort_rows(actual) == sort_rows(
        [(None, None, text) for text in text_by_html.values()] * 2
    )


def test_empty_table(spark):
    empty_df = documents(spark, [], SCHEMA)
    extractor = extraction.fit_extractor(
        extraction.generate_training_pages(empty_df, n_pages=3)
    )
    assert extraction.extract_main_text(empty_df, extractor).isEmpty()
