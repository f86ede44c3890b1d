"""Test main-text extraction on held-out layouts and handwritten pages. All pages are synthetic."""

import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelmill.llm.kernels.html_blocks import FEATURES, text_blocks
from panelmill.llm.layouts import N_PAGES, labelled_page, generate_labelled_pages
from panelmill.llm.main_text import BlockTree, extract_main_text, train_extractor
from tests.support import assert_rows, executed_plan

LABELLED_PAGE_SCHEMA = "html string, main_text string"
FIRST_PARAGRAPH = (
    "The harbour reopened on Monday after three weeks of repairs to the outer wall, which a storm breached "
    * 2
)
SECOND_PARAGRAPH = (
    "Fishing crews said they had lost most of the season, and asked the council to waive this year's fees "
    * 2
)
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><p>It was cold.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_LINES = [
    "Harbour reopens",
    FIRST_PARAGRAPH.strip(),
    "It was cold.",
    SECOND_PARAGRAPH.strip(),
]
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>All the news</a><li><a href=/sport>Sport</a></ul>"
READER_COMMENT = "I have lived here for forty years and have never once seen the council finish anything on time"
COPYRIGHT_NOTICE = "Copyright of the publisher. All rights are reserved."
MARKUP_FRAGMENTS = "< > / = \" ' <!-- & a x <p> <a> </a> <h1> <nav> </nav> <li> <article> <br> </p>".split()

PAGES = {
    "semantic": f"""<header><h1>The Gazette</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <aside><h2>About us</h2><p>{READER_COMMENT}</p></aside></main><footer><p>{COPYRIGHT_NOTICE}</p></footer>""",
    "named": f"""<body class="has-sidebar"><div id=topMenu>{NAV_LINKS_HTML}</div><div class="cookie_bar">{READER_COMMENT}</div>
        <div class=story>{ARTICLE_HTML}</div><div id=comments><p>{READER_COMMENT * 9}</p><p>{READER_COMMENT}</p></div>""",
    "unmarked": f"""<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>Replies</h3>
        <div><div>Kim</div><p>{READER_COMMENT}</p></div></div></div><div>{NAV_LINKS_HTML}<p>{COPYRIGHT_NOTICE}</p></div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}</tr><tr><td colspan=2>{COPYRIGHT_NOTICE} <a href=/>Terms</a></tr></table>",
    "in_a_form": f"<form><nav>{NAV_LINKS_HTML}</nav><div class='with-sidebar'>{ARTICLE_HTML}</div><footer>{COPYRIGHT_NOTICE}</footer></form>",
    "furniture_in_the_article": f"""<article><header><h1>Harbour reopens</h1></header><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot">{READER_COMMENT}</div><p>It was cold.<aside>{READER_COMMENT}</aside><p><span class=promo>{COPYRIGHT_NOTICE}</span>
        <p>{SECOND_PARAGRAPH}</p>{NAV_LINKS_HTML}<section class=comments><article><p>{READER_COMMENT * 9}</p></article></section></article>""",
    "linked_and_in_sections": f"""<div><p>{READER_COMMENT * 20}</p><p>{READER_COMMENT * 20}</p></div><article>
        <h1 id=social-news><a href=/>Harbour reopens</a></h1><p>{FIRST_PARAGRAPH}</p>
        <section><p><a href=/>It was cold.</a></p><p>{SECOND_PARAGRAPH}</p></section></article>""",
    "teasers": f"<article>{ARTICLE_HTML}</article><article><h2>Next story</h2><p>{READER_COMMENT}</p></article>",
}


@pytest.fixture(scope="module")
def tree(spark) -> BlockTree:
    return train_extractor(generate_labelled_pages(spark))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a <b>b</b>c\n\t&nbsp;d<p> e ", ["a bc d", "e"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9; &copy &am 1 < 2",
            ["<p> &amp; éé © &am 1 < 2"],
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A �"]),
        ("a<br>b<br> <br>c", ["a b", "c"]),
        (
            "<title>t</title><SCRIPT>x='</p><p>'</SCRIPT >a<style>p{}</style><!-- <p>b --><?c?>d<script>e",
            ["ad"],
        ),
        ('<p title="a>b" data-x=\'>\'>c</p><p class="open>d', ["c", "d"]),
        (
            "<p hidden>a<p style='display: none'>b</p><svg><path/><text>c</text></svg><button>d</button>e",
            ["e"],
        ),
        ("</div>a</b></p>b<h1>c</h2>d<div", ["a", "b", "c", "d"]),
        ("", []),
    ],
)
def test_splits_html_into_decoded_text_blocks(html, texts):
    assert text_blocks(html)[0] == texts


def test_features_include_word_count_and_link_density_of_adjacent_blocks():
    _, features = text_blocks(
        "<li><a href=/>one two</a><p>abc <a href=/>defg</a><div>x y z</div>"
    )
    assert [row[:6] for row in features] == [
        (2, 1, 0, 0, 2, 0.5),
        (2, 0.5, 2, 1, 3, 0),
        (3, 0, 2, 0.5, 0, 0),
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    texts, features = text_blocks("".join(fragments))
    assert all(text and text == " ".join(text.split()) for text in texts)
    assert [len(row) for row in features] == [len(FEATURES)] * len(texts)


@pytest.mark.parametrize(
    "piece", ["<div>x", "<b>x</i>", '<a b="', "<!--", "<", "<nav><article><h1>x"]
)
def test_parses_deeply_nested_or_malformed_markup_in_linear_time(piece):
    start_time = time.process_time()
    text_blocks(piece * 100_000)
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_every_layout(tree, layout):
    assert tree.main_texts([PAGES[layout]])[0].split("\n") == ARTICLE_LINES


@pytest.mark.parametrize("marking", range(4), ids=["unmarked", "tags", "names", "both"])
def test_block_accuracy_on_held_out_pages(tree, marking):
    is_correct = []
    for html, main_text in map(
        labelled_page, range(N_PAGES + marking, N_PAGES + 800, 4)
    ):
        texts, features = text_blocks(html)
        is_correct += list(
            tree.decide(np.array(features, float))
            == np.isin(texts, main_text.split("\n"))
        )
    # Without semantic markup, a long ad can't always be distinguished from a short article next to it.
    assert np.mean(is_correct) > (0.96 if marking else 0.92)


def test_tree_uses_adjacent_block_features_and_matches_recursive_traversal(tree):
    used_features = {
        FEATURES[feature] for feature, left in zip(tree.feature, tree.left) if left >= 0
    }
    assert {"words", "link_density"} <= used_features and any(
        name.startswith(("previous", "next")) for name in used_features
    )

    def traverse(row: tuple, node: int = 0) -> bool:
        if tree.left[node] < 0:
            return tree.keeps[node]
        return traverse(
            row,
            (
                tree.left[node]
                if row[tree.feature[node]] <= tree.threshold[node]
                else tree.right[node]
            ),
        )

    rows = [row for seed in range(40) for row in text_blocks(labelled_page(seed)[0])[1]]
    assert tree.decide(np.array(rows, float)).tolist() == list(map(traverse, rows))


def test_training_labels_determine_extracted_blocks(frame):
    train_df = frame(
        [(PAGES["semantic"], "Home\nAll  the news\nSport")] * 3
        + [(None, "x"), ("", None)],
        LABELLED_PAGE_SCHEMA,
    )
    extracted = extract_main_text(
        frame([(PAGES["named"],)], "html string"), train_extractor(train_df, min_leaf=1)
    )
    assert_rows(
        extracted.select("text", "n_chars"), [("Home\nAll the news\nSport", 23)]
    )
    assert (
        "Exchange" not in executed_plan(extracted)
        and executed_plan(extracted).count("main_text(") == 1
    )


def test_handles_empty_or_single_class_training_data(frame):
    assert train_extractor(frame([], LABELLED_PAGE_SCHEMA)) == BlockTree()
    assert train_extractor(frame([("<p>a", None)], LABELLED_PAGE_SCHEMA)).main_texts(
        ["<p>b"]
    ) == [""]


def test_handles_edge_case_rows(on_odd_rows, tree):
    def extract(docs):
        pages = docs.selectExpr(
            "*", "text AS given", "concat('<nav>Home</nav><article><p>', text) AS html"
        )
        extracted = extract_main_text(pages, tree)
        return extracted.withColumns(
            {"main": extracted["text"], "text": extracted["given"]}
        )

    for row in on_odd_rows(extract, replaced="n_chars"):
        assert row.main == " ".join((row.text or "").split()) and row.n_chars == len(
            row.main
        )
