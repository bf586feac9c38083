"""Tests for main-text extraction on layouts the decision tree was not trained on. All pages are synthetic."""

import html
import re

import pytest

from furrow.llm.html_blocks import flatten_page
from furrow.llm.jobs import main_texts
from furrow.llm.labelled_pages import generate_labelled_blocks, generate_synthetic_pages
from furrow.llm.main_text import extract_main_text, train_block_tree
from tests.comparison import create_df, collect_sorted_tuples
from tests.llm.texts import random_words, with_clashing_columns

FIRST, SECOND, NOISE = (
    " ".join(random_words(seed, n_words))
    for seed, n_words in [(1, 60), (2, 25), (3, 35)]
)
MENU_HTML = "".join(
    f'<li><a href="/{word}">{word}</a></li>' for word in random_words(4, 6)
)
ARTICLE_HTML = (
    f"<h1>The title</h1><p>{FIRST}</p><p>Short.</p><h2>More</h2><p>{SECOND}</p>"
)
ARTICLE_TEXT = f"The title {FIRST} Short. More {SECOND}"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{MENU_HTML}</ul></nav><main><article>{ARTICLE_HTML}
        <footer>Filed under news</footer></article><section><h3>Replies</h3><article><p>{NOISE * 9}</p></article>
        </section></main><aside><p>{NOISE}</p></aside><footer>{NOISE}</footer>""",
    "named boxes": f"""<div id="siteHeader">Site</div><div class="cookie-bar">{NOISE}</div>
        <div class="page has-sidebar"><div class="post tag-social">{ARTICLE_HTML}<div class="share">Tell a friend</div></div>
        <div id="sidebar">{NOISE}</div></div><div class="comments"><p>{NOISE * 9}</p></div>""",
    "nameless boxes": f"""<div><ul>{MENU_HTML}</ul></div><div><div>{ARTICLE_HTML}</div><div><div><p>{NOISE}</p></div>
        <div><p>{NOISE}</p></div></div></div><div>All rights reserved</div>""",
    "table": f"<table><tr><td><ul>{MENU_HTML}</ul></td><td>{ARTICLE_HTML}</td></tr><tr><td>All rights reserved</table>",
    "form around all": f"<form><div class=menu>Home</div><div>{ARTICLE_HTML}</div><div class=footer>{NOISE}</div></form>",
    "teaser first": f"<aside><article><h1>Elsewhere</h1><p>{NOISE * 9}</p></article></aside><article>{ARTICLE_HTML}</article>",
    "bare": ARTICLE_HTML,
    "interrupted": f"""<article><header><h1>The title</h1></header><p>{FIRST}<div class="advert">{NOISE}</div><p>Short.
        <form><label>Your address</label><input><button>Send</button></form><h2>More</h2><p hidden>{NOISE}</p>
        <script>let end = "</article>";</script><!-- {NOISE} --><p>{SECOND}</article>""",
}


@pytest.fixture(scope="module")
def extract(spark):
    tree = train_block_tree(generate_labelled_blocks(spark))

    def extract_texts(pages):
        pages_df = create_df(
            spark, enumerate(pages), "page_id long, html string"
        ).selectExpr("*", "string(NULL) AS url")
        return [
            row[2]
            for row in collect_sorted_tuples(
                extract_main_text(with_clashing_columns(pages_df), tree)
            )
        ]

    return extract_texts


def test_block_features_include_own_and_neighbour_counts():
    blocks = flatten_page(
        "<p>one <a href=x>two</a></p>\n <div>a<b>b</b>c<br>d &amp;\n e&#x21;</div>"
    )
    assert [(text, *features[:6]) for text, features in blocks] == [
        ("one two", 2, 0.5, 0, 0, 1, 0),
        ("abc", 1, 0, 2, 0.5, 3, 0),
        ("d & e!", 3, 0, 1, 0, 0, 0),
    ]


def test_extracts_article_from_every_layout(extract):
    assert dict(zip(LAYOUTS, extract(LAYOUTS.values()), strict=True)) == dict.fromkeys(
        LAYOUTS, ARTICLE_TEXT
    )


def test_precision_and_recall_on_held_out_pages(extract):
    pages = generate_synthetic_pages(300, seed=1)
    extracted_text = " ".join(extract(pages))
    full_text = " ".join(text for page in pages for text, _ in flatten_page(page))
    assert extracted_text.count("main") >= 0.99 * full_text.count(
        "main"
    ) and extracted_text.count("other") <= 0.01 * len(extracted_text.split())


def test_handles_edge_case_pages(extract):
    cases = {
        None: "",
        "": "",
        "<script>never closed": "",
        "plain words": "plain words",
        "<article><h1>One</h1></article>": "One",
        f"</p></div><![odd]]><p>a < b &#{'9' * 5000};": "a < b �",
        "<div>" * 20_000 + ARTICLE_HTML: ARTICLE_TEXT,
        f"<article>{f'<p>{FIRST}' * 5000}": " ".join([FIRST] * 5000),
    }
    assert extract([*cases, *cases]) == [*cases.values()] * 2
    assert extract([]) == []


def test_job_extracts_article_from_every_sample_page(spark, data_dir):
    def extract_article(page):
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    pages = collect_sorted_tuples(spark.read.parquet(f"{data_dir}/pages.parquet"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_tuples(main_texts(spark, data_dir)) == expected
