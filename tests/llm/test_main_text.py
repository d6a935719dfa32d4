"""Tests for main-text extraction on handwritten, held-out and sample pages. All pages are synthetic."""

import html
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadledger.llm import queries
from roadledger.llm.html_tokens import tokenize
from roadledger.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    label_by_markup,
    learn_weights,
)
from roadledger.session import create_small_dataframe
from roadledger.sources.tables import read_table
from tests.llm.corpus import generate_text, rows

FIRST = generate_text("first", 40)
SECOND = generate_text("second", 30)
HTML_FRAGMENTS = [
    "<",
    ">",
    "</",
    "p",
    "li",
    "svg",
    "a href='",
    '="',
    "<!--",
    "<script",
    "&#",
    "9",
    " ",
]
BOILERPLATE_HEAVY_PAGE = f"""<!DOCTYPE html><html><head><title>Site</title><script>var end = "</p>";</script></head>
<body class="has-sidebar"><header><h2>The daily site of record</h2></header>
<ul><li><a href="/">Home</a><li><a href="/a?b>c">World news</a></ul>
<div id="cookie-notice"><p>We use cookies to improve your stay on this site.</p></div>
<div class="story tag-social comments-open"><h1>Fish &amp; chips&#x21;</h1><p>{FIRST}
  <b>bo</b>ld &lt;tag&gt; 1 < 2<div class="ad">Buy more things today</div><!-- <p>hidden</p> -->
<P>{SECOND} <a href="/x">a link</a> too.<form><label>Your mail address</label></form></div>
<aside><p>{generate_text("aside", 50)}</p></aside><section class="comments"><p>{generate_text("reader", 300)}</p></section>
<footer>&copy; someone</footer>"""


def pages(spark, html_sources):
    page_rows = [(page_id, None, source) for page_id, source in enumerate(html_sources)]
    return create_small_dataframe(
        spark, page_rows, "page_id long, url string, html string"
    )


def extract_texts(pages_df, weights) -> list[str]:
    return [text for _, _, text in rows(extract_main_text(pages_df, weights))]


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    sums = [
        sum(scores[low:high]) for low, high in combinations(range(len(scores) + 1), 2)
    ]
    assert sum(scores[start:end]) == max([0, *sums])


def test_max_subarray_returns_first_range_on_tie():
    assert find_max_subarray([0, 2, 0, -9, 2]) == (1, 2)


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_tokenizes_arbitrary_markup(fragments):
    blocks = [token.block for token in tokenize("".join(fragments))]
    assert blocks == sorted(blocks)


@pytest.mark.parametrize("trained", [False, True])
def test_extracts_text_from_unseen_layout_and_edge_case_pages(
    spark, sample_dir, trained
):
    train_df = read_table(spark, sample_dir, "pages") if trained else pages(spark, [])
    paragraphs = [generate_text(seed, 30) for seed in range(5000)]
    deeply_nested_page = "<div>" * 20_000 + "<p>".join(paragraphs)
    html_sources = [
        BOILERPLATE_HEAVY_PAGE,
        None,
        "",
        "<nav>only a menu</nav>",
        "bare\ttext",
        deeply_nested_page,
        "<a " * 9999,
    ]
    assert extract_texts(
        pages(spark, html_sources), learn_weights(label_by_markup(train_df))
    ) == [
        f"Fish & chips!\n{FIRST} bold <tag> 1 < 2\n{SECOND} a link too.",
        *["", "", "", "bare text", "\n".join(paragraphs), ""],
    ]


def test_learned_weights_generalize_to_held_out_pages(spark):
    bodies = [
        f"{generate_text(seed, 25)}\n{generate_text(-seed - 1, 20)}"
        for seed in range(60)
    ]
    template = '<div class="rail"><p>{}</p></div><div class="story"><p>{}</p></div><div class="chat"><p>{}</p></div>'
    html_sources = [
        template.format(
            generate_text(body, 15),
            body.replace("\n", "<p>"),
            generate_text(body * 2, 60),
        )
        for body in bodies
    ]
    train_rows = [*zip(html_sources[:40], bodies), (None, "text"), ("<p>page", None)]
    weights = learn_weights(
        create_small_dataframe(spark, train_rows, "html string, main_text string")
    )
    assert extract_texts(pages(spark, html_sources[40:]), weights) == bodies[40:]
    assert all(
        (weights.weight(token.tag, token.element) < 0) == bool(token.tag)
        for token in tokenize(html_sources[0])
    )


def test_extracts_article_blocks_from_sample(spark, sample_dir):
    expected = []
    for page_id, url, source in rows(read_table(spark, sample_dir, "pages")):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", source, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert rows(queries.main_texts(spark, sample_dir)) == expected


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    pages_df = pages(spark, [f"<main>{FIRST}</main>"] * 2).withColumn(
        "page_id", F.lit(None).cast("long")
    )
    pages_df = pages_df.withColumns({"text": F.lit("old"), "main_text": F.lit(1)})
    result_df = extract_main_text(
        pages_df,
        learn_weights(label_by_markup(pages_df)),
        carry=["page_id", "text", "main_text"],
    )
    assert rows(result_df) == [(None, 1, FIRST)] * 2
