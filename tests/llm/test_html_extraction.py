"""Tests for HTML block segmentation and main content extraction. All pages are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_row_counts, prose, with_conflicting_columns
from tests.support import create_df
from tvmeasure.llm.html_blocks import FEATURE_COUNT, compute_block_features, leaf_blocks
from tvmeasure.llm.html_extraction import extract_main_text, fit_extractor

LABELLED_SCHEMA = "html string, main_text string"
PAGES_SCHEMA = "page_id long, url string, html string"
FRAGMENTS = "<p> </p> <li> <a <![ <!-- &# ; > x <main> <td> <tr> <p/>".split()


def labelled_page(seed: int, paragraphs: int | None = None) -> tuple[str, str]:
    rng = random.Random(seed)

    def generate_text() -> str:
        return prose(rng.randrange(10**9), rng.randint(2, 24))

    def generate_boilerplate() -> str:
        elements = [
            f'<nav><a href="/">{generate_text()}</a></nav>',
            f'<div class="ad">{generate_text()}</div>',
            f"<aside><p>{generate_text()}</p></aside>",
            f'<div id="readerComments"><article><p>{generate_text()}</article></div>',
            f"<footer>{generate_text()}</footer>",
        ]
        return "".join(rng.sample(elements, rng.randint(0, 2)))

    lines = [generate_text() for _ in range(paragraphs or rng.randint(1, 6))]
    article = "".join(f"<p>{line}</p>{generate_boilerplate()}" for line in lines)
    return (
        f"{generate_boilerplate()}<article>{article}</article>{generate_boilerplate()}",
        "\n".join(lines),
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(labelled_page, range(150)),
        labelled_page(0),
        (None, ""),
        ("<p>x", None),
    ]
    return fit_extractor(
        with_conflicting_columns(create_df(spark, LABELLED_SCHEMA, rows))
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p> a\n\t b<b>c</b>&nbsp;&amp;lt; &#x1F600;<br>d<p>e",
            ["a bc &lt; \U0001f600 d", "e"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c -->x',
            ["x"],
        ),
        ("<div>a<p>b</p>c<hr>d</div></span>e < f", ["a", "b", "c", "d", "e < f"]),
        ('<p hidden>a<p>b<i style="display: none">c</i><li hidden>d<li>e', ["b", "e"]),
        (
            "<p>a<noscript><p>b</p></noscript>c<![if x]><svg><text>d</text></svg>",
            ["ac"],
        ),
        ("<p>a <span class=adbox>b</span> c <span class=ad-free>d</span>", ["a c d"]),
        ("\ufeff<!DOCTYPE html><p title='>'> </p>", []),
        pytest.param("<div><b>" * 20_000 + "deep", ["deep"], id="deep"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="long numbers"
        ),
    ],
)
def test_leaf_blocks_extracts_visible_text(html, texts):
    assert [block.text for block in leaf_blocks(html)] == texts


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_computes_features_for_arbitrary_markup(fragments):
    blocks = leaf_blocks("".join(fragments))
    assert compute_block_features(blocks).shape == (len(blocks), FEATURE_COUNT)


def test_extraction_accuracy_on_held_out_pages(spark, model):
    held_out_pages = {seed: labelled_page(seed) for seed in range(1000, 1100)}
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(seed, None, html) for seed, (html, _) in held_out_pages.items()],
    )
    extracted_rows = extract_main_text(pages_df, model).collect()
    is_correct = [row.text == held_out_pages[row.page_id][1] for row in extracted_rows]
    assert len(is_correct) == 100 and sum(is_correct) >= 98


def test_handles_edge_case_rows(spark, model):
    long_html, long_text = labelled_page(1, paragraphs=5000)
    html, text = labelled_page(2)
    cases = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (3, "u", '<nav><a href="/">only a menu</a></nav>', ""),
        (None, "u", long_html, long_text),
        *[(4, "u", html, text)] * 2,
        (4, "v", f'<form><div class="has-sidebar">{html}', text),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [case[:3] for case in cases])
    )
    assert collect_row_counts(extract_main_text(pages_df, model)) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_handles_empty_inputs(spark, model):
    assert extract_main_text(create_df(spark, PAGES_SCHEMA, []), model).collect() == []
    with pytest.raises(ValueError, match="no labelled blocks"):
        fit_extractor(create_df(spark, LABELLED_SCHEMA, []))


def test_extracts_article_when_wrapper_has_boilerplate_class_name(spark, model):
    title, text = "The title", prose(1, 20)
    article = f"<article><h1>{title}</h1><p>{text}</p></article>"
    layouts = [
        f"<div class=sidebar-right>{article}<aside>{text}</aside></div><footer>end</footer>",
        article.replace("<article>", "<article class=comments-open>")
        + "<footer>end</footer>",
        f"{article}<aside><h1>A longer title beside it</h1><p>{text} {text}</aside>",
    ]
    pages_df = create_df(spark, PAGES_SCHEMA, [(0, None, layout) for layout in layouts])
    assert collect_row_counts(extract_main_text(pages_df, model), "text") == Counter(
        {(f"{title}\n{text}",): 3}
    )
