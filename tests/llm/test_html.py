"""Test minimum-cut labelling and main-text extraction from HTML. All pages are synthetic."""

import random
from itertools import combinations, product

import pytest

from reelrank.llm import queries
from reelrank.llm.html_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    extract_page_text,
    train_block_classifier,
)
from reelrank.llm.mincut import minimum_cut
from tests.support import assert_same_rows, make_df, collect_rows, run_sql

FIRST_PARAGRAPH = "The harbour was rebuilt over twelve years, and most of the old warehouses were kept as they stood."
SECOND_PARAGRAPH = "Ships of any size can now enter at low tide, which has doubled the trade of the town since then."
MENU_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a>'
        for word in ("Home", "News", "Sport", "Contact")
    )
    + "</ul>"
)
COMMENTS_HTML = f"<div><div>A reader</div><p>{SECOND_PARAGRAPH}</p></div>" * 5
PAGE_SCHEMA = "page_id bigint, url string, html string, text string"

CASES = {
    "marked up": (
        f"""<!DOCTYPE html><head><title>Tab</title><script>if (a < b) write("</p><p>no")</script></head>
        <body class="has-sidebar"><header><h1>Site</h1>{MENU_HTML}</header><div id="cookieNotice">{SECOND_PARAGRAPH}</div>
        <article><header><h1>Port &amp; town</h1><p>By someone</p></header><p>{FIRST_PARAGRAPH}<div class='ad-slot'>{SECOND_PARAGRAPH}</div>
        <p>No.</p><p hidden>Gone</p><p title="a > b">Two<br>lines,\n <b>bo</b>ld &#233;&lt;p&gt;<!-- <p>x --></p>
        {MENU_HTML}<form><p>{SECOND_PARAGRAPH}<button>Send</button></form></article><aside><p>{SECOND_PARAGRAPH}</aside>
        <section class="comments"><article><p>{SECOND_PARAGRAPH}</p></article></section><footer>{SECOND_PARAGRAPH}</footer>""",
        ["Port & town", FIRST_PARAGRAPH, "No.", "Two lines, bold é<p>"],
    ),
    "bare": (
        f"<div>{MENU_HTML}</div><div><h2>Port</h2><div>{FIRST_PARAGRAPH}</div><div>And then</div><div>{SECOND_PARAGRAPH}</div></div>{MENU_HTML}",
        ["Port", FIRST_PARAGRAPH, "And then", SECOND_PARAGRAPH],
    ),
    "unmarked notice, sidebar and comments": (
        f"""<div>{MENU_HTML}</div><div><p>{SECOND_PARAGRAPH}</p></div><div><div><h1>Port</h1><div><p>{FIRST_PARAGRAPH}<p>So.<p>{SECOND_PARAGRAPH}</div>
        </div><div>{COMMENTS_HTML}</div><div><h3>About</h3><p>{FIRST_PARAGRAPH}</p>{MENU_HTML}</div></div><div>{SECOND_PARAGRAPH}</div>""",
        ["Port", FIRST_PARAGRAPH, "So.", SECOND_PARAGRAPH],
    ),
    "more than the article in the main element": (
        f"<main><div class='text with-sidebar'><h1>Port</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div>{COMMENTS_HTML}</div></main>",
        ["Port", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "comments and teasers as articles": (
        f"""<article><h1>Port</h1><p>{FIRST_PARAGRAPH}<article><p>{SECOND_PARAGRAPH}</article><h3>2 comments</h3><p>{SECOND_PARAGRAPH}</article>
        <article><h2>Next</h2><p>{SECOND_PARAGRAPH}</article>""",
        ["Port", FIRST_PARAGRAPH],
    ),
    "in sections": (
        f"{MENU_HTML}<div><h1>Port</h1>"
        + f"<div><h2>Part</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>" * 3
        + f"</div>{MENU_HTML}",
        ["Port", *["Part", FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 3],
    ),
    "in two sections": (
        f"{MENU_HTML}<div><h1>Port</h1><div><p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}</div><div><h2>Part</h2><p>{SECOND_PARAGRAPH}</div></div>",
        [
            "Port",
            FIRST_PARAGRAPH,
            FIRST_PARAGRAPH,
            FIRST_PARAGRAPH,
            "Part",
            SECOND_PARAGRAPH,
        ],
    ),
    "a short block among links": (
        f"{MENU_HTML}<div>And then</div>{MENU_HTML}<div><p>{FIRST_PARAGRAPH}</p></div>",
        [FIRST_PARAGRAPH],
    ),
    "a link among paragraphs": (
        f"<main><p>{FIRST_PARAGRAPH}<p><a>See the map</a><p>{SECOND_PARAGRAPH}",
        [FIRST_PARAGRAPH, "See the map", SECOND_PARAGRAPH],
    ),
    "wrapped in a form": (
        f"<form><nav>{MENU_HTML}</nav><h1>Port</h1><P>{FIRST_PARAGRAPH}</P></form>",
        ["Port", FIRST_PARAGRAPH],
    ),
    "table": (
        f"<article><p>{FIRST_PARAGRAPH}<table><tr><td>1<td>2<tr><td>3</table></article>",
        [FIRST_PARAGRAPH, "1", "2", "3"],
    ),
    "cut off": (
        f"</div></p><article><p>{FIRST_PARAGRAPH} 1 < 2<p>{SECOND_PARAGRAPH}<a href='x",
        [f"{FIRST_PARAGRAPH} 1 < 2", SECOND_PARAGRAPH],
    ),
    "empty article": (
        f'<nav>{MENU_HTML}</nav><div class="ad">{FIRST_PARAGRAPH}</div><article></article><p>{SECOND_PARAGRAPH}',
        [],
    ),
    "absurd references": (
        f"<p>{FIRST_PARAGRAPH} &#{'9' * 9_000}; &#{'0' * 9_000}65;",
        [f"{FIRST_PARAGRAPH} \ufffd A"],
    ),
    "very deep": ("<div>" * 20_000 + FIRST_PARAGRAPH, [FIRST_PARAGRAPH]),
    "very long": (
        "<article>"
        + f"<p>{FIRST_PARAGRAPH}<p><a>x</a>" * 5_000
        + f"<p>{FIRST_PARAGRAPH}",
        [FIRST_PARAGRAPH, "x"] * 5_000 + [FIRST_PARAGRAPH],
    ),
}


@pytest.mark.parametrize("seed", range(40))
def test_minimum_cut_finds_optimal_labelling(seed):
    rng = random.Random(seed)
    gains = [rng.randint(-9, 9) for _ in range(rng.randint(0, 9))]
    edges = [
        (*pair, rng.randint(0, 6))
        for pair in combinations(range(len(gains)), 2)
        if rng.random() < 0.4
    ]

    def objective(labels) -> tuple[int, int]:
        cut_weight = sum(
            weight for src, dst, weight in edges if labels[src] != labels[dst]
        )
        return sum(
            gain * selected for gain, selected in zip(gains, labels)
        ) - cut_weight, sum(labels)

    assert objective(minimum_cut(gains, edges)) == max(
        map(objective, product([False, True], repeat=len(gains)))
    )


@pytest.mark.parametrize("case", CASES)
def test_extracts_main_text(case):
    html, blocks = CASES[case]
    assert extract_page_text(html) == "\n\n".join(blocks)


def test_trained_classifier_returns_one_row_per_input_row(spark):
    html, blocks = CASES["marked up"]
    rows = [
        (1, "u", html, "x"),
        (1, "u", html, "x"),
        (None, None, None, "x"),
        (2, "v", "", "x"),
        (3, "w", MENU_HTML, None),
    ]
    pages_df = make_df(spark, rows, PAGE_SCHEMA)
    text = "\n\n".join(blocks)
    result_df = extract_main_text(
        pages_df, train_block_classifier(pages_df), keep=["page_id", "url", "text"]
    )
    assert_same_rows(
        result_df,
        [
            (*row[:2], text, len(text)) if row[0] == 1 else (*row[:2], "", 0)
            for row in rows
        ],
    )


def test_classifier_generalises_to_pages_without_semantic_markup(spark):
    credits = "<div>Photo by someone.</div>" * 3
    article = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
    training_rows = [
        (n, "u", f"<article>{article}<aside id='{n}'>{credits}</aside></article>", None)
        for n in range(200)
    ]
    weights = train_block_classifier(make_df(spark, training_rows, PAGE_SCHEMA))
    assert "Photo" in extract_page_text(article + credits)
    assert (
        extract_page_text(article + credits, weights)
        == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


def test_empty_input(spark):
    pages_df = make_df(spark, [], PAGE_SCHEMA)
    assert train_block_classifier(pages_df) == pytest.approx(PRIOR_WEIGHTS)
    assert collect_rows(extract_main_text(pages_df)) == []


def test_query_extracts_article_element_from_sample_pages(spark, samples):
    data_dir = str(samples / "sf0.01")
    article_expr = "regexp_extract(html, '(?s)<article>(.*)</article>', 1)"
    blocks_expr = f"regexp_split_to_array(regexp_replace({article_expr}, '<b>', '', 'g'), '<[^>]*>')"
    expected = [
        (
            page_id,
            "\n\n".join(" ".join(block.split()) for block in blocks if block.strip()),
        )
        for page_id, blocks in run_sql(
            f"SELECT page_id, {blocks_expr} FROM pages", data_dir
        )[1]
    ]
    unescaped = [
        (page_id, text.replace("&quot;", '"').replace("&amp;", "&"))
        for page_id, text in expected
    ]
    assert_same_rows(
        queries.page_texts(spark, data_dir).select("page_id", "text"), unescaped
    )
