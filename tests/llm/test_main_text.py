"""Tests for main text extraction. All pages and reader comments are synthetic."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.html_blocks import page_blocks
from linkloom.llm.main_text import (
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
)
from linkloom.llm.min_cut import find_source_partition
from tests.builders import make_dataframe, rows
from tests.llm.builders import (
    collect_column,
    random_sentence,
    collect_sorted_null_safe,
    with_conflicting_columns,
)

ONE, TWO, OTHER = (random_sentence(random.Random(seed), 40) for seed in range(3))
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
STORY = f"<h1>A title</h1><p>{ONE}<p>Yes.<p>{TWO}</p>"
LAYOUTS = {
    "semantic": f"<header>Site{MENU}</header><article>{STORY}</article><aside><p>{OTHER}</aside>"
    f"<footer>{OTHER}</footer>",
    "classes": f'<div id=cookieNotice><p>{OTHER}</div><div class="post">{STORY}</div><div class=side-bar>{OTHER}</div>',
    "unmarked": f"<div>{MENU}</div><div><div>{STORY}</div></div><div><div>&copy; 2024 Site</div>{MENU}</div>",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<tr><td>Imprint</table>",
    "comments": f"<main><article>{STORY}</article><section id=comments><article><p>{OTHER}</article></section></main>",
    "inserts": f"<article><header><h1>A title</h1>By Ann</header><p>{ONE}<div class='ad'>{OTHER}</div><p>Yes."
    f"<form><p>{OTHER}<button>Send</button></form><p>{TWO}<p hidden>{OTHER}</p>{MENU}</article>",
    "wrapped": f'<body class="sidebar"><form><div class="has-sidebar"><nav>{MENU}</nav><div>{STORY}</div></div></form>',
    "beside": f"<main><div>Home / News</div><article>{STORY}</article><div>Filed under news</div></main>",
    "unmarked comments": f"<div>{STORY}<h2>2 Comments</h2><div><p>{OTHER}</div><div><p>{OTHER}</div></div>",
    "unclosed menu": f"<nav>{MENU}<article>{STORY}</article><footer>{OTHER}</footer>",
    "teaser": f'<div>{STORY}</div><aside><article><div class="content"><p>{OTHER}</div></article></aside>',
    "sidebar wrapper": f'<div class="content-sidebar-wrap"><article>{STORY}</article><aside>{OTHER}</aside>',
}


def pages(spark, html_pages):
    return make_dataframe(spark, enumerate(html_pages), "page_id bigint, html string")


@settings(deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_matches_brute_force(terminals, edges):
    def cut_cost(labels) -> tuple[int, int]:
        terminal_cost = sum(
            abs(capacity)
            for capacity, label in zip(terminals, labels, strict=True)
            if label != (capacity > 0)
        )
        return terminal_cost + sum(
            capacity for src, dst, capacity in edges if labels[src] != labels[dst]
        ), -sum(labels)

    assert tuple(find_source_partition(terminals, edges)) == min(
        product((False, True), repeat=7), key=cut_cost
    )


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (
            "<p> a\n <b>b</b>c<br>d&nbsp;&amp; &#233;&lt;p&gt; </P>e",
            ["a bc d & é<p>", "e"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no -->yes',
            ["yes"],
        ),
        (
            '<a title="a>b" href=x>1 < 2</a><hr>3<img src=x>4<script src="x"/>5',
            ["1 < 2", "345"],
        ),
        (
            "<p>a<svg><title>icon</title><path d=1></path></svg>b<script>never closed",
            ["ab"],
        ),
        ("</div></p>a&#" + "9" * 5000 + ";<div", ["a\ufffd"]),
        (
            '<p>a <span class="share">Like</span><pre>b <span class="comment"># c</span></pre>',
            ["a", "b # c"],
        ),
    ],
    ids=["spacing", "unseen", "attributes", "embedded", "broken", "inline"],
)
def test_parses_html_into_text_blocks(markup, texts):
    assert [block.text for block in page_blocks(markup)] == texts


@pytest.mark.parametrize("fitted", [False, True])
def test_extracts_article_from_all_layouts(spark, fitted):
    pages_df = pages(spark, LAYOUTS.values())
    extracted = extract_main_text(
        pages_df, fit_block_classifier(pages_df) if fitted else BlockClassifier()
    )
    text_by_layout = dict(
        zip(LAYOUTS, collect_column(extracted, "text", "page_id"), strict=True)
    )
    assert text_by_layout == dict.fromkeys(
        LAYOUTS, f"A title\n\n{ONE}\n\nYes.\n\n{TWO}"
    )


@pytest.mark.parametrize("fitted", [False, True])
def test_keeps_article_when_wrapper_has_boilerplate_class(spark, fitted):
    wrapped_articles = [
        f'<article class="post comments-open">{STORY}</article>',
        f'<article class="comments-open">{STORY}<div class="share"><p>{OTHER}</div></article>',
        f'<div class="entry social">{STORY}</div>',
        f'<div class="sidebar-left"><article>{STORY}</article><div class="sidebar"><p>{OTHER}</div></div>',
        f'<main><div>Home / News</div><article class="post comments-open">{STORY}</article></main>',
    ]
    page_template = f"<nav>{MENU}</nav><div id=cookieNotice><p>{OTHER}</div>{{}}<footer>{OTHER}</footer>"
    html_pages = [
        *map(page_template.format, wrapped_articles),
        f'<div class="menu-closed">{STORY}</div>',
    ]
    pages_df = pages(spark, html_pages)
    extracted = extract_main_text(
        pages_df, fit_block_classifier(pages_df) if fitted else BlockClassifier()
    )
    assert collect_column(extracted, "text", "page_id") == [
        f"A title\n\n{ONE}\n\nYes.\n\n{TWO}"
    ] * len(html_pages)


def test_text_and_neighbors_together_override_boilerplate_class(spark):
    long_text = " ".join([OTHER] * 3)
    html_pages = [
        f'<article><p>{ONE}<p class="notice">{text}<p>{TWO}</article>'
        for text in (long_text, "Sign up")
    ]
    html_pages += [
        f"<article><p>{ONE}</article>"
        + f'<article class="comment"><p>{long_text}</article>' * 20
    ]
    expected = [f"{ONE}\n\n{long_text}\n\n{TWO}", f"{ONE}\n\n{TWO}", ONE]
    assert (
        collect_column(extract_main_text(pages(spark, html_pages)), "text", "page_id")
        == expected
    )


def test_classifies_ambiguous_block_by_its_neighbors(spark):
    html_pages = [
        f"<p>{ONE}<p>See below<p>{TWO}",
        "<p><a href=a>Up</a><p>See below<p><a href=b>Down</a>",
    ]
    assert collect_column(
        extract_main_text(pages(spark, html_pages)), "text", "page_id"
    ) == [f"{ONE}\n\nSee below\n\n{TWO}", ""]


def test_edge_cases_and_very_long_pages(spark):
    edge_cases = [
        (None, None, ""),
        (1, "", ""),
        (2, ONE, ONE),
        (2, ONE, ONE),
        (3, "<div><b>" * 50_000 + ONE, ONE),
    ]
    edge_cases += [
        (4, "<article>" + "<p>Yes." * 50_000, "\n\n".join(["Yes."] * 50_000))
    ]
    edge_cases += [(5, '<a x="<!--<script ' * 50_000, "")]
    pages_df = with_conflicting_columns(
        make_dataframe(
            spark, [row[:2] for row in edge_cases], "page_id bigint, html string"
        ),
        "text",
    )
    extracted = extract_main_text(pages_df, fit_block_classifier(pages_df))
    assert collect_sorted_null_safe(
        extracted.select("page_id", "text")
    ) == collect_sorted_null_safe(row[::2] for row in edge_cases)


def test_empty_table(spark):
    assert fit_block_classifier(pages(spark, [])) == BlockClassifier()
    assert rows(extract_main_text(pages(spark, []))) == []
