import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from linkloom.functions import markup, titles
from linkloom.sources import lines
from tests.builders import make_dataframe, rows

fast_hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
fields = st.text("\\NE a𝐀", max_size=3)
LINE_BREAKS = "\n\r\x85\u2028\u2029"
markup_strategy = st.lists(
    st.sampled_from(["[[", "]]", "[", "]", "|", "a", " "] * 3 + list(LINE_BREAKS)),
    max_size=14,
)


def values(spark, texts, expression) -> list:
    return (
        make_dataframe(spark, ((text,) for text in texts), "text string")
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def make_lines_df(spark, *texts):
    return make_dataframe(spark, ((text,) for text in texts), "line_text string")


@fast_hypothesis_settings
@given(st.lists(markup_strategy.map("".join), min_size=60, max_size=60))
def test_mentions_match_non_greedy_single_line_regex(session, texts):
    expected = [re.findall(rf"\[\[([^{LINE_BREAKS}]*?)\]\]", text) for text in texts]
    assert values(session, texts, markup.mentions(col("text"))) == expected


@fast_hypothesis_settings
@given(
    st.lists(
        st.tuples(fields, st.floats(0, 1), st.lists(st.none() | fields, max_size=4)),
        min_size=40,
    )
)
def test_state_serialization_round_trips(session, state):
    serialized = lines.format_state(
        make_dataframe(session, state, "title string, rank double, links array<string>")
    )
    assert [tuple(row) for row in lines.parse_state(serialized).collect()] == state


def test_many_unclosed_brackets_do_not_stall_parsing_or_hide_later_mentions(spark):
    assert values(
        spark, ["[[" * 500_000 + "\n[[Last]]"], markup.mentions(col("text"))
    ) == [["Last"]]


def test_link_target_normalization_only_strips_labels_and_replaces_spaces(spark):
    text = "[[C c]] [[C_c|x]] [[ B ]] [[B#s]] [[]] [[|x]] [[Self]] [[R&amp;D]] [[File:x|see [[B]] here]]"
    expected = ["C_c", "_B_", "B#s", "", "R&amp;D", "File:x"]
    assert values(
        spark, [text, None], markup.extract_link_targets(col("text"), lit("Self"))
    ) == [expected, []]


def test_title_and_markup_come_from_the_first_pair_of_tags(spark):
    records = [
        "</title><title>A b</title><title>C</title><text x>1</text><text>2</text>",
        "<title>A<text />",
    ]
    assert values(spark, records, markup.extract_title(col("text"))) == ["A_b", None]
    assert values(spark, records, markup.extract_markup(col("text"))) == [
        "<text x>1",
        "",
    ]


def test_title_variants_share_a_fuzzy_match_key(spark):
    variants = ["Café_noir", ":CAFÉ _ noir_#Top", " cafe\u0301__NOIR "]
    assert set(values(spark, variants, titles.fuzzy_match_key(col("text")))) == {
        "café_noir"
    }


def test_parse_adjacency_drops_only_trailing_empty_fields(spark):
    parsed = lines.parse_adjacency(
        make_lines_df(spark, "A\tB\tB", "B\tC\t\t", "C\t", "D\tA\t\tC", "no tab", "")
    )
    assert rows(parsed) == [
        ("A", ["B", "B"]),
        ("B", ["C"]),
        ("C", []),
        ("D", ["A", "", "C"]),
    ]
    assert rows(lines.format_adjacency(parsed)) == [
        ("A\tB\tB",),
        ("B\tC",),
        ("C\t",),
        ("D\tA\t\tC",),
    ]


def test_parse_state_allows_trailing_tab_but_requires_rank(spark):
    assert rows(lines.parse_state(make_lines_df(spark, "A\t7.5E-5\t", "B\t0.5"))) == [
        ("A", 7.5e-5, []),
        ("B", 0.5, []),
    ]
    with pytest.raises(PySparkException, match="state line without a rank: A"):
        lines.parse_state(make_lines_df(spark, "A\tB")).collect()


def test_format_edge_list_rejects_reserved_marker_as_title(spark):
    pages = make_dataframe(spark, [("@@",)], "title string")
    edges = make_dataframe(spark, [("A", "B")], "src string, dst string")
    with pytest.raises(PySparkException, match="cannot hold a page titled @@"):
        lines.format_edge_list(pages, edges).collect()
