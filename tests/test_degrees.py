"""Degrees of many pages and of few, and how many partial counts are shuffled to find them."""

from itertools import permutations

import pytest
from pyspark.sql.functions import count_distinct

from linkloom.operators import degrees, graph
from linkloom.sources.scratch import materialize
from tests.builders import get_endpoints, make_dataframe, rows
from tests.test_co_citation import get_plan_operators
from tests.test_graph_algorithms import random_links, with_hub_and_list

EDGE_SCHEMA = "src string, dst string"


def make_distinct_pages(spark, titles):
    return graph.distinct_pages(make_dataframe(spark, zip(titles), "title string"))


def get_shuffle_row_counts(df) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle, last shuffle first."""
    df.collect()
    operators = get_plan_operators(df._jdf.queryExecution().executedPlan())
    return [
        node.longMetric("shuffleRecordsWritten").value()
        for node in operators
        if node.nodeName() == "Exchange"
    ]


def test_partial_counts_per_page_are_bounded(scattered):
    scattered.conf.set("spark.sql.shuffle.partitions", 32)
    links = list(permutations([f"P{page}" for page in range(100)], 2))
    result = degrees.with_degree_stats(
        make_distinct_pages(scattered, get_endpoints(links)),
        make_dataframe(scattered, links, EDGE_SCHEMA),
    )
    _, partial_counts, _ = get_shuffle_row_counts(result)
    assert partial_counts <= 8 * 100
    assert {row[1:] for row in rows(result)} == {(99, 99, 99, "linked")}


def test_small_graph_links_are_shuffled_once(spark):
    links = with_hub_and_list(random_links(26, 30, 300))
    pages = make_distinct_pages(spark, get_endpoints(links))
    result = degrees.with_degree_stats(
        pages,
        graph.clean_links(
            materialize(make_dataframe(spark, links, EDGE_SCHEMA)), pages
        ),
    )
    assert len(get_shuffle_row_counts(result)) == len(["links", "partial counts"])


@pytest.mark.parametrize("most_groups", [2, 16])
def test_degrees_with_dirty_rows_are_independent_of_partitioning(
    spark, scattered, monkeypatch, most_groups
):
    monkeypatch.setattr(degrees, "MOST_PAGE_GROUPS", most_groups)
    links = [
        *with_hub_and_list(random_links(27, 30, 200)),
        *permutations(["P1", "P2", ""], 2),
    ]
    titles = [*get_endpoints(links), "P1", "Alone", None]
    links += [
        *links[:20],
        ("P1", "P1"),
        ("P1", None),
        (None, "P2"),
        (None, None),
        ("P1", "Missing"),
    ]

    def compute_degrees(session, edges):
        return rows(
            degrees.with_degree_stats(
                make_distinct_pages(session, titles),
                make_dataframe(session, edges, EDGE_SCHEMA),
            )
        )

    assert compute_degrees(scattered, links) == compute_degrees(spark, links)
    assert compute_degrees(scattered, []) == compute_degrees(spark, [])


def test_hub_parallelism_scales_with_shuffle_partitions(scattered):
    scattered.conf.set("spark.sql.shuffle.partitions", 1000)
    edges = degrees._partition_edges_by_cell(
        scattered.range(1, 20_000).selectExpr("id AS src", "0L AS dst")
    )
    assert edges.agg(count_distinct("cell")).first()[0] >= 1000 / 9
