"""Tests for the per-task data volume when generating and counting co-cited pairs."""

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from linkloom.operators import co_citation
from linkloom.operators.graph import LinkGraph
from linkloom.sources import scratch
from tests.brute_force import Graph
from tests.builders import get_endpoints, make_dataframe, make_link_graph, rows
from tests.test_graph_algorithms import (
    random_links,
    make_reference_graph,
    with_hub_and_list,
)


def get_plan_operators(plan) -> list:
    """Return the nodes of a physical plan in pre-order, including those in completed query stages."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return get_plan_operators(plan.executedPlan())
    if name.endswith("QueryStage"):
        return get_plan_operators(plan.plan())
    children = plan.children()
    return [
        plan,
        *(
            node
            for index in range(children.size())
            for node in get_plan_operators(children.apply(index))
        ),
    ]


def get_pair_count_operators(
    spark, monkeypatch, links: list[tuple], tasks: int
) -> list:
    """Count the co-cited pairs in ``links`` and return the executed plan's operators with their metrics."""
    graph = make_link_graph(spark, links)
    captured_dfs = []
    pages = co_citation.with_degrees(
        graph.pages.select("id"), graph.links, key="id"
    ).selectExpr("*", "0L AS signature")
    monkeypatch.setattr(
        co_citation, "materialize", lambda df: captured_dfs.append(df) or df
    )
    co_citation._count_co_citations(graph.links, scratch.materialize(pages), tasks)
    captured_dfs[0].collect()
    return get_plan_operators(captured_dfs[0]._jdf.queryExecution().executedPlan())


def test_pairs_cited_only_once_are_excluded_from_hash_aggregation(spark, monkeypatch):
    links = [(f"List{n}", f"P{17 * n + page}") for n in range(10) for page in range(20)]
    operators = get_pair_count_operators(spark, monkeypatch, links, tasks=2)
    output_row_counts = [
        node.longMetric("numOutputRows").value()
        for node in operators
        if node.nodeName() == "HashAggregate"
    ]
    assert max(output_row_counts) == 9 * len(list(combinations(range(3), 2)))


def test_suffix_shuffle_excludes_signatures_and_map_tasks_scale_with_pair_count(
    spark, monkeypatch
):
    num_map_tasks = spark.sparkContext.defaultParallelism + 3
    operators = get_pair_count_operators(
        spark, monkeypatch, [("List", "A"), ("List", "B")], tasks=8 * num_map_tasks
    )
    suffix_exchange, adjacency_exchange = [
        node for node in operators if node.nodeName() == "Exchange"
    ][:2]
    assert re.search(
        rf"hashpartitioning\(src#\w+, {num_map_tasks}\)",
        adjacency_exchange.simpleString(9),
    )
    assert "signature" not in suffix_exchange.schema().simpleString()


def test_counts_are_exact_with_split_hubs_long_lists_and_dirty_rows(spark, monkeypatch):
    monkeypatch.setattr(co_citation, "LISTS_PER_PART", 6)
    links = with_hub_and_list(random_links(21, 30, 150))
    titles = [*get_endpoints(links), "P1", "Alone", "", None]
    links += [
        *links[:20],
        ("P1", "P1"),
        ("P1", None),
        (None, "P2"),
        ("P1", "Missing"),
        ("P1", ""),
        ("P2", ""),
    ]
    graph = LinkGraph.build(
        make_dataframe(spark, zip(titles), "title string"),
        make_dataframe(spark, links, "src string, dst string"),
    )
    assert rows(co_citation.find_co_cited_pages(graph, long_list=7)) == Graph(
        titles, links
    ).co_cited(5)


@pytest.mark.parametrize("long_list", [10, 1000])
def test_no_single_task_sorts_all_pages_co_cited_with_a_hub(
    scattered, monkeypatch, long_list
):
    pages = [f"P{page}" for page in range(400)]
    max_partition_sizes = []
    original_best_partners = co_citation._best_partners
    links = [
        (f"{prefix}_{page}", target)
        for page in pages
        for prefix in "AB"
        for target in (page, "Hub")
    ]
    links += [
        (f"Long{n}", target)
        for n in range(2)
        for target in [*pages[n::3], *pages[:20], "Hub"]
    ]

    def spy_best_partners(scored, per_page):
        max_partition_sizes.append(
            scored.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        return original_best_partners(scored, per_page)

    monkeypatch.setattr(co_citation, "_best_partners", spy_best_partners)
    monkeypatch.setattr(co_citation, "PAIRS_PER_TASK", 300)
    result = co_citation.find_co_cited_pages(
        make_link_graph(scattered, links), long_list=long_list
    )
    assert rows(result) == make_reference_graph(links).co_cited(5)
    assert max_partition_sizes[0] < len(pages)


def test_dedupe_pairs_ignores_order_and_keeps_max_shared_count(spark):
    pairs = make_dataframe(
        spark,
        [(2, 1, 3), (1, 2, 0), (4, 5, 0), (4, 5, 0), (7, 6, 0)],
        "a bigint, b bigint, shared bigint",
    )
    assert rows(co_citation._dedupe_pairs(pairs)) == [(2, 1, 3), (4, 5, 0), (7, 6, 0)]
