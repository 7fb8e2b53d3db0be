"""Tests for triangle counting: correctness across hub settings, and shuffle volume."""

from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import spark_partition_id

from linkloom.operators import cohesion
from linkloom.operators.graph import LinkGraph
from tests.brute_force import Graph
from tests.builders import get_endpoints, make_dataframe, make_link_graph, rows
from tests.test_graph_algorithms import (
    random_links,
    make_reference_graph,
    with_hub_and_list,
)
from tests.test_shuffle_volume import shuffle_meter


def compute_clustering_rows(graph: Graph) -> list[tuple]:
    result = []
    for page, neighbours in graph.near.items():
        triangles = sum(v in graph.near[u] for u, v in combinations(neighbours, 2))
        clustering = (
            2 * triangles / (len(neighbours) * (len(neighbours) - 1))
            if len(neighbours) > 1
            else 0
        )
        result.append((page, len(neighbours), triangles, clustering))
    return result


@pytest.mark.parametrize("most_hubs", [4, 2**31])
def test_triangle_counts_on_dirty_input_are_independent_of_hub_limit(
    spark, monkeypatch, most_hubs
):
    monkeypatch.setattr(cohesion, "MOST_HUBS", most_hubs)
    links = [
        *with_hub_and_list(random_links(22, 30, 120)),
        *permutations(["P1", "P2", ""], 2),
    ]
    titles = [*get_endpoints(links), "P1", "Alone", None]
    links += [*links[:20], ("P1", "P1"), ("P1", None), (None, "P2"), ("P1", "Missing")]
    graph = LinkGraph.build(
        make_dataframe(spark, zip(titles), "title string"),
        make_dataframe(spark, links, "src string, dst string"),
    )
    assert rows(
        cohesion.compute_clustering_coefficients(graph).drop("id")
    ) == compute_clustering_rows(Graph(titles, links))
    assert 0 < cohesion._renumber_hubs(graph).count() <= most_hubs


def test_pages_without_links_have_no_triangles(spark):
    actual = cohesion.compute_clustering_coefficients(
        make_link_graph(spark, [], ["Alone"])
    )
    assert actual.columns == ["id", "title", "neighbours", "triangles", "clustering"]
    assert rows(actual) == [(0, "Alone", 0, 0, 0)]


def test_links_are_shuffled_once_into_adjacency_lists_and_once_with_list_suffixes(
    scattered, monkeypatch
):
    links = with_hub_and_list(random_links(23, 1000, 20_000))
    graph = make_link_graph(scattered, links)
    measure_shuffle_bytes = shuffle_meter(scattered, monkeypatch)
    actual = rows(cohesion.compute_clustering_coefficients(graph).drop("id"))
    assert measure_shuffle_bytes() < 65 * len(links)
    assert actual == compute_clustering_rows(make_reference_graph(links))


@pytest.mark.parametrize("top_hubs", [0, 3])
def test_triangle_counts_on_dirty_input_are_independent_of_broadcast_hub_count(
    scattered, monkeypatch, top_hubs
):
    monkeypatch.setattr(cohesion, "TOP_HUBS", top_hubs)
    monkeypatch.setattr(cohesion, "LISTED_PER_TASK", 10)
    links = [
        *with_hub_and_list(random_links(24, 30, 120)),
        *permutations(["P1", "P2", ""], 2),
    ]
    titles = [*get_endpoints(links), "P1", "Alone", None]
    links += [*links[:20], ("P1", "P1"), ("P1", None), (None, "P2"), ("P1", "Missing")]
    candidates = make_dataframe(scattered, links, "src string, dst string")
    graph = LinkGraph.build(
        make_dataframe(scattered, zip(titles), "title string"), candidates
    )
    assert rows(
        cohesion.compute_clustering_coefficients(graph).drop("id")
    ) == compute_clustering_rows(Graph(titles, links))


def test_adjacency_list_is_shuffled_once_per_task_not_per_neighbour(
    scattered, monkeypatch
):
    monkeypatch.setattr(cohesion, "TOP_HUBS", 4, raising=False)
    monkeypatch.setattr(cohesion, "tasks_for", lambda *_: 3, raising=False)
    links = with_hub_and_list(random_links(25, 1000, 20_000))
    graph = make_link_graph(scattered, links)
    measure_shuffle_bytes = shuffle_meter(scattered, monkeypatch)
    actual = rows(cohesion.compute_clustering_coefficients(graph).drop("id"))
    assert measure_shuffle_bytes() < 32 * len(links)
    assert actual == compute_clustering_rows(make_reference_graph(links))


def test_top_hub_links_stay_in_their_input_partitions(scattered):
    adjacency = scattered.range(0, 400, numPartitions=4).selectExpr(
        "id AS low", "array(1000L) AS above"
    )
    triangles = cohesion._find_triangles(adjacency, first_top_hub=1000, tasks=3)
    assert [
        count for _, count in rows(triangles.groupBy(spark_partition_id()).count())
    ] == [100] * 4
