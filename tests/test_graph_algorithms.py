"""Tests that force the code paths for large or skewed graphs on small inputs and compare with brute-force results."""

import random
from itertools import accumulate, combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from linkloom.operators import categories, cohesion, components, rank, similarity
from linkloom.operators.blocks import LinkBlocks
from linkloom.operators.co_citation import find_co_cited_pages
from linkloom.operators.farms import link_farm_groups
from linkloom.operators.indexes import backlink_index
from linkloom.operators.ordering import assign_sequential_ids, with_running_totals
from linkloom.operators.overlaps import tiled_self_join
from linkloom.operators.redirects import resolve_redirects
from linkloom.sources import scratch
from linkloom.sources.scratch import IterationState
from tests.brute_force import Graph, shortest_distances
from tests.builders import get_endpoints, make_dataframe, make_link_graph, rows


def random_links(seed: int, num_pages: int, num_links: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (f"P{rng.randrange(num_pages)}", f"P{rng.randrange(num_pages)}")
        for _ in range(num_links)
    ]


def with_hub_and_list(links: list[tuple[str, str]]) -> list[tuple[str, str]]:
    pages = sorted(get_endpoints(links))
    return [
        *links,
        *((page, "Hub") for page in pages),
        *(("List", page) for page in pages),
        ("Hub", "List"),
    ]


def make_reference_graph(links: list[tuple[str, str]]) -> Graph:
    return Graph(get_endpoints(links), links)


def test_running_totals_span_partitions_of_a_skewed_group(scattered):
    groups = {"hot": range(200), "cold": range(3), "warm": range(40)}
    df = make_dataframe(
        scattered,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value bigint",
    )
    totals = with_running_totals(
        df, [desc("value")], ["key"], position=lit(1), total=col("value")
    )
    assert rows(totals) == sorted(
        (key, values[-position], position, total)
        for key, values in groups.items()
        for position, total in enumerate(accumulate(reversed(values)), 1)
    )


def test_sequential_ids_are_ordered_and_contiguous_across_partitions(scattered):
    titles = sorted(f"P{page}" for page in range(100))
    numbered, count = assign_sequential_ids(
        make_dataframe(scattered, zip(reversed(titles)), "title string")
    )
    assert (rows(numbered.select("id", "title")), count) == (
        list(enumerate(titles)),
        100,
    )


def test_splitting_high_degree_page_into_blocks_preserves_ranks(scattered):
    links = with_hub_and_list(random_links(1, 60, 120))
    graph = make_link_graph(scattered, links)
    expected = make_reference_graph(links)
    adjacency = make_dataframe(
        scattered, expected.out.items(), "title string, links array<string>"
    )
    edge_blocks = LinkBlocks.from_links(graph.links, block_size=8)
    adjacency_blocks = LinkBlocks.from_lists(adjacency, block_size=8)
    for blocks, pages in (
        (edge_blocks, graph.pages),
        (adjacency_blocks, adjacency.select("title", col("title").alias("id"))),
    ):
        assert blocks.rows.agg(F.max(F.size("targets"))).first()[0] <= 16
        ranks = rank.run_scores(pages, blocks, steps=3).select(
            "title", col("scaled_rank") / graph.size
        )
        assert dict(rows(ranks)) == pytest.approx(expected.ranks(3), rel=1e-12)


def test_weighted_shares_of_high_degree_page_are_proportional_to_mentions(scattered):
    graph = make_link_graph(
        scattered,
        [("List", f"P{page}") for page in range(30) for _ in range(1 + page % 3)],
    )
    blocks = LinkBlocks.from_links(graph.links, weight="mentions", block_size=4)
    shares = graph.with_titles(
        blocks.send(graph.pages.select("id")).select("id", "share"), title="id"
    )
    assert dict(rows(shares)) == pytest.approx(
        {f"P{page}": (1 + page % 3) / 60 for page in range(30)}
    )


def test_core_numbers_with_high_degree_pages(spark):
    links = with_hub_and_list(random_links(2, 30, 50))
    result = cohesion.core_numbers(make_link_graph(spark, links), block_size=8)
    assert rows(result.drop("id")) == make_reference_graph(links).core_numbers()


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record one entry per iteration by spying on ``IterationState.advance``."""
    iterations = []
    original_advance = IterationState.advance
    monkeypatch.setattr(
        IterationState,
        "advance",
        lambda *args: iterations.append(original_advance(*args)),
    )
    return iterations


@pytest.fixture
def stored(monkeypatch) -> list:
    """Record every scratch table written during the test."""
    tables, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda *args: tables.append(original_store(*args)) or tables[-1],
    )
    return tables


def make_chain_links(prefix: str, length: int = 1000) -> list[tuple[str, str]]:
    return list(pairwise(f"{prefix}{page}" for page in range(length)))


def test_weak_components_converge_quickly_on_a_long_chain(spark, passes):
    weak_components = components.find_weak_components(
        make_link_graph(spark, make_chain_links("P"))
    )
    assert rows(weak_components.select("component", "pages").distinct()) == [
        ("P0", 1000)
    ]
    assert len(passes) < 40


def test_weak_components_converge_quickly_on_many_long_chains(spark, passes):
    weak_components = components.find_weak_components(
        make_link_graph(
            spark,
            [link for prefix in "ABCDEFGHIJKL" for link in make_chain_links(prefix)],
        )
    )
    assert rows(weak_components.select("pages").distinct()) == [(1000,)]
    assert len(passes) < 40


def test_strong_components_converge_quickly_on_long_chain_cycle_and_bidirectional_chain(
    spark, passes
):
    links = [
        *make_chain_links("Chain"),
        ("Chain999", "Ring0"),
        *make_chain_links("Ring"),
        ("Ring999", "Ring0"),
        ("Ring5", "Series5"),
    ]
    links += [
        link for pair in make_chain_links("Series") for link in permutations(pair)
    ]
    assert rows(
        components.find_strong_components(make_link_graph(spark, links))
    ) == make_reference_graph(links).component_rows(strong=True)
    assert len(passes) < 40


def test_core_numbers_converge_quickly_on_long_chains(spark, passes):
    links = [
        *make_chain_links("Loose"),
        *make_chain_links("Tail"),
        ("Tail0", "A"),
        *combinations("ABCD", 2),
        ("Tail900", "Twig"),
    ]
    links += [*make_chain_links("Bridge"), ("Bridge0", "A"), ("Bridge999", "B")]
    assert (
        rows(cohesion.core_numbers(make_link_graph(spark, links)).drop("id"))
        == make_reference_graph(links).core_numbers()
    )
    assert len(passes) < 40


def test_category_rollup_converges_quickly_on_a_deep_hierarchy(spark, passes, stored):
    links = [
        *make_chain_links("Category:"),
        ("Category:3", "Category:700"),
        ("A", "Category:0"),
        ("A", "Category:9"),
    ]
    links += [("B", "Category:500")]
    titles_df = make_dataframe(spark, zip(get_endpoints(links)), "title string")
    links_df = make_dataframe(spark, links, "src string, dst string")
    result = categories.category_rollup(
        titles_df,
        links_df,
        make_dataframe(spark, [("A", 1.5)], "title string, scaled_rank double"),
    )
    in_neighbors = make_reference_graph(links).into
    subtrees = {
        title: set(shortest_distances(title, in_neighbors))
        for title in sorted(in_neighbors)
        if title.startswith("Category:")
    }
    assert rows(result) == [
        (title, len(subtree - {"A", "B"}) - 1, len(subtree & {"A", "B"}), 1.5, False)
        for title, subtree in subtrees.items()
    ]
    assert len(passes) < 40 and len(stored) < 150


def test_resolve_redirects_handles_long_chains_and_cycles(spark):
    chain, cycle = (
        [f"{prefix}{page}" for page in range(5000)] for prefix in ("Chain", "Ring")
    )
    redirects = [*pairwise([*chain, "End", None]), *pairwise([*cycle, cycle[0]])]
    expected = [
        (title, "resolved", "End", 5000 - index) for index, title in enumerate(chain)
    ]
    expected += [(title, "loop", None, None) for title in cycle]
    assert rows(
        resolve_redirects(
            make_dataframe(spark, redirects, "title string, next_title string")
        )
    ) == sorted(expected)


def test_strong_components_of_cliques_that_survive_contraction_and_need_multiple_searches(
    spark,
):
    cliques = [[f"K{clique_id}_{page}" for page in range(4)] for clique_id in range(5)]
    links = [link for clique in cliques for link in permutations(clique, 2)] + list(
        pairwise(clique[0] for clique in cliques)
    )
    links += [*random_links(7, 60, 90), ("K1_1", "P1"), ("P2", "K3_3")]
    assert rows(
        components.find_strong_components(make_link_graph(spark, links))
    ) == make_reference_graph(links).component_rows(strong=True)


def test_bow_tie_of_acyclic_graph_uses_first_page_as_core(spark):
    links = [("B", "A"), ("A", "C"), ("B", "D"), ("E", "F")]
    assert (
        rows(components.classify_bow_tie_regions(make_link_graph(spark, links)))
        == make_reference_graph(links).bow_tie()
    )


@pytest.mark.parametrize("long_list", [0, 5, 25])
def test_co_citation_counts_are_exact_for_long_lists(spark, long_list):
    links = with_hub_and_list(random_links(4, 60, 150))
    links += [
        (f"Every_{step}", f"P{page}")
        for step in (1, 2, 3, 5)
        for page in range(0, 90, step)
    ]
    result = find_co_cited_pages(
        make_link_graph(spark, links), per_page=3, long_list=long_list
    )
    assert rows(result) == make_reference_graph(links).co_cited(3)


def test_co_citation_materialized_rows_scale_linearly_for_irregular_long_lists(
    spark, stored
):
    rows_per_link = []
    for num_pages in (300, 1200):
        rng = random.Random(num_pages)
        links = [
            (f"List{n}", f"P{page}")
            for n in range(20)
            for page in rng.sample(range(num_pages), num_pages // 2)
        ]
        stored.clear()
        assert rows(
            find_co_cited_pages(make_link_graph(spark, links), long_list=100)
        ) == make_reference_graph(links).co_cited(5)
        rows_per_link.append(sum(table.count() for table, _ in stored) / len(links))
    assert rows_per_link[1] < 1.5 * rows_per_link[0]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_link_sets_match_brute_force_jaccard(scattered, threshold):
    rng = random.Random(5)
    links = [
        (f"S{page}", f"T{target}")
        for page in range(70)
        for target in rng.sample(range(10), rng.randint(4, 10))
    ]
    link_sets = {
        page: targets
        for page, targets in make_reference_graph(links).out.items()
        if len(targets) >= 5
    }
    pairs = [
        (a, b, len(link_sets[a] & link_sets[b]), len(link_sets[a] | link_sets[b]))
        for a, b in combinations(link_sets, 2)
    ]
    expected = [
        (a, b, overlap, overlap / union_size)
        for a, b, overlap, union_size in pairs
        if overlap / union_size >= threshold
    ]
    assert (
        rows(similarity.similar_link_sets(make_link_graph(scattered, links), threshold))
        == expected
    )


def test_tiled_self_join_emits_each_pair_once(scattered):
    pairs = tiled_self_join(
        make_dataframe(
            scattered,
            [(owner // 30, owner) for owner in range(31)],
            "key int, owner int",
        ),
        "key",
        tile=4,
    )
    assert rows(pairs.select(col("a.owner").alias("a"), "b.owner")) == list(
        combinations(range(30), 2)
    )


def test_hub_backlinks_are_split_into_consecutive_slices(scattered):
    sources = sorted(f"P{page}" for page in range(23))
    edges = make_dataframe(
        scattered,
        [*((src, "Hub") for src in sources), ("Hub", "P1")],
        "src string, dst string",
    )
    slices = [
        ("Hub", index + 1, sources[5 * index : 5 * index + 5], 23) for index in range(5)
    ]
    assert rows(backlink_index(edges, slice_size=5)) == [*slices, ("P1", 1, ["Hub"], 1)]


def test_detects_injected_link_farm_without_flagging_popular_page(spark):
    supporters = [f"Shill{page}" for page in range(6)]
    links = with_hub_and_list(random_links(6, 60, 400)) + [
        ("P1", "Boosted"),
        (supporters[0], "P2"),
    ]
    links += [
        *((supporter, "Boosted") for supporter in supporters),
        *pairwise(["Boosted", *supporters]),
    ]
    farms = link_farm_groups(make_link_graph(spark, links)).select(
        "boosted_page", "title", "role"
    )
    assert rows(farms) == [
        ("Boosted", "Boosted", "boosted"),
        *(("Boosted", supporter, "supporter") for supporter in supporters),
    ]


def test_detects_link_farms_of_varied_size_and_topology_without_flagging_legitimate_clusters(
    spark,
):
    sizes = {"Eight": 8, "Twenty": 20, "Large": 200, "Ring": 30, "Star": 30}
    farms = {
        target: [f"{target}{page}" for page in range(size)]
        for target, size in sizes.items()
    }
    links = [
        (supporter, target)
        for target, supporters in farms.items()
        for supporter in supporters
    ]
    links += [
        link
        for target in ("Eight", "Twenty", "Large")
        for link in permutations(farms[target], 2)
    ]
    links += [
        *pairwise([*farms["Ring"], "Ring0"]),
        *(("Star", supporter) for supporter in farms["Star"]),
    ]
    links += with_hub_and_list(random_links(8, 200, 1200))
    rng = random.Random(9)
    for density in (0.6, 0.8, 1.0):
        cluster = [f"Honest{density}_{page}" for page in range(25)]
        links += [link for link in permutations(cluster, 2) if rng.random() < density]
    result = (
        link_farm_groups(make_link_graph(spark, links))
        .where("role = 'supporter'")
        .select("boosted_page", "title")
    )
    assert rows(result) == sorted(
        (target, supporter)
        for target, supporters in farms.items()
        for supporter in supporters
    )
