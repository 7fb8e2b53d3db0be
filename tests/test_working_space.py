"""Tests for the intermediate data that expensive graph jobs materialize and shuffle."""

import re
from datetime import date
from itertools import pairwise, permutations
from pathlib import Path
from types import SimpleNamespace

import pytest

from linkloom.learning import embeddings, link_prediction
from linkloom.operators import (
    co_citation,
    cohesion,
    components,
    convergence,
    farms,
    reach,
)
from linkloom.plans import rank_history
from linkloom.sources import scratch
from tests.brute_force import shortest_distances
from tests.builders import make_dataframe, make_link_graph, rows
from tests.test_graph_algorithms import (
    make_chain_links,
    random_links,
    make_reference_graph,
    with_hub_and_list,
)


@pytest.fixture
def written(monkeypatch, capsys) -> list[SimpleNamespace]:
    """Record the row count (``rows``), column ``types`` and ``plan`` of each scratch table as it is written."""
    tables, original_store = [], scratch._store

    def store_and_record(df, *args):
        table, metrics = original_store(df, *args)
        df.explain()
        tables.append(
            SimpleNamespace(
                rows=table.count(),
                types=dict(table.dtypes),
                plan=capsys.readouterr().out,
            )
        )
        return table, metrics

    monkeypatch.setattr(scratch, "_store", store_and_record)
    return tables


def get_shuffle_ids_on_disk(spark) -> set[str]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file.name.split("_")[1]
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_distance_profile_cleans_up_intermediate_shuffle_files(spark):
    graph = make_link_graph(spark, make_chain_links("P", 12))
    existing_shuffle_ids = get_shuffle_ids_on_disk(spark)
    assert rows(reach.distance_profile(graph)) == [
        (hops, sum(range(12 - hops, 12))) for hops in range(1, 11)
    ]
    assert len(get_shuffle_ids_on_disk(spark) - existing_shuffle_ids) < 8
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING) == "false"


def test_harmonic_centrality_is_correct_when_sketches_are_shuffled_in_batches(
    spark, monkeypatch, written
):
    monkeypatch.setattr(reach, "WAVE_BYTES_PER_CORE", 1)
    monkeypatch.setattr(reach, "MOST_WAVES", 3)
    links = with_hub_and_list(random_links(12, 20, 30))
    graph = make_link_graph(spark, links)
    in_links = make_reference_graph(links).into
    assert rows(reach.harmonic_centrality(graph)) == [
        (
            page,
            len(in_links[page]),
            pytest.approx(
                sum(
                    1 / hops
                    for hops in shortest_distances(page, in_links).values()
                    if hops
                )
            ),
        )
        for page in sorted(in_links)
    ]
    assert (
        min(table.rows for table in written if "centrality" in table.types)
        <= graph.size / 3
    )


def make_clique_links() -> list[tuple[str, str]]:
    return list(permutations([f"P{page}" for page in range(60)], 2))


def test_rank_trap_detection_does_not_rematerialize_core(spark, written):
    links = [*make_clique_links(), ("P0", "Way"), ("Way", "A"), ("A", "B"), ("B", "A")]
    assert rows(
        components.find_rank_traps(make_link_graph(spark, links)).drop("total_rank")
    ) == [("A", 2, 1)]
    assert sum(table.rows for table in written) < 1.5 * len(links)


def test_strong_component_extending_beyond_core_is_not_split(
    spark, monkeypatch, written
):
    monkeypatch.setattr(components, "CENTRE_HOPS", 2)
    links = [
        *make_clique_links(),
        ("P0", "Loop0"),
        *make_chain_links("Loop", 6),
        ("Loop5", "P1"),
        ("Loop3", "Sink"),
    ]
    assert rows(
        components.find_strong_components(make_link_graph(spark, links))
    ) == make_reference_graph(links).component_rows(strong=True)
    assert sum(table.rows for table in written) < 1.5 * len(links)


def test_bow_tie_does_not_rematerialize_core(spark, written):
    links = [
        *make_clique_links(),
        ("In", "P0"),
        ("P1", "Out"),
        ("In", "Attached"),
        ("Far", "Off"),
    ]
    assert (
        rows(components.classify_bow_tie_regions(make_link_graph(spark, links)))
        == make_reference_graph(links).bow_tie()
    )
    assert sum(table.rows for table in written) < 1.5 * len(links)


def test_link_prediction_partition_count_scales_with_evidence_rows(
    spark, monkeypatch, written, tmp_path
):
    monkeypatch.setattr(link_prediction, "CLUES_PER_TASK", 100)
    graph = make_link_graph(spark, make_chain_links("P", 30))
    assert link_prediction.suggest_links(graph, str(tmp_path)).count() == 29 * 5
    plan = next(table.plan for table in written if "is_hidden" in table.types)
    exchange_match = re.search(
        r"Exchange hashpartitioning\(src#\w+, dst#\w+, (\d+)\).*\n.*Union", plan
    )
    assert int(exchange_match[1]) * 100 >= 2 * graph.size / link_prediction.WALK_GRAIN


def test_co_citation_does_not_materialize_pairs_that_can_share_only_one_source(
    spark, written
):
    links = [
        (f"Short{n}", f"P{18 * n + page}") for n in range(20) for page in range(20)
    ]
    links += [("Long", f"P{page}") for page in range(0, 360, 9)]
    assert rows(
        co_citation.find_co_cited_pages(make_link_graph(spark, links), long_list=30)
    ) == make_reference_graph(links).co_cited(5)
    assert max(table.rows for table in written) <= len(links)


def test_core_number_iteration_does_not_materialize_unchanged_pages(spark, written):
    triangle_strip = [
        (f"S{page}", f"S{page + step}") for page in range(8) for step in (1, 2)
    ]
    links = [
        *triangle_strip,
        *((f"Hub{hub}", f"P{page}") for hub in range(5) for page in range(300)),
    ]
    assert (
        rows(cohesion.core_numbers(make_link_graph(spark, links)).drop("id"))
        == make_reference_graph(links).core_numbers()
    )
    assert written[-1].rows <= spark.sparkContext.defaultParallelism


def test_embeddings_skip_map_side_aggregation_and_are_independent_of_partitioning(
    spark, monkeypatch, written
):
    graph = make_link_graph(spark, random_links(13, 30, 90))
    baseline = rows(embeddings.compute_page_embeddings(graph, dimensions=4))
    assert not any(
        re.search(r"Exchange .*\n.*partial_sum\(\(x0", table.plan) for table in written
    )
    monkeypatch.setattr(embeddings, "SUMS_PER_TASK", 7)
    repartitioned = rows(embeddings.compute_page_embeddings(graph, dimensions=4))
    assert repartitioned == [
        (title, pytest.approx(vector)) for title, vector in baseline
    ]


def test_converged_pagerank_step_shuffles_one_value_per_page_and_task(spark, written):
    result = convergence.converged_pagerank(
        make_link_graph(spark, make_chain_links("P", 3))
    )
    assert dict(rows(result.ranks)) == pytest.approx(
        {"P0": 1 / 5.4225, "P1": 1.85 / 5.4225, "P2": 2.5725 / 5.4225}
    )
    assert max(line.count("partial_sum") for line in written[-1].plan.splitlines()) == 1


@pytest.mark.parametrize("long_list", [1, 256])
def test_link_farm_detection_does_not_materialize_legitimate_cluster_triangles(
    spark, monkeypatch, written, long_list
):
    monkeypatch.setattr(farms, "LONG_LIST", long_list)
    farm_pages = [f"Shill{page}" for page in range(6)]
    links = [
        *random_links(14, 150, 3500),
        *((page, "Boosted") for page in farm_pages),
        *pairwise(["Boosted", *farm_pages]),
    ]
    actual = farms.link_farm_groups(make_link_graph(spark, [*links, ("Shill2", "P1")]))
    assert rows(actual.select("boosted_page", "title")) == [
        ("Boosted", page) for page in ["Boosted", *farm_pages]
    ]
    assert max(table.rows for table in written) <= len(links)


def test_unedited_page_is_materialized_once_for_all_months(spark, written):
    months = [date(2024, month, 1) for month in (7, 8, 9)]
    adjacency = [
        ("Hub", []),
        *((f"P{page}", ["Hub", "Hub", "Missing"]) for page in range(60)),
    ]
    edits = spark.range(2).selectExpr(
        "id AS edit_id",
        "timestamp_seconds(id) AS edited_at",
        "make_date(2024, int(8 + id), 1) AS month",
        "'Hub' AS title",
        "array('Missing') AS targets",
        "id = 0 AS deleted",
    )
    reports = rank_history._monthly_reports(
        make_dataframe(spark, adjacency, "title string, targets array<string>"),
        edits,
        months,
    )
    assert rows(reports) == [
        (month, "Hub", pytest.approx(7.8 / 61), 61) for month in (months[0], months[2])
    ]
    assert (
        sum(
            table.rows
            for table in written
            if table.types.get("targets") == "array<string>"
        )
        < 70
    )
