"""Tests for the shuffle write volume of jobs that make many passes over the whole graph."""

from collections.abc import Callable
from contextlib import nullcontext
from itertools import permutations
from pathlib import Path

import pytest

from linkloom.operators import components, reach
from linkloom.sources import scratch
from tests.brute_force import shortest_distances
from tests.builders import make_link_graph, rows
from tests.test_graph_algorithms import (
    random_links,
    make_reference_graph,
    with_hub_and_list,
)


def shuffle_meter(spark, monkeypatch) -> Callable[[], int]:
    """Return a function that totals shuffle bytes written after this call, recording sizes before Spark deletes the files."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def get_file_size(file: Path) -> int:
        try:
            return file.stat().st_size
        except FileNotFoundError:
            return 0

    def measure_shuffle_bytes() -> int:
        file_sizes.update(
            {
                file: get_file_size(file)
                for file in list_shuffle_files() - existing_files - file_sizes.keys()
            }
        )
        return sum(file_sizes.values())

    existing_files = list_shuffle_files()
    file_sizes = {}
    original_store = scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda *args: (original_store(*args), measure_shuffle_bytes())[0],
    )
    return measure_shuffle_bytes


def test_harmonic_centrality_shuffles_less_than_one_sketch_per_page_in_total(
    spark, monkeypatch
):
    monkeypatch.setattr(reach, "shuffles_freed", nullcontext)
    links = random_links(15, 600, 7000)
    graph = make_link_graph(spark, links)
    in_links = make_reference_graph(links).into
    measure_shuffle_bytes = shuffle_meter(spark, monkeypatch)
    actual = rows(reach.harmonic_centrality(graph))
    assert measure_shuffle_bytes() < graph.size * 2**reach.CENTRALITY_SKETCH_BITS
    exact = {
        page: sum(
            1 / hops for hops in shortest_distances(page, in_links).values() if hops
        )
        for page in sorted(in_links)
    }
    assert actual == [
        (page, len(in_links[page]), pytest.approx(value, rel=0.1))
        for page, value in exact.items()
    ]


def test_harmonic_centrality_is_independent_of_partitioning(spark, monkeypatch):
    graph = make_link_graph(
        spark, with_hub_and_list(random_links(16, 400, 4000)), ["Alone"]
    )
    baseline = rows(reach.harmonic_centrality(graph))
    monkeypatch.setattr(reach, "LINKS_PER_TASK", 2000)
    monkeypatch.setattr(reach, "BLOCKS_PER_TASK", 4)
    assert rows(reach.harmonic_centrality(graph)) == baseline
    assert baseline[0] == ("Alone", 0, 0)


def make_large_core_links() -> list[tuple[str, str]]:
    """Return the links of a 200-page clique and a few peripheral pages."""
    peripheral_links = [
        ("In", "P0"),
        ("In", "Attached"),
        ("P1", "Trap"),
        ("P2", "Trap"),
        *permutations(["Trap", "Trapped"]),
    ]
    return [
        *permutations([f"P{page}" for page in range(200)], 2),
        *peripheral_links,
        ("Far", "Off"),
    ]


def test_strong_components_do_not_shuffle_core_links(scattered, monkeypatch):
    links = make_large_core_links()
    graph = make_link_graph(scattered, links)
    measure_shuffle_bytes = shuffle_meter(scattered, monkeypatch)
    actual = rows(components.find_strong_components(graph))
    assert measure_shuffle_bytes() < 3 * len(links)
    assert actual == make_reference_graph(links).component_rows(strong=True)


def test_bow_tie_does_not_shuffle_core_links(scattered, monkeypatch):
    links = make_large_core_links()
    graph = make_link_graph(scattered, links)
    measure_shuffle_bytes = shuffle_meter(scattered, monkeypatch)
    actual = rows(components.classify_bow_tie_regions(graph))
    assert measure_shuffle_bytes() < 3 * len(links)
    assert actual == make_reference_graph(links).bow_tie()
