import pytest

from linkloom.errors import NotConvergedError
from linkloom.operators import rank, report
from linkloom.operators.convergence import converged_pagerank
from linkloom.plans.refresh import refresh_saved_ranks
from linkloom.sources.tables import SCHEMAS
from tests.brute_force import Graph
from tests.builders import get_endpoints, make_dataframe, make_link_graph, rows

ADJACENCY_SCHEMA = "title string, links array<string>"
LINKS = [("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("C", "D"), ("E", "A")]

# Adjacency lists and the expected ranks of selected pages after steps 1 and 8, computed in exact arithmetic.
KNOWN_RANKS = {
    "repeated, self, empty and unknown entries": (
        [("A", ["B", "B", "X"]), ("B", ["B", "C"]), ("C", []), ("D", ["A", "", "C"])],
        {
            "A": (0.108333335320, 0.048125000298),
            "B": (0.285416673621, 0.113278696300),
            "D": (0.0375, 0.0375),
        },
    ),
    "star into a sink": (
        [("Hub", []), *((f"L{leaf}", ["Hub"]) for leaf in range(11))],
        {"Hub": (0.791666688522, 0.129375003278), "L1": (0.0125, 0.0125)},
    ),
    "ring, which shows the single-precision damping": (
        [(f"P{page}", [f"P{(page + 1) % 10}"]) for page in range(10)],
        {"P0": (0.100000002384, 0.100000011563)},
    ),
}


@pytest.mark.parametrize(("lists", "expected"), KNOWN_RANKS.values(), ids=KNOWN_RANKS)
def test_known_ranks(spark, lists, expected):
    actual = {
        row[:2]: row[2]
        for row in rows(
            rank.rank_snapshots(
                make_dataframe(spark, lists, ADJACENCY_SCHEMA), len(lists)
            )
        )
    }
    assert len(actual) == 2 * len(lists)
    for title, ranks in expected.items():
        assert (actual[1, title], actual[8, title]) == pytest.approx(ranks, abs=1e-12)


def test_duplicate_title_counts_towards_page_count_and_keeps_max_adjacency_list(spark):
    adjacency = make_dataframe(
        spark, [("A", ["C"]), ("A", ["B", "Z"]), ("B", []), ("C", [])], ADJACENCY_SCHEMA
    )
    assert rows(rank.rank_init(adjacency, 4)) == [
        ("A", 0.25, ["C"]),
        ("B", 0.25, []),
        ("C", 0.25, []),
    ]


@pytest.mark.parametrize("steps", [0, 2 * rank.STEPS_PER_PLAN + 1])
def test_pagerank_matches_reference_for_any_step_count(spark, steps):
    ranks = rank.pagerank(make_link_graph(spark, LINKS), steps).select("title", "rank")
    assert dict(rows(ranks)) == pytest.approx(
        Graph(get_endpoints(LINKS), LINKS).ranks(steps), rel=1e-12
    )


def test_damping_and_reset_are_independent_parameters(spark):
    ranks = rank.pagerank(
        make_link_graph(spark, [("A", "B")]), steps=1, damping=0.5, reset=0.25
    )
    assert rows(ranks.select("title", "rank")) == [("A", 0.125), ("B", 0.375)]


def test_report_uses_exclusive_threshold_and_breaks_near_ties_by_title(spark):
    ranks = [("Edge", 0.5), ("Above", 0.5000001), ("B", 0.7 + 1e-16), ("A", 0.7)]
    report_df = report.rank_report(
        make_dataframe(spark, ranks, "title string, rank double"), 10
    )
    assert rows(report_df.select("position", "title")) == [
        (1, "A"),
        (2, "B"),
        (3, "Above"),
    ]


def test_converged_pagerank_reports_convergence_or_raises(spark):
    graph = make_link_graph(spark, LINKS)
    result = converged_pagerank(graph, tolerance=0.01)
    assert result.steps > 0 and 0 < result.last_change <= 0.01
    assert sum(value for _, value in rows(result.ranks)) == pytest.approx(1)
    with pytest.raises(NotConvergedError, match="after 3 steps"):
        converged_pagerank(graph, max_steps=3)


def test_two_warm_start_refreshes_match_one_full_run(spark, tmp_path):
    graph = make_link_graph(spark, LINKS)
    state_dir = str(tmp_path / "first")
    stale_ranks = make_dataframe(spark, [("Gone", 9.0, ["A"])], SCHEMAS["saved_ranks"])
    refresh_saved_ranks(graph, stale_ranks, state_dir, with_links=True)
    saved_ranks = spark.read.parquet(state_dir)
    assert dict(rows(saved_ranks.select("title", "links")))["C"] == ["A", "D"]
    refreshed = refresh_saved_ranks(
        graph, saved_ranks.drop("links"), str(tmp_path / "second")
    )
    assert spark.read.parquet(str(tmp_path / "second")).columns == [
        "title",
        "scaled_rank",
    ]
    assert dict(rows(refreshed.select("title", "rank"))) == pytest.approx(
        Graph(get_endpoints(LINKS), LINKS).ranks(), rel=1e-12
    )
