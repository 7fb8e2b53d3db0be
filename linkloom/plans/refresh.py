"""Refresh saved ranks after the graph has changed."""

from pyspark.sql import DataFrame

from linkloom.operators.graph import LinkGraph, adjacency_lists
from linkloom.operators.rank_variants import WARM_STEPS, warm_start_pagerank
from linkloom.sources.folders import fail_if_complete, write_table
from linkloom.sources.scratch import materialize


def refresh_saved_ranks(
    graph: LinkGraph,
    saved_ranks: DataFrame,
    state_dir: str,
    steps: int = WARM_STEPS,
    with_links: bool = False,
) -> DataFrame:
    """Warm-start PageRank from ``saved_ranks`` and save ``(title, scaled_rank)`` in ``state_dir`` for the next refresh.

    A refresh reads its links from the graph. Set ``with_links`` only if a stepwise run will resume from the
    state: it adds ``links``, which collects each page's links into one row.
    Returns ``(title, start_rank, rank, is_new)``.
    """
    fail_if_complete(saved_ranks.sparkSession, state_dir)
    ranks = materialize(warm_start_pagerank(graph, saved_ranks, steps))
    state = ranks.select("title", "scaled_rank")
    if with_links:
        state = adjacency_lists(
            state, graph.with_titles(graph.links, src="src", dst="dst")
        )
    write_table(state, state_dir)
    return ranks.drop("scaled_rank")
