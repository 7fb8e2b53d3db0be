"""Topic-sensitive PageRank and hop distances from each topic's portals, its curated seed pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from linkloom.operators.graph import LinkGraph
from linkloom.operators.rank import DAMPING, RESET, STEPS, STEPS_PER_PLAN
from linkloom.operators.traversal import breadth_first_search
from linkloom.sources.scratch import materialize


def portal_pages(graph: LinkGraph, portals: DataFrame) -> DataFrame:
    """Return distinct ``(topic, id)`` rows for the portals that exist in the graph."""
    return portals.join(graph.pages, "title").select("topic", "id").distinct()


def topic_pagerank(
    graph: LinkGraph, portals: DataFrame, steps: int = STEPS
) -> DataFrame:
    """Return PageRank as ``(topic, title, rank)``, restarting only at the topic's portals. Omits unreached pages."""
    seeds = portal_pages(graph, portals)
    seed_weights = seeds.groupBy("topic").agg((1 / count("*")).alias("rank"))
    initial_ranks = materialize(seeds.join(seed_weights, "topic"))
    restart_ranks = initial_ranks.withColumn("rank", RESET * col("rank"))
    blocks = graph.forward_blocks()
    ranks = initial_ranks
    for step in range(1, steps + 1):
        contributions = blocks.send(ranks).select(
            "topic", "id", (DAMPING * col("rank") * col("share")).alias("rank")
        )
        ranks = (
            contributions.unionByName(restart_ranks)
            .groupBy("topic", "id")
            .agg(F.sum("rank").alias("rank"))
        )
        if step < steps and step % STEPS_PER_PLAN == 0:
            ranks = materialize(ranks)
    return graph.with_titles(ranks, title="id")


def portal_distances(graph: LinkGraph, portals: DataFrame) -> DataFrame:
    """Return ``hops`` from the nearest portal and the first predecessor by title (``via``) per topic and reached page."""
    seeds = portal_pages(graph, portals).withColumn("nearer", lit(None).cast("long"))
    search = breadth_first_search(
        graph.forward_blocks(), seeds, ["topic"], nearer=F.min("src")
    )
    return graph.with_titles(search.rows, title="id", via="nearer")
