"""Queries for PageRank variants and alternative ranking algorithms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkloom.operators import (
    graph,
    namespaces,
    portals,
    rank,
    rank_variants,
    redirects,
)
from linkloom.operators.convergence import converged_pagerank
from linkloom.operators.degrees import with_degrees
from linkloom.operators.report import is_important
from linkloom.plans.refresh import refresh_saved_ranks
from linkloom.queries import inputs
from linkloom.sources.folders import fail_if_complete, write_table
from linkloom.sources.tables import read_table


def pagerank_converged(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run PageRank to convergence. Ranks sum to 1 because sink rank is redistributed to all pages.

    The ``steps`` and ``last_change`` metrics are written to the single-row ``convergence`` table.
    """
    metrics_dir = f"{inputs.output_folder(spark, output_dir)}/convergence"
    fail_if_complete(spark, metrics_dir)
    result = converged_pagerank(inputs.link_graph(spark, tables_dir))
    metric_cols = [
        lit(result.steps).alias("steps"),
        lit(result.last_change).alias("last_change"),
    ]
    write_table(spark.range(0, 1, numPartitions=1).select(metric_cols), metrics_dir)
    return result.ranks


def warm_start_pagerank(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Refresh the saved ranks with four iterations over the link tables and save them for the next run."""
    output_path = inputs.output_folder(spark, output_dir)
    saved_ranks = read_table(spark, tables_dir, "saved_ranks")
    return refresh_saved_ranks(
        inputs.link_graph(spark, tables_dir), saved_ranks, output_path
    )


def weighted_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute PageRank with edges weighted by mention count."""
    return rank.pagerank(
        inputs.link_graph(spark, tables_dir), weight="mentions"
    ).select("title", "rank")


def article_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute PageRank on the article-only subgraph."""
    titles = read_table(spark, tables_dir, "wiki_titles")
    known_namespaces = read_table(spark, tables_dir, "wiki_namespaces")
    article_graph = graph.LinkGraph.build(
        namespaces.articles(titles, known_namespaces),
        read_table(spark, tables_dir, "wiki_links"),
    )
    return rank.pagerank(article_graph).select(
        "title", "rank", is_important(col("scaled_rank")).alias("reported")
    )


def redirect_resolved_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute PageRank and in-degree after resolving section links and redirects to their final pages."""
    records = redirects.redirect_records(read_table(spark, tables_dir, "page_records"))
    resolved_graph = redirects.redirect_resolved_graph(records)
    return with_degrees(
        rank.pagerank(resolved_graph), resolved_graph.links, key="id"
    ).select("title", "rank", "in_degree")


def reverse_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute forward PageRank (well-cited pages) and reverse PageRank (good starting points)."""
    return rank_variants.reverse_pagerank(inputs.link_graph(spark, tables_dir))


def damping_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the ranks of important pages across four damping factors."""
    return rank_variants.damping_sensitivity(inputs.link_graph(spark, tables_dir))


def topic_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute personalized PageRank for each topic, seeded from its portals."""
    return portals.topic_pagerank(
        inputs.link_graph(spark, tables_dir),
        read_table(spark, tables_dir, "topic_portals"),
    )


def trust_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each page's share of rank from trusted pages. A high rank with a low share suggests spam."""
    reviews = read_table(spark, tables_dir, "page_reviews")
    return rank_variants.trust_rank(inputs.link_graph(spark, tables_dir), reviews)


def hubs_and_authorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for each page."""
    return rank_variants.hubs_and_authorities(inputs.link_graph(spark, tables_dir))
