"""Structural queries on the cleaned graph built from the link tables."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import (
    co_citation,
    cohesion,
    components,
    degrees,
    farms,
    portals,
)
from linkloom.queries import inputs
from linkloom.sources.tables import read_table


def page_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each page's in-degree and out-degree, flagging orphans, dead ends and isolated pages."""
    return degrees.with_degree_stats(*inputs.pages_and_edges(spark, tables_dir))


def deletion_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the broken links, orphans and dead ends that deleting each page would create."""
    return degrees.deletion_impact(*inputs.pages_and_edges(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count pages by in-degree and by out-degree."""
    return degrees.degree_distribution(*inputs.pages_and_edges(spark, tables_dir))


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the graph's summary statistics as a single row."""
    return degrees.graph_summary(*inputs.pages_and_edges(spark, tables_dir))


def weak_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the weakly connected components of the link graph."""
    return components.find_weak_components(inputs.link_graph(spark, tables_dir))


def strong_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the strongly connected components of the link graph."""
    return components.find_strong_components(inputs.link_graph(spark, tables_dir))


def bow_tie_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each page a bow-tie region relative to the strongly connected core."""
    return components.classify_bow_tie_regions(inputs.link_graph(spark, tables_dir))


def rank_traps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find groups of pages that accumulate rank because no links leave the group."""
    return components.find_rank_traps(inputs.link_graph(spark, tables_dir))


def portal_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each page's hop count and predecessor on a shortest path from each topic's portals."""
    topic_portals = read_table(spark, tables_dir, "topic_portals")
    return portals.portal_distances(inputs.link_graph(spark, tables_dir), topic_portals)


def core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each page's k-core number."""
    return cohesion.core_numbers(inputs.link_graph(spark, tables_dir)).drop("id")


def triangle_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each page's triangle count and local clustering coefficient."""
    return cohesion.compute_clustering_coefficients(
        inputs.link_graph(spark, tables_dir)
    ).drop("id")


def link_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect communities of densely linked pages using label propagation."""
    return cohesion.detect_communities(inputs.link_graph(spark, tables_dir))


def co_cited_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five "see also" suggestions per page by co-citation score."""
    return co_citation.find_co_cited_pages(inputs.link_graph(spark, tables_dir))


def link_farm_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find link farms and the target page whose rank each one inflates."""
    return farms.link_farm_groups(inputs.link_graph(spark, tables_dir))
