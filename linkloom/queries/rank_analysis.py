"""Queries that analyse PageRank contributions and distribution, and validate the results."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import categories, rank_analysis
from linkloom.queries import inputs
from linkloom.sources.folders import write_lines
from linkloom.sources.lines import format_adjacency
from linkloom.sources.scratch import materialize
from linkloom.sources.tables import read_table


def top_rank_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top three rank contributors for each page in ``saved_ranks``."""
    return rank_analysis.top_contributors(read_table(spark, tables_dir, "saved_ranks"))


def rank_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the global position, percentile and cumulative rank share of each page in ``saved_ranks``."""
    return rank_analysis.rank_percentiles(read_table(spark, tables_dir, "saved_ranks"))


def important_page_subgraph(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the subgraph of pages above the rank threshold as adjacency lists for ranking or visualisation."""
    output_path = inputs.output_folder(spark, output_dir)
    subgraph = materialize(
        rank_analysis.important_subgraph(read_table(spark, tables_dir, "saved_ranks"))
    )
    write_lines(format_adjacency(subgraph), output_path)
    return subgraph


def rank_mass_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report total rank mass and sources of leakage at each PageRank iteration over the adjacency file."""
    adjacency = inputs.raw_adjacency(spark, tables_dir)
    return rank_analysis.mass_audit(adjacency, adjacency.count())


def rank_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the pages that entered, left or stayed in the rank report between the two dumps."""
    old_outlinks = inputs.dump_outlinks(spark, tables_dir)
    new_outlinks = inputs.record_outlinks(spark, tables_dir)
    return rank_analysis.rank_movers(old_outlinks, new_outlinks)


def rank_review_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare saved rank, in-degree and out-degree by their Spearman correlation with importance grades."""
    ranks = read_table(spark, tables_dir, "saved_ranks")
    reviews = read_table(spark, tables_dir, "page_reviews")
    return rank_analysis.review_agreement(
        *inputs.pages_and_edges(spark, tables_dir), ranks, reviews
    )


def category_rank_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five highest-ranked pages in each category."""
    links = read_table(spark, tables_dir, "wiki_links")
    ranks = read_table(spark, tables_dir, "saved_ranks")
    return categories.top_pages_by_category(
        inputs.pages(spark, tables_dir), links, ranks
    )


def category_tree_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate subcategory count, page count and total rank over all descendants of each category."""
    titles = read_table(spark, tables_dir, "wiki_titles")
    links = read_table(spark, tables_dir, "wiki_links")
    return categories.category_rollup(
        titles, links, read_table(spark, tables_dir, "saved_ranks")
    )
