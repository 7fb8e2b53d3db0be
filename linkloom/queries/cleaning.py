"""Queries that clean the link tables and write the resulting graph."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import graph
from linkloom.plans import extraction
from linkloom.queries import inputs
from linkloom.sources import lines
from linkloom.sources.folders import write_lines
from linkloom.sources.tables import read_table


def distinct_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct page titles."""
    return graph.distinct_pages(read_table(spark, tables_dir, "wiki_titles"))


def drop_self_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the candidate links, excluding self-links."""
    return graph.drop_self_links(read_table(spark, tables_dir, "wiki_links"))


def distinct_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the candidate links and count their mentions, excluding self-links."""
    return graph.distinct_links(drop_self_links(spark, tables_dir))


def remove_red_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct links whose target page exists."""
    return graph.remove_red_links(
        distinct_links(spark, tables_dir), inputs.pages(spark, tables_dir)
    )


def keep_linkless_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cleaned links, plus a row with a null target for each page without outlinks."""
    return graph.keep_linkless_pages(*inputs.pages_and_edges(spark, tables_dir)).select(
        "src", "dst"
    )


def clean_link_table(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the vertex and edge tables, and return the edges plus a row for each page without outlinks."""
    output_path = inputs.output_folder(spark, output_dir)
    titles = read_table(spark, tables_dir, "wiki_titles")
    links = read_table(spark, tables_dir, "wiki_links")
    vertices, edges = extraction.clean_link_table(titles, links, output_path)
    return graph.keep_linkless_pages(vertices, edges).fillna({"mentions": 0})


def adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each page with a sorted list of its cleaned outlinks."""
    return graph.adjacency_lists(*inputs.pages_and_edges(spark, tables_dir))


def adjacency_sink(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned graph as adjacency list files and read the lines back."""
    output_path = inputs.output_folder(spark, output_dir)
    write_lines(lines.format_adjacency(adjacency_lists(spark, tables_dir)), output_path)
    return lines.read_lines(spark, output_path)
