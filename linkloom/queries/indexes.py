"""Queries that build and write indexes for search and navigation."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import indexes
from linkloom.queries import inputs
from linkloom.sources.folders import write_table
from linkloom.sources.tables import read_table


def anchor_text_index(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write an index that maps anchor text to target pages."""
    output_path = inputs.output_folder(spark, output_dir)
    index = indexes.anchor_text_index(inputs.record_pages(spark, tables_dir))
    return write_table(index, output_path)


def backlink_index(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each page's backlinks ("what links here") in chunks of 500."""
    output_path = inputs.output_folder(spark, output_dir)
    _, edges = inputs.pages_and_edges(spark, tables_dir)
    return write_table(indexes.backlink_index(edges), output_path)


def title_search_index(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write an inverted index that maps each title term to its ten highest-ranked pages."""
    output_path = inputs.output_folder(spark, output_dir)
    index = indexes.title_search_index(read_table(spark, tables_dir, "saved_ranks"))
    return write_table(index, output_path)
