"""Batch queries over the edit feed that track changes to the graph and its links."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import edits
from linkloom.plans import rank_history, stored_graph
from linkloom.queries import inputs
from linkloom.sources.folders import write_table
from linkloom.sources.tables import read_table


def merge_edits_into_graph(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the dump's graph, merge all edits into it, and return the updated graph."""
    output_path = inputs.output_folder(spark, output_dir)
    records = read_table(spark, tables_dir, "page_records")
    edit_feed = read_table(spark, tables_dir, "page_edits")
    return stored_graph.merge_edits_into_graph(records, edit_feed, output_path)


def link_history(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the validity intervals of each link (SCD Type 2)."""
    output_path = inputs.output_folder(spark, output_dir)
    history = edits.build_link_history(
        edits.parse_edits(read_table(spark, tables_dir, "page_edits"))
    )
    return write_table(history, output_path)


def contested_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find links that were removed and restored, a sign of edit wars or persistent spam."""
    return edits.find_contested_links(
        edits.parse_edits(read_table(spark, tables_dir, "page_edits"))
    )


def monthly_rank_history(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the pages above the rank threshold in each month-end snapshot of the graph."""
    output_path = inputs.output_folder(spark, output_dir)
    records = read_table(spark, tables_dir, "page_records")
    edit_feed = read_table(spark, tables_dir, "page_edits")
    return rank_history.monthly_rank_history(records, edit_feed, output_path)
