"""Load the wiki tables in the input formats that jobs and operators expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.operators import extract, graph
from linkloom.operators.rank import unscale_rank
from linkloom.sources import dump, lines
from linkloom.sources.folders import write_lines
from linkloom.sources.scratch import materialize, new_scratch_path
from linkloom.sources.tables import read_table

# Number of PageRank iterations completed when saved_ranks was written.
SAVED_ITERATION = 3


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")


def dump_folder(spark: SparkSession, tables_dir: str) -> str:
    """Restore the XML files from ``dump_blocks`` to a scratch directory and return its path."""
    dump_dir = new_scratch_path(spark, "dump")
    dump.restore_dump(read_table(spark, tables_dir, "dump_blocks"), dump_dir)
    return dump_dir


def lines_folder(spark: SparkSession, tables_dir: str, table_name: str) -> str:
    """Write a table of lines as text files in a scratch directory and return its path."""
    lines_dir = new_scratch_path(spark, table_name)
    write_lines(read_table(spark, tables_dir, table_name), lines_dir)
    return lines_dir


def dump_outlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return ``(title, targets)`` for the records in the older dump."""
    records = dump.parse_records(
        spark, dump_folder(spark, tables_dir), extract.outlink_columns
    )
    return records.where(col("title").isNotNull())


def record_outlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialize and return ``(title, targets)`` for the records in the newer dump."""
    return materialize(
        extract.page_outlinks(read_table(spark, tables_dir, "page_records"))
    )


def record_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return ``(record_id, title, markup)`` for the records in the newer dump."""
    return extract.page_text(read_table(spark, tables_dir, "page_records"))


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialize and return the distinct titles in ``wiki_titles``."""
    return graph.distinct_pages(read_table(spark, tables_dir, "wiki_titles"))


def pages_and_edges(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the pages and cleaned edges from the link tables, keyed by title."""
    titles = pages(spark, tables_dir)
    return titles, graph.clean_links(
        read_table(spark, tables_dir, "wiki_links"), titles
    )


def link_graph(spark: SparkSession, tables_dir: str) -> graph.LinkGraph:
    """Build the cleaned graph from the link tables, with numeric vertex IDs."""
    titles = read_table(spark, tables_dir, "wiki_titles")
    links = read_table(spark, tables_dir, "wiki_links")
    return graph.LinkGraph.build(titles, links)


def raw_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the adjacency file into ``(title, links)`` rows without deduplicating titles."""
    return lines.parse_adjacency(read_table(spark, tables_dir, "adjacency_lines"))


def saved_state(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """Return the ``(title, rank, links)`` PageRank state from ``saved_ranks`` and its page count."""
    ranks = read_table(spark, tables_dir, "saved_ranks")
    num_pages = ranks.count()
    return (
        ranks.select(
            "title", unscale_rank(col("scaled_rank"), num_pages).alias("rank"), "links"
        ),
        num_pages,
    )
