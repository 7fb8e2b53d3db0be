"""Queries that extract pages, link mentions and graph files from dumps and page records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.functions.markup import extract_anchor_text, mention_target
from linkloom.operators import extract
from linkloom.plans import extraction
from linkloom.queries import inputs
from linkloom.sources import dump, lines
from linkloom.sources.folders import write_lines
from linkloom.sources.quarantine import QUARANTINE
from linkloom.sources.tables import read_table


def xml_record_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each raw page record in the dump with its source file name."""
    records = dump.scan_records(spark, inputs.dump_folder(spark, tables_dir))
    return dump.with_original_file_names(
        records, read_table(spark, tables_dir, "dump_blocks")
    )


def page_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the normalised title from each record that has one."""
    return extract.page_titles(read_table(spark, tables_dir, "page_records"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the title and the first text element's markup from each record that has a title."""
    return extract.page_text(read_table(spark, tables_dir, "page_records"))


def load_page_table(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the page table and report whether each record was accepted or quarantined."""
    output_path = inputs.output_folder(spark, output_dir)
    pages = extraction.load_page_table(
        read_table(spark, tables_dir, "page_records"), output_path
    )
    rejected = spark.read.schema("record_id bigint").parquet(
        f"{output_path}/{QUARANTINE}"
    )
    records = pages.unionByName(rejected, allowMissingColumns=True)
    return records.select(
        "record_id", col("title").isNotNull().alias("accepted"), "title", "markup"
    )


def link_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each ``[[...]]`` mention with its position in the record, target and label."""
    raw = col("raw")
    return extract.link_mentions(inputs.record_pages(spark, tables_dir)).select(
        "record_id",
        "mention_no",
        "src",
        raw,
        mention_target(raw).alias("target"),
        extract_anchor_text(raw).alias("label"),
    )


def link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a candidate link for each non-empty mention."""
    return extract.link_targets(
        extract.link_mentions(inputs.record_pages(spark, tables_dir))
    )


def build_link_graph(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build cleaned adjacency lists from the raw dump and write them as text files."""
    output_path = inputs.output_folder(spark, output_dir)
    return extraction.build_link_graph(
        spark, inputs.dump_folder(spark, tables_dir), output_path
    )


def extract_edge_list(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the records' cleaned links and a marker row per page as an edge list, then read it back."""
    output_path = inputs.output_folder(spark, output_dir)
    return extraction.extract_edge_list(
        read_table(spark, tables_dir, "page_records"), output_path
    )


def edge_list_io(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the edge list file: parse it into pages and edges, write them out and read them back."""
    output_path = inputs.output_folder(spark, output_dir)
    edges_dir = inputs.lines_folder(spark, tables_dir, "edge_lines")
    pages, edges = lines.split_edge_list(
        lines.parse_edge_list(lines.read_lines(spark, edges_dir))
    )
    write_lines(lines.format_edge_list(pages, edges), output_path)
    return lines.parse_edge_list(lines.read_lines(spark, output_path))


def edge_list_to_adjacency(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Convert the edge list file to one sorted adjacency list per source page."""
    output_path = inputs.output_folder(spark, output_dir)
    edges_dir = inputs.lines_folder(spark, tables_dir, "edge_lines")
    return extraction.edge_list_to_adjacency(spark, edges_dir, output_path)
