"""The wiki input tables for the built-in queries, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "dump_blocks": "file_name string, block_no bigint, block_text string",
    "page_records": "record_id bigint, page_xml string",
    "wiki_titles": "page_id bigint, title string",
    "wiki_links": "src string, dst string",
    "edge_lines": "line_text string",
    "adjacency_lines": "line_text string",
    "saved_ranks": "title string, scaled_rank double, links array<string>",
    "page_edits": (
        "edit_id bigint, title string, edit_kind string, edited_at timestamp, received_at timestamp, "
        "editor string, markup string"
    ),
    "page_reviews": (
        "review_id bigint, title string, reviewed_at timestamp, importance int, is_spam boolean, topic string"
    ),
    "wiki_namespaces": "ns_id bigint, ns_prefix string",
    "topic_portals": "topic string, title string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")
