"""Operations on the raw, uncleaned ``(title, links)`` adjacency lists used as ranking input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from linkloom.operators.graph import flag_existing_pages
from linkloom.sources.lines import PAGE_MARKER, is_adjacency_line, parse_adjacency
from linkloom.sources.scratch import materialize


def count_nodes(adjacency: DataFrame) -> DataFrame:
    """Return a single row with ``n``, the node count used in ranking. Every row counts, including duplicate titles."""
    return adjacency.agg(count("*").alias("n"))


def dedupe_adjacency(adjacency: DataFrame) -> DataFrame:
    """Deduplicate by title, keeping the lexicographically greatest list so that the result is deterministic."""
    return adjacency.groupBy("title").agg(F.max("links").alias("links"))


def out_degree(adjacency: DataFrame) -> DataFrame:
    """Return the length of each list, including duplicate, empty, unknown and self-link entries."""
    return adjacency.select("title", size("links").cast("long").alias("out_degree"))


def group_edge_list(edge_list: DataFrame) -> DataFrame:
    """Group an edge list into one sorted list per source. Page markers add no entry; duplicate links are kept."""
    link = when(col("dst") != PAGE_MARKER, col("dst"))
    return edge_list.groupBy(col("src").alias("title")).agg(
        sort_array(collect_list(link)).alias("links")
    )


def unknown_entries(adjacency: DataFrame) -> DataFrame:
    """Count each title's links to unknown pages, omitting titles that have none. Titles must be unique."""
    entries = flag_existing_pages(
        adjacency.select("title", explode("links").alias("dst")),
        "dst",
        adjacency,
        "known",
    )
    return (
        entries.where(~col("known"))
        .groupBy("title")
        .agg(count("*").alias("unknown_entries"))
    )


def audit_adjacency(lines: DataFrame) -> DataFrame:
    """Return a single row counting an adjacency file's pages and the data quality issues that would distort ranks."""
    deduped = materialize(
        parse_adjacency(lines)
        .groupBy("title")
        .agg(
            count("*").alias("n"),
            F.max("links").alias("links"),
            (F.min("links") != F.max("links")).alias("conflicting"),
        )
    )
    entry_count = size("links")
    rejected_flags = lines.select(
        (~is_adjacency_line()).cast("int").alias("rejected_lines")
    )
    title_metrics = deduped.join(unknown_entries(deduped), "title", "left").select(
        "n",
        lit(1).alias("titles"),
        col("conflicting").cast("int").alias("conflicting_titles"),
        (entry_count == 0).cast("int").alias("sinks"),
        entry_count.alias("entries"),
        (entry_count - size(array_remove("links", col("title")))).alias("self_entries"),
        "unknown_entries",
        (entry_count - size(array_distinct("links"))).alias("repeated_entries"),
    )
    counts = rejected_flags.unionByName(title_metrics, allowMissingColumns=True)
    return counts.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts.columns)
    )
