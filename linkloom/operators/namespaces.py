"""Namespaces: the known prefixes that mark talk, user, category and other special pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from linkloom.functions.titles import extract_namespace_prefix
from linkloom.operators.graph import (
    drop_self_links,
    flag_existing_pages,
    filter_existing_pages,
)
from linkloom.sources.scratch import materialize


def with_namespace(
    df: DataFrame, column: str, namespaces: DataFrame, output_column: str = "namespace"
) -> DataFrame:
    """Add the namespace of the title in ``column``. Articles get an empty string, even if the title has a colon."""
    known_prefixes = materialize(namespaces.select("ns_prefix").distinct())
    joined = df.join(
        known_prefixes,
        extract_namespace_prefix(col(column)) == col("ns_prefix"),
        "left",
    )
    return joined.select(
        *df.columns, coalesce("ns_prefix", lit("")).alias(output_column)
    )


def articles(titles: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Keep the rows whose ``title`` is in the main (article) namespace."""
    return (
        with_namespace(titles, "title", namespaces)
        .where(col("namespace") == "")
        .drop("namespace")
    )


def namespace_link_matrix(
    pages: DataFrame, links: DataFrame, namespaces: DataFrame
) -> DataFrame:
    """Count valid links, red links and linking pages for each linked pair of namespaces."""
    pairs = (
        drop_self_links(links.select("src", "dst")).where(col("dst") != "").distinct()
    )
    flagged_links = flag_existing_pages(
        filter_existing_pages(pairs, "src", pages), "dst", pages, "works"
    )
    per_source = (
        with_namespace(flagged_links, "dst", namespaces, "dst_namespace")
        .groupBy("src", "dst_namespace")
        .agg(
            count_if("works").alias("links"), count_if(~col("works")).alias("red_links")
        )
    )
    return (
        with_namespace(per_source, "src", namespaces, "src_namespace")
        .groupBy("src_namespace", "dst_namespace")
        .agg(
            F.sum("links").alias("links"),
            F.sum("red_links").alias("red_links"),
            count("*").alias("linking_pages"),
        )
    )
