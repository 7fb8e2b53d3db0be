"""Resolve redirect chains and build the link graph with redirects followed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from linkloom.functions.markup import extract_redirect_target
from linkloom.functions.titles import strip_section
from linkloom.operators.extract import candidate_links, page_outlinks
from linkloom.operators.graph import LinkGraph
from linkloom.operators.ordering import last_rows
from linkloom.sources.scratch import IterationState, materialize


def redirect_records(records: DataFrame) -> DataFrame:
    """Return ``(record_id, title, targets, next_title)`` for titled records; only redirects have a ``next_title``."""
    return page_outlinks(
        records.withColumn("next_title", extract_redirect_target(col("page_xml")))
    )


def title_directory(records: DataFrame) -> DataFrame:
    """Materialize ``(title, next_title)`` from ``redirect_records``, keeping the highest ``record_id`` per title."""
    latest = last_rows(
        records.select("title", "next_title", "record_id"), ["record_id"], by=["title"]
    )
    return materialize(latest.drop("record_id"))


def resolve_redirects(directory: DataFrame) -> DataFrame:
    """Return each redirect's ``status`` (resolved, broken or loop), ``final_title`` and ``hops``.

    Uses pointer jumping: each pass appends to an open path the path starting at its endpoint, doubling its length.
    Every chain has a shorter chain as its suffix, so once a pass completes no path, only loops remain.
    """
    initial_status = when(col("next_title").isNull(), "resolved").otherwise("loop")
    target_statuses = directory.select(
        col("title").alias("final_title"), initial_status.alias("status")
    )
    first_hops = (
        directory.dropna()
        .select(
            "title",
            col("next_title").alias("final_title"),
            lit(1).cast("long").alias("hops"),
        )
        .join(target_statuses, "final_title", "left")
        .fillna({"status": "broken"})
    )
    is_open = col("status") == "loop"
    paths = IterationState(first_hops, open=count_if(is_open))
    prev_open_count = 0
    while paths.measured["open"] not in (0, prev_open_count):
        prev_open_count = paths.measured["open"]
        open_paths = paths.rows.where(is_open).select(
            col("title").alias("start"),
            col("final_title").alias("title"),
            col("hops").alias("hops_so_far"),
        )
        extended_paths = open_paths.join(paths.rows, "title").select(
            col("start").alias("title"),
            "final_title",
            (col("hops_so_far") + col("hops")).alias("hops"),
            "status",
        )
        paths.advance(paths.rows.where(~is_open).unionByName(extended_paths))
    return paths.rows.select(
        "title",
        "status",
        when(~is_open, col("final_title")).alias("final_title"),
        when(~is_open, col("hops")).cast("int").alias("hops"),
    )


def redirect_link_fixes(records: DataFrame) -> DataFrame:
    """Return each link in ``redirect_records`` that points to a redirect, with its resolved target.

    ``final_title`` is null if the redirect is broken or loops, meaning the link looks valid but reaches no page.
    """
    records = materialize(records)
    redirects = resolve_redirects(title_directory(records)).withColumnRenamed(
        "title", "dst"
    )
    links = candidate_links(records).distinct().join(redirects, "dst")
    final_title = when(col("status") == "resolved", col("final_title"))
    return links.select("src", "dst", "status", final_title.alias("final_title"))


def redirect_resolved_graph(records: DataFrame) -> LinkGraph:
    """Build a graph from ``redirect_records``, resolving section and redirect links to their target pages."""
    records = materialize(records)
    directory = title_directory(records)
    resolved_redirects = materialize(
        resolve_redirects(directory)
        .where(col("status") == "resolved")
        .select(col("title").alias("dst"), "final_title")
    )
    links = (
        candidate_links(records)
        .withColumn("dst", strip_section(col("dst")))
        .join(resolved_redirects, "dst", "left")
        .select("src", coalesce("final_title", "dst").alias("dst"))
    )
    return LinkGraph.build(directory.where(col("next_title").isNull()), links)
