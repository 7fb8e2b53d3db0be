"""Lookup tables for search and navigation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    size,
    sort_array,
    translate,
    trim,
    when,
)

from linkloom.functions import markup
from linkloom.functions.titles import fold_case, extract_search_terms
from linkloom.operators.extract import link_mentions
from linkloom.operators.graph import distinct_pages, filter_existing_pages
from linkloom.operators.ordering import top_rows, with_position
from linkloom.sources.scratch import materialize


def anchor_text_index(pages: DataFrame) -> DataFrame:
    """Map each anchor text in ``(title, markup)`` rows to its target pages and their mention counts.

    The anchor text is the link's label, falling back to the target's display form, in lower case.
    """
    target = markup.mention_target(col("raw"))
    label = trim(markup.extract_anchor_text(col("raw")))
    anchor_text = when(label != "", label).otherwise(translate(target, "_", " "))
    anchor_counts = (
        link_mentions(pages)
        .where(target != col("src"))
        .groupBy(fold_case(anchor_text).alias("anchor"), target.alias("target"))
        .agg(count("*").alias("mentions"), count_distinct("src").alias("linking_pages"))
    )
    entries = materialize(
        filter_existing_pages(anchor_counts, "target", distinct_pages(pages))
    )
    totals = materialize(
        entries.groupBy("anchor").agg(F.sum("mentions").alias("total"))
    )
    return (
        entries.join(totals, "anchor")
        .withColumn("share", col("mentions") / col("total"))
        .drop("total")
    )


def backlink_index(edges: DataFrame, slice_size: int = 500) -> DataFrame:
    """Return each page's sorted in-links in numbered slices, which bounds row size for high in-degree pages.

    Distributed row numbering is applied only to pages that need more than one slice.
    """
    inlinks = materialize(edges.select(col("dst").alias("title"), "src"))
    hubs = materialize(
        inlinks.groupBy("title")
        .agg(count("*").alias("in_degree"))
        .where(col("in_degree") > slice_size)
    )
    hub_inlinks = with_position(inlinks.join(hubs, "title"), ["src"], by=["title"])
    non_hub_inlinks = inlinks.join(hubs, "title", "left_anti").withColumn(
        "position", lit(1)
    )
    return (
        hub_inlinks.unionByName(non_hub_inlinks, allowMissingColumns=True)
        .groupBy(
            "title", ceil(col("position") / slice_size).alias("slice_no"), "in_degree"
        )
        .agg(sort_array(collect_list("src")).alias("sources"))
        .select(
            "title",
            "slice_no",
            "sources",
            coalesce("in_degree", size("sources")).alias("in_degree"),
        )
    )


def title_search_index(saved_ranks: DataFrame, per_term: int = 10) -> DataFrame:
    """Build an inverted index from each title term to its top-ranked pages and total number of matching pages."""
    postings = saved_ranks.select(
        explode(extract_search_terms(col("title"))).alias("term"),
        "title",
        "scaled_rank",
    )
    top_postings = top_rows(
        postings,
        per_term,
        [desc("scaled_rank"), "title"],
        by=["term"],
        matches=count("*"),
    )
    return top_postings.select("term", "position", "title", "scaled_rank", "matches")
