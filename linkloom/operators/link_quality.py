"""Data quality reports on what is dropped when cleaning a dump into a graph, and what could be repaired."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    lit,
    min_by,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from linkloom.functions import markup
from linkloom.functions.titles import fold_case, fuzzy_match_key
from linkloom.operators.extract import candidate_links
from linkloom.operators.graph import distinct_links, distinct_pages, flag_existing_pages
from linkloom.sources.scratch import materialize


def cleaning_funnel(pages: DataFrame) -> DataFrame:
    """Count each title's mentions in ``(title, markup)`` rows by the first cleaning rule they match."""
    target = col("target")
    occurrences = col("times")
    mention_counts = materialize(
        pages.select(
            "title", explode_outer(markup.mentions(col("markup"))).alias("raw")
        )
        .groupBy("title", markup.mention_target(col("raw")).alias("target"))
        .agg(count("raw").alias("times"))
    )

    def sum_if(condition: Column, value: Column | int) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    targets_other_page = target != col("title")
    return (
        flag_existing_pages(
            mention_counts, "target", distinct_pages(mention_counts), "works"
        )
        .groupBy("title")
        .agg(
            F.sum(occurrences).alias("mentions"),
            sum_if(target.isNull(), occurrences).alias("empty_mentions"),
            sum_if(~targets_other_page, occurrences).alias("self_links"),
            sum_if(targets_other_page, occurrences - 1).alias("repeated_links"),
            sum_if(targets_other_page & ~col("works"), 1).alias("red_links"),
            sum_if(targets_other_page & col("works"), 1).alias("kept_links"),
        )
    )


def wanted_pages(
    pages: DataFrame, links: DataFrame, saved_ranks: DataFrame
) -> DataFrame:
    """Return missing link targets with the count and total saved rank of the pages that link to them."""
    red_links = distinct_links(links.where(col("dst") != "")).join(
        pages.select(col("title").alias("dst")), "dst", "left_anti"
    )
    sources = materialize(
        pages.join(saved_ranks, "title", "left").select(
            col("title").alias("src"), "scaled_rank"
        )
    )
    return (
        red_links.join(sources, "src")
        .groupBy(col("dst").alias("target"))
        .agg(
            F.sum("mentions").alias("mentions"),
            count("*").alias("linking_pages"),
            coalesce(F.sum("scaled_rank"), lit(0.0)).alias("linking_rank"),
        )
    )


def red_link_repairs(titles: DataFrame, links: DataFrame) -> DataFrame:
    """For each red link target that fuzzy-matches a title, suggest the most linked matching page."""
    occurrences = titles.select(
        col("title").alias("text"), lit(True).alias("as_title")
    ).unionByName(links.select(col("dst").alias("text"), lit(False).alias("as_title")))
    title_stats = materialize(
        occurrences.dropna()
        .groupBy("text")
        .agg(
            bool_or("as_title").alias("is_page"),
            count_if(~col("as_title")).alias("mentions"),
        )
        .withColumn("loose", fuzzy_match_key(col("text")))
    ).where(col("loose") != "")
    suggestions = materialize(
        title_stats.where("is_page")
        .groupBy("loose")
        .agg(
            min_by("text", struct(-col("mentions"), "text")).alias("suggestion"),
            count("*").alias("candidates"),
        )
    )
    repairs = title_stats.where(~col("is_page")).join(suggestions, "loose")
    return repairs.select(
        col("text").alias("target"), "suggestion", "candidates", "mentions"
    )


def title_collisions(records: DataFrame) -> DataFrame:
    """Find groups of two or more records whose titles match case-insensitively.

    Records are compared by digest, so their XML is never shuffled.
    """
    xml = col("page_xml")
    versions = (
        records.groupBy(
            markup.extract_title(xml).alias("title"),
            unhex(sha2(xml, 256)).alias("digest"),
        )
        .agg(count("*").alias("copies"), F.max("record_id").alias("record_id"))
        .where(col("title").isNotNull())
    )
    return (
        versions.groupBy(fold_case(col("title")).alias("folded"))
        .agg(
            F.sum("copies").alias("records"),
            count("*").alias("versions"),
            sort_array(collect_set("title")).alias("titles"),
            F.max("record_id").alias("last_record_id"),
        )
        .where(col("records") > 1)
    )


def link_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the links added or removed between two ``(title, targets)`` snapshots, with the cause of each change.

    The ``cause`` is ``source`` or ``target`` if that page is missing from the other snapshot, and otherwise ``text``.
    """
    snapshots = old.select("title", "targets", lit(False).alias("is_new")).unionByName(
        new.select("title", "targets", lit(True).alias("is_new"))
    )
    presence_flags = struct(
        bool_or(~col("is_new")).alias("old"), bool_or("is_new").alias("new")
    )
    pages = materialize(snapshots.groupBy("title").agg(presence_flags.alias("seen")))
    in_old, in_new = (
        col(f"text.{side}") & col(f"target.{side}") for side in ("old", "new")
    )

    def is_missing(endpoint: str) -> Column:
        return ~when(in_new, col(f"{endpoint}.old")).otherwise(col(f"{endpoint}.new"))

    return (
        candidate_links(snapshots, "is_new")
        .groupBy("src", "dst")
        .agg(presence_flags.alias("text"))
        .join(pages.toDF("dst", "target"), "dst")
        .where(in_old != in_new)
        .join(pages.toDF("src", "source"), "src")
        .select(
            "src",
            "dst",
            when(in_new, "added").otherwise("removed").alias("change"),
            when(is_missing("source"), "source")
            .when(is_missing("target"), "target")
            .otherwise("text")
            .alias("cause"),
        )
    )
