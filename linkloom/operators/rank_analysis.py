"""Rank analysis and validation. ``saved_ranks`` always has the schema ``(title, scaled_rank, links)``."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    size,
    try_divide,
    when,
)

from linkloom.functions.aggregates import safe_correlation
from linkloom.operators import graph, rank
from linkloom.operators.adjacency import dedupe_adjacency, unknown_entries
from linkloom.operators.blocks import LinkBlocks
from linkloom.operators.degrees import with_degrees
from linkloom.operators.ordering import top_rows, with_running_totals
from linkloom.operators.report import is_important
from linkloom.operators.reviews import latest_labels
from linkloom.sources.scratch import materialize, materialize_with_metrics


def top_contributors(saved_ranks: DataFrame, per_page: int = 3) -> DataFrame:
    """Return the top contributors to each page that receives votes, with its overall voter count and vote total."""
    edges = saved_ranks.select(
        explode("links").alias("title"),
        col("title").alias("src"),
        "scaled_rank",
        size("links").alias("length"),
    )
    vote = col("scaled_rank") * (count("*") / col("length"))
    votes = edges.groupBy("title", "src", "scaled_rank", "length").agg(
        vote.alias("vote")
    )
    top_votes = top_rows(
        votes,
        per_page,
        [desc("vote"), "src"],
        by=["title"],
        voters=count("*"),
        total_votes=F.sum("vote"),
    )
    matched = top_votes.join(saved_ranks.select("title"), "title")
    return matched.select("title", "position", "src", "vote", "voters", "total_votes")


def rank_percentiles(saved_ranks: DataFrame) -> DataFrame:
    """Return each page's overall position, the fraction of pages ranked lower and the cumulative share of rank."""
    scaled = col("scaled_rank")
    ordered, totals = materialize_with_metrics(
        with_running_totals(
            saved_ranks.select("title", scaled),
            [scaled.desc(), "title"],
            position=lit(1),
            held=scaled,
        ),
        pages=F.max("position"),
        held=F.max("held"),
    )
    ties = materialize(
        ordered.groupBy(scaled).agg(F.max("position").alias("last_tied"))
    )
    page_count = lit(totals["pages"]).cast("long")
    total_rank = lit(totals["held"]).cast("double")
    return ordered.join(ties, "scaled_rank").select(
        "title",
        "position",
        ((page_count - col("last_tied")) / page_count).alias("share_below"),
        (col("held") / total_rank).alias("running_share"),
    )


def important_subgraph(saved_ranks: DataFrame) -> DataFrame:
    """Return the subgraph induced by the important pages, with cleaned links and in-degrees within the subgraph."""
    pages = materialize(saved_ranks.where(is_important(col("scaled_rank"))))
    targets = array_except("links", array("title"))
    candidate_edges = pages.select(
        col("title").alias("src"), explode(targets).alias("dst")
    )
    edges = graph.remove_red_links(candidate_edges, pages)
    adjacency = graph.adjacency_lists(pages.select("title", "scaled_rank"), edges)
    return with_degrees(adjacency, edges).drop("out_degree")


def mass_audit(adjacency: DataFrame, n: int, steps: int = rank.STEPS) -> DataFrame:
    """Report total rank mass, mass about to leak and L1 change for each iteration over raw adjacency lists."""
    deduped = materialize(dedupe_adjacency(adjacency))
    pages = materialize(
        deduped.join(unknown_entries(deduped), "title", "left").select(
            col("title").alias("id"),
            (size("links") == 0).cast("double").alias("sunk"),
            coalesce(try_divide("unknown_entries", size("links")), lit(0.0)).alias(
                "astray"
            ),
        )
    )
    snapshots = rank.iterate_scores(
        pages, LinkBlocks.from_lists(deduped), range(steps + 1)
    )
    history = reduce(
        DataFrame.unionByName,
        (scored.withColumn("iteration", lit(step)) for step, scored in snapshots),
    )
    mass = rank.unscale_rank(col("scaled_rank"), n)
    return (
        history.withColumn(
            "moved",
            F.abs(mass - lag(mass).over(Window.partitionBy("id").orderBy("iteration"))),
        )
        .groupBy("iteration")
        .agg(
            F.sum(mass).alias("total"),
            F.sum(mass * col("sunk")).alias("on_sinks"),
            F.sum(mass * col("astray")).alias("to_unknown"),
            F.sum("moved").alias("change"),
            count_if(is_important(mass, n)).alias("reported"),
        )
    )


def rank_movers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return rank changes for pages that are important in either of two ``(title, targets)`` snapshots.

    Both graphs are ranked in a single PageRank run.
    """
    combined = old.select("title", "targets", lit(False).alias("is_new")).unionByName(
        new.select("title", "targets", lit(True).alias("is_new"))
    )
    ranked = rank.pagerank(graph.LinkGraph.from_outlinks(combined, by=["is_new"]))
    old_important, new_important = (
        coalesce(is_important(col(name)), lit(False))
        for name in ("old_scaled", "new_scaled")
    )
    return (
        ranked.groupBy("title")
        .agg(
            F.max(when(~col("is_new"), col("scaled_rank"))).alias("old_scaled"),
            F.max(when(col("is_new"), col("scaled_rank"))).alias("new_scaled"),
        )
        .where(old_important | new_important)
        .withColumn("ratio", col("new_scaled") / col("old_scaled"))
        .withColumn(
            "status",
            when(old_important & new_important, "stayed")
            .when(new_important, "entered")
            .otherwise("left"),
        )
    )


def review_agreement(
    pages: DataFrame, edges: DataFrame, saved_ranks: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the Spearman correlation of importance grades with saved rank, in-degree and out-degree."""
    signals = ["saved_rank", "in_degree", "out_degree"]
    grades = latest_labels(reviews, "importance").select(
        "title", col("label").alias("grade")
    )
    unpivoted = materialize(
        with_degrees(pages, edges)
        .join(grades, "title")
        .join(
            saved_ranks.select("title", col("scaled_rank").alias("saved_rank")), "title"
        )
        .unpivot("title", [*signals, "grade"], "measure", "value")
    )
    value_counts = unpivoted.groupBy("measure", "value").agg(count("*").alias("tied"))
    mean_positions = materialize(
        with_running_totals(
            value_counts, ["value"], by=["measure"], last=col("tied")
        ).select(
            "measure", "value", (col("last") - (col("tied") - 1) / 2).alias("position")
        )
    )
    positions = (
        unpivoted.join(mean_positions, ["measure", "value"])
        .groupBy("title")
        .agg(
            *(
                F.max(when(col("measure") == name, col("position"))).alias(name)
                for name in [*signals, "grade"]
            )
        )
    )
    spearman = positions.agg(
        count("*").alias("pages"),
        *(safe_correlation(name, "grade").alias(name) for name in signals)
    )
    return spearman.unpivot("pages", signals, "signal", "spearman").select(
        "signal", "pages", "spearman"
    )
