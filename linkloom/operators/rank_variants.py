"""PageRank variants and related algorithms: warm start, reverse PageRank, damping sensitivity, TrustRank and HITS."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    inline,
    least,
    lit,
    struct,
)

from linkloom.operators.blocks import LinkBlocks
from linkloom.operators.graph import LinkGraph, reverse_links
from linkloom.operators.placement import shuffled
from linkloom.operators.rank import (
    RESET,
    STEPS,
    STEPS_PER_PLAN,
    ScoreSpec,
    run_scores,
    unscale_rank,
)
from linkloom.operators.report import is_important
from linkloom.operators.reviews import latest_labels
from linkloom.sources.scratch import materialize, materialize_with_metrics

WARM_STEPS = 4


def warm_start_pagerank(
    graph: LinkGraph, saved_ranks: DataFrame, steps: int = WARM_STEPS
) -> DataFrame:
    """Run PageRank starting from the ``scaled_rank`` of a previous run. New pages start at 1/N."""
    pages = materialize(
        graph.pages.join(
            saved_ranks.select("title", col("scaled_rank").alias("saved")),
            "title",
            "left",
        )
    )
    initial_score = coalesce("saved", lit(1.0))
    blocks = graph.forward_blocks().with_page_columns(pages.select("id", "saved"))
    return run_scores(pages, blocks, steps, [ScoreSpec(start=initial_score)]).select(
        "title",
        "scaled_rank",
        unscale_rank(initial_score, graph.size).alias("start_rank"),
        unscale_rank(col("scaled_rank"), graph.size).alias("rank"),
        col("saved").isNull().alias("is_new"),
    )


def reverse_pagerank(graph: LinkGraph) -> DataFrame:
    """Compute each page's ``rank`` on the original graph and its ``reverse_rank`` on the reversed graph."""
    pages = graph.pages
    for name, links in (
        ("rank", graph.links),
        ("reverse_rank", reverse_links(graph.links)),
    ):
        pages = run_scores(
            pages, LinkBlocks.from_links(links), scores=[ScoreSpec(name)]
        )
        pages = pages.withColumn(name, unscale_rank(col(name), graph.size))
    return pages.drop("id")


def damping_sensitivity(
    graph: LinkGraph, percentages: Sequence[int] = (50, 70, 85, 95)
) -> DataFrame:
    """Return the rank at each damping factor for pages that are important under at least one of them."""
    scores = {
        pct: ScoreSpec(f"scaled_{pct}", reset=1 - pct / 100, damping=pct / 100)
        for pct in percentages
    }
    ranked = run_scores(
        graph.pages, graph.forward_blocks(), scores=list(scores.values())
    )
    results = array(
        *(
            struct(
                lit(pct).alias("damping_pct"),
                unscale_rank(col(score.name), graph.size).alias("rank"),
                is_important(col(score.name)).alias("reported"),
            )
            for pct, score in scores.items()
        )
    )
    return ranked.where(exists(results, lambda result: result["reported"])).select(
        "title", inline(results)
    )


def trust_rank(graph: LinkGraph, reviews: DataFrame) -> DataFrame:
    """Compute each page's rank and TrustRank, the portion originating from pages whose latest label is not spam."""
    trust_labels = latest_labels(reviews, "is_spam").select(
        "title", (~col("label")).alias("trusted")
    )
    pages = materialize(
        graph.pages.join(trust_labels, "title", "left").fillna({"trusted": False})
    )
    seed = col("trusted").cast("double")
    blocks = graph.forward_blocks().with_page_columns(pages.select("id", "trusted"))
    return run_scores(
        pages,
        blocks,
        scores=[ScoreSpec("rank"), ScoreSpec("trust", seed, RESET * seed)],
    ).select(
        "title",
        "trusted",
        unscale_rank(col("rank"), graph.size).alias("rank"),
        unscale_rank(col("trust"), graph.size).alias("trust"),
        least(col("trust") / col("rank"), lit(1.0)).alias("trusted_share"),
    )


def hubs_and_authorities(graph: LinkGraph, steps: int = STEPS) -> DataFrame:
    """Compute Kleinberg's HITS ``hub`` and ``authority`` scores, each normalised to sum to 1.

    The updates are linear, so normalisation is deferred until scores are materialized and needs no extra pass.
    """
    if steps < 1:
        raise ValueError("at least one step is needed")
    forward = graph.forward_blocks()
    backward = graph.backward_blocks()

    def propagate(blocks: LinkBlocks, scores: DataFrame) -> DataFrame:
        return (
            blocks.send(scores, placed=shuffled)
            .groupBy("id")
            .agg(F.sum("score").alias("score"))
        )

    def normalize(scores: DataFrame) -> DataFrame:
        materialized, metrics = materialize_with_metrics(scores, total=F.sum("score"))
        return materialized.withColumn(
            "score", col("score") / (metrics["total"] or 1.0)
        )

    hubs = graph.pages.select("id", lit(1.0).alias("score"))
    for step in range(1, steps):
        hubs = propagate(backward, propagate(forward, hubs))
        if 2 * step % STEPS_PER_PLAN == 0:
            hubs = normalize(hubs)
    authorities = normalize(propagate(forward, hubs))
    hubs = normalize(propagate(backward, authorities))
    return (
        graph.pages.join(hubs.withColumnRenamed("score", "hub"), "id", "left")
        .join(authorities.withColumnRenamed("score", "authority"), "id", "left")
        .fillna(0.0, ["hub", "authority"])
        .drop("id")
    )
