"""Link prediction: suggest missing links between pages.

10% of the links are held out. Short random walks over the remaining links generate candidate targets for each
page, and a logistic regression is trained to identify the held-out links among them. The highest-scoring
candidates that are not existing links become the suggestions.
"""

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    floor,
    isnull,
    least,
    lit,
    log1p,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from linkloom.learning.training import report_metrics
from linkloom.operators.blocks import BLOCK_SIZE, LinkBlocks
from linkloom.operators.degrees import with_degrees
from linkloom.operators.graph import LinkGraph, reverse_links
from linkloom.operators.ordering import top_rows, with_position
from linkloom.operators.placement import choose_join_strategy, tasks_for
from linkloom.operators.walks import move_walkers, start_walkers
from linkloom.sources.folders import write_table
from linkloom.sources.scratch import materialize, materialize_with_metrics

SUGGESTIONS = "suggestions"
HIDDEN_SHARE = 0.1
WALK_GRAIN = 1 / 64
POPULAR_DEPTH = 64
CLUES_PER_TASK = 2**20
EVIDENCE = ("links_back", "two_clicks", "listed_together")
FEATURES = (*EVIDENCE, "popularity")


def suggest_links(
    graph: LinkGraph,
    output_dir: str,
    eval_links: DataFrame | None = None,
    per_page: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Write and return ``(src, position, dst, score)``: ``per_page`` new targets for each page with outbound links.

    If ``eval_links`` is provided, as ``(src, dst)`` titles from another snapshot, also report how many of those
    links were predicted by the model and how many by a popularity baseline.
    """
    pages = materialize(
        with_position(
            with_degrees(graph.pages.select("id"), graph.links, key="id"),
            [desc("in_degree"), "id"],
        )
    )
    baseline = materialize(_build_popularity_baseline(graph.links, pages, per_page))
    candidates = materialize(_generate_candidates(graph, pages, baseline, seed))
    scored = candidates.where(~col("is_hidden")).select(
        "src", "dst", _fit_link_scorer(candidates).alias("score")
    )
    top_candidates = top_rows(
        scored, per_page, [desc("score"), "dst"], by=["src"]
    ).select("src", "position", "dst", "score")
    suggestions = write_table(
        graph.with_titles(top_candidates, src="src", dst="dst"),
        f"{output_dir}/{SUGGESTIONS}",
    )
    if eval_links is not None:
        report_metrics(
            _count_hits(
                suggestions,
                graph.with_titles(baseline, src="src", dst="dst"),
                eval_links,
            ),
            output_dir,
        )
    return suggestions


def _build_popularity_baseline(
    links: DataFrame, pages: DataFrame, per_page: int
) -> DataFrame:
    """Return ``(src, dst)``: the top pages by in-degree for each source, excluding self-links and existing links.

    Each source scans the popularity ranking only deep enough to allow for skipping its existing links.
    """
    popularity_ranks = pages.select(
        col("id").alias("dst"), col("position").alias("place")
    )
    shallow_depth = count_if(col("place") <= POPULAR_DEPTH) + per_page + 1
    scan_depth = when(shallow_depth <= POPULAR_DEPTH, shallow_depth).otherwise(
        count("*") + per_page + 1
    )
    candidates = (
        links.join(popularity_ranks, "dst")
        .groupBy("src")
        .agg(scan_depth.alias("depth"))
        .withColumn("start", explode(sequence(lit(1), "depth", lit(BLOCK_SIZE))))
        .repartition("src", "start")
        .select(
            "src",
            explode(
                sequence("start", least("depth", col("start") + BLOCK_SIZE - 1))
            ).alias("place"),
        )
        .join(popularity_ranks, "place")
        .where(col("src") != col("dst"))
        .join(links, ["src", "dst"], "left_anti")
    )
    return top_rows(candidates, per_page, ["place"], by=["src"]).select("src", "dst")


def _generate_candidates(
    graph: LinkGraph, pages: DataFrame, baseline: DataFrame, seed: int
) -> DataFrame:
    """Return ``(src, dst, is_hidden, *FEATURES)`` for candidate pairs that are unlinked or held out.

    Random walks multiply the row count and rarely repeat a pair, so the signals are repartitioned before any
    aggregation, with the partition count based on their estimated size. The pairs are then joined to the pages
    without a sort.
    """
    is_held_out = F.abs(xxhash64(lit(seed), "src", "dst") / 2.0**63) < HIDDEN_SHARE
    observed_links = graph.links.where(~is_held_out)
    forward, backward = (
        LinkBlocks.from_links(links, longest=graph.size)
        for links in (observed_links, reverse_links(observed_links))
    )

    def walk_two_hops(first_hop: LinkBlocks, feature_name: str) -> DataFrame:
        midpoints = move_walkers(
            start_walkers(graph.pages, seed), first_hop, WALK_GRAIN
        )
        endpoints = move_walkers(midpoints, forward, WALK_GRAIN)
        return endpoints.select(
            col("origin").alias("src"),
            col("id").alias("dst"),
            (endpoints.mass / WALK_GRAIN).alias(feature_name),
        )

    signal_dfs = [
        baseline,
        graph.links.select("src", "dst", is_held_out.alias("is_hidden")),
        reverse_links(graph.links).select("src", "dst", lit(1.0).alias("links_back")),
        walk_two_hops(forward, "two_clicks"),
        walk_two_hops(backward, "listed_together"),
    ]
    num_partitions = tasks_for(
        pages, 2 * (graph.size / WALK_GRAIN + graph.links.count()), CLUES_PER_TASK
    )
    join_hint = choose_join_strategy(graph.size)
    feature_aggs = (
        log1p(zeroifnull(F.sum(name).cast("float"))).alias(name) for name in EVIDENCE
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), signal_dfs
        )
        .where(col("src") != col("dst"))
        .repartition(num_partitions, "src", "dst")
        .groupBy("src", "dst")
        .agg(
            F.max("is_hidden").alias("is_hidden"),
            bool_or(isnull("is_hidden")).alias("proposed"),
            *feature_aggs,
        )
        .where(col("proposed") & coalesce("is_hidden", lit(True)))
        .fillna({"is_hidden": False})
        .join(
            join_hint(
                pages.where(col("out_degree") > 0).select(col("id").alias("src"))
            ),
            "src",
        )
        .join(join_hint(pages.select(col("id").alias("dst"), "in_degree")), "dst")
        .withColumn(
            "popularity", log1p(col("in_degree") - col("is_hidden").cast("int"))
        )
        .drop("in_degree", "proposed")
    )


def _fit_link_scorer(candidates: DataFrame) -> Column:
    """Fit a logistic regression and return an expression for the probability that a candidate is a held-out link.

    If only one class is present, every feature gets a weight of 1. Candidates are first aggregated into feature
    bins of width 0.25, so each training iteration scans only a few thousand weighted rows.
    """
    bin_exprs = (floor(4 * col(name)) for name in FEATURES)
    binned, label_stats = materialize_with_metrics(
        candidates.groupBy(col("is_hidden").cast("double").alias("label"), *bin_exprs)
        .agg(count("*").alias("weight"), *(avg(name).alias(name) for name in FEATURES))
        .select("label", "weight", *FEATURES),
        outcomes=F.max("label") - F.min("label"),
    )
    intercept, weights = 0.0, [1.0] * len(FEATURES)
    if label_stats["outcomes"]:
        train_df = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(binned)
        model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=15).fit(
            train_df
        )
        intercept, weights = model.intercept, model.coefficients.toArray().tolist()
    logit = sum(
        (weight * col(name) for name, weight in zip(FEATURES, weights, strict=True)),
        lit(intercept),
    )
    return 1 / (1 + exp(-logit))


def _count_hits(
    suggestions: DataFrame, baseline: DataFrame, eval_links: DataFrame
) -> DataFrame:
    predictions = suggestions.select("src", "dst", lit(True).alias("by_model")).union(
        baseline.select("src", "dst", lit(False))
    )
    return predictions.join(eval_links.distinct(), ["src", "dst"], "left_semi").agg(
        count_if("by_model").alias("model_hits"),
        count_if(~col("by_model")).alias("baseline_hits"),
    )
