"""Graph contraction: remove chains, series and trees in a few iterations to avoid traversing them hop by hop."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, xxhash64

from linkloom.operators.blocks import LinkBlocks
from linkloom.operators.graph import symmetrize_pairs
from linkloom.operators.traversal import propagate_min_priority
from linkloom.sources.scratch import (
    IterationState,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


def contract_low_degree_pages(links: IterationState, seed: int) -> DataFrame | None:
    """Run one contraction round on the distinct ``(src, dst)`` links, preserving reachability among remaining pages.

    A page is a candidate if linking all its predecessors to all its successors takes no more links than it has.
    Sources and sinks are always removed. Other candidates are removed if their hash is lower than that of their
    candidate neighbours, which selects about a third of any chain. Returns the ``(id, other, outward)`` links of the
    removed pages, excluding sources and sinks, or None if there were no candidates.
    """
    out_degree = count_if("outward")
    in_degree = count_if(~col("outward"))
    endpoints = links.rows.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (id, other, outward)"
    )
    candidates, candidate_count = materialize_with_count(
        endpoints.groupBy("id")
        .agg(
            (in_degree.cast("double") * out_degree).alias("bypasses"),
            count("*").alias("links"),
        )
        .where(col("bypasses") <= col("links"))
        .select("id", when(col("bypasses") > 0, xxhash64(lit(seed), "id")).alias("lot"))
    )
    if not candidate_count:
        return None
    conflicts = (
        links.rows.join(candidates.toDF("src", "src_lot"), "src")
        .join(candidates.toDF("dst", "dst_lot"), "dst")
        .dropna()
    )
    deferred = conflicts.selectExpr("if(src_lot > dst_lot, src, dst) AS id").distinct()
    selected = materialize(candidates.join(deferred, "id", "left_anti"))
    removed_links = materialize(endpoints.join(selected, "id"))
    bypassed_links = removed_links.where(col("lot").isNotNull())
    sources, targets = (
        bypassed_links.where(col("outward") == is_outward).select("id", "other")
        for is_outward in (False, True)
    )
    shortcuts = (
        sources.toDF("id", "src")
        .join(targets.toDF("id", "dst"), "id")
        .where("src <> dst")
        .drop("id")
    )
    links.advance(
        _filter_links_by_pages(
            links.rows.unionByName(shortcuts), selected, "left_anti"
        ).distinct()
    )
    return bypassed_links.drop("lot")


def prune_trees(pairs: DataFrame) -> DataFrame:
    """Return the undirected ``(src, dst)`` pairs that remain after pruning all trees (the 2-core).

    Each iteration removes every leaf along with the chain leading to it, which at least halves the leaf count.
    Chain labels are reused between iterations, so previously labelled chains only need to be merged.
    """
    state = IterationState(pairs)
    origins = pairs.toDF("id", "origin").limit(0)
    while True:
        chain_pages, metrics = materialize_with_metrics(
            symmetrize_pairs(state.rows)
            .groupBy(col("src").alias("id"))
            .count()
            .where(col("count") <= 2),
            leaves=count_if(col("count") == 1),
        )
        if not metrics["leaves"]:
            return state.rows
        chains = LinkBlocks.from_links(
            symmetrize_pairs(
                _filter_links_by_pages(state.rows, chain_pages, "left_semi")
            ),
            longest=2,
        )
        labelled = chain_pages.join(origins, "id", "left").withColumn(
            "origin", coalesce("origin", "id")
        )
        origins = propagate_min_priority(
            chains, labelled.withColumn("priority", xxhash64("origin")), two_way=True
        )
        leaf_origins = materialize(
            chain_pages.where(col("count") == 1)
            .join(origins, "id")
            .select("origin")
            .distinct()
        )
        state.advance(
            _filter_links_by_pages(
                state.rows,
                materialize(origins.join(leaf_origins, "origin", "left_semi")),
                "left_anti",
            )
        )


def _filter_links_by_pages(links: DataFrame, pages: DataFrame, how: str) -> DataFrame:
    for endpoint in ("src", "dst"):
        links = links.join(pages.select(col("id").alias(endpoint)), endpoint, how)
    return links.select("src", "dst")
