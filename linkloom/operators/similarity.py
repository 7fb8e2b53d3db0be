"""Find pages with near-duplicate out-link sets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, least, lit

from linkloom.operators.graph import LinkGraph
from linkloom.operators.ordering import with_position
from linkloom.operators.overlaps import (
    count_set_overlaps,
    group_identical_sets,
    tiled_self_join,
)
from linkloom.sources.scratch import materialize

_EPSILON = 1e-9


def similar_link_sets(
    graph: LinkGraph, threshold: float = 0.8, min_links: int = 5
) -> DataFrame:
    """Return all pairs of pages whose out-links have a Jaccard similarity of at least ``threshold``.

    Identical sets are deduplicated before comparison. With each set sorted by ascending target frequency, two sets
    that meet the threshold must have overlapping prefixes (prefix filtering; Xiao, Wang, Lin and Yu, 2008). Hubs
    sort last, so pages that share only a hub never become candidate pairs.
    """
    link_sets = graph.links.select(
        col("src").alias("owner"), col("dst").alias("member")
    )
    owners = group_identical_sets(link_sets).where(col("size") >= min_links)
    representatives = owners.where(col("owner") == col("model")).select("owner", "size")
    entries = materialize(link_sets.join(representatives, "owner"))
    frequencies = materialize(
        entries.groupBy("member").agg(count("*").alias("holders"))
    )
    ordered = with_position(
        entries.join(frequencies, "member"), ["holders", "member"], by=["owner"]
    )
    prefixes = ordered.withColumn("rest", col("size") - col("position") + 1).where(
        (col("rest") >= threshold * col("size") - _EPSILON) & (col("holders") > 1)
    )
    # The overlap must reach this fraction of the two sizes' sum, within the suffixes from the first common target.
    # This gives the smaller set an even shorter prefix, so only that prefix is probed for candidate pairs.
    min_overlap_ratio = threshold / (1 + threshold)
    in_short_prefix = col("rest") >= 2 * min_overlap_ratio * col("size") - _EPSILON
    candidates = (
        tiled_self_join(
            prefixes.select("size", "owner", "rest", "member"),
            "member",
            is_probed=in_short_prefix,
        )
        .where(
            least("a.rest", "b.rest")
            >= min_overlap_ratio * (col("a.size") + col("b.size")) - _EPSILON
        )
        .select(col("a.owner").alias("a"), col("b.owner").alias("b"))
        .distinct()
    )
    similar_pairs = (
        count_set_overlaps(
            candidates, entries.select("owner", "member"), representatives
        )
        .withColumn("jaccard", col("shared") / col("either"))
        .where(col("jaccard") >= threshold)
        .join(owners.select(col("model").alias("a"), col("owner").alias("one")), "a")
        .join(owners.select(col("model").alias("b"), col("owner").alias("other")), "b")
        .select(
            least("one", "other").alias("a"),
            greatest("one", "other").alias("b"),
            "shared",
            "jaccard",
        )
    )
    identical_pairs = tiled_self_join(owners, "model").select(
        "a.owner", "b.owner", "a.size", lit(1.0)
    )
    return graph.with_titles(
        similar_pairs.union(identical_pairs), title_a="a", title_b="b"
    )
