"""Per-page degrees and graph-level degree statistics."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)

from linkloom.functions.aggregates import safe_correlation
from linkloom.operators.graph import neighbour_pairs
from linkloom.operators.placement import is_broadcastable
from linkloom.sources.scratch import materialize

TAIL_START = 10
# Capping the group count limits skew: a hub's links are spread over at least a ninth of the tasks.
MOST_PAGE_GROUPS = 16


def with_degrees(pages: DataFrame, edges: DataFrame, key: str = "title") -> DataFrame:
    """Add ``out_degree`` and ``in_degree`` to every page. Edges reference pages by the ``key`` column."""
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", key))
    degrees = endpoints.groupBy(key).agg(
        count_if(col("end") == 0).alias("out_degree"),
        count_if(col("end") == 1).alias("in_degree"),
    )
    return pages.join(degrees, key, "left").fillna(0, ["out_degree", "in_degree"])


def with_degree_stats(
    pages: DataFrame, edges: DataFrame, key: str = "title"
) -> DataFrame:
    """Add in- and out-degree, the number of ``mutual`` links and a ``status`` to every page."""

    def build_endpoint(page_col: str, outward: str, inward: str) -> Column:
        return struct(
            col(page_col).alias(key),
            col(outward).alias("outward"),
            col(inward).alias("inward"),
        )

    # Small page sets produce few partial aggregates anyway, and Spark can clean and pair their links in one shuffle.
    pairs = (
        neighbour_pairs(edges)
        if is_broadcastable(pages)
        else neighbour_pairs(_partition_edges_by_cell(edges), by=["cell"])
    )
    degrees = (
        pairs.select(
            inline(
                array(
                    build_endpoint("src", "forward", "backward"),
                    build_endpoint("dst", "backward", "forward"),
                )
            )
        )
        .groupBy(key)
        .agg(
            count_if("outward").alias("out_degree"),
            count_if("inward").alias("in_degree"),
            count_if(col("outward") & col("inward")).alias("mutual"),
        )
    )
    no_in_links = col("in_degree") == 0
    no_out_links = col("out_degree") == 0
    status = (
        when(no_in_links & no_out_links, "isolated")
        .when(no_in_links, "orphan")
        .when(no_out_links, "dead_end")
        .otherwise("linked")
    )
    page_stats = pages.join(degrees, key, "left").fillna(
        0, ["out_degree", "in_degree", "mutual"]
    )
    return page_stats.withColumn("status", status)


def deletion_impact(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Count the broken links, new orphans and new dead ends that deleting each page on its own would cause."""
    endpoint_stats = materialize(
        edges.select(
            inline(
                array(
                    _edge_endpoint("dst", "src", inward=True),
                    _edge_endpoint("src", "dst", inward=False),
                )
            )
        )
        .groupBy("title", "inward")
        .agg(count("*").alias("links"), F.min("other").alias("other"))
    )
    is_inward = col("inward")
    is_only_link = col("links") == 1
    broken_link_counts = endpoint_stats.where(is_inward).select(
        "title", col("links").alias("broken_links")
    )
    dependent_counts = (
        endpoint_stats.where(is_only_link)
        .groupBy(col("other").alias("title"))
        .agg(
            count_if(is_inward).alias("new_orphans"),
            count_if(~is_inward).alias("new_dead_ends"),
        )
    )
    return (
        pages.join(broken_link_counts, "title", "left")
        .join(dependent_counts, "title", "left")
        .fillna(0)
    )


def degree_distribution(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the page count per direction and degree, and the fraction of pages with at least that degree."""
    histogram = (
        with_degrees(pages, edges)
        .unpivot(
            [],
            [col("in_degree").alias("in"), col("out_degree").alias("out")],
            "direction",
            "degree",
        )
        .groupBy("direction", "degree")
        .agg(count("*").alias("pages"))
    )
    # A graph with E links has fewer than sqrt(2E) + 1 distinct degrees, so the window partitions stay small.
    direction_window = Window.partitionBy("direction")
    cumulative_pages = F.sum("pages").over(direction_window.orderBy(desc("degree")))
    return histogram.withColumn(
        "share_at_least", cumulative_pages / F.sum("pages").over(direction_window)
    )


def graph_summary(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row with graph size, sinks, orphans, reciprocity, assortativity and the in-degree tail exponent.

    The exponent is the discrete power-law estimate of Clauset, Shalizi and Newman (2009).
    """
    edges = materialize(edges.select("src", "dst"))
    page_stats = materialize(with_degree_stats(pages, edges))
    link_stats = edges.join(
        page_stats.select(
            col("title").alias("src"), col("out_degree").alias("source_out")
        ),
        "src",
    ).join(
        page_stats.select(
            col("title").alias("dst"), col("in_degree").alias("target_in")
        ),
        "dst",
    )
    in_degree = col("in_degree")
    out_degree = col("out_degree")
    zero = lit(0)
    tail_log_ratio = when(in_degree >= TAIL_START, log(in_degree / (TAIL_START - 0.5)))
    return page_stats.unionByName(link_stats, allowMissingColumns=True).agg(
        count("title").alias("pages"),
        count("src").alias("links"),
        count_if(out_degree == 0).alias("sinks"),
        count_if(in_degree == 0).alias("orphans"),
        coalesce(F.max(in_degree), zero).alias("max_in_degree"),
        coalesce(F.max(out_degree), zero).alias("max_out_degree"),
        try_divide(F.sum("mutual"), count("src")).alias("reciprocity"),
        safe_correlation("source_out", "target_in").alias("assortativity"),
        (1 + try_divide(count(tail_log_ratio), F.sum(tail_log_ratio))).alias(
            "tail_exponent"
        ),
    )


def _partition_edges_by_cell(edges: DataFrame) -> DataFrame:
    """Repartition edges by 2D grid ``cell``, co-locating reciprocal links and limiting the pages per partition.

    Each task shuffles one partial count per distinct page. To reduce that volume, pages are hashed into groups and
    each cell holds only the links between one pair of groups. With 55 tasks, any one page appears in at most 10.
    """
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_groups = min(math.ceil(math.sqrt(2 * num_partitions)), MOST_PAGE_GROUPS)
    num_group_pairs = num_groups * (num_groups + 1) // 2
    cells_per_pair = math.ceil(num_partitions / num_group_pairs)
    endpoints = least("src", "dst"), greatest("src", "dst")
    group_a, group_b = (
        pmod(F.hash(endpoint), lit(num_groups)) for endpoint in endpoints
    )
    low = least(group_a, group_b)
    high = greatest(group_a, group_b)
    cell = (high * (high + 1) / 2 + low) * cells_per_pair + pmod(
        xxhash64(*endpoints), lit(cells_per_pair)
    )
    return edges.withColumn("cell", cell.cast("int")).repartitionById(
        num_group_pairs * cells_per_pair, "cell"
    )


def _edge_endpoint(page_col: str, other: str, inward: bool) -> Column:
    """Build a ``(title, other, inward)`` struct for one endpoint of an edge."""
    return struct(
        col(page_col).alias("title"),
        col(other).alias("other"),
        lit(inward).alias("inward"),
    )
