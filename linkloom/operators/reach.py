"""Approximate all-pairs distance statistics, computed without enumerating page pairs.

Each page has a HyperLogLog sketch of the pages that can reach it within k hops. Its sketch for k + 1 is
the union of its own sketch and those of the pages linking to it (HyperBall; Boldi and Vigna, 2013).

One sketch per link would be far larger than the graph. Registers are independent, so each pass is structured as a
block matrix multiplication: sketches are partitioned by register stripe, links by destination group, and each task
joins one stripe to one group. A pass writes each sketch once and shuffles none, regardless of the number of links.
"""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    element_at,
    hll_sketch_agg,
    inline,
    lit,
    posexplode,
    substring,
    xxhash64,
    zeroifnull,
)

from linkloom.errors import LinkloomError
from linkloom.operators.graph import LinkGraph
from linkloom.operators.placement import repartition_for_fanout
from linkloom.operators.stripes import (
    SKETCH_SCHEMA,
    STRIPES,
    SketchLayout,
    aggregate_ball_sizes,
    init_sketches,
    grow,
    build_link_tile,
)
from linkloom.sources.scratch import (
    AppendOnlyTable,
    IterationState,
    materialize,
    materialize_with_metrics,
    shuffles_freed,
)

# Sketches of 2^10 and 2^11 registers, which have standard errors of 3.3% and 2.3%.
CENTRALITY_SKETCH_BITS = 10
PROFILE_SKETCH_BITS = 11

REGISTERS_PER_TASK = 2**27
LINKS_PER_TASK = 2**24
BLOCKS_PER_TASK = 32

REGISTERS_PER_STORED_BYTE = 2
WAVE_BYTES_PER_CORE = 2**28
# Each wave (batch of stripes) runs every pass, so beyond this limit the wave size grows instead of the wave count.
MOST_WAVES = 16


def harmonic_centrality(
    graph: LinkGraph, sketch_bits: int = CENTRALITY_SKETCH_BITS
) -> DataFrame:
    """Return each page's exact ``in_degree`` and its estimated sum of 1 / distance from all other pages."""
    page_stats = _run_hyperball(graph, sketch_bits).select(
        inline(arrays_zip("id", "in_degree", "centrality"))
    )
    return graph.pages.join(page_stats, "id").select("title", "in_degree", "centrality")


def distance_profile(
    graph: LinkGraph, max_hops: int = 10, sketch_bits: int = PROFILE_SKETCH_BITS
) -> DataFrame:
    """Estimate the number of ordered page ``pairs`` within each distance from 1 to ``max_hops``."""
    by_block = _run_hyperball(graph, sketch_bits, max_hops).select(
        posexplode("pairs").alias("place", "pairs")
    )
    pair_counts = [
        total for _, total in sorted(by_block.groupBy("place").sum("pairs").collect())
    ] or [0]
    pair_counts += pair_counts[-1:] * (max_hops - len(pair_counts))
    hops = col("id").cast("int")
    return graph.pages.sparkSession.range(1, max_hops + 1, numPartitions=1).select(
        hops.alias("hops"),
        element_at(lit(pair_counts), hops).cast("long").alias("pairs"),
    )


def _run_hyperball(
    graph: LinkGraph, sketch_bits: int, max_hops: float = math.inf
) -> DataFrame:
    """Return one row of arrays per block: ``id``, ``in_degree`` and ``centrality`` by page, and ``pairs`` by distance.

    The one-hop count is exact. For large graphs, stripes are processed in waves, and only one wave's sketches are on
    disk at a time.
    """
    spark = graph.pages.sparkSession
    cores = spark.sparkContext.defaultParallelism
    with shuffles_freed(spark):
        seeds, metrics = materialize_with_metrics(
            _seeds(graph, sketch_bits), links=zeroifnull(F.sum("in_degree"))
        )
    layout = _choose_layout(
        graph.size, metrics["links"], 2**sketch_bits // STRIPES, cores
    )
    blocks = repartition_for_fanout(
        seeds.withColumn("block", col("id") % layout.blocks), "block"
    ).groupBy("block")
    sketch_bytes = graph.size * 2**sketch_bits // REGISTERS_PER_STORED_BYTE
    num_waves = min(
        sketch_bytes // (WAVE_BYTES_PER_CORE * cores) + 1, MOST_WAVES, STRIPES
    )
    tiles = _build_link_tiles(graph, layout).persist()
    tallies = AppendOnlyTable()

    def propagate_sketches(stripes: range) -> int:
        """Update ``stripes`` until convergence or ``max_hops``, appending to ``tallies``. Return the pass count."""
        initial_sketches = blocks.applyInArrow(
            lambda pages: init_sketches(layout, stripes, pages), SKETCH_SCHEMA
        )
        state = IterationState(
            initial_sketches, ["stripe"], growing=F.sum("growing"), rows=count("*")
        )
        hops = 0
        while True:
            tallies.add(
                state.rows.where("growing > 0").select(
                    "stripe", "block", "tally", lit(hops).alias("hops")
                )
            )
            if not state.measured["growing"] or hops >= max_hops:
                state.free()
                return hops
            state.advance(
                _colocate_sketches_and_links(state.rows, stripes, tiles).mapInArrow(
                    partial(grow, layout), SKETCH_SCHEMA
                )
            )
            if state.measured["rows"] > len(stripes) * layout.blocks:
                raise LinkloomError(
                    "a stripe of sketches met a group of links in more than one task"
                )
            hops += 1

    try:
        tiles.count()
        with shuffles_freed(spark):
            num_passes = max(
                1,
                *(
                    propagate_sketches(range(wave, STRIPES, num_waves))
                    for wave in range(num_waves)
                ),
            )
            block_stats = blocks.cogroup(tallies.rows.groupBy("block")).applyInArrow(
                lambda pages, block_tallies: aggregate_ball_sizes(
                    layout, num_passes, pages, block_tallies
                ),
                "id array<long>, in_degree array<long>, centrality array<double>, pairs array<long>",
            )
            return materialize(block_stats)
    finally:
        tiles.unpersist()


def _colocate_sketches_and_links(
    sketches: DataFrame, stripes: range, tiles: DataFrame
) -> DataFrame:
    """Join each block's sketches to its links, with one partition per (stripe, group) pair."""
    sketches, tiles = sketches.select("stripe", "block", "sketches"), tiles.hint(
        "shuffle_replicate_nl"
    )
    stripe_dfs = (
        sketches.where(f"stripe = {stripe}").coalesce(1).hint("shuffle_replicate_nl")
        for stripe in stripes
    )
    return reduce(
        DataFrame.union, (stripe_df.join(tiles, "block") for stripe_df in stripe_dfs)
    )


def _choose_layout(
    pages: int, links: int, stripe_width: int, cores: int
) -> SketchLayout:
    """Choose a layout with enough groups to use every core, so no task gets all the links or exceeds its size limit."""
    load = max(pages * stripe_width / REGISTERS_PER_TASK, links / LINKS_PER_TASK)
    num_groups = max(2, math.ceil(cores / STRIPES), math.ceil(load))
    num_blocks = num_groups * max(1, math.ceil(load / num_groups * BLOCKS_PER_TASK))
    return SketchLayout(
        num_groups, num_blocks, math.ceil(pages / num_blocks), stripe_width
    )


def _seeds(graph: LinkGraph, sketch_bits: int) -> DataFrame:
    """Return ``(id, coupon, in_degree)`` per page. The HLL coupon encodes the page's register index and value.

    In the DataSketches format, a single-item sketch is an 8-byte header followed by that item's coupon.
    """
    coupon = substring(hll_sketch_agg(xxhash64("title"), sketch_bits), 9, 4)
    degrees = graph.links.groupBy(col("dst").alias("id")).agg(
        count("*").alias("in_degree")
    )
    return (
        graph.pages.groupBy("id")
        .agg(coupon.alias("coupon"))
        .join(degrees, "id", "left")
        .fillna({"in_degree": 0})
    )


def _build_link_tiles(graph: LinkGraph, layout: SketchLayout) -> DataFrame:
    """Build ``(group, block, links)`` tiles, one partition per group. A self-loop puts each block in its own group."""
    self_loops = graph.pages.where(col("id") < layout.blocks).selectExpr(
        "id AS src", "id AS dst"
    )
    return (
        graph.links.select("src", "dst")
        .union(self_loops)
        .withColumns(
            {
                "group": (col("dst") % layout.groups).cast("int"),
                "block": col("src") % layout.blocks,
            }
        )
        .groupBy("group", "block")
        .applyInArrow(
            lambda links: build_link_tile(layout, links),
            "group int, block long, links binary",
        )
        .repartitionById(layout.groups, "group")
    )
