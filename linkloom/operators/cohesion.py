"""Graph cohesion metrics. Links are treated as undirected, and reciprocal links count once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    least,
    lit,
    min_by,
    percentile,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from linkloom.operators.blocks import BLOCK_SIZE, LinkBlocks
from linkloom.operators.contraction import prune_trees
from linkloom.operators.core_bounds import compute_core_bounds
from linkloom.operators.graph import LinkGraph, symmetrize_pairs, neighbour_pairs
from linkloom.operators.ordering import assign_sequential_ids
from linkloom.operators.placement import shuffled, tasks_for
from linkloom.sources.scratch import materialize, materialize_with_metrics

VOTES_PER_PLAN = 5
# Maximum number of pages ordered by degree. Caps the broadcast id mapping at about 16 MB, regardless of graph size.
MOST_HUBS = 2**18
# Number of top hubs whose adjacency lists are broadcast. They list only each other: at most 8 MB for any graph size.
TOP_HUBS = 2**11
LISTED_PER_TASK = 1_000_000


def compute_clustering_coefficients(graph: LinkGraph) -> DataFrame:
    """Return the graph's pages with their ``neighbours``, ``triangles`` and local ``clustering`` coefficient.

    Pages are renumbered so that hubs sort last, and each adjacency list keeps only higher-numbered neighbours. This
    bounds list length by max(sqrt(2E), 2E / MOST_HUBS), regardless of hub degree. Each triangle (low, middle, top)
    is counted once: top follows middle in low's adjacency list and also appears in middle's.
    """
    hubs = _renumber_hubs(graph)
    number_type = "int" if graph.size + MOST_HUBS < 2**31 else "bigint"

    def remap_hub_ids(df: DataFrame, column: str) -> DataFrame:
        joined = df.join(broadcast(hubs), col(column) == col("hub"), "left")
        return joined.withColumn(
            column, coalesce("hub_number", column).cast(number_type)
        ).select(df.columns)

    # A single shuffle on the lower endpoint covers both deduplicating reciprocal links and building adjacency lists.
    links = remap_hub_ids(remap_hub_ids(graph.links, "src"), "dst")
    pairs = neighbour_pairs(links.repartition(least("src", "dst")))
    adjacency, metrics = materialize_with_metrics(
        pairs.groupBy(col("src").alias("low")).agg(
            sort_array(collect_set("dst")).alias("above")
        ),
        listed=F.sum(size("above")),
    )

    first_top_hub = graph.size + max(hubs.count() - TOP_HUBS, 0)
    triangles = _find_triangles(
        adjacency,
        first_top_hub,
        tasks_for(adjacency, metrics["listed"] or 0, LISTED_PER_TASK),
    )
    corners = triangles.select(
        size("tops").alias("found"),
        posexplode(concat(array("low", "middle"), "tops")).alias("corner", "number"),
    )
    # Lower endpoints are counted from their adjacency lists, so they are only reshuffled if they have triangles.
    partial_counts = corners.where("corner > 0 OR found > 0").selectExpr(
        "number",
        "int(corner = 1) AS neighbours",
        "if(corner < 2, found, 1) AS triangles",
    )
    page_counts = (
        partial_counts.union(adjacency.select("low", size("above"), lit(0)))
        .groupBy("number")
        .agg(
            F.sum("neighbours").alias("neighbours"),
            F.sum("triangles").alias("triangles"),
        )
    )
    neighbours = col("neighbours").cast("double")
    clustering = when(neighbours < 2, 0.0).otherwise(
        2 * col("triangles") / (neighbours * (neighbours - 1))
    )
    return (
        remap_hub_ids(graph.pages.withColumn("number", col("id")), "number")
        .join(page_counts, "number", "left")
        .select("id", *graph.pages.drop("id").columns, "neighbours", "triangles")
        .fillna(0, ["neighbours", "triangles"])
        .withColumn("clustering", clustering)
    )


def core_numbers(graph: LinkGraph, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return the graph's pages with their ``neighbours`` and exact ``core_number``.

    Pages in trees have core number 1 and are pruned first. Starting from its degree in the remaining graph, each
    page's bound is lowered to the h-index of its neighbours' bounds until convergence (Montresor, De Pellegrini and
    Miorandi, 2013).
    """
    pairs = materialize(neighbour_pairs(graph.links).select("src", "dst"))
    blocks = LinkBlocks.from_links(
        symmetrize_pairs(prune_trees(pairs)), longest=graph.size, block_size=block_size
    )
    linked_pages = _count_neighbours(pairs).join(
        compute_core_bounds(blocks, graph.size), "id", "left"
    )
    cores = linked_pages.select(
        "id", "neighbours", coalesce("bound", lit(1)).cast("int").alias("core_number")
    )
    return graph.pages.join(cores, "id", "left").fillna(
        0, ["neighbours", "core_number"]
    )


def detect_communities(graph: LinkGraph, votes: int = 10) -> DataFrame:
    """Run label propagation and return each page's ``community`` and the number of ``pages`` in it.

    In each of ``votes`` synchronous iterations, every page adopts the most frequent label among itself and its
    neighbours. Ties are broken by title order.
    """
    self_loops = graph.pages.select(col("id").alias("src"), col("id").alias("dst"))
    blocks = LinkBlocks.from_links(
        symmetrize_pairs(neighbour_pairs(graph.links)).union(self_loops),
        longest=graph.size,
    )
    labels = graph.pages.select("id", col("id").alias("label"))
    most_frequent_label = min_by("label", struct(-col("count"), "label")).alias("label")
    for iteration in range(1, votes + 1):
        messages = _partition_by_receiver(blocks.send(labels, shuffled), blocks)
        labels = (
            messages.groupBy("id", "label")
            .count()
            .groupBy("id")
            .agg(most_frequent_label)
        )
        if iteration % VOTES_PER_PLAN == 0 or iteration == votes:
            labels = materialize(labels)
    sizes = (
        labels.groupBy("label")
        .agg(count("*").alias("pages"))
        .withColumn("name", col("label"))
    )
    communities = materialize(graph.with_titles(sizes, community="name"))
    return (
        graph.pages.join(labels, "id")
        .join(communities, "label")
        .select("title", "community", "pages")
    )


def _partition_by_receiver(messages: DataFrame, blocks: LinkBlocks) -> DataFrame:
    """Partition neighbour messages for aggregation by (receiver, value) and then by receiver.

    If every page's neighbours fit in one block, a single shuffle by receiver covers both aggregations. Otherwise
    each keeps its own shuffle, and the first limits skew by splitting a hub's messages by value.
    """
    return messages.repartition("id") if blocks.wide_pages is None else messages


def _find_triangles(lists: DataFrame, first_top_hub: int, tasks: int) -> DataFrame:
    """Return ``(low, middle, tops)`` per adjacency entry, where ``tops`` are the common neighbours after ``middle``.

    Adjacency lists are hashed into ``tasks`` partitions. Each is also replicated to the partitions that hold its
    neighbours' lists, once per partition rather than once per neighbour. Top hubs use a broadcast join instead, so
    no single task receives all of their links.
    """

    def get_partition_id(page_number: Column) -> Column:
        return when(page_number < first_top_hub, pmod(F.hash(page_number), lit(tasks)))

    def explode_with_tails(df: DataFrame) -> DataFrame:
        exploded = df.select("*", posexplode("above").alias("index", "middle"))
        return exploded.withColumn(
            "tail", F.slice("above", col("index") + 2, size("above"))
        ).drop("index", "above")

    task, middle = col("task"), col("middle")
    replicated = (
        lists.withColumn("tasks", transform("above", get_partition_id))
        .withColumn("task", explode(array_distinct(array_compact("tasks"))))
        .select(
            "task",
            "low",
            F.slice("above", array_position("tasks", task), size("above")).alias(
                "above"
            ),
        )
        .repartitionById(tasks, task)
    )
    middle_lists = lists.toDF("middle", "above")
    partitioned = (
        middle_lists.where(middle < first_top_hub)
        .withColumn("task", get_partition_id(middle))
        .repartitionById(tasks, task)
    )
    top_hub_lists = broadcast(middle_lists.where(middle >= first_top_hub))
    regular_pairs = (
        explode_with_tails(replicated)
        .where(get_partition_id(middle) == task)
        .join(partitioned.hint("shuffle_hash"), ["task", "middle"], "left")
    )
    top_hub_pairs = (
        explode_with_tails(lists)
        .where(middle >= first_top_hub)
        .join(top_hub_lists, "middle", "left")
    )
    tops = coalesce(array_intersect("tail", "above"), array()).alias("tops")
    return regular_pairs.select("low", "middle", tops).union(
        top_hub_pairs.select("low", "middle", tops)
    )


def _renumber_hubs(graph: LinkGraph) -> DataFrame:
    """Return ``(hub, hub_number)`` for up to ``MOST_HUBS`` of the highest-degree pages.

    Hub numbers exceed all page ids and increase with degree. Reciprocal links count twice, which is accurate enough
    for ordering.
    """
    non_hub_fraction = 1 - MOST_HUBS / max(graph.size, MOST_HUBS)
    degrees, metrics = materialize_with_metrics(
        _count_neighbours(graph.links),
        ordinary=percentile("neighbours", non_hub_fraction),
    )
    hubs = degrees.where(col("neighbours") > (metrics["ordinary"] or 0))
    numbered_hubs, _ = assign_sequential_ids(
        hubs.select("neighbours", col("id").alias("hub"))
    )
    return numbered_hubs.select("hub", (col("id") + graph.size).alias("hub_number"))


def _count_neighbours(pairs: DataFrame) -> DataFrame:
    return (
        symmetrize_pairs(pairs)
        .groupBy(col("src").alias("id"))
        .agg(count("*").alias("neighbours"))
    )
