"""Graph connectivity: weakly and strongly connected components (SCCs), bow-tie regions and rank traps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from linkloom.operators.blocks import LinkBlocks
from linkloom.operators.contraction import contract_low_degree_pages
from linkloom.operators.graph import LinkGraph, symmetrize_pairs, neighbour_pairs
from linkloom.operators.layers import (
    BACKWARD,
    EITHER_WAY,
    FORWARD,
    directed_layers,
    in_layer,
    layer_of,
    page_of,
)
from linkloom.operators.page_sets import PageSet, mutually_reachable_pages
from linkloom.operators.rank import pagerank
from linkloom.operators.traversal import breadth_first_search, propagate_min_priority
from linkloom.sources.scratch import (
    AppendOnlyTable,
    IterationState,
    materialize,
    materialize_with_metrics,
    measure,
)

CENTRE_HOPS = 10

_FIRST_PRIORITY = -(2**63)


def find_weak_components(graph: LinkGraph) -> DataFrame:
    """Return each page's weakly connected component, named after its first title, and the component's size."""
    priorities = graph.pages.select("id", xxhash64("id").alias("priority"))
    return _with_component_names(
        graph,
        propagate_min_priority(graph.neighbour_blocks(), priorities, two_way=True).toDF(
            "id", "group"
        ),
    )


def assign_scc_ids(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return materialized ``(id, group)`` rows for all pages. Pages in an SCC share one member's id as ``group``.

    The centre of the graph is contracted into one page first, so later iterations process only the remaining links.
    Low-degree pages are contracted until none are left, which removes chains and trees in a logarithmic number of
    iterations. A forward-backward search then labels each page with its minimum-priority ancestor and descendant.
    If the labels match, the page's SCC is resolved. The other pages are partitioned by label pair, and links between
    partitions are dropped because no SCC spans two. The best-connected page is always the pivot, as it is likely to
    be in the giant component. Finally, the contracted pages are restored in reverse order.
    """
    return _assign_contracted_scc_ids(pages, *_contract_hub_component(links))


def _assign_contracted_scc_ids(
    pages: DataFrame, hub: int, centre: PageSet, contracted_links: DataFrame
) -> DataFrame:
    """Compute the result of ``assign_scc_ids`` for a graph whose centre is already contracted."""
    remaining = IterationState(contracted_links.select("src", "dst"), links=count("*"))
    assignments = AppendOnlyTable()
    contractions = []
    assignments.add(pages.selectExpr("id", "id AS group").limit(0))
    while link_count := remaining.measured["links"]:
        if (
            removed_links := contract_low_degree_pages(
                remaining, seed=len(contractions)
            )
        ) is not None:
            contractions.append(removed_links)
            continue
        labels = _label_by_reachability(remaining.rows, seed=link_count)
        is_resolved = col("piece.upstream") == col("piece.downstream")
        assignments.add(
            labels.where(is_resolved).select("id", col("piece.upstream").alias("group"))
        )
        unresolved = labels.where(~is_resolved)
        labelled_links = remaining.rows.join(unresolved.toDF("src", "piece"), "src")
        remaining.advance(
            labelled_links.join(
                unresolved.toDF("dst", "piece"), ["dst", "piece"]
            ).select("src", "dst")
        )
    for removed_links in reversed(contractions):
        # A contracted page belongs to an SCC if it has both a predecessor and a successor in it.
        neighbours = _with_groups(removed_links, "other", assignments.rows).groupBy(
            "id", "group"
        )
        candidates = neighbours.agg(
            (bool_or("outward") & ~bool_and("outward")).alias("is_between")
        )
        assignments.add(candidates.where("is_between").drop("is_between"))
    hub_group = assignments.rows.where(col("id") == hub).agg(
        coalesce(F.min("group"), lit(hub)).alias("hub_group")
    )
    groups = centre.flag(
        _with_groups(pages.select("id"), "id", assignments.rows), "id", "is_central"
    )
    groups = groups.crossJoin(broadcast(hub_group))
    return materialize(
        groups.selectExpr("id", "if(is_central, hub_group, group) AS group")
    )


def find_strong_components(graph: LinkGraph) -> DataFrame:
    """Return each page's strongly connected component, named after its first title, and the component's size."""
    return _with_component_names(graph, assign_scc_ids(graph.pages, graph.links))


def count_links_between_groups(
    links: DataFrame, groups: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return ``(src, dst, links)`` counts between distinct groups, given an ``(id, group)`` mapping.

    Each input row counts as one link unless ``weight`` names a column of link counts.
    """
    return (
        links.join(
            groups.select(col("id").alias("src"), col("group").alias("from_group")),
            "src",
        )
        .join(
            groups.select(col("id").alias("dst"), col("group").alias("to_group")), "dst"
        )
        .where(col("from_group") != col("to_group"))
        .groupBy(col("from_group").alias("src"), col("to_group").alias("dst"))
        .agg((F.sum(weight) if weight else count("*")).alias("links"))
    )


def condense_graph(graph: LinkGraph) -> tuple[DataFrame, DataFrame]:
    """Return the SCC assignments (see ``assign_scc_ids``) and the links between SCCs, both materialized.

    Links within the centre never cross SCCs, so only the remaining links are joined to the assignments.
    """
    hub, centre, contracted_links = _contract_hub_component(graph.links)
    contracted_links = materialize(contracted_links)
    groups = _assign_contracted_scc_ids(graph.pages, hub, centre, contracted_links)
    return groups, materialize(
        count_links_between_groups(contracted_links, groups, weight="links")
    )


def classify_bow_tie_regions(graph: LinkGraph) -> DataFrame:
    """Classify each page relative to the largest SCC as core, in, out, attached or apart."""
    groups, condensed = condense_graph(graph)
    core = _group_sizes(groups).orderBy(desc("pages"), "first").limit(1)
    sources = core.select(
        explode(
            sequence(in_layer("group", FORWARD), in_layer("group", EITHER_WAY))
        ).alias("id")
    )
    undirected = symmetrize_pairs(neighbour_pairs(condensed)).select(
        in_layer("src", EITHER_WAY), in_layer("dst", EITHER_WAY)
    )
    blocks = LinkBlocks.from_links(
        directed_layers(condensed).union(undirected), longest=graph.size
    )
    from_core, to_core = (
        bool_or(layer_of("id") == layer) for layer in (FORWARD, BACKWARD)
    )
    region = (
        when(from_core & to_core, "core")
        .when(to_core, "in")
        .when(from_core, "out")
        .otherwise("attached")
    )
    visited = breadth_first_search(blocks, sources).rows
    regions = materialize(
        visited.groupBy(page_of("id").alias("group")).agg(region.alias("region"))
    )
    page_regions = (
        groups.join(regions, "group", "left")
        .select("id", "region")
        .fillna({"region": "apart"})
    )
    return graph.with_titles(page_regions, title="id")


def find_rank_traps(graph: LinkGraph) -> DataFrame:
    """Return the multi-page SCCs that have no outgoing links, with their total PageRank."""
    groups, condensed = condense_graph(graph)
    in_link_counts = condensed.groupBy(col("dst").alias("group")).agg(
        F.sum("links").alias("in_links")
    )
    traps = (
        pagerank(graph)
        .join(groups, "id")
        .groupBy("group")
        .agg(
            F.min("id").alias("first"),
            count("*").alias("pages"),
            F.sum("rank").alias("total_rank"),
        )
        .where(col("pages") > 1)
        .join(
            condensed.select(col("src").alias("group")).distinct(), "group", "left_anti"
        )
        .join(in_link_counts, "group", "left")
        .select(
            "first",
            "pages",
            coalesce("in_links", lit(0)).alias("in_links"),
            "total_rank",
        )
    )
    return graph.with_titles(traps, trap="first")


def _with_groups(rows: DataFrame, id_col: str, groups: DataFrame) -> DataFrame:
    """Add the ``group`` of the page in ``id_col``. Pages missing from ``groups`` default to their own id."""
    return rows.join(groups.toDF(id_col, "group"), id_col, "left").withColumn(
        "group", coalesce("group", id_col)
    )


def _contract_hub_component(links: DataFrame) -> tuple[int, PageSet, DataFrame]:
    """Contract the graph's centre into its hub and return the hub, the centre and ``(src, dst, links)`` counts.

    The hub is the best-connected page, and the centre is the set of pages within ``CENTRE_HOPS`` of it in both
    directions. These pages are mutually reachable, so contracting them preserves reachability even if their SCC
    extends beyond the centre.
    """
    links = links.select("src", "dst")
    best_connected = max_by("page", struct("connections", -col("page")))
    hub = measure(_min_in_out_degrees(links), {"hub": zeroifnull(best_connected)})[
        "hub"
    ]
    centre = mutually_reachable_pages(links, hub, CENTRE_HOPS)
    for endpoint in ("src", "dst"):
        contracted_id = when(col("is_central"), hub).otherwise(col(endpoint))
        links = (
            centre.flag(links, endpoint, "is_central")
            .withColumn(endpoint, contracted_id)
            .select("src", "dst")
        )
    return (
        hub,
        centre,
        links.where("src <> dst").groupBy("src", "dst").agg(count("*").alias("links")),
    )


def _min_in_out_degrees(links: DataFrame) -> DataFrame:
    """Return ``(page, connections)`` for linked pages, where ``connections`` is min(in-degree, out-degree)."""
    is_source = col("end") == 0
    endpoints = links.select(posexplode(array("src", "dst")).alias("end", "page"))
    return endpoints.groupBy("page").agg(
        least(count_if(is_source), count_if(~is_source)).alias("connections")
    )


def _label_by_reachability(links: DataFrame, seed: int) -> DataFrame:
    """Return ``(id, piece)`` with each linked page's minimum-priority ``upstream`` and ``downstream`` pages."""
    degrees, metrics = materialize_with_metrics(
        _min_in_out_degrees(links),
        pivot=max_by("page", struct("connections", xxhash64("page"))),
        pages=count("*"),
    )
    is_pivot = col("page") == lit(metrics["pivot"]).cast("long")
    priorities = degrees.select(
        explode(array(in_layer("page", FORWARD), in_layer("page", BACKWARD))).alias(
            "id"
        ),
        when(is_pivot, _FIRST_PRIORITY)
        .otherwise(xxhash64(lit(seed), "page"))
        .alias("priority"),
    )
    label_pair = struct(
        F.max(when(layer_of("id") == FORWARD, page_of("origin"))).alias("upstream"),
        F.max(when(layer_of("id") == BACKWARD, page_of("origin"))).alias("downstream"),
    )
    origins = propagate_min_priority(
        LinkBlocks.from_links(directed_layers(links), longest=metrics["pages"]),
        priorities,
    )
    return materialize(
        origins.groupBy(page_of("id").alias("page")).agg(label_pair).toDF("id", "piece")
    )


def _group_sizes(groups: DataFrame) -> DataFrame:
    return groups.groupBy("group").agg(
        F.min("id").alias("first"), count("*").alias("pages")
    )


def _with_component_names(graph: LinkGraph, groups: DataFrame) -> DataFrame:
    names = materialize(graph.with_titles(_group_sizes(groups), component="first"))
    return (
        graph.pages.join(groups, "id")
        .join(names, "group")
        .select("title", "component", "pages")
    )
