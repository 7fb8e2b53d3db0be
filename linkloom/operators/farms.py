"""Link farm detection: find groups of pages that link to each other to inflate one target page's rank."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    try_divide,
    when,
)

from linkloom.operators.degrees import with_degrees
from linkloom.operators.graph import LinkGraph
from linkloom.operators.ordering import last_rows
from linkloom.operators.placement import tasks_for
from linkloom.sources.scratch import (
    AppendOnlyTable,
    IterationState,
    materialize,
    materialize_with_count,
)

MIN_LIFT = 2.0
MIN_PULL = 0.33
MIN_DENSITY = 0.5
SIGNATURE_WORDS = 4
LONG_LIST = 256
LINKS_PER_TASK = 2**19


def link_farm_groups(graph: LinkGraph, min_supporters: int = 3) -> DataFrame:
    """Return one row per farm and member: ``boosted_page``, ``title``, ``role``, ``supporters``, ``in_link_share``.

    A page *supports* a target if it links to it and gets at least half of its in-links, regardless of in-degree,
    from that target or its other supporters. A target is *boosted* if supporters account for at least half of its
    in-links and the group benefits it disproportionately. Two patterns qualify:

    - Ring or star: the target has at least ``MIN_LIFT`` times the mean supporter in-degree, and supporters pass it
      at least ``MIN_PULL`` of their rank on average. Reciprocal links have triple weight because rank recirculates.
      A legitimately popular page receives only a small fraction of its supporters' rank.
    - Dense cluster: link density among supporters is at least ``MIN_DENSITY``, and the target links back at no more
      than half that rate. In a legitimate cluster, it would link to members as often as the others do.

    A page that supports several boosted pages is assigned to the one with the most supporters.
    """
    pages = materialize(with_degrees(graph.pages.select("id"), graph.links, key="id"))

    def detect_farms(support: DataFrame) -> DataFrame:
        supporters = col("supporters")
        reciprocated = col("is_answered").cast("int")
        density = try_divide(col("inner_links"), supporters * (supporters - 1))
        is_ring_or_star = (col("in_degree") >= MIN_LIFT * col("mean_in_degree")) & (
            col("pull") >= MIN_PULL
        )
        is_dense_farm = (density >= MIN_DENSITY) & (col("answered") <= density / 2)
        return materialize(
            support.groupBy("boosted")
            .agg(
                count("*").alias("supporters"),
                F.sum(col("inside") - reciprocated).alias("inner_links"),
                avg(reciprocated).alias("answered"),
                avg("in_degree").alias("mean_in_degree"),
                avg((1 + 2 * reciprocated) / col("out_degree")).alias("pull"),
            )
            .join(pages.withColumnRenamed("id", "boosted"), "boosted")
            .withColumn("in_link_share", supporters / col("in_degree"))
            .where(
                (supporters >= min_supporters)
                & (col("in_link_share") >= 0.5)
                & (is_ring_or_star | is_dense_farm)
            )
            .select("boosted", "supporters", "in_link_share")
        )

    support = materialize(
        _prune_non_supporters(_intra_group_links(graph.links, pages))
        .drop("in_degree")
        .join(pages, "id")
    )
    candidates = support.join(detect_farms(support), "boosted")
    assignments = materialize(
        last_rows(candidates, ["supporters", "boosted"], by=["id"]).select(
            support.columns
        )
    )
    farms = detect_farms(assignments)
    supporters = assignments.select("boosted", "id", lit("supporter").alias("role"))
    members = supporters.union(farms.select("boosted", "boosted", lit("boosted")))
    return graph.with_titles(
        members.join(farms, "boosted"), boosted_page="boosted", title="id"
    )


def _intra_group_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``(feeder, id, in_degree, boosted)``: a page's in-links from each target or pages linking to that target.

    Only groups that account for at least half of the page's in-links are kept. Candidates are the targets of the
    source page (``feeder``), prefiltered by a Bloom filter signature of the page's own targets. If the source's
    adjacency list is long and the page's is shorter, the lookup is reversed to avoid replicating the longer list.
    """
    targets = links.select("src", "dst").union(pages.select("id", "id"))
    word_indices = range(SIGNATURE_WORDS)
    signature_aggs = (
        bit_or(
            when(
                _signature_word_index("dst") == i, _signature_bit_mask("dst")
            ).otherwise(0)
        ).alias(f"word{i}")
        for i in word_indices
    )
    signatures = materialize(
        pages.join(links.groupBy(col("src").alias("id")).agg(*signature_aggs), "id")
    )
    hubs = materialize(
        pages.where(col("out_degree") > LONG_LIST).select("id", "out_degree")
    )
    inlinks = links.selectExpr("src AS feeder", "dst AS id").join(
        hubs.toDF("feeder", "length"), "feeder", "left"
    )
    inlinks = inlinks.join(signatures, "id")
    is_shorter = col("out_degree") < col("length")

    signature_word = coalesce(
        *(
            when(_signature_word_index("boosted") == i, col(f"word{i}"))
            for i in word_indices
        )
    )
    signature_matches = (
        inlinks.where(col("length").isNull() | ~is_shorter)
        .join(targets.toDF("feeder", "boosted"), "feeder")
        .where(signature_word.bitwiseAND(_signature_bit_mask("boosted")) != 0)
    )
    outlinks = links.selectExpr("src AS id", "dst AS boosted")
    hub_targets = targets.toDF("feeder", "boosted").join(
        hubs.toDF("feeder", "length"), "feeder", "left_semi"
    )
    hub_matches = (
        inlinks.where(is_shorter)
        .join(outlinks, "id")
        .join(hub_targets, ["feeder", "boosted"], "left_semi")
    )

    columns = ["feeder", "id", "in_degree", "boosted"]
    join_keys = ["id", "boosted"]
    return (
        signature_matches.select(columns)
        .union(hub_matches.select(columns))
        .where(col("boosted") != col("id"))
        .repartition(tasks_for(links, links.count(), LINKS_PER_TASK), *join_keys)
        .join(outlinks, join_keys, "left_semi")
        .withColumn("inside", count("*").over(Window.partitionBy(join_keys)))
        .where(2 * col("inside") >= col("in_degree"))
        .select(columns)
    )


def _signature_word_index(id_column: str) -> Column:
    return pmod(shiftright(F.hash(id_column), 6), lit(SIGNATURE_WORDS))


def _signature_bit_mask(id_column: str) -> Column:
    return expr(f"shiftleft(1L, hash({id_column}) & 63)")


def _prune_non_supporters(group_links: DataFrame) -> DataFrame:
    """Iteratively remove non-supporters and return ``(id, boosted, in_degree, inside, is_answered)``.

    A target has converged, and is excluded from later iterations, once none of its supporters loses an in-link.
    """
    support_aggs = [
        count("*").alias("inside"),
        bool_or(col("feeder") == col("boosted")).alias("is_answered"),
    ]
    state = IterationState(group_links)
    converged = AppendOnlyTable()
    feeder_keys = ["feeder", "boosted"]
    while True:
        link_counts = state.rows.groupBy("id", "boosted", "in_degree").agg(
            *support_aggs
        )
        support = materialize(link_counts.where(2 * col("inside") >= col("in_degree")))
        members = support.selectExpr(
            "explode(array(id, boosted)) AS feeder", "boosted"
        ).distinct()
        supporter_links = state.rows.join(support, ["id", "boosted"], "left_semi")
        active_targets, active_count = materialize_with_count(
            supporter_links.join(members, feeder_keys, "left_anti")
            .select("boosted")
            .distinct()
        )
        converged.add(support.join(active_targets, "boosted", "left_anti"))
        if not active_count:
            return converged.rows
        state.advance(
            supporter_links.join(active_targets, "boosted", "left_semi").join(
                members, feeder_keys, "left_semi"
            )
        )
