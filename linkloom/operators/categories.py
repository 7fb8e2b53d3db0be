"""Category rankings and rollups. Pages and subcategories belong to the categories they link to; cycles are allowed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, zeroifnull

from linkloom.functions.aggregates import set_fingerprint
from linkloom.functions.titles import is_category
from linkloom.operators.blocks import LinkBlocks
from linkloom.operators.components import count_links_between_groups, assign_scc_ids
from linkloom.operators.graph import LinkGraph, clean_links
from linkloom.operators.ordering import top_rows
from linkloom.operators.traversal import breadth_first_search
from linkloom.sources.scratch import materialize, materialize_with_count

_METRIC_COLUMNS = ("size", "pages", "total_rank")


def top_pages_by_category(
    pages: DataFrame, links: DataFrame, saved_ranks: DataFrame, per_category: int = 5
) -> DataFrame:
    """Return the highest-ranked direct members of each category, with its member count and total rank."""
    memberships = clean_links(
        links.where(is_category(col("dst")) & ~is_category(col("src"))), pages
    )
    members = materialize(
        memberships.select(
            col("dst").alias("category"), col("src").alias("title")
        ).join(saved_ranks.select("title", "scaled_rank"), "title")
    )
    top_members = top_rows(
        members,
        per_category,
        [desc("scaled_rank"), "title"],
        by=["category"],
        members=count("*"),
        total_rank=F.sum("scaled_rank"),
    )
    return top_members.select(
        "category", "position", "title", "scaled_rank", "members", "total_rank"
    )


def category_rollup(
    titles: DataFrame, links: DataFrame, saved_ranks: DataFrame
) -> DataFrame:
    """Count each category's distinct subcategories and pages at any depth, and sum the pages' saved ranks.

    Categories in a strongly connected component have the same descendants and are collapsed into one node, as are
    pages that belong to the same set of components. A node with a single parent cannot cause double counting, so its
    totals are summed up the tree. Only nodes with multiple parents are paired with their distinct ancestors.
    """
    graph = LinkGraph.build(titles, links.where(is_category(col("dst"))))
    categories = graph.pages.where(is_category(col("title")))
    subcategory_links = materialize(
        graph.links.join(categories.select(col("id").alias("src")), "src", "left_semi")
    )
    components = assign_scc_ids(categories, subcategory_links)
    component_sizes = materialize(
        components.groupBy("group").agg(count("*").alias("size"))
    )
    page_classes, memberships = _group_pages_by_membership(
        graph, components, saved_ranks
    )
    parent_links = materialize(
        count_links_between_groups(subcategory_links, components)
        .select("src", "dst")
        .union(memberships)
    )
    parent_counts = parent_links.groupBy("src").agg(
        F.min("dst").alias("dst"), count("*").alias("parents")
    )
    jump_tables = _build_jump_tables(
        parent_counts.where(col("parents") == 1).drop("parents")
    )

    totals = component_sizes.withColumnRenamed("group", "src").unionByName(
        page_classes, allowMissingColumns=True
    )
    for jump_table in jump_tables:
        totals = _propagate_totals(totals, jump_table)
    multi_parent_links = materialize(
        parent_links.join(jump_tables[0], "src", "left_anti")
    )
    descendant_totals = _propagate_totals(
        totals,
        _find_ancestors(
            multi_parent_links,
            reduce(DataFrame.unionByName, jump_tables, multi_parent_links),
        ),
    ).select(
        col("src").alias("group"),
        (col("size") - 1).alias("subcategories"),
        zeroifnull("pages").alias("pages"),
        zeroifnull("total_rank").alias("total_rank"),
    )
    return (
        categories.join(components, "id")
        .join(materialize(descendant_totals.join(component_sizes, "group")), "group")
        .select(
            col("title").alias("category"),
            "subcategories",
            "pages",
            "total_rank",
            (col("size") > 1).alias("in_cycle"),
        )
    )


def _build_jump_tables(parent_links: DataFrame) -> list[DataFrame]:
    """Build ``(src, dst)`` pointer-jumping tables spanning 1, 2, 4, ... single-parent links. The last is empty."""
    jump_table, row_count = materialize_with_count(parent_links)
    jump_tables = [jump_table]
    while row_count:
        doubled = jump_table.toDF("src", "via").join(
            jump_table.toDF("via", "dst"), "via"
        )
        jump_table, row_count = materialize_with_count(doubled.select("src", "dst"))
        jump_tables.append(jump_table)
    return jump_tables


def _propagate_totals(totals: DataFrame, links: DataFrame) -> DataFrame:
    """Add the totals of each link's ``src`` to those of its ``dst``."""
    contributions = links.join(totals, "src").select(
        col("dst").alias("src"), *_METRIC_COLUMNS
    )
    return materialize(
        totals.unionByName(contributions)
        .groupBy("src")
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
    )


def _find_ancestors(
    multi_parent_links: DataFrame, ancestor_links: DataFrame
) -> DataFrame:
    """Return distinct ``(src, dst)`` pairs of each multi-parent node and its ancestors.

    Including the jump tables in ``ancestor_links`` lets the search cover long paths in few iterations.
    """
    parents = multi_parent_links.select(
        col("dst").alias("parent"), col("dst").alias("id")
    ).distinct()
    ancestors = breadth_first_search(
        LinkBlocks.from_links(ancestor_links), parents, ["parent"]
    ).rows
    return (
        multi_parent_links.toDF("src", "parent")
        .join(ancestors, "parent")
        .select("src", col("id").alias("dst"))
        .distinct()
    )


def _group_pages_by_membership(
    graph: LinkGraph, components: DataFrame, saved_ranks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Collapse pages that belong to the same set of components into one representative page.

    Return the representatives' ``(src, pages, total_rank)`` rows and their links to the components.
    """
    non_category_pages = graph.pages.where(~is_category(col("title"))).join(
        saved_ranks, "title", "left"
    )
    memberships = materialize(
        graph.links.join(components.withColumnRenamed("id", "dst"), "dst")
        .select(col("src").alias("id"), "group")
        .distinct()
    )
    page_classes = (
        memberships.groupBy("id")
        .agg(set_fingerprint("group").alias("fingerprint"))
        .join(non_category_pages, "id")
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("pages"),
            F.sum("scaled_rank").alias("total_rank"),
        )
    )
    page_classes = materialize(page_classes.drop("fingerprint"))
    return page_classes.withColumnRenamed("id", "src"), memberships.join(
        page_classes, "id", "left_semi"
    )
