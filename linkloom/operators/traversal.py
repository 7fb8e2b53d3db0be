"""Iterative graph traversals: breadth-first search and minimum-label propagation."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by

from linkloom.operators.blocks import LinkBlocks
from linkloom.operators.placement import choose_join_strategy
from linkloom.sources.scratch import (
    AppendOnlyTable,
    IterationState,
    materialize_with_count,
)

LARGE_SEARCH_THRESHOLD = 200_000
SMALL_FRONTIER_FRACTION = 0.01


@dataclass(frozen=True)
class SearchResult:
    """The rows visited by a breadth-first search.

    Attributes:
        levels: the rows at a distance of 0, 1, 2, ... hops.
        rows: the rows of all levels.
    """

    levels: list[DataFrame]
    rows: DataFrame


def breadth_first_search(
    blocks: LinkBlocks,
    sources: DataFrame,
    by: Sequence[str] = (),
    max_hops: int | None = None,
    **aggregates: Column,
) -> SearchResult:
    """Search from ``sources``, separately for each value of ``by``, until the frontier is empty or up to ``max_hops``.

    Rows are ``(*by, id, hops, *aggregates)``. ``aggregates`` are computed over the links by which a page is
    first reached, where ``src`` is its predecessor; ``sources`` holds their initial values. Only the
    frontier is expanded and written, so each link is followed once per search.
    """
    key = [*by, "id"]
    agg_exprs = [
        (F.max("hops") + 1).alias("hops"),
        *(value.alias(name) for name, value in aggregates.items()),
    ]
    is_new = (count("src") == count("*")).alias("is_new")
    levels, visited = [], AppendOnlyTable()
    frontier, frontier_size = visited.add(
        sources.select(*key, lit(0).alias("hops"), *aggregates)
    )
    while frontier_size:
        levels.append(frontier)
        if max_hops is not None and len(levels) > max_hops:
            break
        messages = blocks.send(frontier, choose_join_strategy(frontier_size))
        visited_keys = visited.rows.select(key)
        if (
            visited.count > LARGE_SEARCH_THRESHOLD
            and frontier_size < SMALL_FRONTIER_FRACTION * visited.count
        ):
            # In the long tail of a large search, scan the visited set instead of shuffling it at every level.
            messages, num_messages = materialize_with_count(messages)
            visited_keys = visited_keys.join(
                choose_join_strategy(num_messages)(messages), key, "left_semi"
            )
        # Visited pages enter the aggregation as rows with a null src, which avoids an anti join.
        reached = (
            messages.unionByName(visited_keys, allowMissingColumns=True)
            .groupBy(key)
            .agg(*agg_exprs, is_new)
        )
        frontier, frontier_size = visited.add(reached.where("is_new").drop("is_new"))
    return SearchResult(levels, visited.rows)


def propagate_min_priority(
    blocks: LinkBlocks, priorities: DataFrame, two_way: bool = False
) -> DataFrame:
    """For each ``(id, priority)``, find the ``origin`` with the minimum priority among the ids that reach it.

    An id whose origin has changed sends its label along its out-links, and every id adopts the origin of its origin
    (pointer jumping). If all links are ``two_way``, a changed id also sends its label to its previous origin. Adjacent
    regions then merge at once, and the number of iterations is logarithmic in the length of the longest path.

    If ``priorities`` has an ``origin`` column, each id starts from that origin, and ``priority`` is that origin's.
    """
    origin = "origin" if "origin" in priorities.columns else "id AS origin"
    initial = priorities.selectExpr(
        "id", "priority", origin, "CAST(NULL AS BIGINT) AS former"
    )
    label_cols = ["priority", "origin"]
    changed = ~col("origin").eqNullSafe(col("former"))
    agg_exprs = [
        F.min("priority").alias("priority"),
        min_by("origin", "priority").alias("origin"),
        F.max("former").alias("former"),
    ]
    has_parent = col("origin") != col("id")
    state = IterationState(initial, changes=count_if(changed), led=count_if(has_parent))
    while num_changed := state.measured["changes"]:
        updates = state.rows.where(changed)
        join_hint = choose_join_strategy(num_changed)
        messages = [blocks.send(updates, join_hint).select("id", *label_cols)]
        if num_children := state.measured["led"]:
            children = state.rows.where(has_parent).selectExpr(
                "id AS follower", "origin AS id"
            )
            messages.append(
                children.join(
                    choose_join_strategy(num_children)(state.rows.where(has_parent)),
                    "id",
                ).select("follower", *label_cols)
            )
        if two_way:
            messages.append(
                updates.where(col("former").isNotNull()).select("former", *label_cols)
            )
        current = state.rows.selectExpr("id", *label_cols, "origin AS former")
        candidates = current.unionByName(
            reduce(DataFrame.union, messages), allowMissingColumns=True
        )
        state.advance(candidates.groupBy("id").agg(*agg_exprs))
    return state.rows.select("id", "origin")
