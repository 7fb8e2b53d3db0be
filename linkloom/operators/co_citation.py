"""Co-citation: pages that are linked from the same pages are likely to be related."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    when,
    zeroifnull,
)

from linkloom.operators.degrees import with_degrees
from linkloom.operators.graph import LinkGraph, symmetrize_pairs
from linkloom.operators.ordering import assign_sequential_ids, top_rows, with_position
from linkloom.operators.overlaps import (
    count_set_overlaps,
    group_identical_sets,
    tiled_join,
)
from linkloom.operators.placement import (
    JoinStrategy,
    choose_join_strategy,
    repartition_for_fanout,
    task_count,
    tasks_for,
)
from linkloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

LONG_LIST = 512
MIN_CO_CITATIONS = 2
PAIRS_PER_TASK = 500_000
COUNTING_TASKS_PER_WRITER = 8
LISTS_PER_PART = 4096


def find_co_cited_pages(
    graph: LinkGraph, per_page: int = 5, long_list: int = LONG_LIST
) -> DataFrame:
    """Return each page's top matches, ranked by the Jaccard similarity (``score``) of their in-links.

    Matches share at least two linking pages, and the result is exact. An adjacency list of up to ``long_list`` links
    generates a bounded number of pairs per link. Longer lists are also counted exactly, but only for pairs that can
    reach the top ``per_page``.
    """
    out_degree = col("out_degree")
    is_long = out_degree > long_list
    pages, metrics = materialize_with_metrics(
        with_degrees(graph.pages.select("id"), graph.links, key="id"),
        longest=F.max(out_degree),
        pairs=F.sum(when(~is_long, out_degree * (out_degree - 1) / 2)),
    )
    tasks = tasks_for(pages, metrics["pairs"] or 0, PAIRS_PER_TASK)
    join_strategy = choose_join_strategy(graph.size)
    if (metrics["longest"] or 0) > long_list:
        links = materialize(
            graph.links.join(pages.selectExpr("id AS src", "out_degree"), "src")
        )
        matches = _add_long_lists(
            links.where(~is_long),
            links.where(is_long),
            pages,
            per_page,
            tasks,
            join_strategy,
        )
    else:
        final_counts, partial_counts = _count_co_citations(
            graph.links, pages.withColumn("signature", lit(0)), tasks
        )
        matches = _symmetrise_pairs(
            _score_pairs(
                final_counts.union(partial_counts), join_strategy(pages), tasks
            )
        )
    top_matches = (
        _best_partners(matches, per_page)
        .join(graph.links.toDF("a", "b", "mentions"), ["a", "b"], "left")
        .select(
            "a",
            "position",
            "b",
            "shared",
            "score",
            col("mentions").isNotNull().alias("linked"),
        )
    )
    return graph.with_titles(top_matches, title="a", other="b")


def _score_pairs(
    counts: DataFrame, pages: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Score the pairs with enough co-citations. If ``tasks`` is set, repartition by ``a`` into that many partitions.

    Top-k selection sorts each whole partition. A hub is ``b`` in nearly all of its pairs, so joining on ``b`` first
    leaves the result partitioned by ``a``, which is far less skewed.
    """
    pairs = counts.where(col("shared") >= MIN_CO_CITATIONS)
    pairs = pairs.join(pages.selectExpr("id AS b", "in_degree AS in_b"), "b")
    pairs = pairs.repartition(tasks, "a") if tasks else pairs
    pairs = pairs.join(pages.selectExpr("id AS a", "in_degree AS in_a"), "a")
    return pairs.selectExpr(
        "a", "b", "shared", "shared / (in_a + in_b - shared) AS score"
    )


def _best_partners(scored: DataFrame, per_page: int) -> DataFrame:
    return top_rows(scored, per_page, [desc("score"), "b"], by=["a"])


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    return symmetrize_pairs(pairs, *pairs.drop("a", "b").columns, ends=("a", "b"))


def _dedupe_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate unordered page pairs, keeping the row with the highest ``shared`` count."""
    deduped = pairs.groupBy(
        least("a", "b").alias("low"), greatest("a", "b").alias("high")
    ).agg(max_by("a", "shared").alias("a"), F.max("shared").alias("shared"))
    return deduped.selectExpr("a", "if(a = low, high, low) AS b", "shared")


def _count_co_citations(
    links: DataFrame, pages: DataFrame, tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Count co-citations in short lists as ``(a, b, shared)``, with one row per pair.

    Return the final counts, which no long list can increase, and the remaining, possibly partial counts.

    Pairs are generated in the task that counts them. Most share a single list and, unless flagged ``may_gain``, are
    dropped before aggregation to save memory: sorting the pages that co-occur with ``a`` shows which occur only once.
    """

    def is_candidate(b: Column, index: Column) -> Column:
        return (
            col("may_gain")
            | (b == get("met", index - 1))
            | (b == get("met", index + 1))
        )

    counts = materialize(
        _split_by_long_list_overlap(
            _build_list_suffixes(
                links, pages, writers=tasks // COUNTING_TASKS_PER_WRITER
            )
        )
        .repartition(tasks, "a", "part")
        .groupBy("a", "part", "may_gain")
        .agg(sort_array(flatten(collect_list("targets"))).alias("met"))
        .select(
            "a", "part", "may_gain", explode(F.filter("met", is_candidate)).alias("b")
        )
        .groupBy("a", "part", "b", "may_gain")
        .agg(count("*").alias("shared"))
        .where((col("shared") >= MIN_CO_CITATIONS) | col("may_gain"))
        .drop("part")
    )
    partial_counts = (
        counts.where("may_gain").groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    )
    return counts.where("NOT may_gain").drop("may_gain"), partial_counts


def _build_list_suffixes(links: DataFrame, pages: DataFrame, writers: int) -> DataFrame:
    """For each page ``a`` in each list, return its ``signature``, the ``targets`` after it and their ``signatures``.

    Lists are sorted by ascending in-degree, so pages that appear in many lists have short suffixes.
    A hub's lists are also salted by ``part``, which is null for all other pages.
    Suffixes are far larger than links and each task buffers its shuffle output, so at least ``writers`` tasks are used.
    """
    entries = links.join(pages.withColumnRenamed("id", "dst"), "dst").select(
        "src", "in_degree", "dst", "signature"
    )
    num_parts = ceil(col("page.in_degree") / LISTS_PER_PART)
    partitioned = (
        entries.repartition(writers, "src")
        if writers > task_count(entries)
        else repartition_for_fanout(entries, "src")
    )
    return (
        partitioned.groupBy("src")
        .agg(
            sort_array(collect_list(struct("in_degree", "dst", "signature"))).alias(
                "listed"
            )
        )
        .selectExpr("*", "listed.dst AS targets", "listed.signature AS signatures")
        .select("*", posexplode("listed").alias("index", "page"))
        .where(col("index") + 1 < size("targets"))
        .select(
            col("page.dst").alias("a"),
            when(num_parts > 1, pmod(F.hash("src"), num_parts)).alias("part"),
            "page.signature",
            *(
                F.slice(name, col("index") + 2, size(name)).alias(name)
                for name in ("targets", "signatures")
            ),
        )
    )


def _split_by_long_list_overlap(suffixes: DataFrame) -> DataFrame:
    """Split each suffix into up to two ``(a, part, may_gain, targets)`` rows and drop the signatures.

    ``may_gain`` flags pairs whose count may still increase, either from a long list (their signatures overlap)
    or from the other parts of a salted hub.
    """
    signature = col("signature")
    overlapping = F.filter(
        "targets", lambda _, index: signature.bitwiseAND(get("signatures", index)) != 0
    )
    partial_targets = (
        when(col("part").isNotNull(), col("targets"))
        .when(signature != 0, overlapping)
        .otherwise(array())
    )
    split_rows = stack(
        lit(2), lit(True), "gaining", lit(False), array_except("targets", "gaining")
    )
    return (
        suffixes.withColumn("gaining", partial_targets)
        .select("a", "part", split_rows.alias("may_gain", "targets"))
        .where(size("targets") > 0)
    )


def _add_long_lists(
    short_links: DataFrame,
    long_links: DataFrame,
    pages: DataFrame,
    per_page: int,
    tasks: int,
    join_strategy: JoinStrategy,
) -> DataFrame:
    """Return ``(a, b, shared, score)`` over all lists, for every ``b`` that can be a top match of ``a``.

    Pages that appear in the same long lists form an equivalence class. Only its *leaders*, the pages with the lowest
    in-degree, can be top matches of a page with which they share no short list. Each page first gets a score
    threshold from its short-list matches and from leaders with a similar signature (a bitmask of long lists).
    Prefix filtering then compares it only with the leaders in its shortest lists, using enough lists that any match
    above the threshold must appear in one. Pairs whose signatures rule out such a score are pruned immediately.
    """
    list_ids, _ = assign_sequential_ids(
        long_links.select("out_degree", "src").distinct()
    )
    memberships = materialize(
        long_links.join(list_ids, "src").selectExpr("dst AS owner", "id AS member")
    )
    classes = group_identical_sets(memberships)
    representatives = classes.where(col("owner") == col("model"))
    entries = materialize(
        with_position(
            memberships.join(representatives, "owner", "left_semi"),
            ["member"],
            by=["owner"],
        )
    )
    signatures = entries.groupBy("owner").agg(
        expr("bit_or(shiftleft(1L, int(member % 64)))")
    )
    members, member_count = materialize_with_count(
        classes.withColumnRenamed("owner", "id")
        .join(pages.select("id", "in_degree"), "id")
        .join(materialize(signatures.toDF("model", "signature")), "model")
    )

    def finalize_counts(pairs: DataFrame) -> DataFrame:
        return _add_long_list_counts(pairs, classes, entries.drop("position"))

    query_pages = members.where(col("size") >= MIN_CO_CITATIONS)
    class_leaders = top_rows(
        query_pages, per_page + 1, ["in_degree", "id"], by=["model"]
    ).drop("position")
    class_leaders = materialize(
        with_position(class_leaders, ["signature", "model", "in_degree", "id"])
    )
    page_signatures = materialize(
        pages.join(members.select("id", "signature"), "id", "left").fillna(
            0, ["signature"]
        )
    )
    final_counts, partial_counts = _count_co_citations(
        short_links, page_signatures, tasks
    )
    window_radius = 2 * per_page
    seed_counts = finalize_counts(
        _dedupe_pairs(
            partial_counts.union(
                _find_nearby_candidates(query_pages, class_leaders, window_radius)
            )
        )
    )
    ranking_tasks = max(
        tasks,
        tasks_for(members, member_count * (2 * window_radius + 1), PAIRS_PER_TASK),
    )
    initial_matches = materialize(
        _best_partners(
            _symmetrise_pairs(
                _score_pairs(
                    final_counts.union(seed_counts), join_strategy(pages), ranking_tasks
                )
            ),
            per_page,
        )
    )
    thresholds = initial_matches.where(col("position") == per_page).selectExpr(
        "a AS id", "score AS floor", "b AS last"
    )
    candidates = _find_top_k_candidates(
        query_pages.join(thresholds, "id", "left").fillna(0, ["floor"]),
        class_leaders,
        entries,
    )
    matches = initial_matches.unionByName(
        _best_partners(_score_pairs(finalize_counts(candidates), pages), per_page)
    )
    return matches.groupBy("a", "b").agg(
        F.max("shared").alias("shared"), F.max("score").alias("score")
    )


def _add_long_list_counts(
    pairs: DataFrame, classes: DataFrame, entries: DataFrame
) -> DataFrame:
    """Add the number of long lists containing both pages to ``shared``, computing it once per pair of classes."""
    class_lookup = classes.select("owner", "model")
    class_columns = ["class_a", "class_b"]
    with_classes = materialize(
        pairs.join(class_lookup.toDF("a", "class_a"), "a", "left").join(
            class_lookup.toDF("b", "class_b"), "b", "left"
        )
    )
    overlaps = count_set_overlaps(
        with_classes.select(class_columns).dropna().distinct().toDF("a", "b"),
        entries,
        classes,
    )
    with_overlaps = with_classes.join(
        materialize(overlaps.drop("either").toDF(*class_columns, "long_shared")),
        class_columns,
        "left",
    )
    return with_overlaps.select(
        "a", "b", (col("shared") + zeroifnull("long_shared")).alias("shared")
    )


def _find_nearby_candidates(
    query_pages: DataFrame, class_leaders: DataFrame, window_radius: int
) -> DataFrame:
    """Return ``(a, b, 0)`` for each page and the leaders within ``window_radius`` rows of its class's first leader."""
    class_starts = materialize(
        class_leaders.groupBy("model").agg(F.min("position").alias("first"))
    )
    window_positions = explode(
        sequence(col("first") - window_radius, col("first") + window_radius)
    )
    probes = query_pages.join(class_starts, "model").select(
        col("id").alias("a"), window_positions.alias("position")
    )
    return (
        probes.join(class_leaders, "position")
        .where("a <> id")
        .selectExpr("a", "id AS b", "0L AS shared")
    )


def _find_top_k_candidates(
    query_pages: DataFrame, class_leaders: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return ``(a, b, 0)`` for the leaders that could outrank a page's k-th match on long lists alone.

    The ``last`` and ``floor`` columns of ``query_pages`` hold that match's id and score.
    """
    entries = entries.selectExpr("owner AS model", "member", "position AS place")
    min_overlap = greatest(
        ceil(col("floor") * col("in_degree") * (1 - 1e-12)), lit(MIN_CO_CITATIONS)
    )
    columns = ["member", "id", "size", "in_degree", "signature"]
    probes = query_pages.join(entries, "model").where(
        col("place") <= col("size") - min_overlap + 1
    )
    probes = probes.select(*columns, "floor", "last")
    leader_entries = class_leaders.join(entries, "model").select(columns)
    max_overlap = expr(
        "least(a.size, b.size, (a.size + b.size - bit_count(a.signature ^ b.signature)) div 2)"
    )
    upper_bound = max_overlap / (col("a.in_degree") + col("b.in_degree") - max_overlap)
    can_outrank = (upper_bound > col("a.floor")) | (
        (upper_bound == col("a.floor")) & (col("b.id") < col("a.last"))
    )
    candidates = tiled_join(materialize(probes), materialize(leader_entries), "member")
    candidates = candidates.where(
        (max_overlap >= MIN_CO_CITATIONS) & can_outrank & (col("a.id") != col("b.id"))
    )
    return candidates.selectExpr("a.id AS a", "b.id AS b", "0L AS shared").distinct()
