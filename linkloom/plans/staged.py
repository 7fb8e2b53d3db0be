"""End-to-end pipeline from a dump to its reports that persists every intermediate result.

Run directory layout::

    quarantine           the records whose title the text formats cannot represent
    edges                the edge list
    graph                the adjacency lines
    temp/iter0.out ...   the state after each iteration: lines of title, rank and links
    num_nodes, iter1.out, iter8.out
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from linkloom.operators import rank
from linkloom.operators.adjacency import group_edge_list
from linkloom.plans import results, stepwise
from linkloom.plans.extraction import EDGES, GRAPH, dump_to_edge_list
from linkloom.plans.ranking import (
    RankSettings,
    publish_reports,
    check_reports_not_finished,
)
from linkloom.sources import lines
from linkloom.sources.folders import is_complete, write_lines


def staged_dump_ranking(
    spark: SparkSession,
    dump_dir: str,
    output_dir: str,
    settings: RankSettings = RankSettings(),
    strict: bool = False,
    edges_only: bool = False,
) -> DataFrame:
    """Run all stages, each reading the previous stage's files, so that a restart skips completed stages.

    Returns ``(iteration, title, rank, out_degree, position)`` for every saved state, where ``position`` is the
    page's position in that iteration's report, if any. With ``edges_only``, stops after the edge list and returns it.
    """
    check_reports_not_finished(spark, output_dir, settings)
    edges_dir = f"{output_dir}/{EDGES}"
    graph_dir = f"{output_dir}/{GRAPH}"
    work_dir = stepwise.work_folder(output_dir)
    if not is_complete(spark, edges_dir):
        dump_to_edge_list(spark, dump_dir, output_dir, strict)
    edge_list = lines.parse_edge_list(lines.read_lines(spark, edges_dir))
    if edges_only:
        return edge_list
    if not is_complete(spark, graph_dir):
        write_lines(lines.format_adjacency(group_edge_list(edge_list)), graph_dir)
    adjacency = lines.parse_adjacency(lines.read_lines(spark, graph_dir))
    if not is_complete(spark, results.count_path(work_dir)):
        results.write_node_count(spark, adjacency.count(), work_dir)
    n = results.read_node_count(spark, work_dir)
    states = []

    for step in range(max(settings.at) + 1):
        state_dir = results.iteration_path(work_dir, step)
        if not is_complete(spark, state_dir):
            rank_params = (settings.damping, settings.reset)
            state = (
                rank.rank_step(states[-1], n, *rank_params)
                if states
                else rank.rank_init(adjacency, n)
            )
            stepwise.write_state(state, state_dir)
        states.append(stepwise.read_state(spark, state_dir))

    snapshots = reduce(
        DataFrame.union,
        (state.withColumn("iteration", lit(step)) for step, state in enumerate(states)),
    )
    reports = publish_reports(
        snapshots.where(col("iteration").isin(*settings.at)), n, output_dir, settings
    )
    return snapshots.join(
        reports.withColumnRenamed("rank", "reported_rank"),
        ["iteration", "title"],
        "left",
    ).select(
        "iteration",
        "title",
        coalesce("reported_rank", "rank").alias("rank"),
        size("links").cast("long").alias("out_degree"),
        "position",
    )
