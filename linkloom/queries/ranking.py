"""Standard PageRank queries, from individual stages to end-to-end runs."""

from functools import reduce
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from linkloom.operators import adjacency, rank, report
from linkloom.plans import ranking, results, staged, stepwise
from linkloom.plans.extraction import GRAPH
from linkloom.queries import inputs
from linkloom.sources import lines
from linkloom.sources.folders import write_table
from linkloom.sources.scratch import new_scratch_path
from linkloom.sources.tables import read_table


def adjacency_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each well-formed line of the adjacency file into a title and its links."""
    return lines.parse_adjacency(
        lines.read_lines(
            spark, inputs.lines_folder(spark, tables_dir, "adjacency_lines")
        )
    )


def adjacency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a single row of data quality counts for the adjacency file."""
    return adjacency.audit_adjacency(read_table(spark, tables_dir, "adjacency_lines"))


def node_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the node count N used to rank the adjacency file."""
    return adjacency.count_nodes(inputs.raw_adjacency(spark, tables_dir))


def dedupe_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the adjacency file to one list per title for ranking."""
    return adjacency.dedupe_adjacency(inputs.raw_adjacency(spark, tables_dir))


def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each title's out-degree: the number of adjacency entries its rank is split across."""
    return adjacency.out_degree(dedupe_adjacency(spark, tables_dir))


def rank_init(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the node count and uniform initial rank state for the adjacency file."""
    output_path = inputs.output_folder(spark, output_dir)
    graph_dir = inputs.lines_folder(spark, tables_dir, "adjacency_lines")
    return stepwise.start_ranking(spark, graph_dir, output_path)


def rank_state_io(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the saved state as text and read it back."""
    output_path = inputs.output_folder(spark, output_dir)
    state, _ = inputs.saved_state(spark, tables_dir)
    return stepwise.write_state(state, output_path)


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the rank contribution for each adjacency entry in the saved state."""
    state, _ = inputs.saved_state(spark, tables_dir)
    return rank.rank_contributions(state)


def vote_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum the saved state's rank contributions by target."""
    return rank.vote_sums(rank_contributions(spark, tables_dir))


def page_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the total rank contribution to each saved page, or 0 if it has no inbound links."""
    pages = read_table(spark, tables_dir, "saved_ranks").select("title")
    return rank.page_votes(pages, vote_sums(spark, tables_dir))


def rank_step(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Advance the saved state by one iteration, reading and writing it as text."""
    output_path = inputs.output_folder(spark, output_dir)
    state, num_nodes = inputs.saved_state(spark, tables_dir)
    state_dir = new_scratch_path(spark, "state")
    stepwise.write_state(state, state_dir)
    return stepwise.advance_state(spark, state_dir, num_nodes, output_path)


def resume_ranking(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted ranking run from the saved state."""
    state, num_nodes = inputs.saved_state(spark, tables_dir)
    run_dir = inputs.output_folder(spark, output_dir)
    work_dir = stepwise.work_folder(run_dir)
    results.write_node_count(spark, num_nodes, work_dir)
    stepwise.write_state(
        state, results.iteration_path(work_dir, inputs.SAVED_ITERATION)
    )
    return stepwise.resume_ranking(spark, run_dir)


def rank_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the saved pages whose rank is strictly above 5/N."""
    state, num_nodes = inputs.saved_state(spark, tables_dir)
    return report.rank_threshold(state.drop("links"), num_nodes)


def rank_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all saved pages with their position by descending rank."""
    state, _ = inputs.saved_state(spark, tables_dir)
    return report.rank_sort(state.drop("links"))


def saved_rank_report(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish a report of the important pages in the saved state."""
    output_path = inputs.output_folder(spark, output_dir)
    saved_ranks = read_table(spark, tables_dir, "saved_ranks")
    return ranking.saved_rank_report(saved_ranks, inputs.SAVED_ITERATION, output_path)


def pagerank(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    steps: int = rank.STEPS,
    damping: float = rank.DAMPING,
    reset: float = rank.RESET,
) -> DataFrame:
    """Compute and write PageRank for every page in the link tables, using eight iterations by default."""
    output_path = inputs.output_folder(spark, output_dir)
    ranks = rank.pagerank(inputs.link_graph(spark, tables_dir), steps, damping, reset)
    return write_table(ranks.select("title", "rank"), output_path)


def rank_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ranks of all titles in the adjacency file after the first and last iterations."""
    adjacency_lists = inputs.raw_adjacency(spark, tables_dir)
    return rank.rank_snapshots(
        adjacency.dedupe_adjacency(adjacency_lists), adjacency_lists.count()
    )


def rank_report(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rank the adjacency file and publish its important pages after the first and last iterations."""
    output_path = inputs.output_folder(spark, output_dir)
    graph_dir = inputs.lines_folder(spark, tables_dir, "adjacency_lines")
    return ranking.rank_report(spark, graph_dir, output_path)


def result_export(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rank the adjacency file, publish the four outputs and return the line count of each."""
    output_path = inputs.output_folder(spark, output_dir)
    ranking.rank_report(
        spark, inputs.lines_folder(spark, tables_dir, "adjacency_lines"), output_path
    )
    line_counts = (
        lines.read_lines(spark, path).agg(
            lit(basename(path)).alias("result"), count("*").alias("lines")
        )
        for path in [
            f"{output_path}/{GRAPH}",
            *ranking.RankSettings().result_paths(output_path),
        ]
    )
    return reduce(DataFrame.union, line_counts)


def dump_to_rank_report(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Extract and rank the raw dump in one run, and report its most important pages."""
    output_path = inputs.output_folder(spark, output_dir)
    return ranking.dump_to_rank_report(
        spark, inputs.dump_folder(spark, tables_dir), output_path
    )


def staged_dump_ranking(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rank the raw dump, writing the edge list, graph, per-iteration state, node count and both reports."""
    output_path = inputs.output_folder(spark, output_dir)
    return staged.staged_dump_ranking(
        spark, inputs.dump_folder(spark, tables_dir), output_path
    )
