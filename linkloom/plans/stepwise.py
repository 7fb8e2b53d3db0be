"""PageRank with a checkpoint after each iteration, for runs that may be interrupted and resumed.

Run directory layout::

    temp/num_nodes      N
    temp/iter3.out      a full state: lines of title, rank and links
    temp/iter4.ranks    ranks only, as Parquet; the links never change, so they are not rewritten
    num_nodes, iter1.out, iter8.out    N and the reports, once the run has finished
"""

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkloom.errors import RejectedInputError
from linkloom.operators import rank, report
from linkloom.operators.blocks import LinkBlocks
from linkloom.plans import results
from linkloom.plans.ranking import RankSettings, publish_reports
from linkloom.sources import lines
from linkloom.sources.folders import (
    is_complete,
    fail_if_complete,
    move_to_backup,
    write_lines,
    write_table,
)
from linkloom.sources.quarantine import quarantine

WORK_DIR_NAME = "temp"

log = logging.getLogger(__name__)


def work_folder(run_dir: str) -> str:
    return f"{run_dir}/{WORK_DIR_NAME}"


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    return lines.parse_state(lines.read_lines(spark, state_dir))


def write_state(state: DataFrame, state_dir: str) -> DataFrame:
    """Write ``(title, rank, links)`` as text and return it as read back. Fails if a completed state already exists."""
    write_lines(lines.format_state(state), state_dir)
    return read_state(state.sparkSession, state_dir)


def start_ranking(
    spark: SparkSession, graph_dir: str, work_dir: str, strict: bool = False
) -> DataFrame:
    """Write ``num_nodes`` and the uniform state ``iter0.out``; return that state with N as column ``n``."""
    state_dir = results.iteration_path(work_dir, 0)
    fail_if_complete(spark, state_dir)
    graph_lines = lines.read_lines(spark, graph_dir)
    n = quarantine(
        graph_lines, ~lines.is_adjacency_line(), work_dir, "lines without a tab", strict
    )
    adjacency = lines.parse_adjacency(graph_lines)
    move_to_backup(spark, results.count_path(work_dir))
    results.write_node_count(spark, n, work_dir)
    return write_state(rank.rank_init(adjacency, n), state_dir).withColumn(
        "n", lit(n).cast("long")
    )


def advance_state(
    spark: SparkSession,
    state_dir: str,
    n: int,
    output_dir: str,
    settings: RankSettings = RankSettings(),
) -> DataFrame:
    """Run one iteration on the state in ``state_dir``, write the new state to ``output_dir`` and return it."""
    state = read_state(spark, state_dir)
    if n < 1 and not state.isEmpty():
        raise RejectedInputError(
            f"N must be positive for a state that holds pages, not {n}"
        )
    return write_state(
        rank.rank_step(state, n, settings.damping, settings.reset), output_dir
    )


def resume_ranking(
    spark: SparkSession, run_dir: str, settings: RankSettings = RankSettings()
) -> DataFrame:
    """Resume a run from its last complete checkpoint and publish ``num_nodes`` and the reports.

    Partially written checkpoints are ignored, and no saved iteration is recomputed. Iterations before the run's first
    saved state get no report. Returns ``(title, rank, reported)`` for the final iteration.
    """
    work_dir = work_folder(run_dir)
    final_step = max(settings.at)
    n = results.read_node_count(spark, work_dir)
    full_state_steps = [
        step
        for step in range(final_step + 1)
        if is_complete(spark, results.iteration_path(work_dir, step))
    ]
    if not full_state_steps:
        raise RejectedInputError(f"{work_dir} holds no completely saved state")
    state = read_state(spark, results.iteration_path(work_dir, full_state_steps[-1]))
    rank_only_steps = [
        step
        for step in range(full_state_steps[-1] + 1, final_step + 1)
        if is_complete(spark, _ranks_path(work_dir, step))
    ]
    last_saved_step = max(full_state_steps + rank_only_steps)
    ranks = _saved_ranks(spark, work_dir, last_saved_step)

    if last_saved_step < final_step:
        log.info("resuming %s after iteration %d", run_dir, last_saved_step)
        blocks = LinkBlocks.from_lists(state)
        for step in range(last_saved_step + 1, final_step + 1):
            ranks = write_table(
                _next_ranks(ranks, blocks, n, settings), _ranks_path(work_dir, step)
            )

    ranks_by_step = {
        step: df
        for step in settings.at
        if (df := _saved_ranks(spark, work_dir, step)) is not None
    }
    snapshots = reduce(
        DataFrame.union,
        (df.withColumn("iteration", lit(step)) for step, df in ranks_by_step.items()),
    )
    publish_reports(snapshots, n, run_dir, replace(settings, at=list(ranks_by_step)))
    return ranks.withColumn(
        "reported", report.is_important(col("rank"), n, settings.factor)
    )


def _saved_ranks(spark: SparkSession, work_dir: str, step: int) -> DataFrame | None:
    """Read ``(title, rank)`` for an iteration from whichever checkpoint format is complete, or return None."""
    if is_complete(spark, _ranks_path(work_dir, step)):
        return spark.read.schema("title string, rank double").parquet(
            _ranks_path(work_dir, step)
        )
    if is_complete(spark, results.iteration_path(work_dir, step)):
        return read_state(spark, results.iteration_path(work_dir, step)).select(
            "title", "rank"
        )
    return None


def _next_ranks(
    ranks: DataFrame, blocks: LinkBlocks, n: int, settings: RankSettings
) -> DataFrame:
    messages = blocks.send(ranks.withColumnRenamed("title", "id"))
    sums = rank.vote_sums(
        messages.select(
            col("id").alias("dst"), (col("rank") * col("share")).alias("vote")
        )
    )
    return rank.apply_damping(
        rank.page_votes(ranks, sums), n, settings.damping, settings.reset
    )


def _ranks_path(work_dir: str, step: int) -> str:
    return f"{work_dir}/iter{step}.ranks"
