"""Run PageRank to convergence, redistributing the rank of sinks uniformly across all pages.

Uniform redistribution is equivalent to a larger reset term. The stationary ranks are therefore the solution of
``x = 1 + damping * contributions(x)``, normalised to sum to 1, so no iteration has to aggregate the sinks. If an
iteration changes no page's ``x`` by more than c, all later iterations combined change it by at most c times its
value. The stopping criterion therefore bounds the relative error of every page.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, zeroifnull

from linkloom.errors import NotConvergedError
from linkloom.operators.blocks import LinkBlocks
from linkloom.operators.graph import LinkGraph
from linkloom.operators.placement import shuffled, tasks_for
from linkloom.operators.rank import STEPS_PER_PLAN
from linkloom.sources.scratch import IterationState

CONTRIBUTIONS_PER_TASK = 2**23

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConvergedRanks:
    """PageRank result: ``(title, rank)`` rows, the iteration count and the maximum change in the last iteration."""

    ranks: DataFrame
    steps: int
    last_change: float


def converged_pagerank(
    graph: LinkGraph,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    max_steps: int = 400,
) -> ConvergedRanks:
    """Compute the stationary ranks, each with a relative error of at most ``tolerance``."""
    # Normalisation can add as much error as the per-page values already have.
    threshold = tolerance / (2 + tolerance)
    blocks = graph.forward_blocks()
    num_tasks = tasks_for(graph.links, graph.links.count(), CONTRIBUTIONS_PER_TASK)
    state = IterationState(
        graph.pages.selectExpr(
            "id",
            "0d AS received",
            "1d AS change",
            "0d AS received_trend",
            "0d AS change_trend",
        ),
        change=zeroifnull(F.max(F.abs("change"))),
        received=zeroifnull(F.sum("received")),
        best_leap=expr(
            "zeroifnull(-try_divide(sum(change * change_trend), sum(change_trend * change_trend)))"
        ),
    )
    steps = 0
    while (change := state.measured["change"]) > threshold:
        if steps >= max_steps:
            raise NotConvergedError(
                f"ranks still change by {change:.3g} after {steps} steps; wanted {tolerance}"
            )
        batch_steps = min(STEPS_PER_PLAN, max_steps - steps)
        previous_scores = scores = _apply_anderson_acceleration(state, damping)
        for _ in range(batch_steps):
            previous_scores = scores
            scores = _run_iteration(scores, blocks, damping, num_tasks)
        state.advance(_with_deltas(scores, previous_scores, state.rows))
        steps += batch_steps
    log.info("ranks converged after %d steps; the last change was %.3g", steps, change)
    rank = (1 + col("received")) / max(graph.size + state.measured["received"], 1.0)
    return ConvergedRanks(
        graph.pages.join(state.rows, "id").select("title", rank.alias("rank")),
        steps,
        change,
    )


def _apply_anderson_acceleration(state: IterationState, damping: float) -> DataFrame:
    """Extrapolate from recent iterations to minimise the residual (Anderson, 1965).

    The step size is clamped so that extrapolation can never undo the progress of those iterations.
    """
    contraction_factor = damping**STEPS_PER_PLAN
    max_step_size = 0.7 * (1 - contraction_factor) / (1 + contraction_factor)
    step_size = max(0.0, min(max_step_size, state.measured["best_leap"]))
    return state.rows.select(
        "id", (col("received") + step_size * col("received_trend")).alias("received")
    )


def _run_iteration(
    scores: DataFrame, blocks: LinkBlocks, damping: float, num_tasks: int
) -> DataFrame:
    """Compute the next value of ``received``, which is ``x - 1``. Pages without in-links are omitted.

    Each task shuffles one partial sum per target page, so ``num_tasks`` is kept small.
    """
    scored_blocks = blocks.attach(scores, "left", placed=shuffled).coalesce(num_tasks)
    contribution = damping * col("share") * (1 + zeroifnull("received"))
    contributions = scored_blocks.select(
        explode("targets").alias("id"), contribution.alias("vote")
    )
    return contributions.groupBy("id").agg(F.sum("vote").alias("received"))


def _with_deltas(
    scores: DataFrame, previous_scores: DataFrame, previous_state: DataFrame
) -> DataFrame:
    """Return every page's new score, its ``change`` since ``previous_scores`` and trends since ``previous_state``."""
    return (
        previous_state.selectExpr(
            "id", "received AS received_earlier", "change AS change_earlier"
        )
        .join(shuffled(scores), "id", "left")
        .join(shuffled(previous_scores.toDF("id", "received_before")), "id", "left")
        .fillna(0.0, ["received", "received_before"])
        .withColumn("change", col("received") - col("received_before"))
        .selectExpr(
            "id",
            "received",
            "change",
            "received - received_earlier AS received_trend",
            "change - change_earlier AS change_trend",
        )
    )
