"""PageRank.

    rank(0, p)     = 1 / N
    rank(k + 1, p) = reset / N + damping * sum(rank(k, q) / out_degree(q) for each link q -> p)

Rank that reaches a dangling page or a nonexistent title is lost; ranks are not renormalised.

The first half of this module implements a single iteration over a ``(title, rank, links)`` state, for runs
that are saved and inspected between iterations. The second half runs multiple iterations over link blocks.
It uses *scaled* ranks (rank times N), so that the average is 1 regardless of graph size.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, size, try_divide

from linkloom.operators.adjacency import dedupe_adjacency
from linkloom.operators.blocks import LinkBlocks
from linkloom.operators.graph import LinkGraph
from linkloom.operators.placement import shuffled
from linkloom.sources.scratch import materialize

# Default parameters. Damping is 0.85 in single precision, widened to a double; the reset term is a
# separate constant, not 1 - damping. Published ranks depend on the exact values of both.
DAMPING = 0.8500000238418579
RESET = 0.15
STEPS = 8
REPORTED_STEPS = (1, 8)

STEPS_PER_PLAN = 8


def unscale_rank(scaled_rank: Column, n: int) -> Column:
    """Convert a scaled rank to a rank by dividing by N. When N = 0 there are no rows to convert."""
    return scaled_rank / float(max(n, 1))


def rank_init(adjacency: DataFrame, n: int) -> DataFrame:
    """Build the initial state, with a uniform rank of 1/N."""
    return dedupe_adjacency(adjacency).select(
        "title", unscale_rank(lit(1.0), n).alias("rank"), "links"
    )


def rank_contributions(state: DataFrame) -> DataFrame:
    """Return ``(src, dst, vote)`` for each adjacency list entry, splitting the source's rank evenly."""
    with_vote = state.withColumn("vote", try_divide("rank", size("links")))
    return with_vote.select(
        col("title").alias("src"), explode("links").alias("dst"), "vote"
    )


def vote_sums(votes: DataFrame) -> DataFrame:
    """Sum votes into ``(title, votes)`` per target, known or not. Partial aggregation handles skew from hubs."""
    return votes.groupBy(col("dst").alias("title")).agg(F.sum("vote").alias("votes"))


def page_votes(pages: DataFrame, vote_totals: DataFrame) -> DataFrame:
    """Add ``votes`` to every page, defaulting to 0. Votes for unknown titles are discarded."""
    return pages.join(vote_totals, "title", "left").fillna({"votes": 0.0})


def apply_damping(
    pages: DataFrame, n: int, damping: float = DAMPING, reset: float = RESET
) -> DataFrame:
    """Compute each page's next ``rank`` from its ``votes``."""
    return pages.withColumn(
        "rank", unscale_rank(lit(reset), n) + damping * col("votes")
    ).drop("votes")


def rank_step(
    state: DataFrame, n: int, damping: float = DAMPING, reset: float = RESET
) -> DataFrame:
    """Run one PageRank iteration and return the new state. Adjacency lists are unchanged."""
    return apply_damping(
        page_votes(state, vote_sums(rank_contributions(state))), n, damping, reset
    )


@dataclass(frozen=True)
class ScoreSpec:
    """Parameters for one score column, in scaled units. Several scores can share one pass over the links.

    ``start`` and ``reset`` may be expressions over columns present in both the pages and their link blocks.
    """

    name: str = "scaled_rank"
    start: Column | float = 1.0
    reset: Column | float = RESET
    damping: float = DAMPING

    @property
    def votes(self) -> str:
        return f"{self.name}_votes"

    def after_votes(self) -> Column:
        return lit(self.reset) + self.damping * coalesce(self.votes, lit(0.0))


def iterate_scores(
    pages: DataFrame,
    blocks: LinkBlocks,
    output_steps: Collection[int],
    scores: Sequence[ScoreSpec] = (ScoreSpec(),),
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(step, scored_pages)`` for each iteration in ``output_steps``.

    Only vote totals are passed between iterations. The aggregation leaves them partitioned by page, which
    is the next join key, and all iterations in a query plan reuse one shuffle of the blocks. Each iteration
    therefore costs one shuffle, of votes that are already aggregated map-side.
    """
    if not output_steps or min(output_steps) < 0:
        raise ValueError("steps are counted from 0, and at least one must be asked for")
    initial_scores = {score.name: lit(score.start) for score in scores}
    updates = {score.name: score.after_votes() for score in scores}
    vote_aggs = [
        F.sum(col(score.name) * col("share")).alias(score.votes) for score in scores
    ]
    exploded_cols = [explode("targets").alias("id"), "share", *initial_scores]

    if 0 in output_steps:
        yield 0, pages.withColumns(initial_scores)
    scored_blocks = blocks.rows.withColumns(initial_scores)
    for step in range(1, max(output_steps) + 1):
        votes = scored_blocks.select(exploded_cols).groupBy("id").agg(*vote_aggs)
        if step < max(output_steps) and (
            step in output_steps or step % STEPS_PER_PLAN == 0
        ):
            votes = materialize(votes)
        if step in output_steps:
            scored = pages.join(shuffled(votes), "id", "left").withColumns(updates)
            yield step, scored.drop(*(score.votes for score in scores))
        if step < max(output_steps):
            scored_blocks = blocks.attach(votes, "left", placed=shuffled).withColumns(
                updates
            )


def run_scores(
    pages: DataFrame,
    blocks: LinkBlocks,
    steps: int = STEPS,
    scores: Sequence[ScoreSpec] = (ScoreSpec(),),
) -> DataFrame:
    """Return ``pages`` with their scores after the final iteration."""
    return dict(iterate_scores(pages, blocks, [steps], scores))[steps]


def pagerank(
    graph: LinkGraph,
    steps: int = STEPS,
    damping: float = DAMPING,
    reset: float = RESET,
    weight: str | None = None,
) -> DataFrame:
    """Return the graph's pages with ``scaled_rank`` and ``rank``. ``weight`` names a link weight column."""
    blocks = graph.forward_blocks(weight)
    scored = run_scores(
        graph.pages, blocks, steps, [ScoreSpec(reset=reset, damping=damping)]
    )
    return scored.withColumn("rank", unscale_rank(col("scaled_rank"), graph.size))


def listed_pages(blocks: LinkBlocks) -> DataFrame:
    """Return the ``id`` of every page in blocks built from adjacency lists."""
    return blocks.rows.where(col("lane") == 0).select("id")


def rank_snapshots(
    adjacency: DataFrame,
    n: int,
    output_steps: Collection[int] = REPORTED_STEPS,
    damping: float = DAMPING,
    reset: float = RESET,
) -> DataFrame:
    """Return ``(iteration, title, rank)`` at ``output_steps`` of one run over raw adjacency lists, one per title."""
    blocks = LinkBlocks.from_lists(adjacency)
    snapshots = iterate_scores(
        listed_pages(blocks),
        blocks,
        output_steps,
        [ScoreSpec(reset=reset, damping=damping)],
    )
    rank = unscale_rank(col("scaled_rank"), n).alias("rank")
    return reduce(
        DataFrame.unionByName,
        (
            pages.select(lit(step).alias("iteration"), col("id").alias("title"), rank)
            for step, pages in snapshots
        ),
    )
