"""Jobs that rank a graph in a single run and publish the important pages."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.errors import OutputExistsError
from linkloom.operators import rank, report
from linkloom.operators.adjacency import dedupe_adjacency
from linkloom.plans import results
from linkloom.plans.extraction import GRAPH, GRAPH_TABLE, build_link_graph
from linkloom.sources import lines
from linkloom.sources.folders import is_complete, fail_if_exists, write_lines
from linkloom.sources.quarantine import quarantine

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RankSettings:
    """PageRank and reporting settings.

    Attributes:
        at: the iterations after which a report is published; the run ends at the last.
        damping: the damping factor applied to a page's incoming contributions.
        reset: the total teleport mass distributed across all pages in every iteration.
        factor: a page is reported if its rank is strictly above ``factor / N``.
        single_file: publish each report as one file rather than as a directory of ordered part files.
    """

    at: Sequence[int] = rank.REPORTED_STEPS
    damping: float = rank.DAMPING
    reset: float = rank.RESET
    factor: float = report.IMPORTANCE_FACTOR
    single_file: bool = True

    def result_paths(self, output_dir: str) -> list[str]:
        return [
            results.count_path(output_dir),
            *(results.iteration_path(output_dir, step) for step in self.at),
        ]


def rank_report(
    spark: SparkSession,
    graph_dir: str,
    output_dir: str,
    settings: RankSettings = RankSettings(),
    strict: bool = False,
) -> DataFrame:
    """Rank a directory of adjacency lists and publish ``num_nodes``, the reports and a copy of the ``graph``.

    Fails fast if any of these outputs exists. Lines without a tab are quarantined, or fail
    the job if ``strict``. Returns the reports as ``(iteration, position, title, rank)``.
    """
    copy_dir = f"{output_dir}/{GRAPH}"
    fail_if_exists(spark, copy_dir, *settings.result_paths(output_dir))
    graph_lines = lines.read_lines(spark, graph_dir)
    n = quarantine(
        graph_lines,
        ~lines.is_adjacency_line(),
        output_dir,
        "lines without a tab",
        strict,
    )
    reports = _rank_and_publish(
        dedupe_adjacency(lines.parse_adjacency(graph_lines)), n, output_dir, settings
    )
    write_lines(graph_lines, copy_dir)
    return reports


def dump_to_rank_report(
    spark: SparkSession,
    dump_dir: str,
    output_dir: str,
    settings: RankSettings = RankSettings(),
    strict: bool = False,
) -> DataFrame:
    """Extract the ``graph`` of a dump, rank it, and publish ``num_nodes`` and the reports.

    Rerunning after an interruption reuses the completed graph and writes only the missing results.
    Ranking always uses the lossless ``graph_table``. Returns the reports as
    ``(iteration, position, title, rank)``.
    """
    check_reports_not_finished(spark, output_dir, settings)
    if is_complete(spark, f"{output_dir}/{GRAPH}"):
        log.info("reusing the finished graph in %s", output_dir)
        adjacency = spark.read.parquet(f"{output_dir}/{GRAPH_TABLE}")
    else:
        adjacency = build_link_graph(spark, dump_dir, output_dir, strict)
    return _rank_and_publish(adjacency, adjacency.count(), output_dir, settings)


def saved_rank_report(
    saved_ranks: DataFrame,
    iteration: int,
    output_dir: str,
    settings: RankSettings = RankSettings(),
) -> DataFrame:
    """Publish ``num_nodes`` and the report for saved ``(title, scaled_rank)`` rows, without recomputing ranks.

    Returns the report as ``(position, title, rank)``.
    """
    spark = saved_ranks.sparkSession
    report_path = results.iteration_path(output_dir, iteration)
    fail_if_exists(spark, results.count_path(output_dir), report_path)
    n = saved_ranks.count()
    scaled_rank = col("scaled_rank")
    important = saved_ranks.select("title", scaled_rank).where(
        report.is_important(scaled_rank, factor=settings.factor)
    )
    sorted_ranks = report.materialize_and_sort_ranks(important, rank="scaled_rank")
    report_rows = sorted_ranks.select(
        "position", "title", rank.unscale_rank(scaled_rank, n).alias("rank")
    )
    results.write_node_count(spark, n, output_dir)
    results.write_report(report_rows, report_path, settings.single_file)
    return report_rows


def check_reports_not_finished(
    spark: SparkSession, output_dir: str, settings: RankSettings
) -> None:
    if all(is_complete(spark, path) for path in settings.result_paths(output_dir)):
        raise OutputExistsError(
            f"{output_dir} holds finished reports; choose another folder"
        )


def publish_reports(
    snapshots: DataFrame, n: int, output_dir: str, settings: RankSettings
) -> DataFrame:
    """Write ``num_nodes`` and the reports for ``(iteration, title, rank)`` rows, skipping completed outputs."""
    spark = snapshots.sparkSession
    report_rows = report.rank_report(
        snapshots.select("iteration", "title", "rank"),
        n,
        ["iteration"],
        settings.factor,
    )
    reports = report_rows.select("iteration", "position", "title", "rank")
    if not is_complete(spark, results.count_path(output_dir)):
        results.write_node_count(spark, n, output_dir)
    for step in settings.at:
        path = results.iteration_path(output_dir, step)
        if not is_complete(spark, path):
            results.write_report(
                reports.where(col("iteration") == step), path, settings.single_file
            )
    log.info("ranked %d pages; the reports are in %s", n, output_dir)
    return reports


def _rank_and_publish(
    adjacency: DataFrame, n: int, output_dir: str, settings: RankSettings
) -> DataFrame:
    snapshots = rank.rank_snapshots(
        adjacency, n, settings.at, settings.damping, settings.reset
    )
    return publish_reports(snapshots, n, output_dir, settings)
