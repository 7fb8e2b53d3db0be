"""The command line: one subcommand per job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from linkloom.errors import LinkloomError
from linkloom.plans import (
    extraction,
    rank_history,
    ranking,
    staged,
    stepwise,
    stored_graph,
)
from linkloom.plans.ranking import RankSettings
from linkloom.queries.catalog import all_queries
from linkloom.session import build_session
from linkloom.sources.folders import fail_if_exists, write_table
from linkloom.sources.scratch import scratch_scope
from linkloom.sources.tables import read_table
from linkloom.streaming.activity import EditorSessions, TopTargets
from linkloom.streaming.alerts import ImportantPageAlerts
from linkloom.streaming.feed import Feed
from linkloom.streaming.graph import BacklinkCounts, DumpToGraph, RankRefresh
from linkloom.streaming.pages import CurrentPages, LinkChanges

Arguments = argparse.Namespace

# Each streaming job, with the tables that it starts from.
STREAMS = {
    "edges": (DumpToGraph, ()),
    "pages": (CurrentPages, ()),
    "link-changes": (LinkChanges, ()),
    "top-targets": (TopTargets, ()),
    "sessions": (EditorSessions, ()),
    "backlinks": (BacklinkCounts, ("wiki_titles", "wiki_links")),
    "alerts": (ImportantPageAlerts, ("saved_ranks",)),
    "ranks": (RankRefresh, ("page_records",)),
}


def extract(spark: SparkSession, given: Arguments) -> None:
    """Turn XML dump files into a clean adjacency folder."""
    extraction.build_link_graph(spark, given.dump_dir, given.output_dir, given.strict)


def rank(spark: SparkSession, given: Arguments) -> None:
    """Rank an adjacency folder and publish the important pages."""
    ranking.rank_report(
        spark,
        given.graph_dir,
        given.output_dir,
        _build_rank_settings(given),
        given.strict,
    )


def run(spark: SparkSession, given: Arguments) -> None:
    """Extract and rank in one run that can be restarted."""
    ranking.dump_to_rank_report(
        spark,
        given.dump_dir,
        given.output_dir,
        _build_rank_settings(given),
        given.strict,
    )


def run_staged(spark: SparkSession, given: Arguments) -> None:
    """Like run, but keep the edge list and the state after every step too."""
    staged.staged_dump_ranking(
        spark,
        given.dump_dir,
        given.output_dir,
        _build_rank_settings(given),
        given.strict,
    )


def extract_edges(spark: SparkSession, given: Arguments) -> None:
    """Turn XML dump files into a clean edge list."""
    extraction.dump_to_edge_list(spark, given.dump_dir, given.output_dir, given.strict)


def group_edges(spark: SparkSession, given: Arguments) -> None:
    """Group an edge list into an adjacency folder."""
    extraction.edge_list_to_adjacency(
        spark, given.edges_dir, given.output_dir, given.strict
    )


def start(spark: SparkSession, given: Arguments) -> None:
    """Save N and the starting state of a run that saves every step."""
    stepwise.start_ranking(
        spark, given.graph_dir, stepwise.work_folder(given.run_dir), given.strict
    )


def step(spark: SparkSession, given: Arguments) -> None:
    """Advance a saved state by one step."""
    stepwise.advance_state(
        spark, given.state_dir, given.n, given.output_dir, _build_rank_settings(given)
    )


def resume(spark: SparkSession, given: Arguments) -> None:
    """Take a started or stopped run to its reports, saving every step."""
    stepwise.resume_ranking(spark, given.run_dir, _build_rank_settings(given))


def merge_edits(spark: SparkSession, given: Arguments) -> None:
    """Merge a table of edits into a stored graph, which is first loaded from a table of page records."""
    records = spark.read.parquet(given.records)
    edits = spark.read.parquet(given.edits)
    stored_graph.merge_edits_into_graph(records, edits, given.table_dir)


def rank_months(spark: SparkSession, given: Arguments) -> None:
    """Store the important pages at the end of each month."""
    records = spark.read.parquet(given.records)
    edits = spark.read.parquet(given.edits)
    rank_history.monthly_rank_history(records, edits, given.table_dir, given.month)


def stream(spark: SparkSession, given: Arguments) -> None:
    """Keep tables current from a folder into which Parquet files of edits or page records arrive."""
    job_class, seeds = STREAMS[given.name]
    job = job_class(spark, given.output_dir)
    if seeds:
        if not given.tables_dir:
            raise LinkloomError(
                f"this stream starts from {' and '.join(seeds)}; name their folder with --tables-dir"
            )
        job.seed(*(read_table(spark, given.tables_dir, name) for name in seeds))
    job.run(Feed(given.feed_dir, given.files_per_batch, given.interval))


def query(spark: SparkSession, given: Arguments) -> None:
    """Run a ready-made query on a folder of wiki tables, and show its first rows or store them all."""
    function = all_queries()[given.name]
    if given.publish_to:
        if "output_dir" not in inspect.signature(function).parameters:
            raise LinkloomError(
                f"{given.name} publishes nothing besides its result; use --output"
            )
        function = partial(function, output_dir=given.publish_to)
    if given.output:
        fail_if_exists(spark, given.output)
        write_table(function(spark, given.tables_dir), given.output)
    else:
        function(spark, given.tables_dir).show(truncate=60)


def build_arg_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linkloom", description="Link graphs and PageRank for wiki dumps."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable, *paths: str, options: Sequence[argparse.ArgumentParser] = ()
    ):
        added = commands.add_parser(
            job.__name__.replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
            parents=options,
        )
        added.set_defaults(job=job)
        for path in paths:
            added.add_argument(path)
        return added

    strict, stepping, reporting = _build_parent_parsers()
    command(extract, "dump_dir", "output_dir", options=[strict])
    command(rank, "graph_dir", "output_dir", options=[strict, stepping, reporting])
    command(run, "dump_dir", "output_dir", options=[strict, stepping, reporting])
    command(run_staged, "dump_dir", "output_dir", options=[strict, stepping, reporting])
    command(extract_edges, "dump_dir", "output_dir", options=[strict])
    command(group_edges, "edges_dir", "output_dir", options=[strict])
    command(start, "graph_dir", "run_dir", options=[strict])
    one_step = command(step, "state_dir", "output_dir", options=[stepping])
    one_step.add_argument("--n", type=int, required=True, help="the run's page count")
    command(resume, "run_dir", options=[stepping, reporting])
    command(merge_edits, "records", "edits", "table_dir")
    monthly = command(rank_months, "records", "edits", "table_dir")
    monthly.add_argument(
        "--month", type=_month, nargs="+", metavar="YYYY-MM", help="only these months"
    )
    streaming = command(stream)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument("feed_dir")
    streaming.add_argument("output_dir")
    streaming.add_argument(
        "--tables-dir", help="the folder of wiki tables that the stream starts from"
    )
    streaming.add_argument(
        "--interval",
        help="keep running and look for files this often, as in '1 minute'",
    )
    streaming.add_argument(
        "--files-per-batch", type=int, help="the most files that one batch takes"
    )
    named = command(query)
    named.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of those that `list` shows",
    )
    named.add_argument("tables_dir")
    named.add_argument("--output", help="a new folder for the result, as Parquet")
    named.add_argument(
        "--publish-to",
        help="a folder in which to keep the files, tables or models that it publishes",
    )
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        job=None
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    given = build_arg_parser().parse_args(arguments)
    if given.job is None:
        for name, function in all_queries().items():
            print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")
        return 0
    logging.basicConfig(format="linkloom: %(message)s")
    logging.getLogger("linkloom").setLevel(logging.INFO)
    spark = build_session(given.master)
    try:
        with scratch_scope(spark):
            given.job(spark, given)
    except (LinkloomError, AnalysisException) as error:
        print(f"linkloom: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    strict, stepping, reporting = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    strict.add_argument("--strict", action="store_true", help="fail on malformed input")
    stepping.add_argument(
        "--damping",
        type=float,
        default=RankSettings.damping,
        help="default: %(default)s",
    )
    stepping.add_argument(
        "--reset", type=float, default=RankSettings.reset, help="default: %(default)s"
    )
    reporting.add_argument(
        "--at",
        type=_step_number,
        nargs="+",
        default=RankSettings.at,
        help="report after these steps; default: 1 8",
    )
    reporting.add_argument(
        "--factor",
        type=float,
        default=RankSettings.factor,
        help="report ranks above FACTOR/N; default: 5",
    )
    reporting.add_argument(
        "--parts",
        dest="single_file",
        action="store_false",
        help="write reports as folders of ordered parts",
    )
    return strict, stepping, reporting


def _build_rank_settings(given: Arguments) -> RankSettings:
    return RankSettings(
        **{
            name: value
            for name, value in vars(given).items()
            if hasattr(RankSettings, name)
        }
    )


def _step_number(text: str) -> int:
    if not text.isdigit():
        raise argparse.ArgumentTypeError(f"steps are counted from 0, not {text!r}")
    return int(text)


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")
