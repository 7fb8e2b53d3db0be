"""Queries that run streaming jobs to completion by replaying a stored table as a file stream."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.queries import inputs
from linkloom.sources.tables import read_table
from linkloom.streaming.activity import EditorSessions, TopTargets
from linkloom.streaming.alerts import ImportantPageAlerts
from linkloom.streaming.feed import Feed, replay_as_feed
from linkloom.streaming.graph import BacklinkCounts, DumpToGraph, RankRefresh
from linkloom.streaming.pages import CurrentPages, LinkChanges


def stream_dump_to_graph(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the edge table incrementally from a stream of page records."""
    output_path = inputs.output_folder(spark, output_dir)
    feed = replay_as_feed(
        read_table(spark, tables_dir, "page_records"),
        f"{output_path}/feed",
        "record_id",
    )
    return DumpToGraph(spark, output_path).run(feed)


def stream_current_pages(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the latest state of each edited page."""
    output_path = inputs.output_folder(spark, output_dir)
    return CurrentPages(spark, output_path).run(
        _create_edit_feed(spark, tables_dir, output_path)
    )


def stream_link_changes(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the links added and removed by each edit."""
    output_path = inputs.output_folder(spark, output_dir)
    return LinkChanges(spark, output_path).run(
        _create_edit_feed(spark, tables_dir, output_path)
    )


def stream_top_targets(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the ten targets linked from the most edits in each seven-day sliding window."""
    output_path = inputs.output_folder(spark, output_dir)
    return TopTargets(spark, output_path).run(
        _create_edit_feed(spark, tables_dir, output_path)
    )


def stream_backlink_counts(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count backlinks per target, seeding from the link tables and applying all edits."""
    output_path = inputs.output_folder(spark, output_dir)
    job = BacklinkCounts(spark, output_path)
    job.seed(
        read_table(spark, tables_dir, "wiki_titles"),
        read_table(spark, tables_dir, "wiki_links"),
    )
    return job.run(_create_edit_feed(spark, tables_dir, output_path))


def stream_editor_sessions(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Sessionize edits by editor and count the edits, pages and targets in each session."""
    output_path = inputs.output_folder(spark, output_dir)
    return EditorSessions(spark, output_path).run(
        _create_edit_feed(spark, tables_dir, output_path)
    )


def stream_important_page_alerts(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the edits that deleted an important page or removed most of its links."""
    output_path = inputs.output_folder(spark, output_dir)
    job = ImportantPageAlerts(spark, output_path)
    job.seed(read_table(spark, tables_dir, "saved_ranks"))
    return job.run(_create_edit_feed(spark, tables_dir, output_path))


def stream_rank_refresh(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the rank report published after the last edit."""
    output_path = inputs.output_folder(spark, output_dir)
    job = RankRefresh(spark, output_path)
    job.seed(read_table(spark, tables_dir, "page_records"))
    return job.run(_create_edit_feed(spark, tables_dir, output_path))


def _create_edit_feed(spark: SparkSession, tables_dir: str, output_path: str) -> Feed:
    return replay_as_feed(
        read_table(spark, tables_dir, "page_edits"),
        f"{output_path}/feed",
        "received_at",
    )
