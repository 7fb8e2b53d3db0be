"""A link graph that is loaded from a dump once and then updated incrementally from the edit feed."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode_outer, lit, struct

from linkloom.functions.times import period_index
from linkloom.operators import graph
from linkloom.operators.edits import EDIT_ORDER, last_edits, parse_edits
from linkloom.operators.extract import candidate_links, page_outlinks
from linkloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from linkloom.sources.versioned import VersionedTable

PAGE_SCHEMA = "title string, targets array<string>, deleted boolean, edited_at timestamp, edit_id bigint"

log = logging.getLogger(__name__)


def latest_unapplied_edits(
    edits: DataFrame, pages: VersionedTable, before: int | None = None
) -> DataFrame:
    """Return each page's latest edit if it is newer than its row in ``pages``, with that row as the struct ``old``."""
    old = struct("targets", "deleted", *EDIT_ORDER).alias("old")
    existing = pages.lookup(edits.select("title"), before).select("title", old)
    is_newer = struct(*EDIT_ORDER) > struct(*(f"old.{name}" for name in EDIT_ORDER))
    latest = last_edits(edits.select(pages.columns))
    return latest.join(existing, "title", "left").where(
        col("old.edit_id").isNull() | is_newer
    )


class StoredGraph:
    """A table with one row per title: its link targets and the edit that set them.

    Red links (to missing pages) are stored too, and links are resolved on read. Creating or deleting a page thus
    changes one row, however many pages link to it. Deleted pages keep a tombstone row, so a late-arriving older
    edit cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, PAGE_SCHEMA, key=["title"])

    def load_dump(self, records: DataFrame) -> None:
        """Write the pages of a dump as version 0, unless already loaded."""
        pages = (
            page_outlinks(records)
            .select("title", explode_outer("targets").alias("target"))
            .groupBy("title")
            .agg(collect_set("target").alias("targets"))
            .withColumns(
                {"deleted": lit(False), "edited_at": lit(None), "edit_id": lit(None)}
            )
        )
        self.table.replace(0, pages)

    def merge(self, edits: DataFrame) -> int:
        """Upsert and soft-delete pages from a batch of parsed edits; return the number of changed rows."""
        updates, num_changed = materialize_with_count(
            latest_unapplied_edits(edits, self.table).drop("old")
        )
        if num_changed:
            self.table.commit(self.table.next_version(), updates)
        return num_changed

    def outlinks(self) -> DataFrame:
        """Return ``(title, targets, edit_id)`` for all non-deleted pages."""
        return materialize(
            self.table.read()
            .where(~col("deleted"))
            .select("title", "targets", "edit_id")
        )

    def adjacency(self) -> DataFrame:
        """Return the current cleaned graph as ``(title, links, last_edit_id)``."""
        pages = self.outlinks()
        edges = graph.remove_red_links(candidate_links(pages), pages)
        adjacency = graph.adjacency_lists(pages.drop("targets"), edges)
        return adjacency.select("title", "links", col("edit_id").alias("last_edit_id"))


def merge_edits_into_graph(
    records: DataFrame,
    feed: DataFrame,
    table_dir: str,
    batch_interval: timedelta = timedelta(days=90),
) -> DataFrame:
    """Load the dump's graph unless already loaded, merge the feed in arrival order, and return the graph."""
    stored_graph = StoredGraph(records.sparkSession, table_dir)
    stored_graph.load_dump(records)
    edits, metrics = materialize_with_metrics(
        parse_edits(feed).withColumn(
            "batch", period_index(col("received_at"), batch_interval)
        ),
        batches=collect_set("batch"),
    )
    for batch in sorted(metrics["batches"]):
        num_changed = stored_graph.merge(edits.where(col("batch") == batch))
        log.info("merged a batch of edits that changed %d pages", num_changed)
    return stored_graph.adjacency()
