"""Alerts on edits that damage important pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    col,
    lit,
    size,
    when,
)

from linkloom.operators.report import is_important
from linkloom.sources.scratch import materialize
from linkloom.streaming.feed import DeduplicatedEditStream

ALERT_SCHEMA = "edit_id bigint, title string, edited_at timestamp, reason string, saved_links bigint, kept_links bigint"


def get_watched_pages(saved_ranks: DataFrame) -> DataFrame:
    """Return ``(title, saved)`` for each important page, where ``saved`` holds its distinct links to other titles."""
    links = array_except(array_compact("links"), array(lit(""), "title"))
    return saved_ranks.where(is_important(col("scaled_rank"))).select(
        "title", links.alias("saved")
    )


def detect_damaging_edits(edits: DataFrame, watched_pages: DataFrame) -> DataFrame:
    """Return the edits that delete a watched page or remove more than half of its saved links."""
    saved_link_count = size("saved")
    retained_link_count = size(array_intersect("saved", "targets"))
    reason = when(col("deleted"), "deleted").when(
        col("has_markup") & (2 * retained_link_count < saved_link_count), "stripped"
    )
    return (
        edits.join(watched_pages, "title")
        .select(
            "edit_id",
            "title",
            "edited_at",
            reason.alias("reason"),
            saved_link_count.cast("long").alias("saved_links"),
            retained_link_count.cast("long").alias("kept_links"),
        )
        .where(col("reason").isNotNull())
    )


class ImportantPageAlerts(DeduplicatedEditStream):
    """Appends each alert to the ``alerts`` table exactly once.

    Deduplication state covers only edits that raise an alert, and prevents repeat alerts after a restart or
    duplicate delivery. Call ``seed`` first to initialize the watched pages.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.watched = self.table(
            "watched", "title string, saved array<string>", "title"
        )
        self.alerts = self.table("alerts", ALERT_SCHEMA)

    def seed(self, saved_ranks: DataFrame) -> None:
        """Initialize the ``watched`` table with the important pages in ``saved_ranks``, unless already seeded."""
        self.watched.replace(0, get_watched_pages(saved_ranks))

    def apply(self, batch: DataFrame, version: int) -> None:
        watched_pages = materialize(self.watched.lookup(batch.select("title")))
        super().apply(materialize(detect_damaging_edits(batch, watched_pages)), version)

    def take(self, edits: DataFrame, version: int) -> None:
        self.alerts.commit(version, edits)

    def result(self) -> DataFrame:
        return self.alerts.read()
