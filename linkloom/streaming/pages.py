"""Streams that track each page's latest state and the link changes made by each edit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from linkloom.operators.edits import EDIT_ORDER, last_edits, link_changes
from linkloom.sources.scratch import materialize
from linkloom.streaming.feed import DeduplicatedEditStream


class CurrentPages(DeduplicatedEditStream):
    """Maintains each page's latest edit, link targets and edit count. Deletions are recorded as soft deletes."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.pages = self.table(
            "pages",
            "title string, edit_id bigint, edited_at timestamp, editor string, deleted boolean, "
            "targets array<string>, edits bigint",
            "title",
        )

    def take(self, edits: DataFrame, version: int) -> None:
        existing_pages = self.pages.lookup(edits.select("title"), before=version)
        new_edits = edits.withColumn("edits", lit(1)).select(self.pages.columns)
        self.pages.commit(
            version,
            last_edits(existing_pages.unionByName(new_edits), edits=F.sum("edits")),
        )

    def result(self) -> DataFrame:
        return self.pages.read()


class LinkChanges(DeduplicatedEditStream):
    """Tracks the links that each edit added and removed.

    A late-arriving edit falls between two stored edits, so its successor's diff is recomputed and updated.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.edits = self.table(
            "edits",
            "edit_id bigint, title string, edited_at timestamp, targets array<string>",
        )
        self.changes = self.table(
            "changes",
            "edit_id bigint, title string, previous_edit_id bigint, added array<string>, removed array<string>",
            "edit_id",
        )

    def take(self, edits: DataFrame, version: int) -> None:
        batch = edits.select(self.edits.columns)
        diffs = link_changes(self._context(batch, version).unionByName(batch))
        for join_key in ("edit_id", "previous_edit_id"):
            new_edit_flags = batch.select(
                col("edit_id").alias(join_key), lit(True).alias(f"new_{join_key}")
            )
            diffs = diffs.join(new_edit_flags, join_key, "left")
        self.changes.commit(
            version, diffs.where(col("new_edit_id") | col("new_previous_edit_id"))
        )
        self.edits.commit(version, batch)

    def result(self) -> DataFrame:
        return self.changes.read()

    def _context(self, batch: DataFrame, version: int) -> DataFrame:
        """Return each page's last stored edit before its earliest new edit, plus any later ones (usually none)."""
        sort_key = struct(*EDIT_ORDER)
        earliest_edits = batch.groupBy("title").agg(F.min(sort_key).alias("earliest"))
        stored_edits = self.edits.read(before=version).join(
            materialize(earliest_edits), "title"
        )
        # All older edits share a null grouping key, so only the latest of them is kept.
        keyed_edits = stored_edits.withColumn(
            "later_edit", when(sort_key > col("earliest"), col("edit_id"))
        )
        return last_edits(keyed_edits, "later_edit").select(self.edits.columns)
