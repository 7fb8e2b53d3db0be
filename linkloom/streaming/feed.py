"""Shared streaming components: a Parquet file source and base classes that update tables per micro-batch."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from linkloom.functions.times import DAY, period_index
from linkloom.operators.edits import parse_edits
from linkloom.operators.placement import task_count
from linkloom.sources.folders import is_complete, list_visible_entries, write_table
from linkloom.sources.scratch import materialize, scratch_scope
from linkloom.sources.tables import SCHEMAS
from linkloom.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Feed:
    """A streaming source that reads Parquet files as they arrive in a directory.

    Attributes:
        path: the input directory.
        files_per_batch: the maximum number of files per micro-batch; all available files if None.
        interval: the trigger interval, such as ``"1 minute"``. If None, the job processes the available
            files and stops; the next run resumes from its checkpoint.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)


def replay_as_feed(
    df: DataFrame, path: str, arrival_col: str, num_batches: int = 2
) -> Feed:
    """Write ``df`` as a feed, range-partitioned by ``arrival_col``, to backfill a streaming job.

    An existing complete feed is reused, so that a restarted job sees the same files.
    """
    if not is_complete(df.sparkSession, path):
        write_table(
            df.repartitionByRange(max(num_batches, task_count(df)), arrival_col), path
        )
    return Feed(
        path, math.ceil(len(list_visible_entries(df.sparkSession, path)) / num_batches)
    )


def read_edits(spark: SparkSession, feed: Feed) -> DataFrame:
    """Read and parse the edits in a feed without deduplicating them."""
    return parse_edits(feed.read(spark, SCHEMAS["page_edits"]))


class TableStream(ABC):
    """A streaming job that stores its checkpoint and its versioned state and result tables in one directory.

    Batch k writes version k + 1 of each table, using the batch and the tables as they were before that
    version. Retries are therefore idempotent: a replayed batch completes its commits without duplicating rows.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.output_dir = spark, output_dir

    @abstractmethod
    def read(self, feed: Feed) -> DataFrame:
        """Return the job's input as a streaming DataFrame."""

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Update the tables to ``version`` with a micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(self, feed: Feed) -> StreamingQuery:
        trigger_options = (
            {"processingTime": feed.interval}
            if feed.interval
            else {"availableNow": True}
        )
        writer = (
            self.read(feed)
            .writeStream.foreachBatch(self._on_batch)
            .trigger(**trigger_options)
        )
        return writer.option(
            "checkpointLocation", f"{self.output_dir}/checkpoint"
        ).start()

    def run(self, feed: Feed) -> DataFrame:
        """Run the streaming query until it terminates and return the result."""
        self.start(feed).awaitTermination()
        return self.result()

    def table(
        self, name: str, schema: str, *key: str, partition: str = ""
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.output_dir}/{name}", schema, key, partition
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch and read it back in the job's own session, so that it is computed only once and
        # AQE can split skewed partitions in its joins.
        with scratch_scope(self.spark):
            self.apply(materialize(batch, self.spark), batch_id + 1)


class DeduplicatedEditStream(TableStream):
    """A streaming job that deduplicates edits by ID, no matter how often or how late they are delivered.

    Processed IDs are stored in the ``seen`` table, partitioned by edit day, which is the same for all duplicates
    of an edit. Each batch reads only the partitions for its days, and no state is held in memory between batches.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.seen = self.table("seen", "edit_id bigint, day bigint", partition="day")

    def read(self, feed: Feed) -> DataFrame:
        return read_edits(self.spark, feed)

    def apply(self, batch: DataFrame, version: int) -> None:
        batch_with_day = batch.withColumn("day", period_index(col("edited_at"), DAY))
        seen_ids = self.seen.read(before=version).where(
            col("day").isin(batch_with_day.agg(collect_set("day")).first()[0])
        )
        new_edits = materialize(
            batch_with_day.dropDuplicates(["edit_id"]).join(
                seen_ids, "edit_id", "left_anti"
            )
        )
        self.take(new_edits, version)
        self.seen.commit(version, new_edits)

    @abstractmethod
    def take(self, edits: DataFrame, version: int) -> None:
        """Update the tables to ``version`` with previously unseen edits, which include a ``day`` column."""
