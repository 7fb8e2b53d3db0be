"""Join hints and partitioning helpers for cases where Spark's size estimates are unreliable."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

BROADCAST_BYTES = 16 * 2**20
HASH_TABLE_BYTES = 64 * 2**20

JoinStrategy = Callable[[DataFrame], DataFrame]


def shuffled(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for ``rows``, which works at any size."""
    return rows.hint("merge")


def choose_join_strategy(count: int, row_bytes: int = 64) -> JoinStrategy:
    """Choose a join strategy for a known row ``count``, assuming evenly distributed keys.

    Uses a broadcast join for small tables, a shuffle hash join if each partition is small, and sort-merge otherwise.
    """

    def apply_hint(rows: DataFrame) -> DataFrame:
        if count * row_bytes <= BROADCAST_BYTES:
            return broadcast(rows)
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            rows.hint("shuffle_hash")
            if count * row_bytes <= num_partitions * HASH_TABLE_BYTES
            else shuffled(rows)
        )

    return apply_hint


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def task_count(rows: DataFrame) -> int:
    """Return a task count that uses every core, with at least one task per input file of ``rows``."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism, len(rows.inputFiles())
    )


def tasks_for(rows: DataFrame, total_size: float, size_per_task: int) -> int:
    """Return a task count that uses every core and splits ``total_size`` into about ``size_per_task`` or less each."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_size / size_per_task),
    )


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, since Spark would otherwise coalesce the small input into too few tasks."""
    return rows.repartition(task_count(rows), *keys)
