"""Intermediate tables in the cluster's shared checkpoint directory.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. Such a table survives executor loss
and gives the optimizer accurate size statistics. This helps joins in two ways: Spark broadcasts the table
only if it really is small, and otherwise plans a plain shuffle on that side, which adaptive query execution
(AQE) requires before it will split skewed partitions on the other side.
"""

import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from linkloom.errors import LinkloomError
from linkloom.sources.folders import MARK_SUCCESS, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PARTS_PER_SCAN = 24
OBSERVATION_PATIENCE_SECONDS = 10

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_cleanup_lock = threading.Lock()
_cleanup_settings: dict[SparkSession, list[str]] = {}


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data written inside the block. DataFrames that read it become invalid."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _delete_folder(spark, scope_dir)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within the block, clean up shuffle files when each query ends instead of waiting for garbage collection."""
    with _cleanup_lock:
        _cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, _cleanup_settings[spark].pop())
            if not _cleanup_settings[spark]:
                del _cleanup_settings[spark]


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``reader`` session if given."""
    return _store(rows, new_scratch_path(rows.sparkSession, "table"), {}, reader)[0]


def materialize_with_metrics(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregate metrics in the same pass."""
    return _store(rows, new_scratch_path(rows.sparkSession, "table"), measures)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, rows=count("*"))
    return materialized_df, metrics["rows"]


class IterationState:
    """The materialized ``rows`` of an iterative algorithm, and the metrics that ``measures`` computes over them.

    Advancing deletes the previous state, so disk usage does not grow with the number of iterations.
    Files are partitioned by the ``parted_by`` columns, which allows partition pruning on read.
    """

    def __init__(
        self, rows: DataFrame, parted_by: Sequence[str] = (), /, **measures: Column
    ):
        self._measures = measures
        self._parted_by = parted_by
        self._path = new_scratch_path(rows.sparkSession, "loop")
        self.rows, self.measured = _store(rows, self._path, measures, None, parted_by)

    def advance(self, rows: DataFrame) -> None:
        previous_path, self._path = self._path, new_scratch_path(
            rows.sparkSession, "loop"
        )
        self.rows, self.measured = _store(
            rows, self._path, self._measures, None, self._parted_by
        )
        _delete_folder(rows.sparkSession, previous_path)

    def free(self) -> None:
        """Delete the current state. DataFrames that read it become invalid."""
        _delete_folder(self.rows.sparkSession, self._path)


class AppendOnlyTable:
    """The ``rows`` appended across iterations, and their ``count``. All rows are read in a single scan."""

    def __init__(self):
        self.rows: DataFrame | None = None
        self.count = 0
        self._paths: list[str] = []

    def add(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Append ``rows`` as a new part and return the materialized part with its row count."""
        spark = rows.sparkSession
        if len(self._paths) == PARTS_PER_SCAN:
            self._paths = [new_scratch_path(spark, "parts")]
            _store(self.rows.hint("rebalance"), self._paths[0], {})
        self._paths.append(new_scratch_path(spark, "part"))
        part_df, metrics = _store(rows, self._paths[-1], {"rows": count("*")})
        self.rows = spark.read.schema(part_df.schema).parquet(*self._paths)
        self.count += metrics["rows"]
        return part_df, metrics["rows"]


def run_with_metrics(
    rows: DataFrame, measures: dict[str, Column], action: Callable[[DataFrame], Any]
) -> dict | None:
    """Run ``action`` on ``rows`` and compute aggregate metrics in the same pass.

    Metrics arrive as a listener event, which Spark drops if its queue is full. Returns None if the wait times out.
    """
    observation = Observation()
    action(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
    )
    future = observation._jo.future()
    deadline = time.monotonic() + OBSERVATION_PATIENCE_SECONDS
    while time.monotonic() < deadline:
        if future.isCompleted():
            return observation.get
        time.sleep(0.001)
    return None


def measure(rows: DataFrame, measures: dict[str, Column]) -> dict[str, Any]:
    """Compute aggregate metrics over ``rows`` in a separate pass."""
    return (
        rows.agg(*(expr.alias(name) for name, expr in measures.items()))
        .first()
        .asDict()
    )


def _store(
    rows: DataFrame,
    path: str,
    measures: dict[str, Column],
    reader: SparkSession | None = None,
    parted_by: Sequence[str] = (),
) -> tuple[DataFrame, dict[str, Any]]:
    def write(df: DataFrame) -> None:
        df.write.option(MARK_SUCCESS, "false").parquet(
            path, partitionBy=parted_by or None
        )

    read = (reader or rows.sparkSession).read.schema(rows.schema).parquet
    if not measures:
        write(rows)
        return read(path), {}
    metrics = run_with_metrics(rows, measures, write)
    materialized_df = read(path)
    return materialized_df, metrics or measure(materialized_df, measures)


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, own_folder)
    fs.delete(hadoop_path, True)


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise LinkloomError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = _get_local_temp_folder()
    return f"{checkpoint_dir.rstrip('/')}/linkloom-{sc.applicationId}"


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="linkloom-")
