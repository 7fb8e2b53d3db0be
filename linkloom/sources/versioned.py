"""Incrementally updated tables, stored as versioned Parquet directories.

Each batch is written once under its version number and is committed when its directory is complete.
Readers therefore never see a partial batch, and a batch retried after an interruption writes only the
tables it had not yet committed. Older versions stay in place for the owner's retention policy to expire.
Concurrent writers are not supported.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from linkloom.sources.folders import is_complete, list_visible_entries, write_parquet
from linkloom.sources.scratch import materialize

CHANGES_PER_SNAPSHOT = 16
_SNAPSHOT, _CHANGES = "snapshot", "changes"
_FOLDER_NAME = re.compile(rf"(\d+)-({_SNAPSHOT}|{_CHANGES})")


class VersionedTable:
    """A snapshot plus later changes, merged on read. Rows are upserted if there is a ``key``, otherwise appended.

    Write cost is proportional to the number of changed rows. Every ``CHANGES_PER_SNAPSHOT`` batches the changes are
    compacted into a new snapshot, which bounds read cost. A table without a key may have a ``partition`` column
    to allow partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partition: str = "",
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.partition = partition or None
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _version bigint, _removed boolean"
        )
        self.columns = self._stored_schema.names[:-2]

    def latest_version(self) -> int | None:
        folders = self._current_folders()
        return folders[0][0] if folders else None

    def next_version(self) -> int:
        """Return the next version number. Version 0 is reserved for the initial load."""
        return (self.latest_version() or 0) + 1

    def has(self, version: int) -> bool:
        latest = self.latest_version()
        return latest is not None and latest >= version

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or the table as it was before version ``before``."""
        folders = self._current_folders(before)
        if not self.key or len(folders) < 2:
            return self._scan(folders).where(~col("_removed")).select(self.columns)
        return self._apply(self._scan(folders[:-1]), self._scan(folders[-1:]))

    def lookup(self, wanted: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows that match ``wanted``, using a semi join on all of its columns.

        If there are few lookup values, Spark broadcasts them and the table is not shuffled. Non-key values can
        match very many rows, so they are materialized first to let Spark split skewed partitions.
        """
        join_keys = (
            wanted.distinct()
            if wanted.columns == self.key
            else materialize(wanted.distinct())
        )
        return (
            self.read(before)
            .join(join_keys, wanted.columns, "left_semi")
            .select(self.columns)
        )

    def commit(
        self, version: int, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert or append ``rows`` and delete the keys in ``removed``, unless ``version`` is already committed."""
        if self.has(version):
            return
        changes = self._stamp(rows, version)
        if removed is not None:
            tombstones = removed.select(
                *self.key, lit(version).alias("_version"), lit(True).alias("_removed")
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        folders = self._current_folders()
        if len(folders) <= CHANGES_PER_SNAPSHOT:
            write_parquet(changes, self._folder(version, _CHANGES), self.partition)
        else:
            self.replace(
                version,
                self._apply(
                    changes.unionByName(self._scan(folders[:-1])),
                    self._scan(folders[-1:]),
                ),
            )

    def replace(self, version: int, rows: DataFrame) -> None:
        """Write ``rows`` as a full snapshot, unless ``version`` is already committed."""
        if not self.has(version):
            write_parquet(
                self._stamp(rows, version),
                self._folder(version, _SNAPSHOT),
                self.partition,
            )

    def _apply(self, changes: DataFrame, base: DataFrame) -> DataFrame:
        if self.key:
            base = base.join(changes.select(self.key), self.key, "left_anti")
            latest_row = max_by(
                struct(*changes.columns), struct("_version", ~col("_removed"))
            )
            changes = (
                changes.groupBy(self.key).agg(latest_row.alias("row")).select("row.*")
            )
        return base.unionByName(changes).where(~col("_removed")).select(self.columns)

    def _current_folders(self, before: int | None = None) -> list[tuple[int, str]]:
        """Return ``(version, kind)`` for each committed directory, from the newest back to the last snapshot."""
        matches = filter(
            None,
            map(_FOLDER_NAME.fullmatch, list_visible_entries(self.spark, self.path)),
        )
        folders = []
        for version, kind in sorted(
            ((int(match[1]), match[2]) for match in matches), reverse=True
        ):
            if (before is None or version < before) and is_complete(
                self.spark, self._folder(version, kind)
            ):
                folders.append((version, kind))
                if kind == _SNAPSHOT:
                    break
        return folders

    def _scan(self, folders: list[tuple[int, str]]) -> DataFrame:
        if not folders:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._stored_schema
            )
            return self.spark.range(0).limit(0).select(*null_cols)
        reader = self.spark.read.schema(self._stored_schema)
        paths = [self._folder(*folder) for folder in folders]
        return (
            reduce(DataFrame.unionByName, map(reader.parquet, paths))
            if self.partition
            else reader.parquet(*paths)
        )

    def _stamp(self, rows: DataFrame, version: int) -> DataFrame:
        versioned_df = rows.withColumns(
            {"_version": lit(version), "_removed": lit(False)}
        )
        return versioned_df.select(
            *(col(field.name).cast(field.dataType) for field in self._stored_schema)
        )

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:010d}-{kind}"
