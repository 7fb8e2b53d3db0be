"""Output utilities for any Hadoop file system, with checks that make jobs safe to rerun.

A directory is complete once Spark has written ``_SUCCESS`` to it; a single file is complete once it exists,
because it is renamed into place last. Complete output is never overwritten. Partial output from an interrupted
run is moved to a hidden path for inspection, so that the next run starts from an empty directory.
"""

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from linkloom.errors import OutputExistsError

SUCCESS_MARKER = "_SUCCESS"
MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path) or exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_visible_entries(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def fail_if_complete(spark: SparkSession, path: str) -> None:
    """Raise ``OutputExistsError`` if ``path`` contains complete output. Partial output is allowed."""
    if is_complete(spark, path):
        raise OutputExistsError(f"{path} holds finished output; choose another folder")


def fail_if_exists(spark: SparkSession, *paths: str) -> None:
    """Raise ``OutputExistsError`` if any of ``paths`` exists."""
    existing_paths = [path for path in paths if exists(spark, path)]
    if existing_paths:
        raise OutputExistsError(f"results already exist: {', '.join(existing_paths)}")


def move_to_backup(spark: SparkSession, path: str) -> None:
    """Move ``path`` to a hidden sibling path, if it exists."""
    if exists(spark, path):
        _rename(spark, path, _make_hidden_sibling_path(spark, path, "superseded"))


def write_parquet(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Write ``df`` as Parquet, partitioned by ``partition_col`` if given."""
    _prepare_folder_writer(
        df.hint("rebalance", partition_col) if partition_col else df, path
    ).parquet(path, partitionBy=partition_col)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a DataFrame with one string column as a directory of text files."""
    _prepare_folder_writer(lines, path).text(path)


def write_file(lines: DataFrame, path: str) -> None:
    """Atomically write a DataFrame with one string column and one partition to a single text file."""
    spark = lines.sparkSession
    fail_if_exists(spark, path)
    staging_path = _make_hidden_sibling_path(spark, path, "draft")
    lines.write.option("maxRecordsPerFile", 0).text(staging_path)
    (part_file,) = list_visible_entries(spark, staging_path)
    _rename(spark, f"{staging_path}/{part_file}", path)
    fs, staging_hadoop_path = resolve_hadoop_path(spark, staging_path)
    fs.delete(staging_hadoop_path, True)


def write_text(spark: SparkSession, text: str, path: str) -> None:
    """Atomically write a short string to a single text file."""
    fail_if_exists(spark, path)
    staging_path = _make_hidden_sibling_path(spark, path, "draft")
    fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
    _rename(spark, staging_path, path)


def _prepare_folder_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Back up any partial output at ``path`` and return a writer. Fails on complete output or unrelated files."""
    spark = df.sparkSession
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)):
        fail_if_complete(spark, path)
        if not all(
            name.startswith("part-") for name in list_visible_entries(spark, path)
        ):
            raise OutputExistsError(f"{path} holds other files; choose another folder")
        move_to_backup(spark, path)
    return df.write.mode("append").option(MARK_SUCCESS, "true")


def _make_hidden_sibling_path(spark: SparkSession, path: str, prefix: str) -> str:
    _, hadoop_path = resolve_hadoop_path(spark, path)
    parent = hadoop_path.getParent().toString() or "."
    return f"{parent}/_{prefix}-{uuid.uuid4().hex[:12]}-{hadoop_path.getName()}"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_hadoop_path = resolve_hadoop_path(spark, source)
    if not fs.rename(source_hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")
