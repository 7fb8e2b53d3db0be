"""Paths, readers and writers for the output files of a ranking run."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.errors import RejectedInputError
from linkloom.sources import lines
from linkloom.sources.folders import is_complete, write_file, write_lines, write_text

# Output file names: the page count, and the report or state of an iteration.
NUM_NODES = "num_nodes"
ITERATION_NAME = "iter{}.out"


def count_path(folder: str) -> str:
    return f"{folder}/{NUM_NODES}"


def iteration_path(folder: str, iteration: int) -> str:
    return f"{folder}/{ITERATION_NAME.format(iteration)}"


def write_node_count(spark: SparkSession, n: int, folder: str) -> None:
    write_text(spark, f"{n}\n", count_path(folder))


def read_node_count(spark: SparkSession, folder: str) -> int:
    """Read the page count N from ``folder``. Fails if missing or invalid, since a guessed N would skew every rank."""
    path = count_path(folder)
    first_row = (
        lines.read_lines(spark, path).first() if is_complete(spark, path) else None
    )
    if first_row is None or not first_row[0].strip().isdigit():
        raise RejectedInputError(f"{path} does not hold a page count")
    return int(first_row[0])


def write_report(report: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a materialized report as ``title<TAB>rank`` lines sorted by ``position``.

    One task writes a single file, which is acceptable because a report lists only the important pages. Without
    ``single_file``, all tasks write a directory of part files that are sorted when read in file name order.
    """
    if single_file:
        write_file(
            lines.format_report(report.coalesce(1).sortWithinPartitions("position")),
            path,
        )
    else:
        write_lines(lines.format_report(report.orderBy("position")), path)
