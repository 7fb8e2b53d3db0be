"""Helpers for building small test inputs and reading outputs."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.graph import LinkGraph

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = {
        name: ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(", "))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], pa.schema(fields)
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def get_endpoints(links: Iterable[tuple]) -> set[str]:
    return {endpoint for link in links for endpoint in link}


def make_link_graph(
    spark: SparkSession, links: list[tuple], more_pages: Iterable[str] = ()
) -> LinkGraph:
    titles = make_dataframe(
        spark,
        ((title,) for title in [*get_endpoints(links), *more_pages]),
        "title string",
    )
    return LinkGraph.build(
        titles, make_dataframe(spark, links, "src string, dst string")
    )


def rows(df: DataFrame) -> list[tuple]:
    return sorted(tuple(row.values()) for row in df.toArrow().to_pylist())


def write_files(path: Path, **files: str) -> str:
    path.mkdir(parents=True)
    for name, content in files.items():
        (path / name).write_bytes(content.encode())
    return str(path)


def read_output_lines(path: Path) -> list[str]:
    """Read the lines of a file, or of a directory's part files in filename order."""
    parts = [path] if path.is_file() else sorted(path.glob("part-*"))
    return [
        line for part in parts for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def read_folder_contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}
