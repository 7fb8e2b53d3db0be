"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from linkloom.llm.arrays import CHUNK_BYTES, iter_chunks

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def sanitise_text(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(column_name), lit(""))


def document_key() -> Column:
    """Return a non-null key for joining results back to documents. Rows match only on both id and text hash."""
    return struct("doc_id", xxhash64("text").alias("digest"))


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def map_chunks(
    func: Callable[[pa.Array], pa.Array],
    sequences: Column,
    return_type: str,
    chunk_size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of texts or lists, so task memory scales with the longest row, not the batch size."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch, chunk_size))

    return arrow_udf(process_batches, return_type)(sequences)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns.

    The struct passes through a generator (``explode``) to prevent Spark from recomputing it for a downstream filter.
    """
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, explode(array(struct_col)))
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
