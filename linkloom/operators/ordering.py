"""Row numbering, running totals and top-N selection for heavily skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from linkloom.sources.scratch import materialize, materialize_with_metrics

Order = Sequence[Column | str]

_ROW_BITS = 33


def with_running_totals(
    rows: DataFrame, order: Order, by: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Add a running total for each measure within its group, up to and including the current row.

    A plain window would send a whole group to one task. Instead, the rows are evenly range-partitioned, and
    each partition is summed independently and offset by the group's total in the preceding partitions.
    ``order`` must be unique within a group, and the ``by`` columns must not be null.
    """
    partition_keys = [*by, "_slice"]
    partitioned = materialize(
        rows.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    partitioned = _with_partition_offsets(partitioned, by, measures)
    running_window = (
        Window.partitionBy(partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = (
        (zeroifnull(f"_earlier_{name}") + F.sum(measure).over(running_window)).alias(
            name
        )
        for name, measure in measures.items()
    )
    return partitioned.select(*rows.columns, *totals)


def with_position(
    rows: DataFrame,
    order: Order,
    by: Sequence[str] = (),
    output_column: str = "position",
) -> DataFrame:
    """Number the rows of each group from 1, without gaps."""
    return with_running_totals(rows, order, by, **{output_column: lit(1)})


def assign_sequential_ids(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize already distinct rows with a zero-based ``id`` in sort order, and return them with their count.

    Spark's monotonically increasing ids are consecutive within each sorted partition and store the partition id
    in their upper bits. With multiple partitions, a second pass removes the gaps between them.
    """
    monotonic_id = col("id")
    materialized, metrics = materialize_with_metrics(
        rows.orderBy(*rows.columns).withColumn("id", monotonically_increasing_id()),
        count=count("*"),
        last=coalesce(F.max(monotonic_id), lit(-1)),
    )
    if metrics["last"] >= metrics["count"]:
        partitioned = _with_partition_offsets(
            materialized.withColumn("_slice", shiftright(monotonic_id, _ROW_BITS)),
            (),
            {"rows": lit(1)},
        )
        sequential_id = zeroifnull("_earlier_rows") + monotonic_id % 2**_ROW_BITS
        materialized = materialize(
            partitioned.select(*rows.columns, sequential_id.alias("id"))
        )
    return materialized, metrics["count"]


def top_rows(
    rows: DataFrame, limit: int, order: Order, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position`` and ``aggregates`` over the whole group.

    Spark also applies the limit map-side, so a skewed group shuffles at most ``limit`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_n = rows.withColumn("position", position).where(col("position") <= limit)
    if not aggregates:
        return top_n
    return top_n.join(
        rows.groupBy(*by).agg(*(expr.alias(name) for name, expr in aggregates.items())),
        list(by),
    )


def last_rows(
    rows: DataFrame, order: Sequence[str], by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row of each group, using partial aggregation before the shuffle.

    Additional ``aggregates`` are computed over the whole group and replace columns of the same name.
    """
    value_columns = [name for name in rows.columns if name not in (*by, *aggregates)]
    last_row = max_by(struct(*value_columns), struct(*order)).alias("_last")
    grouped = rows.groupBy(*by).agg(
        last_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*by, "_last.*", *aggregates)


def _with_partition_offsets(
    rows: DataFrame, by: Sequence[str], measures: dict[str, Column]
) -> DataFrame:
    """Add ``_earlier_<name>``: each measure's sum over the group's partitions before ``_slice``, or null if none.

    The offsets are joined from a table with one row per group and partition.
    """
    partition_keys = [*by, "_slice"]
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = [
        F.sum(F.sum(measure)).over(preceding_window).alias(f"_earlier_{name}")
        for name, measure in measures.items()
    ]
    return rows.join(
        rows.groupBy(partition_keys).agg(*offsets).dropna(), partition_keys, "left"
    )
