"""Bitmap page sets, compact enough to test links for membership without a shuffle, even if a set holds most pages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    explode,
    lit,
    shiftright,
    zeroifnull,
)

from linkloom.operators.layers import (
    BACKWARD,
    FORWARD,
    directed_layers,
    in_layer,
    layer_of,
    page_of,
)
from linkloom.operators.placement import choose_join_strategy
from linkloom.sources.scratch import materialize_with_count, materialize_with_metrics

_BIT_OFFSET_BITS = 6


@dataclass(frozen=True)
class PageSet:
    """A materialized bitmap of page ids.

    Attributes:
        rows: ``(word, bits)``, one row per non-zero 64-bit word.
        words: the number of rows.
    """

    rows: DataFrame
    words: int

    def flag(self, df: DataFrame, id_column: str, flag_column: str) -> DataFrame:
        """Add a boolean ``flag_column`` for whether the page id in ``id_column`` is in the set."""
        joined = df.withColumn("word", _word_index(col(id_column))).join(
            choose_join_strategy(self.words)(self.rows), "word", "left"
        )
        return joined.select(
            *df.columns,
            _is_bit_set(zeroifnull("bits"), col(id_column)).alias(flag_column),
        )


def mutually_reachable_pages(links: DataFrame, start: int, max_hops: int) -> PageSet:
    """Return the pages that both reach and are reachable from ``start`` within ``max_hops`` ``(src, dst)`` links."""

    def layered_word_index(id_column: str) -> Column:
        return (
            in_layer(_word_index(page_of(id_column)), FORWARD) + layer_of(id_column)
        ).alias("word")

    def to_bitmap_rows(targets: DataFrame) -> DataFrame:
        return targets.select(
            layered_word_index("dst"),
            _bit_mask(page_of("dst")).alias("bits"),
            lit(0).cast("long").alias("known"),
        )

    seeds = links.sparkSession.range(start, start + 1, numPartitions=1)
    layered_seeds = seeds.select(
        explode(array(in_layer("id", FORWARD), in_layer("id", BACKWARD))).alias("dst")
    )
    edges = directed_layers(links).select("*", layered_word_index("src"))
    new_bits = col("bits").bitwiseXOR(col("known"))
    visited = to_bitmap_rows(layered_seeds)
    frontier_size = 2
    for _ in range(max_hops):
        frontier = choose_join_strategy(frontier_size)(
            visited.where(new_bits != 0).select("word", new_bits.alias("fresh"))
        )
        neighbours = to_bitmap_rows(
            edges.join(frontier, "word").where(
                _is_bit_set(col("fresh"), page_of("src"))
            )
        )
        grouped = neighbours.union(visited.select("word", "bits", "bits")).groupBy(
            "word"
        )
        visited, metrics = materialize_with_metrics(
            grouped.agg(*(bit_or(name).alias(name) for name in ("bits", "known"))),
            growing=count_if(new_bits != 0),
        )
        if not (frontier_size := metrics["growing"]):
            break
    intersection = (
        visited.groupBy(page_of("word"))
        .agg(bit_and("bits"), count("*"))
        .toDF("word", "bits", "layers")
    )
    return PageSet(
        *materialize_with_count(
            intersection.where("layers = 2 AND bits <> 0").drop("layers")
        )
    )


def _word_index(page_id: Column) -> Column:
    return shiftright(page_id, _BIT_OFFSET_BITS)


def _bit_mask(page_id: Column) -> Column:
    return call_function(
        "shiftleft",
        lit(1).cast("long"),
        page_id.bitwiseAND(2**_BIT_OFFSET_BITS - 1).cast("int"),
    )


def _is_bit_set(bits: Column, page_id: Column) -> Column:
    return bits.bitwiseAND(_bit_mask(page_id)) != 0
