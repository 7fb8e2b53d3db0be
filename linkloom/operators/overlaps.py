"""Building blocks for comparing potentially very large sets stored as ``(owner, member)`` rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from linkloom.functions.aggregates import set_fingerprint
from linkloom.operators.placement import shuffled, repartition_for_fanout
from linkloom.sources.scratch import materialize

TILE_SIZE = 1024


def group_identical_sets(sets: DataFrame) -> DataFrame:
    """Return materialized ``(owner, size, model)`` rows, where ``model`` is the minimum owner with an identical set."""
    fingerprints = materialize(
        sets.groupBy("owner").agg(
            count("*").alias("size"), set_fingerprint("member").alias("key")
        )
    )
    representatives = materialize(
        fingerprints.groupBy("key").agg(F.min("owner").alias("model"))
    )
    return materialize(fingerprints.join(representatives, "key").drop("key"))


def tiled_self_join(
    df: DataFrame, key: str, is_probed: Column | bool = True, tile: int = TILE_SIZE
) -> DataFrame:
    """Self-join on ``key``, returning row structs ``a`` and ``b`` where ``a < b`` and ``a`` satisfies ``is_probed``.

    Callers pass only keys that remain after prefix filtering, or groups for which every pair is needed.
    Large groups are split into tiles of about ``tile`` by ``tile`` rows, which are joined in separate tasks.
    """
    df = materialize(df)
    return tiled_join(df.where(lit(is_probed)), df, key, tile).where("a < b")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile: int = TILE_SIZE
) -> DataFrame:
    """Join ``left`` and ``right`` on ``key``, salted into tiles, returning matching rows as structs ``a`` and ``b``."""
    tagged_keys = left.select(key, lit(True).alias("is_a")).union(
        right.select(key, lit(False))
    )
    key_counts = tagged_keys.groupBy(key).agg(
        count_if("is_a").alias("rows_a"), count_if(~col("is_a")).alias("rows_b")
    )
    key_counts = materialize(key_counts.where("rows_a > 0 AND rows_b > 0"))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        tile_count, other_tile_count = (
            ceil(col(f"rows_{suffix}") / tile) for suffix in (side, other_side)
        )
        return df.join(key_counts, key).select(
            key,
            struct(*df.columns).alias(side),
            pmod(xxhash64(*df.columns), tile_count).alias(f"tile_{side}"),
            explode(sequence(lit(0), other_tile_count - 1)).alias(f"tile_{other_side}"),
        )

    join_keys = [key, "tile_a", "tile_b"]
    return (
        repartition_for_fanout(assign_tiles(right, "b", "a"), *join_keys)
        .join(shuffled(assign_tiles(left, "a", "b")), join_keys)
        .select("a", "b")
    )


def count_set_overlaps(
    pairs: DataFrame, sets: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Return ``(a, b, shared, either)``: intersection and union sizes for the distinct owner ``pairs`` that overlap.

    Members of the smaller set are looked up in the larger one to avoid replicating very large sets.
    """
    a_is_smaller = col("size_a") <= col("size_b")
    return (
        pairs.join(
            sizes.select(col("owner").alias("a"), col("size").alias("size_a")), "a"
        )
        .join(sizes.select(col("owner").alias("b"), col("size").alias("size_b")), "b")
        .select(
            when(a_is_smaller, col("a")).otherwise(col("b")).alias("owner"),
            when(a_is_smaller, col("b")).otherwise(col("a")).alias("larger"),
            "a",
            "b",
            (col("size_a") + col("size_b")).alias("sizes"),
        )
        .join(sets, "owner")
        .join(sets.withColumnRenamed("owner", "larger"), ["larger", "member"])
        .groupBy("a", "b", "sizes")
        .agg(count("*").alias("shared"))
        .select("a", "b", "shared", (col("sizes") - col("shared")).alias("either"))
    )
