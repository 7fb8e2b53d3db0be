"""Aggregate expressions that are not built into Spark."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_xor,
    covar_pop,
    lit,
    stddev_pop,
    struct,
    try_divide,
    xxhash64,
)


def safe_correlation(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation, returning null instead of failing if either column is constant."""
    return try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))


def set_fingerprint(element: Column | str) -> Column:
    """Compute an order-independent 128-bit hash of a group of distinct elements without collecting them."""
    return struct(
        bit_xor(xxhash64(lit(1), element)).alias("high"),
        bit_xor(xxhash64(lit(2), element)).alias("low"),
    )
