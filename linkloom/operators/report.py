"""Filter and sort pages for rank reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, format_string, lit, row_number

from linkloom.operators.ordering import with_position
from linkloom.operators.rank import unscale_rank
from linkloom.sources.scratch import materialize, materialize_with_count

# A page is important if its rank is strictly above this multiple of the initial rank 1/N.
IMPORTANCE_FACTOR = 5.0

ROWS_SORTED_BY_ONE_TASK = 100_000


def is_important(rank: Column, n: int = 1, factor: float = IMPORTANCE_FACTOR) -> Column:
    """Check whether a rank exceeds the report threshold. Omit ``n`` for a scaled rank."""
    return rank > unscale_rank(lit(factor), n)


def rank_threshold(
    ranks: DataFrame, n: int, factor: float = IMPORTANCE_FACTOR
) -> DataFrame:
    """Filter to the important pages. Ranks sum to at most about 1, so at most about N / factor pages remain."""
    return ranks.where(is_important(col("rank"), n, factor))


def rank_sort(
    ranks: DataFrame, by: Sequence[str] = (), rank: str = "rank"
) -> DataFrame:
    """Add ``position``, ordering by descending rank and breaking ties by title."""
    return with_position(ranks, [desc(rank), "title"], by)


def rank_report(
    ranks: DataFrame, n: int, by: Sequence[str] = (), factor: float = IMPORTANCE_FACTOR
) -> DataFrame:
    """Return the important pages and their positions from newly computed ranks.

    The last digits of a rank depend on floating-point summation order. Ranks are therefore rounded
    to 13 significant digits, so that equally ranked pages tie and the order is reproducible.
    """
    rounded_rank = format_string("%.12e", "rank").cast("double")
    return materialize_and_sort_ranks(
        rank_threshold(ranks, n, factor).withColumn("rank", rounded_rank), by
    )


def materialize_and_sort_ranks(
    ranks: DataFrame, by: Sequence[str] = (), rank: str = "rank"
) -> DataFrame:
    """Materialize ``ranks`` and add ``position`` as in ``rank_sort``. Small inputs are sorted in a single partition."""
    ranks, count = materialize_with_count(ranks)
    if count > ROWS_SORTED_BY_ONE_TASK:
        return materialize(rank_sort(ranks, by, rank))
    position = row_number().over(Window.partitionBy(*by).orderBy(desc(rank), "title"))
    return ranks.coalesce(1).withColumn("position", position.cast("long"))
