"""Helpers for building small test corpora. All texts, names and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_dataframe

WORDS = (
    "the a of and to in is was that with for on as by at from river garden window morning village letter station "
    "market bridge teacher evening mountain harbour kitchen library painter journey winter summer island forest "
    "walked opened carried watched followed painted crossed visited noticed gathered studied slowly quietly early "
    "small bright narrow gentle ancient yellow careful little good rapid radio pilot closer less class worth most"
).split()


def random_sentence(chance: random.Random, num_words: int = 12) -> str:
    return " ".join(chance.choices(WORDS, k=num_words)).capitalize() + "."


def prose(chance: random.Random, lines: int = 4) -> str:
    return "\n".join(
        f"{random_sentence(chance, chance.randint(4, 16))} {random_sentence(chance)}"
        for _ in range(lines)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add literal columns set to their own names, some of which collide with operators' internal columns."""
    default_names = ("key", "row", "label", "count", "id", "block", "_", "with.dot")
    return df.select(
        "*", *(lit(name).alias(name) for name in (*default_names, *extra_names))
    )


def collect_column(df: DataFrame, column: str, order_by: str = "doc_id") -> list:
    return df.select(order_by, column).toArrow().sort_by(order_by)[column].to_pylist()


def collect_sorted_null_safe(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted by ``repr``, so that nulls do not break comparisons."""
    if isinstance(result, DataFrame):
        result = (tuple(row.values()) for row in result.toArrow().to_pylist())
    return sorted(result, key=repr)
