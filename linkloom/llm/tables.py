"""Readers for the corpus tables used by the built-in queries, each stored as ``<name>.parquet``.

``documents`` has ``(doc_id, text, lang, source, n_chars)``, ``labels`` has ``(doc_id, quality, toxic)``,
``benchmark`` has ``(item_id, text)``, ``pages`` has ``(page_id, url, html)`` and ``embeddings`` has
``(vec_id, embedding)``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from linkloom.llm.bpe import Vocabulary, read_vocabulary

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout split, whose labels must not be trained on. False if null."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(
    spark: SparkSession, tables_dir: str, label_col: str
) -> DataFrame:
    """Read ``(doc_id, label)`` from ``label_col`` of the ``labels`` table, excluding held-out documents."""
    labels = read_table(spark, tables_dir, "labels")
    return labels.where(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def load_corpus_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the corpus vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return read_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
