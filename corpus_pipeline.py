"""Corpus pipeline: quality filtering, near-duplicate removal, decontamination, PII redaction and tokenisation.

Each stage consumes the output of the previous one, and all but the last preserve the input columns. The first
stage drops null and blank texts and the second drops duplicate rows, but every stage accepts them, as well as
null ids, extra columns and empty input, as documented by its operator.

Run it as ``spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from linkloom.llm import bpe, decontamination, personal_data, quality, simhash
from linkloom.llm.tables import read_table, read_training_labels, load_corpus_vocabulary
from linkloom.session import build_session
from linkloom.sources.folders import fail_if_exists, write_table
from linkloom.sources.scratch import IterationState, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, using a model trained on the labelled rows of the full corpus."""
    model = quality.fit_quality_model(
        read_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir, "quality"),
    )
    return quality.drop_low_quality(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by a SimHash Hamming distance of at most 3."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window=13, one_word_in=20
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, which is null for null text."""
    return personal_data.redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``n_tokens`` and ``packed_ids``, and replace ``text`` with the text decoded from those ids."""
    encoded = bpe.encode_packed(
        docs.select("text", struct("*").alias("row")), load_corpus_vocabulary()
    )
    row = (
        col("row")
        .withField("text", col("decoded"))
        .withField("n_tokens", col("n_tokens"))
    )
    return encoded.select(
        row.withField("packed_ids", col("packed_ids")).alias("row")
    ).select("row.*")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to Parquet and released once the next is written."""
    (_, first_stage), *remaining_stages = STAGES
    state = IterationState(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        state.advance(stage(spark, state.rows, sf_dir))
    return state.rows


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the result, as Parquet")
    args, spark = parser.parse_args(), build_session()
    fail_if_exists(spark, args.output_dir)
    with scratch_scope(spark):
        write_table(run(spark, args.tables_dir), args.output_dir)


if __name__ == "__main__":
    main()
