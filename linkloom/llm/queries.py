"""Queries that apply each corpus operator to a full table, summarising texts and spans as counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from linkloom.llm import (
    bpe,
    decontamination,
    main_text,
    personal_data,
    quality,
    repeats,
    simhash,
    toxicity,
)
from linkloom.llm.tables import (
    is_held_out,
    read_table,
    read_training_labels,
    load_corpus_vocabulary,
)
from linkloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from linkloom.llm.vector_search import PivotIndex, quantise

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
QUERY_ID_STEP = 100


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality from line-level predictions."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.fit_quality_model(
        docs, read_training_labels(spark, tables_dir, "quality")
    )
    return _select_predictions(quality.score_quality(docs, model))


def restored_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity after restoring obfuscated words."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity_model(
        docs, read_training_labels(spark, tables_dir, "toxic")
    )
    return _select_predictions(toxicity.score_toxicity(docs, model))


def suffix_array_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and report removal statistics per document."""
    return repeats.remove_duplicate_substrings(
        read_table(spark, tables_dir, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _array_size(col("spans")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the email and IP addresses, card and phone numbers, and other identifiers in each document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    seed_kinds = [rule.kind for rule in personal_data.SEED_RULES]
    return personal_data.find_personal_data(
        read_table(spark, tables_dir, "documents")
    ).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in seed_kinds),
        sha2(format_spans(filter_spans(*seed_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and summarise the matching items."""
    docs = read_table(spark, tables_dir, "documents")
    benchmark = read_table(spark, tables_dir, "benchmark")
    return decontamination.find_contamination(
        docs, benchmark, window=13, one_word_in=20
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(col("item_ids")).alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, by a rule or by similarity to the URLs that rules match."""
    classified = classify_urls(read_table(spark, tables_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "ratio", "allow_probability"
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return bpe.encode_packed(
        read_table(spark, tables_dir, "documents"),
        load_corpus_vocabulary(tokenizer_dir),
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_table(spark, tables_dir, "pages")
    extracted = main_text.extract_main_text(
        pages, main_text.fit_block_classifier(pages)
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 100, find the ten others with the highest inner product."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", quantise("embedding").alias("vector")
    )
    queries = vectors.where(col("vec_id") % QUERY_ID_STEP == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return PivotIndex.build(vectors).search(queries, k=10)


def _select_predictions(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _array_size(values: Column) -> Column:
    return size(values).cast("long")
