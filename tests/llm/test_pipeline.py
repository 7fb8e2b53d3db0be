import os
import random
import struct

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from linkloom.llm import tables
from tests.brute_force import read_rows
from tests.builders import make_dataframe
from tests.llm import brute_force
from tests.llm.builders import prose, with_conflicting_columns

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_each_stage_consumes_previous_stage_output(spark, corpus):
    high_quality_df = corpus_pipeline.keep_good_quality(
        spark, tables.read_table(spark, corpus, "documents"), corpus
    )
    texts = dict(sorted(high_quality_df.select("doc_id", "text").collect()))
    assert all(
        (doc_id in texts) == quality
        for doc_id, quality, _ in read_rows(corpus, "labels")
    )
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    groups = brute_force.group_near_duplicates(fingerprints.values(), 3)
    deduplicated_ids = {
        groups[fingerprint]: doc_id
        for doc_id, fingerprint in reversed(fingerprints.items())
    }.values()
    benchmark_rows = read_rows(corpus, "benchmark")
    contamination = {
        doc_id: brute_force.measure_contamination(texts[doc_id], benchmark_rows, 13)
        for doc_id in deduplicated_ids
    }
    clean_ids = sorted(
        doc_id
        for doc_id, (word_count, hit_count, _) in contamination.items()
        if not hit_count or 20 * hit_count < word_count
    )
    assert len(clean_ids) < len(deduplicated_ids) < len(texts)

    result = corpus_pipeline.run(spark, corpus).toArrow().sort_by("doc_id").to_pylist()
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tables.TOKENIZER_FILE)
    )
    assert [row["doc_id"] for row in result] == clean_ids
    assert any(brute_force.ruled_spans(texts[doc_id]) for doc_id in clean_ids)
    for row in result:
        ids = reference_tokenizer.encode(row["text"]).ids
        assert (brute_force.ruled_spans(row["text"]), row["n_chars"]) == (
            [],
            len(row["text"]),
        )
        assert (row["n_tokens"], row["packed_ids"]) == (
            len(ids),
            struct.pack(f"<{len(ids)}I", *ids),
        )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", 4),
        ("near_duplicates", 3),
        ("decontamination", 6),
        ("personal_data", 6),
        ("tokens", 6),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, corpus, name, kept):
    short_text = prose(random.Random(0))
    long_text = prose(random.Random(1), 4000)
    stage = dict(corpus_pipeline.STAGES)[name]
    edge_cases = [
        (1, None),
        (2, ""),
        (3, short_text),
        (3, short_text),
        (None, short_text),
        (4, long_text),
    ]
    docs = make_dataframe(
        spark, [(*row, None, None, None) for row in edge_cases], DOCUMENT_SCHEMA
    )
    docs = with_conflicting_columns(
        docs, "score", "fingerprint", "spans", "redacted", "decoded"
    )
    result = stage(spark, docs, corpus).toArrow()
    assert result.num_rows == kept
    assert result.column_names == docs.columns + ["n_tokens", "packed_ids"] * (
        name == "tokens"
    )
    assert stage(spark, docs.where(lit(False)), corpus).count() == 0
