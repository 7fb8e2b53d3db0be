"""Validate the built-in corpus queries on generated tables against SQL, brute force or held-out labels."""

import html
import os
import re
import struct
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkloom.llm import __main__ as command
from linkloom.llm import queries, queries_sql, tables
from tests.brute_force import pairwise_auc, read_rows
from tests.builders import rows
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.brute_force import sha256


@pytest.fixture
def corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def docs(corpus) -> list[tuple]:
    return sorted(row[:2] for row in read_rows(corpus, "documents"))


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.nearest_embeddings]
)
def test_query_matches_reference_sql(spark, corpus, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{corpus}/{name}.parquet'")
        expected = pa.table(
            connection.sql(getattr(queries_sql, query.__name__.upper()))
        )
    assert_same_rows(query(spark, corpus).toArrow(), expected)


@pytest.mark.parametrize(
    ("query", "place", "threshold", "accuracy", "ordered_pairs"),
    [
        (queries.line_quality, 1, 0.5, 0.99, 0.99),
        (queries.restored_toxicity, 2, 0.7, 0.97, 0.92),
    ],
)
def test_held_out_predictions_meet_accuracy_and_auc_targets(
    spark, query, place, threshold, accuracy, ordered_pairs
):
    corpus = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {row[0]: row[place] for row in read_rows(corpus, "labels")}
    scored = rows(query(spark, corpus))
    assert len(scored) == len(read_rows(corpus, "documents"))
    for doc_id, held_out, score, predicted in scored:
        assert (held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % 3 == 1,
            score >= threshold,
        )
    eval_rows = [
        (labels[doc_id], *rest)
        for doc_id, held_out, *rest in scored
        if held_out and doc_id in labels
    ]
    assert (
        np.mean([label == predicted for label, _, predicted in eval_rows]) >= accuracy
    )
    assert (
        pairwise_auc(
            *([row[1] for row in eval_rows if row[0] == label] for label in (1, 0))
        )
        >= ordered_pairs
    )


def test_held_out_labels_are_excluded_from_training(spark, corpus):
    training_labels = [
        row[:2]
        for row in read_rows(corpus, "labels")
        if zlib.crc32(str(row[0]).encode()) % 3 != 1
    ]
    assert rows(tables.read_training_labels(spark, corpus, "quality")) == sorted(
        training_labels
    )


def test_suffix_array_dedup(spark, corpus, docs):
    assert rows(queries.suffix_array_dedup(spark, corpus)) == [
        (doc_id, size, size - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, size, spans, deduplicated in brute_force.remove_repeated_spans(
            docs, 50
        )
    ]


def test_personal_data_spans(spark, corpus, docs):
    for (doc_id, text), (*actual, spans_csv) in zip(
        docs, rows(queries.personal_data_spans(spark, corpus)), strict=True
    ):
        spans = brute_force.ruled_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert actual == [doc_id, *counts, sha256(",".join(formatted_spans))]
        assert [
            span
            for span in spans_csv.split(",")
            if span and not span.startswith("identifier")
        ] == formatted_spans


def test_url_verdicts(spark, corpus):
    classified_pages = queries.url_verdicts(spark, corpus).toArrow().to_pylist()
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    assert len(classified_pages) == len(read_rows(corpus, "pages"))
    for page in classified_pages:
        assert page["verdict"] == verdict_by_rule.get(
            page["rule"], "allow" if page["allow_probability"] >= 0.5 else "block"
        )
    ratios = (
        [
            page["ratio"]
            for page in classified_pages
            if verdict_by_rule.get(page["rule"]) == verdict
        ]
        for verdict in ("allow", "block")
    )
    assert pairwise_auc(*ratios) > 0.9


def test_simhash_groups(spark, corpus, docs):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in docs}
    groups = brute_force.group_near_duplicates(fingerprints.values(), 3)
    min_id_by_fingerprint = {
        fingerprint: doc_id for doc_id, fingerprint in reversed(fingerprints.items())
    }
    assert rows(queries.simhash_groups(spark, corpus)) == [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(map(min_id_by_fingerprint.get, groups[fingerprint])),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]


def test_bpe_round_trip(spark, corpus, docs):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tables.TOKENIZER_FILE)
    )
    encoded = (
        (doc_id, text, reference_tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in docs
    )
    assert rows(queries.bpe_round_trip(spark, corpus)) == [
        (doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text))
        for doc_id, text, ids in encoded
    ]


def test_page_main_text(spark, corpus):
    expected = []
    for page_id, url, markup in sorted(read_rows(corpus, "pages")):
        parts = re.split(
            "</?(?:h1|p)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", part)).split())
                    for part in parts
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert rows(queries.page_main_text(spark, corpus)) == expected


def test_cli_writes_result_to_parquet(spark, corpus, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda master: spark)
    command.main(["benchmark_contamination", corpus, str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(docs)
