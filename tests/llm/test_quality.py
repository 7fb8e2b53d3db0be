import random
from itertools import pairwise, product

import numpy as np
import pytest

from linkloom.llm import quality
from linkloom.llm.chain import ChainModel
from linkloom.llm.training import sample_labelled_texts
from tests.builders import make_dataframe, rows
from tests.llm.builders import (
    WORDS,
    collect_column,
    documents,
    make_documents_with_ids,
    prose,
    collect_sorted_null_safe,
    with_conflicting_columns,
)


def junk(chance: random.Random, lines: int = 4) -> str:
    """Generate synthetic low-quality text."""
    corrupt = chance.choice(
        [
            " | ".join,
            lambda words: "!! ".join(words).upper(),
            lambda words: " ".join(words[:1] * 15),
        ]
    )
    return "\n".join(corrupt(chance.choices(WORDS, k=20)) for _ in range(lines))


def labels(spark, pairs):
    return make_dataframe(spark, pairs, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def model(session):
    rng = random.Random(0)
    texts = [(junk, prose)[i % 2](rng, rng.randint(1, 8)) for i in range(300)]
    return quality.fit_quality_model(
        documents(session, texts), labels(session, [(n, n % 2) for n in range(300)])
    )


def test_marginals_match_brute_force_enumeration():
    unary_scores = np.random.default_rng(0).normal(0, 2, 13)
    offsets = np.array([0, 1, 1, 4, 13])
    expected = []
    for start, end in pairwise(offsets):
        label_sequences = np.array(list(product((0, 1), repeat=end - start)))
        weights = np.exp(
            label_sequences @ unary_scores[start:end]
            + 1.3 * (np.diff(label_sequences) == 0).sum(axis=1)
        )
        expected += list(weights @ label_sequences / weights.sum())
    assert ChainModel(np.ones(1), 1.3).marginals(
        unary_scores[:, None], offsets
    ) == pytest.approx(expected)


def test_fit_recovers_true_parameters():
    rng = np.random.default_rng(1)
    label_sequences = np.array(list(product((0, 1), repeat=4)))
    features = rng.normal(size=(4000, 4, 2))
    scores = features @ [1.5, -0.5] @ label_sequences.T + 0.8 * (
        np.diff(label_sequences) == 0
    ).sum(axis=1)
    sampled_labels = label_sequences[
        (scores + rng.gumbel(size=scores.shape)).argmax(axis=1)
    ]
    fitted = ChainModel.fit(
        features.reshape(-1, 2), sampled_labels.ravel(), np.arange(0, 16_001, 4)
    )
    assert [*fitted.weights, fitted.coupling] == pytest.approx(
        [1.5, -0.5, 0.8], abs=0.1
    )


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(1)
    texts = [(junk, prose)[i % 2](rng, rng.randint(1, 8)) for i in range(100)]
    assert (
        collect_column(
            quality.score_quality(documents(spark, texts), model), "predicted"
        )
        == [0, 1] * 50
    )


def test_long_document_score_weights_all_lines_by_length(spark, model):
    rng = random.Random(2)
    good_text = prose(rng, 6000)
    bad_text = junk(rng, 3000)
    scored = quality.score_quality(
        documents(spark, [f"{good_text}\n\n \n{bad_text}"]), model
    ).first()
    assert np.mean(np.round(scored["line_scores"]) == [1] * 6000 + [0] * 3000) > 0.999
    assert scored["score"] == pytest.approx(
        len(good_text) / len(good_text + bad_text), abs=0.02
    )


def test_handles_edge_case_rows(spark, model):
    good_text = prose(random.Random(3))
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (None, good_text),
        (4, good_text),
        (4, good_text),
    ]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, edge_cases), "score", "predicted"
    )
    assert collect_column(quality.score_quality(docs, model), "score")[:3] == [0, 0, 0]
    assert collect_sorted_null_safe(quality.drop_low_quality(docs, model)) == [
        row for row in collect_sorted_null_safe(docs) if row[1] == good_text
    ]
    assert rows(quality.score_quality(documents(spark, []), model)) == []


def test_model_fitted_without_labels_keeps_all_texts(spark):
    model = quality.fit_quality_model(documents(spark, []), labels(spark, []))
    assert rows(
        quality.score_quality(documents(spark, ["a\nbc"]), model).select(
            "score", "predicted"
        )
    ) == [(0.5, 1)]


def test_training_sample_excludes_invalid_labels_and_respects_size_limit(spark):
    docs = make_documents_with_ids(
        spark,
        [(1, "b"), (1, "a"), (2, "c"), (3, "d"), (None, "e"), (4, None), (5, "a")],
    )
    labels_df = labels(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 0), (5, 1), (99, 1)],
    )
    assert rows(
        sample_labelled_texts(with_conflicting_columns(docs), labels_df, 9).drop(
            "example"
        )
    ) == [("", 0), ("a", 1)]
    assert sample_labelled_texts(docs, labels_df, 1).count() == 1
