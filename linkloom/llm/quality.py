"""Score document quality with a conditional random field (CRF) that labels each line as good or bad."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from linkloom.llm.arrays import (
    changes,
    flatten,
    lists,
    lengths_to_offsets,
    parent_indices,
    find_runs,
    shift_values,
    make_span_hasher,
    to_struct_array,
)
from linkloom.llm.chain import ChainModel
from linkloom.llm.columns import map_chunks, sanitise_text, with_struct_fields
from linkloom.llm.training import sample_labelled_texts

THRESHOLD = 0.5

# Byte classes whose proportions are used as line features. All other bytes, mostly symbols, form one more class.
_BYTE_CLASSES = {
    "lower": bytes([*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]),
    "upper": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "stop": b".?",
    "pause": b",;:'\"()-",
    "shout": b"!",
    "space": b" \t\n\v\f\r",
}
_UPPER, _STOP, _SPACE, _SYMBOL = 1, 3, 6, 7
_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, members in enumerate(_BYTE_CLASSES.values()) if byte in members),
            _SYMBOL,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_NUM_LINE_FEATURES = 18
_LINES_PER_SPLICE = 6
_LINES_PER_CHAIN = 32


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_lines_per_example: int = 32,
) -> ChainModel:
    """Fit the model on ``(doc_id, label)`` rows, where 1 marks a good document. With no labels, all lines score 0.5.

    Training uses a sample of ``max_examples`` documents, with at most ``max_lines_per_example`` evenly spaced
    lines from each. A line inherits its document's label. Runs of lines from different documents are shuffled
    into the training sequences, so that the model also sees transitions between good and bad text.
    """
    featurize = partial(_sample_line_features, most=max_lines_per_example)
    examples = sample_labelled_texts(docs, labels, max_examples)
    examples = examples.select(
        "example",
        "label",
        map_chunks(featurize, col("text"), "array<float>").alias("lines"),
    )
    sample = examples.toArrow().sort_by("example")
    values, offsets = flatten(sample["lines"].combine_chunks())
    features = values.reshape(-1, _NUM_LINE_FEATURES)
    example_idx = parent_indices(offsets // _NUM_LINE_FEATURES)
    rng = np.random.default_rng(0)
    run_ids = np.cumsum(
        changes(example_idx) | (rng.random(len(features)) < 1 / _LINES_PER_SPLICE)
    )
    order = np.argsort(rng.permutation(len(features) + 1)[run_ids], kind="stable")
    chain_offsets = np.append(
        np.arange(0, len(features), _LINES_PER_CHAIN), len(features)
    )
    line_labels = sample["label"].to_numpy()[example_idx[order]]
    return ChainModel.fit(
        _with_neighbour_features(features[order].astype(float), chain_offsets),
        line_labels,
        chain_offsets,
    )


def score_quality(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Add ``line_scores`` (the probability that each line of ``text`` is good), ``score`` and ``predicted``.

    ``score`` is the length-weighted mean of the line scores, and ``predicted`` is 1 if it is at least 0.5. Blank
    lines are ignored; a null, empty or blank text scores 0. Texts are never truncated.
    Every row, including duplicates, gets its own result. Existing columns with the output names are replaced, other
    columns pass through, and empty input produces empty output.
    """
    scores = map_chunks(
        partial(_score_texts, model=model),
        sanitise_text(),
        "line_scores array<float>, score double",
    )
    return with_struct_fields(docs, scores).withColumn(
        "predicted", (col("score") >= THRESHOLD).cast("int")
    )


def drop_low_quality(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Return the rows that ``score_quality`` predicts to be good, unchanged."""
    scored = score_quality(docs.select("text", struct("*").alias("row")), model)
    return scored.where(col("predicted") == 1).select("row.*")


def _score_texts(texts: pa.Array, model: ChainModel) -> pa.Array:
    features, lengths, offsets = _extract_line_features(texts)
    probs = model.marginals(_with_neighbour_features(features, offsets), offsets)
    text_idx = parent_indices(offsets)
    score = np.bincount(text_idx, probs * lengths, len(texts)) / np.maximum(
        np.bincount(text_idx, lengths, len(texts)), 1
    )
    return to_struct_array(
        line_scores=lists(probs.astype(np.float32), offsets), score=score
    )


def _sample_line_features(texts: pa.Array, most: int) -> pa.Array:
    features, _, offsets = _extract_line_features(texts)
    text_idx = parent_indices(offsets)
    sampled = (np.arange(len(features)) - offsets[text_idx]) % -(
        -np.diff(offsets) // most
    )[text_idx] == 0
    return lists(
        features[sampled].astype(np.float32).ravel(),
        lengths_to_offsets(sampled)[offsets] * _NUM_LINE_FEATURES,
    )


def _extract_line_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and length of each non-blank line, and the offsets that group lines by text."""
    data, offsets = flatten(texts)
    classes = _BYTE_TO_CLASS.take(data)
    hasher = make_span_hasher(data)
    word_starts, word_ends = find_runs(classes != _SPACE, offsets)
    line_breaks = np.union1d(offsets, np.flatnonzero(data == ord("\n")))
    word_offsets = np.unique(np.searchsorted(word_starts, line_breaks))
    word_counts = np.diff(word_offsets)
    line_idx = parent_indices(word_offsets)
    starts = word_starts[word_offsets[:-1]]
    ends = word_ends[word_offsets[1:] - 1]
    lengths = ends - starts
    line_offsets = np.searchsorted(starts, offsets)

    def byte_fraction(byte_class: int) -> np.ndarray:
        positions = np.flatnonzero(classes == byte_class)
        return (
            np.searchsorted(positions, ends) - np.searchsorted(positions, starts)
        ) / lengths

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(line_idx[mask], minlength=len(word_counts)) / word_counts

    word_keys = line_idx << 32 | (hasher(word_starts, word_ends) >> 32).view(np.int64)
    line_keys = parent_indices(line_offsets) << 32 | (hasher(starts, ends) >> 32).view(
        np.int64
    )
    _, unique_line_idx, line_counts = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )
    features = [
        *(
            np.sqrt(byte_fraction(byte_class))
            for byte_class in range(_UPPER, _SYMBOL + 1)
        ),
        np.log(lengths) / 5,
        1 / word_counts,
        word_fraction(word_ends - word_starts <= 3),
        word_fraction(word_ends - word_starts > 20),
        word_fraction(classes[word_ends - 1] == _SYMBOL),
        word_fraction(~changes(word_keys)),
        word_fraction(~changes(np.sort(word_keys))) ** 2,
        1 - 1 / line_counts[unique_line_idx],
        classes[starts] == _UPPER,
        classes[ends - 1] == _STOP,
        np.ones(len(word_counts)),
    ]
    return np.stack(features, axis=1), lengths, line_offsets


def _with_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features to each line, zero-padded at sequence boundaries."""
    has_previous = ~changes(parent_indices(offsets))[:, None]
    return np.hstack(
        [
            features,
            shift_values(features, 1) * has_previous,
            shift_values(features * has_previous, -1),
        ]
    )
