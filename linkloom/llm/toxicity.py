"""Toxicity scoring that is robust to leetspeak, spaced-out letters and elongated words.

Texts are first normalised by ``deobfuscation``. A sparse logistic regression then scores the resulting terms
(``cues``): words, prefixes and suffixes. There is no built-in word list; terms are learned from labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, log

from linkloom.llm.arrays import (
    changes,
    iter_chunks,
    find_hash_matches,
    flatten,
    build_hash_prefilter,
    lists,
    lengths_to_offsets,
    parent_indices,
    find_runs,
    make_span_hasher,
    to_struct_array,
)
from linkloom.llm.columns import map_chunks, sanitise_text, with_struct_fields
from linkloom.llm.deobfuscation import NUM_SYMBOLS, Alphabet, CharacterModel
from linkloom.llm.training import (
    sample_labelled_texts,
    logistic_loss,
    minimise,
    sigmoid,
)
from linkloom.llm.votes import SIGNATURE_SIZE, compute_sample_weights, signatures
from linkloom.operators.placement import choose_join_strategy, repartition_for_fanout
from linkloom.sources.scratch import materialize

THRESHOLD = 0.7

_AFFIX_LENGTHS = (3, 4, 5, 6)
_PREFIX_SALT = np.uint64(1 << 62)
_SUFFIX_SALT = np.uint64(1 << 63)
_MIN_TOXIC_EXAMPLES = 3
_MIN_SIGNIFICANCE = 5.0
_TOXIC_EXAMPLE_WEIGHT = 3.0
_SPARSITY_PENALTY = 0.1
_SIZE_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """The log-odds of a text are ``bias + length_weight * log(1 + words) + sum(weight * log(1 + occurrences))``.

    ``cues`` holds the sorted term hashes, aligned with ``weights``.
    """

    characters: CharacterModel
    cues: np.ndarray
    weights: np.ndarray
    length_weight: float
    bias: float


def fit_character_language_model(docs: DataFrame) -> CharacterModel:
    """Fit a character trigram model on all texts. Each task emits a single count table of bounded size."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet()
        counts = np.zeros(NUM_SYMBOLS**3, np.int64)
        for texts in (
            chunk for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            counts += alphabet.read(texts).count_trigrams()
        yield pa.record_batch(
            {"trigram": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    partial_counts = docs.select(sanitise_text().alias("text")).mapInArrow(
        count_trigrams, "trigram long, seen long"
    )
    totals = (
        partial_counts.groupBy("trigram").agg(F.sum("seen").alias("seen")).toArrow()
    )
    return CharacterModel.from_counts(
        np.bincount(
            totals["trigram"].to_numpy(), totals["seen"].to_numpy(), NUM_SYMBOLS**3
        )
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train on ``(doc_id, label)`` rows, where 1 means toxic. With no toxic examples, no text is predicted toxic.

    The character model is fitted on all documents. The classifier is fitted on a sample of up to ``max_examples``
    labelled documents, using every term significantly associated with toxicity. Each near-duplicate group has a total
    weight of 1 in both feature selection and training. Signatures and term counts, not texts, are sent to the driver.
    """
    characters = fit_character_language_model(docs)
    alphabet = Alphabet()
    labelled_texts = materialize(sample_labelled_texts(docs, labels, max_examples))
    weights_table = _votes(
        repartition_for_fanout(labelled_texts, "example"), characters, alphabet
    )
    weights_df = docs.sparkSession.createDataFrame(weights_table.drop_columns("label"))
    examples = repartition_for_fanout(
        labelled_texts.join(
            choose_join_strategy(len(weights_table))(weights_df), "example"
        ),
        "example",
    )
    distinct_terms = map_chunks(
        lambda texts: _Cues.of(texts, characters, alphabet).distinct(),
        col("text"),
        "array<long>",
    )
    sample_weights = weights_table["vote"].to_numpy()
    prior = float(
        (sample_weights @ weights_table["label"].to_numpy() + 1)
        / (sample_weights.sum() + 2)
    )
    cues = _select_discriminative_terms(
        examples.select("label", "vote", explode(distinct_terms).alias("cue")), prior
    )
    count_terms = partial(
        _count_terms, characters=characters, alphabet=alphabet, cues=cues
    )
    term_counts = map_chunks(
        count_terms, col("text"), "words long, cue array<long>, times array<long>"
    )
    sample = (
        with_struct_fields(examples, term_counts)
        .drop("text")
        .toArrow()
        .sort_by("example")
    )
    return ToxicityModel(characters, cues, *_fit_weights(sample, len(cues)))


def deobfuscate_texts(docs: DataFrame, characters: CharacterModel) -> DataFrame:
    """Add ``restored``: the full ``text``, lowercased and deobfuscated. Null text becomes an empty string."""
    alphabet = Alphabet()

    def deobfuscate(texts: pa.Array) -> pa.Array:
        code_points, offsets = characters.restore(alphabet.read(texts))
        return pa.array(
            [
                text.tobytes().decode("utf-32-le")
                for text in np.split(code_points, offsets[1:-1])
            ],
            pa.string(),
        )

    return docs.withColumn(
        "restored", map_chunks(deobfuscate, sanitise_text(), "string")
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the deobfuscated ``text`` is toxic, and ``predicted``, 1 if score >= 0.7.

    Texts are deobfuscated and scored without truncation. Null text is treated as empty, with no matching terms.
    Every row is scored, including duplicates. Existing columns with an output name are overwritten, other columns
    pass through, and empty input produces empty output.
    """
    alphabet = Alphabet()

    def score(texts: pa.Array) -> pa.Array:
        term_counts = _count_terms(texts, model.characters, alphabet, model.cues)
        log_lengths, text_indices, term_indices, log_counts = _build_features(
            *term_counts.flatten()
        )
        term_scores = np.bincount(
            text_indices, model.weights[term_indices] * log_counts, len(texts)
        )
        return to_struct_array(
            score=sigmoid(term_scores + model.length_weight * log_lengths + model.bias)
        )

    scored = with_struct_fields(
        docs, map_chunks(score, sanitise_text(), "score double")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


@dataclass(frozen=True)
class _Cues:
    """The hash and text index of every term occurrence (whole words first), plus the word count of each text."""

    hashes: np.ndarray
    text_of: np.ndarray
    words: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, characters: CharacterModel, alphabet: Alphabet
    ) -> "_Cues":
        code_points, offsets = characters.restore(alphabet.read(texts))
        starts, ends = find_runs(alphabet.symbols.take(code_points) > 0, offsets)
        hasher = make_span_hasher(code_points)
        word_offsets = np.searchsorted(starts, offsets)
        hashes = [hasher(starts, ends)]
        text_indices = [parent_indices(word_offsets)]
        for length in _AFFIX_LENGTHS:
            eligible = np.flatnonzero(ends - starts >= length)
            starts, ends = starts[eligible], ends[eligible]
            hashes += [
                hasher(starts, starts + length) ^ _PREFIX_SALT,
                hasher(ends - length, ends) ^ _SUFFIX_SALT,
            ]
            text_indices += [text_indices[-1][eligible]] * 2
        return cls(
            np.concatenate(hashes), np.concatenate(text_indices), np.diff(word_offsets)
        )

    def distinct(self) -> pa.Array:
        terms = pa.array(self.hashes.view(np.int64)).dictionary_encode()
        pairs = np.sort(self.text_of << 32 | terms.indices.to_numpy())
        pairs = pairs[changes(pairs)]
        terms_per_text = np.bincount(pairs >> 32, minlength=len(self.words))
        return lists(
            terms.dictionary.take(pairs.astype(np.int32)),
            lengths_to_offsets(terms_per_text),
        )

    def signed(self) -> pa.Array:
        min_hashes = signatures(
            self.hashes[: self.words.sum()], lengths_to_offsets(self.words)
        )
        return lists(
            min_hashes.ravel(), np.arange(len(min_hashes) + 1) * SIGNATURE_SIZE
        )


def _votes(
    examples: DataFrame, characters: CharacterModel, alphabet: Alphabet
) -> pa.Table:
    """Return sample weights as ``(example, label, vote)``. Texts are deobfuscated first to catch obfuscated copies."""
    signature_col = map_chunks(
        lambda texts: _Cues.of(texts, characters, alphabet).signed(),
        col("text"),
        "array<int>",
    )
    sample = (
        examples.select("example", "label", signature_col.alias("signature"))
        .toArrow()
        .sort_by("example")
    )
    signature_matrix = flatten(sample["signature"].combine_chunks())[0].reshape(
        -1, SIGNATURE_SIZE
    )
    sample_weights = compute_sample_weights(
        signature_matrix, sample["label"].to_numpy()
    )
    return sample.drop_columns("signature").append_column(
        "vote", pa.array(sample_weights)
    )


def _count_terms(
    texts: pa.Array, characters: CharacterModel, alphabet: Alphabet, cues: np.ndarray
) -> pa.Array:
    """Return each text's word count, along with the indices and frequencies of the ``cues`` it contains."""
    terms = _Cues.of(texts, characters, alphabet)
    matches, term_indices = find_hash_matches(
        terms.hashes, cues, build_hash_prefilter(cues)
    )
    pairs, counts = np.unique(
        terms.text_of[matches] << 32 | term_indices, return_counts=True
    )
    offsets = lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(texts)))
    return to_struct_array(
        words=terms.words,
        cue=lists(pairs % 2**32, offsets),
        times=lists(counts, offsets),
    )


def _select_discriminative_terms(example_terms: DataFrame, prior: float) -> np.ndarray:
    """From ``(label, vote, cue)`` rows, select terms strongly and significantly overrepresented in toxic examples."""
    toxic_count = col("toxic")
    total_count = col("examples")
    toxic_rate = (toxic_count + prior) / (total_count + 1)
    log_likelihood_ratio = toxic_count * log(toxic_rate / prior) + (
        total_count - toxic_count
    ) * log((1 - toxic_rate) / (1 - prior))
    # Round so that a group's fractional weights sum to exactly 1 regardless of summation order.
    toxic_weight = F.round(F.sum(col("label") * col("vote")), 6)
    total_weight = F.round(F.sum("vote"), 6)
    selected_terms = (
        example_terms.groupBy("cue")
        .agg(toxic_weight.alias("toxic"), total_weight.alias("examples"))
        .where(
            (toxic_count >= _MIN_TOXIC_EXAMPLES)
            & (toxic_rate > min(2 * prior, (1 + prior) / 2))
            & (log_likelihood_ratio > _MIN_SIGNIFICANCE)
        )
        .select("cue")
    )
    return np.sort(selected_terms.toArrow()["cue"].to_numpy().view(np.uint64))


def _build_features(
    word_counts: pa.Array, cues: pa.Array, term_counts: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return each text's length feature, then the row indices, column indices and values of the sparse term features."""
    term_indices, offsets = flatten(cues)
    return (
        np.log1p(word_counts.to_numpy()),
        parent_indices(offsets),
        term_indices,
        np.log1p(flatten(term_counts)[0]),
    )


def _fit_weights(sample: pa.Table, cues: int) -> tuple[np.ndarray, float, float]:
    """Fit and return the term weights, the length weight and the bias.

    Term weights are parameterised as squares. This keeps them non-negative, so benign padding cannot cancel out a
    toxic term, and makes the L1 penalty smooth. Toxic examples are upweighted to offset class imbalance.
    """
    log_lengths, text_indices, term_indices, log_counts = _build_features(
        *(sample[name].combine_chunks() for name in ("words", "cue", "times"))
    )
    labels = sample["label"].to_numpy()
    sample_weights = sample["vote"].to_numpy() * _TOXIC_EXAMPLE_WEIGHT**labels

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights, (length_weight, bias) = params[:cues], params[cues:]
        weights = sqrt_weights**2
        log_odds = (
            np.bincount(text_indices, weights[term_indices] * log_counts, len(labels))
            + length_weight * log_lengths
            + bias
        )
        loss, log_odds_grad = logistic_loss(log_odds, labels, sample_weights)
        loss += _SPARSITY_PENALTY * weights.sum()
        loss += (_SIZE_PENALTY * (weights @ weights + bias**2) + length_weight**2) / 2
        weights_grad = (
            np.bincount(term_indices, log_odds_grad[text_indices] * log_counts, cues)
            + _SPARSITY_PENALTY
            + _SIZE_PENALTY * weights
        )
        length_bias_grad = [
            log_odds_grad @ log_lengths + length_weight,
            log_odds_grad.sum() + _SIZE_PENALTY * bias,
        ]
        return loss, np.append(2 * sqrt_weights * weights_grad, length_bias_grad)

    fitted_params = minimise(
        objective, np.append(np.full(cues, 0.1), [0, 0]), steps=500
    )
    return fitted_params[:cues] ** 2, fitted_params[-2], fitted_params[-1]
