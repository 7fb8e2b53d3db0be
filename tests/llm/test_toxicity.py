"""The insults and their obfuscated variants in these tests are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm import toxicity
from linkloom.llm.deobfuscation import SLOTS_PER_SEGMENT, NUM_SYMBOLS, Alphabet, Lattice
from tests.builders import make_dataframe, rows
from tests.llm.builders import (
    collect_column,
    documents,
    make_documents_with_ids,
    prose,
    random_sentence,
    collect_sorted_null_safe,
    with_conflicting_columns,
)

INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "5tup!d": "stupid",
    "L0$3R": "loser",
    "w o r t h l e s s": "worthless",
    "i.d.i.o.t": "idiot",
    "s t u p 1 d": "stupid",
    "stuuuuupid": "stupid",
    "l000serrrr": "loser",
    "worthlesssss": "worthless",
}


def labels(spark, pairs):
    return make_dataframe(spark, pairs, "doc_id bigint, label int")


def make_text_with_words(rng: random.Random, words: list[str]) -> str:
    return " ".join(
        f"{random_sentence(rng)} {word}" for word in [*words, prose(rng, 2)]
    )


def generate_rare_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 8)) for _ in range(count)]


def fit_with_extra_toxic_examples(
    spark, extra_toxic_texts: list[str]
) -> toxicity.ToxicityModel:
    rng, toxic_labels = random.Random(0), [int(i % 4 == 0) for i in range(400)]
    texts = [
        make_text_with_words(rng, rng.choices(INSULTS, k=2 * is_toxic))
        for is_toxic in toxic_labels
    ] + extra_toxic_texts
    toxic_labels += [1] * len(extra_toxic_texts)
    return toxicity.fit_toxicity_model(
        documents(spark, texts), labels(spark, enumerate(toxic_labels))
    )


@pytest.fixture(scope="module")
def model(session):
    return fit_with_extra_toxic_examples(session, [])


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    plain = [
        "a good little letter",
        "in 2024, 15 + 3 boats cost $40!",
        "the river!!",
        "café 中文 😀",
        "",
    ]
    texts = [
        *(f"The {word}, he" for word in OBFUSCATED_INSULTS),
        *OBFUSCATED_INSULTS,
        *plain,
        None,
    ]
    expected = [
        *(f"the {word}, he" for word in OBFUSCATED_INSULTS.values()),
        *OBFUSCATED_INSULTS.values(),
        *plain,
        "",
    ]
    assert (
        collect_column(
            toxicity.deobfuscate_texts(documents(spark, texts), model.characters),
            "restored",
        )
        == expected
    )


@pytest.mark.parametrize("part_slots", [1, 2, 3, SLOTS_PER_SEGMENT])
def test_viterbi_finds_minimum_cost_path(model, part_slots):
    rng, alphabet = random.Random(1), Alphabet()
    texts = ["".join(rng.choices("l1o0 ts5e!", k=7)) for _ in range(150)]
    texts += ["l0000000s", "1 d 1 0 t", "s.t.u.p.1", "a1111155"]
    restored, offsets = model.characters.restore(
        alphabet.read(pa.array(texts)), part_slots
    )
    for i, text in enumerate(texts):
        encoded = alphabet.read(pa.array([text]))
        lattice, costs = Lattice.of(encoded), {}
        for arcs in product(
            *(np.flatnonzero(np.isfinite(slot)) for slot in lattice.costs)
        ):
            codes = encoded.codes.copy()
            arc_indices = (np.arange(len(arcs)), np.array(arcs, int))
            codes[lattice.slots] = lattice.codes[arc_indices]
            cost = lattice.costs[arc_indices].sum()
            state = 0
            path = tuple(codes[codes > 0])
            for symbol in [*alphabet.symbols[list(path)].tolist(), 0]:
                cost += model.characters.surprisal[state, symbol]
                state = state % NUM_SYMBOLS * NUM_SYMBOLS + symbol if symbol else 0
            costs[path] = min(cost, costs.get(path, np.inf))
        assert costs[tuple(restored[offsets[i] : offsets[i + 1]])] == pytest.approx(
            min(costs.values())
        )


def test_restores_obfuscated_words_of_any_length(spark, model):
    texts = [
        "l" + "0" * length + "ser"
        for length in (
            *range(SLOTS_PER_SEGMENT - 3, SLOTS_PER_SEGMENT + 3),
            50 * SLOTS_PER_SEGMENT,
        )
    ]
    assert set(
        collect_column(
            toxicity.deobfuscate_texts(documents(spark, texts), model.characters),
            "restored",
        )
    ) == {"loser"}


def test_joins_letters_across_arbitrary_separators(spark, model):
    separators = [
        "  ",
        ". ",
        "/",
        ", ",
        " - ",
        "\n",
        "\u200b",
        "·",
        "'",
        "|",
        "+",
        " | ",
        " /" * 3 * SLOTS_PER_SEGMENT,
    ]
    spaced_words = {
        separator.join(word): word for separator in separators for word in INSULTS
    }
    spaced_words |= {
        "1/d/1/0/t": "idiot",
        "s/t, u~p  i: d": "stupid",
        "w o r  t h l/e s s": "worthless",
    }
    docs = documents(
        spark, [f"the {word}, he said, the {word}" for word in spaced_words]
    )
    expected = [f"the {word}, he said, the {word}" for word in spaced_words.values()]
    assert (
        collect_column(toxicity.deobfuscate_texts(docs, model.characters), "restored")
        == expected
    )
    assert collect_column(toxicity.score_toxicity(docs, model), "predicted") == [
        1
    ] * len(spaced_words)


def test_preserves_separators_between_words(spark, model):
    plain = [
        "i'm a pilot",
        "it's a river",
        "boats 1, 2, 3 and 4",
        "from a -> b",
        "on 3/4/5",
    ]
    texts = [*plain, "s t u p i d  l o s e r", "s/t/u/p/i/d -- l/o/s/e/r"]
    restored = collect_column(
        toxicity.deobfuscate_texts(documents(spark, texts), model.characters),
        "restored",
    )
    assert restored == [*plain, "stupid  loser", "stupid -- loser"]


@pytest.mark.parametrize("part_slots", [1, 2, 3])
def test_segment_boundary_inside_separator_does_not_change_result(model, part_slots):
    rng = random.Random(6)
    separators = [" ", "/", ". ", "|", " -/- , - "]
    words = rng.choices([*INSULTS, "1d10t", "l0$3r"], k=100)
    encoded = Alphabet().read(
        pa.array(
            ["".join(char + rng.choice(separators) for char in word) for word in words]
        )
    )
    for segmented, unsegmented in zip(
        *(model.characters.restore(encoded, slots) for slots in (part_slots, 1000)),
        strict=True,
    ):
        assert np.array_equal(segmented, unsegmented)


def test_detects_obfuscations_unseen_in_training(spark, model):
    rng = random.Random(2)
    texts = [
        make_text_with_words(rng, [word] * 2)
        for word in [*INSULTS, *OBFUSCATED_INSULTS]
    ]
    texts += [prose(rng, lines) for lines in range(1, 40)]
    assert (
        collect_column(
            toxicity.score_toxicity(documents(spark, texts), model), "predicted"
        )
        == [1] * 13 + [0] * 39
    )


@pytest.mark.parametrize("edits", [1, 50])
def test_near_duplicate_training_examples_count_once(spark, model, edits):
    rng = random.Random(4)
    near_duplicates = [list(words) for words in [generate_rare_words(rng, 1000)] * 200]
    for words in near_duplicates:
        for word in generate_rare_words(rng, edits):
            words[rng.randrange(len(words))] = word
    model_with_duplicates = fit_with_extra_toxic_examples(
        spark, [" ".join([*words, "idiot"]) for words in near_duplicates]
    )
    texts = [
        *(make_text_with_words(rng, [word] * 2) for word in INSULTS),
        " ".join(near_duplicates[0]),
        prose(rng),
    ]
    assert collect_column(
        toxicity.score_toxicity(documents(spark, texts), model_with_duplicates),
        "predicted",
    ) == [1, 1, 1, 1, 0, 0]
    assert np.array_equal(model_with_duplicates.cues, model.cues)


def test_fit_keeps_all_informative_features(spark):
    rng = random.Random(5)
    words = generate_rare_words(rng, 1000)
    large_vocab_model = fit_with_extra_toxic_examples(
        spark, [" ".join(rng.sample(words, len(words))) for _ in range(60)]
    )
    assert len(large_vocab_model.cues) > 8 * len(words)
    texts = [make_text_with_words(rng, [word] * 2) for word in INSULTS]
    assert collect_column(
        toxicity.score_toxicity(documents(spark, texts), large_vocab_model), "predicted"
    ) == [1] * len(INSULTS)


def test_handles_edge_case_rows_and_long_texts(spark, model):
    long_text = prose(random.Random(3), 5000)
    edge_cases = [
        (1, None, 0),
        (2, "", 0),
        (None, "idiot loser", 1),
        (3, "1d10t l0ser", 1),
        (3, "1d10t l0ser", 1),
    ]
    edge_cases += [(4, long_text, 0), (5, long_text + " stupid loser" * 2, 1)]
    edge_cases += [(6, "a1" * 50_000, 0), (7, "a " * 50_000, 0), (8, "z" * 100_000, 0)]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, [row[:2] for row in edge_cases]), "score"
    )
    scored = toxicity.score_toxicity(docs, model)
    assert collect_sorted_null_safe(
        scored.select("doc_id", "predicted")
    ) == collect_sorted_null_safe(row[::2] for row in edge_cases)
    assert rows(toxicity.score_toxicity(documents(spark, []), model)) == []


@pytest.mark.parametrize("texts", [[], ["idiot", None]])
def test_model_fitted_without_toxic_examples_predicts_non_toxic(spark, texts):
    model = toxicity.fit_toxicity_model(
        documents(spark, texts), labels(spark, [(0, 0), (1, None)])
    )
    assert collect_column(
        toxicity.score_toxicity(documents(spark, ["1d10t"]), model), "predicted"
    ) == [0]
