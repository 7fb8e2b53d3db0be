import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import repeats
from linkloom.llm.repeats import remove_duplicate_substrings
from linkloom.llm.suffix_array import permuted_common_prefixes, build_suffix_array
from tests.llm import brute_force
from tests.llm.builders import (
    documents,
    make_documents_with_ids,
    prose,
    random_sentence,
    collect_sorted_null_safe,
    with_conflicting_columns,
)


def assert_suffix_array_and_lcp(text: bytes) -> None:
    symbols = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [text[start:] for start in suffix_array]
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip(suffixes, [b"", *suffixes], strict=False)
    ]
    assert (
        permuted_common_prefixes(symbols, suffix_array)[suffix_array].tolist()
        == expected_lcp
    )


@settings(deadline=None)
@given(st.binary(max_size=60) | st.text("ab", max_size=200).map(str.encode))
def test_suffix_array_is_correct_for_arbitrary_text(text):
    assert_suffix_array_and_lcp(text)


@pytest.mark.parametrize(
    "text",
    [
        b"\0" * 1500,
        b"\1\0" * 900,
        bytes(random.Random(0).choices(b"\0\1\2", k=1500)) * 2,
    ],
)
def test_suffix_array_is_correct_for_large_buckets(text):
    assert_suffix_array_and_lcp(text)


def test_removes_duplicate_passage_only_from_later_document(spark):
    docs = make_documents_with_ids(
        spark, [(7, "xx shared yy shared"), (3, "a shared b shared")]
    )
    assert collect_sorted_null_safe(remove_duplicate_substrings(docs, length=7)) == [
        (3, 17, [], b"a shared b shared"),
        (7, 19, [{"start": 2, "end": 10}, {"start": 12, "end": 19}], b"xxyy"),
    ]


@pytest.mark.parametrize(
    ("length", "block_bytes", "crowd"),
    [(50, 2**22, 4096), (50, 1500, 3), (9, 4000, 40), (1, 9000, 9)],
)
def test_matches_brute_force_with_duplicates_edits_and_skew(
    scattered, length, block_bytes, crowd
):
    rng = random.Random(length)
    passage, texts = random_sentence(rng, 20), [prose(rng, 2) for _ in range(25)]
    texts += [
        f"{random_sentence(rng, 3)}é {passage} 😀{random_sentence(rng, 3)}"
        for _ in range(40)
    ]
    texts += [
        text[:edit_pos] + "~" + text[edit_pos + 1 :]
        for text in texts[:15]
        for edit_pos in [rng.randrange(len(text))]
    ]
    texts += [texts[0]] * 20 + [passage[:49], passage[:50], passage[:25], passage[25:]]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    result_df = remove_duplicate_substrings(
        make_documents_with_ids(scattered, docs), length, block_bytes, crowd
    )
    assert collect_sorted_null_safe(result_df) == collect_sorted_null_safe(
        brute_force.remove_repeated_spans(docs, length)
    )


def test_handles_edge_case_rows_and_long_texts(spark):
    rng = random.Random(1)
    duplicate_text = prose(rng)
    long_text = prose(rng, 2000)
    docs = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (None, duplicate_text),
        (None, "z" * 80),
        (None, "z" * 80),
    ]
    docs += [(4, long_text), (5, long_text[70_000:] + long_text[:1000])]
    docs += [(6, "a" * 150_000), (7, "a" * 51), (8, "ab" * 40_000 + "a" * 999)]
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(make_documents_with_ids(spark, docs), "spans", "kept")
    )
    assert collect_sorted_null_safe(result_df) == collect_sorted_null_safe(
        brute_force.remove_repeated_spans(docs, 50)
    )


def test_duplicate_detection_uses_suffix_array(spark, monkeypatch):
    passage = prose(random.Random(3), 40)
    docs = documents(
        spark,
        [f"First words. {passage} And the end.", f"Other words! {passage} Or another."],
    )
    assert [
        len(deduplicated) < 30
        for *_, deduplicated in collect_sorted_null_safe(
            remove_duplicate_substrings(docs)
        )
    ] == [False, True]
    monkeypatch.setattr(
        repeats,
        "permuted_common_prefixes",
        lambda symbols, suffix_array: np.zeros(len(suffix_array)),
    )
    assert [
        spans
        for _, _, spans, _ in collect_sorted_null_safe(
            remove_duplicate_substrings(docs)
        )
    ] == [[], []]


def test_handles_empty_input(spark):
    assert (
        collect_sorted_null_safe(remove_duplicate_substrings(documents(spark, [])))
        == []
    )


def test_texts_are_shuffled_once(scattered, capsys):
    result_df = remove_duplicate_substrings(
        documents(scattered, [prose(random.Random(2))] * 9)
    )
    result_df.toArrow()
    result_df.explain()
    assert (
        len(
            re.findall(
                "ReusedExchange", capsys.readouterr().out.split("== Initial Plan ==")[0]
            )
        )
        == 2
    )
