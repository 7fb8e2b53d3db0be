import random

import pytest

from linkloom.llm.decontamination import (
    remove_benchmark_passages,
    drop_contaminated,
    find_contamination,
)
from tests.builders import make_dataframe, rows
from tests.llm import brute_force
from tests.llm.builders import (
    collect_column,
    documents,
    make_documents_with_ids,
    prose,
    random_sentence,
    collect_sorted_null_safe,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return make_dataframe(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("broadcast_text_bytes", [2**20, 400])
def test_matches_brute_force_regardless_of_benchmark_partitioning(
    spark, broadcast_text_bytes
):
    rng = random.Random(0)
    long_texts = [random_sentence(rng, 30) for _ in range(4)]
    items = [
        (2, long_texts[0]),
        (10, long_texts[0]),
        (3, long_texts[1]),
        (3, long_texts[2]),
        (None, long_texts[3]),
    ]
    items += [(4, "Ünï çode 7"), (5, "the river"), (6, "?!"), (7, None), (8, "lonely")]
    texts = [
        None,
        "",
        "...",
        "THE, river",
        "the",
        "river",
        "ünï çode 7",
        "Ünï_çode-7",
        "lonely lonelyhood",
    ]
    texts += [prose(rng, 3000)]
    texts += [
        f"{prose(rng, 1)} {item[offset:].upper()} {item[:offset]}"
        for item in long_texts
        for offset in (0, 40, 90, 130)
    ]
    contamination = find_contamination(
        documents(spark, texts), benchmark(spark, items), 13, 20, broadcast_text_bytes
    )
    assert rows(contamination.select("doc_id", "n_words", "n_hit", "item_ids")) == [
        (doc_id, *brute_force.measure_contamination(text, items, 13))
        for doc_id, text in enumerate(texts)
    ]


def test_hash_collision_is_not_a_match(spark):
    """Two halves of the Thue-Morse sequence collide under every polynomial hash modulo 2**64."""
    word, colliding_word = (
        "".join(alphabet[i.bit_count() % 2] for i in range(2048))
        for alphabet in ("ab", "ba")
    )
    assert collect_column(
        find_contamination(
            documents(spark, [word, colliding_word]), benchmark(spark, [(1, word)])
        ),
        "n_hit",
    ) == [1, 0]


def test_drops_documents_at_five_percent_contamination_threshold(spark):
    edge_cases = [
        (1, "leak" + " x" * 19),
        (2, "leak" + " x" * 20),
        (None, None),
        (3, "x"),
        (3, "x"),
    ]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, edge_cases), "spans", "contaminated"
    )
    clean_docs = drop_contaminated(
        docs, with_conflicting_columns(benchmark(spark, [(1, "leak")]), "doc_id")
    )
    assert collect_sorted_null_safe(clean_docs) == [
        row for row in collect_sorted_null_safe(docs) if row[0] != 1
    ]


def test_removes_benchmark_passages_and_preserves_other_text(spark):
    docs = documents(
        spark, ["é: The River! and the\nriver.", "the river", "a river", None]
    )
    clean_docs = remove_benchmark_passages(
        with_conflicting_columns(docs, "bytes"), benchmark(spark, [(1, "the river")])
    )
    assert collect_column(clean_docs, "text") == ["é: ! and .", "", "a river", None]


def test_empty_tables(spark):
    assert (
        rows(find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])))
        == []
    )
    contamination = find_contamination(documents(spark, ["a b"]), benchmark(spark, []))
    assert rows(
        contamination.select("n_words", "n_hit", "spans", "item_ids", "contaminated")
    ) == [(2, 0, [], [], False)]
