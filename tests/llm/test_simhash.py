import random
from itertools import combinations

import pytest

from linkloom.llm import simhash
from tests.builders import make_dataframe, rows
from tests.llm import brute_force
from tests.llm.builders import (
    collect_column,
    documents,
    make_documents_with_ids,
    prose,
    collect_sorted_null_safe,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("max_distance", "fixed"), [(0, 0), (1, 0), (3, 0), (3, 0xFF00FF00FF00FF), (3, -32)]
)
def test_masks_cover_all_bit_flips_and_extend_fixed_bits(max_distance, fixed):
    masks = simhash.build_covering_masks(max_distance, fixed)
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations(free_bits, max_distance)
    )
    assert all(mask & fixed == fixed != mask for mask in masks)


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_fingerprints_match_brute_force_for_edge_cases_and_long_texts(
    spark, shingle_words
):
    texts = [None, "", " \t\n", "One", "ÉÉ two", "a\vb\fc\x1cd\u00a0e  f", "a b c d"]
    texts += ["x y z " * 40_000, prose(random.Random(0))]
    fingerprints_df = documents(spark, texts).withColumn(
        "bits", simhash.fingerprint("text", shingle_words)
    )
    expected = [brute_force.simhash(text, shingle_words) for text in texts]
    assert [
        fingerprint % 2**64 for fingerprint in collect_column(fingerprints_df, "bits")
    ] == expected


@pytest.mark.parametrize("bucket_limit", [2048, 40])
def test_connected_components_match_brute_force_with_skewed_buckets(
    scattered, bucket_limit
):
    rng = random.Random(1)

    def flip_random_bits(fingerprint: int, count: int) -> int:
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), count))

    fingerprints = [rng.getrandbits(64) for _ in range(60)]
    fingerprints += [
        flip_random_bits(fingerprint, rng.randint(3, 4)) for fingerprint in fingerprints
    ]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(1, 4)) for _ in range(200)
    ]
    fingerprints = {
        (fingerprint + 2**63) % 2**64 - 2**63 for fingerprint in fingerprints
    }
    edges = rows(
        simhash.build_fingerprint_edges(
            make_dataframe(scattered, zip(fingerprints), "fingerprint bigint"),
            3,
            bucket_limit,
        )
    )
    assert brute_force.components(
        fingerprints, edges
    ) == brute_force.group_near_duplicates(fingerprints, 3)


def test_groups_near_duplicates_transitively(scattered):
    rng = random.Random(2)
    texts = [prose(rng, 30) for _ in range(5)]
    for _ in range(40):
        texts.append(texts[-1].replace(" the ", " one ", 1) + " more")
    texts += [texts[0]] * 20
    fingerprints = list(map(brute_force.simhash, texts))
    groups = brute_force.group_near_duplicates(fingerprints, 3)
    expected = [
        min(map(fingerprints.index, groups[fingerprint]))
        for fingerprint in fingerprints
    ]
    assert max(map(len, groups.values())) > 4
    assert (
        collect_column(
            simhash.find_near_duplicate_groups(documents(scattered, texts)),
            "component_id",
        )
        == expected
    )
    deduplicated_df = simhash.drop_near_duplicates(documents(scattered, texts))
    assert rows(deduplicated_df) == [(n, texts[n]) for n in sorted(set(expected))]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    edge_cases = [(5, None), (4, ""), (None, "a b c"), (9, "A B C"), (9, "A B C")]
    edge_cases += [(9, "other words here"), (None, "no id at all")]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, edge_cases), "fingerprint", "leader"
    )
    assert collect_sorted_null_safe(
        simhash.find_near_duplicate_groups(docs).drop("fingerprint")
    ) == collect_sorted_null_safe(
        [(5, 4), (4, 4), (None, 9), (9, 9), (9, 9), (9, 9), (None, None)]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_null_safe(
        deduplicated_df.select("doc_id", "text")
    ) == collect_sorted_null_safe(
        [edge_cases[1], edge_cases[3], edge_cases[5], edge_cases[6]]
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        rows(simhash.find_near_duplicate_groups(empty_df))
        == rows(simhash.drop_near_duplicates(empty_df))
        == []
    )


def test_deduplication_shuffles_texts_once(scattered, capsys):
    simhash.drop_near_duplicates(documents(scattered, ["a", "b", "a"])).explain()
    assert capsys.readouterr().out.count("Exchange") == len(["texts", "kept keys"])
