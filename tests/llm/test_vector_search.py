import re

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm.vector_search import PivotIndex, quantise
from linkloom.operators import placement
from tests.builders import rows
from tests.llm import brute_force
from tests.llm.builders import collect_column, with_conflicting_columns


def table(spark, vectors: list[tuple], id_column: str = "vec_id"):
    schema = pa.schema({id_column: pa.int64(), "vector": pa.list_(pa.int64())})
    records = [dict(zip(schema.names, row, strict=True)) for row in vectors]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def clustered(count: int) -> list[tuple]:
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (8, 6))
    return list(
        enumerate(
            (centres[np.arange(count) % 8] + rng.integers(-60, 60, (count, 6))).tolist()
        )
    )


@pytest.mark.parametrize("kind", ["clustered", "tied", "any length"])
def test_search_matches_brute_force(scattered, kind):
    rng = np.random.default_rng(1)
    tied_vectors = [[2, 2, 2]] * 200 + rng.integers(-2, 3, (400, 3)).tolist()
    vectors = {
        "clustered": clustered(600),
        "tied": list(enumerate(rng.permutation(tied_vectors).tolist())),
        "any length": list(
            enumerate(
                (
                    rng.integers(-9, 9, (600, 2)) * rng.integers(0, 999, (600, 1))
                ).tolist()
            )
        ),
    }[kind]
    index = PivotIndex.build(
        table(scattered, vectors), pivots=8, sample_size=100, ring_rows=32
    )
    result_df = index.search(
        table(scattered, vectors[::13], "query_id"), k=5, query_block=20, annulus_rows=4
    )
    assert rows(result_df) == brute_force.top_k_by_dot_product(
        vectors, vectors[::13], 5
    )
    assert (
        max(count for *_, count in rows(index.rows.groupBy("pivot", "ring").count()))
        <= 32
    )


def test_index_too_large_to_broadcast_uses_shuffled_hash_join(
    scattered, monkeypatch, capsys
):
    original_scan = PivotIndex._scan
    vectors = clustered(200)

    def explain_and_scan(index, probes_df, **options):
        probes_df.explain()
        return original_scan(index, probes_df, **options)

    monkeypatch.setattr(placement, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(PivotIndex, "_scan", explain_and_scan)
    index = PivotIndex.build(table(scattered, vectors), pivots=1, ring_rows=32)
    result_df = index.search(
        table(scattered, vectors[::7], "query_id"), k=3, query_block=8
    )
    assert rows(result_df) == brute_force.top_k_by_dot_product(vectors, vectors[::7], 3)
    assert re.search(
        r"ShuffledHashJoin \[pivot#\d+, block#\d+\]", capsys.readouterr().out
    )


def test_bounds_prune_most_rings_for_clustered_vectors(spark, monkeypatch):
    probe_counts, original_scan = [], PivotIndex._scan

    def count_and_scan(index, probes_df, **options):
        probe_counts.append(probes_df.count())
        return original_scan(index, probes_df, **options)

    monkeypatch.setattr(PivotIndex, "_scan", count_and_scan)
    index = PivotIndex.build(table(spark, clustered(800)), pivots=24, ring_rows=32)
    index.search(table(spark, clustered(10), "query_id"), k=3)
    assert sum(probe_counts) < 10 * index.ring_count / 3


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [1, 1, 5]), (4, [1, 1, 5])]
    valid_rows += [(5, [2**40 + 1, 3]), (6, [-(2**40), 2**20 + 1])]
    edge_cases = [*valid_rows, (None, [9, 9]), (7, None), (8, [9, None])]
    index = PivotIndex.build(
        with_conflicting_columns(table(spark, edge_cases), "pivot", "distance", "score")
    )
    result_df = index.search(
        with_conflicting_columns(table(spark, edge_cases, "query_id"), "vec_id")
    )
    assert rows(result_df) == brute_force.top_k_by_dot_product(
        valid_rows, valid_rows[:4] + valid_rows[5:], 10
    )


def test_handles_empty_index_and_empty_queries(spark):
    assert (
        rows(
            PivotIndex.build(table(spark, [])).search(
                table(spark, [(1, [1])], "query_id")
            )
        )
        == []
    )
    assert (
        rows(
            PivotIndex.build(table(spark, [(1, [1])])).search(
                table(spark, [], "query_id")
            )
        )
        == []
    )


def test_only_finite_vectors_are_quantised(spark):
    embeddings = [
        [0.5, -0.0001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [1e30],
    ]
    vectors = spark.createDataFrame(
        pa.table({"vec_id": range(7), "embedding": embeddings})
    )
    quantised = vectors.withColumn("vector", quantise("embedding"))
    assert collect_column(quantised, "vector", "vec_id") == [[512, -1], [], *[None] * 5]
