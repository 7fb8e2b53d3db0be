"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (Pagh, 2016)."""

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    from_json,
    isnull,
    lit,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from linkloom.llm.arrays import iter_chunks, flatten, parent_indices
from linkloom.llm.columns import (
    document_key,
    map_chunks,
    unused_column_name,
    sanitise_text,
)
from linkloom.operators.blocks import LinkBlocks
from linkloom.operators.graph import symmetrize_pairs
from linkloom.operators.placement import choose_join_strategy
from linkloom.operators.traversal import propagate_min_priority
from linkloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

HASH_SEED = 42
BUCKET_LIMIT = 2048

_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text_col: str = "text", shingle_words: int = 3) -> Column:
    """Return a text's 64-bit SimHash as a long: the bits set in the XXH64 of more than half of its shingles.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words is a single shingle. Null or blank text has fingerprint 0.
    """
    return map_chunks(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        sanitise_text(text_col).cast("binary"),
        "long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the minimum id in
    the connected component. Rows with null ids are grouped like any other; a component with only null ids gets null.
    Null and empty texts form one group, long texts are not truncated, duplicate rows are preserved, extra columns
    are dropped, and empty input produces empty output.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    return fingerprints.join(
        _find_representatives(fingerprints, col("doc_id"), max_distance, bucket_limit),
        "fingerprint",
    ).select("doc_id", "fingerprint", col("leader").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep exactly one row per group: the one with the lowest id, nulls last. Exact duplicates are also removed.

    All columns are preserved, regardless of name. Groups are defined as in ``find_near_duplicate_groups``.
    """
    fingerprints = materialize(
        docs.select(
            document_key().alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(isnull("key.doc_id").alias("nameless"), "key")
    key_col = unused_column_name(docs)
    retained_keys = (
        _find_representatives(fingerprints, sort_key, max_distance, bucket_limit)
        .select(col("leader.key").alias(key_col))
        .distinct()
    )
    # Cast to the exact type of the materialized key so the join reuses the dropDuplicates shuffle.
    keyed_docs = docs.withColumn(
        key_col, document_key().cast(retained_keys.schema[key_col].dataType)
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(retained_keys, key_col, "left_semi")
        .drop(key_col)
    )


def build_covering_masks(max_distance: int, fixed_bits: int = 0) -> list[int]:
    """Build signed 64-bit masks so that any ``max_distance`` bits outside ``fixed_bits`` are all unset in some mask.

    Each free bit is assigned a non-zero binary vector of length ``max_distance + 1``. Each such vector defines a
    mask of the bits with which it has an odd inner product. Coverage holds because some vector is orthogonal to
    the vectors of any ``max_distance`` bits. Every mask also includes ``fixed_bits``.
    """
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not fixed_bits >> bit & 1]
    masks = (
        fixed_bits
        | sum(
            ((vectors[i % len(vectors)] & vector).bit_count() & 1) << bit
            for i, bit in enumerate(free_bits)
        )
        for vector in vectors
    )
    return sorted({(mask + 2**63) % 2**64 - 2**63 for mask in masks})


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Build ``(src, dst)`` edges over distinct fingerprints with the same connectivity as all near-duplicate pairs.

    Fingerprints that match under a mask share a bucket, which emits a spanning forest instead of every pair.
    Buckets larger than ``bucket_limit`` are split with covering masks over the remaining free bits. Each split
    roughly halves the free bits, so buckets shrink quickly and no pair is missed.
    """
    members, masks, bucket_dfs = (
        fingerprints.select("fingerprint", lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    bucket_keys = ["mask", "shown"]
    while masks:
        child_masks_json = json.dumps(
            {mask: build_covering_masks(max_distance, mask) for mask in masks}
        )
        child_masks = from_json(lit(child_masks_json), "map<string, array<bigint>>")[
            col("mask").cast("string")
        ]
        members = members.select("fingerprint", explode(child_masks).alias("mask"))
        members = members.withColumn(
            "shown", col("fingerprint").bitwiseAND(col("mask"))
        )
        oversized_buckets, metrics = materialize_with_metrics(
            members.groupBy(bucket_keys)
            .count()
            .where(col("count") > max(bucket_limit, 2**max_distance)),
            buckets=F.count("*"),
            masks=collect_set("mask"),
        )
        oversized_buckets, masks = (
            choose_join_strategy(metrics["buckets"])(oversized_buckets),
            metrics["masks"],
        )
        bucket_dfs.append(
            members.join(oversized_buckets, bucket_keys, "left_anti")
            if masks
            else members
        )
        if masks:
            members = materialize(
                members.join(oversized_buckets, bucket_keys, "left_semi").distinct()
            )
    buckets = (
        reduce(DataFrame.unionByName, bucket_dfs)
        .groupBy(bucket_keys)
        .agg(collect_list("fingerprint").alias("prints"))
    )
    candidate_buckets = buckets.select("prints").where(size("prints") > 1)
    return candidate_buckets.mapInArrow(
        partial(_link_buckets, max_distance=max_distance), "src long, dst long"
    ).distinct()


def _find_representatives(
    fingerprints: DataFrame, sort_key: Column, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Materialize ``(fingerprint, leader)``, mapping each distinct fingerprint to its group's minimum ``sort_key``."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )
    edges, num_edges = materialize_with_count(
        symmetrize_pairs(
            build_fingerprint_edges(distinct_fingerprints, max_distance, bucket_limit)
        )
    )
    if not num_edges:
        return distinct_fingerprints
    nodes = edges.select(
        col("src").alias("id"), xxhash64("src").alias("priority")
    ).distinct()
    components = propagate_min_priority(
        LinkBlocks.from_links(edges, longest=num_edges), nodes, two_way=True
    )
    components = components.toDF("fingerprint", "origin")
    join_hint = choose_join_strategy(num_edges)
    representatives = (
        distinct_fingerprints.join(join_hint(components), "fingerprint")
        .groupBy("origin")
        .agg(F.min("leader").alias("first"))
    )
    joined = distinct_fingerprints.join(
        join_hint(components.join(join_hint(materialize(representatives)), "origin")),
        "fingerprint",
        "left",
    )
    return materialize(
        joined.select("fingerprint", coalesce("first", "leader").alias("leader"))
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        width = max(min(shingle_words, len(words)), 1)
        shingles = map(
            b" ".join,
            zip(
                *(islice(words, offset, None) for offset in range(width)), strict=False
            ),
        )
        hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
        num_shingles = len(words) - width + 1
        bit_counts = np.int64(0)
        for batch_start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
            batch_hashes = np.fromiter(
                hashes, np.uint64, min(num_shingles - batch_start, _SHINGLE_BATCH_SIZE)
            )
            bit_counts = bit_counts + np.unpackbits(
                batch_hashes.view(np.uint8)
            ).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        majority_bits[row] = 2 * bit_counts > num_shingles
    return pa.array(np.packbits(majority_bits).view(np.int64))


def _link_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """For each chunk of buckets, emit edges from fingerprints to the minimum of their local connected component."""
    for buckets in (
        chunk for batch in batches for chunk in iter_chunks(batch["prints"], 2**15)
    ):
        members, offsets = flatten(buckets)
        fingerprints, node_ids = np.unique(members, return_inverse=True)
        bits = members.view(np.uint64)
        bucket_ends = offsets[1:][parent_indices(offsets)]
        roots = np.arange(len(fingerprints))
        active = np.arange(len(members))
        for gap in count(1):
            active = active[active + gap < bucket_ends[active]]
            if not active.size:
                break
            matches = active[
                np.bitwise_count(bits[active] ^ bits[active + gap]) <= max_distance
            ]
            roots = _union_sets(roots, node_ids[matches], node_ids[matches + gap])
        is_non_root = roots != np.arange(len(fingerprints))
        yield pa.record_batch(
            {"src": fingerprints[is_non_root], "dst": fingerprints[roots[is_non_root]]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each node pair. On entry and return, ``roots`` maps each node to the minimum of its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
