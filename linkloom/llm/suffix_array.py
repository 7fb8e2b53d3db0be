"""Suffix array construction for a single task's shard using SA-IS induced sorting (Nong, Zhang and Chan, 2009)."""

import numpy as np

from linkloom.llm.arrays import lengths_to_offsets, parent_indices, expand_spans

# Mean number of suffixes per symbol at which scanning a bucket at a time becomes faster.
_LARGE_BUCKET_SIZE = 256
_COMPARISON_BATCH_SIZE = 2**14


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of non-negative ``symbols`` in lexicographic order, in linear time."""
    return _sort_suffixes(np.append(symbols.astype(np.int32) + 1, np.int32(0)))[1:]


def permuted_common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the permuted LCP array: each suffix's longest common prefix length with its predecessor in ``order``.

    If both suffixes are preceded by the same symbol, the length is one less than at the previous position. Only the
    remaining, irreducible lengths need direct comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(symbols)
    text = np.append(symbols.astype(np.int32), np.int32(-1))
    positions = np.arange(size)
    predecessors = np.full(size, size)
    predecessors[order[1:]] = order[:-1]
    irreducible = np.flatnonzero(
        (text[positions - 1] != text[predecessors - 1]) | (predecessors == size)
    )
    match_ends = np.zeros(size, np.int64)
    left = irreducible
    right = predecessors[irreducible]
    while irreducible.size:
        offsets = np.arange(min(max(_COMPARISON_BATCH_SIZE // len(left), 1), size))[
            :, None
        ]
        differs = text.take(left + offsets, mode="clip") != text.take(
            right + offsets, mode="clip"
        )
        match_ends[irreducible] = left + differs.argmax(axis=0)
        matching = np.flatnonzero(~differs.any(axis=0))
        irreducible = irreducible[matching]
        left = left[matching] + len(offsets)
        right = right[matching] + len(offsets)
    return np.maximum.accumulate(match_ends) - positions


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text terminated by a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_indices[_induced_sort(text, is_s_type, lms_positions)]
    lms_order = lms_order[lms_order >= 0]
    names = _name_lms_substrings(text, lms_positions, lms_order)
    if names.max() + 1 < len(names):
        lms_order = _sort_suffixes(names)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols takes its last position's type."""
    deltas = np.diff(text)
    run_ends = np.flatnonzero(deltas)
    return np.append(
        np.repeat(deltas[run_ends] > 0, np.diff(run_ends, prepend=-1)), True
    )


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each leftmost S-type (LMS) substring by its dense rank, so equal substrings share a name."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    pairs = np.flatnonzero(lengths[1:] == lengths[:-1])
    positions = expand_spans(starts[pairs], starts[pairs] + lengths[pairs])
    pair_indices = parent_indices(lengths_to_offsets(lengths[pairs]))
    differs = np.ones(len(lms_order) - 1, bool)
    differs[pairs] = False
    differs[
        pairs[
            pair_indices[
                text[positions]
                != text[positions + np.diff(starts)[pairs][pair_indices]]
            ]
        ]
    ] = True
    names = np.empty(len(lms_order), np.int32)
    names[lms_order] = lengths_to_offsets(differs)
    return names


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes at the ends of their buckets, then induce the L-type and S-type suffixes in turn.

    The second pass mirrors the first. Empty slots hold suffix 0, which induces nothing.
    """
    bucket_sizes = np.bincount(text)
    order = np.zeros(len(text), np.int64)
    _append_to_buckets(
        order,
        np.cumsum(bucket_sizes)
        - np.bincount(text[lms_positions], minlength=len(bucket_sizes)),
        lms_positions,
        text[lms_positions],
    )
    sweep = (
        _sweep_buckets
        if len(text) >= _LARGE_BUCKET_SIZE * len(bucket_sizes)
        else _sweep_suffixes
    )
    target = np.full(len(text), -1, np.int32)
    target[1:] = np.where(is_s_type, -1, text)[:-1]
    sweep(order, lengths_to_offsets(bucket_sizes), target)
    target[1:] = np.where(is_s_type, len(bucket_sizes) - 1 - text, -1)[:-1]
    sweep(order[::-1], lengths_to_offsets(bucket_sizes[::-1]), target)
    return order


def _sweep_suffixes(order: np.ndarray, bounds: np.ndarray, target: np.ndarray) -> None:
    """Scan ``order`` and append each suffix's predecessor in the text to its ``target`` bucket, if any."""
    slots = memoryview(order)
    heads = memoryview(bounds.copy())
    buckets = memoryview(target)
    for suffix in slots:
        if (bucket := buckets[suffix]) >= 0:
            head = heads[bucket]
            slots[head] = suffix - 1
            heads[bucket] = head + 1


def _sweep_buckets(order: np.ndarray, bounds: np.ndarray, target: np.ndarray) -> None:
    """Vectorised ``_sweep_suffixes`` that processes all suffixes currently in a bucket as one batch."""
    heads = bounds[:-1].copy()
    for bucket in np.flatnonzero(np.diff(bounds)):
        cursor, end = bounds[bucket : bucket + 2]
        while cursor < end:
            batch = order[cursor : heads[bucket] if heads[bucket] > cursor else end]
            cursor += len(batch)
            buckets = target[batch]
            if (inducing := np.flatnonzero(buckets >= 0)).size:
                _append_to_buckets(order, heads, batch[inducing] - 1, buckets[inducing])


def _append_to_buckets(
    order: np.ndarray, heads: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray
) -> None:
    """Write suffixes at the ``heads`` of their buckets, preserving their order, and advance the heads."""
    counts = np.bincount(buckets, minlength=len(heads))
    by_bucket = np.argsort(
        buckets.astype(np.min_scalar_type(len(heads))), kind="stable"
    )
    order[expand_spans(heads, heads + counts)] = suffixes[by_bucket]
    heads += counts
