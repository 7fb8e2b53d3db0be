"""Utilities for ragged arrays, the flat representation that tasks use to process a batch of texts.

Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Spans have an inclusive start and an exclusive end.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2**18

# An odd base for polynomial hashes modulo 2**64, and the multipliers of the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def flatten(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list or string array with no nulls. Strings flatten to bytes."""
    if pa.types.is_list(sequences.type):
        return sequences.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
            sequences.value_lengths().to_numpy()
        )
    binary = sequences.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets``. This is the inverse of ``flatten``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the bytes of each span as an Arrow binary array."""
    offsets = lengths_to_offsets(ends - starts)
    parts = [
        data[expand_spans(starts[chunk], ends[chunk])]
        for chunk in iter_chunk_slices(offsets)
    ]
    return to_binary_array(np.concatenate([data[:0], *parts]), offsets)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Group sorted spans of the flat array into one ``(start, end)`` list per sequence, relative to its start."""
    span_offsets = np.searchsorted(starts, offsets)
    sequence_starts = offsets[parent_indices(span_offsets)]
    return lists(
        to_struct_array(start=starts - sequence_starts, end=ends - sequence_starts),
        span_offsets,
    )


def iter_chunk_slices(
    offsets: np.ndarray, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Group whole sequences into chunks of at most ``chunk_size`` values. A longer sequence gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_chunks(
    sequences: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    return (
        sequences[row_slice]
        for row_slice in iter_chunk_slices(flatten(sequences)[1], chunk_size)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return all positions inside the spans, concatenated in span order."""
    offsets = lengths_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first entry is always true."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def shift_values(values: np.ndarray, shift: int) -> np.ndarray:
    """Shift the values right by ``shift`` positions, or left if negative, padding with zeros."""
    shifted = np.zeros_like(values)
    if shift > 0:
        shifted[shift:] = values[:-shift]
    else:
        shifted[:shift] = values[-shift:]
    return shifted


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values, split at sequence boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any span. Spans may overlap."""
    max_ends = np.zeros(size, np.int64)
    np.maximum.at(max_ends, starts, ends.astype(np.int64))
    return np.maximum.accumulate(max_ends, out=max_ends) > np.arange(size)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to 64-bit values, so that every output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return hashes ^ (hashes >> 31)


def make_span_hasher(
    values: np.ndarray,
) -> Callable[[np.ndarray | slice, np.ndarray | slice], np.ndarray]:
    """Return a constant-time rolling hash function for spans of unsigned ``values``. The high bits are best mixed."""

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.broadcast_to(np.uint64(base), len(values) + 1))

    terms = compute_powers(_HASH_BASE)
    inverse_powers = compute_powers(pow(_HASH_BASE, -1, 2**64))
    terms[0] = 0
    terms[1:] *= values
    prefix_sums = np.cumsum(terms, out=terms)
    return (
        lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts])
        * inverse_powers[starts]
    )


def build_hash_prefilter(hashes: np.ndarray) -> np.ndarray:
    """Build a lookup table of the high bits of ``hashes``, so ``find_hash_matches`` can skip most binary searches."""
    prefilter = np.zeros(2 ** min(max(len(hashes).bit_length() + 6, 12), 26), bool)
    prefilter[_prefilter_slots(hashes, prefilter)] = True
    return prefilter


def find_hash_matches(
    queries: np.ndarray, hashes: np.ndarray, prefilter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``queries`` and ``hashes`` of every matching pair. ``hashes`` must be sorted."""
    candidates = np.flatnonzero(prefilter[_prefilter_slots(queries, prefilter)])
    starts, ends = (
        np.searchsorted(hashes, queries[candidates], side) for side in ("left", "right")
    )
    return np.repeat(candidates, ends - starts), expand_spans(starts, ends)


def _prefilter_slots(hashes: np.ndarray, prefilter: np.ndarray) -> np.ndarray:
    return (hashes >> (65 - len(prefilter).bit_length())).view(np.int64)
