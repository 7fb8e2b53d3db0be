"""Weight a labelled sample so that each near-duplicate cluster counts once and repeated texts do not bias training.

Near-duplicates share about half or more of their three-word shingles, as estimated by MinHash. This is much looser
than the fingerprint matching used to drop documents, which is safe because examples are only down-weighted.
"""

import numpy as np

from linkloom.llm.arrays import changes, mix_hashes, parent_indices, shift_values
from linkloom.llm.simhash import _union_sets

SIGNATURE_SIZE = 128

_SHINGLE_WORDS = 3
_BAND_SIZE = 4
_MIN_JACCARD_SIMILARITY = 0.5


def signatures(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one MinHash signature row per text from its ``word_hashes``. Texts with no words share a signature."""
    shingles = word_hashes = mix_hashes(word_hashes)
    positions = np.arange(len(word_hashes)) - offsets[parent_indices(offsets)]
    for lag in range(1, _SHINGLE_WORDS):
        shingles = mix_hashes(shingles) + shift_values(word_hashes, lag) * (
            positions >= lag
        )
    min_hashes = np.zeros((len(offsets) - 1, SIGNATURE_SIZE), np.uint64)
    non_empty = np.flatnonzero(np.diff(offsets))
    for column, factor in enumerate(
        mix_hashes(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)) | 1
    ):
        min_hashes[non_empty, column] = np.minimum.reduceat(
            shingles * factor, offsets[non_empty]
        )
    return mix_hashes(min_hashes).astype(np.int32)


def compute_sample_weights(min_hashes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return ``1 / cluster size`` per example. A cluster is a connected component of same-label near-duplicates."""
    roots = np.arange(len(labels))
    for band_start in range(0, SIGNATURE_SIZE, _BAND_SIZE):
        keys = np.column_stack(
            [labels, min_hashes[:, band_start : band_start + _BAND_SIZE]]
        )
        bucket_ids = np.unique(keys, axis=0, return_inverse=True)[1].ravel()
        pending = np.argsort(bucket_ids, kind="stable")
        # Merge and remove each bucket's first example and its matches to avoid all-pairs comparison in large clusters.
        while pending.size:
            is_first = changes(bucket_ids[pending])
            anchors = pending[is_first][np.cumsum(is_first) - 1][~is_first]
            candidates = pending[~is_first]
            is_match = (min_hashes[anchors] == min_hashes[candidates]).mean(
                axis=1
            ) >= _MIN_JACCARD_SIMILARITY
            roots = _union_sets(roots, anchors[is_match], candidates[is_match])
            pending = candidates[~is_match]
    return 1 / np.bincount(roots)[roots]
