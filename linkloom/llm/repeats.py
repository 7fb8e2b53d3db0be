"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is a substring of ``length`` bytes within one document, and its *anchor* (minimizer) is the substring of
half that length with the smallest hash. Equal windows have equal anchors, so they end up in the same suffix array
if every anchor has a single *route* to a shard. Adjacent windows with the same route are shuffled as one *segment*
(see ``_Pieces``). The job has five steps:

1. Hash-partition documents into evenly sized blocks, in a shuffle that later steps reuse. Count anchors per block.
2. Aggregate the counts by anchor and assign routes. An anchor found in only one document cannot produce a match and
   is dropped. A rare anchor is routed by a chunk of text that contains it; so are its neighbours, which keeps a
   duplicated passage in one segment. A frequent anchor is routed by its own hash, and each window of a *skewed*
   anchor by the window's hash, so that no passage, however frequent, overloads a shard.
3. Send each block's segments to their shards, keeping only the block's earliest occurrence of identical segments.
4. In each shard, build a suffix array over the distinct segments, and use the longest common prefixes to find the
   windows that also occur in an earlier document.
5. Remove the duplicate spans from each block's documents.

Hashes are only used for routing. Duplicates are detected by comparing bytes, so the result is exact.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from linkloom.llm.arrays import (
    to_binary_array,
    changes,
    covered,
    flatten,
    lists,
    mix_hashes,
    lengths_to_offsets,
    parent_indices,
    expand_spans,
    find_runs,
    make_span_hasher,
    to_span_lists,
    extract_substrings,
)
from linkloom.llm.columns import SPANS_TYPE
from linkloom.llm.suffix_array import permuted_common_prefixes, build_suffix_array

_ROW_BYTES = 32
_WINDOWS_PER_PIECE = 64
_WINDOWS_PER_SCAN = 2**16
_SUFFIX_ARRAY_BYTES = 2**19
_STRETCH_BYTES = 2**15
_STRETCHES_PER_BLOCK = 2**16
_MOST_PIECES_IF_RARE = 16
_BY_ANCHOR, _BY_WINDOW = -1, -2
_LAST_ID = 2**63 - 1

_COUNTS = "bucket int, block int, mark array<int>, pieces array<int>, stretch array<smallint>, shared array<boolean>"
_ROUTES = "block int, bucket int, mark array<int>, route array<bigint>"
_PIECES = "shard int, block int, mark array<int>, doc array<bigint>, start array<int>, size array<int>, text binary"
_REPORTS = "block int, start array<int>, size array<int>"
_RESULT = f"doc_id bigint, n_bytes bigint, spans {SPANS_TYPE}, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = 2**22,
    skew_threshold: int = 4096,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns exactly the columns ``(doc_id, n_bytes, spans, kept)`` for every row. ``spans`` are the maximal removed
    ranges, as byte offsets into the UTF-8 text. ``kept`` is binary, because a range may end inside a character.

    Null text is treated as empty. Repeats within one document are kept, rows with the same id are not deduplicated
    against each other, and null ids sort last. Each text is processed in full by its block's task, regardless of
    length. Other columns are ignored, and empty input produces empty output.

    Args:
        block_bytes: approximate number of bytes of text that a task processes at once.
        skew_threshold: segment count above which an anchor is treated as skewed. Like ``block_bytes``, it does not
            affect the result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    total_bytes = (
        texts.agg(F.sum(F.length("text").cast("long") + _ROW_BYTES)).first()[0] or 0
    )
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = texts.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int")
    ).groupBy("block")
    counts = blocks.applyInArrow(
        lambda block: _count_anchors(_Block.of(block, length, num_blocks)), _COUNTS
    )
    routes = counts.groupBy("bucket").applyInArrow(
        lambda bucket: _route_anchors(bucket, skew_threshold), _ROUTES
    )
    segments = blocks.cogroup(routes.groupBy("block")).applyInArrow(
        lambda block, block_routes: _emit_segments(
            _Block.of(block, length, num_blocks), block_routes
        ),
        _PIECES,
    )
    duplicate_spans = segments.groupBy("shard").applyInArrow(
        lambda shard: _match_segments(shard, length), _REPORTS
    )
    return blocks.cogroup(duplicate_spans.groupBy("block")).applyInArrow(
        lambda block, spans: _remove_spans(_Block.of(block, length, num_blocks), spans),
        _RESULT,
    )


class _Pieces(NamedTuple):
    """Segments of a block. A key's high 32 bits are a bucket or shard id; the low 32 (``mark``) are a hash in it."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray

    @classmethod
    def joined(cls, *batches: "_Pieces") -> "_Pieces":
        return cls(*np.hstack([np.zeros((3, 0), np.int64), *batches]))

    def where(self, wanted: np.ndarray) -> "_Pieces":
        return _Pieces(self.starts[wanted], self.ends[wanted], self.keys[wanted])


@dataclass(frozen=True)
class _Block:
    """One of ``parts`` blocks, with its documents concatenated into a byte array in the same order in every step."""

    number: int
    parts: int
    length: int
    ids: pa.Array
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table, length: int, parts: int) -> "_Block":
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids = docs["doc_id"].combine_chunks()
        texts = docs["text"].combine_chunks()
        return cls(docs["block"][0].as_py(), parts, length, ids, *flatten(texts))

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.ids.fill_null(_LAST_ID).to_numpy()[
            np.searchsorted(self.offsets, positions, "right") - 1
        ]

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return (mix_hashes(hashes) % np.uint64(self.parts << 32)).view(np.int64)

    def anchored(self) -> _Pieces:
        """Return a segment for each run of windows that share an anchor, keyed by that anchor."""
        batches = []
        for scan_start in range(0, len(self.data) - self.length + 1, _WINDOWS_PER_SCAN):
            anchors = _compute_anchor_hashes(
                self.data[
                    scan_start : scan_start + _WINDOWS_PER_SCAN + self.length - 1
                ],
                self.length,
            )
            doc_starts = (
                self.offsets[
                    slice(
                        *np.searchsorted(
                            self.offsets, [scan_start, scan_start + len(anchors)]
                        )
                    )
                ]
                - scan_start
            )
            is_start = changes(anchors)
            is_start[doc_starts] = True
            # Split long runs, because the anchor never changes in periodic text.
            sampled = anchors[::_WINDOWS_PER_PIECE]
            is_start[_WINDOWS_PER_PIECE::_WINDOWS_PER_PIECE] |= (
                sampled[1:] == sampled[:-1]
            )
            starts = np.flatnonzero(is_start) + scan_start
            doc_ends = self.offsets[np.searchsorted(self.offsets, starts, "right")]
            ends = np.minimum(
                np.append(starts[1:], scan_start + len(anchors)) + self.length - 1,
                doc_ends,
            )
            batches.append(
                _Pieces(starts, ends, self.keys(anchors[is_start])).where(
                    ends - starts >= self.length
                )
            )
        return _Pieces.joined(*batches)

    def fused(self, pieces: _Pieces) -> _Pieces:
        """Merge adjacent segments that have the same key and consecutive windows in the same document."""
        is_start = changes(pieces.keys) | changes(
            np.searchsorted(self.offsets, pieces.starts, "right")
        )
        is_start[1:] |= pieces.starts[1:] != pieces.ends[:-1] - self.length + 1
        return _Pieces(
            pieces.starts[is_start],
            pieces.ends[np.roll(is_start, -1)],
            pieces.keys[is_start],
        )

    def windows(self, pieces: _Pieces) -> _Pieces:
        """Split the segments into one segment per window, keyed by a hash of its bytes."""
        starts = expand_spans(pieces.starts, pieces.ends - self.length + 1)
        data, offsets = flatten(
            extract_substrings(self.data, pieces.starts, pieces.ends)
        )
        local_starts = expand_spans(offsets[:-1], offsets[1:] - self.length + 1)
        return _Pieces(
            starts,
            starts + self.length,
            self.keys(make_span_hasher(data)(local_starts, local_starts + self.length)),
        )

    def originals(self, pieces: _Pieces) -> tuple[_Pieces, _Pieces]:
        """Split the segments into first occurrences and duplicates from later documents in this block."""
        _, is_first = _find_first_occurrences(
            extract_substrings(self.data, pieces.starts, pieces.ends),
            self.ids_at(pieces.starts),
        )
        return pieces.where(is_first), pieces.where(~is_first)


def _compute_anchor_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor hash of every window of ``length`` bytes."""
    width = max(length // 2, 1)
    min_hashes = make_span_hasher(data)(
        slice(0, len(data) + 1 - width), slice(width, None)
    )
    num_candidates = length - width + 1
    num_compared = 1
    while num_compared < num_candidates:
        step = min(num_compared, num_candidates - num_compared)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_compared = num_compared + step
    return min_hashes


def _count_anchors(block: _Block) -> pa.Table:
    segments = block.anchored()
    starts, _, keys = segments.where(np.argsort(segments.keys))
    group_starts = np.flatnonzero(changes(keys))
    doc_ids = block.ids_at(starts)
    counts = {
        "mark": keys[group_starts].astype(np.int32),
        "pieces": np.diff(group_starts, append=len(keys)).astype(np.int32),
        "stretch": (np.minimum.reduceat(starts, group_starts) // _STRETCH_BYTES).astype(
            np.int16
        ),
        "shared": np.minimum.reduceat(doc_ids, group_starts)
        < np.maximum.reduceat(doc_ids, group_starts),
    }
    return _pack(
        pa.table(counts), "bucket", keys[group_starts] >> 32, block=block.number
    )


def _route_anchors(bucket: pa.Table, skew_threshold: int) -> pa.Table:
    """Assign a route to each anchor that occurs in multiple documents, and group the routes by block."""
    counts = _unpack(bucket)
    _, anchor_idx, block_counts = np.unique(
        counts["mark"].to_numpy(), return_inverse=True, return_counts=True
    )
    segment_counts = np.bincount(anchor_idx, counts["pieces"].to_numpy())
    is_shared = counts["shared"].to_numpy() | (block_counts > 1)[anchor_idx]
    counts = counts.filter(is_shared)
    anchor_idx = anchor_idx[is_shared]

    block_ids = counts["block"].to_numpy()
    chunk_ids = block_ids.astype(np.int64) * _STRETCHES_PER_BLOCK + counts[
        "stretch"
    ].to_numpy().view(np.uint16)
    chunk_hashes = mix_hashes(chunk_ids.view(np.uint64))
    max_hashes = np.zeros(len(segment_counts), np.uint64)
    np.maximum.at(max_hashes, anchor_idx, chunk_hashes)
    route = np.zeros(len(segment_counts), np.int64)
    is_max = chunk_hashes == max_hashes[anchor_idx]
    route[anchor_idx[is_max]] = chunk_ids[is_max]
    (
        route[segment_counts > _MOST_PIECES_IF_RARE],
        route[segment_counts > skew_threshold],
    ) = (_BY_ANCHOR, _BY_WINDOW)
    routes = pa.table({"mark": counts["mark"], "route": route[anchor_idx]})
    return _pack(routes, "block", block_ids, bucket=bucket["bucket"][0].as_py())


def _route_segments(block: _Block, routes: pa.Table) -> tuple[_Pieces, _Pieces]:
    """Return the segments to shuffle, keyed by route, and their duplicates in later documents of the block."""
    anchors = routes["bucket"].to_numpy().astype(np.int64) << 32 | routes[
        "mark"
    ].to_numpy().view(np.uint32)
    segments = block.anchored()
    route_idx = pc.index_in(segments.keys, value_set=pa.array(anchors))
    segments = segments.where(np.asarray(route_idx.is_valid()))
    route = routes["route"].take(route_idx.drop_null()).to_numpy()
    segments = segments._replace(
        keys=np.where(route < 0, segments.keys, block.keys(route.view(np.uint64)))
    )
    rare = block.fused(segments.where(route >= 0))
    frequent = segments.where(route == _BY_ANCHOR)
    unskewed, unskewed_duplicates = block.originals(_Pieces.joined(rare, frequent))
    skewed, skewed_duplicates = block.originals(segments.where(route == _BY_WINDOW))
    windows, window_duplicates = block.originals(block.windows(skewed))
    return _Pieces.joined(unskewed, windows), _Pieces.joined(
        unskewed_duplicates, skewed_duplicates, window_duplicates
    )


def _emit_segments(block: _Block, routes: pa.Table) -> pa.Table:
    """Group the block's segments by shard. Known duplicate spans are included as segments with a null ``mark``."""
    segments, duplicates = _route_segments(block, _unpack(routes))
    starts, ends = find_runs(
        covered(duplicates.starts, duplicates.ends, len(block.data)), block.offsets
    )
    starts, ends, keys = _Pieces.joined(
        segments, _Pieces(starts, ends, np.full(len(starts), block.number << 32))
    )
    is_duplicate = np.arange(len(starts)) >= len(segments.starts)
    columns = {
        "mark": pa.array(keys.astype(np.int32), mask=is_duplicate),
        "doc": block.ids_at(starts),
        "start": starts.astype(np.int32),
        "size": (ends - starts).astype(np.int32),
        "text": extract_substrings(
            block.data, starts, np.where(is_duplicate, starts, ends)
        ),
    }
    packed = _pack(pa.table(columns), "shard", keys >> 32, block=block.number)
    compress = zstandard.ZstdCompressor(level=1).compress
    texts = [compress(flatten(strings.values)[0]) for strings in packed["text"]]
    return packed.drop_columns("text").append_column(
        "text", pa.array(texts, pa.binary())
    )


def _match_segments(shard: pa.Table, length: int) -> pa.Table:
    """Return the spans to remove, grouped by block: known duplicates, duplicate segments and duplicate windows."""
    entries = _unpack(shard.drop_columns("text"))
    span_cols = ["block", "start", "size"]
    known_duplicates, segments = entries.filter(
        entries["mark"].is_null()
    ), entries.filter(entries["mark"].is_valid())
    data = np.frombuffer(
        b"".join(
            map(zstandard.ZstdDecompressor().decompress, shard["text"].to_pylist())
        ),
        np.uint8,
    )
    strings, is_first = _find_first_occurrences(
        to_binary_array(data, lengths_to_offsets(segments["size"].to_numpy())),
        segments["doc"].to_numpy(),
    )
    span_tables = [
        known_duplicates.select(span_cols),
        segments.filter(~is_first).select(span_cols),
    ]

    segments = segments.append_column("string", strings.indices).filter(is_first)
    batch_ids = segments["mark"].to_numpy() % max(
        math.ceil(segments["size"].to_numpy().sum() / _SUFFIX_ARRAY_BYTES), 1
    )
    span_tables += [
        _find_duplicate_spans(
            segments.filter(batch_ids == i), strings.dictionary, length
        )
        for i in np.unique(batch_ids)
    ]
    spans = pa.concat_tables(span_tables)
    return _pack(spans.drop_columns("block"), "block", spans["block"].to_numpy())


def _find_duplicate_spans(pieces: pa.Table, strings: pa.Array, length: int) -> pa.Table:
    """Return ``(block, start, size)`` for the spans covered by windows that also occur in an earlier document.

    The ``string`` column of ``pieces`` holds each segment's index into ``strings``.
    """
    string_ids, first_rows, string_idx = np.unique(
        pieces["string"].to_numpy(), return_index=True, return_inverse=True
    )
    data, offsets = flatten(strings.take(string_ids))
    starts, ends = find_runs(
        _find_duplicate_windows(
            data, offsets, pieces["doc"].to_numpy()[first_rows], length
        ),
        offsets,
    )
    span_offsets = np.searchsorted(starts, offsets)
    span_idx = expand_spans(span_offsets[string_idx], span_offsets[string_idx + 1])
    segment_idx = parent_indices(lengths_to_offsets(np.diff(span_offsets)[string_idx]))
    columns = {
        "block": pieces["block"].take(segment_idx),
        "start": (
            pieces["start"].to_numpy()[segment_idx]
            + starts[span_idx]
            - offsets[string_idx[segment_idx]]
        ).astype(np.int32),
        "size": (ends - starts + length - 1)[span_idx].astype(np.int32),
    }
    return pa.table(columns)


def _find_duplicate_windows(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the start positions of windows that also occur in a string from an earlier document."""
    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        permuted_common_prefixes(data, suffix_array)[suffix_array] < length
    )
    string_idx = parent_indices(offsets)
    is_window = np.arange(length, len(data) + length) <= offsets[1:][string_idx]
    window_doc_ids = np.where(is_window, doc_ids[string_idx], _LAST_ID)
    min_doc_ids = np.empty_like(window_doc_ids)
    min_doc_ids[suffix_array] = np.repeat(
        np.minimum.reduceat(window_doc_ids[suffix_array], group_starts),
        np.diff(group_starts, append=len(data)),
    )
    return is_window & (min_doc_ids < window_doc_ids)


def _find_first_occurrences(
    strings: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded strings and a mask of the occurrences in each string's earliest document."""
    encoded = strings.dictionary_encode()
    string_idx = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), _LAST_ID)
    np.minimum.at(min_doc_ids, string_idx, doc_ids)
    return encoded, doc_ids == min_doc_ids[string_idx]


def _remove_spans(block: _Block, spans: pa.Table) -> pa.Table:
    spans = _unpack(spans)
    starts = spans["start"].to_numpy()
    is_removed = covered(starts, starts + spans["size"].to_numpy(), len(block.data))
    starts, ends = find_runs(is_removed, block.offsets)
    removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, block.offsets)
    ]
    result = {
        "doc_id": block.ids,
        "n_bytes": np.diff(block.offsets),
        "spans": to_span_lists(starts, ends, block.offsets),
        "kept": to_binary_array(
            block.data[~is_removed], block.offsets - removed_before
        ),
    }
    return pa.table(result)


def _pack(
    entries: pa.Table, name: str, partition_ids: np.ndarray, **constant_cols: int
) -> pa.Table:
    """Pack entries into one row of lists per target partition, which is far cheaper to shuffle than a row each."""
    order = np.argsort(partition_ids, kind="stable")
    group_starts = np.flatnonzero(changes(partition_ids[order]))
    packed = {name: partition_ids[order[group_starts]].astype(np.int32)}
    packed |= {
        column: np.full(len(group_starts), value, np.int32)
        for column, value in constant_cols.items()
    }
    for column in entries.column_names:
        packed[column] = lists(
            entries[column].combine_chunks().take(order),
            np.append(group_starts, len(order)),
        )
    return pa.table(packed)


def _unpack(packed: pa.Table) -> pa.Table:
    """Explode the output of ``_pack`` back into one row per entry."""
    row_idx = parent_indices(
        lengths_to_offsets(pc.list_value_length(packed.columns[-1]).to_numpy())
    )
    columns = (
        pc.list_flatten(col) if pa.types.is_list(col.type) else col.take(row_idx)
        for col in packed.columns
    )
    return pa.table(list(columns), names=packed.column_names)
