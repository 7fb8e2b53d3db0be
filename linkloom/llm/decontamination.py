"""Detect benchmark contamination in training documents, using a broadcast hash set of benchmark n-grams.

Texts are compared word by word: A to Z are lower-cased, and a word is a run of ASCII letters, digits and non-ASCII
characters. A *window* is an n-gram of ``window`` words from a benchmark item, or all the words of a shorter item.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    concat_ws,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from linkloom.llm.arrays import (
    iter_chunk_slices,
    covered,
    find_hash_matches,
    flatten,
    build_hash_prefilter,
    lists,
    lengths_to_offsets,
    parent_indices,
    expand_spans,
    find_runs,
    make_span_hasher,
    to_span_lists,
    to_struct_array,
    extract_substrings,
)
from linkloom.llm.columns import SPANS_TYPE, sanitise_text, with_struct_fields
from linkloom.sources.scratch import IterationState

BROADCAST_TEXT_BYTES = 4 * 2**20

_HITS_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {SPANS_TYPE}, item_ids array<string>"
)
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    one_word_in: int = 20,
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Add columns describing the overlap between each ``text`` and the ``(item_id, text)`` rows of ``benchmark``.

    A word is a hit if it lies inside any matching window. The new columns are ``n_words``, ``n_hit``, ``spans`` (byte
    ranges of consecutive hits), ``item_ids`` (sorted, distinct strings) and ``contaminated``, which is true if the
    hit ratio is at least ``1 / one_word_in``. Every hash match is verified against the words to rule out collisions.

    Null and empty texts have no words, and long texts are never truncated. An item with a null id produces hits
    but is omitted from ``item_ids``. A benchmark larger than ``broadcast_text_bytes`` is broadcast in partitions of
    about that size, and the documents are scanned once per partition.
    Every row gets its own result, including duplicates. Output columns overwrite existing columns of the same name,
    other columns pass through, and empty input produces empty output.
    """
    items = benchmark.select(
        col("item_id").cast("string"), sanitise_text().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_partitions = max(math.ceil(total_bytes / broadcast_text_bytes), 1)

    def match_partition(df: DataFrame, partition: int) -> DataFrame:
        partition_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_partitions)) == partition
        ).toArrow()
        return with_struct_fields(
            df, _accumulate_hits(df, _Windows.of(partition_items, window))
        )

    empty_hits = {
        "spans": array().cast(SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    scanned_df = match_partition(docs.withColumns(empty_hits), 0)
    if n_partitions > 1:
        state = IterationState(scanned_df)
        for partition in range(1, n_partitions):
            state.advance(match_partition(state.rows, partition))
        scanned_df = state.rows
    n_hit = col("n_hit")
    return scanned_df.withColumns(
        {
            "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
            "contaminated": (n_hit > 0) & (n_hit * one_word_in >= col("n_words")),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, one_word_in: int = 20
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, and return the rest unchanged."""
    scanned_df = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, window, one_word_in
    )
    return scanned_df.where(~col("contaminated")).select("row.*")


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 13
) -> DataFrame:
    """Remove every matched span from ``text``, keeping all rows. Texts without hits are unchanged."""
    scanned_df = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, window
    )
    scanned_df = scanned_df.withColumn(
        "bytes", explode(array(sanitise_text().cast("binary")))
    )
    clean_segments = zip_with(
        array_prepend("spans.end", lit(0).cast("long")),
        array_append("spans.start", length("bytes").cast("long")),
        lambda start, end: substr("bytes", start + 1, end - start).cast("string"),
    )
    clean_text = when(col("n_hit") > 0, array_join(clean_segments, "")).otherwise(
        col("text")
    )
    return scanned_df.select(
        col("row").withField("text", clean_text).alias("row")
    ).select("row.*")


@dataclass(frozen=True)
class _Words:
    """A batch of texts split into normalised words.

    Attributes:
        starts, ends: the byte range of each word in the concatenated texts.
        firsts: the offsets that group the words by text.
        spelling, places: a buffer of the normalised words, each followed by a space, and their offsets in it.
    """

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    spelling: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> "_Words":
        in_word = _IS_WORD_BYTE.take(data)
        starts, ends = find_runs(in_word, offsets)
        word_offsets = lengths_to_offsets(ends - starts + 1)
        normalised = np.full(word_offsets[-1], ord(" "), np.uint8)
        is_non_space = np.ones(word_offsets[-1], bool)
        is_non_space[word_offsets[1:] - 1] = False
        normalised[is_non_space] = _LOWERCASE_TABLE.take(data[in_word])
        return cls(
            starts, ends, np.searchsorted(starts, offsets), normalised, word_offsets
        )


@dataclass(frozen=True)
class _Windows:
    """An index of the distinct windows in a set of benchmark items, sorted by hash.

    Attributes:
        widths: the distinct window lengths, in words.
        starts, ends: the byte range of each window in ``spelling``.
        items: for each window, the indices into ``item_ids`` of the items that contain it.
    """

    hashes: np.ndarray
    screen: np.ndarray
    widths: np.ndarray
    spelling: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: pa.Array
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Windows":
        words = _Words.of(*flatten(items["text"].combine_chunks()))
        widths = np.clip(np.diff(words.firsts), 1, window)
        stops = words.firsts[1:] - widths + 1
        word_idx = expand_spans(words.firsts[:-1], stops)
        item_idx = parent_indices(lengths_to_offsets(stops - words.firsts[:-1]))
        starts = words.places[word_idx]
        ends = words.places[word_idx + widths[item_idx]]
        occurrences = {
            "words": extract_substrings(words.spelling, starts, ends),
            "hash": make_span_hasher(words.spelling)(starts, ends),
            "start": starts,
            "end": ends,
            "item": item_idx.astype(np.int32),
        }
        aggregations = [("start", "min"), ("end", "min"), ("item", "distinct")]
        windows = (
            pa.table(occurrences)
            .group_by(["hash", "words"])
            .aggregate(aggregations)
            .drop_columns("words")
        )
        windows = windows.sort_by("hash")
        hashes, starts, ends = (
            windows[name].to_numpy() for name in ("hash", "start_min", "end_min")
        )
        window_items = windows["item_distinct"].combine_chunks()
        item_ids = items["item_id"].combine_chunks()
        widths = np.unique(widths[item_idx])
        return cls(
            hashes,
            build_hash_prefilter(hashes),
            widths,
            words.spelling,
            starts,
            ends,
            window_items,
            item_ids,
        )

    def occurrences(self, words: _Words) -> np.ndarray:
        """Return the verified matches as four rows of indices: start word, exclusive end word, text and window."""
        hasher = make_span_hasher(words.spelling)
        matches = [np.zeros((4, 0), np.int64)]
        for width in self.widths:
            word_idx, window_idx = find_hash_matches(
                hasher(words.places[:-width], words.places[width:]),
                self.hashes,
                self.screen,
            )
            text_idx = np.searchsorted(words.firsts, word_idx, "right") - 1
            candidates = extract_substrings(
                words.spelling, words.places[word_idx], words.places[word_idx + width]
            )
            is_equal = np.asarray(
                pc.equal(
                    candidates,
                    extract_substrings(
                        self.spelling, self.starts[window_idx], self.ends[window_idx]
                    ),
                )
            )
            in_bounds = word_idx + width <= words.firsts[text_idx + 1]
            matches.append(
                np.stack([word_idx, word_idx + width, text_idx, window_idx])[
                    :, is_equal & in_bounds
                ]
            )
        return np.hstack(matches)


def _accumulate_hits(docs: DataFrame, windows: _Windows) -> Column:
    """Return a struct that merges each row's hits against ``windows`` with its existing ``spans`` and ``item_ids``."""
    broadcast_windows = docs.sparkSession.sparkContext.broadcast(vars(windows))

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        benchmark_windows = _Windows(**broadcast_windows.value)
        for batch in batches:
            for row_slice in iter_chunk_slices(flatten(batch.field("text"))[1]):
                yield _scan_chunk(benchmark_windows, *batch[row_slice].flatten())

    return arrow_udf(scan_batches, _HITS_SCHEMA)(
        struct(sanitise_text().alias("text"), "spans", "item_ids")
    )


def _scan_chunk(
    windows: _Windows, texts: pa.Array, spans: pa.Array, item_ids: pa.Array
) -> pa.Array:
    data, offsets = flatten(texts)
    words = _Words.of(data, offsets)
    hit_starts, hit_ends, text_idx, window_idx = windows.occurrences(words)
    text_starts = offsets[spans.value_parent_indices().to_numpy()]
    prev_bounds = [
        np.searchsorted(words.starts, text_starts + bound.to_numpy())
        for bound in spans.flatten().flatten()
    ]
    is_hit = covered(
        np.append(hit_starts, prev_bounds[0]),
        np.append(hit_ends, prev_bounds[1]),
        len(words.starts),
    )
    hit_starts, hit_ends = find_runs(is_hit, words.firsts)

    text_idx, window_idx = np.unique(np.stack([text_idx, window_idx]), axis=1)
    item_idx, item_offsets = flatten(windows.items.take(window_idx))
    text_idx, item_idx = np.unique(
        np.stack([text_idx[parent_indices(item_offsets)], item_idx]), axis=1
    )
    text_idx = np.append(text_idx, item_ids.value_parent_indices().to_numpy())
    matched_ids = pa.concat_arrays(
        [windows.item_ids.take(item_idx), item_ids.flatten()]
    ).take(np.argsort(text_idx))
    return to_struct_array(
        n_words=np.diff(words.firsts),
        n_hit=np.diff(lengths_to_offsets(is_hit)[words.firsts]),
        spans=to_span_lists(
            words.starts[hit_starts], words.ends[hit_ends - 1], offsets
        ),
        item_ids=lists(
            matched_ids, lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
        ),
    )
