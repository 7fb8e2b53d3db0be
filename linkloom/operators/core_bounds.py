"""Compute core numbers by iteratively lowering each page's bound to the h-index of its neighbours' bounds.

Each page keeps a histogram of its neighbours' bounds, with at most 2 sqrt(E) bins, so an iteration sends only the
bounds that changed. Pages are partitioned into groups of bounded size, and each group's bounds and histograms are
serialized into a single row between iterations.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, zeroifnull

from linkloom.operators.blocks import LinkBlocks
from linkloom.operators.placement import choose_join_strategy, tasks_for
from linkloom.sources.scratch import IterationState, shuffles_freed

NEIGHBOURS_PER_TASK = 2**22

_ENTRIES_PER_MERGE = 2**21
_LEVEL_BITS = 32
_LEVEL_MASK = 2**_LEVEL_BITS - 1
_UPDATE_COLUMNS = ["id", "bound", "previous"]
_STATE_SCHEMA = "id long, bound long, previous long, group int, packed binary"

# (keys, neighbour counts). Each key packs a page's index within its group and a bound level.
_Histogram = tuple[np.ndarray, np.ndarray]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_core_bounds(blocks: LinkBlocks, num_pages: int) -> DataFrame:
    """Return the converged ``(id, bound)`` rows. ``blocks`` holds the adjacency lists for ids below ``num_pages``.

    Later updates can never go below the lowest bound set in an iteration, so histogram entries at or below that floor
    are dropped. This keeps the state small in the iterations that resolve the densest cores.
    """
    initial = blocks.rows.groupBy("id").agg(F.sum(size("targets")).alias("bound"))
    initial = initial.selectExpr(
        "*", "0L AS previous", "int(NULL) AS group", "binary(NULL) AS packed"
    )
    state = IterationState(
        initial,
        changes=count("id"),
        floor=F.min("bound"),
        total=zeroifnull(F.sum("bound")),
    )
    groups = tasks_for(
        initial, num_pages + state.measured["total"], NEIGHBOURS_PER_TASK
    )
    pages_per_group = math.ceil(num_pages / groups)
    while change_count := state.measured["changes"]:
        updates = blocks.send(
            state.rows.select(_UPDATE_COLUMNS).dropna(),
            choose_join_strategy(change_count),
        ).select(_UPDATE_COLUMNS)
        packed_state = state.rows.select("group", "packed").dropna()
        combined = updates.withColumn(
            "group", (col("id") % groups).cast("int")
        ).unionByName(packed_state, allowMissingColumns=True)
        tighten = partial(
            _tighten_bounds, groups, pages_per_group, state.measured["floor"]
        )
        with shuffles_freed(initial.sparkSession):
            state.advance(
                combined.repartitionById(groups, "group").mapInArrow(
                    tighten, _STATE_SCHEMA
                )
            )
    return state.rows.select("group", "packed").mapInArrow(
        partial(_unpack_bounds, groups, pages_per_group), "id long, bound long"
    )


def _tighten_bounds(
    groups: int, lines: int, floor: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Update the histograms of one group of ``lines`` pages. Yields a row per lowered bound, then the packed state."""
    group = None
    bounds = None
    message_counts = np.zeros(lines, np.int64)
    histograms = []
    pending_entries = 0
    for batch in batches:
        group = batch["group"][0].as_py()
        for packed in batch["packed"].drop_null():
            bounds, histogram = np.split(
                np.frombuffer(packed.as_py(), np.int64), [lines]
            )
            histograms.append(tuple(np.split(histogram, 2)))
        page_ids, bound, previous = (
            batch[name].drop_null().to_numpy() for name in _UPDATE_COLUMNS
        )
        key_prefixes = page_ids // groups << _LEVEL_BITS
        ones = np.ones(len(page_ids), np.int64)
        np.add.at(message_counts, page_ids // groups, ones)
        histograms += [(key_prefixes | bound, ones), (key_prefixes | previous, -ones)]
        if (
            pending_entries := pending_entries + 2 * len(page_ids)
        ) > _ENTRIES_PER_MERGE:
            histograms = [_merge_histograms(histograms, floor, bounds)]
            pending_entries = 0
    if group is None:
        return
    # In the first iteration every neighbour sends a message, so a page's message count is its initial bound.
    bounds = message_counts if bounds is None else bounds
    keys, counts = _merge_histograms(histograms, floor, bounds)
    page_indices = keys >> _LEVEL_BITS
    cumulative_counts = np.cumsum(counts)
    at_or_above = (
        cumulative_counts[np.cumsum(np.bincount(page_indices))[page_indices] - 1]
        - cumulative_counts
        + counts
    )
    new_bounds = np.minimum(bounds, floor)
    np.maximum.at(new_bounds, page_indices, np.minimum(keys & _LEVEL_MASK, at_or_above))
    changed = np.flatnonzero(new_bounds < bounds)
    updates = dict(
        zip(
            _UPDATE_COLUMNS,
            (changed * groups + group, new_bounds[changed], bounds[changed]),
            strict=True,
        )
    )
    null_columns = {
        "group": pa.nulls(len(changed), pa.int32()),
        "packed": pa.nulls(len(changed), pa.binary()),
    }
    yield (update_batch := pa.record_batch(updates | null_columns))
    state_row = {
        "group": group,
        "packed": np.concatenate([new_bounds, keys, counts]).tobytes(),
    }
    yield pa.RecordBatch.from_pylist([state_row], update_batch.schema)


def _merge_histograms(
    histograms: list[_Histogram], floor: int, bounds: np.ndarray | None
) -> _Histogram:
    """Sum the histogram entries above ``floor``, sorted by key. Levels are capped at each page's own bound."""
    keys, counts = map(np.concatenate, zip(*histograms, strict=True))
    if bounds is not None:
        keys = np.minimum(keys, keys & ~_LEVEL_MASK | bounds[keys >> _LEVEL_BITS])
    order = np.flatnonzero(keys & _LEVEL_MASK > floor)
    order = order[np.argsort(keys[order], kind="stable")]
    run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    sums = np.add.reduceat(counts[order], run_starts)
    return keys[order[run_starts]][sums != 0], sums[sums != 0]


def _unpack_bounds(
    groups: int, lines: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group, packed in zip(
            batch["group"].to_pylist(), batch["packed"], strict=True
        ):
            bounds = np.frombuffer(packed.as_py(), np.int64, lines)
            yield pa.record_batch(
                {
                    "id": np.flatnonzero(bounds) * groups + group,
                    "bound": bounds[bounds > 0],
                }
            )
