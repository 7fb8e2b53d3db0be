"""Task-level operations on HyperLogLog sketches that are partitioned into stripes of registers.

A row holds one stripe of the sketches of one block of pages, compressed together because sketches start out nearly
empty and end up nearly equal. A low-cardinality stripe also keeps an explicit member list, so small counts are exact.
"""

import io
import math
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

STRIPES = 8
SKETCH_SCHEMA = "stripe long, block long, growing long, sketches binary, tally binary"

_LINKS_PER_STEP = 2**15
_MEMBERS_PER_MERGE = 2**22
_PAGE_BITS = 40
_PAGE_MASK = 2**_PAGE_BITS - 1
_ADDRESS_BITS = 26
_WEIGHTS = np.append(0, 0.5 ** np.arange(1, 64)).astype(np.float32)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SketchLayout(NamedTuple):
    """Page ``id`` belongs to block ``id % blocks`` and group ``id % groups``. A stripe has ``width`` registers."""

    groups: int
    blocks: int
    block_pages: int
    width: int

    @property
    def longest_list(self) -> int:
        """Maximum member list size per stripe. Keeps counts exact up to about a tenth of a sketch's register count."""
        return 8 + self.width // 8


def build_link_tile(layout: SketchLayout, links: pa.Table) -> pa.Table:
    """Pack the links from one block to one group into a single row, sorted by destination."""
    src = links["src"].to_numpy()
    dst = links["dst"].to_numpy()
    sorted_keys = np.sort(dst // layout.groups << _PAGE_BITS | src // layout.blocks)
    dst_deltas = np.diff(sorted_keys >> _PAGE_BITS, prepend=0)
    src_indices = sorted_keys & _PAGE_MASK
    packed = _pack(dst_deltas.astype(np.int32), src_indices.astype(np.int32))
    return (
        links.select(["group", "block"]).slice(0, 1).append_column("links", [[packed]])
    )


def init_sketches(layout: SketchLayout, stripes: range, pages: pa.Table) -> pa.Table:
    """Initialize the ``stripes`` of one block, with each sketch containing only its own page."""
    pages = pages.sort_by("id")
    ids = pages["id"].to_numpy()
    coupons = np.frombuffer(b"".join(pages["coupon"].to_pylist()), "<u4")
    register = coupons % (STRIPES * layout.width)
    rows = []
    for stripe in stripes:
        in_stripe = register // layout.width == stripe
        indices = ids[in_stripe] // layout.blocks
        registers = np.zeros((layout.block_pages, layout.width), np.uint8)
        registers[indices, register[in_stripe] % layout.width] = (
            coupons[in_stripe] >> _ADDRESS_BITS
        )
        counts = np.bincount(indices, minlength=layout.block_pages)
        rows.append(
            _build_sketch_row(
                stripe,
                pages["block"][0].as_py(),
                registers,
                counts > 0,
                counts,
                ids[in_stripe],
            )
        )
    return pa.Table.from_batches(rows)


def grow(
    layout: SketchLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Advance one stripe of one group by one hop, given each block's sketches and its links into the group."""
    state = None
    for row in (row for batch in batches for row in batch.to_pylist()):
        state = state or _Stripe(layout, row["stripe"], row["group"])
        if (row["stripe"], row["group"]) != (state.stripe, state.group):
            raise ValueError(
                "a task must get the sketches of one stripe and the links of one group"
            )
        state.receive(row["block"], row["sketches"], row["links"])
    if state:
        yield from state.rows()


def aggregate_ball_sizes(
    layout: SketchLayout, passes: int, pages: pa.Table, sketch_stats: pa.Table
) -> pa.Table:
    """Return one row for a block: each page's centrality, and the ``pairs`` ending in it within 1, 2, ... hops."""
    ids = pages["id"].to_numpy()
    in_degree = pages["in_degree"].to_numpy()
    filled, weights, counts = np.zeros((3, STRIPES, layout.block_pages))
    reach_counts = in_degree
    centrality = in_degree.astype(float)
    pairs = []
    for hops in range(passes + 1):
        for row in sketch_stats.filter(
            sketch_stats["hops"].to_numpy() == hops
        ).to_pylist():
            changed, *updates = _unpack(row["tally"])
            for stat, values in zip((filled, weights, counts), updates, strict=True):
                stat[row["stripe"], changed] = values
        if hops > 1:
            estimate = _estimate_cardinality(
                STRIPES * layout.width, filled.sum(axis=0), weights.sum(axis=0)
            )
            sizes = np.where(
                counts.min(axis=0) >= 0, counts.sum(axis=0), estimate
            ).astype(np.int64)
            delta = np.maximum(sizes[ids // layout.blocks] - 1 - reach_counts, 0)
            reach_counts = reach_counts + delta
            centrality = centrality + delta / hops
        pairs.append(reach_counts.sum())
    return pa.table(
        {
            "id": [ids],
            "in_degree": [in_degree],
            "centrality": [centrality],
            "pairs": [pairs[1:]],
        }
    )


class _Stripe:
    """One stripe of a group's sketches, with an array row per page. ``members`` holds packed (index, page id) keys."""

    def __init__(self, layout: SketchLayout, stripe: int, group: int):
        self.layout = layout
        self.stripe = stripe
        self.group = group
        self.own_blocks = layout.blocks // layout.groups
        num_pages = self.own_blocks * layout.block_pages
        self.registers = np.zeros((num_pages, layout.width), np.uint8)
        self.is_listed = np.ones(num_pages, bool)
        self.members = [np.empty(0, np.int64)]
        self.waiting = 0
        self.former_sums, self.former_counts = np.zeros((2, num_pages), np.int32)

    def receive(self, block: int, sketches: bytes, links: bytes) -> None:
        """Merge the changed sketches of ``block`` into their link targets. Also retain a block of this group."""
        registers, changed, counts, members = _unpack(sketches)
        lengths = np.maximum(counts, 0).astype(np.int64)
        if block % self.layout.groups == self.group:
            indices = self._lines(block)
            self.former_sums[indices], self.former_counts[indices] = (
                registers.sum(axis=1, dtype=np.int32),
                counts,
            )
            self.registers[indices] = np.maximum(self.registers[indices], registers)
            self.is_listed[indices[counts < 0]] = False
            self._enlist(np.repeat(indices, lengths), members)
        dst_deltas, src_indices = _unpack(links)
        dst_indices = np.cumsum(dst_deltas, dtype=np.int64)
        ends = np.cumsum(lengths)
        active = np.flatnonzero(changed[src_indices])
        for start in range(0, len(active), _LINKS_PER_STEP):
            chunk = active[start : start + _LINKS_PER_STEP]
            src, dst = src_indices[chunk], dst_indices[chunk]
            self._raise(dst, registers.take(src, axis=0))
            self.is_listed[dst[counts[src] < 0]] = False
            src = src[self.is_listed[dst]]
            dst = dst[self.is_listed[dst]]
            offsets = np.repeat(ends[src] - np.cumsum(lengths[src]), lengths[src])
            self._enlist(
                np.repeat(dst, lengths[src]), members[offsets + np.arange(len(offsets))]
            )

    def rows(self) -> Iterator[pa.RecordBatch]:
        """Yield a row for each block of the group. A page whose member list was dropped has a count of -1."""
        all_counts = self._merge_members()
        owners = ((self.members[0] >> _PAGE_BITS) % self.own_blocks).astype(np.int32)
        for owner, block in enumerate(
            range(self.group, self.layout.blocks, self.layout.groups)
        ):
            indices = self._lines(block)
            registers = self.registers[indices]
            counts = all_counts[indices]
            registers_changed = (
                registers.sum(axis=1, dtype=np.int32) > self.former_sums[indices]
            )
            changed = registers_changed | (counts != self.former_counts[indices])
            yield _build_sketch_row(
                self.stripe,
                block,
                registers,
                changed,
                counts,
                self.members[0][owners == owner] & _PAGE_MASK,
            )

    def _lines(self, block: int) -> np.ndarray:
        return np.arange(
            block // self.layout.groups, len(self.registers), self.own_blocks
        )

    def _raise(self, indices: np.ndarray, updates: np.ndarray) -> None:
        """Max-merge ``updates`` into the registers at sorted ``indices``. Tree reduction keeps hubs to a few steps."""
        starts = np.flatnonzero(np.diff(indices, prepend=-1))
        offsets = np.arange(len(indices)) - np.repeat(
            starts, np.diff(starts, append=len(indices))
        )
        stride = 1
        while len(right := np.flatnonzero(offsets & (2 * stride - 1) == stride)):
            updates[right - stride] = np.maximum(
                updates.take(right - stride, axis=0), updates.take(right, axis=0)
            )
            stride *= 2
        indices = indices[starts]
        self.registers[indices] = np.maximum(
            self.registers.take(indices, axis=0), updates.take(starts, axis=0)
        )

    def _enlist(self, indices: np.ndarray, page_ids: np.ndarray) -> None:
        self.members.append(indices << _PAGE_BITS | page_ids)
        self.waiting += len(page_ids)
        if self.waiting > _MEMBERS_PER_MERGE:
            self._merge_members()

    def _merge_members(self) -> np.ndarray:
        """Deduplicate members and drop lists over the size limit. Return each page's count, or -1 if dropped."""
        keys, self.members = np.concatenate(self.members), []
        keys.sort()
        keys = keys[np.diff(keys, prepend=-1) > 0]
        counts = np.bincount(keys >> _PAGE_BITS, minlength=len(self.is_listed))
        self.is_listed &= counts <= self.layout.longest_list
        self.members, self.waiting = [keys[np.repeat(self.is_listed, counts)]], 0
        return np.where(self.is_listed, counts, -1)


def _build_sketch_row(
    stripe: int,
    block: int,
    registers: np.ndarray,
    changed: np.ndarray,
    counts: np.ndarray,
    members: np.ndarray,
) -> pa.RecordBatch:
    """Build a ``SKETCH_SCHEMA`` row. ``tally`` holds the cardinality estimator's inputs for the changed sketches."""
    count_dtype = np.min_scalar_type(-2 * registers.shape[1])
    counts = counts.astype(count_dtype)
    updated = registers[changed]
    stats = _pack(
        changed,
        (updated > 0).sum(axis=1, dtype=count_dtype),
        _WEIGHTS[updated].sum(axis=1),
        counts[changed],
    )
    row = {
        "stripe": stripe,
        "block": block,
        "growing": len(updated),
        "sketches": _pack(registers, changed, counts, members),
    }
    return pa.RecordBatch.from_pylist([row | {"tally": stats}])


def _estimate_cardinality(
    num_registers: int, filled: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate cardinalities from the number of ``filled`` registers and their sum of 2^-value (Ertl, 2017)."""
    empty = 1 - np.maximum(filled, 1) / num_registers
    correction = empty.copy()
    for exponent in range(num_registers.bit_length() + 5):
        empty *= empty
        correction += empty * 2**exponent
    return np.rint(
        num_registers**2
        / (2 * math.log(2))
        / (num_registers * correction + weights * (1 + 1.079 / num_registers))
    )


def _pack(*arrays: np.ndarray) -> bytes:
    packed = pa.BufferOutputStream()
    with pa.CompressedOutputStream(packed, "zstd") as stream:
        for array in arrays:
            np.save(stream, array)
    return packed.getvalue().to_pybytes()


def _unpack(packed: bytes) -> Iterator[np.ndarray]:
    decompressed = pa.CompressedInputStream(pa.BufferReader(packed), "zstd").read()
    stream = io.BytesIO(decompressed)
    while stream.tell() < len(decompressed):
        yield np.load(stream)
