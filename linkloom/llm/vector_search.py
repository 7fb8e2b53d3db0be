"""Exact top-k inner product search over a pivot-distance index (based on iDistance; Jagadish et al., 2005).

Vectors are sorted by nearest pivot and distance to that pivot, then partitioned into *rings* of bounded size, which
each task subdivides into *annuli*. The triangle inequality gives an upper bound on the score of any vector in a ring
or annulus. A query first scans its *home* ring (the one it falls into), then only the rings whose upper bound is at
least its k-th best score. Neither vectors nor queries are collected or broadcast.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from linkloom.llm.arrays import flatten, lists, to_struct_array
from linkloom.llm.columns import map_chunks, with_struct_fields
from linkloom.llm.training import bounded_sample
from linkloom.operators.ordering import top_rows
from linkloom.operators.placement import choose_join_strategy
from linkloom.sources.scratch import materialize, materialize_with_count

_LONG_LIMIT = 2**63
_KMEANS_ITERATIONS = 8
# Tolerance for floating-point rounding in the score bounds, relative to the magnitude of their terms.
_BOUND_TOLERANCE = 1e-6

_RING_COLUMNS = ["pivot", "ring"]
_QUERY_COLUMNS = ["query_id", "query_key"]
_HITS_SCHEMA = "query_id long, query_key long, vec_id long, score long"


def quantise(embedding: str, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, non-finite or overflows a long."""
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    in_range = forall(
        scaled, lambda x: coalesce(F.abs(x) < float(_LONG_LIMIT), lit(False))
    )
    return when(in_range, transform(scaled, lambda x: floor(x)))


@dataclass(frozen=True)
class PivotIndex:
    """An index of integer vectors, sorted by nearest pivot and distance to that pivot.

    Attributes:
        pivots: matrix with one pivot per row.
        rows: ``(vec_id, vector, pivot, distance, length, ring)``.
        rings: ``(pivot, ring, inner, outer, longest)``: each ring's radii and maximum vector norm.
    """

    pivots: np.ndarray
    rows: DataFrame
    rings: DataFrame
    ring_count: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = 64,
        sample_size: int = 4096,
        ring_rows: int = 8192,
    ) -> "PivotIndex":
        """Index every ``(vec_id, vector)`` row. Pivots are k-means centroids of ``sample_size`` distinct vectors.

        Rows with a null id, vector or component are dropped, and other columns are ignored. Duplicate rows remain
        separate candidates. Shorter vectors are treated as zero-padded. Each ring has at most ``ring_rows`` rows,
        even if many vectors are identical. Empty input produces an index that returns no results.
        """
        vectors = _filter_valid_vectors(vectors, "vec_id")
        sample = bounded_sample(
            vectors.select("vector"), "vector", sample_size
        ).distinct()
        sample = sample.withColumn("draw", xxhash64("vector")).toArrow().sort_by("draw")
        centroids = _fit_kmeans(
            _to_matrix(sample["vector"].combine_chunks()).astype(float), pivots
        )
        keys = map_chunks(
            partial(_assign_nearest_pivots, pivots=centroids),
            col("vector"),
            "pivot int, distance double, length double",
        )
        sort_columns = ["pivot", "distance", "vec_id"]
        sorted_vectors = (
            with_struct_fields(vectors, keys)
            .repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
        )
        rows = materialize(
            sorted_vectors.withColumn(
                "ring", expr(f"monotonically_increasing_id() div {ring_rows}")
            )
        )
        ring_stats = [
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("length").alias("longest"),
        ]
        return cls(
            centroids,
            rows,
            *materialize_with_count(rows.groupBy(_RING_COLUMNS).agg(*ring_stats)),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        query_block: int = 2048,
        annulus_rows: int = 256,
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` inner products of each ``(query_id, vector)``.

        Ties are broken by smallest id, and rows with the query's own id are excluded. A query with fewer than ``k``
        candidates returns all of them. Queries are validated and padded like indexed rows, but also deduplicated.
        Scores are clamped to the range of a long. Each task holds one ring and about ``query_block`` queries.
        """
        queries = (
            _filter_valid_vectors(queries, "query_id")
            .distinct()
            .withColumn("query_key", xxhash64("vector"))
        )
        metrics_schema = (
            "length double, views array<struct<distance: double, product: double>>"
        )
        with_metrics = with_struct_fields(
            queries,
            map_chunks(
                partial(_build_pivot_metric_structs, pivots=self.pivots),
                col("vector"),
                metrics_schema,
            ),
        )
        queries, query_count = materialize_with_count(with_metrics)
        num_blocks = math.ceil(query_count / query_block) or 1
        queries = queries.withColumn(
            "block", pmod(xxhash64(*_QUERY_COLUMNS), lit(num_blocks)).cast("int")
        )
        rings = self._rings_by_block(num_blocks)
        base_columns = [*_QUERY_COLUMNS, "block", "vector", "length"]
        scan = partial(self._scan, k=k, annulus_rows=annulus_rows)

        nearest_pivot = (array_position("views", array_min("views")) - 1).cast("int")
        with_pivot = queries.select(
            *base_columns,
            nearest_pivot.alias("pivot"),
            inline(array(array_min("views"))),
        )
        gap = greatest(col("inner") - col("distance"), col("distance") - col("outer"))
        home_probes = materialize(
            top_rows(
                with_pivot.join(rings, ["pivot", "block"]),
                1,
                [gap, "ring"],
                _QUERY_COLUMNS,
            )
        )
        initial_hits = materialize(
            scan(home_probes.withColumn("floor", lit(-_LONG_LIMIT)))
        )

        threshold = when(count("*") >= k, F.min("score")).otherwise(-_LONG_LIMIT)
        thresholds = initial_hits.groupBy(_QUERY_COLUMNS).agg(threshold.alias("floor"))
        query_state = home_probes.select(
            *_QUERY_COLUMNS, struct(*_RING_COLUMNS).alias("home")
        ).join(thresholds, _QUERY_COLUMNS, "left")
        candidate_probes = (
            queries.join(query_state, _QUERY_COLUMNS)
            .withColumn("floor", coalesce("floor", lit(-_LONG_LIMIT)))
            .select(
                *base_columns,
                "home",
                "floor",
                posexplode("views").alias("pivot", "view"),
            )
            .select(*base_columns, "home", "floor", "pivot", "view.*")
            .join(rings, ["pivot", "block"])
        )
        bound_args = map(
            col, ("length", "distance", "product", "inner", "outer", "longest")
        )
        should_scan = (struct(*_RING_COLUMNS) != col("home")) & (
            _score_upper_bound(*bound_args, _column_maximum) >= col("floor")
        )
        top_hits = top_rows(
            initial_hits.unionByName(scan(candidate_probes.where(should_scan))),
            k,
            [desc("score"), "vec_id"],
            _QUERY_COLUMNS,
        )
        return top_hits.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )

    def _rings_by_block(self, num_blocks: int) -> DataFrame:
        """Replicate ring statistics for each query block. Pivot alone is a skewed, low-cardinality join key."""
        replicated_rings = self.rings.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        return choose_join_strategy(self.ring_count * num_blocks)(replicated_rings)

    def _scan(self, probes: DataFrame, k: int, annulus_rows: int) -> DataFrame:
        """Return the top hits for each (query, ring) probe. A ring is replicated to every block that probes it."""
        group_keys = [*_RING_COLUMNS, "block"]
        probes = probes.select(
            *group_keys,
            *_QUERY_COLUMNS,
            "vector",
            "length",
            "distance",
            "product",
            "floor",
        )
        rows = self.rows.join(
            materialize(probes.select(group_keys).distinct()), _RING_COLUMNS
        )
        return (
            rows.groupBy(group_keys)
            .cogroup(probes.groupBy(group_keys))
            .applyInArrow(
                lambda ring, ring_probes: _search_ring(
                    ring, ring_probes, k, annulus_rows
                ),
                _HITS_SCHEMA,
            )
        )


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    is_valid = col(id_column).isNotNull() & forall(
        "vector", lambda component: component.isNotNull()
    )
    return df.where(is_valid).select(
        col(id_column).cast("long"), col("vector").cast("array<long>")
    )


def _score_upper_bound(
    norm, distance, product, inner, outer, max_norm, max_fn: Callable
):
    """Return an upper bound on a query's score between two radii of a pivot. Accepts Spark columns or NumPy arrays.

    ``norm`` is the query's norm; ``distance`` and ``product`` are its distance to and inner product with the pivot.
    By the triangle inequality it is at least ``gap`` from any vector in range, and
    ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``. The score is also bounded by ``product + norm * outer``.
    """
    gap = max_fn(max_fn(inner - distance, distance - outer), 0.0)
    distance_bound = (norm**2 + max_norm**2 - gap**2) / 2
    pivot_bound = product + norm * outer
    tolerance = _BOUND_TOLERANCE * (norm + max_norm + distance + outer) ** 2
    return max_fn(
        tolerance - max_fn(-distance_bound, -pivot_bound), -float(_LONG_LIMIT)
    )


def _column_maximum(one: Column, other: Column | float) -> Column:
    return greatest(one, lit(other))


def _search_ring(
    ring: pa.Table, probes: pa.Table, k: int, annulus_rows: int
) -> pa.Table:
    """Scan outwards, then inwards, from each query's annulus, pruning annuli that cannot improve its top ``k``."""
    ring = ring.sort_by("distance")
    vectors = _to_matrix(ring["vector"].combine_chunks())
    queries = _to_matrix(probes["vector"].combine_chunks())
    ids = ring["vec_id"].to_numpy()
    radii = ring["distance"].to_numpy()
    offsets = np.arange(0, len(ring), annulus_rows)
    query_metrics = [
        probes[name].to_numpy()[:, None] for name in ("length", "distance", "product")
    ]
    annulus_stats = [
        radii[offsets],
        np.maximum.reduceat(radii, offsets),
        np.maximum.reduceat(ring["length"].to_numpy(), offsets),
    ]
    upper_bounds = _score_upper_bound(*query_metrics, *annulus_stats, np.maximum)
    thresholds = probes["floor"].to_numpy().copy()
    query_ids = probes["query_id"].to_numpy()
    hits = np.zeros((3, 0), np.int64)
    for annulus, query_mask in _iter_annuli(
        np.searchsorted(radii[offsets[1:]], probes["distance"].to_numpy()), len(offsets)
    ):
        active = np.flatnonzero(query_mask & (upper_bounds[:, annulus] >= thresholds))
        if not active.size:
            continue
        rows = slice(offsets[annulus], offsets[annulus] + annulus_rows)
        scores = _inner_products(queries[active], vectors[rows])
        query_idx, row_idx = np.nonzero(
            (scores >= thresholds[active, None])
            & (ids[rows] != query_ids[active, None])
        )
        hits = np.hstack(
            [hits, [active[query_idx], ids[rows][row_idx], scores[query_idx, row_idx]]]
        )
        hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
        rank = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
        thresholds[hits[0, rank == k - 1]] = hits[2, rank == k - 1]
        hits = hits[:, rank < k]
    return (
        probes.select(_QUERY_COLUMNS)
        .take(hits[0])
        .append_column("vec_id", [hits[1]])
        .append_column("score", [hits[2]])
    )


def _iter_annuli(
    start_annuli: np.ndarray, num_annuli: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(annulus, query_mask)`` for an outward sweep from ``start_annuli``, then for an inward sweep."""
    yield from ((annulus, start_annuli <= annulus) for annulus in range(num_annuli))
    yield from (
        (annulus, start_annuli > annulus) for annulus in reversed(range(num_annuli))
    )


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using floats if every sum fits in 53 bits and Python integers otherwise."""
    dim = min(queries.shape[1], vectors.shape[1])
    left = queries[:, :dim].astype(float)
    right = vectors[:, :dim].astype(float)
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * dim < 2**53:
        return (left @ right.T).astype(np.int64)
    exact = queries[:, :dim].astype(object) @ vectors[:, :dim].astype(object).T
    return np.clip(exact, -_LONG_LIMIT, _LONG_LIMIT - 1).astype(np.int64)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    values, offsets = flatten(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _compute_pivot_metrics(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's norm, and its distance to and inner product with every pivot."""
    dim = min(points.shape[1], pivots.shape[1])
    squared_norms = (points**2).sum(axis=1)
    products = points[:, :dim] @ pivots[:, :dim].T
    distances = np.sqrt(
        np.maximum(squared_norms[:, None] + (pivots**2).sum(axis=1) - 2 * products, 0)
    )
    return np.sqrt(squared_norms), distances, products


def _assign_nearest_pivots(vectors: pa.Array, pivots: np.ndarray) -> pa.Array:
    norms, distances, _ = _compute_pivot_metrics(
        _to_matrix(vectors).astype(float), pivots
    )
    return to_struct_array(
        pivot=distances.argmin(axis=1).astype(np.int32),
        distance=distances.min(axis=1),
        length=norms,
    )


def _build_pivot_metric_structs(vectors: pa.Array, pivots: np.ndarray) -> pa.Array:
    norms, distances, products = _compute_pivot_metrics(
        _to_matrix(vectors).astype(float), pivots
    )
    pivot_metrics = to_struct_array(
        distance=distances.ravel(), product=products.ravel()
    )
    return to_struct_array(
        length=norms,
        views=lists(pivot_metrics, np.arange(len(vectors) + 1) * len(pivots)),
    )


def _fit_kmeans(points: np.ndarray, most: int) -> np.ndarray:
    if not len(points):
        return np.zeros((1, 0))
    centroids = points[:most]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _compute_pivot_metrics(points, centroids)[1].argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centroids
