"""Exact maximum inner product search with a pivot-distance index (Jagadish et al., 2005).

An extra coordinate lifts all vectors onto a sphere, where a higher inner product means a smaller
distance. Vectors are keyed by their nearest pivot and their distance to it, and stored in key order
as annuli. By the triangle inequality, the gap between an annulus's radii and a query's distance to
the pivot is a lower bound on the query's distance to any vector in that annulus. Each query scans
annuli in order of increasing gap and stops when the bound rules out a better score.

Consecutive annuli are grouped into task-sized partitions called slabs. A query first searches the
slab containing its own key to get a score threshold, then only the slabs that can reach it. Pruning
depends on the data: most clustered vectors are skipped, whereas uniformly distributed
high-dimensional vectors require a full scan.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, expr, isnull

from propenso.llm.frames import (
    bounded_sample,
    repartition_and_sort,
    find_run_bounds,
    iter_key_groups,
    staged,
)
from propenso.llm.text import mix64

_ANNULUS_SCHEMA = "slab int, pivot long, inner double, outer double, rows binary"
_SLAB_PAYLOAD_SCHEMA = "slab int, rows binary"
_ANNULUS_ROWS = 256
_QUERY_BLOCK_SIZE = 1_024
_SAMPLE_ROWS_PER_RANGE = 16
_LLOYD_ITERATIONS = 8
# Relax distance bounds by this fraction of the vector norms, well above any rounding error.
_TOLERANCE = 1e-6


class IndexSpace(NamedTuple):
    """The index key space: vector dimension (`width`), squared sphere radius and lifted `pivots`.

    `cuts` are the key range boundaries. Each range is hash-partitioned by id into `parts` slabs.
    """

    width: int
    squared_radius: float
    pivots: np.ndarray
    cuts: np.ndarray
    parts: int

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Append the coordinate that puts each vector on the sphere."""
        residual = np.maximum(self.squared_radius - _squared_norms(vectors), 0)
        return np.column_stack([vectors, np.sqrt(residual)])

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Compute all point-to-pivot distances. A missing last coordinate is treated as 0."""
        products = points @ self.pivots[:, : points.shape[1]].T
        sq_distances = (
            _squared_norms(points)[:, None] + _squared_norms(self.pivots) - 2 * products
        )
        return np.sqrt(np.maximum(sq_distances, 0))

    def keys(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Build keys of nearest pivot, distance to it, and an id hash that salts equal vectors."""
        distances = self.distances(points)
        keys = np.empty(len(ids), [("pivot", "i8"), ("distance", "f8"), ("draw", "u8")])
        keys["pivot"], keys["distance"] = distances.argmin(axis=1), distances.min(
            axis=1
        )
        keys["draw"] = mix64(ids.astype(np.uint64))
        return keys

    def slabs(self, keys: np.ndarray) -> np.ndarray:
        """Return the slab id for each key."""
        bucket = (keys["draw"] % np.uint64(self.parts)).astype(np.int64)
        return np.searchsorted(self.cuts, keys) * self.parts + bucket

    def row_type(self) -> np.dtype:
        """Return the record dtype. Queries store their top-k cutoff in `floor` and `floor_id`."""
        vector_field = ("vector", "f8", (self.width,))
        return np.dtype(
            [("id", "i8"), vector_field, ("floor", "f8"), ("floor_id", "i8")]
        )

    def ceilings(self, queries: np.ndarray, rings: pa.Table) -> np.ndarray:
        """Compute an upper bound on each query's score within each ring."""
        pivot, inner, outer = (
            rings[name].to_numpy() for name in ("pivot", "inner", "outer")
        )
        dist = self.distances(queries)[:, pivot]
        sq_norms = _squared_norms(queries)[:, None]
        scale = sq_norms + self.squared_radius
        gaps = np.maximum(
            np.maximum(inner - dist, dist - outer) - _TOLERANCE * np.sqrt(scale), 0
        )
        return ((1 + _TOLERANCE) * scale - gaps**2) / 2


class PivotIndex(NamedTuple):
    """The stored annuli, plus `rings` with the min and max radius per key range and pivot."""

    space: IndexSpace
    annuli: DataFrame
    rings: pa.Table


def build_index(
    vectors: DataFrame,
    pivots: int = 64,
    slab_rows: int = 8_192,
    sample_rows: int = 16_384,
) -> PivotIndex:
    """Index every `embedding` by its `vec_id`, in slabs of about `slab_rows` vectors.

    Pivots and ranges are fitted to at most `sample_rows` vectors, which only affects performance.
    Rows with a null id or vector, or a null or non-finite component, are dropped. Short vectors are
    zero-padded, and identical rows are deduplicated.
    """
    valid_df = _filter_valid_vectors(vectors)
    count, width, squared_radius = valid_df.selectExpr(
        "count(*)",
        "greatest(max(size(embedding)), 1)",
        "coalesce(max(aggregate(embedding, 0D, (sum, x) -> sum + x * x)), 0D)",
    ).first()
    space = IndexSpace(width, squared_radius, np.zeros((1, width + 1)), np.empty(0), 1)
    sample = (
        bounded_sample(valid_df, "vec_id", sample_rows, count).toArrow().to_batches()
    )
    space = _fit_index_space(
        space,
        _concat_rows(_to_record_arrays(sample, space), space),
        pivots,
        -(-count // slab_rows),
    )

    def assign_slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _to_record_arrays(batches, space):
            yield _serialize_by_slab(
                rows, space.slabs(space.keys(space.lift(rows["vector"]), rows["id"]))
            )

    slabs_df = repartition_and_sort(
        valid_df.mapInArrow(assign_slabs, _SLAB_PAYLOAD_SCHEMA),
        "slab",
        _count_slabs(space),
    )
    annuli = staged(
        slabs_df.mapInArrow(
            lambda batches: _build_annuli(batches, space), _ANNULUS_SCHEMA
        )
    )
    rings = annuli.groupBy(expr(f"slab div {space.parts}").alias("range"), "pivot")
    rings = rings.agg(F.min("inner").alias("inner"), F.max("outer").alias("outer"))
    return PivotIndex(space, annuli, rings.toArrow().sort_by("range"))


def top_inner_products(
    index: PivotIndex, queries: DataFrame, k: int, skip_own: bool = True
) -> DataFrame:
    """Return up to `k` top matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Queries use the same schema and validity filter as the indexed rows. `skip_own` excludes the
    vector with the query's own id. Ties are broken by ascending `vec_id`. Scores are doubles, so
    they are exact for integers up to 2 ** 53. An empty index or query set returns no rows.
    """
    space, rings = index.space, index.rings

    def route_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _to_record_arrays(batches, space):
            yield _serialize_by_slab(
                rows, space.slabs(space.keys(rows["vector"], rows["id"]))
            )

    def route_by_bound(query_block: np.ndarray, _: tuple) -> Iterator[pa.RecordBatch]:
        is_candidate = (
            space.ceilings(query_block["vector"], rings)
            >= query_block["floor"][:, None]
        )
        ranges = rings["range"].to_numpy()
        for start, end in find_run_bounds(ranges):
            if payload := query_block[is_candidate[:, start:end].any(axis=1)].tobytes():
                for slab in ranges[start] * space.parts + np.arange(space.parts):
                    yield pa.record_batch(
                        {"slab": pa.array([slab], pa.int32()), "rows": [payload]}
                    )

    def emit_matches(query_block: np.ndarray, top_k: tuple) -> Iterator[pa.RecordBatch]:
        query_idx, ids, scores = top_k
        yield pa.record_batch(
            {"query_id": query_block["id"][query_idx], "vec_id": ids, "score": scores}
        )

    def run_search_pass(
        routed_df: DataFrame, handle_results: Callable, schema: str
    ) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, group in iter_key_groups(batches, "slab"):
                yield from search_slab_group(group)

        def search_slab_group(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slab = None
            for is_query, group in iter_key_groups(batches, "query"):
                if not is_query:
                    slab = pa.Table.from_batches(group)
                    continue
                for block in _iter_query_blocks(group, space):
                    yield from handle_results(
                        block, _search_slab(space, slab, block, k, skip_own)
                    )

        union_df = index.annuli.unionByName(routed_df, allowMissingColumns=True)
        union_df = union_df.withColumn("query", isnull("pivot"))
        return repartition_and_sort(
            union_df, "slab", _count_slabs(space), "query"
        ).mapInArrow(search_partition, schema)

    rerouted_df = run_search_pass(
        _filter_valid_vectors(queries).mapInArrow(route_by_key, _SLAB_PAYLOAD_SCHEMA),
        route_by_bound,
        _SLAB_PAYLOAD_SCHEMA,
    )
    matches = run_search_pass(
        rerouted_df, emit_matches, "query_id long, vec_id long, score double"
    )
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()


def _search_slab(
    space: IndexSpace,
    slab: pa.Table | None,
    queries: np.ndarray,
    k: int,
    skip_own: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a slab's top-k query indices, vector ids and scores. Updates cutoffs in place."""
    top_k = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    if slab is None:
        return top_k
    annuli = [
        np.frombuffer(payload.as_buffer(), space.row_type()) for payload in slab["rows"]
    ]
    upper_bounds = space.ceilings(queries["vector"], slab)
    ranks = np.argsort(np.argsort(-upper_bounds, axis=1), axis=1)
    # Each iteration doubles the number of annuli scanned per query, then tightens its cutoff.
    scan_limit = 0
    while (
        pending := (ranks >= scan_limit) & (upper_bounds >= queries["floor"][:, None])
    ).any():
        scan_limit = 2 * scan_limit + 1
        scan_mask = pending & (ranks < scan_limit)
        candidates = [top_k]
        for i in np.flatnonzero(scan_mask.any(axis=0)):
            query_idx = np.flatnonzero(scan_mask[:, i])
            active, ids = queries[query_idx], annuli[i]["id"]
            scores = active["vector"] @ annuli[i]["vector"].T
            cutoffs = active["floor"][:, None]
            cutoff_ids = active["floor_id"][:, None]
            is_candidate = (scores > cutoffs) | (
                (scores == cutoffs) & (ids <= cutoff_ids)
            )
            if skip_own:
                is_candidate &= ids != active["id"][:, None]
            rows, columns = np.nonzero(is_candidate)
            candidates.append((query_idx[rows], ids[columns], scores[rows, columns]))
        top_k = _keep_top_k(candidates, queries, k)
    # Another slab may round the same score differently, so lower the cutoff slightly unless it
    # is an integer.
    inexact = queries["floor"] != np.floor(queries["floor"])
    margin = 1e-12 * np.sqrt(_squared_norms(queries["vector"]) * space.squared_radius)
    queries["floor"] -= inexact * margin
    return top_k


def _keep_top_k(candidates: list[tuple], queries: np.ndarray, k: int) -> tuple:
    query_idx, ids, scores = map(np.concatenate, zip(*candidates))
    order = np.lexsort([ids, -scores, query_idx])
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    kth = order[ranks == k - 1]
    top_k = order[ranks < k]
    queries["floor"][query_idx[kth]], queries["floor_id"][query_idx[kth]] = (
        scores[kth],
        ids[kth],
    )
    return query_idx[top_k], ids[top_k], scores[top_k]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>)"
    )
    return typed.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    )


def _fit_index_space(
    space: IndexSpace, sample: np.ndarray, pivots: int, n_slabs: int
) -> IndexSpace:
    """Fit the pivots with k-means and split the sample's keys into equal-frequency ranges."""
    points = space.lift(sample["vector"])
    if len(points):
        space = space._replace(pivots=np.unique(points[:pivots], axis=0))
        for _ in range(_LLOYD_ITERATIONS):
            nearest = space.distances(points).argmin(axis=1)
            centroids = [
                points[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)
            ]
            space = space._replace(pivots=np.array(centroids))
    n_ranges = max(min(n_slabs, len(points) // _SAMPLE_ROWS_PER_RANGE), 1)
    bounds = np.sort(space.keys(points, sample["id"]))[
        np.arange(1, n_ranges) * len(points) // n_ranges
    ]
    return space._replace(cuts=bounds, parts=max(-(-n_slabs // n_ranges), 1))


def _build_annuli(
    batches: Iterator[pa.RecordBatch], space: IndexSpace
) -> Iterator[pa.RecordBatch]:
    for slab, slab_batches in iter_key_groups(batches, "slab"):
        rows = _concat_rows(_deserialize_rows(slab_batches, space), space)
        rows = np.unique(rows.view(f"V{rows.itemsize}")).view(rows.dtype)
        keys = space.keys(space.lift(rows["vector"]), rows["id"])
        order = np.lexsort([keys["draw"], keys["distance"], keys["pivot"]])
        rows, keys = rows[order], keys[order]
        bounds = [
            (offset, min(offset + _ANNULUS_ROWS, end))
            for start, end in find_run_bounds(keys["pivot"])
            for offset in range(start, end, _ANNULUS_ROWS)
        ]
        starts, ends = np.array(bounds).T
        yield pa.record_batch(
            {
                "slab": np.full(len(bounds), slab, np.int32),
                "pivot": keys["pivot"][starts],
                "inner": keys["distance"][starts],
                "outer": keys["distance"][ends - 1],
                "rows": [rows[start:end].tobytes() for start, end in bounds],
            }
        )


def _to_record_arrays(
    batches: Iterable[pa.RecordBatch], space: IndexSpace
) -> Iterator[np.ndarray]:
    for batch in filter(len, batches):
        lengths = batch["embedding"].value_lengths().to_numpy()
        has_value = np.arange(max(lengths.max(), space.width)) < lengths[:, None]
        vectors = np.zeros(has_value.shape)
        vectors[has_value] = batch["embedding"].flatten().to_numpy()
        rows = np.empty(len(batch), space.row_type())
        rows["id"], rows["vector"] = (
            batch["vec_id"].to_numpy(),
            vectors[:, : space.width],
        )
        rows["floor"], rows["floor_id"] = -np.inf, 0
        yield rows


def _deserialize_rows(
    batches: Iterable[pa.RecordBatch], space: IndexSpace
) -> Iterator[np.ndarray]:
    for batch in batches:
        yield np.frombuffer(b"".join(batch["rows"].to_pylist()), space.row_type())


def _concat_rows(arrays: Iterable[np.ndarray], space: IndexSpace) -> np.ndarray:
    return np.concatenate([np.empty(0, space.row_type()), *arrays])


def _iter_query_blocks(
    batches: Iterable[pa.RecordBatch], space: IndexSpace
) -> Iterator[np.ndarray]:
    for rows in _deserialize_rows(batches, space):
        for offset in range(0, len(rows), _QUERY_BLOCK_SIZE):
            yield rows[offset : offset + _QUERY_BLOCK_SIZE].copy()


def _serialize_by_slab(rows: np.ndarray, slabs: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(slabs, kind="stable")
    rows, slabs = rows[order], slabs[order].astype(np.int32)
    bounds = find_run_bounds(slabs)
    payloads = [rows[start:end].tobytes() for start, end in bounds]
    return pa.record_batch(
        {"slab": slabs[[start for start, _ in bounds]], "rows": payloads}
    )


def _count_slabs(space: IndexSpace) -> int:
    return (len(space.cuts) + 1) * space.parts


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
