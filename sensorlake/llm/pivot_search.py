"""Exact top-k inner-product search on a pivot-distance index (based on Jagadish et al., 2005).

Vectors are keyed and sorted by their nearest pivot and their distance to it, so consecutive vectors
form an annulus around a pivot. By the triangle inequality, the distance from a query to an annulus
is a lower bound on its distance to any vector in it, which bounds the score. Each query first
searches the annulus that contains it. The k-th score found there determines the search range around
each pivot, and annuli in that range are scanned nearest first until none can improve the result.

The index is stored in *segments* and queries are batched into *blocks*, both of bounded size. A
block is joined only with the segments that overlap the search range of its queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.session import checkpoint, register_pickle_by_value, shuffle_partitions
from sensorlake.skew.ordering import top_n_per_key

register_pickle_by_value(__name__)

NO_SCORE = -(2**63) + 1
_MAX_SQUARED_NORM = 2.0**62
_MAX_EXACT_DOUBLE = 2.0**53
# Relative tolerance used to widen bounds, far larger than any floating-point rounding error.
_TOLERANCE = 1e-9
_KMEANS_ITERATIONS = 8
_KEYED_SCHEMA = (
    "row long, id long, pivot long, distance double, vector binary, floor long"
)
_BLOCK_SCHEMA = "pivot long, inner double, outer double, rows binary"
_RESULT_SCHEMA = "row long, query_id long, id long, score long"


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is non-finite or too large."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < _MAX_SQUARED_NORM, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed_df = vectors.select(
        F.col("id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.where(F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with ``width`` columns.

    Components beyond ``width`` are dropped, as they would only be multiplied by zeros.
    """
    vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1)


def _find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return (_norms(pivots) ** 2 - 2 * vectors.astype(float) @ pivots.T).argmin(axis=1)


def _choose_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Return the sample's cluster centroids after a few k-means iterations."""
    _, unique_indices = np.unique(sample, axis=0, return_index=True)
    pivots = sample[np.sort(unique_indices)[:num_pivots]].astype(float)
    for _ in range(_KMEANS_ITERATIONS):
        pivot_ids = _find_nearest_pivots(sample, pivots)
        pivots = np.array(
            [
                sample[pivot_ids == pivot_id].mean(axis=0)
                for pivot_id in np.unique(pivot_ids)
            ]
        )
    return pivots


def _assign_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add a unique ``row`` id, the nearest ``pivot`` and the ``distance`` to it for each vector."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_padded_matrix(batch["vector"], pivots.shape[1])
            pivot_ids = _find_nearest_pivots(matrix, pivots)
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "id": batch["id"],
                    "pivot": pivot_ids,
                    "distance": _norms(matrix - pivots[pivot_ids]),
                    "vector": [vector.tobytes() for vector in matrix],
                    "floor": np.full(len(batch), NO_SCORE),
                }
            )

    with_row_ids = vectors.withColumn("row", F.monotonically_increasing_id())
    return checkpoint(with_row_ids.mapInArrow(compute_keys, _KEYED_SCHEMA))


def record_dtype(width: int) -> np.dtype:
    """Return the dtype of a keyed vector. ``floor`` is a lower bound on a query's k-th best score."""
    int_fields = [(name, "<i8") for name in ("row", "id", "pivot", "floor")]
    return np.dtype([*int_fields, ("distance", "<f8"), ("vector", "<i8", (width,))])


def _pack_into_blocks(
    keyed_df: DataFrame, width: int, block_size: int, per_pivot: bool
) -> DataFrame:
    """Sort by key and pack up to ``block_size`` consecutive vectors into each uniquely numbered row."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = np.zeros(len(batch), record_dtype(width))
            for name in records.dtype.names[:-1]:
                records[name] = batch[name]
            vector_bytes = b"".join(batch["vector"].to_pylist())
            records["vector"] = np.frombuffer(vector_bytes, np.int64).reshape(-1, width)
            split_indices = (
                np.flatnonzero(np.diff(records["pivot"])) + 1 if per_pivot else []
            )
            for group in np.split(records, split_indices):
                for block in np.array_split(group, -(-len(group) // block_size)):
                    radii = {
                        "inner": block["distance"][0],
                        "outer": block["distance"][-1],
                    }
                    row = {"pivot": block["pivot"][0], **radii, "rows": block.tobytes()}
                    yield pa.RecordBatch.from_pylist([row])

    blocks = keyed_df.orderBy("pivot", "distance", "row").mapInArrow(
        serialize_blocks, _BLOCK_SCHEMA
    )
    return checkpoint(blocks.withColumn("number", F.monotonically_increasing_id()))


class _SearchBounds:
    """Per-query bounds on the distance from a pivot at which a vector can reach a minimum score."""

    def __init__(self, queries: np.ndarray, pivot: np.ndarray):
        self.distance = _norms(queries - pivot)
        self._norm = _norms(queries)
        self._towards_pivot = queries @ pivot
        self._pivot_norm = np.linalg.norm(pivot)

    def radii(
        self, min_score: np.ndarray, max_norm: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the inner and outer radii enclosing all vectors that score at least ``min_score``.

        Assumes norms of at most ``max_norm``. Such a vector x lies within
        sqrt(|q|^2 + |x|^2 - 2 * min_score) of the query q, so their distances to the pivot p differ
        by at most that much. In addition, dot(q, x) <= dot(q, p) + |q| * |x - p|.
        """
        min_score = (
            min_score - _TOLERANCE * (1 + self._norm + max_norm + self._pivot_norm) ** 2
        )
        squared_radius = self._norm**2 + max_norm**2 - 2 * min_score
        radius = np.where(squared_radius < 0, -np.inf, np.sqrt(np.abs(squared_radius)))
        min_distance = (min_score - self._towards_pivot) / np.maximum(self._norm, 1)
        return np.maximum(self.distance - radius, min_distance), self.distance + radius


def _update_top_k(
    top_k: tuple[np.ndarray, np.ndarray],
    query_indices: np.ndarray,
    queries: np.ndarray,
    annulus: np.ndarray,
) -> None:
    """Merge an annulus into the top-k scores and ids of the queries at ``query_indices``, in place."""
    top_scores, top_ids = top_k
    k = top_scores.shape[1]
    annulus = annulus[np.argsort(annulus["id"])]
    query_vectors = queries["vector"][query_indices]
    candidates = annulus["vector"]
    if _norms(query_vectors).max() * _norms(candidates).max() < _MAX_EXACT_DOUBLE / 2:
        query_vectors = query_vectors.astype(float)
        candidates = candidates.astype(float)
    scores = (query_vectors @ candidates.T).astype(np.int64)
    scores[queries["id"][query_indices, None] == annulus["id"]] = NO_SCORE

    min_scores = np.maximum(
        top_scores[query_indices, -1], queries["floor"][query_indices]
    )
    can_improve = scores.max(axis=1) >= min_scores
    query_indices, scores = query_indices[can_improve], scores[can_improve]
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    scores = np.hstack(
        [top_scores[query_indices], np.take_along_axis(scores, top_indices, 1)]
    )
    ids = np.hstack([top_ids[query_indices], annulus["id"][top_indices]])
    order = np.lexsort((ids, -scores))[:, :k]
    top_scores[query_indices], top_ids[query_indices] = (
        np.take_along_axis(x, order, 1) for x in (scores, ids)
    )


def search_segment(
    queries: np.ndarray,
    segment: np.ndarray,
    pivot: np.ndarray,
    k: int,
    annulus_rows: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's top-k scores and ids in a segment, and the number of scores computed."""
    top_k = np.full((len(queries), k), NO_SCORE), np.zeros((len(queries), k), np.int64)
    bounds = _SearchBounds(queries["vector"], pivot)
    annuli = np.array_split(segment, -(-len(segment) // annulus_rows))
    median_distance = np.median(bounds.distance)
    num_scored = 0
    for annulus in sorted(
        annuli, key=lambda rows: np.abs(rows["distance"] - median_distance).min()
    ):
        min_scores = np.maximum(top_k[0][:, -1], queries["floor"])
        inner, outer = bounds.radii(min_scores, _norms(annulus["vector"]).max())
        min_distance, max_distance = annulus["distance"][[0, -1]]
        query_indices = np.flatnonzero(
            (inner <= max_distance) & (outer >= min_distance)
        )
        if len(query_indices):
            _update_top_k(top_k, query_indices, queries, annulus)
        num_scored += len(query_indices) * len(annulus)
    return *top_k, num_scored


def _compute_search_ranges(
    blocks: Iterator[pa.RecordBatch], pivots: np.ndarray, max_norm: float, expand: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the distance range to search for each query block and pivot, skipping empty ranges."""
    for block in (row for batch in blocks for row in batch.to_struct_array()):
        queries = np.frombuffer(
            block["queries"].as_buffer(), record_dtype(pivots.shape[1])
        )
        ranges = []
        for pivot_id, pivot in enumerate(pivots):
            low = high = queries["distance"][queries["pivot"] == pivot_id]
            if expand:
                low, high = _SearchBounds(queries["vector"], pivot).radii(
                    queries["floor"], max_norm
                )
            if (has_range := low <= high).any():
                bounds = {"low": low[has_range].min(), "high": high[has_range].max()}
                ranges.append(
                    {"block": block["block"].as_py(), "pivot": pivot_id, **bounds}
                )
        if ranges:
            yield pa.RecordBatch.from_pylist(ranges)


def _scan(
    pairs: Iterator[pa.RecordBatch], pivots: np.ndarray, k: int, annulus_rows: int
) -> Iterator[pa.RecordBatch]:
    """Search each (block, segment) pair, yielding results that score at least the query's ``floor``."""
    dtype = record_dtype(pivots.shape[1])
    for pair in (row for batch in pairs for row in batch.to_struct_array()):
        queries, segment = (
            np.frombuffer(value.as_buffer(), dtype) for value in pair.values()
        )
        pivot = pivots[segment["pivot"][0]]
        scores, ids, _ = search_segment(queries, segment, pivot, k, annulus_rows)
        is_match = (scores > NO_SCORE) & (scores >= queries["floor"][:, None])
        query_indices = np.nonzero(is_match)[0]
        yield pa.record_batch(
            [
                queries["row"][query_indices],
                queries["id"][query_indices],
                ids[is_match],
                scores[is_match],
            ],
            ["row", "query_id", "id", "score"],
        )


@dataclass(frozen=True)
class PivotIndex:
    """An index of integer vectors (``id``, ``vector``), in segments sorted by pivot and distance.

    Both indexing and search skip rows with a null id, vector or component, and rows with a squared
    norm of 2^62 or more, whose scores could overflow. Short vectors are zero-padded. Other columns
    are ignored.
    """

    pivots: np.ndarray
    max_norm: float
    segments: DataFrame
    bundle_rows: int

    @staticmethod
    def build(
        vectors: DataFrame,
        pivots: int = 64,
        sample_rows: int = 8192,
        bundle_rows: int = 4096,
    ) -> PivotIndex:
        """Index all valid rows. Pivots are fitted on ``sample_rows`` rows and affect only performance."""
        valid_df = _filter_valid_vectors(vectors)
        squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
        num_rows, width, max_squared_norm = valid_df.select(
            F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
        ).first()
        width = width or 1
        centroids = np.zeros((1, width))
        row_hash = F.xxhash64("id", "vector")
        sample = valid_df.where(
            F.pmod(row_hash, F.lit(num_rows or 1)) < 2 * sample_rows
        ).orderBy(row_hash)
        if len(
            sample_vectors := sample.limit(sample_rows)
            .toArrow()["vector"]
            .combine_chunks()
        ):
            centroids = _choose_pivots(_to_padded_matrix(sample_vectors, width), pivots)
        segments = _pack_into_blocks(
            _assign_pivots(valid_df, centroids), width, bundle_rows, per_pivot=True
        )
        return PivotIndex(
            centroids, (max_squared_norm or 0) ** 0.5, segments, bundle_rows
        )

    def search(self, queries: DataFrame, k: int, annulus_rows: int = 256) -> DataFrame:
        """Return each query row's top ``k`` matches as ``query_id``, ``rank``, ``id`` and ``score``.

        Ties are broken by ascending id, and rows with the query's own id are excluded. Neither
        queries nor indexed rows are deduplicated. If there are fewer than ``k`` candidates, all are
        returned.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, got {k}")
        keyed_df = _assign_pivots(_filter_valid_vectors(queries), self.pivots)
        initial_results = self._visit(keyed_df, k, annulus_rows, expand=False)
        kth_scores = initial_results.where(F.col("rank") == k).select("row", "score")
        min_score = F.coalesce("score", "floor")
        bounded_df = keyed_df.join(kth_scores, "row", "left").withColumn(
            "floor", min_score
        )
        results = self._visit(bounded_df, k, annulus_rows, expand=True)
        return results.select("query_id", "rank", "id", "score")

    def _visit(
        self, keyed_df: DataFrame, k: int, annulus_rows: int, expand: bool
    ) -> DataFrame:
        """Search the segments covering the query keys or, with ``expand``, all that may meet ``floor``."""
        blocks = _pack_into_blocks(
            keyed_df, self.pivots.shape[1], self.bundle_rows, per_pivot=False
        )
        blocks = blocks.select("number", "rows").toDF("block", "queries")
        compute_ranges = partial(
            _compute_search_ranges,
            pivots=self.pivots,
            max_norm=self.max_norm,
            expand=expand,
        )
        # Each task holds one partition (lane) of segments; a block is shuffled once per partition it needs.
        num_partitions = shuffle_partitions(keyed_df.sparkSession)
        segments = self.segments.withColumn(
            "lane", F.pmod(F.hash("number"), F.lit(num_partitions))
        )
        routed_blocks = (
            blocks.mapInArrow(
                compute_ranges, "block long, pivot long, low double, high double"
            )
            .join(segments.drop("rows"), "pivot")
            .where((F.col("low") <= F.col("outer")) & (F.col("high") >= F.col("inner")))
            .groupBy("block", "lane")
            .agg(F.collect_list("number").alias("numbers"))
            .join(blocks, "block")
        )
        candidates = (
            routed_blocks.repartitionById(num_partitions, F.col("lane"))
            .join(
                segments.repartitionById(num_partitions, F.col("lane")).hint("merge"),
                "lane",
            )
            .where(F.array_contains("numbers", F.col("number")))
            .select("queries", "rows")
            .mapInArrow(
                partial(_scan, pivots=self.pivots, k=k, annulus_rows=annulus_rows),
                _RESULT_SCHEMA,
            )
        )
        return top_n_per_key(candidates, ["row"], [F.desc("score"), "id"], k, "rank")
