"""Task-local step of the inner product search: score one block of queries against one shard of vectors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LOWEST_SCORE = -(1 << 63)
HIGHEST_SCORE = (1 << 63) - 1

# A bucket ends where norms drop below this fraction of its max norm, unless it would be too small to justify a pass.
_LENGTH_RATIO = 0.9
_MIN_BUCKET_SIZE = 32
# At or above this local cosine threshold, coordinate pruning removes enough vectors to beat a plain matrix product.
_COORDINATE_PRUNING_THRESHOLD = 0.9
_FOCUS_COORDINATES = 4
_QUERY_BATCH_SIZE = 256
# Widen bounds by far more than any rounding error so that ties are never pruned.
_TOLERANCE = 1e-6


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[rows], self.values[rows], self.norms[rows])


class Hits(NamedTuple):
    rows: np.ndarray
    """Row index of the query that each hit belongs to."""
    ids: np.ndarray
    scores: np.ndarray


class NormBucket:
    """Vectors with similar norms, sorted by descending norm."""

    def __init__(self, vectors: Vectors) -> None:
        self.vectors = vectors

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        """Angles between the vectors and each axis, with their sort order. Built lazily on first use."""
        angles = _compute_angles(
            self.vectors.values, self.vectors.norms[:, None]
        ).T.copy()
        return angles, np.argsort(angles)

    def candidates(
        self, queries: Vectors, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, Vectors]]:
        """Yield groups of query indices, each with the candidate vectors that could meet their thresholds."""
        min_norms = thresholds * (1 - _TOLERANCE) / np.maximum(queries.norms, 1)
        min_cosines = min_norms / max(self.vectors.norms[0], 1)
        norm_pruning_rows = np.flatnonzero(min_cosines < _COORDINATE_PRUNING_THRESHOLD)
        if norm_pruning_rows.size:
            candidate_count = np.searchsorted(
                -self.vectors.norms, -min_norms[norm_pruning_rows].min(), "right"
            )
            yield norm_pruning_rows, self.vectors.take(slice(candidate_count))
        for row in np.flatnonzero(
            (min_cosines >= _COORDINATE_PRUNING_THRESHOLD) & (min_cosines <= 1)
        ):
            indices = self._within(
                _compute_angles(queries.values[row], queries.norms[row]),
                np.arccos(min_cosines[row]) + _TOLERANCE,
            )
            yield np.array([row]), self.vectors.take(
                indices[self.vectors.norms[indices] >= min_norms[row]]
            )

    def _within(self, query_angles: np.ndarray, radius: float) -> np.ndarray:
        """Return indices of vectors whose angles to the query's dominant axes are within ``radius`` of the query's."""
        angles, order = self._index
        focus_axes = np.argsort(-np.abs(query_angles - np.pi / 2))[:_FOCUS_COORDINATES]
        top_axis = focus_axes[0]
        low, high = np.searchsorted(
            angles[top_axis],
            query_angles[top_axis] + np.array([-radius, radius]),
            sorter=order[top_axis],
        )
        indices = order[top_axis, low:high]
        return indices[
            (
                np.abs(
                    angles[np.ix_(focus_axes, indices)] - query_angles[focus_axes, None]
                )
                <= radius
            ).all(axis=0)
        ]


def search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, exclude_self: bool, bucket_size: int
) -> pa.Table:
    """Return each query's top ``k`` vectors in the shard, among those that score at least its ``threshold``."""
    hit_batches = [Hits(*np.empty((3, 0), np.int64))]
    if query_block.num_rows and shard.num_rows:
        queries, vectors = _to_padded_vectors(
            query_block, shard.sort_by([("norm", "descending"), ("id", "ascending")])
        )
        buckets = list(_bucket_by_norm(vectors, bucket_size))
        thresholds = query_block["threshold"].to_numpy().copy()
        for start in range(0, query_block.num_rows, _QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
            top_hits = _search_buckets(
                queries.take(batch_slice),
                thresholds[batch_slice],
                buckets,
                k,
                exclude_self,
            )
            hit_batches.append(top_hits._replace(rows=top_hits.rows + start))
    rows, ids, scores = map(np.concatenate, zip(*hit_batches))
    return pa.table(
        {"query_id": query_block["id"].take(rows), "vec_id": ids, "score": scores}
    )


def _to_padded_vectors(*tables: pa.Table) -> Iterator[Vectors]:
    """Convert the tables to matrices, zero-padded to a common width."""
    vector_arrays = [table["vector"].combine_chunks() for table in tables]
    dims_per_table = [vectors.value_lengths().to_numpy() for vectors in vector_arrays]
    width = max(1, *map(np.max, dims_per_table))
    for table, vectors, dims in zip(tables, vector_arrays, dims_per_table):
        values = np.zeros((len(dims), width), np.int64)
        values[np.arange(width) < dims[:, None]] = vectors.flatten().to_numpy()
        yield Vectors(table["id"].to_numpy(), values, table["norm"].to_numpy())


def _bucket_by_norm(vectors: Vectors, bucket_size: int) -> Iterator[NormBucket]:
    start, negated_norms = 0, -vectors.norms
    while start < len(negated_norms):
        similar_count = (
            np.searchsorted(
                negated_norms, negated_norms[start] * _LENGTH_RATIO, "right"
            )
            - start
        )
        size = min(max(similar_count, _MIN_BUCKET_SIZE), bucket_size)
        yield NormBucket(vectors.take(slice(start, start + size)))
        start += size


def _search_buckets(
    queries: Vectors,
    thresholds: np.ndarray,
    buckets: list[NormBucket],
    k: int,
    exclude_self: bool,
) -> Hits:
    """Scan the buckets by descending norm, raising each query's threshold in place to its k-th best score so far."""
    top_hits = Hits(*np.empty((3, 0), np.int64))
    for bucket in buckets:
        hit_batches = [top_hits]
        for rows, vectors in bucket.candidates(queries, thresholds):
            scores = _compute_inner_products(queries.take(rows), vectors)
            min_scores = thresholds[rows]
            if scores.shape[1] > k and (min_scores == LOWEST_SCORE).any():
                min_scores = np.maximum(
                    min_scores, np.partition(scores, -k - 1)[:, -k - 1]
                )
            query_idx, vector_idx = np.nonzero(scores >= min_scores[:, None])
            mask = (queries.ids[rows[query_idx]] != vectors.ids[vector_idx]) | (
                not exclude_self
            )
            hit_batches.append(
                Hits(
                    rows[query_idx][mask],
                    vectors.ids[vector_idx][mask],
                    scores[query_idx, vector_idx][mask],
                )
            )
        rows, ids, scores = map(np.concatenate, zip(*hit_batches))
        order = np.lexsort((ids, ~scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_k_idx = order[ranks < k]
        kth_idx = order[ranks == k - 1]
        top_hits = Hits(rows[top_k_idx], ids[top_k_idx], scores[top_k_idx])
        thresholds[rows[kth_idx]] = scores[kth_idx]
    return top_hits


def _compute_angles(values: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(values / np.maximum(norms, 1), -1, 1))


def _compute_inner_products(queries: Vectors, vectors: Vectors) -> np.ndarray:
    """Compute exact inner products. Partial sums are exact in float64 while the product of the norms is below 2**52."""
    if queries.norms.max() * vectors.norms.max(initial=0) < 2**52:
        return (
            queries.values.astype(np.float64) @ vectors.values.astype(np.float64).T
        ).astype(np.int64)
    exact_scores = queries.values.astype(object) @ vectors.values.astype(object).T
    return np.clip(exact_scores, LOWEST_SCORE, HIGHEST_SCORE).astype(np.int64)
