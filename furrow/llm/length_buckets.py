"""Bucketed top-k inner product search of one vector shard for a block of queries (Teflioudi et al., "LEMP", 2015).

Vectors are bucketed by norm and scanned in descending norm order. To reach a query's current k-th best score, a vector
needs a cosine similarity of at least the local threshold: that score divided by the product of the query norm and the
bucket's largest norm. If the threshold exceeds 1, the bucket is skipped. Otherwise it is pruned by norm or by
coordinates, whichever is estimated to be more selective, and the remaining inner products are computed exactly.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from furrow.llm.batches import from_list_array, list_parent_indices, concat_ranges

# Pruning bounds are widened by this tolerance so that rounding errors never prune a tie.
ROUNDING_MARGIN = 1e-6

_BUCKET_SIZE_RANGE = (64, 1024)
_MIN_BUCKET_NORM_RATIO = 0.9
_FOCUS_COORDINATES = 3
_NO_SCORE = np.iinfo(np.int64).min
_NO_ID = np.iinfo(np.int64).max


class Vectors(NamedTuple):
    """Vectors stored as matrix rows, with their ids and norms."""

    ids: np.ndarray
    matrix: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, n_dims: int) -> Self:
        """Build from a table of (`vec_id`, `vector`, `norm`), zero-padding each vector to `n_dims` dimensions."""
        components, offsets = from_list_array(table["vector"].combine_chunks())
        matrix = np.zeros((len(table), n_dims))
        matrix[list_parent_indices(offsets), concat_ranges(0, np.diff(offsets))] = (
            components
        )
        return cls(table["vec_id"].to_numpy(), matrix, table["norm"].to_numpy())

    def take(self, rows: np.ndarray) -> Self:
        """Select vectors by row indices or a boolean mask."""
        return type(self)(*(array[rows] for array in self))

    @property
    def directions(self) -> np.ndarray:
        """The vectors normalized to unit length. Zero vectors are unchanged."""
        return np.clip(self.matrix / np.maximum(self.norms, 1)[:, None], -1, 1)


def top_k_inner_products(query_block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` matches (`query_id`, `vec_id`, `score`) in the shard scoring at least `to_beat`."""
    sizes = (
        table["vector"].combine_chunks().value_lengths().to_numpy()
        for table in (query_block, shard)
    )
    n_dims = max(lengths.max(initial=1) for lengths in sizes)
    queries = Vectors.of(query_block, n_dims)
    min_scores = query_block["to_beat"].to_numpy()
    scores = np.full((len(query_block), k), _NO_SCORE)
    ids = np.full((len(query_block), k), _NO_ID)
    for bucket in _bucket_by_norm(Vectors.of(shard, n_dims)):
        thresholds = np.maximum(min_scores, scores[:, -1]) / np.maximum(
            queries.norms * bucket.norms[0], 0.5
        )
        rows = np.flatnonzero(thresholds <= 1 + ROUNDING_MARGIN)
        if not len(rows):
            break
        is_candidate = candidate_mask(
            queries.take(rows), bucket, thresholds[rows] - ROUNDING_MARGIN
        )
        query_mask = is_candidate.any(axis=1)
        vector_mask = is_candidate.any(axis=0)
        rows = rows[query_mask]
        bucket = bucket.take(vector_mask)
        is_candidate = is_candidate[query_mask][:, vector_mask] & (
            queries.ids[rows, None] != bucket.ids
        )
        products = np.where(
            is_candidate, _exact_inner_products(queries.take(rows), bucket), _NO_SCORE
        )
        scores[rows], ids[rows] = _merge_top_k(
            scores[rows], ids[rows], products, bucket.ids
        )
    rows, ranks = np.nonzero((scores > _NO_SCORE) & (scores >= min_scores[:, None]))
    return pa.table(
        {
            "query_id": queries.ids[rows],
            "vec_id": ids[rows, ranks],
            "score": scores[rows, ranks],
        }
    )


def candidate_mask(
    queries: Vectors, bucket: Vectors, thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask of the (query, bucket vector) pairs that may reach the query's local cosine threshold.

    Norm pruning drops vectors that are too short even if parallel to the query. Coordinate pruning uses the fact that
    directions within a small angle of the query are close to it in every coordinate, especially its largest ones.
    """
    is_candidate = bucket.norms >= thresholds[:, None] * bucket.norms[0]
    unit_queries = queries.directions
    unit_vectors = bucket.directions
    focus_dims = np.argsort(-np.abs(unit_queries), axis=1)[:, :_FOCUS_COORDINATES]
    angles = np.arccos(np.take_along_axis(unit_queries, focus_dims, 1))
    max_angles = np.arccos(np.clip(thresholds, 0, 1))[:, None]
    low = np.cos(np.minimum(angles + max_angles, np.pi)) - ROUNDING_MARGIN
    high = np.cos(np.maximum(angles - max_angles, 0)) + ROUNDING_MARGIN

    dim_min = unit_vectors.min(axis=0)[focus_dims]
    dim_max = unit_vectors.max(axis=0)[focus_dims] + ROUNDING_MARGIN
    selectivity = np.clip(
        (np.minimum(high, dim_max) - np.maximum(low, dim_min)) / (dim_max - dim_min),
        0,
        1,
    )
    rows = np.flatnonzero(
        (thresholds > 0) & (selectivity.prod(axis=1) < is_candidate.mean(axis=1))
    )
    coordinates = unit_vectors.T[focus_dims[rows]]
    is_candidate[rows] = (
        (low[rows, :, None] <= coordinates) & (coordinates <= high[rows, :, None])
    ).all(axis=1)
    return is_candidate


def _bucket_by_norm(vectors: Vectors) -> Iterator[Vectors]:
    order = np.argsort(-vectors.norms, kind="stable")
    negated_norms, start = -vectors.norms[order], 0
    while start < len(order):
        n_similar = (
            negated_norms.searchsorted(
                _MIN_BUCKET_NORM_RATIO * negated_norms[start], "right"
            )
            - start
        )
        end = start + np.clip(n_similar, *_BUCKET_SIZE_RANGE)
        yield vectors.take(order[start:end])
        start = end


def _exact_inner_products(queries: Vectors, bucket: Vectors) -> np.ndarray:
    """Compute exact inner products, using much faster floating-point arithmetic when no sum can exceed 2^53."""
    if queries.norms.max(initial=0) * bucket.norms.max(initial=0) < 2**52:
        return (queries.matrix @ bucket.matrix.T).astype(np.int64)
    return queries.matrix.astype(np.int64) @ bucket.matrix.astype(np.int64).T


def _merge_top_k(
    scores: np.ndarray, ids: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new scores into each query's current top k, sorted by descending score and then by id."""
    n_queries, k = scores.shape
    all_scores = np.hstack([scores, new_scores])
    is_candidate = (all_scores >= np.partition(all_scores, -k, axis=1)[:, [-k]]) & (
        all_scores > _NO_SCORE
    )
    is_candidate[:, :k] = True
    rows, columns = np.nonzero(is_candidate)
    candidate_ids = np.where(
        columns < k,
        ids[rows, np.minimum(columns, k - 1)],
        np.append(ids[:1], new_ids)[columns],
    )
    order = np.lexsort((candidate_ids, ~all_scores[rows, columns], rows))
    top_indices = order[rows.searchsorted(np.arange(n_queries))[:, None] + np.arange(k)]
    return all_scores[rows, columns][top_indices], candidate_ids[top_indices]
