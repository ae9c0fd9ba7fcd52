"""Exact top-k inner product search within one shard of vectors (after Teflioudi et al., 2015).

The shard is scanned in buckets of similar norm, in descending order. A query's current k-th best
score, divided by its norm and the bucket's maximum norm, gives the minimum cosine similarity for a
candidate in that bucket. If this threshold exceeds 1, the bucket is skipped. A high threshold
tightly bounds each coordinate of the normalized vector, so candidates are pruned on the query's
largest coordinates. With a low threshold they are pruned by norm only. Inner products are then
computed exactly for the remaining candidates.
"""

from typing import NamedTuple

import numpy as np

BUCKET_SIZE = 512
COORDINATES_FROM_COSINE = 0.7
FOCUS_COORDINATES = 4
# Tolerance applied to the bounds, so that rounding error never prunes a tied vector.
SLACK = 1e-7
NO_SCORE = np.iinfo(np.int64).min


class Vectors(NamedTuple):
    """Integer vectors stored as matrix rows, with their ids and L2 norms."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> "Vectors":
        return cls(ids, values, np.linalg.norm(values, axis=1))

    def take(self, rows: np.ndarray) -> "Vectors":
        return Vectors(*(array[rows] for array in self))

    def directions(self) -> np.ndarray:
        return self.values / np.maximum(self.lengths, 1)[:, None]


def search(
    queries: Vectors, min_scores: np.ndarray, shard: Vectors, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query ids, vector ids and scores of each query's top k matches.

    Self-matches and scores below the query's entry in `min_scores` are excluded.
    """
    best_scores = np.full((len(min_scores), k), NO_SCORE)
    best_ids = np.zeros_like(best_scores)
    norm_order = np.argsort(-shard.lengths, kind="stable")
    for start in range(0, len(norm_order), BUCKET_SIZE):
        bucket = shard.take(norm_order[start : start + BUCKET_SIZE])
        thresholds = np.maximum(min_scores, best_scores[:, -1])
        is_candidate = candidate_mask(queries, thresholds, bucket) & (
            queries.ids[:, None] != bucket.ids
        )
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        scores = _inner_products(queries.take(rows), bucket.take(columns))
        hits = np.nonzero(
            is_candidate[rows][:, columns]
            & (scores >= _score_threshold(scores, thresholds[rows], k))
        )
        _merge_top_k(
            best_scores,
            best_ids,
            rows[hits[0]],
            bucket.ids[columns[hits[1]]],
            scores[hits],
        )
    has_score = best_scores != NO_SCORE
    return (
        np.repeat(queries.ids, has_score.sum(axis=1)),
        best_ids[has_score],
        best_scores[has_score],
    )


def candidate_mask(
    queries: Vectors, thresholds: np.ndarray, bucket: Vectors
) -> np.ndarray:
    """Return a query-by-vector mask of the pairs whose inner product may reach the threshold."""
    upper_bounds = queries.lengths * bucket.lengths.max()
    min_cosines = thresholds / np.maximum(upper_bounds, SLACK) - SLACK
    is_candidate = np.zeros((len(thresholds), len(bucket.ids)), bool)
    prune_by_norm = min_cosines < COORDINATES_FROM_COSINE
    is_candidate[prune_by_norm] = (
        bucket.lengths >= min_cosines[prune_by_norm, None] * bucket.lengths.max()
    )
    prune_by_coordinates = ~prune_by_norm & (min_cosines <= 1)
    is_candidate[prune_by_coordinates] = _within_angle_bounds(
        queries.take(prune_by_coordinates), min_cosines[prune_by_coordinates], bucket
    )
    return is_candidate


def _within_angle_bounds(
    queries: Vectors, min_cosines: np.ndarray, bucket: Vectors
) -> np.ndarray:
    """Return a mask of the vectors within the angle bounds on each query's largest coordinates.

    By the triangle inequality, the angles that two vectors make with an axis differ by at most the
    angle between the vectors.
    """
    directions = queries.directions()
    coordinates = bucket.directions().T
    max_angles = np.arccos(min_cosines)
    in_bounds = np.ones((len(min_cosines), len(bucket.ids)), bool)
    for axes in np.argsort(-np.abs(directions), axis=1)[:, :FOCUS_COORDINATES].T:
        query_angles = np.arccos(directions[np.arange(len(axes)), axes].clip(-1, 1))
        lower = np.cos(np.minimum(query_angles + max_angles, np.pi)) - SLACK
        upper = np.cos(np.maximum(query_angles - max_angles, 0)) + SLACK
        in_bounds &= (coordinates[axes] >= lower[:, None]) & (
            coordinates[axes] <= upper[:, None]
        )
    return in_bounds


def _inner_products(queries: Vectors, vectors: Vectors) -> np.ndarray:
    """Compute exact inner products, using much faster float64 math if no sum can exceed 2 ** 53."""
    if queries.lengths.max(initial=0) * vectors.lengths.max(initial=0) < 2**52:
        return (queries.values.astype(float) @ vectors.values.astype(float).T).astype(
            np.int64
        )
    return queries.values @ vectors.values.T


def _score_threshold(scores: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Return each query's score cutoff for this bucket.

    A query with no threshold yet needs only its top k + 1 scores, as one may be a self-match.
    """
    cutoffs = thresholds.copy()
    is_unset = thresholds == NO_SCORE
    if scores.shape[1] > k:
        cutoffs[is_unset] = np.partition(scores[is_unset], -k - 1, axis=1)[:, -k - 1]
    return cutoffs[:, None]


def _merge_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge new hits into each row's top k in place, by descending score and then ascending id."""
    k = best_scores.shape[1]
    updated_rows = np.unique(rows)
    rows = np.concatenate([np.repeat(updated_rows, k), rows])
    ids = np.concatenate([best_ids[updated_rows].ravel(), ids])
    scores = np.concatenate([best_scores[updated_rows].ravel(), scores])
    order = np.lexsort((ids, ~scores, rows))
    top_indices = order[
        np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)
    ]
    best_scores[updated_rows], best_ids[updated_rows] = (
        scores[top_indices],
        ids[top_indices],
    )
