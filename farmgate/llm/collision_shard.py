"""Collision-counting LSH over one bounded shard of vectors (Gan, Feng, Fang and Ng, 2012).

Each vector is projected onto a few hundred random directions, and each projection is sorted. A
vector *collides* with a query in a projection if it falls within a window centred on the query.
Near neighbours collide far more often than other vectors, so only candidates that reach a collision
threshold are scored exactly. Widening the windows replaces rehashing with a larger radius.

Inner product search is reduced to nearest neighbour search by adding a coordinate that maps the
shard's vectors onto a sphere and is zero for queries (Neyshabur and Srebro, 2015).
"""

from __future__ import annotations

import math
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

# Equal-frequency buckets per projection, chosen so that a bucket index fits in one byte.
_N_BUCKETS = 256
# Window half-width in radii. Collision counts best separate near and far vectors around this value.
_HALF_WIDTH = 1.7
_GROWTH_FACTOR = 1.15
_DIAMETER = 2.0
_N_PROBES = 15
# Limit on (query, vector) pairs per batch, so that their counters fit in the CPU cache.
_MAX_CELLS = 1 << 18
# Upper bound on the error from float32 projections and radius rounding.
_ROUNDING_TOLERANCE = 1e-3


def collision_threshold(n_projections: int, confidence: float) -> int:
    """Return the highest threshold that a vector at the search radius meets with ``confidence``."""
    p = 2 * NormalDist().cdf(_HALF_WIDTH) - 1
    cumulative_prob = 0.0
    for count in range(n_projections + 1):
        n_misses = n_projections - count
        cumulative_prob += (
            math.comb(n_projections, count) * p**count * (1 - p) ** n_misses
        )
        if cumulative_prob >= 1 - confidence:
            break
    return count


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling first to avoid overflow and underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1).astype(np.float64)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


class SearchResults(NamedTuple):
    """Verified matches as parallel arrays of query index, vector id and inner product."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    @classmethod
    def joined(cls, results: list[SearchResults]) -> SearchResults:
        """Concatenate multiple result sets."""
        empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return cls(*map(np.concatenate, zip(empty, *results)))

    def only(self, indexer: np.ndarray) -> SearchResults:
        """Select results by boolean mask or index array."""
        return SearchResults(*(column[indexer] for column in self))

    def best(self, k: int) -> tuple[SearchResults, np.ndarray]:
        """Return the top k results per query and their 1-based ranks; ties go to the smaller id."""
        ranked = self.only(np.lexsort((self.vec_id, -self.score, self.query)))
        ranks = (
            np.arange(len(ranked.query))
            - np.searchsorted(ranked.query, ranked.query)
            + 1
        )
        return ranked.only(ranks <= k), ranks[ranks <= k]


class CollisionShard(NamedTuple):
    """Vectors of equal dimension, indexed by their bucketed projections onto ``lines``.

    ``runs[p, v]`` is vector ``v``'s bucket in projection ``p``; ``fences[p]`` holds the boundaries.
    """

    ids: np.ndarray
    vectors: np.ndarray
    lines: np.ndarray
    fences: np.ndarray
    runs: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, n_projections: int
    ) -> CollisionShard:
        """Build an index over finite, nonzero vectors."""
        norms = l2_norms(vectors)
        extra_coords = np.sqrt(1 - (norms / norms.max()) ** 2)
        directions = _random_projections(n_projections, vectors.shape[1] + 1)
        projections = (
            directions
            @ np.column_stack([vectors / norms.max(), extra_coords]).astype("f4").T
        )
        boundaries = np.sort(projections)[
            :, np.arange(1, _N_BUCKETS) * len(ids) // _N_BUCKETS
        ]
        return cls(
            ids, vectors, directions, boundaries, _find_buckets(boundaries, projections)
        )

    def reach(self) -> float:
        """Return the maximum vector norm in the shard."""
        return l2_norms(self.vectors).max()

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        threshold: int,
    ) -> tuple[SearchResults, int]:
        """Return the top k matches per query and the number of pairs verified.

        Matches must score at least ``min_scores`` and exclude the query's own id. A query's windows
        widen until they cover the distance to its current k-th best match, and ``min_scores`` is
        raised in place to that match's score. A query is pruned if its upper bound (its norm times
        the shard's maximum norm) is below its minimum score.
        """
        norms, max_norm = l2_norms(queries), self.reach()
        radii = np.full(len(query_ids), self._usual_radius(k, max_norm))
        eligible = np.flatnonzero(
            min_scores / norms / max_norm <= 1 + _ROUNDING_TOLERANCE
        )
        results = []
        n_verified = 0
        batch_size = max(_MAX_CELLS // len(self.ids), 1)

        def required_radii(query_idx: np.ndarray) -> np.ndarray:
            return (
                _inner_product_to_distance(
                    min_scores[query_idx] / norms[query_idx] / max_norm
                )
                + _ROUNDING_TOLERANCE
            )

        for start in range(0, len(eligible), batch_size):
            pending = eligible[start : start + batch_size]
            top_k = SearchResults.joined([])
            unverified = query_ids[pending, None] != self.ids
            while len(pending):
                radii[pending] = np.minimum(radii[pending], required_radii(pending))
                counts = self._collisions(
                    queries[pending] / norms[pending, None], radii[pending]
                )
                pending_idx, vector_idx = np.nonzero((counts >= threshold) & unverified)
                unverified[pending_idx, vector_idx], n_verified = (
                    False,
                    n_verified + len(vector_idx),
                )
                query_idx = pending[pending_idx]
                scored = SearchResults(
                    query_idx,
                    self.ids[vector_idx],
                    self._scores(queries, query_idx, vector_idx),
                )
                top_k = SearchResults.joined(
                    [top_k, scored.only(scored.score >= min_scores[query_idx])]
                )
                top_k, ranks = top_k.best(k)
                min_scores[top_k.query[ranks == k]] = top_k.score[ranks == k]
                needs_widening = radii[pending] < required_radii(pending)
                pending = pending[needs_widening]
                unverified = unverified[needs_widening]
                radii[pending] *= _GROWTH_FACTOR
            results.append(top_k)
        return SearchResults.joined(results), n_verified

    def _collisions(self, unit_queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Count the projections in which each (query, vector) pair collides."""
        centres = self.lines[:, :-1] @ unit_queries.T
        half_widths = np.where(radii < _DIAMETER, _HALF_WIDTH * radii, np.inf)
        first_buckets = _find_buckets(self.fences, centres - half_widths)[:, :, None]
        spans = (
            _find_buckets(self.fences, centres + half_widths)[:, :, None]
            - first_buckets
        )
        counts = np.zeros((len(radii), len(self.ids)), np.uint8)
        in_window = np.empty_like(counts)
        for buckets, first_bucket, span in zip(self.runs, first_buckets, spans):
            # Buckets below the window wrap around in uint8, so one comparison checks both bounds.
            np.less_equal(
                np.subtract(buckets, first_bucket, out=in_window),
                span,
                out=in_window.view(bool),
            )
            counts += in_window
        return counts

    def _scores(
        self, queries: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        """Compute inner products, summing in order so equal vectors tie exactly across tasks."""
        scores = np.zeros(len(vector_idx))
        batch_size = max(_MAX_CELLS // queries.shape[1], 1)
        for start in range(0, len(vector_idx), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] += np.cumsum(
                queries[query_idx[batch]] * self.vectors[vector_idx[batch]], axis=1
            )[:, -1]
        return scores

    def _usual_radius(self, k: int, max_norm: float) -> float:
        """Estimate the initial radius as the median k-th neighbour distance of sampled vectors."""
        probes = self.vectors[np.linspace(0, len(self.ids) - 1, _N_PROBES).astype(int)]
        similarities = np.sort(
            (probes / l2_norms(probes)[:, None]) @ (self.vectors / max_norm).T
        )
        return max(
            np.median(
                _inner_product_to_distance(similarities[:, -min(k + 1, len(self.ids))])
            ),
            0.1,
        )


def _inner_product_to_distance(inner_products: np.ndarray) -> np.ndarray:
    """Convert inner products between unit vectors to Euclidean distances."""
    return np.sqrt(2 - 2 * np.clip(inner_products, -1, 1))


def _find_buckets(boundaries: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.array(
        [edges.searchsorted(row, "right") for edges, row in zip(boundaries, values)],
        np.uint8,
    )


def _random_projections(n_projections: int, n_dimensions: int) -> np.ndarray:
    """Generate random directions in orthogonal blocks to reduce collision count variance."""
    rng = np.random.default_rng(0)
    per_basis = min(n_projections, n_dimensions)
    samples = rng.standard_normal(
        (math.ceil(n_projections / per_basis), n_dimensions, per_basis)
    )
    directions = np.linalg.qr(samples).Q.transpose(0, 2, 1).reshape(-1, n_dimensions)
    return (directions[:n_projections] * math.sqrt(n_dimensions)).astype(np.float32)
