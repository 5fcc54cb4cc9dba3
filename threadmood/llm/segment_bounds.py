"""Exact top-k inner products between two blocks of vectors, pruned by segment statistics.

Split two vectors into segments of n components. Their squared distance is at least the sum over the
segments of n ((mean - mean')^2 + (stddev - stddev')^2) (Hwang, Han and Ahn, 2012), and finer
segments give tighter bounds. Since |q - x|^2 = |q|^2 + |x|^2 - 2 q.x, a pair can reach a given
score only within a certain distance, and is pruned as soon as a lower bound exceeds it. The
statistics preserve a vector's norm, so the test reduces to one dot product and one comparison.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from threadmood.llm.buffers import run_starts, runs

# From coarse to fine. Each length divides the first, and vectors are padded to a multiple of it.
SEGMENT_LENGTHS = (16, 4)

# Exceeds the relative rounding error that each term adds to a bound, so no true match is pruned.
_ROUNDING_TOLERANCE = 1e-6
# Approximate cost of scoring one pair individually, relative to one pair in a matrix product.
_PAIR_COST = 40
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 2048
_COMPONENT_BATCH_SIZE = 250_000
_INT64_INFO = np.iinfo(np.int64)


class Block(NamedTuple):
    """Integer vectors with their ids, squared norms, and statistics at each resolution.

    ``values`` holds the same vectors, cast to the floating-point type of the statistics.
    """

    ids: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    squared_norms: np.ndarray
    statistics: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Block":
        """Build a block from an int64 matrix with one vector per row."""
        padding = -vectors.shape[1] % SEGMENT_LENGTHS[0]
        values = np.pad(vectors, ((0, 0), (0, padding))).astype(float)
        squared_norms = np.einsum("ij,ij->i", values, values)
        statistics = []
        float_type = (
            np.float32 if squared_norms.max(initial=0) < 2.0**100 else np.float64
        )
        for length in SEGMENT_LENGTHS:
            segments = values.reshape(len(values), values.shape[1] // length, length)
            means = np.einsum("ijk->ij", segments) / length
            centred = segments - means[:, :, None]
            scaled_stds = np.sqrt(np.einsum("ijk,ijk->ij", centred, centred))
            statistics.append(
                np.hstack([means * np.sqrt(length), scaled_stds], dtype=float_type)
            )
        return cls(ids, vectors, values.astype(float_type), squared_norms, statistics)

    def rows(self, start: int, count: int) -> "Block":
        """Return a view of ``count`` consecutive vectors."""
        row_slice = slice(start, start + count)
        levels = [level[row_slice] for level in self.statistics]
        return Block(*(column[row_slice] for column in self[:-1]), levels)


class Matches(NamedTuple):
    """Scored (query, candidate id) pairs."""

    query: np.ndarray
    candidate: np.ndarray
    score: np.ndarray


class CandidatePairs(NamedTuple):
    """Query and candidate indices, with a boolean mask of the pairs that survive pruning."""

    rows: np.ndarray
    columns: np.ndarray
    alive: np.ndarray


def find_top_k_matches(queries: Block, candidates: Block, k: int) -> Matches:
    """Return each query's top ``k`` candidates, excluding its own id. Smaller ids win ties."""
    results = []
    for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        batch = queries.rows(start, _QUERY_BATCH_SIZE)
        matches = _scan(batch, candidates, k)
        results.append(matches._replace(query=batch.ids[matches.query]))
    return _joined(results)


def prune_candidate_pairs(
    queries: Block, candidates: Block, min_scores: np.ndarray
) -> Iterator[CandidatePairs]:
    """Yield, per level, the pairs whose upper bound reaches their query's entry in ``min_scores``.

    Each level evaluates only the queries and candidates that still have a surviving pair.
    """
    rows = np.arange(len(queries.ids))
    columns = np.arange(len(candidates.ids))
    for query_stats, candidate_stats in zip(queries.statistics, candidates.statistics):
        thresholds = _subtract_rounding_margin(
            min_scores, queries, candidates, query_stats.shape[1]
        )[rows]
        mask = _meets_threshold(
            query_stats[rows] @ candidate_stats[columns].T, thresholds
        )
        yield CandidatePairs(rows, columns, mask)
        rows = rows[mask.any(axis=1)]
        columns = columns[mask.any(axis=0)]


def _subtract_rounding_margin(
    scores: np.ndarray, queries: Block, candidates: Block, n_terms: int
) -> np.ndarray:
    return scores - _ROUNDING_TOLERANCE * n_terms * np.sqrt(
        queries.squared_norms * candidates.squared_norms.max()
    )


def _meets_threshold(products: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return products >= thresholds.astype(products.dtype)[:, None]


def _scan(queries: Block, candidates: Block, k: int) -> Matches:
    """Scan the candidates in tiles of increasing size to establish pruning thresholds early."""
    top_k = Matches(*np.zeros((3, 0), np.int64))
    min_scores = np.full(len(queries.ids), -np.inf)
    start = 0
    while start < len(candidates.ids):
        tile = candidates.rows(start, min(max(start, 2 * k), _CANDIDATE_BATCH_SIZE))
        start += len(tile.ids)
        top_k = _joined(
            [top_k, _find_matches_meeting_threshold(queries, tile, min_scores)]
        )
        order = np.lexsort((top_k.candidate, ~top_k.score, top_k.query))
        ranks = runs(0, np.diff(run_starts(top_k.query[order]), append=len(order)))
        # A score clamped to the int64 minimum ties with any lower one, so it cannot prune anything.
        kth_idx = order[(ranks == k - 1) & (top_k.score[order] > _INT64_INFO.min)]
        min_scores[top_k.query[kth_idx]] = top_k.score[kth_idx]
        top_k = Matches(*(column[order[ranks < k]] for column in top_k))
    return top_k


def _find_matches_meeting_threshold(
    queries: Block, candidates: Block, min_scores: np.ndarray
) -> Matches:
    """Return pairs of different ids whose exact score reaches the query's ``min_scores`` entry."""
    *_, (rows, columns, mask) = prune_candidate_pairs(queries, candidates, min_scores)
    if np.count_nonzero(mask) * _PAIR_COST > mask.size:
        thresholds = _subtract_rounding_margin(
            min_scores, queries, candidates, queries.values.shape[1]
        )[rows]
        mask &= _meets_threshold(
            queries.values[rows] @ candidates.values[columns].T, thresholds
        )
    row_idx, column_idx = np.divmod(np.flatnonzero(mask), max(len(columns), 1))
    query_idx = rows[row_idx]
    candidate_idx = columns[column_idx]
    scores = _compute_exact_scores(queries, candidates, query_idx, candidate_idx)
    ids = candidates.ids[candidate_idx]
    is_match = (scores >= min_scores[query_idx]) & (ids != queries.ids[query_idx])
    return Matches(query_idx[is_match], ids[is_match], scores[is_match])


def _compute_exact_scores(
    queries: Block, candidates: Block, query_idx: np.ndarray, candidate_idx: np.ndarray
) -> np.ndarray:
    scores = np.zeros(len(query_idx), np.int64)
    step = _COMPONENT_BATCH_SIZE // max(queries.vectors.shape[1], 1) + 1
    for batch in (
        slice(start, start + step) for start in range(0, len(query_idx), step)
    ):
        left = queries.vectors[query_idx[batch]]
        right = candidates.vectors[candidate_idx[batch]]
        scores[batch] = np.einsum("ij,ij->i", left, right)
    may_overflow = (
        queries.squared_norms[query_idx] * candidates.squared_norms[candidate_idx]
        > 2.0**125
    )
    for pair in np.flatnonzero(may_overflow):
        left = queries.vectors[query_idx[pair]]
        right = candidates.vectors[candidate_idx[pair]]
        scores[pair] = min(
            max(left.astype(object) @ right.astype(object), _INT64_INFO.min),
            _INT64_INFO.max,
        )
    return scores


def _joined(parts: list[Matches]) -> Matches:
    return Matches(*map(np.concatenate, zip(*parts)))
