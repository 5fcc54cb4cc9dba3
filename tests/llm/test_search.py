"""Tests for exact top-k inner product search."""

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import run_sql, table, with_conflicting_columns
from threadmood.llm.queries import TOP_MATCHES_SQL, top_matches
from threadmood.llm.search import top_inner_products
from threadmood.llm.segment_bounds import (
    Block,
    find_top_k_matches,
    prune_candidate_pairs,
)

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = enumerate((vectors @ vectors[query_id]).tolist())
        top_k = sorted(
            (-score, match_id) for match_id, score in scores if match_id != query_id
        )[:k]
        yield from (
            (query_id, rank, match_id, -neg_score)
            for rank, (neg_score, match_id) in enumerate(top_k, 1)
        )


def test_query_matches_reference_sql(spark, any_corpus):
    assert_same_rows(
        top_matches(spark, any_corpus), run_sql(any_corpus, TOP_MATCHES_SQL)
    )


@pytest.mark.parametrize("spread", [2, 1000])
def test_block_search_matches_brute_force_with_and_without_ties(spread):
    vectors = np.random.default_rng(spread).integers(-spread, spread, (1500, 21))
    shuffled_ids = np.random.default_rng(0).permutation(len(vectors))
    queries = Block.of(np.arange(300), vectors[:300])
    actual = find_top_k_matches(
        queries, Block.of(shuffled_ids, vectors[shuffled_ids]), 5
    )
    expected = [
        (query_id, *match)
        for query_id, _, *match in brute_force_top_k(vectors, range(300), 5)
    ]
    assert list(zip(*(column.tolist() for column in actual))) == expected


def test_pruning_drops_most_pairs_without_false_negatives():
    random_walks = np.random.default_rng(1).integers(-50, 51, (600, 64)).cumsum(axis=1)
    scores = random_walks[:20] @ random_walks[20:].T
    thresholds = np.sort(scores)[:, -10]
    blocks = Block.of(np.arange(20), random_walks[:20]), Block.of(
        np.arange(20, 600), random_walks[20:]
    )
    *_, final_candidates = prune_candidate_pairs(*blocks, thresholds)
    candidate_mask = np.zeros(scores.shape, bool)
    candidate_mask[np.ix_(final_candidates.rows, final_candidates.columns)] = (
        final_candidates.alive
    )
    assert len(final_candidates.columns) < 0.25 * scores.shape[1]
    assert (
        candidate_mask[scores >= thresholds[:, None]].all()
        and candidate_mask.mean() < 0.05
    )


def test_search_matches_brute_force_with_many_blocks_and_skewed_vectors(spark):
    vectors = np.random.default_rng(2).integers(-9, 9, (300, 8))
    vectors[::3] = 9
    df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())), "lot", "score"
    )
    actual = top_inner_products(df.filter("vec_id < 100"), df, 4, block_components=400)
    assert_same_rows(actual, brute_force_top_k(vectors, range(100), 4))


def test_overflowing_scores_are_clamped_to_long_range(spark):
    large_value = 2**40
    vectors = [
        [large_value, large_value],
        [large_value, 1 - large_value],
        [large_value, large_value],
        [-large_value, None],
    ]
    df = table(spark, VECTORS_SCHEMA, enumerate(vectors))
    actual = top_inner_products(df.filter("vec_id = 0"), df, 10)
    assert_same_rows(
        actual, [(0, 1, 2, 2**63 - 1), (0, 2, 1, large_value), (0, 3, 3, -(2**63))]
    )
