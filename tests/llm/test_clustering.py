"""Tests for integer k-means on bit planes."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import run_sql, table, with_conflicting_columns
from tests.llm.plain_lloyd import (
    VECTORS_SCHEMA,
    make_edge_case_embeddings,
    reference_lloyd,
    reference_nearest_centroid,
    write_embeddings,
)
from threadmood.llm import bit_planes
from threadmood.llm.clustering import assign_clusters, cluster_vectors, with_inertia
from threadmood.llm.queries import VECTOR_CLUSTERS_SQL, vector_clusters


def test_query_matches_reference_sql(spark, any_corpus):
    assert_same_rows(
        vector_clusters(spark, any_corpus), run_sql(any_corpus, VECTOR_CLUSTERS_SQL)
    )


def test_query_matches_reference_sql_with_duplicate_and_invalid_rows(spark, tmp_path):
    data_dir = write_embeddings(
        tmp_path, [*make_edge_case_embeddings(), (-9, [0.1] * 65), (-8, [])]
    )
    actual = collect_rows(vector_clusters(spark, data_dir))
    assert len(actual) == 153
    assert_same_rows(actual, run_sql(data_dir, VECTOR_CLUSTERS_SQL))


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(64, 1024), (1, 1), (130, 2**26), (64, 2)]
)
def test_bit_plane_dot_products_and_norms_are_exact(dimensions, spread):
    rng = np.random.default_rng(spread)
    centroids = rng.integers(-7, 8, (5, dimensions))
    vectors = rng.integers(-spread, spread + 1, (3000, dimensions))
    vectors[:3] = np.array([[0], [-spread], [spread]])
    planes = bit_planes.pack(vectors)
    assert planes.dtype == np.uint64 and planes.shape[1:] == (
        -(-dimensions // 64),
        3000,
    )
    assert np.array_equal(
        bit_planes.dot_products(bit_planes.pack(centroids), planes),
        centroids @ vectors.T,
    )
    assert np.array_equal(
        bit_planes.dot_products(planes[:, :, :9], planes), vectors[:9] @ vectors.T
    )
    assert np.array_equal(
        bit_planes.squared_norms(planes), np.square(vectors).sum(axis=1)
    )


def test_vector_serialization_is_independent_of_batch():
    vectors = np.array([[0, 0], [-1, -1], [1, 0], [-128, 127], [128, 0], [-(2**20), 5]])
    batched = bit_planes.to_bytes(bit_planes.pack(vectors))
    unbatched = [
        bit_planes.to_bytes(bit_planes.pack(vector[None])) for vector in vectors
    ]
    assert batched == pa.concat_arrays(unbatched)
    assert [len(serialized) // 8 for serialized in batched.tolist()] == [
        1,
        1,
        2,
        8,
        9,
        21,
    ]
    restored = bit_planes.unpack(bit_planes.from_bytes(batched[1:], 1))
    assert np.array_equal(restored[:, :2], vectors[1:])


@pytest.mark.parametrize(("dimensions", "spread"), [(3, 2), (70, 2**20)])
def test_clusters_match_reference_lloyd_after_repartitioning(
    spark, setting, dimensions, spread
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    vectors = (
        np.random.default_rng(spread)
        .integers(-spread, spread, (200, dimensions))
        .tolist()
    )
    shuffled_ids = sorted(
        range(200), key=lambda n: hashlib.sha256(f"7:{n}".encode()).hexdigest()
    )
    expected = reference_lloyd(
        vectors, [vectors[vec_id] for vec_id in shuffled_ids[:9]], 4
    )

    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(vectors)).repartition(5)
    centroids, clustered_df = cluster_vectors(vectors_df, 9, 4, dimensions, seed=7)
    assert centroids.tolist() == expected
    assignments = [
        (n, *reversed(reference_nearest_centroid(vector, expected)))
        for n, vector in enumerate(vectors)
    ]
    assert_same_rows(clustered_df, assignments)
    assert_same_rows(assign_clusters(vectors_df, centroids), assignments)


def test_duplicate_centroids_resolve_to_first_cluster_and_other_columns_are_preserved(
    spark,
):
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [(1, [3, None]), (1, [3, 0]), (None, [3, 0]), (4, [3]), (5,)],
    )
    conflicting_df = with_conflicting_columns(
        vectors_df, "packed", "nearest", "lot", "Cluster", "inertia"
    )
    centroids, clustered_df = cluster_vectors(conflicting_df, 8, 10, dimensions=2)
    assert centroids.tolist() == [[3, 0]] * 3
    actual_df = with_inertia(clustered_df).select(
        "vec_id", "cluster", "distance", "inertia", "packed"
    )
    assert_same_rows(actual_df, [(vec_id, 0, 0, 0, "mine") for vec_id in (1, 1, None)])


def test_inertia_is_null_on_long_overflow(spark):
    clustered_df = table(
        spark, "cluster int, distance long", [(0, 2**62), (0, 2**62), (2, 5)]
    )
    expected = [(0, 2**62, None, None)] * 2 + [(2, 5, 5, None)]
    assert_same_rows(with_inertia(clustered_df), expected)
