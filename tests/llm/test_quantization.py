"""Tests for product quantization using Lloyd's algorithm with incremental reassignment."""

from pathlib import Path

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
from threadmood.llm import quantization
from threadmood.llm.quantization import (
    assign_codes,
    compress_vectors,
    decode_vectors,
    encode_vectors,
    reassign_codes,
)
from threadmood.llm.queries import VECTOR_CODES_SQL, vector_codes
from threadmood.llm.vectors import pack_vectors, unpack_vectors
from threadmood.runtime import new_scratch_path


def reference_quantization(vectors, num_subspaces, num_centroids, iterations):
    sub_dim = len(vectors[0]) // num_subspaces
    subvectors = [
        [vector[p * sub_dim : (p + 1) * sub_dim] for vector in vectors]
        for p in range(num_subspaces)
    ]
    codebooks = [
        reference_lloyd(points, points[:num_centroids], iterations)
        for points in subvectors
    ]
    nearest = [
        [reference_nearest_centroid(x, codebook) for x in points]
        for points, codebook in zip(subvectors, codebooks)
    ]
    rows = [
        (
            vec_id,
            bytes(index for _, index in assignments),
            sum(distance for distance, _ in assignments),
        )
        for vec_id, assignments in enumerate(zip(*nearest))
    ]
    return codebooks, rows


def test_query_matches_reference_sql(spark, any_corpus):
    assert_same_rows(
        vector_codes(spark, any_corpus), run_sql(any_corpus, VECTOR_CODES_SQL)
    )


def test_query_matches_reference_sql_with_duplicates_null_labels_and_invalid_rows(
    spark, tmp_path
):
    data_dir = write_embeddings(tmp_path, make_edge_case_embeddings())
    actual = collect_rows(vector_codes(spark, data_dir))
    assert len(actual) == 153
    assert_same_rows(actual, run_sql(data_dir, VECTOR_CODES_SQL))


@pytest.mark.parametrize(
    ("spread", "iterations"), [(2, 6), (1000, 3), (2**28, 1), (5, 0)]
)
def test_compression_matches_reference_lloyd_across_partitions(
    spark, setting, spread, iterations
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    vectors = np.random.default_rng(spread).integers(-spread, spread, (200, 6)).tolist()
    df = table(spark, VECTORS_SCHEMA, enumerate(vectors)).repartition(5)
    codebooks, compressed = compress_vectors(
        df, parts=3, entries=7, iterations=iterations
    )
    expected_codebooks, expected_rows = reference_quantization(
        vectors, 3, 7, iterations
    )
    assert codebooks.tolist() == expected_codebooks
    assert_same_rows(compressed, expected_rows)


@pytest.mark.parametrize("share_moved", [0, 0.1, 0.5, 1])
def test_reassignment_matches_full_scan_with_many_ties(share_moved):
    rng = np.random.default_rng(3)
    subvectors = rng.integers(-2, 3, (2000, 4, 2))
    before = rng.integers(-2, 3, (4, 20, 2))
    moved_mask = rng.random((4, 20, 1)) < share_moved
    after = np.where(moved_mask, rng.integers(-2, 3, before.shape), before)
    actual = reassign_codes(
        subvectors,
        after,
        (after != before).any(axis=2),
        assign_codes(subvectors, before),
    )
    assert all(map(np.array_equal, actual, assign_codes(subvectors, after)))


@pytest.mark.parametrize(
    "centre", [1_180, 1_190, 2_100, 27_000_000, 28_000_000, 700_000_000]
)
def test_distances_are_exact_around_float_precision_limits(centre):
    rng = np.random.default_rng(centre)
    subvectors, codebooks = (
        centre + rng.integers(-2, 3, shape) for shape in [(400, 1, 4), (1, 30, 4)]
    )
    subvectors[::2] *= -1
    codes, distances = assign_codes(subvectors, codebooks)
    expected = [
        reference_nearest_centroid(subvector, codebooks[0].tolist())
        for subvector in subvectors[:, 0].tolist()
    ]
    assert [*zip(distances.ravel().tolist(), codes.ravel().tolist())] == expected


def test_unpacks_mixed_dimensions_and_dtypes_from_one_batch():
    matrices = [
        [[-128, 127]],
        [[128], [0]],
        [[], []],
        [[-(2**31), 1, 2]],
        [[2**31, -(2**63)]],
    ]
    packed = pa.concat_arrays(
        [pack_vectors(np.array(matrix, np.int64)) for matrix in matrices]
    )
    assert [len(row) for row in packed.tolist()] == [3, 3, 3, 1, 1, 13, 17]
    padded = [row + [0] * (3 - len(row)) for matrix in matrices for row in matrix]
    assert (
        unpack_vectors(packed, 3).tolist() == padded
        and unpack_vectors(packed[2:], 3).tolist() == padded[2:]
    )
    with pytest.raises(ValueError, match="3 components, more than 2"):
        unpack_vectors(packed, 2)


def test_codebook_initialization_orders_duplicate_ids_by_vector(spark):
    df = table(
        spark,
        VECTORS_SCHEMA,
        [(2, [300]), (2, [-1]), (None, [7]), (2, [5]), (1, [9]), (3, [0])],
    )
    codebooks, _ = compress_vectors(df, parts=1, entries=3, iterations=0)
    assert codebooks.ravel().tolist() == [9, -1, 5]


def test_subvectors_of_unchanged_centroids_are_compared_only_to_moved_centroids(
    monkeypatch,
):
    rng = np.random.default_rng(4)
    subvectors = rng.integers(-99, 99, (1000, 1, 3))
    before = rng.integers(-99, 99, (1, 50, 3))
    previous_assignment = assign_codes(subvectors, before)
    after = before.copy()
    after[0, [7, 30]] += 1
    comparison_counts = []
    original_nearest = quantization._nearest

    def nearest_spy(points, entries):
        comparison_counts.append(len(points) * len(entries))
        return original_nearest(points, entries)

    monkeypatch.setattr(quantization, "_nearest", nearest_spy)
    reassign_codes(
        subvectors, after, (after != before).any(axis=2), previous_assignment
    )
    num_full_scans = np.isin(previous_assignment.codes, [7, 30]).sum()
    assert sum(comparison_counts) == num_full_scans * 50 + (1000 - num_full_scans) * 2


def test_reported_error_matches_reconstruction_error(spark):
    vectors = np.random.default_rng(6).integers(-50, 50, (120, 8))
    df = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    codebooks, compressed = compress_vectors(
        df.filter("vec_id < 80"), parts=4, entries=16
    )
    encoded = encode_vectors(df, codebooks)
    assert_same_rows(encoded.filter("vec_id < 80"), compressed)
    for vec_id, _, error, approximation in collect_rows(
        decode_vectors(encoded, codebooks)
    ):
        assert np.square(vectors[vec_id] - approximation).sum() == error
    assert collect_rows(
        decode_vectors(table(spark, "code binary", [()]), codebooks)
    ) == [(None, None)]


def test_short_vectors_are_padded_and_other_columns_preserved(spark):
    df = table(
        spark, VECTORS_SCHEMA, [(2, [4, None, 4]), (None, []), (1, [0]), (3, None)]
    )
    conflicting_df = with_conflicting_columns(df, "step", "length", "Code", "error")
    codebooks, compressed = compress_vectors(conflicting_df, parts=2, entries=4)
    assert codebooks.tolist() == [[[0, 0], [4, 0], [0, 0]]] * 2
    assert_same_rows(
        compressed.select("vec_id", "code", "error", "step", "`a.b`"),
        [
            (vec_id, code, 0, "mine", "mine")
            for vec_id, code in [(1, b"\0\0"), (2, b"\1\1")]
        ]
        + [(None, b"\0\0", 0, "mine", "mine")],
    )


def test_intermediate_assignment_tables_are_cleaned_up(spark):
    df = table(spark, VECTORS_SCHEMA, [(vec_id, [vec_id**2]) for vec_id in range(30)])
    assert compress_vectors(df, parts=1, entries=3, iterations=3).rows.count() == 30
    scratch_dir = Path(new_scratch_path(spark, "probe").removeprefix("file:")).parent
    assert list(scratch_dir.glob("table-*")) and not list(
        scratch_dir.glob("assignment-*")
    )


def test_rejects_components_too_large_for_exact_distances(spark):
    with pytest.raises(Exception, match="no exact distances"):
        compress_vectors(table(spark, VECTORS_SCHEMA, [(1, [2**40, 0])]), parts=1)
