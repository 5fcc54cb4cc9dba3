"""Convert integer vectors to matrices within tasks, and compute exact means across tasks."""

import hashlib
import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.llm.buffers import binary_array, run_starts, text_bytes

# The largest squared distance, (2 * MAX_VECTOR_NORM)^2, still fits in a long.
MAX_VECTOR_NORM = 1_500_000_000


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a list array to an int64 matrix, filling null and missing components with 0."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    _validate_width(lengths.max(initial=0), width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).fill_null(0)
    return matrix


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_vectors(matrix: np.ndarray) -> pa.Array:
    """Serialize each row as an item-size byte followed by its integers.

    Uses the narrowest integer type that holds the whole matrix. Spark stores and transfers a single
    binary value much faster than an array of longs.
    """
    dtype = np.min_scalar_type(
        int(np.minimum(matrix, ~matrix).min(initial=-1))
    ).newbyteorder("<")
    item_sizes = np.full(len(matrix), dtype.itemsize, np.uint8)
    rows = np.column_stack([item_sizes, matrix.astype(dtype, order="C").view(np.uint8)])
    return binary_array(rows.tobytes(), np.arange(len(rows) + 1) * rows.shape[1]).cast(
        pa.binary()
    )


def unpack_vectors(packed: pa.Array, width: int) -> np.ndarray:
    """Deserialize rows from one or more ``pack_vectors`` calls into a zero-padded matrix."""
    data, offsets = text_bytes(packed)
    matrix = np.zeros((len(packed), width), np.int64)
    starts = np.union1d(run_starts(np.diff(offsets)), run_starts(data[offsets[:-1]]))
    for start, stop in pairwise([*starts, len(packed)]):
        rows = data[offsets[start] : offsets[stop]].reshape(stop - start, -1)
        values = np.ascontiguousarray(rows[:, 1:]).view(f"<i{rows[0, 0]}")
        _validate_width(values.shape[1], width)
        matrix[start:stop, : values.shape[1]] = values
    return matrix


def _validate_width(n_components: int, width: int) -> None:
    if n_components > width:
        raise ValueError(f"A vector has {n_components} components, more than {width}.")


def check_distance_overflow(vectors: np.ndarray) -> None:
    """Raise ``OverflowError`` if a squared distance between such vectors could overflow a long."""
    if np.square(vectors, dtype=float).sum(axis=1).max(initial=0) > MAX_VECTOR_NORM**2:
        raise OverflowError(
            f"Vectors longer than {MAX_VECTOR_NORM} have no exact distances."
        )


def fingerprint(integers: np.ndarray) -> str:
    """Return the SHA-256 of the comma-separated decimal integers, to identify a fitted model."""
    return hashlib.sha256(
        ",".join(map(str, integers.ravel().tolist())).encode()
    ).hexdigest()


def tally(points: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Return one row per group: the componentwise sum of its points, followed by their count."""
    sums = np.zeros((points.shape[1], n_groups), np.int64)
    for total, components in zip(sums, points.T):
        np.add.at(total, groups, components)
    return np.column_stack([sums.T, np.bincount(groups, minlength=n_groups)])


def update_centroids(partial_sums: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the exact floor of its points' mean; empty clusters are unchanged.

    Args:
        partial_sums: a flattened ``tally`` per row, or null. Spark aggregates them and only the
            totals are collected: one value per centroid component, plus one count per centroid.
        centroids: the current centroids, with components along the last axis.
    """
    dim = centroids.shape[-1]
    totals = np.zeros(math.prod(centroids.shape[:-1]) * (dim + 1), object)
    aggregated = (
        partial_sums.select(F.posexplode("tally").alias("position", "value"))
        .groupBy("position")
        .agg(F.sum(F.col("value").cast("decimal(38, 0)")))
    )
    for position, total in aggregated.collect():
        totals[position] = int(total)
    sums, counts = np.split(
        totals.reshape(*centroids.shape[:-1], dim + 1), [dim], axis=-1
    )
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )
