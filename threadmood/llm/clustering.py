"""Exact integer k-means over vectors packed into bit planes.

Vectors are packed and materialized once, at about a third of their size as floats. Each iteration
scans the planes, computes distances from weighted popcounts, and shuffles one partial aggregate
per task.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions.evaluation import prevent_filter_pushdown
from threadmood.llm import bit_planes
from threadmood.llm.columns import unwrap, wrap
from threadmood.llm.vectors import (
    as_lists,
    as_matrix,
    update_centroids,
    check_distance_overflow,
    tally,
)
from threadmood.runtime import materialize

_DISTANCES_PER_BATCH = 4_000_000


class Clustering(NamedTuple):
    """Fitted centroids and the cluster assignments of the input rows.

    Attributes:
        centroids: an integer matrix with one row per cluster.
        rows: the input rows with ``cluster`` and the squared ``distance`` instead of the vector.
    """

    centroids: np.ndarray
    rows: DataFrame


def cluster_vectors(
    vectors: DataFrame, k: int, iterations: int, dimensions: int = 64, seed: int = 0
) -> Clustering:
    """Run k-means on rows with a ``vec_id`` and an integer ``vector``.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, so
    fewer than ``k`` rows yield fewer centroids. Each is updated to the floor of its cluster's mean,
    or left unchanged if the cluster is empty. Distance ties go to the lowest centroid index.

    Rows whose vector is null or not of length ``dimensions`` are dropped, and empty input produces
    no centroids or rows. Null components are treated as 0. Duplicate rows each count; ties on id are
    broken by the packed vector, and null ids sort last. Other columns are kept, except that existing
    ``cluster`` and ``distance`` columns are replaced.
    """
    if k < 1 or dimensions < 1:
        raise ValueError("There must be at least one cluster and one dimension.")
    packed = materialize(_pack_vectors(vectors, dimensions))
    centroids = _init_centroids(packed, k, dimensions, seed)
    for _ in range(iterations):
        partial_sums = packed.select("packed.*").mapInArrow(
            partial(_compute_partial_sums, centroids), "tally array<long>"
        )
        prev_centroids = centroids
        centroids = update_centroids(partial_sums, centroids)
        if np.array_equal(prev_centroids, centroids):
            break
    return Clustering(centroids, materialize(_assign_packed_vectors(packed, centroids)))


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign vectors to the given centroids, returning the same schema as ``Clustering.rows``."""
    return _assign_packed_vectors(_pack_vectors(vectors, centroids.shape[1]), centroids)


def with_inertia(clustered: DataFrame) -> DataFrame:
    """Add the per-cluster and overall sums of ``distance`` as ``cluster_inertia`` and ``inertia``.

    Sums that overflow a long are null. Only one total per cluster is collected to the driver, so
    the input rows are not shuffled regardless of cluster size.
    """
    distance_sum = F.sum(F.col("distance").cast("decimal(38, 0)"))
    totals = dict(clustered.groupBy("cluster").agg(distance_sum).collect())
    cluster_totals = [
        str(totals.get(cluster, 0)) for cluster in range(max(totals, default=0) + 1)
    ]
    return unwrap(
        wrap(clustered),
        cluster_inertia=F.lit(cluster_totals).try_cast("array<long>")[
            F.col("row.cluster")
        ],
        inertia=F.lit(str(sum(map(int, totals.values())))).try_cast("long"),
    )


def nearest_centroids(
    planes: np.ndarray, norms: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each packed vector's nearest centroid index (lowest on ties) and squared distance."""
    centroid_planes = bit_planes.pack(centroids)
    centroid_norms = bit_planes.squared_norms(centroid_planes)[:, None]
    clusters = np.zeros(len(norms), np.int32)
    distances = norms.copy()
    batch_size = _DISTANCES_PER_BATCH // len(centroids) + 1
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(norms), batch_size)
    ):
        partial_distances = centroid_norms - 2 * bit_planes.dot_products(
            centroid_planes, planes[:, :, batch]
        )
        clusters[batch] = partial_distances.argmin(axis=0)
        distances[batch] += partial_distances.min(axis=0)
    return clusters, distances


def _pack_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    def pack(vector: pa.Array) -> pa.Array:
        matrix = as_matrix(vector, dimensions)
        check_distance_overflow(matrix)
        planes = bit_planes.pack(matrix)
        columns = [bit_planes.to_bytes(planes), bit_planes.squared_norms(planes)]
        return pa.StructArray.from_arrays(columns, ["planes", "norm"])

    packed = F.arrow_udf(pack, "planes binary, norm long").asNondeterministic()(
        "vector"
    )
    vectors = vectors.withColumn("vector", prevent_filter_pushdown(F.col("vector")))
    wrapped = wrap(vectors.filter(F.size("vector") == dimensions), packed=packed)
    return wrapped.withColumn("row", F.col("row").dropFields("vector"))


def _init_centroids(
    packed: DataFrame, k: int, dimensions: int, seed: int
) -> np.ndarray:
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("row.vec_id").cast("string")), 256
    )
    candidates = packed.select(sample_key.alias("lot"), "packed.planes")
    sampled_rows = (
        candidates.orderBy(F.asc_nulls_last("lot"), "planes").limit(k).collect()
    )
    serialized = pa.array([row.planes for row in sampled_rows], pa.binary())
    planes = bit_planes.from_bytes(serialized, bit_planes.words_per_plane(dimensions))
    return bit_planes.unpack(planes)[:, :dimensions]


def _compute_partial_sums(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    k, dimensions = centroids.shape
    totals = np.zeros((k, dimensions + 1), np.int64)
    for batch in batches:
        planes = bit_planes.from_bytes(
            batch["planes"], bit_planes.words_per_plane(dimensions)
        )
        clusters, _ = nearest_centroids(planes, batch["norm"].to_numpy(), centroids)
        totals += tally(bit_planes.unpack(planes)[:, :dimensions], clusters, k)
    yield pa.record_batch({"tally": as_lists(totals.reshape(1, totals.size))})


def _assign_packed_vectors(packed: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(serialized: pa.Array, norms: pa.Array) -> pa.Array:
        planes = bit_planes.from_bytes(
            serialized, bit_planes.words_per_plane(centroids.shape[1])
        )
        columns = nearest_centroids(planes, norms.to_numpy(), centroids)
        return pa.StructArray.from_arrays(columns, ["cluster", "distance"])

    assign_udf = F.arrow_udf(assign, "cluster int, distance long").asNondeterministic()
    assigned = packed.select(
        "row", assign_udf("packed.planes", "packed.norm").alias("nearest")
    )
    return unwrap(
        assigned, cluster=F.col("nearest.cluster"), distance=F.col("nearest.distance")
    )
