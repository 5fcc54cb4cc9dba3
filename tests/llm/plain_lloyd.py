"""Pure-Python integer reference for Lloyd's k-means algorithm, plus embedding test data."""

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

VECTORS_SCHEMA = "vec_id long, vector array<long>"
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)

Points = Sequence[Sequence[int]]


def reference_nearest_centroid(
    point: Sequence[int], centroids: Points
) -> tuple[int, int]:
    """Return the nearest centroid's squared distance and index, breaking ties by lowest index."""
    distances = (
        sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
    )
    return min((distance, index) for index, distance in enumerate(distances))


def reference_lloyd(
    points: Points, centroids: Points, iterations: int
) -> list[list[int]]:
    """Run Lloyd's algorithm for a fixed number of iterations and return the centroids."""
    centroids = [list(centroid) for centroid in centroids]
    for _ in range(iterations):
        clusters = {}
        for point in points:
            clusters.setdefault(
                reference_nearest_centroid(point, centroids)[1], []
            ).append(point)
        for index, members in clusters.items():
            centroids[index] = [
                sum(components) // len(members) for components in zip(*members)
            ]
    return centroids


def write_embeddings(data_dir: Path, rows: Sequence[tuple]) -> str:
    """Write ``(vec_id, embedding, label)`` tuples to the embeddings table in ``data_dir``."""
    records = [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, EMBEDDINGS_SCHEMA),
        data_dir / "embeddings.parquet",
    )
    return str(data_dir)


def make_edge_case_embeddings() -> list[tuple]:
    """Build 64-dimensional vectors, one third identical, with null labels and invalid rows."""
    vectors = np.random.default_rng(5).uniform(-1, 1, (150, 64))
    vectors[::3] = vectors[0]
    rows = [
        (150 - n, vector, n % 4 or None) for n, vector in enumerate(vectors.tolist())
    ]
    invalid_vectors = [
        [0.5] * 63 + [value] for value in (None, float("nan"), float("-inf"))
    ]
    invalid_rows = [
        (-n, vector, 1) for n, vector in enumerate([None, *invalid_vectors])
    ]
    return [
        *rows,
        rows[1],
        (None, [-1e-9] * 64, 2),
        (999, [300.0, -300.0] * 32, 3),
        *invalid_rows,
    ]
