"""Cluster posts by their scores from the three sentiment models.

K-means is initialized from the emotion class means, so it is deterministic and can only improve on
the fixed thresholds. MLlib's DataFrame estimator does not accept initial centres, hence the custom
loop. Each iteration is a single aggregation that returns one row per cluster.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.functions.scores import EMOTIONS, emotion
from threadmood.runtime import materialize
from threadmood.schemas import HEADLINE_METRICS

Point = tuple[float, ...]


class _ClusterSummary(NamedTuple):
    spread: float
    mean: Point
    outermost: Point


def _squared_distance(centre: Point) -> Column:
    offsets = [
        f"({metric} - {coordinate!r}D)"
        for metric, coordinate in zip(HEADLINE_METRICS, centre)
    ]
    return F.expr(" + ".join(f"{offset} * {offset}" for offset in offsets))


def _assign_clusters(points: DataFrame, centres: Sequence[Point]) -> DataFrame:
    """Add the nearest centre's ``cluster`` index and ``distance``. Ties go to the lowest index."""
    squared_distances = F.array(*map(_squared_distance, centres)).cast("array<double>")
    min_squared = F.array_min("squares")
    return points.withColumn("squares", squared_distances).withColumns(
        {
            "cluster": (F.array_position("squares", min_squared) - 1).cast("int"),
            "distance": F.sqrt(min_squared),
        }
    )


def _mean_point() -> Column:
    # Clamp to the observed range so that the mean of identical points has no rounding error.
    return F.array(
        *(F.greatest(F.min(m), F.least(F.max(m), F.avg(m))) for m in HEADLINE_METRICS)
    )


def _summarize_clusters(
    points: DataFrame, centres: Sequence[Point]
) -> list[_ClusterSummary]:
    """Return the sum of squared errors, mean and farthest point of each non-empty cluster."""
    farthest_point = F.array(
        *(F.max_by(metric, "distance") for metric in HEADLINE_METRICS)
    )
    sse = F.sum(F.array_min("squares"))
    summaries = (
        _assign_clusters(points, centres)
        .groupBy("cluster")
        .agg(sse, _mean_point(), farthest_point)
    )
    return [
        _ClusterSummary(row[1], tuple(row[2]), tuple(row[3]))
        for row in sorted(summaries.collect())
    ]


def _fit_centres(points: DataFrame, tolerance: float, max_passes: int) -> list[Point]:
    emotion_means = points.groupBy(emotion(F.col("flair"))).agg(_mean_point())
    centres = sorted(tuple(row[1]) for row in emotion_means.collect())
    for _ in range(max_passes):
        clusters = _summarize_clusters(points, centres)
        new_centres = [cluster.mean for cluster in clusters]
        # Reseed missing or empty clusters from the farthest points of the highest-SSE clusters.
        farthest_points = [
            cluster.outermost for cluster in sorted(clusters, reverse=True)
        ]
        new_centres += [point for point in farthest_points if point not in new_centres][
            : len(EMOTIONS) - len(new_centres)
        ]
        same_count = len(clusters) == len(new_centres) == len(centres)
        if same_count and all(
            math.dist(*pair) <= tolerance for pair in zip(centres, new_centres)
        ):
            return centres
        centres = sorted(new_centres)
    raise RuntimeError(f"The centres have not settled after {max_passes} passes.")


def cluster_profiles(
    scores: DataFrame, tolerance: float = 0.01, max_passes: int = 100
) -> DataFrame:
    """Fit five clusters on the headline scores and assign each post that has all three scores.

    There are fewer clusters only if there are fewer distinct points. Clusters are numbered by
    ascending ``flair``, and each centre lies within ``tolerance`` of its cluster's mean.

    Raises:
        RuntimeError: if the centres do not converge within ``max_passes`` iterations.
    """
    for metric in HEADLINE_METRICS:
        scores = scores.filter(F.col(metric).between(-1, 1))
    points = materialize(scores.select("id", *HEADLINE_METRICS))
    centres = _fit_centres(points, tolerance, max_passes)
    centre = F.get(
        F.lit(list(map(list, centres))).cast("array<array<double>>"), F.col("cluster")
    )
    coordinates = [
        centre[i].alias(f"centre_{name}") for i, name in enumerate(HEADLINE_METRICS)
    ]
    return _assign_clusters(points, centres).select(
        "id", "cluster", *coordinates, "distance"
    )
