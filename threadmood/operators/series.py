"""Resampling of scores into regular time series: bucketing, time spines and gap filling."""

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.functions.times import (
    HOUR,
    BucketWidth,
    as_width,
    ceil_time,
    floor_time,
    width_micros,
)
from threadmood.runtime import materialize
from threadmood.schemas import METRICS

# A time spine is generated in chunks of this many steps, so no array or task holds a whole series.
SPINE_STEPS_PER_CHUNK = 4096


@cache
def mean_count_aggregates(metrics: tuple[str, ...] = METRICS) -> Sequence[Column]:
    """Return the ``<metric>_mean`` and ``<metric>_count`` aggregates over non-null values."""
    return [
        agg_func(metric).alias(f"{metric}_{statistic}")
        for metric in metrics
        for statistic, agg_func in (("mean", F.avg), ("count", F.count))
    ]


@cache
def pooled_aggregates(metrics: tuple[str, ...] = METRICS) -> Sequence[Column]:
    """Return aggregates that roll up partial means and counts into weighted means and totals."""
    aggregates = []
    for metric in metrics:
        mean_col = f"{metric}_mean"
        count_col = f"{metric}_count"
        aggregates.append(
            F.try_divide(
                F.sum(F.col(mean_col) * F.col(count_col)), F.sum(count_col)
            ).alias(mean_col)
        )
        aggregates.append(F.sum(count_col).alias(count_col))
    return aggregates


def compute_bucket_stats(
    scores: DataFrame, width: BucketWidth = HOUR, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each metric's mean and count per non-empty bucket, keyed by bucket start time."""
    return (
        scores.filter(F.col("timestamp").isNotNull())
        .groupBy(*by, floor_time("timestamp", width).alias("bucket"))
        .agg(*mean_count_aggregates())
    )


def build_time_spine(
    timestamps: DataFrame,
    width: BucketWidth = HOUR,
    by: Sequence[str] = (),
    *,
    closing_step: bool = True,
) -> DataFrame:
    """Generate every ``bucket`` start from the earliest to latest ``timestamp``, per ``by`` group.

    Args:
        closing_step: end at the first bucket boundary at or after the latest timestamp. This adds
            an empty trailing bucket unless that timestamp falls on a boundary.
    """
    step_micros = width_micros(width)
    align_end = ceil_time if closing_step else floor_time
    bounds = timestamps.groupBy(*by).agg(
        F.unix_micros(floor_time(F.min("timestamp"), width)).alias("first"),
        F.unix_micros(align_end(F.max("timestamp"), width)).alias("last"),
    )
    chunk_starts = F.sequence(
        "first", "last", F.lit(step_micros * SPINE_STEPS_PER_CHUNK).cast("long")
    )
    chunk_end = F.least(
        F.col("start") + step_micros * (SPINE_STEPS_PER_CHUNK - 1), "last"
    )
    chunk_steps = F.sequence("start", chunk_end, F.lit(step_micros).cast("long"))
    # Chunk rows are tiny, so without an explicit partition count Spark explodes them in one task.
    num_partitions = timestamps.sparkSession.sparkContext.defaultParallelism
    return (
        bounds.select(*by, "last", F.explode(chunk_starts).alias("start"))
        .repartition(num_partitions, *by, "start")
        .select(*by, F.explode(chunk_steps).alias("at"))
        .select(*by, F.timestamp_micros("at").alias("bucket"))
    )


def fill_gaps(stats: DataFrame, spine: DataFrame) -> DataFrame:
    """Left join the statistics onto the spine, leaving nulls for missing buckets.

    Uses a null-safe join on all of the spine's columns.
    """
    key_aliases = {key: f"_{key}" for key in spine.columns}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return spine.join(
        stats.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())


def zero_fill(stats: DataFrame) -> DataFrame:
    """Fill null means and counts with 0. The count distinguishes a true 0 from an empty bucket."""
    return stats.fillna(
        0, [name for name in stats.columns if name.endswith(("_mean", "_count"))]
    )


def bucketize(
    scores: DataFrame,
    width: BucketWidth = HOUR,
    by: Sequence[str] = (),
    span: DataFrame | None = None,
) -> DataFrame:
    """Build a series of means and counts for each ``by`` group, with gaps filled with zeros.

    Args:
        span: a cheaper DataFrame with the same groups and min/max timestamps, such as the history
            before cleaning. If omitted, the scores are scanned again to find their time range.
    """
    spine = build_time_spine(scores if span is None else span, width, by)
    return zero_fill(fill_gaps(compute_bucket_stats(scores, width, by), spine))


def bucketize_many(scores: DataFrame, widths: Sequence[BucketWidth]) -> DataFrame:
    """Build gap-filled series at several whole-minute widths, identified by ``width_minutes``.

    The scores are aggregated once, at the greatest common divisor of the widths; each series is
    then rolled up from those buckets.
    """
    minute = timedelta(minutes=1)
    durations = sorted({as_width(width) for width in widths})
    if not durations or any(duration % minute for duration in durations):
        raise ValueError(
            "Give at least one bucket width, and only widths of whole minutes."
        )
    base_width = minute * math.gcd(*(duration // minute for duration in durations))
    base_stats = materialize(
        scores.filter(F.col("timestamp").isNotNull())
        .groupBy(floor_time("timestamp", base_width).alias("bucket"))
        .agg(F.max("timestamp").alias("timestamp"), *mean_count_aggregates())
    )

    def build_series(duration: timedelta) -> DataFrame:
        stats = base_stats.groupBy(floor_time("bucket", duration).alias("bucket")).agg(
            *pooled_aggregates()
        )
        filled = zero_fill(fill_gaps(stats, build_time_spine(base_stats, duration)))
        return filled.select(F.lit(duration // minute).alias("width_minutes"), "*")

    return reduce(DataFrame.unionByName, map(build_series, durations))


def build_series_upserts(
    updated_stats: DataFrame,
    existing_series: DataFrame,
    new_scores: DataFrame,
    width: BucketWidth = HOUR,
) -> DataFrame:
    """Return the rows to upsert into a stored series, including empty buckets to fill gaps.

    Args:
        updated_stats: recomputed statistics for the buckets that contain ``new_scores``.
        existing_series: the currently stored series.
        new_scores: newly arrived scores, which may extend the series at either end.
    """
    timestamps = existing_series.select(F.col("bucket").alias("timestamp")).union(
        new_scores.select("timestamp")
    )
    new_buckets = build_time_spine(timestamps, width).join(
        existing_series, "bucket", "anti"
    )
    return zero_fill(new_buckets.join(updated_stats, "bucket", "full"))


def earliest(df: DataFrame, timestamp_col: str) -> Column:
    """Collect a column's minimum timestamp and return it as a literal for predicate pushdown."""
    micros = df.agg(F.unix_micros(F.min(timestamp_col))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("long"))
