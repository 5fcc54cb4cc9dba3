"""Jobs that maintain stored bucket tables: per-community rebuilds and incremental refreshes."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.functions.times import HOUR, BucketWidth, floor_time
from threadmood.operators.history import (
    nullify_non_finite_metrics,
    first_scores_with_non_null_keys,
)
from threadmood.operators.series import (
    compute_bucket_stats,
    bucketize,
    earliest,
    build_series_upserts,
)
from threadmood.runtime import materialize
from threadmood.schemas import BUCKETS, COMMUNITY_BUCKETS, METRICS
from threadmood.sources.by_community import filter_by_community, write_by_community
from threadmood.sources.inputs import read_history
from threadmood.sources.stored import StoredTable


def write_community_buckets(
    spark: SparkSession, history_path: str, output_path: str, width: BucketWidth = HOUR
) -> DataFrame:
    """Clean and bucket the scores per community, then overwrite and return the combined table."""
    history = read_history(spark, history_path).filter(F.col("community").isNotNull())
    scores = nullify_non_finite_metrics(
        first_scores_with_non_null_keys(history, ["community", "timestamp"])
    )
    series = bucketize(scores, width, by=["community"], span=history)
    return write_by_community(series, output_path, "bucket")


def read_community_buckets(spark: SparkSession, path: str, community: str) -> DataFrame:
    """Read one community's series, using partition pruning and row group skipping."""
    table = spark.read.schema(f"{COMMUNITY_BUCKETS.toDDL()}, shard INT").parquet(path)
    return filter_by_community(table, community)


def get_series_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the stored table for a gap-filled series, keyed by ``bucket`` for upserts."""
    return StoredTable(spark, path, BUCKETS, key=["bucket"])


def refresh_series(
    spark: SparkSession,
    scores: DataFrame,
    new_scores: DataFrame,
    series_path: str,
    width: BucketWidth = HOUR,
) -> DataFrame:
    """Upsert the buckets affected by new or late-arriving scores into a stored series.

    Affected buckets are recomputed rather than incremented, so the refresh is idempotent.

    Args:
        scores: the cleaned history, including ``new_scores``.
        new_scores: history rows added since the last refresh; all rows for a new series.

    Returns:
        The full series, with each bucket's ``change``: ``insert``, ``update`` or ``keep``.
    """
    series_table = get_series_table(spark, series_path)
    existing_series = series_table.read()
    affected_buckets = materialize(
        new_scores.groupBy(floor_time("timestamp", width).alias("bucket")).agg(
            F.max("timestamp").alias("timestamp")
        )
    )
    recent_scores = scores.filter(
        F.col("timestamp") >= earliest(affected_buckets, "bucket")
    )
    updated_stats = compute_bucket_stats(recent_scores, width).join(
        affected_buckets.select("bucket"), "bucket"
    )

    count_cols = [f"{metric}_count" for metric in METRICS]
    counts_changed = reduce(
        or_, (F.col(name) != F.col("known")[name] for name in count_cols)
    )
    changes = materialize(
        build_series_upserts(updated_stats, existing_series, affected_buckets, width)
        .join(
            existing_series.select("bucket", F.struct(*count_cols).alias("known")),
            "bucket",
            "left",
        )
        .withColumn(
            "change",
            F.when(F.col("known").isNull(), "insert").when(counts_changed, "update"),
        )
        .filter(F.col("change").isNotNull())
        .drop("known")
    )
    series_table.upsert(changes)
    return (
        series_table.read()
        .join(changes.select("bucket", "change"), "bucket", "left")
        .fillna("keep", ["change"])
        .select("bucket", "change", *BUCKETS.names[1:])
    )
