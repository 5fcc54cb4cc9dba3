"""Queries that resample the score history into regular time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.functions.times import (
    HOUR,
    ceil_time,
    floor_time,
    instant,
    utc_day,
    utc_hour,
)
from threadmood.operators import series
from threadmood.plans.analysis import bucketize_history
from threadmood.plans.buckets import refresh_series, write_community_buckets
from threadmood.queries import shared_sql as sql
from threadmood.queries.dataset import Dataset

ZOOM_MINUTES = (15, 300, 1440)
REFRESH_FROM = "2024-03-15"


def bucketize_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history's gap-filled hourly means and counts to CSV and read them back."""
    dataset = Dataset(spark, data_dir)
    return bucketize_history(
        spark, dataset.path("score_history"), dataset.output("buckets")
    )


BUCKETIZE_REPORT_SQL = f"FROM {sql.series_sql(sql.SCORES)}"


def buckets_csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily buckets to CSV and read them back."""
    dataset = Dataset(spark, data_dir)
    return bucketize_history(
        spark, dataset.path("score_history"), dataset.output("buckets"), "1 day"
    )


BUCKETS_CSV_WRITE_SQL = f"FROM {sql.series_sql(sql.SCORES, minutes=1440)}"


def community_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate scores within each community and write its gap-filled hourly series."""
    dataset = Dataset(spark, data_dir)
    return write_community_buckets(
        spark, dataset.path("score_history"), dataset.output("buckets")
    )


COMMUNITY_BUCKETS_SQL = f"FROM {sql.series_sql(sql.COMMUNITY_SCORES, by='community')}"


def buckets_many_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample deduplicated scores into 15-minute, five-hour and daily buckets for zooming."""
    scores = Dataset(spark, data_dir).first_scores("timestamp")
    return series.bucketize_many(
        scores, [f"{minutes} minutes" for minutes in ZOOM_MINUTES]
    )


BUCKETS_MANY_WIDTHS_SQL = " UNION ALL ".join(
    f"SELECT {minutes} AS width_minutes, * FROM {sql.series_sql(sql.SCORES_BY_TIME, minutes)}"
    for minutes in ZOOM_MINUTES
)


def buckets_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly series as of ``REFRESH_FROM``, then refresh it with the later scores."""
    dataset = Dataset(spark, data_dir)
    scores = dataset.first_scores("timestamp")
    path = dataset.output("series")
    is_before_cutoff = F.col("scored_at") < instant(REFRESH_FROM)
    refresh_series(
        spark, scores.filter(is_before_cutoff), scores.filter(is_before_cutoff), path
    )
    return refresh_series(spark, scores, scores.filter(~is_before_cutoff), path)


_EARLY_SCORES = f"(FROM {sql.SCORES_BY_TIME} WHERE scored_at < '{REFRESH_FROM}')"
BUCKETS_REFRESH_SQL = f"""
SELECT whole.bucket, CASE
    WHEN early.bucket IS NULL THEN 'insert'
    WHEN [{sql.each("early.{0}_count")}] <> [{sql.each("whole.{0}_count")}] THEN 'update'
    ELSE 'keep' END AS change, whole.* EXCLUDE (bucket)
FROM {sql.series_sql(sql.SCORES_BY_TIME)} AS whole
LEFT JOIN {sql.series_sql(_EARLY_SCORES)} AS early ON whole.bucket = early.bucket"""


def time_floor_ceil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score's timestamp rounded down and up to the hour."""
    return (
        Dataset(spark, data_dir)
        .scores()
        .select(
            "seq",
            floor_time("timestamp", HOUR).alias("hour_floor"),
            ceil_time("timestamp", HOUR).alias("hour_ceil"),
        )
    )


TIME_FLOOR_CEIL_SQL = """
SELECT seq, date_trunc('hour', timestamp) AS hour_floor,
       date_trunc('hour', timestamp + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND) AS hour_ceil
FROM score_history"""


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UTC date and hour from each score's timestamp."""
    time_columns = [
        utc_day("timestamp").alias("day"),
        utc_hour("timestamp").alias("hour"),
    ]
    return Dataset(spark, data_dir).scores().select("seq", *time_columns)


TIME_PARTS_SQL = """
SELECT seq, timestamp::DATE AS day, hour(timestamp)::INTEGER AS hour FROM score_history"""


def time_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly time spine from the earliest score to the latest."""
    return series.build_time_spine(Dataset(spark, data_dir).scores())


TIME_SPINE_SQL = f"FROM {sql.time_spine_sql(sql.SCORES)}"


def bucket_mean_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and count of each metric per non-empty hourly bucket."""
    return series.compute_bucket_stats(Dataset(spark, data_dir).scores())


BUCKET_MEAN_COUNT_SQL = f"FROM {sql.bucket_stats_sql(sql.SCORES)}"


def spine_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly statistics with missing hours filled with nulls."""
    return series.fill_gaps(
        bucket_mean_count(spark, data_dir), time_spine(spark, data_dir)
    )


SPINE_GAP_FILL_SQL = (
    f"FROM ({TIME_SPINE_SQL}) LEFT JOIN ({BUCKET_MEAN_COUNT_SQL}) USING (bucket)"
)


def bucket_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly statistics with missing hours filled with zeros."""
    return series.zero_fill(spine_gap_fill(spark, data_dir))


BUCKET_ZERO_FILL_SQL = f"FROM {sql.series_sql(sql.SCORES)}"
