"""Sentiment reports by local weekday and hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions.scores import mean_aggregates
from threadmood.functions.times import utc_day, utc_hour
from threadmood.operators.series import fill_gaps


def weekday_heatmap(scores: DataFrame, time_zones: Sequence[str]) -> DataFrame:
    """Return post count and mean ``flair`` for all 168 local hours of the week, per time zone.

    ``weekday`` runs from 1 (Monday) to 7. Local times account for daylight saving time.
    """
    local_time_parts = []
    for time_zone in time_zones:
        local_timestamp = F.from_utc_timestamp("timestamp", time_zone)
        local_time_parts.append(
            F.struct(
                F.lit(time_zone).alias("zone"),
                (F.weekday(utc_day(local_timestamp)) + 1).alias("weekday"),
                utc_hour(local_timestamp).alias("hour"),
            )
        )
    hourly_stats = (
        scores.select("flair", F.inline(F.array(*local_time_parts)))
        .groupBy("zone", "weekday", "hour")
        .agg(F.count("*").alias("posts"), *mean_aggregates(["flair"]))
    )
    spine = scores.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        F.explode(F.lit(list(time_zones))).alias("zone"),
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"),
        (F.col("id") % 24).cast("int").alias("hour"),
    )
    return fill_gaps(hourly_stats, spine).fillna(0, ["posts"])
