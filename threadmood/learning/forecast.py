"""Forecast hourly post volume and sentiment from weekly seasonality."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmood.functions.numbers import clamp
from threadmood.functions.times import (
    HOUR,
    TimestampLike,
    as_utc,
    floor_time,
    instant,
    seconds_between,
    utc_day,
    utc_hour,
)
from threadmood.operators.series import fill_gaps, build_time_spine
from threadmood.runtime import materialize

WEEK = timedelta(weeks=1)

# Half-life of the exponential decay applied to each hourly observation's weight.
HALF_LIFE = 4 * WEEK
# Hourly volume is capped at this multiple of the 90th percentile for that hour of day, plus one.
SURGE_FACTOR = 3
# Pseudo-count, in posts, that shrinks each weekday's sentiment towards the overall mean.
MOOD_SHRINKAGE = 500


def _weekly_slot_columns() -> dict[str, Column]:
    return {"weekday": F.weekday(utc_day("bucket")), "hour": utc_hour("bucket")}


def _aggregate_weighted_slots(history: DataFrame, cutoff: TimestampLike) -> DataFrame:
    """Aggregate a gap-free hourly series by weekday and hour, with time decay and capped spikes.

    Returns:
        One row per weekday and hour: the weighted mean ``volume``, the weighted count of scored
        posts as ``rated``, and the weighted sum of their scores as ``mood``.
    """
    half_lives = seconds_between("bucket", instant(cutoff)) / HALF_LIFE.total_seconds()
    p90_volume = F.percentile_approx("posts", 0.9).over(Window.partitionBy("hour"))
    weight = F.pow(F.lit(0.5), half_lives)
    weighted_count = weight * F.least("rated", "volume")
    sentiment = F.coalesce(clamp(F.col("flair_mean"), -1.0, 1.0), F.lit(0.0))
    return (
        history.withColumns(_weekly_slot_columns())
        .withColumn("volume", F.least("posts", SURGE_FACTOR * p90_volume + 1))
        .groupBy("weekday", "hour")
        .agg(
            F.try_divide(F.sum(weight * F.col("volume")), F.sum(weight)).alias(
                "volume"
            ),
            F.sum(weighted_count).alias("rated"),
            F.sum(weighted_count * sentiment).alias("mood"),
        )
    )


def _weekly_profile(history: DataFrame, cutoff: TimestampLike) -> DataFrame:
    """Estimate the expected volume and sentiment for each weekday and hour.

    Volume is an hour-of-day baseline times a weekday factor. These 31 parameters are far less
    noisy than 168 separate means.
    """

    def sum_by_weekday(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("weekday"))

    hourly_baselines = {
        f"usual_{column}": F.avg(column).over(Window.partitionBy("hour"))
        for column in ("volume", "rated", "mood")
    }
    weekday_factor = F.try_divide(
        sum_by_weekday("volume"), sum_by_weekday("usual_volume")
    )
    baseline_sentiment = F.try_divide(
        sum_by_weekday("usual_mood"), sum_by_weekday("usual_rated")
    )
    sentiment = (sum_by_weekday("mood") + MOOD_SHRINKAGE * baseline_sentiment) / (
        sum_by_weekday("rated") + MOOD_SHRINKAGE
    )
    slots = _aggregate_weighted_slots(history, cutoff).withColumns(hourly_baselines)
    return slots.select(
        "weekday",
        "hour",
        (F.col("usual_volume") * weekday_factor).alias("posts_forecast"),
        clamp(sentiment, -1.0, 1.0).alias("flair_forecast"),
    )


def forecast_hours(
    scores: DataFrame, cutoff: TimestampLike, horizon: timedelta = WEEK
) -> DataFrame:
    """Forecast each hour of the ``horizon`` starting at ``cutoff``, using only earlier scores.

    Returns:
        ``bucket``, the actual ``posts`` and ``flair_mean`` where available, and
        ``posts_forecast`` and ``flair_forecast``, which default to 0 if there is no history.
    """
    cutoff = as_utc(cutoff)
    if cutoff.timestamp() % HOUR.seconds:
        raise ValueError(f"The cutoff must lie on a full hour, unlike {cutoff}.")
    hourly = materialize(
        scores.filter(F.col("timestamp") < instant(cutoff + horizon))
        .groupBy(floor_time("timestamp", HOUR).alias("bucket"))
        .agg(
            F.count("*").alias("posts"),
            F.count("flair").alias("rated"),
            F.avg("flair").alias("flair_mean"),
        )
    )
    bounds = F.array(
        F.least(F.min("bucket"), instant(cutoff)), instant(cutoff + horizon - HOUR)
    )
    time_range = hourly.agg(bounds.alias("ends")).select(
        F.explode("ends").alias("timestamp")
    )
    series = fill_gaps(hourly, build_time_spine(time_range)).fillna(
        0, ["posts", "rated"]
    )
    before_cutoff = F.col("bucket") < instant(cutoff)
    forecast_columns = ["posts_forecast", "flair_forecast"]
    return (
        series.filter(~before_cutoff)
        .withColumns(_weekly_slot_columns())
        .join(
            _weekly_profile(series.filter(before_cutoff), cutoff),
            list(_weekly_slot_columns()),
            "left",
        )
        .fillna(0, forecast_columns)
        .select("bucket", "posts", "flair_mean", *forecast_columns)
    )
