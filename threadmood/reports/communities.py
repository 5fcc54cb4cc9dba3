"""Reports on each community's sentiment over time.

Scores are aggregated by hour, day or week before window functions are applied, so a window
partition holds one row per period regardless of the community's post volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmood.functions.scores import EMOTIONS, is_negative, mean_aggregates
from threadmood.functions.times import (
    DAY,
    HOUR,
    epoch_bucket_index,
    utc_day,
    utc_month,
    utc_week,
)
from threadmood.operators.lookup import Lookup
from threadmood.operators.ranking import with_rank
from threadmood.operators.series import fill_gaps
from threadmood.reports.panels import emotion_counts
from threadmood.schemas import HEADLINE_METRICS

TREND_METRICS = ("flair", "vader_compound")

# Smoothing runs in segments of this many half-lives so that weights cannot overflow. Each segment
# includes a lookback period; older values have weights far below double precision.
_SEGMENT_HALF_LIVES = 512
_LOOKBACK_HALF_LIVES = 128


def rolling_trend(scores: DataFrame, days: int = 7) -> DataFrame:
    """Return each community's daily means and rolling means over ``days`` calendar days."""
    totals = F.struct(
        F.count("*").alias("posts"),
        *(F.sum(metric).alias(f"{metric}_sum") for metric in TREND_METRICS),
        *(F.count(metric).alias(f"{metric}_count") for metric in TREND_METRICS),
    )
    community_window = Window.partitionBy("community")
    gap_end = F.date_sub(
        F.lead("busy_day").over(community_window.orderBy("busy_day")), 1
    )
    # Explode each active day into itself and the empty days after it to fill gaps without a join.
    daily_totals = (
        scores.groupBy("community", utc_day("timestamp").alias("busy_day"))
        .agg(totals.alias("totals"))
        .withColumn("until", F.coalesce(gap_end, "busy_day"))
        .withColumn("day", F.explode(F.sequence("busy_day", "until")))
        .withColumn(
            "totals", F.when(F.col("day") == F.col("busy_day"), F.col("totals"))
        )
        .select("community", "day", "totals.*")
    )
    rolling_window = community_window.orderBy("day").rowsBetween(1 - days, 0)

    def rolling_mean(metric: str) -> Column:
        total = F.sum(f"{metric}_sum")
        count = F.sum(f"{metric}_count")
        return F.try_divide(total.over(rolling_window), count.over(rolling_window))

    return daily_totals.select(
        "community",
        "day",
        F.coalesce("posts", F.lit(0)).alias("posts"),
        *(
            F.try_divide(f"{m}_sum", f"{m}_count").alias(f"{m}_mean")
            for m in TREND_METRICS
        ),
        *(rolling_mean(metric).alias(f"{metric}_{days}d") for metric in TREND_METRICS),
    )


def weekly_emotions(scores: DataFrame) -> DataFrame:
    """Return each community's weekly emotion distribution and week-over-week change in share."""
    week_window = Window.partitionBy("community").orderBy("week")
    is_consecutive = F.datediff("week", F.lag("week").over(week_window)) == 7
    previous_week = F.when(
        is_consecutive, F.lag(F.struct("counts", "total")).over(week_window)
    )
    share = F.col("count") / F.col("total")
    previous_share = F.get("before.counts", F.col("index")) / F.col("before.total")
    return (
        scores.groupBy("community", utc_week("timestamp").alias("week"))
        .agg(emotion_counts().alias("counts"), F.count("*").alias("total"))
        .withColumn("before", previous_week)
        .select("*", F.posexplode("counts").alias("index", "count"))
        .select(
            "community",
            "week",
            F.get(F.lit(list(EMOTIONS)), F.col("index")).alias("emotion"),
            "count",
            share.alias("share"),
            (share - previous_share).alias("share_change"),
        )
    )


def detect_spikes(
    scores: DataFrame,
    baseline_days: int = 14,
    min_samples: int = 10,
    threshold: float = 3.0,
) -> DataFrame:
    """Compute the z-score of each community's daily mean ``flair`` against a trailing baseline.

    ``spike`` is ``up`` or ``down`` when ``abs(z)`` exceeds ``threshold``. ``z`` is null if the
    baseline has fewer than ``min_samples`` values or if they are all equal.
    """
    daily_stats = (
        scores.filter(F.col("flair").isNotNull())
        .groupBy("community", utc_day("timestamp").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.avg("flair").alias("flair_mean"),
            F.var_pop("flair").alias("variance"),
            F.min("flair").alias("lowest"),
            F.max("flair").alias("highest"),
        )
    )
    window = (
        Window.partitionBy("community")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    size = F.col("baseline_size")
    mean = F.col("baseline_mean")
    # Pool the daily variances around the baseline mean to avoid subtracting two large sums.
    sum_squares = F.aggregate(
        "baseline",
        F.lit(0.0),
        lambda acc, day: acc
        + day["n"] * (day["variance"] + (day["flair_mean"] - mean) ** 2),
    )
    z = F.try_divide(
        (F.col("flair_mean") - mean) * F.sqrt("n"), F.sqrt(sum_squares / (size - 1))
    )
    spike = F.when(F.col("z") > threshold, "up").when(F.col("z") < -threshold, "down")
    return (
        daily_stats.withColumns(
            {
                "baseline": F.collect_list(
                    F.struct("n", "flair_mean", "variance")
                ).over(window),
                "baseline_size": F.sum("n").over(window),
                "baseline_sum": F.sum(F.col("n") * F.col("flair_mean")).over(window),
                "varies": F.min("lowest").over(window) < F.max("highest").over(window),
            }
        )
        .withColumn("baseline_mean", F.col("baseline_sum") / size)
        .withColumn("z", F.when((size >= min_samples) & F.col("varies"), z))
        .withColumn("spike", spike.otherwise("none"))
        .select("community", "day", "n", "flair_mean", "baseline_mean", "z", "spike")
    )


def _hour_start(epoch_hour: Column) -> Column:
    return F.timestamp_seconds(epoch_hour * HOUR.seconds)


def find_activity_gaps(scores: DataFrame) -> DataFrame:
    """Find ranges of consecutive hours with no scores between each community's active hours."""
    hour = F.col("hour")
    next_active_hour = F.col("next_busy")
    return (
        scores.select("community", epoch_bucket_index("timestamp", HOUR).alias("hour"))
        .dropna()
        .distinct()
        .withColumn(
            "next_busy",
            F.lead(hour).over(Window.partitionBy("community").orderBy(hour)),
        )
        .filter(next_active_hour > hour + 1)
        .select(
            "community",
            _hour_start(hour + 1).alias("gap_start"),
            _hour_start(next_active_hour).alias("gap_end"),
            (next_active_hour - hour - 1).alias("hours"),
        )
    )


def smoothed_trend(scores: DataFrame, half_life: timedelta = DAY) -> DataFrame:
    """Return each community's exponentially weighted mean ``flair`` for every hour with a score.

    A value's ``weight`` halves every ``half_life``. Scaling each hour by 2 ** (its time in
    half-lives) turns the recurrence into cumulative sums, which avoids iteration.
    """
    half_lives = F.col("hour") / (half_life / HOUR)
    output_segment = F.floor(half_lives / _SEGMENT_HALF_LIVES)
    last_segment = F.floor((half_lives + _LOOKBACK_HALF_LIVES) / _SEGMENT_HALF_LIVES)
    scale = F.pow(F.lit(2.0), half_lives - F.col("stretch") * _SEGMENT_HALF_LIVES)
    cumulative_window = Window.partitionBy("community", "stretch").orderBy("hour")
    return (
        scores.filter(F.col("flair").isNotNull())
        .groupBy("community", epoch_bucket_index("timestamp", HOUR).alias("hour"))
        .agg(F.count("*").alias("n"), F.sum("flair").alias("total"))
        .withColumn("stretch", F.explode(F.sequence(output_segment, last_segment)))
        .withColumns(
            {
                "level": F.sum(F.col("total") * scale).over(cumulative_window) / scale,
                "weight": F.sum(F.col("n") * scale).over(cumulative_window) / scale,
            }
        )
        .filter(F.col("stretch") == output_segment)
        .select(
            "community",
            _hour_start(F.col("hour")).alias("bucket"),
            "n",
            (F.col("level") / F.col("weight")).alias("smoothed"),
            "weight",
        )
    )


def monthly_ranking(scores: DataFrame) -> DataFrame:
    """Return each community's monthly means and its rank (``place``) by mean ``flair``."""
    monthly_stats = (
        scores.filter(F.col("flair").isNotNull())
        .groupBy(utc_month("timestamp").alias("month"), "community")
        .agg(
            F.count("*").alias("posts"),
            *mean_aggregates(HEADLINE_METRICS),
            F.avg(is_negative(F.col("flair")).cast("double")).alias("negative_share"),
        )
    )
    # Round to nine decimals so equal means tie regardless of floating-point summation order.
    return with_rank(monthly_stats, ["month"], [F.round("flair_mean", 9).desc()])


def score_quantiles(
    scores: DataFrame,
    percentiles: tuple[int, ...] = (5, 25, 50, 75, 95),
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate quantiles of each headline score per community with mergeable sketches.

    Each ``value`` is an observed score whose rank error is at most about ``n / accuracy``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("n"),
            F.percentile_approx(metric, probabilities, accuracy).alias("values"),
        )
        for metric in HEADLINE_METRICS
    ]
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "values")
    return (
        scores.groupBy("community")
        .agg(F.array(*summaries).alias("summaries"))
        .select("community", F.inline("summaries"))
        .select(
            "community",
            "metric",
            "n",
            F.explode(percentile_map).alias("percent", "value"),
        )
        .select("community", "metric", "percent", "n", "value")
    )


def request_summary(scores: DataFrame, requests: DataFrame) -> DataFrame:
    """Return counts and means for all five emotions in each request's community and date range."""
    date_ranges = requests.select("request_id", "community", "start_date", "end_date")
    emotion_stats = (
        Lookup.measure(date_ranges, "community")
        .join(scores, ["timestamp"])
        .filter(F.col("timestamp").between(F.col("start_date"), F.col("end_date")))
        .groupBy("request_id", "emotion")
        .agg(F.count("*").alias("count"), *mean_aggregates(HEADLINE_METRICS))
    )
    spine = requests.select(
        "request_id", F.explode(F.lit(list(EMOTIONS))).alias("emotion")
    )
    return fill_gaps(emotion_stats, spine).fillna(0, ["count"])
