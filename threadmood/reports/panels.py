"""Datasets for the dashboard panels.

Input scores must be timestamped, with finite or null metrics. Functions that group by emotion also
require an ``emotion`` column. Pass ``by`` to compute a panel for each group.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmood.functions.numbers import clamp
from threadmood.functions.scores import EMOTIONS, score_bin
from threadmood.functions.times import (
    DAY,
    HOUR,
    floor_time,
    format_time,
    utc_day,
    utc_hour,
)
from threadmood.operators.ranking import top_per_group
from threadmood.operators.series import fill_gaps, build_time_spine
from threadmood.schemas import HEADLINE_METRICS, METRICS

# Chart display names for the three headline metrics.
MODEL_LABELS = {"flair": "Flair", "tb_polarity": "TextBlob", "vader_compound": "VADER"}

MODEL_PAIRS = tuple(combinations(HEADLINE_METRICS, 2))
HOUR_COLUMNS = tuple(f"h{hour:02d}" for hour in range(24))
SIDES = ("positive", "negative")
EXTREMES_PER_SIDE = 3


def time_bounds(scores: DataFrame) -> DataFrame:
    """Return the time range and timestamp count per community and overall (``scope`` = ``all``)."""
    aggs = [
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count("timestamp").alias("dated_rows"),
    ]
    grouped = (
        scores.groupBy("community")
        .agg(*aggs)
        .select(F.lit("community").alias("scope"), "*")
    )
    overall = scores.agg(*aggs).withColumn("scope", F.lit("all"))
    return grouped.unionByName(overall, allowMissingColumns=True)


def daily_trend(
    scores: DataFrame, by: Sequence[str] = (), *, count_posts: bool = False
) -> DataFrame:
    """Average each metric per ``day`` over the full date range, with nulls for empty days."""
    daily = scores.groupBy(*by, floor_time("timestamp", DAY).alias("bucket")).agg(
        F.count("*").alias("posts"),
        *(F.avg(metric).alias(metric) for metric in METRICS),
    )
    trend = fill_gaps(
        daily, build_time_spine(scores, DAY, by, closing_step=False)
    ).select(
        *by,
        utc_day("bucket").alias("day"),
        F.coalesce("posts", F.lit(0)).alias("posts"),
        *METRICS,
    )
    return trend if count_posts else trend.drop("posts")


def emotion_counts() -> Column:
    """Build an aggregate that counts rows per emotion, as an array in ``EMOTIONS`` order."""
    return F.array(*(F.count_if(F.col("emotion") == name) for name in EMOTIONS))


def emotion_distribution(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` and ``share`` of each observed emotion, most frequent first."""
    counts_by_emotion = F.map_from_arrays(F.lit(list(EMOTIONS)), "counts")
    return (
        scores.groupBy(*by)
        .agg(emotion_counts().alias("counts"), F.count("*").alias("total"))
        .select(*by, F.explode(counts_by_emotion).alias("emotion", "count"), "total")
        .filter(F.col("count") > 0)
        .select(
            *by, "emotion", "count", (F.col("count") / F.col("total")).alias("share")
        )
        .orderBy(*by, F.desc("count"), "emotion")
    )


def hourly_heatmap(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot mean ``flair`` by hour, with one row per ``day`` that has a non-null score."""
    hourly = (
        scores.filter(F.col("flair").isNotNull())
        .groupBy(*by, floor_time("timestamp", HOUR).alias("bucket"))
        .agg(F.avg("flair").alias("flair"))
        .select(
            *by,
            utc_day("bucket").alias("day"),
            utc_hour("bucket").alias("hour"),
            "flair",
        )
    )
    pivoted = hourly.groupBy(*by, "day").pivot("hour", list(range(24))).max("flair")
    return pivoted.toDF(*by, "day", *HOUR_COLUMNS)


def emotion_means(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Average each headline metric per emotion."""
    means = (F.avg(name).alias(name) for name in HEADLINE_METRICS)
    return scores.groupBy(*by, "emotion").agg(*means)


def emotion_profile(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``emotion_means`` to one row per emotion and ``model`` for the radar chart."""
    labelled = emotion_means(scores, by).withColumnsRenamed(MODEL_LABELS)
    return labelled.unpivot(
        [*by, "emotion"], list(MODEL_LABELS.values()), "model", "mean"
    )


def model_points(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select each row's headline metrics and emotion for the model comparison plot."""
    return scores.select(*by, "seq", "timestamp", *HEADLINE_METRICS, "emotion")


def sample_points(
    scores: DataFrame, per_emotion: int = 500, seed: int = 0
) -> DataFrame:
    """Return a random sample of ``model_points`` for plotting, stratified by emotion.

    Keeps the rows with the lowest hashes of ``seq`` (bottom-k sampling), so the sample does not
    depend on row order. ``weight`` is the number of input rows that each sampled row represents.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "seq"), 1)
    hash_tier = F.floor(F.log2(row_hash + 1.0))
    # A log2 histogram of the hashes identifies exactly which tiers contain sampled rows. Only those
    # tiers, at most about twice the sample size, go to the single task that ranks each emotion.
    running_count = F.sum("count").over(Window.partitionBy("emotion").orderBy("tier"))
    group_size = F.sum("count")
    cutoffs = (
        scores.groupBy("emotion", hash_tier.alias("tier"))
        .count()
        .withColumn("has_winners", running_count - F.col("count") < per_emotion)
        .groupBy("emotion")
        .agg(
            F.max(F.when(F.col("has_winners"), F.col("tier"))).alias("last_tier"),
            (group_size / F.least(group_size, F.lit(per_emotion))).alias("weight"),
        )
    )
    points = model_points(scores)
    # Safe to broadcast: one row for each of the five emotions.
    candidates = points.join(F.broadcast(cutoffs), "emotion").filter(
        hash_tier <= F.col("last_tier")
    )
    sampled = top_per_group(candidates, ["emotion"], [row_hash, "seq"], per_emotion)
    return sampled.select(*points.columns, "weight")


def _pair_statistics(metric_a: str, metric_b: str) -> Column:
    """Build an aggregate of the count and Pearson correlation over rows that have both metrics."""
    both_present = F.col(metric_a).isNotNull() & F.col(metric_b).isNotNull()
    a = F.when(both_present, F.col(metric_a))
    b = F.when(both_present, F.col(metric_b))
    # Floating-point error can give a constant column nonzero variance, so compare min and max.
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    r = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return F.struct(
        F.lit(metric_a).alias("model_a"),
        F.lit(metric_b).alias("model_b"),
        F.count(a).alias("n"),
        F.when(both_vary, clamp(r, -1.0, 1.0)).alias("r"),
    )


def model_correlation(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count ``n`` and Pearson ``r`` (null if undefined) per pair of headline metrics."""
    pairs = F.array(*(_pair_statistics(a, b) for a, b in MODEL_PAIRS))
    return scores.groupBy(*by).agg(pairs.alias("pairs")).select(*by, F.inline("pairs"))


def scatter_density(scores: DataFrame, bins_per_unit: int = 16) -> DataFrame:
    """Bin the model comparison points into counts ``n`` per model pair, grid cell and emotion."""
    # Pre-aggregate on all three binned metrics so that few rows need exploding into pairs.
    bins = [
        score_bin(F.col(name), bins_per_unit).alias(name) for name in HEADLINE_METRICS
    ]
    histogram = scores.groupBy("emotion", *bins).count()
    pairs = [
        F.struct(
            F.lit(a).alias("model_a"),
            F.lit(b).alias("model_b"),
            F.col(a).alias("cell_a"),
            F.col(b).alias("cell_b"),
        )
        for a, b in MODEL_PAIRS
    ]
    return (
        histogram.select(F.inline(F.array(*pairs)), "emotion", "count")
        .dropna(subset=["cell_a", "cell_b"])
        .groupBy("model_a", "model_b", "cell_a", "cell_b", "emotion")
        .agg(F.sum("count").alias("n"))
    )


def explode_sides(scores: DataFrame) -> DataFrame:
    """Explode each row into one row per ``side``: ``positive`` and ``negative``."""
    return scores.withColumn("side", F.explode(F.lit(list(SIDES))))


def _extremes_sort_order() -> Column:
    flair = F.col("flair")
    return F.when(F.col("side") == "positive", -flair).otherwise(flair).asc_nulls_last()


def rank_extremes(
    candidates: DataFrame,
    by: Sequence[str],
    tiebreakers: Sequence[str],
    k: int = EXTREMES_PER_SIDE,
) -> DataFrame:
    """Return the ``k`` most extreme rows per group and ``side``, with their rank in ``place``."""
    return top_per_group(
        candidates, [*by, "side"], [_extremes_sort_order(), *tiebreakers], k
    )


def top_k_by_sentiment(
    scores: DataFrame, side: str, k: int = EXTREMES_PER_SIDE
) -> DataFrame:
    """Return the ``k`` rows with the highest (``positive``) or lowest (``negative``) ``flair``.

    Nulls sort last and ties go to the earlier row. Rows are not filtered by sign, so the two sides
    can overlap on small inputs.
    """
    candidates = scores.withColumn("side", F.lit(side))
    return candidates.orderBy(_extremes_sort_order(), "timestamp", "seq").limit(k)


def extreme_posts(
    scores: DataFrame, by: Sequence[str] = (), k: int = EXTREMES_PER_SIDE
) -> DataFrame:
    """Return the ``top_k_by_sentiment`` rows for both sides, with their rank in ``place``."""
    output_cols = ["seq", "timestamp", "flair", "emotion"]
    projected = scores.select(*by, *output_cols)
    highest, lowest = (top_k_by_sentiment(projected, side, k) for side in SIDES)
    candidates = explode_sides(projected) if by else highest.union(lowest)
    ranked = rank_extremes(candidates, by, ["timestamp", "seq"], k)
    return ranked.select(*by, "side", "place", *output_cols)


def build_panels(scores: DataFrame, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Build all dashboard tables from the same input rows, keyed by panel name."""
    builders = {
        "daily_trend": daily_trend,
        "emotion_distribution": emotion_distribution,
        "hourly_heatmap": hourly_heatmap,
        "emotion_profile": emotion_profile,
        "model_correlation": model_correlation,
        "extreme_posts": extreme_posts,
        "model_points": model_points,
    }
    return {name: build(scores, by) for name, build in builders.items()}


def unpivot_panels(panels: dict[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the six panels into one table of ``panel``, ``item``, ``measure`` and ``value``."""

    def to_long(panel: str, item: Column, measures: Sequence[str]) -> DataFrame:
        values = [F.col(measure).cast("double") for measure in measures]
        wide = panels[panel].select(
            *by, F.lit(panel).alias("panel"), item.alias("item"), *values
        )
        return wide.unpivot([*by, "panel", "item"], list(measures), "measure", "value")

    day = F.col("day").cast("string")
    extreme_key = F.concat_ws("/", "side", "place", format_time("timestamp"))
    profile_cols = F.lit("emotion_profile"), "emotion", "model", "mean"
    return (
        to_long("daily_trend", day, METRICS)
        .union(to_long("emotion_distribution", F.col("emotion"), ["count", "share"]))
        .union(to_long("hourly_heatmap", day, HOUR_COLUMNS))
        .union(panels["emotion_profile"].select(*by, *profile_cols))
        .union(
            to_long(
                "model_correlation", F.concat_ws("/", "model_a", "model_b"), ["n", "r"]
            )
        )
        .union(to_long("extreme_posts", extreme_key, ["flair"]))
    )
