"""Reports on posts joined with their scores: tags, authors, engagement and sentiment extremes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.functions.numbers import is_finite
from threadmood.functions.scores import is_negative
from threadmood.functions.times import utc_week
from threadmood.operators.history import (
    nullify_non_finite_metrics,
    first_scores_with_non_null_keys,
)
from threadmood.operators.posts import (
    get_current_posts,
    has_text,
    has_title_and_body,
    publish_time,
)
from threadmood.operators.ranking import with_running_total
from threadmood.operators.series import mean_count_aggregates, pooled_aggregates
from threadmood.reports.panels import EXTREMES_PER_SIDE, explode_sides, rank_extremes
from threadmood.runtime import materialize
from threadmood.schemas import HEADLINE_METRICS, METRICS

# Maps each engagement measure to its source column in the archive.
ENGAGEMENT = {"votes": "score", "comments": "num_comments"}


def join_first_scores(
    posts: DataFrame, history: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join posts to the metrics of their first score.

    Both sides are unique by ``id`` and already partitioned by it, so the join has no skew and
    adds no shuffle.
    """
    scores = nullify_non_finite_metrics(
        first_scores_with_non_null_keys(history, ["id"])
    ).select("id", *METRICS)
    return posts.join(scores, "id", how)


def weekly_extremes(scored_posts: DataFrame, k: int = EXTREMES_PER_SIDE) -> DataFrame:
    """Return the ``k`` most positive and most negative posts per community and week, with links."""
    valid_posts = scored_posts.dropna(subset=["community", "flair"])
    candidates = explode_sides(valid_posts.withColumn("week", utc_week(publish_time())))
    ranked = rank_extremes(candidates, ["community", "week"], ["created_utc", "id"], k)
    return ranked.select(
        "community", "week", "side", "place", "id", "flair", "title", "permalink"
    )


def engagement_stats(scored_posts: DataFrame) -> DataFrame:
    """Compute the mean and exact median of votes and comments per community and ``emotion``.

    Medians come from a cumulative histogram, so no task has to hold all of a group's values.
    """
    histogram = (
        scored_posts.filter(F.col("community").isNotNull())
        .select(
            "community",
            "emotion",
            *(F.col(c).alias(name) for name, c in ENGAGEMENT.items()),
        )
        .unpivot(["community", "emotion"], list(ENGAGEMENT), "measure", "value")
        .groupBy("community", "emotion", "measure", "value")
        .agg(F.count("*").alias("posts"), F.count("value").alias("n"))
    )
    cumulative = with_running_total(
        histogram, ["community", "emotion", "measure"], ["value"], "n"
    )
    value = F.col("value").cast("decimal(19, 0)")
    n = F.col("n")
    half = F.col("group_total") / 2
    # A group's midpoint falls either within one bin or on the boundary between two.
    is_median_bin = (n > 0) & half.between(
        F.col("running_total") - n, F.col("running_total")
    )

    def build_aggregates(measure: str) -> list[Column]:
        mask = F.col("measure") == measure
        mean = F.try_divide(
            F.sum(F.when(mask, value * n)).cast("double"), F.sum(F.when(mask, n))
        )
        median = F.avg(F.when(mask & is_median_bin, value.cast("double")))
        return [mean.alias(f"{measure}_mean"), median.alias(f"{measure}_median")]

    return cumulative.groupBy("community", "emotion").agg(
        F.sum(F.when(F.col("measure") == "votes", F.col("posts"))).alias("posts"),
        *build_aggregates("votes"),
        *build_aggregates("comments"),
    )


def tag_rollup(scored_posts: DataFrame) -> DataFrame:
    """Roll up post counts and mean scores at each ``level``: ``tag``, ``community`` and ``all``."""
    by_tag = materialize(
        scored_posts.filter(F.col("community").isNotNull())
        .groupBy("community", F.col("link_flair_text").alias("tag"))
        .agg(F.count("*").alias("posts"), *mean_count_aggregates(HEADLINE_METRICS))
    )
    rollup_aggs = [
        F.coalesce(F.sum("posts"), F.lit(0)).alias("posts"),
        *pooled_aggregates(HEADLINE_METRICS),
    ]
    by_community = by_tag.groupBy("community").agg(
        F.lit("community").alias("level"), *rollup_aggs
    )
    overall = by_tag.agg(F.lit("all").alias("level"), *rollup_aggs)
    return (
        by_tag.withColumn("level", F.lit("tag"))
        .unionByName(by_community, allowMissingColumns=True)
        .unionByName(overall, allowMissingColumns=True)
        .select(
            "level",
            "community",
            "tag",
            "posts",
            *(f"{m}_mean" for m in HEADLINE_METRICS),
        )
    )


def author_profiles(scored_posts: DataFrame) -> DataFrame:
    """Summarize each author's activity, main community and sentiment."""
    per_community = (
        scored_posts.filter(F.col("author").isNotNull())
        .groupBy("author", "community")
        .agg(
            F.count("*").alias("posts"),
            F.count("flair").alias("scored"),
            F.sum("flair").alias("flair_sum"),
            F.count_if(is_negative(F.col("flair"))).alias("negative"),
        )
    )
    sort_key = F.when(
        F.col("community").isNotNull(), F.struct(-F.col("posts"), "community")
    )
    return per_community.groupBy("author").agg(
        F.sum("posts").alias("posts"),
        F.count("community").alias("communities"),
        F.min(sort_key)["community"].alias("main_community"),
        F.sum("scored").alias("scored"),
        F.try_divide(F.sum("flair_sum"), F.sum("scored")).alias("flair_mean"),
        F.try_divide(F.sum("negative"), F.sum("scored")).alias("negative_share"),
    )


def scoring_funnel(archive: DataFrame) -> DataFrame:
    """Count each community's posts that reach a cleaned history, and those dropped by reason."""
    # Compute the flags before deduplicating to the latest fetch to avoid shuffling text columns.
    flagged = archive.withColumns(
        {"complete": has_title_and_body(), "scorable": has_text()}
    )
    is_complete = F.col("complete")
    is_scorable = F.col("scorable")
    retained_count = F.count_distinct(F.when(is_scorable, F.col("created_utc")))
    return (
        get_current_posts(flagged)
        .groupBy("community")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(~is_complete).alias("no_text"),
            F.count_if(is_complete & ~is_scorable).alias("blank"),
            (F.count_if(is_scorable) - retained_count).alias("same_time"),
            retained_count.alias("kept"),
        )
    )


def distinct_authors(archive: DataFrame, log2_registers: int = 15) -> DataFrame:
    """Estimate distinct ``authors`` and ``posts`` at levels ``week``, ``community`` and ``all``.

    HyperLogLog sketches are built once per community and week, then merged for the totals. At the
    default precision the standard error is about 0.6%, and small counts are practically exact.
    """
    sources = {"authors": "author", "posts": "id"}

    def build_sketch(column: str) -> Column:
        # Hash the values first because the sketch would otherwise ignore empty strings.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, log2_registers)

    weekly = materialize(
        archive.filter(F.col("community").isNotNull() & is_finite(F.col("created_utc")))
        .groupBy("community", utc_week(publish_time()).alias("week"))
        .agg(*(build_sketch(column).alias(name) for name, column in sources.items()))
    )
    union_aggs = [F.hll_union_agg(name, True).alias(name) for name in sources]
    by_community = weekly.groupBy("community").agg(
        F.lit("community").alias("level"), *union_aggs
    )
    return (
        weekly.withColumn("level", F.lit("week"))
        .unionByName(by_community, allowMissingColumns=True)
        .unionByName(
            weekly.agg(F.lit("all").alias("level"), *union_aggs),
            allowMissingColumns=True,
        )
        .select(
            "level",
            "community",
            "week",
            *(F.hll_sketch_estimate(n).alias(n) for n in sources),
        )
    )
