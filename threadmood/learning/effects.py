"""Decompose sentiment into community and author effects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmood.operators.lookup import Lookup
from threadmood.runtime import cached, materialize


def fit_community_and_author_effects(
    scored_posts: DataFrame, iterations: int = 10, shrinkage: float = 5.0
) -> DataFrame:
    """Fit ``flair`` as the overall mean plus a community effect plus an author effect.

    The two sets of effects are updated alternately. Each effect is shrunk towards zero as if it had
    ``shrinkage`` additional posts at the mean. Posts are pre-aggregated by author and community and
    stay partitioned by author, so each iteration shuffles only partial sums per community.

    Returns:
        ``kind`` (``community`` or ``author``), ``name``, ``posts`` and ``effect``.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    totals = materialize(
        scored_posts.dropna(subset=["author", "community", "flair"])
        .groupBy("author", "community")
        .agg(F.count("*").alias("n"), F.sum("flair").alias("total"))
    )
    overall_mean = totals.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    n = F.col("n")
    residual = F.col("total") - n * overall_mean
    author_window = Window.partitionBy("author")
    community_effect = F.sum(residual - n * F.col("author_effect")) / (
        F.sum(n) + shrinkage
    )
    author_effect = F.sum(residual - n * F.col("effect")).over(author_window) / (
        F.col("author_posts") + shrinkage
    )

    with cached(
        totals.withColumn("author_posts", F.sum(n).over(author_window))
    ) as cached_totals:
        fitted, lookup = cached_totals.withColumn("author_effect", F.lit(0.0)), None
        for _ in range(iterations):
            communities = materialize(
                fitted.groupBy("community").agg(
                    F.sum(n).alias("posts"), community_effect.alias("effect")
                )
            )
            lookup = lookup or Lookup.measure(communities, "community")
            joined = lookup.with_table(communities).join(cached_totals, ["author"])
            fitted = joined.withColumn("author_effect", author_effect)
        authors = materialize(
            fitted.groupBy("author").agg(
                F.sum(n).alias("posts"), F.max("author_effect").alias("effect")
            )
        )

    def select_output(effects: DataFrame, kind: str) -> DataFrame:
        key_columns = [F.lit(kind).alias("kind"), F.col(kind).alias("name")]
        return effects.select(*key_columns, "posts", "effect")

    return select_output(communities, "community").union(
        select_output(authors, "author")
    )
