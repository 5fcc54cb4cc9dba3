"""Estimate valences for words missing from the lexicon."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmood.functions.text import words
from threadmood.operators.lookup import Lookup
from threadmood.runtime import cached, materialize


def propagate_valences(
    texts: DataFrame, lexicon: DataFrame, min_posts: int = 5, iterations: int = 5
) -> DataFrame:
    """Propagate known valences to out-of-lexicon words found in at least ``min_posts`` posts.

    Each iteration assigns every post the mean value of its words, then every out-of-lexicon word
    the mean value of its posts. Lexicon valences stay fixed. Propagating through posts avoids
    generating word pairs. Word occurrences stay partitioned by post, so each iteration shuffles
    only partial sums per word.

    Returns:
        ``word``, its number of ``posts`` and its estimated ``valence``.
    """
    valence, value = F.col("valence"), F.col("value")
    distinct_words = F.explode(F.array_distinct(words("text"))).alias("word")
    with cached(texts.select("id", distinct_words)) as occurrences:
        vocabulary = materialize(
            occurrences.groupBy("word")
            .agg(F.count("*").alias("posts"))
            .join(lexicon.select("word", "valence"), "word", "left")
            .filter(valence.isNotNull() | (F.col("posts") >= min_posts))
            .select(
                "word",
                valence.isNotNull().alias("known"),
                "posts",
                F.coalesce(valence, F.lit(0.0)).alias("value"),
            )
        )
        lookup = Lookup.measure(vocabulary, "word")
        seed_words, estimates = vocabulary.filter("known"), vocabulary.filter(
            ~F.col("known")
        )
        for _ in range(iterations):
            estimates = materialize(
                lookup.with_table(seed_words.union(estimates))
                .join(occurrences, ["id"])
                .withColumn("post_value", F.avg(value).over(Window.partitionBy("id")))
                .filter(~F.col("known"))
                .groupBy("word", "known")
                .agg(F.count("*").alias("posts"), F.avg("post_value").alias("value"))
            )
    return estimates.select("word", "posts", value.alias("valence"))
