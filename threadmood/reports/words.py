"""Word-level reports on posts. Words are counted in the same stage that tokenizes the text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions.scores import mean_aggregates
from threadmood.functions.text import words
from threadmood.functions.times import utc_day
from threadmood.operators.lookup import Lookup
from threadmood.operators.posts import has_text, post_words, publish_time
from threadmood.operators.ranking import top_per_group
from threadmood.reports.communities import TREND_METRICS
from threadmood.reports.posts import join_first_scores
from threadmood.runtime import materialize


def keyword_trend(
    posts: DataFrame, history: DataFrame, searches: DataFrame
) -> DataFrame:
    """Compute daily volume and sentiment of posts containing every term of each ``search_query``.

    Posts are joined to queries with ``word`` as the join key, so a post is never compared with a
    query that shares none of its words.
    """
    query_terms = (
        searches.select("search_query")
        .distinct()
        .withColumn("terms", F.array_distinct(words("search_query")))
        .select(
            "search_query",
            F.size("terms").alias("needed"),
            F.explode("terms").alias("word"),
        )
    )
    tokens = posts.withColumn("day", utc_day(publish_time())).select(
        "id", "day", F.explode(post_words()).alias("word")
    )
    matches = (
        Lookup.measure(query_terms, "word")
        .join(tokens, ["id"])
        .groupBy("id", "day", "search_query", "needed")
        .agg(F.count_distinct("word").alias("found"))
        .filter(F.col("found") == F.col("needed"))
    )
    return (
        join_first_scores(matches, history, "left")
        .groupBy("search_query", "day")
        .agg(F.count("*").alias("posts"), *mean_aggregates(TREND_METRICS))
    )


def influential_words(posts: DataFrame, lexicon: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` lexicon words by absolute total valence per community and ``side``."""
    valence = F.col("valence")
    valence_lookup = Lookup.measure(
        lexicon.select("word", "valence").filter(valence != 0), "word"
    )
    tokens = posts.filter(F.col("community").isNotNull() & has_text()).select(
        "id", "community", F.explode(post_words()).alias("word")
    )
    totals = (
        valence_lookup.join(tokens, ["id"])
        .groupBy("id", "community", "word", "valence")
        .count()
        .groupBy("community", "word", "valence")
        .agg(F.sum("count").alias("occurrences"), F.count("*").alias("posts"))
        .withColumn("total", F.col("occurrences") * valence)
        .withColumn("side", F.when(valence > 0, "positive").otherwise("negative"))
    )
    sort_order = [F.round(F.abs("total"), 6).desc(), "word"]
    return top_per_group(totals, ["community", "side"], sort_order, k).select(
        "community", "side", "place", "word", "occurrences", "posts", "total"
    )


def frequent_words(scored_posts: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the words with a relative frequency of at least ``min_share`` within an ``emotion``.

    Counts are exact. Grouping by emotion and word distributes the work across the cluster, whereas
    merging one sketch per emotion would limit parallelism to five tasks.
    """
    counts = materialize(
        scored_posts.select("emotion", F.explode(post_words()).alias("word"))
        .groupBy("emotion", "word")
        .agg(F.count("*").alias("occurrences"))
    )
    # Safe to broadcast: one row for each of the five emotions.
    totals = F.broadcast(
        counts.groupBy("emotion").agg(F.sum("occurrences").alias("total"))
    )
    return counts.join(totals, "emotion").filter(
        F.col("occurrences") >= min_share * F.col("total")
    )
