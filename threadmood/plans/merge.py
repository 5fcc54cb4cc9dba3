"""Jobs that upsert batches into keyed tables. Only new or changed rows are written."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.operators.history import (
    nullify_non_finite_metrics,
    first_scores,
    post_key,
)
from threadmood.operators.posts import get_current_posts, filter_valid_fetches
from threadmood.runtime import materialize
from threadmood.schemas import ARCHIVE, HISTORY, STRING, TIMESTAMP, build_schema
from threadmood.sources.stored import StoredTable

CURRENT_POSTS_SCHEMA = build_schema(ARCHIVE, first_fetched_at=TIMESTAMP)
POST_HISTORY_SCHEMA = build_schema(HISTORY, post_key=STRING)


def _find_changed_posts(fetches: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ids of new or changed posts, with ``first_fetched_at`` and a ``refetched`` flag."""
    incoming = (
        filter_valid_fetches(fetches)
        .groupBy("id")
        .agg(F.max("fetch_id").alias("latest"), F.min("fetched_at").alias("earliest"))
    )
    refetched = F.col("fetch_id").isNull() | (F.col("latest") > F.col("fetch_id"))
    first_fetched_at = F.least("earliest", "first_fetched_at").alias("first_fetched_at")
    return (
        incoming.join(existing, "id", "left")
        .filter(refetched | (F.col("earliest") < F.col("first_fetched_at")))
        .select("id", first_fetched_at, refetched.alias("refetched"))
    )


def merge_posts(spark: SparkSession, fetches: DataFrame, table_path: str) -> DataFrame:
    """Upsert fetches into the current posts table and return the table.

    Each post keeps the values of its latest fetch and the time of its first. An older fetch never
    overwrites a newer one, so batches can arrive out of order or be replayed. Change detection uses
    only narrow columns; stored text is read only if a post's ``first_fetched_at`` moves earlier.
    """
    table = StoredTable(spark, table_path, CURRENT_POSTS_SCHEMA, key=["id"])
    existing = table.read()
    changed = materialize(_find_changed_posts(fetches, existing))
    update_sources = {
        True: get_current_posts(fetches),
        False: existing.drop("first_fetched_at"),
    }
    updates = [
        update_sources[refetched].join(
            changed.filter(F.col("refetched") == refetched), "id"
        )
        for refetched in changed.agg(F.collect_set("refetched")).first()[0]
    ]
    if updates:
        table.upsert(reduce(DataFrame.unionByName, updates))
    return table.read()


def merge_scores(spark: SparkSession, scores: DataFrame, table_path: str) -> DataFrame:
    """Upsert scores into a history table with one row per post and return the table.

    Keeps the row with the lowest ``seq`` per post, regardless of batch order. Unlike deduplicating
    by timestamp, this preserves distinct posts created in the same second.
    """
    table = StoredTable(spark, table_path, POST_HISTORY_SCHEMA, key=["post_key"])
    incoming = first_scores(scores.withColumn("post_key", post_key()), ["post_key"])
    existing = table.read().select("post_key", F.col("seq").alias("known_seq"))
    is_first = F.col("known_seq").isNull() | (F.col("seq") < F.col("known_seq"))
    table.upsert(
        nullify_non_finite_metrics(
            incoming.join(existing, "post_key", "left").filter(is_first)
        )
    )
    return table.read()
