"""Batch processing of a table of collection requests in a few archive scans.

A request specifies a community, an optional search query, an optional limit and a date range. Its
*listing* is the latest matching posts, up to the limit; its result is that listing filtered to the
date range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.functions.text import words
from threadmood.operators.lookup import Lookup
from threadmood.operators.posts import (
    get_current_posts_by_ids,
    drop_superseded,
    mentions,
    publish_time,
    filter_valid_fetches,
)
from threadmood.operators.ranking import with_rank
from threadmood.runtime import materialize

_REQUEST_COLUMNS = ("request_id", "start_date", "end_date", "max_posts")


def _build_listings(archive: DataFrame, request_lookup: Lookup) -> DataFrame:
    """Return one narrow row per request and listed post. Only searched posts are tokenized."""
    searches = request_lookup.table.select(
        *_REQUEST_COLUMNS, "community", words("search_query").alias("wanted")
    )
    matches = (
        request_lookup.with_table(searches)
        .join(filter_valid_fetches(archive), ["fetch_id"])
        .filter(mentions(F.col("wanted")))
        .groupBy(*_REQUEST_COLUMNS, "id")
        .agg(
            F.max("fetch_id").alias("fetch_id"),
            F.max_by(publish_time(), "fetch_id").alias("publish_date"),
        )
    )
    current_matches = drop_superseded(matches, archive).drop("fetch_id")
    post_limit = F.coalesce("max_posts", F.lit(2**63 - 1))
    return with_rank(
        current_matches,
        ["request_id"],
        [F.desc("publish_date"), "id"],
        at_most=post_limit,
    )


def get_requested_posts(archive: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the current archive row of each post a request selects, with its ``request_id``."""
    request_lookup = Lookup.measure(requests, "community")
    in_range = F.col("publish_date").between(F.col("start_date"), F.col("end_date"))
    selected_ids = materialize(
        _build_listings(archive, request_lookup)
        .filter(in_range)
        .select("request_id", "id")
    )
    community_fetches = request_lookup.join(archive, ["fetch_id"], "semi")
    return get_current_posts_by_ids(community_fetches, selected_ids).join(
        selected_ids, "id"
    )


def listing_aggregates(timestamp: Column, start: Column, end: Column) -> list[Column]:
    """Return aggregates for a listing's in-range posts and the time span that was scanned.

    A listing is scanned newest first and stops at the first post before the range, which gives
    ``earliest_seen``. If ``earliest_seen`` is still within the range, the listing was truncated.
    """
    in_range_timestamp = F.when(timestamp.between(start, end), timestamp)
    return [
        F.count(in_range_timestamp).alias("kept"),
        F.min(in_range_timestamp).alias("first_kept"),
        F.max(in_range_timestamp).alias("last_kept"),
        F.coalesce(F.max(F.when(timestamp < start, timestamp)), F.min(timestamp)).alias(
            "earliest_seen"
        ),
        F.max(timestamp).alias("latest_seen"),
    ]


def summarize_requests(archive: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute ``listing_aggregates`` for every request, including those with an empty listing."""
    summaries = (
        _build_listings(archive, Lookup.measure(requests, "community"))
        .groupBy("request_id")
        .agg(
            *listing_aggregates(
                F.col("publish_date"), F.col("start_date"), F.col("end_date")
            )
        )
    )
    return (
        requests.select("request_id")
        .join(summaries, "request_id", "left")
        .fillna(0, ["kept"])
    )
