"""Jobs that select posts from the archive and save them as posts CSV."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from threadmood.functions.times import TimestampLike, as_utc
from threadmood.operators.posts import (
    DEFAULT_LIMIT,
    get_current_posts,
    normalize_posts,
    select_posts,
    trailing_period,
)
from threadmood.operators.requests import listing_aggregates, get_requested_posts
from threadmood.runtime import materialize
from threadmood.schemas import COMMUNITY_POSTS, REQUESTS
from threadmood.sources.inputs import read_archive, read_parquet
from threadmood.sources.loose_files import read_csv
from threadmood.sources.outputs import sort_for_write, write_posts_csv

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CollectionResult:
    """The collected posts, with their row count and first and last creation times.

    Attributes:
        reach: returns ``earliest_seen`` and ``latest_seen`` as epoch seconds. It scans beyond the
            requested time range, so it is called only when one of those properties is accessed.
    """

    posts: DataFrame
    reach: Callable[[], Sequence[float | None]]
    count: int = 0
    first: datetime | None = None
    last: datetime | None = None

    @cached_property
    def _seen(self) -> list[datetime | None]:
        return [_epoch_to_datetime(epoch) for epoch in self.reach()]

    @property
    def earliest_seen(self) -> datetime | None:
        """The creation time of the listing's newest post before the range, or else its oldest."""
        return self._seen[0]

    @property
    def latest_seen(self) -> datetime | None:
        """The creation time of the listing's newest post."""
        return self._seen[1]


def _epoch_to_datetime(epoch: float | None) -> datetime | None:
    return None if epoch is None else datetime.fromtimestamp(epoch, UTC)


def collect(
    spark: SparkSession,
    archive_path: str,
    output_path: str,
    *,
    community: str | None = None,
    query: str | None = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    limit: int | None = DEFAULT_LIMIT,
    zone: str | None = None,
) -> CollectionResult:
    """Select posts and overwrite the posts CSV with them. Skip the write if no posts match.

    Args:
        community: ``None`` searches all communities and adds a leading ``community`` column.
        query: words that must all occur in the title or body (case-insensitive).
        start: inclusive start of the time range; defaults to seven days before ``end``.
        end: inclusive end of the time range; defaults to now. A date is treated as midnight.
        limit: maximum number of newest posts to consider, applied before the time range filter.
        zone: the time zone in which ``publish_date`` is written; defaults to UTC.
    """
    default_start, end = trailing_period(end)
    start = default_start if start is None else start
    archive = read_archive(spark, archive_path)
    selected_posts = select_posts(
        archive, community=community, query=query, start=start, end=end, limit=limit
    )
    leading_columns = ["community"] if community is None else []
    posts = materialize(normalize_posts(selected_posts, *leading_columns, zone=zone))

    def get_listing_bounds() -> Row:
        listing = select_posts(archive, community=community, query=query, limit=limit)
        bounds = (F.lit(as_utc(bound).timestamp()) for bound in (start, end))
        summary = listing.agg(*listing_aggregates(F.col("created_utc"), *bounds))
        return summary.select("earliest_seen", "latest_seen").first()

    count, *time_range = posts.agg(
        F.count("*"), F.min("created_utc"), F.max("created_utc")
    ).first()
    result = CollectionResult(
        posts, get_listing_bounds, count, *map(_epoch_to_datetime, time_range)
    )
    if count:
        write_posts_csv(posts, output_path)
        logger.info(
            "Saved %d posts, %s to %s, at %s.",
            count,
            result.first,
            result.last,
            output_path,
        )
    elif result.latest_seen is None:
        logger.warning("No post of any time matches this community and search.")
    else:
        message = "No posts from %s to %s; those seen run from %s to %s. Try another range or limit."
        logger.warning(message, start, end, result.earliest_seen, result.latest_seen)
    return result


def collect_requested(
    spark: SparkSession, archive_path: str, requests_path: str, output_path: str
) -> DataFrame:
    """Collect posts for all requests, writing a ``request_id=<id>`` partition per non-empty one."""
    requests = read_parquet(spark, requests_path, REQUESTS)
    requested_posts = get_requested_posts(read_archive(spark, archive_path), requests)
    posts = materialize(normalize_posts(requested_posts, "request_id"))
    sorted_posts = sort_for_write(posts, "request_id", F.desc("created_utc"), "id")
    write_posts_csv(sorted_posts, output_path, partition_by=["request_id"])
    return posts


def export_posts(spark: SparkSession, archive_path: str, output_path: str) -> DataFrame:
    """Write all current posts as CSV and return the rows read back from the output."""
    posts = normalize_posts(
        get_current_posts(read_archive(spark, archive_path)), "community"
    )
    write_posts_csv(posts, output_path)
    return read_csv(spark, output_path, COMMUNITY_POSTS)
