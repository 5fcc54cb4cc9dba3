"""Operators that select posts from the fetch archive and prepare their text for scoring."""

from datetime import UTC, datetime, timedelta
from operator import ge, le

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.functions.text import (
    combine_text,
    is_blank,
    is_non_empty,
    contains_all_words,
    single_line,
    words,
)
from threadmood.functions.times import TimestampLike, as_utc
from threadmood.operators.lookup import Lookup
from threadmood.operators.ranking import first_per_key, with_rank
from threadmood.schemas import ARCHIVE_PARTITION, POSTS

# By default, a collection reads this many of the latest posts and filters them to this period.
DEFAULT_LIMIT = 1000
DEFAULT_PERIOD = timedelta(days=7)

# Spark collects the rows of a ``limit`` in a single task, so larger limits use ranking instead.
MAX_GATHERED_POSTS = 10_000

# Placeholder author for deleted accounts in the posts schema.
DELETED_AUTHOR = "None"

# Inclusive bounds, in epoch seconds, of the years 1 to 9999.
_VALID_EPOCHS = (-62_135_596_800, 253_402_300_799)


def has_creation_time() -> Column:
    """Return whether ``created_utc`` is within the valid timestamp range."""
    return F.col("created_utc").between(*_VALID_EPOCHS)


def publish_time() -> Column:
    """Return the post's creation time as a timestamp."""
    return F.timestamp_seconds("created_utc")


def _title_and_body() -> Column:
    return F.concat_ws(" ", "title", "selftext")


def post_words() -> Column:
    """Tokenize the post's title and body into lowercase words."""
    return words(_title_and_body())


def mentions(search_terms: Column) -> Column:
    """Return whether the post contains every word in an array of lowercase search terms."""
    return contains_all_words(_title_and_body(), search_terms)


def matches_query(query: str | None) -> Column:
    """Return whether the post contains every query word. A query with no words always matches."""
    return mentions(words(F.lit(query))) if query else F.lit(True)


def trailing_period(
    now: TimestampLike | None = None, period: timedelta = DEFAULT_PERIOD
) -> tuple[datetime, datetime]:
    """Return the start and end of the period ending at ``now`` (default: the current time)."""
    end = datetime.now(UTC) if now is None else as_utc(now)
    return end - period, end


def filter_valid_fetches(archive: DataFrame) -> DataFrame:
    """Return the archive rows with a non-null id and a valid creation time."""
    return archive.filter(F.col("id").isNotNull() & has_creation_time())


def filter_created_between(
    posts: DataFrame, start: TimestampLike | None, end: TimestampLike | None
) -> DataFrame:
    """Filter to rows created in an inclusive time range; ``None`` means unbounded.

    Compares the stored epoch seconds rather than the derived timestamp to allow predicate pushdown.
    If the archive is partitioned by date, partitions outside the range are pruned.
    """
    for bound, compare in ((start, ge), (end, le)):
        if bound is not None:
            posts = posts.filter(
                compare(F.col("created_utc"), as_utc(bound).timestamp())
            )
            if ARCHIVE_PARTITION in posts.columns:
                posts = posts.filter(
                    compare(F.col(ARCHIVE_PARTITION), as_utc(bound).date())
                )
    return posts


def get_current_posts(archive: DataFrame) -> DataFrame:
    """Return the latest valid fetch of each post."""
    return first_per_key(filter_valid_fetches(archive), ["id"], [F.desc("fetch_id")])


def drop_superseded(fetches: DataFrame, archive: DataFrame) -> DataFrame:
    """Drop the rows of ``fetches`` whose post has a later valid fetch in the archive."""
    latest_fetch_ids = (
        filter_valid_fetches(archive)
        .groupBy("id")
        .agg(F.max("fetch_id").alias("_latest"))
    )
    # Use an inequality so ``id`` stays the only join key; both sides are already partitioned by it.
    is_latest = F.col("fetch_id") >= F.col("_latest")
    return (
        fetches.join(latest_fetch_ids, "id").filter(is_latest).select(*fetches.columns)
    )


def get_current_posts_by_ids(archive: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the latest valid fetch of each post in ``ids``.

    If the ids are small enough to broadcast, only the text of matching posts is shuffled.
    """
    id_lookup = Lookup.measure(ids.select("id"), "id")
    if id_lookup.fits_broadcast:
        return get_current_posts(id_lookup.join(archive, ["fetch_id"], "semi"))
    return get_current_posts(archive).join(id_lookup.table, "id", "semi")


def get_latest_posts(posts: DataFrame, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Return the latest ``limit`` posts, breaking ties by lowest id; ``None`` returns all."""
    if limit is None:
        return posts
    newest_first = [F.desc("created_utc"), "id"]
    if limit > MAX_GATHERED_POSTS:
        return with_rank(posts, [], newest_first, at_most=F.lit(limit)).drop("place")
    return posts.orderBy(*newest_first).limit(limit)


def select_posts(
    archive: DataFrame,
    *,
    community: str | None = None,
    query: str | None = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Search a community, take the latest ``limit`` posts, and filter them to a time range.

    The limit is applied before the range filter, as in a forum's own listing, so an old range in a
    busy community may return no rows. Passing ``None`` disables the corresponding filter.
    """
    # Posts before the range cannot displace any in it, but posts after it count toward the limit.
    fetches = filter_created_between(archive, start, end if limit is None else None)
    if community is not None:
        fetches = fetches.filter(F.col("community") == community)
    candidates = get_current_posts(fetches.filter(matches_query(query)))

    # Filtering first avoids shuffling unrelated text, but an edited candidate may no longer match.
    # Detecting that requires checking later fetches, which reads only three narrow columns.
    later_fetches = archive
    if start is not None:
        later_fetches = archive.filter(
            F.col("fetch_id") >= fetches.agg(F.min("fetch_id")).scalar()
        )
    return filter_created_between(
        get_latest_posts(drop_superseded(candidates, later_fetches), limit), start, end
    )


def normalize_posts(
    posts: DataFrame, *leading_cols: str, zone: str | None = None
) -> DataFrame:
    """Map archive rows to the ``POSTS`` schema, with ``leading_cols`` placed first.

    Args:
        zone: convert ``publish_date`` from UTC to local time in this time zone.
    """
    publish_date = (
        publish_time() if zone is None else F.from_utc_timestamp(publish_time(), zone)
    )
    return posts.withColumns(
        {
            "selftext": single_line("selftext"),
            "author": F.coalesce("author", F.lit(DELETED_AUTHOR)),
            "flair": F.col("link_flair_text"),
            "publish_date": publish_date,
        }
    ).select(*leading_cols, *POSTS.names)


def has_title_and_body() -> Column:
    """Return whether the post's title and body are both non-null and non-empty."""
    return is_non_empty("title") & is_non_empty("selftext")


def has_text(keep_title_only: bool = False) -> Column:
    """Return whether the post has text to score.

    Args:
        keep_title_only: also accept posts with no body, such as links, or with no title.
    """
    is_non_blank = ~(is_blank("title") & is_blank("selftext"))
    return is_non_blank if keep_title_only else has_title_and_body() & is_non_blank


def prepare_texts(
    posts: DataFrame, *passthrough_cols: Column | str, keep_title_only: bool = False
) -> DataFrame:
    """Select ``passthrough_cols`` and the combined ``text`` for each post with text to score."""
    text = combine_text("title", "selftext").alias("text")
    return posts.filter(has_text(keep_title_only)).select(*passthrough_cols, text)


def prepare_archive_texts(
    posts: DataFrame, *, keep_title_only: bool = False
) -> DataFrame:
    """Select ``id``, ``community``, ``timestamp`` and ``text`` for archived posts with text."""
    timestamp = publish_time().alias("timestamp")
    return prepare_texts(
        posts, "id", "community", timestamp, keep_title_only=keep_title_only
    )
