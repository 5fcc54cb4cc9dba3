"""Queries that select, normalize and export posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.functions.text import combine_text, is_non_empty, single_line
from threadmood.functions.times import instant
from threadmood.operators import posts
from threadmood.operators.ranking import top_per_group
from threadmood.operators.requests import listing_aggregates, summarize_requests
from threadmood.plans.collect import collect, collect_requested, export_posts
from threadmood.queries import shared_sql as sql
from threadmood.queries.dataset import Dataset
from threadmood.schemas import POSTS
from threadmood.sources.inputs import read_archive
from threadmood.sources.loose_files import read_csv
from threadmood.sources.outputs import write_posts_csv

COMMUNITY = "python"
NOW = "2024-04-01"
SEARCH = "Release bug"
SEARCH_START = "2024-01-01"
SEARCH_END = "2024-03-31"

_LAST_WEEK = f"timestamp BETWEEN TIMESTAMP '{NOW}' - INTERVAL 7 DAY AND '{NOW}'"
_SEARCH_RANGE = f"timestamp BETWEEN '{SEARCH_START}' AND '{SEARCH_END}'"
_MATCHES_SEARCH = f"list_has_all({sql.POST_WORDS}, {sql.words_sql(repr(SEARCH))})"
_NEWEST = f"""(
    FROM {sql.POSTS} WHERE community = '{COMMUNITY}' ORDER BY created_utc DESC, id LIMIT 1000)"""
_LISTINGS = f"""(
    FROM collect_requests JOIN {sql.POSTS} USING (community)
    WHERE list_has_all({sql.POST_WORDS}, {sql.words_sql("search_query")})
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY created_utc DESC, id) <= max_posts
        OR max_posts IS NULL)"""


def collect_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter a community's 1,000 newest posts to the last seven days and write them as CSV."""
    dataset = Dataset(spark, data_dir)
    archive_path = dataset.path("submissions")
    output_path = dataset.output("posts")
    return collect(spark, archive_path, output_path, community=COMMUNITY, end=NOW).posts


COLLECT_POSTS_SQL = f"SELECT {sql.POSTS_LAYOUT} FROM {_NEWEST} WHERE {_LAST_WEEK}"


def collect_search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one quarter's posts that match all search terms as CSV, across all communities."""
    dataset = Dataset(spark, data_dir)
    archive_path = dataset.path("submissions")
    output_path = dataset.output("posts")
    return collect(
        spark,
        archive_path,
        output_path,
        query=SEARCH,
        start=SEARCH_START,
        end=SEARCH_END,
        limit=None,
    ).posts


COLLECT_SEARCH_POSTS_SQL = f"""
SELECT community, {sql.POSTS_LAYOUT} FROM {sql.POSTS} WHERE {_MATCHES_SEARCH} AND {_SEARCH_RANGE}"""


def collect_all_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all collection requests and write the posts as CSV, partitioned by request."""
    dataset = Dataset(spark, data_dir)
    archive_path = dataset.path("submissions")
    requests_path = dataset.path("collect_requests")
    return collect_requested(
        spark, archive_path, requests_path, dataset.output("requests")
    )


COLLECT_ALL_REQUESTS_SQL = f"""
SELECT request_id, {sql.POSTS_LAYOUT} FROM {_LISTINGS}
WHERE timestamp BETWEEN start_date AND end_date"""


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the selected posts and listing time bounds for each collection request."""
    dataset = Dataset(spark, data_dir)
    return summarize_requests(
        dataset.table("submissions"), dataset.table("collect_requests")
    )


COLLECTION_SUMMARY_SQL = f"""
SELECT request_id, count(kept_at) AS kept, min(kept_at) AS first_kept, max(kept_at) AS last_kept,
       coalesce(max(timestamp) FILTER (timestamp < start_date), min(timestamp)) AS earliest_seen,
       max(timestamp) AS latest_seen
FROM collect_requests LEFT JOIN (
    SELECT request_id, timestamp,
           if(timestamp BETWEEN start_date AND end_date, timestamp, NULL) AS kept_at
    FROM {_LISTINGS}) USING (request_id)
GROUP BY request_id"""


def listing_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's earliest and latest post times seen when collecting the last week."""
    start, end = map(instant, posts.trailing_period(NOW))
    current_posts = Dataset(spark, data_dir).posts()
    newest_first = [F.desc("created_utc"), "id"]
    listings = top_per_group(
        current_posts, ["community"], newest_first, posts.DEFAULT_LIMIT
    )
    summary = listings.groupBy("community").agg(
        *listing_aggregates(posts.publish_time(), start, end)
    )
    return summary.select("community", "earliest_seen", "latest_seen")


LISTING_BOUNDS_SQL = f"""
SELECT community,
       coalesce(max(timestamp) FILTER (timestamp < TIMESTAMP '{NOW}' - INTERVAL 7 DAY),
                min(timestamp)) AS earliest_seen,
       max(timestamp) AS latest_seen
FROM (FROM {sql.POSTS}
      QUALIFY row_number() OVER (PARTITION BY community ORDER BY created_utc DESC, id) <= 1000)
GROUP BY community"""


def posts_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all current posts through CSV. Values are preserved, except '' becomes null."""
    dataset = Dataset(spark, data_dir)
    return export_posts(spark, dataset.path("submissions"), dataset.output("export"))


_TEXT_COLUMNS = (
    "community",
    "id",
    "title",
    "selftext",
    "url",
    "author",
    "permalink",
    "flair",
)
POSTS_CSV_EXPORT_SQL = f"""
SELECT * REPLACE ({sql.each("nullif({0}, '') AS {0}", _TEXT_COLUMNS)})
FROM (SELECT community, {sql.POSTS_LAYOUT} FROM {sql.POSTS})"""


def posts_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one community's current posts in the archive schema."""
    archive = read_archive(spark, Dataset(spark, data_dir).path("submissions"))
    return posts.select_posts(archive, community=COMMUNITY)


POSTS_SCAN_SQL = (
    f"SELECT * EXCLUDE (timestamp) FROM {sql.POSTS} WHERE community = '{COMMUNITY}'"
)


def posts_csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all of one community's posts as a posts CSV, and read it back."""
    output_path = Dataset(spark, data_dir).output("posts")
    write_posts_csv(posts.normalize_posts(posts_scan(spark, data_dir)), output_path)
    return read_csv(spark, output_path, POSTS)


POSTS_CSV_WRITE_SQL = f"""
SELECT * EXCLUDE (community) FROM ({POSTS_CSV_EXPORT_SQL}) WHERE community = '{COMMUNITY}'"""


def posts_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all current posts to the posts schema."""
    return posts.normalize_posts(Dataset(spark, data_dir).posts())


POSTS_NORMALIZE_SQL = f"SELECT {sql.POSTS_LAYOUT} FROM {sql.POSTS}"


def posts_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that match all search terms, with no time filter."""
    archive = Dataset(spark, data_dir).table("submissions")
    return posts.normalize_posts(posts.select_posts(archive, query=SEARCH))


POSTS_SEARCH_SQL = f"SELECT {sql.POSTS_LAYOUT} FROM {sql.POSTS} WHERE {_MATCHES_SEARCH}"


def posts_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts between two timestamps, inclusive."""
    archive = Dataset(spark, data_dir).table("submissions")
    return posts.normalize_posts(
        posts.select_posts(archive, start=SEARCH_START, end=SEARCH_END)
    )


POSTS_DATE_RANGE_SQL = (
    f"SELECT {sql.POSTS_LAYOUT} FROM {sql.POSTS} WHERE {_SEARCH_RANGE}"
)


def posts_trailing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts from the last seven days, across all communities."""
    archive = Dataset(spark, data_dir).table("submissions")
    start, end = posts.trailing_period(NOW)
    return posts.normalize_posts(posts.select_posts(archive, start=start, end=end))


POSTS_TRAILING_DAYS_SQL = (
    f"SELECT {sql.POSTS_LAYOUT} FROM {sql.POSTS} WHERE {_LAST_WEEK}"
)


def posts_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a community's listing: its 1,000 newest posts."""
    return posts.normalize_posts(posts.get_latest_posts(posts_scan(spark, data_dir)))


POSTS_NEWEST_SQL = f"SELECT {sql.POSTS_LAYOUT} FROM {_NEWEST}"


def body_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's body as a single line, replacing null with an empty string."""
    return (
        Dataset(spark, data_dir)
        .posts()
        .select("id", single_line("selftext").alias("selftext"))
    )


BODY_CLEAN_SQL = f"SELECT id, selftext FROM ({POSTS_NORMALIZE_SQL})"


def post_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's author ('None' for a deleted account) and its nullable flair tag."""
    return posts_normalize(spark, data_dir).select("id", "author", "flair")


POST_DEFAULTS_SQL = f"SELECT id, author, flair FROM ({POSTS_NORMALIZE_SQL})"


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's creation time as epoch seconds and as a UTC timestamp."""
    return posts_normalize(spark, data_dir).select("id", "created_utc", "publish_date")


EPOCH_TO_TIMESTAMP_SQL = (
    f"SELECT id, created_utc, publish_date FROM ({POSTS_NORMALIZE_SQL})"
)


def text_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each post's title and body into one trimmed line, which may be empty."""
    text = combine_text("title", "selftext").alias("text")
    return Dataset(spark, data_dir).posts().select("id", text)


TEXT_COMBINE_SQL = f"SELECT id, {sql.TEXT} AS text FROM {sql.POSTS}"


def text_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that have a title and a body, and whose combined text is not blank."""
    scorable = Dataset(spark, data_dir).posts().filter(posts.has_text())
    return scorable.select("id", "title", "selftext")


TEXT_NONEMPTY_SQL = f"SELECT id, title, selftext FROM {sql.TEXTS}"


def text_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input text for each post, excluding empty texts."""
    publish_date = posts.publish_time().alias("publish_date")
    texts = posts.prepare_texts(Dataset(spark, data_dir).posts(), "id", publish_date)
    return texts.filter(is_non_empty("text"))


TEXT_PREPARE_SQL = (
    f"SELECT id, timestamp AS publish_date, text FROM {sql.NON_EMPTY_TEXTS}"
)
