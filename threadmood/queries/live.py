"""Queries that replay tables through the streaming jobs, restarting each job between batches."""

from pyspark.sql import DataFrame, SparkSession

from threadmood.queries import shared_sql as sql
from threadmood.queries.dataset import Dataset
from threadmood.queries.history import SENTIMENT_REPORT_SQL
from threadmood.queries.imports import LISTING_JSON_INGEST_SQL
from threadmood.streaming import posts, scores
from threadmood.streaming.replay import Feed, replay


def stream_collect_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream JSON dump lines into a normalized table with the latest version of each post."""
    dataset = Dataset(spark, data_dir)
    job = posts.StreamingCollector(spark, dataset.output("collector"))
    return replay(job, Feed(dataset.table("listing_lines"), "line_id"))


STREAM_COLLECT_POSTS_SQL = f"""
SELECT community, {sql.POSTS_LAYOUT}
FROM (SELECT *, make_timestamp(CAST(created_utc AS BIGINT) * 1000000) AS timestamp
      FROM ({LISTING_JSON_INGEST_SQL}) WHERE status = 'ok')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1"""


def stream_score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post once with all three models as fetches arrive."""
    dataset = Dataset(spark, data_dir)
    job = posts.StreamingScorer(spark, dataset.output("scorer"), dataset.scorer())
    return replay(job, Feed(dataset.table("submissions"), "fetch_id"))


_FIRST_TEXTS = f"""(
    FROM {sql.texts_sql(sql.FETCHES)}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_id) = 1)"""
STREAM_SCORE_POSTS_SQL = f"""
SELECT id, fetch_id, community, timestamp, {sql.METRIC_COLUMNS} FROM {sql.scored(_FIRST_TEXTS)}"""


def stream_sentiment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each community's deduplicated history and hourly buckets as post files arrive."""
    dataset = Dataset(spark, data_dir)
    job = posts.StreamingAnalysis(spark, dataset.output("analysis"), dataset.scorer())
    return replay(job, Feed(dataset.table("post_files"), "file_id"))


_FIRST_FILE_SCORES = f"""(
    FROM ({SENTIMENT_REPORT_SQL}) JOIN (SELECT file_id, community FROM post_files) USING (file_id)
    QUALIFY row_number() OVER (
        PARTITION BY community, timestamp ORDER BY file_id, record_no) = 1)"""
STREAM_SENTIMENT_RUN_SQL = (
    f"FROM {sql.bucket_stats_sql(_FIRST_FILE_SCORES, by='community')}"
)


def stream_scoring_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the fetch and score streams by post to monitor scoring delay and backlog."""
    dataset = Dataset(spark, data_dir)
    fetches = Feed(
        dataset.table("submissions").select("fetch_id", "id", "fetched_at"), "fetch_id"
    )
    score_log = Feed(
        dataset.table("score_history").select("seq", "id", "scored_at"), "seq"
    )
    return replay(
        posts.StreamingScoringDelay(spark, dataset.output("delay")), fetches, score_log
    )


STREAM_SCORING_DELAY_SQL = """
SELECT *, date_sub('second', first_fetched_at, first_scored_at) AS delay_seconds
FROM (SELECT id, min(fetched_at) AS first_fetched_at FROM submissions GROUP BY id)
LEFT JOIN (SELECT id, min(scored_at) AS first_scored_at FROM score_history GROUP BY id) USING (id)
WHERE id IS NOT NULL"""


def _replay_score_history(
    job: type[scores.ScoreLogJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return replay(
        job(spark, dataset.output("live")), Feed(dataset.table("score_history"), "seq")
    )


def stream_clean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each community's score history as overlapping runs append to it."""
    return _replay_score_history(scores.StreamingCleaner, spark, data_dir)


STREAM_CLEAN_SCORES_SQL = f"""
SELECT seq, community, id, timestamp, {sql.METRIC_COLUMNS} FROM {sql.SCORES}
QUALIFY row_number() OVER (PARTITION BY community, timestamp ORDER BY seq) = 1"""


def stream_hourly_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the gap-filled hourly series, handling duplicate and late scores."""
    return _replay_score_history(scores.StreamingBuckets, spark, data_dir)


STREAM_HOURLY_BUCKETS_SQL = f"FROM {sql.series_sql(sql.SCORES_BY_TIME)}"


def stream_emotion_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each community's emotion counts and mean scores over sliding 24-hour windows."""
    return _replay_score_history(scores.StreamingEmotionPanels, spark, data_dir)


STREAM_EMOTION_PANELS_SQL = f"""
SELECT community, {sql.bucket_start_sql("timestamp", 360)} - to_hours(back) AS window_start, emotion,
       count(*) AS count, {sql.HEADLINE_MEANS}
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM {sql.COMMUNITY_SCORES}) GROUP BY ALL"""


def stream_extreme_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each community's three most positive and three most negative scores."""
    return _replay_score_history(scores.StreamingExtremes, spark, data_dir)


STREAM_EXTREME_POSTS_SQL = f"""
SELECT community, side, place, id, timestamp, flair
FROM {sql.build_extremes_sql(sql.COMMUNITY_SCORES, by="community", ties="timestamp")}"""


def stream_negative_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of very negative posts in each community as the scores arrive."""
    return _replay_score_history(scores.StreamingBursts, spark, data_dir)


STREAM_NEGATIVE_BURSTS_SQL = f"""
WITH paused AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY community ORDER BY timestamp) AS pause
    FROM {sql.COMMUNITY_SCORES} WHERE flair <= -0.9),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY community ORDER BY timestamp) AS burst
    FROM paused)
SELECT community, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       count(*) AS posts, avg(flair) AS flair_mean
FROM numbered GROUP BY community, burst HAVING count(*) > 1"""
