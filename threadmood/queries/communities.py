"""Queries on each community's sentiment over time."""

from pyspark.sql import DataFrame, SparkSession

from threadmood.queries import shared_sql as sql
from threadmood.queries.dataset import Dataset
from threadmood.reports import communities

_RATED = f"(FROM {sql.COMMUNITY_SCORES} WHERE flair IS NOT NULL)"


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history deduplicated by community and timestamp."""
    return Dataset(spark, data_dir).first_scores("community", "timestamp")


def community_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's daily mean sentiment and its seven-day rolling average."""
    return communities.rolling_trend(_cleaned(spark, data_dir))


COMMUNITY_ROLLING_TREND_SQL = f"""
WITH scores AS (SELECT *, timestamp::DATE AS posted FROM {sql.COMMUNITY_SCORES}),
days AS (
    SELECT community, unnest(generate_series(min(posted), max(posted), INTERVAL 1 DAY))::DATE AS day
    FROM scores GROUP BY community)
SELECT days.community, day, count(*) FILTER (posted = day) AS posts,
       {sql.each("avg({0}) FILTER (posted = day) AS {0}_mean", communities.TREND_METRICS)},
       {sql.each("avg({0}) AS {0}_7d", communities.TREND_METRICS)}
FROM days LEFT JOIN scores ON scores.community = days.community AND posted BETWEEN day - 6 AND day
GROUP BY ALL"""


def community_weekly_emotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's weekly emotion distribution and its week-over-week change."""
    return communities.weekly_emotions(_cleaned(spark, data_dir))


COMMUNITY_WEEKLY_EMOTIONS_SQL = f"""
WITH mix AS (
    SELECT community, date_trunc('week', timestamp)::DATE AS week, class,
           count(*) FILTER (emotion = class) AS count, avg((emotion = class)::INTEGER) AS share
    FROM (SELECT *, unnest({sql.EMOTIONS}) AS class FROM {sql.COMMUNITY_SCORES}) GROUP BY ALL)
SELECT mix.community, mix.week, mix.class AS emotion, mix.count, mix.share,
       mix.share - prior.share AS share_change
FROM mix LEFT JOIN mix AS prior
  ON (prior.community, prior.class, prior.week + 7) = (mix.community, mix.class, mix.week)"""


def sentiment_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a community's mean sentiment is an outlier against the previous two weeks."""
    return communities.detect_spikes(_cleaned(spark, data_dir))


SENTIMENT_SPIKES_SQL = f"""
WITH scores AS (SELECT community, timestamp::DATE AS posted, flair FROM {_RATED}),
days AS (
    SELECT community, posted AS day, count(*) AS n, avg(flair) AS flair_mean
    FROM scores GROUP BY ALL),
compared AS (
    SELECT days.*, avg(flair) AS baseline_mean,
           if(count(flair) >= 10 AND count(DISTINCT flair) > 1,
              (flair_mean - avg(flair)) * sqrt(n) / stddev_samp(flair), NULL) AS z
    FROM days LEFT JOIN scores
      ON scores.community = days.community AND posted BETWEEN day - 14 AND day - 1
    GROUP BY days.community, day, n, flair_mean)
SELECT *, CASE WHEN z > 3 THEN 'up' WHEN z < -3 THEN 'down' ELSE 'none' END AS spike
FROM compared"""


def quiet_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each community's hourly activity, which zero-filled means would hide."""
    return communities.find_activity_gaps(Dataset(spark, data_dir).scores())


QUIET_GAPS_SQL = f"""
SELECT community, hour + INTERVAL 1 HOUR AS gap_start,
       lead(hour) OVER (PARTITION BY community ORDER BY hour) AS gap_end,
       date_diff('hour', gap_start, gap_end) AS hours
FROM (SELECT DISTINCT community, date_trunc('hour', timestamp) AS hour FROM {sql.COMMUNITY_SCORES})
QUALIFY hours > 0"""


def smoothed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's hourly exponentially weighted mean sentiment (one-day half-life)."""
    return communities.smoothed_trend(_cleaned(spark, data_dir))


SMOOTHED_TREND_SQL = f"""
WITH RECURSIVE hours AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY community ORDER BY bucket) AS step
    FROM (SELECT community, date_trunc('hour', timestamp) AS bucket, count(*) AS n,
                 sum(flair) AS total FROM {_RATED} GROUP BY ALL)),
levels AS (
    SELECT community, bucket, n, step, total AS level, n::DOUBLE AS weight FROM hours WHERE step = 1
    UNION ALL
    SELECT hours.community, hours.bucket, hours.n, hours.step,
           pow(0.5, date_diff('hour', levels.bucket, hours.bucket) / 24) * level + total,
           pow(0.5, date_diff('hour', levels.bucket, hours.bucket) / 24) * weight + hours.n
    FROM levels JOIN hours ON hours.community = levels.community AND hours.step = levels.step + 1)
SELECT community, bucket, n, level / weight AS smoothed, weight FROM levels"""


def community_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the communities by mean sentiment in each month."""
    return communities.monthly_ranking(_cleaned(spark, data_dir))


COMMUNITY_RANKING_SQL = f"""
SELECT *, rank() OVER (PARTITION BY month ORDER BY round(flair_mean, 9) DESC) AS place
FROM (SELECT date_trunc('month', timestamp)::DATE AS month, community, count(*) AS posts,
             {sql.HEADLINE_MEANS}, avg((flair <= -0.5)::INTEGER) AS negative_share
      FROM {_RATED} GROUP BY ALL)"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each headline score per community, to show the spread a mean hides."""
    return communities.score_quantiles(_cleaned(spark, data_dir))


def request_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emotion counts and mean model scores for each request's community and time range."""
    requests = Dataset(spark, data_dir).table("collect_requests")
    return communities.request_summary(_cleaned(spark, data_dir), requests)


REQUEST_SENTIMENT_SUMMARY_SQL = f"""
SELECT request_id, wanted.emotion, count(seq) AS count, {sql.HEADLINE_MEANS}
FROM (SELECT *, unnest({sql.EMOTIONS}) AS emotion FROM collect_requests) AS wanted
LEFT JOIN {sql.COMMUNITY_SCORES} AS scores
  ON scores.community = wanted.community AND scores.emotion = wanted.emotion
 AND timestamp BETWEEN start_date AND end_date
GROUP BY ALL"""
