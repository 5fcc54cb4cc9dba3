"""Queries that analyze sentiment by post, tag, author and word."""

from pyspark.sql import DataFrame, SparkSession

from threadmood.queries import shared_sql as sql
from threadmood.queries.dataset import Dataset
from threadmood.reports import posts, words


def community_extreme_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom three posts by sentiment per community and week, with links."""
    return posts.weekly_extremes(Dataset(spark, data_dir).scored_posts())


_WEEKLY_POSTS = f"""(
    SELECT *, date_trunc('week', timestamp)::DATE AS week FROM {sql.SCORED_POSTS}
    WHERE community IS NOT NULL AND flair IS NOT NULL)"""
COMMUNITY_EXTREME_POSTS_SQL = f"""
SELECT community, week, side, place, id, flair, title, permalink
FROM {sql.build_extremes_sql(_WEEKLY_POSTS, by="community, week", ties="created_utc, id")}"""


def engagement_by_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vote and comment statistics by community and emotion."""
    return posts.engagement_stats(Dataset(spark, data_dir).scored_posts())


ENGAGEMENT_BY_EMOTION_SQL = f"""
SELECT community, emotion, count(*) AS posts,
       avg(score) AS votes_mean, median(score::DOUBLE) AS votes_median,
       avg(num_comments) AS comments_mean, median(num_comments::DOUBLE) AS comments_median
FROM {sql.SCORED_POSTS} WHERE community IS NOT NULL AND seq IS NOT NULL GROUP BY ALL"""


def tag_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sentiment by community and tag, with community subtotals and a grand total."""
    return posts.tag_rollup(Dataset(spark, data_dir).scored_posts("left"))


TAG_SENTIMENT_ROLLUP_SQL = f"""
SELECT CASE grouping(community, link_flair_text)
           WHEN 0 THEN 'tag' WHEN 1 THEN 'community' ELSE 'all' END AS level,
       community, link_flair_text AS tag, count(*) AS posts, {sql.HEADLINE_MEANS}
FROM {sql.SCORED_POSTS} WHERE community IS NOT NULL GROUP BY ROLLUP (community, link_flair_text)"""


def author_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each author's activity and sentiment to find users and bots that skew the series."""
    return posts.author_profiles(Dataset(spark, data_dir).scored_posts("left"))


AUTHOR_SENTIMENT_PROFILE_SQL = f"""
SELECT author, count(*) AS posts, count(DISTINCT community) AS communities,
       first(community ORDER BY community IS NULL, there DESC, community) AS main_community,
       count(flair) AS scored, avg(flair) AS flair_mean,
       avg((flair <= -0.5)::INTEGER) AS negative_share
FROM (SELECT *, count(*) OVER (PARTITION BY author, community) AS there FROM {sql.SCORED_POSTS})
WHERE author IS NOT NULL GROUP BY author"""


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author and post counts per community and week, including totals."""
    return posts.distinct_authors(Dataset(spark, data_dir).table("submissions"))


def scoring_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts dropped between the archive and the cleaned history, by community and reason."""
    return posts.scoring_funnel(Dataset(spark, data_dir).table("submissions"))


SCORING_FUNNEL_SQL = f"""
SELECT community, count(*) AS posts, count(*) FILTER (visible IS NULL) AS no_text,
       count(*) FILTER (NOT visible) AS blank,
       count(*) FILTER (visible) - count(DISTINCT created_utc) FILTER (visible) AS same_time,
       count(DISTINCT created_utc) FILTER (visible) AS kept
FROM (SELECT *, if(title <> '' AND selftext <> '', {sql.HAS_VISIBLE_TEXT}, NULL) AS visible
      FROM {sql.POSTS})
GROUP BY community"""


def keyword_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily post volume and sentiment for each saved search across all communities."""
    dataset = Dataset(spark, data_dir)
    history_df = dataset.table("score_history")
    searches_df = dataset.table("collect_requests")
    return words.keyword_trend(dataset.posts(), history_df, searches_df)


KEYWORD_SENTIMENT_TREND_SQL = f"""
SELECT search_query, timestamp::DATE AS day, count(*) AS posts, avg(flair) AS flair_mean,
       avg(vader_compound) AS vader_compound_mean
FROM (SELECT DISTINCT search_query, {sql.words_sql("search_query")} AS terms FROM collect_requests)
JOIN (SELECT *, {sql.POST_WORDS} AS words FROM {sql.SCORED_POSTS})
  ON len(terms) > 0 AND list_has_all(words, terms)
GROUP BY ALL"""


def sentiment_driver_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's top ten positive and negative lexicon words by total valence."""
    dataset = Dataset(spark, data_dir)
    return words.influential_words(dataset.posts(), dataset.table("lexicon"))


SENTIMENT_DRIVER_WORDS_SQL = f"""
WITH totals AS (
    SELECT community, if(valence > 0, 'positive', 'negative') AS side, word,
           count(*) AS occurrences, count(DISTINCT id) AS posts, count(*) * valence AS total
    FROM (SELECT id, community, unnest({sql.words_sql("text")}) AS word FROM {sql.TEXTS})
    JOIN lexicon USING (word)
    WHERE community IS NOT NULL AND valence <> 0 GROUP BY community, word, valence)
SELECT community, side, CAST(row_number() OVER (
           PARTITION BY community, side ORDER BY round(abs(total), 6) DESC, word
       ) AS INTEGER) AS place,
       word, occurrences, posts, total
FROM totals QUALIFY place <= 10"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words with a relative frequency of at least 0.15% in each emotion's posts."""
    return words.frequent_words(Dataset(spark, data_dir).scored_posts())


APPROX_FREQUENT_WORDS_SQL = f"""
SELECT emotion, word, count(*) AS occurrences,
       (sum(count(*)) OVER (PARTITION BY emotion))::BIGINT AS total
FROM (SELECT emotion, unnest({sql.POST_WORDS}) AS word
      FROM {sql.SCORED_POSTS} WHERE seq IS NOT NULL)
GROUP BY emotion, word QUALIFY occurrences >= 0.0015::DOUBLE * total"""
