"""Queries that fit models to posts, scores and human-annotated labels."""

from pyspark.sql import DataFrame, SparkSession

from threadmood.learning import classifier, ensemble
from threadmood.learning.clusters import cluster_profiles
from threadmood.learning.effects import fit_community_and_author_effects
from threadmood.learning.forecast import forecast_hours
from threadmood.learning.lexicon import propagate_valences
from threadmood.learning.topics import topic_trends
from threadmood.plans.training import train_classifier
from threadmood.queries import shared_sql as sql
from threadmood.queries.dataset import Dataset

TRAINING_CUTOFF = "2024-03-01"
FORECAST_CUTOFF = "2024-03-25"


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on labelled posts before the cutoff, save it and score newer posts."""
    dataset = Dataset(spark, data_dir)
    archive_path = dataset.path("submissions")
    labels_path = dataset.path("post_labels")
    return train_classifier(
        spark, archive_path, labels_path, dataset.output("classifier"), TRAINING_CUTOFF
    )


def tune_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the classifier's features and regularization, and save the best model."""
    dataset = Dataset(spark, data_dir)
    return classifier.tune(
        dataset.texts(), dataset.table("post_labels"), dataset.output("classifier")
    )


def train_score_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an ensemble of the three models to predict the probability that a post is positive."""
    dataset = Dataset(spark, data_dir)
    scores_df = dataset.first_scores("id")
    labels_df = dataset.table("post_labels")
    return ensemble.fit_ensemble(
        scores_df, labels_df, TRAINING_CUTOFF, dataset.output("weights")
    )


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the classifier's signed confidence to the probability of a positive label."""
    dataset = Dataset(spark, data_dir)
    return ensemble.calibrate(dataset.first_scores("id"), dataset.table("post_labels"))


# Max-min formula for isotonic regression: the fitted value at a bin is the maximum over
# start <= bin of the minimum over end >= bin of the weighted mean of bins [start, end].
CALIBRATE_CONFIDENCE_SQL = f"""
WITH bins AS (
    SELECT least(floor(256 * flair), 255)::INTEGER AS bin, count(*) AS posts,
           count(*) FILTER (label = 'POSITIVE') AS positives
    FROM {sql.SCORES_BY_POST} JOIN post_labels USING (id)
    WHERE abs(flair) <= 1 AND label IN ('POSITIVE', 'NEGATIVE') GROUP BY bin),
stretches AS (
    SELECT *, sum(positives) OVER onward / sum(posts) OVER onward AS mean
    FROM (SELECT *, unnest(generate_series(-256, bin)) AS start FROM bins)
    WINDOW onward AS (PARTITION BY start ORDER BY bin))
SELECT bin, posts, positives, max(least_mean) AS p_positive
FROM (SELECT *, min(mean) OVER (PARTITION BY start ORDER BY bin DESC) AS least_mean FROM stretches)
GROUP BY ALL"""


def cluster_score_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group posts into five clusters based on the three models' scores."""
    return cluster_profiles(Dataset(spark, data_dir).first_scores("id"))


def forecast_hourly_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of hourly volume and sentiment, returning predictions and actuals."""
    return forecast_hours(Dataset(spark, data_dir).first_scores("id"), FORECAST_CUTOFF)


def topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model and return each topic's top terms and weekly volume and sentiment."""
    return topic_trends(Dataset(spark, data_dir).scored_posts("left"))


def expand_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate valences for corpus words that are missing from the lexicon."""
    dataset = Dataset(spark, data_dir)
    return propagate_valences(dataset.texts(), dataset.table("lexicon"))


_SPREADING_STEPS = ", ".join(f"""values_{step + 1} AS MATERIALIZED (
        SELECT word, known, posts, coalesce(known, avg(post_value)) AS value
        FROM (SELECT *, avg(value) OVER (PARTITION BY id) AS post_value
              FROM uses JOIN values_{step} USING (word))
        GROUP BY word, known, posts)""" for step in range(5))
EXPAND_LEXICON_SQL = f"""
WITH uses AS MATERIALIZED (
    SELECT DISTINCT id, unnest({sql.words_sql("text")}) AS word FROM {sql.TEXTS}),
values_0 AS (
    SELECT word, valence AS known, count(*) AS posts, coalesce(valence, 0) AS value
    FROM uses LEFT JOIN lexicon USING (word)
    GROUP BY word, valence HAVING valence IS NOT NULL OR count(*) >= 5),
{_SPREADING_STEPS}
SELECT word, posts, value AS valence FROM values_5 WHERE known IS NULL"""


def community_author_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate additive community and author effects on sentiment."""
    return fit_community_and_author_effects(Dataset(spark, data_dir).scored_posts())


_FITTING_STEPS = ", ".join(
    f"""communities_{step + 1} AS MATERIALIZED (
        SELECT community, count(*) AS posts, sum(excess - effect) / (count(*) + 5) AS effect
        FROM rated JOIN authors_{step} USING (author) GROUP BY community),
    authors_{step + 1} AS MATERIALIZED (
        SELECT author, count(*) AS posts, sum(excess - effect) / (count(*) + 5) AS effect
        FROM rated JOIN communities_{step + 1} USING (community) GROUP BY author)"""
    for step in range(10)
)
COMMUNITY_AUTHOR_EFFECTS_SQL = f"""
WITH rated AS MATERIALIZED (
    SELECT community, author, flair - avg(flair) OVER () AS excess FROM {sql.SCORED_POSTS}
    WHERE community IS NOT NULL AND author IS NOT NULL AND flair IS NOT NULL),
authors_0 AS (SELECT DISTINCT author, 0 AS effect FROM rated),
{_FITTING_STEPS}
SELECT 'community' AS kind, community AS name, posts, effect FROM communities_10
UNION ALL SELECT 'author', * FROM authors_10"""
