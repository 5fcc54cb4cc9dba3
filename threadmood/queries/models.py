"""Queries on scoring runs and model quality."""

from pyspark.sql import DataFrame, SparkSession

from threadmood.queries import shared_sql as sql
from threadmood.queries.dataset import Dataset
from threadmood.queries.scoring import SIGNED_CONFIDENCE_SQL
from threadmood.reports import models
from threadmood.schemas import HEADLINE_METRICS

OLD_VERSION, NEW_VERSION = "v1", "v2"


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's appended rows, rows kept after deduplication, late scores and failures."""
    return models.run_health(Dataset(spark, data_dir).scores())


RUN_HEALTH_SQL = f"""
SELECT run_id, min(scored_at) AS started_at, count(*) AS appended,
       count(*) FILTER (seq = first_seq) AS surviving,
       count(*) FILTER (scored_at > timestamp + INTERVAL 7 DAY) AS late,
       count(*) - count(flair) AS classifier_failed,
       count(*) - count(tb_polarity + tb_subjectivity) AS polarity_failed,
       count(*) - count(vader_pos + vader_neg + vader_neu + vader_compound) AS valence_failed
FROM (SELECT *, min(seq) OVER (PARTITION BY timestamp) AS first_seq FROM {sql.SCORES})
GROUP BY run_id"""


def rescore_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rescored posts' first and latest scores to show drift hidden by deduplication."""
    return models.rescore_drift(Dataset(spark, data_dir).scores())


RESCORE_DRIFT_SQL = f"""
SELECT *, last_flair - first_flair AS drift, {sql.emotion_sql("first_flair")} AS first_emotion,
       {sql.emotion_sql("last_flair")} AS last_emotion
FROM (SELECT id, count(*) AS scorings, first(flair ORDER BY seq) AS first_flair,
             last(flair ORDER BY seq) AS last_flair
      FROM {sql.SCORES} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the three models agree or disagree, per community."""
    return models.agreement(Dataset(spark, data_dir).first_scores("id"))


_SIGNS = ", ".join(
    f"coalesce(['negative', 'zero', 'positive'][sign({metric}) + 2], 'missing') AS {column}"
    for metric, column in models.SIGN_COLUMNS.items()
)
MODEL_AGREEMENT_SQL = f"""
SELECT *, posts / sum(posts) OVER (PARTITION BY community) AS share
FROM (SELECT community, {_SIGNS}, count(*) AS posts
      FROM {sql.SCORES_BY_POST} WHERE community IS NOT NULL GROUP BY ALL)"""


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three models' headline scores against human labels."""
    dataset = Dataset(spark, data_dir)
    return models.accuracy(dataset.first_scores("id"), dataset.table("post_labels"))


MODEL_ACCURACY_SQL = " UNION ALL ".join(f"""
    SELECT '{metric}' AS metric,
           count(*) FILTER (said AND truth) AS true_pos,
           count(*) FILTER (said AND NOT truth) AS false_pos,
           count(*) FILTER (NOT said AND NOT truth) AS true_neg,
           count(*) FILTER (NOT said AND truth) AS false_neg,
           avg((said = truth)::INTEGER) AS accuracy,
           (avg(mid_rank) FILTER (truth) - (count(*) FILTER (truth) + 1) / 2)
               / nullif(count(*) FILTER (NOT truth), 0) AS auc
    FROM (SELECT {metric} >= 0 AS said, label = 'POSITIVE' AS truth,
                 (rank() OVER by_value + count(*) OVER by_value) / 2 AS mid_rank
          FROM {sql.SCORES_BY_POST} JOIN post_labels USING (id)
          WHERE label IN ('POSITIVE', 'NEGATIVE') AND {metric} IS NOT NULL
          WINDOW by_value AS (ORDER BY {metric}))""" for metric in HEADLINE_METRICS)


def classifier_version_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how posts would move between emotion classes if the classifier were upgraded."""
    predictions = Dataset(spark, data_dir).table("classifier_outputs")
    return models.version_transitions(predictions, OLD_VERSION, NEW_VERSION)


CLASSIFIER_VERSION_SHIFT_SQL = f"""
WITH latest AS (
    FROM ({SIGNED_CONFIDENCE_SQL})
    QUALIFY row_number() OVER (PARTITION BY id, model_version ORDER BY output_id DESC) = 1)
SELECT old.emotion AS old_emotion, new.emotion AS new_emotion, count(*) AS posts,
       avg(new.flair - old.flair) AS mean_shift
FROM latest AS old JOIN latest AS new USING (id)
WHERE old.model_version = '{OLD_VERSION}' AND new.model_version = '{NEW_VERSION}' GROUP BY ALL"""
