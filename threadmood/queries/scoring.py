"""Queries that score the archive's posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.functions.scores import NEGATIVE, POSITIVE
from threadmood.functions.text import is_non_empty
from threadmood.plans.rescoring import score_archive
from threadmood.queries import shared_sql as sql
from threadmood.queries.dataset import Dataset
from threadmood.reports.edits import edit_history
from threadmood.reports.models import to_signed_scores
from threadmood.schemas import MODEL_METRICS, SCORES
from threadmood.scoring.code_model import CodeClassifier, make_bag_of_words_loader
from threadmood.scoring.models import LinearClassifier

MODEL_INPUT_WORDS = 512

_SCORED = sql.scored(sql.TEXTS)


def _score_with_model(
    model: str, dataset: Dataset, *, skip_empty: bool = False
) -> DataFrame:
    texts = dataset.texts().select("id", "text")
    scores = dataset.scorer(model).score(
        texts.filter(is_non_empty("text")) if skip_empty else texts
    )
    return scores.select("id", *MODEL_METRICS[model])


def score_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's label and signed confidence from the pretrained linear classifier."""
    label = F.when(F.col("flair") < 0, NEGATIVE).when(F.col("flair") > 0, POSITIVE)
    scores = _score_with_model("classifier", Dataset(spark, data_dir))
    return scores.select("id", label.alias("label"), "flair")


SCORE_CLASSIFIER_SQL = f"""
SELECT id, if(flair < 0, 'NEGATIVE', 'POSITIVE') AS label, flair FROM {_SCORED}"""


def score_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's lexicon-based polarity and subjectivity."""
    return _score_with_model("polarity", Dataset(spark, data_dir))


SCORE_POLARITY_SQL = f"SELECT id, tb_polarity, tb_subjectivity FROM {_SCORED}"


def score_valence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's positive, negative and neutral proportions and its compound score."""
    return _score_with_model("valence", Dataset(spark, data_dir), skip_empty=True)


SCORE_VALENCE_SQL = f"""
SELECT id, vader_pos, vader_neg, vader_neu, vader_compound FROM {sql.scored(sql.NON_EMPTY_TEXTS)}"""


def scores_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three models' scores in the scores CSV schema, with a timestamp but no text."""
    dataset = Dataset(spark, data_dir)
    return dataset.scorer().score(dataset.texts()).select(*SCORES.names)


SCORES_PROJECT_SQL = f"SELECT timestamp, {sql.METRIC_COLUMNS} FROM {_SCORED}"


def score_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of scores and labels for the archive, including link posts with no body."""
    dataset = Dataset(spark, data_dir)
    return score_archive(
        spark, dataset.path("submissions"), dataset.output("scores"), dataset.scorer()
    )


SCORE_ALL_MODELS_SQL = f"""
SELECT id, community, timestamp, {sql.METRIC_COLUMNS}, {sql.emotion_sql("flair")} AS emotion
FROM {sql.scored(sql.texts_sql(sql.POSTS, condition="true"))}"""


def post_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every version of each post's text, to show how edits change its sentiment."""
    dataset = Dataset(spark, data_dir)
    return edit_history(dataset.table("submissions"), dataset.scorer())


POST_EDIT_HISTORY_SQL = f"""
WITH versions AS MATERIALIZED (
    FROM (SELECT DISTINCT id, fetch_id, fetched_at, coalesce(title, '') AS title,
                          coalesce(selftext, '') AS selftext FROM {sql.FETCHES})
    QUALIFY [title, selftext]
        IS DISTINCT FROM lag([title, selftext]) OVER (PARTITION BY id ORDER BY fetch_id))
SELECT id, (row_number() OVER post)::INTEGER AS version, fetched_at AS valid_from,
       lead(fetched_at) OVER post AS valid_to, {sql.METRIC_COLUMNS},
       flair - lag(flair) OVER post AS flair_change
FROM versions LEFT JOIN (
    SELECT fetch_id, {sql.METRIC_COLUMNS}
    FROM {sql.scored(sql.texts_sql("versions", condition="true"))}) USING (fetch_id)
WINDOW post AS (PARTITION BY id ORDER BY fetch_id)"""


def score_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with a user-defined model. Texts over its word limit fail without affecting others."""
    dataset = Dataset(spark, data_dir)
    weights = dataset.table("word_weights")
    load_model = make_bag_of_words_loader(
        weights, LinearClassifier.BIAS, MODEL_INPUT_WORDS
    )
    scores = CodeClassifier(load_model).apply(dataset.texts().select("id", "text"))
    return scores.select("id", "flair", F.col("flair").isNull().alias("failed"))


SCORE_USER_MODEL_SQL = f"""
SELECT id, if(failed, NULL, flair) AS flair, failed
FROM (SELECT *, len({sql.tokens_sql("text")}) > {MODEL_INPUT_WORDS} AS failed FROM {_SCORED})"""


def signed_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert an external classifier's raw predictions to signed scores and emotions."""
    return to_signed_scores(Dataset(spark, data_dir).table("classifier_outputs"))


SIGNED_CONFIDENCE_SQL = f"""
SELECT *, {sql.emotion_sql("flair")} AS emotion
FROM (SELECT output_id, id, model_version,
             if(isfinite(answers[1].confidence), answers[1].confidence, NULL)
                 * if(answers[1].label = 'NEGATIVE', -1, 1) AS flair
      FROM classifier_outputs)"""
