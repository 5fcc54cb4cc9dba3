"""Train, tune and apply the binary sentiment classifier with MLlib."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.functions.text import words
from threadmood.functions.times import TimestampLike, instant
from threadmood.operators.labels import has_both_classes, join_labels
from threadmood.reports.models import accuracy
from threadmood.runtime import cached, materialize, run_concurrently
from threadmood.sources.commits import swap_in
from threadmood.sources.outputs import write_parquet

logger = logging.getLogger(__name__)

# Number of hash buckets. Feature hashing bounds the model size without dropping any terms.
WEIGHTS = 2**17

FEATURE_SETS = ("words", "words_and_pairs")
# Initial regularization grid. Tuning extends it by the same factor while the loss decreases.
REGULARIZATIONS = (0.001, 0.01, 0.1)
_GRID_FACTOR = 10
_LOSS_DIGITS = 3

_TRIALS = (
    "features string, regularization double, log_loss double, auc double, auc_spread double, "
    "chosen boolean"
)

# Sentinel token prepended to every text so no token array is empty. It cannot match a real word.
_ANY_TEXT = "<text>"

# Up to this many posts, no term can be very rare, so fitting skips ``_with_scale_balancing_row``.
_FEW_POSTS = 5_000
# Weight of the scale-balancing row as a fraction of the total sample weight.
_BALLAST_SHARE = 1e-20


class _TrialResult(NamedTuple):
    features: str
    regularization: float
    log_loss: float
    auc: float
    auc_spread: float


def with_terms(texts: DataFrame) -> DataFrame:
    """Add the feature columns ``words`` (unigrams) and ``words_and_pairs`` (unigrams and bigrams).

    Bigrams let a model distinguish "not good" from "good".
    """
    unigrams = F.col("words")
    bigrams = F.zip_with(
        F.slice(unigrams, 1, F.size(unigrams) - 1),
        F.slice(unigrams, 2, F.size(unigrams)),
        lambda first, second: F.concat_ws(" ", first, second),
    )
    return texts.withColumn(
        "words", F.array_prepend(words("text"), _ANY_TEXT)
    ).withColumn("words_and_pairs", F.concat(unigrams, bigrams))


def _build_hasher(terms: str) -> HashingTF:
    """Build a binary ``HashingTF`` that encodes term presence in the column ``<terms>_vector``."""
    return HashingTF(
        inputCol=terms, outputCol=f"{terms}_vector", binary=True, numFeatures=WEIGHTS
    )


def _build_regression(terms: str, regularization: float) -> LogisticRegression:
    # Without standardization, the penalty keeps the coefficients of rare terms near zero. A tighter
    # tolerance would cost extra passes over the posts without changing their ranking.
    return LogisticRegression(
        featuresCol=f"{terms}_vector",
        regParam=regularization,
        standardization=False,
        tol=1e-3,
    )


def _with_scale_balancing_row(
    rows: DataFrame, posts: int, regularization: float
) -> DataFrame:
    """Add a ``weight`` column to (vector, label) rows and append a row to balance feature scales.

    MLlib divides each feature by its standard deviation during optimization, even with
    standardization disabled. The penalty's curvature for the rarest terms therefore grows with the
    number of posts, and convergence takes more iterations, each of which returns a gradient of
    length ``WEIGHTS``.

    The synthetic row's weight is too small to affect the loss, so the optimum is unchanged.
    However, it raises every feature's variance by four times the regularization. Since the log
    loss curvature is at most a quarter of the variance, all features end up with similar curvature.
    """
    feature_value = (4 * regularization / _BALLAST_SHARE) ** 0.5
    balancing_row_df = rows.sparkSession.range(1, 2, numPartitions=1).select(
        # Reference ``id`` so constant folding does not inline the full array in every query plan.
        array_to_vector(F.array_repeat(F.col("id") * feature_value, WEIGHTS)),
        F.lit(0.0),
        F.lit(posts * _BALLAST_SHARE),
    )
    return rows.withColumn("weight", F.lit(1.0)).union(balancing_row_df)


def _fit(
    vectors: DataFrame, terms: str, regularization: float
) -> LogisticRegressionModel:
    """Fit a model on one feature set. The iteration count does not grow with the post count."""
    regression = _build_regression(terms, regularization)
    post_count = vectors.count()
    if post_count <= _FEW_POSTS:
        return regression.fit(vectors)
    training_df = vectors.select(regression.getFeaturesCol(), "label")
    return regression.setWeightCol("weight").fit(
        _with_scale_balancing_row(training_df, post_count, regularization)
    )


def _prepare_training_data(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labelled post's ``text`` and numeric ``label``, materialized for reuse."""
    label = F.col("positive").cast("double").alias("label")
    return materialize(
        join_labels(texts, labels).select("text", label).hint("rebalance")
    )


def _to_signed_confidence(probability: Column) -> Column:
    return F.when(probability >= 0.5, probability).otherwise(probability - 1)


@dataclass(frozen=True)
class TrainedClassifier:
    """A fitted classifier, also usable by a ``Scorer``. Predicts 0.5 if ``model`` is ``None``."""

    model: PipelineModel | None

    @classmethod
    def load(cls, path: str) -> "TrainedClassifier":
        """Load a model saved by ``train`` or ``tune``."""
        return cls(PipelineModel.load(path))

    def predict(self, texts: DataFrame) -> DataFrame:
        """Add ``p_positive`` and the signed confidence ``flair`` for each ``text``."""
        if self.model is None:
            predictions_df = texts.withColumn("p_positive", F.lit(0.5))
        else:
            p_positive = vector_to_array(F.col("probability"))[1].alias("p_positive")
            predictions_df = self.model.transform(with_terms(texts)).select(
                *texts.columns, p_positive
            )
        return predictions_df.withColumn(
            "flair", _to_signed_confidence(F.col("p_positive"))
        )

    def apply(self, texts: DataFrame) -> DataFrame:
        """Add only the ``flair`` column."""
        return self.predict(texts).drop("p_positive")


def train(
    texts: DataFrame, labels: DataFrame, model_path: str, regularization: float = 0.01
) -> TrainedClassifier:
    """Fit a model on the labelled texts, save it, and return the reloaded classifier.

    If either class is missing from the labels, training is skipped and nothing is saved.
    """
    training_df = _prepare_training_data(texts, labels)
    if not has_both_classes(training_df):
        logger.warning(
            "The training posts lack a class, so every post gets a probability of 0.5."
        )
        return TrainedClassifier(None)
    hasher = _build_hasher("words")
    model = _fit(hasher.transform(with_terms(training_df)), "words", regularization)
    swap_in(texts.sparkSession, model_path, PipelineModel([hasher, model]).save)
    return TrainedClassifier.load(model_path)


def train_and_score(
    texts: DataFrame, labels: DataFrame, cutoff: TimestampLike, output_folder: str
) -> DataFrame:
    """Train on the posts before ``cutoff`` and return scores for the posts at or after it.

    Writes the ``model``, the ``scores`` and their ``evaluation`` against the held-out labels to
    ``output_folder``.
    """
    is_before_cutoff = F.col("timestamp") < instant(cutoff)
    classifier = train(texts.filter(is_before_cutoff), labels, f"{output_folder}/model")
    predictions_df = classifier.predict(texts.filter(~is_before_cutoff)).select(
        "id", "p_positive", "flair"
    )
    scores_df = write_parquet(predictions_df, f"{output_folder}/scores")
    evaluation_df = write_parquet(
        accuracy(scores_df, labels, ("flair",)), f"{output_folder}/evaluation"
    )
    logger.info(
        "Held-out accuracy %s, ROC area %s.",
        *evaluation_df.select("accuracy", "auc").first(),
    )
    return scores_df


def _cross_validate(
    vectors: DataFrame, folds: int, terms: str, regularization: float
) -> _TrialResult:
    losses, auc_scores = [], []
    for fold in range(folds):
        model = _fit(vectors.filter(F.col("fold") != fold), terms, regularization)
        predictions_df = model.transform(vectors.filter(F.col("fold") == fold))
        losses.append(
            MulticlassClassificationEvaluator(metricName="logLoss").evaluate(
                predictions_df
            )
        )
        auc_scores.append(BinaryClassificationEvaluator().evaluate(predictions_df))
    metrics = np.mean(losses), np.mean(auc_scores), np.std(auc_scores)
    return _TrialResult(terms, regularization, *map(float, metrics))


def _select_best_trial(trials: Sequence[_TrialResult]) -> _TrialResult:
    """Return the first trial with the lowest log loss, rounded to ``_LOSS_DIGITS`` decimals."""
    return min(trials, key=lambda trial: round(trial.log_loss, _LOSS_DIGITS))


def _extend_grid_search(
    vectors: DataFrame, folds: int, best: _TrialResult
) -> Iterator[_TrialResult]:
    """If ``best`` is at an edge of ``REGULARIZATIONS``, extend the grid while the loss improves."""
    edge_factors = {
        REGULARIZATIONS[0]: 1 / _GRID_FACTOR,
        REGULARIZATIONS[-1]: _GRID_FACTOR,
    }
    factor = edge_factors.get(best.regularization)
    while factor:
        trial = _cross_validate(
            vectors, folds, best.features, best.regularization * factor
        )
        yield trial
        if _select_best_trial([best, trial]) is best:
            return
        best = trial


def tune(
    texts: DataFrame,
    labels: DataFrame,
    model_path: str,
    regularizations: Sequence[float] | None = None,
    folds: int = 3,
) -> DataFrame:
    """Cross-validate both feature sets over a regularization grid and save the best model.

    Selection uses the lowest log loss, since emotions depend on the confidence values and not just
    their ranking. Folds are assigned by text hash so duplicate posts cannot leak across folds.

    Args:
        regularizations: Regularization strengths to try. Defaults to a logarithmic grid that is
            extended until it brackets the best value.

    Returns:
        One row per candidate: ``features``, ``regularization``, the mean ``log_loss`` and ``auc``
        across folds, the AUC standard deviation ``auc_spread``, and a ``chosen`` flag. If any fold
        is missing a class, no candidate is evaluated or chosen.
    """
    spark = texts.sparkSession
    param_grid = list(product(FEATURE_SETS, regularizations or REGULARIZATIONS))
    training_df = _prepare_training_data(texts, labels).withColumn(
        "fold", F.pmod(F.hash("text"), F.lit(folds))
    )
    if training_df.select("fold", "label").distinct().count() < 2 * folds:
        skipped_trials = [(*params, None, None, None, False) for params in param_grid]
        return spark.createDataFrame(skipped_trials, _TRIALS)

    hashed_df = PipelineModel(list(map(_build_hasher, FEATURE_SETS))).transform(
        with_terms(training_df)
    )
    with cached(hashed_df.drop("text", *FEATURE_SETS)) as vectors:
        run_trial = partial(_cross_validate, vectors, folds)
        trials = run_concurrently(
            spark, [partial(run_trial, *params) for params in param_grid]
        )
        if not regularizations:
            trials += _extend_grid_search(vectors, folds, _select_best_trial(trials))
        best = _select_best_trial(trials)
        model = _fit(vectors, best.features, best.regularization)
    swap_in(
        spark, model_path, PipelineModel([_build_hasher(best.features), model]).save
    )
    return spark.createDataFrame([(*trial, trial is best) for trial in trials], _TRIALS)
