"""Combine and calibrate model scores using human labels."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.functions.scores import score_bin
from threadmood.functions.times import TimestampLike, instant
from threadmood.operators.labels import has_both_classes, join_labels
from threadmood.runtime import materialize
from threadmood.schemas import HEADLINE_METRICS
from threadmood.sources.outputs import write_parquet


def _imputed_feature(metric: str) -> Column:
    """Impute null scores with the neutral value 0."""
    return F.coalesce(metric, F.lit(0.0))


def ensemble_probability(weights: dict[str, float]) -> Column:
    """Return the positive-class probability, given an ``intercept`` and each score's weight."""
    margin = weights["intercept"] + sum(
        weights[m] * _imputed_feature(m) for m in HEADLINE_METRICS
    )
    return 1 / (1 + F.exp(-margin))


def fit_ensemble(
    scores: DataFrame,
    labels: DataFrame,
    cutoff: TimestampLike,
    weights_path: str,
    penalty: float = 0.005,
) -> DataFrame:
    """Fit a logistic regression on the headline scores of labelled posts before ``cutoff``.

    The fit minimizes the mean log loss plus ``penalty`` times the sum of the squared weights.
    The weights are saved as a single-row table.

    Returns:
        ``id``, ``p_positive`` and ``trained_on`` for every post. If the training data is missing
        a class, no weights are saved and ``p_positive`` is null.
    """
    trained_on = F.col("positive").isNotNull() & (F.col("timestamp") < instant(cutoff))
    posts = materialize(
        join_labels(scores, labels, "left").select(
            "id",
            *HEADLINE_METRICS,
            F.col("positive").cast("double").alias("label"),
            F.coalesce(trained_on, F.lit(False)).alias("trained_on"),
        )
    )
    features = array_to_vector(F.array(*map(_imputed_feature, HEADLINE_METRICS)))
    examples = posts.filter("trained_on").select("label", features.alias("features"))
    p_positive = F.lit(None).cast("double")
    if has_both_classes(examples):
        # Double the penalty because MLlib halves its L2 term.
        regression = LogisticRegression(
            regParam=2 * penalty, standardization=False, tol=1e-10
        )
        model = regression.fit(examples)
        weights = dict(zip(HEADLINE_METRICS, map(float, model.coefficients)))
        weights["intercept"] = model.intercept
        weight_columns = [F.lit(weight).alias(name) for name, weight in weights.items()]
        write_parquet(
            scores.sparkSession.range(0, 1, numPartitions=1).select(weight_columns),
            weights_path,
        )
        p_positive = ensemble_probability(weights)
    return posts.select("id", p_positive.alias("p_positive"), "trained_on")


def calibrate(
    scores: DataFrame, labels: DataFrame, bins_per_unit: int = 256
) -> DataFrame:
    """Fit an isotonic calibration from ``flair`` to the fraction of posts labelled positive.

    Posts are aggregated into bins first, so the regression sees at most ``2 * bins_per_unit``
    rows regardless of the input size.

    Returns:
        ``bin``, ``posts``, ``positives`` and the fitted ``p_positive``.
    """
    bins = materialize(
        join_labels(scores, labels)
        .groupBy(score_bin(F.col("flair"), bins_per_unit).alias("bin"))
        .agg(F.count("*").alias("posts"), F.count_if("positive").alias("positives"))
        .filter(F.col("bin").isNotNull())
    )
    points = bins.withColumns(
        {
            "features": F.col("bin").cast("double"),
            "label": F.col("positives") / F.col("posts"),
        }
    )
    model = IsotonicRegression(weightCol="posts", predictionCol="p_positive").fit(
        points
    )
    return model.transform(points).select(*bins.columns, "p_positive")
