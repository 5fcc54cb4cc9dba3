"""Column expressions for sentiment scores."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmood.functions.numbers import finite

# Labels assigned by a binary classifier or a human annotator.
POSITIVE, NEGATIVE = "POSITIVE", "NEGATIVE"

# Emotion classes and the absolute confidence thresholds that separate them.
EMOTIONS = ("Very Positive", "Positive", "Neutral", "Negative", "Very Negative")
EMOTION_THRESHOLD = 0.5
STRONG_EMOTION_THRESHOLD = 0.9


def signed_confidence(label: Column, confidence: Column) -> Column:
    """Return the classifier's confidence, negated if the label is exactly ``NEGATIVE``."""
    return F.when(label == NEGATIVE, -1.0).otherwise(1.0) * finite(confidence)


def reply_score(predictions: Column | str) -> Column:
    """Return the signed confidence of the first prediction in a classifier response, if any."""
    first = F.get(predictions, 0)
    return signed_confidence(first["label"], first["confidence"])


def emotion(flair: Column) -> Column:
    """Map a signed confidence to its emotion class. Null and NaN map to Neutral."""
    very_positive, positive, neutral, negative, very_negative = EMOTIONS
    return (
        F.when(F.isnan(flair), neutral)
        .when(flair >= STRONG_EMOTION_THRESHOLD, very_positive)
        .when(flair >= EMOTION_THRESHOLD, positive)
        .when(flair <= -STRONG_EMOTION_THRESHOLD, very_negative)
        .when(flair <= -EMOTION_THRESHOLD, negative)
        .otherwise(neutral)
    )


def is_negative(flair: Column) -> Column:
    """Whether a signed confidence is Negative or Very Negative; null if it is missing."""
    return flair <= -EMOTION_THRESHOLD


def sign_label(score: Column) -> Column:
    """Label a score as ``positive``, ``negative``, ``zero`` or ``missing``."""
    return (
        F.when(score > 0, "positive")
        .when(score < 0, "negative")
        .when(score == 0, "zero")
        .otherwise("missing")
    )


def score_bin(score: Column, bins_per_unit: int) -> Column:
    """Return a score's index among equal-width bins over [-1, 1].

    A score of 1 falls in the last bin. Out-of-range scores return null.
    """
    bin_index = F.least(F.floor(score * bins_per_unit), F.lit(bins_per_unit - 1))
    return F.when(score.between(-1, 1), bin_index.cast("int"))


def mean_aggregates(metrics: Iterable[str]) -> list[Column]:
    """Build a ``<metric>_mean`` aggregate expression for each metric."""
    return [F.avg(metric).alias(f"{metric}_mean") for metric in metrics]
