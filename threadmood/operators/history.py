"""Operators for cleaning, filtering, labelling and validating the score history.

The history is a log in which overlapping runs can score the same post more than once. Every
deduplication strategy keeps the row that was appended first, even if a later one is more complete.
"""

from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.functions.numbers import finite
from threadmood.functions.scores import emotion
from threadmood.functions.times import TimestampLike, in_time_range
from threadmood.operators.ranking import SortOrder, first_per_key
from threadmood.schemas import HEADLINE_METRICS, METRICS, MODEL_METRICS

# Key columns for each deduplication strategy.
DEDUP_KEYS = {
    "time": ("timestamp",),
    "community-time": ("community", "timestamp"),
    "post": ("post_key",),
}
# Stored columns that each strategy requires in addition to the timestamp.
DEDUP_COLUMNS = {
    "time": (),
    "community-time": ("community",),
    "post": ("community", "id"),
}

# Maximum rounding error in the sum of three proportions stored with three decimal places.
SHARE_TOLERANCE = 0.0015


@cache
def _finite_columns() -> dict[str, Column]:
    return {metric: finite(F.col(metric)) for metric in METRICS}


def nullify_non_finite_metrics(scores: DataFrame) -> DataFrame:
    """Replace NaN and infinite metrics with null to exclude them from comparisons and averages."""
    return scores.withColumns(_finite_columns())


def first_scores(history: DataFrame, keys: Sequence[str] = ("timestamp",)) -> DataFrame:
    """Return the row with the lowest ``seq`` for each key; null keys form one group.

    The default key is the timestamp alone, so different posts from the same second are treated as
    duplicates.
    """
    return first_per_key(history, keys, ["seq"])


def first_scores_with_non_null_keys(
    history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``first_scores`` after dropping rows with a null in any key column."""
    for key in keys:
        history = history.filter(F.col(key).isNotNull())
    return first_scores(history, keys)


def sort_by_time(scores: DataFrame) -> DataFrame:
    """Sort by ascending timestamp with nulls last, then by ``seq``."""
    return scores.orderBy(F.asc_nulls_last("timestamp"), "seq")


def deduplicate_history(
    history: DataFrame,
    strategy: str = "time",
    order: SortOrder = ("seq",),
    told_apart_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate the history, keeping the first row for each key.

    Args:
        strategy: a key of ``DEDUP_KEYS``. Only ``post`` keeps all posts from the same second.
        order: the sort order that determines which row is first.
        told_apart_by: additional columns to include in the deduplication key.
    """
    keyed = history.withColumn("post_key", post_key())
    return first_per_key(keyed, [*DEDUP_KEYS[strategy], *told_apart_by], order).drop(
        "post_key"
    )


def clean(history: DataFrame, strategy: str = "time") -> DataFrame:
    """Deduplicate using ``strategy``, replace non-finite metrics with null, and sort by time."""
    return sort_by_time(
        nullify_non_finite_metrics(deduplicate_history(history, strategy))
    )


def filter_time_range(
    scores: DataFrame,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Keep rows from ``start`` to ``end`` inclusive; by default, all rows with a timestamp."""
    return scores.filter(in_time_range(F.col("timestamp"), start, end))


def with_emotion(scores: DataFrame) -> DataFrame:
    """Add the ``emotion`` class derived from the classifier's score."""
    return scores.withColumn("emotion", emotion(F.col("flair")))


def union_scores(*tables: DataFrame) -> DataFrame:
    """Union score tables by column name, keeping duplicates; missing columns are null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def model_failed(model: str) -> Column:
    """Return a condition that is true when any of the model's metric columns is null."""
    return reduce(or_, (F.col(metric).isNull() for metric in MODEL_METRICS[model]))


def post_key() -> Column:
    """Build a string key from a post's id, falling back to its timestamp and community."""
    fallback_key = F.concat_ws(
        "/",
        F.lit("at"),
        F.coalesce(F.unix_micros("timestamp").cast("string"), F.lit("")),
        "community",
    )
    return F.coalesce(F.concat(F.lit("id/"), "id"), fallback_key)


def with_validation_status(history: DataFrame) -> DataFrame:
    """Add a ``status`` column with the first check that each row fails, or ``ok``.

    The checks are ``no_timestamp``, ``out_of_range``, ``bad_shares`` and ``incomplete``. Null and
    NaN count as missing, while infinite values are out of range.
    """
    values = {metric: F.nanvl(metric, F.lit(None).cast("double")) for metric in METRICS}
    out_of_range = reduce(
        or_,
        (~values[m].between(-1 if m in HEADLINE_METRICS else 0, 1) for m in METRICS),
    )
    share_sum = values["vader_pos"] + values["vader_neg"] + values["vader_neu"]
    return history.withColumn(
        "status",
        F.when(F.col("timestamp").isNull(), "no_timestamp")
        .when(out_of_range, "out_of_range")
        .when(F.abs(share_sum - 1) > SHARE_TOLERANCE, "bad_shares")
        .when(
            reduce(or_, (column.isNull() for column in values.values())), "incomplete"
        )
        .otherwise("ok"),
    )
