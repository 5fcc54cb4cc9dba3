"""Operators for human-annotated post labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions.scores import NEGATIVE, POSITIVE


def join_labels(df: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Join labels on ``id`` as the boolean column ``positive``. Skipped posts are unlabelled."""
    label = F.col("label")
    binary_labels = labels.filter(label.isin(POSITIVE, NEGATIVE))
    return df.join(
        binary_labels.select("id", (label == POSITIVE).alias("positive")), "id", how
    )


def has_both_classes(examples: DataFrame) -> bool:
    """Check if the ``label`` column contains both classes, as required to fit a classifier."""
    return bool(examples.agg(F.min("label") < F.max("label")).first()[0])
