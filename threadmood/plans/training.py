"""Job that trains the sentiment classifier on reader-provided labels."""

from pyspark.sql import DataFrame, SparkSession

from threadmood.functions.times import TimestampLike
from threadmood.learning.classifier import train_and_score
from threadmood.operators.posts import prepare_archive_texts, get_current_posts
from threadmood.schemas import POST_LABELS
from threadmood.sources.inputs import read_archive, read_parquet


def train_classifier(
    spark: SparkSession,
    archive_path: str,
    labels_path: str,
    output_folder: str,
    cutoff: TimestampLike,
) -> DataFrame:
    """Train a classifier on the labelled posts before a cutoff, and score all later posts.

    The model is saved to ``<output_folder>/model``, alongside ``scores`` and ``evaluation``.
    """
    texts = prepare_archive_texts(get_current_posts(read_archive(spark, archive_path)))
    labels = read_parquet(spark, labels_path, POST_LABELS)
    return train_and_score(texts, labels, cutoff, output_folder)
