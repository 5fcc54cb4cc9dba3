"""Access to a directory of input tables and the derived views shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from threadmood.operators.history import (
    nullify_non_finite_metrics,
    first_scores_with_non_null_keys,
    filter_time_range,
    with_emotion,
)
from threadmood.operators.posts import prepare_archive_texts, get_current_posts
from threadmood.plans.analysis import import_history
from threadmood.reports.posts import join_first_scores
from threadmood.runtime import new_scratch_path
from threadmood.schemas import TABLES
from threadmood.scoring.scorer import ALL_MODELS, Scorer
from threadmood.session import configure
from threadmood.sources.inputs import read_parquet


class Dataset:
    """Read-only access to the tables in ``schemas.TABLES``, at ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_parquet(self.spark, self.path(table_name), TABLES[table_name])

    def output(self, name: str) -> str:
        """Return a new scratch path for query output."""
        return new_scratch_path(self.spark, name)

    def scorer(self, *models: str) -> Scorer:
        """Load a scorer for the given models (default: all three) using this dataset's lexicons."""
        return Scorer.load(self.spark, self.folder, models or ALL_MODELS)

    def working_history(self) -> str:
        """Create a writable scratch copy of the score history and return its path."""
        path = self.output("history")
        import_history(self.spark, self.path("score_history"), path)
        return path

    def posts(self) -> DataFrame:
        """Return the most recently fetched version of each post."""
        return get_current_posts(self.table("submissions"))

    def texts(self) -> DataFrame:
        """Return the text of each post that has a title and a body."""
        return prepare_archive_texts(self.posts())

    def scored_posts(self, how: str = "inner") -> DataFrame:
        """Join posts to their first score and emotion label; a left join keeps unscored posts."""
        return with_emotion(
            join_first_scores(self.posts(), self.table("score_history"), how)
        )

    def scores(self) -> DataFrame:
        """Return the full score history with non-finite metrics replaced by null."""
        return nullify_non_finite_metrics(self.table("score_history"))

    def dated_scores(self) -> DataFrame:
        """Return emotion-labelled scores with a non-null timestamp, including duplicates."""
        return with_emotion(filter_time_range(self.scores()))

    def first_scores(self, *keys: str) -> DataFrame:
        """Return the first score for each non-null key, with its emotion label."""
        return with_emotion(first_scores_with_non_null_keys(self.scores(), keys))
