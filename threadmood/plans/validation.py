"""Job that validates scores before they are used in reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.operators.history import with_validation_status
from threadmood.runtime import run_concurrently
from threadmood.sources.inputs import read_history, require_score_columns
from threadmood.sources.outputs import write_parquet

# Rows with missing metrics are not quarantined, because the reports ignore missing values.
PASSING_STATUSES = ("ok", "incomplete")


def validate_history(
    spark: SparkSession, history_path: str, checked_path: str, quarantine_path: str
) -> DataFrame:
    """Split a history into validated and quarantine tables, and return their union with ``status``.

    Raises:
        ValueError: if a score column is missing or has the wrong type.
    """
    require_score_columns(spark, history_path)
    scores = with_validation_status(read_history(spark, history_path))
    is_valid = F.col("status").isin(*PASSING_STATUSES)
    write_valid = partial(write_parquet, scores.filter(is_valid), checked_path)
    write_quarantine = partial(write_parquet, scores.filter(~is_valid), quarantine_path)
    valid, quarantined = run_concurrently(spark, [write_valid, write_quarantine])
    return valid.union(quarantined)
