"""Incremental deduplication and aggregation for streaming jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.operators.lookup import filter_by_keys
from threadmood.operators.series import earliest
from threadmood.sources.stored import StoredTable


@dataclass(frozen=True)
class StreamDeduplicator:
    """Keeps the first row per key in a stream, no matter how late a duplicate arrives.

    Spark's ``dropDuplicates`` would pick an arbitrary row within a batch and send all rows of a
    hot key to one task. Instead, the state stores a count per key: a key is new if its running
    count equals its count in the batch, and ``order`` then selects the row. No rows are kept in
    state, and the cost of a batch is independent of the size of the history.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def tally(self, stream: DataFrame, eligible: Column | None = None) -> DataFrame:
        """Add one row per key in each micro-batch, containing that key's running count."""
        eligible_df = stream if eligible is None else stream.filter(eligible)
        key_counts = eligible_df.groupBy(*self.keys).agg(F.count("*").alias("_seen"))
        return stream.unionByName(key_counts, allowMissingColumns=True)

    def admit(self, batch_df: DataFrame) -> DataFrame:
        """Return the first row per new key, given a batch's running counts and eligible rows."""
        row = F.struct(*(name for name in batch_df.columns if name != "_seen"))
        is_data_row = F.col("_seen").isNull()
        is_new = F.max("_seen") == F.count_if(is_data_row)
        first_row = F.min_by(row, F.when(is_data_row, F.struct(*self.order)))
        deduped_df = batch_df.groupBy(*self.keys).agg(
            is_new.alias("_new"), first_row.alias("_row")
        )
        return deduped_df.filter("_new").select("_row.*")


def merge_partial_aggregates(
    table: StoredTable,
    partials: DataFrame,
    time_column: str,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge a batch's partial aggregates with the stored rows that have the same keys.

    Stored rows older than the batch's earliest timestamp are not read, and rows with other keys
    are not shuffled, so a late row only causes its own key to be re-aggregated.
    """
    recent_df = table.read().filter(
        F.col(time_column) >= earliest(partials, time_column)
    )
    matched_df = filter_by_keys(recent_df, partials.select(*table.key))
    return matched_df.unionByName(partials).groupBy(*table.key).agg(*aggregates)
