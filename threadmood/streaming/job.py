"""Base class for streaming jobs with checkpointing and exactly-once table writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from threadmood.runtime import cached
from threadmood.sources.stored import StoredTable


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and tables under one folder.

    Every write is labelled with its micro-batch ID, so a batch replayed after a restart completes
    any missing writes without duplicating the others. There are no watermarks: late posts and
    scores are always included, just as in a batch run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformations, including all stateful operations."""

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Prepare a micro-batch for ``absorb``. The result is computed once and cached."""
        return batch_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Write a reduced micro-batch to the tables, using ``label`` as the idempotency key."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's main table."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        Args:
            interval: the trigger interval, such as ``"1 minute"``. If omitted, the job
                processes all available input and stops.
        """
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self.plan(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._process)
            .trigger(**trigger)
            .start()
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.reduce(batch_df)) as reduced_df:
            # count() runs every partition, so state is committed even if all writes are skipped.
            if reduced_df.count():
                self.absorb(reduced_df, f"batch_{batch_id}")

    def _table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        version: str | None = None,
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, key, version)
