"""Replay stored tables through a streaming job for backfills or testing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.runtime import new_scratch_path
from threadmood.session import clone_session
from threadmood.streaming.job import StreamingJob

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Feed:
    """A source DataFrame and the integer column that defines its arrival order."""

    rows: DataFrame
    order: str

    def split(self, num_batches: int) -> list[DataFrame]:
        """Split all rows into consecutive batches of roughly equal size."""
        probabilities = [i / num_batches for i in range(1, num_batches)]
        quantiles = (
            self.rows.approxQuantile(self.order, probabilities, 0.01)
            if probabilities
            else []
        )
        boundaries = [int(quantile) for quantile in quantiles] or [0] * len(
            probabilities
        )
        order_col = F.col(self.order)
        lower_filters = [
            F.lit(True),
            *(order_col > boundary for boundary in boundaries),
        ]
        upper_filters = [
            *(order_col <= boundary for boundary in boundaries),
            F.lit(True),
        ]
        return [
            self.rows.filter(low & high)
            for low, high in zip(lower_filters, upper_filters)
        ]


def replay(job: StreamingJob, *feeds: Feed, deliveries: int = 3) -> DataFrame:
    """Replay the feeds as file streams in ``deliveries`` batches and return the job's result.

    The job stops after each batch and resumes from its checkpoint for the next, as it would
    under a scheduler. The session's shuffle partition count sets the number of state partitions.
    If unset, it defaults to one per core, since each state store adds per-batch overhead.
    """
    num_partitions = job.spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, str(job.spark.sparkContext.defaultParallelism)
    )
    spark = clone_session(job.spark, {_SHUFFLE_PARTITIONS_KEY: num_partitions})
    input_dirs = [new_scratch_path(spark, "inbox") for _ in feeds]
    for batch_dfs in zip(*(feed.split(deliveries) for feed in feeds)):
        streams = []
        for batch_df, input_dir in zip(batch_dfs, input_dirs):
            batch_df.write.mode("append").parquet(input_dir)
            # Files from a single write are unordered, so they must be read in one micro-batch.
            streams.append(spark.readStream.schema(batch_df.schema).parquet(input_dir))
        job.start(*streams).awaitTermination()
    return job.result()
