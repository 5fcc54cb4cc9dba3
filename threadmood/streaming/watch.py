"""Run streaming jobs on files arriving in input directories. Files must be added atomically."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from threadmood.schemas import ARCHIVE, HISTORY, LISTING_LINES, POST_FILES
from threadmood.scoring.scorer import Scorer
from threadmood.streaming import posts, scores

# Number of file IDs available per millisecond of modification time.
_IDS_PER_MILLISECOND = 2**20

# Approximate micro-batch input limit per core, so a backlog is split across multiple batches.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def bounded_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader whose micro-batch size limit scales with the cluster's cores."""
    max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def parquet_stream(schema: StructType, spark: SparkSession, inbox: str) -> DataFrame:
    """Read the Parquet files arriving in ``inbox`` as a stream."""
    return bounded_reader(spark).schema(schema).parquet(inbox)


def csv_file_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream paths matching ``<inbox>/<community>/*.csv``, with IDs in modification time order."""
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    files_df = (
        bounded_reader(spark)
        .format("binaryFile")
        .schema(schema)
        .load(f"{inbox}/*/*.csv")
    )
    tie_breaker = F.pmod(F.xxhash64("path"), F.lit(_IDS_PER_MILLISECOND))
    return files_df.select(
        (F.unix_millis("modificationTime") * _IDS_PER_MILLISECOND + tie_breaker).alias(
            "file_id"
        ),
        F.element_at(F.split("path", "/"), -2).alias("community"),
        F.col("_metadata.file_path").alias("file"),
        "path",
    )


_read_fetch_stream = partial(parquet_stream, ARCHIVE)
_read_score_stream = partial(parquet_stream, HISTORY)

# Maps each job name to its class and one reader per input directory.
STREAMING_JOBS = {
    "collect": (posts.StreamingCollector, [partial(parquet_stream, LISTING_LINES)]),
    "score": (posts.StreamingScorer, [_read_fetch_stream]),
    "analysis": (posts.StreamingAnalysis, [partial(parquet_stream, POST_FILES)]),
    "csv-analysis": (posts.StreamingCsvAnalysis, [csv_file_stream]),
    "delay": (posts.StreamingScoringDelay, [_read_fetch_stream, _read_score_stream]),
    "clean": (scores.StreamingCleaner, [_read_score_stream]),
    "buckets": (scores.StreamingBuckets, [_read_score_stream]),
    "emotions": (scores.StreamingEmotionPanels, [_read_score_stream]),
    "extremes": (scores.StreamingExtremes, [_read_score_stream]),
    "bursts": (scores.StreamingBursts, [_read_score_stream]),
}


def watch(
    spark: SparkSession,
    job: str,
    output_folder: str,
    inboxes: Sequence[str],
    scorer: Scorer,
    interval: str | None = None,
) -> DataFrame:
    """Start or resume a streaming job and return its result once it terminates.

    Without a trigger ``interval``, the job stops after processing all available files.
    """
    job_class, readers = STREAMING_JOBS[job]
    if len(inboxes) != len(readers):
        raise ValueError(
            f"The {job} job reads {len(readers)} folder(s), not {len(inboxes)}."
        )
    scorer_args = (
        [scorer]
        if issubclass(job_class, posts.StreamingScorer | posts.StreamingAnalysis)
        else []
    )
    streaming_job = job_class(spark, output_folder, *scorer_args)
    streams = [read(spark, inbox) for read, inbox in zip(readers, inboxes)]
    streaming_job.start(*streams, interval=interval).awaitTermination()
    return streaming_job.result()
