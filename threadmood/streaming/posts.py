"""Streaming jobs that ingest posts, score them and monitor the scoring backlog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.functions.times import seconds_between
from threadmood.operators.lookup import Lookup, filter_by_keys
from threadmood.operators.posts import (
    get_current_posts,
    has_text,
    normalize_posts,
    prepare_texts,
    publish_time,
    filter_valid_fetches,
)
from threadmood.operators.ranking import first_per_key
from threadmood.operators.series import (
    compute_bucket_stats,
    earliest,
    pooled_aggregates,
    zero_fill,
)
from threadmood.plans.analysis import extract_record_texts
from threadmood.runtime import cached, scratch_scope
from threadmood.schemas import (
    COMMUNITY_BUCKETS,
    COMMUNITY_POSTS,
    LONG,
    SCORES,
    STRING,
    TIMESTAMP,
    build_schema,
)
from threadmood.scoring.scorer import Scorer
from threadmood.sources.csv_text import (
    RECORD_ORIGIN,
    REQUIRED_POST_COLUMNS,
    select_valid_rows,
    parse_post_files,
    select_rejected_rows,
)
from threadmood.sources.files import escape_glob
from threadmood.sources.inputs import parse_raw_post_files
from threadmood.sources.listings import (
    QUARANTINED_LINES,
    select_valid_lines,
    parse_listing_lines,
    select_quarantined_lines,
)
from threadmood.sources.text_files import TextFiles
from threadmood.streaming.incremental import (
    StreamDeduplicator,
    merge_partial_aggregates,
)
from threadmood.streaming.job import StreamingJob


class StreamingCollector(StreamingJob):
    """Upserts a stream of JSON dump lines into a table of current posts with the posts schema.

    The highest line ID wins each upsert, so the job is stateless and tolerates out-of-order input.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = build_schema(COMMUNITY_POSTS, fetch_id=LONG)
        self.posts = self._table("posts", schema, key=["id"], version="fetch_id")
        self.quarantine = self._table("quarantine", QUARANTINED_LINES)

    def plan(self, lines: DataFrame) -> DataFrame:
        return parse_listing_lines(lines)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        self.quarantine.append(select_quarantined_lines(batch_df), label)
        self.posts.upsert(
            normalize_posts(
                get_current_posts(select_valid_lines(batch_df)), "fetch_id", "community"
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.posts.read().drop("fetch_id")


class StreamingScorer(StreamingJob):
    """Scores each post in a stream of fetches once, using the first fetch that contains text."""

    _first = StreamDeduplicator(keys=["id"], order=["fetch_id"])

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer):
        super().__init__(spark, folder)
        origin_schema = build_schema(id=STRING, fetch_id=LONG, community=STRING)
        self.history = self._table("history", build_schema(origin_schema, SCORES))
        self._scorer = scorer

    def plan(self, fetches: DataFrame) -> DataFrame:
        timestamp = publish_time().alias("timestamp")
        texts = prepare_texts(
            filter_valid_fetches(fetches), "id", "fetch_id", "community", timestamp
        )
        return self._first.tally(texts)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return self._scorer.score(self._first.admit(batch_df))

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        self.history.append(batch_df, label)

    def result(self) -> DataFrame:
        return self.history.read()


class StreamingAnalysis(StreamingJob):
    """Updates each community's cleaned history and hourly buckets as posts files arrive.

    Records are deduplicated before scoring, so overlapping files add no inference cost.
    """

    _first = StreamDeduplicator(
        keys=["community", "publish_date"], order=["file_id", "record_no"]
    )

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer):
        super().__init__(spark, folder)
        self.history = self._table(
            "history", build_schema(RECORD_ORIGIN, SCORES, id=STRING)
        )
        self.buckets = self._table(
            "buckets", COMMUNITY_BUCKETS, key=["community", "bucket"]
        )
        quarantine_schema = build_schema(RECORD_ORIGIN, reason=STRING, raw=STRING)
        self.quarantine = self._table("quarantine", quarantine_schema)
        self._scorer = scorer

    def plan(self, files: DataFrame) -> DataFrame:
        is_valid = F.col("reason").isNull()
        records = parse_post_files(files).filter(~is_valid | has_text())
        required_columns = [
            *RECORD_ORIGIN.names,
            "id",
            *REQUIRED_POST_COLUMNS,
            "reason",
            "raw",
        ]
        return self._first.tally(records.select(*required_columns), eligible=is_valid)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        self.quarantine.append(select_rejected_rows(batch_df), label)
        texts = extract_record_texts(self._new_records(select_valid_rows(batch_df)))
        scores = self.history.append(self._scorer.score(texts), label)
        partials = compute_bucket_stats(scores, by=["community"])
        merged_df = merge_partial_aggregates(
            self.buckets, partials, "bucket", pooled_aggregates()
        )
        self.buckets.upsert(zero_fill(merged_df), label)

    def result(self) -> DataFrame:
        return self.buckets.read()

    def _new_records(self, records: DataFrame) -> DataFrame:
        """Return the first record per community and publish time not seen in earlier batches."""
        return self._first.admit(records)


class StreamingCsvAnalysis(StreamingAnalysis):
    """A ``StreamingAnalysis`` for raw CSV files of any size.

    Only file metadata (``path``, ``file``, ``file_id`` and ``community``) is streamed. Each
    micro-batch reads its files as a batch job would, split across many tasks, and deduplicates
    against the stored history instead of streaming state.
    """

    def plan(self, files: DataFrame) -> DataFrame:
        return files

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        paths = [escape_glob(row.path) for row in batch_df.collect()]
        files = TextFiles(self.spark, paths)
        with scratch_scope(self.spark):
            origins = (
                files.ids()
                .toDF("file", "place")
                .join(batch_df, "file")
                .drop("file", "path")
            )
            parsed = parse_raw_post_files(files).withColumnRenamed("file_id", "place")
            records = Lookup.measure(origins, "place").join(
                parsed.drop("community"), ["record_no"]
            )
            with cached(
                records.filter(F.col("reason").isNotNull() | has_text())
            ) as filtered_df:
                super().absorb(filtered_df, label)

    def _new_records(self, records: DataFrame) -> DataFrame:
        min_timestamp = earliest(records, "publish_date")
        recent_df = self.history.read().filter(F.col("timestamp") >= min_timestamp)
        existing_keys = recent_df.select(
            "community", F.col("timestamp").alias("publish_date")
        )
        duplicate_keys = filter_by_keys(
            existing_keys, records.select(*existing_keys.columns)
        )
        return first_per_key(
            filter_by_keys(records, duplicate_keys, "anti"),
            existing_keys.columns,
            self._first.order,
        )


class StreamingScoringDelay(StreamingJob):
    """Tracks when each post was first fetched and first scored.

    The streams are unioned and aggregated by post instead of joined, so either event can arrive
    first by any margin. State is limited to two timestamps per post, regardless of duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = build_schema(
            id=STRING,
            first_fetched_at=TIMESTAMP,
            first_scored_at=TIMESTAMP,
            delay_seconds=LONG,
        )
        self.delays = self._table("delays", schema, key=["id"])

    def plan(self, fetches: DataFrame, scores: DataFrame) -> DataFrame:
        events = fetches.select("id", "fetched_at").unionByName(
            scores.select("id", "scored_at"), allowMissingColumns=True
        )
        return (
            events.filter(F.col("id").isNotNull())
            .groupBy("id")
            .agg(
                F.min("fetched_at").alias("first_fetched_at"),
                F.min("scored_at").alias("first_scored_at"),
            )
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        delay = seconds_between("first_fetched_at", "first_scored_at").cast("long")
        return batch_df.filter(F.col("first_fetched_at").isNotNull()).withColumn(
            "delay_seconds", delay
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        self.delays.upsert(batch_df, label)

    def result(self) -> DataFrame:
        return self.delays.read()
