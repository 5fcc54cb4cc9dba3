"""Streaming jobs that build the clean history, hourly series, panels and alerts from scores."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from threadmood.functions.scores import STRONG_EMOTION_THRESHOLD
from threadmood.functions.times import floor_time, seconds_between
from threadmood.operators.history import nullify_non_finite_metrics, with_emotion
from threadmood.operators.lookup import Lookup, filter_by_keys
from threadmood.operators.series import (
    compute_bucket_stats,
    earliest,
    mean_count_aggregates,
    pooled_aggregates,
    build_series_upserts,
)
from threadmood.reports.panels import explode_sides, rank_extremes
from threadmood.schemas import (
    BUCKETS,
    DOUBLE,
    HEADLINE_METRICS,
    LONG,
    SCORES,
    STRING,
    TIMESTAMP,
    build_aggregate_schema,
    build_schema,
)
from threadmood.streaming.incremental import (
    StreamDeduplicator,
    merge_partial_aggregates,
)
from threadmood.streaming.job import StreamingJob

CLEAN_SCORES = build_schema(build_schema(seq=LONG, community=STRING, id=STRING), SCORES)


class ScoreLogJob(StreamingJob):
    """Base job that deduplicates the score log, keeping the first row per key in ``seq`` order."""

    keys: Sequence[str] = ("community", "timestamp")
    keeps_null_keys = False

    def plan(self, log_df: DataFrame) -> DataFrame:
        scores_df = nullify_non_finite_metrics(log_df).select(*CLEAN_SCORES.names)
        valid_df = (
            scores_df
            if self.keeps_null_keys
            else scores_df.dropna(subset=list(self.keys))
        )
        return StreamDeduplicator(self.keys, ["seq"]).tally(valid_df)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return self.summarize(StreamDeduplicator(self.keys, ["seq"]).admit(batch_df))

    def summarize(self, scores_df: DataFrame) -> DataFrame:
        """Transform a micro-batch's deduplicated scores into the input for ``absorb``."""
        return scores_df


class StreamingCleaner(ScoreLogJob):
    """Appends the first score per community and timestamp to the clean history table."""

    keeps_null_keys = True

    def __init__(self, spark: SparkSession, output_folder: str):
        super().__init__(spark, output_folder)
        self.history = self._table("history", CLEAN_SCORES)

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        self.history.append(batch_df, batch_label)

    def result(self) -> DataFrame:
        return self.history.read()


class StreamingBuckets(ScoreLogJob):
    """Maintains a gap-filled hourly series that matches batch cleaning and bucketing of the log."""

    keys = ("timestamp",)

    def __init__(self, spark: SparkSession, output_folder: str):
        super().__init__(spark, output_folder)
        self.series = self._table("buckets", BUCKETS, key=["bucket"])

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        merged_df = merge_partial_aggregates(
            self.series, compute_bucket_stats(batch_df), "bucket", pooled_aggregates()
        )
        self.series.upsert(
            build_series_upserts(merged_df, self.series.read(), batch_df), batch_label
        )

    def result(self) -> DataFrame:
        return self.series.read()


class StreamingEmotionPanels(ScoreLogJob):
    """Maintains emotion counts and mean model scores per community over sliding windows."""

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, output_folder)
        key_schema = build_schema(
            community=STRING, window_start=TIMESTAMP, emotion=STRING
        )
        schema = build_schema(
            key_schema,
            build_schema(count=LONG),
            build_aggregate_schema(HEADLINE_METRICS),
        )
        self.panels = self._table("panels", schema, key=key_schema.names)
        self._length, self._slide = length, slide

    def summarize(self, scores_df: DataFrame) -> DataFrame:
        window_start = F.window("timestamp", self._length, self._slide)["start"]
        return (
            with_emotion(scores_df)
            .withColumn("window_start", window_start)
            .groupBy(*self.panels.key)
            .agg(F.count("*").alias("count"), *mean_count_aggregates(HEADLINE_METRICS))
        )

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        agg_exprs = [
            F.sum("count").alias("count"),
            *pooled_aggregates(HEADLINE_METRICS),
        ]
        self.panels.upsert(
            merge_partial_aggregates(self.panels, batch_df, "window_start", agg_exprs),
            batch_label,
        )

    def result(self) -> DataFrame:
        return self.panels.read().drop(
            *(f"{metric}_count" for metric in HEADLINE_METRICS)
        )


class StreamingExtremes(ScoreLogJob):
    """Maintains a leaderboard of each community's most positive and most negative scores.

    Scores are append-only, so each batch only needs to be ranked against the current leaderboard.
    """

    def __init__(self, spark: SparkSession, output_folder: str):
        super().__init__(spark, output_folder)
        key_schema = build_schema(community=STRING, side=STRING, place=IntegerType())
        schema = build_schema(key_schema, id=STRING, timestamp=TIMESTAMP, flair=DOUBLE)
        self.board = self._table("board", schema, key=key_schema.names)

    def summarize(self, scores_df: DataFrame) -> DataFrame:
        return explode_sides(scores_df.select("community", "id", "timestamp", "flair"))

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        existing_df = filter_by_keys(
            self.board.read(), batch_df.select("community").distinct()
        )
        candidates_df = existing_df.drop("place").unionByName(batch_df)
        self.board.upsert(
            rank_extremes(candidates_df, ["community"], ["timestamp"]), batch_label
        )

    def result(self) -> DataFrame:
        return self.board.read()


class StreamingBursts(ScoreLogJob):
    """Sessionizes strongly negative posts into runs with at most ``max_gap`` between posts.

    Runs are stored as intervals with totals. Single-post runs are stored too, since a late post
    can extend a run or merge two. A run merged into an earlier one remains as a tombstone with
    ``posts = 0``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        max_gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, output_folder)
        key_schema = build_schema(community=STRING, first_timestamp=TIMESTAMP)
        schema = build_schema(
            key_schema, last_timestamp=TIMESTAMP, posts=LONG, flair_sum=DOUBLE
        )
        self.runs = self._table("runs", schema, key=key_schema.names)
        self._max_gap = max_gap

    def summarize(self, scores_df: DataFrame) -> DataFrame:
        # Posts in the same ``max_gap`` time bucket always share a run. Pre-aggregating them limits
        # the window in ``absorb`` to one row per bucket, regardless of a community's post volume.
        return (
            scores_df.filter(F.col("flair") <= -STRONG_EMOTION_THRESHOLD)
            .groupBy("community", floor_time("timestamp", self._max_gap))
            .agg(
                F.min("timestamp").alias("first_timestamp"),
                F.max("timestamp").alias("last_timestamp"),
                F.count("*").alias("posts"),
                F.sum("flair").alias("flair_sum"),
            )
            .select(*self.runs.schema.names)
        )

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        existing_df = self.within_reach(batch_df)
        intervals_df = existing_df.withColumn("new", F.lit(False)).union(
            batch_df.withColumn("new", F.lit(True))
        )
        self.runs.upsert(self._join_pieces(intervals_df), batch_label)

    def within_reach(self, intervals_df: DataFrame) -> DataFrame:
        """Return stored runs within ``max_gap`` of their community's time range in the batch."""
        gap = F.lit(self._max_gap)
        start = F.col("first_timestamp")
        end = F.col("last_timestamp")
        bounds_df = intervals_df.groupBy("community").agg(
            (F.min(start) - gap).alias("since"), (F.max(end) + gap).alias("until")
        )
        recent_df = self.runs.read().filter(
            end >= earliest(intervals_df, "first_timestamp") - gap
        )
        return (
            Lookup.measure(bounds_df, "community")
            .join(recent_df.filter(F.col("posts") > 0), ["first_timestamp"])
            .filter((end >= F.col("since")) & (start <= F.col("until")))
            .select(*intervals_df.columns)
        )

    def _join_pieces(self, intervals_df: DataFrame) -> DataFrame:
        """Merge intervals and return new or updated runs, plus tombstones for superseded runs."""
        ordered_window = Window.partitionBy("community").orderBy("first_timestamp")
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        gap_seconds = seconds_between(
            F.max("last_timestamp").over(preceding_window), "first_timestamp"
        )
        run_start_expr = F.coalesce(
            gap_seconds > self._max_gap.total_seconds(), F.lit(True)
        )
        run_window = Window.partitionBy("community", "run")
        is_run_start = F.col("opens")
        return (
            intervals_df.withColumn("opens", run_start_expr)
            .withColumn("run", F.sum(is_run_start.cast("long")).over(ordered_window))
            .withColumns(
                {
                    "last_timestamp": F.max("last_timestamp").over(run_window),
                    "posts": F.when(
                        is_run_start, F.sum("posts").over(run_window)
                    ).otherwise(0),
                    "flair_sum": F.when(
                        is_run_start, F.sum("flair_sum").over(run_window)
                    ),
                    "changed": F.max("new").over(run_window),
                }
            )
            .filter(F.col("changed") & (is_run_start | ~F.col("new")))
        )

    def result(self) -> DataFrame:
        bursts_df = self.runs.read().filter(F.col("posts") > 1)
        flair_mean = F.col("flair_sum") / F.col("posts")
        return bursts_df.withColumn("flair_mean", flair_mean).drop("flair_sum")
