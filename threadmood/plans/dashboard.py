"""Jobs that build the dashboard tables, from a score history or end to end from the archive."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.functions.times import TimestampLike
from threadmood.operators.history import (
    deduplicate_history,
    nullify_non_finite_metrics,
    filter_time_range,
    with_emotion,
)
from threadmood.operators.posts import prepare_texts
from threadmood.plans.analysis import append_and_clean, write_buckets
from threadmood.plans.collect import collect
from threadmood.reports.panels import build_panels
from threadmood.runtime import materialize, run_concurrently
from threadmood.schemas import POSTS, SCORES
from threadmood.scoring.scorer import Scorer
from threadmood.sources.by_community import write_by_community
from threadmood.sources.inputs import read_history, open_stored_history
from threadmood.sources.loose_files import read_csv
from threadmood.sources.outputs import write_parquet


def _write_panels(
    scores: DataFrame, folder: str, by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Write all panels from stored, timestamped scores, overall or grouped ``by`` community."""
    panels = build_panels(with_emotion(scores), by)
    write_panel = write_by_community if by else write_parquet
    writes = [
        partial(write_panel, table, f"{folder}/{name}")
        for name, table in panels.items()
    ]
    return dict(zip(panels, run_concurrently(scores.sparkSession, writes)))


def write_dashboard(
    spark: SparkSession,
    history_path: str,
    output_folder: str,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    repeats: str = "time",
) -> dict[str, DataFrame]:
    """Write one table per panel for a time range of the cleaned history, by default all of it.

    Both bounds are inclusive; a date is treated as midnight.

    Args:
        repeats: the deduplication key: ``time``, ``community-time`` or ``post``.

    Returns:
        The written tables, keyed by folder name.
    """
    deduplicated = deduplicate_history(
        filter_time_range(read_history(spark, history_path), start, end), repeats
    )
    scores = materialize(
        nullify_non_finite_metrics(deduplicated).select("seq", *SCORES.names)
    )
    return _write_panels(scores, output_folder)


def write_community_dashboards(
    spark: SparkSession,
    history_path: str,
    output_folder: str,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> dict[str, DataFrame]:
    """Write per-community panels for a time range of the history, by default all of it.

    Rows are not deduplicated. There is one table per panel; use ``filter_by_community`` to read a
    single community. Rows with a null community or timestamp are excluded.
    """
    scores = filter_time_range(read_history(spark, history_path), start, end).dropna(
        subset="community"
    )
    return _write_panels(
        nullify_non_finite_metrics(scores), output_folder, by=["community"]
    )


def run_workflow(
    spark: SparkSession,
    archive_path: str,
    output_folder: str,
    scorer: Scorer,
    *,
    community: str,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    query: str | None = None,
    limit: int | None = None,
    repeats: str = "time",
) -> DataFrame:
    """Collect, score, clean, bucket and chart one community; see ``collect`` for the filters.

    Writes ``posts`` and ``buckets`` as CSV, the stored ``history`` and the ``dashboard`` tables
    under ``output_folder``. Rerunning for another time range appends to the history.

    Args:
        repeats: the deduplication key: ``time``, ``community-time`` or ``post``.

    Returns:
        The cleaned history.
    """
    posts_path = f"{output_folder}/posts"
    filters = {
        "community": community,
        "start": start,
        "end": end,
        "query": query,
        "limit": limit,
    }
    collection = collect(spark, archive_path, posts_path, **filters)
    posts = read_csv(spark, posts_path, POSTS) if collection.count else collection.posts

    history = open_stored_history(spark, f"{output_folder}/history")
    scores = scorer.score(
        prepare_texts(posts, "id", F.col("publish_date").alias("timestamp"))
    )
    new_scores = scores.withColumn("community", F.lit(community))
    cleaned = append_and_clean(history, new_scores, ["id"], repeats)

    buckets_job = partial(write_buckets, cleaned, f"{output_folder}/buckets")
    dashboard_job = partial(
        _write_panels, filter_time_range(cleaned), f"{output_folder}/dashboard"
    )
    run_concurrently(spark, [buckets_job, dashboard_job])
    return cleaned
