"""Tests for streaming jobs: crash recovery, late data and micro-batch boundaries."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import at, create_df, score, write_table
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    collect_rows,
)
from threadmood.queries.dataset import Dataset
from threadmood.queries.live import STREAM_NEGATIVE_BURSTS_SQL
from threadmood.schemas import HISTORY, LISTING_LINES, POST_FILES
from threadmood.sources.stored import StoredTable
from threadmood.streaming.posts import StreamingAnalysis, StreamingCollector
from threadmood.streaming.replay import Feed, replay
from threadmood.streaming.scores import StreamingBursts, StreamingCleaner
from threadmood.streaming.watch import watch


@pytest.fixture
def deliver(spark, scorer, tmp_path):
    """Return a helper that adds an input file and runs a job until the file is processed."""
    input_dir = tmp_path / "inbox"

    def write_and_run(job_name, schema, rows):
        write_table(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", schema, rows
        )
        return watch(spark, job_name, str(tmp_path / "job"), [str(input_dir)], scorer)

    return write_and_run


@pytest.fixture
def crash_after(monkeypatch):
    """Return a helper that crashes the job after the next call to a StoredTable write method."""

    def inject_crash(method_name):
        original_write = getattr(StoredTable, method_name)

        def write_and_crash(*args):
            original_write(*args)
            monkeypatch.undo()
            raise RuntimeError("The machine is lost.")

        monkeypatch.setattr(StoredTable, method_name, write_and_crash)
        return pytest.raises(StreamingQueryException, match="The machine is lost")

    return inject_crash


def test_batch_retry_after_crash_is_idempotent_and_keeps_dedup_state(
    deliver, crash_after
):
    deliver("buckets", HISTORY, [score(1, "2024-01-01 10:00", 1.0)])
    with crash_after("upsert"):
        deliver("buckets", HISTORY, [score(2, "2024-01-01 10:30", 0.0)])
    late_rows = [score(3, "2024-01-01 10:30", -1.0), score(4, "2024-01-01 08:00", -0.5)]
    series_df = deliver("buckets", HISTORY, late_rows).orderBy("bucket")
    assert collect_column(series_df, "flair_mean") == [-0.5, 0, 0.5, 0]
    assert collect_column(series_df, "flair_count") == [1, 0, 2, 0]


def test_crash_between_table_writes_loses_no_data(
    spark, scorer, tmp_path, deliver, crash_after
):
    content = "title,selftext,publish_date\ngood,day,2024-01-01 10:00:00\ncut short\n"
    with crash_after("append"):
        deliver(
            "analysis",
            POST_FILES,
            [{"file_id": 1, "community": "a", "content": content}],
        )
    duplicate_files = [
        {"file_id": 2, "community": "a", "content": content},
        {"file_id": 3, "community": "b", "content": content},
    ]
    series_df = deliver("analysis", POST_FILES, duplicate_files)
    assert_same_rows(series_df.select("community", "flair_count"), [("a", 1), ("b", 1)])
    job = StreamingAnalysis(spark, str(tmp_path / "job"), scorer)
    assert sorted(collect_column(job.history.read(), "file_id")) == [1, 3]
    assert sorted(collect_column(job.quarantine.read(), "file_id")) == [1, 2, 3]


def test_csv_community_is_derived_from_parent_directory(spark, scorer, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    for names in (
        ["pottery/1.csv", "pottery/2.csv"],
        ["pottery/3.csv", "bikes + trains/[1].csv"],
    ):
        for path in (input_dir / name for name in names):
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(
                "title,selftext,publish_date\ngood,day,2024-01-01 10:00:00\n"
            )
        series_df = watch(spark, "csv-analysis", job_dir, [str(input_dir)], scorer)
    counts_df = series_df.select("community", "flair_count")
    assert_same_rows(counts_df, [("pottery", 1), ("bikes + trains", 1)])


def test_late_post_merges_adjacent_bursts(deliver):
    times = ["10:00", "10:30", "11:30", "12:00", "12:30:01"]
    first_batch = [
        score(seq, f"2024-01-01 {time}", -1.0) for seq, time in enumerate(times)
    ]
    assert collect_column(deliver("bursts", HISTORY, first_batch), "posts") == [2, 2]
    bursts_df = deliver("bursts", HISTORY, [score(9, "2024-01-01 11:00", -0.9)])
    merged_burst = ("pottery", at("2024-01-01 10:00"), at("2024-01-01 12:00"), 5, -0.98)
    assert_same_rows(bursts_df, [merged_burst])


def test_late_post_matches_only_nearby_sessions(spark, tmp_path):
    def build_sessions(*community_days):
        rows = [
            score(0, f"2024-01-{day} 10:00", -1.0, community=name)
            for name, day in community_days
        ]
        return job.summarize(create_df(spark, HISTORY, rows))

    job = StreamingBursts(spark, str(tmp_path))
    job.runs.upsert(build_sessions(("a", 10), ("a", 11), ("a", 12), ("b", 11)))
    nearby_df = job.within_reach(build_sessions(("a", 11))).select(
        "community", "first_timestamp"
    )
    assert collect_rows(nearby_df) == [("a", at("2024-01-11 10:00"))]


def test_backlog_is_processed_in_bounded_batches(tmp_path, deliver, monkeypatch):
    monkeypatch.setattr("threadmood.streaming.watch.BATCH_BYTES_PER_CORE", 1)
    write_table(tmp_path / "inbox/0.parquet", HISTORY, [score(1, "2024-01-01")])
    assert deliver("clean", HISTORY, [score(2, "2024-01-02")]).count() == 2
    assert len(list((tmp_path / "job/history").iterdir())) == 2


def test_keeps_latest_listing_line_regardless_of_arrival_order(
    spark, tmp_path, deliver
):
    def make_line(line_id, title):
        payload = f'{{"id": "a", "created_utc": 1, "title": "{title}"}}'
        return {"line_id": line_id, "payload": payload}

    deliver(
        "collect",
        LISTING_LINES,
        [make_line(5, "edited"), {"line_id": 6, "payload": "{"}],
    )
    posts_df = deliver("collect", LISTING_LINES, [make_line(1, "original")])
    assert collect_column(posts_df, "title") == ["edited"]
    quarantine_df = StreamingCollector(spark, str(tmp_path / "job")).quarantine.read()
    assert collect_rows(quarantine_df.select("line_id", "status")) == [(6, "malformed")]


@pytest.mark.parametrize("deliveries", [1, 6])
def test_bursts_are_independent_of_batch_boundaries(
    spark, odd_dir, tmp_path, deliveries
):
    history_feed = Feed(Dataset(spark, odd_dir).table("score_history"), "seq")
    bursts_df = replay(
        StreamingBursts(spark, str(tmp_path)), history_feed, deliveries=deliveries
    )
    assert_matches_sql(bursts_df.toArrow(), odd_dir, STREAM_NEGATIVE_BURSTS_SQL)


def test_running_query_processes_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = StreamingCleaner(spark, str(tmp_path / "job"))
    query = job.start(
        spark.readStream.schema(HISTORY).parquet(str(input_dir)), interval="0 seconds"
    )
    try:
        for seq in (1, 3):
            rows = [score(seq, None), score(seq + 1, f"2024-01-0{seq}")]
            write_table(tmp_path / "upload", HISTORY, rows)
            (tmp_path / "upload").rename(input_dir / f"{seq}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(collect_column(job.result(), "seq")) == [1, 2, 4]
