"""Tests for batch job outputs, idempotency and failure recovery."""

from datetime import UTC, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import at, make_archive_row, create_df, score, write_table
from tests.comparing import assert_same_rows, collect_column, collect_rows
from tests.plain_scoring import reference_scores
from tests.reading import read_all_writes, read_csv_rows, read_latest_write
from threadmood.operators.history import nullify_non_finite_metrics
from threadmood.operators.posts import get_current_posts
from threadmood.operators.series import bucketize
from threadmood.plans import analysis, buckets, collect, ingest, merge, rescoring
from threadmood.plans.backfill import Backfill, backfill_history, split_into_runs
from threadmood.plans.dashboard import (
    run_workflow,
    write_community_dashboards,
    write_dashboard,
)
from threadmood.plans.validation import validate_history
from threadmood.queries.collection import listing_bounds
from threadmood.schemas import (
    ARCHIVE,
    BUCKETS,
    HISTORY,
    LISTING_LINES,
    METRICS,
    POSTS,
    REQUESTS,
    SCORE_FILES,
    SCORES,
    STRING,
    TIMESTAMP,
    build_schema,
)
from threadmood.sources.by_community import filter_by_community
from threadmood.sources.inputs import read_archive, read_history
from threadmood.sources.loose_files import read_csv


@pytest.fixture
def archive(tmp_path):
    rows = [
        make_archive_row(day, f"p{day}", f"2024-01-{day:02d}")
        for day in (1, 3, 9, 10, 11)
    ]
    return write_table(tmp_path / "archive.parquet", ARCHIVE, rows)


@pytest.fixture
def plain_history(tmp_path):
    rows = [
        score(3, "2024-01-03", None, vader_neg=None),
        score(1, "2024-01-01 10:00", 0.6),
        score(4, "2024-01-01 10:00", -0.6, id="p1"),
        score(2, None, tb_polarity=None),
    ]
    return write_table(tmp_path / "log.parquet", HISTORY, rows)


@pytest.fixture
def history(spark, tmp_path, plain_history):
    analysis.import_history(spark, plain_history, str(tmp_path / "history"))
    return str(tmp_path / "history")


def test_collect_overwrites_csv_unless_result_is_empty(spark, archive, tmp_path):
    output = tmp_path / "posts"

    def run_collect(end):
        return collect.collect(
            spark, archive, str(output), community="pottery", end=end
        )

    assert run_collect("2023-01-01").count == 0 and not output.exists()
    run_collect("2024-01-02")
    result = run_collect("2024-01-10")
    run_collect("2023-01-01")
    assert (result.count, result.first.day, result.last.day) == (3, 3, 10)
    records = read_csv_rows(output)
    assert list(records[0]) == POSTS.names
    assert [record["id"] for record in records] == ["p10", "p9", "p3"]
    assert records[0]["publish_date"] == "2024-01-10 00:00:00"
    assert records[0]["created_utc"] == "1704844800.0"


def test_truncated_listing_reports_time_bounds(spark, tmp_path, caplog):
    # One post every five minutes back from midnight, so the 1,000th is 3d 11h 15m old.
    times = [at("2024-04-01") - timedelta(minutes=5 * n) for n in range(1500)]
    rows = [
        make_archive_row(n, f"p{n}", str(time))
        for n, time in enumerate([*times, at("2024-03-01")])
    ]
    archive = write_table(tmp_path / "submissions.parquet", ARCHIVE, rows)
    bounds = at("2024-03-28 12:45"), at("2024-04-01")
    assert collect_rows(listing_bounds(spark, str(tmp_path))) == [("pottery", *bounds)]

    result = collect.collect(spark, archive, f"{tmp_path}/out", end="2024-03-02")
    assert result.count == 0 and "2024-03-28 12:45" in caplog.text
    assert (result.earliest_seen, result.latest_seen) == tuple(
        t.replace(tzinfo=UTC) for t in bounds
    )


def test_only_requests_with_posts_create_a_partition(spark, archive, tmp_path):
    base_request = {
        "community": "pottery",
        "start_date": at("2024-01-01"),
        "end_date": at("2024-01-10"),
    }
    rows = [
        base_request | {"request_id": limit, "max_posts": limit} for limit in (1, 3)
    ]
    requests_path = write_table(tmp_path / "requests.parquet", REQUESTS, rows)
    collect.collect_requested(spark, archive, requests_path, str(tmp_path / "out"))
    assert [partition.name for partition in (tmp_path / "out").glob("request*")] == [
        "request_id=3"
    ]
    assert [row["id"] for row in read_csv_rows(tmp_path / "out/request_id=3")] == [
        "p10",
        "p9",
    ]


def test_dumps_are_partitioned_by_post_date_and_appended_in_fetch_order(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", "threadmood")
    for title in ("old", "new"):
        dump = tmp_path / f"{title}.jsonl"
        dump.write_text(
            f'{{"id": "a", "created_utc": 86400, "title": "{title}"}}\n{{}}\n'
        )
        loaded_df, quarantined_df = ingest.load_listings(
            spark, str(dump), str(tmp_path / "archive"), str(tmp_path / "quarantine")
        )
    assert (tmp_path / "archive/posted_on=1970-01-02").is_dir()
    assert collect_column(loaded_df.orderBy("fetch_id"), "title") == ["old", "new"]
    assert collect_rows(quarantined_df.drop("line_id")) == [
        ("new.jsonl", "{}", "no_id")
    ]
    assert "Set aside 1 unusable rows" in caplog.text


@pytest.mark.parametrize("suffix", ["jsonl", "parquet"])
def test_latest_dump_takes_precedence_and_reload_is_idempotent(spark, tmp_path, suffix):
    paths = str(tmp_path / "archive"), str(tmp_path / "quarantine")
    for title in ("old", "new", "old"):
        lines = [f'{{"id": "a", "created_utc": 1, "title": "{title}"}}', "{"]
        lines.append('{"id": "beyond the calendar", "created_utc": 1e300}')
        dump = tmp_path / f"dump.{suffix}"
        dump.write_text("\n".join(lines))
        if suffix == "parquet":
            rows = [
                {"line_id": n, "file_name": "f", "payload": x}
                for n, x in enumerate(lines, 1)
            ]
            write_table(dump, LISTING_LINES, rows)
        loaded_df, _ = ingest.load_listings(spark, str(dump), *paths)
    assert collect_rows(get_current_posts(loaded_df).select("title", "line_id")) == [
        ("new", 1)
    ]
    assert loaded_df.count() == 4 and len(read_all_writes(paths[1])) == 2


def test_imports_quarantine_invalid_records(spark, tmp_path):
    contents = ["title,selftext,publish_date\na,b,never\nshort\n", "timestamp\n,\n"]
    rows = [{"file_id": n, "content": content} for n, content in enumerate(contents)]
    files_path = write_table(tmp_path / "files.parquet", SCORE_FILES, rows)
    ingest.import_post_files(
        spark, files_path, f"{tmp_path}/posts", f"{tmp_path}/bad_posts"
    )
    assert_same_rows(
        [row.values() for row in read_all_writes(tmp_path / "bad_posts")],
        [
            (0, None, 1, "bad_publish_date", "a,b,never"),
            (0, None, 2, "field_count", "short"),
            (1, None, 0, "missing_columns", "timestamp"),
            (1, None, 1, "missing_columns", ","),
        ],
    )
    ingest.import_score_files(
        spark, files_path, f"{tmp_path}/scores", f"{tmp_path}/bad_scores"
    )
    assert_same_rows(
        [row.values() for row in read_all_writes(tmp_path / "bad_scores")],
        [(0, 3, None, "field_count", "short"), (1, 2, None, "field_count", ",")],
    )


def test_each_score_file_is_cleaned_into_its_own_sorted_csv(spark, tmp_path):
    content = "flair,timestamp\n1,\n2,2024-01-02 00:00:00\n3,2024-01-01 00:00:00\n4,\n"
    rows = [{"file_id": file_id, "content": content} for file_id in (7, 8)]
    files_path = write_table(tmp_path / "files.parquet", SCORE_FILES, rows)
    ingest.clean_each_score_file(spark, files_path, str(tmp_path / "out"))
    records = read_csv_rows(tmp_path / "out/file_id=8")
    assert list(records[0]) == SCORES.names
    assert [record["flair"] for record in records] == ["3.0", "2.0", "1.0"]


def test_analysis_is_idempotent(spark, history, scorer, tmp_path):
    posts_path = tmp_path / "posts.csv"
    posts_path.write_text(
        "title,selftext,publish_date\n"
        "awful,rescoring,2024-01-01 10:00:00\n"
        "good,news,2024-01-01 08:30:00\n"
        "bad,same second,2024-01-01 08:30:00\n"
        "cut short\n"
    )

    def run():
        analysis.run_analysis(
            spark, str(posts_path), history, str(tmp_path / "buckets"), scorer
        )
        return read_latest_write(history), read_csv_rows(tmp_path / "buckets")

    cleaned, series = run()
    assert [row["flair"] for row in cleaned] == [
        reference_scores("good news")[0],
        0.6,
        None,
        0.5,
    ]
    assert list(series[0]) == BUCKETS.names and len(series) == 41
    assert [row["bucket"] for row in series] == sorted(row["bucket"] for row in series)
    assert [row["raw"] for row in read_latest_write(f"{history}_quarantine")] == [
        "cut short"
    ]
    assert run() == (cleaned, series)
    assert len(read_all_writes(f"{history}_quarantine")) == 1


@pytest.mark.parametrize(
    "earlier", ["", "my.note,timestamp,flair\nkept,2024-01-01 10:00:00,0.6\n"]
)
def test_analysis_is_idempotent_for_new_or_existing_scores_csv(
    spark, scorer, tmp_path, earlier
):
    posts_path = tmp_path / "posts.csv"
    history = tmp_path / "h_sentiment.csv"
    records = [f"good,news,2024-01-01 {hour}:00:00" for hour in (11, 10)]
    posts_path.write_text(
        "\n".join(["title,selftext,publish_date", *records, "cut short"])
    )
    if earlier:
        history.write_text(earlier)

    def run():
        analysis.run_analysis(
            spark, str(posts_path), str(history), str(tmp_path / "series"), scorer
        )
        return (
            read_csv_rows(history),
            read_csv_rows(tmp_path / "series"),
            read_all_writes(f"{history}_quarantine"),
        )

    cleaned, series, quarantined = run()
    new_flair = reference_scores("good news")[0]
    assert [float(row["flair"]) for row in cleaned] == [
        0.6 if earlier else new_flair,
        new_flair,
    ]
    assert cleaned[0].keys() - {"my.note"} == set(SCORES.names)
    assert cleaned[0].get("my.note") == ("kept" if earlier else None)
    assert (len(series), len(quarantined)) == (2, 1)
    assert run() == (cleaned, series, quarantined)


def test_scores_preserve_file_order_with_sparse_file_ids(spark, scorer, tmp_path):
    content = "title,selftext,publish_date\n" + "a,b,2024-01-01 10:00:00\n" * 2
    rows = [{"file_id": file_id, "content": content} for file_id in (2**62, -5)]
    files_path = write_table(tmp_path / "files.parquet", SCORE_FILES, rows)
    scores_df = analysis.score_post_files(
        spark, files_path, str(tmp_path / "history"), scorer
    )
    ordered_df = scores_df.orderBy("seq").select("file_id", "record_no")
    assert collect_rows(ordered_df) == [(-5, 1), (-5, 2), (2**62, 1), (2**62, 2)]


def test_repeated_csv_clean_preserves_all_columns_and_posts(spark, tmp_path):
    path = tmp_path / "scores.csv"
    lines = [
        f"{post_id},2024-01-01 00:00:00,{n},pottery" for n, post_id in enumerate("aba")
    ]
    path.write_text("\n".join(["id,timestamp,seq,community", *lines]))
    for _ in range(2):
        analysis.clean_history(spark, str(path), repeats="post")
        assert [
            ",".join(list(row.values())[:4]) for row in read_csv_rows(path)
        ] == lines[:2]


@pytest.mark.parametrize("kind", ["history", "plain_history"])
def test_failed_clean_leaves_history_intact(spark, request, monkeypatch, kind):
    path = request.getfixturevalue(kind)
    error_expr = F.raise_error("The disk is full.").cast("double")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="The disk is full"
    ):
        patch.setattr(
            analysis, "clean", lambda df, keys: df.withColumn("flair", error_expr)
        )
        analysis.clean_history(spark, path)
    assert read_history(spark, path).count() == 4
    analysis.clean_history(spark, path, path)
    assert sorted(collect_column(read_history(spark, path), "seq")) == [1, 2, 3]


def test_in_place_csv_clean_retains_previous_version(spark, tmp_path):
    path = tmp_path / "scores.csv"
    lines = [
        "2024-01-02 00:00:00,nan",
        "2024-01-01 00:00:00,1",
        "2024-01-02 00:00:00,1",
    ]
    content = "\n".join(["timestamp,flair", *lines])
    path.write_text(content)
    analysis.clean_history(spark, str(path))
    assert [row["flair"] for row in read_csv_rows(path)] == ["1", ""]
    assert [
        version.read_text() for version in tmp_path.glob("scores.csv.versions/*")
    ] == [content]


def test_interrupted_backfill_resumes_without_rescoring(
    spark, archive, scorer, tmp_path
):
    paths = archive, str(tmp_path / "backfill"), str(tmp_path / "buckets")
    first_run, _ = split_into_runs("2024-01-09")
    Backfill(spark, *paths, scorer).append(first_run)
    restarted = Backfill(spark, *paths, scorer=None)
    restarted.complete(first_run)
    restarted.complete(first_run)
    assert len(list(Path(paths[1]).iterdir())) == 2
    assert sorted(collect_column(restarted.history.read(), "id")) == ["p1", "p3"]
    assert_same_rows(
        read_csv(spark, paths[2], BUCKETS), bucketize(restarted.history.read())
    )

    backfilled_df = backfill_history(spark, *paths, ["2024-01-09"], scorer)
    assert collect_column(backfilled_df.orderBy("timestamp"), "run_id") == [
        1,
        1,
        2,
        2,
        2,
    ]


def test_replayed_fetch_batch_writes_nothing(spark, archive, tmp_path):
    for _ in range(2):
        merged_df = merge.merge_posts(
            spark, read_archive(spark, archive), str(tmp_path / "posts")
        )
    assert merged_df.count() == 5 and len(list((tmp_path / "posts").iterdir())) == 1


def test_replayed_score_batch_writes_no_rows(spark, history, tmp_path):
    for _ in range(2):
        merged_df = merge.merge_scores(
            spark, read_history(spark, history), str(tmp_path / "merged")
        )
    assert merged_df.count() == 3 and read_latest_write(tmp_path / "merged") == []


def test_score_unknown_posts_is_idempotent(spark, archive, history, scorer):
    appended_df = rescoring.score_unknown_posts(spark, archive, history, scorer)
    assert collect_column(appended_df.filter("seq > 4").orderBy("seq"), "id") == [
        "p10",
        "p11",
        "p9",
    ]
    assert rescoring.score_unknown_posts(spark, archive, history, scorer).isEmpty()
    assert read_history(spark, history).count() == 7


def test_repair_updates_only_failed_models_and_is_idempotent(
    spark, archive, history, scorer
):
    def read_metrics_by_seq():
        rows = collect_rows(read_history(spark, history).select("seq", *METRICS))
        return {seq: metrics for seq, *metrics in rows}

    before = read_metrics_by_seq()
    new_metrics = reference_scores("good day")
    result_df = rescoring.repair_scores(spark, archive, history, scorer)
    assert_same_rows(result_df.select("id", "repaired"), [("p2", False), ("p3", True)])
    expected = before | {3: [new_metrics[0], 0.25, 0.5, *new_metrics[3:]]}
    assert read_metrics_by_seq() == expected
    assert collect_column(
        rescoring.repair_scores(spark, archive, history, scorer), "id"
    ) == ["p2"]
    assert read_metrics_by_seq() == expected


def test_refresh_writes_only_affected_buckets_and_is_idempotent(spark, tmp_path):
    times = [
        "2024-01-01 10:00",
        "2024-01-01 12:30",
        "2024-01-01 11:10",
        "2024-01-01 08:00",
    ]
    scores_df = create_df(
        spark, HISTORY, [score(seq, time) for seq, time in enumerate(times)]
    )
    initial_df = scores_df.filter("seq < 2")
    late_df = scores_df.filter("seq >= 2")
    path = str(tmp_path)
    buckets.refresh_series(spark, initial_df, initial_df, path)
    refreshed_df = buckets.refresh_series(spark, scores_df, late_df, path).orderBy(
        "bucket"
    )
    assert collect_column(refreshed_df, "change") == [
        "insert",
        "insert",
        "keep",
        "update",
        "keep",
        "keep",
    ]
    assert len(read_latest_write(path)) == 3
    replayed_df = buckets.refresh_series(spark, scores_df, late_df, path)
    assert read_latest_write(path) == []
    assert_same_rows(replayed_df.drop("change"), bucketize(scores_df))


def test_reads_community_buckets_from_matching_shard(spark, tmp_path):
    communities = ["a/b=c", "", "pottery", "Pottery"]
    rows = [
        score(seq, "2024-01-01 10:30", community=name)
        for seq, name in enumerate(communities)
    ]
    history_path = write_table(tmp_path / "log.parquet", HISTORY, rows)
    path = str(tmp_path / "buckets")
    buckets.write_community_buckets(spark, history_path, path)
    series_df = bucketize(
        nullify_non_finite_metrics(read_history(spark, history_path)), by=["community"]
    )
    for name in communities[:2]:
        community_df = buckets.read_community_buckets(spark, path, name)
        assert_same_rows(community_df, series_df.filter(F.col("community") == name))


def test_dashboard_covers_full_date_range_by_default(spark, history, tmp_path):
    panels = write_dashboard(spark, history, str(tmp_path / "dashboard"))
    assert {panel_dir.name for panel_dir in (tmp_path / "dashboard").iterdir()} == set(
        panels
    )
    assert sorted(collect_column(panels["model_points"], "seq")) == [1, 3]
    assert collect_column(panels["daily_trend"].orderBy("day"), "flair") == [
        0.6,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("repeats", "titles"), [("time", ["good"]), ("post", ["good", "awful"])]
)
def test_workflow_outputs_respect_deduplication_mode(
    spark, scorer, tmp_path, repeats, titles
):
    rows = [
        make_archive_row(1, "b", "2024-01-02 10:30", title="awful"),
        make_archive_row(2, "a", "2024-01-02 10:30"),
    ]
    archive = write_table(tmp_path / "archive.parquet", ARCHIVE, rows)
    output = tmp_path / "out"
    options = {"community": "pottery", "end": "2024-01-03", "repeats": repeats}
    run_workflow(spark, archive, str(output), scorer, **options)
    flair_scores = [reference_scores(f"{title} day")[0] for title in titles]
    mean = pytest.approx(sum(flair_scores) / len(flair_scores))

    def read_panel_column(name, column):
        return pq.read_table(output / "dashboard" / name)[column].to_pylist()

    assert sorted(row["id"] for row in read_csv_rows(output / "posts")) == ["a", "b"]
    assert [
        row["flair"] for row in read_latest_write(output / "history")
    ] == flair_scores
    assert [float(row["flair_mean"]) for row in read_csv_rows(output / "buckets")] == [
        mean,
        0,
    ]
    assert (
        read_panel_column("daily_trend", "flair")
        == [mean]
        == read_panel_column("hourly_heatmap", "h10")
    )
    assert read_panel_column("emotion_distribution", "count") == [1] * len(flair_scores)
    assert read_panel_column("model_correlation", "n") == [len(flair_scores)] * 3
    assert set(flair_scores) <= set(read_panel_column("emotion_profile", "mean"))
    assert sorted(read_panel_column("extreme_posts", "flair")) == sorted(
        flair_scores * 2
    )
    assert sorted(read_panel_column("model_points", "flair")) == sorted(flair_scores)

    panels = write_dashboard(
        spark, f"{output}/history", f"{tmp_path}/panels", repeats=repeats
    )
    paths = archive, f"{tmp_path}/backfill", f"{tmp_path}/series"
    backfilled_df = backfill_history(spark, *paths, [], scorer, repeats)
    assert panels["model_points"].count() == backfilled_df.count() == len(flair_scores)


def test_subsequent_workflow_run_appends_after_existing_posts(spark, scorer, tmp_path):
    early = make_archive_row(1, "a", "2024-01-01 08:00")
    late = make_archive_row(2, "c", "2024-01-02 10:30")
    same_second = make_archive_row(3, "b", "2024-01-02 10:30", title="awful")
    snapshots = []
    for index, rows in enumerate([[late], [early, late, same_second]]):
        archive = write_table(tmp_path / f"archive{index}.parquet", ARCHIVE, rows)
        options = {"community": "pottery", "end": "2024-01-03"}
        run_workflow(spark, archive, f"{tmp_path}/out", scorer, **options)
        snapshots.append(read_latest_write(tmp_path / "out/history"))
    (original,), (appended, retained) = snapshots
    assert retained == original
    assert (appended["id"], appended["run_id"]) == ("a", 2) and appended[
        "seq"
    ] > retained["seq"]
    assert len(read_all_writes(tmp_path / "out/history")) == 3


def test_reads_community_panel_from_matching_shard(spark, tmp_path):
    rows = [
        score(seq, "2024-01-01", community=name)
        for seq, name in enumerate([*"aab", None])
    ]
    history_path = write_table(tmp_path / "log.parquet", HISTORY, rows)
    write_community_dashboards(spark, history_path, f"{tmp_path}/panels")
    points_df = filter_by_community(
        spark.read.parquet(f"{tmp_path}/panels/model_points"), "a"
    )
    assert sorted(collect_column(points_df, "seq")) == [0, 1]


def test_validation_quarantines_all_but_ok_and_incomplete_rows(
    spark, plain_history, tmp_path
):
    validate_history(
        spark, plain_history, str(tmp_path / "checked"), str(tmp_path / "held")
    )
    assert pq.read_table(tmp_path / "held")["status"].to_pylist() == ["no_timestamp"]
    assert set(pq.read_table(tmp_path / "checked")["status"].to_pylist()) == {
        "ok",
        "incomplete",
    }


def test_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    path = write_table(
        tmp_path / "log.parquet", build_schema(timestamp=TIMESTAMP, flair=STRING), []
    )
    with pytest.raises(
        ValueError, match="flair is string, not double; tb_polarity is absent"
    ):
        validate_history(spark, path, str(tmp_path / "checked"), str(tmp_path / "held"))
