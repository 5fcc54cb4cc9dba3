"""Tests for post selection, score cleaning, time series and skew-resistant operators."""

from math import nan
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.building import at, make_archive_row, create_df, score
from tests.comparing import assert_same_rows, collect_column, collect_rows
from threadmood.operators import history, lookup, posts, ranking, series
from threadmood.operators.requests import summarize_requests
from threadmood.schemas import ARCHIVE, HISTORY, LONG, REQUESTS, STRING, build_schema

NUMBERS_SCHEMA = build_schema(group=STRING, value=LONG, weight=LONG)


@pytest.mark.parametrize(
    "gathered", [posts.MAX_GATHERED_POSTS, 0], ids=["top-k", "ranked"]
)
def test_limit_is_applied_before_date_filter(spark, monkeypatch, gathered):
    monkeypatch.setattr(posts, "MAX_GATHERED_POSTS", gathered)
    rows = [make_archive_row(day, f"d{day}", f"2024-01-0{day}") for day in range(1, 6)]
    archive = create_df(spark, ARCHIVE, rows)

    def select_ids(limit):
        selected = posts.select_posts(
            archive, start="2024-01-01", end="2024-01-03", limit=limit
        )
        return sorted(collect_column(selected, "id"))

    assert (select_ids(2), select_ids(3), select_ids(None)) == (
        [],
        ["d3"],
        ["d1", "d2", "d3"],
    )

    date_range = {"start_date": at("2024-01-01"), "end_date": at("2024-01-03")}
    request = {"request_id": 1, "community": "pottery", "max_posts": 2} | date_range
    summary = summarize_requests(archive, create_df(spark, REQUESTS, [request]))
    assert collect_rows(summary) == [
        (1, 0, None, None, at("2024-01-04"), at("2024-01-05"))
    ]


def test_select_posts_filters_on_latest_valid_fetch(spark):
    rows = [
        make_archive_row(1, "moved_out"),
        make_archive_row(2, "moved_out", community="cycling"),
        make_archive_row(3, "moved_in", community="cycling"),
        make_archive_row(4, "moved_in"),
        make_archive_row(4, "moved_in"),
        make_archive_row(5, "edited"),
        make_archive_row(6, "edited", title="[removed]"),
        make_archive_row(7, "refetch_broken"),
        make_archive_row(8, "refetch_broken", community="cycling", created_utc=nan),
        make_archive_row(9, None),
    ]
    archive = create_df(spark, ARCHIVE, rows)
    selected = posts.select_posts(archive, community="pottery", query="GOOD day")
    assert sorted(collect_column(selected, "id")) == ["moved_in", "refetch_broken"]


@pytest.mark.parametrize(
    "limit", [lookup.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_post_lookup_by_id_works_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", limit)
    archive = create_df(
        spark,
        ARCHIVE,
        [make_archive_row(1, "a"), make_archive_row(2, "b"), make_archive_row(3, "a")],
    )
    ids = create_df(spark, build_schema(id=STRING), [{"id": "a"}, {"id": "unknown"}])
    assert collect_column(posts.get_current_posts_by_ids(archive, ids), "fetch_id") == [
        3
    ]


def test_prepare_texts_drops_title_only_posts_unless_requested(spark):
    cases = [("a", "b"), ("a", ""), ("a", None), ("a", " "), (" ", " "), ("NA", "null")]
    df = create_df(
        spark, ARCHIVE, [{"title": title, "selftext": body} for title, body in cases]
    )
    assert collect_column(posts.prepare_texts(df), "text") == ["a b", "a", "NA null"]
    with_title_only = posts.prepare_texts(df, keep_title_only=True)
    assert collect_column(with_title_only, "text") == ["a b", "a", "a", "a", "NA null"]


def test_publish_date_uses_given_time_zone(spark):
    archive = create_df(spark, ARCHIVE, [make_archive_row(1, "a", "2024-01-01 00:00")])
    normalized = posts.normalize_posts(archive, zone="Asia/Kolkata")
    assert collect_column(normalized, "publish_date") == [at("2024-01-01 05:30")]


@pytest.mark.parametrize("partitions", [1, 5])
def test_clean_keeps_first_row_and_sorts_null_timestamps_last(spark, partitions):
    rows = [
        score(5, "2024-01-01 10:00", -0.6),
        score(2, None),
        score(3, "2024-01-01 10:00", nan),
        score(1, None),
        score(9, "2024-01-01 09:00"),
    ]
    df = create_df(spark, HISTORY, rows).repartition(partitions)
    assert collect_rows(history.clean(df).select("seq", "flair")) == [
        (9, 0.5),
        (3, None),
        (1, 0.5),
    ]


@pytest.mark.parametrize(
    ("repeats", "kept"),
    [("time", [1, 5]), ("community-time", [1, 3, 5]), ("post", [1, 2, 3, 5])],
)
def test_clean_keeps_expected_rows_for_each_dedup_mode(spark, repeats, kept):
    rows = [
        score(1, "2024-01-01"),
        score(2, "2024-01-01"),
        score(3, "2024-01-01", id=None, community="cycling"),
        score(4, "2024-01-01", id=None, community="cycling"),
        score(5, "2024-01-02", id=None),
        score(6, "2024-01-02", id="p1"),
    ]
    assert (
        collect_column(history.clean(create_df(spark, HISTORY, rows), repeats), "seq")
        == kept
    )


@pytest.mark.parametrize(
    ("last", "hours"), [("12:30", [10, 11, 12, 13]), ("12:00", [10, 11, 12])]
)
def test_bucketize_appends_empty_bucket_unless_series_ends_on_boundary(
    spark, last, hours
):
    df = create_df(
        spark, HISTORY, [score(1, "2024-01-01 10:15"), score(2, f"2024-01-01 {last}")]
    )
    assert (
        sorted(bucket.hour for bucket in collect_column(series.bucketize(df), "bucket"))
        == hours
    )


def test_bucketize_counts_per_metric_and_zero_fills_empty_buckets(spark):
    rows = [
        score(1, "2024-01-01 10:00"),
        score(2, "2024-01-01 10:59", None, tb_polarity=0.75),
    ]
    buckets = series.bucketize(create_df(spark, HISTORY, rows)).orderBy("bucket")
    actual = buckets.select(
        "flair_mean", "flair_count", "tb_polarity_mean", "tb_polarity_count"
    )
    assert collect_rows(actual) == [(0.5, 1, 0.5, 2), (0, 0, 0, 0)]


def test_bucketize_groups_null_community_separately(spark):
    rows = [
        score(1, "2024-01-01 10:00"),
        score(2, "2024-01-01 10:00", -1.0, community=None),
    ]
    buckets = series.bucketize(create_df(spark, HISTORY, rows), by=["community"])
    assert_same_rows(
        buckets.select("community", "flair_mean"), [("pottery", 0.5), (None, -1.0)]
    )


def test_chunked_time_spine_has_no_gaps_or_duplicates(spark):
    df = create_df(
        spark, HISTORY, [score(1, "1969-12-31 12:00"), score(2, "1970-01-01 12:00")]
    )
    spine = series.build_time_spine(df, "1 second")
    summary = spine.agg(
        F.count("*"), F.count_distinct("bucket"), F.min("bucket"), F.max("bucket")
    )
    assert collect_rows(summary) == [
        (86_401, 86_401, at("1969-12-31 12:00"), at("1970-01-01 12:00"))
    ]


@pytest.fixture
def skewed_numbers(setting):
    """Return skewed rows with ties, where the hot key spans several partitions."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(1)
    groups = rng.choices(["hot", "a", "b"], weights=[4, 1, 1], k=400)
    return [(group, rng.randrange(60), rng.randrange(5)) for group in groups]


def test_ranks_across_partitions_match_brute_force(spark, skewed_numbers):
    df = create_df(
        spark,
        NUMBERS_SCHEMA,
        [dict(zip(NUMBERS_SCHEMA.names, row)) for row in skewed_numbers],
    )
    expected = [
        (
            *row,
            1
            + sum(other[0] == row[0] and other[1] > row[1] for other in skewed_numbers),
        )
        for row in skewed_numbers
    ]
    assert_same_rows(ranking.with_rank(df, ["group"], [F.desc("value")]), expected)
    capped = ranking.with_rank(df, ["group"], [F.desc("value")], at_most=F.lit(120))
    assert_same_rows(capped, [row for row in expected if row[-1] <= 120])


def test_running_totals_across_partitions_match_brute_force(spark, skewed_numbers):
    def sum_weights(group, max_value):
        return sum(
            weight
            for g, value, weight in skewed_numbers
            if g == group and value <= max_value
        )

    df = create_df(
        spark,
        NUMBERS_SCHEMA,
        [dict(zip(NUMBERS_SCHEMA.names, row)) for row in skewed_numbers],
    )
    expected = [
        (*row, sum_weights(*row[:2]), sum_weights(row[0], 60)) for row in skewed_numbers
    ]
    assert_same_rows(
        ranking.with_running_total(df, ["group"], ["value"], "weight"), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
@pytest.mark.parametrize(
    "limit", [lookup.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_broadcast_and_salted_lookups_match_plain_join(spark, monkeypatch, limit, how):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", limit)
    groups = ["hot"] * 50 + ["Hot", "", "unlisted", None]
    df = create_df(
        spark, NUMBERS_SCHEMA, [{"group": g, "value": n} for n, g in enumerate(groups)]
    )
    lookup_rows = [
        {"group": g, "code": n}
        for n, g in enumerate(["hot", "hot", "", "unused", None])
    ]
    lookup_df = create_df(spark, build_schema(group=STRING, code=LONG), lookup_rows)
    joined = lookup.Lookup.measure(lookup_df, "group").join(df, ["value"], how)
    assert_same_rows(joined, df.join(lookup_df, "group", how))
