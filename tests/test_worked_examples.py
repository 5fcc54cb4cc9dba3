"""Tests that compare named queries on small inputs with hand-computed results."""

from datetime import date

import pytest

from tests.building import at, make_archive_row, score, write_table
from tests.comparing import assert_same_rows, collect_column
from tests.odd_tables import write_edge_case_tables
from tests.plain_scoring import reference_scores
from threadmood.queries import collection, communities, content, learning, live, scoring
from threadmood.schemas import TABLES


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that overwrites the given tables with test rows and runs a query."""
    write_edge_case_tables(tmp_path)

    def run_with_tables(query, **tables):
        for name, rows in tables.items():
            write_table(tmp_path / f"{name}.parquet", TABLES[name], rows)
        return query(spark, str(tmp_path))

    return run_with_tables


def days(*day_numbers):
    return [at(f"2024-01-{day:02d}") for day in day_numbers]


def test_collection_summary_distinguishes_truncated_and_complete_listings(run):
    base_request = dict(
        zip(("start_date", "end_date"), days(3, 5)), community="pottery"
    )
    requests = [
        base_request | {"request_id": limit, "max_posts": limit} for limit in (3, 9)
    ]
    requests.append(base_request | {"request_id": 0, "search_query": "kiln"})
    posts = [make_archive_row(day, f"p{day}", f"2024-01-0{day}") for day in range(1, 7)]
    assert_same_rows(
        run(
            collection.collection_summary, submissions=posts, collect_requests=requests
        ),
        [(3, 2, *days(4, 5, 4, 6)), (9, 3, *days(3, 5, 2, 6)), (0, 0, *[None] * 4)],
    )


def test_rolling_mean_is_weighted_by_score_count(run):
    scores = [
        ("01 01:00", 1.0),
        ("01 02:00", 0.5),
        ("07 00:00", 0.0),
        ("08 00:00", -1.0),
    ]
    history = [
        score(seq, f"2024-01-{time}", flair) for seq, (time, flair) in enumerate(scores)
    ]
    trend_df = run(communities.community_rolling_trend, score_history=history).orderBy(
        "day"
    )
    assert collect_column(trend_df, "posts") == [2, 0, 0, 0, 0, 0, 1, 1]
    assert collect_column(trend_df, "flair_7d") == [0.75] * 6 + [0.5, -0.5]


def test_weekly_share_change_requires_consecutive_weeks(run):
    scores = [(1, 0.5), (7, -0.5), (8, 0.5), (22, -0.5)]
    history = [score(day, f"2024-01-{day:02d}", flair) for day, flair in scores]
    weekly_df = run(communities.community_weekly_emotions, score_history=history)
    assert_same_rows(
        weekly_df.filter("emotion = 'Positive'").select(
            "week", "count", "share", "share_change"
        ),
        [
            (date(2024, 1, 1), 1, 0.5, None),
            (date(2024, 1, 8), 1, 1.0, 0.5),
            (date(2024, 1, 22), 0, 0.0, None),
        ],
    )


def test_engagement_has_exact_medians(run):
    posts = [
        make_archive_row(n, f"p{n}", score=votes)
        for n, votes in enumerate([1, 2, 7, 90, None])
    ]
    history = [score(n, "2024-01-01") for n in range(5)]
    assert_same_rows(
        run(content.engagement_by_emotion, submissions=posts, score_history=history),
        [("pottery", "Positive", 5, 25.0, 4.5, None, None)],
    )


def test_separator_control_chars_are_stripped_but_not_treated_as_whitespace(run):
    posts = [
        make_archive_row(1, "link", selftext=""),
        make_archive_row(2, "blank", title=" ", selftext="　"),
        make_archive_row(3, "separators", title="\x1c", selftext="\x1f"),
        make_archive_row(4, "same second"),
    ]
    assert_same_rows(
        run(content.scoring_funnel, submissions=posts), [("pottery", 4, 1, 1, 1, 1)]
    )
    assert sorted(collect_column(run(scoring.score_polarity), "id")) == [
        "same second",
        "separators",
    ]
    for query in (collection.text_prepare, scoring.score_valence):
        assert collect_column(run(query), "id") == ["same second"]


def test_reverted_text_creates_new_version(run):
    titles = ["good", "good", "awful", "good"]
    posts = [
        make_archive_row(n, "a", title=title, fetched_at=days(n)[0])
        for n, title in enumerate(titles, 1)
    ]
    flair_delta = reference_scores("awful day")[0] - reference_scores("good day")[0]
    versions_df = run(scoring.post_edit_history, submissions=posts + posts[:1])
    assert_same_rows(
        versions_df.select("version", "valid_from", "valid_to", "flair_change"),
        [
            (1, *days(1, 3), None),
            (2, *days(3, 4), flair_delta),
            (3, *days(4), None, -flair_delta),
        ],
    )


def test_calibration_pools_non_monotonic_bins(run):
    cases = [
        (-1.0, "NEGATIVE"),
        (0.0, "POSITIVE"),
        (0.5, "NEGATIVE"),
        (0.5, "POSITIVE"),
    ]
    history = [score(n, None, flair) for n, (flair, _) in enumerate(cases)]
    labels = [{"id": f"p{n}", "label": label} for n, (_, label) in enumerate(cases)]
    assert_same_rows(
        run(learning.calibrate_confidence, score_history=history, post_labels=labels),
        [(-256, 1, 0, 0.0), (0, 1, 1, 2 / 3), (128, 2, 1, 2 / 3)],
    )


def test_lexicon_expansion_halves_gap_to_neighbor_valence_for_five_iterations(run):
    posts = [
        make_archive_row(n, f"p{n}", selftext="kiln kiln" if n else "kiln rare")
        for n in range(5)
    ]
    assert_same_rows(
        run(learning.expand_lexicon, submissions=posts), [("kiln", 5, 1.9 * 31 / 32)]
    )


def test_confounded_author_and_community_effects_split_residual(run):
    # With five posts each, c = (0.9 - a) / 2 and a = (0.9 - c) / 2 get 4x closer to 0.3 per step.
    cases = [("up", 0.9), ("down", -0.9)] * 5
    posts = [
        make_archive_row(n, f"p{n}", community=name, author=name)
        for n, (name, _) in enumerate(cases)
    ]
    history = [score(n, None, flair) for n, (_, flair) in enumerate(cases)]
    effects_df = run(
        learning.community_author_effects, submissions=posts, score_history=history
    )
    assert_same_rows(
        effects_df.filter("name = 'up'"),
        [
            ("community", "up", 5, 0.3 + 0.6 / 4**10),
            ("author", "up", 5, 0.3 - 0.3 / 4**10),
        ],
    )


def test_streamed_post_is_scored_from_first_fetch_with_text(run):
    posts = [
        make_archive_row(1, "a", selftext=None),
        make_archive_row(2, "a"),
        make_archive_row(3, "a", title="awful"),
    ]
    assert_same_rows(
        run(live.stream_score_posts, submissions=posts),
        [("a", 2, "pottery", *days(1), *reference_scores("good day"))],
    )


def test_scoring_delay_can_be_negative_or_null(run):
    posts = [
        make_archive_row(1, "p1", "2024-02-02"),
        make_archive_row(2, "p1", "2024-02-03"),
        make_archive_row(3, "waiting"),
    ]
    history = [score(1, None), score(2, None)]
    assert_same_rows(
        run(live.stream_scoring_delay, submissions=posts, score_history=history),
        [
            ("p1", at("2024-02-02"), at("2024-02-01"), -86_400),
            ("waiting", *days(1), None, None),
        ],
    )


def test_each_score_is_in_four_sliding_windows(run):
    scores = [("20:00", 0.5), ("07:00", 0.75), ("07:00", -1.0)]
    history = [
        score(seq, f"2024-01-02 {time}", flair)
        for seq, (time, flair) in enumerate(scores)
    ]
    panels_df = run(live.stream_emotion_panels, score_history=history).orderBy(
        "window_start"
    )
    assert collect_column(panels_df, "window_start")[0] == at("2024-01-01 12:00")
    assert collect_column(panels_df, "flair_mean") == [
        0.75,
        0.75,
        0.625,
        0.625,
        0.5,
        0.5,
    ]


def test_leaderboard_ignores_rescores_and_breaks_ties_by_earliest_post(run):
    scores = [(4, 0.9), (3, None), (2, -0.2), (4, 1.0), (1, 0.9)]
    history = [
        score(seq, f"2024-01-0{day}", flair) for seq, (day, flair) in enumerate(scores)
    ]
    leaderboard_df = run(live.stream_extreme_posts, score_history=history).orderBy(
        "side", "place"
    )
    assert collect_column(leaderboard_df, "id") == ["p2", "p4", "p0", "p4", "p0", "p2"]
