"""Tests for report edge cases and the error bounds of approximate queries."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.building import at, create_df, score
from tests.comparing import assert_same_rows, collect_column, collect_rows, run_sql
from threadmood.operators.history import with_emotion
from threadmood.queries import shared_sql as sql
from threadmood.queries.communities import approx_score_quantiles
from threadmood.queries.content import approx_distinct_authors
from threadmood.queries.dashboard import emotion_distribution, model_points_sample
from threadmood.queries.dataset import Dataset
from threadmood.queries.history import SCORES_SORT_SQL, scores_sort
from threadmood.reports import communities, panels
from threadmood.schemas import HEADLINE_METRICS, HISTORY

parametrize_tables = pytest.mark.parametrize(
    "tables", ["large_sample_dir", "odd_dir", "empty_dir"]
)


def test_emotion_distribution_is_sorted_by_count_descending(spark, sample_dir):
    counts = collect_column(emotion_distribution(spark, sample_dir), "count")
    assert counts == sorted(counts, reverse=True)


def test_scores_sort_order_matches_reference_sql(spark, odd_dir):
    expected = run_sql(odd_dir, SCORES_SORT_SQL)["seq"].to_pylist()
    assert collect_column(scores_sort(spark, odd_dir), "seq") == expected


def test_top_and_bottom_posts_are_identical_for_short_history(spark):
    rows = [
        score(1, "2024-01-01", None),
        score(2, "2024-01-03", 0.7),
        score(3, "2024-01-02", 0.7),
    ]
    extremes = panels.extreme_posts(with_emotion(create_df(spark, HISTORY, rows)))
    assert collect_column(extremes.orderBy("side", "place"), "seq") == [3, 2, 1] * 2


def test_correlation_is_null_for_constant_score(spark):
    rows = [
        score(n, None, 0.1, tb_polarity=n / 99, vader_compound=-n / 99)
        for n in range(99)
    ]
    correlations = panels.model_correlation(
        create_df(spark, HISTORY, rows).repartition(7)
    )
    assert collect_column(correlations, "r") == [None, None, pytest.approx(-1)]


def test_spike_detection_requires_nonzero_baseline_variance(spark):
    rows = [
        score(1, "2024-01-15", -1.0, community="flat"),
        score(2, "2024-01-15", -1.0, community="varied"),
    ]
    for day in range(1, 11):
        rows.append(score(10 + day, f"2024-01-{day:02d}", 0.1, community="flat"))
        rows.append(
            score(30 + day, f"2024-01-{day:02d}", 0.1 + day * 1e-9, community="varied")
        )
    spikes = communities.detect_spikes(create_df(spark, HISTORY, rows)).filter(
        "day = '2024-01-15'"
    )
    assert collect_rows(spikes.orderBy("community").select("z", "spike")) == [
        (None, "none"),
        (pytest.approx(-1.1 / 3.02765e-9, rel=1e-5), "down"),
    ]


def test_smoothed_trend_matches_ewma_recurrence_over_decades(spark):
    hours = [*range(0, 30_000, 37), 200_000, 200_001]
    rows = []
    expected = []
    weighted_sum = 0.0
    weight = 0.0
    for previous_hour, hour in zip([0, *hours], hours):
        time = at("1969-01-01") + timedelta(hours=hour)
        flair = hour % 7 / 7
        decay = 0.5 ** ((hour - previous_hour) / 24)
        weighted_sum = decay * weighted_sum + flair
        weight = decay * weight + 1
        rows.append(score(hour, str(time), flair))
        expected.append(("pottery", time, 1, weighted_sum / weight, weight))
    assert_same_rows(
        communities.smoothed_trend(create_df(spark, HISTORY, rows)), expected
    )


@parametrize_tables
def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    aggs = sql.each("list({0} ORDER BY {0}) FILTER ({0} IS NOT NULL)", HEADLINE_METRICS)
    exact = run_sql(
        data_dir, f"SELECT community, {aggs} FROM {sql.COMMUNITY_SCORES} GROUP BY 1"
    )
    values_by_key = {
        (community, metric): sorted_values
        for community, *per_metric in collect_rows(exact)
        for metric, sorted_values in zip(HEADLINE_METRICS, per_metric)
        if sorted_values
    }
    estimates = collect_rows(approx_score_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(values_by_key)
    for community, metric, percentile, n, value in estimates:
        sorted_values = values_by_key[community, metric]
        assert n == len(sorted_values) and value in sorted_values
        assert 100 * bisect_left(sorted_values, value) <= (percentile + 1) * n
        assert 100 * bisect_right(sorted_values, value) >= (percentile - 1) * n


@parametrize_tables
def test_approx_distinct_counts_are_within_three_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    statement = """
        SELECT community, week, count(DISTINCT author), count(DISTINCT id)
        FROM (SELECT *, date_trunc('week', epoch_ms(1000 * created_utc::BIGINT))::DATE AS week
              FROM submissions WHERE community IS NOT NULL AND isfinite(created_utc))
        GROUP BY ROLLUP (community, week)"""
    exact = collect_rows(run_sql(data_dir, statement))
    estimates = {
        row[1:3]: row[3:]
        for row in collect_rows(approx_distinct_authors(spark, data_dir))
    }
    assert estimates == {row[:2]: pytest.approx(row[2:], rel=0.03) for row in exact}


@parametrize_tables
def test_sample_is_uniform_over_time_and_weights_sum_to_population(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    columns = "seq, timestamp, flair, tb_polarity, vader_compound, emotion"
    population = defaultdict(list)
    samples = defaultdict(list)
    for row in collect_rows(
        run_sql(data_dir, f"SELECT {columns} FROM {sql.SCORES_BY_TIME} ORDER BY 2")
    ):
        population[row[5]].append(row)
    for row in collect_rows(model_points_sample(spark, data_dir).orderBy("timestamp")):
        samples[row[5]].append(row)
    assert samples.keys() == population.keys()
    for emotion, rows in population.items():
        sample = samples[emotion]
        assert len(set(sample)) == len(sample) == min(500, len(rows))
        assert sum(row[6] for row in sample) == pytest.approx(len(rows))
        relative_rank = {row: index / len(rows) for index, row in enumerate(rows)}
        for index, row in enumerate(sample):
            assert relative_rank[row[:6]] == pytest.approx(index / len(sample), abs=0.1)


def test_sample_is_independent_of_row_order(spark, sample_dir):
    scores = Dataset(spark, sample_dir).dated_scores()
    shuffled = scores.repartition(5, "flair")
    assert_same_rows(
        panels.sample_points(shuffled, 20), panels.sample_points(scores, 20)
    )
