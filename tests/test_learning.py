"""Tests for the fitted models against held-out labels and brute-force reference fits."""

from datetime import timedelta
from itertools import islice, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from tests.building import at, create_df, score
from tests.comparing import assert_same_rows, collect_column, collect_rows, run_sql
from threadmood.learning import classifier, topics
from threadmood.learning.clusters import cluster_profiles
from threadmood.learning.ensemble import fit_ensemble
from threadmood.learning.forecast import forecast_hours
from threadmood.learning.topics import assign_topics
from threadmood.operators import lookup
from threadmood.queries import learning
from threadmood.queries import shared_sql as sql
from threadmood.queries.dataset import Dataset
from threadmood.schemas import HISTORY, POST_LABELS, STRING, build_schema
from threadmood.scoring.scorer import Scorer

TEXTS_SCHEMA = build_schema(id=STRING, text=STRING)


def test_trained_classifier_meets_auc_threshold_on_holdout(spark, sample_dir, tmp_path):
    data = Dataset(spark, sample_dir)
    labels = data.table("post_labels")
    scores = classifier.train_and_score(
        data.texts(), labels, "2024-03-01", str(tmp_path)
    )
    holdout_ids = run_sql(
        sample_dir, f"SELECT id FROM {sql.TEXTS} WHERE timestamp >= '2024-03-01'"
    )
    assert_same_rows(scores.select("id"), holdout_ids)

    label_by_id = dict(collect_rows(labels))
    rows = collect_rows(scores)
    assert all(flair == (p if p >= 0.5 else p - 1) for _, p, flair in rows)
    positive, negative = (
        np.array([p for post_id, p, _ in rows if label_by_id.get(post_id) == label])
        for label in ("POSITIVE", "NEGATIVE")
    )
    auc = (np.sign(positive[:, None] - negative).mean() + 1) / 2
    assert auc > 0.8
    evaluation_df = spark.read.parquet(str(tmp_path / "evaluation"))
    assert collect_column(evaluation_df, "auc") == [pytest.approx(auc)]


def test_holdout_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    data = Dataset(spark, odd_dir)
    labels = data.table("post_labels").join(data.texts(), "id")
    filtered_labels = labels.filter("timestamp >= '2024-03-01' OR label = 'POSITIVE'")
    scores = classifier.train_and_score(
        data.texts(), filtered_labels, "2024-03-01", str(tmp_path)
    )
    assert set(collect_rows(scores.select("p_positive", "flair"))) == {(0.5, 0.5)}


def test_tuning_selects_bigrams_when_only_word_order_is_predictive(spark, tmp_path):
    phrases = {"POSITIVE": "good not bad", "NEGATIVE": "bad not good"}
    labels = [{"id": str(n), "label": list(phrases)[n % 2]} for n in range(60)]
    rows = [
        {"id": row["id"], "text": f"{phrases[row['label']]} {row['id']}"}
        for row in labels
    ]
    texts = create_df(spark, TEXTS_SCHEMA, [*rows, {"id": "wordless", "text": "?"}])
    path = str(tmp_path / "best")
    candidates = classifier.tune(
        texts, create_df(spark, POST_LABELS, labels), path, [0.1], folds=2
    )
    assert_same_rows(
        candidates.select("features", "auc", "chosen"),
        [("words", 0.5, False), ("words_and_pairs", 1.0, True)],
    )
    scores = Scorer(classifier=classifier.TrainedClassifier.load(path)).score(texts)
    flair = dict(collect_rows(scores.select("id", "flair")))
    assert flair["0"] > 0.6 and flair["1"] < -0.6 and abs(flair["wordless"]) < 0.6


def test_tuning_expands_grid_to_bracket_best_value(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(classifier, "FEATURE_SETS", ("words",))
    monkeypatch.setattr(classifier, "REGULARIZATIONS", (0.3, 3.0))
    data = Dataset(spark, sample_dir)
    trials = classifier.tune(
        data.texts(), data.table("post_labels"), f"{tmp_path}/best", folds=2
    )
    chosen = collect_column(trials.orderBy("regularization"), "chosen")
    assert len(chosen) > 2 and chosen[1:-1].count(True) == 1


def test_classifier_keeps_rare_terms_in_large_vocabulary(spark, tmp_path):
    filler = " ".join(map("".join, islice(product("abcdefghijklmn", repeat=4), 31_000)))
    texts = [filler, filler, filler, filler, "zesty", "zonked"]
    rows = [
        {"id": str(n), "text": text, "label": ["POSITIVE", "NEGATIVE"][n % 2]}
        for n, text in enumerate(texts)
    ]
    posts = create_df(spark, TEXTS_SCHEMA, rows)
    labels = create_df(spark, POST_LABELS, rows)
    scores = classifier.train(posts, labels, str(tmp_path / "model")).predict(posts)
    *_, positive_score, negative_score = collect_column(
        scores.orderBy("id"), "p_positive"
    )
    assert positive_score > negative_score


def test_training_converges_in_few_jobs_on_large_sparse_input(spark, tmp_path):
    # Synthetic posts with word frequencies ranging from very common to a single occurrence.
    vocabulary = np.array(["".join(letters) for letters in product("abcdef", repeat=3)])
    rng = np.random.default_rng(1)
    n_posts = 12_000
    reg_param = 0.1
    has_word = rng.random((n_posts, len(vocabulary))) < np.geomspace(
        0.5, 1 / n_posts, len(vocabulary)
    )
    is_positive = has_word @ rng.normal(size=len(vocabulary)) > rng.logistic(
        size=n_posts
    )
    rows = [
        {"id": f"{n:05}", "text": " ".join(vocabulary[mask]), "label": label}
        for n, (mask, label) in enumerate(
            zip(has_word, np.where(is_positive, "POSITIVE", "NEGATIVE"))
        )
    ]
    posts = create_df(spark, TEXTS_SCHEMA, rows)
    labels = create_df(spark, POST_LABELS, rows)

    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    previous_job_ids = set(get_job_ids())
    trained = classifier.train(posts, labels, str(tmp_path / "model"), reg_param)
    assert 0 < len(set(get_job_ids()) - previous_job_ids) < 45

    hash_indices = np.array(
        [trained.model.stages[0].indexOf(str(word)) for word in vocabulary]
    )
    x = np.c_[
        np.ones(n_posts), has_word @ (hash_indices[:, None] == np.unique(hash_indices))
    ]
    weights = np.zeros(x.shape[1])
    ridge = reg_param * np.diag(np.arange(len(weights)) > 0)
    for _ in range(8):
        expected = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (expected - is_positive) / n_posts + ridge @ weights
        weights -= np.linalg.solve(
            x.T * expected * (1 - expected) @ x / n_posts + ridge, gradient
        )
    actual = collect_column(trained.predict(posts).orderBy("id"), "p_positive")
    assert actual == pytest.approx(expected, abs=2e-3)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_ensemble_matches_newtons_method_solution(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    statement = f"""
        SELECT id, coalesce(timestamp < '2024-03-01' AND label IN ('POSITIVE', 'NEGATIVE'), false),
               label = 'POSITIVE', coalesce(flair, 0), coalesce(tb_polarity, 0),
               coalesce(vader_compound, 0), 1
        FROM {sql.SCORES_BY_POST} LEFT JOIN post_labels USING (id)"""
    posts = collect_rows(run_sql(data_dir, statement))
    x = np.array([post[3:] for post in posts if post[1]])
    y = np.array([post[2] for post in posts if post[1]], float)
    weights, ridge = np.zeros(4), np.diag([0.01, 0.01, 0.01, 0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + ridge
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + ridge @ weights)

    data = Dataset(spark, data_dir)
    scores = data.first_scores("id")
    labels = data.table("post_labels")
    predictions = fit_ensemble(scores, labels, "2024-03-01", str(tmp_path))
    assert {post_id: rest for post_id, *rest in collect_rows(predictions)} == {
        post[0]: [
            pytest.approx(1 / (1 + np.exp(-weights @ post[3:])), abs=1e-7),
            post[1],
        ]
        for post in posts
    }
    assert collect_rows(spark.read.parquet(str(tmp_path))) == [
        pytest.approx(weights, abs=1e-6)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_clusters_converge_with_lower_inertia_than_emotion_classes(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    statement = f"""
        SELECT id, emotion, flair, tb_polarity, vader_compound FROM {sql.SCORES_BY_POST}
        WHERE abs(flair) <= 1 AND abs(tb_polarity) <= 1 AND abs(vader_compound) <= 1"""
    posts = sorted(collect_rows(run_sql(data_dir, statement)))
    actual = sorted(collect_rows(learning.cluster_score_profiles(spark, data_dir)))
    assert [row[0] for row in actual] == [post[0] for post in posts]

    points = np.array([p[2:] for p in posts])
    emotions = np.array([p[1] for p in posts])
    clusters = np.array([row[1] for row in actual])
    centroids = np.array([row[1:] for row in sorted({row[1:5] for row in actual})])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert len(centroids) == 5 and list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert list(clusters) == list(distances.argmin(axis=1))
    assert [row[5] for row in actual] == pytest.approx(distances.min(axis=1))
    for cluster_id, centroid in enumerate(centroids):
        assert (
            np.linalg.norm(points[clusters == cluster_id].mean(axis=0) - centroid)
            <= 0.01
        )
    classes = [points[emotions == name] for name in set(emotions)]
    assert (distances.min(axis=1) ** 2).sum() <= sum(
        len(c) * c.var(axis=0).sum() for c in classes
    )


@pytest.mark.parametrize("distinct", [1, 3, 7])
def test_cluster_count_is_distinct_point_count_capped_at_five(spark, distinct):
    rows = [score(n, None, 0.91 + n % distinct / 100) for n in range(21)]
    clusters = collect_column(
        cluster_profiles(create_df(spark, HISTORY, rows)), "cluster"
    )
    assert set(clusters) == set(range(min(distinct, 5)))


def test_clustering_raises_when_not_converged(spark):
    rows = [score(n, None, 0.91 + n / 100) for n in range(7)]
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_profiles(create_df(spark, HISTORY, rows), max_passes=1)


def test_volume_forecast_outperforms_mean_baseline(spark, large_sample_dir):
    statement = f"""
        SELECT count(*) / date_diff('hour', min(timestamp), TIMESTAMP '2024-03-25')
        FROM {sql.SCORES_BY_POST} WHERE timestamp < '2024-03-25'"""
    ((mean,),) = collect_rows(run_sql(large_sample_dir, statement))
    rows = collect_rows(learning.forecast_hourly_buckets(spark, large_sample_dir))
    _, posts, _, posts_forecast, flair_forecast = map(np.array, zip(*rows))
    assert (
        len(rows) == 168
        and posts_forecast.min() >= 0
        and abs(flair_forecast).max() <= 1
    )
    assert np.mean((posts - posts_forecast) ** 2) < 0.75 * np.mean((posts - mean) ** 2)

    observed_sql = f"""
        SELECT date_trunc('hour', timestamp), count(*), avg(flair) FROM {sql.SCORES_BY_POST}
        WHERE timestamp >= '2024-03-25' AND timestamp < '2024-04-01' GROUP BY 1"""
    assert_same_rows(
        [row[:3] for row in rows if row[1]], run_sql(large_sample_dir, observed_sql)
    )


def test_forecast_ignores_future_rows_and_dampens_outliers(spark):
    timestamps = [
        str(at("2024-01-01 12:00") + timedelta(days=day)) for day in range(28)
    ]
    past = [
        score(n, time, 0.8)
        for n, time in enumerate(timestamps + [timestamps[20]] * 1000)
    ]
    future = [score(5000 + n, "2024-01-29 03:00", -1.0) for n in range(50)]

    def run_forecast(rows):
        forecast_df = forecast_hours(create_df(spark, HISTORY, rows), "2024-01-29")
        return collect_rows(
            forecast_df.select("bucket", "posts_forecast", "flair_forecast")
        )

    expected = run_forecast(past)
    assert_same_rows(run_forecast(past + future), expected)
    for bucket, posts_forecast, flair_forecast in expected:
        assert 0.99 < posts_forecast < 2 if bucket.hour == 12 else posts_forecast == 0
        assert flair_forecast == pytest.approx(0.8)


def test_topics_separate_posts_with_unrelated_words(spark):
    rng = Random(3)
    rows = [
        {
            "theme": theme,
            "words": ["the", *(f"{theme}{rng.randrange(100)}" for _ in range(8))],
        }
        for theme in ["clay", "bike"] * 500
    ]
    rows.append({"theme": "none", "words": ["the"]})
    posts = create_df(spark, build_schema(theme=STRING, words=ArrayType(STRING)), rows)
    assigned = collect_rows(assign_topics(posts, topics=2).select("theme", "top_words"))
    assigned.remove(("none", None))
    assert (
        np.mean([top_words.count(theme) == 8 for theme, top_words in assigned]) > 0.95
    )


@pytest.mark.parametrize("count", [60, 2004])
def test_recovers_twelve_balanced_topics_at_any_corpus_size(spark, count):
    rng = Random(count)
    rows = [
        {
            "theme": theme,
            "words": ["the", *(f"{theme}{rng.randrange(12)}" for _ in range(20))],
        }
        for theme in "abcdefghijkl" * (count // 12)
    ]
    posts = create_df(spark, build_schema(theme=STRING, words=ArrayType(STRING)), rows)
    pairs = set(collect_rows(assign_topics(posts).select("theme", "topic")))
    assert sorted(topic for _, topic in pairs) == list(range(12))


def test_topic_fit_does_not_sample_posts_or_truncate_vocabulary(spark, monkeypatch):
    calls, original_fn = [], topics._through_posts

    def record_call(posts, vocabulary, directions):
        sums = original_fn(posts, vocabulary, directions)
        calls.append((posts.count(), sums.any(axis=1).sum()))
        return sums

    monkeypatch.setattr(topics, "_through_posts", record_call)
    words_expr = (
        "transform(sequence(0, 3), n -> n || '_' || id % 6000) || array('once' || id)"
    )
    assign_topics(
        spark.range(30_000).selectExpr(f"{words_expr} AS words"), topics=2, passes=1
    )
    ((n_posts, n_terms),) = calls
    assert n_posts == 30_000 and n_terms > 48_000


def test_each_post_is_counted_in_exactly_one_topic(spark, odd_dir):
    weekly_totals = (
        learning.topic_sentiment(spark, odd_dir).groupBy("week").sum("posts", "share")
    )
    statement = f"""
        SELECT date_trunc('week', timestamp)::DATE, count(*), 1::DOUBLE
        FROM {sql.POSTS} GROUP BY 1"""
    assert_same_rows(weekly_totals, run_sql(odd_dir, statement))


def test_lexicon_expansion_handles_vocabulary_too_large_to_broadcast(
    spark, odd_dir, monkeypatch, setting
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    expected = run_sql(odd_dir, learning.EXPAND_LEXICON_SQL)
    assert_same_rows(learning.expand_lexicon(spark, odd_dir), expected)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (learning.train_sentiment_classifier, 0),
        (learning.tune_sentiment_classifier, 6),
        (learning.train_score_ensemble, 0),
        (learning.cluster_score_profiles, 0),
        (learning.forecast_hourly_buckets, 168),
        (learning.topic_sentiment, 0),
    ],
)
def test_learning_queries_handle_empty_input(spark, empty_dir, query, rows):
    assert len(collect_rows(query(spark, empty_dir))) == rows
