"""Extract topics from posts and track their sentiment over time.

The leading singular vectors of the document-term matrix span the topic subspace, and a varimax
rotation recovers the individual topics (Rohe and Zeng, 2023). Unlike a randomly initialized
mixture model, this has no poor local optimum in which two unrelated topics stay merged.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmood.functions.scores import mean_aggregates
from threadmood.functions.times import utc_week
from threadmood.operators.posts import post_words, publish_time
from threadmood.operators.ranking import first_per_key
from threadmood.reports.communities import TREND_METRICS
from threadmood.runtime import materialize

# Number of hash buckets. Hashing bounds the model size without dropping any words.
TERMS = 2**18
# Oversampling: a few extra directions make the leading singular vectors converge faster.
SPARE_DIRECTIONS = 8

_ROTATIONS = 200


def _hash_term(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(TERMS)).cast("int")


def _most_frequent_word_by_term(posts: DataFrame, terms: set[int]) -> dict[int, str]:
    """Collect the most frequent word for each hashed term. ``terms`` should be small."""
    occurrences = posts.select(F.explode("words").alias("word")).withColumn(
        "term", _hash_term(F.col("word"))
    )
    counts = (
        occurrences.filter(F.col("term").isin(terms)).groupBy("term", "word").count()
    )
    return dict(
        first_per_key(counts, ["term"], [F.desc("count"), "word"])
        .drop("count")
        .collect()
    )


def _build_projector(
    posts: DataFrame, vocabulary: np.ndarray, directions: np.ndarray
) -> Callable:
    """Build an executor-side function that sums the ``directions`` rows for each post's terms.

    The function also returns the vocabulary index and post index of each term occurrence.
    """
    broadcast = posts.sparkSession.sparkContext.broadcast(
        (vocabulary, directions.T.copy())
    )

    def project(terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vocab_terms, columns = broadcast.value
        term_to_index = np.zeros(TERMS, np.int64)
        term_to_index[vocab_terms] = np.arange(len(vocab_terms))
        term_indices = term_to_index[pc.list_flatten(terms).to_numpy()]
        post_indices = np.repeat(
            np.arange(len(terms)), pc.list_value_length(terms).fill_null(0)
        )
        sums = [
            np.bincount(post_indices, column[term_indices], len(terms))
            for column in columns
        ]
        return np.array(sums), term_indices, post_indices

    return project


def _through_posts(
    posts: DataFrame, vocabulary: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Average ``directions`` over each post's terms, then sum the means over each term's posts."""
    project, (vocab_size, num_directions) = (
        _build_projector(posts, vocabulary, directions),
        directions.shape,
    )
    sum_columns = [f"sum{index}" for index in range(num_directions)]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_directions, vocab_size))
        for batch in batches:
            sums, term_indices, post_indices = project(batch["terms"])
            means = sums / np.maximum(
                np.bincount(post_indices, minlength=len(batch)), 1
            )
            totals += [
                np.bincount(term_indices, mean[post_indices], vocab_size)
                for mean in means
            ]
        (nonzero_indices,) = totals.any(axis=0).nonzero()
        yield pa.record_batch(
            [nonzero_indices, *totals[:, nonzero_indices]], ["row", *sum_columns]
        )

    schema = ", ".join(["row long", *(f"{name} double" for name in sum_columns)])
    term_sums = (
        posts.select("terms")
        .mapInArrow(aggregate_partition, schema)
        .groupBy("row")
        .sum(*sum_columns)
        .toArrow()
    )
    result = np.zeros_like(directions)
    result[term_sums["row"].to_numpy()] = np.column_stack(term_sums.columns[1:])
    return result


def _varimax(directions: np.ndarray) -> np.ndarray:
    """Varimax-rotate orthonormal columns so each has a few large, positive loadings."""
    rotated = directions
    for _ in range(_ROTATIONS):
        squares = rotated * rotated
        u, _, vh = np.linalg.svd(
            directions.T @ (rotated * (squares - squares.mean(axis=0)))
        )
        previous, rotated = rotated, directions @ (u @ vh)
        if np.allclose(previous, rotated, atol=1e-5):
            break
    return rotated * np.where((rotated**3).sum(axis=0) < 0, -1, 1)


def assign_topics(
    posts: DataFrame,
    topics: int = 12,
    num_top_words: int = 8,
    passes: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Fit topics on the ``words`` array and add each post's dominant ``topic`` and ``top_words``.

    No words are filtered out. Each is weighted by the probability that it appears in none of
    ``topics`` random posts, which favours topic-specific words and gives common words almost no
    weight. Both columns are null for a post whose words all appear in every post.

    Each of the ``passes`` iterations scans all posts and shuffles one sum per task and term.
    """
    hashed = materialize(
        posts.withColumn("terms", F.array_distinct(F.transform("words", _hash_term)))
    )
    term_counts = (
        hashed.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    vocabulary, doc_freq = map(np.array, term_counts.toArrow().sort_by("term").columns)
    specificity = (1 - doc_freq / max(hashed.count(), 1)) ** topics
    if not specificity.any():
        return posts.selectExpr("*", "int(NULL) AS topic", "string(NULL) AS top_words")

    # Square-root frequency scaling keeps a frequent word from becoming its own topic; adding the
    # mean frequency does the same for a rare word.
    weights = np.sqrt(specificity / (doc_freq + doc_freq.mean()))[:, None]
    subspace = np.random.default_rng(seed).normal(
        size=(len(vocabulary), topics + SPARE_DIRECTIONS)
    )
    for _ in range(passes):
        subspace = weights * _through_posts(
            hashed, vocabulary, weights * np.linalg.qr(subspace).Q
        )
    loadings = _varimax(np.linalg.svd(subspace, full_matrices=False).U[:, :topics])

    top_terms = vocabulary[np.argsort(-loadings, axis=0)[:num_top_words].T].tolist()
    word_by_term = _most_frequent_word_by_term(
        hashed, {term for terms in top_terms for term in terms}
    )
    topic_labels = [
        " ".join(word_by_term[term] for term in terms) for terms in top_terms
    ]
    project = _build_projector(hashed, vocabulary, weights * loadings)

    @F.arrow_udf("int")
    def predict_topic(terms: pa.Array) -> pa.Array:
        topic_scores, _, _ = project(terms)
        return pa.array(
            topic_scores.argmax(axis=0), pa.int32(), mask=~topic_scores.any(axis=0)
        )

    assigned = hashed.select(*posts.columns, predict_topic("terms").alias("topic"))
    return assigned.withColumn("top_words", F.get(F.lit(topic_labels), F.col("topic")))


def topic_trends(scored_posts: DataFrame, topics: int = 12) -> DataFrame:
    """Return each topic's top words with its weekly post count, share and mean scores.

    Each post is counted once. Unassigned posts are reported under a null topic.
    """
    week = utc_week(publish_time()).alias("week")
    posts = scored_posts.select(week, *TREND_METRICS, post_words().alias("words"))
    return (
        assign_topics(posts, topics)
        .groupBy("topic", "top_words", "week")
        .agg(F.count("*").alias("posts"), *mean_aggregates(TREND_METRICS))
        .withColumn(
            "share", F.col("posts") / F.sum("posts").over(Window.partitionBy("week"))
        )
    )
