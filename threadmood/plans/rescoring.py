"""Jobs that score archived posts: all posts, unscored posts, or those where a model failed."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.functions.text import is_non_empty
from threadmood.operators.history import (
    DEDUP_COLUMNS,
    nullify_non_finite_metrics,
    first_scores_with_non_null_keys,
    model_failed,
    with_emotion,
)
from threadmood.operators.posts import (
    prepare_archive_texts,
    get_current_posts,
    get_current_posts_by_ids,
    prepare_texts,
)
from threadmood.plans.analysis import append_scores
from threadmood.runtime import materialize
from threadmood.schemas import METRICS, MODEL_METRICS
from threadmood.scoring.scorer import Scorer
from threadmood.sources.inputs import open_editable_history, open_history, read_archive
from threadmood.sources.outputs import write_parquet


def score_archive(
    spark: SparkSession, archive_path: str, output_path: str, scorer: Scorer
) -> DataFrame:
    """Score and label all current posts, including title-only posts, and write them to Parquet."""
    texts = prepare_archive_texts(
        get_current_posts(read_archive(spark, archive_path)), keep_title_only=True
    )
    return write_parquet(with_emotion(scorer.score(texts)), output_path)


def find_unscored_posts(archive: DataFrame, history: DataFrame) -> DataFrame:
    """Return the current posts missing from the history, using an anti join on ids only."""
    archived_ids, scored_ids = (
        table.select("id").distinct() for table in (archive, history)
    )
    return get_current_posts_by_ids(
        archive, materialize(archived_ids.join(scored_ids, "id", "anti"))
    )


def score_unknown_posts(
    spark: SparkSession, archive_path: str, history_path: str, scorer: Scorer
) -> DataFrame:
    """Score the posts whose ids are not in the history, append them, and return the new rows.

    If a scores CSV has no ids, every post counts as unscored; ``recover_ids`` can backfill them.
    """
    history = open_history(spark, history_path, DEDUP_COLUMNS["post"])
    unscored_posts = find_unscored_posts(
        read_archive(spark, archive_path), history.read()
    )
    return append_scores(
        history, scorer.score(prepare_archive_texts(unscored_posts)), ["id"]
    )


def repair_scores(
    spark: SparkSession, archive_path: str, history_path: str, scorer: Scorer
) -> DataFrame:
    """Backfill the metrics of failed models in each post's first score, in a stored or CSV history.

    All columns of a failed model are replaced together; other models' columns are unchanged.

    Returns:
        Every first score that had a failed model, after repair. ``repaired`` is false where the
        archive has no text for the post.
    """
    history = open_editable_history(spark, history_path, METRICS)
    initial_scores = nullify_non_finite_metrics(
        first_scores_with_non_null_keys(history.read(), ["id"])
    )
    failed_scores = materialize(
        initial_scores.filter(reduce(or_, map(model_failed, MODEL_METRICS)))
    )

    posts = get_current_posts_by_ids(read_archive(spark, archive_path), failed_scores)
    texts = prepare_texts(posts, "id").filter(is_non_empty("text"))
    new_scores = scorer.score(texts).select("id", F.struct(*METRICS).alias("fresh"))
    is_repairable = {
        model: model_failed(model) & F.col("fresh")[metrics[0]].isNotNull()
        for model, metrics in MODEL_METRICS.items()
    }
    repaired_columns = {
        metric: F.when(is_repairable[model], F.col("fresh")[metric]).otherwise(
            F.col(metric)
        )
        for model, metrics in MODEL_METRICS.items()
        for metric in metrics
    }
    result = materialize(
        failed_scores.join(new_scores, "id", "left")
        .withColumns(
            {**repaired_columns, "repaired": reduce(or_, is_repairable.values())}
        )
        .drop("fresh")
    )
    if not result.filter("repaired").isEmpty():
        history.upsert(result.filter("repaired"))
    return result
