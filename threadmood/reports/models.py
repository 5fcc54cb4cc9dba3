"""Reports on scoring quality: run health, drift, model agreement and accuracy."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmood.functions.scores import sign_label, emotion, reply_score
from threadmood.functions.times import seconds_between
from threadmood.operators.history import model_failed
from threadmood.operators.labels import join_labels
from threadmood.operators.ranking import with_running_total
from threadmood.operators.series import fill_gaps
from threadmood.schemas import HEADLINE_METRICS, MODEL_METRICS

# Maps each headline metric to its sign column in the agreement report.
SIGN_COLUMNS = {
    "flair": "flair_sign",
    "tb_polarity": "polarity_sign",
    "vader_compound": "compound_sign",
}


def run_health(
    history: DataFrame, late_after: timedelta = timedelta(days=7)
) -> DataFrame:
    """Count appended rows, rows left after deduplication, late rows and model failures per run."""
    is_late = seconds_between("timestamp", "scored_at") > late_after.total_seconds()
    failures = {f"{model}_failed": model_failed(model) for model in MODEL_METRICS}
    run_stats = history.groupBy("run_id").agg(
        F.min("scored_at").alias("started_at"),
        F.count("*").alias("appended"),
        F.count_if(is_late).alias("late"),
        *(F.count_if(failed).alias(name) for name, failed in failures.items()),
    )
    deduplicated_counts = (
        history.groupBy("timestamp")
        .agg(F.min_by("run_id", "seq").alias("run_id"))
        .groupBy("run_id")
        .agg(F.count("*").alias("surviving"))
    )
    return (
        run_stats.join(deduplicated_counts, "run_id", "left")
        .fillna(0, ["surviving"])
        .select("run_id", "started_at", "appended", "surviving", "late", *failures)
    )


def rescore_drift(history: DataFrame) -> DataFrame:
    """Compare the first and latest ``flair`` of each post that was scored more than once."""
    first = F.col("first_flair")
    last = F.col("last_flair")
    return (
        history.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count("*").alias("scorings"),
            F.min_by("flair", "seq").alias("first_flair"),
            F.max_by("flair", "seq").alias("last_flair"),
        )
        .filter(F.col("scorings") > 1)
        .withColumns(
            {
                "drift": last - first,
                "first_emotion": emotion(first),
                "last_emotion": emotion(last),
            }
        )
    )


def agreement(scores: DataFrame) -> DataFrame:
    """Return the count and share of each combination of the three models' signs per community."""
    signs = [
        sign_label(F.col(metric)).alias(name) for metric, name in SIGN_COLUMNS.items()
    ]
    # A community has at most 4 ** 3 combinations, so each window partition is small.
    community_total = F.sum("posts").over(Window.partitionBy("community"))
    return (
        scores.filter(F.col("community").isNotNull())
        .groupBy("community", *signs)
        .agg(F.count("*").alias("posts"))
        .withColumn("share", F.col("posts") / community_total)
    )


def accuracy(
    scores: DataFrame, labels: DataFrame, metrics: tuple[str, ...] = HEADLINE_METRICS
) -> DataFrame:
    """Compute each metric's confusion matrix, ``accuracy`` and exact ``auc`` against human labels.

    A score below 0 predicts a negative post. ROC AUC is computed from a cumulative histogram,
    which gives the fraction of concordant pairs without a cross join.
    """
    histogram = (
        join_labels(scores, labels)
        .unpivot("positive", list(metrics), "metric", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("metric", "value")
        .agg(
            F.count_if("positive").alias("pos"),
            F.count_if(~F.col("positive")).alias("neg"),
        )
    )
    pos = F.col("pos")
    neg = F.col("neg")
    predicted_positive = F.col("value") >= 0
    confusion_counts = {
        "true_pos": F.when(predicted_positive, pos),
        "false_pos": F.when(predicted_positive, neg),
        "true_neg": F.when(~predicted_positive, neg),
        "false_neg": F.when(~predicted_positive, pos),
    }
    correct_count = F.sum(F.when(predicted_positive, pos).otherwise(neg))
    concordant_pairs = F.sum(pos * (F.col("running_total") - neg / 2))
    evaluation = (
        with_running_total(histogram, ["metric"], ["value"], "neg")
        .groupBy("metric")
        .agg(
            *(F.sum(count).alias(name) for name, count in confusion_counts.items()),
            (correct_count / F.sum(pos + neg)).alias("accuracy"),
            F.try_divide(
                concordant_pairs, F.sum(pos).cast("double") * F.sum(neg)
            ).alias("auc"),
        )
    )
    spine = scores.sparkSession.range(1).select(
        F.explode(F.lit(list(metrics))).alias("metric")
    )
    return fill_gaps(evaluation, spine).fillna(0, list(confusion_counts))


def to_signed_scores(predictions: DataFrame) -> DataFrame:
    """Convert an external classifier's raw predictions to signed scores and emotions."""
    return predictions.select(
        "output_id", "id", "model_version", reply_score("answers").alias("flair")
    ).withColumn("emotion", emotion(F.col("flair")))


def version_transitions(
    predictions: DataFrame, old_version: str, new_version: str
) -> DataFrame:
    """Summarize the emotion transitions of posts between two classifier versions.

    Uses each version's latest prediction for a post, even if that prediction failed.
    """

    def output_id_for(version: str) -> Column:
        return F.when(F.col("model_version") == version, F.col("output_id"))

    old_output_id = output_id_for(old_version)
    new_output_id = output_id_for(new_version)
    return (
        to_signed_scores(predictions)
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max_by("flair", old_output_id).alias("old"),
            F.max_by("flair", new_output_id).alias("new"),
            ((F.count(old_output_id) > 0) & (F.count(new_output_id) > 0)).alias(
                "has_both"
            ),
        )
        .filter("has_both")
        .groupBy(
            emotion(F.col("old")).alias("old_emotion"),
            emotion(F.col("new")).alias("new_emotion"),
        )
        .agg(
            F.count("*").alias("posts"),
            F.avg(F.col("new") - F.col("old")).alias("mean_shift"),
        )
    )
