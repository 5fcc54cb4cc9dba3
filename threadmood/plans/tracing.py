"""Job that backfills post ids on legacy scores so they can be joined to posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.operators.tracing import recover_post_ids
from threadmood.runtime import materialize
from threadmood.sources.inputs import open_editable_history, read_archive


def recover_ids(
    spark: SparkSession,
    history_path: str,
    archive_path: str,
    community: str | None = None,
) -> DataFrame:
    """Backfill missing post ids in a history by matching its scores to archived posts.

    An id is recovered when exactly one post with text matches the score's community and second. No
    other value changes, and nothing is written if no id is recovered, as on a rerun. Only changed
    rows are upserted into a stored history; a scores CSV is rewritten with an ``id`` column.

    Args:
        community: the fallback for matching scores with no community, as in a scores-only CSV.

    Returns:
        Every row's ``seq`` (its position in a CSV), ``community``, ``timestamp`` and ``id``, with
        ``status`` and ``candidates`` from ``recover_post_ids``. Rows that had an id are ``known``.
    """
    history = open_editable_history(spark, history_path, ["id"])
    scores = history.read()
    scores_without_id = scores.filter(F.col("id").isNull()).withColumns(
        {
            "as_stored": F.col("community"),
            "community": F.coalesce("community", F.lit(community)),
        }
    )
    match_results = recover_post_ids(
        scores_without_id, read_archive(spark, archive_path)
    )
    match_results = materialize(
        match_results.withColumn("community", F.col("as_stored")).drop("as_stored")
    )
    recovered = match_results.filter(F.col("status") == "recovered")
    if not recovered.isEmpty():
        history.upsert(recovered)
    scores_with_id = scores.filter(F.col("id").isNotNull()).withColumn(
        "status", F.lit("known")
    )
    result = scores_with_id.unionByName(match_results, allowMissingColumns=True)
    return result.select("seq", "community", "timestamp", "id", "status", "candidates")
