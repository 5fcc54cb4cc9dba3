"""Reports on how a post's text and sentiment change between fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.operators.lookup import filter_by_keys
from threadmood.operators.posts import prepare_texts, filter_valid_fetches
from threadmood.operators.ranking import first_per_key, with_rank
from threadmood.runtime import materialize
from threadmood.schemas import METRICS
from threadmood.scoring.scorer import Scorer


def _with_offset_value(
    df: DataFrame, rank_col: str, offset: int, value_col: str, alias: str
) -> DataFrame:
    """Add a lead/lag column via a self-join, which unlike a window can split a skewed post ID."""
    shifted = df.select(
        "id", (F.col(rank_col) - offset).alias(rank_col), F.col(value_col).alias(alias)
    )
    return df.join(shifted, ["id", rank_col], "left")


def text_versions(archive: DataFrame) -> DataFrame:
    """Return the first ``fetch_id`` and its ``fetched_at`` for each ``version`` of a post's text.

    A new version starts when the title or body changes, with null treated as empty. Only hashes of
    the texts are shuffled.
    """
    title, body = (F.coalesce(name, F.lit("")) for name in ("title", "selftext"))
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length(title), title, body), 256)).alias(
        "digest"
    )
    fetches = (
        filter_valid_fetches(archive)
        .select("id", "fetch_id", "fetched_at", digest)
        .distinct()
    )
    ranked_fetches = with_rank(fetches, ["id"], ["fetch_id"])
    changes = _with_offset_value(
        ranked_fetches, "place", -1, "digest", "before"
    ).filter(~F.col("digest").eqNullSafe(F.col("before")))
    ranked_changes = with_rank(
        changes.select("id", "fetch_id", "fetched_at"), ["id"], ["fetch_id"]
    )
    return ranked_changes.withColumn("version", F.col("place").cast("int")).drop(
        "place"
    )


def edit_history(archive: DataFrame, scorer: Scorer) -> DataFrame:
    """Return every post version with its validity interval, scores and change in ``flair``.

    A blank version has null scores, and the latest version has a null ``valid_to``.
    """
    versions = materialize(text_versions(archive))
    first_fetches = filter_by_keys(
        archive, versions.select("fetch_id"), nulls_match=False
    )
    texts = prepare_texts(first_fetches, "fetch_id", keep_title_only=True)
    scores = scorer.score(first_per_key(texts, ["fetch_id"], ["fetch_id"]))
    version_intervals = _with_offset_value(
        versions, "version", 1, "fetched_at", "valid_to"
    )
    scored_versions = materialize(version_intervals.join(scores, "fetch_id", "left"))
    return _with_offset_value(
        scored_versions, "version", -1, "flair", "flair_before"
    ).select(
        "id",
        "version",
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
        *METRICS,
        (F.col("flair") - F.col("flair_before")).alias("flair_change"),
    )
