"""Recovery of missing post ids by matching saved scores to archived posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions.text import combine_text, is_non_empty
from threadmood.operators.lookup import Lookup, filter_by_keys
from threadmood.operators.posts import (
    get_current_posts,
    has_title_and_body,
    publish_time,
)
from threadmood.runtime import materialize

_JOIN_KEYS = ("community", "timestamp")


def get_scorable_posts(archive: DataFrame) -> DataFrame:
    """Return ``id``, ``community`` and ``timestamp`` for current posts with text to score."""
    # Compute the flag for every fetch before deduplicating to avoid shuffling the text columns.
    has_text = has_title_and_body() & is_non_empty(combine_text("title", "selftext"))
    fetches = archive.select(
        "id", "fetch_id", "created_utc", "community", has_text.alias("usable")
    )
    posts = get_current_posts(fetches).filter("usable")
    return posts.select("id", "community", publish_time().alias("timestamp"))


def recover_post_ids(scores: DataFrame, archive: DataFrame) -> DataFrame:
    """Set each score's ``id`` from the unique scorable post with the same community and timestamp.

    Posts are aggregated to one row per join key before the join, so a second with many posts and
    many scores does not cause a many-to-many fan-out.

    Returns:
        The scores with a ``candidates`` count and a ``status``: ``recovered`` for exactly one
        match, otherwise ``ambiguous`` or ``unmatched`` with a null id. Null keys never match.
    """
    score_keys = materialize(scores.select(*_JOIN_KEYS).dropna().distinct())
    posts = filter_by_keys(get_scorable_posts(archive), score_keys, nulls_match=False)
    join_key = F.struct(*_JOIN_KEYS).alias("_moment")
    matches = posts.groupBy(join_key).agg(
        F.count("*").alias("candidates"), F.min("id").alias("_only")
    )
    keyed_scores = scores.select("*", join_key)
    joined = Lookup.measure(materialize(matches), "_moment").join(
        keyed_scores, ["seq"], "left"
    )
    candidate_count = F.coalesce("candidates", F.lit(0))
    status = F.when(candidate_count == 1, "recovered").when(
        candidate_count > 1, "ambiguous"
    )
    result_cols = {
        "id": F.when(candidate_count == 1, F.col("_only")),
        "status": status.otherwise("unmatched"),
        "candidates": candidate_count,
    }
    return joined.withColumns(result_cols).drop("_moment", "_only")
