"""Mix corpus sources to target weights using capped water-filling.

Only DataFrame operations are used. The mix is computed from sizes alone and reduces to one quota
row per source, so a document's copy count depends only on its own values and that row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.llm.columns import unwrap, wrap
from threadmood.llm.joins import broadcast_if_small, find_hot_keys, salted_join
from threadmood.operators.ranking import with_rank, with_running_total
from threadmood.runtime import materialize


def assign_cyclic_weights(docs: DataFrame, period: int) -> DataFrame:
    """Assign source weights that cycle from 1 to ``period``, in code point order with nulls last."""
    ranked = with_rank(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    return ranked.select("source", ((F.col("place") - 1) % period + 1).alias("weight"))


def allocate_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` column to a materialized DataFrame with ``source_size`` and ``weight``.

    The budget is allocated by weight. Each iteration caps the sources that would exceed
    ``max_epochs`` and redistributes the remaining budget, until no more sources are capped. If all
    sources are capped, the targets sum to less than the budget.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_epochs)
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * level >= cap
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(size) * budget_share - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = max(level, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Each document is included once per full epoch of its source's target. For the remaining partial
    epoch, documents are sampled in seeded random order as long as that brings the total closer to
    the target, so a source misses its target by at most half a document.

    A null source forms its own group, and a null or negative size is treated as 0. A source with a
    missing, null, negative or non-finite weight gets no budget; multiple weights for a source are
    summed. Rows with the same id (including null), source and size are all counted, but sampled as
    one document. Empty input returns no rows.

    Args:
        docs: rows with ``doc_id`` and ``source``.
        weights: rows with ``source`` and ``weight``.
        size: a document's size in the unit of the mix, such as words or tokens.
        budget_share: the size of the mix, as a multiple of the size of ``docs``.
        max_epochs: the maximum number of copies of a document.

    Returns:
        Every input row with ``size``, ``source_size``, ``target`` (per source), ``taken`` (size
        times copies) and ``copies``. Existing columns with these names are overwritten.
    """
    size = F.greatest(size.cast("long"), F.lit(0))
    # Wrap the source in a struct for a null-safe join key: null struct fields compare equal.
    source_key = F.struct("source")
    keyed_docs = wrap(
        docs, key=source_key, size=size, draw=F.xxhash64(F.lit(seed), "doc_id", size)
    )
    draws = materialize(
        keyed_docs.groupBy("key", "draw").agg(F.sum("size").alias("size"))
    )

    weight = F.col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    sources = materialize(
        draws.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            valid_weights.groupBy(source_key.alias("key")).agg(
                F.sum(weight).alias("weight")
            ),
            "key",
            "left",
        )
        .fillna({"weight": 0.0})
    )
    quotas = materialize(
        _compute_sampling_quotas(
            allocate_source_targets(sources, budget_share, max_epochs), draws
        )
    )

    copies = F.col("epochs") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(
        0
    )
    return unwrap(
        salted_join(keyed_docs, broadcast_if_small(quotas), "key", "row.doc_id"),
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        taken=copies * F.col("size"),
        copies=copies,
    )


def repeat_documents(mix: DataFrame) -> DataFrame:
    """Explode each ``mix_sources`` row into ``copies`` rows with a zero-based ``copy`` index.

    An existing ``copy`` column is overwritten. Rows with null or non-positive ``copies`` are
    dropped, duplicate rows are exploded independently, and empty input returns no rows.
    """
    copy_indices = F.sequence(F.lit(0), F.col("copies") - 1)
    return mix.filter(F.col("copies") > 0).withColumn("copy", F.explode(copy_indices))


def _compute_sampling_quotas(targets: DataFrame, draws: DataFrame) -> DataFrame:
    """Add each source's full ``epochs`` and ``last_draw``, the inclusive cutoff for an extra copy."""
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    targets = targets.withColumn("epochs", epochs)
    running_totals = with_running_total(draws, ["key"], ["draw"], "size")
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    cutoffs = (
        salted_join(
            running_totals,
            broadcast_if_small(targets),
            "key",
            "draw",
            hot=find_hot_keys(draws, "key"),
        )
        .filter(F.col("running_total") - F.col("size") / 2 < remainder)
        .groupBy("key")
        .agg(F.max("draw").alias("last_draw"))
    )
    return targets.join(cutoffs, "key", "left")
