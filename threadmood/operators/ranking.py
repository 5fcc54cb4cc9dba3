"""Ranking and ordering operators that scale to large or skewed groups.

A plain window processes each group in a single task. To avoid that, the top-k operators prune rows
before the shuffle, and the cumulative operators split large groups into range partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmood.runtime import materialize

SortOrder = Sequence[Column | str]

# Right shifts that map a position to its block at each level; the last covers the whole table.
_BLOCK_BITS = (20, 40, 63)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``output_col``.

    For ``k`` up to 1,000, Spark plans a filter on ``row_number`` as a partial group limit, so each
    map task shuffles at most ``k`` rows per group, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row for each key. Null keys are treated as equal."""
    return top_per_group(df, keys, order, 1, "_first").drop("_first")


def with_sequence(
    df: DataFrame, order: SortOrder, output_col: str, after: int = 0
) -> DataFrame:
    """Add unique ids above ``after`` that increase in the given total order, possibly with gaps."""
    return df.orderBy(*order).withColumn(
        output_col, F.monotonically_increasing_id() + (after + 1)
    )


def find_min_out_of_order_key(
    df: DataFrame, position_col: str, key: Column
) -> DataFrame:
    """Return one row with the smallest ``key`` less than its predecessor, or null if there is none.

    Compares adjacent rows within blocks of positions, then the boundaries of adjacent blocks, so no
    sort spans more than one block. Positions must be unique and non-negative, and keys non-null.
    """
    blocks = df.select(
        F.col(position_col).alias("place"), key.alias("first"), key.alias("last")
    )
    blocks = blocks.withColumn("key", F.lit(None).cast(blocks.schema["first"].dataType))
    previous_key = F.lag("last").over(Window.partitionBy("block").orderBy("place"))
    for bits in _BLOCK_BITS:
        blocks = (
            blocks.withColumn("block", F.shiftright("place", bits))
            .withColumn(
                "key",
                F.least("key", F.when(F.col("first") < previous_key, F.col("first"))),
            )
            .groupBy("block")
            .agg(
                F.min_by("first", "place").alias("first"),
                F.max_by("last", "place").alias("last"),
                F.min("key").alias("key"),
                F.min("place").alias("place"),
            )
        )
    return blocks.select("key")


def _range_partition_with_offsets(
    df: DataFrame, keys: Sequence[str], order: SortOrder, weight: Column
) -> DataFrame:
    """Range-partition the rows; add each group's total weight and its weight in earlier partitions.

    Range boundaries are sampled, so the partitions are materialized to keep them consistent
    between the aggregation and the join.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    if not keys:
        partitioned = partitioned.withColumn("_everything", F.lit(0))
        keys = ["_everything"]
    with_partition_id = materialize(
        partitioned.withColumn("_slice", F.spark_partition_id())
    )
    group_window = Window.partitionBy(*keys)
    offsets = (
        with_partition_id.groupBy(*keys, "_slice")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *keys,
            "_slice",
            (
                F.sum("_weight").over(group_window.orderBy("_slice")) - F.col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("group_total"),
        )
    )
    return with_partition_id.join(offsets, [*keys, "_slice"])


def with_rank(
    df: DataFrame, keys: Sequence[str], order: SortOrder, at_most: Column | None = None
) -> DataFrame:
    """Add each row's rank within its group as ``place``; ties share a rank. Keys must be non-null.

    Args:
        at_most: maximum rank to keep, which may vary by group. Partitions entirely beyond this
            rank are filtered out before sorting.
    """
    partitioned = _range_partition_with_offsets(df, keys, order, F.lit(1))
    if at_most is not None:
        partitioned = partitioned.filter(F.col("_offset") < at_most)
    local_rank = F.rank().over(Window.partitionBy(*keys, "_slice").orderBy(*order))
    ranked = partitioned.select(
        *df.columns, (F.col("_offset") + local_rank).alias("place")
    )
    return ranked if at_most is None else ranked.filter(F.col("place") <= at_most)


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: SortOrder, weight_col: str
) -> DataFrame:
    """Add the cumulative and total sums of ``weight_col`` per group. Keys must be non-null.

    ``running_total`` sums up to and including the current row; ``group_total`` sums the group.
    """
    partitioned = _range_partition_with_offsets(df, keys, order, F.col(weight_col))
    local_running_total = F.sum(weight_col).over(
        Window.partitionBy(*keys, "_slice").orderBy(*order)
    )
    running_total = (F.col("_offset") + local_running_total).alias("running_total")
    return partitioned.select(*df.columns, running_total, "group_total")
