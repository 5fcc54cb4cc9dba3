"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.operators.lookup import measure_size_in_bytes

BROADCAST_BYTES = 32 * 1024 * 1024
HOT_SHARE = 1 / 128
SALTS = 128


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Measure a materialized or cached table and add a broadcast hint if it is small enough."""
    return (
        F.broadcast(table) if measure_size_in_bytes(table) <= BROADCAST_BYTES else table
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow table that grows with the corpus.

    This avoids broadcasting the table and sorting the texts on the other side of the join.
    """
    return df.hint("shuffle_hash")


def find_hot_keys(rows: DataFrame, key: str) -> list[int]:
    """Return up to ``1 / HOT_SHARE`` key hashes, including all with frequency over ``HOT_SHARE``."""
    return (
        rows.select(F.xxhash64(key).alias("hash"))
        .freqItems(["hash"], HOT_SHARE)
        .first()[0]
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``rows`` to a table with one row per key, salting hot keys to spread them across tasks.

    Only the hot-key rows of ``table`` are replicated.

    Args:
        salt_by: a column of ``rows`` that varies within a key. The salt is a hash of this column
            and the partition id, so a retried task sends every row to the same partition.
        how: ``inner`` or ``left``.
        hot: a precomputed result of ``find_hot_keys``. If omitted, ``rows`` is scanned to get it.
    """
    hot_hashes_sql = ", ".join(
        f"{value}L" for value in (find_hot_keys(rows, key) if hot is None else hot)
    )
    num_salts = F.when(
        F.expr(f"xxhash64({key}) IN ({hot_hashes_sql or 'NULL'})"), SALTS
    ).otherwise(1)
    salted = rows.withColumn(
        "salt", F.pmod(F.hash(salt_by, F.spark_partition_id()), num_salts)
    )
    replicated = table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "salt"], how).drop("salt")
