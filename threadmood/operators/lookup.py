"""Join a large table to a lookup table on a skewed key, such as a word or a community."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from operator import eq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 128 * 1024 * 1024
SALTS = 32

# Per-row overhead in a broadcast hash table, on top of the size of its values as strings.
_ROW_OVERHEAD_BYTES = 64


def measure_size_in_bytes(table: DataFrame) -> int:
    """Estimate a table's in-memory size with a full scan of its values."""
    row_text = F.concat_ws(" ", *(F.col(name).cast("string") for name in table.columns))
    return (
        table.agg(F.sum(F.octet_length(row_text) + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "semi", *, nulls_match: bool = True
) -> DataFrame:
    """Filter ``rows`` with a ``semi`` or ``anti`` join on all columns of ``keys``.

    ``keys`` is measured first and broadcast if small enough, which avoids shuffling ``rows``.
    """
    join_keys = keys.toDF(*(f"_{name}" for name in keys.columns))
    if measure_size_in_bytes(keys) <= BROADCAST_BYTES:
        join_keys = F.broadcast(join_keys)
    equal = F.equal_null if nulls_match else eq
    return rows.join(
        join_keys, [equal(F.col(name), F.col(f"_{name}")) for name in keys.columns], how
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its join ``key`` and measured size.

    Tables up to ``BROADCAST_BYTES`` are broadcast, so the large side is not shuffled. Larger tables
    use a salted join, which spreads the rows of a hot key over ``SALTS`` tasks.
    """

    table: DataFrame
    key: str
    size: int

    @classmethod
    def measure(cls, table: DataFrame, key: str) -> "Lookup":
        """Create a lookup from ``table``, measuring its size."""
        return cls(table, key, measure_size_in_bytes(table))

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= BROADCAST_BYTES

    def with_table(self, table: DataFrame) -> "Lookup":
        """Return a lookup over a derived table without remeasuring. The table must be no larger."""
        return replace(self, table=table)

    def join(
        self, rows: DataFrame, salt_columns: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to the lookup table.

        Args:
            salt_columns: columns of ``rows`` that vary within a hot key. The salt is their hash, so
                a retried task sends every row to the same partition.
            how: ``inner``, ``left`` or ``semi``.
        """
        if self.fits_broadcast:
            # Spark probes a broadcast table much faster with a long key than a string. ``between``
            # also checks the strings for equality, without making them part of the probe key.
            key = F.col(self.key)
            lookup_key = F.col("_listed")
            condition = (F.xxhash64(key) == F.xxhash64(lookup_key)) & key.between(
                lookup_key, lookup_key
            )
            table = F.broadcast(self.table.withColumnRenamed(self.key, "_listed"))
            return rows.join(table, condition, how).drop("_listed")
        salted = rows.withColumn("_salt", F.pmod(F.hash(*salt_columns), F.lit(SALTS)))
        replicated = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
        )
        return salted.join(replicated, [self.key, "_salt"], how).drop("_salt")
