"""Parquet tables sharded by community, so one community can be read without a full scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.sources.outputs import write_parquet

# Number of hash partitions. Partitioning by community would create unboundedly many directories.
COMMUNITY_SHARDS = 32


def _shard(community: Column) -> Column:
    return F.pmod(F.xxhash64(community), F.lit(COMMUNITY_SHARDS)).cast("int")


def write_by_community(rows: DataFrame, path: str, *order: str) -> DataFrame:
    """Overwrite a sharded table, sorted within each ``community``, and return the stored data."""
    sharded_df = (
        rows.withColumn("shard", _shard(F.col("community")))
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard", "community", *order)
    )
    return write_parquet(sharded_df, path, partition_by=["shard"]).drop("shard")


def filter_by_community(df: DataFrame, community: str) -> DataFrame:
    """Filter a sharded table to one community, using partition pruning and row group skipping."""
    predicate = (F.col("shard") == _shard(F.lit(community))) & (
        F.col("community") == community
    )
    return df.filter(predicate).drop("shard")
