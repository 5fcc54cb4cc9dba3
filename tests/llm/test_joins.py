"""Tests for joins on skewed keys."""

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_column
from threadmood.llm.joins import salted_join


def test_salted_join_distributes_hot_key_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(9000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    lookup_df = spark.range(-1, 4500).selectExpr("id AS key", "id * 2 AS value")
    joined_df = salted_join(skewed_df, lookup_df, "key", "id", "left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert (
        max(collect_column(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 1600
    )
