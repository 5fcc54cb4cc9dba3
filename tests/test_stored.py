"""Tests for StoredTable writes and compaction."""

import pytest
from pyspark.sql import functions as F

from tests.building import create_df
from tests.comparing import assert_same_rows
from threadmood.schemas import LONG, STRING, build_schema
from threadmood.sources import stored
from threadmood.sources.stored import StoredTable

PAIRS_SCHEMA = build_schema(name=STRING, value=LONG)


@pytest.fixture
def pairs(spark):
    def create_pairs_df(**values):
        return create_df(
            spark,
            PAIRS_SCHEMA,
            [{"name": name, "value": values[name]} for name in values],
        )

    return create_pairs_df


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), PAIRS_SCHEMA, key=["name"])


def test_append_upsert_and_replace_apply_in_order(table, pairs):
    assert_same_rows(table.read(), [])
    table.append(pairs(a=1, b=1))
    table.upsert(pairs(b=2, c=2))
    table.append(pairs(d=3))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("value > 1"))
    assert_same_rows(table.read(), [("b", 2), ("c", 2), ("d", 3)])
    assert_same_rows(snapshot_df, [("a", 1), ("b", 2), ("c", 2), ("d", 3)])
    assert len(table.superseded()) == 3


@pytest.mark.parametrize(
    "write", [StoredTable.append, StoredTable.upsert, StoredTable.replace]
)
def test_failed_write_leaves_table_unchanged(spark, table, pairs, write):
    table.append(pairs(a=1))
    failing_col = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error("The disk is full.")
    )
    with pytest.raises(Exception, match="The disk is full"):
        write(table, spark.range(8).select(failing_col.alias("value")), "second")
    assert_same_rows(table.read(), [("a", 1)])
    table.append(pairs(b=2), "second")
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_labelled_write_is_idempotent_after_compaction(table, pairs):
    table.append(pairs(a=1), "batch_0")
    table.compact()
    assert_same_rows(table.append(pairs(b=2), "batch_0"), [("a", 1)])
    assert_same_rows(table.read(), [("a", 1)])


def test_version_column_takes_precedence_over_write_order(spark, tmp_path, pairs):
    table = StoredTable(
        spark, str(tmp_path), PAIRS_SCHEMA, key=["name"], version="value"
    )
    table.upsert(pairs(a=5, b=1))
    table.upsert(pairs(a=4, b=2))
    assert_same_rows(table.read(), [("a", 5), ("b", 2)])


def test_repeated_upserts_trigger_compaction(table, pairs, monkeypatch):
    monkeypatch.setattr(stored, "UPSERTS_PER_CHECK", 2)
    for value in range(4):
        table.upsert(pairs(a=value, **{f"only_{value}": value}))
    assert len(table.superseded()) == 3
    assert_same_rows(table.read(), [("a", 3), *((f"only_{n}", n) for n in range(4))])


def test_small_upserts_do_not_rewrite_large_table(spark, table, pairs, monkeypatch):
    monkeypatch.setattr(stored, "UPSERTS_PER_CHECK", 2)
    table.replace(spark.range(5000).selectExpr("id AS name", "id AS value"))
    for value in range(3):
        table.upsert(pairs(a=value))
    assert table.superseded() == []
    assert_same_rows(table.read().filter("name = 'a'"), [("a", 2)])


def test_rejects_directory_with_unrelated_files(spark, tmp_path, pairs):
    (tmp_path / "part-0.parquet").touch()
    with pytest.raises(FileExistsError, match="not a stored table"):
        StoredTable(spark, str(tmp_path), PAIRS_SCHEMA).append(pairs(a=1))
