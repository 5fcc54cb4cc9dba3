"""Tests for Spark session configuration and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from threadmood import runtime
from threadmood.session import build_session, configure, clone_session
from threadmood.sources.files import Location


def test_configure_preserves_user_tuning_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.icu.caseMappings.enabled", "true")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    configure(session)
    assert session.conf.get("spark.sql.icu.caseMappings.enabled") == "true"
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"


def test_cloned_session_inherits_config_and_isolates_overrides(spark, setting):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    build_session({"spark.executor.memory": "7g"})
    cloned = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert cloned.conf.get("spark.sql.files.maxPartitionBytes") == "1000"
    assert cloned.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_cached_df_is_unpersisted_on_failure(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), runtime.cached(df):
        runtime.run_concurrently(spark, [df.count, lambda: 1 / 0])
    assert not df.storageLevel.useMemory


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = runtime.get_shared_dir(spark).removeprefix("file:")
    assert all(
        shared_dir in path for path in runtime.materialize(spark.range(3)).inputFiles()
    )


def session_without_checkpoints(master):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(session_without_checkpoints(master))


def test_local_session_creates_and_reuses_temp_dir():
    session = session_without_checkpoints("local[2]")
    assert Path(runtime.get_shared_dir(session)).is_dir()
    assert runtime.get_shared_dir(session) == runtime.get_shared_dir(session)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = runtime.materialize(spark.range(3))
    with runtime.scratch_scope(spark):
        scratch_file, *_ = runtime.materialize(spark.range(2)).inputFiles()
        assert Location(spark.sparkContext, scratch_file).exists()
    assert (
        not Location(spark.sparkContext, scratch_file).exists()
        and outer_df.count() == 3
    )
