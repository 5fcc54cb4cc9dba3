"""Scratch storage, lineage truncation and caching for jobs that run multiple Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from threadmood.sources.files import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"

Result = TypeVar("Result")

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    It may be unset only in local mode, where it defaults to a temporary directory.
    """
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="threadmood-"))
    return context.getCheckpointDir()


@cache
def _create_app_dir(context: SparkContext, parent: str) -> str:
    """Create a per-application directory under ``parent`` that is deleted on exit."""
    app_dir = Location(context, f"{parent.rstrip('/')}/threadmood-{uuid.uuid4().hex}")
    app_dir.make_temporary_folder()
    return app_dir.path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, deleted when its scope or application ends."""
    root = _scope.get() or _create_app_dir(spark.sparkContext, get_shared_dir(spark))
    return f"{root}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that the current thread created inside the block."""
    with Location(
        spark.sparkContext, new_scratch_path(spark, "scope")
    ).as_new_folder() as path:
        token = _scope.set(path)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage in a way that tolerates executor loss, and gives downstream steps
    accurate size statistics and column pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that their small final stages overlap."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
