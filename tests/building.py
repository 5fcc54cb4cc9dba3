"""Helpers for building small test tables from hand-written rows."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmood.schemas import METRICS

Rows = Iterable[Mapping[str, object]]

at = datetime.fromisoformat


def to_epoch_seconds(timestamp: str) -> float:
    """Convert an ISO timestamp, interpreted as UTC, to epoch seconds."""
    return at(timestamp).replace(tzinfo=UTC).timestamp()


def create_df(spark: SparkSession, schema: StructType, rows: Rows) -> DataFrame:
    """Create a DataFrame, filling missing columns with null. Timestamps are UTC."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_table(path: Path, schema: StructType, rows: Rows) -> str:
    """Write a Parquet file with timezone-naive timestamps, matching the input tables."""
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = to_arrow_schema(schema, timestamp_utc=False)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)
    return str(path)


def make_archive_row(
    fetch_id: int, post_id: str | None, created_at: str = "2024-01-01", **overrides
) -> dict:
    """Build an archive row with default values and optional overrides."""
    return {
        "fetch_id": fetch_id,
        "id": post_id,
        "title": "good",
        "selftext": "day",
        "created_utc": to_epoch_seconds(created_at),
        "community": "pottery",
        "fetched_at": at(created_at),
    } | overrides


def score(
    seq: int, timestamp: str | None, flair: float | None = 0.5, **overrides
) -> dict:
    """Build a score history row with the given ``flair`` and valid defaults for other metrics."""
    metrics = dict(zip(METRICS, (flair, 0.25, 0.5, 0.25, 0.25, 0.5, 0.0)))
    metadata = {
        "seq": seq,
        "run_id": 1,
        "scored_at": at("2024-02-01"),
        "community": "pottery",
    }
    return (
        metadata
        | {"id": f"p{seq}", "timestamp": timestamp and at(timestamp)}
        | metrics
        | overrides
    )
