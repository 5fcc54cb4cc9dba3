"""Helpers for reading job output without Spark."""

import csv
from pathlib import Path

import pyarrow.parquet as pq


def read_csv_rows(path: Path) -> list[dict]:
    """Read the rows of a CSV file, or of a folder's part files in filename order."""
    parts = [path] if path.is_file() else sorted(path.glob("part-*.csv"))
    return [
        row for part in parts for row in csv.DictReader(part.read_text().splitlines())
    ]


def read_latest_write(table_path: Path | str) -> list[dict]:
    """Read the rows from a table's latest write, in filename order."""
    parts = sorted(max(Path(table_path).glob("write-*")).glob("part-*"))
    return [row for part in parts for row in pq.read_table(part).to_pylist()]


def read_all_writes(table_path: Path | str) -> list[dict]:
    """Read the rows from every write to a table."""
    parts = sorted(Path(table_path).glob("write-*/part-*"))
    return [row for part in parts for row in pq.read_table(part).to_pylist()]
