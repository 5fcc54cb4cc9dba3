"""Tests for cleaning a scores folder from its first dirty file onward, using synthetic data."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from threadmood.operators.ranking import find_min_out_of_order_key
from threadmood.sources import csv_history
from threadmood.sources.csv_history import CsvHistory

HEADER = "timestamp,community,id,flair"


def record(day, community="pottery", post="", flair="1"):
    timestamp = f"2024-01-{day:02d}" if isinstance(day, int) else day
    return f"{timestamp},{community},{post},{flair}"


def write_csv_files(folder, files):
    """Write one CSV file per list of records, expanding each integer to a record for that day."""
    folder.mkdir(exist_ok=True)
    for index, rows in enumerate(files):
        lines = [record(row) if isinstance(row, int) else row for row in rows]
        (folder / f"part {index} 100%+é.csv").write_text(
            "\n".join([HEADER, *lines, ""])
        )


def inodes(folder):
    return {file.name: file.stat().st_ino for file in folder.glob("*.csv")}


def read_records(folder):
    files = sorted(folder.glob("*.csv"))
    return [line for file in files for line in file.read_text().splitlines()[1:]]


def reference_clean_records(records, dedup_mode):
    first_by_key = {}
    for timestamp, community, post_id, flair in (
        line.split(",") for line in records if line != HEADER
    ):
        community_time = community, timestamp
        keys = {
            "time": timestamp,
            "community-time": community_time,
            "post": post_id or community_time,
        }
        first_by_key.setdefault(
            keys[dedup_mode], (timestamp, community, post_id, flair.replace("nan", ""))
        )
    return [
        ",".join(row)
        for row in sorted(first_by_key.values(), key=lambda row: (not row[0], row[0]))
    ]


@pytest.mark.parametrize(
    ("files", "repeats", "untouched"),
    [
        ([[1, 2], [3, 5], [7, 8], [9, 4]], "time", 1),
        ([[1, 2], [3, 4], [record(4, flair="2"), 5]], "time", 1),
        ([[1], [2], [record(3, flair="nan")], [4]], "time", 2),
        ([[1], [2, HEADER, 3], [4]], "time", 1),
        ([[1], [], [2, record("")], [record("soon")]], "time", 2),
        ([[1], [record(f"2024-01-02 10:00:00.000000{n}") for n in (2, 1)]], "time", 1),
        (
            [[1, 2], [record(2, "bees"), record("soon"), record("")]],
            "community-time",
            2,
        ),
        ([[1], [record(2, post="p")], [3], [record(4, post="p"), 5]], "post", 1),
    ],
)
def test_clean_rewrites_only_from_first_dirty_file_onward(
    spark, tmp_path, files, repeats, untouched
):
    folder = tmp_path / "scores"
    write_csv_files(folder, files)
    before = inodes(folder)
    expected = reference_clean_records(read_records(folder), repeats)
    CsvHistory(spark, str(folder)).clean(repeats)
    assert read_records(folder) == expected
    assert (
        sorted(before.items() & inodes(folder).items())
        == sorted(before.items())[:untouched]
    )


def test_clean_aborts_and_preserves_concurrently_added_file(
    spark, tmp_path, monkeypatch
):
    folder = tmp_path / "scores"
    clean_records = csv_history.clean_records
    write_csv_files(folder, [[1], [3, 2]])

    def clean_with_concurrent_write(*args):
        (folder / "theirs.csv").write_text(f"{HEADER}\n{record(4)}\n")
        return clean_records(*args)

    monkeypatch.setattr(csv_history, "clean_records", clean_with_concurrent_write)
    with pytest.raises(OSError, match="Another program wrote"):
        CsvHistory(spark, str(folder)).clean()
    assert read_records(folder) == [*map(record, (1, 3, 2, 4))]


@pytest.mark.parametrize("swapped", [None, 0, 2, 8])
def test_finds_out_of_order_key_within_and_across_blocks_of_every_size(spark, swapped):
    positions = [
        (a << 40) + (b << 20) + c for a in range(3) for b in range(3) for c in range(3)
    ]
    keys = [*range(len(positions))]
    if swapped is not None:
        keys[swapped : swapped + 2] = swapped + 1, swapped
        keys[-1] -= 2
    rows = Random(1).sample([*zip(positions, keys)], len(keys))
    result_df = find_min_out_of_order_key(
        spark.createDataFrame(rows, "at long, n long"), "at", F.col("n")
    )
    assert result_df.first().key == min(
        (b for a, b in pairwise(keys) if b < a), default=None
    )
