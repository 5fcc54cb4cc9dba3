"""Tests for recovering missing post IDs in the score history."""

from pathlib import Path

import pytest

from tests.building import make_archive_row, create_df, score, write_table
from tests.comparing import assert_same_rows, collect_rows
from tests.reading import read_latest_write
from threadmood.operators import lookup
from threadmood.plans.analysis import import_history
from threadmood.plans.tracing import recover_ids
from threadmood.schemas import ARCHIVE, HISTORY
from threadmood.sources.inputs import read_history


@pytest.fixture
def archive(tmp_path):
    rows = [
        *(make_archive_row(1, "alone, é", "2024-01-01") for _ in range(2)),
        make_archive_row(2, "link", "2024-01-01", selftext=""),
        make_archive_row(3, "blanked", "2024-01-01"),
        make_archive_row(4, "blanked", "2024-01-01", title="\x1c", selftext=" "),
        make_archive_row(5, "elsewhere", "2024-01-01", community="Pottery"),
        *(
            make_archive_row(fetch_id, f"twin{fetch_id}", "2024-01-02")
            for fetch_id in (6, 7)
        ),
        make_archive_row(8, "homeless", "2024-01-03", community=None),
    ]
    return write_table(tmp_path / "archive.parquet", ARCHIVE, rows)


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, 0])
def test_recover_ids_writes_only_recovered_rows_and_is_idempotent(
    spark, archive, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        score(1, "2024-01-01", float("inf"), id=None),
        score(2, "2024-01-01", id=None),
        score(3, "2024-01-01", id="contradicted"),
        score(4, "2024-01-02", id=None),
        score(5, "2024-01-03", id=None, community=None),
        score(6, None, id=None),
    ]
    history_path = str(tmp_path / "history")
    import_history(
        spark, write_table(tmp_path / "log.parquet", HISTORY, rows), history_path
    )
    result_df = recover_ids(spark, history_path, archive).orderBy("seq")
    assert collect_rows(result_df.select("id", "status", "candidates")) == [
        *[("alone, é", "recovered", 1)] * 2,
        ("contradicted", "known", None),
        (None, "ambiguous", 2),
        *[(None, "unmatched", 0)] * 2,
    ]
    expected_df = create_df(
        spark, HISTORY, [row | {"id": "alone, é"} for row in rows[:2]] + rows[2:]
    )
    assert_same_rows(
        read_history(spark, history_path).select(*HISTORY.names), expected_df
    )

    recover_ids(spark, history_path, archive)
    assert (
        len(list(Path(history_path).iterdir()))
        == len(read_latest_write(history_path))
        == 2
    )


def test_recover_ids_adds_id_column_to_scores_csv(spark, archive, tmp_path):
    path = tmp_path / "scores.csv"
    path.write_text(
        "timestamp,flair\n2024-01-02 00:00:00,nan\n2024-01-01T00:00:00,0.50\nsoon\n"
    )
    expected = 'timestamp,flair,id\n2024-01-02 00:00:00,nan,\n2024-01-01T00:00:00,0.50,"alone, é"\n'
    for _ in range(2):
        recover_ids(spark, str(path), archive, community="pottery")
        assert path.read_text() == f"{expected}soon,,\n"
    assert len(list(tmp_path.glob("scores.csv.versions/*"))) == 1
