"""Tests for commit atomicity and recovery when a job crashes while modifying a file or folder."""

import os
from contextlib import contextmanager, suppress
from pathlib import Path

import pytest

from tests.building import score, write_table
from tests.comparing import collect_column
from tests.reading import read_csv_rows
from threadmood.plans import analysis
from threadmood.schemas import HISTORY, SCORES
from threadmood.sources import commits
from threadmood.sources.commits import add_behind, recover, swap_in
from threadmood.sources.files import Location
from threadmood.sources.inputs import read_history

CRASH_POINTS = [
    (Location, "rename"),
    (os, "link"),
    (os, "replace"),
    (commits, "_write_rest"),
]


class SimulatedCrash(BaseException):
    """Simulated process termination that bypasses `except Exception` handlers."""


@contextmanager
def killed_before(number, steps=CRASH_POINTS):
    """Allow `number` calls to the storage operations in `steps`, then crash on the next one."""
    calls = []

    def inject_crash(operation):
        def wrapper(*args):
            if len(calls) >= number:
                raise SimulatedCrash
            calls.append(operation)
            return operation(*args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, suppress(SimulatedCrash):
        for target, name in steps:
            patch.setattr(target, name, inject_crash(getattr(target, name)))
        yield


@pytest.fixture
def no_links(monkeypatch):
    def raise_unsupported(*paths):
        raise OSError("Operation not supported")

    monkeypatch.setattr(os, "link", raise_unsupported)


def make_writer(content):
    """Return a function that writes a string as a file, or a dict as a folder of files."""

    def write(path):
        files = {"": content} if isinstance(content, str) else content
        for name, text in files.items():
            Path(path, name).parent.mkdir(parents=True, exist_ok=True)
            Path(path, name).write_text(text)

    return write


def read_contents(path):
    return (
        path.read_text()
        if path.is_file()
        else {f.name: f.read_text() for f in path.iterdir()}
    )


@pytest.mark.parametrize(
    ("change", "old", "given", "new"),
    [
        (swap_in, "old", "new", "new"),
        (swap_in, {"a": "old"}, {"b": "new"}, {"b": "new"}),
        (add_behind, "old", "new", "oldnew"),
        (add_behind, {"a": "1"}, {"b": "2", "c": "3"}, {"a": "1", "b": "2", "c": "3"}),
    ],
)
def test_commit_is_atomic_across_commit_and_recovery_crashes(
    spark, tmp_path, change, old, given, new
):
    outcomes = []
    for crash_step in range(5):
        path = tmp_path / str(crash_step)
        make_writer(old)(path)
        with killed_before(crash_step):
            change(spark, str(path), make_writer(given))
        assert path.exists() or not isinstance(old, str)
        with killed_before(1):
            recover(spark, str(path))
        recover(spark, str(path))
        outcomes.append(read_contents(path))
    num_aborted = outcomes.count(old)
    assert 0 < num_aborted < 5 and outcomes == [old] * num_aborted + [new] * (
        5 - num_aborted
    )


@pytest.mark.parametrize(
    ("found", "expected"),
    [("old ne", "old new"), ("old new, theirs",) * 2, ("old theirs",) * 2, ("o",) * 2],
)
def test_recovery_completes_partial_append_unless_externally_modified(
    spark, tmp_path, found, expected
):
    path = tmp_path / "file"
    path.write_text("old ")
    with killed_before(1):
        add_behind(spark, str(path), make_writer("new"))
    path.write_text(found)
    for _ in range(2):
        recover(spark, str(path))
        assert path.read_text() == expected


@pytest.mark.parametrize(
    ("found", "expected"),
    [
        ("old ", "old newer"),
        ("old new", "old newer"),
        ("old newer, theirs",) * 2,
        ("old newt",) * 2,
        ("o",) * 2,
    ],
)
def test_recovery_completes_partial_append_on_remote_storage(
    spark, tmp_path, appending_remote, monkeypatch, found, expected
):
    monkeypatch.setattr("threadmood.sources.files._BLOCK_BYTES", 2)
    path = tmp_path / "file"
    uri = f"{appending_remote}/file"
    path.write_text("old ")
    with killed_before(1):
        add_behind(
            spark,
            uri,
            lambda target: Location(spark.sparkContext, target).write(b"newer"),
        )
    path.write_text(found)
    for _ in range(2):
        recover(spark, uri)
        assert path.read_text() == expected


def supersede_last_two(spark, path):
    states = {
        name: Location(spark.sparkContext, str(path / name)).state() for name in "bc"
    }
    add_behind(spark, str(path), make_writer({"d": "2", "e": "3"}), states)


def test_superseding_files_is_atomic_and_keeps_all_records_visible(spark, tmp_path):
    old = {"a": "1", "b": "3", "c": "2"}
    new = {"a": "1", "d": "2", "e": "3"}
    outcomes = []
    for crash_step in range(7):
        path = tmp_path / str(crash_step)
        make_writer(old)(path)
        with killed_before(crash_step):
            supersede_last_two(spark, path)
        assert set(read_contents(path).values()) == set(old.values())
        with killed_before(1):
            recover(spark, str(path))
        recover(spark, str(path))
        outcomes.append(read_contents(path))
    assert outcomes == [old] + [new] * 6
    assert read_contents(next(tmp_path.glob("6.versions/*-retired"))) == {
        "b": "3",
        "c": "2",
    }


def test_recovery_keeps_superseded_file_after_external_append(spark, tmp_path):
    path = tmp_path / "folder"
    make_writer({"a": "1", "b": "3", "c": "2"})(path)
    with killed_before(2):
        supersede_last_two(spark, path)
    (path / "b").write_text("3, theirs")
    recover(spark, str(path))
    assert read_contents(path) == {"a": "1", "b": "3, theirs", "d": "2", "e": "3"}


def test_concurrent_reader_can_complete_in_progress_swap(spark, tmp_path, monkeypatch):
    path = tmp_path / "folder"
    rename = Location.rename
    make_writer({"a": "old"})(path)

    def rename_and_recover(source, target):
        rename(source, target)
        recover(spark, str(path))

    monkeypatch.setattr(Location, "rename", rename_and_recover)
    swap_in(spark, str(path), make_writer({"a": "new"}))
    assert read_contents(path) == {"a": "new"}


@pytest.mark.usefixtures("no_links")
def test_read_history_rejects_file_created_during_interrupted_swap(spark, tmp_path):
    path = tmp_path / "scores.csv"
    path.write_text("timestamp\n2024-01-01\n")
    with killed_before(1, CRASH_POINTS[:1]):
        swap_in(spark, str(path), make_writer(path.read_text()))
    path.write_text("timestamp\n2024-01-02\n")
    with pytest.raises(FileExistsError, match="stopped while replacing"):
        read_history(spark, str(path))


@pytest.mark.usefixtures("no_links")
@pytest.mark.parametrize("layout", ["scores.csv", "history"])
def test_crash_between_renames_loses_no_records(spark, scorer, tmp_path, layout):
    history = tmp_path / layout
    posts = tmp_path / "posts.csv"
    unsorted_rows = (f"2024-01-0{day},1" for day in range(7, 0, -1))
    content = "\n".join([",".join(SCORES.names), *unsorted_rows])
    make_writer(content if layout.endswith(".csv") else {"part-0.csv": content})(
        history
    )

    def run_job(day):
        posts.write_text(
            f"title,selftext,publish_date\ngood,news,2024-01-{day} 00:00:00\n"
        )
        analysis.run_analysis(
            spark, str(posts), str(history), f"{tmp_path}/buckets", scorer
        )

    def rename_or_crash(source, target):
        if source.path.endswith("-new"):
            raise SimulatedCrash
        rename(source, target)

    rename = Location.rename
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "rename", rename_or_crash)
        run_job(10)
    assert not history.exists()
    run_job(11)
    assert [int(row["timestamp"][8:10]) for row in read_csv_rows(history)] == [
        *range(1, 8),
        10,
        11,
    ]


def test_read_history_completes_interrupted_parquet_cleanup(spark, tmp_path):
    rows = [score(seq, f"2024-01-0{day}") for seq, day in enumerate([2, 2, 1])]
    path = write_table(tmp_path / "log.parquet", HISTORY, rows)
    with killed_before(1):
        analysis.clean_history(spark, path)
    assert not os.path.exists(path)
    assert sorted(collect_column(read_history(spark, path), "seq")) == [0, 2]
