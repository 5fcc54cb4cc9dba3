"""Tests for a scores CSV shared with external programs, using synthetic edge-case and corrupt files."""

import bz2
import csv
import gzip
import io
import os
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pandas as pd
import pytest

from tests.building import at, make_archive_row, create_df, score, write_table
from tests.comparing import collect_column, collect_rows
from tests.plain_scoring import reference_scores
from tests.reading import read_all_writes, read_csv_rows
from threadmood.plans import analysis, collect, rescoring
from threadmood.schemas import ARCHIVE, BUCKETS, HISTORY, POSTS, SCORES
from threadmood.sources import csv_history
from threadmood.sources.csv_file import CsvFile
from threadmood.sources.csv_history import CsvHistory
from threadmood.sources.inputs import read_history

HEADER = ",".join(SCORES.names)
TEN_AM = "2024-01-02 10:00:00"
METRICS = "0.25,0.5,0.25,0.25,0.5,0.0"
INCOMING_POSTS_CSV = (
    "title,selftext,publish_date\ngood,news,2024-01-02 11:00:00\ncut short\n"
)

# Timestamp formats written by external programs, mapped to the equivalent UTC instant.
TIMESTAMP_VARIANTS = {
    TEN_AM: TEN_AM,
    f"{TEN_AM}.500": f"{TEN_AM}.5",
    f"{TEN_AM}.123456789": f"{TEN_AM}.123456",
    f" {TEN_AM} ": TEN_AM,
    f'"{TEN_AM}"': TEN_AM,
    f"{TEN_AM}+00:00": TEN_AM,
    f"{TEN_AM} UTC": TEN_AM,
    "2024-01-02T10:00:00": TEN_AM,
    "2024-01-02T10:00Z": TEN_AM,
    "2024-01-02 15:30:00+05:30": TEN_AM,
    "2024-01-01 23:00:00.25 -1100": f"{TEN_AM}.25",
    "2024-01-02T12:00:00+02": TEN_AM,
    "2024/1/2 9:05": "2024-01-02 09:05",
    "2024-01-02": "2024-01-02 00:00",
}
INVALID_TIMESTAMPS = [
    "2024-02-30",
    "2024-01-02 24:10",
    "1/2/2024",
    "2024",
    "now",
    f"{TEN_AM}0",
    f"{TEN_AM} CET",
]


@pytest.fixture
def path(tmp_path):
    return tmp_path / "scores.csv"


@pytest.fixture
def remote(spark, tmp_path):
    """Return a ViewFS URI for tmp_path, simulating storage accessible only through Hadoop."""
    mount_table = f"t{abs(hash(tmp_path))}"
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"


def new_scores(spark, *hours):
    rows = [
        score(seq, f"2024-01-02 {hour}", flair=float(seq))
        for seq, hour in enumerate(hours)
    ]
    return create_df(spark, HISTORY, reversed(rows))


def as_csv(rows, line_end="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    return buffer.getvalue().encode()


def list_previous_versions(path):
    versions = path.parent.glob(f"{path.name}.versions/*")
    return [
        version for version in versions if version.name.endswith(("-kept", "-replaced"))
    ]


def test_parses_timestamp_variants_regardless_of_session_timezone(
    spark, path, setting, caplog
):
    setting("spark.sql.session.timeZone", "Asia/Tokyo")
    path.write_text(
        "\n".join(
            [
                "timestamp,flair",
                *(f"{t},1" for t in [*TIMESTAMP_VARIANTS, *INVALID_TIMESTAMPS]),
            ]
        )
    )
    history_df = read_history(spark, str(path)).orderBy("seq")
    micros = [
        at(time).replace(tzinfo=UTC).timestamp() * 1e6
        for time in TIMESTAMP_VARIANTS.values()
    ]
    actual = collect_column(
        history_df.selectExpr("unix_micros(timestamp) AS micros"), "micros"
    )
    assert actual == [*map(round, micros), *[None] * len(INVALID_TIMESTAMPS)]
    assert (
        f"{path} has {len(INVALID_TIMESTAMPS)} unreadable times, such as '1/2/2024'"
        in caplog.text
    )


def test_clean_preserves_retained_records_byte_for_byte(spark, path):
    header = b'\xef\xbb\xbf,timestamp,flair,run_id,"a ""note""",run_id'
    expected = [
        b"3,2024-01-02,n/a",
        b'1,2024-01-02T10:00:00,0.50,r-a,"two\r\n\r\nlines, ""quoted""",007',
        b'7,2024-01-02 10:00:00.0000001,1e-3,"r-b", caf\xe9 ,nan',
        b'0,2024-01-02 10:00:00.500,,inf,5" nail \xff,\\',
        b'6,"1/2/2024",-1,,"",\0',
        b"4,soon,1,,,",
        b"2,,1,,,",
    ]
    duplicates = [
        b"8,2024-01-02 15:30:00+05:30,9,,,",
        b"9,soon,9,,,",
        b"10, ,9,,,",
        header,
        b"",
    ]
    records = sorted(record.replace(b"500,,", b"500,-Inf,") for record in expected)
    path.write_bytes(
        b"\r\n".join([header, *records, *duplicates, b"11,2024-01-02 10:00:00.5000000"])
    )
    path.chmod(0o664)
    for _ in range(2):
        analysis.clean_history(spark, str(path))
        assert path.read_bytes() == b"\r\n".join([header, *expected, b""])
    assert path.stat().st_mode & 0o777 == 0o664
    assert {file.name for file in path.parent.iterdir()} == {
        "scores.csv",
        "scores.csv.versions",
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multi_partition_update_matches_python_reference(
    spark, path, tmp_path, setting, line_end
):
    setting("spark.sql.files.maxPartitionBytes", "9000")
    rng = Random(1)

    def make_record(index):
        zone = timezone(timedelta(minutes=rng.choice([0, 330, -60])))
        time = datetime(2024, 1, 2, tzinfo=UTC) + timedelta(
            seconds=rng.randrange(900) * 20.5
        )
        note = "".join(
            rng.choices(['"', ",", "\n", "\r\n", "é", "\\", " "], k=index % 9)
        )
        return [
            time.astimezone(zone).isoformat(rng.choice("T ")),
            note,
            repr(rng.random()),
        ]

    header = ["timestamp", "note", "flair"]
    old_rows, new_rows = ([*map(make_record, range(count))] for count in (900, 300))
    path.write_bytes(as_csv([header, *old_rows], line_end))
    (tmp_path / "new.csv").write_bytes(as_csv(row[::-1] for row in [header, *new_rows]))
    series_df = analysis.update_csv_history(
        spark, f"{tmp_path}/new.csv", str(path), f"{tmp_path}/b"
    )

    first_by_time = {
        datetime.fromisoformat(row[0]): row for row in reversed(old_rows + new_rows)
    }
    assert path.read_bytes() == as_csv(
        [header, *(first_by_time[t] for t in sorted(first_by_time))], line_end
    )
    hours = [time.astimezone(UTC).hour for time in first_by_time]
    assert collect_column(series_df.orderBy("bucket"), "flair_count") == [
        *map(hours.count, range(7))
    ]
    assert (
        len(pd.read_csv(path)) == len(first_by_time)
        and len(list_previous_versions(path)) == 1
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (
            f'timestamp,note\n{TEN_AM},a\n{TEN_AM},"open\n{TEN_AM},b\n',
            "Record 2 of .*scores.csv opens",
        ),
        (
            f"timestamp,flair\n{TEN_AM},1,2\n",
            "Record 1 of .*scores.csv has more fields",
        ),
        (f"time,flair\n{TEN_AM},1\n", "scores.csv is not a scores CSV"),
        (
            f"timestamp,flair\r{TEN_AM},1\r",
            "scores.csv does not start with a CSV header",
        ),
    ],
)
def test_malformed_csv_raises_error_with_file_name(spark, path, content, complaint):
    path.write_bytes(content.encode())
    with pytest.raises(ValueError, match=complaint):
        analysis.clean_history(spark, str(path))
    assert path.read_bytes() == content.encode()


def test_invalid_timestamps_are_preserved_in_csv_but_rejected_for_tables(
    spark, path, tmp_path
):
    path.write_text("timestamp,flair\nlater,2\nsoon,1\n")
    analysis.clean_history(spark, str(path), f"{tmp_path}/copy.csv")
    assert (tmp_path / "copy.csv").read_text() == path.read_text()
    for job in (analysis.clean_history, analysis.import_history):
        with pytest.raises(ValueError, match="scores.csv has 2 unreadable times"):
            job(spark, str(path), f"{tmp_path}/stored")
    with pytest.raises(FileNotFoundError):
        analysis.clean_history(spark, f"{tmp_path}/absent.csv")


def test_append_writes_in_place_without_reading_existing_records(
    spark, path, monkeypatch
):
    original = f"note,{HEADER},id\r\nunfinished line,{TEN_AM}".encode()
    path.write_bytes(original)
    inode = path.stat().st_ino
    monkeypatch.delattr(CsvFile, "records")
    CsvHistory(spark, str(path)).append(new_scores(spark, "12:00", "11:00:00.25"))
    CsvHistory(spark, str(path)).append(new_scores(spark))
    times = "2024-01-02 12:00:00", "2024-01-02 11:00:00.250000"
    appended = [f",{time},{seq}.0,{METRICS},p{seq}" for seq, time in enumerate(times)]
    assert path.read_bytes() == b"\r\n".join(
        [original, *map(str.encode, appended), b""]
    )
    assert path.stat().st_ino == inode and not list_previous_versions(path)


def test_new_columns_are_added_to_every_record(spark, path, tmp_path):
    path.write_text(f'"note",timestamp\n"a",{TEN_AM}\nshort\n')
    CsvHistory(spark, str(path)).append(new_scores(spark, "09:00"))
    records = [
        f'"a",{TEN_AM},,,,,,,',
        "short,,,,,,,,",
        f",2024-01-02 09:00:00,0.0,{METRICS}",
    ]
    assert path.read_text().splitlines() == [f'"note",{HEADER}', *records]

    table_path = write_table(
        tmp_path / "new.parquet", HISTORY, [score(4, "2024-01-02 08:00")]
    )
    analysis.update_csv_history(spark, table_path, str(path), f"{tmp_path}/buckets")
    actual = [(row["note"], row["id"], row["scored_at"]) for row in read_csv_rows(path)]
    assert actual == [
        ("", "p4", "2024-02-01 00:00:00"),
        *((n, "", "") for n in ("", "a", "short")),
    ]


def test_directory_history_appends_files_in_order_and_remains_a_directory(spark, path):
    path.mkdir()
    for name, flair in (("zz~top.csv", 8), ("a.csv", 7)):
        (path / name).write_text(f"{HEADER}\n{TEN_AM},{flair}\n")
    original_inodes = {file: file.stat().st_ino for file in path.iterdir()}
    for hours in (["12:00", "10:00", "11:00"], [], ["09:00", "12:00"]):
        CsvHistory(spark, str(path)).append(new_scores(spark, *hours))
    assert all(file.stat().st_ino == inode for file, inode in original_inodes.items())
    history_df = read_history(spark, str(path)).orderBy("seq")
    assert collect_column(history_df, "flair") == [7, 8, 0, 1, 2, 0, 1]

    analysis.clean_history(spark, str(path))
    assert [row["flair"] for row in read_csv_rows(path)] == ["0.0", "7", "2.0", "0.0"]
    (path / "stray.csv").write_text(f"flair,timestamp\n1,{TEN_AM}\n")
    with pytest.raises(
        ValueError, match="stray.csv is not the header of the first file"
    ):
        read_history(spark, str(path))


@pytest.mark.parametrize("name", ["scores.csv", "scores.csv/", "touched.csv"])
def test_empty_history_has_header(spark, tmp_path, name):
    (tmp_path / "touched.csv").touch()
    CsvHistory(spark, f"{tmp_path}/{name}").append(new_scores(spark))
    assert (tmp_path / name).is_dir() == name.endswith("/")
    assert CsvHistory(spark, str(tmp_path / name)).columns() == tuple(SCORES.names)
    assert read_history(spark, str(tmp_path / name)).isEmpty()


@pytest.mark.parametrize(("suffix", "codec"), [("gz", gzip), ("bz2", bz2)])
def test_compressed_history_remains_a_single_compressed_file(
    spark, tmp_path, suffix, codec
):
    path = tmp_path / f"scores.csv.{suffix}"
    path.write_bytes(codec.compress(f"{HEADER}\n{TEN_AM},5".encode()))
    CsvHistory(spark, str(path)).append(
        new_scores(spark, "09:00", "10:00"), clean_by="time"
    )
    expected = f"{HEADER}\n2024-01-02 09:00:00,0.0,{METRICS}\n{TEN_AM},5\n"
    assert codec.decompress(path.read_bytes()).decode() == expected


def test_remote_history_remains_a_single_file(spark, path, remote):
    path.write_text(f"{HEADER}\n{TEN_AM},5")
    appended = f"2024-01-02 09:00:00,0.0,{METRICS}"
    CsvHistory(spark, f"{remote}/scores.csv").append(new_scores(spark, "09:00"))
    assert path.read_text() == f"{HEADER}\n{TEN_AM},5\n{appended}\n"
    analysis.clean_history(spark, f"{remote}/scores.csv")
    assert path.read_text() == f"{HEADER}\n{appended}\n{TEN_AM},5\n"


def test_appends_in_place_when_filesystem_supports_append(
    spark, path, appending_remote
):
    path.write_text(f"{HEADER}\n{TEN_AM},5")
    inode = path.stat().st_ino
    CsvHistory(spark, f"{appending_remote}/scores.csv").append(
        new_scores(spark, "09:00")
    )
    assert (
        path.read_text() == f"{HEADER}\n{TEN_AM},5\n2024-01-02 09:00:00,0.0,{METRICS}\n"
    )
    assert path.stat().st_ino == inode and not list_previous_versions(path)


def test_concurrent_write_aborts_rewrite_without_data_loss(spark, path, monkeypatch):
    content = f"timestamp\n{TEN_AM}\n{TEN_AM}\n"
    clean_records = csv_history.clean_records
    path.write_text(content)

    def clean_with_concurrent_write(*args):
        path.write_text(f"{content}2024-01-03\n")
        return clean_records(*args)

    monkeypatch.setattr(csv_history, "clean_records", clean_with_concurrent_write)
    with pytest.raises(OSError, match="Another program wrote"):
        analysis.clean_history(spark, str(path))
    assert read_history(spark, str(path)).count() == 3


@pytest.mark.parametrize("header", [HEADER, "timestamp,flair"])
def test_analysis_rewrites_csv_once_and_counts_all_timestamps(
    spark, scorer, path, tmp_path, header
):
    (tmp_path / "posts.csv").write_text(INCOMING_POSTS_CSV)
    path.write_text(
        f"{header}\n2024-01-02T10:00:00,1\n{TEN_AM}.5,1\n2024-01-02 12:00:01+02:00,1\n"
    )
    paths = f"{tmp_path}/posts.csv", str(path), f"{tmp_path}/buckets"
    series_df = analysis.run_analysis(spark, *paths, scorer)
    assert collect_rows(series_df.orderBy("bucket").select("flair_count")) == [
        (3,),
        (1,),
    ]
    assert path.is_file() and len(list_previous_versions(path)) == 1


def test_glob_characters_and_hidden_file_names_cause_no_data_loss(spark, tmp_path):
    content = f"timestamp\n{TEN_AM}\n"
    directory = tmp_path / "run [1] {a,b}"
    directory.mkdir()
    for name in ("scores[1].csv", "_scores.csv"):
        (directory / name).write_text(f"{content}{TEN_AM}\n")
    analysis.clean_history(spark, f"{directory}/scores[1].csv")
    assert (directory / "scores[1].csv").read_text() == content
    with pytest.raises(ValueError, match="_scores.csv for a hidden file"):
        analysis.clean_history(spark, f"{directory}/_scores.csv")


def test_single_file_csv_outputs_are_readable_by_pandas(spark, scorer, tmp_path):
    rows = [
        make_archive_row(day, f"p{day}", f"2024-01-0{day}", title='"good",\nsaid')
        for day in (1, 2)
    ]
    archive = write_table(tmp_path / "archive.parquet", ARCHIVE, rows)
    posts_path, scores_path, buckets_path = (
        f"{tmp_path}/{name}.csv" for name in ("posts", "scores", "buckets")
    )
    collect.collect(spark, archive, posts_path, community="pottery", end="2024-01-03")
    analysis.run_analysis(spark, posts_path, scores_path, buckets_path, scorer)
    tables = [pd.read_csv(path) for path in (posts_path, scores_path, buckets_path)]
    assert [list(table) for table in tables] == [
        POSTS.names,
        SCORES.names,
        BUCKETS.names,
    ]
    assert [*map(len, tables)] == [2, 2, 25] and set(tables[0]["title"]) == {
        rows[0]["title"]
    }


def test_csv_is_repaired_and_extended_from_archive(spark, scorer, path, tmp_path):
    rows = [make_archive_row(day, f"p{day}", f"2024-01-0{day}") for day in (1, 2, 3)]
    archive = write_table(tmp_path / "archive.parquet", ARCHIVE, rows)
    record_template = 'p2,2024-01-02T00:00,{},.5,"1",0,0,1e0,0'
    valid_record = "p1,2024-01-01,1,0,0,0,0,1,0"
    path.write_text(
        "\n".join([f"id,{HEADER}", record_template.format("nan"), valid_record])
    )
    rescoring.repair_scores(spark, archive, str(path), scorer)
    repaired_record = record_template.format(reference_scores("good day")[0])
    assert path.read_text().splitlines() == [
        f"id,{HEADER}",
        repaired_record,
        valid_record,
    ]

    rescoring.score_unknown_posts(spark, archive, str(path), scorer)
    actual = [(row["id"], row["community"]) for row in read_csv_rows(path)]
    assert actual == [("p2", ""), ("p1", ""), ("p3", "pottery")]


def test_redelivered_file_does_not_duplicate_quarantined_records(
    spark, scorer, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def score_and_read_quarantine():
        analysis.score_post_files(spark, str(input_dir), f"{tmp_path}/history", scorer)
        rows = read_all_writes(tmp_path / "history_quarantine")
        return sorted((Path(row["file"]).name, row["raw"]) for row in rows)

    (input_dir / "a.csv").write_text(INCOMING_POSTS_CSV)
    (input_dir / "b.csv").write_text(INCOMING_POSTS_CSV.replace("cut short", "torn"))
    initial_rows = score_and_read_quarantine()
    assert initial_rows == [("a.csv", "cut short"), ("b.csv", "torn")]

    os.utime(input_dir / "b.csv", (1, 1))
    (input_dir / "copy of a.csv").write_text(INCOMING_POSTS_CSV)
    assert score_and_read_quarantine() == initial_rows

    (input_dir / "a.csv").write_text(f"{INCOMING_POSTS_CSV}grown\n")
    (input_dir / "c.csv").write_text(INCOMING_POSTS_CSV.replace("good", "other"))
    assert score_and_read_quarantine() == sorted(
        [*initial_rows, ("a.csv", "grown"), ("c.csv", "cut short")]
    )
