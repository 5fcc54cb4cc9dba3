"""Tests for reading and writing CSV and JSON. All malformed files are synthetic."""

import csv
import gzip
import io
import os

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import at, create_df, write_table
from tests.comparing import assert_same_rows, collect_column, collect_rows
from threadmood.schemas import LISTING_LINES, POST_FILES, POSTS
from threadmood.sources import inputs
from threadmood.sources.commits import swap_in
from threadmood.sources.csv_text import (
    select_valid_rows,
    parse_post_files,
    select_rejected_rows,
)
from threadmood.sources.listings import parse_listing_lines
from threadmood.sources.loose_files import read_csv
from threadmood.sources.outputs import write_csv, write_parquet

NOON = "2024-01-01 12:00:00"
HEADER = "title,selftext,publish_date\n"

_FIELD = st.lists(
    st.sampled_from([*'",\\\n\r\t #é🙂\0\u2028', "NA", "null", '""']), max_size=5
)
_RECORDS = st.lists(st.tuples(*[_FIELD.map("".join)] * 2), min_size=150, max_size=200)


def parse(spark, content):
    return parse_post_files(
        create_df(spark, POST_FILES, [{"file_id": 1, "content": content}])
    )


@given(_RECORDS)
def test_csv_round_trips_with_spark_and_python_readers(
    spark, tmp_path_factory, records
):
    output_dir = tmp_path_factory.mktemp("csv")
    rows = [
        {"id": post_id, "title": title, "publish_date": at(NOON)}
        for post_id, title in records
    ]
    write_csv(create_df(spark, POSTS, rows), str(output_dir))

    actual_df = read_csv(spark, str(output_dir), POSTS).select(
        "id", "title", "publish_date"
    )
    assert_same_rows(actual_df, [(a or None, b or None, at(NOON)) for a, b in records])
    parts = (
        io.StringIO(part.read_bytes().decode(), newline="")
        for part in output_dir.glob("*.csv")
    )
    assert_same_rows(
        [(r["id"], r["title"]) for p in parts for r in csv.DictReader(p)], records
    )


@given(_RECORDS, st.sampled_from(["\n", "\r\n"]))
def test_parses_python_csv_writer_output(spark, records, line_terminator):
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerows(
        [("selftext", "publish_date", "title"), *((a, NOON, b) for a, b in records)]
    )
    parsed_df = select_valid_rows(parse(spark, buffer.getvalue())).select(
        "record_no", "selftext", "title"
    )
    assert_same_rows(
        parsed_df, [(n, a or None, b or None) for n, (a, b) in enumerate(records, 1)]
    )


def test_rejected_records_include_number_reason_and_raw_text(spark):
    content = (
        f'{HEADER}a,b\n\n5" nail,b,{NOON}\na,b,2024-02-30 10:00:00\na,"open\nb,{NOON}'
    )
    parsed_df = parse(spark, content)
    assert collect_rows(select_valid_rows(parsed_df).select("record_no", "title")) == [
        (2, '5" nail')
    ]
    assert collect_rows(
        select_rejected_rows(parsed_df).select("record_no", "reason", "raw")
    ) == [
        (1, "field_count", "a,b"),
        (3, "bad_publish_date", "a,b,2024-02-30 10:00:00"),
        (4, "open_quote", f'a,"open\nb,{NOON}'),
    ]


@pytest.mark.parametrize("records", [[None], ["title,publish_date", f"a,{NOON}"]])
def test_missing_required_column_rejects_entire_file(spark, records):
    parsed_df = parse(spark, "\n".join(filter(None, records))).select(
        "record_no", "reason", "raw"
    )
    assert collect_rows(parsed_df) == [
        (n, "missing_columns", raw) for n, raw in enumerate(records)
    ]


def test_parses_large_quoted_field(spark):
    body = 'say "hi",\n' * 100_000
    escaped = body.replace('"', '""')
    assert collect_column(
        parse(spark, f'{HEADER}a,"{escaped}",{NOON}'), "selftext"
    ) == [body]


def test_csv_files_are_numbered_by_mtime_and_use_their_own_header(spark, tmp_path):
    (tmp_path / "a newer.csv").write_text(
        f"publish_date,selftext,title\n{NOON},b,second\n"
    )
    (tmp_path / "b.csv").write_text(f"{HEADER}first,b,{NOON}\n")
    os.utime(tmp_path / "b.csv", (1, 1))
    records_df = inputs.read_post_records(spark, str(tmp_path))
    assert_same_rows(
        records_df.select("file_id", "title"), [(1, "first"), (2, "second")]
    )


def test_reads_score_files_with_different_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"flair,timestamp\n0.5,{NOON}\n")
    (tmp_path / "b.csv").write_text(f"timestamp,vader_pos\r\n{NOON},nan\r\n{NOON}\r\n")
    lines_df = inputs.read_score_lines(spark, str(tmp_path)).select(
        "line_no", "flair", "reason"
    )
    assert_same_rows(
        lines_df, [(2, 0.5, None), (2, None, None), (3, None, "field_count")]
    )


EDGE_CASE_POSTS = [
    f'{HEADER}"say ""hi""","b\n\n"",\nc",{NOON}\nshort\n\nlate,b,never\n5" nail,b,{NOON}\n'
    * 9,
    f'\r\npublish_date,"ti\ntle",title,selftext\r\n{NOON},,"a\r\nb"c,"d\re"\r\n\r\n',
    f'publish_date,title,selftext\n{NOON},a,"open\n{NOON},swallowed,b',
    f'title,publish_date\n"a\nb",{NOON}\n',
]
EDGE_CASE_SCORES = [
    f"flair,timestamp\n0.5,{NOON}\n\nnan,never\nshort\n" * 9,
    f'timestamp,vader_pos\r\n{NOON},1\r\n\r\n"a\rb,2',
]


@pytest.mark.parametrize("storage", ["whole", "split", "gzipped"])
@pytest.mark.parametrize(
    ("read", "contents"),
    [
        (inputs.read_post_records, EDGE_CASE_POSTS),
        (inputs.read_score_lines, EDGE_CASE_SCORES),
    ],
    ids=["posts", "scores"],
)
def test_rows_match_for_whole_split_and_gzipped_files(
    spark, tmp_path, setting, storage, read, contents
):
    rows = [
        {"file_id": file_id, "content": text}
        for file_id, text in enumerate(contents, 1)
    ]
    expected = collect_rows(
        read(spark, write_table(tmp_path / "files.parquet", POST_FILES, rows))
    )
    for file_id, content in enumerate(map(str.encode, contents), 1):
        is_gzipped = storage == "gzipped" and file_id != 2
        path = tmp_path / f"{9 - file_id}.csv{'.gz' * is_gzipped}"
        path.write_bytes(gzip.compress(content) if is_gzipped else content)
        os.utime(path, (file_id, file_id))
    if storage == "split":
        setting("spark.sql.files.openCostInBytes", "1")
        spark.conf.set("spark.sql.files.minPartitionNum", "40")
    try:
        assert_same_rows(read(spark, str(tmp_path)), expected)
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_large_file_is_read_and_scored_in_multiple_partitions(
    spark, tmp_path, scorer, setting
):
    setting("spark.sql.files.maxPartitionBytes", "50000")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "101")
    path = tmp_path / "posts.csv"
    path.write_text(
        HEADER + "".join(f'{n},"good\n\nday",{NOON}\n' for n in range(1, 5001))
    )
    records_df = inputs.read_post_records(spark, str(path))
    texts_df = records_df.selectExpr(
        "record_no", "title", "spark_partition_id() task", "selftext text"
    )
    rows = collect_rows(scorer.score(texts_df))
    assert sorted(row[:2] for row in rows) == [(n, str(n)) for n in range(1, 5001)]
    assert len({row[2] for row in rows}) > 3 and len({row[3:] for row in rows}) == 1


def test_scores_csv_preserves_line_order_across_partitions(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    path = tmp_path / "scores.csv"
    path.write_text("flair,timestamp\n" + "".join(f"{n},{NOON}\n" for n in range(300)))
    history_df = inputs.read_history(spark, str(path)).orderBy("seq")
    assert collect_column(history_df, "flair") == list(range(300))


def test_listing_lines_get_first_matching_status(spark):
    valid = '{"id": "a", "created_utc": 1}'
    malformed = [
        None,
        "",
        "null",
        "5",
        f"[{valid}]",
        valid[:-1],
        valid + "]",
        f"{valid},{valid}",
    ]
    malformed += [
        valid + ",null] junk",
        valid + ',{"id":"0"}] junk',
        valid[:-1] + ', "score": NaN}',
    ]
    cases = dict.fromkeys(
        [*malformed, valid + " x", valid.replace('"', "'")], "malformed"
    ) | {
        '{"media": {"id": "m"}, "created_utc": 1}': "no_id",
        '{"id": ""}': "no_id",
        '{"id": "a", "created_utc": "NaN"}': "no_time",
        '{"id": "a", "created_utc": 1e300}': "ok",
        ' {"created_utc": "1.5e9", "id": "a"} ': "ok",
    }
    lines_df = create_df(
        spark, LISTING_LINES, [{"payload": payload} for payload in cases]
    )
    assert collect_column(parse_listing_lines(lines_df), "status") == list(
        cases.values()
    )


def test_read_archive_accepts_jsonl_dumps(spark, tmp_path):
    line_template = '{{"id": "a", "created_utc": 1, "title": "{}", "score": "7"}}\n'
    (tmp_path / "1.jsonl").write_text(line_template.format("old") + "cut off\n")
    (tmp_path / "2.jsonl").write_text(line_template.format(r" néw"))
    archive_df = inputs.read_archive(spark, str(tmp_path)).orderBy("fetch_id")
    assert collect_rows(archive_df.select("title", "score")) == [
        ("old", 7),
        (" néw", 7),
    ]


def test_overwrite_replaces_previous_output_but_not_unrelated_files(spark, tmp_path):
    write_parquet(spark.range(5), str(tmp_path))
    assert write_parquet(spark.range(2), str(tmp_path)).count() == 2
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_failed_swap_rolls_back_to_previous_version(spark, tmp_path):
    path = tmp_path / "scores.csv"
    path.write_text("earlier")
    with pytest.raises(OSError):
        swap_in(spark, str(path), write=lambda staging_path: None)
    assert path.read_text() == "earlier"
