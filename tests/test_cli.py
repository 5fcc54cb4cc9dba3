"""Tests for the command-line interface."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from threadmood.cli import COMMANDS, build_parser, main


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([command, "--help"])
    assert f"usage: threadmood {command}" in capsys.readouterr().out


def test_parser_converts_option_types_and_omits_unset_options():
    parse = build_parser().parse_args
    assert parse(["bucketize", "in", "out", "--width", "15min"]).width == timedelta(
        minutes=15
    )
    assert parse(["collect", "in", "out", "--limit", "none"]).limit is None
    assert "limit" not in parse(["collect", "in", "out"])
    with pytest.raises(SystemExit):
        parse(["bucketize", "in", "out", "--width", "1 month"])


@pytest.mark.usefixtures("spark")
def test_collect_run_and_dashboard_end_to_end(tmp_path):
    # The posts are synthetic test data.
    bodies = [
        "I love it, the best release, thanks",
        "Terrible and useless, the worst crash",
    ]
    records = [
        {
            "id": str(n),
            "title": "Update",
            "selftext": body,
            "created_utc": n,
            "community": "python",
        }
        for n, body in enumerate(bodies)
    ]
    (tmp_path / "dump.jsonl").write_text("\n".join(map(json.dumps, records)))
    dump, posts, history, buckets, dashboard = (
        str(tmp_path / name)
        for name in ("dump.jsonl", "posts", "history", "buckets", "dashboard")
    )
    main(["collect", dump, posts, "--community", "python", "--end", "1970-01-02"])
    main(["run", posts, history, buckets])
    main(["dashboard", history, dashboard])
    emotions = pq.read_table(f"{dashboard}/emotion_distribution")["emotion"].to_pylist()
    assert emotions == ["Very Negative", "Very Positive"]


@pytest.mark.usefixtures("spark")
def test_score_exits_on_invalid_model_folder(tmp_path):
    with pytest.raises(SystemExit, match="No model"):
        main(
            [
                "score",
                "posts.csv",
                str(tmp_path / "history"),
                "--word-lists",
                str(tmp_path),
            ]
        )


@pytest.mark.usefixtures("spark")
def test_named_query_writes_to_output_path(sample_dir, tmp_path):
    main(["query", "extreme_posts", sample_dir, "--output-path", str(tmp_path)])
    assert pq.read_table(tmp_path).num_rows == 6
