"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from threadmood.operators.history import filter_time_range
from threadmood.operators.posts import select_posts
from threadmood.operators.requests import get_requested_posts
from threadmood.operators.series import compute_bucket_stats, pooled_aggregates
from threadmood.operators.tracing import get_scorable_posts
from threadmood.plans.analysis import extract_record_texts
from threadmood.plans.buckets import read_community_buckets, write_community_buckets
from threadmood.plans.ingest import load_listings
from threadmood.plans.rescoring import find_unscored_posts
from threadmood.queries import (
    communities,
    content,
    dashboard,
    history,
    models,
    scoring,
    series,
)
from threadmood.queries.dataset import Dataset
from threadmood.runtime import materialize
from threadmood.schemas import COMMUNITY_BUCKETS
from threadmood.sources.csv_history import CsvHistory, clean_records
from threadmood.sources.csv_text import (
    select_valid_rows,
    parse_post_files,
    parse_score_files,
)
from threadmood.sources.inputs import open_stored_history
from threadmood.sources.listings import select_valid_lines, parse_listing_lines
from threadmood.sources.stored import StoredTable
from threadmood.streaming.incremental import merge_partial_aggregates

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_LIMIT = 8000


@pytest.fixture
def data(spark, sample_dir):
    return Dataset(spark, sample_dir)


@pytest.fixture
def plan_of(capsys, setting):
    """Return a function that captures a DataFrame's plan with auto-broadcast and AQE disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.maxMetadataStringLength", "2000")

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        communities.community_ranking,
        communities.request_sentiment_summary,
        content.engagement_by_emotion,
        content.approx_frequent_words,
        content.keyword_sentiment_trend,
        dashboard.emotion_distribution,
        dashboard.local_weekday_heatmap,
        models.model_accuracy,
        scoring.scores_project,
        series.bucket_zero_fill,
    ],
)
def test_plans_have_no_cross_join_python_udf_or_global_window(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*SinglePartition", plan)


def test_duplicates_are_dropped_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(history.dedup_timestamp(spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning\(timestamp.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_scoring_adds_no_shuffle_of_posts_or_tokens(data, plan_of):
    posts_plan, vocab_plan = plan_of(data.scorer().score(data.texts())).split(
        "BroadcastExchange"
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", posts_plan) == ["id"]
    assert "submissions" not in vocab_plan


def test_joining_posts_to_scores_reuses_their_partitioning(data, plan_of):
    plan = plan_of(data.scored_posts().select("author", "flair"))
    assert plan.count("Exchange") == 2
    assert "selftext" not in plan and "tb_polarity" not in plan


def test_community_and_date_filters_are_pushed_down_to_text_scan(data, plan_of):
    archive = data.table("submissions")
    plan = plan_of(
        select_posts(archive, community="python", start="2024-03-25", limit=5)
    )
    (text_scan,) = [
        line for line in plan.splitlines() if "FileScan" in line and "selftext" in line
    ]
    assert "EqualTo(community,python)" in text_scan
    assert "GreaterThanOrEqual(created_utc" in text_scan
    assert "TakeOrderedAndProject" in plan


def test_date_filter_prunes_archive_partitions(spark, data, plan_of, tmp_path):
    paths = str(tmp_path / "archive"), str(tmp_path / "quarantine")
    archive, _ = load_listings(spark, data.path("listing_lines"), *paths)
    plan = plan_of(select_posts(archive, start="2024-03-25"))
    assert re.search(r"PartitionFilters: \[.*\(posted_on#\d+ >= 2024-03-25\)\]", plan)


def test_community_filter_prunes_partitions_and_row_groups(
    spark, data, plan_of, tmp_path
):
    write_community_buckets(spark, data.path("score_history"), str(tmp_path), "1 day")
    plan = plan_of(read_community_buckets(spark, str(tmp_path), "python"))
    assert re.search(r"PartitionFilters: \[.*\(shard#\d+ = \d+\)\]", plan)
    assert "EqualTo(community,python)" in plan


def get_operators_before_shuffle(plan, scan_marker):
    """Return the plan operators from the matching scan up to and including its first exchange."""
    lines = [
        (re.search(r"[*\w]", line).start(), line)
        for line in plan.strip().splitlines()[1:]
    ]
    (scan_index,) = [
        n
        for n, (_, line) in enumerate(lines)
        if "FileScan" in line and scan_marker in line
    ]
    operators, depth = [], lines[scan_index][0] + 1
    for indent, line in lines[scan_index::-1]:
        if indent < depth:
            operators, depth = [*operators, line], indent
            if "Exchange" in line:
                break
    return "\n".join(operators)


def test_text_is_shuffled_only_for_unscored_posts(data, plan_of):
    plan = plan_of(
        find_unscored_posts(data.table("submissions"), data.table("score_history"))
    )
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", get_operators_before_shuffle(plan, "selftext")
    )


def test_text_is_shuffled_only_for_requested_posts(data, plan_of):
    plan = plan_of(
        get_requested_posts(data.table("submissions"), data.table("collect_requests"))
    )
    assert re.search(
        r"HashJoin \[xxhash64\(id.*LeftSemi",
        get_operators_before_shuffle(plan, "selftext"),
    )


def test_read_after_upsert_pushes_down_time_filter_without_shuffling_base(
    spark, data, plan_of
):
    table = open_stored_history(spark, data.working_history())
    table.upsert(table.read().where("seq < 10"))
    filtered = filter_time_range(table.read(), "2024-02-01", "2024-02-02")
    operators = get_operators_before_shuffle(plan_of(filtered), "-replace-")
    assert "GreaterThanOrEqual(timestamp" in operators and "Exchange" not in operators


def test_late_row_merges_only_matching_key(spark, data, plan_of, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), COMMUNITY_BUCKETS, key=["community", "bucket"]
    )
    table.replace(compute_bucket_stats(data.scores(), by=["community"]))
    late_df = materialize(table.read().orderBy("bucket").limit(1))
    merged = merge_partial_aggregates(table, late_df, "bucket", pooled_aggregates())
    operators = get_operators_before_shuffle(plan_of(merged), "-replace-")
    assert re.search("BroadcastHashJoin.*LeftSemi", operators) and merged.count() == 1


def test_listing_json_is_parsed_once(data, plan_of):
    valid_df = select_valid_lines(parse_listing_lines(data.table("listing_lines")))
    assert plan_of(valid_df).count("from_json") == 1


def test_csv_cleaning_shuffles_only_to_deduplicate_and_sort(
    spark, data, plan_of, tmp_path
):
    csv_history = CsvHistory(spark, f"{tmp_path}/scores.csv")
    csv_history.replace(data.scores())
    cleaned = clean_records(csv_history.file.records()).rows
    plan = plan_of(cleaned)
    assert re.findall(r"\bExchange (\w+)", plan) == [
        "rangepartitioning",
        "hashpartitioning",
    ]
    assert re.search(
        r"Exchange hashpartitioning\(timestamp.*\n.*WindowGroupLimit.*Partial", plan
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(cleaned, "codegen"))
    assert max(map(int, method_sizes)) < JIT_LIMIT


def test_score_tracing_does_not_shuffle_text_columns(data, plan_of):
    plan = plan_of(get_scorable_posts(data.table("submissions")), "formatted")
    (shuffle_input,) = re.findall(r"\) Exchange\nInput .*", plan)
    assert "selftext" not in shuffle_input and "title" not in shuffle_input


def test_generated_methods_stay_below_jit_limit(data, plan_of):
    records = parse_post_files(data.table("post_files"))
    scorer = data.scorer()
    for df in (
        records,
        parse_score_files(data.table("score_files")),
        parse_listing_lines(data.table("listing_lines")),
        scorer.score(data.texts()),
        scorer.score(extract_record_texts(select_valid_rows(records))),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert max(map(int, method_sizes)) < JIT_LIMIT
