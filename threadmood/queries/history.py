"""Queries that build, clean, merge, repair and validate the score history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.functions.times import instant
from threadmood.operators.history import first_scores, sort_by_time
from threadmood.operators.ranking import with_rank
from threadmood.plans import analysis, merge, rescoring, tracing
from threadmood.plans.backfill import Backfill, split_into_runs
from threadmood.plans.validation import validate_history
from threadmood.queries import shared_sql as sql
from threadmood.queries.dataset import Dataset
from threadmood.queries.imports import (
    POST_RECORDS_SQL,
    POSTS_CSV_READ_SQL,
    SCORE_FILES_UNION_SQL,
)
from threadmood.schemas import HISTORY, LISTING, MODEL_METRICS, SCORES
from threadmood.sources.csv_history import CsvHistory
from threadmood.sources.csv_text import select_valid_rows, parse_score_files
from threadmood.sources.inputs import read_history, open_stored_history
from threadmood.sources.outputs import write_parquet

BACKFILL_BOUNDARIES = ("2024-02-01", "2024-03-01")
SECOND_BATCH_FROM = "2024-03-01"

_FIRST_OF_TIMESTAMP = f"""(
    FROM {sql.SCORES} QUALIFY row_number() OVER (PARTITION BY timestamp ORDER BY seq) = 1)"""


def sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the post CSV files with all three models and append the scores to a new history."""
    dataset = Dataset(spark, data_dir)
    files_path = dataset.path("post_files")
    history_path = dataset.output("history")
    appended_df = analysis.score_post_files(
        spark, files_path, history_path, dataset.scorer()
    )
    return appended_df.select("file_id", "record_no", "id", *SCORES.names)


SENTIMENT_REPORT_SQL = f"""
SELECT file_id, record_no, id, publish_date AS timestamp, {sql.METRIC_COLUMNS}
FROM {sql.scored(sql.texts_sql(f"(SELECT * EXCLUDE (flair) FROM ({POSTS_CSV_READ_SQL}))"))}"""


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records quarantined by scoring, once each even though files are delivered twice."""
    dataset = Dataset(spark, data_dir)
    history_path = dataset.output("history")
    quarantine_path = dataset.output("quarantine")
    scorer = dataset.scorer()
    for _ in range(2):
        analysis.score_post_files(
            spark, dataset.path("post_files"), history_path, scorer, quarantine_path
        )
    return analysis.read_quarantine(spark, quarantine_path).drop("file", "contents")


QUARANTINED_RECORDS_SQL = f"""
WITH records AS ({POST_RECORDS_SQL}),
headers AS (
    SELECT file_id, len(quoted) AS width, list_has_all(
        [trim(name, '"') FOR name IN quoted], ['title', 'selftext', 'publish_date']) AS usable
    FROM records WHERE record_no = 0)
SELECT file_id, community, coalesce(record_no, 0) AS record_no, CASE
    WHEN usable IS NOT TRUE THEN 'missing_columns'
    WHEN regexp_full_match(quoted[-1], '"(?:[^"]|"")*') THEN 'open_quote'
    WHEN len(quoted) <> width THEN 'field_count' ELSE 'bad_publish_date' END AS reason, raw
FROM post_files LEFT JOIN records USING (file_id) LEFT JOIN headers USING (file_id)
ANTI JOIN ({POSTS_CSV_READ_SQL}) USING (file_id, record_no)
WHERE record_no > 0 OR usable IS NOT TRUE"""


def sentiment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis: score the post files, merge, clean and rebuild the hourly series."""
    dataset = Dataset(spark, data_dir)
    files_path = dataset.path("post_files")
    buckets_path = dataset.output("buckets")
    return analysis.run_analysis(
        spark, files_path, dataset.working_history(), buckets_path, dataset.scorer()
    )


_HISTORY_AFTER_RUN = f"""(
    FROM (FROM {sql.SCORES} UNION ALL BY NAME ({SENTIMENT_REPORT_SQL}))
    QUALIFY row_number() OVER (
        PARTITION BY timestamp ORDER BY seq NULLS LAST, file_id, record_no) = 1)"""
SENTIMENT_RUN_SQL = f"FROM {sql.series_sql(_HISTORY_AFTER_RUN)}"


def csv_history_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis against a CSV history for two batches of files, then replay the second."""
    dataset = Dataset(spark, data_dir)
    history_path = f"{dataset.output('history')}/scores.csv"
    buckets_path = dataset.output("buckets")
    scores_df = select_valid_rows(parse_score_files(dataset.table("score_files")))
    CsvHistory(spark, history_path).replace(scores_df.orderBy("file_id", "line_no"))

    files_df = dataset.table("post_files")
    first_path = dataset.output("early")
    second_path = dataset.output("late")
    is_first_batch = F.coalesce(
        F.col("written_at") < instant(SECOND_BATCH_FROM), F.lit(False)
    )
    write_parquet(files_df.filter(is_first_batch), first_path)
    write_parquet(files_df.filter(~is_first_batch), second_path)
    scorer = dataset.scorer()
    for batch_path in (first_path, second_path, second_path):
        analysis.run_analysis(spark, batch_path, history_path, buckets_path, scorer)
    return read_history(spark, history_path).select(
        F.col("seq").alias("position"), *SCORES.names
    )


CSV_HISTORY_RUN_SQL = f"""
WITH log AS (
    SELECT 0 AS run, line_no AS record_no, * FROM ({SCORE_FILES_UNION_SQL})
    UNION ALL BY NAME
    SELECT if(written_at < '{SECOND_BATCH_FROM}', 1, 2) AS run, report.*
    FROM ({SENTIMENT_REPORT_SQL}) AS report JOIN post_files USING (file_id))
SELECT row_number() OVER (ORDER BY timestamp NULLS LAST) AS position, timestamp,
       {sql.METRIC_COLUMNS}
FROM (FROM log
      QUALIFY row_number() OVER (PARTITION BY timestamp ORDER BY run, file_id, record_no) = 1)"""


def sentiment_runs_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a history in three runs, resuming the interrupted second and replaying the third."""
    dataset = Dataset(spark, data_dir)
    paths = (
        dataset.path("submissions"),
        dataset.output("history"),
        dataset.output("buckets"),
    )
    scorer = dataset.scorer()
    first_run, second_run, third_run = split_into_runs(*BACKFILL_BOUNDARIES)

    interrupted_backfill = Backfill(spark, *paths, scorer)
    interrupted_backfill.complete(first_run)
    interrupted_backfill.append(second_run)

    resumed_backfill = Backfill(spark, *paths, scorer)
    for run in (second_run, third_run, third_run):
        resumed_backfill.complete(run)
    run_no = F.col("run_id").cast("int").alias("run_no")
    return resumed_backfill.history.read().select(
        "timestamp", run_no, "id", *SCORES.names[1:]
    )


_POSTS_OF_RUNS = f"""(
    SELECT *, 1 + (fetched_at >= '{BACKFILL_BOUNDARIES[0]}')::INTEGER
                + (fetched_at >= '{BACKFILL_BOUNDARIES[1]}')::INTEGER AS run_no
    FROM {sql.FETCHES}
    QUALIFY row_number() OVER (PARTITION BY run_no, id ORDER BY fetch_id DESC) = 1)"""
SENTIMENT_RUNS_RESUME_SQL = f"""
SELECT timestamp, run_no, id, {sql.METRIC_COLUMNS} FROM {sql.scored(sql.texts_sql(_POSTS_OF_RUNS))}
QUALIFY row_number() OVER (PARTITION BY timestamp ORDER BY run_no, id) = 1"""


def scores_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the score files to a copy of the history as a new run and return the updated copy."""
    dataset = Dataset(spark, data_dir)
    history = open_stored_history(spark, dataset.working_history())
    scores_df = select_valid_rows(parse_score_files(dataset.table("score_files")))
    analysis.append_scores(history, scores_df, ["file_id", "line_no"])
    return history.read().select("run_id", "community", *SCORES.names)


SCORES_APPEND_SQL = f"""
SELECT run_id, community, timestamp, {sql.METRIC_COLUMNS} FROM score_history
UNION ALL
SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM score_history), community, timestamp,
       {sql.METRIC_COLUMNS}
FROM ({SCORE_FILES_UNION_SQL})"""


def scores_csv_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the post files, append the scores to a CSV copy of the history and read it back."""
    dataset = Dataset(spark, data_dir)
    history_path = f"{dataset.output('history')}/scores.csv"
    CsvHistory(spark, history_path).replace(dataset.scores().orderBy("seq"))
    analysis.score_post_files(
        spark, dataset.path("post_files"), history_path, dataset.scorer()
    )
    return read_history(spark, history_path).select(
        F.col("seq").alias("position"), *SCORES.names
    )


SCORES_CSV_APPEND_SQL = f"""
SELECT row_number() OVER (ORDER BY seq NULLS LAST, file_id, record_no) AS position, timestamp,
       {sql.METRIC_COLUMNS}
FROM (FROM {sql.SCORES} UNION ALL BY NAME ({SENTIMENT_REPORT_SQL}))"""


def csv_folder_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append monthly batches to a CSV directory, cleaning only the files each batch affects."""
    dataset = Dataset(spark, data_dir)
    history = CsvHistory(spark, f"{dataset.output('history')}/scores.csv/", ["id"])
    batch_col = sum(
        (F.col("timestamp") >= instant(boundary)).cast("int")
        for boundary in BACKFILL_BOUNDARIES
    )
    scores_df = dataset.scores().withColumn(
        "batch", F.coalesce(batch_col, F.lit(len(BACKFILL_BOUNDARIES)))
    )
    for batch_id in range(len(BACKFILL_BOUNDARIES) + 1):
        history.append(scores_df.filter(F.col("batch") == batch_id), clean_by="time")
    ranked_df = with_rank(history.read(), [], ["seq"])
    return ranked_df.select(F.col("place").alias("position"), "id", *SCORES.names)


CSV_FOLDER_UPDATE_SQL = f"""
SELECT row_number() OVER (ORDER BY timestamp NULLS LAST) AS position, nullif(id, '') AS id,
       timestamp, {sql.METRIC_COLUMNS}
FROM {_FIRST_OF_TIMESTAMP}"""


def clean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and sort a copy of the history in place by timestamp, keeping the first row."""
    cleaned_df = analysis.clean_history(
        spark, Dataset(spark, data_dir).working_history()
    )
    return cleaned_df.select("seq", "run_id", "id", *SCORES.names)


CLEAN_REPORT_SQL = f"""
SELECT seq, run_id, id, timestamp, {sql.METRIC_COLUMNS} FROM {_FIRST_OF_TIMESTAMP}"""


def scores_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned history to a scores CSV and read it back."""
    dataset = Dataset(spark, data_dir)
    output_path = f"{dataset.output('cleaned')}/scores.csv"
    return analysis.clean_history(
        spark, dataset.path("score_history"), output_path
    ).select(*SCORES.names)


SCORES_REWRITE_SQL = (
    f"SELECT timestamp, {sql.METRIC_COLUMNS} FROM {_FIRST_OF_TIMESTAMP}"
)


def dedup_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history, keeping the first row for each timestamp."""
    return first_scores(Dataset(spark, data_dir).scores())


DEDUP_TIMESTAMP_SQL = (
    f"SELECT {sql.each('{0}', HISTORY.names)} FROM {_FIRST_OF_TIMESTAMP}"
)


def scores_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the history by ascending timestamp, nulls last."""
    return sort_by_time(Dataset(spark, data_dir).scores())


SCORES_SORT_SQL = f"""
SELECT {sql.each("{0}", HISTORY.names)} FROM {sql.SCORES} ORDER BY timestamp NULLS LAST, seq"""


def score_history_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history into validated and quarantined rows and return each row's status."""
    dataset = Dataset(spark, data_dir)
    validated_path = dataset.output("checked")
    quarantine_path = dataset.output("quarantine")
    status_df = validate_history(
        spark, dataset.path("score_history"), validated_path, quarantine_path
    )
    return status_df.select("seq", "run_id", "status")


SCORE_HISTORY_VALIDATE_SQL = f"""
SELECT seq, run_id, CASE
    WHEN timestamp IS NULL THEN 'no_timestamp'
    WHEN greatest({sql.each("abs({0})")}) > 1
      OR least(tb_subjectivity, vader_pos, vader_neg, vader_neu) < 0 THEN 'out_of_range'
    WHEN abs(vader_pos + vader_neg + vader_neu - 1) > 0.0015 THEN 'bad_shares'
    WHEN list_count([{sql.METRIC_COLUMNS}]) < 7 THEN 'incomplete' ELSE 'ok' END AS status
FROM (SELECT * REPLACE ({sql.each("if(isnan({0}), NULL, {0}) AS {0}")}) FROM score_history)"""


def posts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches of fetches into a table of current posts, then replay the first."""
    dataset = Dataset(spark, data_dir)
    archive_df = dataset.table("submissions")
    posts_path = dataset.output("posts")
    is_first_batch = F.col("fetched_at") < instant(SECOND_BATCH_FROM)
    for batch_filter in (is_first_batch, ~is_first_batch, is_first_batch):
        posts_df = merge.merge_posts(spark, archive_df.filter(batch_filter), posts_path)
    content_cols = [name for name in LISTING.names if name not in ("id", "community")]
    return posts_df.select(
        "id", "fetch_id", "community", *content_cols, "fetched_at", "first_fetched_at"
    )


POSTS_UPSERT_SQL = f"""
SELECT id, fetch_id, community, title, selftext, url, author, score, created_utc, num_comments,
       permalink, link_flair_text, fetched_at,
       min(fetched_at) OVER (PARTITION BY id) AS first_fetched_at
FROM {sql.FETCHES} QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_id DESC) = 1"""


def score_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two batches of runs into a history keyed by post, then replay the second."""
    dataset = Dataset(spark, data_dir)
    scores_df = dataset.table("score_history")
    history_path = dataset.output("history")
    is_first_batch = F.col("scored_at") < instant(SECOND_BATCH_FROM)
    for batch_filter in (is_first_batch, ~is_first_batch, ~is_first_batch):
        history_df = merge.merge_scores(
            spark, scores_df.filter(batch_filter), history_path
        )
    return history_df.select("seq", "run_id", "community", "id", *SCORES.names)


SCORE_HISTORY_MERGE_SQL = f"""
SELECT seq, run_id, community, id, timestamp, {sql.METRIC_COLUMNS} FROM {sql.SCORES}
QUALIFY 1 = if(id IS NULL, row_number() OVER (PARTITION BY id, community, timestamp ORDER BY seq),
               row_number() OVER (PARTITION BY id ORDER BY seq))"""


def score_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score archived posts missing from the history and append the scores to a copy of it."""
    dataset = Dataset(spark, data_dir)
    archive_path = dataset.path("submissions")
    history_path = dataset.working_history()
    appended_df = rescoring.score_unknown_posts(
        spark, archive_path, history_path, dataset.scorer()
    )
    return appended_df.select("id", "community", *SCORES.names)


SCORE_NEW_POSTS_SQL = f"""
SELECT id, community, timestamp, {sql.METRIC_COLUMNS}
FROM {sql.scored(f"(FROM {sql.TEXTS} ANTI JOIN score_history USING (id))")}"""


def score_repair_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute failed models' metrics in a copy of the history and return the affected rows."""
    dataset = Dataset(spark, data_dir)
    archive_path = dataset.path("submissions")
    history_path = dataset.working_history()
    result_df = rescoring.repair_scores(
        spark, archive_path, history_path, dataset.scorer()
    )
    return result_df.select("id", "seq", *SCORES.names, "repaired")


_REPAIRED_METRICS = ", ".join(
    f"""if(fresh.id IS NOT NULL AND list_count([{sql.each("old.{0}", metrics)}]) < {len(metrics)},
           fresh.{metric}, old.{metric}) AS {metric}"""
    for metrics in MODEL_METRICS.values()
    for metric in metrics
)
SCORE_REPAIR_FAILED_SQL = f"""
SELECT old.id, seq, old.timestamp, {_REPAIRED_METRICS}, fresh.id IS NOT NULL AS repaired
FROM {sql.SCORES_BY_POST} AS old
LEFT JOIN {sql.scored(sql.NON_EMPTY_TEXTS)} AS fresh ON old.id = fresh.id
WHERE list_count([{sql.each("old.{0}")}]) < 7"""


def recover_score_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing post IDs in a copy of the history by matching scores to archived posts."""
    dataset = Dataset(spark, data_dir)
    return tracing.recover_ids(
        spark, dataset.working_history(), dataset.path("submissions")
    )


RECOVER_SCORE_IDS_SQL = f"""
WITH moments AS (
    SELECT community, timestamp, count(*) AS posts, min(id) AS only_id
    FROM {sql.NON_EMPTY_TEXTS} GROUP BY ALL)
SELECT seq, community, timestamp, coalesce(log.id, if(posts = 1, only_id, NULL)) AS id,
       CASE WHEN log.id IS NOT NULL THEN 'known' WHEN posts = 1 THEN 'recovered'
            WHEN posts > 1 THEN 'ambiguous' ELSE 'unmatched' END AS status,
       if(log.id IS NULL, coalesce(posts, 0), NULL) AS candidates
FROM score_history AS log LEFT JOIN moments USING (community, timestamp)"""
