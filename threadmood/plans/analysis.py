"""The analysis pipeline and its three steps: score posts, clean the history, rebuild buckets."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.functions.text import combine_text
from threadmood.functions.times import HOUR, BucketWidth, as_width
from threadmood.operators.history import (
    DEDUP_COLUMNS,
    clean,
    deduplicate_history,
    nullify_non_finite_metrics,
    union_scores,
)
from threadmood.operators.lookup import filter_by_keys
from threadmood.operators.posts import has_text, prepare_texts
from threadmood.operators.ranking import with_sequence
from threadmood.operators.series import bucketize
from threadmood.plans.ingest import quarantine
from threadmood.runtime import cached, materialize, run_concurrently
from threadmood.schemas import BUCKETS, LONG, STRING, conform_to_schema, build_schema
from threadmood.scoring.scorer import Scorer
from threadmood.sources.commits import swap_in
from threadmood.sources.csv_history import CsvHistory, clean_records
from threadmood.sources.csv_records import Records
from threadmood.sources.csv_text import (
    RECORD_ORIGIN,
    select_valid_rows,
    select_rejected_rows,
)
from threadmood.sources.inputs import (
    open_existing_history,
    open_history,
    read_history,
    read_post_files,
    open_stored_history,
)
from threadmood.sources.loose_files import with_file_order_id, read_csv
from threadmood.sources.outputs import write_csv, write_parquet
from threadmood.sources.stored import StoredTable, is_stored_table

# Maximum range of ``seq`` values a run may consume to avoid a sort.
_SEQ_PER_RUN = 2**44

# Schema of a quarantined record, including its file name and a hash of that file's records.
_QUARANTINED = build_schema(
    RECORD_ORIGIN, reason=STRING, raw=STRING, file=STRING, contents=LONG
)


def _get_high_water_marks(history: StoredTable | CsvHistory) -> tuple[int, int]:
    """Return the history's maximum ``seq`` and ``run_id``, each defaulting to 0."""
    if isinstance(history, CsvHistory) and {"seq", "run_id"}.isdisjoint(
        history.columns()
    ):
        return 0, 0
    max_seq, max_run_id = history.read().agg(F.max("seq"), F.max("run_id")).first()
    return max_seq or 0, max_run_id or 0


def _with_run_metadata(scores: DataFrame, run_id: int) -> DataFrame:
    return scores.withColumns(
        {"run_id": F.lit(run_id), "scored_at": F.current_timestamp()}
    )


def append_scores(
    history: StoredTable | CsvHistory,
    scores: DataFrame,
    order: Sequence[str],
    *,
    run_id: int | None = None,
    label: str = "",
) -> DataFrame:
    """Append a run's scores after all existing history rows, and return them as stored.

    Args:
        order: columns that determine the ``seq`` order within the run.
        run_id: defaults to the current maximum plus one.
        label: idempotency key; a stored history skips the write if it already has this label.
    """
    max_seq, max_run_id = _get_high_water_marks(history)
    # Sorting reads its input twice, first to sample it, so cache to avoid rerunning the models.
    with cached(scores):
        sequenced = with_sequence(scores, order, "seq", after=max_seq)
        run_scores = _with_run_metadata(
            sequenced, max_run_id + 1 if run_id is None else run_id
        )
        return (
            history.append(run_scores, label) if label else history.append(run_scores)
        )


def append_and_clean(
    history: StoredTable, scores: DataFrame, order: Sequence[str], repeats: str = "time"
) -> DataFrame:
    """Append a run and clean the history in one sort and one write; return the stored history.

    Args:
        order: tie-breaker columns for duplicates within the run. Existing rows take precedence.
    """
    max_seq, max_run_id = _get_high_water_marks(history)
    combined = union_scores(history.read(), _with_run_metadata(scores, max_run_id + 1))
    precedence = [F.asc_nulls_last("seq"), *order]
    cleaned = nullify_non_finite_metrics(
        deduplicate_history(combined, repeats, precedence)
    )
    sequenced = with_sequence(
        cleaned, [F.asc_nulls_last("timestamp"), *precedence], "place", max_seq
    )
    return history.replace(sequenced.withColumn("seq", F.coalesce("seq", "place")))


def extract_record_texts(records: DataFrame) -> DataFrame:
    """Extract the text of parsed post file records, with their lineage and ``timestamp``."""
    timestamp = F.col("publish_date").alias("timestamp")
    return prepare_texts(records, "file_id", "record_no", "community", "id", timestamp)


def import_history(
    spark: SparkSession, source_path: str, history_path: str
) -> DataFrame:
    """Create a stored history as an unmodified copy of a Parquet or CSV history."""
    if is_stored_table(spark, history_path):
        raise FileExistsError(f"There is a history at {history_path} already.")
    scores = read_history(spark, source_path, strict=True)
    return open_stored_history(spark, history_path).replace(scores)


def _score_and_materialize_records(records: DataFrame, scorer: Scorer) -> DataFrame:
    """Score valid records and materialize them with the rejected ones, so parsing runs only once.

    Adds a record ``checksum`` and ``place``, a positive sequence number (with gaps) ordered by file
    and record number.
    """
    is_valid = F.col("reason").isNull()
    texts = records.filter(~is_valid | has_text()).select(
        *RECORD_ORIGIN.names,
        "id",
        F.col("publish_date").alias("timestamp"),
        "reason",
        "raw",
        F.xxhash64("record_no", "id", "title", "selftext", "publish_date", "raw").alias(
            "checksum"
        ),
        F.when(is_valid, combine_text("title", "selftext")).alias("text"),
    )
    scored = materialize(scorer.score(texts))
    bounds = scored.agg(F.min("file_id"), F.max("file_id"), F.max("record_no")).first()
    min_file_id, max_file_id, max_record_no = (value or 0 for value in bounds)
    if (max_file_id - min_file_id + 1) * (max_record_no + 1) > _SEQ_PER_RUN:
        return with_sequence(scored, ["file_id", "record_no"], "place")
    file_offset = (F.col("file_id") - min_file_id) * (max_record_no + 1)
    return scored.withColumn("place", file_offset + F.col("record_no") + 1)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the records quarantined during scoring, with their lineage, ``reason`` and raw text."""
    return StoredTable(spark, path, _QUARANTINED).read()


def _quarantine_rejected(scored: DataFrame, names: DataFrame, path: str) -> None:
    """Quarantine rejected records, skipping any already seen with the same file name or hash."""
    file_checksums = scored.groupBy("file_id").agg(
        F.bit_xor("checksum").alias("contents")
    )
    rejected = conform_to_schema(
        select_rejected_rows(scored).join(
            file_checksums.join(names, "file_id"), "file_id"
        ),
        _QUARANTINED,
    )
    if is_stored_table(scored.sparkSession, path):
        quarantined = read_quarantine(scored.sparkSession, path)
        for file_key in ("file", "contents"):
            rejected = filter_by_keys(
                rejected,
                quarantined.select(file_key, "community", "record_no", "raw"),
                "anti",
            )
    quarantine(path, rejected)


def _score_files(
    spark: SparkSession,
    posts_path: str,
    history: StoredTable | CsvHistory,
    scorer: Scorer,
    store: Callable[[DataFrame], DataFrame],
    quarantine_path: str | None = None,
) -> DataFrame:
    """Score post files as the history's next run, write via ``store``, and return its result."""
    records, file_names = read_post_files(spark, posts_path)
    score_task = partial(_score_and_materialize_records, records, scorer)
    scored, (max_seq, max_run_id) = run_concurrently(
        spark, [score_task, partial(_get_high_water_marks, history)]
    )
    scores = (
        select_valid_rows(scored)
        .withColumn("seq", F.col("place") + max_seq)
        .drop("place", "checksum")
    )
    store_task = partial(store, _with_run_metadata(scores, max_run_id + 1))
    quarantine_task = partial(
        _quarantine_rejected,
        scored,
        file_names,
        quarantine_path or f"{history.path}_quarantine",
    )
    return run_concurrently(spark, [store_task, quarantine_task])[0]


def score_post_files(
    spark: SparkSession,
    posts_path: str,
    history_path: str,
    scorer: Scorer,
    quarantine_path: str | None = None,
    repeats: str = "time",
) -> DataFrame:
    """Score the text in post CSV files and append the scores to the history.

    The history is a stored table or a scores CSV. It is created if missing, as a CSV if the path
    ends in ``.csv``. Only the new rows are written. Invalid files and records go to
    ``quarantine_path`` (default: ``<history_path>_quarantine``); a redelivered file is not
    quarantined again, even under a different name.

    Args:
        repeats: deduplication mode for later cleaning. Columns it needs are added to a scores CSV.

    Returns:
        The appended rows.
    """
    history = open_history(spark, history_path, DEDUP_COLUMNS[repeats])
    return _score_files(
        spark, posts_path, history, scorer, history.append, quarantine_path
    )


def clean_history(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    repeats: str = "time",
) -> DataFrame:
    """Deduplicate the scores, sort by timestamp, and return the history as stored.

    If ``output_path`` is omitted or equals the input path, the history is replaced in place,
    preserving its format and all columns; a failure leaves the original intact. Any other output is
    written as a stored history, or as a scores CSV if the path ends in ``.csv``. From CSV to CSV,
    retained records are written verbatim, except for non-finite metrics.

    Args:
        repeats: deduplication mode: ``time``, ``community-time`` or ``post``.
    """
    source = open_existing_history(spark, input_path)
    output_path = output_path or input_path
    target = open_history(spark, output_path, DEDUP_COLUMNS[repeats])
    in_place = target.path == input_path.rstrip("/")
    if isinstance(source, CsvHistory) and in_place:
        source.clean(repeats)
    elif isinstance(source, CsvHistory) and isinstance(target, CsvHistory):
        target.file.replace(clean_records(source.file.records(), repeats))
    else:
        scores = read_history(spark, input_path, keep_other_columns=True, strict=True)
        cleaned = clean(scores, repeats)
        if isinstance(target, CsvHistory):
            target.replace(cleaned)
        elif in_place and source is None:
            swap_in(spark, target.path, partial(write_parquet, cleaned))
        else:
            return target.replace(cleaned)
    return read_history(spark, output_path)


def write_buckets(
    scores: DataFrame, output_path: str, width: BucketWidth = HOUR
) -> None:
    """Overwrite the buckets CSV with the gap-filled score series, sorted by time."""
    with cached(bucketize(nullify_non_finite_metrics(scores), width)) as series:
        write_csv(series.orderBy("bucket"), output_path)


def bucketize_history(
    spark: SparkSession, input_path: str, output_path: str, width: BucketWidth = HOUR
) -> DataFrame:
    """Aggregate a history into the buckets CSV, and return the series as stored."""
    write_buckets(read_history(spark, input_path), output_path, width)
    return read_csv(spark, output_path, BUCKETS, multi_line=False)


def run_analysis(
    spark: SparkSession,
    posts_path: str,
    history_path: str,
    buckets_path: str,
    scorer: Scorer,
    width: BucketWidth = HOUR,
    repeats: str = "time",
) -> DataFrame:
    """Score new post files, clean the history, then rebuild and return the buckets.

    The history is a new or existing stored table or scores CSV, and is rewritten once.
    Deduplication keeps the first score written, so rerunning with the same files is idempotent, and
    a run interrupted at any point is recovered by the next one.
    """
    width = as_width(width)
    history = open_history(spark, history_path, DEDUP_COLUMNS[repeats])
    if isinstance(history, CsvHistory):
        _score_files(
            spark,
            posts_path,
            history,
            scorer,
            partial(history.append, clean_by=repeats),
        )
    else:
        _score_files(spark, posts_path, history, scorer, history.append)
        clean_history(spark, history_path, repeats=repeats)
    return bucketize_history(spark, history_path, buckets_path, width)


def update_csv_history(
    spark: SparkSession,
    scores_path: str,
    history_path: str,
    buckets_path: str,
    width: BucketWidth = HOUR,
    repeats: str = "time",
) -> DataFrame:
    """Append precomputed scores to a scores CSV, clean it in place and rebuild the buckets.

    Intended for a CSV that other programs also read and write. It remains a single file, and both
    existing and new records keep all columns and their original value formatting. The new scores
    are a CSV, or a table ordered by ``seq`` (or by file order if it has no ``seq``). The job is
    idempotent and safe to rerun after an interruption. Returns the buckets.
    """
    width = as_width(width)
    history = CsvHistory(spark, history_path)
    history.append_records(_read_score_records(spark, scores_path), clean_by=repeats)
    write_buckets(history.read(), buckets_path, width)
    return read_csv(spark, buckets_path, BUCKETS, multi_line=False)


def _read_score_records(spark: SparkSession, path: str) -> Records:
    source = open_existing_history(spark, path)
    if isinstance(source, CsvHistory):
        return source.file.records().in_file_order()
    scores = source.read() if source else spark.read.parquet(path)
    if "timestamp" not in scores.columns:
        raise ValueError(f"{path} holds no scores: it has no timestamp column.")
    sequenced = scores if "seq" in scores.columns else with_file_order_id(scores, "seq")
    return Records.of(sequenced.orderBy("seq"), scores.columns)
