"""Read job inputs with explicit schemas from Parquet tables or raw files."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmood.operators.lookup import Lookup
from threadmood.runtime import materialize
from threadmood.schemas import (
    ARCHIVE,
    HISTORY,
    LISTING_LINES,
    LONG,
    POST_FILES,
    SCORE_FILES,
    SCORES,
    build_schema,
)
from threadmood.sources.commits import recover
from threadmood.sources.csv_history import CsvHistory, CsvSnapshot
from threadmood.sources.csv_text import (
    parse_post_files,
    parse_post_records,
    parse_score_files,
    parse_score_lines,
    post_layout,
    score_layout,
)
from threadmood.sources.listings import select_valid_lines, parse_listing_lines
from threadmood.sources.loose_files import with_file_order_id
from threadmood.sources.stored import StoredTable, is_stored_table
from threadmood.sources.text_files import TextFiles

# A stored history also tracks each score's source file and record number, when available.
STORED_HISTORY = build_schema(HISTORY, file_id=LONG, record_no=LONG)

_CSV_FILES = "*.csv*"
_SUFFIX = re.compile(r"\.(parquet|csv|json)l?(?:\.(?:gz|bz2|zst))?/?$")


def file_format(spark: SparkSession, path: str) -> str:
    """Detect ``parquet``, ``csv`` or ``json`` from the extension of the path or its files.

    Any commit left incomplete by an interrupted job is recovered first.
    """
    location = recover(spark, path)
    suffix = _SUFFIX.search(path)
    if suffix:
        return suffix[1]
    return next(
        (fmt for fmt in ("csv", "json") if location.count(f"*.{fmt}*")), "parquet"
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table. Timestamps without a time zone are interpreted as UTC."""
    return spark.read.schema(schema).parquet(path)


def _target_partitions(files_df: DataFrame) -> int | None:
    """Return the partition count for parsing a table of files, or None to skip repartitioning."""
    # With many input splits, skew from a large file averages out, so a full shuffle is wasteful.
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return parallelism if files_df.rdd.getNumPartitions() <= 2 * parallelism else None


def _with_layouts(df: DataFrame, layouts: DataFrame, position_col: str) -> DataFrame:
    """Join raw file rows to their file's layout. Raw files have no community, so it is null."""
    joined = Lookup.measure(materialize(layouts), "file_id").join(df, [position_col])
    return joined.withColumn("community", F.lit(None).cast("string"))


class PostFiles(NamedTuple):
    """Parsed ``POST_RECORDS`` of posts CSV files, plus a stable ``file`` name per ``file_id``."""

    records: DataFrame
    names: DataFrame


def read_post_files(spark: SparkSession, path: str) -> PostFiles:
    """Read posts CSVs from a table of files or from raw files.

    Layouts may differ between files. Raw files may be compressed and of any size.
    """
    if file_format(spark, path) != "csv":
        table = read_parquet(spark, path, POST_FILES)
        names = table.select(
            "file_id", F.col("file_id").cast("string").alias("file")
        ).distinct()
        return PostFiles(parse_post_files(table, _target_partitions(table)), names)
    files = TextFiles(spark, path, _CSV_FILES)
    return PostFiles(parse_raw_post_files(files), files.ids())


def read_post_records(spark: SparkSession, path: str) -> DataFrame:
    """Return only the records from ``read_post_files``."""
    return read_post_files(spark, path).records


def parse_raw_post_files(files: TextFiles) -> DataFrame:
    """Parse raw posts files into ``POST_RECORDS``."""
    records = files.csv_records()
    headers = records.filter(F.col("record_no") == 0).selectExpr(
        "file_id", "record AS header"
    )
    return parse_post_records(_with_layouts(records, post_layout(headers), "record_no"))


def read_score_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse score CSV lines from a table of files or from raw files."""
    if file_format(spark, path) != "csv":
        files_df = read_parquet(spark, path, SCORE_FILES)
        return parse_score_files(files_df, _target_partitions(files_df))
    lines = TextFiles(spark, path, _CSV_FILES).lines()
    headers = lines.filter(F.col("line_no") == 1).selectExpr(
        "file_id", "line AS header"
    )
    return parse_score_lines(_with_layouts(lines, score_layout(headers), "line_no"))


def read_listing_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of dump lines, or raw JSON Lines files numbered in file name order."""
    if file_format(spark, path) != "json":
        return read_parquet(spark, path, LISTING_LINES)
    lines = spark.read.text(path).withColumn("file_name", F.col("_metadata.file_name"))
    numbered = with_file_order_id(lines, "line_id")
    return numbered.select("line_id", "file_name", F.col("value").alias("payload"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive of fetched posts from Parquet or directly from JSON Lines dumps."""
    if file_format(spark, path) == "json":
        return select_valid_lines(parse_listing_lines(read_listing_lines(spark, path)))
    return read_parquet(spark, path, ARCHIVE)


def open_stored_history(spark: SparkSession, path: str) -> StoredTable:
    """Open the score history table that the jobs maintain at ``path``."""
    return StoredTable(spark, path, STORED_HISTORY, key=["seq"])


def open_history(
    spark: SparkSession, path: str, required_columns: Sequence[str] = ()
) -> StoredTable | CsvHistory:
    """Open ``path`` as a CSV history if its files or name indicate CSV, else as a stored table."""
    if file_format(spark, path) == "csv" and not is_stored_table(spark, path):
        return CsvHistory(spark, path, required_columns)
    return open_stored_history(spark, path)


def open_existing_history(
    spark: SparkSession, path: str
) -> StoredTable | CsvHistory | None:
    """Open an existing stored or CSV history. Raise for a missing CSV; otherwise return None."""
    history = open_history(spark, path)
    if isinstance(history, StoredTable):
        return history if is_stored_table(spark, path) else None
    if not history.columns():
        raise FileNotFoundError(f"There is no scores CSV at {path}.")
    return history


def open_editable_history(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> StoredTable | CsvSnapshot:
    """Open a stored history or scores CSV so that a job can update the given columns."""
    history = open_existing_history(spark, path)
    if history is None:
        raise ValueError(
            f"{path} is neither a stored history nor a scores CSV. Import it first."
        )
    return CsvSnapshot(history, columns) if isinstance(history, CsvHistory) else history


def read_history(
    spark: SparkSession,
    path: str,
    *,
    keep_other_columns: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read a score history from a stored table, a plain Parquet table or a scores CSV.

    If a CSV has no ``seq`` column, record order determines the order of the scores.

    Args:
        keep_other_columns: also read the columns that are not part of ``HISTORY``.
        strict: reject a CSV with unparseable timestamps, which would be lost when copying rows.
    """
    history = open_existing_history(spark, path)
    if isinstance(history, CsvHistory):
        return history.read(keep_other_columns=keep_other_columns, strict=strict)
    if history:
        return history.read()
    file_schema = spark.read.parquet(path).schema if keep_other_columns else []
    extra_fields = StructType(
        [field for field in file_schema if field.name not in HISTORY.names]
    )
    return read_parquet(spark, path, build_schema(HISTORY, extra_fields))


def require_score_columns(spark: SparkSession, path: str) -> None:
    """Raise if a score column is missing from the history or has the wrong type.

    Reading with an explicit schema would silently fill a missing column with nulls.
    """
    history = open_existing_history(spark, path)
    if isinstance(history, StoredTable):
        return
    is_csv = history is not None
    dtypes = (
        dict.fromkeys(history.columns())
        if is_csv
        else dict(spark.read.parquet(path).dtypes)
    )
    errors = []
    for field in SCORES:
        expected_type = field.dataType.simpleString()
        if field.name not in dtypes:
            errors.append(f"{field.name} is absent")
        elif not is_csv and dtypes[field.name].removesuffix("_ntz") != expected_type:
            errors.append(f"{field.name} is {dtypes[field.name]}, not {expected_type}")
    if errors:
        raise ValueError(f"{path} is not a score history: {'; '.join(errors)}.")
