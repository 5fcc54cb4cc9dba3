"""Jobs that load raw files into typed tables and quarantine invalid records."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from threadmood.functions.times import utc_day
from threadmood.operators.lookup import Lookup, filter_by_keys
from threadmood.operators.posts import has_creation_time, publish_time
from threadmood.operators.ranking import first_per_key
from threadmood.runtime import cached, materialize, run_concurrently
from threadmood.schemas import (
    ARCHIVE,
    ARCHIVE_PARTITION,
    LISTING,
    LONG,
    SCORES,
    build_schema,
)
from threadmood.sources.csv_text import select_valid_rows, select_rejected_rows
from threadmood.sources.files import Location
from threadmood.sources.inputs import (
    read_listing_lines,
    read_parquet,
    read_post_records,
    read_score_lines,
)
from threadmood.sources.listings import (
    select_valid_lines,
    parse_listing_lines,
    select_quarantined_lines,
)
from threadmood.sources.outputs import sort_for_write, write_csv
from threadmood.sources.stored import StoredTable, append_to_table, is_stored_table

logger = logging.getLogger(__name__)

# Archives loaded by this module also track lineage: the source line and dump of each fetch.
_LINEAGE_SCHEMA = build_schema(line_id=LONG, dump=LONG, line_hash=LONG)
_LOADED_SCHEMA = build_schema(
    ARCHIVE, _LINEAGE_SCHEMA, **{ARCHIVE_PARTITION: DateType()}
)


class ImportResult(NamedTuple):
    """The loaded and quarantined rows of an import, as stored."""

    loaded: DataFrame
    quarantined: DataFrame


def quarantine(path: str, rows: DataFrame) -> DataFrame:
    """Append invalid rows to a quarantine table, log their count, and return them as stored."""
    quarantined = append_to_table(path, rows)
    if logger.isEnabledFor(logging.INFO):
        logger.info("Set aside %d unusable rows at %s.", quarantined.count(), path)
    return quarantined


def _fingerprint_dumps(parsed: DataFrame) -> DataFrame:
    """Return each ``file_name``, its ``first_line`` and a ``dump`` hash of its name and lines."""
    content_hash = F.sum(F.col("payload_hash").cast("decimal(38, 0)"))
    return parsed.groupBy("file_name").agg(
        F.xxhash64("file_name", content_hash).alias("dump"),
        F.min("line_id").alias("first_line"),
    )


def load_listings(
    spark: SparkSession, lines_path: str, archive_path: str, quarantine_path: str
) -> ImportResult:
    """Append JSON dump lines to the archive, which is partitioned by posting date.

    Each line becomes a fetch ordered after all existing ones and keeps its ``line_id``. A dump file
    is identified by its name and contents, and lines already loaded from it are skipped. Loading is
    therefore idempotent, and an interrupted load can be completed by rerunning it.

    Returns:
        The full archive after loading, and the lines quarantined by this load.
    """
    lines = read_listing_lines(spark, lines_path).fillna({"file_name": ""})
    archive_exists = Location(spark.sparkContext, archive_path).exists()
    with cached(parse_listing_lines(lines)) as parsed, cached(
        _fingerprint_dumps(parsed)
    ) as dumps:
        fingerprinted = Lookup.measure(dumps.drop("first_line"), "file_name").join(
            parsed, ["line_id"]
        )
        partition_date = F.when(has_creation_time(), utc_day(publish_time()))
        fetches = select_valid_lines(fingerprinted, "line_id", "dump").withColumns(
            {"line_hash": F.xxhash64(*LISTING.names), ARCHIVE_PARTITION: partition_date}
        )
        if archive_exists:
            fetches = _get_new_fetches(
                fetches, dumps, read_parquet(spark, archive_path, _LOADED_SCHEMA)
            )
        writer = fetches.hint("rebalance", ARCHIVE_PARTITION).write.mode("append")
        write_archive = partial(
            writer.partitionBy(ARCHIVE_PARTITION).parquet, archive_path
        )
        rejected = select_quarantined_lines(fingerprinted, "dump")
        if is_stored_table(spark, quarantine_path):
            existing_rejects = StoredTable(
                spark, quarantine_path, rejected.schema
            ).read()
            rejected = filter_by_keys(
                rejected, existing_rejects.select("dump").distinct(), "anti"
            )
        write_quarantine = partial(quarantine, quarantine_path, rejected)
        _, quarantined = run_concurrently(spark, [write_archive, write_quarantine])
    return ImportResult(
        read_parquet(spark, archive_path, _LOADED_SCHEMA), quarantined.drop("dump")
    )


def _get_new_fetches(
    fetches: DataFrame, dumps: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return the fetches not yet in the archive, with ids above its maximum ``fetch_id``."""
    max_fetch_id = archive.agg(F.max("fetch_id")).first()[0] or 0
    min_line_id = dumps.agg(F.min("first_line")).first()[0] or 0
    loaded_keys = (
        filter_by_keys(archive, dumps.select("dump"))
        .select("dump", "line_hash")
        .distinct()
    )
    fetch_id = F.col("line_id") + max(0, max_fetch_id + 1 - min_line_id)
    return filter_by_keys(fetches, materialize(loaded_keys), "anti").withColumn(
        "fetch_id", fetch_id
    )


def _store_parsed(
    parsed: DataFrame, table_path: str, quarantine_path: str
) -> ImportResult:
    with cached(parsed):
        loaded = append_to_table(table_path, select_valid_rows(parsed))
        return ImportResult(
            loaded, quarantine(quarantine_path, select_rejected_rows(parsed))
        )


def import_post_files(
    spark: SparkSession, files_path: str, table_path: str, quarantine_path: str
) -> ImportResult:
    """Append records from posts CSV files to one typed table, regardless of each file's layout."""
    return _store_parsed(
        read_post_records(spark, files_path), table_path, quarantine_path
    )


def import_score_files(
    spark: SparkSession, files_path: str, table_path: str, quarantine_path: str
) -> ImportResult:
    """Append lines from score CSV files to one typed table, preserving order and duplicates."""
    return _store_parsed(
        read_score_lines(spark, files_path), table_path, quarantine_path
    )


def clean_each_score_file(
    spark: SparkSession, files_path: str, output_path: str
) -> DataFrame:
    """Deduplicate each scores-only file into its own time-ordered CSV partition ``file_id=<id>``.

    Keeps the first valid line per file and timestamp. Returns the rows that were written.
    """
    lines = select_valid_rows(read_score_lines(spark, files_path))
    deduplicated = first_per_key(lines, ["file_id", "timestamp"], ["line_no"])
    cleaned = materialize(deduplicated.select("file_id", *SCORES.names))
    sorted_scores = sort_for_write(cleaned, "file_id", F.asc_nulls_last("timestamp"))
    write_csv(sorted_scores, output_path, partition_by=["file_id"])
    return cleaned
