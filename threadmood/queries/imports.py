"""Queries that ingest raw JSON dumps and CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.operators.history import union_scores
from threadmood.operators.ranking import with_rank
from threadmood.plans import ingest
from threadmood.queries import shared_sql as sql
from threadmood.queries.dataset import Dataset
from threadmood.schemas import LISTING, POSTS, SCORES
from threadmood.sources.csv_text import select_valid_rows, parse_score_files

_AS_LONG = r"if(regexp_full_match({0}, '\s*[+-]?\d+\s*'), TRY_CAST({0} AS BIGINT), NULL) AS {0}"
_AS_DOUBLE = (
    "if(isfinite(TRY_CAST({0} AS DOUBLE)), TRY_CAST({0} AS DOUBLE), NULL) AS {0}"
)
_AS_TIME = "if(length({0}) = 19, try_strptime({0}, '%Y-%m-%d %H:%M:%S'), NULL) AS {0}"
_BY_HEADER = "nullif(fields[list_position(header, '{0}')], '') AS {0}"
_POST_NUMBERS = ", ".join(
    [sql.each(_AS_LONG, ["score", "num_comments"]), _AS_DOUBLE.format("created_utc")]
)


def listing_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON lines into an archive, quarantine invalid ones and return each line's status."""
    dataset = Dataset(spark, data_dir)
    archive_df, quarantined_df = ingest.load_listings(
        spark,
        dataset.path("listing_lines"),
        dataset.output("archive"),
        dataset.output("quarantine"),
    )
    valid_df = archive_df.select("line_id", F.lit("ok").alias("status"), *LISTING.names)
    return valid_df.unionByName(
        quarantined_df.select("line_id", "status"), allowMissingColumns=True
    )


# DuckDB parses unquoted NaN and Infinity as numbers, although they are not valid JSON.
LISTING_JSON_INGEST_SQL = rf"""
WITH objects AS (
    SELECT line_id, if(regexp_matches(unquoted, 'NaN|Inf'), NULL, TRY_CAST(payload AS JSON)) AS post
    FROM (SELECT *, regexp_replace(payload, '"([^"\\]|\\.)*"', '', 'g') AS unquoted
          FROM listing_lines)),
texts AS (SELECT *, {sql.each("post ->> '{0}' AS {0}", LISTING.names)} FROM objects),
typed AS (SELECT * REPLACE ({_POST_NUMBERS}) FROM texts),
judged AS (
    SELECT *, CASE WHEN json_type(post) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                   WHEN coalesce(id, '') = '' THEN 'no_id'
                   WHEN created_utc IS NULL THEN 'no_time' ELSE 'ok' END AS status
    FROM typed)
SELECT line_id, status, {sql.each("if(status = 'ok', {0}, NULL) AS {0}", LISTING.names)}
FROM judged"""


def posts_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read post CSV files of any layout into one typed table and quarantine invalid records."""
    dataset = Dataset(spark, data_dir)
    posts_path = dataset.output("posts")
    quarantine_path = dataset.output("quarantine")
    result = ingest.import_post_files(
        spark, dataset.path("post_files"), posts_path, quarantine_path
    )
    return result.loaded.drop("community")


_CSV_FIELD = r'"(?:[^"]|"")*(?:"[^,\n]*|$)|[^,\n]*'
POST_RECORDS_SQL = rf"""
WITH split AS (
    SELECT file_id, list_filter(
        regexp_extract_all(content, '((?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*)(?:\n|$)', 1),
        lambda record: record NOT IN ('', chr(13))) AS records
    FROM post_files)
SELECT *, regexp_extract_all(',' || regexp_replace(raw, '\r$', ''), ',({_CSV_FIELD})', 1) AS quoted
FROM (SELECT file_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS raw
      FROM split)"""
POSTS_CSV_READ_SQL = rf"""
WITH records AS ({POST_RECORDS_SQL}),
decoded AS (
    SELECT file_id, record_no, list_transform(quoted, lambda field:
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM records WHERE NOT regexp_full_match(quoted[-1], '"(?:[^"]|"")*')),
texts AS (
    SELECT file_id, record_no, {sql.each(_BY_HEADER, POSTS.names)}
    FROM decoded JOIN (SELECT file_id, fields AS header FROM decoded WHERE record_no = 0)
    USING (file_id)
    WHERE record_no > 0 AND len(fields) = len(header)
      AND list_has_all(header, ['title', 'selftext', 'publish_date']))
FROM (SELECT * REPLACE ({_POST_NUMBERS}, {_AS_TIME.format("publish_date")}) FROM texts)
WHERE publish_date IS NOT NULL"""


def score_files_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import score CSV files with different schemas into one table, keeping duplicates."""
    dataset = Dataset(spark, data_dir)
    scores_path = dataset.output("scores")
    quarantine_path = dataset.output("quarantine")
    return ingest.import_score_files(
        spark, dataset.path("score_files"), scores_path, quarantine_path
    ).loaded


SCORE_FILES_UNION_SQL = rf"""
WITH lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, community,
           string_split(lines[1], ',') AS header, string_split(unnest(lines), ',') AS fields
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM score_files)),
texts AS (
    SELECT file_id, line_no, community, {sql.each(_BY_HEADER, SCORES.names)}
    FROM lines WHERE fields <> [''] AND fields <> header AND len(fields) = len(header))
SELECT * REPLACE ({_AS_TIME.format("timestamp")}, {sql.each(_AS_DOUBLE)}) FROM texts"""


def scores_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all score CSV files and return the valid rows with typed columns."""
    files_df = Dataset(spark, data_dir).table("score_files")
    return select_valid_rows(parse_score_files(files_df)).select(*SCORES.names)


SCORES_CSV_READ_SQL = (
    f"SELECT timestamp, {sql.METRIC_COLUMNS} FROM ({SCORE_FILES_UNION_SQL})"
)


def scores_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history with the score files; rows from the files have a null post ``id``."""
    history_df = Dataset(spark, data_dir).scores().select("id", *SCORES.names)
    return union_scores(history_df, scores_csv_read(spark, data_dir))


SCORES_UNION_SQL = f"""
SELECT id, timestamp, {sql.METRIC_COLUMNS} FROM {sql.SCORES}
UNION ALL BY NAME ({SCORES_CSV_READ_SQL})"""


def clean_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each score CSV file independently, keeping the first line for each timestamp."""
    dataset = Dataset(spark, data_dir)
    cleaned_df = ingest.clean_each_score_file(
        spark, dataset.path("score_files"), dataset.output("cleaned")
    )
    ranked_df = with_rank(cleaned_df, ["file_id"], [F.asc_nulls_last("timestamp")])
    return ranked_df.select("file_id", F.col("place").alias("position"), *SCORES.names)


CLEAN_SCORE_FILES_SQL = f"""
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY timestamp NULLS LAST) AS position,
       timestamp, {sql.METRIC_COLUMNS}
FROM (FROM ({SCORE_FILES_UNION_SQL})
      QUALIFY row_number() OVER (PARTITION BY file_id, timestamp ORDER BY line_no) = 1)"""
