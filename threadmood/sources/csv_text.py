"""Parse CSV files that each have their own header.

Spark's CSV reader applies one header to all files and does not number records. This module splits
files into records and fields with column expressions, so any number of layouts is read in one pass.
Every record keeps its position and, if it is invalid, a rejection ``reason``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from threadmood.functions.evaluation import prevent_filter_pushdown
from threadmood.functions.numbers import parse_double, parse_long
from threadmood.functions.text import string_array
from threadmood.functions.times import parse_time
from threadmood.schemas import (
    DOUBLE,
    LONG,
    POSTS,
    SCORES,
    STRING,
    TIMESTAMP,
    build_schema,
)

# Columns required to score a posts file.
REQUIRED_POST_COLUMNS = ("title", "selftext", "publish_date")

# A record's source position, its fields and, if rejected, the reason and raw text.
RECORD_ORIGIN = build_schema(file_id=LONG, community=STRING, record_no=LONG)
POST_RECORDS = build_schema(RECORD_ORIGIN, POSTS, reason=STRING, raw=STRING)

# A field is quoted, has an unclosed quote that runs to the end of the file, or is unquoted.
# Possessive quantifiers keep matching linear and non-recursive regardless of field length.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"[^,\n]*+|"(?s:.*+)|[^,\n]*+)'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\n|\z)"
_QUOTED_FIELD = rf'\A"({_INSIDE_QUOTES})"'
_UNCLOSED_QUOTE = rf'\A(?:(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+,)*+"{_INSIDE_QUOTES}\z'


def parse_field(text: Column, dtype: DataType) -> Column:
    """Parse a field as ``dtype``. Empty and unparseable fields become null."""
    parsers = {LONG: parse_long, DOUBLE: parse_double, TIMESTAMP: parse_time}
    return parsers[dtype](text) if dtype in parsers else F.when(text != "", text)


def ends_inside_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether a line ends inside a quoted field, so its record spans the next line."""
    unclosed = (F.concat(F.lit('"'), line) if starts_in_quotes else line).rlike(
        _UNCLOSED_QUOTE
    )
    return F.when(line.contains('"'), unclosed).otherwise(starts_in_quotes)


def is_empty_record(record: Column) -> Column:
    """Return whether a record is empty apart from its line ending."""
    return record.isin("", "\r")


def _records(content: Column) -> Column:
    """Split file content into non-empty records, header first. CRLF leaves a trailing CR."""
    records = F.regexp_extract_all(content, F.lit(_RECORD), 1)
    return F.array_remove(F.array_remove(records, ""), "\r")


def strip_line_ending(record: Column) -> Column:
    """Strip the trailing CR left by a CRLF line ending. The record need not be valid UTF-8."""
    stripped = (
        record.cast("binary")
        .substr(F.lit(1), F.octet_length(record) - 1)
        .cast("string")
    )
    return F.when(record.endswith("\r"), stripped).otherwise(record)


def split_fields(record: Column) -> Column:
    """Split a record that has no line ending into fields, preserving their quotes."""
    matched = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), matched).otherwise(F.split(record, ","))


def _split_record(record: Column) -> Column:
    return split_fields(strip_line_ending(record))


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape the doubled quotes inside them."""
    unquoted = F.replace(
        F.regexp_replace(field, _QUOTED_FIELD, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def quote(text: Column) -> Column:
    """Format text as a CSV field, quoting it only if necessary. Null becomes an empty field."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(r'[",\r\n]'), quoted), text, F.lit(""))


def _layout(header: Column, schema: StructType) -> list[Column]:
    """Return the header's field count and the index of each schema column (-1 if missing)."""
    indexes = [
        (F.array_position(header, name) - 1).cast("int") for name in schema.names
    ]
    return [F.size(header).alias("width"), F.array(*indexes).alias("indexes")]


def _with_typed_columns(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Add the typed schema columns, looked up in ``fields`` by the file's ``indexes``."""
    raw_cols = {
        name: F.expr(f"get(fields, indexes[{i}])")
        for i, name in enumerate(schema.names)
    }
    typed_cols = {
        field.name: parse_field(F.col(field.name), field.dataType) for field in schema
    }
    return records_df.withColumns(raw_cols).withColumns(typed_cols)


def post_layout(headers_df: DataFrame) -> DataFrame:
    """Replace ``header`` with its layout and ``usable``, true if it has all required columns."""
    missing_columns = F.array_except(string_array(REQUIRED_POST_COLUMNS), "header")
    return (
        headers_df.withColumn(
            "header", F.transform(_split_record(F.col("header")), unquote)
        )
        .withColumn("usable", F.size(missing_columns).eqNullSafe(0))
        .select("*", *_layout(F.col("header"), POSTS))
        .drop("header")
    )


def parse_post_files(
    files_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Apply ``parse_post_records`` to a batch or streaming DataFrame with one file per row.

    Args:
        num_partitions: if set, repartition the records to this many partitions before parsing.
    """
    split_df = files_df.withColumn("records", _records(F.col("content")))
    file_columns = ["file_id", "community", "usable", "width", "indexes"]
    records_df = (
        post_layout(split_df.withColumn("header", F.get("records", 0)))
        .select(
            *file_columns, F.posexplode_outer("records").alias("record_no", "record")
        )
        .withColumn("record_no", F.coalesce("record_no", F.lit(0)).cast("long"))
    )
    if num_partitions:
        records_df = records_df.repartition(num_partitions, "file_id", "record_no")
    return parse_post_records(records_df)


def parse_post_records(records_df: DataFrame) -> DataFrame:
    """Parse each ``record``, with its ``RECORD_ORIGIN`` and ``post_layout``, into ``POST_RECORDS``.

    Records are numbered from 1 after the header. If a file lacks a required column, all of its
    records are rejected, including the header as record 0.
    """
    records_df = records_df.filter((F.col("record_no") > 0) | ~F.col("usable"))
    split_df = (
        records_df.withColumn(
            "quoted", F.when(F.col("usable"), _split_record(F.col("record")))
        )
        .withColumn("last_field", F.try_element_at("quoted", F.lit(-1)))
        .withColumn("fields", prevent_filter_pushdown(F.transform("quoted", unquote)))
    )
    last_field = F.col("last_field")
    reason = (
        F.when(~F.col("usable"), "missing_columns")
        .when(
            last_field.startswith('"') & ~last_field.rlike(_QUOTED_FIELD), "open_quote"
        )
        .when(F.size("fields") != F.col("width"), "field_count")
        .when(F.col("publish_date").isNull(), "bad_publish_date")
    )
    return (
        _with_typed_columns(split_df, POSTS)
        .withColumn("reason", reason)
        .withColumn("raw", F.when(F.col("reason").isNotNull(), F.col("record")))
        .select(*POST_RECORDS.names)
    )


def score_layout(headers_df: DataFrame) -> DataFrame:
    """Add the layout columns derived from the ``header`` line."""
    return headers_df.select("*", *_layout(F.split("header", ","), SCORES))


def parse_score_files(
    files_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Apply ``parse_score_lines`` to a DataFrame with one file per row.

    Args:
        num_partitions: if set, repartition the lines to this many partitions before parsing.
    """
    split_df = files_df.withColumn("lines", F.split("content", r"\r?\n"))
    file_columns = ["file_id", "community", "header", "width", "indexes"]
    lines_df = (
        score_layout(split_df.withColumn("header", F.get("lines", 0)))
        .select(*file_columns, F.posexplode("lines").alias("index", "line"))
        .withColumn("line_no", (F.col("index") + 1).cast("long"))
    )
    if num_partitions:
        lines_df = lines_df.repartition(num_partitions, "file_id", "line_no")
    return parse_score_lines(lines_df)


def parse_score_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` using its file's ``score_layout``. Score files do not use quoting.

    Empty lines and repeated headers, which come from concatenated files, are skipped.

    Returns:
        ``file_id``, ``line_no`` (the header is 1), ``community``, the ``SCORES`` columns and, for
        rejected lines, the ``reason`` and ``raw`` text.
    """
    lines_df = lines_df.filter(
        (F.col("line") != "") & (F.col("line") != F.col("header"))
    )
    split_df = lines_df.withColumn(
        "fields", prevent_filter_pushdown(F.split("line", ","))
    )
    is_malformed = F.size("fields") != F.col("width")
    return _with_typed_columns(split_df, SCORES).select(
        "file_id",
        "line_no",
        "community",
        *SCORES.names,
        F.when(is_malformed, "field_count").alias("reason"),
        F.when(is_malformed, F.col("line")).alias("raw"),
    )


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows that were not rejected."""
    return parsed_df.filter(F.col("reason").isNull()).drop("reason", "raw")


def select_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their source position, rejection reason and raw text."""
    return parsed_df.filter(F.col("reason").isNotNull()).drop(
        *POSTS.names, *SCORES.names
    )
