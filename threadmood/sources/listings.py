"""Parse the lines of JSON dump files into archive rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from threadmood.functions.evaluation import prevent_filter_pushdown
from threadmood.functions.numbers import parse_double, parse_long
from threadmood.functions.text import is_non_empty
from threadmood.schemas import (
    ARCHIVE,
    DOUBLE,
    LISTING,
    LISTING_LINES,
    LONG,
    STRING,
    build_schema,
)

QUARANTINED_LINES = build_schema(LISTING_LINES, status=STRING)

# Numbers may be quoted, so every field is read as a string first.
_RAW_LISTING_SCHEMA = ArrayType(build_schema(**dict.fromkeys(LISTING.names, STRING)))
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_listing_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` to each line, and the parsed ``LISTING`` fields when it is ``ok``.

    The other statuses are ``malformed`` (not exactly one complete JSON object), ``no_id`` and
    ``no_time``. Only invalid lines retain their ``payload``; every line gets a ``payload_hash``.
    Also supports streaming DataFrames.
    """
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the line
    # in an array followed by a sentinel and require exactly two elements. The sentinel contains
    # the line's own hash, so the line cannot spoof it.
    sentinel_id = F.xxhash64("payload").cast("string")
    wrapped = F.concat(
        F.lit("["), "payload", F.lit(',{"id":"'), sentinel_id, F.lit('"}]')
    )
    parsed = F.from_json(wrapped, _RAW_LISTING_SCHEMA, _STRICT_JSON)
    values = F.col("values")
    post = F.get(values, 0)
    well_formed = (
        (F.size(values) == 2)
        & post.isNotNull()
        & (F.get(values, 1)["id"] == sentinel_id)
    )

    parsers = {LONG: parse_long, DOUBLE: parse_double, STRING: lambda text: text}
    typed_cols = {
        field.name: parsers[field.dataType](post[field.name]) for field in LISTING
    }
    status = (
        F.when(~F.coalesce(well_formed, F.lit(False)), "malformed")
        .when(~is_non_empty("id"), "no_id")
        .when(F.col("created_utc").isNotNull(), "ok")
        .otherwise("no_time")
    )
    is_valid = F.col("status") == "ok"
    return (
        lines.withColumn("values", prevent_filter_pushdown(parsed))
        .withColumns(typed_cols)
        .withColumn("status", status)
        .select(
            "line_id",
            "file_name",
            F.when(~is_valid, F.col("payload")).alias("payload"),
            F.xxhash64("payload").alias("payload_hash"),
            "status",
            *(F.when(is_valid, F.col(name)).alias(name) for name in LISTING.names),
        )
    )


def select_valid_lines(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``ok`` lines as ``ARCHIVE`` rows plus ``extra_cols``, with load time as fetch time."""
    metadata = {"fetch_id": F.col("line_id"), "fetched_at": F.current_timestamp()}
    return (
        df.filter(F.col("status") == "ok")
        .withColumns(metadata)
        .select(*ARCHIVE.names, *extra_cols)
    )


def select_quarantined_lines(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return invalid lines as ``QUARANTINED_LINES`` rows plus ``extra_cols``."""
    return df.filter(F.col("status") != "ok").select(
        *QUARANTINED_LINES.names, *extra_cols
    )
