"""Read raw CSV and text files directly from storage and track their row order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmood.functions.times import TIME_FORMAT
from threadmood.operators.lookup import Lookup
from threadmood.operators.ranking import with_rank
from threadmood.schemas import conform_to_schema
from threadmood.sources.commits import recover
from threadmood.sources.csv_text import parse_field

# Standard CSV. By default Spark escapes quotes with a backslash, treats a NUL next to a quote
# as an escape character, and trims fields on write.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIME_FORMAT,
    "timeZone": "UTC",
}

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
ROWS_PER_TASK = 2**33


def with_file_order_id(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Add positive, non-consecutive IDs ordered by file name, then by position in the file.

    Only the list of file splits is sorted; the rows stay in their input partitions.
    """
    offset = F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0")
    df = scan_df.withColumn("_split", F.concat_ws(" ", "_metadata.file_path", offset))
    splits = with_rank(df.select("_split").distinct(), [], ["_split"])
    start_id = (F.col("place") - 1) * ROWS_PER_TASK + 1
    start_ids = Lookup.measure(
        splits.select("_split", start_id.alias("_start")), "_split"
    )
    indexed = df.withColumn("_row", F.monotonically_increasing_id() % ROWS_PER_TASK)
    row_id = (F.col("_start") + F.col("_row")).alias(output_col)
    return (
        start_ids.join(indexed, ["_row"])
        .select("*", row_id)
        .drop("_split", "_start", "_row")
    )


def scan_csv(spark: SparkSession, path: str, *, multi_line: bool) -> DataFrame:
    """Read CSV files with all columns as strings. Mismatched headers cause an error."""
    recover(spark, path)
    return spark.read.options(
        **CSV_DIALECT, multiLine=multi_line, enforceSchema=False
    ).csv(path)


def parse_columns_by_name(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the string columns named in ``schema``, filling missing columns with nulls."""
    dtypes = dict(raw_df.dtypes)
    parsed_cols = {
        field.name: parse_field(F.col(f"`{field.name}`"), field.dataType)
        for field in schema
        if dtypes.get(field.name) == "string"
    }
    return conform_to_schema(raw_df.withColumns(parsed_cols), schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, multi_line: bool = True
) -> DataFrame:
    """Read CSV files of any size that share a header, matching columns by name.

    Args:
        multi_line: allow line breaks in quoted fields. Disable to let Spark split large files.
    """
    return parse_columns_by_name(scan_csv(spark, path, multi_line=multi_line), schema)
