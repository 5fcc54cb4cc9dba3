"""Score history backed by a plain scores CSV."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from threadmood.functions.times import unparsed_remainder
from threadmood.operators.history import DEDUP_KEYS, deduplicate_history, post_key
from threadmood.operators.ranking import find_min_out_of_order_key
from threadmood.runtime import materialize
from threadmood.schemas import HISTORY, METRICS, SCORES, STRING, TIMESTAMP, build_schema
from threadmood.sources.csv_file import CsvFile
from threadmood.sources.csv_records import Records, merge_headers
from threadmood.sources.csv_text import parse_field

logger = logging.getLogger(__name__)

_KEYS = build_schema(community=STRING, timestamp=TIMESTAMP, id=STRING)
_NOT_FINITE = r"(?i)\A\s*[+-]?(?:nan|inf|infinity)\s*\z"
_AFTER_ALL_TIMES = 2**63 - 1


class CsvHistory:
    """Lossless reader and writer that lets jobs use a scores CSV as a stored history.

    Timestamps may use any format that ``parse_instant`` accepts, and fields may contain line
    breaks. Records with unparseable timestamps stay in the file and are read with a null timestamp.

    Args:
        needed: ``HISTORY`` columns required in new rows, besides the eight ``SCORES`` columns.
    """

    def __init__(self, spark: SparkSession, path: str, needed: Sequence[str] = ()):
        self.file = CsvFile(spark, path)
        self._needed = needed
        self.path = self.file.path
        names = self.columns()
        if names and "timestamp" not in names:
            raise ValueError(f"{path} is not a scores CSV: it has no timestamp column.")

    def columns(self) -> tuple[str, ...]:
        """Return the header's column names, or an empty tuple if there is no CSV yet."""
        return self.file.header().names

    def read(
        self, *, keep_other_columns: bool = False, strict: bool = False
    ) -> DataFrame:
        """Read the current rows. ``seq`` follows file order unless the CSV has that column.

        Args:
            keep_other_columns: also return named columns that are not in ``HISTORY``, as strings.
            strict: raise on unparseable timestamps instead of logging a warning.
        """
        records = self.file.records()
        fields = {field.name: field for field in HISTORY}
        for name in filter(None, records.names if keep_other_columns else ()):
            fields.setdefault(name.lower(), StructField(name, STRING))
        self._report_unreadable_times(records, strict)
        schema = StructType(list(fields.values()))
        if "seq" in records.names:
            return records.parsed(schema)
        return records.parsed(schema[1:], "place").toDF(*schema.names)

    def as_records(self, rows: DataFrame) -> Records:
        """Serialize rows in order, with the required columns and any shared with the CSV."""
        shared_columns = [name for name in self.columns() if name in rows.columns]
        return Records.of(
            rows, list(dict.fromkeys([*shared_columns, *SCORES.names, *self._needed]))
        )

    def append(self, rows: DataFrame, *, clean_by: str | None = None) -> DataFrame:
        """Append rows in ``seq`` order via ``append_records`` and return them materialized."""
        rows = materialize(rows)
        self.append_records(self.as_records(rows.orderBy("seq")), clean_by)
        return rows

    def append_records(self, new: Records, clean_by: str | None = None) -> None:
        """Append records, creating the CSV if it does not exist.

        Args:
            clean_by: if set, also clean the CSV using this deduplication mode. It is rewritten
                only once, even if the records add columns.
        """
        if clean_by and not self.file.has_columns(new.names):
            self.file.rewrite(
                lambda existing: clean_records(existing.followed_by(new), clean_by)
            )
            return
        self.file.append(new)
        if clean_by:
            self.clean(clean_by)

    def clean(self, repeats: str = "time") -> None:
        """Apply ``clean_records`` in place. A directory is rewritten from its first dirty file."""
        self.file.rewrite_tail(
            lambda existing: clean_records(existing, repeats),
            lambda existing: find_first_dirty_position(existing, repeats),
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the CSV with ``rows``, preserving their order."""
        self.file.replace(self.as_records(rows))

    def _report_unreadable_times(self, records: Records, strict: bool) -> None:
        unparseable = F.when(F.col("timestamp").isNull(), F.col("rest"))
        count, example = (
            _keyed(records).agg(F.count(unparseable), F.min(unparseable)).first()
        )
        if count:
            message = (
                f"{self.path} has {count} unreadable times, such as {example[:60]!r}."
            )
            if strict:
                raise ValueError(message)
            logger.warning("%s They count as missing.", message)


class CsvSnapshot:
    """Point-in-time snapshot of a scores CSV that jobs can update like a stored history.

    Args:
        columns: the ``HISTORY`` columns the job may update. Missing ones are added to the CSV.
    """

    def __init__(self, history: CsvHistory, columns: Sequence[str]):
        self._file = history.file
        self._seen = history.file.state()
        self._columns = columns
        existing = history.file.records()
        self._records = existing.under(merge_headers(existing.names, columns))

    def read(self) -> DataFrame:
        """Return the rows, using each row's position in the file as ``seq``."""
        return self._records.parsed(HISTORY[1:], "place").toDF(*HISTORY.names)

    def upsert(self, rows: DataFrame) -> None:
        """Rewrite the CSV with updates matched on ``seq``, ignoring null and unchanged values."""

        def make_updater(name: str) -> Callable[[Column], Column]:
            new = F.col("new")[name]
            dtype = HISTORY[name].dataType
            return lambda old: F.when(
                ~parse_field(old, dtype).eqNullSafe(new), new.cast("string")
            )

        updates = rows.select(
            F.col("seq").alias("place"), F.struct(*self._columns).alias("new")
        )
        edited = self._records.edited(
            {name: make_updater(name) for name in self._columns}
        )
        record = F.when(F.col("new").isNotNull(), edited).otherwise(F.col("record"))
        merged_df = self._records.rows.join(updates, "place", "left").withColumn(
            "record", record
        )
        self._file.replace(
            self._records.with_rows(merged_df).in_file_order(), self._seen
        )


def _keyed(records: Records) -> DataFrame:
    """Add the parsed ``_KEYS`` columns and ``rest``, the unparsed remainder of the timestamp."""
    parsed_df = records.parsed(build_schema(_KEYS, timestamp=STRING), "place", "record")
    renamed_df = parsed_df.toDF("place", "record", *_KEYS.names, "rest")
    return renamed_df.withColumn(
        "rest", unparsed_remainder(F.col("rest"), F.col("timestamp"))
    )


def clean_records(records: Records, repeats: str = "time") -> Records:
    """Deduplicate records (keeping the first), sort by timestamp and blank non-finite metrics.

    Timestamps are equal if they denote the same instant at full precision, regardless of format.
    Unparseable timestamps match only identical text. They sort after valid timestamps, and empty
    ones sort last.
    """
    deduped_df = deduplicate_history(
        _keyed(records), repeats, ["place"], told_apart_by=["rest"]
    )
    sorted_df = deduped_df.orderBy(
        F.asc_nulls_last("timestamp"), F.asc_nulls_last("rest"), "place"
    )
    return records.with_rows(
        sorted_df.withColumn("record", _with_finite_metrics(records))
    )


def find_first_dirty_position(records: Records, repeats: str = "time") -> int | None:
    """Return the first position that needs ``clean_records``, or None if nothing would change.

    This is the first record at or after the earliest timestamp that is duplicated, out of order or
    in a record with a non-finite metric. All preceding records are older than the rest and have no
    duplicates among them, so the tail can be cleaned independently. Only keys are shuffled.
    """
    keyed_df = _keyed(records).withColumn("post_key", post_key())
    keys_df = materialize(
        keyed_df.select(
            "place",
            F.coalesce(F.unix_micros("timestamp"), F.lit(_AFTER_ALL_TIMES)).alias(
                "moment"
            ),
            F.struct(*DEDUP_KEYS[repeats], "rest").alias("repeat"),
            (_with_finite_metrics(records) != F.col("record")).alias("is_edited"),
        )
    )
    is_dirty = (F.count("*") > 1) | F.max("is_edited")
    groups_df = keys_df.groupBy("repeat").agg(
        F.when(is_dirty, F.min("moment")).alias("moment")
    )
    sort_key = F.struct("moment", F.isnull("repeat.rest"), "repeat.rest")
    out_of_order_df = find_min_out_of_order_key(keys_df, "place", sort_key).select(
        "key.moment"
    )
    earliest = (
        groups_df.select("moment")
        .union(out_of_order_df)
        .agg(F.min("moment"))
        .first()[0]
    )
    if earliest is None:
        return None
    return keys_df.filter(F.col("moment") >= earliest).agg(F.min("place")).first()[0]


def _with_finite_metrics(records: Records) -> Column:
    def blank_non_finite(text: Column) -> Column:
        return F.when(text.rlike(_NOT_FINITE), "")

    edited = records.edited(
        {name: blank_non_finite for name in METRICS if name in records.names}
    )
    maybe_non_finite = F.col("record").rlike(r'(?i)(?:nan|inf|infinity)[\s"]*+(?:,|\z)')
    return F.when(maybe_non_finite, edited).otherwise(F.col("record"))
